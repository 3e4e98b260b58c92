"""Time-series views of the price history: price changes and promotion periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.operators.views import collapse_price_keys


def price_change_events(store_prices: DataFrame) -> DataFrame:
    """Every day a product's price in a store differs from its nearest earlier stored day.

    Windows are per (barcode, store), so a partition holds one series of at
    most one row per day.
    """
    rows = collapse_price_keys(store_prices.where(F.col("current_price").isNotNull()))
    w = Window.partitionBy("barcode", "store").orderBy("price_date")
    with_prev = rows.select(
        "barcode",
        "store",
        "price_date",
        "current_price",
        F.lag("price_date").over(w).alias("previous_date"),
        F.lag("current_price").over(w).alias("previous_price"),
    )
    changed = with_prev.where(F.col("previous_date").isNotNull() & (F.col("current_price") != F.col("previous_price")))
    pct = F.when(
        F.col("previous_price") != 0,
        (F.col("current_price") - F.col("previous_price")).cast("double") / F.col("previous_price").cast("double") * 100.0,
    )
    return changed.select(
        "barcode", "store", "price_date", "previous_date", "previous_price", "current_price", pct.alias("change_pct")
    )


def previous_lows(store_prices: DataFrame, days: int = 7) -> DataFrame:
    """Each price with the lowest one of the same product and store on the ``days`` calendar days before, NULL without any."""
    rows = collapse_price_keys(store_prices.where(F.col("current_price").isNotNull()))
    before = Window.partitionBy("barcode", "store").orderBy(F.unix_date("price_date")).rangeBetween(-days, -1)
    return rows.select("barcode", "store", "price_date", "current_price", F.min("current_price").over(before).alias("previous_low"))


def price_alerts(store_prices: DataFrame) -> DataFrame:
    """Days on which a product was cheaper in a store than at any time in the week before; an equal price is no alert."""
    return previous_lows(store_prices).where(F.col("current_price") < F.col("previous_low"))


PRICE_ALERTS_SQL = """
with kept as (
    select barcode, store, price_date, current_price from store_prices where current_price is not null
    qualify row_number() over (partition by barcode, store, price_date order by id) = 1
)
select a.barcode, a.store, a.price_date, a.current_price, min(b.current_price) as previous_low
from kept a join kept b
    on a.barcode = b.barcode and a.store = b.store and b.price_date between a.price_date - 7 and a.price_date - 1
group by all having a.current_price < min(b.current_price)
"""


def sale_periods(store_prices: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar days a product was on sale in a store."""
    rows = collapse_price_keys(store_prices).where(F.col("is_on_sale") == F.lit(True))
    w = Window.partitionBy("barcode", "store").orderBy("price_date")
    island = F.date_diff("price_date", F.lit("1970-01-01").cast("date")) - F.row_number().over(w)
    runs = rows.withColumn("_island", island).groupBy("barcode", "store", "_island").agg(
        F.min("price_date").alias("start_date"),
        F.max("price_date").alias("end_date"),
        F.min("sale_price").alias("min_sale_price"),
    )
    return runs.select(
        "barcode",
        "store",
        "start_date",
        "end_date",
        (F.date_diff("end_date", "start_date") + 1).cast("int").alias("days"),
        "min_sale_price",
    )


def price_volatility(store_prices: DataFrame) -> DataFrame:
    """Per (barcode, store): how steady its price is over the stored days.

    Over the days with a current price (one row per day, as in
    :func:`price_change_events`): number of days, first and last day, number
    of changes from one stored day to the next, lowest, highest and mean price,
    population standard deviation and its ratio to the mean (NULL for a zero
    mean).  The window is per (barcode, store), so it holds one series of at
    most one row per day; the rest is a plain aggregation.
    """
    rows = collapse_price_keys(store_prices.where(F.col("current_price").isNotNull()))
    w = Window.partitionBy("barcode", "store").orderBy("price_date")
    prev = F.lag("current_price").over(w)
    marked = rows.select(
        "barcode", "store", "price_date", "current_price",
        (prev.isNotNull() & (F.col("current_price") != prev)).alias("_changed"),
    )
    price = F.col("current_price").cast("double")
    agg = marked.groupBy("barcode", "store").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        F.count(F.when(F.col("_changed"), F.lit(1))).alias("changes"),
        F.min("current_price").alias("min_price"),
        F.max("current_price").alias("max_price"),
        F.avg(price).alias("mean_price"),
        F.stddev_pop(price).alias("stddev_price"),
    )
    cv = F.when(F.col("mean_price") != 0, F.col("stddev_price") / F.col("mean_price"))
    return agg.select(
        "barcode", "store", "days", "first_date", "last_date", "changes",
        "min_price", "max_price", "mean_price", "stddev_price", cv.alias("cv"),
    )


# DuckDB SQL stating the same results over the raw price history.
PRICE_CHANGE_EVENTS_SQL = """
WITH one AS (
  SELECT DISTINCT ON (barcode, store, price_date) barcode, store, price_date, current_price
  FROM store_prices WHERE current_price IS NOT NULL ORDER BY barcode, store, price_date, id),
prev AS (
  SELECT *, lag(price_date) OVER w AS previous_date, lag(current_price) OVER w AS previous_price
  FROM one WINDOW w AS (PARTITION BY barcode, store ORDER BY price_date))
SELECT barcode, store, price_date, previous_date, previous_price, current_price,
       CASE WHEN previous_price <> 0 THEN (current_price - previous_price)::DOUBLE / previous_price::DOUBLE * 100 END AS change_pct
FROM prev WHERE previous_date IS NOT NULL AND current_price <> previous_price
"""

SALE_PERIODS_SQL = """
WITH one AS (
  SELECT DISTINCT ON (barcode, store, price_date) barcode, store, price_date, is_on_sale, sale_price
  FROM store_prices ORDER BY barcode, store, price_date, id),
on_sale AS (
  SELECT *, price_date - CAST(row_number() OVER (PARTITION BY barcode, store ORDER BY price_date) AS INTEGER) AS grp
  FROM one WHERE is_on_sale)
SELECT barcode, store, min(price_date) AS start_date, max(price_date) AS end_date,
       CAST(max(price_date) - min(price_date) + 1 AS INTEGER) AS days, min(sale_price) AS min_sale_price
FROM on_sale GROUP BY barcode, store, grp
"""

PRICE_VOLATILITY_SQL = """
WITH one AS (
  SELECT DISTINCT ON (barcode, store, price_date) barcode, store, price_date, current_price
  FROM store_prices WHERE current_price IS NOT NULL ORDER BY barcode, store, price_date, id),
prev AS (
  SELECT *, lag(current_price) OVER (PARTITION BY barcode, store ORDER BY price_date) AS previous_price FROM one)
SELECT barcode, store, count(*) AS days, min(price_date) AS first_date, max(price_date) AS last_date,
       count(*) FILTER (WHERE previous_price IS NOT NULL AND current_price <> previous_price) AS changes,
       min(current_price) AS min_price, max(current_price) AS max_price,
       avg(current_price::DOUBLE) AS mean_price, stddev_pop(current_price::DOUBLE) AS stddev_price,
       CASE WHEN avg(current_price::DOUBLE) <> 0 THEN stddev_pop(current_price::DOUBLE) / avg(current_price::DOUBLE) END AS cv
FROM prev GROUP BY barcode, store
"""
