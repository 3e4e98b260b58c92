"""The price history as periods of unchanged price, and how two versions of it differ."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.operators.common import as_date
from pricelens.operators.views import collapse_price_keys

PERIOD_VALUES = ["current_price", "regular_price", "sale_price", "is_on_sale"]
PERIOD_COLUMNS = ["barcode", "store", "valid_from", "valid_to", "days", *PERIOD_VALUES]
PRICE_KEYS = ["barcode", "store", "price_date"]


def single_days(store_prices: DataFrame) -> DataFrame:
    """Each stored day of the history as a period of its own."""
    rows = collapse_price_keys(store_prices.select("id", *PRICE_KEYS, *PERIOD_VALUES))
    day = F.col("price_date")
    return rows.select("barcode", "store", day.alias("valid_from"), day.alias("valid_to"), F.lit(1).cast("bigint").alias("days"), *PERIOD_VALUES)


def join_periods(pieces: DataFrame) -> DataFrame:
    """Neighbouring periods of a (barcode, store) made one where no price and no sale flag differs.

    Two NULLs are equal, and days without a row do not end a period.  The
    ``pieces`` must not overlap; single days and longer periods may be mixed.
    ``next_from`` is the first day of the period that follows, NULL for the
    last one.  A window holds the series of one product in one store.
    """
    series = Window.partitionBy("barcode", "store").orderBy("valid_from")
    values = F.struct(*PERIOD_VALUES)
    begins = (~values.eqNullSafe(F.lag(values).over(series))).cast("int")
    numbered = pieces.withColumn("begins", begins).withColumn("period", F.sum("begins").over(series))
    joined = numbered.groupBy("barcode", "store", "period").agg(
        F.min("valid_from").alias("valid_from"),
        F.max("valid_to").alias("valid_to"),
        F.sum("days").alias("days"),
        F.first(values).alias("values"),
    )
    return joined.select(*PERIOD_COLUMNS[:5], "values.*", F.lead("valid_from").over(series).alias("next_from"))


def price_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """What turns the price rows ``before`` into those ``after``: one row per key that is new, gone or different.

    ``action`` is 'insert', 'delete' or 'update'; the other columns are those
    of ``after``, all NULL for a deleted row.
    """
    values = F.struct(*[c for c in after.columns if c not in PRICE_KEYS])
    old, new = before.select(*PRICE_KEYS, values.alias("old")), after.select(*PRICE_KEYS, values.alias("new"))
    differing = old.join(new, PRICE_KEYS, "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    action = F.when(F.col("new").isNull(), "delete").when(F.col("old").isNull(), "insert").otherwise("update")
    return differing.select(*PRICE_KEYS, action.alias("action"), "new.*")


def audit_history(
    listed: DataFrame, store_prices: DataFrame, chains: list[str], start: dt.date | str, end: dt.date | str
) -> DataFrame:
    """Prices of ``chains`` from ``start`` to ``end`` on which the stored history and the price lists disagree.

    ``listed`` holds the prices that the lists give.  A key is 'missing' when
    only the lists have it, 'unsupported' when only the history has it, and
    'changed' when the current prices differ, a stored NULL included.
    """
    chosen = F.col("price_date").between(as_date(start), as_date(end)) & F.col("store").isin(*chains)
    columns = [*PRICE_KEYS, "current_price"]
    stored = collapse_price_keys(store_prices.where(chosen).select("id", *columns)).select(
        *PRICE_KEYS, F.col("current_price").alias("stored_price"), F.lit(True).alias("is_stored")
    )
    lists = listed.where(chosen).select(*PRICE_KEYS, F.col("current_price").alias("listed_price"), F.lit(True).alias("is_listed"))
    finding = (
        F.when(F.col("is_stored").isNull(), "missing")
        .when(F.col("is_listed").isNull(), "unsupported")
        .when(~F.col("stored_price").eqNullSafe(F.col("listed_price")), "changed")
    )
    compared = stored.join(lists, PRICE_KEYS, "full_outer").withColumn("finding", finding)
    return compared.where("finding is not null").select(*PRICE_KEYS, "finding", "stored_price", "listed_price")


# DuckDB SQL stating the periods over the raw price history.
PRICE_PERIODS_SQL = """
WITH one AS (
  SELECT DISTINCT ON (barcode, store, price_date) * FROM store_prices ORDER BY barcode, store, price_date, id),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w > 1
      AND current_price IS NOT DISTINCT FROM lag(current_price) OVER w
      AND regular_price IS NOT DISTINCT FROM lag(regular_price) OVER w
      AND sale_price IS NOT DISTINCT FROM lag(sale_price) OVER w
      AND is_on_sale IS NOT DISTINCT FROM lag(is_on_sale) OVER w THEN 0 ELSE 1 END AS begins
  FROM one WINDOW w AS (PARTITION BY barcode, store ORDER BY price_date)),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY barcode, store ORDER BY price_date) AS period FROM marked)
SELECT barcode, store, min(price_date) AS valid_from, max(price_date) AS valid_to, count(*) AS days,
       current_price, regular_price, sale_price, is_on_sale
FROM numbered GROUP BY barcode, store, period, current_price, regular_price, sale_price, is_on_sale
"""
