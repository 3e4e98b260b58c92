"""Price analytics on top of observations and the price history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.operators.common import as_date, broadcast_if_bounded
from pricelens.operators.stats import exact_median
from pricelens.functions.prices import NUMBER_TYPE, pack_from_name
from pricelens.functions.text import cut_then_trim
from pricelens import profiles


def shop_price_spread(observations: DataFrame) -> DataFrame:
    """Per (barcode, chain) priced by two or more shops (files): spread between cheapest and dearest shop."""
    priced = observations.where(F.col("current_price").isNotNull())
    agg = priced.groupBy("barcode", "chain").agg(
        F.countDistinct("source_file").alias("shops"),
        F.min("current_price").alias("min_price"),
        F.max("current_price").alias("max_price"),
    )
    spread = F.when(
        F.col("min_price") != 0,
        (F.col("max_price") - F.col("min_price")).cast("double") / F.col("min_price").cast("double"),
    )
    return agg.where(F.col("shops") >= 2).select(
        "barcode", "chain", "shops", "min_price", "max_price", spread.alias("spread")
    )


def chain_price_index(price_rows: DataFrame) -> DataFrame:
    """Per chain: 100 x mean of (its price / median price across chains) over products sold by 2+ chains.

    The price rows are checkpointed: both the medians and the ratios read
    them, and they are computed once.
    """
    rows = (
        price_rows.select("barcode", F.col("store").alias("chain"), "current_price")
        .where(F.col("current_price").isNotNull())
        .checkpoint()
    )
    med = exact_median(rows, ["barcode"], "current_price", out="reference", result_type="decimal(20,6)")
    kept = med.where((F.col("n") >= 2) & (F.col("reference") != 0)).select("barcode", "reference")
    joined = rows.join(kept, "barcode")
    ratio = F.col("current_price").cast("double") / F.col("reference").cast("double")
    return joined.groupBy("chain").agg(
        F.count(F.lit(1)).alias("products"),
        (F.avg(ratio) * 100.0).alias("price_index"),
    )


def basket_cost_by_store(
    observations: DataFrame,
    price_rows: DataFrame,
    size: int = 25,
    exclude: str | None = None,
) -> DataFrame:
    """Cost of the ``size`` most observed products in each chain, and the chain ranking."""
    counted = observations.groupBy("barcode").agg(F.count(F.lit(1)).alias("n"))
    if exclude is not None:
        counted = counted.where(F.col("barcode") != F.lit(exclude))
    basket = counted.orderBy(F.desc("n"), F.asc("barcode")).limit(size).select("barcode")
    # read twice (the chain list and the basket join): stored once
    rows = price_rows.select("barcode", F.col("store").alias("chain"), "current_price").checkpoint()
    chains = rows.select("chain").distinct()
    # The basket has at most ``size`` rows, so broadcasting it is bounded.
    found = rows.join(F.broadcast(basket), "barcode").groupBy("chain").agg(
        F.count(F.lit(1)).alias("items_found"),
        F.sum("current_price").alias("basket_cost"),
    )
    per_chain = chains.join(found, "chain", "left").select(
        "chain",
        F.coalesce("items_found", F.lit(0)).cast("bigint").alias("items_found"),
        F.coalesce("basket_cost", F.lit(0)).cast("decimal(18,4)").alias("basket_cost"),
    ).withColumn("complete", F.col("items_found") == size)
    # one row per chain: the ranking window runs over a handful of rows
    rank = F.row_number().over(Window.orderBy(F.desc("complete"), F.asc("basket_cost"), F.asc("chain")))
    return per_chain.withColumn("rank", rank.cast("int"))


def price_outliers(observations: DataFrame, min_rows: int = 5, factor: int = 3) -> DataFrame:
    """Observations priced above ``factor`` x or below 1/``factor`` of the product's median price.

    The priced rows (five narrow columns) and the medians are checkpointed, so
    the observations are computed once and the size check on the medians
    reads the stored table instead of recomputing it.
    """
    priced = (
        observations.where(F.col("current_price").isNotNull())
        .select("file_id", "line_no", "barcode", "chain", "current_price")
        .checkpoint()
    )
    med = exact_median(priced, ["barcode"], "current_price", out="median_price")
    med = med.where(F.col("n") >= min_rows).select("barcode", "median_price").checkpoint()
    joined = priced.join(broadcast_if_bounded(med), "barcode")
    cur, m = F.col("current_price"), F.col("median_price")
    outlier = (cur > m * factor) | (cur < m / factor)
    ratio = F.when(m != 0, cur.cast("double") / m.cast("double"))
    return joined.where(outlier).select(
        "file_id", "line_no", "barcode", "chain", "current_price", "median_price", ratio.alias("ratio")
    )


def lowest_30d_audit(observations: DataFrame, store_prices: DataFrame, as_of: dt.date | str, days: int = 30) -> DataFrame:
    """Declared 30-day lows compared with the lowest stored price of the previous ``days`` days."""
    declared = (
        observations.where(F.col("lowest_30d_price").isNotNull())
        .groupBy("barcode", "chain")
        .agg(F.min("lowest_30d_price").alias("declared_low"))
    )
    end = as_date(as_of)
    history = (
        store_prices.where((F.col("price_date") >= F.date_sub(end, days)) & (F.col("price_date") <= F.date_sub(end, 1)))
        .groupBy("barcode", F.col("store").alias("chain"))
        .agg(
            F.min("current_price").alias("history_low"),
            F.countDistinct("price_date").alias("history_days"),
        )
        .where(F.col("history_low").isNotNull())
    )
    return declared.join(history, ["barcode", "chain"]).select(
        "barcode",
        "chain",
        "declared_low",
        "history_low",
        "history_days",
        (F.col("declared_low") > F.col("history_low")).alias("violation"),
    )


def new_products(observations: DataFrame, master_products: DataFrame) -> DataFrame:
    """Barcodes in today's lists that the catalogue lacks, with a name, their chains and row count."""
    known = master_products.select("barcode")
    unknown = observations.join(known, "barcode", "left_anti")
    agg = unknown.groupBy("barcode").agg(
        F.max(F.struct("source_file", "file_id", (-F.col("line_no")).alias("neg_line"), "name")).alias("first"),
        F.sort_array(F.collect_set("chain")).alias("chains"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select(
        "barcode",
        cut_then_trim(F.col("first.name"), profiles.NAME_MAX).alias("name"),
        "chains",
        "rows",
    )


def distinct_barcodes_approx(observations: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per (chain, day): estimated distinct barcodes (HyperLogLog++) and the exact row count."""
    return observations.groupBy("chain", "price_date").agg(
        F.approx_count_distinct("barcode", rsd).alias("approx_barcodes"),
        F.count(F.lit(1)).alias("rows"),
    )


def price_quantiles_approx(observations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category: approximate 10th, 50th and 90th percentile of current prices."""
    priced = observations.where(F.col("current_price").isNotNull())
    agg = priced.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("current_price", [0.1, 0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        "category",
        "n",
        F.col("q")[0].cast("decimal(18,4)").alias("p10"),
        F.col("q")[1].cast("decimal(18,4)").alias("p50"),
        F.col("q")[2].cast("decimal(18,4)").alias("p90"),
    )


def frequent_barcodes(observations: DataFrame, share: float = 0.01) -> DataFrame:
    """Barcodes holding at least ``share`` of all rows, with their counts.

    Counts are exact (a partial aggregation per barcode).  The per-barcode
    counts are checkpointed, so the lines are read once; the total is their
    sum, and only that single number comes back to the driver.
    """
    counts = observations.groupBy("barcode").agg(F.count(F.lit(1)).alias("est_rows")).checkpoint()
    total = counts.agg(F.sum("est_rows")).first()[0] or 0
    return counts.where(F.col("est_rows") >= F.lit(share * total))


def catalogue_packs(master_products: DataFrame) -> DataFrame:
    """Per catalogue product: name, category and pack ``struct(size, unit)``, where one is known.

    The catalogue's own ``quantity`` and ``unit`` win when both are set and the
    quantity is positive; otherwise the pack is read from the name.
    """
    stored = F.struct(F.col("quantity").cast(NUMBER_TYPE).alias("size"), F.col("unit").alias("unit"))
    pack = F.when(F.col("unit").isNotNull() & (F.col("quantity") > 0), stored).otherwise(pack_from_name("name"))
    return master_products.select("barcode", "name", "category", pack.alias("pack")).where(F.col("pack").isNotNull())


def unit_price_ranking(
    store_prices: DataFrame, master_products: DataFrame, as_of: dt.date | str, top: int = 10
) -> DataFrame:
    """Per (category, unit): the ``top`` offers on ``as_of`` with the lowest price per kg, litre or piece.

    An offer is one stored price row of a catalogued product with a known pack
    size and a positive current price (a zero price is a data error, not the
    cheapest offer).  The unit price is the current price over the pack size, rounded half
    up to six places; ties go to the smaller barcode, then store.  The
    ``row_number() <= top`` filter lets Spark keep only ``top`` rows per group
    in every task before the shuffle, so a category holding most offers never
    lands whole in one task.
    """
    today = store_prices.where((F.col("price_date") == as_date(as_of)) & (F.col("current_price") > 0)).select(
        "barcode", "store", "current_price"
    )
    offers = today.join(catalogue_packs(master_products), "barcode")
    size = F.col("pack.size")
    unit_price = F.round(F.col("current_price") / size, 6).cast("decimal(38,6)")
    offers = offers.select(
        "category",
        F.col("pack.unit").alias("unit"),
        "barcode",
        "name",
        "store",
        "current_price",
        size.alias("pack_size"),
        unit_price.alias("unit_price"),
    )
    order = Window.partitionBy("category", "unit").orderBy("unit_price", "barcode", "store")
    ranked = offers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(
        "category", "unit", F.col("rank").cast("int").alias("rank"), "barcode", "name", "store",
        "current_price", "pack_size", "unit_price",
    )


def promotion_depth(store_prices: DataFrame) -> DataFrame:
    """Per (store, day) of the price history: how much of the range is on sale, and how deep.

    ``sale_share`` is the share of priced rows flagged on sale.  The discount of
    a sale row is 1 - sale / regular, counted where both prices are known and
    the regular price is positive; ``mean_discount`` and ``max_discount`` are
    over those rows (NULL when there are none).  One partial aggregation per
    (store, day).
    """
    priced = store_prices.where(F.col("current_price").isNotNull())
    on_sale = F.coalesce(F.col("is_on_sale"), F.lit(False))
    discount = F.when(
        on_sale & F.col("sale_price").isNotNull() & (F.col("regular_price") > 0),
        F.lit(1.0) - F.col("sale_price").cast("double") / F.col("regular_price").cast("double"),
    )
    agg = priced.groupBy("store", "price_date").agg(
        F.count(F.lit(1)).alias("priced_rows"),
        F.count(F.when(on_sale, F.lit(1))).alias("sale_rows"),
        F.avg(discount).alias("mean_discount"),
        F.max(discount).alias("max_discount"),
    )
    return agg.select(
        "store",
        "price_date",
        "priced_rows",
        "sale_rows",
        (F.col("sale_rows") / F.col("priced_rows")).alias("sale_share"),
        "mean_discount",
        "max_discount",
    )


def cheapest_store_share(store_prices: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per store: how often it is the cheapest for products priced on ``as_of`` by two or more stores.

    A contested product is a barcode with a current price in at least two
    stores that day; its winner is the store with the lowest price (ties to
    the store that sorts first, as in the cheapest-store view).  ``offered`` is
    the number of contested products a store prices, ``wins`` how many it is
    cheapest for, ``win_rate`` = wins / offered and ``win_share`` its share of
    all contested products.  Per-barcode work is partial ``min``/count
    aggregates; the final window runs over one row per store.
    """
    today = store_prices.where((F.col("price_date") == as_date(as_of)) & F.col("current_price").isNotNull()).select(
        "barcode", "store", "current_price"
    )
    per_barcode = today.groupBy("barcode").agg(
        F.countDistinct("store").alias("stores"),
        F.min(F.struct("current_price", "store")).alias("best"),
    ).where(F.col("stores") >= 2)
    wins = per_barcode.groupBy(F.col("best.store").alias("store")).agg(F.count(F.lit(1)).alias("wins"))
    offered = (
        today.join(per_barcode.select("barcode"), "barcode", "left_semi")
        .groupBy("store")
        .agg(F.countDistinct("barcode").alias("offered"))
    )
    per_store = offered.join(wins, "store", "left").select(
        "store", "offered", F.coalesce("wins", F.lit(0)).cast("bigint").alias("wins")
    )
    # one row per store: the total of wins is the number of contested products
    total = F.sum("wins").over(Window.partitionBy())
    return per_store.select(
        "store",
        "offered",
        "wins",
        (F.col("wins") / F.col("offered")).alias("win_rate"),
        (F.col("wins") / total).alias("win_share"),
    )


# DuckDB SQL stating the same results over the raw tables; ``{as_of}`` and
# ``{top}`` are filled from the run parameters.  The pack read from a name is
# the first "<number> <unit>" (g, kg, ml, l, kom) other than 0, else a
# "<count>/1" piece count.  Unit prices are rounded half up in exact integer
# arithmetic: price has 4 decimals and size 6, so price / size in millionths
# is round(p * 10^8 / q) for the integers p = price * 10^4 and q = size * 10^6.
UNIT_PRICE_RANKING_SQL = r"""
WITH named AS (
  SELECT barcode, name, category, unit, quantity,
         regexp_extract(coalesce(name, ''), '(?i)(\d+(?:[.,]\d+)?)\s*(g|l|ml|kg|kom)\b', 1) AS v_text,
         lower(regexp_extract(coalesce(name, ''), '(?i)(\d+(?:[.,]\d+)?)\s*(g|l|ml|kg|kom)\b', 2)) AS v_unit,
         regexp_extract(coalesce(name, ''), '(\d+)/1\b', 1) AS n_text
  FROM master_products
), parsed AS (
  SELECT *, TRY_CAST(replace(v_text, ',', '.') AS DECIMAL(18,6)) AS v,
         TRY_CAST(n_text AS DECIMAL(18,6)) AS n
  FROM named
), packs AS (
  SELECT barcode, name, category,
    CASE WHEN unit IS NOT NULL AND quantity > 0 THEN CAST(quantity AS DECIMAL(18,6))
         WHEN v IS NOT NULL AND v <> 0 THEN CAST(CASE WHEN v_unit IN ('g', 'ml') THEN v * 0.001 ELSE v END AS DECIMAL(18,6))
         WHEN n IS NOT NULL THEN n END AS pack_size,
    CASE WHEN unit IS NOT NULL AND quantity > 0 THEN unit
         WHEN v IS NOT NULL AND v <> 0 THEN CASE WHEN v_unit IN ('g', 'kg') THEN 'kg' WHEN v_unit IN ('ml', 'l') THEN 'l' ELSE v_unit END
         WHEN n IS NOT NULL THEN 'kom' END AS unit
  FROM parsed
), ints AS (
  SELECT k.category, k.unit, p.barcode, k.name, p.store, p.current_price, k.pack_size,
         CAST(p.current_price * 10000 AS HUGEINT) AS pi, CAST(k.pack_size * 1000000 AS HUGEINT) AS qi
  FROM store_prices p JOIN packs k ON p.barcode = k.barcode
  WHERE p.price_date = DATE '{as_of}' AND p.current_price > 0 AND k.pack_size IS NOT NULL
), offers AS (
  SELECT *, (2 * pi * 100000000 + qi) // (2 * qi) AS micros FROM ints
)
SELECT * FROM (
  SELECT category, unit,
         CAST(row_number() OVER (PARTITION BY category, unit ORDER BY micros, barcode, store) AS INTEGER) AS rank,
         barcode, name, store, current_price, pack_size,
         CAST(micros AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS unit_price
  FROM offers
) WHERE rank <= {top}
"""

PROMOTION_DEPTH_SQL = """
SELECT store, price_date, count(*) AS priced_rows,
       count(*) FILTER (WHERE coalesce(is_on_sale, false)) AS sale_rows,
       count(*) FILTER (WHERE coalesce(is_on_sale, false)) / count(*) AS sale_share,
       avg(1 - CAST(sale_price AS DOUBLE) / CAST(regular_price AS DOUBLE))
         FILTER (WHERE coalesce(is_on_sale, false) AND sale_price IS NOT NULL AND regular_price > 0) AS mean_discount,
       max(1 - CAST(sale_price AS DOUBLE) / CAST(regular_price AS DOUBLE))
         FILTER (WHERE coalesce(is_on_sale, false) AND sale_price IS NOT NULL AND regular_price > 0) AS max_discount
FROM store_prices WHERE current_price IS NOT NULL
GROUP BY store, price_date
"""

CHEAPEST_STORE_SHARE_SQL = """
WITH today AS (
  SELECT barcode, store, current_price FROM store_prices
  WHERE price_date = DATE '{as_of}' AND current_price IS NOT NULL
), contested AS (
  SELECT barcode FROM today GROUP BY barcode HAVING count(DISTINCT store) >= 2
), winners AS (
  SELECT DISTINCT ON (barcode) barcode, store FROM today
  WHERE barcode IN (SELECT barcode FROM contested) ORDER BY barcode, current_price, store
), offered AS (
  SELECT store, count(DISTINCT barcode) AS offered FROM today
  WHERE barcode IN (SELECT barcode FROM contested) GROUP BY store
), wins AS (
  SELECT store, count(*) AS wins FROM winners GROUP BY store
)
SELECT o.store, o.offered, coalesce(w.wins, 0) AS wins,
       coalesce(w.wins, 0) / o.offered AS win_rate,
       coalesce(w.wins, 0) / (SELECT count(*) FROM contested) AS win_share
FROM offered o LEFT JOIN wins w ON o.store = w.store
"""
