"""Aggregations and de-duplication over observations.

Every "keep one row per key" rule is an aggregate of ``max``/``min`` over a
struct whose leading fields are the ordering keys.  Unlike a ``row_number``
window this aggregates partially on the map side, so a barcode that carries a
large share of all lines (in-store codes for weighed goods) never has to be
sorted inside one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.prices import PRICE_TYPE, round_cents
from pricelens.operators.common import as_date, broadcast_if_bounded

STATS_COLUMNS = [
    "barcode",
    "store",
    "price_date",
    "min_price",
    "max_price",
    "current_price",
    "regular_price",
    "sale_price",
    "is_on_sale",
    "locations_count",
]

INGEST_COLUMNS = [
    "barcode",
    "store",
    "price_date",
    "current_price",
    "regular_price",
    "sale_price",
    "is_on_sale",
    "min_price",
    "max_price",
    "locations_count",
]


def _stats_aggs():
    return [
        F.min("current_price").alias("min_price"),
        F.max("current_price").alias("max_price"),
        F.avg("current_price").alias("mean_price"),
        F.min("regular_price").alias("regular_price"),
        F.min("sale_price").alias("sale_price"),
        F.bool_or("is_on_sale").alias("is_on_sale"),
        F.count(F.lit(1)).alias("locations_count"),
    ]


def _finish_stats(df: DataFrame, stored: bool = True) -> DataFrame:
    """The mean in whole cents; rows to be ``stored`` have all prices so."""
    price = lambda name: (round_cents(name) if stored else F.col(name)).alias(name)
    return df.select(
        "barcode",
        "store",
        "price_date",
        price("min_price"),
        price("max_price"),
        round_cents("mean_price").alias("current_price"),
        price("regular_price"),
        price("sale_price"),
        F.coalesce("is_on_sale", F.lit(False)).alias("is_on_sale"),
        F.col("locations_count").cast("bigint").alias("locations_count"),
    )


def daily_price_stats(observations: DataFrame) -> DataFrame:
    """Per (barcode, chain, day): min, max and mean current price over the chain's shops,
    lowest regular and sale price, any-on-sale and the row count.

    Rows without a current price are left out; repeated lines count again.
    The mean is unweighted and rounded half up to cents.
    """
    priced = observations.where(F.col("current_price").isNotNull())
    agg = priced.groupBy("barcode", F.col("chain").alias("store"), "price_date").agg(*_stats_aggs())
    return _finish_stats(agg, stored=False).select(*STATS_COLUMNS)


def service_price_rows(observations: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The daily service's price rows: :func:`daily_price_stats` per (barcode, chain), stamped ``as_of``."""
    priced = observations.where(F.col("current_price").isNotNull())
    agg = priced.groupBy("barcode", F.col("chain").alias("store")).agg(*_stats_aggs())
    agg = agg.withColumn("price_date", as_date(as_of))
    return _finish_stats(agg).select(*INGEST_COLUMNS)


def backfill_price_rows(observations: DataFrame, selections: DataFrame) -> DataFrame:
    """Service price rows for many run days at once.

    ``selections`` (run_date, file_id) says which files each day loads; each
    observation joins the (at most look-back + 1) days its file serves.
    """
    priced = observations.where(F.col("current_price").isNotNull())
    joined = priced.join(broadcast_if_bounded(selections), "file_id")
    agg = joined.groupBy("barcode", F.col("chain").alias("store"), F.col("run_date").alias("price_date")).agg(*_stats_aggs())
    return _finish_stats(agg).select(*INGEST_COLUMNS)


def literal_price_stats(observations: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per-file statistics where, per (barcode, chain), the last file by name wins.

    This is the single-shop result of aggregating each file on its own and
    letting later files overwrite earlier ones.
    """
    priced = observations.where(F.col("current_price").isNotNull())
    per_file = priced.groupBy("barcode", "chain", "source_file", "file_id").agg(*_stats_aggs())
    stat_cols = ["min_price", "max_price", "mean_price", "regular_price", "sale_price", "is_on_sale", "locations_count"]
    last = per_file.groupBy("barcode", "chain").agg(
        F.max(F.struct("source_file", "file_id", *stat_cols)).alias("w")
    )
    out = last.select(
        "barcode",
        F.col("chain").alias("store"),
        as_date(as_of).alias("price_date"),
        *[F.col(f"w.{c}").alias(c) for c in stat_cols],
    )
    return _finish_stats(out).select(*STATS_COLUMNS)


def keep_first_per_barcode(observations: DataFrame, columns: list[str]) -> DataFrame:
    """One row per barcode: greatest source_file, then greatest file_id, then lowest line_no."""
    carried = [c for c in columns if c not in ("barcode", "source_file", "file_id", "line_no")]
    picked = observations.groupBy("barcode").agg(
        F.max(
            F.struct(
                F.col("source_file").alias("source_file"),
                F.col("file_id").alias("file_id"),
                (-F.col("line_no")).alias("neg_line"),
                F.col("line_no").alias("line_no"),
                *[F.col(c).alias(c) for c in carried],
            )
        ).alias("w")
    )
    return picked.select("barcode", *[F.col(f"w.{c}").alias(c) for c in columns if c != "barcode"])


def dedup_keep_first(observations: DataFrame) -> DataFrame:
    """Per barcode, the first line of the last file by name."""
    cols = ["barcode", "file_id", "line_no", "source_file", "name", "brand", "category", "current_price"]
    return keep_first_per_barcode(observations, cols).select(*cols)


def dedup_keep_last(observations: DataFrame) -> DataFrame:
    """Per (barcode, chain, day), the last line of the last file by name."""
    picked = observations.groupBy("barcode", F.col("chain").alias("store"), "price_date").agg(
        F.max(
            F.struct("source_file", "file_id", "line_no", "current_price", "regular_price", "sale_price")
        ).alias("w")
    )
    return picked.select(
        "barcode",
        "store",
        "price_date",
        F.col("w.file_id").alias("file_id"),
        F.col("w.line_no").alias("line_no"),
        F.col("w.current_price").cast(PRICE_TYPE).alias("current_price"),
        F.col("w.regular_price").cast(PRICE_TYPE).alias("regular_price"),
        F.col("w.sale_price").cast(PRICE_TYPE).alias("sale_price"),
    )
