"""Queries over the split price feed (``price_files`` + ``price_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import text
from pricelens.operators import aggregate, lines, mapping
from pricelens.operators.observations import (
    OBSERVATION_COLUMNS,
    build_observations as _build_observations,
    pick_latest_publication as _pick_latest_publication,
    service_observations,
)
from pricelens.plans import params
from pricelens.sources.tables import Tables


def _feed(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    return t.price_files, t.price_lines


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All observations of the feed (no write)."""
    return _build_observations(*_feed(spark, tables_dir)).select(*OBSERVATION_COLUMNS)


def build_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations of every landed line, written as the ``observations`` table and read back."""
    from pricelens.plans.warehouse import Warehouse

    wh = Warehouse.for_job(spark, tables_dir, names=())
    wh.write_observations(observations(spark, tables_dir))
    return wh.read("observations").select(*OBSERVATION_COLUMNS)


def map_columns_fuzzy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mapping.map_columns_fuzzy(Tables(spark, tables_dir).price_files)


def map_columns_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mapping.map_columns_exact(Tables(spark, tables_dir).price_files)


def coalesce_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.coalesce_aliases(*_feed(spark, tables_dir))


def clean_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.clean_price_lines(*_feed(spark, tables_dir))


def effective_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.effective_price_lines(*_feed(spark, tables_dir))


def sale_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.sale_flag_lines(*_feed(spark, tables_dir))


def clean_barcode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and cleaned barcodes of price lines (by file format) and of archive products."""
    t = Tables(spark, tables_dir)
    feed = lines.barcode_lines(t.price_files, t.price_lines).select(
        F.col("file_format").alias("source"),
        "chain",
        "file_id",
        F.col("line_no").cast("bigint").alias("line_no"),
        "raw",
        "barcode",
    )
    archive = t.archive_products.select(
        F.lit("archive").alias("source"),
        "chain",
        F.lit(None).cast("bigint").alias("file_id"),
        F.col("line_no").cast("bigint").alias("line_no"),
        F.col("barcode").alias("raw"),
        text.clean_barcode_archive("barcode").alias("barcode"),
    )
    return feed.unionByName(archive)


def filter_valid_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.filter_valid_keys(*_feed(spark, tables_dir))


def filter_priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.filter_priced(_build_observations(*_feed(spark, tables_dir)))


def feed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.feed_profile(*_feed(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.preview_rows(_build_observations(*_feed(spark, tables_dir)))


def location_from_filename(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = Tables(spark, tables_dir).price_files.select("file_name").distinct()
    return files.select("file_name", text.location_from_filename("file_name").alias("location"))


def project_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.project_products(_build_observations(*_feed(spark, tables_dir), keep_raw=True))


def project_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.project_prices(_build_observations(*_feed(spark, tables_dir)), params.as_of(spark))


def daily_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate.daily_price_stats(_build_observations(*_feed(spark, tables_dir)))


def literal_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    as_of = params.as_of(spark)
    obs = service_observations(*_feed(spark, tables_dir), as_of)
    return aggregate.literal_price_stats(obs, as_of)


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate.dedup_keep_first(_build_observations(*_feed(spark, tables_dir)))


def dedup_keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate.dedup_keep_last(_build_observations(*_feed(spark, tables_dir)))


def pick_latest_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pick_latest_publication(Tables(spark, tables_dir).price_files, params.as_of(spark))
