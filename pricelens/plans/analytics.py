"""Analyst queries: price comparisons, anomalies, approximate statistics, feed monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import aggregate, analytics, files, market
from pricelens.operators.observations import build_observations, service_observations
from pricelens.plans import params
from pricelens.sources.tables import Tables


def _today(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return service_observations(
        t.price_files, t.price_lines, params.as_of(spark), zero_sale_as_null=params.zero_sale_as_null(spark)
    )


def _all(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return build_observations(t.price_files, t.price_lines)


def _service_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate.service_price_rows(_today(spark, tables_dir), params.as_of(spark))


def shop_price_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.shop_price_spread(_today(spark, tables_dir))


def chain_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.chain_price_index(_service_rows(spark, tables_dir))


def basket_cost_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = _today(spark, tables_dir)
    rows = aggregate.service_price_rows(obs, params.as_of(spark))
    return analytics.basket_cost_by_store(obs, rows, params.BASKET_SIZE, exclude=params.IN_STORE_BARCODE)


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.price_outliers(_today(spark, tables_dir))


def lowest_30d_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.lowest_30d_audit(_today(spark, tables_dir), t.store_prices, params.as_of(spark))


def new_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.new_products(_today(spark, tables_dir), Tables(spark, tables_dir).master_products)


def compare_loose_goods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What fruit, bread and other goods under in-store codes cost in each chain today."""
    return market.compare_loose_goods(_today(spark, tables_dir))


def distinct_barcodes_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.distinct_barcodes_approx(_all(spark, tables_dir))


def price_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.price_quantiles_approx(_today(spark, tables_dir))


def frequent_barcodes_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.frequent_barcodes(_all(spark, tables_dir))


def header_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.header_layouts(Tables(spark, tables_dir).price_files)


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.late_files(Tables(spark, tables_dir).price_files)


def publication_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.publication_calendar(Tables(spark, tables_dir).price_files)


def log_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run summaries from file outcomes, appended to the warehouse run log and returned."""
    from pricelens.plans.warehouse import Warehouse

    summaries = files.run_summaries(Tables(spark, tables_dir).price_files)
    wh = Warehouse.for_job(spark, tables_dir, names=())
    summaries = wh.stage(summaries, "run_summaries")
    logged = summaries.select(
        "run_id", F.col("started_at").alias("run_at"), "stores", F.lit("summary").alias("triggered_by"), "status",
        F.lit(None).cast("string").alias("notes"), "files_processed", "errors", "duration_s",
    )
    wh.append(logged, "run_log")
    return summaries


def link_sku_barcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelens.operators.graph import link_sku_barcodes as _link

    t = Tables(spark, tables_dir)
    return _link(t.price_files, t.price_lines)


def category_from_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelens.operators.classify import category_from_name as _predict

    return _predict(_all(spark, tables_dir))
