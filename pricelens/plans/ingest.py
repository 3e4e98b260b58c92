"""Ingest jobs as ready-to-run queries over a tables folder.

Each function seeds a fresh warehouse (under the session's checkpoint folder)
from the folder's ``master_products`` and ``store_prices`` snapshots, runs the
job, and returns the rows the job loaded.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens import profiles
from pricelens.operators import tables
from pricelens.plans import jobs, params
from pricelens.plans.archive import load_archive_city, load_archive_store
from pricelens.plans.feeds import load_api_feed
from pricelens.plans.warehouse import Warehouse
from pricelens.sources.tables import Tables

logger = logging.getLogger(__name__)


def _warehouse(spark: SparkSession, tables_dir: str, *names: str) -> Warehouse:
    """The job's warehouse, holding the tables ``names`` (default: catalogue and price history)."""
    return Warehouse.for_job(spark, tables_dir, names or ("master_products", "store_prices"))


def ingest_price_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    wh = _warehouse(spark, tables_dir)
    return jobs.ingest_price_lines(wh, t.price_files, t.price_lines, params.as_of(spark)).select(*jobs.aggregate.INGEST_COLUMNS)


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the chains that have no price of the run date yet; with none pending nothing is written."""
    t = Tables(spark, tables_dir)
    as_of = params.as_of(spark)
    held = Warehouse.for_job(spark, tables_dir, names=())
    history = held.read("store_prices") if held.holds("store_prices") else t.store_prices
    if not jobs.pending_chains_list(history, as_of):
        return spark.createDataFrame([], jobs.aggregate_schema())
    return jobs.daily_refresh(_warehouse(spark, tables_dir), t.price_files, t.price_lines, as_of)


def upsert_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue after merging the day's product batch."""
    t = Tables(spark, tables_dir)
    wh = _warehouse(spark, tables_dir, "master_products")
    from pricelens.operators.mapping import file_layouts
    from pricelens.operators.observations import build_observations, select_service_files

    layouts = select_service_files(file_layouts(t.price_files), params.as_of(spark))
    obs = build_observations(t.price_files, t.price_lines, layouts, keep_raw=True)
    return jobs.upsert_catalogue(wh, jobs.product_batch(obs), jobs._run_time(None))


def upsert_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole price history after merging the day's aggregated prices."""
    t = Tables(spark, tables_dir)
    wh = _warehouse(spark, tables_dir)
    from pricelens.operators.aggregate import service_price_rows
    from pricelens.operators.observations import service_observations

    as_of = params.as_of(spark)
    run_at = jobs._run_time(None)
    obs = service_observations(t.price_files, t.price_lines, as_of, zero_sale_as_null=params.zero_sale_as_null(spark), keep_raw=True)
    jobs.upsert_catalogue(wh, jobs.product_batch(obs), run_at)  # prices refer to products
    batch = wh.stage(service_price_rows(obs, as_of), "price_rows")
    jobs.upsert_history(wh, batch, run_at)
    return tables.collapse_price_keys(wh.read("store_prices").select(*tables.PRICE_COLUMNS))


def expire_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _warehouse(spark, tables_dir, "store_prices")
    return jobs.expire_history(wh, params.as_of(spark)).select(*tables.PRICE_COLUMNS)


def delete_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove the configured barcodes from catalogue and history; returns the remaining prices."""
    wh = _warehouse(spark, tables_dir)
    prefix = params.get(spark, "delete_prefix", params.DELETE_PREFIX)
    gone = wh.read("master_products").where(F.col("barcode").startswith(prefix)).select("barcode")
    return jobs.delete_barcodes(wh, gone).select(*tables.PRICE_COLUMNS)


def backfill_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the price history for every day from the first landed day to the run date."""
    from pricelens.operators.aggregate import backfill_price_rows
    from pricelens.operators.mapping import file_layouts
    from pricelens.operators.observations import build_observations, daily_selections

    t = Tables(spark, tables_dir)
    wh = _warehouse(spark, tables_dir)
    start = params.date_param(spark, "history_start", params.HISTORY_START)
    with jobs.logged_run(wh, profiles.EXPECTED_CHAINS, "backfill") as run:
        layouts = wh.stage(file_layouts(t.price_files), "file_layouts")
        selections = wh.stage(daily_selections(layouts, start, params.as_of(spark)), "daily_selections")
        served = layouts.join(selections.select("file_id").distinct(), "file_id", "left_semi")
        obs = build_observations(t.price_files, t.price_lines, served, zero_sale_as_null=params.zero_sale_as_null(spark))
        rows = wh.stage(backfill_price_rows(obs, selections), "backfill_rows")
        jobs.upsert_history(wh, rows, run.run_at)
        run.files = served.count()
    return rows


def reload_failed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load again what died or partly failed runs left unfinished, from all lists landed since.

    Runs are taken from the given run log and from the one that the loads of
    this warehouse keep.  Each unfinished (day, chain) gets the prices the daily
    service would store for that day.  Nothing is expired, so days past the retention return too.
    """
    from pricelens.operators.aggregate import backfill_price_rows
    from pricelens.operators.mapping import file_layouts
    from pricelens.operators.observations import build_observations, daily_selections
    from pricelens.operators.views import runs_as_ended, unfinished_chains

    t = Tables(spark, tables_dir)
    held = Warehouse.for_job(spark, tables_dir, names=())
    log = t.run_log.unionByName(held.read_log("run_log", jobs.RUN_LOG_SCHEMA), allowMissingColumns=True)
    todo = unfinished_chains(runs_as_ended(log)).checkpoint()
    span = todo.agg(F.min("run_date"), F.max("run_date"), F.collect_set("chain")).first()
    if span[0] is None:
        return spark.createDataFrame([], jobs.aggregate_schema())
    wh = _warehouse(spark, tables_dir)
    with jobs.logged_run(wh, span[2], "reload") as run:
        layouts = wh.stage(file_layouts(t.price_files), "file_layouts")
        selections = daily_selections(layouts, span[0], span[1], landed_since=True)
        wanted = layouts.select("file_id", "chain").join(selections, "file_id").join(todo, ["run_date", "chain"], "left_semi")
        selections = wh.stage(wanted.select("run_date", "file_id"), "reload_selections")
        served = layouts.join(selections.select("file_id").distinct(), "file_id", "left_semi")
        obs = build_observations(t.price_files, t.price_lines, served, keep_raw=True, zero_sale_as_null=params.zero_sale_as_null(spark))
        obs = wh.stage(obs, "observations")
        known = wh.read("master_products").select("barcode")
        jobs.upsert_catalogue(wh, jobs.product_batch(obs).join(known, "barcode", "left_anti"), run.run_at)
        rows = wh.stage(backfill_price_rows(obs, selections), "price_rows")
        jobs.upsert_history(wh, rows, run.run_at)
        run.files, run.errors = served.count(), served.where(F.col("pos.barcode").isNull()).count()
    return rows


def row_level_rows(observations: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """(price rows, product rows) of the row-level load: no aggregation, the last row per key wins.

    The last row is the greatest source_file, then line_no, then file_id; rows
    with NULL prices are kept and any sale price, 0 included, marks a sale.
    """
    from pricelens import profiles
    from pricelens.functions.text import cut_then_trim, unicode_trim
    from pricelens.operators.common import as_date

    order = ["source_file", "line_no", "file_id"]
    rows = observations.withColumn("row_sale", F.col("sale_price").isNotNull())
    prices = rows.groupBy("barcode", F.col("chain").alias("store")).agg(
        F.max(F.struct(*order, "current_price", "regular_price", "sale_price", "row_sale")).alias("w")
    ).select(
        "barcode",
        "store",
        as_date(as_of).alias("price_date"),
        F.col("w.current_price").alias("current_price"),
        F.col("w.regular_price").alias("regular_price"),
        F.col("w.sale_price").alias("sale_price"),
        F.col("w.row_sale").alias("is_on_sale"),
    )
    products = rows.groupBy("barcode").agg(
        F.max(F.struct(*order, "raw_name", "brand", "category", "unit")).alias("w")
    ).select(
        "barcode",
        F.substring(unicode_trim(F.coalesce(F.col("w.raw_name"), F.lit(""))), 1, profiles.NAME_MAX).alias("name"),
        F.col("w.brand").alias("brand"),
        F.col("w.category").alias("category"),
        F.col("w.unit").alias("unit"),
    )
    return prices, products


def ingest_row_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-level load of each chain's lists of the run date (no aggregation); a dry run writes nothing.

    With ``pricelens.dry_run=true`` nothing is written, and the first rows of
    each list are returned instead, beside the profile of their chain's feed.
    """
    from pricelens.operators.common import as_date
    from pricelens.operators.mapping import file_layouts
    from pricelens.operators.observations import build_observations

    t = Tables(spark, tables_dir)
    as_of = params.as_of(spark)
    if params.flag(spark, "dry_run"):
        profile, preview = row_level_dry_run(spark, tables_dir)
        return profile.join(preview.join(t.price_files.select("file_id", "chain"), "file_id"), "chain", "left")
    layouts = file_layouts(t.price_files).where(F.col("day") == as_date(as_of))
    wh = _warehouse(spark, tables_dir)
    with jobs.logged_run(wh, profiles.EXPECTED_CHAINS, "row level") as run:
        obs = wh.stage(build_observations(t.price_files, t.price_lines, layouts, keep_raw=True), "row_level_observations")
        prices, products = row_level_rows(obs, as_of)
        jobs.upsert_catalogue(wh, products, run.run_at)
        prices = wh.stage(prices, "row_level_prices")
        jobs.upsert_history(wh, prices, run.run_at)
        run.files = layouts.count()
    return prices


def load_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole nightly load: price lists, archive dump by city and by store, JSON feed, in this order.

    All go into one catalogue and one price history; of two loads that price
    the same product in the same store, the later one counts.  Every load has
    its own rows in the run log.  One that fails is left there as started, and
    the others still run.  Returns all prices then stored for the run date.
    """
    t, as_of = Tables(spark, tables_dir), params.as_of(spark)
    wh = _warehouse(spark, tables_dir)
    dump = t.archive_products, t.archive_shops, t.archive_prices
    loads = (
        lambda: jobs.ingest_price_lines(wh, t.price_files, t.price_lines, as_of),
        lambda: load_archive_city(wh, dump, as_of),
        lambda: load_archive_store(wh, dump, as_of),
        lambda: load_api_feed(wh, t.api_batches, as_of),
    )
    for load in loads:
        try:
            load()
        except Exception:
            logger.exception("a load failed; the run log shows it as started")
    jobs.expire_history(wh, as_of)
    stored = wh.read("store_prices").where(F.col("price_date") == F.lit(as_of)).select(*tables.PRICE_COLUMNS)
    return wh.stage(tables.collapse_price_keys(stored).select(*jobs.aggregate.INGEST_COLUMNS), "prices_of_the_day")


def row_level_dry_run(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """What a dry run of the row-level load shows: the feed profile and the first rows of each list."""
    from pricelens.operators import lines
    from pricelens.operators.common import as_date
    from pricelens.operators.mapping import file_layouts
    from pricelens.operators.observations import build_observations

    t = Tables(spark, tables_dir)
    layouts = file_layouts(t.price_files).where(F.col("day") == as_date(params.as_of(spark)))
    files = t.price_files.join(layouts.select("file_id"), "file_id", "left_semi")
    return lines.feed_profile(files, t.price_lines), lines.preview_rows(build_observations(t.price_files, t.price_lines, layouts))
