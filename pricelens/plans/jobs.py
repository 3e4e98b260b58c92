"""Write-side jobs: daily ingest, refresh, backfill, catalogue and history maintenance.

A job computes its batch lazily, materialises it once in the warehouse (so
later steps and retries never recompute the scan), then applies the steps in
the order the tables need: catalogue first, then prices, retention, rejects
and the run log.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens import profiles
from pricelens.functions.text import cut_then_trim
from pricelens.operators import aggregate, tables
from pricelens.operators.common import as_date
from pricelens.operators.mapping import file_layouts
from pricelens.operators.observations import build_observations, select_service_files
from pricelens.plans import params
from pricelens.plans.warehouse import Warehouse

REJECT_SCHEMA = "run_id string, path string, member string, reason string"
RUN_LOG_SCHEMA = (
    "run_id string, run_at timestamp, stores array<string>, triggered_by string, status string, "
    "notes string, files_processed bigint, errors bigint, duration_s bigint"
)


def product_batch(observations_raw: DataFrame) -> DataFrame:
    """Per barcode, the first line of the last file by name, shaped for the catalogue."""
    picked = observations_raw.groupBy("barcode").agg(
        F.max(
            F.struct(
                "source_file",
                "file_id",
                (-F.col("line_no")).alias("neg_line"),
                "raw_name",
                "raw_brand",
                "raw_category",
                "raw_unit",
            )
        ).alias("w")
    )
    return picked.select(
        "barcode",
        cut_then_trim(F.coalesce(F.col("w.raw_name"), F.lit("")), profiles.NAME_MAX).alias("name"),
        cut_then_trim(F.col("w.raw_brand"), profiles.BRAND_MAX).alias("brand"),
        cut_then_trim(F.col("w.raw_category"), profiles.CATEGORY_MAX).alias("category"),
        cut_then_trim(F.col("w.raw_unit"), profiles.UNIT_MAX).alias("unit"),
    )


def upsert_catalogue(wh: Warehouse, batch: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Merge a product batch into the warehouse catalogue, written as a new version."""
    nxt = tables.merge_products(wh.read("master_products"), batch, run_at)
    return wh.write_version(nxt, "master_products")


def upsert_history(wh: Warehouse, batch: DataFrame, run_at: dt.datetime, withdrawn: DataFrame | None = None) -> None:
    """Merge price rows into the history, rewriting only the days the batch touches.

    ``withdrawn`` (barcode, store, price_date) names rows to remove in the same step.
    """
    touched = batch.select("price_date") if withdrawn is None else batch.select("price_date").union(withdrawn.select("price_date"))
    days = [r[0] for r in touched.distinct().collect()]
    if not days:
        return
    history = wh.read("store_prices")
    stored = history.where(F.col("price_date").isin(*days))
    if withdrawn is not None:
        stored = stored.join(withdrawn, ["barcode", "store", "price_date"], "left_anti")
    merged = tables.merge_prices(stored, batch, run_at)
    staged = wh.stage(merged.select(*tables.PRICE_COLUMNS), "store_prices_days")
    wh.overwrite_days(staged)
    if withdrawn is not None:
        held = {r[0] for r in staged.select("price_date").distinct().collect()}
        wh.clear_days([day for day in days if day not in held])


def expire_history(wh: Warehouse, as_of: dt.date, keep_days: int = profiles.RETENTION_DAYS) -> DataFrame:
    """Apply retention: the days that fell out of the window are cleared, the others are left as they are.

    Finding them reads only the partition column.
    """
    current = wh.read("store_prices")
    gone = current.where(F.col("price_date") < F.date_sub(as_date(as_of), keep_days)).select("price_date").distinct()
    wh.clear_days([r[0] for r in gone.collect()])
    return wh.read("store_prices")


def delete_barcodes(wh: Warehouse, barcodes: DataFrame) -> DataFrame:
    """Remove barcodes from the catalogue and the history.

    Only the history days holding one of the barcodes are rewritten.
    """
    gone = wh.stage(barcodes.select(F.col(barcodes.columns[0]).alias("barcode")).distinct(), "deleted_barcodes")
    products, _ = tables.delete_products(wh.read("master_products"), wh.read("store_prices"), gone)
    wh.write_version(products, "master_products")
    history = wh.read("store_prices")
    days = [r[0] for r in history.join(gone, "barcode", "left_semi").select("price_date").distinct().collect()]
    if not days:
        return history
    affected = history.where(F.col("price_date").isin(*days))
    remaining = wh.stage(affected.join(gone, "barcode", "left_anti"), "store_prices_remaining")
    wh.overwrite_days(remaining.select(*history.columns))
    held = {r[0] for r in remaining.select("price_date").distinct().collect()}
    wh.clear_days([day for day in days if day not in held])
    return wh.read("store_prices")


def log_run(
    wh: Warehouse,
    run_id: str,
    run_at: dt.datetime,
    stores: list[str],
    triggered_by: str,
    status: str,
    files_processed: int | None,
    errors: int | None,
    duration_s: int | None,
    notes: str | None = None,
) -> None:
    row = [(run_id, run_at, sorted(stores), triggered_by, status, notes, files_processed, errors, duration_s)]
    wh.append(wh.spark.createDataFrame(row, RUN_LOG_SCHEMA), "run_log")


@dataclass
class Run:
    """One load as the run log tells it; the load fills in what it found."""

    run_id: str
    run_at: dt.datetime
    stores: list[str]
    files: int = 0
    errors: int = 0


@contextmanager
def logged_run(wh: Warehouse, stores: list[str], triggered_by: str, run_at: dt.datetime | None = None) -> Iterator[Run]:
    """Log a load when it starts and, with the same run_id, when it ends.

    A load that dies leaves only its 'started' row, which names the ``stores``
    that it was to load.
    """
    started, run = time.time(), Run(uuid.uuid4().hex, _run_time(run_at), stores)
    log_run(wh, run.run_id, run.run_at, stores, triggered_by, "started", None, None, None)
    yield run
    status = "partial" if run.errors else "done"
    log_run(wh, run.run_id, run.run_at, run.stores, triggered_by, status, run.files, run.errors, int(time.time() - started))


def add_rejects(wh: Warehouse, rejects: DataFrame, run_id: str | None = None) -> int:
    """Append (path, member, reason) rows to the rejects table under ``run_id``; returns how many."""
    staged = wh.stage(rejects.select(F.lit(run_id).cast("string").alias("run_id"), "path", "member", "reason"), "rejects_run")
    wh.append(staged, "rejects")
    return staged.count()


def ingest_observations(
    wh: Warehouse,
    observations_raw: DataFrame,
    files: DataFrame,
    as_of: dt.date,
    run: Run,
    store: str | None = None,
    expire: bool = True,
    extra_rejects: DataFrame | None = None,
) -> DataFrame:
    """Load one day's observations: catalogue, aggregated prices, retention, rejects.

    ``files`` lists the price lists of the run (``file_id``, ``chain``,
    ``path``, ``member``, ``has_barcode``); files without a barcode column
    become rejects.  Prices are stored under ``store`` when given, else under
    the chain code.  Returns the price rows written for ``as_of``.
    """
    obs = wh.stage(observations_raw, "observations")
    upsert_catalogue(wh, product_batch(obs), run.run_at)
    if store is not None:
        obs = obs.withColumn("chain", F.lit(store))
    prices = wh.stage(aggregate.service_price_rows(obs, as_of), "price_rows")
    upsert_history(wh, prices, run.run_at)
    if expire:
        expire_history(wh, as_of)
    rejects = files.where(~F.col("has_barcode")).select("path", "member", F.lit("no_barcode_column").alias("reason"))
    run.errors = add_rejects(wh, rejects.unionByName(extra_rejects) if extra_rejects is not None else rejects, run.run_id)
    stats = files.agg(F.count(F.lit(1)).alias("n"), F.collect_set("chain").alias("chains")).first()
    run.files = stats["n"]
    if store is None:
        run.stores = list(stats["chains"])
    return prices


def _run_time(run_at: dt.datetime | None) -> dt.datetime:
    return run_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def ingest_price_lines(
    wh: Warehouse,
    price_files: DataFrame,
    price_lines: DataFrame,
    as_of: dt.date,
    chains: list[str] | None = None,
    run_at: dt.datetime | None = None,
    triggered_by: str = "schedule",
) -> DataFrame:
    """The daily service over split price lines: newest files per chain -> catalogue and price history."""
    with logged_run(wh, chains or profiles.EXPECTED_CHAINS, triggered_by, run_at) as run:
        layouts = wh.stage(select_service_files(file_layouts(price_files), as_of, chains=chains), "selected_files")
        obs = build_observations(price_files, price_lines, layouts, keep_raw=True, zero_sale_as_null=params.zero_sale_as_null(wh.spark))
        files = layouts.join(price_files.select("file_id", "path"), "file_id").select(
            "file_id", "chain", "path", F.lit(None).cast("string").alias("member"), F.col("pos.barcode").isNotNull().alias("has_barcode")
        )
        return ingest_observations(wh, obs, files, as_of, run)


def pending_chains_list(store_prices: DataFrame, as_of: dt.date, chains: list[str] | None = None) -> list[str]:
    """Expected chain codes with no stored price row on ``as_of`` (a handful of names)."""
    chains = profiles.EXPECTED_CHAINS if chains is None else chains
    done = {
        r[0]
        for r in store_prices.where((F.col("price_date") == as_date(as_of)) & F.col("store").isin(*chains))
        .select("store")
        .distinct()
        .collect()
    }
    return [c for c in chains if c not in done]


def daily_refresh(
    wh: Warehouse,
    price_files: DataFrame,
    price_lines: DataFrame,
    as_of: dt.date,
    run_at: dt.datetime | None = None,
) -> DataFrame:
    """Scheduled entry point: ingest only the chains that have not reported for ``as_of``."""
    pending = pending_chains_list(wh.read("store_prices"), as_of)
    if not pending:
        return wh.spark.createDataFrame([], aggregate_schema())
    return ingest_price_lines(wh, price_files, price_lines, as_of, chains=pending, run_at=run_at)


def aggregate_schema() -> str:
    return (
        "barcode string, store string, price_date date, current_price decimal(18,4), "
        "regular_price decimal(18,4), sale_price decimal(18,4), is_on_sale boolean, "
        "min_price decimal(18,4), max_price decimal(18,4), locations_count bigint"
    )
