"""Queries and loads over saved JSON product-list responses (``api_batches``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import api_feed
from pricelens.plans import jobs, params
from pricelens.plans.warehouse import Warehouse
from pricelens.sources import api_json
from pricelens.sources.tables import Tables


def _parsed(api_batches: DataFrame, wh: Warehouse, run: jobs.Run | None = None) -> DataFrame:
    """The feed's product objects, parsed once; bodies that do not parse go to the warehouse's rejects."""
    parsed = wh.stage(api_json.read_api_objects(api_batches), "api_objects")
    errors = jobs.add_rejects(wh, api_json.api_rejects(parsed), run and run.run_id)
    if run:
        run.errors, run.files = errors, api_batches.count()
    return parsed.where(F.col("error").isNull())


def scan_api_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product object: batch, chain, 0-based position and its fields as text."""
    objects = _parsed(Tables(spark, tables_dir).api_batches, Warehouse.for_job(spark, tables_dir, names=()))
    return objects.select("batch_id", "chain_name", "position", "fields")


def ingest_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    objects = api_json.read_api_objects(Tables(spark, tables_dir).api_batches).where(F.col("error").isNull())
    return api_feed.ingest_totals(objects)


def load_api_feed(wh: Warehouse, api_batches: DataFrame, as_of: dt.date) -> DataFrame:
    """Load the feed: catalogue first, then shop-level prices; bodies that do not parse are rejected."""
    with jobs.logged_run(wh, ["api"], "feed") as run:
        objects = _parsed(api_batches, wh, run)
        jobs.upsert_catalogue(wh, api_feed.feed_products(objects), run.run_at)
        prices = wh.stage(api_feed.feed_prices(objects, as_of), "api_prices")
        jobs.upsert_history(wh, prices, run.run_at)
        wh.append(api_feed.ingest_totals(objects), "ingest_totals")
    return prices


def ingest_api_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_api_feed(Warehouse.for_job(spark, tables_dir), Tables(spark, tables_dir).api_batches, params.as_of(spark))
