"""Upkeep of the price history: keep it past its retention, take back a bad run, check it against the lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens import profiles
from pricelens.operators import periods
from pricelens.operators.aggregate import backfill_price_rows
from pricelens.operators.mapping import file_layouts
from pricelens.operators.observations import build_observations, daily_selections
from pricelens.plans import jobs, params
from pricelens.plans.warehouse import Warehouse
from pricelens.sources.tables import Tables

_PERIODS = (
    "barcode string, store string, valid_from date, valid_to date, days bigint, "
    "current_price decimal(18,4), regular_price decimal(18,4), sale_price decimal(18,4), is_on_sale boolean, "
)


def keep_periods(wh: Warehouse, as_of: dt.date, keep_days: int = profiles.RETENTION_DAYS) -> DataFrame:
    """Add the days about to expire to the stored periods; returns all periods, those of the kept days included.

    Two tables hold the periods of expired days.  ``ended_periods`` has those
    that other prices followed; they never change again and are partitioned by
    ``price_date``, the day on which the next period began, so each run writes
    new days only.  ``running_periods`` has the latest one of each product and
    store, and in ``settled_before`` the day up to which the history was added.
    A run that dies in between writes the same days again the next time.

    Days still within the retention are read from the history itself, so late
    corrections of them count.  A day that is loaded again after it expired
    keeps the prices recorded first.
    """
    running = wh.read("running_periods") if wh.holds("running_periods") else wh.spark.createDataFrame([], _PERIODS + "settled_before date")
    settled = running.agg(F.max("settled_before")).first()[0]
    edge = max(filter(None, [settled, as_of - dt.timedelta(days=keep_days)]))
    history = wh.read("store_prices")
    running = running.drop("settled_before")
    if settled != edge:
        new = history.where(F.col("price_date") < F.lit(edge))
        if settled is not None:
            new = new.where(F.col("price_date") >= F.lit(settled))
        joined = wh.stage(periods.join_periods(running.unionByName(periods.single_days(new))), "settled_periods")
        wh.overwrite_days(joined.where("next_from is not null").withColumnRenamed("next_from", "price_date"), "ended_periods")
        latest = joined.where("next_from is null").drop("next_from")
        running = wh.write_version(latest.withColumn("settled_before", F.lit(edge)), "running_periods").drop("settled_before")
    ended = wh.read_log("ended_periods", _PERIODS + "price_date date").where(F.col("price_date") < F.lit(edge))
    kept = periods.single_days(history.where(F.col("price_date") >= F.lit(edge)))
    return ended.select(*periods.PERIOD_COLUMNS).unionByName(
        periods.join_periods(running.unionByName(kept)).select(*periods.PERIOD_COLUMNS)
    )


def preserve_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All prices ever stored, as periods of unchanged price; expired days then leave the daily history."""
    wh, as_of = Warehouse.for_job(spark, tables_dir, names=("store_prices",)), params.as_of(spark)
    kept = wh.stage(keep_periods(wh, as_of), "price_periods")
    jobs.expire_history(wh, as_of)
    return kept


def undo_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take back the lists that one ingest run fetched: the changes made to the price history.

    The run is named in ``pricelens.bad_run``; by default it is the one that
    fetched the most lists.  The history gets the prices that the daily service
    would have stored had those lists never landed.  Only the days and chains
    that used one of them are computed again, and only days with changes are
    written.  The lists stay in ``price_files``: remove them before the next load.
    """
    t, wh = Tables(spark, tables_dir), Warehouse.for_job(spark, tables_dir)
    fetched = t.price_files.where("run_id is not null")
    most = fetched.groupBy("run_id").count().orderBy(F.desc("count"), "run_id").first()
    bad_run = params.get(spark, "bad_run", most["run_id"] if most else "")
    withdrawn = fetched.where(F.col("run_id") == bad_run).select("file_id")
    span = params.date_param(spark, "history_start", params.HISTORY_START), params.as_of(spark)

    layouts = wh.stage(file_layouts(t.price_files), "file_layouts")
    chains = layouts.select("file_id", "chain")
    used = wh.stage(daily_selections(layouts, *span).join(chains, "file_id"), "selections")
    touched = used.join(withdrawn, "file_id", "left_semi").select("run_date", "chain").distinct()
    instead = daily_selections(layouts.join(withdrawn, "file_id", "left_anti"), *span).join(chains, "file_id")
    before, after = [
        wh.stage(s.join(touched, ["run_date", "chain"], "left_semi").select("run_date", "file_id"), "touched_selections") for s in (used, instead)
    ]
    served = layouts.join(before.union(after).select("file_id").distinct(), "file_id", "left_semi")
    lines = build_observations(t.price_files, t.price_lines, served, zero_sale_as_null=params.zero_sale_as_null(spark))
    lines = wh.stage(lines, "observations")
    changes = periods.price_differences(backfill_price_rows(lines, before), backfill_price_rows(lines, after))
    with jobs.logged_run(wh, [], f"undo {bad_run}") as run:
        changes = wh.stage(changes, "price_changes")
        gone = changes.where("action = 'delete'").select(*periods.PRICE_KEYS)
        jobs.upsert_history(wh, changes.where("action <> 'delete'").drop("action"), run.run_at, gone)
        run.files = withdrawn.count()
    return changes


def audit_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored chain prices that the landed price lists contradict, lack or cannot support."""
    t = Tables(spark, tables_dir)
    span = params.date_param(spark, "history_start", params.HISTORY_START), params.as_of(spark)
    wh = Warehouse.for_job(spark, tables_dir, names=())
    layouts = wh.stage(file_layouts(t.price_files), "file_layouts")
    selections = wh.stage(daily_selections(layouts, *span), "daily_selections")
    served = layouts.join(selections.select("file_id").distinct(), "file_id", "left_semi")
    lines = build_observations(t.price_files, t.price_lines, served, zero_sale_as_null=params.zero_sale_as_null(spark))
    return periods.audit_history(backfill_price_rows(lines, selections), t.store_prices, profiles.EXPECTED_CHAINS, *span)
