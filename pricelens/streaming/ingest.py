"""Incremental ingest: pick up landed price-list files as they arrive.

The landed files are read as a stream (the ``binaryFile`` source, or any
stream with path, modification_time, length and content).  Each micro-batch:

1. decodes its files and writes their lists and lines under ``batch_id=<id>``
   partitions of the warehouse (a replayed batch overwrites its own
   partitions, so it changes nothing);
2. for every chain the batch touched, re-selects the chain's service files
   among *all* lists received so far and recomputes that chain's price rows
   for the run date from the stored lines, so a late file joins its day's
   groups exactly as if it had arrived with them;
3. merges catalogue and prices, and records rejects and one run-log row per
   batch.

Progress lives in the query checkpoint, so a restart neither skips nor
repeats a file.
"""

from __future__ import annotations

import datetime as dt
import time
from hashlib import md5

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelens import profiles
from pricelens.operators import aggregate
from pricelens.operators.mapping import file_layouts
from pricelens.operators.observations import build_observations, select_service_files
from pricelens.plans import jobs, params
from pricelens.plans.warehouse import Warehouse
from pricelens.sources import landed


def _write_batch(df: DataFrame, path: str, batch_id: int, by: tuple[str, ...] = ("day",)) -> None:
    """Write a batch's rows under its own partitions (by ``by`` columns when present), replacing a replay's earlier write."""
    parts = [c for c in by if c in df.columns] + ["batch_id"]
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def current_prices_path(wh: Warehouse) -> str:
    """Folder of the run date's price rows as last recomputed, one partition per chain."""
    return f"{wh.root}/current_prices"


def read_current_prices(wh: Warehouse) -> DataFrame:
    """The run date's price rows as last recomputed; empty before the first batch."""
    try:
        stored = wh.spark.read.schema(jobs.aggregate_schema()).parquet(current_prices_path(wh))
    except AnalysisException:
        return wh.spark.createDataFrame([], jobs.aggregate_schema())
    return stored.where(F.col("barcode").isNotNull()).select(*aggregate.INGEST_COLUMNS)


def process_batch(
    wh: Warehouse, batch: DataFrame, batch_id: int, as_of: dt.date, run_at: dt.datetime | None = None, name: str = "stream"
) -> None:
    """Load one micro-batch of landed files into the warehouse (idempotent per batch id).

    The batch has one row in the run log, with run_id ``<name>-<batch_id>``; a
    replay finds it there and adds neither it nor the batch's rejects again.
    """
    started = time.time()
    run_at = jobs._run_time(run_at)
    spark = wh.spark
    files_in = batch.select("path", F.col("modification_time").cast("timestamp").alias("modification_time"), "content")
    records = wh.stage(landed.read_lists(files_in, routing="all"), f"records_{batch_id}")
    lists, lines = landed.as_feed(records, files_in)
    lists = lists.withColumn("day", F.coalesce("published_on", F.to_date("landed_at")))
    lines = lines.join(lists.select("file_id", "day", "chain"), "file_id")
    _write_batch(lists, f"{wh.root}/stream_lists", batch_id)
    # lines are stored by day and chain, so a batch re-reads only the chains it touched
    _write_batch(lines, f"{wh.root}/stream_lines", batch_id, by=("day", "chain"))
    chains = [r[0] for r in lists.select("chain").distinct().collect()]
    run_id = f"{name}-{batch_id}"
    errors = landed.decode_errors(records)
    if chains:
        # only days inside the longest look-back can be selected: prune the other day partitions
        first_day = as_of - dt.timedelta(days=max(profiles.LOOKBACK_DAYS.values(), default=0))
        window = F.col("day").between(F.lit(first_day), F.lit(as_of))
        all_lists = spark.read.parquet(f"{wh.root}/stream_lists").where(window).drop("batch_id", "day")
        all_lines = (
            spark.read.parquet(f"{wh.root}/stream_lines")
            .where(window & F.col("chain").isin(*chains))
            .drop("batch_id", "day", "chain")
        )
        layouts = file_layouts(all_lists.where(F.col("chain").isin(*chains)))
        selected = wh.stage(select_service_files(layouts, as_of, chains=chains), f"selected_{batch_id}")
        obs = build_observations(all_lists, all_lines, selected, keep_raw=True, zero_sale_as_null=params.zero_sale_as_null(spark))
        obs = wh.stage(obs, f"observations_{batch_id}")
        jobs.upsert_catalogue(wh, jobs.product_batch(obs), run_at)
        prices = wh.stage(aggregate.service_price_rows(obs, as_of), f"prices_{batch_id}")
        # an earlier batch may have written products that the chain's newer lists no longer hold
        keys = ["barcode", "store", "price_date"]
        before = read_current_prices(wh).where(F.col("store").isin(*chains) & (F.col("price_date") == F.lit(as_of)))
        withdrawn = wh.stage(before.select(*keys).join(prices, keys, "left_anti"), f"withdrawn_{batch_id}")
        jobs.upsert_history(wh, prices, run_at, withdrawn)
        # the run date's rows of every touched chain, recomputed whole: replace those chains; a row
        # without a barcode stands for each chain, so that one left without prices is replaced too
        marks = spark.createDataFrame([(c,) for c in chains], "store string")
        (
            prices.unionByName(marks, allowMissingColumns=True)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("store")
            .parquet(current_prices_path(wh))
        )
        no_barcode = (
            file_layouts(lists)
            .where(F.col("pos.barcode").isNull())
            .join(lists.select("file_id", "path", "member"), "file_id")
            .select("path", "member", F.lit("no_barcode_column").alias("reason"))
        )
        errors = errors.unionByName(no_barcode)
    errors = wh.stage(errors.select("path", "member", "reason"), f"rejects_{batch_id}")
    logged = lambda table, schema: not wh.read_log(table, schema).where(F.col("run_id") == run_id).isEmpty()
    if not logged("rejects", jobs.REJECT_SCHEMA):
        jobs.add_rejects(wh, errors, run_id)
    if not logged("run_log", jobs.RUN_LOG_SCHEMA):
        n = errors.count()
        jobs.log_run(wh, run_id, run_at, chains, name, "partial" if n else "done", lists.count(), n, int(time.time() - started))


def ingest_incremental_stream(
    wh: Warehouse,
    landed_stream: DataFrame,
    as_of: dt.date,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the incremental ingest over a stream of landed files; its runs are named after the checkpoint folder."""
    name = f"stream-{md5(checkpoint.encode()).hexdigest()[:8]}"

    def sink(batch: DataFrame, batch_id: int) -> None:
        process_batch(wh, batch, batch_id, as_of, name=name)

    writer = landed_stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).queryName("ingest_incremental").start()
