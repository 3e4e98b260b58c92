"""Streaming versions of the daily read-side queries."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelens.operators.aggregate import STATS_COLUMNS
from pricelens.functions.prices import round_cents
from pricelens.functions.text import is_valid_barcode
from pricelens.operators.common import as_date
from pricelens.operators.history import previous_lows
from pricelens.operators.mapping import file_layouts
from pricelens.operators.observations import normalise, raw_cells
from pricelens.session import checkpoint_dir
from pricelens.streaming.tables import key_bucket, merge_into

CHEAPEST_COLUMNS = ["barcode", "store", "current_price"]


def _start(frame: DataFrame, sink, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    writer = frame.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.queryName(name).start()


def cheapest_today_stream(
    price_rows: DataFrame, as_of: dt.date | str, result_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep, per barcode priced on ``as_of``, the cheapest store (ties to the first store name).

    ``price_rows`` is a streaming frame of price-history rows.  Late rows
    (created days after their date) count; nothing is dropped for lateness.
    """
    best = (
        price_rows.where((F.col("price_date") == as_date(as_of)) & F.col("current_price").isNotNull())
        .groupBy("barcode")
        .agg(F.min(F.struct("current_price", "store")).alias("m"))
        .select("barcode", F.col("m.store").alias("store"), F.col("m.current_price").alias("current_price"))
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_into(batch.withColumn("bucket", key_bucket("barcode")), result_path, ["barcode"], "bucket", f"{checkpoint}/_staging")

    return _start(best, sink, checkpoint, trigger, "cheapest_today")


def read_result(spark, result_path: str, schema: str) -> DataFrame:
    """A maintained result, empty before its first row has arrived."""
    try:
        return spark.read.parquet(result_path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_cheapest(spark, result_path: str) -> DataFrame:
    schema = "barcode string, store string, current_price decimal(18,4)"
    return read_result(spark, result_path, schema).select(*CHEAPEST_COLUMNS)


def stores_reported_stream(
    price_rows: DataFrame, as_of: dt.date | str, result_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the set of store values with a price row on ``as_of`` (with row counts)."""
    done = (
        price_rows.where(F.col("price_date") == as_date(as_of))
        .groupBy("store")
        .agg(F.count(F.lit(1)).alias("rows"))
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_into(batch.withColumn("bucket", key_bucket("store", buckets=8)), result_path, ["store"], "bucket", f"{checkpoint}/_staging")

    return _start(done, sink, checkpoint, trigger, "stores_reported")


def coverage_from_stores(spark, result_path: str, as_of: dt.date | str, chains: list[str]) -> DataFrame:
    """The coverage row (done, missing, all_complete) from the maintained store set."""
    from pricelens.operators.views import coverage_status

    stores = read_result(spark, result_path, "store string").select("store", as_date(as_of).alias("price_date"))
    return coverage_status(stores, as_of, chains)


def price_alerts_stream(price_rows: DataFrame, result_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the days on which a product was cheaper in a store than in the week before.

    The state holds each product's prices in each store.  Whatever day a row
    belongs to, its product's alerts in that store are worked out anew, so a
    late row adds, changes or withdraws alerts as if it had come in time.
    """
    price = F.struct("price_date", "id", "current_price")
    series = price_rows.where(F.col("current_price").isNotNull()).groupBy("barcode", "store").agg(F.collect_set(price).alias("prices"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        lows = previous_lows(batch.select("barcode", "store", F.inline("prices")))
        alert = F.when(F.col("current_price") < F.col("previous_low"), F.struct("price_date", "current_price", "previous_low"))
        # a product without alerts is stored too: it may have had some before
        updates = lows.groupBy("barcode", "store").agg(F.collect_list(alert).alias("alerts")).withColumn("bucket", key_bucket("barcode", "store"))
        merge_into(updates, result_path, ["barcode", "store"], "bucket", f"{checkpoint}/_staging")

    return _start(series, sink, checkpoint, trigger, "price_alerts")


def read_price_alerts(spark, result_path: str) -> DataFrame:
    """The alerts as they stand: barcode, store, price_date, current_price, previous_low."""
    alert = "alerts array<struct<price_date: date, current_price: decimal(18,4), previous_low: decimal(18,4)>>"
    return read_result(spark, result_path, f"barcode string, store string, {alert}").select("barcode", "store", F.inline("alerts"))


def daily_stats_stream(
    price_lines: DataFrame,
    price_files: DataFrame,
    result_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_days: int | None = None,
) -> StreamingQuery:
    """Maintain per (barcode, chain, day) price statistics as price lines stream in.

    ``price_lines`` is streaming; ``price_files`` a static lookup holding each
    file before its lines arrive (a stream-static join).  Sums and counts are
    kept so the mean is exact; late lines update their day.

    By default the state keeps every day, so any late line counts.  For a
    stream that runs for months, ``state_days`` bounds the state with a
    watermark on the price day: once a day is more than ``state_days`` days
    older than the newest day seen, its state is dropped and later lines for
    it are ignored (set it to the price-history retention, whose older days
    are expired anyway).  Days already written to the result stay there.
    """
    checkpoint_dir(price_files.sparkSession)
    layouts = file_layouts(price_files).checkpoint()  # worked out once, not again for every batch
    obs = normalise(raw_cells(price_files, price_lines, layouts)).where(is_valid_barcode("barcode"))
    priced = obs.where(F.col("current_price").isNotNull())
    day = F.col("price_date")
    if state_days is not None:
        priced = priced.withColumn("_day", F.col("price_date").cast("timestamp")).withWatermark("_day", f"{int(state_days)} days")
        day = F.col("_day")
    stats = priced.groupBy("barcode", F.col("chain").alias("store"), day).agg(
        F.min("current_price").alias("min_price"),
        F.max("current_price").alias("max_price"),
        F.sum("current_price").alias("sum_price"),
        F.min("regular_price").alias("regular_price"),
        F.min("sale_price").alias("sale_price"),
        F.max(F.col("is_on_sale").cast("int")).alias("on_sale"),
        F.count(F.lit(1)).alias("locations_count"),
    )
    if state_days is not None:
        stats = stats.withColumn("price_date", F.to_date("_day")).drop("_day")

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_into(batch, result_path, ["barcode", "store", "price_date"], "price_date", f"{checkpoint}/_staging")

    return _start(stats, sink, checkpoint, trigger, "daily_price_stats")


def read_daily_stats(spark, result_path: str) -> DataFrame:
    prices = "min_price {0}, max_price {0}, sum_price decimal(28,4), regular_price {0}, sale_price {0}".format("decimal(18,4)")
    s = read_result(spark, result_path, f"barcode string, store string, price_date date, {prices}, on_sale int, locations_count long")
    return s.select(
        "barcode",
        "store",
        "price_date",
        "min_price",
        "max_price",
        round_cents(F.col("sum_price") / F.col("locations_count")).alias("current_price"),
        "regular_price",
        "sale_price",
        (F.col("on_sale") == 1).alias("is_on_sale"),
        F.col("locations_count").cast("bigint"),
    ).select(*STATS_COLUMNS)
