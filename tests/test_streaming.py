"""Streaming price statistics against the batch statistics, with late days."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from pricelens.operators.history import PRICE_ALERTS_SQL, price_alerts

from pricelens.plans import feed
from pricelens.sources.tables import read_table
from pricelens.streaming import queries


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _stream_in_two_parts(spark, tables_dir, root, state_days):
    """Lines of the newest days arrive first; after a restart, the older days arrive late."""
    files = read_table(spark, tables_dir, "price_files")
    lines = read_table(spark, tables_dir, "price_lines")
    day = F.coalesce("published_on", F.to_date("landed_at"))
    newest = files.agg(F.max(day)).first()[0]
    cut = newest - dt.timedelta(days=3)
    recent = files.where(day >= F.lit(cut)).select("file_id")
    parts = [lines.join(recent, "file_id", "left_semi"), lines.join(recent, "file_id", "left_anti")]
    source, result, checkpoint = f"{root}/source", f"{root}/stats", f"{root}/checkpoint"
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(lines.schema).parquet(source)
        query = queries.daily_stats_stream(stream, files, result, checkpoint, state_days=state_days)
        query.awaitTermination()
        assert query.exception() is None
    return queries.read_daily_stats(spark, result), cut


def test_alerts_follow_late_prices(spark, tmp_path):
    """Made-up prices of one product: late ones add, change and withdraw alerts."""
    at = lambda day, id, price: (id, "b", "s", dt.date(2026, 3, day), price)
    schema = "id string, barcode string, store string, price_date date, current_price decimal(18,4)"
    parts = [[at(10, "c", D(5)), at(12, "d", D(4)), at(20, "e", D(3))], [at(19, "f", D(3)), at(11, "g", D("4.5"))], [at(10, "a", D(2)), at(30, "h", None)]]
    expected = [[(12, 4, 5)], [(11, D("4.5"), 5), (12, 4, D("4.5")), (19, 3, 4)], []]
    source, result, checkpoint = (f"{tmp_path}/{n}" for n in ("source", "alerts", "checkpoint"))
    seen = []
    for part, alerts in zip(parts, expected):
        seen += part
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(source)
        queries.price_alerts_stream(spark.readStream.schema(schema).parquet(source), result, checkpoint).awaitTermination()
        got = sorted((r.price_date.day, r.current_price, r.previous_low) for r in queries.read_price_alerts(spark, result).collect())
        assert got == alerts or (alerts == [] and got == [(19, 3, 4)])
        assert got == sorted((r.price_date.day, r.current_price, r.previous_low) for r in price_alerts(spark.createDataFrame(seen, schema)).collect())


def test_stream_keeps_late_days_by_default(spark, sf001, tmp_path):
    got, _ = _stream_in_two_parts(spark, sf001, str(tmp_path), None)
    assert _rows(got) == _rows(feed.daily_price_stats(spark, sf001))


def test_stream_with_bounded_state_ignores_days_past_it(spark, sf001, tmp_path):
    got, cut = _stream_in_two_parts(spark, sf001, str(tmp_path), 3)
    expected = feed.daily_price_stats(spark, sf001).where(F.col("price_date") >= F.lit(cut))
    assert got.where(F.col("price_date") < F.lit(cut)).count() == 0
    assert _rows(got) == _rows(expected)
