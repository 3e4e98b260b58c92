"""Load jobs on made-up lists: what they store, report and leave alone."""

import datetime as dt
from decimal import Decimal as D

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricelens import profiles
from pricelens.operators.views import collapse_price_keys, runs_as_ended, unfinished_chains
from pricelens.plans import analytics, feeds, ingest, jobs
from pricelens.plans.warehouse import Warehouse
from pricelens.sources import api_json
from pricelens.sources.api_json import read_api_objects
from pricelens.sources.tables import Tables
from pricelens.streaming.ingest import process_batch, read_current_prices

DAY = dt.date(2026, 3, 21)


def test_a_newer_list_withdraws_products_it_no_longer_holds(spark, sf0001, tmp_path):
    chain = next(c for c, days in profiles.LOOKBACK_DAYS.items() if days >= 1)
    wh = Warehouse(spark, str(tmp_path))
    t = Tables(spark, sf0001)
    wh.write_version(t.master_products.limit(0), "master_products")
    other = t.store_prices.where((F.col("price_date") == F.lit(DAY)) & (F.col("store") != chain)).limit(3)
    wh.write_days_version(other, "store_prices")

    def land(batch_id, day, barcodes):
        text = "Naziv,Barkod,Maloprodajna cijena\n" + "".join(f"Kruh {b},{b},1.50\n" for b in barcodes)
        path = f"landing/{chain}/{day}/web-{batch_id}/list-{day}.csv"
        row = [(path, dt.datetime.combine(day, dt.time(7 + batch_id)), bytearray(text.encode()))]
        process_batch(wh, spark.createDataFrame(row, "path string, modification_time timestamp, content binary"), batch_id, DAY)
        stored = wh.read("store_prices").where(F.col("store") == chain)
        assert {r.barcode for r in stored.collect()} == {r.barcode for r in read_current_prices(wh).collect()}
        return {r.barcode for r in stored.collect()}

    assert land(0, DAY - dt.timedelta(days=1), ["3850001", "3850002"]) == {"3850001", "3850002"}
    assert land(1, DAY, ["3850002"]) == {"3850002"}
    assert land(1, DAY, ["3850002"]) == {"3850002"}
    assert land(2, DAY, []) == set()
    assert wh.read("store_prices").count() == other.count()


def test_nested_numbers_of_a_feed_stay_as_written(spark):
    body = '[{"a": [1.50, {"b": 2.0, "c": "x"}, null, true], "d": 3.10}]'
    rows = spark.createDataFrame([(1, "X", dt.datetime(2026, 3, 21), body)], "batch_id bigint, chain_name string, fetched_at timestamp, body string")
    assert read_api_objects(rows).first().fields == {"a": '[1.50, {"b": 2.0, "c": "x"}, null, true]', "d": "3.10"}


def test_dry_run_shows_profile_and_first_rows_and_writes_nothing(spark, sf001, tmp_path):
    spark.conf.set("pricelens.dry_run", "true")
    spark.conf.set("pricelens.warehouse", str(tmp_path / "none"))
    try:
        shown = ingest.ingest_row_level(spark, sf001)
        assert {"chain", "rows", "with_barcode", "rank", "name"} <= set(shown.columns)
        assert shown.where("rank is not null").count() > 0
    finally:
        spark.conf.unset("pricelens.dry_run")
        spark.conf.unset("pricelens.warehouse")
    assert not (tmp_path / "none").exists()


def test_chains_left_unfinished_by_failed_runs(spark):
    at = lambda hour, day=20: dt.datetime(2026, 3, day, hour)
    runs = [
        (at(7), "started", ["spar", "lidl", None, "spar"]),
        (at(10), "done", ["spar"]),
        (at(7, 19), "done", ["tommy"]),
        (at(10, 19), "partial", ["tommy"]),
        (at(13, 19), "done", None),
    ]
    found = unfinished_chains(spark.createDataFrame(runs, "run_at timestamp, status string, stores array<string>"))
    assert {(r.run_date.day, r.chain) for r in found.collect()} == {(20, "lidl"), (19, "tommy")}


def test_a_reload_gives_the_rows_of_the_daily_service(spark, sf001):
    rows = ingest.reload_failed_runs(spark, sf001)
    day, chain = rows.groupBy("price_date", "store").count().orderBy(F.desc("price_date"), "store").first()[:2]
    spark.conf.set("pricelens.as_of", str(day))
    try:
        expected = ingest.ingest_price_lines(spark, sf001).where(F.col("store") == chain)
        got = rows.where((F.col("store") == chain) & (F.col("price_date") == F.lit(day))).select(*expected.columns)
        assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    finally:
        spark.conf.unset("pricelens.as_of")


def _tables(spark, folder, **tables):
    """Write made-up tables: a name, and (schema, rows)."""
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


CATALOGUE = "barcode string, name string, brand string, category string, unit string, quantity decimal(18,6), image_url string, created_at timestamp, updated_at timestamp"
HISTORY = (
    "id string, barcode string, store string, price_date date, current_price decimal(18,4), regular_price decimal(18,4), sale_price decimal(18,4), "
    "min_price decimal(18,4), max_price decimal(18,4), is_on_sale boolean, created_at timestamp, locations_count bigint"
)
NOW = dt.datetime(2026, 3, 21, 6)


@pytest.fixture
def warehouse(spark, tmp_path):
    """A persistent warehouse for the loads of one test."""
    root = str(tmp_path / "warehouse")
    spark.conf.set("pricelens.warehouse", root)
    yield lambda: Warehouse.open(spark, root)
    spark.conf.unset("pricelens.warehouse")


def _archive(spark, folder):
    held = ("3850001", "konzum - 1", DAY, D("9"), None, None, None, None, False, NOW, None)
    return _tables(
        spark, folder,
        master_products=(CATALOGUE, [("3850001", "old", "old brand", "old category", "kom", None, "picture", NOW, NOW)]),
        store_prices=(HISTORY, [("a", *held), ("b", "3850001", "konzum", DAY, D("5"), None, None, None, None, False, NOW, 4)]),
        archive_products=(
            "chain string, line_no bigint, product_id string, barcode string, name string, brand string, category string, unit string, quantity string",
            [
                ("konzum", 1, "p1", "3850001.0", "Mlijeko 1 L", "Dukat", "Mlijeko", "kom", None),
                ("konzum", 2, "p2", "nan", "Bez koda", "", "", "kom", None),
                ("konzum", 3, "p3", "3850003", "Kruh 500 g", "", "Kruh", "kom", None),
                ("konzum", 4, "p1", "3850001.0", "MLIJEKO", "Dukat", "Mlijeko", "kom", None),
                ("ntl", 1, "p1", "3850009", "no shops", "", "", "", None),
            ],
        ),
        archive_shops=("chain string, store_id string, city string", [("konzum", "1", "Split"), ("konzum", "2", "Split")]),
        archive_prices=(
            "chain string, line_no bigint, store_id string, product_id string, price string, special_price string, anchor_price string",
            [
                ("konzum", 1, "2", "p1", "1,20 EUR", "", "0"),
                ("konzum", 2, "1", "p1", "1.10", "0.99", "1,50"),
                ("konzum", 3, "1", "p3", "0", None, None),
                ("konzum", 4, "1", "p2", "3", None, None),
                ("konzum", 5, "7", "p1", "4", None, None),
                ("konzum", 6, "1", "p1", "1.00", "", None),
                ("ntl", 1, "1", "p1", "2", None, None),
            ],
        ),
    )


def test_feed_keeps_the_last_price_and_rejects_unusable_bodies(spark, tmp_path, warehouse):
    # made-up bodies: a good one, one nested too deeply to parse, one that holds more than objects
    good = '[{"ean": "1", "name": "A", "price": 2.50}, {"ean": "1", "name": "B", "price": "3,1", "current_price": 9}, {"gtin": 7, "price": 1, "store_name": "S"}, {"ean": "1", "price": "2.40"}]'
    bodies = [good, "[" * 200_000, '[{"ean": "1", "price": 1}, 5]', '{"ean": "1"}']
    folder = _tables(
        spark, tmp_path,
        master_products=(CATALOGUE, []), store_prices=(HISTORY, []),
        api_batches=("batch_id bigint, chain_id string, chain_name string, fetched_at timestamp, page_offset int, body string", [(i, "x", "X", NOW, 0, b) for i, b in enumerate(bodies)]),
    )
    rows = feeds.ingest_api_feed(spark, folder).collect()
    assert {(r.barcode, r.store, r.current_price) for r in rows} == {("1", "X - X", D("2.4")), ("7", "X - S", D("1"))}
    assert sorted(r.path for r in warehouse().read("rejects").collect()) == [f"api_batches/{i}" for i in (1, 2, 3)]
    assert {r.name for r in warehouse().read("master_products").collect()} == {"B"}
    assert feeds.scan_api_json(spark, folder).select("batch_id").distinct().count() == 1


def _lists(spark, folder, log=()):
    """Two chains' made-up lists of the run date."""
    header = ["Naziv", "Barkod", "Maloprodajna cijena", "Akcijska cijena"]
    file = lambda i, chain, name: (i, chain, name, f"landing/{chain}/{DAY}/web/{name}", "csv", None, DAY, NOW, "r", header)
    lines = [(1, 1, [" Kruh ", "3850001", "1,50", ""]), (1, 2, ["Kruh", "3850001", "nema", "0,00"]), (1, 3, ["Sol", "nan", "1", ""]), (2, 1, ["Sol", "3850002", "0,80", "0,60"])]
    return _tables(
        spark, folder,
        master_products=(CATALOGUE, []), store_prices=(HISTORY, [("a", "1", "spar", dt.date(2026, 3, 20), D("5"), None, None, None, None, False, NOW, 1)]),
        price_files=(
            "file_id bigint, chain string, file_name string, path string, file_format string, archive_name string, published_on date, landed_at timestamp, run_id string, header array<string>",
            [file(1, "spar", "a.csv"), file(2, "lidl", "b.csv")],
        ),
        price_lines=("file_id bigint, line_no int, cells array<string>", lines),
        run_log=("run_id string, run_at timestamp, stores array<string>, triggered_by string, status string, notes string, files_processed bigint, errors bigint, duration_s bigint", list(log)),
    )


def test_row_level_load_keeps_the_last_row_and_null_prices(spark, tmp_path, warehouse):
    rows = ingest.ingest_row_level(spark, _lists(spark, tmp_path)).collect()
    assert {(r.barcode, r.store, r.regular_price, r.sale_price, r.is_on_sale) for r in rows} == {("3850001", "spar", None, D("0"), True), ("3850002", "lidl", D("0.8"), D("0.6"), True)}
    assert {r.barcode for r in warehouse().read("store_prices").collect()} == {"1", "3850001", "3850002"}


def test_a_load_that_dies_is_found_and_reloaded(spark, tmp_path, warehouse, monkeypatch):
    folder = _lists(spark, tmp_path)
    with monkeypatch.context() as broken:
        broken.setattr(jobs.aggregate, "service_price_rows", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ingest.ingest_price_lines(spark, folder)
    log = [r.status for r in warehouse().read("run_log").collect()]
    assert log == ["started"]
    today = dt.datetime.now(dt.timezone.utc).date()  # the run is logged under the day it ran on
    monkeypatch.setattr(jobs, "_run_time", lambda at: at or dt.datetime.combine(DAY, dt.time(9)))
    with monkeypatch.context() as broken:
        broken.setattr(jobs.aggregate, "service_price_rows", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ingest.ingest_price_lines(spark, folder)
    monkeypatch.setattr(jobs, "_run_time", lambda at: at or dt.datetime.combine(DAY, dt.time(10)))
    rows = ingest.reload_failed_runs(spark, folder)
    assert {(r.barcode, r.store) for r in rows.where(F.col("price_date") == F.lit(DAY)).collect()} == {("3850001", "spar"), ("3850002", "lidl")}
    left = unfinished_chains(runs_as_ended(warehouse().read("run_log"))).where(F.col("run_date") == F.lit(DAY))
    assert today == DAY or left.isEmpty()


def test_retention_leaves_the_kept_days_alone(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    days = [DAY - dt.timedelta(days=n) for n in (0, 7, 8, 30)]
    wh.write_days_version(spark.createDataFrame([(str(d), "1", "s", d, D("1"), None, None, None, None, False, NOW, 1) for d in days], HISTORY), "store_prices")
    files = lambda: {p: p.stat().st_mtime_ns for d in days[:2] for p in (tmp_path / "store_prices" / "v000001" / f"price_date={d}").glob("*.parquet")}
    before = files()
    assert {r.price_date for r in jobs.expire_history(wh, DAY).collect()} == set(days[:2])
    assert files() == before and len(before) == 2


def test_a_replayed_batch_is_logged_once(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.write_version(spark.createDataFrame([], CATALOGUE), "master_products")
    wh.write_days_version(spark.createDataFrame([], HISTORY), "store_prices")
    lists = [(f"landing/lidl/{DAY}/web/a.csv", b"Naziv,Barkod,Cijena\nSol,3850002,1\n"), (f"landing/ntl/{DAY}/web/b.xml", b"<r>")]
    batch = spark.createDataFrame([(p, NOW, bytearray(c)) for p, c in lists], "path string, modification_time timestamp, content binary")
    for batch_id in (0, 0, 1):
        process_batch(wh, batch, batch_id, DAY)
    assert sorted((r.run_id, r.status, r.errors) for r in wh.read("run_log").collect()) == [("stream-0", "partial", 1), ("stream-1", "partial", 1)]
    assert wh.read("rejects").count() == 2


def test_run_summaries_are_logged(spark, tmp_path, warehouse):
    found = analytics.log_runs(spark, _lists(spark, tmp_path)).collect()
    assert [(r.run_id, r.stores, r.files_processed, r.errors, r.status) for r in found] == [("r", ["lidl", "spar"], 2, 0, "done")]
    assert [(r.run_id, r.status) for r in warehouse().read("run_log").collect()] == [("r", "done")]


def test_parsed_objects_are_handed_on_in_slices():
    body = "[" + ",".join(f'{{"ean": {i}}}' for i in range(700)) + "]"  # made up for this test
    bodies = pd.DataFrame([(n, "spar", None, text) for n, text in enumerate([body, "{", "[]", body, body])], columns=["batch_id", "chain_name", "fetched_at", "body"])
    slices = list(api_json._explode(iter([bodies])))
    assert all(len(part) <= api_json.CHUNK for part in slices)
    rows = pd.concat(slices)
    assert [r.batch_id for r in rows.itertuples() if r.error] == [1]
    found = [(r.batch_id, r.position, r.fields["ean"]) for r in rows.itertuples() if not r.error]
    assert found == [(n, i, str(i)) for n in (0, 3, 4) for i in range(700)]


def test_one_large_part_of_the_feed_is_written_by_several_tasks(spark, tmp_path):
    """One task would have to sort all of it by day at once."""
    rows = spark.range(50_000, numPartitions=1).selectExpr("id AS file_id", "int(id) AS line_no", "if(id % 9 = 0, NULL, date_add(DATE '2026-03-21', -int(id % 2))) AS price_date")
    wh, joined = Warehouse(spark, str(tmp_path)), "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(joined, "false")  # these few rows would else be joined to one part again
    try:
        wh.write_observations(rows)
    finally:
        spark.conf.set(joined, "true")
    written = wh.read("observations")
    assert written.select(F.input_file_name()).distinct().count() > 6
    assert written.count() == 50_000 and written.exceptAll(rows.select(*written.columns)).count() == 0
