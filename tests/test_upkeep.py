"""Periods of unchanged price, undone runs and the audit of the history, on made-up rows and the bundled tables."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricelens.operators import periods
from pricelens.plans import ingest, params, upkeep
from pricelens.plans.warehouse import Warehouse

DAY = dt.date(2026, 3, 1)
HISTORY = (
    "id string, barcode string, store string, price_date date, current_price decimal(18,4), "
    "regular_price decimal(18,4), sale_price decimal(18,4), is_on_sale boolean"
)


def _history(spark, seed=5):
    """Made-up series of 20 days with gaps, NULLs and repeated keys."""
    rng, rows = random.Random(seed), []
    for series in range(12):
        for day in range(20):
            for copy in range(rng.choice([0, 1, 1, 1, 2])):
                price = rng.choice([None, Decimal(1), Decimal(2)])
                rows.append((f"{series}-{day}-{copy}", f"b{series % 4}", f"s{series // 4}", DAY + dt.timedelta(day), price, Decimal(2), None, rng.choice([None, True])))
    return rows


def _periods(rows):
    """The same periods in plain Python."""
    kept = {}
    for row in sorted(rows, key=lambda r: r[0], reverse=True):
        kept[row[1:4]] = row[4:]
    found = []
    for (barcode, store, day), values in sorted(kept.items()):
        last = found[-1] if found else None
        if last and last[:2] == [barcode, store] and last[5:] == list(values):
            last[3], last[4] = day, last[4] + 1
        else:
            found.append([barcode, store, day, day, 1, *values])
    return found


def _folder_without(spark, tables_dir, bad_run, folder):
    """The tables as if the lists of ``bad_run`` had never landed."""
    for name in ("price_lines", "store_prices", "master_products"):
        (folder / f"{name}.parquet").symlink_to(f"{tables_dir}/{name}.parquet")
    files = spark.read.parquet(f"{tables_dir}/price_files.parquet")
    files.where(~F.col("run_id").eqNullSafe(bad_run)).write.parquet(f"{folder}/price_files.parquet")
    return str(folder)


def test_undone_run_leaves_the_history_of_the_other_lists(spark, sf0001, tmp_path):
    files = spark.read.parquet(f"{sf0001}/price_files.parquet").where("run_id is not null").groupBy("run_id").count().collect()
    bad_run = min(files, key=lambda r: (-r["count"], r["run_id"]))["run_id"]
    (tmp_path / "tables").mkdir()
    key = lambda r: (r.barcode, r.store, r.price_date)
    before = {key(r): r for r in ingest.backfill_price_history(spark, sf0001).collect()}
    after = {key(r): r for r in ingest.backfill_price_history(spark, _folder_without(spark, sf0001, bad_run, tmp_path / "tables")).collect()}
    spark.conf.set("pricelens.warehouse", str(tmp_path / "warehouse"))
    try:
        ingest.backfill_price_history(spark, sf0001)
        stored = lambda: {key(r): r for r in Warehouse.open(spark, str(tmp_path / "warehouse")).read("store_prices").collect()}
        untouched = {k: r for k, r in stored().items() if k not in before and k not in after}
        changes = {key(r): r for r in upkeep.undo_run(spark, sf0001).collect()}
        now = stored()
        spark.conf.set("pricelens.bad_run", "no such run")
        assert upkeep.undo_run(spark, sf0001).count() == 0
    finally:
        spark.conf.unset("pricelens.warehouse")
        spark.conf.unset("pricelens.bad_run")
    assert set(changes) == {k for k in before.keys() | after.keys() if before.get(k) != after.get(k)} != set()
    for k, row in changes.items():
        assert row.action == ("delete" if k not in after else "update" if k in before else "insert")
        assert row.current_price == (after[k].current_price if k in after else None)
    assert {k for k in now if k not in untouched} == set(after)
    assert all(now[k].current_price == r.current_price and now[k].locations_count == r.locations_count for k, r in after.items())
    assert all(now[k].current_price == r.current_price for k, r in untouched.items())


def test_audit_tells_lost_changed_and_unsupported_prices(spark):
    price = "barcode string, store string, price_date date, current_price decimal(18,4)"
    listed = [(b, "spar", DAY, Decimal(1)) for b in ("same", "lost", "null", "twice")] + [("new", "spar", DAY + dt.timedelta(9), Decimal(1))]
    stored = [
        ("1", "same", "spar", DAY, Decimal(1)), ("2", "null", "spar", DAY, None), ("3", "extra", "spar", DAY, None),
        ("5", "twice", "spar", DAY, Decimal(1)), ("4", "twice", "spar", DAY, Decimal(3)), ("6", "extra", "Spar - Split", DAY, Decimal(1)),
    ]
    found = periods.audit_history(spark.createDataFrame(listed, price), spark.createDataFrame(stored, "id string, " + price), ["spar"], DAY, DAY)
    assert {(r.barcode, r.finding, r.stored_price, r.listed_price) for r in found.collect()} == {
        ("lost", "missing", None, Decimal(1)), ("null", "changed", None, Decimal(1)),
        ("extra", "unsupported", None, None), ("twice", "changed", Decimal(3), Decimal(1)),
    }


def test_audit_covers_every_disagreement_of_the_bundled_tables(spark, sf0001):
    listed = {(r.barcode, r.store, r.price_date): r.current_price for r in ingest.backfill_price_history(spark, sf0001).collect()}
    stored = {}
    rows = spark.read.parquet(f"{sf0001}/store_prices.parquet").orderBy(F.desc("id")).collect()
    for r in rows:
        if r.store in upkeep.profiles.EXPECTED_CHAINS and params.HISTORY_START <= str(r.price_date) <= params.AS_OF:
            stored[r.barcode, r.store, r.price_date] = r.current_price
    differing = {k for k in listed.keys() | stored.keys() if k not in listed or k not in stored or listed[k] != stored[k]}
    assert {(r.barcode, r.store, r.price_date) for r in upkeep.audit_price_history(spark, sf0001).collect()} == differing != set()
