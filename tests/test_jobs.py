"""Aggregation rules, merges and job steps on made-up rows and on the bundled tables."""

import datetime as dt
import random
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from pricelens.operators import aggregate, tables
from pricelens.operators.stats import exact_median

D = dt.date(2026, 3, 21)
OBS = (
    "file_id bigint, line_no int, chain string, source_file string, price_date date, barcode string, "
    "current_price decimal(18,4), regular_price decimal(18,4), sale_price decimal(18,4), is_on_sale boolean"
)


def _obs(spark):
    rows = [
        (1, 1, "spar", "a.csv", D, "x", Decimal("1.50"), Decimal("2.00"), Decimal("1.50"), True),
        (2, 1, "spar", "b.csv", D, "x", Decimal("2.10"), Decimal("2.10"), None, False),
    ]
    return spark.createDataFrame(rows, OBS)


def test_chain_level_and_per_file_statistics(spark):
    obs = _obs(spark)
    chain = aggregate.daily_price_stats(obs).first()
    assert (chain.min_price, chain.max_price, chain.current_price) == (Decimal("1.5"), Decimal("2.1"), Decimal("1.8"))
    assert (chain.regular_price, chain.sale_price, chain.is_on_sale, chain.locations_count) == (
        Decimal("2"), Decimal("1.5"), True, 2)
    literal = aggregate.literal_price_stats(obs, D).first()
    assert (literal.min_price, literal.current_price, literal.regular_price) == (Decimal("2.1"), Decimal("2.1"), Decimal("2.1"))
    assert literal.sale_price is None and literal.is_on_sale is False and literal.locations_count == 1


def test_stats_match_pandas_brute_force(spark, sf001):
    from pricelens.sources.tables import Tables
    from pricelens.operators.observations import build_observations

    t = Tables(spark, sf001)
    obs = build_observations(t.price_files, t.price_lines)
    got = {(r.barcode, r.store, r.price_date): r for r in aggregate.daily_price_stats(obs).collect()}
    pdf = obs.select("barcode", "chain", "price_date", "current_price").toPandas()
    pdf = pdf[pdf.current_price.notna()]
    grouped = pdf.groupby(["barcode", "chain", "price_date"]).current_price
    expected_mean = grouped.apply(lambda s: (sum(s) / len(s)).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP"))
    assert len(got) == len(expected_mean)
    for key, mean in expected_mean.items():
        assert got[key].current_price == mean
        assert got[key].locations_count == grouped.size()[key]


def test_exact_median_with_a_hot_key(spark):
    rng = random.Random(7)
    rows = [("hot", Decimal(rng.randint(1, 500)) / 100) for _ in range(5000)]
    rows += [(f"k{i}", Decimal(rng.randint(1, 50)) / 10) for i in range(300) for _ in range(rng.randint(1, 6))]
    df = spark.createDataFrame(rows, "k string, v decimal(18,4)")
    got = {r.k: r.median for r in exact_median(df, ["k"], "v").collect()}
    pdf = pd.DataFrame(rows, columns=["k", "v"])
    for k, values in pdf.groupby("k").v:
        vals = sorted(values)
        n = len(vals)
        expect = (vals[(n - 1) // 2] + vals[n // 2]) / 2
        assert got[k] == expect.quantize(Decimal("0.0001")), k


def test_merges_are_idempotent_and_keep_unsupplied_columns(spark):
    run = dt.datetime(2026, 3, 21, 7, 0)
    catalogue = spark.createDataFrame(
        [("1", "Old", "B", "C", "kg", Decimal("1"), "img", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1))],
        "barcode string, name string, brand string, category string, unit string, quantity decimal(18,6), "
        "image_url string, created_at timestamp, updated_at timestamp",
    )
    batch = spark.createDataFrame([("1", "New", None), ("2", "Fresh", "X")], "barcode string, name string, brand string")
    once = tables.merge_products(catalogue, batch, run)
    twice = tables.merge_products(once, batch, dt.datetime(2026, 3, 22))
    rows = {r.barcode: r for r in once.collect()}
    assert rows["1"].name == "New" and rows["1"].brand is None and rows["1"].image_url == "img"
    assert rows["1"].updated_at == run and rows["1"].created_at == dt.datetime(2026, 1, 1)
    assert rows["2"].created_at == run and rows["2"].quantity is None
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_price_merge_keeps_other_days_and_ids(spark):
    schema = (
        "id string, barcode string, store string, price_date date, current_price decimal(18,4), "
        "regular_price decimal(18,4), sale_price decimal(18,4), is_on_sale boolean, created_at timestamp, "
        "min_price decimal(18,4), max_price decimal(18,4), locations_count bigint"
    )
    old = dt.datetime(2026, 3, 1)
    stored = spark.createDataFrame(
        [
            ("b", "x", "spar", D, Decimal("9"), None, None, False, old, None, None, None),
            ("a", "x", "spar", D, Decimal("8"), None, None, False, old, None, None, None),
        ],
        schema,
    )
    batch = spark.createDataFrame(
        [("x", "spar", D, Decimal("1"), None), ("y", "spar", D, Decimal("2"), None)],
        "barcode string, store string, price_date date, current_price decimal(18,4), sale_price decimal(18,4)",
    )
    run = dt.datetime(2026, 3, 21, 7)
    once = tables.merge_prices(stored, batch, run)
    rows = {r.barcode: r for r in once.collect()}
    assert len(rows) == 2 and rows["x"].id == "a" and rows["x"].current_price == Decimal("1")
    assert rows["x"].created_at == old and rows["y"].created_at == run and rows["y"].is_on_sale is False
    again = tables.merge_prices(once, batch, dt.datetime(2026, 3, 22))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))


def test_backfill_of_run_date_equals_daily_service(spark, sf001):
    from pricelens.operators.mapping import file_layouts
    from pricelens.operators.observations import build_observations, daily_selections, service_observations
    from pricelens.sources.tables import Tables

    t = Tables(spark, sf001)
    service = aggregate.service_price_rows(service_observations(t.price_files, t.price_lines, D), D)
    layouts = file_layouts(t.price_files)
    sel = daily_selections(layouts, dt.date(2026, 3, 8), D)
    back = aggregate.backfill_price_rows(build_observations(t.price_files, t.price_lines, layouts), sel)
    today = back.where(F.col("price_date") == D)
    assert sorted(map(tuple, today.collect())) == sorted(map(tuple, service.collect()))


def _brute_selection(files, as_of, lookback):
    """The service's file choice written out in plain Python."""
    chosen = set()
    chains = {f[1] for f in files}
    for chain in chains:
        back = lookback.get(chain, 0)
        window = [f for f in files if f[1] == chain and f[3] is not None and 0 <= (as_of - f[3]).days <= back]
        if not window:
            continue
        newest = max(f[3] for f in window)
        by_name = {}
        for f in window:
            if f[3] == newest:
                by_name.setdefault(f[2], []).append(f)
        for group in by_name.values():
            chosen.add(max(group, key=lambda f: (f[4], f[0]))[0])
    return chosen


def test_service_file_selection_matches_brute_force(spark):
    from pricelens.operators.observations import select_service_files

    t0 = dt.datetime(2026, 3, 21, 6)
    day = dt.timedelta(days=1)
    # made-up file index: look-back edges, re-landed names, equal landing times, a NULL name
    files = [
        (1, "a", "x.csv", D, t0),
        (2, "a", "x.csv", D, t0 + dt.timedelta(hours=1)),
        (3, "a", "y.csv", D, t0),
        (4, "a", "z.csv", D - day, t0),
        (5, "b", "x.csv", D - 2 * day, t0),
        (6, "b", "w.csv", D - 3 * day, t0),
        (7, "b", "v.csv", D - 4 * day, t0),
        (8, "c", "x.csv", D - day, t0),
        (9, "d", None, D, t0),
        (10, "d", None, D, t0),
        (11, "d", "q.csv", D + day, t0),
        (12, "e", "x.csv", None, t0),
    ]
    lookback = {"a": 0, "b": 3, "c": 0, "d": 1}
    layouts = spark.createDataFrame(files, "file_id long, chain string, file_name string, day date, landed_at timestamp")
    got = {r.file_id for r in select_service_files(layouts, D, lookback).collect()}
    assert got == _brute_selection(files, D, lookback) == {2, 3, 5, 10}


def test_broadcast_only_within_row_and_byte_bounds(spark, capsys):
    from pricelens.operators.common import broadcast_if_bounded

    big = spark.range(1000)
    side = spark.range(10).select("id", F.array(F.lit("x"), F.lit("y")).alias("tags"))

    def plan_of(hinted):
        big.join(hinted, "id").explain()
        return capsys.readouterr().out

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan_of(broadcast_if_bounded(side))
        assert "BroadcastHashJoin" not in plan_of(broadcast_if_bounded(side, max_rows=9))
        assert "BroadcastHashJoin" not in plan_of(broadcast_if_bounded(side, max_bytes=100))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_warehouse_reopens_at_last_committed_version(spark, tmp_path):
    from pricelens.plans.warehouse import Warehouse

    root = str(tmp_path / "warehouse")
    first = Warehouse.open(spark, root)
    first.write_version(spark.createDataFrame([("a",)], "barcode string"), "master_products")
    first.write_version(spark.createDataFrame([("a",), ("b",)], "barcode string"), "master_products")
    # a later run that died after writing its data but before committing it
    spark.createDataFrame([("x",)], "barcode string").write.parquet(f"{root}/master_products/v000003")

    again = Warehouse.open(spark, root)
    assert again.committed_versions() == {"master_products": 2}
    assert sorted(r.barcode for r in again.read("master_products").collect()) == ["a", "b"]
    again.write_version(spark.createDataFrame([("c",)], "barcode string"), "master_products")
    assert [r.barcode for r in Warehouse.open(spark, root).read("master_products").collect()] == ["c"]


def test_daily_ingest_continues_a_persistent_warehouse(spark, sf001, tmp_path):
    from pricelens.plans import ingest
    from pricelens.plans.warehouse import Warehouse

    root = str(tmp_path / "shared")
    spark.conf.set("pricelens.warehouse", root)
    try:
        ingest.ingest_price_lines(spark, sf001)
        after_first = Warehouse.open(spark, root)
        v1 = after_first.committed_versions()
        history = sorted(map(tuple, after_first.read("store_prices").drop("id", "created_at").collect()), key=repr)
        ingest.ingest_price_lines(spark, sf001)
        after_second = Warehouse.open(spark, root)
        v2 = after_second.committed_versions()
    finally:
        spark.conf.unset("pricelens.warehouse")
    # the snapshot seeds the warehouse once; the rerun adds a catalogue version only
    assert v2["store_prices"] == v1["store_prices"]
    assert v2["master_products"] == v1["master_products"] + 1
    again = sorted(map(tuple, after_second.read("store_prices").drop("id", "created_at").collect()), key=repr)
    assert again == history
