"""De-duplication and shop spreads on made-up observations, against plain Python."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from pricelens.operators import aggregate, analytics

D = dt.date(2026, 3, 21)
SCHEMA = (
    "file_id long, line_no int, chain string, source_file string, price_date date, barcode string, "
    "name string, brand string, category string, current_price decimal(18,4), "
    "regular_price decimal(18,4), sale_price decimal(18,4)"
)


def _observations(seed=7, n=600):
    # made-up lines: one barcode holds a third of them, file names repeat
    # across re-landed copies, and some lines repeat within a file
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        file_id = rnd.randint(1, 12)
        chain = "c%d" % (file_id % 3)
        source = "f%02d.csv" % (file_id % 7)
        barcode = "hot" if i % 3 == 0 else "b%d" % rnd.randint(1, 40)
        price = Decimal(rnd.randint(50, 500)) / 100
        day = D - dt.timedelta(days=file_id % 2)
        rows.append((file_id, rnd.randint(1, 30), chain, source, day, barcode, "n%d" % i, None, None, price, price, None))
    return rows


def test_keep_first_and_last_match_python(spark):
    rows = _observations()
    df = spark.createDataFrame(rows, SCHEMA)

    first = {r.barcode: (r.file_id, r.line_no, r.name) for r in aggregate.dedup_keep_first(df).collect()}
    expected_first = {}
    for r in rows:
        key = (r[3], r[0], -r[1], r[1], r[6], r[7], r[8], r[9])
        if r[5] not in expected_first or key > expected_first[r[5]]:
            expected_first[r[5]] = key
    assert first == {b: (k[1], k[3], k[4]) for b, k in expected_first.items()}

    last = {(r.barcode, r.store, r.price_date): (r.file_id, r.line_no, r.current_price) for r in aggregate.dedup_keep_last(df).collect()}
    expected_last = {}
    for r in rows:
        key = (r[3], r[0], r[1], r[9], r[10], r[11])
        group = (r[5], r[2], r[4])
        if group not in expected_last or key > expected_last[group]:
            expected_last[group] = key
    assert last == {g: (k[1], k[2], k[3]) for g, k in expected_last.items()}


def test_shop_price_spread_matches_python(spark):
    rows = _observations(seed=11)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.barcode, r.chain): (r.shops, r.min_price, r.max_price) for r in analytics.shop_price_spread(df).collect()}
    groups = {}
    for r in rows:
        groups.setdefault((r[5], r[2]), []).append((r[3], r[9]))
    expected = {
        k: (len({s for s, _ in v}), min(p for _, p in v), max(p for _, p in v))
        for k, v in groups.items()
        if len({s for s, _ in v}) >= 2
    }
    assert got == expected and ("hot", "c0") in got


def test_lowest_30d_audit_and_new_products(spark):
    obs_rows = [
        (1, 1, "c1", "f.csv", D, "a", "A", None, None, Decimal("2"), Decimal("2"), None),
        (1, 2, "c1", "f.csv", D, "b", "B", None, None, Decimal("3"), Decimal("3"), None),
        (2, 1, "c2", "g.csv", D, "a", "A2", None, None, Decimal("2"), Decimal("2"), None),
        (2, 2, "c2", "g.csv", D, "new", " New one ", None, None, Decimal("1"), Decimal("1"), None),
    ]
    obs = spark.createDataFrame(obs_rows, SCHEMA).withColumn("lowest_30d_price", F.col("current_price") - 0.5)
    history_schema = "barcode string, store string, price_date date, current_price decimal(18,4)"
    history = spark.createDataFrame(
        [
            ("a", "c1", D - dt.timedelta(days=3), Decimal("1.20")),
            ("a", "c1", D - dt.timedelta(days=31), Decimal("0.10")),
            ("a", "c1", D, Decimal("0.05")),
            ("b", "c1", D - dt.timedelta(days=30), Decimal("2.50")),
            ("a", "c2", D - dt.timedelta(days=1), Decimal("1.50")),
            ("a", "c2", D - dt.timedelta(days=2), None),
        ],
        history_schema,
    )
    got = {(r.barcode, r.chain): (r.declared_low, r.history_low, r.history_days, r.violation) for r in analytics.lowest_30d_audit(obs, history, D).collect()}
    assert got == {
        ("a", "c1"): (Decimal("1.5"), Decimal("1.2"), 1, True),
        ("b", "c1"): (Decimal("2.5"), Decimal("2.5"), 1, False),
        ("a", "c2"): (Decimal("1.5"), Decimal("1.5"), 2, False),
    }

    catalogue = spark.createDataFrame([("a", "A"), ("b", "B")], "barcode string, name string")
    found = [(r.barcode, r.name, list(r.chains), r.rows) for r in analytics.new_products(obs, catalogue).collect()]
    assert found == [("new", "New one", ["c2"], 1)]


def test_approximate_statistics_against_exact(spark):
    import math

    rows = _observations(seed=5, n=3000)
    # made-up categories so the quantiles have groups, one of them with a single row
    rows = [r[:8] + ("k%d" % (i % 4),) + r[9:] for i, r in enumerate(rows)]
    rows.append((99, 1, "c9", "z.csv", D, "solo", "S", None, "single", Decimal("7.00"), Decimal("7.00"), None))
    df = spark.createDataFrame(rows, SCHEMA)

    exact = {}
    for r in rows:
        exact.setdefault((r[2], r[4]), set()).add(r[5])
    got = {(r.chain, r.price_date): (r.approx_barcodes, r.rows) for r in analytics.distinct_barcodes_approx(df).collect()}
    assert set(got) == set(exact)
    for key, (approx, n) in got.items():
        assert n == sum(1 for r in rows if (r[2], r[4]) == key)
        assert abs(approx - len(exact[key])) <= max(2, 0.06 * len(exact[key]))

    by_cat = {}
    for r in rows:
        by_cat.setdefault(r[8], []).append(r[9])

    def lower_quantile(values, p):
        ordered = sorted(values)
        return ordered[max(math.ceil(p * len(ordered)) - 1, 0)]

    got_q = {r.category: (r.n, r.p10, r.p50, r.p90) for r in analytics.price_quantiles_approx(df).collect()}
    assert got_q == {
        c: (len(v), lower_quantile(v, 0.1), lower_quantile(v, 0.5), lower_quantile(v, 0.9)) for c, v in by_cat.items()
    }


def test_feed_profile_counts_every_line_once(spark):
    import os

    from pricelens.operators.lines import barcode_lines, feed_profile
    from pricelens.sources.tables import Tables

    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    profile = {r.chain: r for r in feed_profile(t.price_files, t.price_lines).collect()}
    lines = barcode_lines(t.price_files, t.price_lines)
    per_chain = {r.chain: r["count"] for r in lines.groupBy("chain").count().collect()}
    assert profile and set(profile) == set(per_chain)
    for chain, r in profile.items():
        assert r.rows == per_chain[chain] == r.with_barcode + r.without_barcode
        assert 0 <= r.on_sale <= r.rows


def test_ingest_totals_roll_up_per_chain(spark):
    import os

    from pricelens.plans import feeds

    for scale in ("sf0.01", "odd"):
        rows = feeds.ingest_totals(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)).collect()
        overall = [r for r in rows if r.chain_name is None]
        chains = [r for r in rows if r.chain_name is not None]
        assert len(overall) == 1 and chains
        total = overall[0]
        assert total.source_objects == sum(r.source_objects for r in chains)
        assert max(r.products for r in chains) <= total.products <= sum(r.products for r in chains)
        assert total.prices == sum(r.prices for r in chains)
        assert all(r.products <= r.source_objects and r.prices <= r.source_objects for r in rows)
