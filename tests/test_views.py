"""Read-side queries on made-up price rows, including ties, zeros and duplicates."""

import datetime as dt
from decimal import Decimal

from pricelens.operators import analytics, history, views

SCHEMA = (
    "id string, barcode string, store string, price_date date, current_price decimal(18,4), "
    "regular_price decimal(18,4), sale_price decimal(18,4), is_on_sale boolean"
)
D = dt.date(2026, 3, 21)


def test_cheapest_today_ties_and_nulls(spark):
    rows = [
        ("1", "a", "spar", D, Decimal("1.00"), None, None, False),
        ("2", "a", "lidl", D, Decimal("1.00"), None, None, False),
        ("3", "a", "konzum", D, None, None, None, False),
        ("4", "b", "konzum", D, None, None, None, False),
        ("5", "c", "tommy", D, Decimal("0"), Decimal("2"), Decimal("0"), False),
        ("6", "c", "lidl", D, Decimal("1.5"), None, None, False),
        ("7", "c", "lidl", D - dt.timedelta(days=1), Decimal("0.1"), None, None, False),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.barcode: (r.store, r.current_price) for r in views.cheapest_today(df, D).collect()}
    assert got == {"a": ("lidl", Decimal("1.0000")), "c": ("tommy", Decimal("0.0000"))}


def test_sale_periods_and_changes(spark):
    def day(n):
        return D - dt.timedelta(days=n)

    rows = [
        ("1", "a", "s", day(5), Decimal("2"), None, Decimal("1.5"), True),
        ("2", "a", "s", day(4), Decimal("2"), None, Decimal("1.4"), True),
        ("9", "a", "s", day(4), Decimal("9"), None, Decimal("0.1"), False),
        ("3", "a", "s", day(2), Decimal("2.5"), None, None, True),
        ("4", "a", "s", day(1), Decimal("2.5"), None, None, None),
        ("5", "a", "s", day(0), Decimal("3"), None, Decimal("2.9"), True),
    ]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("created_at", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(None).cast("timestamp"))
    periods = sorted((r.start_date, r.end_date, r.days, r.min_sale_price) for r in history.sale_periods(df).collect())
    assert periods == [
        (day(5), day(4), 2, Decimal("1.4000")),
        (day(2), day(2), 1, None),
        (day(0), day(0), 1, Decimal("2.9000")),
    ]
    changes = sorted((r.price_date, r.previous_date, float(r.change_pct)) for r in history.price_change_events(df).collect())
    assert changes == [(day(2), day(4), 25.0), (day(0), day(1), 20.0)]


CATALOGUE = "barcode string, name string, category string, unit string, quantity decimal(18,6)"


def _brute_ranking(prices, products, day, top):
    """The ranking written out in plain Python: every offer, sorted, cut per group."""
    packs = {}
    for barcode, name, category, unit, quantity in products:
        if unit is not None and quantity is not None and quantity > 0:
            packs[barcode] = (name, category, quantity, unit)
    groups = {}
    for _, barcode, store, price_date, current, *_ in prices:
        if price_date != day or current is None or current <= 0 or barcode not in packs:
            continue
        name, category, size, unit = packs[barcode]
        unit_price = (current / size).quantize(Decimal("0.000001"), rounding="ROUND_HALF_UP")
        groups.setdefault((category, unit), []).append((unit_price, barcode, store, name, current, size))
    out = set()
    for (category, unit), offers in groups.items():
        for rank, (unit_price, barcode, store, name, current, size) in enumerate(sorted(offers)[:top], 1):
            out.add((category, unit, rank, barcode, name, store, current, size, unit_price))
    return out


def test_unit_price_ranking_matches_brute_force(spark):
    # made-up catalogue: one hot category holding most offers, a NULL category,
    # equal unit prices from different pack sizes, and a product without a pack
    products = [(f"h{i:03d}", f"Hot {i}", "hot", "kg", Decimal(1 + i % 4)) for i in range(60)]
    products += [
        ("n1", "Nocat 1", None, "l", Decimal("0.5")),
        ("n2", "Nocat 2", None, "l", Decimal("1")),
        ("p1", "Loose", "hot", "kg", None),
        ("z1", "Zero size", "hot", "kg", Decimal("0")),
    ]
    prices = []
    for i in range(60):
        for j, store in enumerate(["s1", "s2", "s3"]):
            price = Decimal(1 + (i * 7 + j * 3) % 11) * (1 + i % 4) / 4
            prices.append((f"{i}-{j}", f"h{i:03d}", store, D, price, None, None, False))
    prices += [
        ("x1", "n1", "s1", D, Decimal("1.00"), None, None, False),
        ("x2", "n2", "s1", D, Decimal("2.00"), None, None, False),
        ("x3", "n2", "s2", D, Decimal("0"), None, None, False),
        ("x4", "n2", "s2", D - dt.timedelta(days=1), Decimal("0.10"), None, None, False),
        ("x5", "p1", "s1", D, Decimal("0.01"), None, None, False),
        ("x6", "z1", "s1", D, Decimal("0.01"), None, None, False),
        ("x7", "h000", "s9", D, None, None, None, False),
    ]
    sp = spark.createDataFrame(prices, SCHEMA)
    mp = spark.createDataFrame(products, CATALOGUE)
    got = analytics.unit_price_ranking(sp, mp, D, top=7)
    rows = {tuple(r) for r in got.collect()}
    assert rows == _brute_ranking(prices, products, D, 7)
    assert {(r[0], r[1]) for r in rows} == {("hot", "kg"), (None, "l")}


def test_promotion_depth_counts_and_discounts(spark):
    rows = [
        ("1", "a", "s", D, Decimal("2"), Decimal("2"), None, False),
        ("2", "b", "s", D, Decimal("1.5"), Decimal("2"), Decimal("1.5"), True),
        ("3", "c", "s", D, Decimal("1"), Decimal("4"), Decimal("1"), True),
        ("4", "d", "s", D, Decimal("1"), Decimal("0"), Decimal("1"), True),
        ("5", "e", "s", D, None, None, None, True),
        ("6", "f", "s", D, Decimal("3"), None, None, None),
        ("7", "a", "t", D, Decimal("2"), Decimal("2"), None, False),
    ]
    got = {(r.store, r.price_date): r for r in analytics.promotion_depth(spark.createDataFrame(rows, SCHEMA)).collect()}
    s = got[("s", D)]
    assert (s.priced_rows, s.sale_rows) == (5, 3)
    assert abs(s.sale_share - 0.6) < 1e-12
    assert abs(s.mean_discount - (0.25 + 0.75) / 2) < 1e-12
    assert abs(s.max_discount - 0.75) < 1e-12
    t = got[("t", D)]
    assert (t.priced_rows, t.sale_rows, t.sale_share, t.mean_discount) == (1, 0, 0.0, None)


def test_frequent_barcodes_matches_exact_counts(spark):
    # made-up observations: one barcode holds a third of all rows, one sits
    # exactly on the threshold, the rest are rare
    barcodes = ["hot"] * 100 + ["edge"] * 3 + [f"r{i}" for i in range(197)]
    obs = spark.createDataFrame([(b,) for b in barcodes], "barcode string")
    got = {r.barcode: r.est_rows for r in analytics.frequent_barcodes(obs, share=0.01).collect()}
    counts = {b: barcodes.count(b) for b in set(barcodes)}
    assert got == {b: n for b, n in counts.items() if n >= 0.01 * len(barcodes)} == {"hot": 100, "edge": 3}


def test_cheapest_store_share_matches_brute_force(spark):
    # made-up prices: ties between stores, a repeated row, a product only one
    # store prices, a NULL price and rows of another day
    y = D - dt.timedelta(days=1)
    rows = [
        ("1", "a", "s1", D, Decimal("1.00"), None, None, False),
        ("2", "a", "s2", D, Decimal("1.00"), None, None, False),
        ("3", "a", "s3", D, Decimal("2.00"), None, None, False),
        ("4", "b", "s2", D, Decimal("0.50"), None, None, False),
        ("5", "b", "s3", D, Decimal("0.40"), None, None, False),
        ("6", "b", "s3", D, Decimal("0.40"), None, None, False),
        ("7", "c", "s1", D, Decimal("3.00"), None, None, False),
        ("8", "d", "s1", D, None, None, None, False),
        ("9", "d", "s2", D, Decimal("1.00"), None, None, False),
        ("10", "e", "s1", y, Decimal("0.10"), None, None, False),
        ("11", "e", "s2", D, Decimal("0.20"), None, None, False),
        ("12", "e", "s3", D, Decimal("0.20"), None, None, False),
    ]
    today = [(r[1], r[2], r[4]) for r in rows if r[3] == D and r[4] is not None]
    stores_of = {}
    for barcode, store, price in today:
        stores_of.setdefault(barcode, set()).add(store)
    contested = {b for b, s in stores_of.items() if len(s) >= 2}
    winner = {b: min((p, s) for bb, s, p in today if bb == b)[1] for b in contested}
    expected = {}
    for store in {s for b, s, _ in today if b in contested}:
        offered = len({b for b, s, _ in today if s == store and b in contested})
        wins = sum(1 for w in winner.values() if w == store)
        expected[store] = (offered, wins, wins / offered, wins / len(contested))
    got = {r.store: (r.offered, r.wins, r.win_rate, r.win_share) for r in analytics.cheapest_store_share(spark.createDataFrame(rows, SCHEMA), D).collect()}
    assert got == expected
    assert got["s1"][:2] == (1, 1) and got["s2"][:2] == (3, 1) and got["s3"][:2] == (3, 1)


def test_price_volatility_of_a_known_series(spark):
    def day(n):
        return D - dt.timedelta(days=n)

    rows = [
        ("1", "a", "s", day(4), Decimal("1"), None, None, False),
        ("2", "a", "s", day(3), Decimal("1"), None, None, False),
        ("3", "a", "s", day(1), Decimal("2"), None, None, False),
        ("9", "a", "s", day(1), Decimal("7"), None, None, False),
        ("4", "a", "s", day(0), Decimal("1"), None, None, False),
        ("5", "a", "s", day(2), None, None, None, False),
        ("6", "z", "s", day(0), Decimal("0"), None, None, False),
    ]
    got = {r.barcode: r for r in history.price_volatility(spark.createDataFrame(rows, SCHEMA)).collect()}
    a = got["a"]
    assert (a.days, a.first_date, a.last_date, a.changes) == (4, day(4), day(0), 2)
    assert (a.min_price, a.max_price) == (Decimal("1"), Decimal("2"))
    assert abs(a.mean_price - 1.25) < 1e-12 and abs(a.stddev_price - 0.1875 ** 0.5) < 1e-12
    assert abs(a.cv - 0.1875 ** 0.5 / 1.25) < 1e-12
    assert (got["z"].days, got["z"].changes, got["z"].cv) == (1, 0, None)


def test_price_outliers_match_brute_force(spark):
    import statistics

    # made-up observations: a hot barcode with a misplaced decimal point, values
    # exactly at the factor bounds, and a barcode with too few rows to judge
    prices = {
        "hot": [Decimal("2.00")] * 40 + [Decimal("20.0"), Decimal("0.20"), Decimal("6.00"), Decimal("0.6667")],
        "few": [Decimal("1"), Decimal("100")],
        "even": [Decimal("1"), Decimal("2"), Decimal("3"), Decimal("4"), Decimal("40"), Decimal("0.1")],
    }
    rows = []
    for barcode, values in prices.items():
        for i, v in enumerate(values):
            rows.append((len(rows), i, barcode, "c", v))
    obs = spark.createDataFrame(rows, "file_id long, line_no int, barcode string, chain string, current_price decimal(18,4)")
    got = {(r.file_id, r.median_price) for r in analytics.price_outliers(obs, min_rows=5, factor=3).collect()}
    expected = set()
    for file_id, _, barcode, _, v in rows:
        values = prices[barcode]
        if len(values) < 5:
            continue
        med = Decimal(str(statistics.median(values))).quantize(Decimal("0.0001"))
        if v > med * 3 or v < med / 3:
            expected.add((file_id, med))
    assert got == expected and len(expected) == 4


def test_basket_cost_matches_brute_force(spark):
    # made-up lines: the shared in-store code is the most observed but left out,
    # one chain lacks a basket item, and ties in counts go to the smaller barcode
    seen = ["x"] * 9 + ["a"] * 5 + ["b"] * 4 + ["c"] * 4 + ["d"] * 1
    obs = spark.createDataFrame([(b,) for b in seen], "barcode string")
    prices = [
        ("a", "p", Decimal("1.00")), ("b", "p", Decimal("2.00")), ("c", "p", Decimal("9.00")),
        ("a", "q", Decimal("0.50")), ("b", "q", Decimal("1.00")),
        ("a", "r", Decimal("0.10")), ("d", "r", Decimal("0.10")),
        ("x", "s", Decimal("0.01")),
    ]
    rows = spark.createDataFrame(prices, "barcode string, store string, current_price decimal(18,4)")
    got = {r.chain: (r.items_found, r.basket_cost, r.complete, r.rank) for r in analytics.basket_cost_by_store(obs, rows, size=3, exclude="x").collect()}

    counts = {b: seen.count(b) for b in set(seen) if b != "x"}
    basket = sorted(counts, key=lambda b: (-counts[b], b))[:3]
    per_chain = {}
    for chain in {c for _, c, _ in prices}:
        found = [p for b, c, p in prices if c == chain and b in basket]
        per_chain[chain] = (len(found), sum(found, Decimal(0)), len(found) == 3)
    order = sorted(per_chain, key=lambda c: (not per_chain[c][2], per_chain[c][1], c))
    expected = {c: (*per_chain[c], order.index(c) + 1) for c in per_chain}
    assert basket == ["a", "b", "c"]
    assert got == expected and got["p"] == (3, Decimal("12.0000"), True, 1)
