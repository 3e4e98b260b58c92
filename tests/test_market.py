"""Loose goods, shopping lists and promotion forecasts against plain Python and held-out days."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

from pyspark.sql import functions as F

from pricelens.operators import market
from pricelens.operators.observations import service_observations
from pricelens.plans import analytics, history, params
from pricelens.sources.tables import Tables
from tests.conftest import data_dir

DAY = dt.date(2026, 3, 21)


def test_loose_goods_meet_by_name(spark):
    rows = [
        ("2000000000001", "spar", "Jabuke  GALA ", Decimal("1.00")), ("2999999999999", "spar", "jabuke gala", Decimal("1.01")),
        ("2000000000001", "lidl", "JABUKE gala", Decimal("1.01")), ("2000000000001", "lidl", "Kruh", Decimal("2")),
        ("2000000000001", "tommy", "jabuke gala", Decimal("1.5")), ("2000000000001", "tommy", " ", Decimal("1")),
        ("3850000000001", "tommy", "Kruh", Decimal("1")), ("20000000", "tommy", "Kruh", Decimal("1")), ("2000000000001", "spar", "Kruh", None),
    ]
    found = market.compare_loose_goods(spark.createDataFrame(rows, "barcode string, chain string, name string, current_price decimal(18,4)"))
    assert {(r.article, r.chain, r.current_price, r.rows, r.cheapest) for r in found.collect()} == {
        ("jabuke gala", "spar", Decimal("1.01"), 2, True), ("jabuke gala", "lidl", Decimal("1.01"), 1, True),
        ("jabuke gala", "tommy", Decimal("1.5"), 1, False), ("kruh", "lidl", Decimal("2"), 1, True),
    }


def test_loose_goods_of_the_bundled_lists(spark, sf001):
    t, prices = Tables(spark, sf001), {}
    for r in service_observations(t.price_files, t.price_lines, DAY).select("barcode", "chain", "name", "current_price").collect():
        article = " ".join((r.name or "").lower().split())
        if r.current_price is not None and len(r.barcode) == 13 and r.barcode.isascii() and r.barcode.isdigit() and r.barcode[0] == "2" and article:
            prices.setdefault((article, r.chain), []).append(r.current_price)
    mean = {k: (sum(v) / len(v)).quantize(Decimal("0.01"), ROUND_HALF_UP) for k, v in prices.items()}
    lowest = {a: min(p for (b, _), p in mean.items() if b == a) for a, _ in mean}
    found = {(r.article, r.chain): r for r in analytics.compare_loose_goods(spark, sf001).collect()}
    assert found.keys() == mean.keys() != set()
    for key, row in found.items():
        assert (row.current_price, row.min_price, row.max_price, row.rows) == (mean[key], min(prices[key]), max(prices[key]), len(prices[key]))
        assert row.cheapest == (mean[key] == lowest[key[0]])


def test_lists_are_split_between_the_best_two_chains(spark):
    rng, chains = random.Random(4), ["spar", "konzum", "lidl", "tommy"]
    prices = {(f"p{i}", c): Decimal(rng.randint(1, 6)) for i in range(15) for c in chains if rng.random() < 0.6}
    lists = [(n, f"p{rng.randrange(16)}") for n in range(60) for _ in range(rng.randint(1, 8))] + [(99, "p15")]

    def best(products):
        found = []
        for choice in [*combinations(sorted(chains), 1), *combinations(sorted(chains), 2)]:
            costs = [min(prices[p, c] for c in choice if (p, c) in prices) for p in products if any((p, c) in prices for c in choice)]
            found.append((-len(costs), sum(costs), len(choice), choice))
        lacking, cost, _, choice = min(found)
        return len(products), -lacking, cost, choice[0], choice[1] if len(choice) > 1 else None

    priced = spark.createDataFrame([(*k, v) for k, v in prices.items()], "barcode string, store string, current_price decimal(18,4)")
    found = market.split_shopping_lists(spark.createDataFrame(lists, "list_id bigint, barcode string"), priced, chains)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == {n: best({p for m, p in lists if m == n}) for n, _ in lists}


def test_the_sums_of_many_lists_are_never_held_at_once(spark, capsys):
    lists = spark.range(1000).selectExpr("id % 300 AS list_id", "if(id % 7 = 0, NULL, string(id % 5)) AS barcode")
    priced = spark.range(5).selectExpr("string(id) AS barcode", "'spar' AS store", "CAST(id AS decimal(18,4)) AS current_price")
    found = market.split_shopping_lists(lists, priced, ["spar", "lidl"])
    assert found.count() == 300 and found.agg(F.sum("items")).first()[0] == lists.distinct().count()
    capsys.readouterr()
    found.explain()
    assert "Aggregate(keys=[list_id" not in capsys.readouterr().out


def test_forecast_beats_the_last_known_state_and_sees_no_later_day(spark):
    tables_dir = data_dir("sf0.1")
    rows = Tables(spark, tables_dir).store_prices
    found = {(r.barcode, r.store): r.probability for r in history.forecast_promotions(spark, tables_dir).collect()}
    state, outcome = {}, {}
    for r in rows.select("id", "barcode", "store", "price_date", "is_on_sale").orderBy("price_date", F.desc("id")).collect():
        if r.price_date < params.dt.date.fromisoformat(params.AS_OF):
            state[r.barcode, r.store] = bool(r.is_on_sale)
        elif str(r.price_date) == params.AS_OF:
            outcome[r.barcode, r.store] = bool(r.is_on_sale)
    assert found.keys() == state.keys() and all(0 <= p <= 1 for p in found.values())
    judged = [k for k in outcome if k in state]
    error = lambda forecast: sum((forecast[k] - outcome[k]) ** 2 for k in judged) / len(judged)
    assert len(judged) > 1000 and error(found) <= 0.9 * error(state)
    again = market.forecast_promotions(rows.where(F.col("price_date") < DAY), DAY)
    assert {(r.barcode, r.store): r.probability for r in again.collect()} == found


def test_forecast_without_examples_keeps_the_last_state(spark):
    one = [("1", "b", "spar", dt.date(2026, 3, 20), True), ("2", "c", "spar", dt.date(2026, 3, 1), None), ("3", "d", "spar", DAY, True)]
    found = market.forecast_promotions(spark.createDataFrame(one, "id string, barcode string, store string, price_date date, is_on_sale boolean"), DAY)
    assert {r.barcode: r.probability for r in found.collect()} == {"b": 1.0, "c": 0.0}
