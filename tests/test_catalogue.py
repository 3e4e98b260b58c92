"""Catalogue records by agreement between chains, on made-up descriptions and on the bundled tables."""

import random
from collections import Counter

from pricelens.operators.catalogue import CHOSEN, consolidate, descriptions
from pricelens.plans import products
from pricelens.plans.warehouse import Warehouse
from pricelens.sources.api_json import read_api_objects

COLUMNS = "chain string, barcode string, name string, brand string, category string"


def _agreed(rows):
    """The same choice in plain Python: {barcode: (name, brand, category, chains)}."""
    found = {}
    for barcode in {r[1] for r in rows}:
        own = [r for r in rows if r[1] == barcode]
        record = []
        for k in range(2, 5):
            values = [(r[0], " ".join(r[k].split())) for r in own if r[k] and r[k].strip()]
            groups = {v.lower() for _, v in values}
            if not groups:
                record.append("" if k == 2 else None)
                continue
            best = min(groups, key=lambda g: (-len({c for c, v in values if v.lower() == g}), -sum(v.lower() == g for _, v in values), g))
            spellings = Counter(v for _, v in values if v.lower() == best)
            record.append(min(spellings, key=lambda v: (-spellings[v], v)))
        found[barcode] = (*record, len({r[0] for r in own}))
    return found


def _records(df):
    return {r.barcode: (r.name, r.brand, r.category, r.chains) for r in df.collect()}


def test_most_chains_win_then_most_rows_then_the_first_text(spark):
    rows = [
        ("a", "1", "Milk 1l", "Dukat", None),
        ("a", "1", "Milk 1l", "Dukat", None),
        ("a", "1", "Milk 1l", "Dukat", None),
        ("b", "1", "MILK", "", None),
        ("c", "1", " milk  ", "Vindija", None),  # two chains beat three rows; equal spellings: capitals sort first
        ("a", "2", "b", "x", "Tea"),
        ("b", "2", "A", "x", "tea"),
        ("b", "2", "A", "X", "tea"),
        ("a", "3", None, " ", ""),
    ]
    assert _records(consolidate(spark.createDataFrame(rows, COLUMNS))) == {
        "1": ("MILK", "Dukat", None, 3),
        "2": ("A", "x", "tea", 2),
        "3": ("", None, None, 1),
    }


def test_agreement_matches_plain_python_with_a_shared_code(spark):
    rng = random.Random(3)
    words = ["Čaj", "čaj", "ČAJ ", "Sok  od\tjabuke", "sok od jabuke", "Kruh", "", None, " ", "Ž", "z"]
    rows = [(rng.choice("abcd"), rng.choice(["shared"] * 5 + [str(i) for i in range(60)]), *rng.choices(words, k=3)) for _ in range(3000)]
    expected = _agreed(rows)
    assert _records(consolidate(spark.createDataFrame(rows, COLUMNS))) == expected
    rng.shuffle(rows)
    assert _records(consolidate(spark.createDataFrame(rows, COLUMNS).repartition(7))) == expected
    assert consolidate(spark.createDataFrame([], COLUMNS)).count() == 0


def test_sources_meet_on_repaired_barcodes_and_chain_codes(spark):
    lists = spark.createDataFrame([("zabac", "0070000000034", "Tea", None, None)], COLUMNS)
    archive = spark.createDataFrame([("spar", "70000000034.0", "Tea", None, None), ("spar", "nan", "Lost", None, None)], COLUMNS)
    body = '[{"ean": "", "gtin": "70000000034", "name": "", "product_name": "Tea"}, {"name": "No code"}]'
    batches = spark.createDataFrame([(1, "Žabac", None, body)], "batch_id long, chain_name string, fetched_at timestamp, body string")
    found = descriptions(lists, archive, read_api_objects(batches)).collect()
    assert sorted((r.chain, r.barcode, r.name) for r in found) == [("spar", "0070000000034", "Tea"), *[("zabac", "0070000000034", "Tea")] * 2]


def test_records_reach_the_catalogue_and_leave_other_columns(spark, sf0001, tmp_path):
    spark.conf.set("pricelens.warehouse", str(tmp_path))
    try:
        records = {r.barcode: r for r in products.consolidate_catalogue(spark, sf0001).collect()}
        after = {r.barcode: r for r in Warehouse.open(spark, str(tmp_path)).read("master_products").collect()}
    finally:
        spark.conf.unset("pricelens.warehouse")
    before = {r.barcode: r for r in spark.read.parquet(f"{sf0001}/master_products.parquet").collect()}
    assert records and set(after) == set(before) | set(records)
    for barcode, row in after.items():
        if barcode in records:
            assert all((row[c] or "") == (records[barcode][c] or "")[: len(row[c] or "")] for c in CHOSEN)
        if barcode in before:
            assert (row.unit, row.quantity, row.image_url) == tuple(before[barcode][c] for c in ("unit", "quantity", "image_url"))
