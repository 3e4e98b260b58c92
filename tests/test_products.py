"""Barcode repair and recovery, and agreement of price sources, on made-up rows."""

from decimal import Decimal

from pricelens.operators import barcodes, offers


def test_gtin_of_damaged_spellings(spark):
    expected = {
        "70000000034": "0070000000034",
        "0070000000034.0": "0070000000034",
        " 0070000 000034 ": "0070000000034",
        "0070000000034": "0070000000034",
        "70000000035": None,
        "7000000003.4": None,
        "0070000000034.0.0": None,
        "0000000000000": None,
        "1234567": None,
        "nan": None,
        "": None,
    }
    rows = spark.createDataFrame([(b,) for b in [*expected, None, "nan"]], "barcode string")
    assert {r.barcode: r.gtin for r in barcodes.repair_barcodes(rows, rows).collect()} == expected
    assert barcodes.repair_barcodes(rows, rows).count() == len(expected)


def test_missing_barcodes_come_from_the_article_code_then_the_name(spark):
    rows = [
        (1, 1, "p", "b1", "Milk", "s1"),
        (1, 2, "p", "b2", "Milk", "s1"),
        (1, 3, "p", "b2", "MI LK", "s1"),
        (1, 4, "p", "b4", "Bread", None),
        (1, 5, "p", "b3", "bread ", None),
        (1, 6, "q", "b9", "Eggs", "s9"),
        (2, 1, "p", None, "Bread", "s1"),  # the code wins over the name
        (2, 2, "p", "nan", "B READ", "s7"),  # unknown code: by name, a tie
        (2, 3, "p", "", "Eggs", "s9"),  # known in another chain only
        (2, 4, "p", None, "", None),
    ]
    lines = spark.createDataFrame(rows, "file_id long, line_no int, chain string, barcode string, name string, sku string")
    got = {r.line_no: (r.file_id, r.barcode, r.matched_by) for r in barcodes.recover_missing_barcodes(lines).collect()}
    assert got == {1: (2, "b2", "sku"), 2: (2, "b3", "name"), 3: (2, None, None), 4: (2, None, None)}


def test_sources_are_compared_per_chain(spark):
    def prices(*rows):
        return spark.createDataFrame([(b, s, Decimal(p) if p else None) for b, s, p in rows], "barcode string, store string, current_price decimal(18,4)")

    got = offers.reconcile_sources(
        prices(("a", "zabac", "2"), ("b", "spar", "1"), ("c", "lidl", "0")),
        prices(("a", "Žabac - Split", "1"), ("a", "Žabac - Zadar", "2.0001"), ("c", "Lidl - Split", "3")),
        prices(("a", "Žabac - 1 - x", "3"), ("b", "Spar", None), ("d", "Spar - 2", "1")),
    )
    rows = {r.barcode: (r.chain, r.list_price, r.archive_price, r.api_price, r.spread) for r in got.collect()}
    assert rows["a"][:4] == ("zabac", Decimal("2"), Decimal("1.5001"), Decimal("3"))
    assert abs(rows["a"][4] - 1.4999 / 1.5001) < 1e-9
    assert rows["c"] == ("lidl", Decimal("0"), Decimal("3"), None, None)
    assert set(rows) == {"a", "c"}
