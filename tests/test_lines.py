"""Single steps on price-list lines: expected rows for made-up lines."""

import datetime as dt
from decimal import Decimal as D

from pricelens.operators import lines

DAY = dt.date(2026, 3, 21)


def test_aliases_take_the_first_tag_with_text(spark):
    files = spark.createDataFrame(
        [(1, "xml", ["Naziv", "naziv", "ean", "MPC", "marka"]), (2, "csv", ["naziv"])], "file_id bigint, file_format string, header array<string>"
    )
    cells = [(1, 1, ["Kruh", " ", " 385 ", "1,5", None]), (1, 2, ["Kruh", " Sol "]), (2, 1, ["x"])]
    got = lines.coalesce_aliases(files, spark.createDataFrame(cells, "file_id bigint, line_no int, cells array<string>")).collect()
    assert {r.line_no: (r.name, r.barcode, r.regular_price, r.brand) for r in got} == {1: ("Kruh", "385", "1,5", None), 2: ("Sol", None, None, None)}


def test_rules_for_a_usable_price(spark):
    rows = spark.createDataFrame([(1, i, p) for i, p in enumerate([None, D("0"), D("-1"), D("2")])], "file_id bigint, line_no int, current_price decimal(18,4)")
    got = {r.line_no: (r.keep_service, r.keep_archive, r.keep_api) for r in lines.filter_priced(rows).collect()}
    assert got == {0: (False, False, False), 1: (True, False, False), 2: (True, True, False), 3: (True, True, True)}


def test_sale_flags_of_both_loads(spark):
    header = ["Naziv", "Barkod", "Maloprodajna cijena", "Akcijska cijena"]
    files = spark.createDataFrame(
        [(1, "spar", "a.csv", "csv", None, DAY, dt.datetime(2026, 3, 21), "r", header)],
        "file_id bigint, chain string, file_name string, file_format string, archive_name string, published_on date, landed_at timestamp, run_id string, header array<string>",
    )
    cells = [(1, i, ["Sol", "1", "2,00", sale]) for i, sale in enumerate(["1,50", "0,00", "", "nema"])]
    got = lines.sale_flag_lines(files, spark.createDataFrame(cells, "file_id bigint, line_no int, cells array<string>")).collect()
    assert {r.line_no: (r.on_sale_service, r.on_sale_row_level) for r in got} == {0: (True, True), 1: (False, True), 2: (False, False), 3: (False, False)}


def test_product_and_price_rows(spark):
    long = "č" * 299 + " x"
    raw = spark.createDataFrame(
        [(1, 1, "b", long, " Brand ", "c" * 250, None), (1, 2, "b", None, None, None, "kom" * 20)],
        "file_id bigint, line_no int, barcode string, raw_name string, raw_brand string, raw_category string, raw_unit string",
    )
    got = {r.line_no: (r.name, r.brand, r.category, r.unit) for r in lines.project_products(raw).collect()}
    assert got == {1: ("č" * 299, "Brand", "c" * 200, None), 2: ("", None, None, ("kom" * 20)[:50])}
    prices = spark.createDataFrame(
        [(1, 1, "b", "spar", D("1.005"), D("2.004"), None, False), (1, 2, "b", "spar", None, D("1"), None, False)],
        "file_id bigint, line_no int, barcode string, chain string, current_price decimal(18,4), regular_price decimal(18,4), sale_price decimal(18,4), is_on_sale boolean",
    )
    got = [tuple(r)[2:] for r in lines.project_prices(prices, DAY).collect()]
    assert got == [("b", "spar", DAY, D("1.01"), D("2.00"), None, False)]
