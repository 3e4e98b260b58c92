"""Cleaning rules on hand-made values, including odd ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pricelens.functions import prices, text

D = dt.date(2026, 3, 21)


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_clean_price_vectors(spark):
    values = ["2,49", "2,49 €", ",5", "-1,50", "-5", "1.234,56", "1,99 EUR/kom.", "2 x 3", "nema", "", None, "0,00"]
    plain = _one_col(spark, values, lambda c: prices.clean_price(c))
    signed = _one_col(spark, values, lambda c: prices.clean_price(c, True))
    d = Decimal
    assert plain == [d("2.49"), d("2.49"), d("0.5"), d("1.5"), d("5"), None, None, d("23"), None, None, None, d("0")]
    assert signed[3] == d("-1.5") and signed[4] == d("-5")
    assert signed[5] is None and signed[6] is None


def test_extract_first_number_vectors(spark):
    values = ["2,49", "2,49 €", ",5", "-1,50", "-5", "1.234,56", "1,99 EUR/kom.", "2 x 3", "nema", None]
    got = _one_col(spark, values, prices.extract_first_number)
    d = Decimal
    assert got == [d("2.49"), d("2.49"), d("0.5"), d("-1.5"), d("5"), d("1.234"), d("1.99"), d("2"), None, None]


def test_quantity_from_name_vectors(spark):
    rows = [
        ("Mlijeko 2,8% 1L", None, Decimal("1")),
        ("Čokolada 100 g", None, Decimal("0.1")),
        ("Sok 330ML", None, Decimal("0.33")),
        ("Pivo 6x0,5 l", None, Decimal("0.5")),
        ("Jaja 10/1", None, Decimal("10")),
        ("Papir 0 g 8/1", None, Decimal("8")),
        ("Vino 7,5 dl", "0,75", Decimal("0.75")),
        ("Kruh", None, None),
        (None, "2 kom", Decimal("2")),
    ]
    df = spark.createDataFrame([(i, n, q) for i, (n, q, _) in enumerate(rows)], "i int, name string, qty string")
    got = [r[0] for r in df.orderBy("i").select(prices.quantity_from_name("name", "qty")).collect()]
    assert got == [e for _, _, e in rows]


def test_pack_from_name_vectors(spark):
    rows = [
        ("Mlijeko 2,8% 1L", (Decimal("1"), "l")),
        ("Čokolada 100 g", (Decimal("0.1"), "kg")),
        ("Sok 330ML", (Decimal("0.33"), "l")),
        ("Brašno 5 KG", (Decimal("5"), "kg")),
        ("Maramice 3 kom", (Decimal("3"), "kom")),
        ("Jaja 10/1", (Decimal("10"), "kom")),
        ("Papir 0 g 8/1", (Decimal("8"), "kom")),
        ("Vino 7,5 dl", None),
        ("Kruh", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(i, n) for i, (n, _) in enumerate(rows)], "i int, name string")
    got = [r[0] for r in df.orderBy("i").select(prices.pack_from_name("name")).collect()]
    assert [None if g is None else (g["size"], g["unit"]) for g in got] == [e for _, e in rows]


def test_location_from_filename_vectors(spark):
    names = [
        "konzum_ivanicgrad.csv",
        "dir/PROIZVODI-2026-03-21.xml",
        "hiper_zagreb_10000_ilica_12_20260321_0330.csv",
        "a_1.csv",
        "SupermarketTrg-Grada-Vukovara-8-Velika-Gorica-10410-21.03.2026-7.00h-C30.csv",
        ".hidden",
    ]
    got = _one_col(spark, names, text.location_from_filename)
    assert got[:5] == [
        "Konzum Ivanicgrad",
        "Proizvodi",
        "Hiper Zagreb Ilica",
        "a 1",
        "Gorica 21.03.2026 7.00h C30",
    ]
    assert got[5] == ".hidden"


def test_barcode_cleaning(spark):
    values = [" 385 01 ", "0012", "", "nan", "38501.0", " 385 01\t", None]
    csv = _one_col(spark, values, text.clean_barcode_csv)
    xml = _one_col(spark, values, text.clean_barcode_xml)
    archive = _one_col(spark, values, text.clean_barcode_archive)
    assert csv == ["38501", "0012", "", "nan", "38501.0", "38501", None]
    assert xml[0] == "385 01" and xml[5] == "385 01"
    assert archive[4] == "38501" and archive[1] == "0012"
    valid = _one_col(spark, csv, text.is_valid_barcode)
    assert valid == [True, True, False, False, True, True, None] or valid[:6] == [True, True, False, False, True, True]


def test_store_label_and_words(spark):
    df = spark.createDataFrame([("konzum", "ZAGREB "), ("SPAR", "Split")], "chain string, city string")
    got = [r[0] for r in df.select(text.store_label("chain", "city")).collect()]
    assert got == ["Konzum - ZAGREB ", "Spar - Split"]
    words = spark.createDataFrame([("Čokolada MLIJEČNA, 2.8% bio-mlijeko",)], "n string").select(text.word_tokens("n")).first()[0]
    assert words == ["čokolada", "mliječna", "2", "8", "bio", "mlijeko"]


def test_zero_sale_price_kept_or_read_as_missing(spark):
    from pricelens import profiles
    from pricelens.operators.observations import normalise

    fields = profiles.STANDARD_FIELDS

    def raw(line_no, regular, sale):
        cells = {f: None for f in fields}
        cells.update({"barcode": "3850000000001", "name": "Mlijeko 1 l", "regular_price": regular, "sale_price": sale})
        return (1, line_no, "konzum", "a.csv", "csv", D, "A", *[cells[f] for f in fields])

    schema = "file_id long, line_no int, chain string, source_file string, file_format string, price_date date, location string, " + ", ".join(
        f"raw_{f} string" for f in fields
    )
    df = spark.createDataFrame([raw(1, "2,49", "0,00"), raw(2, "2,49", "1,99"), raw(3, "2,49", None)], schema)

    def current(**kw):
        return {r.line_no: (r.current_price, r.is_on_sale) for r in normalise(df, **kw).collect()}

    assert current() == {1: (Decimal("0"), False), 2: (Decimal("1.99"), True), 3: (Decimal("2.49"), False)}
    assert current(zero_sale_as_null=True) == {1: (Decimal("2.49"), False), 2: (Decimal("1.99"), True), 3: (Decimal("2.49"), False)}
