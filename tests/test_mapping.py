"""Header mapping on made-up headers."""

from pyspark.sql import functions as F

from pricelens.operators.mapping import file_layouts, map_columns_exact, map_columns_fuzzy


def _files(spark, rows):
    return spark.createDataFrame(
        [(i, chain, f"f{i}.csv", "csv", None, None, None, header) for i, (chain, header) in enumerate(rows)],
        "file_id bigint, chain string, file_name string, file_format string, published_on date, "
        "landed_at timestamp, run_id string, header array<string>",
    ).withColumn("archive_name", F.lit(None).cast("string"))


def test_sale_column_left_of_regular_is_taken_as_regular(spark):
    files = _files(spark, [("spar", ["naziv ", "MPC akcija", "MPC", "EAN"])])
    got = {r.field: (r.column_no, r.header_text) for r in map_columns_fuzzy(files).collect()}
    assert got["regular_price"] == (2, "MPC akcija")
    assert got["sale_price"] == (None, None)
    assert got["barcode"] == (4, "EAN")
    assert got["name"] == (1, "naziv ")


def test_tommy_barcode_fallback_and_zabac_layout(spark):
    files = _files(
        spark,
        [
            ("tommy", ["SIFRA_ARTIKLA", "NAZIV_ARTIKLA", "EAN_KOD", "MPC"]),
            ("zabac", ["Artikl", "Naziv artikla", "Marka", "Gramaža", "MPC", "Barcode"]),
            ("tommy", []),
        ],
    )
    got = {(r.file_id, r.field): r.column_no for r in map_columns_exact(files).collect()}
    assert got[(0, "barcode")] == 3 and got[(0, "sku")] == 1 and got[(0, "regular_price")] == 4
    assert got[(1, "barcode")] == 6 and got[(1, "unit")] == 4
    assert got[(2, "barcode")] is None
    pos = {r.file_id: r.pos for r in file_layouts(files).collect()}
    assert pos[1]["quantity"] is None and pos[1]["name"] == 2
