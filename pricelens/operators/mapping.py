"""Header mapping: which cell of a price line holds which standard field.

A price list carries its own header, and headers differ between chains and
even between files of one chain.  The mapping is resolved once per file on the
small ``price_files`` table, as array expressions over the header, and the
resulting positions are joined to the (large) ``price_lines`` table.  Nothing
is ever applied to lines by column position alone, so files with reordered
columns never shift values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens import profiles
from pricelens.functions.text import unicode_trim
from pricelens.operators.common import file_day


def _positions_sequence(header: Column) -> Column:
    return F.sequence(F.lit(1), F.greatest(F.size(header), F.lit(1)))


def fuzzy_positions(header: Column, hints: dict | None = None, fields: list | None = None) -> Column:
    """1-based header position per field (0 when missing), in ``fields`` order.

    Fields are resolved in order; each takes the leftmost cell not claimed by
    an earlier field whose trimmed, lower-cased text contains any of its hints.
    """
    hints = hints or profiles.FUZZY_HINTS
    fields = fields or profiles.STANDARD_FIELDS
    specs = F.array(*[F.array(*[F.lit(h) for h in hints[f]]) for f in fields])
    idx = _positions_sequence(header)

    def resolve(cells):
        def step(claimed, field_hints):
            candidates = F.filter(
                idx,
                lambda i: ~F.array_contains(claimed, i)
                & F.exists(field_hints, lambda h: F.coalesce(F.try_element_at(cells, i).contains(h), F.lit(False))),
            )
            return F.concat(claimed, F.array(F.coalesce(F.try_element_at(candidates, F.lit(1)), F.lit(0))))

        return F.aggregate(specs, F.array().cast("array<int>"), step)

    # as a lambda's argument the cells are cleaned once a header, not again for every comparison
    cleaned = F.array(F.transform(header, lambda h: F.lower(unicode_trim(h))))
    return F.element_at(F.transform(cleaned, resolve), 1)


def exact_positions(header: Column, layout: dict) -> dict:
    """Field -> position of the first header cell equal (after trimming) to its name; 0 if none."""
    cells = F.transform(header, lambda h: unicode_trim(h))
    return {field: F.array_position(cells, F.lit(name)).cast("int") for name, field in layout.items()}


def tommy_positions(header: Column) -> dict:
    """Exact tommy layout, with a barcode fallback when BARKOD_ARTIKLA is absent."""
    pos = exact_positions(header, profiles.EXACT_LAYOUTS["tommy"])
    mapped = F.array(*[p for f, p in pos.items() if f != "barcode"])
    cells = F.transform(header, lambda h: F.upper(unicode_trim(h)))
    idx = _positions_sequence(header)
    fallback = F.filter(
        idx,
        lambda i: ~F.array_contains(mapped, i)
        & F.exists(
            F.array(*[F.lit(t) for t in profiles.TOMMY_BARCODE_FALLBACK]),
            lambda t: F.coalesce(F.try_element_at(cells, i).contains(t), F.lit(False)),
        ),
    )
    pos["barcode"] = F.when(pos["barcode"] > 0, pos["barcode"]).otherwise(
        F.coalesce(F.try_element_at(fallback, F.lit(1)), F.lit(0))
    )
    return pos


def sku_position(header: Column) -> Column:
    """Position of the chain's article code: a cell containing 'šifra'/'sifra' or equal to 'artikl'; 0 if none."""
    cells = F.transform(header, lambda h: F.lower(unicode_trim(h)))
    idx = _positions_sequence(header)
    found = F.filter(
        idx,
        lambda i: F.coalesce(
            F.try_element_at(cells, i).contains("šifra")
            | F.try_element_at(cells, i).contains("sifra")
            | (F.try_element_at(cells, i) == "artikl"),
            F.lit(False),
        ),
    )
    return F.coalesce(F.try_element_at(found, F.lit(1)), F.lit(0))


def _null_if_zero(c: Column) -> Column:
    return F.when(c > 0, c).cast("int")


def _positions_array(pos: dict) -> Column:
    return F.array(*[pos.get(f, F.lit(0)).cast("int") for f in profiles.STANDARD_FIELDS])


def _positions_struct(arr: Column) -> Column:
    return F.struct(*[_null_if_zero(arr[i]).alias(f) for i, f in enumerate(profiles.STANDARD_FIELDS)])


def layout_positions(chain: Column, header: Column, mapping: str = "chain") -> Column:
    """Positions (1-based; 0 = missing) of the ten standard fields as an array, under the chain's mapping.

    tommy and zabac use their exact export layouts, every other chain the
    fuzzy hints; ``mapping='fuzzy'`` applies the hints to every chain.
    """
    fuzzy = fuzzy_positions(header)
    if mapping == "fuzzy":
        return fuzzy
    tommy = _positions_array(tommy_positions(header))
    zabac = _positions_array(exact_positions(header, profiles.EXACT_LAYOUTS["zabac"]))
    return F.when(chain == "tommy", tommy).when(chain == "zabac", zabac).otherwise(fuzzy)


def file_layouts(price_files: DataFrame, mapping: str = "chain") -> DataFrame:
    """One row per file with its day and the positions of its standard fields.

    Columns: file_id, chain, file_name, file_format, day, landed_at, run_id,
    archive_name, published_on, n_cells, pos (struct of ten ints, NULL = missing).
    The positions are computed once per file as an array, then spread into
    the struct, so the mapping expression is evaluated (and compiled) once.
    """
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    with_array = price_files.select(
        "file_id",
        "chain",
        "file_name",
        "file_format",
        file_day().alias("day"),
        "landed_at",
        "published_on",
        "run_id",
        "archive_name",
        F.coalesce(F.size("header"), F.lit(0)).alias("n_cells"),
        layout_positions(F.col("chain"), header, mapping).alias("_positions"),
    )
    return with_array.select(
        *[c for c in with_array.columns if c != "_positions"], _positions_struct(F.col("_positions")).alias("pos")
    )


def map_columns_fuzzy(price_files: DataFrame) -> DataFrame:
    """Per file and standard field: the header cell the fuzzy hints assign, NULL when missing."""
    fields = F.array(*[F.lit(f) for f in profiles.STANDARD_FIELDS])
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    return (
        price_files.select("file_id", header.alias("header"), fuzzy_positions(header).alias("p"))
        .select("file_id", "header", F.posexplode(F.arrays_zip(fields.alias("field"), F.col("p").alias("pos"))))
        .select(
            "file_id",
            F.col("col.field").alias("field"),
            _null_if_zero(F.col("col.pos")).alias("column_no"),
            F.try_element_at("header", _null_if_zero(F.col("col.pos"))).alias("header_text"),
        )
    )


def map_columns_exact(price_files: DataFrame) -> DataFrame:
    """Per tommy and zabac file and field of its chain's layout: the matching header position."""
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    parts = []
    for chain in ("tommy", "zabac"):
        layout = profiles.EXACT_LAYOUTS[chain]
        pos = tommy_positions(header) if chain == "tommy" else exact_positions(header, layout)
        fields = list(layout.values())
        entries = F.array(*[F.struct(F.lit(f).alias("field"), _null_if_zero(pos[f]).alias("column_no")) for f in fields])
        parts.append(
            price_files.where(F.col("chain") == chain)
            .select("file_id", F.inline(entries))
        )
    return parts[0].unionByName(parts[1])
