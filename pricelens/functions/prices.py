"""Price and quantity parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,4)"
NUMBER_TYPE = "decimal(18,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_price(c: Column | str, keep_minus: Column | bool = False) -> Column:
    """Parse price text such as ``2,49 €`` into decimal(18,4), or NULL.

    Every ',' becomes '.', then everything but digits and '.' (and '-' when
    ``keep_minus``) is deleted.  The rest must be an optional '-', digits and
    at most one '.', with at least one digit; anything else is NULL.  So
    ``1.234,56`` is NULL rather than a guess, and ``-1,50`` is 1.5 unless the
    chain keeps signs.
    """
    text = F.regexp_replace(_col(c), ",", ".")
    keep = keep_minus if isinstance(keep_minus, Column) else F.lit(bool(keep_minus))
    stripped = F.when(keep, F.regexp_replace(text, r"[^0-9.\-]", "")).otherwise(
        F.regexp_replace(text, r"[^0-9.]", "")
    )
    valid = stripped.rlike(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$")
    return F.when(valid, stripped.try_cast(PRICE_TYPE))


def extract_first_number(c: Column | str) -> Column:
    """First number in free text as decimal(18,6), else NULL.

    ',' is read as '.', and the first match of a signed fraction or a plain
    run of digits is taken, so a sign survives only on numbers with a fraction:
    ``1.234,56`` gives 1.234, ``2 x 3`` gives 2, ``-5`` gives 5.
    """
    text = F.regexp_replace(_col(c), ",", ".")
    found = F.regexp_extract(text, r"[-+]?\d*\.\d+|\d+", 0)
    return F.when(found != "", found.try_cast(NUMBER_TYPE))


def effective_price(sale: Column | str, regular: Column | str) -> Column:
    """What a shopper pays: the sale price when present (0 included), else the regular price."""
    return F.coalesce(_col(sale), _col(regular))


def round_cents(c: Column | str) -> Column:
    """Round half up to whole cents, kept as decimal(18,4)."""
    return F.round(_col(c), 2).cast(PRICE_TYPE)


_PACK = r"(?iU)(\d+(?:[.,]\d+)?)\s*(g|l|ml|kg|kom)\b"
_COUNT = r"(?U)(\d+)/1\b"


def quantity_from_name(name: Column | str, quantity: Column | str) -> Column:
    """Pack size in kg, litres or pieces from the product name, else the quantity text.

    The first ``<number> <unit>`` in the name counts when its value is not 0
    (grams and millilitres are divided by 1000); otherwise a ``<count>/1`` pack
    count; otherwise the first number of the quantity column.
    """
    name = F.coalesce(_col(name), F.lit(""))
    value = F.regexp_replace(F.regexp_extract(name, _PACK, 1), ",", ".").try_cast(NUMBER_TYPE)
    unit = F.lower(F.regexp_extract(name, _PACK, 2))
    scaled = F.when(unit.isin("g", "ml"), value / F.lit(1000)).otherwise(value).cast(NUMBER_TYPE)
    count = F.regexp_extract(name, _COUNT, 1)
    return (
        F.when(value.isNotNull() & (value != 0), scaled)
        .when(count != "", count.try_cast(NUMBER_TYPE))
        .otherwise(extract_first_number(quantity))
    )


def pack_from_name(name: Column | str) -> Column:
    """Pack size and its unit read from the product name alone, as ``struct(size, unit)``.

    The first ``<number> <unit>`` with a value other than 0 gives kilograms
    (g, kg) or litres (ml, l); else a ``<count>/1`` pack gives pieces (``kom``).
    A name with neither gives NULL, so size and unit always come from the same
    place.
    """
    name = F.coalesce(_col(name), F.lit(""))
    value = F.regexp_replace(F.regexp_extract(name, _PACK, 1), ",", ".").try_cast(NUMBER_TYPE)
    unit = F.lower(F.regexp_extract(name, _PACK, 2))
    scaled = F.when(unit.isin("g", "ml"), value / F.lit(1000)).otherwise(value).cast(NUMBER_TYPE)
    kind = F.when(unit.isin("g", "kg"), F.lit("kg")).when(unit.isin("ml", "l"), F.lit("l")).otherwise(unit)
    count = F.regexp_extract(name, _COUNT, 1).try_cast(NUMBER_TYPE)
    return (
        F.when(value.isNotNull() & (value != 0), F.struct(scaled.alias("size"), kind.alias("unit")))
        .when(count.isNotNull(), F.struct(count.alias("size"), F.lit("kom").alias("unit")))
    )
