"""Observations: one normalised row per published price line.

``build_observations`` joins every price line to its file's layout (see
:mod:`pricelens.operators.mapping`) and turns the raw cells into standard,
cleaned fields.  All cleaning is built-in column expressions; the file-layout
side is broadcast only after its size is checked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens import profiles
from pricelens.functions.prices import PRICE_TYPE, clean_price, effective_price
from pricelens.functions.text import (
    clean_barcode_csv,
    clean_barcode_xml,
    is_valid_barcode,
    location_from_filename,
    unicode_trim,
)
from pricelens.operators.common import as_date, broadcast_if_bounded, chain_lookup
from pricelens.operators.mapping import file_layouts

OBSERVATION_COLUMNS = [
    "file_id",
    "line_no",
    "chain",
    "source_file",
    "price_date",
    "barcode",
    "name",
    "brand",
    "category",
    "quantity",
    "unit",
    "location",
    "regular_price",
    "sale_price",
    "lowest_30d_price",
    "anchor_price",
    "current_price",
    "is_on_sale",
]


def raw_cells(
    price_files: DataFrame,
    price_lines: DataFrame,
    layouts: DataFrame | None = None,
    require_barcode: bool = True,
    drop_long_lines: bool = True,
) -> DataFrame:
    """Price lines with each standard field's raw cell (before cleaning).

    Only files whose layout maps a barcode are kept; lines with more cells
    than their header are dropped, and missing trailing cells are NULL.
    Columns: file_id, line_no, chain, source_file, file_format, price_date,
    landed_at, raw_<field> for the ten standard fields, cells.
    """
    layouts = layouts if layouts is not None else file_layouts(price_files)
    if require_barcode:
        layouts = layouts.where(F.col("pos.barcode").isNotNull())
    files = layouts.select(
        "file_id",
        "chain",
        F.col("file_name").alias("source_file"),
        "file_format",
        F.col("day").alias("price_date"),
        "landed_at",
        "n_cells",
        "pos",
        location_from_filename(F.col("file_name")).alias("location"),
    )
    lines = price_lines.join(broadcast_if_bounded(files), "file_id")
    if drop_long_lines:
        lines = lines.where(F.coalesce(F.size("cells"), F.lit(0)) <= F.col("n_cells"))
    raw = [F.try_element_at("cells", F.col(f"pos.{f}")).alias(f"raw_{f}") for f in profiles.STANDARD_FIELDS]
    return lines.select(
        "file_id",
        "line_no",
        "chain",
        "source_file",
        "file_format",
        "price_date",
        "landed_at",
        "location",
        *raw,
        "cells",
    )


def raw_cells_from_aliases(files: DataFrame, price_lines: DataFrame, aliases: dict | None = None) -> DataFrame:
    """Like :func:`raw_cells` for XML lists, each field taken from the first alias tag holding a value.

    ``files`` has file_id, chain, file_name, file_format, day, landed_at and
    header.  Files none of whose lines can have a barcode tag are dropped.
    """
    aliases = aliases or profiles.XML_ALIASES
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    meta = files.select(
        "file_id",
        "chain",
        F.col("file_name").alias("source_file"),
        "file_format",
        F.col("day").alias("price_date"),
        "landed_at",
        header.alias("header"),
        location_from_filename(F.col("file_name")).alias("location"),
    ).where(F.exists(header, lambda h: h.isin(*aliases["barcode"])))
    lines = price_lines.join(broadcast_if_bounded(meta), "file_id")

    def pick(tags):
        options = []
        for t in tags:
            pos = F.array_position(F.col("header"), F.lit(t)).cast("int")
            options.append(F.nullif(unicode_trim(F.when(pos > 0, F.try_element_at("cells", pos))), F.lit("")))
        return F.coalesce(*options)

    raw = [pick(aliases[f]).alias(f"raw_{f}") for f in profiles.STANDARD_FIELDS]
    return lines.select(
        "file_id", "line_no", "chain", "source_file", "file_format", "price_date", "landed_at", "location", *raw, "cells"
    )


def cleaned_barcode(raw: Column, file_format: Column) -> Column:
    """CSV lists lose all white space in the barcode; XML lists only trim it."""
    return F.when(file_format == "xml", clean_barcode_xml(raw)).otherwise(clean_barcode_csv(raw))


def normalise(raw: DataFrame, keep_raw: bool = False, zero_sale_as_null: bool = False, carry: list[str] | None = None) -> DataFrame:
    """Standard observation columns from :func:`raw_cells` output (barcodes not yet filtered).

    With ``keep_raw`` the untrimmed raw_<field> cells are carried along, as are
    the further columns named in ``carry``.  A
    sale price of 0 is kept by default, so it becomes the current price (and
    can win the cheapest store); ``zero_sale_as_null`` reads it as no sale
    price instead, so the regular price applies.
    """
    extra = ([f"raw_{f}" for f in profiles.STANDARD_FIELDS] if keep_raw else []) + (carry or [])
    signed = F.col("chain").isin(*profiles.SIGNED_PRICE_CHAINS)
    prices = {f: clean_price(F.col(f"raw_{f}"), signed) for f in profiles.PRICE_FIELDS}
    if zero_sale_as_null:
        prices["sale_price"] = F.nullif(prices["sale_price"], F.lit(0).cast(PRICE_TYPE))
    sale = F.col("sale_price")
    return raw.select(
        "file_id",
        "line_no",
        "chain",
        "source_file",
        "price_date",
        cleaned_barcode(F.col("raw_barcode"), F.col("file_format")).alias("barcode"),
        F.coalesce(unicode_trim(F.col("raw_name")), F.lit("")).alias("name"),
        unicode_trim(F.col("raw_brand")).alias("brand"),
        unicode_trim(F.col("raw_category")).alias("category"),
        unicode_trim(F.col("raw_quantity")).alias("quantity"),
        unicode_trim(F.col("raw_unit")).alias("unit"),
        "location",
        *[prices[f].alias(f) for f in profiles.PRICE_FIELDS],
        *extra,
    ).select(
        *[c for c in OBSERVATION_COLUMNS if c not in ("current_price", "is_on_sale")],
        effective_price(sale, F.col("regular_price")).alias("current_price"),
        (F.coalesce(sale > 0, F.lit(False)) & ~F.col("chain").isin(*profiles.NO_SALE_CHAINS)).alias("is_on_sale"),
        *extra,
    )


def build_observations(
    price_files: DataFrame,
    price_lines: DataFrame,
    layouts: DataFrame | None = None,
    keep_raw: bool = False,
    zero_sale_as_null: bool = False,
) -> DataFrame:
    """Every landed price line that carries a usable barcode, as one normalised observation.

    Repeated lines and re-landed files stay separate rows; the key is
    (file_id, line_no).  ``zero_sale_as_null`` is passed to :func:`normalise`.
    """
    obs = normalise(raw_cells(price_files, price_lines, layouts), keep_raw=keep_raw, zero_sale_as_null=zero_sale_as_null)
    return obs.where(is_valid_barcode(F.col("barcode")))


def latest_publication(
    layouts: DataFrame,
    as_of: dt.date | str,
    lookback: dict | None = None,
    default_lookback: int = 0,
) -> DataFrame:
    """Per chain, every file of the newest day within the chain's look-back ending at ``as_of``.

    ``layouts`` is :func:`~pricelens.operators.mapping.file_layouts` output (or
    any frame with chain and day).  Re-landed copies stay.
    """
    lookback = profiles.LOOKBACK_DAYS if lookback is None else lookback
    back = chain_lookup(lookback, F.col("chain"), default_lookback)
    end = as_date(as_of)
    in_window = layouts.where((F.col("day") <= end) & (F.col("day") >= F.date_sub(end, back)))
    return keep_newest_day(in_window, ["chain"])


def keep_newest_day(files: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``files`` whose ``day`` is the newest of their ``keys`` group.

    The newest day per group is a partial aggregate (one small row per group)
    joined back, so a chain with most of the files never sits in one task.
    Keys match NULL to NULL, as a window partition would.
    """
    newest = files.groupBy(*keys).agg(F.max("day").alias("_newest"))
    newest = newest.select(*[F.col(k).alias(f"_{k}") for k in keys], "_newest")
    cond = F.col("day") == F.col("_newest")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return files.join(newest, cond, "left_semi")


def keep_latest_landing(files: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` group: the latest landing, then the highest file_id."""
    kept = files.groupBy(*keys).agg(F.max(F.struct("landed_at", "file_id"))["file_id"].alias("file_id"))
    extra = [k for k in keys if k not in ("chain", "file_name")]
    return files.join(kept.select(*extra, "file_id"), [*extra, "file_id"], "left_semi")


def select_service_files(
    layouts: DataFrame,
    as_of: dt.date | str,
    lookback: dict | None = None,
    chains: list | None = None,
) -> DataFrame:
    """Files the daily service loads for ``as_of``: newest publication per chain, one copy per file name.

    A file name landed more than once counts once: the latest landing, then
    the highest file_id.
    """
    if chains is not None:
        layouts = layouts.where(F.col("chain").isin(*chains))
    picked = latest_publication(layouts, as_of, lookback)
    return keep_latest_landing(picked, ["chain", "file_name"])


def pick_latest_publication(price_files: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per chain, all files of its newest publication day within its look-back."""
    layouts = price_files.select("file_id", "chain", "file_name", F.coalesce("published_on", F.to_date("landed_at")).alias("day"))
    return latest_publication(layouts, as_of).select(
        "file_id", "chain", "file_name", F.col("day").alias("publish_date")
    )


def service_observations(
    price_files: DataFrame,
    price_lines: DataFrame,
    as_of,
    chains: list | None = None,
    keep_raw: bool = False,
    zero_sale_as_null: bool = False,
) -> DataFrame:
    """Observations of the files the daily service selects for ``as_of``."""
    layouts = select_service_files(file_layouts(price_files), as_of, chains=chains)
    return build_observations(price_files, price_lines, layouts, keep_raw=keep_raw, zero_sale_as_null=zero_sale_as_null)


def daily_selections(
    layouts: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    lookback: dict | None = None,
    landed_since: bool = False,
) -> DataFrame:
    """For every run day d in [start, end]: the files the service would have loaded on d.

    A file can serve day d when it had landed by the end of d and its own day
    lies within the chain's look-back before d, i.e. d is in
    [max(day, landing day), day + look-back].  Each file is expanded to those
    few days (no join between days and files), then per (d, chain) the newest
    day wins and a file name counts once.  With ``landed_since`` a file serves
    its days however late it landed.  Returns (run_date, file_id).
    """
    lookback = profiles.LOOKBACK_DAYS if lookback is None else lookback
    back = chain_lookup(lookback, F.col("chain"), 0)
    lo = F.greatest(F.col("day"), F.lit(None) if landed_since else F.to_date("landed_at"), as_date(start))
    hi = F.least(F.date_add(F.col("day"), back), as_date(end))
    served = layouts.where(F.col("day").isNotNull()).select(
        "file_id",
        "chain",
        "file_name",
        "day",
        "landed_at",
        F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))).alias("run_date"),
    )
    picked = keep_newest_day(served, ["run_date", "chain"])
    return keep_latest_landing(picked, ["run_date", "chain", "file_name"]).select("run_date", "file_id")
