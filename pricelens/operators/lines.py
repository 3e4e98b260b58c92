"""Line-level views of the price feed: raw cells, parsed prices, flags, previews.

These expose the individual cleaning steps of :mod:`pricelens.operators.observations`
as tables, for auditing a feed before it is loaded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens import profiles
from pricelens.functions.prices import clean_price, effective_price, round_cents
from pricelens.functions.text import cut_then_trim, is_valid_barcode, unicode_trim
from pricelens.operators.common import as_date
from pricelens.operators.observations import cleaned_barcode, raw_cells


def _signed():
    return F.col("chain").isin(*profiles.SIGNED_PRICE_CHAINS)


def parsed_prices(price_files: DataFrame, price_lines: DataFrame) -> DataFrame:
    """Every price line with its raw and parsed regular and sale price."""
    raw = raw_cells(price_files, price_lines, require_barcode=False, drop_long_lines=False)
    return raw.select(
        "file_id",
        "line_no",
        "chain",
        F.col("raw_regular_price").alias("regular_raw"),
        clean_price(F.col("raw_regular_price"), _signed()).alias("regular_price"),
        F.col("raw_sale_price").alias("sale_raw"),
        clean_price(F.col("raw_sale_price"), _signed()).alias("sale_price"),
    )


def clean_price_lines(price_files: DataFrame, price_lines: DataFrame) -> DataFrame:
    return parsed_prices(price_files, price_lines).select(
        "file_id", "line_no", "regular_raw", "regular_price", "sale_raw", "sale_price"
    )


def effective_price_lines(price_files: DataFrame, price_lines: DataFrame) -> DataFrame:
    """Per line: the price a shopper pays, the sale price when present."""
    p = parsed_prices(price_files, price_lines)
    return p.select(
        "file_id",
        "line_no",
        "regular_price",
        "sale_price",
        effective_price("sale_price", "regular_price").alias("current_price"),
    )


def sale_flag_lines(price_files: DataFrame, price_lines: DataFrame) -> DataFrame:
    """Per line: the service's sale flag (sale above 0, never for zabac) and the row-level one (any sale price)."""
    p = parsed_prices(price_files, price_lines)
    return p.select(
        "file_id",
        "line_no",
        "sale_price",
        (F.coalesce(F.col("sale_price") > 0, F.lit(False)) & ~F.col("chain").isin(*profiles.NO_SALE_CHAINS)).alias(
            "on_sale_service"
        ),
        F.col("sale_price").isNotNull().alias("on_sale_row_level"),
    )


def barcode_lines(price_files: DataFrame, price_lines: DataFrame) -> DataFrame:
    """Every line of files that map a barcode column, with raw and cleaned barcode."""
    raw = raw_cells(price_files, price_lines, require_barcode=True, drop_long_lines=False)
    return raw.select(
        "file_id",
        "line_no",
        "chain",
        "file_format",
        F.col("raw_barcode").alias("raw"),
        cleaned_barcode(F.col("raw_barcode"), F.col("file_format")).alias("barcode"),
        "raw_sale_price",
    )


def filter_valid_keys(price_files: DataFrame, price_lines: DataFrame) -> DataFrame:
    """Lines whose cleaned barcode is present and not a missing-value marker."""
    return (
        barcode_lines(price_files, price_lines)
        .where(is_valid_barcode("barcode"))
        .select("file_id", "line_no", "barcode")
    )


def feed_profile(price_files: DataFrame, price_lines: DataFrame) -> DataFrame:
    """Per chain: lines, lines with a sale price, lines with and without a usable barcode."""
    lines = barcode_lines(price_files, price_lines)
    sale = clean_price(F.col("raw_sale_price"), _signed())
    valid = is_valid_barcode("barcode")
    return lines.groupBy("chain").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(sale.isNotNull()).alias("on_sale"),
        F.count_if(valid).alias("with_barcode"),
        F.count_if(~valid).alias("without_barcode"),
    )


def filter_priced(observations: DataFrame) -> DataFrame:
    """The three ingest rules for a usable price, side by side."""
    cur = F.col("current_price")
    return observations.select(
        "file_id",
        "line_no",
        "current_price",
        cur.isNotNull().alias("keep_service"),
        F.coalesce(cur != 0, F.lit(False)).alias("keep_archive"),
        F.coalesce(cur > 0, F.lit(False)).alias("keep_api"),
    )


def preview_rows(observations: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` observations of each file, as a dry run shows them."""
    rank = F.row_number().over(Window.partitionBy("file_id").orderBy("line_no"))
    return (
        observations.withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= n)
        .select(
            "file_id",
            "rank",
            "line_no",
            "barcode",
            "name",
            "brand",
            "category",
            "regular_price",
            "sale_price",
            "current_price",
            "is_on_sale",
        )
    )


def project_products(observations_raw: DataFrame) -> DataFrame:
    """Catalogue-shaped product rows: text cut to the catalogue widths, then trimmed.

    Needs observations built with ``keep_raw=True``.
    """
    return observations_raw.select(
        "file_id",
        "line_no",
        "barcode",
        cut_then_trim(F.coalesce(F.col("raw_name"), F.lit("")), profiles.NAME_MAX).alias("name"),
        cut_then_trim("raw_brand", profiles.BRAND_MAX).alias("brand"),
        cut_then_trim("raw_category", profiles.CATEGORY_MAX).alias("category"),
        cut_then_trim("raw_unit", profiles.UNIT_MAX).alias("unit"),
    )


def project_prices(observations: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Price-history-shaped rows: chain as store, the run date, prices rounded to cents."""
    return observations.where(F.col("current_price").isNotNull()).select(
        "file_id",
        "line_no",
        "barcode",
        F.col("chain").alias("store"),
        as_date(as_of).alias("price_date"),
        round_cents("current_price").alias("current_price"),
        round_cents("regular_price").alias("regular_price"),
        round_cents("sale_price").alias("sale_price"),
        "is_on_sale",
    )


def coalesce_aliases(price_files: DataFrame, price_lines: DataFrame) -> DataFrame:
    """XML items: each standard field from the first alias tag that holds a non-empty value."""
    files = price_files.where(F.col("file_format") == "xml").select(
        "file_id", F.coalesce("header", F.array().cast("array<string>")).alias("header")
    )
    lines = price_lines.join(files, "file_id")

    def pick(tags):
        options = []
        for t in tags:
            pos = F.array_position(F.col("header"), F.lit(t)).cast("int")
            value = F.nullif(unicode_trim(F.when(pos > 0, F.try_element_at("cells", pos))), F.lit(""))
            options.append(value)
        return F.coalesce(*options)

    fields = [
        "name",
        "brand",
        "barcode",
        "regular_price",
        "sale_price",
        "category",
        "quantity",
        "unit",
        "lowest_30d_price",
        "anchor_price",
    ]
    return lines.select("file_id", "line_no", *[pick(profiles.XML_ALIASES[f]).alias(f) for f in fields])
