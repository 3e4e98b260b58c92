"""Damaged and missing barcodes: the code a spelling stands for, and the code a line without one should have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import clean_barcode_csv, is_valid_barcode, unicode_trim
from pricelens.operators.common import broadcast_if_bounded
from pricelens.operators.mapping import sku_position
from pricelens.operators.observations import normalise, raw_cells


def gtin(barcode: Column | str) -> Column:
    """The valid 13-digit code that a spelling stands for, else NULL.

    White space and one ``.0`` at the end are dropped; 8 to 13 digits, not all
    zero, get back their leading zeros.  The check digit must be right: the
    digits weighted 1, 3, 1, 3, ... add up to a multiple of ten.
    """
    digits = F.regexp_replace(clean_barcode_csv(barcode), r"\.0$", "")
    padded = F.lpad(F.when(digits.rlike("^[0-9]{8,13}$") & digits.rlike("[1-9]"), digits), 13, "0")

    def checked(code: Column) -> Column:
        total = sum((F.ascii(F.substring(code, i + 1, 1)) - 48) * (3 if i % 2 else 1) for i in range(13))
        return F.when(total % 10 == 0, code)

    return F.get(F.transform(F.array(padded), checked), F.lit(0))  # ``padded`` is computed once


def repair_barcodes(*tables: DataFrame) -> DataFrame:
    """Every barcode spelling in ``tables`` once, with the valid code that it stands for."""
    spellings = None
    for table in tables:
        own = table.select("barcode").where("barcode is not null").distinct()
        spellings = own if spellings is None else spellings.unionByName(own)
    return spellings.distinct().select("barcode", gtin("barcode").alias("gtin"))


def article_lines(price_files: DataFrame, price_lines: DataFrame) -> DataFrame:
    """Every price line as an observation, with or without a barcode, and its chain's article code as ``sku``."""
    position = sku_position(F.coalesce("header", F.array().cast("array<string>")))
    positions = price_files.select("file_id", F.when(position > 0, position).alias("sku_at"))
    raw = raw_cells(price_files, price_lines, require_barcode=False).join(broadcast_if_bounded(positions), "file_id")
    sku = F.nullif(unicode_trim(F.try_element_at("cells", F.col("sku_at"))), F.lit(""))
    return normalise(raw.withColumn("sku", sku), carry=["sku"])


def _most_used(known: DataFrame, key: str) -> DataFrame:
    """Per chain and ``key``: the barcode on most lines, ties to the first one."""
    counts = known.where(F.col(key).isNotNull()).groupBy("chain", key, "barcode").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("chain", key).agg(F.min(F.struct((-F.col("n")).alias("n"), "barcode")).alias("w"))
    return best.select("chain", key, F.col("w.barcode").alias(f"by_{key}")).checkpoint()


def recover_missing_barcodes(lines: DataFrame) -> DataFrame:
    """The :func:`article_lines` without a usable barcode, each with the barcode its article most likely has.

    That is the barcode on most of the chain's lines with the same article
    code or, where there is none, with the same name (case and white space
    ignored).  ``matched_by`` says which; barcode stays NULL without a match.
    """
    name_key = F.nullif(F.lower(F.regexp_replace("name", r"(?U)\s", "")), F.lit(""))
    lines = lines.withColumn("name_key", name_key)
    known = lines.where(is_valid_barcode("barcode"))
    lost = lines.where(~is_valid_barcode("barcode"))
    for key in ("sku", "name_key"):
        lost = lost.join(broadcast_if_bounded(_most_used(known, key)), ["chain", key], "left")
    matched_by = F.when(F.col("by_sku").isNotNull(), "sku").when(F.col("by_name_key").isNotNull(), "name")
    return lost.withColumn("barcode", F.coalesce("by_sku", "by_name_key")).withColumn("matched_by", matched_by).drop("by_sku", "by_name_key", "name_key")
