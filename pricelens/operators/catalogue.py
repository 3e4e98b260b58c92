"""One catalogue record per product, by agreement between the chains that sell it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import clean_barcode_archive, is_valid_barcode
from pricelens.operators.api_feed import feed_rows
from pricelens.operators.barcodes import gtin

CHOSEN = ["name", "brand", "category"]


def descriptions(observations: DataFrame, archive_products: DataFrame, api_objects: DataFrame) -> DataFrame:
    """What every source says about a product: chain, repaired barcode, name, brand and category.

    The JSON feed names chains as shoppers read them (``Žabac``), the other
    sources by their code (``zabac``).
    """
    columns = ["chain", "barcode", *CHOSEN]
    archive = archive_products.withColumn("barcode", clean_barcode_archive("barcode"))
    feed = feed_rows(api_objects).withColumn("chain", F.translate(F.lower("chain_name"), "ž", "z"))
    rows = reduce(DataFrame.unionByName, [source.select(*columns) for source in (observations, archive, feed)])
    return rows.where(is_valid_barcode("barcode")).withColumn("barcode", F.coalesce(gtin("barcode"), "barcode"))


def _tidy(text: str) -> Column:
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def consolidate(described: DataFrame) -> DataFrame:
    """Per barcode of :func:`descriptions`: the name, brand and category that most chains agree on.

    Each is chosen on its own.  White space and case do not tell values apart.
    The value of most chains wins, then the one on most rows, then the first in
    code point order; it is written the way most rows write it.  Without any
    value the name is empty and the others are NULL.  ``chains`` counts the
    chains that know the barcode.

    Rows are counted per chain and spelling before anything is compared, so a
    barcode that very many lines share costs no more than its different texts.
    """
    # the barcode is a value too, used by every chain that knows it: its count is the number of chains
    fields = ["barcode", *CHOSEN]
    values = F.array(*[F.struct(F.lit(f).alias("field"), (F.col(f) if f == "barcode" else _tidy(f)).alias("value")) for f in fields])
    counted = (
        described.groupBy("chain", *fields).agg(F.count(F.lit(1)).alias("n"))
        .select("chain", F.col("barcode").alias("code"), "n", F.inline(values))
        .where("value <> ''")
        .groupBy("code", "field", "chain", "value").agg(F.sum("n").alias("n"))
        .withColumn("folded", F.lower("value"))
        .checkpoint()
    )
    spellings = counted.groupBy("code", "field", "folded", "value").agg(F.sum("n").alias("n"))
    spellings = spellings.groupBy("code", "field", "folded").agg(F.min(F.struct(-F.col("n"), "value"))["value"].alias("value"))
    support = counted.groupBy("code", "field", "folded").agg(F.countDistinct("chain").alias("chains"), F.sum("n").alias("n"))
    winner = F.min(F.struct((-F.col("chains")).alias("less"), -F.col("n"), "folded"))
    winners = support.groupBy("code", "field").agg(winner.alias("w")).select("code", "field", "w.folded", (-F.col("w.less")).alias("chains"))
    chosen = winners.join(spellings, ["code", "field", "folded"])
    of = lambda field, column="value": F.max(F.when(F.col("field") == field, F.col(column)))
    return chosen.groupBy(F.col("code").alias("barcode")).agg(
        F.coalesce(of("name"), F.lit("")).alias("name"),
        of("brand").alias("brand"),
        of("category").alias("category"),
        of("barcode", "chains").alias("chains"),
    )
