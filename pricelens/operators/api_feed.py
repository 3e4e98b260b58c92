"""Product feeds: JSON product objects to catalogue rows and shop-level prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.prices import PRICE_TYPE
from pricelens.operators.common import as_date

_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _truthy(key: str) -> Column:
    """The value of ``key`` when present and not null, empty, the number 0 or false."""
    value = F.col("fields")[key]
    kind = F.col("kinds")[key]
    zero = (kind == "number") & value.rlike(r"^[+-]?0*\.?0*([eE][+-]?[0-9]+)?$")
    falsy = (value == "") | ((kind == "boolean") & (value == "false")) | zero
    return F.when(value.isNotNull() & ~F.coalesce(falsy, F.lit(False)), value)


def _first(*keys: str) -> Column:
    return F.coalesce(*[_truthy(k) for k in keys])


def feed_rows(objects: DataFrame) -> DataFrame:
    """Per object: barcode, name, brand, category, shop and price as the feed load reads them."""
    price_text = _first("price", "current_price")
    price = F.when(price_text.rlike(_NUMBER), F.trim(price_text).try_cast(PRICE_TYPE))
    return objects.select(
        "batch_id",
        "chain_name",
        "fetched_at",
        "position",
        _first("ean", "barcode", "gtin").alias("barcode"),
        _first("name", "product_name").alias("name"),
        F.coalesce(F.col("fields")["brand"], F.lit("")).alias("brand"),
        F.coalesce(F.col("fields")["category"], F.lit("")).alias("category"),
        F.coalesce(_first("store", "store_name"), F.col("chain_name")).alias("shop"),
        price.alias("price"),
    )


def feed_prices(objects: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One row per (barcode, 'Chain - shop', as_of); the last object wins."""
    rows = feed_rows(objects).where(F.col("barcode").isNotNull() & (F.col("price") > 0))
    rows = rows.withColumn("store", F.concat(F.col("chain_name"), F.lit(" - "), F.col("shop")))
    last = rows.groupBy("barcode", "store").agg(
        F.max(F.struct("fetched_at", "batch_id", "position", "price")).alias("w")
    )
    return last.select(
        "barcode", "store", as_date(as_of).alias("price_date"), F.col("w.price").cast(PRICE_TYPE).alias("current_price")
    )


def feed_products(objects: DataFrame) -> DataFrame:
    """Catalogue batch: objects with barcode and name, the last object per barcode winning."""
    rows = feed_rows(objects).where(F.col("barcode").isNotNull() & F.col("name").isNotNull())
    last = rows.groupBy("barcode").agg(
        F.max(F.struct("fetched_at", "batch_id", "position", "name", "brand", "category")).alias("w")
    )
    return last.select("barcode", "w.name", "w.brand", "w.category")


def ingest_totals(objects: DataFrame) -> DataFrame:
    """Objects read, products and prices loaded, per chain and overall (chain_name NULL)."""
    rows = feed_rows(objects)
    has_product = F.col("barcode").isNotNull() & F.col("name").isNotNull()
    has_price = F.col("barcode").isNotNull() & (F.coalesce(F.col("price"), F.lit(0)) > 0)
    rows = rows.select(
        "chain_name",
        F.when(has_product, F.col("barcode")).alias("product_key"),
        F.when(has_price, F.concat_ws("\u0001", F.col("barcode"), F.concat(F.col("chain_name"), F.lit(" - "), F.col("shop")))).alias("price_key"),
    )
    return rows.rollup("chain_name").agg(
        F.count(F.lit(1)).alias("source_objects"),
        F.countDistinct("product_key").alias("products"),
        F.countDistinct("price_key").alias("prices"),
    )
