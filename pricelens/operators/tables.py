"""Next states of the catalogue and the price history (merge, retention, deletion).

Parquet has no MERGE, so each function computes the table's next content as a
DataFrame; :mod:`pricelens.plans.warehouse` saves it.  Merges follow the rule
of a REST upsert: supplied columns overwrite (a supplied NULL too), columns not
supplied keep their stored value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.operators.common import as_date
from pricelens.operators.views import collapse_price_keys

__all__ = ["collapse_price_keys", "delete_products", "expire_prices", "merge_prices", "merge_products"]

PRODUCT_COLUMNS = ["barcode", "name", "brand", "category", "unit", "quantity", "image_url", "created_at", "updated_at"]
PRICE_COLUMNS = [
    "id",
    "barcode",
    "store",
    "price_date",
    "current_price",
    "regular_price",
    "sale_price",
    "is_on_sale",
    "created_at",
    "min_price",
    "max_price",
    "locations_count",
]
PRICE_VALUE_COLUMNS = ["current_price", "regular_price", "sale_price", "is_on_sale", "min_price", "max_price", "locations_count"]
PRICE_DEFAULTS = {"is_on_sale": False}


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def price_row_id(barcode: Column, store: Column, price_date: Column) -> Column:
    """Stable id of a price row: a hash of its natural key, so reruns give the same id."""
    return F.sha2(F.concat_ws("|", barcode, store, F.date_format(price_date, "yyyy-MM-dd")), 256)


def merge_products(catalogue: DataFrame, batch: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Next catalogue: batch rows replace their supplied columns, others stay; new barcodes are added.

    ``batch`` has ``barcode`` plus any of the product columns; a column it
    lacks keeps its stored value.  ``updated_at`` moves only when a supplied
    value changes, so applying the same batch twice gives the same table.
    """
    supplied = [c for c in batch.columns if c in PRODUCT_COLUMNS and c not in ("barcode", "created_at", "updated_at")]
    stored = catalogue.groupBy("barcode").agg(
        F.min(F.struct(*[F.col(c) for c in PRODUCT_COLUMNS if c != "barcode"])).alias("s")
    ).select("barcode", "s.*")
    new = batch.select("barcode", *[F.col(c).alias(f"new_{c}") for c in supplied]).withColumn("_in_batch", F.lit(True))
    joined = stored.withColumn("_stored", F.lit(True)).join(new, "barcode", "full_outer")
    in_batch = F.coalesce(F.col("_in_batch"), F.lit(False))
    is_new = F.col("_stored").isNull()
    changed = F.lit(False)
    for c in supplied:
        changed = changed | _differs(F.col(c), F.col(f"new_{c}"))
    run = F.lit(run_at).cast("timestamp")
    out = []
    for c in PRODUCT_COLUMNS:
        if c == "barcode":
            out.append(F.col("barcode"))
        elif c in supplied:
            out.append(F.when(in_batch, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "created_at":
            out.append(F.when(is_new, run).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            out.append(F.when(is_new | (in_batch & changed), run).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out).select(
        "barcode",
        F.col("name").cast("string"),
        F.col("brand").cast("string"),
        F.col("category").cast("string"),
        F.col("unit").cast("string"),
        F.col("quantity").cast("decimal(18,6)"),
        F.col("image_url").cast("string"),
        F.col("created_at").cast("timestamp"),
        F.col("updated_at").cast("timestamp"),
    )


def merge_prices(store_prices: DataFrame, batch: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Next price history for the days ``batch`` touches, keyed by (barcode, store, price_date).

    Stored duplicates of a key collapse to the smallest id.  Batch keys take
    the batch's supplied value columns (NULL overwrites) and keep the stored id
    and created_at; new keys get an id derived from the key.  Only stored rows
    of the batch's days need to be passed in.
    """
    supplied = [c for c in PRICE_VALUE_COLUMNS if c in batch.columns]
    stored = collapse_price_keys(store_prices.select(*PRICE_COLUMNS))
    new = batch.select("barcode", "store", "price_date", *[F.col(c).alias(f"new_{c}") for c in supplied]).withColumn(
        "_in_batch", F.lit(True)
    )
    keys = ["barcode", "store", "price_date"]
    joined = stored.withColumn("_stored", F.lit(True)).join(new, keys, "full_outer")
    in_batch = F.coalesce(F.col("_in_batch"), F.lit(False))
    is_new = F.col("_stored").isNull()
    run = F.lit(run_at).cast("timestamp")
    out = []
    for c in PRICE_COLUMNS:
        if c in keys:
            out.append(F.col(c))
        elif c == "id":
            out.append(F.when(is_new, price_row_id(F.col("barcode"), F.col("store"), F.col("price_date"))).otherwise(F.col("id")).alias("id"))
        elif c == "created_at":
            out.append(F.when(is_new, run).otherwise(F.col(c)).alias(c))
        elif c in supplied:
            value = F.col(f"new_{c}")
            if c in PRICE_DEFAULTS:
                value = F.when(is_new, F.coalesce(value, F.lit(PRICE_DEFAULTS[c]))).otherwise(value)
            out.append(F.when(in_batch, value).otherwise(F.col(c)).alias(c))
        elif c in PRICE_DEFAULTS:
            out.append(F.when(is_new, F.lit(PRICE_DEFAULTS[c])).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    typed = {
        "current_price": "decimal(18,4)",
        "regular_price": "decimal(18,4)",
        "sale_price": "decimal(18,4)",
        "min_price": "decimal(18,4)",
        "max_price": "decimal(18,4)",
        "is_on_sale": "boolean",
        "locations_count": "bigint",
        "created_at": "timestamp",
    }
    result = joined.select(*out)
    return result.select(*[F.col(c).cast(typed[c]).alias(c) if c in typed else F.col(c) for c in PRICE_COLUMNS])


def expire_prices(store_prices: DataFrame, as_of: dt.date | str, keep_days: int) -> DataFrame:
    """Rows dated on or after ``as_of - keep_days`` (later days included)."""
    return store_prices.where(F.col("price_date") >= F.date_sub(as_date(as_of), keep_days))


def delete_products(master_products: DataFrame, store_prices: DataFrame, barcodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Catalogue and price history without the given barcodes (a one-column frame)."""
    gone = barcodes.select(F.col(barcodes.columns[0]).alias("barcode")).distinct()
    return (
        master_products.join(gone, "barcode", "left_anti"),
        store_prices.join(gone, "barcode", "left_anti"),
    )


# DuckDB SQL stating the retention and deletion results over the raw tables.
EXPIRE_PRICES_SQL = """
SELECT * FROM store_prices WHERE price_date >= DATE '{as_of}' - INTERVAL {keep_days} DAY
"""

DELETE_PRODUCTS_SQL = """
SELECT * FROM store_prices
WHERE barcode IS NULL OR barcode NOT IN (SELECT barcode FROM master_products WHERE barcode LIKE '{prefix}%')
"""
