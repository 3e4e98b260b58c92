"""Run parameters of the bundled queries.

Each value can be overridden per session, e.g.
``spark.conf.set("pricelens.as_of", "2026-03-22")``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

# Run date of the daily service ("today").
AS_OF = "2026-03-21"
# First day of the landed price lists, for history rebuilds.
HISTORY_START = "2026-03-08"
# Store and date looked up by the single-store report.
STORE = "konzum"
STORE_DATE = "2026-03-20"
# Category listed by the category report.
CATEGORY = "Mliječni proizvodi"
# Words searched by the product search.
SEARCH_QUERY = "čokolada MLIJEČNA"
# Scanned barcodes for the price-history lookup: one explicit code plus every
# catalogue barcode with this ending.
SCANNED_BARCODES = ["2100000000005"]
SCANNED_SUFFIX = "17"
# Barcodes removed by the delete job: every catalogue barcode with this prefix.
DELETE_PREFIX = "590"
# Upload-only chain loaded by the manual upload job.
MANUAL_STORE = "ntl"
# Shared in-store code for weighed goods; left out of the shopping basket.
IN_STORE_BARCODE = "2100000000005"
BASKET_SIZE = 25
# Offers listed per (category, unit) by the unit-price ranking.
UNIT_PRICE_TOP = 10


def get(spark: SparkSession, name: str, default: str) -> str:
    return spark.conf.get(f"pricelens.{name}", default)


def as_of(spark: SparkSession) -> dt.date:
    return dt.date.fromisoformat(get(spark, "as_of", AS_OF))


def flag(spark: SparkSession, name: str, default: bool = False) -> bool:
    return get(spark, name, "true" if default else "false").strip().lower() == "true"


def zero_sale_as_null(spark: SparkSession) -> bool:
    """Whether a sale price of 0 is read as no sale price (default: kept, as published)."""
    return flag(spark, "zero_sale_as_null")


def date_param(spark: SparkSession, name: str, default: str) -> dt.date:
    return dt.date.fromisoformat(get(spark, name, default))


def sql_fields(spark: SparkSession | None = None) -> dict:
    """Values to fill the ``{...}`` fields of the DuckDB cross-check SQL."""
    from pricelens import profiles

    def pick(name: str, default: str) -> str:
        return get(spark, name, default) if spark is not None else default

    chains = "[" + ", ".join(f"'{c}'" for c in profiles.EXPECTED_CHAINS) + "]"
    lookback = "MAP {" + ", ".join(f"'{k}': {v}" for k, v in profiles.LOOKBACK_DAYS.items()) + "}"
    return {
        "as_of": pick("as_of", AS_OF),
        "history_start": pick("history_start", HISTORY_START),
        "store": pick("store", STORE),
        "store_date": pick("store_date", STORE_DATE),
        "category": pick("category", CATEGORY),
        "search": pick("search_query", SEARCH_QUERY).replace("'", "''"),
        "scanned": SCANNED_BARCODES[0],
        "suffix": SCANNED_SUFFIX,
        "prefix": pick("delete_prefix", DELETE_PREFIX),
        "chains": chains,
        "lookback": lookback,
        "keep_days": profiles.RETENTION_DAYS,
        "top": int(pick("unit_price_top", str(UNIT_PRICE_TOP))),
    }
