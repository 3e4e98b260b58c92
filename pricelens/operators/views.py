"""Read-side queries over the catalogue and the price history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens import profiles
from pricelens.functions.text import word_tokens
from pricelens.operators.common import as_date

PRICE_ROW_COLUMNS = [
    "id",
    "barcode",
    "store",
    "price_date",
    "current_price",
    "regular_price",
    "sale_price",
    "is_on_sale",
]


def cheapest_today(store_prices: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per barcode priced on ``as_of``: the lowest current price and the store holding it.

    Ties go to the store that sorts first by code point.  Written as a
    ``min`` over (price, store) so it aggregates partially before the shuffle.
    """
    today = store_prices.where((F.col("price_date") == as_date(as_of)) & F.col("current_price").isNotNull())
    best = today.groupBy("barcode").agg(F.min(F.struct("current_price", "store")).alias("m"))
    return best.select("barcode", F.col("m.store").alias("store"), F.col("m.current_price").alias("current_price"))


def today_prices(store_prices: DataFrame, master_products: DataFrame, as_of: dt.date | str) -> DataFrame:
    """What each catalogued product costs in each store on ``as_of``."""
    today = store_prices.where(F.col("price_date") == as_date(as_of)).select(
        "barcode", "store", "current_price", "regular_price", "sale_price", "is_on_sale"
    )
    products = master_products.select("barcode", "name", "brand", "image_url", "category")
    return today.join(products, "barcode").select(
        "barcode",
        "name",
        "brand",
        "image_url",
        "category",
        "store",
        "current_price",
        "regular_price",
        "sale_price",
        "is_on_sale",
    )


def chains_done(store_prices: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Distinct store values with at least one price row on ``as_of``."""
    return store_prices.where(F.col("price_date") == as_date(as_of)).select("store").distinct()


def expected_chains_frame(spark, chains: list | None = None) -> DataFrame:
    chains = profiles.EXPECTED_CHAINS if chains is None else chains
    return spark.createDataFrame([(c,) for c in chains], "chain string")


def pending_chains(store_prices: DataFrame, as_of: dt.date | str, chains: list | None = None) -> DataFrame:
    """Expected chains with no price row on ``as_of`` whose store equals the chain code."""
    expected = expected_chains_frame(store_prices.sparkSession, chains)
    done = chains_done(store_prices, as_of)
    return expected.join(done, expected["chain"] == done["store"], "left_anti")


def coverage_status(store_prices: DataFrame, as_of: dt.date | str, chains: list | None = None) -> DataFrame:
    """One row: stores that reported on ``as_of``, expected chains still missing, all complete."""
    chains = profiles.EXPECTED_CHAINS if chains is None else chains
    done = chains_done(store_prices, as_of).agg(F.sort_array(F.collect_list("store")).alias("done"))
    expected = F.array(*[F.lit(c) for c in chains]).cast("array<string>")
    return done.select(
        as_date(as_of).alias("as_of"),
        F.coalesce("done", F.array().cast("array<string>")).alias("done"),
    ).select(
        "as_of",
        "done",
        F.sort_array(F.array_except(expected, F.col("done"))).alias("missing"),
    ).withColumn("all_complete", F.size("missing") == 0)


def price_history(store_prices: DataFrame, barcodes: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Dated prices of the given barcodes (a one-column frame) in [start, end]."""
    wanted = barcodes.select(F.col(barcodes.columns[0]).alias("barcode")).distinct()
    rows = store_prices.where(F.col("price_date").between(as_date(start), as_date(end)))
    return (
        rows.join(wanted, "barcode", "left_semi")
        .select(*PRICE_ROW_COLUMNS)
        .orderBy("barcode", "price_date", "store")
    )


def store_day_prices(store_prices: DataFrame, store: str, price_date: dt.date | str) -> DataFrame:
    """Every price one store reported on one date (store compared exactly)."""
    return store_prices.where(
        (F.col("store") == F.lit(store)) & (F.col("price_date") == as_date(price_date))
    ).select(*PRICE_ROW_COLUMNS)


def products_by_category(master_products: DataFrame, category: str) -> DataFrame:
    """Catalogue products whose category equals ``category`` exactly."""
    return master_products.where(F.col("category") == F.lit(category)).select(
        "barcode", "name", "brand", "category", "unit", "quantity"
    )


def search_products(master_products: DataFrame, query: str) -> DataFrame:
    """Products whose name contains every word of ``query`` as a whole word.

    Words are lower-cased and split at anything but letters and digits; no
    stemming and no accent folding.
    """
    terms = word_tokens(F.lit(query))
    words = word_tokens(F.col("name"))
    return master_products.where(F.forall(terms, lambda t: F.array_contains(words, t))).select("barcode", "name")


def runs_as_ended(run_log: DataFrame) -> DataFrame:
    """One row per run: its last one, where a run was logged both at its start and at its end."""
    row = F.struct(*[F.col(c) for c in run_log.columns])
    return run_log.groupBy("run_id").agg(F.max_by(row, F.col("status") != "started").alias("run")).select("run.*")


def unfinished_chains(run_log: DataFrame) -> DataFrame:
    """(run_date, chain) that a died or partly failed run left open: no later run of that day finished the chain."""
    runs = run_log.select(F.to_date("run_at").alias("run_date"), "run_at", "status", F.explode("stores").alias("chain"))
    last = lambda *status: F.max(F.when(F.col("status").isin(*status), F.col("run_at")))
    ends = runs.where(F.col("chain").isNotNull()).groupBy("run_date", "chain")
    ends = ends.agg(last("started", "partial").alias("failed"), last("done").alias("done"))
    return ends.where(F.col("failed").isNotNull() & F.coalesce(F.col("failed") >= F.col("done"), F.lit(True))).select("run_date", "chain")


def recent_runs(run_log: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest runs, rank 1 being the newest."""
    top = run_log.orderBy(F.desc("run_at"), F.asc("run_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("run_at"), F.asc("run_id")))
    return top.select(
        rank.cast("int").alias("rank"),
        "run_id",
        "run_at",
        "stores",
        "triggered_by",
        "status",
        "notes",
        "files_processed",
        "errors",
        "duration_s",
    )


def collapse_price_keys(store_prices: DataFrame) -> DataFrame:
    """One stored row per (barcode, store, price_date): the one with the smallest id."""
    others = [c for c in store_prices.columns if c not in ("barcode", "store", "price_date", "id")]
    picked = store_prices.groupBy("barcode", "store", "price_date").agg(
        F.min(F.struct("id", *others)).alias("r")
    )
    return picked.select("barcode", "store", "price_date", "r.*").select(*store_prices.columns)


def check_constraints(master_products: DataFrame, store_prices: DataFrame) -> DataFrame:
    """Rows that break the keys, required fields and product reference of the two tables."""
    mp_null = (
        master_products.where(F.col("barcode").isNull() | F.col("name").isNull())
        .groupBy(F.col("barcode").alias("key"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("master_products").alias("table"), F.lit("null_required").alias("check"), "key", "n")
    )
    sp_null = store_prices.where(
        F.col("barcode").isNull() | F.col("store").isNull() | F.col("price_date").isNull()
    ).groupBy(F.col("id").alias("key")).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("store_prices").alias("table"), F.lit("null_required").alias("check"), "key", "n"
    )
    mp_dup = (
        master_products.groupBy(F.col("barcode").alias("key"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("master_products").alias("table"), F.lit("duplicate_key").alias("check"), "key", "n")
    )
    sp_dup = (
        store_prices.groupBy("barcode", "store", "price_date")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(
            F.lit("store_prices").alias("table"),
            F.lit("duplicate_key").alias("check"),
            F.concat_ws("|", "barcode", "store", F.date_format("price_date", "yyyy-MM-dd")).alias("key"),
            "n",
        )
    )
    known = master_products.where(F.col("barcode").isNotNull()).select("barcode").distinct()
    orphans = (
        store_prices.where(F.col("barcode").isNotNull())
        .join(known, "barcode", "left_anti")
        .groupBy(F.col("barcode").alias("key"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("store_prices").alias("table"), F.lit("orphan_price").alias("check"), "key", "n")
    )
    return mp_null.unionByName(sp_null).unionByName(mp_dup).unionByName(sp_dup).unionByName(orphans)


# DuckDB SQL stating the same results over the raw tables (views named after
# the tables); ``{as_of}`` and the other fields are filled from the run
# parameters.  Used to cross-check the Spark plans.
CHEAPEST_TODAY_SQL = """
SELECT DISTINCT ON (barcode) barcode, store, current_price
FROM store_prices
WHERE price_date = DATE '{as_of}' AND current_price IS NOT NULL
ORDER BY barcode, current_price, store
"""

TODAY_PRICES_SQL = """
SELECT p.barcode, m.name, m.brand, m.image_url, m.category, p.store,
       p.current_price, p.regular_price, p.sale_price, p.is_on_sale
FROM store_prices p JOIN master_products m ON p.barcode = m.barcode
WHERE p.price_date = DATE '{as_of}'
"""

CHAINS_DONE_SQL = """
SELECT DISTINCT store FROM store_prices WHERE price_date = DATE '{as_of}'
"""

PENDING_CHAINS_SQL = """
SELECT chain FROM (SELECT unnest({chains}) AS chain) e
WHERE chain NOT IN (SELECT store FROM store_prices WHERE price_date = DATE '{as_of}' AND store IS NOT NULL)
"""

COVERAGE_STATUS_SQL = """
WITH done AS (SELECT coalesce(list_sort(list(DISTINCT store)), []) AS done
              FROM store_prices WHERE price_date = DATE '{as_of}'),
     missing AS (SELECT coalesce(list_sort(list(chain)), []) AS missing
                 FROM (SELECT unnest({chains}) AS chain) e
                 WHERE chain NOT IN (SELECT unnest(done) FROM done))
SELECT DATE '{as_of}' AS as_of, done, missing, len(missing) = 0 AS all_complete FROM done, missing
"""

STORE_DAY_PRICES_SQL = """
SELECT id, barcode, store, price_date, current_price, regular_price, sale_price, is_on_sale
FROM store_prices WHERE store = '{store}' AND price_date = DATE '{store_date}'
"""

PRODUCTS_BY_CATEGORY_SQL = """
SELECT barcode, name, brand, category, unit, quantity FROM master_products WHERE category = '{category}'
"""

PRICE_HISTORY_SQL = """
SELECT id, barcode, store, price_date, current_price, regular_price, sale_price, is_on_sale
FROM store_prices
WHERE price_date BETWEEN DATE '{history_start}' AND DATE '{as_of}'
  AND barcode IN (SELECT '{scanned}' UNION SELECT barcode FROM master_products WHERE barcode LIKE '%{suffix}')
"""

SEARCH_PRODUCTS_SQL = r"""
WITH q AS (
  SELECT list_filter(regexp_split_to_array(lower('{search}'), '[^\p{{L}}\p{{Nd}}]+'), lambda w: w <> '') AS terms
), named AS (
  SELECT barcode, name, list_filter(regexp_split_to_array(lower(name), '[^\p{{L}}\p{{Nd}}]+'), lambda w: w <> '') AS words
  FROM master_products
)
SELECT barcode, name FROM named, q
WHERE len(terms) = 0 OR (words IS NOT NULL AND len(list_filter(terms, lambda t: NOT list_contains(words, t))) = 0)
"""

RECENT_RUNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY run_at DESC, run_id) AS INTEGER) AS rank, run_id, run_at, stores,
       triggered_by, status, notes, files_processed, errors, duration_s
FROM run_log ORDER BY run_at DESC, run_id LIMIT 20
"""

CHECK_CONSTRAINTS_SQL = """
SELECT 'master_products' AS "table", 'null_required' AS "check", barcode AS key, count(*) AS n
FROM master_products WHERE barcode IS NULL OR name IS NULL GROUP BY barcode
UNION ALL
SELECT 'store_prices', 'null_required', id, count(*) FROM store_prices
WHERE barcode IS NULL OR store IS NULL OR price_date IS NULL GROUP BY id
UNION ALL
SELECT 'master_products', 'duplicate_key', barcode, count(*) FROM master_products GROUP BY barcode HAVING count(*) > 1
UNION ALL
SELECT 'store_prices', 'duplicate_key', concat_ws('|', barcode, store, strftime(price_date, '%Y-%m-%d')), count(*)
FROM store_prices GROUP BY barcode, store, price_date HAVING count(*) > 1
UNION ALL
SELECT 'store_prices', 'orphan_price', barcode, count(*) FROM store_prices
WHERE barcode IS NOT NULL AND barcode NOT IN (SELECT barcode FROM master_products WHERE barcode IS NOT NULL)
GROUP BY barcode
"""
