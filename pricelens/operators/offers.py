"""What shoppers and analysts ask of the stored prices: product cards, cheaper brands, inflation, agreement of sources."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.functions.prices import PRICE_TYPE
from pricelens.functions.text import word_tokens
from pricelens.operators.common import as_date
from pricelens.operators.views import cheapest_today, collapse_price_keys

CARD_DAYS = 7


def product_cards(store_prices: DataFrame, master_products: DataFrame, as_of: dt.date | str, days: int = CARD_DAYS) -> DataFrame:
    """Per catalogue product: its latest price in every store, cheapest first, and the cheapest store on ``as_of``.

    Prices older than ``days`` days are left out.  A product without prices has
    no offers and no best store.  An array holds one entry per store.
    """
    end = as_date(as_of)
    recent = store_prices.where(F.col("current_price").isNotNull() & F.col("price_date").between(F.date_sub(end, days), end))
    age = F.date_diff(end, "price_date").alias("age")
    latest = recent.groupBy("barcode", "store").agg(F.min(F.struct(age, "id", "price_date", "current_price", "is_on_sale")).alias("r"))
    entry = F.struct("r.current_price", "store", "r.price_date", "r.is_on_sale")
    offers = latest.groupBy("barcode").agg(F.sort_array(F.collect_list(entry)).alias("offers"))
    best = F.get(F.filter("offers", lambda o: o["price_date"] == end), F.lit(0))
    shown = F.transform("offers", lambda o: F.struct(o["store"].alias("store"), o["price_date"].alias("price_date"), o["current_price"].alias("current_price"), o["is_on_sale"].alias("is_on_sale")))
    return master_products.join(offers, "barcode", "left").select(
        "barcode",
        "name",
        "brand",
        "category",
        "image_url",
        F.coalesce(shown, F.array()).alias("offers"),
        best["store"].alias("best_store"),
        best["current_price"].alias("best_price"),
    )


def cheaper_equivalents(store_prices: DataFrame, master_products: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per product priced on ``as_of``: the cheapest product of another brand that is the same article, if that costs less.

    Two products are the same article when their names have the same words,
    pack size included, once the words of their own brands are left out.  The
    cheapest offers of the two cheapest brands of an article answer for all its
    products, so no pairs are formed.
    """
    words = master_products.select("barcode", word_tokens("name").alias("name"), word_tokens("brand").alias("brand")).where(F.size("brand") > 0)
    kind = F.array_join(F.filter("name", lambda w: ~F.array_contains("brand", w)), " ")
    kinds = words.select("barcode", kind.alias("kind"), F.array_join("brand", " ").alias("brand")).where("kind <> ''")
    offers = cheapest_today(store_prices, as_of).where("current_price > 0").join(kinds, "barcode")
    of_brand = offers.groupBy("kind", "brand").agg(F.min(F.struct("current_price", "barcode", "store")).alias("o"))
    order = Window.partitionBy("kind").orderBy("o.current_price", "o.barcode")
    two = of_brand.withColumn("place", F.row_number().over(order)).where("place <= 2")
    two = two.groupBy("kind").agg(F.sort_array(F.collect_list(F.struct("place", "brand", "o"))).alias("two"))
    other = F.get(F.filter("two", lambda t: t["brand"] != F.col("brand")), F.lit(0))["o"]
    found = offers.join(two, "kind").withColumn("alt", other).where("alt.current_price < current_price")
    return found.select(
        "barcode",
        "store",
        "current_price",
        F.col("alt.barcode").alias("alt_barcode"),
        F.col("alt.store").alias("alt_store"),
        F.col("alt.current_price").alias("alt_price"),
        (F.col("current_price") - F.col("alt.current_price")).cast(PRICE_TYPE).alias("saving"),
    )


def category_price_index(store_prices: DataFrame, master_products: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """A chained daily price index per category and, with category NULL, over all prices; ``start`` is 100.

    Each day multiplies the index by the geometric mean of price over the
    previous day's price, for the products that the same store priced on both
    days.  Steps are summed per product and day before categories are attached.
    """
    first, last = as_date(start), as_date(end)
    priced = store_prices.where((F.col("current_price") > 0) & F.col("price_date").between(first, last))
    series = Window.partitionBy("barcode", "store").orderBy("price_date")
    before = F.when(F.lag("price_date").over(series) == F.date_sub("price_date", 1), F.lag("current_price").over(series))
    steps = collapse_price_keys(priced).select(
        "barcode", "price_date", F.log(F.col("current_price").cast("double") / before.cast("double")).alias("step")
    )
    steps = steps.where("step is not null").groupBy("barcode", "price_date").agg(F.sum("step").alias("step"), F.count(F.lit(1)).alias("matched"))
    categories = master_products.where("category is not null").groupBy("barcode").agg(F.collect_set("category").alias("categories"))
    overall = F.array(F.lit(None).cast("string"))
    steps = steps.join(categories, "barcode", "left").select(
        F.explode(F.concat(F.coalesce("categories", F.array().cast("array<string>")), overall)).alias("category"), "price_date", "step", "matched"
    )
    named = master_products.where("category is not null").select("category").distinct()
    every_day = named.unionByName(master_products.sparkSession.createDataFrame([(None,)], "category string")).select(
        "category", F.explode(F.sequence(first, last)).alias("price_date"), F.lit(0.0).alias("step"), F.lit(0).cast("long").alias("matched")
    )
    days = steps.unionByName(every_day).groupBy("category", "price_date").agg(F.sum("step").alias("step"), F.sum("matched").alias("matched"))
    mean = F.when(F.col("matched") > 0, F.col("step") / F.col("matched")).otherwise(0.0)
    so_far = F.sum(mean).over(Window.partitionBy("category").orderBy("price_date"))  # one row a day
    return days.select("category", "price_date", "matched", (100 * F.exp(so_far)).alias("price_index"))


def reconcile_sources(list_rows: DataFrame, archive_rows: DataFrame, api_rows: DataFrame) -> DataFrame:
    """Per (barcode, chain) priced by two or more sources: each source's price and how far they are apart.

    ``list_rows`` are stored under the chain's code; the other two under shop
    labels, whose prices are averaged over the chain's shops.
    """
    names = ["list_price", "archive_price", "api_price"]
    chain = F.translate(F.lower(F.substring_index("store", " - ", 1)), "ž", "z")
    rows = None
    for name, source in zip(names, (list_rows, archive_rows, api_rows)):
        own = source.where("current_price is not null").select(
            "barcode",
            (F.col("store") if name == "list_price" else chain).alias("chain"),
            *[(F.col("current_price") if n == name else F.lit(None)).cast(PRICE_TYPE).alias(n) for n in names],
        )
        rows = own if rows is None else rows.unionByName(own)
    prices = rows.groupBy("barcode", "chain").agg(*[F.round(F.avg(n), 4).cast(PRICE_TYPE).alias(n) for n in names])
    present = sum(F.col(n).isNotNull().cast("int") for n in names)
    least, greatest = F.least(*names), F.greatest(*names)
    spread = F.when(least > 0, (greatest - least).cast("double") / least.cast("double"))
    return prices.where(present >= 2).select("barcode", "chain", *names, spread.alias("spread"))


# DuckDB SQL stating the same results over the raw tables.
PRODUCT_CARDS_SQL = """
WITH latest AS (
  SELECT DISTINCT ON (barcode, store) barcode, store, price_date, current_price, is_on_sale FROM store_prices
  WHERE current_price IS NOT NULL AND price_date BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}'
  ORDER BY barcode, store, price_date DESC, id
), offers AS (
  SELECT barcode, list(struct_pack(store := store, price_date := price_date, current_price := current_price,
                                   is_on_sale := is_on_sale) ORDER BY current_price, store) AS offers
  FROM latest GROUP BY barcode
), best AS (
  SELECT DISTINCT ON (barcode) barcode, store, current_price FROM latest
  WHERE price_date = DATE '{as_of}' ORDER BY barcode, current_price, store
)
SELECT m.barcode, m.name, m.brand, m.category, m.image_url, coalesce(o.offers, []) AS offers,
       b.store AS best_store, b.current_price AS best_price
FROM master_products m LEFT JOIN offers o ON m.barcode = o.barcode LEFT JOIN best b ON m.barcode = b.barcode
"""

CHEAPER_EQUIVALENTS_SQL = r"""
WITH cheapest AS (
  SELECT DISTINCT ON (barcode) barcode, store, current_price FROM store_prices
  WHERE price_date = DATE '{as_of}' AND current_price IS NOT NULL ORDER BY barcode, current_price, store
), words AS (
  SELECT barcode, list_filter(regexp_split_to_array(lower(name), '[^\p{{L}}\p{{Nd}}]+'), lambda w: w <> '') AS name,
         list_filter(regexp_split_to_array(lower(brand), '[^\p{{L}}\p{{Nd}}]+'), lambda w: w <> '') AS brand
  FROM master_products
), offers AS (
  SELECT c.*, w.brand, list_filter(w.name, lambda x: NOT list_contains(w.brand, x)) AS kind
  FROM cheapest c JOIN words w ON c.barcode = w.barcode WHERE c.current_price > 0 AND len(w.brand) > 0
)
SELECT DISTINCT ON (a.barcode) a.barcode, a.store, a.current_price, b.barcode AS alt_barcode, b.store AS alt_store,
       b.current_price AS alt_price, a.current_price - b.current_price AS saving
FROM offers a JOIN offers b ON a.kind = b.kind AND a.brand <> b.brand AND b.current_price < a.current_price
WHERE len(a.kind) > 0 ORDER BY a.barcode, b.current_price, b.barcode
"""

CATEGORY_PRICE_INDEX_SQL = """
WITH one AS (
  SELECT DISTINCT ON (barcode, store, price_date) barcode, store, price_date, CAST(current_price AS DOUBLE) AS price
  FROM store_prices WHERE current_price > 0 ORDER BY barcode, store, price_date, id
), steps AS (
  SELECT a.barcode, a.price_date, ln(a.price / b.price) AS step
  FROM one a JOIN one b ON a.barcode = b.barcode AND a.store = b.store AND b.price_date = a.price_date - 1
  WHERE a.price_date > DATE '{history_start}'
), members AS (
  SELECT DISTINCT category, barcode FROM master_products WHERE category IS NOT NULL
), all_steps AS (
  SELECT m.category, s.price_date, s.step FROM steps s JOIN members m ON s.barcode = m.barcode
  UNION ALL SELECT NULL, price_date, step FROM steps
), days AS (
  SELECT CAST(unnest(generate_series(DATE '{history_start}', DATE '{as_of}', INTERVAL 1 DAY)) AS DATE) AS price_date
), means AS (
  SELECT c.category, d.price_date, count(s.step) AS matched, coalesce(avg(s.step), 0) AS step
  FROM (SELECT DISTINCT category FROM members UNION ALL SELECT NULL) c CROSS JOIN days d
  LEFT JOIN all_steps s ON c.category IS NOT DISTINCT FROM s.category AND d.price_date = s.price_date
  GROUP BY c.category, d.price_date
)
SELECT category, price_date, matched,
       100 * exp(sum(step) OVER (PARTITION BY category ORDER BY price_date)) AS price_index
FROM means
"""
