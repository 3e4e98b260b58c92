"""Comparisons for shoppers: loose goods, who moves prices first, shopping lists and coming promotions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.functions.prices import PRICE_TYPE, round_cents
from pricelens.functions.text import unicode_trim
from pricelens.operators.common import as_date, broadcast_if_bounded
from pricelens.operators.history import price_change_events
from pricelens.operators.views import collapse_price_keys

# Thirteen digits beginning with 2: a code that each chain gives out as it likes.
IN_STORE_CODE = r"\A2[0-9]{12}\z"
# Runs of days with, or without, a promotion are told apart up to this length.
LONGEST_RUN = 14
# How many observed cases the usual rate counts for when a run length is rare.
USUAL_WEIGHT = 20


def compare_loose_goods(observations: DataFrame) -> DataFrame:
    """Per article sold under an in-store code and chain: mean, lowest and highest price, and who is cheapest.

    The codes say nothing across chains, so articles are told apart by name,
    whatever its case and white space.  Chains that tie are all cheapest.  The
    window over an article holds one row per chain.
    """
    article = unicode_trim(F.regexp_replace(F.lower("name"), r"(?U)\s+", " "))
    loose = observations.where(F.col("current_price").isNotNull() & F.col("barcode").rlike(IN_STORE_CODE))
    priced = loose.withColumn("article", article).where("article <> ''").groupBy("article", "chain").agg(
        round_cents(F.avg("current_price")).alias("current_price"),
        F.min("current_price").alias("min_price"),
        F.max("current_price").alias("max_price"),
        F.count(F.lit(1)).alias("rows"),
    )
    lowest = F.min("current_price").over(Window.partitionBy("article"))
    return priced.withColumn("cheapest", F.col("current_price") == lowest)


def price_leadership(store_prices: DataFrame, chains: list[str], days: int = 3) -> DataFrame:
    """For each two chains, how many price changes of the one the other followed within ``days`` days.

    ``moves`` are the leader's changes of products that the follower prices on
    any day.  One is followed when the follower then changes the same product
    in the same direction, 1 to ``days`` days later.  All joins are on the
    product, which has at most one price per chain and day.
    """
    rows = store_prices.where(F.col("store").isin(*chains))
    up = (F.col("current_price") > F.col("previous_price")).alias("up")
    changes = price_change_events(rows).select("barcode", F.col("store").alias("leader"), "price_date", up)
    sold = rows.where("current_price is not null").select("barcode", F.col("store").alias("follower")).distinct()
    moves = changes.groupBy("barcode", "leader").count().join(sold, "barcode").where("leader <> follower")
    moves = moves.groupBy("leader", "follower").agg(F.sum("count").alias("moves"))
    answered = F.explode(F.sequence(F.date_sub("price_date", days), F.date_sub("price_date", 1))).alias("price_date")
    answers = changes.select("barcode", "up", F.col("leader").alias("follower"), answered).distinct()
    followed = changes.join(answers, ["barcode", "up", "price_date"]).where("leader <> follower")
    followed = followed.groupBy("leader", "follower").agg(F.count(F.lit(1)).alias("followed"))
    n = F.coalesce("followed", F.lit(0)).cast("bigint")
    return moves.join(followed, ["leader", "follower"], "left").select(
        "leader", "follower", "moves", n.alias("followed"), (n / F.col("moves")).alias("follow_rate")
    )


def split_shopping_lists(lists: DataFrame, prices: DataFrame, chains: list[str]) -> DataFrame:
    """The one or two chains that supply most of each list, and of those the cheapest.

    ``lists`` has (list_id, barcode), ``prices`` one row per (barcode, store).
    A product listed twice counts once and is bought where the two chains have
    it cheapest.  Of equal choices one chain is better than two, then the first
    by name.  ``supplied`` products cost ``cost``.  The items of a list are
    sorted together and summed list by list: the sums of all choices take far
    more room than the few items of a usual list, so they are never held for
    many lists at once.
    """
    names = sorted(chains)
    # whole ten-thousandths, as prices are stored: exact, and small to move and sum
    units = (F.col("current_price").cast(PRICE_TYPE) * 10000).cast("bigint")
    price = {c: F.max(F.when(F.col("store") == c, units)).alias(f"price_{i}") for i, c in enumerate(names)}
    wide = prices.groupBy("barcode").agg(*price.values())
    items = lists.select("list_id", "barcode").join(broadcast_if_bounded(wide), "barcode", "left")
    whole, product = Window.partitionBy("list_id"), F.struct("barcode")
    again = F.lag(product).over(whole.orderBy("barcode")).eqNullSafe(product)
    items = items.withColumn("again", again).where("not again")
    choices = [*combinations(range(len(names)), 1), *combinations(range(len(names)), 2)]
    sums, options = {"items": F.count(F.lit(1))}, []
    for k, choice in enumerate(choices):
        columns = [F.col(f"price_{i}") for i in choice]
        best = F.least(*columns) if len(columns) > 1 else columns[0]
        sums |= {f"supplied_{k}": F.count(best), f"cost_{k}": F.sum(best)}
        options.append(
            F.struct(
                (-F.col(f"supplied_{k}")).alias("lacking"),
                (F.coalesce(f"cost_{k}", F.lit(0)).cast("decimal(19,0)") * Decimal("0.0001")).cast(PRICE_TYPE).alias("cost"),
                F.lit(len(choice)).alias("chains"),
                F.lit(names[choice[0]]).alias("store_1"),
                F.lit(names[choice[1]] if len(choice) > 1 else None).cast("string").alias("store_2"),
            )
        )
    last = F.lead(F.lit(True)).over(whole.orderBy("barcode")).isNull().alias("last")
    totals = items.select("list_id", last, *[total.over(whole).alias(name) for name, total in sums.items()]).where("last")
    chosen = totals.select("list_id", "items", F.array_min(F.array(*options)).alias("best"))
    return chosen.select("list_id", "items", (-F.col("best.lacking")).alias("supplied"), "best.cost", "best.store_1", "best.store_2")


def forecast_promotions(store_prices: DataFrame, day: dt.date | str) -> DataFrame:
    """How likely each product is to be on sale in each store on ``day``, learned from the days before only.

    What counts is whether it was on sale last and for how long it had been or
    not been so by ``day``.  Each such case gets the share of earlier days on
    sale after the same run, drawn towards the usual share where few were seen.
    The learned table has two rows per run length.
    """
    earlier = store_prices.where(F.col("price_date") < as_date(day)).select("id", "barcode", "store", "price_date", "is_on_sale")
    series = Window.partitionBy("barcode", "store").orderBy("price_date")
    on_sale = F.coalesce("is_on_sale", F.lit(False)).cast("int")
    days = collapse_price_keys(earlier).withColumn("on_sale", on_sale)
    turned = F.when(F.col("on_sale") != F.lag("on_sale", 1, -1).over(series), F.col("price_date"))
    days = days.withColumn("turned", turned).select(
        "barcode", "store", "on_sale",
        F.max("turned").over(series).alias("since"),
        F.lead("on_sale").over(series).alias("then"),
        F.coalesce(F.lead("price_date").over(series), as_date(day)).alias("next_date"),
    )
    days = days.withColumn("run", F.least(F.date_diff("next_date", "since"), F.lit(LONGEST_RUN)))
    seen = days.where("then is not null").groupBy("on_sale", "run").agg(F.sum("then").alias("hits"), F.count(F.lit(1)).alias("n"))
    usual = seen.groupBy("on_sale").agg((F.sum("hits") / F.sum("n")).alias("usual"))
    latest = days.where("then is null").join(F.broadcast(usual), "on_sale", "left").join(F.broadcast(seen), ["on_sale", "run"], "left")
    expected = F.coalesce("hits", F.lit(0)) + USUAL_WEIGHT * F.coalesce("usual", F.col("on_sale").cast("double"))
    return latest.select("barcode", "store", (expected / (F.coalesce("n", F.lit(0)) + USUAL_WEIGHT)).alias("probability"))


# DuckDB SQL stating which chain follows which over the raw price history.
PRICE_LEADERSHIP_SQL = """
WITH one AS (
  SELECT DISTINCT ON (barcode, store, price_date) barcode, store, price_date, current_price
  FROM store_prices WHERE current_price IS NOT NULL AND list_contains({chains}, store)
  ORDER BY barcode, store, price_date, id),
prev AS (SELECT *, lag(current_price) OVER (PARTITION BY barcode, store ORDER BY price_date) AS previous FROM one),
change AS (SELECT barcode, store, price_date, current_price > previous AS up FROM prev WHERE current_price <> previous),
pair AS (
  SELECT c.store AS leader, s.store AS follower, EXISTS (
    SELECT 1 FROM change f WHERE f.barcode = c.barcode AND f.store = s.store AND f.up = c.up
      AND f.price_date - c.price_date BETWEEN 1 AND 3) AS followed
  FROM change c JOIN (SELECT DISTINCT barcode, store FROM one) s ON s.barcode = c.barcode AND s.store <> c.store)
SELECT leader, follower, count(*) AS moves, count(*) FILTER (WHERE followed) AS followed,
       count(*) FILTER (WHERE followed) / count(*) AS follow_rate
FROM pair GROUP BY leader, follower
"""
