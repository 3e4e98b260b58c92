"""Mixing sources to target weights by balanced sampling (the cube method).

Each source should supply a given share of the words.  The ratio of its target
to its size says how often each of its documents is taken: the whole part for
certain, the fraction as a probability.  Drawing each document on its own would
miss the targets by chance.  The cube method instead moves the probabilities of
a few documents at a time along directions that leave both balances untouched,
the expected number of words and the expected number of documents, until one of
them reaches 0 or 1.  Only the last two documents of a group cannot move any
further; the leftovers of a source are grouped and treated again until one group
is left, and the two that then remain are rounded in the way that misses least.

Groups have a bounded number of documents, so a source of any size is spread
over many tasks.  All choices follow from document ids, and for thousands of rows
with one id or none from their place in the table, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product
from random import Random

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.operators.common import broadcast_if_bounded

WORD = r"[^\x20\x09-\x0D]+"
#: no document is taken more often than this
MOST_COPIES = 3
GROUP = 4096  # documents that are balanced together
#: sources are a dimension: their totals are handled as one list of at most this length
MOST_SOURCES = 1_000_000


def word_count(text: Column | str = "text") -> Column:
    """The number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text) if isinstance(text, str) else text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sizes: list[int], weights: list[float], most: float = MOST_COPIES) -> list[float]:
    """Targets that add up to all sizes, by weight, none above ``most`` times its size.

    What a source cannot take is shared among the others by weight, again and
    again until no target is above its limit.
    """
    targets, limits = [0.0] * len(sizes), [most * s for s in sizes]
    open_, left = [i for i in range(len(sizes)) if weights[i] > 0 and limits[i] > 0], float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] >= limits[i]]
        for i in full or open_:
            targets[i] = limits[i] if full else unit * weights[i]
            left -= targets[i]
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return targets


def flight(p: list[float], size: list[int], chance: Callable[[], float]) -> None:
    """Move the probabilities ``p``, in place, to 0 or 1, all but two at most.

    Both ``sum(p)`` and ``sum(p * size)`` stay as they are.
    """
    waiting, held = iter(range(len(p))), []
    while True:
        while len(held) < 3 and (i := next(waiting, None)) is not None:
            if 0 < p[i] < 1:
                held.append(i)
        if len(held) == 3:
            a, b, c = (size[i] for i in held)
            way = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
        elif len(held) == 2 and size[held[0]] == size[held[1]]:
            way = (1, -1)
        else:
            return
        ahead = [((1 - p[i]) / w if w > 0 else p[i] / -w, i, w > 0) for i, w in zip(held, way) if w]
        back = [(p[i] / w if w > 0 else (1 - p[i]) / -w, i, w < 0) for i, w in zip(held, way) if w]
        on, off = min(ahead), min(back)
        step, end, up = (on[0], *on[1:]) if chance() * (on[0] + off[0]) < off[0] else (-off[0], *off[1:])
        for i, w in zip(held, way):
            p[i] = min(1.0, max(0.0, p[i] + step * w))
            if p[i] < 1e-9 or p[i] > 1 - 1e-9:
                p[i] = float(round(p[i]))
        p[end] = float(up)
        held = [i for i in held if 0 < p[i] < 1]


def land(p: list[float], size: list[int]) -> None:
    """Round the few probabilities that are left so that the words, then the documents, miss least."""
    left = [i for i in range(len(p)) if 0 < p[i] < 1]
    words, documents = sum(p[i] * size[i] for i in left), sum(p[i] for i in left)
    miss = lambda up: (abs(sum(size[i] for i, u in zip(left, up) if u) - words), abs(sum(up) - documents))
    for i, u in zip(left, min(product((0, 1), repeat=len(left)), key=miss)):
        p[i] = float(u)


def _balance(last: bool) -> Callable[[pa.Table], pa.Table]:
    def group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in ("place", "doc_id", "size")])
        p, size = rows["p"].to_pylist(), rows["size"].to_pylist()
        flight(p, size, Random(rows["place"][0].as_py()).random)
        if last:
            land(p, size)
        return rows.set_column(rows.column_names.index("p"), "p", pa.array(p, pa.float64()))

    return group


def mix_sources(documents: DataFrame, weigh: Callable[[list[str | None]], list[float]]) -> DataFrame:
    """How often each document is taken so that sources reach their targets.

    ``documents`` has doc_id, source and text.  ``weigh`` gets the sources in
    code point order, null last, and returns their weights.  Returns doc_id,
    ``size`` (words), ``source_size``, ``target`` (its source's words in the
    mix) and ``copies``, 0 to ``MOST_COPIES``.  Null is a source like any other;
    null and empty texts have no words and are taken like their neighbours.
    Rows that repeat a document are documents of their own.
    """
    sized = documents.select("doc_id", "source", word_count().alias("size"), F.monotonically_increasing_id().alias("row")).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n")).limit(MOST_SOURCES + 1).collect()
    if len(totals) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources")
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = share_out([r["words"] for r in totals], weigh([r["source"] for r in totals]))
    plan = []
    for r, target in zip(totals, targets):
        ratio = target / r["words"] if r["words"] else 0.0
        ratio = round(ratio) if abs(ratio - round(ratio)) < 1e-9 else ratio
        plan.append((r["source"], r["words"], float(target), int(ratio), float(ratio - int(ratio)), -(-r["n"] // GROUP)))
    columns = "of string, source_size long, target double, whole int, p double, groups long"
    sources = F.broadcast(documents.sparkSession.createDataFrame(plan, columns))
    # an id decides on a document's group; where very many rows share one, or have none, their place in the table does
    shared = sized.groupBy(F.col("doc_id").alias("id")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > GROUP // 4).checkpoint()
    place = F.xxhash64("doc_id", F.when(F.col("n").isNotNull(), F.col("row")), F.lit(11))
    planned = (
        sized.join(broadcast_if_bounded(shared), F.col("doc_id").eqNullSafe(F.col("id")), "left")
        .join(sources, F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "source", "size", "source_size", "target", "whole", "p", "groups", place.alias("place"))
    )
    decided, waiting, groups = planned.where("p = 0"), planned.where("p > 0"), max([1, *(row[-1] for row in plan)])
    while True:  # two documents of each group wait for the next round, so one or two rounds follow even in large corpora
        balanced = waiting.groupBy("source", F.pmod("place", "groups")).applyInArrow(_balance(last=groups == 1), planned.schema).checkpoint()
        decided = decided.unionByName(balanced.where("p = 0 or p = 1"))
        if groups == 1:
            break
        waiting, groups = balanced.where("p > 0 and p < 1").withColumn("groups", F.ceil(F.col("groups") * 2 / GROUP)), -(-2 * groups // GROUP)
    return decided.select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("p")).cast("int").alias("copies"))
