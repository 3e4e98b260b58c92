"""Ranked search: the documents that share the weightiest terms with each item of a query set.

Only terms of the query set can add to a score, so every document shrinks to
its bag: how often it holds each of those terms, and its length factor.
Documents with the same bag have the same score for every item.  They form a
class, which is scored once and then gives its members by ascending id.

Items are taken in blocks of bounded size, because a block is sent to every
task.  Each task keeps the best documents of an item while it goes through its
classes, so what it hands on does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.textbytes import LETTERS_DIGITS, Texts, Words, small_batches

BEST = 20
#: items, and bytes of their texts, that are searched for in one pass over the documents
ITEMS, ITEM_BYTES = 2048, 4 << 20
SCORES = 1 << 21  # scores that a task holds at a time


class Queries:
    """The items of one block: their terms in hash order, and which items hold each term how often."""

    def __init__(self, items: DataFrame):
        found: dict[int | None, list[np.ndarray]] = {}
        for row in items.select("item_id", "text").distinct().toLocalIterator():
            terms = Words.of(Texts.of(pa.array([row["text"]], pa.string())), LETTERS_DIGITS, lower=True).hashes
            found.setdefault(row["item_id"], []).append(terms)
        self.ids = sorted(found, key=lambda i: (i is None, i))
        lists = [np.concatenate(found[i]) for i in self.ids]
        owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
        self.terms, term = np.unique(np.concatenate([np.zeros(0, np.uint64), *lists]), return_inverse=True)
        pairs, times = np.unique(term * max(1, len(lists)) + owner, return_counts=True)
        self.first = np.searchsorted(pairs, np.arange(len(self.terms) + 1) * max(1, len(lists)))
        self.items, self.times = pairs % max(1, len(lists)), times

    def bags(self, texts: Texts) -> tuple[np.ndarray, list[bytes]]:
        """Each text's number of terms, and its bag: pairs of a term's number and its count, by number."""
        words = Words.of(texts, LETTERS_DIGITS, lower=True)
        term = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
        hit = np.flatnonzero(self.terms[term] == words.hashes)
        text = np.searchsorted(words.first, hit, side="right") - 1
        pairs, times = np.unique(text * len(self.terms) + term[hit], return_counts=True)
        cuts = np.searchsorted(pairs, np.arange(len(texts) + 1) * len(self.terms))
        bag = np.stack([pairs % len(self.terms), times], axis=1).astype(np.int32)
        return words.counts(), [bag[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]

    def scores(self, bags: list[bytes], m: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The score of each item (row) for each bag (column)."""
        pairs = np.frombuffer(b"".join(bags), np.int32).reshape(-1, 2).astype(np.int64)
        column = np.repeat(np.arange(len(bags)), [len(b) // 8 for b in bags])
        worth = weights[pairs[:, 0]] * (1_000_000_000 * pairs[:, 1] // (1000 * pairs[:, 1] + 12 * m[column]))
        order = np.argsort(pairs[:, 0], kind="stable")
        term, column, worth = pairs[order, 0], column[order], worth[order]
        starts = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]])[: len(term)])
        out = np.zeros((len(self.ids), len(bags)), np.int64)
        for a, b in zip(starts, [*starts[1:], len(term)]):
            held = slice(self.first[term[a]], self.first[term[a] + 1])
            out[np.ix_(self.items[held], column[a:b])] += self.times[held, None] * worth[None, a:b]
        return out


def _in_order(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def _search(documents: DataFrame, items: DataFrame, best: int) -> DataFrame:
    queries = Queries(items)
    spark, n_terms = documents.sparkSession, len(queries.terms)
    schema = "item_id long, doc_id long, score long"
    if not n_terms:
        return spark.createDataFrame([], schema)
    shared = spark.sparkContext.broadcast(queries)

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            n, bag = shared.value.bags(Texts.of(batch["text"]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(bag, pa.binary())], ["doc_id", "n", "bag"])

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(n_terms, np.int64)
        for batch in batches:
            numbers = np.frombuffer(b"".join(batch["bag"].to_pylist()), np.int32)[::2]
            count += np.bincount(numbers, minlength=n_terms)
        held = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(count[held])], ["term", "df"])

    bagged = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(bags, "doc_id long, n long, bag binary").checkpoint()
    total = bagged.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
    weights = np.zeros(n_terms, np.int64)
    for row in bagged.select("bag").mapInArrow(holders, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toLocalIterator():
        weights[row["term"]] = floor(1000 * log((2 * total["documents"] + 2) / (2 * row["df"] + 1)))

    # exact beyond 64 bits: the product of a long text's terms and a large corpus's documents
    m = F.expr(f"75 + cast((cast(25 * n as decimal(20)) * {total['documents']}BD) div {max(1, total['terms'] or 0)}BD as long)")
    alike = F.xxhash64("bag"), F.col("m"), F.col("bag")
    place = F.row_number().over(Window.partitionBy(*alike).orderBy(F.col("doc_id").asc_nulls_last()))
    members = bagged.where("length(bag) > 0").withColumn("m", m).withColumn("place", place).where(F.col("place") <= best)
    classes = members.groupBy(*alike).agg(F.collect_list(F.struct("place", "doc_id")).alias("members"))
    classes = classes.select("bag", "m", F.transform(F.array_sort("members"), lambda x: x["doc_id"]).alias("members"))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        top: list[list[tuple]] = [[] for _ in queries.ids]  # (-score, id order, id) of the best documents
        at_once = max(1, SCORES // len(queries.ids))
        for batch in (b.slice(k, at_once) for b in batches for k in range(0, len(b), at_once)):
            members = batch["members"].to_pylist()
            least = np.argsort(np.array([2**63 - 1 if x[0] is None else x[0] for x in members]), kind="stable")
            scores = queries.scores(batch["bag"].to_pylist(), np.asarray(batch["m"]), weights)
            for item, row in enumerate(scores):
                enough = max(1, -top[item][-1][0] if len(top[item]) == best else 1)
                held = least[row[least] >= enough]
                for k in held[np.argsort(-row[held], kind="stable")[:best]]:  # of more classes no member can be among the best
                    top[item] += [(-int(row[k]), _in_order(i), i) for i in members[k]]
                if len(held):
                    top[item] = sorted(top[item], key=lambda x: x[:2])[:best]
        rows = [(queries.ids[item], doc_id, -score) for item, held in enumerate(top) for score, _, doc_id in held]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(3)], ["item_id", "doc_id", "score"])

    return classes.mapInArrow(rank, schema)


def search_documents(documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents (doc_id, text) for each item (item_id, text): item_id, rank, doc_id, score.

    Equal scores are ranked by doc_id, null last; documents that share no term
    with an item are not returned for it.  Repeated items count once, and
    different texts with one item_id are searched for together.  Rows that
    repeat a document are documents of their own.
    """
    size = items.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    blocks = max(1, -(-size["n"] // ITEMS), -(-(size["bytes"] or 0) // ITEM_BYTES))
    items = items.select(F.col("item_id").cast("long"), "text")
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = reduce(DataFrame.unionByName, [_search(documents, items.where(block == k), best) for k in range(blocks)])
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", "doc_id", "score")
