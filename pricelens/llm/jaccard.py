"""Near-duplicate texts: a chosen-path join on five-word shingles.

A text is the set of its runs of five words (A-Z lower-cased); two texts are
alike when their sets have a Jaccard similarity of 0.8 or more.  Texts with the
same set are collapsed first and carry their number.

To find the other alike pairs, every set chooses a shared-randomness path: its
least shingle under one random order, then under a second one, and so on.  Sets
that choose the same first step form a bucket.  A small bucket is compared in
full; a large one is split by the next step, and what is still large after
``DEPTH`` steps is compared in blocks, so nothing is left out.  One run misses
a pair of similarity s with a probability of at most ``1 - s ** DEPTH``; runs
are repeated until the expected recall at the threshold reaches ``RECALL``.  Buckets that hold the
same sets in several runs are compared once.

Null texts and texts without a word are alike to nothing.  Texts of one to four
words have one shingle.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.similar import LINKS, first_common, groups_of, links_within
from pricelens.llm.textbytes import LETTERS_DIGITS, Texts, Words, run_hashes, text_udf

SHINGLE = 5
SIMILAR = 0.8
RECALL = 0.95
DEPTH = 3
BLOCK = 512


def shingle_sets(texts: Texts) -> list[np.ndarray]:
    """Each text's distinct shingles as ascending hashes."""
    words = Words.of(texts, LETTERS_DIGITS, lower=True)
    hashes, first = words.windows(SHINGLE)
    short = np.flatnonzero((words.counts() > 0) & (words.counts() < SHINGLE))
    sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
    for i, h in zip(short, run_hashes(words.hashes, words.first[short], words.first[short + 1])):
        sets[i] = np.array([h])
    return sets


def _digest(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def _steps(count: int) -> np.ndarray:
    """Odd multipliers; each reorders all hashes."""
    return np.random.default_rng(3).integers(1, 1 << 62, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _paths(runs: int):
    """A struct column (digest, steps) of a text: what names its set, and its choice at each step of each run."""
    orders = _steps(runs * DEPTH)

    @text_udf("digest binary, steps array<long>")
    def paths(column: pa.Array) -> pa.Array:
        sets = shingle_sets(Texts.of(column))
        least = np.zeros((len(sets), len(orders)), np.uint64)
        held = np.flatnonzero([len(s) > 0 for s in sets])
        if len(held):
            joined = np.concatenate([sets[i] for i in held])
            starts = np.cumsum([0, *(len(sets[i]) for i in held[:-1])])
            for k, order in enumerate(orders):
                least[held, k] = np.minimum.reduceat(joined * order, starts)
        steps = pa.FixedSizeListArray.from_arrays(pa.array(least.view(np.int64).ravel()), len(orders)).cast(pa.list_(pa.int64()))
        return pa.StructArray.from_arrays([pa.array([_digest(s) for s in sets], pa.binary()), steps], ["digest", "steps"])

    return paths("text")


def _sets():
    """A struct column (digest, shingles) of a text: the set itself, for comparison.

    32 bits of each hash are enough to tell the shingles of two texts apart.
    """

    @text_udf("digest binary, shingles array<int>")
    def sets_of(column: pa.Array) -> pa.Array:
        sets = shingle_sets(Texts.of(column))
        low = [np.unique((s & np.uint64(0xFFFFFFFF)).astype(np.uint32)).view(np.int32) for s in sets]
        offsets = np.cumsum([0, *map(len, low)]).astype(np.int32)
        values = np.concatenate(low) if low else np.zeros(0, np.int32)
        shingles = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
        return pa.StructArray.from_arrays([pa.array([_digest(s) for s in sets], pa.binary()), shingles], ["digest", "shingles"])

    return sets_of("text")


def _buckets(nodes: DataFrame, runs: int) -> DataFrame:
    """(node, leaf, parts): the buckets to compare, each cut into ``parts`` blocks."""
    step = lambda r, d: F.col("steps")[r * DEPTH + d]
    keys = []
    for r in range(runs):
        key, path = F.lit(r), []
        for d in range(DEPTH):
            key = F.xxhash64(key, step(r, d))
            path.append(key.alias(f"k{d}"))
        keys.append(F.struct(*path))
    level, leaves = nodes.select("node", F.inline(F.array(*keys))), None
    for d in range(DEPTH):
        counts = level.groupBy(f"k{d}").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        level = level.join(counts, f"k{d}").checkpoint()
        done = F.lit(True) if d == DEPTH - 1 else F.col("n") <= BLOCK
        found = level.where(done).select("node", F.shiftrightunsigned(f"k{d}", 1).alias("leaf"), F.ceil(F.col("n") / BLOCK).cast("int").alias("parts"))
        leaves = found if leaves is None else leaves.unionByName(found)
        level = level.where(~done).drop("n")
    held = leaves.groupBy("leaf").agg(F.bit_xor(F.xxhash64("node")).alias("x"), F.count(F.lit(1)).alias("n"))
    once = held.groupBy("x", "n").agg(F.min("leaf").alias("leaf")).select("leaf")
    return leaves.join(once, "leaf")


def _shared(shingles: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    owner = np.repeat(np.arange(len(shingles)), [len(s) for s in shingles])
    _, place, times = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    common = times > 1
    owner, place = owner[common[place]], (np.cumsum(common) - 1)[place[common[place]]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    shared = np.zeros((len(shingles), len(shingles)), np.float32)
    for at in range(0, int(common.sum()), 2048):
        a, b = np.searchsorted(place, (at, at + 2048))
        part = np.zeros((len(shingles), min(2048, int(common.sum()) - at)), np.float32)
        part[owner[a:b], place[a:b] - at] = 1
        shared += part @ part.T
    return shared


def _compare(similar: float):
    def bucket(rows: pa.Table) -> pa.RecordBatch | None:
        _, first = np.unique(np.asarray(rows["node"]), return_index=True)  # a repeated row stands for one set
        rows = rows.take(pa.array(first)) if len(first) < len(rows) else rows
        if len(rows) < 2:
            return None
        shingles = [np.asarray(s.values) for s in rows["shingles"].combine_chunks()] if len(rows) else []
        size = np.array([len(s) for s in shingles])
        shared = _shared(shingles)
        alike = shared >= similar * (size[:, None] + size[None, :] - shared) - 1e-6
        np.fill_diagonal(alike, False)
        if rows["low"][0].as_py() != rows["high"][0].as_py():
            own = np.asarray(rows["own"])
            alike &= own[:, None] != own[None, :]
        if not alike.any():
            return None
        leaves = rows["leaves"].to_pylist()
        width = max(map(len, leaves))
        cells = np.array([x + [-1] * (width - len(x)) for x in leaves])
        return links_within(alike, alike & first_common(cells, rows["leaf"][0].as_py()), np.asarray(rows["node"]), np.asarray(rows["copies"]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by bucket; the last bucket of a batch may go on in the next one."""
        rest: list[pa.Table] = []
        for batch in batches:
            table = pa.Table.from_batches([batch])
            key = np.stack([np.asarray(table[c], np.int64) for c in ("leaf", "low", "high")])
            cuts = [0, *(np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1), len(table)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                part = table.slice(a, b - a)
                if rest and any(rest[0][c][0].as_py() != part[c][0].as_py() for c in ("leaf", "low", "high")):
                    if found := bucket(pa.concat_tables(rest).combine_chunks()):
                        yield found
                    rest = []
                rest.append(part)
        if rest and (found := bucket(pa.concat_tables(rest).combine_chunks())):
            yield found

    return compare


def group_similar_texts(documents: DataFrame, similar: float = SIMILAR, recall: float = RECALL) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, class_id and n_links.

    ``n_links`` counts the other rows whose texts are alike, copies included;
    ``class_id`` is the least doc_id reached through such links.  A row without
    an id shares the class of its copies but is not searched for near copies.
    """
    runs = max(1, math.ceil(math.log(1 - recall) / math.log(1 - similar**DEPTH)))
    documents = documents.select("doc_id", "text")
    rows = documents.select("doc_id", _paths(runs).alias("p")).select("doc_id", "p.digest", "p.steps").checkpoint()
    nodes = (
        rows.where("digest is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("least_id"), F.count(F.lit(1)).alias("copies"), F.first("steps").alias("steps"))
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )
    buckets = _buckets(nodes, runs).checkpoint()
    wanted = buckets.groupBy("node").agg(F.collect_list(F.struct("leaf", "parts")).alias("at"))  # one entry per run at most
    wanted = wanted.join(nodes.select("node", "copies", F.col("digest").alias("named"), F.col("least_id").alias("doc_id")), "node")
    sets = documents.join(wanted, "doc_id").select("node", "copies", "named", "at", _sets().alias("s")).where("s.digest = named")
    members = sets.select("node", "copies", F.col("at.leaf").alias("leaves"), "s.shingles", F.inline("at"))
    members = members.withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    members = members.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other", "parts")
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = members.repartition(parts, "leaf", "low", "high").sortWithinPartitions("leaf", "low", "high")
    links = members.mapInArrow(_compare(similar), LINKS).checkpoint()
    found = groups_of(nodes.drop("steps"), links).select("digest", "group_id", "n_links")
    return rows.join(found, "digest", "left").select(
        "doc_id", F.coalesce("group_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )
