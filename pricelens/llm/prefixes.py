"""The prefix trie of conversations: which beginnings they share, and what that saves.

A node is a distinct run of leading turns.  Each turn becomes an id of fixed
width, so a conversation is one binary key and its beginnings are the key's
prefixes.  Keys are dealt out by range: a task holds neighbouring keys, in
chunks of bounded size, and puts each chunk into an adaptive radix tree.

A chunk knows everything about a node whose conversations all lie in it.  Only
nodes on the way to its first or last key can reach into other chunks.  These
few are added up afterwards: per node, then along their paths for what lies
below them.  However many conversations share a beginning, no task sees them all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.radix import RadixTree
from pricelens.operators.common import broadcast_if_bounded

WIDTH = 16  # bytes of a turn's id
#: bytes of keys in one tree, and what a key counts for at least
CHUNK, LEAST_KEY = 1 << 20, 64

#: One row for a node that lies in one chunk.  A node that may reach into others has its id in ``node`` and one
#: row for each way (``chunk``, ``last``) that it is on; the first of them holds the chunk's counts.
PARTS = pa.schema(
    [("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64())]
    + [("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("node", pa.binary()), ("parent", pa.binary())]
    + [("size", pa.int64()), ("ends", pa.string()), ("chunk", pa.int64()), ("last", pa.bool_())]
)


def turn_lists(conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and ``turns``, an array of (turn, id, size) in the order of ``turn``, null first.

    ``id`` stands for role and text, a null in either being empty; ``size`` is
    the text's length in bytes.  Turns of equal number are ordered by id.  Rows
    without a conv_id belong to no conversation.  Texts are not shuffled.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    name = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * WIDTH)
    turn = F.struct(F.col("turn").cast("long").alias("turn"), name.alias("id"), F.octet_length(text).cast("long").alias("size"))
    return conversations.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def _names(key: bytes) -> list[bytes]:
    """The id of each run of leading turns of ``key``, from none of them to all."""
    digest = sha256()
    found = [digest.digest()[:WIDTH]]
    for at in range(0, len(key), WIDTH):
        digest.update(key[at : at + WIDTH])
        found.append(digest.digest()[:WIDTH])
    return found


def _nodes(rows: list[tuple[bytes, int, list[int]]]) -> pa.RecordBatch:
    """All nodes of the conversations ``rows`` (key, conv_id, sizes), which are neighbours in the order of keys."""
    tree = RadixTree()
    for row in rows:
        tree.insert(*row)
    ways = rows[0][0], rows[-1][0]
    names, chunk = [_names(key) for key in ways], rows[0][1]
    found, parents = [], []
    for parent, depth, node, last, on in tree.walk(WIDTH, ways):
        row = {"conv_id": node.least, "depth": depth, "n_convs": node.count, "n_children": 0, "n_leaves": 0, "size": node.sizes[depth - 1] if depth else 0}
        row["ends"] = ",".join(map(str, node.ends)) if last else ""
        row["node"] = next((names[k][depth] for k in (0, 1) if on[k]), None)
        row["on"] = on
        above = found[parent] if parent >= 0 else {"node": None, "conv_id": None}
        row["parent"], row["parent_conv_id"] = above["node"], None if above["node"] else above["conv_id"]
        row["saved_tokens"] = 0 if row["node"] else (node.count - 1) * row["size"]
        found.append(row)
        parents.append(parent)
    for row, parent in zip(reversed(found), reversed(parents)):
        if row["node"] is None:
            row["n_leaves"] = row["n_leaves"] or 1
            row["ends_sha256"], row["ends"] = sha256(row["ends"].encode()).hexdigest(), None
            above = found[parent]
            above["n_children"] += 1
            above["n_leaves"] += row["n_leaves"]
            above["saved_tokens"] += row["saved_tokens"]
    nothing = dict.fromkeys(["n_convs", "n_children", "n_leaves", "saved_tokens"], 0) | {"ends": ""}
    out = []
    for row in found:
        mine = [k for k in (0, 1) if row["on"][k]]
        out += [row | {"chunk": chunk, "last": k == 1} | (nothing if k != mine[0] else {}) for k in mine] or [row]
    return pa.RecordBatch.from_pylist(out, PARTS)


def _in_chunks(chunk: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                held.append(row)
                size += max(LEAST_KEY, len(row[0]))
                if size > chunk:
                    yield _nodes(held)
                    held, size = [], 0
        if held:
            yield _nodes(held)

    return parts


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node from pieces of its list of members, which come in order."""
    done = lambda: pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [digest.hexdigest()]})
    node, digest = None, sha256()
    for batch in batches:
        for here, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if here != node:
                if node is not None:
                    yield done()
                node, digest = here, sha256()
            else:
                digest.update(b",")
            digest.update(ends.encode())
    if node is not None:
        yield done()


def _joined(parts: DataFrame) -> DataFrame:
    """The nodes that reach into several chunks, each as one row."""
    total = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.min(c).alias(c) for c in ("conv_id", "depth", "parent", "size")]
    nodes = parts.groupBy("node").agg(*same, *total, F.min(F.struct("chunk", "last")).alias("way")).checkpoint()
    below = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("more"))
    nodes = (
        nodes.join(below, "node", "left")
        .withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
        .withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("long"))
        .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("size"))
        .drop("more")
    )
    # every node counts on one of its ways; what lies below a node is then the rest of each way that it is on
    here = F.struct("chunk", "last") == F.col("way")
    rest = Window.partitionBy("chunk", "last").orderBy(F.desc("depth"))
    sums = [F.sum(F.when(here, F.col(c)).otherwise(0)).over(rest).alias(c) for c in ("n_leaves", "saved_tokens")]
    ways = parts.select("node", "chunk", "last").join(nodes.select("node", "depth", "way", "n_leaves", "saved_tokens"), "node").select("node", *sums)
    ways = ways.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    ends = parts.where("ends <> ''").select("node", F.expr("cast(substring_index(ends, ',', 1) as long)").alias("first"), "ends")
    ends = ends.repartition("node").sortWithinPartitions("node", "first").select("node", "ends").mapInArrow(_digests, "node binary, ends_sha256 string")
    return (
        nodes.drop("n_leaves", "saved_tokens")
        .join(ways, "node")
        .join(ends, "node", "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)))
        .withColumn("parent_conv_id", F.lit(None).cast("long"))
    )


def prefix_trie(conversations: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Every node of the trie over ``conversations``, one row each with conv_id and ``turns`` as ``turn_lists`` gives them.

    Returns per node: ``conv_id``, the smallest of its conversations; ``depth``
    in turns; ``parent_conv_id``, the conv_id of the node above (null for the
    root); ``n_convs``, the conversations that begin with it; ``n_children``;
    ``n_leaves``, the childless nodes from it downwards; ``saved_tokens``, the
    bytes of text that need not be processed again from it downwards; and
    ``ends_sha256``, a digest of the conversations that end there.  A
    conversation without turns ends at the root.  Without conversations there
    are no nodes.  ``chunk`` bounds the bytes of keys in one tree.
    """
    ids = F.unhex(F.array_join(F.transform("turns", lambda t: t["id"]), ""))
    keys = conversations.select(ids.alias("key"), "conv_id", F.transform("turns", lambda t: t["size"]).alias("sizes")).checkpoint()
    parts = keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(_in_chunks(chunk), _ddl(PARTS)).checkpoint()
    open_ = _joined(parts.where("node is not null")).checkpoint()
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "parent"]
    nodes = parts.where("node is null").select(*columns).unionByName(open_.select(*columns))
    above = broadcast_if_bounded(open_.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    return nodes.join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(*columns[:-1])


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary", pa.bool_(): "boolean"}
    return ", ".join(f"{field.name} {names[field.type]}" for field in schema)
