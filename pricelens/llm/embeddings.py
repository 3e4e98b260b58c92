"""Near-duplicate embeddings: spherical k-means cells, cosine products within cells.

Equal vectors are collapsed first and carry their number.  Centres are fitted
on a bounded sample; every vector is then put into its ``PROBES`` nearest
cells, so a pair that a cell border separates still meets in the second-best
cell of one of them.  The more cells there are, the more pairs share none, so
the division into cells is repeated from other starting centres until, of made-up
pairs that are only just similar, no more than ``MISSED`` never meet.  Beyond
``MOST_CELLS`` cells, every cell is divided again: by what is left of its vectors
without the part along its centre, and by the same second set of centres in all
cells.  So cells stay about as large as the table grows, with few centres to fit
and to ship.  A cell is cut into blocks of ``BLOCK`` vectors and all
pairs of its blocks are compared as matrix products, so neither a popular cell
nor a large group of near copies ends up in one task, and no pairs are written
out: a block reports each vector's number of links and its least neighbour.

Vectors of each length are compared among themselves.  Those that are null, zero,
or that hold null or non-finite components link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.similar import LINKS, groups_of, links_within
from pricelens.operators.common import broadcast_if_bounded

SIMILAR = 0.9
PROBES = 3
BLOCK = 1024
#: the share of pairs right at the limit of similarity that may share no cell
MISSED = 0.001
#: vectors to fit centres on; aimed-at vectors per cell; most centres of one level
SAMPLE, CELL, MOST_CELLS = 20_000, 1000, 1024


def _unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of an Arrow list column as unit vectors in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def spherical_kmeans(x: np.ndarray, k: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """``k`` unit centres of the unit vectors ``x``; a centre that loses all its vectors stays."""
    centres = x[np.random.default_rng(seed).choice(len(x), k, replace=False)]
    for _ in range(rounds):
        cell = (x @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, x)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-12, sums / np.maximum(size, 1e-12), centres)
    return centres


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argsort(-(x @ centres.T), axis=1, kind="stable")[:, :PROBES]


def _left_over(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The direction of each vector without its part along its own centre; zero where nothing is left."""
    x = x - (x * centres).sum(axis=1, keepdims=True) * centres
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


#: centres of the cells, and those that divide every cell again, if any
Division = tuple[np.ndarray, np.ndarray | None]


def near_cells(x: np.ndarray, divisions: list[Division]) -> np.ndarray:
    """The nearest cells of each unit vector in every division, ascending; cells are numbered through.

    They are the ``PROBES`` nearest, or as many second-level cells in each of these.
    """
    near, first = [], 0
    for centres, second in divisions:
        cells, count = _nearest(x, centres), len(centres)
        if second is not None:
            inner = [_nearest(_left_over(x, centres[cell]), second) for cell in cells.T]
            cells = np.concatenate([cell[:, None] * len(second) + i for cell, i in zip(cells.T, inner)], axis=1)
            count *= len(second)
        near.append(np.sort(cells, axis=1) + first)
        first += count
    return np.concatenate(near, axis=1)


def divide(sample: np.ndarray, k: int, similar: float) -> list[Division]:
    """As many divisions into about ``k`` cells as it takes for nearly all similar pairs to meet in a cell."""
    most = min(MOST_CELLS, len(sample))
    inner = min(PROBES * -(-k // most), most) if k > most else 0  # each vector is in PROBES times as many cells
    rng = np.random.default_rng(7)
    x = sample[rng.integers(len(sample), size=10_000)]
    aside = rng.normal(size=x.shape)
    aside -= (aside * x).sum(axis=1, keepdims=True) * x
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    partner = similar * x + np.sqrt(max(0.0, 1 - similar**2)) * aside
    divisions, apart = [], np.ones(len(x), bool)
    while apart.mean() > MISSED:
        seed = 5 + len(divisions)
        centres, second = spherical_kmeans(sample, min(k, most), seed=seed), None
        if inner:
            second = spherical_kmeans(_left_over(sample, centres[_nearest(sample, centres)[:, 0]]), inner, seed=seed)
        divisions.append((centres, second))
        a, b = near_cells(x, divisions[-1:]), near_cells(partner, divisions[-1:])
        apart &= ~(a[:, :, None] == b[:, None, :]).any(axis=(1, 2))
    return divisions


def _first_met(cells: np.ndarray, here: int) -> np.ndarray:
    """For each pair whether it shares no cell before ``here``, where it is counted."""
    earlier, at = np.unique(np.where(cells < here, cells, -1), return_inverse=True)
    member = np.zeros((len(cells), len(earlier)), np.float32)
    member[np.arange(len(cells))[:, None], at.reshape(cells.shape)] = 1
    member = member[:, earlier >= 0]
    return member @ member.T == 0


def usable(embedding: str = "embedding") -> F.Column:
    """True for vectors that have a direction: finite components, not all zero."""
    bad = lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
    return F.coalesce(F.exists(embedding, lambda v: v != 0) & ~F.exists(embedding, bad), F.lit(False))


def group_embeddings(vectors: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id and kept.

    ``n_links`` counts the other rows with cosine ``similar`` or more,
    ``component_id`` is the least vec_id reached through such links, and the row
    that carries it is kept.  Repeated rows link with each other.
    """
    rows = vectors.select("vec_id", "embedding")
    good = rows.where(usable())
    lengths = sorted(r[0] for r in good.select(F.size("embedding")).distinct().collect())
    linked = [_group_one_length(good.where(F.size("embedding") == n), similar) for n in lengths]
    alone = rows.where(~usable()).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return reduce(DataFrame.unionByName, linked, alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _group_one_length(good: DataFrame, similar: float) -> DataFrame:
    """vec_id, n_links and component_id of usable vectors that all have the same length."""
    nodes = (
        good.groupBy("embedding")
        .agg(F.min("vec_id").alias("least_id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )
    sample = _unit(nodes.orderBy(F.xxhash64("embedding")).limit(SAMPLE).select("embedding").toArrow()["embedding"])
    divisions = divide(sample, -(-nodes.count() // CELL), similar)
    n_cells = near_cells(sample[:1], divisions).shape[1]  # that each vector is in

    @F.arrow_udf("array<int>")
    def nearest(column: pa.Array) -> pa.Array:
        return pa.array(near_cells(_unit(column), divisions).tolist(), pa.list_(pa.int32()))

    placed = nodes.select("node", "copies", "embedding", nearest("embedding").alias("cells"))
    sizes = placed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    one_level = divisions[0][1] is None  # then there are MOST_CELLS cells a division at most
    sizes = F.broadcast(sizes) if one_level else broadcast_if_bounded(sizes.checkpoint())
    members = placed.withColumn("cell", F.explode("cells")).join(sizes, "cell")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def compare(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        cell, low, high = (k.as_py() for k in key)
        x, own = _unit(table["embedding"]), np.asarray(table["own"])
        alike = x @ x.T >= similar
        alike = alike | alike.T
        np.fill_diagonal(alike, False)
        if low != high:
            alike &= own[:, None] != own[None, :]
        held = np.flatnonzero(alike.any(axis=1))
        table, alike = table.take(pa.array(held)), alike[np.ix_(held, held)]
        cells = np.array(table["cells"].to_pylist(), np.int64).reshape(len(held), n_cells)
        yield links_within(alike, alike & _first_met(cells, cell), np.asarray(table["node"]), np.asarray(table["copies"]))

    links = members.groupBy("cell", "low", "high").applyInArrow(compare, LINKS).checkpoint()
    found = groups_of(nodes, links).select("embedding", "group_id", "n_links")
    return good.join(found, "embedding").select("vec_id", "n_links", F.col("group_id").alias("component_id"))
