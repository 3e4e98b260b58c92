"""Parts shared by the similarity joins: links inside one block of candidates, and groups from links."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.graph import connected_components

LINKS = "node long, links long, root long"


def links_within(alike: np.ndarray, counted: np.ndarray, nodes: np.ndarray, copies: np.ndarray) -> pa.RecordBatch:
    """One row for each member that is alike to another: how many rows it links to, and the least member it reaches.

    ``alike`` and ``counted`` are symmetric; ``counted`` leaves out pairs that
    are counted in another block.  However many pairs there are, a block of m
    members gives m rows at most.
    """
    held = np.flatnonzero(alike.any(axis=1))
    alike, nodes_held = alike[np.ix_(held, held)], nodes[held]
    root = nodes_held.copy()
    while len(held):
        reached = np.minimum(root, np.where(alike, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (reached == root).all():
            break
        root = reached
    links = counted[held] @ copies
    return pa.RecordBatch.from_arrays([pa.array(nodes_held), pa.array(links.astype(np.int64)), pa.array(root)], ["node", "links", "root"])


def first_common(cells: np.ndarray, here: int) -> np.ndarray:
    """For each pair whether ``here`` is the least cell that both members are in; cells are padded with -1."""
    earlier = np.zeros((len(cells), len(cells)), bool)
    for a in cells.T:
        own = np.where((a >= 0) & (a < here), a, -2)
        for b in cells.T:
            earlier |= own[:, None] == b[None, :]
    return ~earlier


def groups_of(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` (node, least_id, copies, ...) with ``group_id``, the least id of all nodes linked directly or not, and ``n_links``."""
    edges = links.select(F.col("node").alias("a"), F.col("root").alias("b"))
    component = connected_components(edges)
    least = component.join(nodes.select("node", "least_id"), "node").groupBy("component").agg(F.min("least_id").alias("group_id"))
    linked = links.groupBy("node").agg(F.sum("links").alias("links"))
    return (
        nodes.join(component.join(least, "component").drop("component"), "node", "left")
        .join(linked, "node", "left")
        .withColumn("group_id", F.coalesce("group_id", "least_id"))
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .drop("links")
    )
