"""Barcode linking: barcodes sharing a chain's article code belong to one product.

A chain keeps its article code (sku) when a product's barcode changes, so the
bipartite graph barcode -- (chain, sku) links old and new barcodes.  Its
connected components are found over distinct links; each round is written to the
shared checkpoint folder, so the lineage stays short and a lost executor only
repeats the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import is_valid_barcode
from pricelens.operators.barcodes import article_lines


def sku_edges(price_files: DataFrame, price_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): every observed barcode, and distinct (barcode, chain|sku) pairs."""
    lines = article_lines(price_files, price_lines).where(is_valid_barcode("barcode"))
    pairs = lines.select("barcode", F.concat("chain", F.lit("\u0001"), "sku").alias("article")).distinct().checkpoint()
    return pairs.select("barcode").distinct(), pairs.where("article is not null")


def _signature(edges: DataFrame) -> tuple:
    """Tells whether two sets of edges differ."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the least node reachable from it.

    Alternates two rewrites until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the least neighbour it knows.  Both
    keep components as they are and turn them into stars around their least
    node in a number of rounds that grows with the logarithm of the graph, not
    with its longest chain.  Minima combine before the shuffle and the joins can
    split a node with very many neighbours.  Each round is checkpointed.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = _signature(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        handed = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = handed.unionByName(least.withColumnRenamed("m", "b")).distinct().checkpoint()
        now = _signature(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def link_sku_barcodes(price_files: DataFrame, price_lines: DataFrame) -> DataFrame:
    """Per observed barcode: its component (least linked barcode) and the component's size."""
    nodes, edges = sku_edges(price_files, price_lines)
    # barcodes of one article all link to its least barcode
    least = edges.groupBy("article").agg(F.min("barcode").alias("b"))
    linked = connected_components(edges.join(least, "article").select(F.col("barcode").alias("a"), "b"))
    labels = nodes.join(linked.withColumnRenamed("node", "barcode"), "barcode", "left").select(
        "barcode", F.coalesce("component", "barcode").alias("label")
    ).checkpoint()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("barcode", F.col("label").alias("component"), F.col("size").cast("bigint"))
