"""A training corpus from raw documents, in stages.

Each stage takes the documents that the one before it left and returns those
that stay; its output is written and read again before the next stage starts.

1. toxic texts are rejected
2. of each group of near copies one document stays
3. documents that hold too much of a benchmark are rejected
4. documents are dropped or repeated so that sources reach their target weights
5. every document is placed on a shard

``run(spark, tables_dir)`` applies all stages to the ``documents`` table.
Every row is a document of its own: stages number the rows they get and decide
by that number, so rows without an id, or with one that others have too, are
treated like all others.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.decontaminate import find_benchmark_passages
from pricelens.llm.jaccard import group_similar_texts
from pricelens.llm.mixing import mix_sources
from pricelens.llm.queries import toxicity_model, weigh_in_turn
from pricelens.llm.sharding import place_on_shards
from pricelens.llm.toxicity import toxicity_score
from pricelens.operators.common import broadcast_if_bounded
from pricelens.session import checkpoint_dir
from pricelens.sources.tables import read_table


ROW = "__row"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row.

    Files are read in the same order however often they are scanned; anything
    else is written out first, so that the numbers stay as they are.
    """
    return (docs if docs.inputFiles() else docs.checkpoint()).withColumn(ROW, F.monotonically_increasing_id())


def _by_row(docs: DataFrame) -> DataFrame:
    """What an operator needs of numbered documents, under the number as their id."""
    return docs.select(F.col(ROW).alias("doc_id"), "text", "source")


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Numbered documents but for those whose number is in the only column of ``rows``."""
    rows = broadcast_if_bounded(rows.toDF(ROW).checkpoint())
    return docs.join(rows, ROW, "left_anti").drop(ROW)


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity below one half."""
    checkpoint_dir(spark)
    model = toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity_score(model) < 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the first in the table."""
    checkpoint_dir(spark)
    docs = _numbered(docs)
    return _without(docs, group_similar_texts(_by_row(docs)).where("doc_id <> class_id").select("doc_id"))


def reject_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    checkpoint_dir(spark)
    docs = _numbered(docs)
    found = find_benchmark_passages(_by_row(docs), read_table(spark, tables_dir, "benchmark"))
    return _without(docs, found.where("contaminated").select("doc_id"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, not at all or up to three times."""
    checkpoint_dir(spark)
    docs = _numbered(docs)
    taken = mix_sources(_by_row(docs), weigh_in_turn).select(F.col("doc_id").alias(ROW), F.col("copies").alias("__copies")).where("__copies > 0").checkpoint()
    found = docs.join(broadcast_if_bounded(taken), ROW)
    return found.withColumn("__copies", F.explode(F.sequence(F.lit(1), "__copies"))).drop(ROW, "__copies")


def place(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the shard that each belongs to."""
    return place_on_shards(docs, F.coalesce(F.col("doc_id"), F.xxhash64("text")))


STAGES = [
    ("toxicity", reject_toxic),
    ("near copies", keep_one_of_each_group),
    ("benchmark passages", reject_benchmark_passages),
    ("source weights", mix_to_weights),
    ("shards", place),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's output lies in a new folder beside the checkpoints."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
