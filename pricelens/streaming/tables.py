"""Keyed parquet result tables updated in place, partition by partition."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def merge_into(updates: DataFrame, path: str, keys: list[str], partition_col: str, staging_root: str) -> None:
    """Replace the rows of ``updates``' keys in the table at ``path``, rewriting touched partitions only.

    ``updates`` must carry ``partition_col``; rows of a key always live in the
    same partition.  The merged partitions are first written to a staging
    folder, so the overwrite never reads what it is replacing.
    """
    spark = updates.sparkSession
    updates = updates.persist()
    try:
        touched = [r[0] for r in updates.select(partition_col).distinct().collect()]
        if not touched:
            return
        current = read_or_none(spark, path)
        if current is None:
            merged = updates
        else:
            kept = current.where(F.col(partition_col).isin(*touched)).join(updates.select(*keys), keys, "left_anti")
            merged = kept.unionByName(updates.select(*current.columns))
        stage = f"{staging_root.rstrip('/')}/{uuid.uuid4().hex}"
        merged.write.mode("overwrite").parquet(stage)
        (
            spark.read.parquet(stage)
            .hint("rebalance", F.col(partition_col))  # few files for a partition, several tasks for a large one
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .parquet(path)
        )
    finally:
        updates.unpersist()


def key_bucket(*cols: str, buckets: int = 64):
    """A stable partition bucket for keys that have no natural partition column."""
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")
