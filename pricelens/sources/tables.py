"""Named parquet tables under a folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    Timestamps written without a time zone are read as session (UTC)
    timestamps, so every table uses one timestamp type.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    if any(isinstance(f.dataType, TimestampNTZType) for f in df.schema.fields):
        df = df.select(
            *[
                F.col(f.name).cast("timestamp").alias(f.name) if isinstance(f.dataType, TimestampNTZType) else F.col(f.name)
                for f in df.schema.fields
            ]
        )
    return df


# Tables large enough to be worth spreading over all cores when a scan yields
# fewer partitions than the cluster has task slots (for example one file with
# one row group).  On a real data set the scan already has many partitions and
# nothing is added.
FACT_TABLES = {"price_lines", "store_prices", "archive_prices", "landed_files", "api_batches", "listing_pages"}


def balanced(df: DataFrame, key: str | None = None) -> DataFrame:
    """``df`` spread over at least the default parallelism when its scan is narrower."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots, key) if key else df.repartition(slots)


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).price_lines``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        df = read_table(self.spark, self.base_dir, name)
        if name in FACT_TABLES:
            df = balanced(df, "path" if name == "landed_files" else None)
        return df
