"""A folder of parquet tables that the jobs read and write.

The catalogue and the price history are kept as plain parquet folders:
``master_products`` is rewritten whole as a new version folder on every change,
``store_prices`` is partitioned by ``price_date`` so a day can be replaced on its
own with dynamic partition overwrite.  Rejects and the run log are append-only.

A new version is committed by appending one row to the ``_versions`` log after
its data is fully written, so a run that dies mid-write leaves the previous
version current.  :meth:`Warehouse.open` continues from the committed versions,
which is how one warehouse serves run after run.  One writer at a time is
assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.session import checkpoint_dir
from pricelens.sources.tables import read_table


# Sort keys inside each written file: row-group statistics on them let lookups
# by store (one store's day) and by barcode (a scanned product) skip most of a
# file.  The sort is per task, after the last shuffle, so it adds no exchange.
HISTORY_ORDER = ["price_date", "store", "barcode"]
CATALOGUE_ORDER = ["barcode"]
DAY_SLICES = 16


def clustered(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` sorted within each partition by the ``order`` columns it has."""
    keys = [c for c in order if c in df.columns]
    return df.sortWithinPartitions(*keys) if keys else df


class Warehouse:
    """Tables of one warehouse root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions: dict[str, int] = {}

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        """The warehouse at ``root``, reading the versions earlier runs committed."""
        wh = cls(spark, root)
        wh._versions = wh.committed_versions()
        return wh

    def committed_versions(self) -> dict[str, int]:
        """Newest committed version per table (one small row per table comes back)."""
        try:
            log = self.spark.read.parquet(f"{self.root}/_versions")
        except AnalysisException:
            return {}
        latest = log.groupBy("name").agg(F.max("version").alias("version")).collect()
        return {r["name"]: int(r["version"]) for r in latest}

    def _next_path(self, name: str) -> tuple[int, str]:
        version = self._versions.get(name, 0) + 1
        return version, f"{self.root}/{name}/v{version:06d}"

    def _commit(self, name: str, version: int) -> None:
        row = [(name, version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
        log = self.spark.createDataFrame(row, "name string, version int, committed_at timestamp")
        log.write.mode("append").parquet(f"{self.root}/_versions")
        self._versions[name] = version

    @classmethod
    def for_job(cls, spark: SparkSession, tables_dir: str, names=("master_products", "store_prices")) -> "Warehouse":
        """The warehouse a load job writes to.

        With the session setting ``pricelens.warehouse`` (a shared folder) the
        job continues that warehouse's committed tables; otherwise it starts a
        fresh one under the checkpoint folder.  Tables the warehouse does not
        hold yet are seeded from ``<tables_dir>/<name>.parquet``.
        """
        root = spark.conf.get("pricelens.warehouse", None)
        wh = cls.open(spark, root) if root else cls.for_run(spark)
        missing = tuple(n for n in names if n not in wh._versions)
        return wh.seed(tables_dir, missing) if missing else wh

    @classmethod
    def for_run(cls, spark: SparkSession, name: str | None = None) -> "Warehouse":
        """A fresh warehouse under the session's shared checkpoint folder."""
        base = checkpoint_dir(spark)
        return cls(spark, f"{base.rstrip('/')}/pricelens/{name or uuid.uuid4().hex}")

    def holds(self, name: str) -> bool:
        """Whether a version of table ``name`` has been committed."""
        return name in self._versions

    def path(self, name: str) -> str:
        version = self._versions.get(name)
        return f"{self.root}/{name}" if version is None else f"{self.root}/{name}/v{version:06d}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write_version(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the next version of table ``name`` and return it read back."""
        version, path = self._next_path(name)
        order = CATALOGUE_ORDER if name in ("master_products", "product_cards") else []
        clustered(df, order).write.mode("overwrite").parquet(path)
        self._commit(name, version)
        return self.read(name)

    def write_days_version(self, df: DataFrame, name: str = "store_prices") -> DataFrame:
        """Write ``df`` (partitioned by ``price_date``) as the next version of ``name``.

        Used to start the table; later changes replace or clear single days.
        """
        version, path = self._next_path(name)
        clustered(df, HISTORY_ORDER).write.mode("overwrite").partitionBy("price_date").parquet(path)
        self._commit(name, version)
        try:
            return self.read(name)
        except AnalysisException:  # without rows no file was written that tells the columns
            df.drop("price_date").limit(0).write.parquet(f"{path}/price_date={dt.date.min}")
            return self.read(name)

    def append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").parquet(self.path(name))

    def read_log(self, name: str, schema: str) -> DataFrame:
        """An append-only table; empty before the first row."""
        try:
            return self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def clear_days(self, days: list[dt.date], name: str = "store_prices") -> None:
        """Leave the ``price_date`` partitions ``days`` without rows; no other day is read or written."""
        nothing = self.spark.createDataFrame([], self.read(name).drop("price_date").schema)
        for day in days:
            nothing.write.mode("overwrite").parquet(f"{self.path(name)}/price_date={day}")

    def overwrite_days(self, df: DataFrame, name: str = "store_prices") -> None:
        """Replace the ``price_date`` partitions present in ``df``; other days stay."""
        (
            clustered(df, HISTORY_ORDER)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("price_date")
            .parquet(self.path(name))
        )

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Materialise an intermediate result (cuts lineage; survives executor loss)."""
        path = f"{self.root}/_stage/{name}-{uuid.uuid4().hex}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def write_observations(self, observations: DataFrame) -> None:
        """Replace the ``observations`` table.

        Each task sorts its rows by day before it writes them, so the rows are
        dealt to tasks of bounded size first, however large the parts of the
        feed are that they were read from.  A day is dealt in slices, as such a
        part may hold one day alone.
        """
        sliced = observations.withColumn("_slice", F.pmod(F.xxhash64("file_id", "line_no"), F.lit(DAY_SLICES)))
        dealt = sliced.hint("rebalance", "price_date", "_slice").drop("_slice")
        dealt.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("price_date").parquet(self.path("observations"))

    def seed(self, tables_dir: str, names=("master_products", "store_prices")) -> "Warehouse":
        """Start the warehouse from snapshot tables stored as ``<tables_dir>/<name>.parquet``."""
        for name in names:
            df = read_table(self.spark, tables_dir, name)
            if name == "store_prices":
                self.write_days_version(df, name)
            else:
                self.write_version(df, name)
        return self
