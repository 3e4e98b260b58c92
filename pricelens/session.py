"""Session settings the operators are written for."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution (runtime
# coalescing of small shuffles, skew-join splitting, broadcast conversion once
# the real size of a side is known) and Arrow for the few Python readers.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.legacy.javaCharsets": "true",
    # header cells repeated within one file keep the last value in a map
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    # rows of whole files or texts: bound what is handed to Python by bytes
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library expects to a live session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, set on the context where it was not yet.

    It is the one named in ``spark.checkpoint.dir``.  Only a local session may
    go without: all its tasks see the same temporary folder.
    """
    context = spark.sparkContext
    found = context.getCheckpointDir()
    if found:
        return found
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        if not context.master.split("[")[0] == "local":
            raise RuntimeError("name a folder that all executors share in spark.checkpoint.dir")
        named = tempfile.mkdtemp(prefix="run-")
    context.setCheckpointDir(named)
    return context.getCheckpointDir()
