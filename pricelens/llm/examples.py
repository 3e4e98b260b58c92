"""Labelled rows for the text classifiers: which may be learnt from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """True for the fifth of the documents whose labels are only for measuring: crc32 of the id's text mod 5 is 0."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def sample_per_class(documents: DataFrame, classes: DataFrame, per_class: int) -> DataFrame:
    """(text, class): whole texts of at most ``per_class`` documents of each class, the same ones every time.

    ``classes`` has (doc_id, class).  Rows are picked on ids alone, by the order
    of their hashes, so that one narrow list (its size bounded by ``per_class``
    times the number of classes) is sent to the scan of the texts.  Only the
    hashes low enough to be picked, about twice as many as wanted, are ordered.
    Of rows that share an id, one text is taken.
    """
    ids = classes.where("doc_id is not null and class is not null").withColumn("hash", F.xxhash64("doc_id"))
    sizes = ids.groupBy("class").agg((F.lit(2.0 * per_class) / F.count(F.lit(1))).alias("share"))
    low = (F.col("hash") / 2.0**63 + 1) / 2 <= F.col("share")
    order = Window.partitionBy("class").orderBy("hash", "doc_id")
    picked = (
        ids.join(F.broadcast(sizes), "class")  # one row for each class
        .where(low)
        .select("class", "doc_id", "hash")
        .distinct()
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= per_class)
        .select("doc_id", "class")
    )
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull())
    sample = texts.join(F.broadcast(picked), "doc_id").groupBy("doc_id", "class").agg(F.min("text").alias("text")).select("text", "class")
    return sample.repartition(documents.sparkSession.sparkContext.defaultParallelism)
