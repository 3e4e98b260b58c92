"""Category prediction for products listed without one, learned from listed names.

A multinomial naive Bayes model over name words, trained and applied as Spark
aggregations and joins: word counts per category are one aggregation; a name
is scored only against categories that share a word with it (no names x
categories product), with the usual smoothed penalty for its other words.  The
same names recur in every shop and on every day, so each (name, unit) is split
into words and scored once, and its category joined back to its lines.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import unicode_trim, word_tokens
from pricelens.operators.common import broadcast_if_bounded

ALPHA = 0.1


ITEM = ["item_name", "item_unit"]


def _words() -> Column:
    """Distinct words of an item's name, and those of its unit marked as such."""
    unit = F.transform(word_tokens(F.col("item_unit")), lambda w: F.concat(F.lit("u:"), w))
    return F.array_distinct(F.concat(word_tokens(F.col("item_name")), unit))


def category_from_name(observations: DataFrame, holdout_digits=("3", "7"), alpha: float = ALPHA) -> DataFrame:
    """Predicted category for observations lacking one, and for holdout rows (barcode ending in a holdout digit)."""
    # read for the model and for the targets: materialised once
    obs = observations.select(
        "file_id",
        "line_no",
        "barcode",
        "name",
        F.coalesce("name", F.lit("")).alias("item_name"),
        F.coalesce("unit", F.lit("")).alias("item_unit"),
        F.nullif(unicode_trim(F.col("category")), F.lit("")).alias("label"),
    ).checkpoint()
    holdout = F.substring(F.col("barcode"), -1, 1).isin(*holdout_digits)
    known = obs.where(F.col("label").isNotNull() & ~holdout).groupBy("label", *ITEM).agg(F.count(F.lit(1)).alias("lines"))
    train = known.select("label", "lines", _words().alias("words")).checkpoint()
    target = obs.where(F.col("label").isNull() | holdout).drop("label")

    # read by the vocabulary count, the size check and the scoring join: stored once
    word_counts = train.select("label", "lines", F.explode("words").alias("w")).groupBy("w", "label").agg(F.sum("lines").alias("n")).checkpoint()
    classes = train.groupBy("label").agg(F.sum("lines").alias("docs"), F.sum(F.col("lines") * F.size("words")).alias("tokens")).checkpoint()
    vocab = word_counts.select("w").distinct().count()
    total_docs = classes.agg(F.sum("docs")).first()[0] or 0
    commonest = classes.orderBy(F.desc("docs"), "label").first()
    classes = classes.select(
        "label",
        (F.log(F.col("docs")) - math.log(max(total_docs, 1))).alias("log_prior"),
        F.log(F.lit(alpha) / (F.col("tokens") + F.lit(alpha * max(vocab, 1)))).alias("log_unseen"),
    )

    items = target.select(*ITEM).distinct().select(*ITEM, _words().alias("words"))
    exploded = items.select(*ITEM, F.size("words").alias("n_words"), F.explode("words").alias("w"))
    matched = exploded.join(broadcast_if_bounded(word_counts), "w").groupBy(*ITEM, "n_words", "label").agg(
        F.sum(F.log((F.col("n") + F.lit(alpha)) / F.lit(alpha))).alias("evidence")
    )
    score = F.col("log_prior") + F.col("n_words") * F.col("log_unseen") + F.col("evidence")
    best = matched.join(broadcast_if_bounded(classes), "label").groupBy(*ITEM).agg(F.max(F.struct(score.alias("score"), "label")).alias("b"))
    return target.join(best, ITEM, "left").select(
        "file_id",
        "line_no",
        "barcode",
        "name",
        F.coalesce(F.col("b.label"), F.lit(commonest["label"] if commonest else None)).alias("predicted_category"),
    )
