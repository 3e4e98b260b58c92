"""Category prediction measured on held-out rows of the bundled feed."""

from pyspark.sql import functions as F

from pricelens.functions.text import unicode_trim
from pricelens.operators.classify import category_from_name
from pricelens.operators.observations import build_observations
from pricelens.sources.tables import Tables


def test_category_from_name_holdout_accuracy(spark, sf001):
    t = Tables(spark, sf001)
    obs = build_observations(t.price_files, t.price_lines)
    predicted = category_from_name(obs)
    label = F.nullif(unicode_trim(F.col("category")), F.lit(""))
    held_out = obs.where(label.isNotNull() & F.substring("barcode", -1, 1).isin("3", "7")).select(
        "file_id", "line_no", label.alias("truth")
    )
    scored = predicted.join(held_out, ["file_id", "line_no"])
    n, hits = scored.agg(F.count(F.lit(1)), F.sum((F.col("predicted_category") == F.col("truth")).cast("int"))).first()
    assert n == held_out.count() and n > 100
    assert hits / n >= 0.9
