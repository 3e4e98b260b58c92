"""Exact medians and other order statistics that stay skew-safe.

A median per key is computed from a frequency table: first (key, value)
counts are aggregated (partially, on the map side), then a window runs over
the distinct values of each key only.  A key holding a third of all rows
therefore costs as much as its number of distinct values, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def exact_median(
    df: DataFrame, keys: list[str], value: str, out: str = "median", result_type: str = "decimal(18,4)"
) -> DataFrame:
    """Per key: the median of ``value`` (mean of the two middle values when the count is even) and the count ``n``."""
    freq = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    ordered = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    ranked = freq.select(
        *keys,
        value,
        F.sum("_c").over(ordered).alias("_cum"),
        F.sum("_c").over(whole).alias("_n"),
    )
    # The middle ranks (1-based) are (n + 1) div 2 and n div 2 + 1; each is held
    # by the smallest value whose cumulative count reaches it.
    lower = F.min(F.when(F.col("_cum") >= F.floor((F.col("_n") + 1) / 2), F.col(value)))
    upper = F.min(F.when(F.col("_cum") >= F.floor(F.col("_n") / 2) + 1, F.col(value)))
    per_key = ranked.groupBy(*keys).agg(F.max("_n").alias("n"), lower.alias("_lo"), upper.alias("_hi"))
    return per_key.select(*keys, "n", ((F.col("_lo") + F.col("_hi")) / 2).cast(result_type).alias(out))
