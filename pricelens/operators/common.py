"""Helpers shared by the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension side that may be broadcast: at most this many rows, and at
# most this many bytes of row data (measured as JSON text, which is no smaller
# than Spark's binary rows).  Above either bound the join is left to a shuffle
# (sort-merge or shuffle-hash), which scales.
BROADCAST_MAX_ROWS = 500_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def broadcast_if_bounded(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Hint a broadcast join for ``df`` only after checking its rows and bytes are within bounds.

    Each task counts its own rows and bytes, so only totals move.  A larger side
    is returned unhinted so the planner shuffles both sides instead of shipping
    it to every executor.
    """
    row = F.struct(*[df[c] for c in df.columns])
    probe = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length(F.to_json(row))).alias("bytes")).first()
    if probe["n"] <= max_rows and (probe["bytes"] or 0) <= max_bytes:
        return F.broadcast(df)
    return df


def as_date(value: dt.date | str) -> Column:
    """A date literal from a ``date`` or ``yyyy-MM-dd`` text."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def to_date_value(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def chain_lookup(mapping: dict, chain: Column, default) -> Column:
    """Look a chain code up in a small constant map, with a default."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), chain), F.lit(default)) if pairs else F.lit(default)


def file_day(published_on: Column | str = "published_on", landed_at: Column | str = "landed_at") -> Column:
    """A price list's day: its published date, else the day it landed."""
    p = F.col(published_on) if isinstance(published_on, str) else published_on
    l = F.col(landed_at) if isinstance(landed_at, str) else landed_at
    return F.coalesce(p, F.to_date(l))
