"""Placing documents on shards through a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own.
The shards take turns claiming the first slot on their list that is still free,
until the table is full.  A document's key hashes to a slot and the slot names
its shard, so placement is one look-up in a small broadcast table.  Shards get
almost equal numbers of slots, and when shards come or go, nearly every other
document stays where it was.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: slots of the table: a prime well over 100 times the number of shards keeps shards within a percent or so
SLOTS = 65_537
SHARDS = 256


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot the index of the shard that owns it.  ``slots`` must be a prime no smaller than the number of shards."""
    if not shards or slots < len(shards) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime of at least the number of shards, of which there must be one")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(d[:8], "big") % slots for d in digests]
    stride = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    table, free = [-1] * slots, slots
    while free:
        for shard in range(len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + stride[shard]) % slots
            table[at[shard]] = shard
            free -= 1
            if not free:
                break
    return table


def lookup_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """The filled table as rows (slot, shard); its size is fixed by ``slots``."""
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, slots)))), ",").cast("array<int>")
    return spark.range(1).select(F.posexplode(owners).alias("slot", "shard"))


def place_on_shards(documents: DataFrame, key: Column, shards: list[str] | int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``documents`` with a column ``shard``, the index of the shard that ``key`` places each row on.

    Equal keys share a shard, so a null key should be replaced by something
    that tells rows apart.  An existing column ``shard`` is replaced.
    """
    names = [f"shard-{i}" for i in range(shards)] if isinstance(shards, int) else shards
    table = lookup_table(documents.sparkSession, names, slots).select(F.col("slot").alias("__slot"), F.col("shard").alias("__shard"))
    placed = documents.withColumn("__slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")).join(F.broadcast(table), "__slot", "left")
    return placed.withColumn("shard", F.col("__shard")).drop("__slot", "__shard")
