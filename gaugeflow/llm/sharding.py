"""Placing documents on shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a table of prime
size. The shards take turns, each claiming the first slot of its order that is
still free, until the table is full. A document hashes to a slot and goes to
the shard that owns it. Shards own equally many slots (to within one), and
adding or removing a shard moves few documents besides its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.tables import packed, read_corpus

TABLE_SIZE = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def fill_slots(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the index in ``shards`` of its owner.

    ``size`` must be a prime above the number of shards: then every step from 1
    to size - 1 visits all slots, so each shard's order is a permutation.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be distinct and at least one")
    if size <= len(shards) or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError(f"table size {size} is not a prime above the number of shards")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(d[:8], "big") % size for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (size - 1) + 1 for d in digests]
    owner = [-1] * size
    for claim in range(size):
        shard = claim % len(shards)
        while owner[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % size
        owner[at[shard]] = shard
    return owner


def slot_table(spark: SparkSession, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """The filled table as rows (slot, shard), ``size`` of them."""
    owners = F.split(F.lit(",".join(map(str, fill_slots(shards, size)))), ",")
    names = F.array(*map(F.lit, shards))
    filled = spark.range(1).select(F.posexplode(owners).alias("slot", "owner"))
    return filled.select("slot", F.get(names, F.col("owner").cast("int")).alias("shard"))


def place_on_shards(
    docs: DataFrame, shards: Sequence[str] = SHARDS, key: str = "doc_id", fallback: str = "text", size: int = TABLE_SIZE
) -> DataFrame:
    """Each row of ``docs`` packed as ``row``, with its ``slot`` and ``shard``.

    The slot depends on ``key`` alone, so repeated keys share a shard. Rows
    without a key are spread by ``fallback``; with neither, they share one slot.
    An empty table gives an empty result. The table of slots has ``size`` rows
    whatever the input, so it is always broadcast.
    """
    hashed = F.when(docs[key].isNotNull(), F.xxhash64(docs[key])).otherwise(F.xxhash64(docs[fallback]))
    placed = packed(docs, F.pmod(hashed, F.lit(size)).cast("int").alias("slot"))
    return placed.join(F.broadcast(slot_table(docs.sparkSession, shards, size)), "slot")


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """The shard of every document, out of 64."""
    placed = place_on_shards(read_corpus(spark, base, "documents"))
    return placed.select("row.doc_id", "slot", "shard")
