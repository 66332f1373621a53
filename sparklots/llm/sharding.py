"""Assignment of rows to shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone; there is no
ring or routing table to keep. When one shard is appended, the only rows that
move are those that the new shard takes, an even part of every old one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklots.llm.numbering import with_start


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, of ``key`` (any type; nulls share one shard).

    The key's jumps go to ever higher shard numbers: from shard b to
    floor((b + 1) / r), with r uniform in (0, 1] drawn from a hash of the key
    and the number of the jump. The last one below ``shards`` is the answer. A
    key takes about ln(shards) jumps; the second fold goes on for the few keys
    that need more than the first allows, and is empty for the others.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, step: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, step), 11) + 1) / F.lit(float(2**53))
        onward = F.least(F.floor((state["next"] + 1) / draw), F.lit(shards)).cast("long")
        return F.when(
            state["next"] < shards,
            F.struct(state["next"].alias("shard"), onward.alias("next")),
        ).otherwise(state)

    usual = min(shards, 8 + 4 * math.ceil(math.log(shards + 1)))
    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    state = F.aggregate(F.sequence(F.lit(1), F.lit(usual)), start, jump)
    if usual < shards:
        rest = F.when(state["next"] < shards, F.sequence(F.lit(usual + 1), F.lit(shards)))
        state = F.aggregate(F.coalesce(rest, F.array().cast("array<int>")), state, jump)
    return state["shard"].cast("int")


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` to ``rows``.

    ``slot`` numbers a shard's rows from 0 without gaps; ``grown_shard`` is the
    row's place once a shard is appended: the same one or the new one. Rows
    with a null key share a shard, as do rows with the same key; an empty table
    gives an empty result. Columns of these names in ``rows`` are replaced.
    """
    placed = rows.withColumn("shard", jump_shard(F.col(key), shards))
    numbered = with_start(placed, "shard", [key], "slot")
    return numbered.withColumn("grown_shard", jump_shard(F.col(key), shards + 1))
