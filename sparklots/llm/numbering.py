"""Gapless positions within groups of any size, without one task per group."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 50_000


def with_start(
    df: DataFrame, group: str, key: list[str], name: str, size: Column | None = None
) -> DataFrame:
    """Add ``name``: where each row starts when its group's rows are laid end to end.

    Every row takes ``size`` units (1 unless given), so with the default the
    column numbers the rows of a group from 0 without gaps. The order within a
    group is that of a hash of ``key``: stable from run to run, and unrelated
    to the order of arrival. Rows that agree in all of ``key`` must be alike in
    ``size``; which of them comes first does not matter then.

    A group is cut into buckets by that hash, about ``ROWS_PER_BUCKET`` rows
    each, so a group with a third of all rows is numbered by many tasks. Only
    one total for each bucket is summed up across a group.
    """
    buckets = max(1, math.ceil(df.count() / ROWS_PER_BUCKET))
    hashed = (
        df.withColumn("_size", F.lit(1).cast("long") if size is None else size.cast("long"))
        .withColumn("_hash", F.xxhash64(*key))
        .withColumn("_bucket", F.pmod(F.col("_hash"), F.lit(buckets)).cast("int"))
    )
    totals = hashed.groupBy(group, "_bucket").agg(F.sum("_size").alias("_total"))
    before = Window.partitionBy(group).orderBy("_bucket")
    starts = totals.select(
        F.col(group).alias("_group"),
        F.col("_bucket").alias("_of"),
        (F.sum("_total").over(before) - F.col("_total")).alias("_start"),
    )
    inside = (
        Window.partitionBy(group, "_bucket")
        .orderBy("_hash", *key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        hashed.withColumn("_within", F.sum("_size").over(inside) - F.col("_size"))
        .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_of")))
        .withColumn(name, F.col("_start") + F.col("_within"))
        .drop("_size", "_hash", "_bucket", "_within", "_group", "_of", "_start")
    )
