"""Numbering of report rows: no account is bound to one task."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sparklots.operators.reports import number_rows


@pytest.fixture
def many_tasks(spark):
    """Keeps Spark from putting small partitions together, as it does with few rows."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_rows_are_numbered_across_tasks(spark, many_tasks):
    rng = random.Random(3)
    # Made-up rows: one account has most of them, others have few or one.
    rows = [(rng.choice([5] * 12 + [1, 2, 8, 9]), rng.choice(["B", "A", None]), i) for i in range(3000)] + [(7, "A", -1)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "account_id long, code string, note long")
    numbered = number_rows(table, [F.col("code").asc_nulls_last(), F.col("note").desc()])
    expected, last = set(), {}
    for account, code, note in sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or "", -r[2])):
        last[account] = last.get(account, -1) + 1
        expected.add((account, code, note, last[account]))
    assert {tuple(r) for r in numbered.collect()} == expected


def test_an_account_fills_several_tasks(spark, many_tasks):
    table = spark.range(20_000).select(F.lit(1).cast("long").alias("account_id"), F.col("id").alias("note"))
    numbered = number_rows(table, [F.col("note").asc()])
    assert numbered.filter("index != note").count() == 0
    assert len(numbered.inputFiles()) > 4
    assert number_rows(table.limit(0), [F.col("note").asc()]).count() == 0
