"""Stores that replace, commit and refresh their content without losing it."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from fixtures import trade_row
from sparklots.schemas import TRADES
from sparklots.sources.store import commit_folder, read_store, replace_table


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_replacement_is_whole_or_nothing(spark):
    path = scratch() + "/t"
    replace_table(spark.range(3), path)
    replace_table(spark.range(10, 12), path)
    assert sorted(r.id for r in read_store(spark, path).collect()) == [10, 11]
    failing = spark.range(5).withColumn("boom", F.assert_true(F.col("id") < 0))
    with pytest.raises(Exception):
        replace_table(failing, path)
    assert sorted(r.id for r in read_store(spark, path).collect()) == [10, 11]


def test_committed_folder_is_never_written_twice(spark):
    target = scratch() + "/runs/run_id=1"
    assert commit_folder(spark, spark.range(2), target)
    assert not commit_folder(spark, spark.range(5), target)
    assert spark.read.parquet(target).count() == 2


def test_registering_securities_twice_adds_nothing(spark):
    import datetime as dt

    from fixtures import trade_row
    from sparklots.plans.dimensions import register_securities_into
    from sparklots.schemas import SECURITIES

    rows = [trade_row(1, 1, "AAA", "2021-01-01", "Buy", 5, "1", company=None),
            trade_row(2, 1, "BBB", "2021-01-02", "Buy", 5, "1", company="BETA LTD"),
            trade_row(3, 1, "BBB", "2021-01-01", "Buy", 5, "1", company="BETA OLD NAME")]
    trades = spark.createDataFrame(rows, TRADES)
    listing = scratch() + "/securities"
    spark.createDataFrame([("AAA", "ALPHA", None, None, None, dt.date(2020, 1, 1), "x")], SECURITIES) \
        .write.parquet(listing)
    added = register_securities_into(spark, trades, listing, "2027-01-01").collect()
    assert [(r.code, r.company, r.industry_group, r.source_file) for r in added] == [
        ("BBB", "BETA OLD NAME", "Unknown", "ByUser")]
    assert register_securities_into(spark, trades, listing, "2027-01-01").count() == 0
    assert spark.read.parquet(listing).count() == 2


def test_rollback_leaves_nothing_to_roll_back(spark):
    import datetime as dt

    from fixtures import trade_row
    from sparklots.plans.store import audited, interrupted_loads
    from sparklots.schemas import LOAD_AUDIT

    rows = [trade_row(1, 1, "AAA", "2021-01-01", "Buy", 5, "1", load_id=10),
            trade_row(2, 1, "AAA", "2021-01-02", "Sell", 5, "1", load_id=11)]
    trades = spark.createDataFrame(rows, TRADES)
    audit = spark.createDataFrame([(10, 1, "a.csv", 1, 1, dt.date(2021, 2, 1), dt.datetime(2021, 2, 1))], LOAD_AUDIT)
    found = interrupted_loads(trades, audit).collect()
    assert [(r.load_id, r.row_count) for r in found] == [(11, 1)]
    path = scratch() + "/trades"
    replace_table(audited(trades, audit), path)
    assert interrupted_loads(read_store(spark, path), audit).count() == 0
