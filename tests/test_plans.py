"""Physical plans: the shapes the jobs rely on at scale."""

from __future__ import annotations

import pytest

from sparklots.operators.current import current_trades
from sparklots.operators.ledger import clean_ledger, with_ledger_use
from sparklots.operators.matching import match_lot_details
from sparklots.plans import history, store
from sparklots.plans.common import current
from sparklots.schemas import LINES, LOT_LEDGER, TRADES
from sparklots.sources.exports import classify_lines, parse_export_lines


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_matcher_has_one_exchange_on_the_key_and_no_row_udf(spark, data_dir):
    plan = physical(match_lot_details(current(spark, f"{data_dir}/sf0.001")))
    assert "MapInArrow" in plan
    assert plan.count("hashpartitioning(account_id") == 2  # current rows, then the matcher key
    assert "hashpartitioning(account_id#" in plan and "BatchEvalPython" not in plan
    # Repeated notes are dropped before the shuffle, not after.
    assert "WindowGroupLimit" in plan and "Partial" in plan
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_account_filter_and_columns_reach_the_scan(spark, data_dir):
    df = store.account_trades(spark, f"{data_dir}/sf0.001", 20000017)
    plan = physical(df)
    assert "PushedFilters: [IsNotNull(account_id), EqualTo(account_id,20000017)]" in plan


@pytest.mark.parametrize("job", [history.account_sales_with_prior_buys])
def test_no_window_without_partition(spark, data_dir, job):
    plan = physical(job(spark, f"{data_dir}/sf0.001"))
    assert "SinglePartition" not in plan


def test_report_reads_only_the_window_tax_years(spark, data_dir):
    from sparklots.plans.reports import report_lines

    plan = physical(report_lines(spark, f"{data_dir}/sf0.001", 2022))
    scans = [line for line in plan.splitlines() if "PartitionFilters" in line and "tax_year" in line]
    assert scans, "the stored matching should be pruned by tax year"
    assert all("2021" in line and "2023" in line for line in scans)
    # The trade store is deduplicated by the matching only, not again for the sale lines.
    assert "trades.parquet" not in plan


def test_each_table_is_shuffled_once_when_brought_together(spark):
    trades, ledger, lines = (spark.createDataFrame([], schema) for schema in (TRADES, LOT_LEDGER, LINES))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        cleaned = clean_ledger(ledger)
        assert physical(cleaned).count("Exchange hashpartitioning") == 1
        # The trades, the ledger by sale, and what it knows of each note.
        known = with_ledger_use(current_trades(trades), cleaned)
        assert physical(known).count("Exchange hashpartitioning") == 3
        # The lines when they are parsed, then they, their notes and the stored notes.
        classified = classify_lines(parse_export_lines(lines), trades)
        assert physical(classified).count("Exchange hashpartitioning(account_id") == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
