"""The plan of the month-end portfolios. All trades are made up for the test."""

from __future__ import annotations

from sparklots.operators.matching import match_lot_details
from sparklots.operators.portfolios import month_end_portfolios
from sparklots.schemas import TRADES
from test_matching_properties import random_trades


def test_months_are_spread_out_where_an_account_is_together(spark):
    trades = spark.createDataFrame(random_trades(6, keys=20), TRADES)
    plan = month_end_portfolios(trades, match_lot_details(trades))._jdf.queryExecution().executedPlan().toString()
    lines = [line for line in plan.splitlines() if "Exchange" in line or "Generate posexplode" in line]
    # From the result down: the months come first, then the exchange by account.
    assert "Generate posexplode" in lines[0] and "hashpartitioning(account_id" in lines[1]
