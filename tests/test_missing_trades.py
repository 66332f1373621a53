"""Trades that the store lacks. All trades and statement lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

from fixtures import trade_row, write_tables
from helpers import assert_same_rows, spark_rows
from sparklots.operators.missing_purchases import find_missing_purchases
from sparklots.plans import missing_trades
from sparklots.schemas import LINES, TRADES
from sparklots.sources.run_store import RunStore


def test_statement_purchase_covers_an_old_sale(spark, tmp_path):
    trades = [
        trade_row(1, 1, "AAA", "2020-08-01", "Sell", 10, "5", note=11),
        trade_row(2, 1, "BBB", "2020-08-01", "Buy", 10, "5", note=12),
        trade_row(3, 1, "BBB", "2020-09-01", "Sell", 10, "6", note=13),
        trade_row(4, 2, "AAA", "2020-08-01", "Sell", 5, "5", note=11),
        trade_row(5, 3, "AAA", "2020-08-01", "Sell", 5, "5", note=21),
    ]
    lines = [
        ("b.csv", 1, 1, "10/07/2020,C90,B 10 AAA @ 3,41,"),
        ("c.csv", 1, 1, "10/07/2020,C90,B 99 AAA @ 1,99,"),  # the same note in a later file
        ("b.csv", 2, 2, "10/07/2020,C11,B 5 AAA @ 3,15,"),  # stored already
        ("b.csv", 3, 1, "10/07/2020,C91,B ten AAA @ 3,30,"),  # malformed
        ("b.csv", 4, 3, "02/08/2020,C92,B 5 AAA @ 3,15,"),  # bought too late to change a year
        ("b.csv", 5, 1, "10/07/2020,DIV,dividend,,4"),
    ]
    root = write_tables(spark, trades=trades, statement_lines=spark.createDataFrame(lines, LINES))
    found = missing_trades.add_statement_trades(spark, root, store=str(tmp_path))
    assert found.columns == [
        "account_id", "tax_year", "sold_before", "sold_after", "unmatched_before", "unmatched_after",
        "gain_before", "gain_after", "taxable_gain_before", "taxable_gain_after",
    ]
    # 10 x (6 - 5) from BBB, and now 10 x (5 - 3) from AAA.
    assert_same_rows(spark_rows(found), [(1, 2021, 20, 20, 10, 0, 10, 30, 10, 30)])

    store = RunStore(spark, str(tmp_path), root)
    added = store.read("trades", TRADES).filter("source_file = 'b.csv'")
    assert_same_rows(
        spark_rows(added, ["account_id", "contract_note", "quantity", "trade_value", "brokerage_incl_gst"]),
        [(1, 90, 10, 30, 11), (3, 92, 5, 15, 0)],
    )
    assert store.read("trades", TRADES).select("trade_id").distinct().count() == 7
    rejects = spark.read.parquet(f"{store.runs()[0]}/statement_rejects")
    assert_same_rows(spark_rows(rejects), [("b.csv", 3, 1, "bad_number")])

    again = missing_trades.add_statement_trades(spark, root, store=str(tmp_path))
    assert again.count() == 0 and len(store.runs()) == 1


def test_places_of_missing_purchases(spark):
    trades = spark.createDataFrame([
        trade_row(1, 1, "NEW", "2020-08-01", "Sell", 100, "5", company="Acme Ltd"),
        trade_row(2, 1, "NEW", "2020-07-01", " BUY", 7, "5", company="Acme Ltd"),
        trade_row(3, 1, "NEW", "2020-08-02", "b", 50, "5", company=" "),  # after the last sale
        trade_row(4, 1, "OLD", "2020-07-01", "Buy", 20, "5", company=" ACME ltd"),
        trade_row(5, 2, "OLD", "2020-07-01", "Buy", 20, "5", company="Acme"),
        trade_row(6, 2, "NEW", "2020-07-01", "Sell", 3, "5", company="Acme"),
        trade_row(7, 1, "ZZZ", "2020-07-01", "Buy", 20, "5", company=" "),
    ], TRADES)
    oversold = spark.createDataFrame(
        [(1, "NEW", dt.date(2020, 7, 9), 30), (1, "NEW", dt.date(2020, 8, 1), 70), (2, "NEW", dt.date(2020, 7, 1), 3)],
        "account_id long, code string, sell_date date, unmatched long",
    )
    waiting = spark.createDataFrame([
        trade_row(20, 1, "NEW", "2020-08-01", "Buy", 4, "5", note=50), trade_row(21, 1, "NEW", "2020-08-01", "Sell", 9, "5"),
    ], TRADES)
    on_statements = spark.createDataFrame([
        trade_row(30, 1, "NEW", "2020-08-01", "Buy", 4, "5", note=50),  # waiting as well
        trade_row(31, 1, "NEW", "2020-07-31", "Buy", 6, "5", note=51),
    ], TRADES)
    lots = spark.createDataFrame(
        [(1, "OLD", dt.date(2020, 7, 1), 15), (1, "ZZZ", dt.date(2020, 7, 1), 20), (2, "OLD", dt.date(2020, 7, 1), 20)],
        "account_id long, code string, buy_date date, remaining long",
    )
    found = find_missing_purchases(oversold, trades, trades, waiting, on_statements, lots)
    assert_same_rows(spark_rows(found), [
        (1, "NEW", 100, dt.date(2020, 8, 1), 7, 4, 6, 15, 68),
        (2, "NEW", 3, dt.date(2020, 7, 1), 0, 0, 0, 20, 0),
    ])
