"""The hand-worked example: HIFO order, carry-forward, the 365-day discount,
same-day lots, equal prices, year edges, tie-breaks and the grand total."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fixtures import worked_example_rows, write_tables
from helpers import assert_same_rows, spark_rows
from sparklots.plans import history, reports


@pytest.fixture(scope="module")
def root(spark):
    return write_tables(spark, trades=worked_example_rows())


EXPECTED_PRICED = """
103,102,60,153,60,7.2,60
105,102,40,456,-40,4.8,-40
105,104,50,121,50,12,50
105,101,30,639,90,3.6,45
203,202,10,364,20,12,20
203,201,10,365,20,12,10
302,301,10,0,0,12,
402,401,10,58,10,4,10
403,401,10,424,10,4,5
404,401,10,425,10,4,5
503,502,4,31,4,4.8,4
504,502,4,31,4,4.8,4
703,702,10,27,10,12,10
704,701,10,58,30,12,30
"""


def _parse(text):
    rows = []
    for line in text.strip().splitlines():
        values = [None if v == "" else v for v in line.split(",")]
        rows.append(tuple(None if v is None else (Decimal(v) if i >= 3 else int(v)) for i, v in enumerate(values)))
    return rows


EXPECTED_TOTALS = """
AAA,2020-03-02,0,-120,120,44.4,100,55
BBB,2021-01-04,-5,-25,20,36,40,30
CCC,2022-03-01,0,-10,10,24,0,0
DDD,2021-05-03,0,-20,20,32,20,15
EEE,2021-10-01,0,-8,8,33.6,8,8
FFF,2022-02-01,-7,-7,0,12,0,0
GGG,2021-07-05,0,-20,20,48,40,40
,2020-03-02,-12,-210,198,230,208,148
"""


def test_totals_and_grand_total(spark, root):
    report = reports.annual_grand_total_report(spark, root, 2022)
    totals = report.filter("line_type in ('Totals', 'Grand Totals')")
    actual = spark_rows(totals, ["code", "trade_date", "net_qty", "sell_qty", "buy_qty", "total_expenses",
                                 "total_gain", "total_taxable_gain"])
    expected = []
    for line in EXPECTED_TOTALS.strip().splitlines():
        code, date, *numbers = line.split(",")
        expected.append((code or None, dt.date.fromisoformat(date), *[Decimal(n) for n in numbers]))
    assert_same_rows(actual, expected)


def test_report_lines_shape(spark, root):
    report = reports.annual_profit_loss_report(spark, root, 2022)
    sales = report.filter("line_type = 'Sell'").collect()
    # 2022 window: 30 June 2021 to 1 July 2022, both included.
    assert sorted(r["sell_note"] for r in sales) == [105, 203, 302, 402, 403, 503, 504, 601, 703, 704]
    lots = report.filter("line_type = 'Buy'").collect()
    # Two equal EEE allocations both survive as separate lines.
    assert sum(1 for r in lots if r["code"] == "EEE") == 2
    assert all(r["net_qty"] == 0 and r["sell_qty"] == 0 for r in lots)


def test_strict_rules(spark, root):
    report = reports.profit_loss_report_strict_rules(spark, root, 2022)
    codes = {r["code"] for r in report.filter("line_type = 'Totals'").collect()}
    # The exact tax year leaves out both DDD sales on the window's edges.
    assert "DDD" not in codes
    ccc = report.filter("code = 'CCC' and line_type = 'Totals'").first()
    # A same-day purchase no longer supplies sale 302.
    assert ccc["buy_qty"] == 0 and ccc["sell_qty"] == -10
    # GST is counted once: the sale's fee alone.
    sale = report.filter("sell_note = 302 and line_type = 'Sell'").first()
    assert sale["expenses"] == Decimal("11")


def test_buys_before_later_sales(spark, root):
    rows = history.account_sales_with_prior_buys(spark, root).filter("side = 'Buy'").collect()
    notes = {r["trade_id"] - 1000 for r in rows}
    all_buys = {i for i, line in enumerate(worked_example_rows()) if line[5] == "Buy"}
    # Every buy except 106 and 301 (rows 5 and 9) has a strictly later sale.
    assert notes == all_buys - {5, 9}


def test_price_order_report_and_its_side_summary(spark, root):
    lines = reports.annual_price_order_report(spark, root, 2022)
    sales = {r.sell_note: r for r in lines.filter("line_type = 'Sell'").collect()}
    assert sales[105].quantity == -120 and sales[105].expenses == Decimal("24")
    lots = {(r.sell_note, r.contract_note): r.quantity for r in lines.filter("line_type = 'Buy'").collect()}
    assert lots[(105, 102)] == 100 and lots[(105, 104)] == 20
    summary = {(r.code, r.line_type): r for r in reports.annual_side_summary(spark, root, 2022).collect()}
    aaa_buys = summary[("AAA", "Buy")]
    assert aaa_buys.quantity == 120
    # 100 shares at 9 and 20 at 7 sold at 8: -100 + 20.
    assert aaa_buys.gain == Decimal("-80")
    # A sale with no lot has gains of 0, never NULL.
    assert summary[("FFF", "Sell")].gain == 0 and ("FFF", "Buy") not in summary
