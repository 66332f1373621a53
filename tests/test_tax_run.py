"""The yearly job on one lasting store: hand-worked totals, reruns and stopped runs.

All trades and files are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from fixtures import WORKED_EXAMPLE, worked_example_rows, write_tables
from helpers import assert_same_rows, normalize, spark_rows
from sparklots.plans import tax_run
from sparklots.schemas import LINES, LOT_LEDGER, TRADES, LOAD_AUDIT
from sparklots.sources.run_store import RunStore
from test_loading import HEADER
from test_worked_example import EXPECTED_TOTALS

# Trades from here on are not stored yet: they wait in a file per tax year.
FIRST_WAITING = dt.date(2021, 1, 5)


def waiting_files(years=(2021, 2022, 2023)):
    files = {year: [HEADER] for year in years}
    for line in WORKED_EXAMPLE.strip().splitlines():
        code, date, side, quantity, price, fee, gst, note = line.split(",")
        day = dt.date.fromisoformat(date)
        year = day.year + (day.month > 6)
        if day >= FIRST_WAITING and year in files:
            sign = -1 if side == "Sell" else 1
            value = sign * int(quantity) * int(price)
            files[year].append(",".join(map(str, (
                code, code + " LTD", f"{day.day}/{day.month}/{day.year}", side, sign * int(quantity), price, value,
                fee, gst, note, value + int(fee),
            ))))
    return [(f"year{year}.csv", i + 1, 1, text) for year, lines in files.items() for i, text in enumerate(lines)]


def tables(spark, lines):
    stored = [row for row in worked_example_rows() if row[4] < FIRST_WAITING]
    return write_tables(
        spark, trades=stored, export_lines=spark.createDataFrame(lines, LINES),
        lot_ledger=spark.createDataFrame([], LOT_LEDGER),
    )


def totals(report):
    columns = ["code", "trade_date", "net_qty", "sell_qty", "buy_qty", "total_expenses", "total_gain", "total_taxable_gain"]
    return spark_rows(report.filter("line_type in ('Totals', 'Grand Totals')"), columns)


def contents(store):
    """All rows of a store, without the times of writing."""
    return [
        normalize(spark_rows(store.read(name, schema), [c for c in schema.fieldNames() if not c.endswith("_at")]))
        for name, schema in (("trades", TRADES), ("lot_ledger", LOT_LEDGER), ("load_audit", LOAD_AUDIT))
    ]


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_years_follow_each_other_on_one_store(spark):
    path = folder()
    tax_run.run_tax_year(spark, tables(spark, waiting_files([2021])), 2021, store=path)
    # The next year's run: new files beside the old one, and the tables the store began with.
    root = tables(spark, waiting_files())
    report = tax_run.run_tax_year(spark, root, 2022, store=path)
    expected = []
    for line in EXPECTED_TOTALS.strip().splitlines():
        code, date, *numbers = line.split(",")
        expected.append((code or None, dt.date.fromisoformat(date), *map(float, numbers)))
    assert_same_rows(totals(report), expected)
    assert dict(report.dtypes)["total_gain"] == "decimal(38,5)"

    store = RunStore(spark, path, root)
    assert len(store.runs()) == 2
    before = contents(store)
    again = tax_run.run_tax_year(spark, root, 2022, store=path)
    assert_same_rows(spark_rows(again), spark_rows(report))
    assert len(store.runs()) == 2 and contents(store) == before
    assert store.read("load_audit", LOAD_AUDIT).filter("rows_inserted > 0 and loaded_at is not null").count() == 3


def test_stopped_runs_leave_nothing_and_can_be_repeated(spark, monkeypatch):
    root = tables(spark, waiting_files())
    clean, stopped = RunStore(spark, folder(), root), RunStore(spark, folder(), root)
    tax_run.run_tax_year(spark, root, 2022, store=clean.path)
    at_first = contents(stopped)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    for owner, step in ((tax_run, "current_trades"), (tax_run, "append_run"), (RunStore, "publish")):
        with monkeypatch.context() as patch:
            patch.setattr(owner, step, stop)
            with pytest.raises(KeyboardInterrupt):
                tax_run.run_tax_year(spark, root, 2022, store=stopped.path)
        assert contents(stopped) == at_first
    tax_run.run_tax_year(spark, root, 2022, store=stopped.path)
    assert contents(stopped) == contents(clean)
