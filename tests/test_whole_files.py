"""Files loaded whole or not at all. All files and trades are made up for the tests."""

from __future__ import annotations

import datetime as dt
import gzip
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fixtures import trade_row
from sparklots.functions.dates import parse_date
from sparklots.plans.loading import LoadStore
from sparklots.plans.whole_files import import_files
from sparklots.schemas import LINES, TRADES
from sparklots.sources.exports import read_line_files
from test_loading import HEADER

STORED = trade_row(1, 1, "AAA", "2021-01-01", "Buy", 5, "2", note=9001, load_id=5)


def trade(note, date="3/2/2021", side="Buy", fields=11):
    values = ["AAA", "ALPHA LTD", date, side, "5", "2", "10", "11", "1", str(note), "21", "more"]
    return ",".join(values[:fields])


FILES = {
    "a1": [HEADER, trade(1), trade(2)],
    "a2": [HEADER, trade(2), trade(3)],  # repeats a1, which loads
    "a3": [HEADER, trade(3), trade(4)],  # repeats only a2, which does not load
    "a4": [HEADER, trade(4), trade(3)],  # repeats a3
    "b1": [HEADER, trade(9001), trade(11)],  # stored
    "b2": [HEADER, trade(11)],
    "b3": [HEADER, trade(12), "", trade(12, side="Sell")],  # twice in the file
    "c1": [HEADER, trade(21), trade(1, "31/2/2021"), trade(22, side="BUY"), trade(23)],
    "c2": [HEADER, trade(24, "31/2/2021"), trade(25, fields=12)],
    "c3": ["Code,Company", trade(26)],
    "c4": [HEADER, trade(21)],  # c1 does not load
    "d1": [HEADER],
    "d2": [""],
}


def imported(spark, on_repeat, store=None, files=FILES, date_format=None):
    rows = [(name, i + 1, 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows + rows[:4], LINES)  # lines delivered twice count once
    store = store or LoadStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    report = import_files(spark, lines, spark.createDataFrame([STORED], TRADES), "2027-01-01", store, date_format, on_repeat)
    return {r.file_name: tuple(r)[1:] for r in report.collect()}, store


REFUSED = {
    "c1": ("bad_value", 3, 4, 0), "c2": ("unreadable", 3, 2, 0), "c3": ("unreadable", 1, 1, 0),
}


def test_repeated_notes_are_skipped(spark):
    report, store = imported(spark, "skip")
    inserted = {"a1": 2, "a2": 1, "a3": 1, "a4": 0, "b1": 1, "b2": 0, "b3": 1, "c4": 1, "d1": 0, "d2": 0}
    read = {name: sum(map(bool, lines[1:])) for name, lines in FILES.items()}
    assert report == REFUSED | {name: ("loaded", None, read[name], n) for name, n in inserted.items()}
    trades = store.committed_trades()
    assert {r.source_file: r["count"] for r in trades.groupBy("source_file").count().collect()} == {
        name: n for name, n in inserted.items() if n
    }
    assert trades.select("trade_id").distinct().count() == 7
    # Once more on the same store: the same report, and nothing is added.
    assert imported(spark, "skip", store)[0] == report
    assert store.committed_trades().count() == 7 and store.audits().count() == 10


def test_a_file_with_repeated_notes_fails_unless_the_earlier_file_did(spark):
    report, store = imported(spark, "fail")
    loaded = {name for name, row in report.items() if row[0] == "loaded"}
    assert loaded == {"a1", "a3", "b2", "c4", "d1", "d2"}
    assert {n for n, row in report.items() if row[0] == "repeated_note"} == {"a2", "a4", "b1", "b3"}
    assert {name: report[name] for name in REFUSED} == REFUSED
    assert sorted(r.contract_note for r in store.committed_trades().collect()) == [1, 2, 3, 4, 11, 21]
    with pytest.raises(ValueError):
        imported(spark, "ignore")


@pytest.mark.parametrize("date_format, text, expected", [
    ("d/M/yyyy", "03/2/2021", "2021-02-03"), ("M/d/yyyy", "2/03/2021", "2021-02-03"),
    ("yyyy.MM.dd", "2021.02.03", "2021-02-03"), ("yyyy.MM.dd", "2021-02-03", None),
    ("d-MMM-yy", "3-FEB-69", "1969-02-03"), ("d-MMM-yy", "29-feb-68", "2068-02-29"),
    ("MMMM d, yyyy", "February 29, 2020", "2020-02-29"), ("MMMM d, yyyy", "February 29, 2021", None),
    ("MMMM d, yyyy", "Feb 3, 2021", None), ("d MMM yyyy", "3 Foo 2021", None), ("dd/MM/yy", "03/02/2021", None),
    ("yyyyMMdd", "20210203", "2021-02-03"), ("d/M/yyyy", None, None),
])
def test_dates_in_the_named_format(spark, date_format, text, expected):
    row = spark.createDataFrame([(text,)], "text string").select(parse_date(F.col("text"), date_format)).first()
    assert row[0] == (expected and dt.date.fromisoformat(expected))


def test_files_with_month_names_and_unfit_formats(spark):
    files = {"m": [HEADER, trade(1, "3 Feb 21")], "n": [HEADER, trade(2, "3/2/2021")]}
    report, store = imported(spark, "skip", files=files, date_format="d MMM yy")
    assert {name: row[0] for name, row in report.items()} == {"m": "loaded", "n": "bad_value"}
    assert store.committed_trades().first().trade_date == dt.date(2021, 2, 3)
    for wrong in ("d/M", "d/M/yyy", "d/M/yyyy d"):
        with pytest.raises(ValueError):
            parse_date(F.lit("1"), wrong)


def test_a_file_that_cannot_be_read_is_reported_and_others_load(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    (folder / "good.csv").write_text("\r\n".join([HEADER, trade(1)]))
    (folder / "packed.csv.gz").write_bytes(gzip.compress("\n".join([HEADER, trade(2)]).encode()))
    (folder / "broken.csv.gz").write_bytes(b"not a packed file at all")
    lines = read_line_files(spark, str(folder), 1, report_unreadable=True)
    store = LoadStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    report = import_files(spark, lines, spark.createDataFrame([STORED], TRADES), "2027-01-01", store)
    assert {tuple(r) for r in report.collect()} == {
        ("good.csv", "loaded", None, 1, 1), ("packed.csv.gz", "loaded", None, 1, 1),
        ("broken.csv.gz", "unreadable", None, 0, 0),
    }
