"""Broker export and cash-statement loading against a plain-Python reading.

All lines and trades below are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
import tempfile
from decimal import Decimal, InvalidOperation

from fixtures import trade_row
from sparklots.plans.loading import LoadStore, load_exports, load_statements
from sparklots.schemas import LINES, LOAD_AUDIT, SECURITIES, TRADES
from sparklots.sources import exports

HEADER = ("Code,Company,Date,Type,Quantity,Unit Price ($),Trade Value ($),Brokerage+GST ($),GST ($),"
          "Contract Note,Total Value ($)")
FILE_A = [
    HEADER,
    '"9ZZ","NINE ZED LTD",03/02/2021,"Sell","-200","1.5000","-300.0000","11.0000","1.0000","7001","-289.0000"',
    '"AAA","ALPHA, BETA LTD",04/02/2021,"Buy","100","2.0000","200.0000","11.0000","1.0000","7002","211.0000"',
    '"AAA","ALPHA LTD",31/02/2021,"Buy","100","2.0000","200.0000","11.0000","1.0000","7003","211.0000"',
    '"AAA","ALPHA LTD",05/02/2021,"Buy","ten","2.0000","200.0000","11.0000","1.0000","7004","211.0000"',
    '"","ALPHA LTD",05/02/2021,"Buy","10","2.0000","20.0000","11.0000","1.0000","7005","31.0000"',
    "",
    '"AAA","ALPHA LTD",05/02/2021,"BUY","10","2.0000","20.0000","11.0000","1.0000","7006","31.0000"',
    '"AAA","ALPHA LTD",05/02/2021,"Buy","10","2.0000","20.0000","11.0000","1.0000","7007"',
]
FILE_B = [
    HEADER,
    "9ZZ,NINE ZED LTD,3-2-2021,Sell,-200,1.5,-300,11,1,7101,-289",
    "AAA,ALPHA LTD,06-02-2021,Buy,5,2,10,11,1,7002,21",
    "AAA,ALPHA LTD,06-02-2021,Buy,5,2,10,11,1,7102,21,",
    "AAA,ALPHA LTD,06-02-2021,Buy,0,2,0,11,1,7103,11",
    "AAA,ALPHA LTD,06-02-2021,Buy,5,2,10,abc,1,7104,21",
    "AAA,ALPHA LTD,06-02-2021,Buy,5,2,10,11,1,9001,21",
    "BBB,BETA LTD,07-02-2021,Buy,1,000,3,30,11,1,7105,41",
    "BBB,BETA LTD,07-02-2021,Buy,7,3,21,11,1,7106,32",
    "BBB,BETA LTD,07-02-2021,Buy,7,3,21,11,1,7106,32",
]


def export_lines(spark):
    rows = []
    for name, lines in (("acct1_a.csv", FILE_A), ("acct1_b.csv", FILE_B)):
        rows += [(name, i + 1, 1, line) for i, line in enumerate(lines)]
    # A whole file delivered twice: identical lines count once.
    rows += [("acct1_a.csv", i + 1, 1, line) for i, line in enumerate(FILE_A)]
    return spark.createDataFrame(rows, LINES)


def python_reason(line: str, stored: set, seen: set):
    fields = next(csv.reader([line]))
    if len(fields) != 11:
        return "field_count", None
    code, _, date, side, qty, *numbers = fields
    if not code:
        return "empty_code", None
    day = None
    for fmt in ("%d/%m/%Y", "%d-%m-%Y"):
        if re.fullmatch(r"\d{1,2}[/-]\d{1,2}[/-]\d{4}", date):
            try:
                day = dt.datetime.strptime(date, fmt).date()
                break
            except ValueError:
                pass
    if day is None:
        return "bad_date", None
    if side not in ("Buy", "Sell"):
        return "bad_side", None
    if not re.fullmatch(r"[+-]?\d+", qty) or int(qty) == 0:
        return "bad_quantity", None
    try:
        values = [Decimal(n) for n in numbers]
    except InvalidOperation:
        return "bad_number", None
    note = int(values[4])
    if note in stored:
        return "already_loaded", None
    if note in seen:
        return "repeated_note", None
    seen.add(note)
    return None, (code, day, side, abs(int(qty)), note)


def test_export_lines_against_python(spark):
    stored_rows = [trade_row(1, 1, "AAA", "2021-01-01", "Buy", 5, "2", note=9001, load_id=5)]
    trades = spark.createDataFrame(stored_rows, TRADES)
    audit = spark.createDataFrame([(5, 1, "old.csv", 1, 1, dt.date(2021, 1, 2), dt.datetime(2021, 1, 2))],
                                  LOAD_AUDIT)
    securities = spark.createDataFrame([("AAA", "ALPHA LTD", None, None, None, dt.date(2020, 1, 1), "x")],
                                       SECURITIES)
    store = LoadStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    loaded = load_exports(spark, export_lines(spark), trades, audit, securities, "2027-01-01", store)

    expected_rejects, expected_loaded, seen = set(), set(), set()
    for name, lines in (("acct1_a.csv", FILE_A), ("acct1_b.csv", FILE_B)):
        done = set()
        for i, line in enumerate(lines):
            if i == 0 or not line or (i, line) in done:
                continue
            done.add((i, line))
            reason, row = python_reason(line, {9001}, seen)
            if reason:
                expected_rejects.add((name, i + 1, reason))
            else:
                expected_loaded.add(row)
    rejects = store.read("quarantine", "file_name string, line_no int, account_id bigint, reason string, line string")
    assert {(r.file_name, r.line_no, r.reason) for r in rejects.collect()} == expected_rejects
    got = {(r.code, r.trade_date, r.side, r.quantity, r.contract_note) for r in loaded.collect()}
    assert got == expected_loaded
    assert loaded.select("trade_id").distinct().count() == loaded.count()
    assert {r.load_id for r in loaded.collect()} <= {6, 7}
    audits = {r.source_file: (r.rows_read, r.rows_inserted) for r in store.audits().collect()}
    assert audits == {"acct1_a.csv": (7, 2), "acct1_b.csv": (9, 2)}
    new_codes = {r.code for r in store.read("securities", SECURITIES).collect()}
    assert new_codes == {"9ZZ", "BBB"}

    # Running the same load again appends nothing.
    again = load_exports(spark, export_lines(spark), trades, audit, securities, "2027-01-01", store)
    assert again.count() == 0
    assert store.committed_trades().count() == len(expected_loaded)


def test_both_dialects_read_the_same_row(spark):
    lines = spark.createDataFrame([
        ("f.csv", 2, 1, FILE_A[1]),
        ("f.csv", 3, 1, "9ZZ,NINE ZED LTD,03-02-2021,Sell,-200,1.5,-300,11,1,7001,-289"),
    ], LINES)
    rows = exports.parse_export_lines(lines).drop("file_name", "line_no", "line").distinct().collect()
    assert len(rows) == 1
    assert rows[0].trade_date == dt.date(2021, 2, 3) and rows[0].format_error is None


STATEMENT = [
    "Date,Reference,Details,Debit,Credit",
    "03/02/2021,C7001,B 200 AAA @ 1.50,311.00,",
    "04/02/2021,C7002,S  50  AAA @ 2.00,,89.00",
    "05/02/2021,C7003,B 10 BBB @ 3.00,,",
    "06/02/2021,R9001,Deposit,,500.00",
    "07/02/2021,C7004,X 10 BBB @ 3.00,30.00,",
    "08/02/2021,C7005,B 10,30.00,",
    "31/02/2021,C7006,B 10 BBB @ 3.00,30.00,",
    "09/02/2021,C7007,b 10 BBB @ 3.00,30.00,,1000.00",
]


def test_cash_statement_lines(spark):
    lines = spark.createDataFrame([("s.csv", i + 1, 1, line) for i, line in enumerate(STATEMENT)], LINES)
    store = LoadStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    accepted = load_statements(spark, lines, store)
    got = {(r.contract_note, r.side, r.quantity, r.code, r.unit_price, r.trade_value) for r in accepted.collect()}
    assert got == {
        (7001, "Buy", 200, "AAA", Decimal("1.50000"), Decimal("311.00000")),
        (7002, "Sell", 50, "AAA", Decimal("2.00000"), Decimal("89.00000")),
        (7003, "Buy", 10, "BBB", Decimal("3.00000"), Decimal("30.00000")),
    }
    rejects = store.read("statement_rejects", "file_name string, line_no int, account_id bigint, reason string")
    assert {(r.line_no, r.reason) for r in rejects.collect()} == {
        (6, "bad_side"), (7, "too_few_tokens"), (8, "bad_date"), (9, "bad_side"),
    }
    # A second load of the same lines appends no contract twice.
    load_statements(spark, lines, store)
    stored = store.read("statement_trades", "account_id bigint, contract_note bigint")
    assert stored.count() == 3


def test_reading_export_files_from_disk(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up broker files: CRLF with a final newline, and LF without one.
    with open(f"{folder}/one.csv", "w", newline="") as f:
        f.write("\r\n".join(FILE_A) + "\r\n")
    with open(f"{folder}/two.csv", "w", newline="") as f:
        f.write("\n".join(FILE_B))
    lines = exports.read_line_files(spark, folder, 1)
    got = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    expected = sorted([("one.csv", i + 1, line) for i, line in enumerate(FILE_A)]
                      + [("two.csv", i + 1, line) for i, line in enumerate(FILE_B)])
    assert got == expected


def test_reading_a_security_listing(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A made-up exchange listing with a sixth field that is dropped.
    with open(f"{folder}/listing.csv", "w") as f:
        f.write("Code,Company,Listed,Group,Cap,Note\n")
        f.write('AAA,"ALPHA, LTD",2001-02-03,Materials,1000,x\n')
        f.write("9ZZ,NINE ZED,,,,\n")
    rows = {r.code: r for r in exports.read_securities_listing(spark, folder).collect()}
    assert rows["AAA"].company == "ALPHA, LTD" and rows["AAA"].listing_date == dt.date(2001, 2, 3)
    assert rows["AAA"].market_cap == 1000 and rows["AAA"].source_file == "listing.csv"
    assert rows["9ZZ"].listing_date is None and rows["9ZZ"].market_cap is None


def test_signs_made_positive_and_whole_dollars(spark):
    rows = [trade_row(1, 1, "AAA", "2021-01-01", "Sell", 5, "1.25")]
    df = spark.createDataFrame(rows, TRADES)
    negative = df.selectExpr(*[f"-{c} AS {c}" if c in ("quantity", "trade_value", "total_value") else c
                               for c in df.columns])
    plain = exports.normalize_signs(negative).first()
    assert (plain.quantity, plain.trade_value, plain.total_value) == (5, Decimal("6.25000"), Decimal("4.75000"))
    whole = exports.normalize_signs(negative, whole_dollars=True).first()
    assert (whole.trade_value, whole.total_value) == (Decimal("6.00000"), Decimal("4.00000"))
    assert negative.columns == exports.normalize_signs(negative).columns


def test_statement_files_from_disk(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A made-up cash statement, written as a file with CRLF line ends.
    with open(f"{folder}/cash.csv", "w", newline="") as f:
        f.write("\r\n".join(STATEMENT) + "\r\n")
    lines = exports.read_line_files(spark, folder, 1)
    store = LoadStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    accepted = load_statements(spark, lines, store)
    assert sorted(r.contract_note for r in accepted.collect()) == [7001, 7002, 7003]


HEADER = (
    "Code,Company,Date,Type,Quantity,Unit Price ($),Trade Value ($),Brokerage+GST ($),GST ($),"
    "Contract Note,Total Value ($)"
)


def _load_notes(spark, store, files):
    """Load made-up files, each given as its contract notes; returns the notes accepted."""
    lines = [
        (name, number, 7, line)
        for name, notes in files.items()
        for number, line in enumerate(
            [HEADER, *(f"ABC,Abc Ltd,01-02-2021,Buy,10,1.5,15,1,0.1,{note},16" for note in notes)], start=1
        )
    ]
    empty = [spark.createDataFrame([], schema) for schema in (TRADES, LOAD_AUDIT, SECURITIES)]
    loaded = load_exports(spark, spark.createDataFrame(lines, LINES), *empty, "2027-01-01", store)
    return {r.contract_note for r in loaded.collect()}


def test_a_file_after_an_idle_run_is_loaded(spark):
    store = LoadStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    files = {"one.csv": [1, 2]}
    assert _load_notes(spark, store, files) == {1, 2}
    assert _load_notes(spark, store, files) == set()
    files["two.csv"] = [2, 3]
    assert _load_notes(spark, store, files) == {3}
    assert {r.contract_note for r in store.committed_trades().collect()} == {1, 2, 3}


def test_a_load_stopped_before_its_audit_is_repeated_with_the_next_file(spark, monkeypatch):
    store = LoadStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(exports, "file_audit", stop)
        try:
            _load_notes(spark, store, {"one.csv": [1]})
        except KeyboardInterrupt:
            pass
    assert store.committed_trades().count() == 0
    assert _load_notes(spark, store, {"one.csv": [1], "two.csv": [2]}) == {1, 2}
    committed = store.committed_trades().collect()
    assert sorted(r.contract_note for r in committed) == [1, 2]
    assert len({r.trade_id for r in committed}) == 2
