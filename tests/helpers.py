"""Comparison of Spark results with expected rows, ignoring row order."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "trades", "export_lines", "statement_lines", "securities", "accounts", "lot_ledger", "load_audit",
)


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (Decimal, float)) and not isinstance(value, bool):
        return Decimal(str(value)).quantize(Decimal("0.000001"))
    if isinstance(value, int):
        return Decimal(value).quantize(Decimal("0.000001"))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).collect()]


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    return columns, rel.fetchall()


def assert_same_rows(actual, expected, limit: int = 5) -> None:
    a, e = normalize(actual), normalize(expected)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:limit]}; unexpected e.g. {list(extra)[:limit]}"
    )
