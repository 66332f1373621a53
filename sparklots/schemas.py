"""Explicit schemas of the stored tables and the outputs of the operators."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(16, 5)
FEE = DecimalType(16, 4)
MONEY = DecimalType(38, 5)
MONEY6 = DecimalType(38, 6)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TRADES = _schema(
    ("trade_id", LongType()),
    ("account_id", LongType()),
    ("code", StringType()),
    ("company", StringType()),
    ("trade_date", DateType()),
    ("side", StringType()),
    ("quantity", LongType()),
    ("unit_price", PRICE),
    ("trade_value", PRICE),
    ("brokerage_incl_gst", FEE),
    ("gst", FEE),
    ("contract_note", LongType()),
    ("total_value", PRICE),
    ("source_file", StringType()),
    ("load_id", LongType()),
    ("load_date", DateType()),
)
TRADE_COLUMNS = TRADES.fieldNames()

LINES = _schema(
    ("file_name", StringType()),
    ("line_no", IntegerType()),
    ("account_id", LongType()),
    ("line", StringType()),
)

SECURITIES = _schema(
    ("code", StringType()),
    ("company", StringType()),
    ("listing_date", DateType()),
    ("industry_group", StringType()),
    ("market_cap", LongType()),
    ("load_date", DateType()),
    ("source_file", StringType()),
)
SECURITY_COLUMNS = SECURITIES.fieldNames()

ACCOUNTS = _schema(
    ("account_id", LongType()),
    ("name", StringType()),
    ("postcode", StringType()),
    ("country", StringType()),
    ("email", StringType()),
    ("dob", DateType()),
)
ACCOUNT_COLUMNS = ACCOUNTS.fieldNames()

LOAD_AUDIT = _schema(
    ("load_id", LongType()),
    ("account_id", LongType()),
    ("source_file", StringType()),
    ("rows_read", LongType()),
    ("rows_inserted", LongType()),
    ("load_date", DateType()),
    ("loaded_at", TimestampType()),
)

ALLOCATIONS = _schema(
    ("account_id", LongType()),
    ("code", StringType()),
    ("quantity", LongType()),
    ("buy_note", LongType()),
    ("sell_note", LongType()),
    ("sell_date", DateType()),
    ("sell_price", PRICE),
    ("tax_year", IntegerType()),
)
ALLOCATION_COLUMNS = ALLOCATIONS.fieldNames()

LOT_LEDGER = StructType(
    ALLOCATIONS.fields
    + [StructField("run_id", LongType(), True), StructField("written_at", TimestampType(), True)]
)

REPORT = _schema(
    ("account_id", LongType()),
    ("code", StringType()),
    ("trade_date", DateType()),
    ("line_type", StringType()),
    ("line_order", IntegerType()),
    ("net_qty", LongType()),
    ("sell_qty", LongType()),
    ("buy_qty", LongType()),
    ("unit_price", PRICE),
    ("amount", MONEY),
    ("contract_note", LongType()),
    ("sell_note", LongType()),
    ("days_held", IntegerType()),
    ("gain", MONEY),
    ("expenses", MONEY6),
    ("taxable_gain", MONEY6),
    ("total_expenses", MONEY6),
    ("total_gain", MONEY6),
    ("total_taxable_gain", MONEY6),
)
REPORT_COLUMNS = REPORT.fieldNames()

__all__ = [
    "ACCOUNTS",
    "ACCOUNT_COLUMNS",
    "ALLOCATIONS",
    "ALLOCATION_COLUMNS",
    "FEE",
    "LINES",
    "LOAD_AUDIT",
    "LOT_LEDGER",
    "MONEY",
    "MONEY6",
    "PRICE",
    "REPORT",
    "REPORT_COLUMNS",
    "SECURITIES",
    "SECURITY_COLUMNS",
    "TRADES",
    "TRADE_COLUMNS",
]
