"""Shared steps of the jobs: reading the store, current trades and allocations.

A job is a function ``job(spark, root, ...) -> DataFrame`` where ``root`` is
the folder holding the stored tables. Jobs that match lots persist the
allocations partitioned by ``tax_year`` under the session's shared folder and
read them back, which cuts the lineage (an executor lost later never forces a
rematch) and lets every later step prune to the tax years it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklots.operators.current import current_trades
from sparklots.operators.matching import (
    DETAIL_COLUMNS,
    LOT_ROW,
    SALE_COLUMNS,
    SALE_ROW,
    match_lot_details_by_sale_price,
    match_with_sales,
)
from sparklots.operators.price_bands import heavy_keys
from sparklots.operators.pricing import price_allocations
from sparklots.rules import DEFAULT_RULES, Rules
from sparklots.session import run_dir
from sparklots.sources.store import read_store, replace_table
from sparklots.sources.tables import read_table

# Parameters the registered jobs use when none is given.
REPORT_YEAR = 2022
HISTORY_YEAR = 2022
AS_OF_DATE = "2022-06-30"
REMATCH_CUTOFF = "2020-06-30"
INCREMENTAL_YEAR = 2024
EXAMPLE_ACCOUNT = 20000017
LOAD_DATE = "2027-01-01"

_DETAIL_DDL = (
    "account_id bigint, code string, quantity bigint, buy_note bigint, sell_note bigint, "
    "sell_date date, sell_price decimal(16,5), buy_date date, buy_price decimal(16,5), "
    "buy_quantity bigint, buy_brokerage decimal(16,4), buy_gst decimal(16,4), "
    "sell_trade_id bigint, buy_trade_id bigint, tax_year int"
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def current(spark: SparkSession, root: str) -> DataFrame:
    """Current trades of the store at ``root``."""
    return current_trades(table(spark, root, "trades"))


def save_allocations(details: DataFrame, path: str) -> None:
    """Persist allocations partitioned by ``tax_year`` as a new version of the store.

    Readers of the store at ``path`` switch from the earlier allocations to
    these at once, when the new version is complete.
    """
    replace_table(details.select(*DETAIL_COLUMNS), path, partition_by=["tax_year"])


def read_allocations(spark: SparkSession, path: str, tax_years: list[int] | None = None) -> DataFrame:
    """The current allocations; a ``tax_years`` filter prunes partitions at the scan."""
    df = read_store(spark, path, _DETAIL_DDL)
    if tax_years is not None:
        df = df.filter(F.col("tax_year").isin(tax_years))
    return df.select(*DETAIL_COLUMNS)


def stored_details(spark: SparkSession, details: DataFrame, job: str) -> DataFrame:
    path = run_dir(spark, job) + "/allocations"
    save_allocations(details, path)
    return read_allocations(spark, path)


_MATCH_DDL = (
    "account_id bigint, code string, quantity bigint, buy_note bigint, sell_note bigint, "
    "sell_date date, sell_price decimal(16,5), buy_date date, buy_price decimal(16,5), "
    "buy_quantity bigint, buy_brokerage decimal(16,4), buy_gst decimal(16,4), "
    "sell_trade_id bigint, buy_trade_id bigint, matched bigint, sale_brokerage decimal(16,4), "
    "sale_gst decimal(16,4), row_kind int, tax_year int"
)


def stored_match(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES,
                 job: str = "match_lots") -> tuple[DataFrame, DataFrame]:
    """All-history matching, persisted once: ``(allocations, sales)``.

    One sweep writes both the allocations (with their lots' details) and one
    summary row per sale (quantity, shares matched, fees), partitioned by row
    kind and tax year. Reports and yearly totals then read the tax years they
    need from this store instead of deduplicating the trade store again.
    """
    return store_match(current(spark, root), rules, job, heavy_keys(table(spark, root, "trades")))


def store_match(trades: DataFrame, rules: Rules = DEFAULT_RULES, job: str = "match_lots",
                heavy: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """:func:`stored_match` of the given current trades; ``heavy`` keys are matched in price bands."""
    spark = trades.sparkSession
    path = run_dir(spark, job) + "/allocations"
    rows = match_with_sales(trades, rules, heavy)
    replace_table(rows, path, partition_by=["row_kind", "tax_year"])
    stored = read_store(spark, path, _MATCH_DDL)
    details = stored.filter(F.col("row_kind") == LOT_ROW).select(*DETAIL_COLUMNS)
    sales = stored.filter(F.col("row_kind") == SALE_ROW).select(*SALE_COLUMNS)
    return details, sales


def allocation_details(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES,
                       job: str = "match_lots") -> DataFrame:
    """All-history HIFO allocations with lot details, persisted and read back."""
    return stored_match(spark, root, rules, job)[0]


def sale_rows_as_trades(sales: DataFrame) -> DataFrame:
    """Stored sale summaries in the trade columns that sale lines and totals read."""
    return sales.select(
        "account_id", "code", F.col("sell_date").alias("trade_date"), F.lit("Sell").alias("side"),
        "quantity", F.col("sell_price").alias("unit_price"), F.col("sell_note").alias("contract_note"),
        F.col("sale_brokerage").alias("brokerage_incl_gst"), F.col("sale_gst").alias("gst"),
        "matched", "tax_year",
    )


def allocation_details_by_sale_price(spark: SparkSession, root: str, year: int,
                                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    heavy = heavy_keys(table(spark, root, "trades"))
    details = match_lot_details_by_sale_price(current(spark, root), year, rules, heavy)
    return stored_details(spark, details, "match_lots_by_sale_price")


def priced(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return price_allocations(allocation_details(spark, root, rules), rules)
