"""Jobs that maintain the security and account dimensions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sparklots.operators import dimensions as dims
from sparklots.plans.common import LOAD_DATE, table
from sparklots.schemas import ACCOUNTS, SECURITIES
from sparklots.session import run_dir
from sparklots.sources.store import read_store, replace_table


def load_security_listing(spark: SparkSession, root: str, load_date: str = LOAD_DATE) -> DataFrame:
    """The security dimension: the listing merged over unlisted trade codes.

    Written as a new version of the dimension in place of the previous one.
    """
    dimension = dims.security_dimension(table(spark, root, "trades"), table(spark, root, "securities"), load_date)
    store = run_dir(spark, "load_security_listing") + "/securities"
    replace_table(dimension, store)
    return read_store(spark, store, SECURITIES)


def append_new_rows(new_rows: DataFrame, path: str) -> None:
    """Append rows to a plain Parquet dimension folder."""
    new_rows.write.mode("append").parquet(path)


def register_securities_into(spark: SparkSession, trades: DataFrame, listing_path: str, load_date) -> DataFrame:
    """Append unlisted codes to the dimension at ``listing_path``; returns the rows added.

    The rows to add are computed against the dimension as it is on disk, so a
    second run adds nothing.
    """
    listing = spark.read.schema(SECURITIES).parquet(listing_path)
    added = dims.new_securities(trades, listing, load_date)
    staged = f"{listing_path}_pending-{uuid.uuid4().hex}"
    added.write.mode("error").parquet(staged)
    rows = spark.read.schema(SECURITIES).parquet(staged)
    append_new_rows(rows, listing_path)
    return rows


def register_securities(spark: SparkSession, root: str, load_date: str = LOAD_DATE) -> DataFrame:
    """Codes that trades use but the listing lacks, with placeholder listing data."""
    trades = table(spark, root, "trades")
    store = run_dir(spark, "register_securities") + "/securities"
    table(spark, root, "securities").write.mode("error").parquet(store)
    return register_securities_into(spark, trades, store, load_date)


OWNER_TABLES = ("trades", "load_audit", "lot_ledger", "export_lines", "statement_lines")


def register_account_holders(spark: SparkSession, root: str) -> DataFrame:
    """Every holder row, plus placeholders for accounts that own rows but have none.

    New holders are appended to a copy of the accounts store; the rows to add
    are computed against that store, so a second run appends nothing.
    """
    store = run_dir(spark, "register_account_holders") + "/accounts"
    table(spark, root, "accounts").write.mode("error").parquet(store)
    owners = [table(spark, root, name) for name in OWNER_TABLES]
    holders = spark.read.schema(ACCOUNTS).parquet(store)
    added = dims.new_account_holders(holders, *owners)
    staged = f"{store}_pending-{uuid.uuid4().hex}"
    added.write.mode("error").parquet(staged)
    append_new_rows(spark.read.schema(ACCOUNTS).parquet(staged), store)
    return spark.read.schema(ACCOUNTS).parquet(store)


def security_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Every company name each code carried, when it was seen, and if the listing uses it."""
    return dims.name_history(table(spark, root, "trades"), table(spark, root, "securities"))


__all__ = [
    "load_security_listing",
    "register_account_holders",
    "register_securities",
    "security_name_history",
]
