"""Jobs on the trade store itself: current rows, replacement, audits, rollback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklots.operators.current import current_trades
from sparklots.plans.common import EXAMPLE_ACCOUNT, table
from sparklots.schemas import TRADE_COLUMNS, TRADES
from sparklots.session import run_dir
from sparklots.sources.store import read_store, replace_table


def dedupe_trades(trades: DataFrame, store: str) -> DataFrame:
    """Rewrite the store at ``store`` with the current row of every note only."""
    replace_table(current_trades(trades).select(*TRADE_COLUMNS), store)
    return read_store(trades.sparkSession, store, TRADES)


def dedupe_trade_store(spark: SparkSession, root: str) -> DataFrame:
    """One current row per account and contract note, the one loaded last."""
    return dedupe_trades(table(spark, root, "trades"), run_dir(spark, "dedupe_trade_store") + "/trades")


def replace_trades(spark: SparkSession, root: str) -> DataFrame:
    """Replace the whole store content with the given trades; readers see old or new."""
    store = run_dir(spark, "replace_trades") + "/trades"
    trades = table(spark, root, "trades").select(*TRADE_COLUMNS)
    replace_table(trades, store)
    return read_store(spark, store, TRADES)


def audited(trades: DataFrame, load_audit: DataFrame) -> DataFrame:
    """Rows of loads that committed an audit row."""
    return trades.join(load_audit.select("load_id"), ["load_id"], "left_semi").select(*TRADE_COLUMNS)


def audited_trades(spark: SparkSession, root: str) -> DataFrame:
    """The trade store as committed: rows of audited loads only."""
    return audited(table(spark, root, "trades"), table(spark, root, "load_audit"))


def interrupted_loads(trades: DataFrame, load_audit: DataFrame) -> DataFrame:
    """Loads whose trades are stored but whose audit row never arrived."""
    orphaned = trades.join(load_audit.select("load_id"), ["load_id"], "left_anti")
    return orphaned.groupBy("load_id").agg(
        F.min("account_id").alias("account_id"),
        F.min("source_file").alias("source_file"),
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.min("trade_date").alias("first_trade_date"),
        F.max("trade_date").alias("last_trade_date"),
    )


def rollback_interrupted_loads(spark: SparkSession, root: str) -> DataFrame:
    """Find interrupted loads and rewrite the store without their rows.

    Returns the loads found. A second run over the rewritten store finds none.
    """
    trades = table(spark, root, "trades")
    audit = table(spark, root, "load_audit")
    found = interrupted_loads(trades, audit)
    store = run_dir(spark, "rollback_interrupted_loads")
    found.write.mode("error").parquet(store + "/rolled_back")
    replace_table(audited(trades, audit), store + "/trades")
    return spark.read.parquet(store + "/rolled_back")


def reconcile_loads(trades: DataFrame, load_audit: DataFrame) -> DataFrame:
    """Loads whose audited row count differs from the rows the store holds."""
    stored = trades.groupBy("load_id").agg(
        F.count(F.lit(1)).cast("long").alias("stored_rows"), F.min("account_id").alias("_trade_account")
    )
    audit = load_audit.select("load_id", F.col("account_id").alias("_audit_account"),
                              F.col("rows_inserted").alias("audited_rows"))
    both = stored.join(audit, ["load_id"], "full_outer").withColumn(
        "stored_rows", F.coalesce("stored_rows", F.lit(0)).cast("long")
    )
    status = (
        F.when(F.col("audited_rows").isNull(), "no_audit")
        .when(F.col("stored_rows") == 0, "no_rows")
        .otherwise("count_mismatch")
    )
    return both.filter(~F.col("audited_rows").eqNullSafe(F.col("stored_rows"))).select(
        "load_id",
        F.coalesce("_audit_account", "_trade_account").alias("account_id"),
        "audited_rows",
        "stored_rows",
        status.alias("status"),
    )


def load_audit_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every load whose audit row and stored rows disagree."""
    return reconcile_loads(table(spark, root, "trades"), table(spark, root, "load_audit"))


def account_trades(spark: SparkSession, root: str, account_id: int = EXAMPLE_ACCOUNT) -> DataFrame:
    """Every stored trade of one account, pushed down to the Parquet scan."""
    return table(spark, root, "trades").filter(F.col("account_id") == F.lit(account_id)).select(*TRADE_COLUMNS)


def preview_trades(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` stored trades by account, note and trade id.

    ``orderBy().limit()`` plans as a top-k: each partition keeps its best ``n``
    rows and only those reach the final merge.
    """
    return (
        table(spark, root, "trades")
        .orderBy("account_id", "contract_note", "trade_id")
        .limit(n)
        .select(*TRADE_COLUMNS)
    )
