"""Data-quality jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparklots.operators import quality
from sparklots.plans.common import current, table


def validate_trades(spark: SparkSession, root: str) -> DataFrame:
    """Stored trades breaking the trade table's constraints, with every reason."""
    return quality.violations(table(spark, root, "trades"))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """References from trades, loads and ledger rows to unknown parents."""
    return quality.orphan_rows(
        table(spark, root, "trades"),
        table(spark, root, "accounts"),
        table(spark, root, "securities"),
        table(spark, root, "load_audit"),
        table(spark, root, "lot_ledger"),
    )


def duplicate_contract_notes(spark: SparkSession, root: str) -> DataFrame:
    """Contract notes stored more than once per account, and whether the copies agree."""
    return quality.duplicate_notes(table(spark, root, "trades"))


def ledger_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Problems of the stored ledger against the current trades, one row per finding."""
    return quality.ledger_problems(table(spark, root, "lot_ledger"), current(spark, root))
