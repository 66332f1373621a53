"""The current trades: one row per account and contract note.

A repeated load stores the same trade again and an amended file re-issues a
note with other values, so the store can hold several rows per
``(account_id, contract_note)``. The current row is the one loaded last
(latest ``load_date``, then greatest ``trade_id``); rows are never merged field
by field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUY = "Buy"
SELL = "Sell"


def current_trades(trades: DataFrame) -> DataFrame:
    """Keep the last-loaded row of every ``(account_id, contract_note)``.

    ``row_number() = 1`` lets Spark insert a partial window-group limit before
    the shuffle, so repeated rows are dropped map-side where they meet.
    """
    latest = Window.partitionBy("account_id", "contract_note").orderBy(
        F.col("load_date").desc(), F.col("trade_id").desc()
    )
    return (
        trades.withColumn("_rank", F.row_number().over(latest))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def matchable_trades(current: DataFrame) -> DataFrame:
    """Current trades with a side spelled exactly ``Buy`` or ``Sell``."""
    return current.filter(F.col("side").isin(BUY, SELL))


def sales(df: DataFrame) -> DataFrame:
    return df.filter(F.col("side") == SELL)


def buys(df: DataFrame) -> DataFrame:
    return df.filter(F.col("side") == BUY)
