"""Where the purchases behind oversold holdings may be.

A holding that sold more shares than its purchases cover has no cost base for
the rest. The missing purchases are often recorded, only not where matching
looks: under a misspelt side, in a file still waiting to be loaded, on a cash
statement, or under the code the company had before it was renamed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklots.operators.current import BUY

KEY = ["account_id", "code"]
PLACES = ["misspelt", "waiting", "on_statements", "other_code"]


def _plain(text: str) -> Column:
    return F.lower(F.trim(text))


def misspelt_purchases(current: DataFrame) -> DataFrame:
    """Current trades meant as purchases whose side is not spelled as matching expects."""
    return current.filter(_plain("side").isin("buy", "b") & (F.col("side") != BUY))


def lots_of_renamed_codes(oversold: DataFrame, lots: DataFrame, trades: DataFrame) -> DataFrame:
    """Open ``lots`` of an account under another code of the same company, once per oversold code.

    Companies are the same when any of the names that ``trades`` give their codes
    agree without case and outer spaces.
    """
    names = trades.select("code", _plain("company").alias("name")).filter("name != ''").distinct()
    short = oversold.select(*KEY).join(names, "code")
    held = lots.select(*KEY).distinct().join(names, "code").withColumnRenamed("code", "held_code")
    renamed = (
        short.join(held, ["account_id", "name"])
        .filter(F.col("code") != F.col("held_code"))
        .select(*KEY, "held_code")
        .distinct()
    )
    return lots.withColumnRenamed("code", "held_code").join(renamed, ["account_id", "held_code"])


def find_missing_purchases(oversold_sales: DataFrame, current: DataFrame, trades: DataFrame, waiting: DataFrame,
                           on_statements: DataFrame, lots: DataFrame) -> DataFrame:
    """One row per oversold holding: shares without cost base, and shares bought that may explain them.

    ``waiting`` has the trades of files not loaded yet and ``on_statements`` those
    known from cash statements only; a note in both counts as waiting. ``lots`` are
    the open lots. Only shares bought by the day of the last uncovered sale count.
    """
    oversold = oversold_sales.groupBy(*KEY).agg(
        F.sum("unmatched").cast("long").alias("uncovered"), F.max("sell_date").alias("last_sale")
    )
    statement_only = on_statements.join(waiting, ["account_id", "contract_note"], "left_anti")
    found = [
        misspelt_purchases(current).select(*KEY, "trade_date", "quantity"),
        waiting.filter(F.col("side") == BUY).select(*KEY, "trade_date", "quantity"),
        statement_only.filter(F.col("side") == BUY).select(*KEY, "trade_date", "quantity"),
        lots_of_renamed_codes(oversold, lots, trades).select(
            *KEY, F.col("buy_date").alias("trade_date"), F.col("remaining").alias("quantity")
        ),
    ]
    purchases = reduce(
        DataFrame.unionByName, [rows.withColumn("place", F.lit(place)) for rows, place in zip(found, PLACES, strict=True)]
    )
    # Sums by day first, so that a holding with many purchases sends few rows on.
    by_day = purchases.groupBy(*KEY, "trade_date", "place").agg(F.sum("quantity").alias("quantity"))
    explained = (
        by_day.join(oversold.select(*KEY, "last_sale"), KEY)
        .filter(F.col("trade_date") <= F.col("last_sale"))
        .groupBy(*KEY)
        .agg(*[F.sum(F.when(F.col("place") == place, F.col("quantity"))).alias(place) for place in PLACES])
    )
    shares = [F.coalesce(place, F.lit(0)).cast("long") for place in PLACES]
    return oversold.join(explained, KEY, "left").select(
        *KEY, "uncovered", "last_sale",
        *[column.alias(place) for column, place in zip(shares, PLACES, strict=True)],
        F.greatest(F.col("uncovered") - sum(shares[1:], shares[0]), F.lit(0)).cast("long").alias("unexplained"),
    )
