"""The security and account dimensions.

Codes and names compare exactly, case and spaces included: the store keeps
what the broker printed, and a data team can see every spelling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklots.schemas import ACCOUNT_COLUMNS, SECURITY_COLUMNS

# Placeholder listing values of a code registered from trades alone.
PLACEHOLDER_LISTING_DATE = "1980-01-01"
PLACEHOLDER_INDUSTRY = "Unknown"
PLACEHOLDER_MARKET_CAP = 0
PLACEHOLDER_SOURCE = "ByUser"


def new_securities(trades: DataFrame, securities: DataFrame, load_date) -> DataFrame:
    """Codes that trades use but the listing lacks, with the first company name seen.

    ``min_by`` over a struct ordering key picks the earliest named row per code
    in a single aggregation with map-side partial results.
    """
    unlisted = trades.join(securities.select("code"), ["code"], "left_anti")
    first_named = F.when(F.col("company").isNotNull(), F.struct("trade_date", "contract_note", "trade_id"))
    return unlisted.groupBy("code").agg(F.min_by("company", first_named).alias("company")).select(
        "code",
        "company",
        F.lit(PLACEHOLDER_LISTING_DATE).cast("date").alias("listing_date"),
        F.lit(PLACEHOLDER_INDUSTRY).alias("industry_group"),
        F.lit(PLACEHOLDER_MARKET_CAP).cast("long").alias("market_cap"),
        F.lit(load_date).cast("date").alias("load_date"),
        F.lit(PLACEHOLDER_SOURCE).alias("source_file"),
    )


def security_dimension(trades: DataFrame, securities: DataFrame, load_date) -> DataFrame:
    """The listing as read, plus registered rows for unlisted codes; one row per code."""
    listed = securities.select(*SECURITY_COLUMNS)
    return listed.unionByName(new_securities(trades, securities, load_date))


def new_account_holders(accounts: DataFrame, *owners: DataFrame) -> DataFrame:
    """Placeholder holders for account ids that own rows but have no holder row."""
    ids = reduce(DataFrame.unionByName, [o.select("account_id") for o in owners])
    unknown = ids.filter(F.col("account_id").isNotNull()).distinct().join(
        accounts.select("account_id"), ["account_id"], "left_anti"
    )
    return unknown.select(
        "account_id",
        *[F.lit(None).cast("date" if c == "dob" else "string").alias(c) for c in ACCOUNT_COLUMNS[1:]],
    )


def name_history(trades: DataFrame, securities: DataFrame) -> DataFrame:
    """Every company name each code carried in trades, and whether the listing uses it."""
    names = trades.filter(F.col("company").isNotNull()).groupBy("code", "company").agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    listed = securities.select("code", "company", F.lit(True).alias("listed")).distinct()
    return names.join(listed, ["code", "company"], "left").select(
        "code", "company", "row_count", "first_date", "last_date",
        F.coalesce("listed", F.lit(False)).alias("listed"),
    )
