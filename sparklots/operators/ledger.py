"""The stored lot ledger: cleaning, consumption per lot and opening remainders.

Earlier yearly runs appended links to the ledger. Some wrote a row twice and
some matched a sale again under a later run, so before the ledger is trusted:

* rows equal in ``(account_id, sell_note, buy_note, run_id)`` count once;
* a sale linked under several runs keeps only the rows of its smallest run.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparklots.operators.current import buys


def clean_ledger(ledger: DataFrame) -> DataFrame:
    """The ledger with copies and re-matched sales removed.

    The ledger is shuffled once, by sale: its first run is found and its copies
    are dropped where its rows have come together. Rows of later runs that meet
    before the shuffle are not sent. Rows without account, sale or run are left out.
    """
    by_run = Window.partitionBy("account_id", "sell_note").orderBy("run_id")
    return (
        ledger.dropna(subset=["account_id", "sell_note", "run_id"])
        .withColumn("_rank", F.rank().over(by_run))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
        .dropDuplicates(["account_id", "sell_note", "buy_note", "run_id"])
    )


def with_ledger_use(trades: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Trades with what the cleaned ledger knows of their notes.

    ``ledger_used`` is the quantity taken from the note as a purchase, and
    ``ledger_linked`` is true for a note linked as a sale; both are null otherwise.
    """
    def note(name: str, used: Column, linked: Column) -> Column:
        return F.struct(F.col(name).alias("contract_note"), used.alias("used"), linked.alias("linked"))

    bought = note("buy_note", F.col("quantity"), F.lit(None).cast("boolean"))
    sold = note("sell_note", F.lit(None).cast("long"), F.lit(True))
    known = (
        cleaned.select("account_id", F.inline(F.array(bought, sold)))
        .groupBy("account_id", "contract_note")
        .agg(F.sum("used").alias("ledger_used"), F.max("linked").alias("ledger_linked"))
    )
    return trades.join(known, ["account_id", "contract_note"], "left")


def consumed_per_lot(ledger: DataFrame) -> DataFrame:
    """Quantity every purchase lot gave to the ledger's sales, as stored."""
    return ledger.groupBy("account_id", "code", "buy_note").agg(
        F.sum("quantity").cast("long").alias("consumed"),
        F.countDistinct("sell_note").cast("long").alias("sales"),
        F.max("sell_date").alias("last_sell_date"),
    )


def opening_remainders(current: DataFrame, cleaned: DataFrame) -> DataFrame:
    """``(account_id, buy_note, opening)``: each buy less its cleaned ledger use, at least 0."""
    used = cleaned.groupBy("account_id", "buy_note").agg(F.sum("quantity").alias("_used"))
    lots = buys(current).select("account_id", F.col("contract_note").alias("buy_note"), "quantity")
    return lots.join(used, ["account_id", "buy_note"], "inner").select(
        "account_id",
        "buy_note",
        F.greatest(F.col("quantity") - F.col("_used"), F.lit(0)).cast("long").alias("opening"),
    )


def link_changes(ledger: DataFrame, allocations: DataFrame, current: DataFrame) -> DataFrame:
    """Links whose shares in ``ledger`` differ from those in ``allocations``, the correct ones.

    stored sums all ledger rows of a link, repeated ones included. taxable_change
    is what the correction adds to the taxable gain; it is null unless the link
    joins a current sale and a current purchase.
    """
    link = ["account_id", "sell_note", "buy_note"]
    both = (
        ledger.select(*link, "code", "tax_year", "quantity", F.lit(False).alias("right"))
        .unionByName(allocations.select(*link, "code", "tax_year", "quantity", F.lit(True).alias("right")))
    )

    def shares(right: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("right") == right, F.col("quantity"))), F.lit(0)).cast("long")

    def of_link(name: str) -> Column:
        return F.coalesce(F.min(F.when(F.col("right"), F.col(name))), F.min(name)).alias(name)

    changed = both.groupBy(*link).agg(
        of_link("code"), of_link("tax_year"), shares(False).alias("stored"), shares(True).alias("correct")
    ).filter("stored != correct")

    def notes(side: str, name: str) -> DataFrame:
        return current.filter(F.col("side") == side).select(
            "account_id", F.col("contract_note").alias(f"{name}_note"),
            F.col("trade_date").alias(f"{name}_date"), F.col("unit_price").alias(f"{name}_price"),
        )

    gain = F.col("sell_price") - F.col("buy_price")
    halved = (gain > 0) & (F.datediff("sell_date", "buy_date") >= 365)
    taxed = F.when(halved, gain * F.lit(Decimal("0.5"))).otherwise(gain).cast("decimal(18,6)")
    return (
        changed.join(notes("Sell", "sell"), ["account_id", "sell_note"], "left")
        .join(notes("Buy", "buy"), ["account_id", "buy_note"], "left")
        .select(
            *link, "code", "tax_year", "stored", "correct",
            ((F.col("correct") - F.col("stored")).cast("decimal(19,0)") * taxed).cast("decimal(38,6)").alias("taxable_change"),
        )
    )
