"""Pricing of allocations: holding period, cost, gain, fees and taxable gain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklots.functions.money import fee_of, fee_share, taxable
from sparklots.rules import DEFAULT_RULES, Rules

PRICED_COLUMNS = [
    "account_id", "code", "sell_note", "buy_note", "quantity", "sell_date", "buy_date",
    "sell_price", "buy_price", "days_held", "cost", "gain", "expenses", "taxable_gain",
    "tax_year",
]


def price_allocations(details: DataFrame, rules: Rules = DEFAULT_RULES,
                      keep_ids: bool = False) -> DataFrame:
    """Price allocations that carry their lot's date, price, quantity and fees.

    ``details`` has the columns of ``matching.DETAIL_COLUMNS``. Every value is
    a column expression over one row, so the step is a narrow projection.
    """
    days_held = F.datediff("sell_date", "buy_date").cast("int")
    gain = (F.col("quantity").cast("decimal(20,0)") * (F.col("sell_price") - F.col("buy_price"))).cast(
        "decimal(38,5)"
    )
    lot_fee = fee_of(F.col("buy_brokerage"), F.col("buy_gst"), rules)
    return (
        details.withColumn("days_held", days_held)
        .withColumn("cost", (F.col("quantity").cast("decimal(20,0)") * F.col("buy_price")).cast("decimal(38,5)"))
        .withColumn("gain", gain)
        .withColumn("expenses", fee_share(F.col("quantity"), F.col("buy_quantity"), lot_fee))
        .withColumn(
            "taxable_gain",
            taxable(F.col("gain"), F.col("sell_price"), F.col("buy_price"), F.col("days_held"), rules),
        )
        .select(*PRICED_COLUMNS, *(["sell_trade_id", "buy_trade_id"] if keep_ids else []))
    )


def lot_details_from_links(links: DataFrame, current_buys: DataFrame) -> DataFrame:
    """Attach each link's purchase (same account and buy note) to stored links.

    Used where links come from a stored ledger rather than the matcher: an
    inner equi-join on ``(account_id, buy_note)``, so links without a current
    purchase are dropped.
    """
    lots = current_buys.select(
        "account_id",
        F.col("contract_note").alias("buy_note"),
        F.col("trade_date").alias("buy_date"),
        F.col("unit_price").alias("buy_price"),
        F.col("quantity").alias("buy_quantity"),
        F.col("brokerage_incl_gst").alias("buy_brokerage"),
        F.col("gst").alias("buy_gst"),
    )
    return links.join(lots, ["account_id", "buy_note"], "inner")
