"""Capital losses carried into later tax years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparklots.rules import DEFAULT_RULES, Rules


def carry_losses_forward(priced: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each account's gains and losses by tax year, with earlier losses set against the gains.

    What a year leaves over depends on the year before: the loss brought forward
    less the year's net gain, and never below 0. That is a running sum of net
    losses less the lowest it has been, so no year has to wait for another.
    Losses reduce gains on shares held short first, then those on shares held
    long, before the discount.
    """
    zero = F.lit(0).cast("decimal(38,5)")
    held_long = F.col("days_held") >= rules.long_term_days

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("gain"))), zero).cast("decimal(38,5)")

    years = priced.groupBy("account_id", "tax_year").agg(
        total((F.col("gain") > 0) & ~held_long).alias("short_term_gain"),
        total((F.col("gain") > 0) & held_long).alias("long_term_gain"),
        total(F.col("gain") < 0).alias("losses"),
    )
    # One row per tax year: an account's window stays small however much it trades.
    in_order = Window.partitionBy("account_id").orderBy("tax_year")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    net_loss = -(F.col("short_term_gain") + F.col("long_term_gain") + F.col("losses"))
    years = (
        years.withColumn("_sum", F.sum(net_loss.cast("decimal(38,5)")).over(so_far).cast("decimal(38,5)"))
        .withColumn("_lowest", F.least(F.min("_sum").over(so_far), zero))
        .withColumn("loss_carried_forward", (F.col("_sum") - F.col("_lowest")).cast("decimal(38,5)"))
        .withColumn("loss_brought_forward", F.coalesce(F.lag("loss_carried_forward").over(in_order), zero))
    )
    offset = F.col("loss_brought_forward") - F.col("losses")
    short_rest = F.greatest(F.col("short_term_gain") - offset, zero)
    long_rest = F.greatest(F.col("long_term_gain") - F.greatest(offset - F.col("short_term_gain"), zero), zero)
    factor = F.lit(rules.long_term_factor).cast("decimal(10,6)")
    taxable = short_rest.cast("decimal(38,6)") + (long_rest.cast("decimal(27,5)") * factor).cast("decimal(38,6)")
    return years.select(
        "account_id", "tax_year", "short_term_gain", "long_term_gain", "losses",
        "loss_brought_forward", "loss_carried_forward", taxable.cast("decimal(38,6)").alias("taxable_gain"),
    )
