"""Money expressions with exact decimal arithmetic.

Prices are ``decimal(16,5)`` and fees ``decimal(16,4)``. The lot matcher
exchanges them with Python as unscaled integers (a price times 10^5, a fee
times 10^4), so no binary float ever touches money.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparklots.rules import DEFAULT_RULES, Rules

PRICE_SCALE = 5
FEE_SCALE = 4


def to_unscaled(value: Column, scale: int) -> Column:
    """A decimal as a ``bigint`` count of 10^-scale units (exact)."""
    return (value * F.lit(10**scale)).cast("long")


def from_unscaled(units: Column, precision: int, scale: int) -> Column:
    """Inverse of :func:`to_unscaled`, typed ``decimal(precision, scale)``."""
    return (units.cast(f"decimal({precision},0)") / F.lit(10**scale)).cast(
        f"decimal({precision},{scale})"
    )


def fee_of(brokerage: Column, gst: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """The expense a trade carries: brokerage plus GST (NULL as 0) by default.

    The brokerage already includes GST, so adding it again double counts;
    ``add_gst=False`` counts the brokerage alone.
    """
    if rules.add_gst:
        return brokerage + F.coalesce(gst, F.lit(Decimal("0")).cast("decimal(16,4)"))
    return brokerage


def fee_share(quantity: Column, lot_quantity: Column, lot_fee: Column) -> Column:
    """``quantity`` shares' part of a lot's fee, rounded half up to 6 places.

    Spark's decimal division rounds half up at the result scale, which for
    these operand types is 6.
    """
    numerator = quantity.cast("decimal(20,0)") * lot_fee.cast("decimal(17,4)")
    return F.try_divide(numerator, lot_quantity.cast("decimal(20,0)")).cast("decimal(38,6)")


def taxable(gain: Column, sell_price: Column, buy_price: Column, days_held: Column,
            rules: Rules = DEFAULT_RULES) -> Column:
    """Taxable gain of one lot line: discounted when held long, NULL at equal prices.

    The discount applies per line, before gains and losses are netted.
    """
    long_factor = F.lit(rules.long_term_factor).cast("decimal(10,6)")
    return (
        F.when((sell_price > buy_price) & (days_held >= rules.long_term_days),
               gain * long_factor)
        .when(sell_price > buy_price, gain)
        .when(sell_price < buy_price, gain)
    ).cast("decimal(38,6)")
