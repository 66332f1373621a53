"""Losses, portfolios, restated years and other lot orders, against plain loops and worked examples.

All trades are made up for the tests.
"""

from __future__ import annotations

import calendar
import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from fixtures import trade_row
from helpers import assert_same_rows, spark_rows
from sparklots.operators.losses import carry_losses_forward
from test_matching_properties import brute_force

NOTE, DAY, SIDE, QUANTITY, PRICE = 11, 4, 5, 6, 7


def random_trades(seed, keys=60, years=4):
    """Few days and prices, so that ties are frequent and many lots are held for about a year."""
    rng = random.Random(seed)
    rows = []
    for k in range(keys):
        for _ in range(rng.randint(1, 25)):
            day = dt.date(rng.randint(2018, 2017 + years), rng.choice([1, 6, 7, 12]), rng.choice([1, 2, 30]))
            rows.append(trade_row(
                len(rows) + 1, 100 + k % 5, f"C{k % 12}", day.isoformat(), "Buy" if rng.random() < 0.6 else "Sell",
                rng.randint(0, 30), rng.choice(["1", "1.5", "2", "3", "4"]), note=rng.randrange(10**6) * 100 + k,
            ))
    return rows


def tax_year(day):
    return day.year + (day.month > 6)


def taxed(lot, sale):
    gain = sale[PRICE] - lot[PRICE]
    return gain / 2 if gain > 0 and (sale[DAY] - lot[DAY]).days >= 365 else gain


def dearest(lot, sale=None):
    return -lot[PRICE], -lot[DAY].toordinal(), -lot[NOTE]


def chosen(rows, order):
    """(account, tax year) -> shares matched and taxable gain when sales take lots by ``order``."""
    left = {r[NOTE]: r[QUANTITY] for r in rows}
    found = defaultdict(lambda: [0, Decimal(0)])
    for sale in sorted((r for r in rows if r[SIDE] == "Sell"), key=lambda r: (r[DAY], r[PRICE], r[NOTE])):
        lots = [r for r in rows if r[SIDE] == "Buy" and r[1:3] == sale[1:3] and r[DAY] <= sale[DAY] and left[r[NOTE]]]
        for lot in sorted(lots, key=lambda lot: order(lot, sale)):
            taken = min(left[lot[NOTE]], left[sale[NOTE]])
            if taken:
                left[lot[NOTE]] -= taken
                left[sale[NOTE]] -= taken
                total = found[sale[1], tax_year(sale[DAY])]
                total[0] += taken
                total[1] += taken * taxed(lot, sale)
    return found


def test_losses_are_carried_over_a_gap_of_years(spark):
    rows = [
        # account, tax year, days held, gain, taxable gain
        (1, 2015, 10, "-100", None), (1, 2015, 400, "30", None), (1, 2015, 10, "0", None),
        (1, 2019, 10, "20", None), (1, 2019, 365, "10", None), (1, 2020, 364, "15", None), (1, 2020, 500, "65", None),
        (1, 2021, 500, "8", None), (2, 2015, 500, "9", None), (2, 2016, 9, "-5", None),
    ]
    priced = spark.createDataFrame(
        [(*row[:3], Decimal(row[3])) for row in rows],
        "account_id long, tax_year int, days_held int, gain decimal(38,5)",
    )
    assert_same_rows(spark_rows(carry_losses_forward(priced)), [
        (1, 2015, 0, 30, -100, 0, 70, 0), (1, 2019, 20, 10, 0, 70, 40, 0),
        (1, 2020, 15, 65, 0, 40, 0, 20), (1, 2021, 0, 8, 0, 0, 0, 4),
        (2, 2015, 0, 9, 0, 0, 0, 4.5), (2, 2016, 0, 0, -5, 0, 5, 0),
    ])


def sold_singly(rows, as_of):
    """Losing shares sold one by one: (account, note) -> shares, loss and the gain left after them."""
    trades = [r for r in rows if r[QUANTITY] > 0 and r[DAY] <= as_of]
    by_note = {r[NOTE]: r for r in trades}
    left = {r[NOTE]: r[QUANTITY] for r in trades if r[SIDE] == "Buy"}
    gains = defaultdict(Decimal)
    for _, _, taken, buy, sale in brute_force([r for r in rows if r[DAY] <= as_of]):
        left[buy] -= taken
        if tax_year(by_note[sale][DAY]) == tax_year(as_of):
            gains[by_note[buy][1]] += taken * taxed(by_note[buy], by_note[sale])
    prices = {r[2]: r[PRICE] for r in sorted(trades, key=lambda r: (r[DAY], r[NOTE]))}
    lots = [by_note[note] for note, shares in left.items() for _ in range(shares)]
    lots.sort(key=lambda r: (prices[r[2]] - r[PRICE], r[2], -r[DAY].toordinal(), -r[NOTE]))
    found = {}
    for lot in lots:
        loss = lot[PRICE] - prices[lot[2]]
        if loss > 0 and gains[lot[1]] > 0:
            gains[lot[1]] -= loss
            shares, losses, _ = found.get((lot[1], lot[NOTE]), (0, 0, 0))
            found[lot[1], lot[NOTE]] = shares + 1, losses + loss, gains[lot[1]]
    return [(*key, *values) for key, values in found.items()]
