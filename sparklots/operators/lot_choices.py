"""What the yearly taxable gain would be if sales chose their lots in another order.

Three orders are followed side by side in one pass over each key's trades, each
with lots of its own: the dearest lot first, the oldest first, and the one that is
taxed least for the sale at hand. The last order changes from sale to sale, as a
lot is taxed less once it has been held long. Among lots held long, and among the
others, the dearest is always taxed least. So two heaps are enough: lots move
from one to the other as they age, and a sale takes the better of their tops.
"""

from __future__ import annotations

import datetime as dt
import heapq
from collections import deque
from collections.abc import Iterator
from decimal import Context, Decimal
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklots.functions.money import PRICE_SCALE
from sparklots.operators.matching import in_visiting_order, sweep_input
from sparklots.rules import DEFAULT_RULES, Rules

ORDERS = ("dearest_first", "oldest_first", "least_taxed_first")

_OUTPUT = pa.schema([
    ("account_id", pa.int64()), ("tax_year", pa.int32()), ("matched", pa.int64()),
    *[(name, pa.decimal128(38, 6)) for name in ORDERS],
])
_OUTPUT_DDL = "account_id bigint, tax_year int, matched bigint, " + ", ".join(f"{n} decimal(38,6)" for n in ORDERS)


@cache
def _tax_year(day: int) -> int:
    date = dt.date(1970, 1, 1) + dt.timedelta(days=day)
    return date.year + (date.month > 6)


class _Lot:
    """A lot with the shares it has left under each order; one object serves all orders."""

    __slots__ = ("day", "left", "long", "price")

    def __init__(self, day: int, price: int, quantity: int):
        self.day, self.price, self.left, self.long = day, price, [quantity] * len(ORDERS), False


class _Heap:
    """Open lots by an order that does not change."""

    def __init__(self, number: int):
        self.number, self.lots = number, []

    def add(self, entry: tuple) -> None:
        heapq.heappush(self.lots, entry)

    def first(self, day: int, price: int) -> _Lot | None:
        while self.lots and not self.lots[0][-1].left[self.number]:
            heapq.heappop(self.lots)
        return self.lots[0][-1] if self.lots else None


class _LeastTaxed:
    """Open lots by what a share is taxed in the sale at hand, equal ones dearest first."""

    def __init__(self, number: int, taxed, long_days: int):
        self.number, self.taxed, self.long_days = number, taxed, long_days
        self.young, self.old, self.waiting = [], [], deque()

    def add(self, entry: tuple) -> None:
        heapq.heappush(self.young, entry)
        self.waiting.append(entry)

    def first(self, day: int, price: int) -> _Lot | None:
        while self.waiting and day - self.waiting[0][-1].day >= self.long_days:
            entry = self.waiting.popleft()
            entry[-1].long = True
            if entry[-1].left[self.number]:
                heapq.heappush(self.old, entry)
        while self.young and (self.young[0][-1].long or not self.young[0][-1].left[self.number]):
            heapq.heappop(self.young)
        while self.old and not self.old[0][-1].left[self.number]:
            heapq.heappop(self.old)
        tops = [heap[0] for heap in (self.young, self.old) if heap]
        best = min(tops, key=lambda entry: (self.taxed(entry[-1], day, price), entry[:-1]), default=None)
        return best and best[-1]


def _compare(batches: Iterator[pa.RecordBatch], rules: Rules) -> Iterator[pa.RecordBatch]:
    """One row per key and tax year with matched shares; rows arrive in visiting order."""
    part, whole = rules.long_term_factor.as_integer_ratio()

    def taxed(lot: _Lot, day: int, price: int) -> int:
        """The taxable gain of a share, in ``whole`` times as many units as prices have."""
        gain = price - lot.price
        return gain * (part if gain > 0 and day - lot.day >= rules.long_term_days else whole)

    exact = Context(prec=38)
    unit, places = exact.divide(Decimal(1).scaleb(-PRICE_SCALE), whole), Decimal("0.000001")

    def row() -> tuple:
        return key[0], year, matched, *[exact.quantize(exact.multiply(total, unit), places) for total in totals]

    key = year = None
    matched, totals, orders = 0, [0, 0, 0], []
    for batch in batches:
        rows = []
        names = ("account_id", "code", "is_buy", "day", "price_u", "contract_note", "quantity")
        for account, code, is_buy, day, price, note, quantity in zip(
            *[batch.column(name).to_pylist() for name in names], strict=True
        ):
            if (account, code) != key or (not is_buy and _tax_year(day) != year):
                if matched:
                    rows.append(row())
                matched, totals = 0, [0, 0, 0]
                year = _tax_year(day)
            if (account, code) != key:
                key = account, code
                orders = [_Heap(0), _Heap(1), _LeastTaxed(2, taxed, rules.long_term_days)]
            if is_buy:
                lot = _Lot(day, price, quantity)
                dearest = (-price, -day, -note, lot)
                for order, entry in zip(orders, (dearest, (day, note, lot), dearest), strict=True):
                    order.add(entry)
                continue
            for number, order in enumerate(orders):
                need = quantity
                while need and (lot := order.first(day, price)):
                    taken = min(need, lot.left[number])
                    lot.left[number] -= taken
                    need -= taken
                    totals[number] += taken * taxed(lot, day, price)
            matched += quantity - need  # the same for every order: each takes all it can get
        yield pa.RecordBatch.from_pylist([dict(zip(_OUTPUT.names, r, strict=True)) for r in rows], _OUTPUT)
    if matched:
        yield pa.RecordBatch.from_pylist([dict(zip(_OUTPUT.names, row(), strict=True))], _OUTPUT)


def compare_lot_choices(current: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per account and tax year, the shares matched and the taxable gain under each order."""
    ordered = in_visiting_order(sweep_input(current), rules)
    by_key = ordered.mapInArrow(lambda batches: _compare(batches, rules), _OUTPUT_DDL)
    return by_key.groupBy("account_id", "tax_year").agg(
        F.sum("matched").cast("long").alias("matched"),
        *[F.sum(name).cast("decimal(38,6)").alias(name) for name in ORDERS],
    )
