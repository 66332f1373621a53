"""What matching holds and reads for keys with many trades. All trades are made up for the test."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from sparklots.operators.lot_choices import _compare
from sparklots.operators.matching import OUTPUT_ROWS, _by_sale_price_sweep, sweep, sweep_input, sweep_to_next
from sparklots.operators.price_bands import split_heavy_keys
from sparklots.rules import DEFAULT_RULES
from sparklots.schemas import TRADES
from test_matching_properties import random_trades

LOTS = 40_000


def bytes_per_lot(sweep) -> float:
    """Memory that a sweep holds for each lot of one key after its first sale."""
    def batches():
        for start in range(0, LOTS, 4_000):
            yield batch(range(start, start + 4_000), True)
        yield batch([LOTS], False)

    def batch(numbers, is_buy):
        return pa.RecordBatch.from_pylist([
            {"account_id": 1, "code": "AAA", "is_buy": is_buy, "day": 10_000 + n // 10, "price_u": 900_000 - n,
             "contract_note": 5_000_000 + n, "quantity": 1_000 + n, "opening": 1_000 + n, "fee_u": 100_000 + n,
             "gst_u": None if n % 2 else 10_000 + n, "trade_id": 7_000_000 + n, "band": 0}
            for n in numbers
        ])

    list(sweep(iter([batch([0], True), batch([1], False)])))  # loads what is only loaded once
    tracemalloc.start()
    try:
        results = sweep(batches())
        for result in results:
            if result.num_rows:
                break
        return tracemalloc.get_traced_memory()[0] / LOTS
    finally:
        tracemalloc.stop()


def test_single_year_matcher_holds_lots_as_integers():
    assert bytes_per_lot(_by_sale_price_sweep) < 200


def test_lot_orders_share_their_lots():
    assert bytes_per_lot(lambda batches: _compare(batches, DEFAULT_RULES)) < 700


def test_rows_are_worked_out_once_for_busy_and_other_keys(spark):
    rows = sweep_input(spark.createDataFrame(random_trades(8, keys=20), TRADES))
    busy = spark.createDataFrame([(100, "C0")], "account_id bigint, code string")
    split, _ = split_heavy_keys(rows, busy, same_day=True, most=5)
    assert "ExistingRDD" not in split._jdf.queryExecution().executedPlan().toString()


def test_a_sale_of_very_many_lots_is_given_back_in_parts():
    lots = 3 * OUTPUT_ROWS
    rows = [
        {"account_id": 1, "code": "AAA", "is_buy": n < lots, "day": 10, "price_u": lots - n, "contract_note": n,
         "quantity": 1 if n < lots else lots, "opening": 1, "fee_u": 1, "gst_u": None, "trade_id": n, "band": 0}
        for n in range(lots + 1)
    ]
    sizes = [batch.num_rows for batch in _by_sale_price_sweep(iter([pa.RecordBatch.from_pylist(rows)]))]
    assert sum(sizes) == lots and max(sizes) <= OUTPUT_ROWS


def test_open_lots_carry_a_sweep_on(spark, tmp_path):
    rows = sweep_input(spark.createDataFrame(random_trades(9, keys=20), TRADES)).localCheckpoint()
    middle = rows.approxQuantile("day", [0.5], 0)[0]
    first, lots = sweep_to_next(rows.filter(rows.day <= middle), f"{tmp_path}/first")
    later = rows.filter(rows.day > middle)
    second, _ = sweep_to_next(later.unionByName(lots), f"{tmp_path}/second")
    assert 0 < lots.count() < rows.filter(rows.is_buy & (rows.day <= middle)).count()
    links = ["account_id", "sell_note", "buy_note", "quantity"]
    assert sorted(first.union(second).select(*links).collect()) == sorted(sweep(rows).select(*links).collect())
