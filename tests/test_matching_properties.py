"""The HIFO sweep against a brute-force greedy loop on random trades.

Random keys use few dates and prices so that same-day trades, equal prices
and note tie-breaks are frequent. All trades are made up for the test.
"""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from fixtures import trade_row
from sparklots.operators.matching import match_lots, match_with_sales
from sparklots.operators.price_bands import heavy_keys
from sparklots.rules import DEFAULT_RULES, STRICT_RULES
from sparklots.schemas import TRADES


def random_trades(seed: int, keys: int = 150):
    rng = random.Random(seed)
    rows, trade_id = [], 1
    for k in range(keys):
        account, code = 100 + k % 7, f"C{k // 7}"
        for _ in range(rng.randint(1, 30)):
            side = "Buy" if rng.random() < 0.55 else "Sell"
            day = f"2020-{rng.randint(1, 3):02d}-{rng.randint(1, 5):02d}"
            price = rng.choice(["1", "1.5", "2", "2.5"])
            rows.append(trade_row(trade_id, account, code, day, side, rng.randint(0, 40), price,
                                  note=10_000 + trade_id))
            trade_id += 1
    return rows


def brute_force(rows, same_day=True):
    by_key = defaultdict(list)
    for r in rows:
        if r[5] in ("Buy", "Sell") and r[6] > 0:
            by_key[(r[1], r[2])].append(r)
    out = []
    for key, trades in by_key.items():
        remaining = {t[11]: t[6] for t in trades if t[5] == "Buy"}
        lots = sorted((t for t in trades if t[5] == "Buy"), key=lambda t: (t[7], t[4], t[11]), reverse=True)
        for sale in sorted((t for t in trades if t[5] == "Sell"), key=lambda t: (t[4], t[7], t[11])):
            need = sale[6]
            for lot in lots:
                if need == 0:
                    break
                eligible = lot[4] <= sale[4] if same_day else lot[4] < sale[4]
                if not eligible or lot[11] == sale[11] or remaining[lot[11]] == 0:
                    continue
                take = min(need, remaining[lot[11]])
                remaining[lot[11]] -= take
                need -= take
                out.append((key[0], key[1], take, lot[11], sale[11]))
    return sorted(out)


def run(spark, rows, rules=DEFAULT_RULES):
    df = spark.createDataFrame(rows, TRADES)
    got = match_lots(df, rules).select("account_id", "code", "quantity", "buy_note", "sell_note").collect()
    return sorted(tuple(r) for r in got)


@pytest.mark.parametrize("seed", [1, 2])
def test_sweep_equals_brute_force(spark, seed):
    rows = random_trades(seed)
    assert run(spark, rows) == brute_force(rows)


def test_strict_rule_equals_brute_force(spark):
    rows = random_trades(3)
    assert run(spark, rows, STRICT_RULES) == brute_force(rows, same_day=False)


def test_batches_partitions_and_row_order_change_nothing(spark):
    rows = random_trades(4)
    expected = brute_force(rows)
    shuffled = rows[:]
    random.Random(9).shuffle(shuffled)
    old_batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert run(spark, shuffled) == expected
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old_batch)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)


def test_no_lot_or_sale_over_allocated(spark):
    rows = random_trades(5)
    got = run(spark, rows)
    qty = {r[11]: r[6] for r in rows}
    used, filled = defaultdict(int), defaultdict(int)
    for _, _, q, buy, sell in got:
        used[buy] += q
        filled[sell] += q
    assert all(used[n] <= qty[n] for n in used)
    assert all(filled[n] <= qty[n] for n in filled)


def brute_force_by_sale_price(rows, first, last):
    """One year's sales, dearest first, against full lots: the plain loop."""
    by_key = defaultdict(list)
    for r in rows:
        if r[5] in ("Buy", "Sell") and r[6] > 0:
            by_key[(r[1], r[2])].append(r)
    out = []
    for key, trades in by_key.items():
        remaining = {t[11]: t[6] for t in trades if t[5] == "Buy"}
        lots = sorted((t for t in trades if t[5] == "Buy"), key=lambda t: (t[7], t[4], t[11]), reverse=True)
        year_sales = [t for t in trades if t[5] == "Sell" and first <= t[4] <= last]
        for sale in sorted(year_sales, key=lambda t: (t[7], t[4], t[11]), reverse=True):
            need = sale[6]
            for lot in lots:
                if need == 0:
                    break
                if lot[4] > sale[4] or lot[11] == sale[11] or remaining[lot[11]] == 0:
                    continue
                take = min(need, remaining[lot[11]])
                remaining[lot[11]] -= take
                need -= take
                out.append((key[0], key[1], take, lot[11], sale[11]))
    return sorted(out)


def test_single_year_matcher_equals_brute_force(spark):
    import datetime as dt

    from sparklots.operators.matching import match_lots_by_sale_price

    rows = random_trades(6)
    # The report window of 2020 runs from 30 June 2019 to 1 July 2020.
    df = spark.createDataFrame(rows, TRADES)
    got = match_lots_by_sale_price(df, 2020).select("account_id", "code", "quantity", "buy_note", "sell_note")
    expected = brute_force_by_sale_price(rows, dt.date(2019, 6, 30), dt.date(2020, 7, 1))
    assert sorted(tuple(r) for r in got.collect()) == expected
    # Moving the January trades to 1-5 July puts some sales past the window's end.
    shifted = [r[:4] + (r[4].replace(month=7 if r[4].month == 1 else r[4].month),) + r[5:] for r in rows]
    df = spark.createDataFrame(shifted, TRADES)
    got = match_lots_by_sale_price(df, 2020).select("account_id", "code", "quantity", "buy_note", "sell_note")
    expected = brute_force_by_sale_price(shifted, dt.date(2019, 6, 30), dt.date(2020, 7, 1))
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_single_year_matcher_with_lots_bought_before_the_window(spark):
    import datetime as dt

    from sparklots.operators.matching import match_lots_by_sale_price

    rows = random_trades(7)
    # Half the trades move to early 2019, before the 2020 window opens: their
    # buys are old lots of which only a prefix can be used, their sales are ignored.
    moved = [r[:4] + (r[4].replace(year=2019),) + r[5:] if i % 2 else r for i, r in enumerate(rows)]
    df = spark.createDataFrame(moved, TRADES)
    got = match_lots_by_sale_price(df, 2020).select("account_id", "code", "quantity", "buy_note", "sell_note")
    expected = brute_force_by_sale_price(moved, dt.date(2019, 6, 30), dt.date(2020, 7, 1))
    assert sorted(tuple(r) for r in got.collect()) == expected


@pytest.mark.parametrize("most_trades", [3, 1000])
def test_single_year_matcher_in_bands_equals_brute_force(spark, most_trades):
    import datetime as dt

    from sparklots.operators.matching import match_lots_by_sale_price

    rows = random_trades(8, keys=40)
    moved = [r[:4] + (r[4].replace(year=2019),) + r[5:] if i % 3 == 0 else r for i, r in enumerate(rows)]
    df = spark.createDataFrame(moved, TRADES)
    keys = df.groupBy("account_id", "code").count().filter("count > 26").select("account_id", "code")
    assert 1 < keys.count() < 20
    got = match_lots_by_sale_price(df, 2020, heavy=keys, most_trades=most_trades)
    got = got.select("account_id", "code", "quantity", "buy_note", "sell_note")
    expected = brute_force_by_sale_price(moved, dt.date(2019, 6, 30), dt.date(2020, 7, 1))
    assert sorted(tuple(r) for r in got.collect()) == expected


def summaries(df):
    """Allocations and sale summaries of a sweep, without their order."""
    return sorted((tuple(row) for row in df.collect()), key=str)


@pytest.mark.parametrize("rules", [DEFAULT_RULES, STRICT_RULES])
@pytest.mark.parametrize("most_trades", [1, 4, 1000])
def test_heavy_keys_in_bands_equal_one_sweep(spark, rules, most_trades):
    rows = random_trades(11, keys=60)
    df = spark.createDataFrame(rows, TRADES)
    keys = df.groupBy("account_id", "code").count().filter("count > 12").select("account_id", "code")
    banded = match_with_sales(df, rules, heavy=keys, most_trades=most_trades)
    assert summaries(banded) == summaries(match_with_sales(df, rules))
    found = banded.filter("row_kind = 0").select("account_id", "code", "quantity", "buy_note", "sell_note")
    assert sorted(map(tuple, found.collect())) == brute_force(rows, rules.same_day)


def test_heavy_keys_are_those_with_too_many_trades(spark):
    rows = [trade_row(i, i % 3 % 2, "AAA", "2020-01-01", "Buy", 1, "1") for i in range(9)]
    df = spark.createDataFrame(rows, TRADES)
    assert heavy_keys(df, 9) is None and heavy_keys(df, 6) is None
    assert [tuple(r) for r in heavy_keys(df, 5).collect()] == [(0, "AAA")]
