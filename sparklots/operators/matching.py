"""Highest-in, first-out (HIFO) lot matching.

For every key ``(account_id, code)`` independently, sales are visited in date
order (then price, then note, ascending). Each sale draws on the key's
purchases dated on or before it, dearest first (price, date and note all
descending), taking ``min(remainder, unmet quantity)`` from each lot until the
sale is filled. Shares left unfilled get no allocation and are never covered
by later purchases.

Matching is sequential within a key and independent between keys, so the plan
is one hash exchange on the key, a sort within each partition and a single
streaming sweep with ``mapInArrow``:

* the sweep keeps a heap of the current key's *open* lots only, and keeps it
  across Arrow batches, since a key can span several batches;
* money crosses into Python as unscaled integers and all arithmetic on it
  stays in Spark;
* each allocation carries its lot's date, price, quantity and fees, so pricing
  needs no join back to the purchases;
* a key with very many trades is cut into bands of lots by price, which are
  matched in tasks of their own (see ``price_bands``).

``match_lots_by_sale_price`` is the single-year variant that visits a year's
sales dearest first; it holds one key's lots, or one band of them, and finds the
best eligible lot of each sale with a segment tree.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparklots.functions.dates import report_window, tax_year
from sparklots.functions.money import FEE_SCALE, PRICE_SCALE, from_unscaled, to_unscaled
from sparklots.operators.current import BUY, SELL
from sparklots.operators.price_bands import MOST_TRADES, lots_by_band, split_heavy_keys
from sparklots.rules import DEFAULT_RULES, Rules
from sparklots.session import run_dir

KEY = ["account_id", "code"]

_SWEEP_INPUT = [
    "account_id", "code", "is_buy", "day", "price_u", "contract_note",
    "quantity", "opening", "fee_u", "gst_u", "trade_id", "band",
]

_SWEEP_OUTPUT = pa.schema([
    ("account_id", pa.int64()),
    ("code", pa.string()),
    ("quantity", pa.int64()),
    ("buy_note", pa.int64()),
    ("sell_note", pa.int64()),
    ("sell_day", pa.int32()),
    ("sell_price_u", pa.int64()),
    ("buy_day", pa.int32()),
    ("buy_price_u", pa.int64()),
    ("buy_quantity", pa.int64()),
    ("buy_fee_u", pa.int64()),
    ("buy_gst_u", pa.int64()),
    ("sell_trade_id", pa.int64()),
    ("buy_trade_id", pa.int64()),
    ("row_kind", pa.int8()),
    ("matched", pa.int64()),
    ("sale_fee_u", pa.int64()),
    ("sale_gst_u", pa.int64()),
])
_SWEEP_DDL = (
    "account_id bigint, code string, quantity bigint, buy_note bigint, sell_note bigint, "
    "sell_day int, sell_price_u bigint, buy_day int, buy_price_u bigint, buy_quantity bigint, "
    "buy_fee_u bigint, buy_gst_u bigint, sell_trade_id bigint, buy_trade_id bigint, "
    "row_kind tinyint, matched bigint, sale_fee_u bigint, sale_gst_u bigint"
)

# Kinds of sweep output rows: a (sale, lot) allocation, one summary row per sale, or a lot left open.
LOT_ROW, SALE_ROW, OPEN_ROW = 0, 1, 2
#: Rows that the single-year sweep gives back at once; a few sales can draw on very many lots.
OUTPUT_ROWS = 10_000

DETAIL_COLUMNS = [
    "account_id", "code", "quantity", "buy_note", "sell_note", "sell_date", "sell_price",
    "tax_year", "buy_date", "buy_price", "buy_quantity", "buy_brokerage", "buy_gst",
    "sell_trade_id", "buy_trade_id",
]

SALE_COLUMNS = [
    "account_id", "code", "sell_note", "sell_date", "sell_price", "tax_year", "quantity", "matched",
    "sale_brokerage", "sale_gst", "sell_trade_id",
]


def sweep_input(trades: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """Narrow, integer-typed rows for the sweep: buys with shares, and every sale.

    A sale of no shares allocates nothing but still counts as a sale.

    ``opening`` optionally gives ``(account_id, buy_note, opening)`` remainders of
    lots that earlier runs already drew on; other buys open with their quantity.
    ``trades`` can also bring them in a column ``opening`` of their own.
    """
    has_shares = (F.col("quantity") > 0) | ((F.col("side") == SELL) & (F.col("quantity") == 0))
    rows = trades.filter(F.col("side").isin(BUY, SELL) & has_shares).select(
        "account_id",
        "code",
        (F.col("side") == BUY).alias("is_buy"),
        F.unix_date("trade_date").alias("day"),
        to_unscaled(F.col("unit_price"), PRICE_SCALE).alias("price_u"),
        "contract_note",
        "quantity",
        to_unscaled(F.col("brokerage_incl_gst"), FEE_SCALE).alias("fee_u"),
        to_unscaled(F.col("gst"), FEE_SCALE).alias("gst_u"),
        "trade_id",
        F.lit(0).alias("band"),
        F.col("opening" if "opening" in trades.columns else "quantity").alias("opening"),
    )
    if opening is not None:
        remainders = opening.select(
            "account_id", F.col("buy_note").alias("contract_note"), F.col("opening").alias("_opening")
        )
        rows = (
            rows.join(remainders, ["account_id", "contract_note"], "left")
            .withColumn(
                "opening",
                F.when(F.col("is_buy"), F.coalesce("_opening", "quantity")).otherwise(F.col("quantity")),
            )
            .drop("_opening")
        )
    return rows.select(*_SWEEP_INPUT)


def _add_open_lots(out: dict[str, list], key: tuple, heap: list[list]) -> None:
    """One output row for each lot in ``heap``, with the shares it has left."""
    for minus_price, minus_day, minus_note, left, quantity, fee, gst, trade_id in heap:
        row = {
            "account_id": key[0], "code": key[1], "quantity": left, "buy_note": -minus_note, "buy_day": -minus_day,
            "buy_price_u": -minus_price, "buy_quantity": quantity, "buy_fee_u": fee, "buy_gst_u": gst,
            "buy_trade_id": trade_id, "row_kind": OPEN_ROW,
        }
        for name, values in out.items():
            values.append(row.get(name))


def _hifo_sweep(batches: Iterator[pa.RecordBatch], emit_sales: bool = False,
                emit_open: bool = False) -> Iterator[pa.RecordBatch]:
    """Sweep rows sorted by key, day, side rank, price and note; emit allocations.

    With ``emit_sales`` each sale also yields one summary row (its quantity, the
    shares matched and its fees), so reports need not read the trades again.
    Keys cut into bands have a band above 0 and no summary rows here. With
    ``emit_open`` each lot that has shares left in the end yields a row too.
    """
    key = None
    heap: list[list] = []
    for batch in batches:
        acct = batch.column("account_id").to_pylist()
        code = batch.column("code").to_pylist()
        is_buy = batch.column("is_buy").to_pylist()
        day = batch.column("day").to_pylist()
        price = batch.column("price_u").to_pylist()
        note = batch.column("contract_note").to_pylist()
        qty = batch.column("quantity").to_pylist()
        opening = batch.column("opening").to_pylist()
        fee = batch.column("fee_u").to_pylist()
        gst = batch.column("gst_u").to_pylist()
        tid = batch.column("trade_id").to_pylist()
        band = batch.column("band").to_pylist()
        out = {name: [] for name in _SWEEP_OUTPUT.names}
        for i in range(batch.num_rows):
            k = (acct[i], code[i], band[i])
            if k != key:
                if emit_open:
                    _add_open_lots(out, key, heap)
                key = k
                heap = []
            if is_buy[i]:
                if opening[i] > 0:
                    # Heap order is the lot priority: price, date, note, all descending.
                    heapq.heappush(heap, [-price[i], -day[i], -note[i], opening[i],
                                          qty[i], fee[i], gst[i], tid[i]])
                continue
            need = qty[i]
            skipped = []
            while need > 0 and heap:
                lot = heap[0]
                if -lot[2] == note[i]:
                    skipped.append(heapq.heappop(heap))
                    continue
                take = lot[3] if lot[3] < need else need
                out["account_id"].append(acct[i])
                out["code"].append(code[i])
                out["quantity"].append(take)
                out["buy_note"].append(-lot[2])
                out["sell_note"].append(note[i])
                out["sell_day"].append(day[i])
                out["sell_price_u"].append(price[i])
                out["buy_day"].append(-lot[1])
                out["buy_price_u"].append(-lot[0])
                out["buy_quantity"].append(lot[4])
                out["buy_fee_u"].append(lot[5])
                out["buy_gst_u"].append(lot[6])
                out["sell_trade_id"].append(tid[i])
                out["buy_trade_id"].append(lot[7])
                out["row_kind"].append(LOT_ROW)
                out["matched"].append(None)
                out["sale_fee_u"].append(None)
                out["sale_gst_u"].append(None)
                need -= take
                lot[3] -= take
                if lot[3] == 0:
                    heapq.heappop(heap)
            for lot in skipped:
                heapq.heappush(heap, lot)
            if emit_sales and not band[i]:
                for name, value in (
                    ("account_id", acct[i]), ("code", code[i]), ("quantity", qty[i]), ("buy_note", None),
                    ("sell_note", note[i]), ("sell_day", day[i]), ("sell_price_u", price[i]),
                    ("buy_day", None), ("buy_price_u", None), ("buy_quantity", None), ("buy_fee_u", None),
                    ("buy_gst_u", None), ("sell_trade_id", tid[i]), ("buy_trade_id", None),
                    ("row_kind", SALE_ROW), ("matched", qty[i] - need), ("sale_fee_u", fee[i]),
                    ("sale_gst_u", gst[i]),
                ):
                    out[name].append(value)
        if out["quantity"]:
            yield pa.RecordBatch.from_pydict(out, schema=_SWEEP_OUTPUT)
    if emit_open and heap:
        out = {name: [] for name in _SWEEP_OUTPUT.names}
        _add_open_lots(out, key, heap)
        yield pa.RecordBatch.from_pydict(out, schema=_SWEEP_OUTPUT)


def _from_sweep(raw: DataFrame) -> DataFrame:
    """Typed allocation details from the integer columns of a sweep."""
    sell_date = F.date_from_unix_date("sell_day")
    return raw.select(
        "account_id",
        "code",
        "quantity",
        "buy_note",
        "sell_note",
        sell_date.alias("sell_date"),
        from_unscaled(F.col("sell_price_u"), 16, PRICE_SCALE).alias("sell_price"),
        tax_year(sell_date).alias("tax_year"),
        F.date_from_unix_date("buy_day").alias("buy_date"),
        from_unscaled(F.col("buy_price_u"), 16, PRICE_SCALE).alias("buy_price"),
        "buy_quantity",
        from_unscaled(F.col("buy_fee_u"), 16, FEE_SCALE).alias("buy_brokerage"),
        from_unscaled(F.col("buy_gst_u"), 16, FEE_SCALE).alias("buy_gst"),
        "sell_trade_id",
        "buy_trade_id",
        F.col("row_kind").cast("int").alias("row_kind"),
        "matched",
        from_unscaled(F.col("sale_fee_u"), 16, FEE_SCALE).alias("sale_brokerage"),
        from_unscaled(F.col("sale_gst_u"), 16, FEE_SCALE).alias("sale_gst"),
    )


def in_visiting_order(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Prepared rows with each key in one partition, in the order in which a sweep visits them."""
    # On one day, buys come before sales when a same-day purchase may supply a sale.
    side_rank = F.when(F.col("is_buy"), 0 if rules.same_day else 1).otherwise(
        1 if rules.same_day else 0
    )
    return (
        rows.repartition(*KEY, "band")
        .withColumn("side_rank", side_rank)
        .sortWithinPartitions(*KEY, "band", "day", "side_rank", "price_u", "contract_note")
        .select(*_SWEEP_INPUT)
    )


def sweep(rows: DataFrame, rules: Rules = DEFAULT_RULES, emit_sales: bool = False,
          heavy: DataFrame | None = None, most_trades: int = MOST_TRADES) -> DataFrame:
    """Run the HIFO sweep over prepared rows (see :func:`sweep_input`).

    Keys in ``heavy`` are matched in bands of about ``most_trades`` lots, each in a
    task of its own.
    """
    sales = None
    if heavy is not None:
        rows, sales = split_heavy_keys(rows, heavy, rules.same_day, most_trades)
    ordered = in_visiting_order(rows, rules)
    swept = ordered.mapInArrow(lambda batches: _hifo_sweep(batches, emit_sales), _SWEEP_DDL)
    if emit_sales and sales is not None:
        summaries = sales.select(
            *KEY, "quantity", F.col("contract_note").alias("sell_note"), F.col("day").alias("sell_day"),
            F.col("price_u").alias("sell_price_u"), F.col("trade_id").alias("sell_trade_id"),
            F.lit(SALE_ROW).cast("tinyint").alias("row_kind"), "matched", F.col("fee_u").alias("sale_fee_u"),
            F.col("gst_u").alias("sale_gst_u"),
        )
        swept = swept.unionByName(summaries, allowMissingColumns=True)
    return _from_sweep(swept)


def sweep_to_next(rows: DataFrame, path: str, rules: Rules = DEFAULT_RULES,
                  heavy: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Sweep prepared rows, stored at ``path``: the allocations, and the open lots as rows for a later sweep.

    A later sweep takes these lots together with the trades that come after all of ``rows``.
    """
    if heavy is not None:
        rows, _ = split_heavy_keys(rows, heavy, rules.same_day)
    swept = in_visiting_order(rows, rules).mapInArrow(lambda batches: _hifo_sweep(batches, emit_open=True), _SWEEP_DDL)
    swept.write.mode("error").partitionBy("row_kind").parquet(path)
    stored = rows.sparkSession.read.schema(_SWEEP_DDL).parquet(path)
    lots = stored.filter(F.col("row_kind") == OPEN_ROW).select(
        *KEY, F.lit(True).alias("is_buy"), F.col("buy_day").alias("day"), F.col("buy_price_u").alias("price_u"),
        F.col("buy_note").alias("contract_note"), F.col("buy_quantity").alias("quantity"),
        F.col("quantity").alias("opening"), F.col("buy_fee_u").alias("fee_u"), F.col("buy_gst_u").alias("gst_u"),
        F.col("buy_trade_id").alias("trade_id"), F.lit(0).alias("band"),
    )
    return _from_sweep(stored.filter(F.col("row_kind") == LOT_ROW)), lots.select(*_SWEEP_INPUT)


def match_lot_details(current: DataFrame, rules: Rules = DEFAULT_RULES,
                      opening: DataFrame | None = None, heavy: DataFrame | None = None) -> DataFrame:
    """HIFO allocations of all sales of ``current`` trades, with lot details.

    Columns: :data:`DETAIL_COLUMNS`. ``current`` must hold one row per
    ``(account_id, contract_note)``.
    """
    return sweep(sweep_input(current, opening), rules, heavy=heavy).select(*DETAIL_COLUMNS)


def match_with_sales(current: DataFrame, rules: Rules = DEFAULT_RULES, heavy: DataFrame | None = None,
                     most_trades: int = MOST_TRADES) -> DataFrame:
    """All-history allocations and one summary row per sale, told apart by ``row_kind``."""
    return sweep(sweep_input(current), rules, emit_sales=True, heavy=heavy, most_trades=most_trades)


def match_lots(current: DataFrame, rules: Rules = DEFAULT_RULES, heavy: DataFrame | None = None) -> DataFrame:
    """HIFO allocations in the stored allocation columns."""
    from sparklots.schemas import ALLOCATION_COLUMNS

    return match_lot_details(current, rules, heavy=heavy).select(*ALLOCATION_COLUMNS)


# ---------------------------------------------------------------------------
# Single-year matching, dearest sale first.
# ---------------------------------------------------------------------------

_NO_DAY = 1 << 62


class _MinTree:
    """Segment tree of lot dates in lot-priority order; finds the first open lot."""

    def __init__(self, days: array):
        size = 1
        while size < max(1, len(days)):
            size *= 2
        self.size = size
        tree = array("q", [_NO_DAY]) * (2 * size)
        tree[size:size + len(days)] = days
        for i in range(size - 1, 0, -1):
            tree[i] = min(tree[2 * i], tree[2 * i + 1])
        self.tree = tree

    def set(self, pos: int, day: int) -> None:
        tree = self.tree
        i = pos + self.size
        tree[i] = day
        i //= 2
        while i:
            tree[i] = min(tree[2 * i], tree[2 * i + 1])
            i //= 2

    def first_at_most(self, day: int) -> int:
        tree = self.tree
        if tree[1] > day:
            return -1
        i = 1
        while i < self.size:
            i = 2 * i if tree[2 * i] <= day else 2 * i + 1
        return i - self.size


_NO_VALUE = -(1 << 63)


class _LotsByPriority:
    """One key's lots, dearest first, with the shares they have left.

    They are held as columns of integers, as a key can have a million of them.
    """

    COLUMNS = ("contract_note", "day", "price_u", "quantity", "fee_u", "gst_u", "trade_id")

    def __init__(self):
        self.columns = {name: array("q") for name in self.COLUMNS}
        self.remaining = self.open = None

    def add(self, lot: dict) -> None:
        for name, values in self.columns.items():
            values.append(_NO_VALUE if lot[name] is None else lot[name])

    def lot(self, place: int) -> dict:
        values = {name: column[place] for name, column in self.columns.items()}
        return {name: None if value == _NO_VALUE else value for name, value in values.items()}

    def supply(self, sale: dict, latest_lot_day: int) -> Iterator[tuple[dict, int]]:
        """The lots that ``sale`` draws on, with the shares it takes from each; all lots are added by then."""
        notes, days = self.columns["contract_note"], self.columns["day"]
        if self.open is None:
            self.remaining, self.open = self.columns["quantity"][:], _MinTree(days)
        need, own = sale["quantity"], []
        while need > 0 and (place := self.open.first_at_most(latest_lot_day)) >= 0:
            if notes[place] == sale["contract_note"]:  # a note never supplies itself
                own.append(place)
                self.open.set(place, _NO_DAY)
                continue
            taken = min(self.remaining[place], need)
            need -= taken
            self.remaining[place] -= taken
            if self.remaining[place] == 0:
                self.open.set(place, _NO_DAY)
            yield self.lot(place), taken
        for place in own:
            self.open.set(place, days[place])


def _by_sale_price_sweep(batches: Iterator[pa.RecordBatch], same_day: bool = True,
                         emit_sales: bool = False) -> Iterator[pa.RecordBatch]:
    """Match rows that come key by key: first its lots, then its sales, each dearest first.

    Only the lots of one key are held. With ``emit_sales`` each sale also yields
    a summary row with the shares matched.
    """
    key, book = None, _LotsByPriority()
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if (row["account_id"], row["code"]) != key:
                key, book = (row["account_id"], row["code"]), _LotsByPriority()
            if row["is_buy"]:
                book.add(row)
                continue
            sale = {
                "account_id": row["account_id"], "code": row["code"], "sell_note": row["contract_note"],
                "sell_day": row["day"], "sell_price_u": row["price_u"], "sell_trade_id": row["trade_id"],
            }
            matched = 0
            for lot, taken in book.supply(row, row["day"] if same_day else row["day"] - 1):
                matched += taken
                if len(out) >= OUTPUT_ROWS:
                    yield pa.RecordBatch.from_pylist(out, schema=_SWEEP_OUTPUT)
                    out = []
                out.append(sale | {
                    "quantity": taken, "buy_note": lot["contract_note"], "buy_day": lot["day"],
                    "buy_price_u": lot["price_u"], "buy_quantity": lot["quantity"], "buy_fee_u": lot["fee_u"],
                    "buy_gst_u": lot["gst_u"], "buy_trade_id": lot["trade_id"], "row_kind": LOT_ROW,
                })
            if emit_sales:
                out.append(sale | {
                    "quantity": row["quantity"], "matched": matched, "sale_fee_u": row["fee_u"],
                    "sale_gst_u": row["gst_u"], "row_kind": SALE_ROW,
                })
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=_SWEEP_OUTPUT)


def _sweep_by_sale_price(rows: DataFrame, same_day: bool, emit_sales: bool = False) -> DataFrame:
    dearest = [F.col(name).desc() for name in ("is_buy", "price_u", "day", "contract_note")]
    ordered = rows.repartition(*KEY).sortWithinPartitions(*KEY, *dearest)
    return ordered.mapInArrow(lambda batches: _by_sale_price_sweep(batches, same_day, emit_sales), _SWEEP_DDL)


def _bands_by_sale_price(lots: DataFrame, sales: DataFrame, same_day: bool, most_trades: int) -> DataFrame:
    """The same sweep for very busy keys, one band of lots by price after another.

    Every sale prefers the lots of a dearer band, so a band can be matched whole
    before the next one, which sees only what sales still want. A task holds the
    lots of one band, about ``most_trades``.
    """
    spark, path = lots.sparkSession, run_dir(lots.sparkSession, "sale_price_bands")
    lots = lots_by_band(lots, most_trades, f"{path}/lots")
    sales.write.parquet(f"{path}/wanted")
    wanted, matched = spark.read.parquet(f"{path}/wanted"), []
    for band in range(1, (lots.agg(F.max("band")).first()[0] or 0) + 1):
        rows = lots.filter(F.col("band") == band).select(*_SWEEP_INPUT).unionByName(wanted)
        _sweep_by_sale_price(rows, same_day, emit_sales=True).write.parquet(f"{path}/swept-{band}")
        swept = spark.read.schema(_SWEEP_DDL).parquet(f"{path}/swept-{band}")
        left = F.col("quantity") - F.col("matched")
        wanted = swept.filter((F.col("row_kind") == SALE_ROW) & (left > 0)).select(
            *KEY, F.lit(False).alias("is_buy"), F.col("sell_day").alias("day"),
            F.col("sell_price_u").alias("price_u"), F.col("sell_note").alias("contract_note"),
            left.alias("quantity"), left.alias("opening"), F.col("sale_fee_u").alias("fee_u"),
            F.col("sale_gst_u").alias("gst_u"), F.col("sell_trade_id").alias("trade_id"), F.lit(0).alias("band"),
        )
        matched.append(swept.filter(F.col("row_kind") == LOT_ROW))
        if wanted.isEmpty():
            break
    return reduce(DataFrame.unionByName, matched, spark.createDataFrame([], _SWEEP_DDL))


def match_lot_details_by_sale_price(current: DataFrame, year: int, rules: Rules = DEFAULT_RULES,
                                    heavy: DataFrame | None = None, most_trades: int = MOST_TRADES) -> DataFrame:
    """One report year's sales alone, dearest sale first, against full lots.

    Only sales of the report window of ``year`` are matched and every purchase
    starts with its whole quantity, whatever other years consumed.

    Lots bought before the window are eligible for every sale of it, so they
    are drawn strictly in priority order and at most the year's sold quantity
    of them is ever used. A running sum in Spark keeps only that prefix of the
    old lots, so a key's buffer in the sweep holds the year's lots plus lots
    covering the year's sales, not the key's whole history. Keys in ``heavy`` are
    matched in bands of about ``most_trades`` lots instead.
    """
    first, last = report_window(year, rules)
    first_day, last_day = F.unix_date(F.lit(first)), F.unix_date(F.lit(last))
    rows = sweep_input(current)
    busy = None
    if heavy is not None:
        busy = rows.join(heavy, KEY, "left_semi")
        rows = rows.join(heavy, KEY, "left_anti")

    def of_the_year(some: DataFrame) -> DataFrame:
        return some.filter(~F.col("is_buy") & F.col("day").between(first_day, last_day))

    def bought_in_time(some: DataFrame) -> DataFrame:
        return some.filter(F.col("is_buy") & (F.col("day") <= last_day))

    year_sales = of_the_year(rows)
    demand = year_sales.groupBy(*KEY).agg(F.sum("quantity").alias("_demand"))
    lots = bought_in_time(rows).join(demand, KEY, "inner")
    priority = Window.partitionBy(*KEY).orderBy(
        F.col("price_u").desc(), F.col("day").desc(), F.col("contract_note").desc()
    ).rowsBetween(Window.unboundedPreceding, -1)
    used_before = F.coalesce(F.sum("quantity").over(priority), F.lit(0))
    old = lots.filter(F.col("day") < first_day)
    old = old.withColumn("_before", used_before).filter(F.col("_before") < F.col("_demand"))
    recent = lots.filter(F.col("day") >= first_day)
    rows = year_sales.unionByName(old.select(*_SWEEP_INPUT)).unionByName(recent.select(*_SWEEP_INPUT))
    swept = _sweep_by_sale_price(rows, rules.same_day)
    if busy is not None:
        swept = swept.unionByName(
            _bands_by_sale_price(bought_in_time(busy), of_the_year(busy), rules.same_day, most_trades)
        )
    return _from_sweep(swept).select(*DETAIL_COLUMNS)


def match_lots_by_sale_price(current: DataFrame, year: int, rules: Rules = DEFAULT_RULES,
                             heavy: DataFrame | None = None, most_trades: int = MOST_TRADES) -> DataFrame:
    from sparklots.schemas import ALLOCATION_COLUMNS

    return match_lot_details_by_sale_price(current, year, rules, heavy, most_trades).select(*ALLOCATION_COLUMNS)


__all__ = [
    "DETAIL_COLUMNS",
    "KEY",
    "in_visiting_order",
    "match_lot_details",
    "match_lot_details_by_sale_price",
    "match_lots",
    "match_lots_by_sale_price",
    "sweep",
    "sweep_input",
    "sweep_to_next",
]
