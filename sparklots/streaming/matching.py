"""Allocations kept current while trades stream in.

The state holds, per account bucket, the current trades and the allocations
of their keys. Whenever new trades are merged:

* a key whose new trades are all dated after everything it held is matched
  incrementally: its open lots (quantity less allocations) and its new trades
  go through the sweep, and earlier allocations stay as they are;
* a key that receives a back-dated trade or an amended note is rematched from
  all of its current trades, which is what the all-history matching gives.

Either way the allocations equal all-history matching of the trades seen so
far, whatever the grouping of the batches. Keys with very many trades are
matched in price bands.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklots.operators.current import current_trades
from sparklots.operators.matching import match_lots, sweep, sweep_input
from sparklots.operators.price_bands import heavy_keys
from sparklots.rules import DEFAULT_RULES, Rules
from sparklots.schemas import ALLOCATION_COLUMNS, TRADE_COLUMNS, TRADES
from sparklots.session import run_dir
from sparklots.sources.tables import stream_source
from sparklots.streaming.state import BucketState, file_stream, new_version, run_available

TRADES_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRADES.fields)
ALLOCATIONS_DDL = (
    "account_id bigint, code string, quantity bigint, buy_note bigint, sell_note bigint, "
    "sell_date date, sell_price decimal(16,5), tax_year int"
)
KEY = ["account_id", "code"]


def split_keys(old: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Touched keys that can continue from open lots, and keys to rematch.

    A key continues when none of its new rows repeats a stored note and all
    are dated strictly after the key's last stored trade.
    """
    last = old.groupBy(*KEY).agg(F.max("trade_date").alias("_last"))
    first_new = new.groupBy(*KEY).agg(F.min("trade_date").alias("_first"))
    repeated = (
        new.join(old.select("account_id", "contract_note"), ["account_id", "contract_note"], "left_semi")
        .select(*KEY)
    )
    # Keys of every stored version of a repeated note change too.
    repeated_old = (
        old.join(new.select("account_id", "contract_note"), ["account_id", "contract_note"], "left_semi")
        .select(*KEY)
    )
    rematch = (
        first_new.join(last, KEY, "left")
        .filter(F.col("_last").isNotNull() & (F.col("_first") <= F.col("_last")))
        .select(*KEY)
        .unionByName(repeated)
        .unionByName(repeated_old)
        .distinct()
    )
    touched = first_new.select(*KEY).unionByName(repeated_old).distinct()
    return touched.join(rematch, KEY, "left_anti"), rematch


def continue_keys(old_trades: DataFrame, old_alloc: DataFrame, new: DataFrame, keys: DataFrame,
                  rules: Rules) -> DataFrame:
    """New allocations of in-order keys, from their open lots and new trades."""
    lots = old_trades.join(keys, KEY, "left_semi").filter(
        (F.col("side") == "Buy") & (F.col("quantity") > 0)
    )
    used = old_alloc.join(keys, KEY, "left_semi").groupBy("account_id", "buy_note").agg(
        F.sum("quantity").alias("_used")
    )
    opening = (
        lots.select("account_id", F.col("contract_note").alias("buy_note"), "quantity")
        .join(used, ["account_id", "buy_note"], "left")
        .select("account_id", "buy_note",
                (F.col("quantity") - F.coalesce("_used", F.lit(0))).cast("long").alias("opening"))
    )
    open_notes = opening.filter(F.col("opening") > 0).select(
        "account_id", F.col("buy_note").alias("contract_note")
    )
    open_lots = lots.join(open_notes, ["account_id", "contract_note"], "left_semi")
    # A note can move to another key within the new rows: its last version decides.
    fresh = current_trades(new).join(keys, KEY, "left_semi")
    rows = sweep_input(open_lots.select(*TRADE_COLUMNS).unionByName(fresh.select(*TRADE_COLUMNS)), opening)
    return sweep(rows, rules).select(*ALLOCATION_COLUMNS)


def merge_allocations(state: BucketState, rules: Rules, new: DataFrame, batch_id: int) -> None:
    """Bring the trades and allocations of the accounts in ``new`` up to date."""
    touched = state.touched_buckets(new)
    version = new_version()
    new = new.select(*TRADE_COLUMNS)
    old_trades = state.read("trades", TRADES_DDL, touched)
    old_alloc = state.read("allocations", ALLOCATIONS_DDL, touched)
    trades = state.put(version, "trades", current_trades(old_trades.unionByName(new)), TRADES_DDL)
    if state.last_batch() < 0:
        allocations = match_lots(trades, rules, heavy_keys(trades))
    else:
        carry_on, rematch = split_keys(old_trades, new)
        redone = match_lots(trades.join(rematch, KEY, "left_semi"), rules, heavy_keys(trades))
        continued = continue_keys(old_trades, old_alloc, new, carry_on, rules)
        allocations = old_alloc.join(rematch, KEY, "left_anti").unionByName(redone).unionByName(continued)
    state.put(version, "allocations", allocations, ALLOCATIONS_DDL)
    state.publish(version, batch_id, touched)


def run_matching_stream(spark: SparkSession, source: str, state_path: str, max_files: int | None = 1,
                        rules: Rules = DEFAULT_RULES) -> BucketState:
    """Stream trade files under ``source`` into the allocation state at ``state_path``."""
    stream = file_stream(spark, source, TRADES, max_files)
    state = BucketState(spark, state_path)
    run_available(stream, state, partial(merge_allocations, state, rules))
    return state


def stream_lot_matching(spark: SparkSession, root: str) -> DataFrame:
    """Allocations after every streamed trade has arrived; equal to all-history matching."""
    path = run_dir(spark, "stream_lot_matching")
    state = run_matching_stream(spark, stream_source(root, "trades"), path, max_files=None)
    return state.read("allocations", ALLOCATIONS_DDL).select(*ALLOCATION_COLUMNS)
