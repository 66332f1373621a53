"""Running share positions per account and security, kept current by a stream.

Trades arrive in any order and grouping. The state holds the current version
of every contract note (latest load date, then greatest trade id), so a row
that repeats or amends a note replaces it instead of adding to it, and the
positions of the touched accounts are recomputed from those notes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklots.operators.current import current_trades
from sparklots.schemas import TRADES
from sparklots.session import run_dir
from sparklots.sources.tables import stream_source
from sparklots.streaming.state import BucketState, file_stream, new_version, run_available

NOTE_COLUMNS = ["trade_id", "account_id", "code", "trade_date", "side", "quantity", "contract_note", "load_date"]
NOTES_DDL = (
    "trade_id bigint, account_id bigint, code string, trade_date date, side string, quantity bigint, "
    "contract_note bigint, load_date date"
)
POSITIONS_DDL = "account_id bigint, code string, bought bigint, sold bigint, net bigint, last_trade_date date"


def positions_of(notes: DataFrame) -> DataFrame:
    """Bought, sold, net and last trade date per key over current notes."""
    rows = notes.filter(F.col("side").isin("Buy", "Sell"))
    is_buy = F.col("side") == "Buy"
    agg = rows.groupBy("account_id", "code").agg(
        F.sum(F.when(is_buy, F.col("quantity")).otherwise(0)).cast("long").alias("bought"),
        F.sum(F.when(~is_buy, F.col("quantity")).otherwise(0)).cast("long").alias("sold"),
        F.max("trade_date").alias("last_trade_date"),
    )
    return agg.select("account_id", "code", "bought", "sold",
                      (F.col("bought") - F.col("sold")).cast("long").alias("net"), "last_trade_date")


def merge_positions(state: BucketState, new: DataFrame, batch_id: int) -> None:
    """Bring the notes and positions of the accounts in ``new`` up to date."""
    touched = state.touched_buckets(new)
    version = new_version()
    old = state.read("notes", NOTES_DDL, touched)
    notes = state.put(version, "notes", current_trades(old.unionByName(new.select(*NOTE_COLUMNS))), NOTES_DDL)
    state.put(version, "positions", positions_of(notes), POSITIONS_DDL)
    state.publish(version, batch_id, touched)


def run_positions_stream(spark: SparkSession, source: str, state_path: str, max_files: int | None = 1) -> BucketState:
    """Stream the trade files under ``source`` into the positions state at ``state_path``."""
    stream = file_stream(spark, source, TRADES, max_files)
    state = BucketState(spark, state_path)
    run_available(stream, state, partial(merge_positions, state))
    return state


def stream_open_positions(spark: SparkSession, root: str) -> DataFrame:
    """Running positions per account and security after every trade has arrived."""
    path = run_dir(spark, "stream_open_positions")
    state = run_positions_stream(spark, stream_source(root, "trades"), path, max_files=None)
    return state.read("positions", POSITIONS_DDL).select(
        "account_id", "code", "bought", "sold", "net", "last_trade_date"
    )
