"""Streams give the batch answer whatever the arrival order and grouping,
and a restart replays nothing twice. All trades and lines are made up."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from fixtures import worked_example_rows
from sparklots.operators.current import current_trades
from sparklots.operators.matching import match_lots
from sparklots.schemas import ALLOCATION_COLUMNS, LINES, TRADES
from sparklots.session import shared_dir
from sparklots.sources.tables import subfolders
from sparklots.streaming import exports as stream_exports
from sparklots.streaming import matching as stream_matching
from sparklots.streaming import positions as stream_positions
from sparklots.streaming.positions import positions_of
from test_loading import FILE_A, FILE_B


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def split_into_files(spark, rows, groups):
    """Write ``rows`` as one Parquet file per group, in the order given."""
    source = scratch() + "/in"
    for i, group in enumerate(groups):
        df = spark.createDataFrame([rows[j] for j in group], TRADES).coalesce(1)
        df.write.parquet(f"{source}/part{i:03d}")
    return source + "/*"


def test_lot_matching_stream_with_back_dated_arrivals(spark):
    rows = worked_example_rows()
    # Later trades first: keys receive back-dated buys after their sales.
    groups = [list(range(12, 24)), list(range(6, 12)), list(range(0, 6))]
    source = split_into_files(spark, rows, groups)
    state_path = scratch() + "/state"
    state = stream_matching.run_matching_stream(spark, source, state_path)
    got = state.read("allocations", stream_matching.ALLOCATIONS_DDL).select(*ALLOCATION_COLUMNS)
    expected = match_lots(current_trades(spark.createDataFrame(rows, TRADES)))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    # A restart over the same checkpoint replays nothing.
    again = stream_matching.run_matching_stream(spark, source, state_path)
    assert again.read("allocations", stream_matching.ALLOCATIONS_DDL).count() == expected.count()


def test_lot_matching_stream_in_date_order(spark):
    rows = worked_example_rows()
    order = sorted(range(len(rows)), key=lambda i: rows[i][4])
    groups = [order[i:i + 5] for i in range(0, len(order), 5)]
    state = stream_matching.run_matching_stream(spark, split_into_files(spark, rows, groups), scratch())
    got = state.read("allocations", stream_matching.ALLOCATIONS_DDL).select(*ALLOCATION_COLUMNS)
    expected = match_lots(current_trades(spark.createDataFrame(rows, TRADES)))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_positions_stream_replaces_amended_notes(spark):
    rows = worked_example_rows()
    amended = list(rows[0])
    amended[0], amended[6] = 9000, 60
    amended[15] = amended[15].replace(year=2024)
    rows = rows + [tuple(amended)]
    source = split_into_files(spark, rows, [[24], list(range(0, 12)), list(range(12, 24))])
    state = stream_positions.run_positions_stream(spark, source, scratch())
    got = state.read("positions", stream_positions.POSITIONS_DDL)
    expected = positions_of(current_trades(spark.createDataFrame(rows, TRADES)))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    aaa = got.filter(F.col("code") == "AAA").first()
    assert aaa["bought"] == 60 + 100 + 50 + 10


def test_export_stream_lets_earlier_named_files_win(spark):
    source = scratch() + "/lines"
    for i, (name, lines) in enumerate((("acct1_b.csv", FILE_B), ("acct1_a.csv", FILE_A))):
        rows = [(name, n + 1, 1, line) for n, line in enumerate(lines)]
        spark.createDataFrame(rows, LINES).coalesce(1).write.parquet(f"{source}/part{i}")
    trades = spark.createDataFrame([], TRADES)
    state = stream_exports.run_exports_stream(spark, source + "/*", trades, "2027-01-01", scratch())
    accepted = state.read("accepted", stream_exports.ACCEPTED_DDL).collect()
    # Note 7002 is in both files; file a sorts first, so its line wins although it arrived last.
    winners = {r.contract_note: r.source_file for r in accepted}
    assert winners[7002] == "acct1_a.csv"
    assert len({r.trade_id for r in accepted}) == len(accepted)


def test_state_is_rewritten_a_few_times_not_once_per_file(spark):
    rows = worked_example_rows()
    source = split_into_files(spark, rows, [range(i, i + 2) for i in range(0, 24, 2)])
    path = scratch()
    state = stream_positions.run_positions_stream(spark, source, path)
    # 12 micro-batches: merged after the 1st, 2nd, 4th and 8th, and at the end.
    assert len([name for name in subfolders(spark, path) if name.startswith("v-")]) == 5
    assert state.waiting() == []
    got = state.read("positions", stream_positions.POSITIONS_DDL)
    expected = positions_of(current_trades(spark.createDataFrame(rows, TRADES)))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def micro_batches(spark, job, root) -> int:
    """Run a streaming job over the tables at ``root``; how many micro-batches it took."""
    runs = f"{shared_dir(spark)}/sparklots/{job.__name__}"
    before = set(subfolders(spark, runs))
    job(spark, root).count()
    (run,) = set(subfolders(spark, runs)) - before
    return len([name for name in subfolders(spark, f"{runs}/{run}/arrived") if name.startswith("batch=")])


def test_small_files_of_exports_share_a_micro_batch(spark):
    root = scratch()
    lines = [(name, n + 1, 1, line) for name, file in (("a.csv", FILE_A), ("b.csv", FILE_B)) for n, line in enumerate(file)]
    spark.createDataFrame(lines, LINES).repartition(4).write.parquet(f"{root}/export_lines.parquet")
    spark.createDataFrame(worked_example_rows(), TRADES).write.parquet(f"{root}/trades.parquet")
    assert micro_batches(spark, stream_exports.stream_load_exports, root) == 1


def test_small_files_of_trades_share_a_micro_batch(spark):
    root = scratch()
    spark.createDataFrame(worked_example_rows(), TRADES).repartition(4).write.parquet(f"{root}/trades.parquet")
    assert micro_batches(spark, stream_matching.stream_lot_matching, root) == 1
    assert micro_batches(spark, stream_positions.stream_open_positions, root) == 1
