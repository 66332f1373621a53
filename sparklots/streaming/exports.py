"""Broker export files loaded continuously, with the rules of the batch load.

Lines arrive as a stream. The state keeps, per account bucket, every line
seen so far, and the accepted and quarantined lines they give; a file
registry gives each file its load id on first arrival. Every merge of new lines
re-classifies the touched buckets from all their lines, so a file that
arrives late but sorts earlier still wins its contract notes: once every file
has arrived, the accepted rows equal one batch load over all files taken in
file-name order, whatever the arrival order or grouping.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklots.schemas import LINES, TRADE_COLUMNS
from sparklots.session import run_dir
from sparklots.sources import exports
from sparklots.sources.store import commit_folder
from sparklots.sources.tables import path_exists, read_table, stream_source
from sparklots.streaming.state import BucketState, file_stream, new_version, run_available

LINES_DDL = "file_name string, line_no int, account_id bigint, line string"
FILES_DDL = "file_name string, account_id bigint, file_index bigint, load_id bigint"
ACCEPTED_DDL = (
    "trade_id bigint, account_id bigint, code string, company string, trade_date date, side string, "
    "quantity bigint, unit_price decimal(16,5), trade_value decimal(16,5), "
    "brokerage_incl_gst decimal(16,4), gst decimal(16,4), contract_note bigint, "
    "total_value decimal(16,5), source_file string, load_id bigint, load_date date"
)
REJECTS_DDL = "file_name string, line_no int, account_id bigint, reason string, line string"


def read_files(spark: SparkSession, path: str) -> DataFrame:
    folder = f"{path}/files"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], FILES_DDL)
    return spark.read.schema(FILES_DDL).parquet(folder).select(*FILES_DDL_COLUMNS)


FILES_DDL_COLUMNS = ["file_name", "account_id", "file_index", "load_id"]


def merge_exports(state: BucketState, trades: DataFrame, load_date, base_trade: int, base_load: int,
                  lines: DataFrame, batch_id: int) -> None:
    """Number the files in ``lines`` and classify all lines of their accounts again."""
    spark = state.spark
    touched = state.touched_buckets(lines)
    version = new_version()
    known = read_files(spark, state.path)
    new_files = lines.join(known.select("file_name"), ["file_name"], "left_anti")
    offset = known.count()
    numbered = exports.number_files(new_files, base_load + offset).withColumn(
        "file_index", F.col("file_index") + F.lit(offset)
    )
    commit_folder(spark, numbered, f"{state.path}/files/batch={batch_id}")
    files = read_files(spark, state.path)
    work = f"{state.path}/_work-{version}"
    old_lines = state.read("lines", LINES_DDL, touched)
    all_lines = state.put(version, "lines", old_lines.unionByName(lines), LINES_DDL)
    exports.parse_export_lines(all_lines).write.mode("error").parquet(work + "/parsed")
    classified = exports.classify_lines(spark.read.parquet(work + "/parsed"), trades)
    classified.write.mode("error").parquet(work + "/classified")
    classified = spark.read.parquet(work + "/classified")
    accepted = exports.accepted_trades(classified, files, base_trade, load_date)
    state.put(version, "accepted", accepted, ACCEPTED_DDL)
    state.put(version, "rejects", exports.rejected_lines(classified), REJECTS_DDL)
    state.publish(version, batch_id, touched)


def run_exports_stream(spark: SparkSession, source: str, trades: DataFrame, load_date, state_path: str,
                       max_files: int | None = 1) -> BucketState:
    """Stream export-line files under ``source`` into the load state at ``state_path``.

    ``trades`` is the store at the start; new ids continue after its largest.
    """
    ids = trades.agg(F.max("trade_id"), F.max("load_id")).first()
    base_trade, base_load = (ids[0] or 0) + 1, (ids[1] or 0) + 1
    stream = file_stream(spark, source, LINES, max_files)
    state = BucketState(spark, state_path)
    merge = partial(merge_exports, state, trades.select(*TRADE_COLUMNS), load_date, base_trade, base_load)
    run_available(stream, state, merge)
    return state


def stream_audit(state: BucketState, load_date) -> DataFrame:
    """One audit row per file from the final state: lines read and rows inserted."""
    spark = state.spark
    parsed = exports.parse_export_lines(state.read("lines", LINES_DDL))
    accepted = state.read("accepted", ACCEPTED_DDL)
    read = parsed.groupBy("file_name").agg(F.count(F.lit(1)).cast("long").alias("rows_read"))
    inserted = accepted.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).cast("long").alias("rows_inserted")
    )
    files = read_files(spark, state.path)
    return (
        files.join(read, ["file_name"], "left").join(inserted, ["file_name"], "left")
        .select(
            "load_id", "account_id", F.col("file_name").alias("source_file"),
            F.coalesce("rows_read", F.lit(0)).cast("long").alias("rows_read"),
            F.coalesce("rows_inserted", F.lit(0)).cast("long").alias("rows_inserted"),
            F.lit(load_date).cast("date").alias("load_date"),
        )
    )


def stream_load_exports(spark: SparkSession, root: str, load_date: str = "2027-01-01") -> DataFrame:
    """Rows appended by streaming the waiting export files into the store."""
    path = run_dir(spark, "stream_load_exports")
    trades = read_table(spark, root, "trades")
    state = run_exports_stream(spark, stream_source(root, "export_lines"), trades, load_date, path, max_files=None)
    return state.read("accepted", ACCEPTED_DDL).select(*TRADE_COLUMNS)
