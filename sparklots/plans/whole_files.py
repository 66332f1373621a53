"""Loading waiting broker files whole or not at all."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklots.operators.whole_files import check_files, files_without_repeats
from sparklots.plans.common import LOAD_DATE, table
from sparklots.plans.loading import LoadStore
from sparklots.schemas import TRADE_COLUMNS, TRADES
from sparklots.session import run_dir
from sparklots.sources import exports
from sparklots.sources.store import commit_folder

SKIP, FAIL = "skip", "fail"


def import_files(spark: SparkSession, lines: DataFrame, trades: DataFrame, load_date, store: LoadStore,
                 date_format: str | None = None, on_repeat: str = SKIP) -> DataFrame:
    """Load each file of ``lines`` into ``store`` whole or not at all, and report on every file.

    A file is refused when it cannot be opened or a line lacks the right number of
    fields (``unreadable``), when a value breaks a rule (``bad_value``), and, with
    ``on_repeat='fail'``, when a note of it is stored, repeated in it or in an
    earlier file that loads (``repeated_note``). With ``'skip'`` such notes are
    passed over. Refused files leave nothing behind. A file's trades count once
    its audit row is written, after them; files audited before keep that result.
    """
    if on_repeat not in (SKIP, FAIL):
        raise ValueError(f"on_repeat is {on_repeat!r}, neither {SKIP!r} nor {FAIL!r}")
    audited = store.audits()
    before = audited.select(
        F.col("source_file").alias("file_name"), F.lit("loaded").alias("status"),
        F.lit(None).cast("int").alias("first_bad_line"), "rows_read", "rows_inserted",
    ).join(lines.select("file_name").distinct(), ["file_name"], "left_semi")
    lines = lines.join(before.select("file_name"), ["file_name"], "left_anti")
    stored = trades.select(*TRADE_COLUMNS).unionByName(store.committed_trades())

    work = run_dir(spark, "import_whole_files")
    exports.parse_export_lines(lines, date_format).write.parquet(f"{work}/parsed")
    parsed = spark.read.parquet(f"{work}/parsed")
    check_files(lines, parsed).write.parquet(f"{work}/files")
    files = spark.read.parquet(f"{work}/files")

    sound = files.filter(~F.col("unopened") & F.col("unreadable_line").isNull() & F.col("bad_value").isNull())
    loads = sound.select("file_name")
    if on_repeat == FAIL:
        notes = parsed.join(loads, ["file_name"], "left_semi").select("file_name", "account_id", "contract_note")
        empty = loads.join(notes.select("file_name").distinct(), ["file_name"], "left_anti")
        loads = files_without_repeats(notes, stored).unionByName(empty)
    loads.write.parquet(f"{work}/loads")
    loads = spark.read.parquet(f"{work}/loads")
    exports.classify_lines(parsed.join(loads, ["file_name"], "left_semi"), stored).write.parquet(f"{work}/lines")
    classified = spark.read.parquet(f"{work}/lines")

    # Ids lie above every id on disk, also those of loads that were never audited.
    on_disk = stored.select("trade_id", "load_id").unionByName(store.read("trades", TRADES).select("trade_id", "load_id"))
    last = on_disk.agg(F.max("trade_id"), F.max("load_id")).first()
    last_audit = audited.agg(F.max("load_id")).first()[0]
    base_load = max(last[1] or 0, last_audit or 0) + 1
    exports.number_files(files.join(loads, ["file_name"], "left_semi"), base_load).write.parquet(f"{work}/ids")
    ids = spark.read.parquet(f"{work}/ids")
    batch = f"batch={base_load}-{uuid.uuid4().hex}"
    commit_folder(spark, exports.accepted_trades(classified, ids, (last[0] or 0) + 1, load_date),
                  f"{store.folder('trades')}/{batch}")
    audit = exports.file_audit(classified, ids, load_date).withColumn("loaded_at", F.current_timestamp())
    audit.write.parquet(f"{work}/audit")
    audit = spark.read.parquet(f"{work}/audit")
    commit_folder(spark, audit, f"{store.folder('load_audit')}/{batch}")

    inserted = audit.select(F.col("source_file").alias("file_name"), "rows_inserted")
    status = (
        F.when(F.col("unopened") | F.col("unreadable_line").isNotNull(), "unreadable")
        .when(F.col("bad_value").isNotNull(), "bad_value")
        .when(F.col("rows_inserted").isNull(), "repeated_note")
        .otherwise("loaded")
    )
    report = files.join(inserted, ["file_name"], "left").select(
        "file_name", status.alias("status"),
        F.when(F.col("unopened"), None).otherwise(F.coalesce("unreadable_line", "bad_value")).alias("first_bad_line"),
        "rows_read", F.coalesce("rows_inserted", F.lit(0)).cast("long").alias("rows_inserted"),
    )
    return report.unionByName(before)


def import_whole_files(spark: SparkSession, root: str, load_date: str = LOAD_DATE, date_format: str | None = None,
                       on_repeat: str = SKIP, store: str | None = None) -> DataFrame:
    """Load every waiting export file whole or not at all; one row per file says what became of it.

    ``store`` is the folder that keeps what is loaded; without one, the job gets a
    folder of its own.
    """
    loads = LoadStore(spark, store or run_dir(spark, "import_whole_files"))
    return import_files(
        spark, table(spark, root, "export_lines"), table(spark, root, "trades"), load_date, loads, date_format, on_repeat
    )
