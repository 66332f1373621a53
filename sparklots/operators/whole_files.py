"""Which waiting files are loaded, when a file is loaded whole or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklots.session import run_dir
from sparklots.sources.exports import EXPORT_FIELDS, split_fields

NOTE = ["account_id", "contract_note"]


def check_files(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per file with its first unreadable line, its first bad value and its line count.

    ``lines`` are the raw lines with their headers, ``parsed`` the typed data
    lines. A line with another number of fields than the format has makes a file
    unreadable, as does a file that could not be opened (a row without a line).
    """
    headers = lines.filter((F.col("line_no") == 1) & (F.length("line") > 0)).filter(
        F.size(split_fields(F.col("line"))) != len(EXPORT_FIELDS)
    )
    flags = [
        lines.groupBy("file_name").agg(
            F.min("account_id").alias("account_id"), F.max(F.col("line").isNull()).alias("unopened")
        ),
        headers.groupBy("file_name").agg(F.min("line_no").alias("bad_header")),
        parsed.groupBy("file_name").agg(
            F.count("*").alias("rows_read"),
            F.min(F.when(F.col("format_error") == "field_count", F.col("line_no"))).alias("bad_line"),
            F.min(F.when(F.col("format_error") != "field_count", F.col("line_no"))).alias("bad_value"),
        ),
    ]
    files = flags[0].join(flags[1], ["file_name"], "left").join(flags[2], ["file_name"], "left")
    return files.select(
        "file_name", "account_id", "unopened",
        F.least("bad_header", "bad_line").alias("unreadable_line"), "bad_value",
        F.coalesce("rows_read", F.lit(0)).cast("long").alias("rows_read"),
    )


def files_without_repeats(notes: DataFrame, stored: DataFrame) -> DataFrame:
    """Names of the files that load when no note may be repeated.

    ``notes`` has a row per line: file_name, account_id, contract_note. A file
    fails if a note of it is stored, is on two of its lines, or is in an earlier
    file that loads. Whether that one loads depends on files before it, so files
    are decided in rounds: a file that comes first for each of its notes loads,
    and the others with a note of such a file fail. The rest goes into the next
    round; every round decides at least the first file that is left, and all
    files whose notes are theirs alone are decided at once.
    """
    spark = notes.sparkSession
    work = run_dir(spark, "whole_files")
    per_file = notes.groupBy("file_name", *NOTE).agg((F.count("*") > 1).alias("_twice"))
    known = stored.select(*NOTE).join(notes.select(*NOTE), NOTE, "left_semi").distinct()
    known = known.withColumn("_known", F.lit(True))
    marked = per_file.join(known, NOTE, "left").withColumn("_failed", F.col("_twice") | F.col("_known").isNotNull())
    marked.select("file_name", *NOTE, "_failed").write.parquet(f"{work}/notes")
    marked = spark.read.parquet(f"{work}/notes")
    failed = marked.filter("_failed").select("file_name").distinct()
    open_notes = marked.join(failed, ["file_name"], "left_anti").select("file_name", *NOTE)
    loaded = spark.createDataFrame([], "file_name string")

    step = 0
    while True:
        first = open_notes.groupBy(*NOTE).agg(F.min("file_name").alias("_first"))
        (
            open_notes.join(first, NOTE)
            .write.parquet(f"{work}/step={step}/ranked")
        )
        ranked = spark.read.parquet(f"{work}/step={step}/ranked")
        if ranked.isEmpty():
            return loaded
        waits = ranked.filter(F.col("file_name") != F.col("_first")).select("file_name").distinct()
        ranked.select("file_name").distinct().join(waits, ["file_name"], "left_anti").write.parquet(
            f"{work}/step={step}/loaded"
        )
        loads = spark.read.parquet(f"{work}/step={step}/loaded")
        loaded = loaded.unionByName(loads)
        # Files that load now come first for all their notes, so a later file with one of these fails.
        repeats = ranked.join(loads.withColumnRenamed("file_name", "_first"), ["_first"], "left_semi")
        decided = repeats.select("file_name").distinct()
        open_notes = ranked.join(decided, ["file_name"], "left_anti").select("file_name", *NOTE)
        step += 1
