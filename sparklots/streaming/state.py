"""Bucketed state for ``foreachBatch`` streams, merged in ever larger steps.

Streaming jobs here keep their state as Parquet tables split into buckets by a
hash of the account. A micro-batch is first only stored, as it arrived. When as
many micro-batches wait as the state already holds, and at the end of a run, the
waiting rows are merged: the buckets they touch are read, their new content is
written as a new version folder, and one small manifest file is replaced that
names, per bucket, the folder holding its current rows, together with the id of
the last merged micro-batch.

* Exactly once: a micro-batch is stored under its id and the manifest tells which
  ids are merged, so a restart that replays one changes nothing.
* Lost executors: every state read is a Parquet scan of committed folders, so
  nothing lives only in memory between batches.
* Bounded work: each merge within a run at least doubles what is merged, so a
  history in many files is rewritten a few times and not once per file.
* Few steps: a micro-batch takes files up to a total size, as each one costs a
  round of jobs however little it holds.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparklots.sources.store import _fs, _write_manifest, commit_folder, read_manifest
from sparklots.sources.tables import subfolders

BATCH_KEY = "_batch"
DEFAULT_BUCKETS = 64
#: Size of the files that one micro-batch takes; a larger file is taken alone.
BATCH_BYTES = 512 * 1024 * 1024


def account_bucket(buckets: int = DEFAULT_BUCKETS) -> Column:
    return F.pmod(F.xxhash64("account_id"), F.lit(buckets)).cast("int")


class BucketState:
    """Named tables of one stream's state, versioned per bucket."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = buckets

    def manifest(self) -> dict[str, str]:
        return read_manifest(self.spark, self.path)

    def last_batch(self) -> int:
        return int(self.manifest().get(BATCH_KEY, "-1"))

    def read(self, name: str, schema: str, buckets: list[int] | None = None) -> DataFrame:
        """Current rows of table ``name``, optionally only of some buckets."""
        entries = {k: v for k, v in self.manifest().items() if k != BATCH_KEY}
        wanted = entries if buckets is None else {str(b): entries[str(b)] for b in buckets if str(b) in entries}
        paths = []
        for bucket, version in wanted.items():
            folder = f"{self.path}/{version}/{name}/bucket={bucket}"
            fs, hpath = _fs(self.spark, folder)
            if fs.exists(hpath):
                paths.append(folder)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def keep(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch until it is merged; one that is stored already stays as it is."""
        commit_folder(self.spark, batch, f"{self.path}/arrived/batch={batch_id}")

    def waiting(self) -> list[int]:
        """Ids of the stored micro-batches that are not merged yet."""
        last = self.last_batch()
        ids = [int(name[6:]) for name in subfolders(self.spark, f"{self.path}/arrived") if name.startswith("batch=")]
        return sorted(i for i in ids if i > last)

    def arrived(self, batch_ids: list[int], schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/arrived/batch={i}" for i in batch_ids])

    def put(self, version: str, name: str, rows: DataFrame, schema: str) -> DataFrame:
        """Write the new content of table ``name`` in the touched buckets, and read it back.

        Readers of the state see it once ``version`` is published.
        """
        folder = f"{self.path}/{version}/{name}"
        # Without gathering each bucket's rows first, every task would write a file per bucket.
        rows = rows.withColumn("bucket", account_bucket(self.buckets)).hint("rebalance", F.col("bucket"))
        rows.write.mode("error").partitionBy("bucket").parquet(folder)
        return self.spark.read.schema(schema).parquet(folder).drop("bucket")

    def publish(self, version: str, batch_id: int, touched: list[int]) -> None:
        """Make ``version`` the content of the ``touched`` buckets, with all batches up to ``batch_id``."""
        entries = self.manifest()
        for bucket in touched:
            entries[str(bucket)] = version
        entries[BATCH_KEY] = str(batch_id)
        _write_manifest(self.spark, self.path, entries)

    def touched_buckets(self, batch: DataFrame) -> list[int]:
        """Buckets of the accounts in ``batch`` (at most ``buckets`` values)."""
        rows = batch.select(account_bucket(self.buckets).alias("b")).distinct().collect()
        return sorted(row["b"] for row in rows)


def file_stream(spark: SparkSession, source: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """The Parquet files at ``source`` as a stream, oldest first.

    A micro-batch takes up to ``max_files`` of them, or files of :data:`BATCH_BYTES` together.
    """
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(source)


def new_version() -> str:
    return f"v-{uuid.uuid4().hex}"


def run_available(stream: DataFrame, state: BucketState, merge: Callable[[DataFrame, int], None]) -> None:
    """Bring ``state`` up to date with everything available now, and stop.

    ``merge(rows, batch_id)`` adds the rows of all waiting micro-batches, the last
    of which is ``batch_id``, and publishes the result.
    """
    def merge_waiting() -> None:
        if ids := state.waiting():
            merge(state.arrived(ids, stream.schema), ids[-1])

    def handle(batch: DataFrame, batch_id: int) -> None:
        merged = state.last_batch() + 1
        if batch_id < merged:
            return
        state.keep(batch, batch_id)
        if batch_id + 1 >= 2 * merged:
            merge_waiting()

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{state.path}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    merge_waiting()
