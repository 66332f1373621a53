"""A versioned Parquet table whose content is replaced all at once.

Parquet has no transactions, so a replacement writes a complete new version
folder and only then moves a small pointer file to it. Readers follow the
pointer: they see the old version until the new one is whole, and a failed
write leaves the pointer, and so the old content, as it was.

Layout of a store at ``path``::

    path/CURRENT             one line: the name of the current version folder
    path/v-<uuid>/...        Parquet files of one version
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

POINTER = "CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _fs(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the current version of the store at ``path``, or None if empty."""
    name = _read_text(spark, f"{path}/{POINTER}")
    return f"{path}/{name.strip()}" if name else None


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version and switch the pointer to it.

    The pointer is written to a temporary file and renamed over the old one;
    on HDFS-like file systems the rename is atomic.
    """
    spark = df.sparkSession
    version = f"v-{uuid.uuid4().hex}"
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{version}")
    temp = f"{path}/_{POINTER}.{uuid.uuid4().hex}"
    _write_text(spark, temp, version + "\n")
    fs, target = _fs(spark, f"{path}/{POINTER}")
    jvm = spark.sparkContext._jvm
    source = jvm.org.apache.hadoop.fs.Path(temp)
    if fs.exists(target):
        # FileContext.rename with OVERWRITE replaces the pointer in one step.
        fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            target.toUri(), spark.sparkContext._jsc.hadoopConfiguration()
        )
        overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        fc.rename(source, target, _rename_options(jvm, overwrite))
    else:
        fs.rename(source, target)
    return f"{path}/{version}"


def _rename_options(jvm, option):
    gateway_array = jvm.java.lang.reflect.Array.newInstance(option.getClass(), 1)
    gateway_array[0] = option
    return gateway_array


def read_store(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no version of the store at {path}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version)


def commit_folder(spark: SparkSession, df: DataFrame, target: str, keep_empty: bool = True) -> bool:
    """Write ``df`` to ``target`` all at once, unless ``target`` already exists.

    With ``keep_empty=False`` a table without rows is not stored.

    The rows go to a fresh staging folder beside the target first (its name
    starts with ``_``, so readers skip it) and the folder is then renamed into
    place. A restarted job finds the target committed and writes nothing; a
    crashed attempt leaves only an ignored staging folder. Returns whether this
    call committed the rows.
    """
    fs, hpath = _fs(spark, target)
    if fs.exists(hpath):
        return False
    parent = target.rstrip("/").rsplit("/", 1)[0]
    staging = f"{parent}/_staging-{uuid.uuid4().hex}"
    df.write.mode("error").parquet(staging)
    if not keep_empty and spark.read.schema(df.schema).parquet(staging).isEmpty():
        delete_folder(spark, staging)
        return False
    return publish_folder(spark, staging, target)


def publish_folder(spark: SparkSession, staging: str, target: str) -> bool:
    """Rename ``staging`` to ``target``; False if ``target`` exists already."""
    fs, hpath = _fs(spark, target)
    fs.mkdirs(hpath.getParent())
    if fs.exists(hpath):
        return False
    return bool(fs.rename(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(staging), hpath))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made in the same run."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def _write_manifest(spark: SparkSession, path: str, entries: dict[str, str]) -> None:
    temp = f"{path}/_MANIFEST.{uuid.uuid4().hex}"
    text = "".join(f"{key}\t{value}\n" for key, value in sorted(entries.items()))
    _write_text(spark, temp, text)
    fs, target = _fs(spark, f"{path}/MANIFEST")
    jvm = spark.sparkContext._jvm
    source = jvm.org.apache.hadoop.fs.Path(temp)
    if fs.exists(target):
        fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            target.toUri(), spark.sparkContext._jsc.hadoopConfiguration()
        )
        fc.rename(source, target, _rename_options(jvm, jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE))
    else:
        fs.rename(source, target)


def read_manifest(spark: SparkSession, path: str) -> dict[str, str]:
    fs, hpath = _fs(spark, f"{path}/MANIFEST")
    if not fs.exists(hpath):
        return {}
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    entries = {}
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        while line is not None:
            if line.strip():
                key, value = line.rstrip("\n").split("\t")
                entries[key] = value
            line = reader.readLine()
    finally:
        stream.close()
    return entries


def write_buckets(df: DataFrame, path: str, bucket_col: str, replace_buckets=None) -> None:
    """Write the buckets present in ``df`` as a new version of a bucketed store.

    The manifest maps each bucket to the folder holding its current rows. With
    ``replace_buckets`` (an iterable of bucket values) only those buckets change:
    each gets the rows ``df`` holds for it, or disappears when it has none, and
    every other bucket keeps its folder untouched.
    """
    spark = df.sparkSession
    version = f"v-{uuid.uuid4().hex}"
    df.write.mode("error").partitionBy(bucket_col).parquet(f"{path}/{version}")
    fs, vpath = _fs(spark, f"{path}/{version}")
    written = {}
    for status in fs.listStatus(vpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{bucket_col}="):
            written[name.split("=", 1)[1]] = f"{version}/{name}"
    entries = read_manifest(spark, path) if replace_buckets is not None else {}
    if replace_buckets is not None:
        for bucket in replace_buckets:
            entries.pop(str(bucket), None)
    entries.update(written)
    _write_manifest(spark, path, entries)


def read_buckets(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Rows of the current version of every bucket of the store at ``path``."""
    entries = read_manifest(spark, path)
    if not entries:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{folder}" for folder in entries.values()])
