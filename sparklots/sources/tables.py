"""Readers and writers of the stored tables (Parquet).

Every table lives at ``{root}/{name}.parquet``. Reads go through
``spark.read.parquet`` so that Catalyst prunes columns and pushes filters into
the scan; writes are bulk Parquet writes, partitioned where later reads
filter on the partition column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "trades",
    "export_lines",
    "statement_lines",
    "securities",
    "accounts",
    "lot_ledger",
    "load_audit",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table of the data folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def write_parquet(df: DataFrame, path: str, mode: str = "error",
                  partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it (any scheme)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path) if status.isDirectory()]


def stream_source(root: str, name: str) -> str:
    """Path for ``readStream`` over table ``name``, stored as one file or a folder.

    The file stream source needs a folder or a glob; a one-character class
    turns the table path into a glob that matches exactly that path.
    """
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"
