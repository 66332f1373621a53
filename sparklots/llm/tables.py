"""Intermediate tables kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparklots.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    Later steps read the written files, so a lost executor never makes them
    repeat the work, and Spark plans their joins with the table's true size.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
