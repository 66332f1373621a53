"""Stored tables together with the runs that were added to them.

The tables a store starts from are read where they are and never rewritten.
Each run adds one folder that holds all it has produced, one subfolder per
table::

    path/run=1/trades/...  path/run=1/lot_ledger/...  path/run=1/load_audit/...

A run is written under a name that readers skip and becomes visible by one
rename, so its trades, ledger links, audits and quarantined lines appear
together or not at all. What a stopped run has left is never read; the next
one starts from the last complete run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparklots.sources.store import delete_folder, publish_folder
from sparklots.sources.tables import path_exists, read_table, subfolders, table_path


class RunStore:
    """Tables under ``root`` (``{root}/{name}.parquet``) and the runs stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str, root: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.root = root

    def runs(self) -> list[str]:
        """Folders of the complete runs, the first one first."""
        names = [name for name in subfolders(self.spark, self.path) if name.startswith("run=")]
        return [f"{self.path}/{name}" for name in sorted(names, key=lambda name: int(name[4:]))]

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Table ``name`` with the rows of all complete runs; a missing table has no rows."""
        columns = schema.fieldNames()
        tables = []
        if path_exists(self.spark, table_path(self.root, name)):
            tables.append(read_table(self.spark, self.root, name).select(*columns))
        added = [f"{run}/{name}" for run in self.runs() if path_exists(self.spark, f"{run}/{name}")]
        # Batches and ledger runs are folders of their own, whose names Spark reads as columns.
        tables += [self.spark.read.schema(schema).parquet(folder).select(*columns) for folder in added]
        if not tables:
            return self.spark.createDataFrame([], schema)
        result = tables[0]
        for table in tables[1:]:
            result = result.unionByName(table)
        return result

    def new_run(self) -> str:
        """A folder for the tables of a run, invisible until :meth:`publish`."""
        return f"{self.path}/_unfinished-{uuid.uuid4().hex}"

    def discard(self, run: str) -> None:
        """Delete the folder of a run that has nothing to add; only a name from :meth:`new_run` will do."""
        delete_folder(self.spark, run)

    def publish(self, run: str) -> None:
        """Make a finished run visible as the next one."""
        number = int(self.runs()[-1].rsplit("=", 1)[1]) + 1 if self.runs() else 1
        if not publish_folder(self.spark, run, f"{self.path}/run={number}"):
            raise RuntimeError(f"another run was added to {self.path} meanwhile; start this one again")
