"""Session settings and the shared folder that jobs write intermediate tables to.

Jobs that persist allocations, quarantine files or rewritten stores put them
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), so
that an executor lost mid-job never takes an intermediate result with it.
The folder is read from the session; only a local-mode session without one
gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, without a trailing slash.

    On a cluster the folder must be configured (``spark.checkpoint.dir``). A
    local-mode session, whose executors share one machine, gets a fresh
    temporary folder when none is set.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder that every "
                "executor can reach before running jobs that persist tables"
            )
        path = tempfile.mkdtemp(prefix="sparklots-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/sparklots/{job}/{uuid.uuid4().hex}"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the session options the jobs are designed for."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
