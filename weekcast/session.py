"""Session helpers: where jobs keep the tables they write.

Jobs that must persist results (weekly tables, snapshots, models, run
logs, streaming checkpoints) write below the shared folder named by the
session's ``spark.checkpoint.dir``. On a cluster that folder must be on
shared storage, so it is never invented there. Only a local session
without the setting gets a fresh temporary folder, as tests do.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and the master is local, a new temporary folder
    is created and registered; on a cluster an unset folder is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder "
            "so that written tables survive the loss of an executor"
        )
    root = tempfile.mkdtemp(prefix="weekcast-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def parquet_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a readable Parquet table."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def work_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """Path below the checkpoint root for a job's written tables.

    ``fresh=True`` appends a unique suffix, so a run never overwrites
    another run's output and never has to delete anything.
    """
    path = "/".join([checkpoint_root(spark), "weekcast", *parts])
    if fresh:
        path = f"{path}/{uuid.uuid4().hex}"
    return path
