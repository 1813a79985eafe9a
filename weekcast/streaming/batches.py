"""Tables of stream batches that survive a stop in the middle of a write.

Every attempt at a batch writes a new folder. A last write of one row
records the attempt as finished, and readers follow these records alone,
so half-written folders are never read and a replayed batch lands once.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_FINISHED = "batch_id long, attempt string"


def finished_batches(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Folder of every finished batch."""
    try:
        rows = spark.read.schema(_FINISHED).parquet(f"{table_dir}/finished").collect()
    except AnalysisException:  # nothing was recorded yet
        return {}
    return {r.batch_id: f"{table_dir}/batches/{r.attempt}" for r in sorted(rows)}


def write_batch(batch: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write a batch, unless an earlier attempt at it has finished."""
    spark = batch.sparkSession
    if batch_id in finished_batches(spark, table_dir):
        return
    attempt = f"{batch_id}-{uuid.uuid4().hex}"
    batch.write.parquet(f"{table_dir}/batches/{attempt}")
    record = spark.createDataFrame([(batch_id, attempt)], _FINISHED)
    record.coalesce(1).write.mode("append").parquet(f"{table_dir}/finished")


def read_batches(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows of all finished batches."""
    return spark.read.parquet(*finished_batches(spark, table_dir).values())
