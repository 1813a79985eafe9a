"""Recurring data-set drift as current monitoring files arrive.

Drift statistics depend on the data only through per-value counts, so
the stream keeps counts instead of rows: each batch counts the values
of its new current rows, adds them to the cumulative counts of the
previous batch and writes the sum under its own batch id (a replayed
batch finds its folders complete and writes nothing, so it is
idempotent). Each trigger therefore
reads one earlier version, whose size is bounded by the distinct values
seen, not by the rows or batches received. The drift of all rows
received so far is computed from these counts and the reference counts
and published under the batch id. The file source's checkpoint records
which files were read, so a restarted stream neither skips nor rereads
a file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators import drift
from weekcast.streaming.batches import finished_batches, read_batches, write_batch


def reference_counts(reference: DataFrame, columns) -> DataFrame:
    return drift.value_counts(reference.withColumn("_side_", F.lit(drift.REFERENCE)), columns, "_side_")


def previous_counts(spark: SparkSession, counts_dir: str, batch_id: int):
    """Cumulative current counts of the latest finished batch before
    ``batch_id``, or None for the first batch."""
    earlier = {b: path for b, path in finished_batches(spark, counts_dir).items() if b < batch_id}
    return spark.read.parquet(earlier[max(earlier)]) if earlier else None


def drift_publisher(spark: SparkSession, columns, numeric_of: dict, ref_counts_dir: str,
                    reference_rows: int, out_dir: str):
    """foreachBatch function: add the batch's counts, publish drift."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        counts_dir = f"{out_dir}/counts"
        new = drift.value_counts(batch.withColumn("_side_", F.lit(drift.CURRENT)), columns, "_side_")
        previous = previous_counts(spark, counts_dir, batch_id)
        write_batch(new if previous is None else drift.merge_counts(previous, new), counts_dir, batch_id)
        received = spark.read.parquet(finished_batches(spark, counts_dir)[batch_id])
        counts = drift.merge_counts(spark.read.parquet(ref_counts_dir), received)
        summary = drift.column_summary(counts, columns, numeric_of)
        result = drift.dataset_drift(drift.column_drift(counts, summary, reference_rows))
        write_batch(result.withColumn("batch_id", F.lit(batch_id)), f"{out_dir}/published", batch_id)
    return publish


def start_recurring_drift(spark: SparkSession, reference: DataFrame, source_dir: str, columns,
                          out_dir: str, checkpoint_dir: str, available_now: bool = True,
                          processing_time: str = "1 hour", files_per_batch: int | None = None):
    """Start the stream over current files in ``source_dir``; the
    reference frame is fixed and counted once."""
    types = dict(reference.dtypes)
    numeric_of = {c: types[c] != "string" for c in columns}
    ref_dir = f"{out_dir}/reference_counts/{uuid.uuid4().hex}"
    reference_counts(reference, columns).write.parquet(ref_dir)
    reference_rows = reference.count()
    reader = spark.readStream.schema(reference.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(source_dir).writeStream
              .foreachBatch(drift_publisher(spark, columns, numeric_of, ref_dir, reference_rows, out_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def published(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every published (batch_id, drift values) row."""
    return read_batches(spark, f"{out_dir}/published")


def latest_published(spark: SparkSession, out_dir: str) -> DataFrame:
    """The drift values of the last completed batch."""
    pub = published(spark, out_dir)
    last = pub.select(F.max("batch_id")).scalar()
    return pub.where(F.col("batch_id") == last).drop("batch_id")
