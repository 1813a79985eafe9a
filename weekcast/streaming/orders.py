"""Streaming ingest of arriving orders.

Orders arrive as files (an extract that lands over time). The stream
reads them with the declared schema, drops repeated orders across all
batches with streaming deduplication (its state is the set of order ids
seen, kept in the checkpoint's state store), adds the purchase week and
approval flag and appends to a Parquet table. The file sink and the
checkpoint together make every batch exactly-once, so a stopped stream
resumes where it left off without duplicates or gaps. Orders can arrive
arbitrarily late, so no watermark bounds the deduplication state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from weekcast.functions import dates
from weekcast.operators.preparation import approved_flag

ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("order_purchase_timestamp", T.TimestampNTZType()),
    T.StructField("order_approved_at", T.TimestampNTZType()),
    T.StructField("order_delivered_customer_date", T.TimestampNTZType()),
    T.StructField("order_estimated_delivery_date", T.TimestampNTZType()),
])

INGEST_COLUMNS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                  "order_purchase_date", "flag_approved_order"]


def order_stream(spark: SparkSession, source_dir: str, schema: T.StructType = ORDER_SCHEMA,
                 files_per_batch: int | None = None) -> DataFrame:
    """Arriving order files read with the declared schema. A file whose
    columns do not match the schema fails the batch."""
    reader = spark.readStream.schema(schema).option("mergeSchema", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def validate_schema(df: DataFrame, schema: T.StructType) -> None:
    """Fail unless ``df`` has every declared column with its type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    bad = [f.name for f in schema.fields if have.get(f.name) != f.dataType]
    if bad:
        raise ValueError(f"order files do not match the declared schema: {bad}")


def deduplicated_orders(stream: DataFrame) -> DataFrame:
    """One row per order id over the whole stream, with week and flag."""
    return stream.dropDuplicates(["order_id"]).select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        dates.week_start("order_purchase_timestamp").alias("order_purchase_date"),
        approved_flag("order_status").alias("flag_approved_order"),
    )


def start_order_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                       available_now: bool = True, processing_time: str = "1 hour",
                       files_per_batch: int | None = None):
    """Start the ingest; returns the running StreamingQuery."""
    stream = order_stream(spark, source_dir, files_per_batch=files_per_batch)
    validate_schema(stream, ORDER_SCHEMA)
    writer = (
        deduplicated_orders(stream).writeStream.format("parquet")
        .option("path", table_dir).option("checkpointLocation", checkpoint_dir).outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def run_order_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Process every available file, then return the order table."""
    q = start_order_ingest(spark, source_dir, table_dir, checkpoint_dir, files_per_batch=files_per_batch)
    q.awaitTermination()
    return spark.read.parquet(table_dir).select(*INGEST_COLUMNS)
