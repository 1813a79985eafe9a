"""Weekly orders, units and revenue per series, maintained from a stream.

Orders stream in; order lines, products and customers are static
tables. Lines are rolled up once per (order, category), so every joined
row is one order in one category and counting rows counts distinct
orders. Repeated orders are dropped across batches by streaming
deduplication; late orders, however late, update the state of their own
purchase week, since no watermark drops them.

The sink is a changelog: each batch writes the groups it changed under
its batch id (a replayed batch finds its folder complete and writes
nothing, so it is idempotent), and the current table is the latest
version of each group.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.functions import dates
from weekcast.operators.aggregation import CATEGORY, CITY, CITY_KEYS, STATE, WEEK
from weekcast.operators.preparation import FIRST_MONTH, LAST_MONTH
from weekcast.streaming.batches import read_batches, write_batch
from weekcast.streaming.orders import order_stream

UNIT_COLUMNS = [*CITY_KEYS, "orders", "sales_amount_sum", "sales_value_sum"]


def lines_by_order_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue per (order, category) from deduplicated lines."""
    return (
        lines.join(products.select("product_id", CATEGORY), "product_id", "inner")
        .where(F.col(CATEGORY).isNotNull())
        .groupBy("order_id", CATEGORY)
        .agg(F.count("price").alias("units"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"))
    )


def weekly_units(orders: DataFrame, by_category: DataFrame, customers: DataFrame,
                 first_month: str = FIRST_MONTH, last_month: str = LAST_MONTH) -> DataFrame:
    """Orders (stream or batch) to weekly totals per series."""
    kept = orders.dropDuplicates(["order_id"]).where(
        dates.month_range_filter("order_purchase_timestamp", first_month, last_month)
    )
    rows = (
        kept.select("order_id", "customer_id", dates.week_start("order_purchase_timestamp").alias(WEEK))
        .join(by_category, "order_id", "inner")
        .join(customers.select("customer_id", STATE, CITY), "customer_id", "inner")
        .where(F.col(STATE).isNotNull() & F.col(CITY).isNotNull())
    )
    return rows.groupBy(*CITY_KEYS).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("bigint").alias("sales_amount_sum"),
        F.sum("revenue").cast("double").alias("sales_value_sum"),
    )


def changelog_writer(table_dir: str):
    """foreachBatch sink in which each batch lands once, also if it is
    replayed after a stop."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch_id", F.lit(batch_id)), table_dir, batch_id)
    return write


def start_weekly_units(spark: SparkSession, source_dir: str, lines: DataFrame, products: DataFrame,
                       customers: DataFrame, table_dir: str, checkpoint_dir: str,
                       available_now: bool = True, processing_time: str = "1 hour",
                       files_per_batch: int | None = None, static_dir: str | None = None):
    """Start the stream; returns the running StreamingQuery.

    The static side of a stream-static join is evaluated again for every
    micro-batch, so each start writes the (order, category) roll-up of the
    lines once, to a new folder in ``static_dir`` (by default beside the
    checkpoint), and each batch only scans it.
    """
    static_dir = static_dir or f"{checkpoint_dir.rstrip('/')}_lines_by_category"
    static_dir = f"{static_dir}/{uuid.uuid4().hex}"
    lines_by_order_category(lines, products).write.parquet(static_dir)
    by_category = spark.read.parquet(static_dir)
    agg = weekly_units(order_stream(spark, source_dir, files_per_batch=files_per_batch), by_category, customers)
    writer = (agg.writeStream.outputMode("update").foreachBatch(changelog_writer(table_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Latest version of every group in the changelog."""
    log = read_batches(spark, table_dir)
    latest = Window.partitionBy(*CITY_KEYS).orderBy(F.desc("batch_id"))
    return log.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") == 1).select(*UNIT_COLUMNS)
