"""Readers for the shop's raw tables.

Each reader selects only the columns the jobs use, so Parquet scans
prune the rest, and removes the repeated rows the extracts are known to
carry. The tables guarantee that rows equal in their key (order id for
orders, order id and item number for order lines) are copies, so
removing rows repeated in every read column removes exactly the copies.
Both tables are hash-partitioned on order_id first: that one shuffle
serves the duplicate removal (a hash aggregate), the roll-up per
(order, product) and the join of lines with order headers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDERS = "shop_orders"
ORDER_LINES = "order_lines"
PRODUCTS = "catalog_products"
CUSTOMERS = "shoppers"
HOLIDAYS = "holiday_dates"
TUNING_RUNS = "tuning_runs"

# Columns each job needs from the raw tables, in declared order.
ORDER_COLUMNS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp"]
LINE_COLUMNS = ["order_id", "order_item_id", "product_id", "price", "freight_value"]
PRODUCT_COLUMNS = ["product_id", "product_category_name", "product_weight_g"]
CUSTOMER_COLUMNS = ["customer_id", "customer_state", "customer_city"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    """Read one Parquet table, optionally pruned to ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def orders(spark: SparkSession, data_dir: str, columns=ORDER_COLUMNS) -> DataFrame:
    """Order headers, one row per order id (arrival repeats removed)."""
    columns = [*(["order_id"] if "order_id" not in columns else []), *columns]
    return read_table(spark, data_dir, ORDERS, columns).repartition("order_id").distinct()


def order_lines(spark: SparkSession, data_dir: str, columns=LINE_COLUMNS) -> DataFrame:
    """Units sold, one row per (order id, item number). The row key is
    always read, so units of one product in one order stay apart."""
    columns = [*[k for k in ("order_id", "order_item_id") if k not in columns], *columns]
    return read_table(spark, data_dir, ORDER_LINES, columns).repartition("order_id").distinct()


def products(spark: SparkSession, data_dir: str, columns=PRODUCT_COLUMNS) -> DataFrame:
    """Product catalog (product id is unique)."""
    return read_table(spark, data_dir, PRODUCTS, columns)


def customers(spark: SparkSession, data_dir: str, columns=CUSTOMER_COLUMNS) -> DataFrame:
    """Customer places (customer id is unique)."""
    return read_table(spark, data_dir, CUSTOMERS, columns)


def holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday calendar as (holiday_date, holiday_name), repeats removed."""
    return read_table(spark, data_dir, HOLIDAYS, ["holiday_date", "holiday_name"]).distinct()


def tuning_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TUNING_RUNS)


def raw_tables(spark: SparkSession, data_dir: str) -> dict:
    """The four deduplicated inputs of the order star, keyed by role."""
    return {
        "orders": orders(spark, data_dir),
        "lines": order_lines(spark, data_dir),
        "products": products(spark, data_dir),
        "customers": customers(spark, data_dir),
    }
