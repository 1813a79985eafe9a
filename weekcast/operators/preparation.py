"""Order preparation: roll-up, star join and enrichment of order lines.

Partitioning plan. Order lines are hash-partitioned once on
``order_id`` by the reader; that single shuffle satisfies the duplicate removal on
(order_id, order_item_id), the roll-up on (order_id, product_id) and the
join with order headers on order_id, so the largest table moves over the
network once. Product and customer joins are left to adaptive execution:
it broadcasts a side whose measured size is small and otherwise splits
skewed join partitions (one product can hold a tenth of all lines).
The holiday calendar is reduced to one row per date before it is
broadcast, so its size is bounded by the days it covers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions import dates

STAR_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp",
    "product_id", "sales_amount", "sales_value", "freight",
    "product_category_name", "product_weight_g", "customer_state", "customer_city",
]

ENRICHED_COLUMNS = STAR_COLUMNS + [
    "order_purchase_date", "order_purchase_original_date", "order_purchase_month",
    "daytime_in_minutes", "year", "month", "day_of_month", "weekday",
    "flag_approved_order", "holiday", "flag_holiday", "flag_new_client",
]

# Order statuses that mark an order as not approved.
NOT_APPROVED_STATUSES = ["canceled", "unavailable"]

# Months of purchase kept for modelling, inclusive.
FIRST_MONTH = "2017-01"
LAST_MONTH = "2018-08"

# Place and product keys that define a "new client" (first purchase).
NEW_CLIENT_KEYS = ["customer_id", "product_category_name", "customer_state", "customer_city"]


def item_rollup(lines: DataFrame) -> DataFrame:
    """One row per (order, product): units with a price, revenue, freight.

    ``sales_amount`` counts rows with a non-NULL price; sums over no
    values are 0. Lines already hash-partitioned on order_id (as the
    reader returns them) are rolled up without another shuffle.
    """
    return lines.groupBy("order_id", "product_id").agg(
        F.count("price").alias("sales_amount"),
        F.coalesce(F.sum("price"), F.lit(0.0)).cast("double").alias("sales_value"),
        F.coalesce(F.sum("freight_value"), F.lit(0.0)).cast("double").alias("freight"),
    )


def order_star_join(orders: DataFrame, rollup: DataFrame, products: DataFrame,
                    customers: DataFrame) -> DataFrame:
    """Orders LEFT roll-ups LEFT products LEFT customers.

    Every order appears; an order without lines has one row with NULL
    product and measures. Lines of unknown orders drop out.
    """
    star = (
        orders.join(rollup, "order_id", "left")
        .join(products, "product_id", "left")
        .join(customers, "customer_id", "left")
    )
    return star.select(*STAR_COLUMNS)


def approved_flag(status) -> F.Column:
    """0 for the not-approved statuses, else 1 (a NULL status gives 1)."""
    s = F.col(status) if isinstance(status, str) else status
    return F.when(s.isin(*NOT_APPROVED_STATUSES), 0).otherwise(1).cast("int")


def add_calendar_columns(df: DataFrame, ts: str = "order_purchase_timestamp") -> DataFrame:
    """Week (Monday), day, month, minute of day and day parts."""
    day = dates.day_start(ts)
    return df.select(
        "*",
        dates.week_start(ts).alias("order_purchase_date"),
        day.alias("order_purchase_original_date"),
        dates.month_start(ts).alias("order_purchase_month"),
        dates.minute_of_day(ts).alias("daytime_in_minutes"),
        F.year(day).cast("int").alias("year"),
        F.month(day).cast("int").alias("month"),
        F.dayofmonth(day).cast("int").alias("day_of_month"),
        dates.weekday_name(day).alias("weekday"),
    )


def calendar_by_date(holidays: DataFrame) -> DataFrame:
    """One row per date: the smallest holiday name on it."""
    return holidays.groupBy(F.col("holiday_date").alias("_holiday_date")).agg(
        F.min("holiday_name").alias("_holiday_name")
    )


def add_holidays(df: DataFrame, holidays: DataFrame, on: str = "order_purchase_date") -> DataFrame:
    """Attach ``holiday`` (or ``'missing'``) and ``flag_holiday``.

    ``on`` is the date column matched against holiday dates: the week
    start by default (only holidays falling on a Monday flag a week) or
    the purchase day for calendar-day matching.
    """
    cal = F.broadcast(calendar_by_date(holidays))
    joined = df.join(cal, F.col(on) == F.col("_holiday_date"), "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.coalesce(F.col("_holiday_name"), F.lit("missing")).alias("holiday"),
        F.when(F.col("_holiday_name").isNotNull(), 1).otherwise(0).cast("int").alias("flag_holiday"),
    )


def first_purchase_flag(df: DataFrame, keys=NEW_CLIENT_KEYS,
                        order=("order_purchase_timestamp", "order_id", "product_id"),
                        name: str = "flag_new_client") -> DataFrame:
    """1 on the first row of each ``keys`` group by ``order``, else 0.

    Rows with a NULL key get 0; they are dealt out by a hash of the row,
    so they never gather in one group. The input is evaluated once.
    """
    known = reduce(lambda x, y: x & y, [F.col(k).isNotNull() for k in keys])
    group = Window.partitionBy(*keys, F.when(~known, F.xxhash64(*order)))
    first = known & (F.row_number().over(group.orderBy(*order)) == 1)
    return df.select("*", F.when(first, 1).otherwise(0).cast("int").alias(name))


def enrich_order_lines(star: DataFrame, holidays: DataFrame, first_month: str = FIRST_MONTH,
                       last_month: str = LAST_MONTH, holiday_on: str = "order_purchase_date",
                       client_keys=NEW_CLIENT_KEYS) -> DataFrame:
    """The order-lines table: star rows in the month range with calendar,
    approval, holiday and new-client columns."""
    in_range = star.where(
        dates.month_range_filter("order_purchase_timestamp", first_month, last_month)
    )
    df = first_purchase_flag(in_range, keys=client_keys)
    df = add_calendar_columns(df)
    df = df.withColumn("flag_approved_order", approved_flag("order_status"))
    df = add_holidays(df, holidays, on=holiday_on)
    return df.select(*ENRICHED_COLUMNS)


def order_lines_table(tables: dict, holidays: DataFrame, **kwargs) -> DataFrame:
    """Raw (deduplicated) tables to the enriched order-lines table."""
    rollup = item_rollup(tables["lines"])
    star = order_star_join(tables["orders"], rollup, tables["products"], tables["customers"])
    return enrich_order_lines(star, holidays, **kwargs)
