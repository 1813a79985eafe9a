"""Inspection jobs over the joined order table and the order lines.

They answer the questions asked before modelling: what is missing, how
values are distributed, which categories and city to model, over which
weeks, and how the chosen series look.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions import dates
from weekcast.operators import aggregation as agg
from weekcast.operators import grid
from weekcast.operators import preparation as prep
from weekcast.operators import profiling as prof
from weekcast.plans import weekly
from weekcast.session import work_dir
from weekcast.sources import calendar, tables

CATEGORICAL = ["order_status", agg.CATEGORY, agg.STATE, agg.CITY]


def item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.item_rollup(tables.order_lines(spark, data_dir))


def star(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables.raw_tables(spark, data_dir)
    return prep.order_star_join(t["orders"], prep.item_rollup(t["lines"]), t["products"], t["customers"])


def order_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its item roll-ups, product and customer."""
    return star(spark, data_dir)


def order_lines_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly.enriched_lines(spark, data_dir)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts per column of each raw table as stored and of the
    joined order table."""
    frames = [prof.null_profile(tables.read_table(spark, data_dir, name), name)
              for name in (tables.ORDERS, tables.ORDER_LINES, tables.PRODUCTS, tables.CUSTOMERS)]
    frames.append(prof.null_profile(star(spark, data_dir), "joined"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.distinct_counts(star(spark, data_dir), CATEGORICAL)


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.value_distribution(star(spark, data_dir), CATEGORICAL)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.top_values(prof.value_distribution(star(spark, data_dir), CATEGORICAL), 10)


# High-cardinality id columns whose distinct counts are estimated.
ID_COLUMNS = [
    (tables.ORDER_LINES, ["order_id", "product_id", "seller_id"]),
    (tables.ORDERS, ["customer_id"]),
    (tables.CUSTOMERS, ["customer_unique_id"]),
]


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = [prof.approx_distinct(tables.read_table(spark, data_dir, t, cols), t, cols)
              for t, cols in ID_COLUMNS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def records_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star(spark, data_dir)
    return s.groupBy(dates.week_start("order_purchase_timestamp").alias(agg.WEEK)).agg(
        F.count(F.lit(1)).alias("records")
    )


def segment_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five categories and top ten cities by in-range lines, ranked
    by rows descending, ties by value. Each list is a bounded top-k, so
    ranking its few rows needs no shuffle of the lines."""
    from pyspark.sql import Window

    lines = weekly.enriched_lines(spark, data_dir).select(agg.CATEGORY, agg.CITY).persist()
    parts = []
    for kind, col, n in (("category", agg.CATEGORY, weekly.N_CATEGORIES), ("city", agg.CITY, 10)):
        top = weekly.top_values(lines, col, n).select(F.lit(kind).alias("kind"), F.col(col).alias("value"), "rows")
        rank = F.row_number().over(Window.partitionBy("kind").orderBy(F.desc("rows"), F.asc("value")))
        parts.append(top.select("kind", rank.cast("int").alias("rank"), "value", "rows"))
    return parts[0].unionByName(parts[1])


def segment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-range, categorised order lines of the modelled segment."""
    return weekly.segment_filter(weekly.categorised(weekly.enriched_lines(spark, data_dir)))


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per segment series by day (mean over lines) and by week
    (sum)."""
    lines = segment_lines(spark, data_dir)
    keys = [agg.CATEGORY, agg.CITY]
    by_day = lines.groupBy(*keys, F.col(agg.DAY).alias("period")).agg(
        F.avg("sales_amount").cast("double").alias("value")).withColumn("grain", F.lit("day"))
    by_week = lines.groupBy(*keys, F.col(agg.WEEK).alias("period")).agg(
        F.sum("sales_amount").cast("double").alias("value")).withColumn("grain", F.lit("week"))
    return by_day.unionByName(by_week).select(*keys, "grain", "period", "value")


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.date_bounds(segment_lines(spark, data_dir), agg.DAY)


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.date_spine(grid.date_bounds(segment_lines(spark, data_dir), agg.DAY))


def series_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = weekly.categorised(weekly.enriched_lines(spark, data_dir))
    return grid.series_inventory(lines)


def series_date_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    _, city = weekly.weekly_tables(spark, data_dir, all_categories=False)
    return grid.series_date_grid(city).select(agg.WEEK, *agg.CITY_KEYS[1:])


def gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment city weekly rows for every series and week, sales zero-
    filled; series totals are unchanged."""
    _, city = weekly.weekly_tables(spark, data_dir, all_categories=False)
    filled = grid.gap_fill(grid.series_date_grid(city), city)
    return filled.select(*agg.CITY_KEYS, *agg.MEASURE_NAMES)


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = tables.read_table(spark, data_dir, tables.ORDERS, ["order_purchase_timestamp"])
    return calendar.holiday_calendar(calendar.years_of(orders, "order_purchase_timestamp"))


def holiday_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order flagged with a holiday on its own purchase day."""
    orders = tables.orders(spark, data_dir, ["order_id", "order_purchase_timestamp"])
    days = orders.select("order_id", dates.day_start("order_purchase_timestamp").alias(agg.DAY))
    flagged = prep.add_holidays(days, tables.holidays(spark, data_dir), on=agg.DAY)
    return flagged.select("order_id", agg.DAY, "holiday", "flag_holiday")


def new_client_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """First purchase per person (not per-order customer id), category
    and place."""
    lines = weekly.enriched_lines(spark, data_dir).drop("flag_new_client")
    people = tables.customers(spark, data_dir, ["customer_id", "customer_unique_id"])
    joined = lines.join(people, "customer_id", "left")
    keys = ["customer_unique_id", agg.CATEGORY, agg.STATE, agg.CITY]
    flagged = prep.first_purchase_flag(joined, keys=keys)
    return flagged.select("order_id", "product_id", "customer_unique_id", "flag_new_client")


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = weekly.categorised(weekly.enriched_lines(spark, data_dir))
    return agg.daily_stats(lines)


def all_series_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = weekly.categorised(weekly.enriched_lines(spark, data_dir))
    return agg.all_cities_weekly(lines)


def all_series_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly statistics of every category-state-city series, written."""
    return weekly.write_table(all_series_frame(spark, data_dir),
                              work_dir(spark, "all_series_weekly", fresh=True))


def approx_weekly_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = weekly.categorised(weekly.enriched_lines(spark, data_dir))
    return agg.approx_medians(lines)


OUTCOMES = ["repeated", "no_order", "out_of_range", "no_category", "no_place", "kept"]


def sales_reconciliation(spark: SparkSession, data_dir: str, first_month: str = prep.FIRST_MONTH,
                         last_month: str = prep.LAST_MONTH) -> DataFrame:
    """What became of every stored order line, in lines, priced units and revenue.

    Each line has the first outcome of ``OUTCOMES`` that applies, so the
    rows add up to the whole table; ``kept`` equals the totals of the
    weekly table of all series. Copies are counted per line key first, so
    each line meets its order, product and customer once.
    """
    lines = tables.read_table(spark, data_dir, tables.ORDER_LINES, ["order_id", "order_item_id", "product_id", "price"])
    lines = lines.groupBy("order_id", "order_item_id").agg(
        F.min("product_id").alias("product_id"), F.min("price").alias("price"), (F.count(F.lit(1)) - 1).alias("copies"))
    orders = tables.orders(spark, data_dir, ["order_id", "customer_id", "order_purchase_timestamp"])
    known = (
        lines.join(orders.withColumn("ordered", F.lit(True)), "order_id", "left")
        .join(tables.products(spark, data_dir, ["product_id", "product_category_name"]), "product_id", "left")
        .join(tables.customers(spark, data_dir), "customer_id", "left")
    )
    in_range = dates.month_range_filter("order_purchase_timestamp", first_month, last_month)
    outcome = (
        F.when(F.col("ordered").isNull(), "no_order")
        .when(~F.coalesce(in_range, F.lit(False)), "out_of_range")
        .when(F.col("product_category_name").isNull(), "no_category")
        .when(F.col("customer_state").isNull() | F.col("customer_city").isNull(), "no_place")
        .otherwise("kept")
    )
    priced = F.col("price").isNotNull().cast("long")
    totals = known.groupBy(outcome.alias("outcome")).agg(
        F.struct(F.count(F.lit(1)).alias("lines"), F.sum(priced).alias("units"), F.sum("price").alias("value")).alias("first"),
        F.struct(F.sum("copies").alias("lines"), F.sum(F.col("copies") * priced).alias("units"),
                 F.sum(F.col("copies") * F.col("price")).alias("value")).alias("repeated"),
    )
    rows = totals.select(F.explode(F.array(
        F.struct("outcome", "first.*"), F.struct(F.lit("repeated").alias("outcome"), "repeated.*"))).alias("r")).select("r.*")
    all_outcomes = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return all_outcomes.join(rows, "outcome", "left").groupBy("outcome").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in (("lines", "long"), ("units", "long"), ("value", "double"))])
