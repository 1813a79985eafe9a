"""Stored results brought up to date with new orders.

A month's orders touch few of the weeks on record. Instead of computing all
weeks anew, the update finds the series that get new lines and renews only
their rows, from the week of the earliest new line on. Earlier weeks can't
change: a late order may take the new-client flag from a later purchase,
never from an earlier one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.functions import dates
from weekcast.operators import aggregation as agg
from weekcast.operators import features as feat
from weekcast.operators import preparation as prep
from weekcast.operators import split as spl
from weekcast.operators.aggregation import CATEGORY, CITY, STATE, WEEK
from weekcast.plans import weekly
from weekcast.session import work_dir
from weekcast.sources import tables
from weekcast.sources.versioned import VersionedStore

SERIES = [CATEGORY, STATE, CITY]


def month() -> Column:
    return F.date_format(WEEK, "yyyy-MM")


def create_weekly_store(store: VersionedStore, data_dir: str, orders: DataFrame) -> None:
    """Store ``orders`` (deduplicated headers) and the weekly table of all their series."""
    lines = weekly.categorised(weekly.enriched_lines(store.spark, data_dir, orders=orders))
    store.publish(orders=(orders, F.lit("first")), weekly=(agg.all_cities_weekly(lines), month()))


def _lines_of(spark: SparkSession, data_dir: str, orders: DataFrame, series: DataFrame | None = None) -> DataFrame:
    """Enriched lines of ``orders``; with ``series``, only what their rows need.

    Products, customers, orders and order lines are reduced before they are joined.
    """
    raw = tables.raw_tables(spark, data_dir) | {"orders": orders}
    if series is not None:
        raw["products"] = raw["products"].join(series.select(CATEGORY).distinct(), CATEGORY, "left_semi")
        raw["customers"] = raw["customers"].join(series.select(STATE, CITY).distinct(), [STATE, CITY], "left_semi")
        raw["orders"] = orders.join(raw["customers"], "customer_id", "left_semi")
    raw["lines"] = raw["lines"].join(raw["orders"], "order_id", "left_semi")
    return weekly.categorised(prep.order_lines_table(raw, tables.holidays(spark, data_dir)))


def _orders_of_later_customers(spark: SparkSession, data_dir: str, orders: DataFrame, since: DataFrame) -> DataFrame:
    """All orders of customers who ordered in or after the first week that is renewed in their place.

    Older orders matter only where they make a later purchase a repeated one.
    """
    places = since.groupBy(STATE, CITY).agg(F.min("since").alias("since"))
    located = tables.customers(spark, data_dir).join(places, [STATE, CITY]).select("customer_id", "since")
    later = F.max(dates.week_start("order_purchase_timestamp") >= F.col("since")).over(Window.partitionBy("customer_id"))
    return orders.join(located, "customer_id").withColumn("later", later).where("later").select(*tables.ORDER_COLUMNS)


def update_weekly_store(store: VersionedStore, data_dir: str, arrived: DataFrame) -> DataFrame:
    """Add ``arrived`` orders to the stored weekly table; return the renewed rows.

    Orders that the store knows already are left out, so the same update
    again changes nothing and returns no row. Orders and weekly rows are
    published together.
    """
    spark, stored_orders = store.spark, store.read("orders")
    folder = work_dir(spark, "weekly_update", fresh=True)
    new = weekly.write_table(arrived.select(*tables.ORDER_COLUMNS).distinct().join(stored_orders, "order_id", "left_anti"), f"{folder}/orders")
    if new.isEmpty():
        return store.read("weekly").where(F.lit(False))
    lines = _lines_of(spark, data_dir, new).where(reduce(Column.__and__, [F.col(c).isNotNull() for c in SERIES]))
    since = weekly.write_table(lines.groupBy(*SERIES).agg(F.min(WEEK).alias("since")), f"{folder}/since")
    later = weekly.write_table(_orders_of_later_customers(spark, data_dir, stored_orders.unionByName(new), since), f"{folder}/later_orders")
    affected = _lines_of(spark, data_dir, later, since).join(since, SERIES).where(F.col(WEEK) >= F.col("since"))
    renewed = weekly.write_table(agg.all_cities_weekly(affected), f"{folder}/renewed")
    added = {"orders": (new, F.lit(folder.rsplit("/", 1)[1]))}
    months = {r[0] for r in renewed.select(month()).distinct().collect()}
    if months:
        known = {part for table, part in store.valid()[1] if table == "weekly"}
        rows = renewed
        if months & known:
            rows = store.read("weekly", months & known).join(renewed, agg.CITY_KEYS, "left_anti").unionByName(renewed)
        added["weekly"] = (rows, month())
    store.publish(**added)
    return renewed


def segment_lists(spark: SparkSession, data_dir: str) -> tuple[list[str], list[str]]:
    """Categories and cities of the modelled segment."""
    lines = weekly.categorised(weekly.enriched_lines(spark, data_dir)).select(CATEGORY, CITY).persist()
    try:
        return tuple([r[0] for r in weekly.top_values(lines, column, n).collect()]
                     for column, n in ((CATEGORY, weekly.N_CATEGORIES), (CITY, weekly.N_CITIES)))
    finally:
        lines.unpersist()


def store_snapshots(store: VersionedStore, data_dir: str, split_dates: list[str], categories: list[str], cities: list[str],
                    orders: DataFrame | None = None) -> None:
    """Write the training and validation rows of each split date, all model
    columns included, in place of those of an earlier run."""
    national, city = weekly.weekly_tables(store.spark, data_dir, all_categories=False, categories=categories, cities=cities, orders=orders)
    model = feat.model_table(city, national)
    for day in split_dates:
        spl.replace_snapshot(weekly.training_frame(store.spark, data_dir, day, model=model), store, day)
