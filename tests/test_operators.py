"""Hand-worked cases for the preparation, feature and forecast operators."""

import datetime as dt
import math

from pyspark.sql import functions as F

from weekcast.functions import dates
from weekcast.operators import aggregation as agg
from weekcast.operators import evaluation as ev
from weekcast.operators import features as feat
from weekcast.operators import forecast as fc
from weekcast.operators import grid
from weekcast.operators import preparation as prep
from weekcast.operators import split as spl
from weekcast.sources import calendar

D = dt.date
TS = dt.datetime


def test_period_stats_without_keys(spark):
    rows = [(1000, 75.0, 5.0, 30.0), (500, 150.0, 5.0, 100.0), (800, 100.0, 5.0, 30.0), (300, 50.0, 5.0, 55.0)]
    df = spark.createDataFrame(rows, "daytime_in_minutes int, sales_value double, freight double, product_weight_g double")
    df = df.select("*", F.lit(2017).alias("year"), F.lit(5).alias("month"), F.lit(20).alias("day_of_month"),
                   F.lit(0).alias("flag_holiday"), F.lit(1).alias("flag_approved_order"),
                   F.lit(1).alias("flag_new_client"), F.lit(1).cast("bigint").alias("sales_amount"))
    r = agg.period_stats(df, []).first().asDict()
    assert len(r) == 26
    assert r["year_min"] == 2017 and r["month_min"] == 5 and r["day_of_month_max"] == 20
    assert r["daytime_in_minutes_mean"] == 650 and r["daytime_in_minutes_median"] == 650
    assert r["daytime_in_minutes_min"] == 300 and r["daytime_in_minutes_max"] == 1000
    assert r["sales_amount_sum"] == 4 and r["sales_amount_median"] == 1
    assert r["sales_value_sum"] == 375 and r["sales_value_mean"] == 93.75 and r["sales_value_median"] == 87.5
    assert r["freight_median"] == 5 and r["product_weight_g_mean"] == 53.75
    assert r["product_weight_g_median"] == 42.5


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_of_many_cities_meet_before_they_are_aggregated(spark):
    rows = [(D(2018, 1, 1), "toys", "SP", c, 10 * i, float(i)) for i, c in enumerate(["a", "b", "a", None, "a"])]
    df = spark.createDataFrame(rows, f"{agg.WEEK} date, {agg.CATEGORY} string, {agg.STATE} string, {agg.CITY} string, "
                                     "daytime_in_minutes int, sales_value double")
    df = df.select("*", *[F.lit(1).alias(c) for c in dict.fromkeys(c for c, _, _ in agg.MEASURES) if c not in df.columns])
    got = agg.all_cities_weekly(df)
    assert plan_of(got).index("partial_min") < plan_of(got).index("Exchange")
    assert sorted(got.collect()) == sorted(agg.city_weekly(df).collect())
    assert {r.customer_city: (r.sales_value_sum, r.daytime_in_minutes_median) for r in got.collect()} == {"a": (6.0, 20.0), "b": (1.0, 10.0)}


def test_series_meet_before_the_national_measures_are_joined(spark):
    measures = [F.col("id").cast("double").alias(m) for m in agg.MEASURE_NAMES]
    week = F.date_add(F.lit(D(2018, 1, 1)), (7 * F.col("id")).cast("int"))
    always = lambda value, name: F.when(F.col("id") >= 0, value).alias(name)  # a plain literal would need no shuffle
    keys = [week.alias(agg.WEEK), always("toys", agg.CATEGORY)]
    national = spark.range(3).select(*keys, *measures)
    city = spark.range(4).select(*keys, always("SP", agg.STATE), always("a", agg.CITY), *measures)
    table = feat.model_table(city, national)
    plan = plan_of(table)
    assert plan.count("Exchange hashpartitioning") == 1 and plan.index("Join") < plan.index("Exchange hashpartitioning")
    rows = table.orderBy(agg.WEEK).collect()
    assert [r.freight_mean_national for r in rows] == [0.0, 1.0, 2.0, None]
    assert [r.freight_mean_national_lag for r in rows] == [None, 0.0, 1.0, 2.0]


def test_week_start_and_minute(spark):
    df = spark.createDataFrame([(TS(2017, 1, 1, 10, 30, 59),)], "ts timestamp_ntz")
    r = df.select(dates.week_start("ts").alias("w"), dates.minute_of_day("ts").alias("m"),
                  dates.weekday_name(dates.day_start("ts")).alias("d")).first()
    assert r.w == D(2016, 12, 26) and r.m == 630 and r.d == "Sunday"


def test_month_range_keeps_all_of_last_month(spark):
    df = spark.createDataFrame([(TS(2018, 8, 31, 23, 59, 59),), (TS(2018, 9, 1),), (TS(2016, 12, 31, 23, 0),)],
                               "ts timestamp_ntz")
    kept = df.where(dates.month_range_filter("ts", "2017-01", "2018-08")).collect()
    assert [r.ts for r in kept] == [TS(2018, 8, 31, 23, 59, 59)]


def test_approved_flag(spark):
    df = spark.createDataFrame([("delivered",), ("canceled",), ("unavailable",), (None,), ("CANCELED",)], "s string")
    assert [r[0] for r in df.select(prep.approved_flag("s")).collect()] == [1, 0, 0, 1, 1]


def test_item_rollup_counts_priced_units(spark):
    lines = spark.createDataFrame(
        [("o1", 1, "p1", 10.0, 1.0), ("o1", 2, "p1", 10.0, None), ("o1", 3, "p1", None, 2.0),
         ("o2", 1, "p2", None, None)],
        "order_id string, order_item_id int, product_id string, price double, freight_value double")
    got = {(r.order_id, r.product_id): (r.sales_amount, r.sales_value, r.freight)
           for r in prep.item_rollup(lines).collect()}
    assert got == {("o1", "p1"): (2, 20.0, 3.0), ("o2", "p2"): (0, 0.0, 0.0)}


def test_holiday_by_week_start_and_by_day(spark):
    df = spark.createDataFrame([(D(2017, 5, 1), D(2017, 5, 3)), (D(2017, 9, 4), D(2017, 9, 7))],
                               "order_purchase_date date, order_purchase_original_date date")
    hol = spark.createDataFrame([(D(2017, 5, 1), "labour_day"), (D(2017, 9, 7), "independence_day"),
                                 (D(2017, 9, 7), "another_day")], "holiday_date date, holiday_name string")
    by_week = prep.add_holidays(df, hol).orderBy("order_purchase_date").collect()
    by_day = prep.add_holidays(df, hol, on="order_purchase_original_date").orderBy("order_purchase_date").collect()
    assert [r.flag_holiday for r in by_week] == [1, 0]
    assert [(r.flag_holiday, r.holiday) for r in by_day] == [(0, "missing"), (1, "another_day")]


def test_first_purchase_flag(spark):
    df = spark.createDataFrame(
        [("c1", "cat", "S", "X", TS(2017, 1, 2), "o2", "p1"), ("c1", "cat", "S", "X", TS(2017, 1, 1), "o1", "p1"),
         ("c1", "cat", "S", "X", TS(2017, 1, 1), "o1", "p0"), ("c2", None, "S", "X", TS(2017, 1, 1), "o3", "p1")],
        "customer_id string, product_category_name string, customer_state string, customer_city string, "
        "order_purchase_timestamp timestamp_ntz, order_id string, product_id string")
    got = {(r.order_id, r.product_id): r.flag_new_client for r in prep.first_purchase_flag(df).collect()}
    assert got == {("o1", "p0"): 1, ("o1", "p1"): 0, ("o2", "p1"): 0, ("o3", "p1"): 0}


def _weekly(spark, rows):
    return spark.createDataFrame(rows, "order_purchase_date date, product_category_name string, "
                                       "customer_state string, customer_city string, sales_amount_sum bigint")


def test_gap_fill_then_lags(spark):
    weekly = _weekly(spark, [(D(2018, 1, 1), "c", "S", "X", 3), (D(2018, 1, 15), "c", "S", "X", 5)])
    weekly = weekly.select("*", *[F.lit(None).cast("double").alias(m) for m in agg.MEASURE_NAMES
                                  if m != "sales_amount_sum"])
    unfilled = feat.add_history_features(weekly, ["sales_amount_sum"]).orderBy(agg.WEEK).collect()
    assert [r.sales_amount_sum_lag for r in unfilled] == [None, 3]
    filled = grid.gap_fill(grid.series_date_grid(weekly), weekly)
    got = feat.add_history_features(filled, ["sales_amount_sum"]).orderBy(agg.WEEK).collect()
    assert [r.sales_amount_sum for r in got] == [3, 0, 5]
    assert [r.sales_amount_sum_lag for r in got] == [None, 3, 0]
    assert filled.agg(F.sum("sales_amount_sum")).first()[0] == 8


def test_expanding_mean_and_deviation(spark):
    rows = [(D(2018, 1, 1) + dt.timedelta(days=7 * i), "c", "S", "X", v) for i, v in enumerate([2, None, 4, 0])]
    got = feat.add_history_features(_weekly(spark, rows), ["sales_amount_sum"]).orderBy(agg.WEEK).collect()
    assert [r.sales_amount_sum_historical_mean for r in got] == [2, None, 2, 1.5]
    assert [r.sales_amount_sum_historical_diff for r in got] == [0, None, 1, -1]
    zeros = [(D(2018, 1, 1) + dt.timedelta(days=7 * i), "c", "S", "X", 0) for i in range(2)]
    z = feat.add_history_features(_weekly(spark, zeros), ["sales_amount_sum"]).collect()
    assert [r.sales_amount_sum_historical_diff for r in z] == [None, None]


def test_temporal_split_discards_gap_week(spark):
    df = spark.createDataFrame([(D(2018, 4, 30),), (D(2018, 5, 7),), (D(2018, 5, 14),)], "order_purchase_date date")
    got = {r.order_purchase_date: r.subset for r in spl.temporal_split(df, "2018-05-01").collect()}
    assert got == {D(2018, 4, 30): "train", D(2018, 5, 14): "validation"}


def test_moving_average_forecast(spark):
    rows = [(D(2018, 1, 1) + dt.timedelta(days=7 * i), "c", "S", "X", v) for i, v in enumerate([10, 20, 30, 40])]
    got = fc.moving_average_forecast(_weekly(spark, rows)).orderBy(agg.WEEK).collect()
    assert [r.forecast for r in got] == [10, 15, 20, 30]
    assert got[0].order_purchase_date == D(2018, 1, 8)


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (-0.5,)], "x double")
    assert [r[0] for r in df.select(F.bround("x", 0)).collect()] == [0, 2, 2, 0]


def _pairs(spark):
    return spark.createDataFrame(
        [(D(2018, 1, 1), "c", "X", "m", 10.0, 12.0), (D(2018, 1, 8), "c", "X", "m", 20.0, 15.0)],
        "order_purchase_date date, product_category_name string, customer_city string, method string, "
        "actual double, forecast double")


def test_metrics_are_row_wise(spark):
    r = ev.error_metrics(_pairs(spark), []).first()
    assert math.isclose(r.rmse, 3.807887, rel_tol=1e-6) and math.isclose(r.mape, 22.5) and r["count"] == 2


def test_signed_and_cumulative_error(spark):
    pairs = _pairs(spark)
    signed = [r.signed_error for r in ev.signed_error(pairs).orderBy(agg.WEEK).collect()]
    assert [round(x, 9) for x in signed] == [-0.2, 0.25]
    cum = ev.cumulative_mape(pairs, ["product_category_name", "customer_city", "method"]).orderBy(agg.WEEK)
    assert [round(r.historical_mape, 9) for r in cum.collect()] == [0.2, 0.225]


def test_holiday_calendar_matches_stored_dates(spark, small_dir):
    years = spark.createDataFrame([(y,) for y in range(2016, 2020)], "year int")
    cal = calendar.holiday_calendar(years)
    easter = {r.year: r.holiday_date for r in cal.where(F.col("holiday_name") == "easter").collect()}
    assert easter == {2016: D(2016, 3, 27), 2017: D(2017, 4, 16), 2018: D(2018, 4, 1), 2019: D(2019, 4, 21)}
    stored = {r[0] for r in spark.read.parquet(f"{small_dir}/holiday_dates.parquet").select("holiday_date").collect()}
    assert {r.holiday_date for r in cal.collect()} == stored


def test_segment_takes_given_values(spark):
    from weekcast.plans import weekly

    lines = spark.createDataFrame([("toys", "x")] * 3 + [("toys", "y"), ("garden", "y"), ("garden", None), (None, "y")],
                                  "product_category_name string, customer_city string")
    rows = lambda **kw: sorted(map(tuple, weekly.segment_filter(lines, n_categories=1, n_cities=1, **kw).select(*lines.columns).collect()))
    assert rows() == [("toys", "x")] * 3
    assert rows(categories=["garden"], cities=["y"]) == [("garden", "y")]
    assert rows(cities=["y"]) == [("toys", "y")]
    assert rows(categories=[]) == []
