"""Baseline backtests on the validation weeks of a time split."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators import evaluation as ev
from weekcast.operators import features as feat
from weekcast.operators import forecast as fc
from weekcast.operators import split as spl
from weekcast.operators.aggregation import CATEGORY, CITY, WEEK
from weekcast.plans import weekly

KEYS = [CATEGORY, CITY]


def validation_frame(spark: SparkSession, data_dir: str, split_date=weekly.DEFAULT_SPLIT) -> DataFrame:
    return spl.validation_rows(weekly.training_frame(spark, data_dir, split_date))


def baseline_pairs(validation: DataFrame, keys=KEYS) -> DataFrame:
    """(forecast, actual) pairs of both baselines on validation rows."""
    return fc.pair_with_actuals(fc.baseline_forecasts(validation, keys), fc.actual_values(validation, keys), keys)


def stacked_forecasts(validation: DataFrame) -> DataFrame:
    """Both baselines and the unguarded actuals as one long table."""
    actual = fc.actual_values(validation, KEYS, zero_guard=None).select(
        WEEK, *KEYS, F.col("actual").alias("forecast"), F.lit(fc.ACTUAL).alias("method")
    )
    return fc.stack_forecasts(fc.baseline_forecasts(validation, KEYS), actual)


def stack_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stacked_forecasts(validation_frame(spark, data_dir))


def baseline_backtest(spark: SparkSession, data_dir: str, split_date=weekly.DEFAULT_SPLIT) -> DataFrame:
    """RMSE, MAPE and pair count per series and baseline method."""
    pairs = baseline_pairs(validation_frame(spark, data_dir, split_date))
    return ev.error_metrics(pairs, [*KEYS, "method"])


def overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = baseline_pairs(validation_frame(spark, data_dir))
    return ev.error_metrics(pairs, ["method"])


def category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = baseline_pairs(validation_frame(spark, data_dir))
    return ev.error_metrics(pairs, ["method", CATEGORY])


def signed_error_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = baseline_pairs(validation_frame(spark, data_dir))
    return ev.signed_error(pairs).select(WEEK, *KEYS, "method", "actual", "forecast", "signed_error")


def cumulative_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = baseline_pairs(validation_frame(spark, data_dir))
    return ev.cumulative_mape(pairs, [*KEYS, "method"]).select(
        WEEK, *KEYS, "method", "historical_mape"
    )


def split_dates(first: str, last: str, step_days: int = 7) -> list:
    d, end = _dt.date.fromisoformat(first), _dt.date.fromisoformat(last)
    out = []
    while d <= end:
        out.append(d)
        d += _dt.timedelta(days=step_days)
    return out


def rolling_backtest(spark: SparkSession, data_dir: str, first: str = "2018-03-06",
                     last: str = "2018-07-31", step_days: int = 7) -> DataFrame:
    """The baseline backtest repeated for every split date in a range.

    The model table and its targets are built once. Each row is repeated
    for the split dates whose validation weeks contain it (the dates are
    a parameter list, not data), and one window pass and one aggregation
    keyed by split date score all origins together.
    """
    labelled = feat.add_targets(weekly.build_features(spark, data_dir), horizons=(1,))
    dates = split_dates(first, last, step_days)
    gap = spl.gap_days(1)
    val = labelled.withColumn("split_date", F.explode(F.array(*[F.lit(d) for d in dates]))).where(
        F.col(WEEK) >= F.date_add(F.col("split_date"), gap)
    )
    keys = ["split_date", *KEYS]
    return ev.error_metrics(baseline_pairs(val, keys), [*keys, "method"])


def all_series_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-week last-value and moving-average forecasts of every
    category-state-city series from its latest weeks."""
    from pyspark.sql import Window

    from weekcast.operators.aggregation import STATE
    from weekcast.plans import profiling

    series = [CATEGORY, STATE, CITY]
    weekly_rows = profiling.all_series_weekly(spark, data_dir)
    w = Window.partitionBy(*series).orderBy(WEEK)
    last = Window.partitionBy(*series).orderBy(F.desc(WEEK))
    latest = weekly_rows.select(
        *series, WEEK, F.col("sales_amount_sum").cast("double").alias("lv"),
        F.avg("sales_amount_sum").over(w.rowsBetween(-2, 0)).alias("ma"),
        F.row_number().over(last).alias("_rn"),
    ).where(F.col("_rn") == 1)
    methods = F.explode(F.array(
        F.struct(F.lit(fc.LAST_VALUE).alias("method"), F.col("lv").alias("forecast")),
        F.struct(F.lit(fc.MOVING_AVERAGE).alias("method"), F.col("ma").alias("forecast")),
    ))
    return latest.select(*series, F.date_add(F.col(WEEK), 7).alias("forecast_week"), methods.alias("m")).select(
        *series, "m.method", "forecast_week", F.col("m.forecast").cast("double").alias("forecast")
    )


def horizon_backtest(spark: SparkSession, data_dir: str, split_date=weekly.DEFAULT_SPLIT,
                     horizons=(1, 2, 3, 4)) -> DataFrame:
    """Baseline accuracy 1..4 weeks ahead.

    For horizon h the validation rows start ``7 * h`` days after the
    split; each row's last value and three-row moving average (over that
    horizon's validation rows of its series) forecast the units ``h``
    rows later, scored row-wise (actual 0 scored as 0.1) per horizon and
    method. Shows how fast the baselines lose accuracy with distance.
    """
    from pyspark.sql import Window

    from weekcast.operators.aggregation import STATE

    model = weekly.build_features(spark, data_dir).select(WEEK, CATEGORY, STATE, CITY, feat.TARGET_SOURCE)
    labelled = feat.add_targets(model, horizons=horizons)
    per_h = F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(feat.target_name(h)).alias("target"),
                 spl.subset_column(split_date, h).alias("subset"))
        for h in horizons
    ]))
    rows = labelled.select(WEEK, CATEGORY, STATE, CITY, feat.TARGET_SOURCE, per_h.alias("t")).select(
        WEEK, CATEGORY, STATE, CITY, feat.TARGET_SOURCE, "t.*"
    ).where(F.col("subset") == spl.VALIDATION)
    w = Window.partitionBy("horizon", *KEYS).orderBy(WEEK, STATE).rowsBetween(-2, 0)
    actual = F.when(F.col("target") == 0, F.lit(0.1)).otherwise(F.col("target"))
    pairs = rows.select(
        "horizon", actual.alias("actual"), F.col(feat.TARGET_SOURCE).cast("double").alias("_lv"),
        F.avg(feat.TARGET_SOURCE).over(w).alias("_ma"),
    ).select(
        "horizon", "actual",
        F.explode(F.array(
            F.struct(F.lit(fc.LAST_VALUE).alias("method"), F.col("_lv").alias("forecast")),
            F.struct(F.lit(fc.MOVING_AVERAGE).alias("method"), F.col("_ma").alias("forecast")),
        )).alias("f"),
    ).select(F.col("horizon").cast("int").alias("horizon"), "f.method", "f.forecast", "actual").where(
        F.col("forecast").isNotNull() & F.col("actual").isNotNull()
    )
    return ev.error_metrics(pairs, ["horizon", "method"])


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weekly units per category in weeks flagged as holiday weeks
    and in the other weeks, over the national weekly table, with their
    ratio (NULL when a category has no week of one kind)."""
    national = weekly.national_weekly(spark, data_dir)
    by_kind = national.groupBy(CATEGORY).agg(
        F.avg(F.when(F.col("flag_holiday_max") == 1, F.col("sales_amount_sum"))).alias("holiday_mean_units"),
        F.avg(F.when(F.col("flag_holiday_max") == 0, F.col("sales_amount_sum"))).alias("other_mean_units"),
        F.count_if(F.col("flag_holiday_max") == 1).alias("holiday_weeks"),
        F.count_if(F.col("flag_holiday_max") == 0).alias("other_weeks"),
    )
    return by_kind.withColumn("lift", F.try_divide(F.col("holiday_mean_units"), F.col("other_mean_units")))


def forecast_ranges(spark: SparkSession, data_dir: str, low: int = 5, high: int = 95) -> DataFrame:
    """Next-week baseline forecasts of every series with a low and a high value.

    The range adds the ``low`` and ``high`` percentiles (observed values)
    of the series' own past errors to the forecast; it is NULL for a
    series without past errors. A series has one error a week at most, so
    its sorted errors stay short however many orders there are.
    """
    from pyspark.sql import Window

    from weekcast.operators.aggregation import STATE
    from weekcast.plans import profiling

    series, units = [CATEGORY, STATE, CITY], F.col(feat.TARGET_SOURCE)
    w = Window.partitionBy(*series).orderBy(WEEK)
    forecasts = F.explode(F.array(
        F.struct(F.lit(fc.LAST_VALUE).alias("method"), units.cast("double").alias("forecast")),
        F.struct(F.lit(fc.MOVING_AVERAGE).alias("method"), F.col("mean").alias("forecast")),
    ))
    rows = profiling.all_series_weekly(spark, data_dir).select(
        *series, WEEK, units, F.lead(units).over(w).alias("next"), F.avg(units).over(w.rowsBetween(-2, 0)).alias("mean"),
    ).select(*series, WEEK, "next", forecasts.alias("f")).select(*series, WEEK, "next", "f.*")
    latest = rows.groupBy(*series, "method").agg(
        F.date_add(F.max(WEEK), 7).alias("forecast_week"), F.max_by("forecast", WEEK).alias("forecast"),
        F.sort_array(F.collect_list(F.col("next") - F.col("forecast"))).alias("past"),
    ).withColumn("errors", F.size("past").cast("long"))

    def bound(percent: int):
        place = F.ceil(F.col("errors") * percent / 100) - 1
        return F.col("forecast") + F.get("past", place.cast("int"))

    return latest.select(*series, "method", "forecast_week", "forecast", "errors", bound(low).alias("low"), bound(high).alias("high"))
