"""Forecast accuracy: RMSE, MAPE and relative errors.

All metrics are row-wise over (forecast, actual) pairs and are
computed with grouped aggregates, so partial sums combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.operators.aggregation import WEEK
from weekcast.operators.forecast import LAST_VALUE, MOVING_AVERAGE


def _err():
    return F.col("actual") - F.col("forecast")


def metric_exprs():
    """rmse, mape (percent) and count of the pairs."""
    e = _err()
    return [
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.lit(100.0) * F.avg(F.try_divide(F.abs(e), F.col("actual")))).alias("mape"),
        F.count(F.lit(1)).alias("count"),
    ]


def error_metrics(pairs: DataFrame, group_cols) -> DataFrame:
    """Metrics per group of ``group_cols`` (none: one row overall)."""
    group_cols = list(group_cols)
    if group_cols:
        return pairs.groupBy(*group_cols).agg(*metric_exprs())
    return pairs.agg(*metric_exprs())


def signed_error(pairs: DataFrame) -> DataFrame:
    """(actual - forecast) / actual per pair, as a fraction; positive
    means the forecast was too low."""
    return pairs.withColumn("signed_error", F.try_divide(_err(), F.col("actual")))


def cumulative_mape(pairs: DataFrame, keys, date_col: str = WEEK) -> DataFrame:
    """Running mean of |error| / actual along dates per ``keys``."""
    w = (Window.partitionBy(*keys).orderBy(date_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ape = F.try_divide(F.abs(_err()), F.col("actual"))
    return pairs.select(date_col, *keys, F.avg(ape).over(w).alias("historical_mape"))


def rolling_alerts(scored: DataFrame, keys, date_col: str, value: str, target: str, forecast: str,
                   weeks: int = 3, zero_guard: float = 0.1) -> DataFrame:
    """Where a model's recent error exceeds that of a baseline.

    ``scored`` has one row per series (``keys``) and week with the
    ``value`` of the week, the ``target`` it should foretell and the
    model's ``forecast``. Errors are RMSEs over the row and up to
    ``weeks - 1`` earlier ones; the baselines are the week's value and its
    mean over the same rows. One row per row with a target and baseline.
    """
    recent = Window.partitionBy(*keys).orderBy(date_col).rowsBetween(1 - weeks, Window.currentRow)
    actual = F.when(F.col(target) == 0, F.lit(zero_guard)).otherwise(F.col(target))

    def rmse(c):
        return F.sqrt(F.avg(F.pow(actual - F.col(c), 2)).over(recent))

    rows = scored.withColumn("_mean", F.avg(value).over(recent)).select(
        *keys, date_col, target, F.count(F.lit(1)).over(recent).alias("weeks"), rmse(forecast).alias("model_rmse"),
        F.array(F.struct(F.lit(LAST_VALUE).alias("baseline"), rmse(value).alias("baseline_rmse")),
                F.struct(F.lit(MOVING_AVERAGE).alias("baseline"), rmse("_mean").alias("baseline_rmse"))).alias("_baselines"),
    ).where(F.col(target).isNotNull())
    return rows.select(*keys, date_col, "weeks", "model_rmse", F.inline("_baselines")).withColumn(
        "alert", F.col("model_rmse") > F.col("baseline_rmse"))
