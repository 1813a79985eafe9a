"""Baseline forecasts and forecast / actual alignment.

Forecasts are long tables (date, series keys, forecast, method). A
forecast made on week ``w`` is dated ``w + days``; actuals are the
next-week targets dated the same way, and the two meet in an equi-join
on (date, keys) rather than by row position.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.operators.aggregation import CATEGORY, CITY, STATE, WEEK

LAST_VALUE = "latest_value_forecast"
MOVING_AVERAGE = "ma_forecast"
ACTUAL = "actual_value"
MODEL = "boosted_trees"

FORECAST_KEYS = [CATEGORY, CITY]


def last_value_forecast(df: DataFrame, keys=FORECAST_KEYS, value: str = "sales_amount_sum",
                        date_col: str = WEEK, days: int = 7) -> DataFrame:
    """Each row's value is the forecast for ``date + days``."""
    return df.select(
        F.date_add(F.col(date_col), days).alias(date_col),
        *keys,
        F.col(value).cast("double").alias("forecast"),
        F.lit(LAST_VALUE).alias("method"),
    )


def moving_average_forecast(df: DataFrame, keys=FORECAST_KEYS, value: str = "sales_amount_sum",
                            date_col: str = WEEK, days: int = 7, window: int = 3,
                            order=(WEEK, STATE)) -> DataFrame:
    """Mean of the row and up to ``window - 1`` earlier rows of its
    series (NULLs skipped, partial windows allowed), dated ``+ days``."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(1 - window, Window.currentRow)
    return df.select(
        F.date_add(F.col(date_col), days).alias(date_col),
        *keys,
        F.avg(F.col(value)).over(w).cast("double").alias("forecast"),
        F.lit(MOVING_AVERAGE).alias("method"),
    )


def actual_values(df: DataFrame, keys=FORECAST_KEYS, target: str = "target_1_semana",
                  date_col: str = WEEK, days: int = 7, zero_guard: float | None = 0.1) -> DataFrame:
    """Next-week actuals dated ``date + days``; an actual of 0 becomes
    ``zero_guard`` (so relative errors stay defined) unless it is None."""
    a = F.col(target).cast("double")
    if zero_guard is not None:
        a = F.when(a == 0, F.lit(float(zero_guard))).otherwise(a)
    return df.select(F.date_add(F.col(date_col), days).alias(date_col), *keys, a.alias("actual"))


def stack_forecasts(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing from a frame are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def baseline_forecasts(validation: DataFrame, keys=FORECAST_KEYS, days: int = 7) -> DataFrame:
    return stack_forecasts(
        last_value_forecast(validation, keys, days=days),
        moving_average_forecast(validation, keys, days=days),
    )


def pair_with_actuals(forecasts: DataFrame, actuals: DataFrame, keys=FORECAST_KEYS,
                      date_col: str = WEEK) -> DataFrame:
    """Inner join on (date, keys); pairs with a NULL forecast or actual
    drop out."""
    return forecasts.join(actuals, [date_col, *keys], "inner").where(
        F.col("forecast").isNotNull() & F.col("actual").isNotNull()
    )
