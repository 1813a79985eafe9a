"""Time-series features over the weekly panel.

A series is a (category, city) pair by default, ordered by week with
the state breaking ties, so two cities that share a name in different
states interleave deterministically. All lags, running means and leads
are added in one projection over one window specification, which Spark
evaluates in a single Window operator after one sort per series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.operators.aggregation import CATEGORY, CITY, MEASURE_NAMES, NATIONAL_KEYS, STATE, WEEK

SERIES_KEYS = [CATEGORY, CITY]
SERIES_ORDER = [WEEK, STATE]

NATIONAL_SUFFIX = "_national"

# The history features, in the order their columns are added. One name
# appears twice in the source list of the original workload; the second
# occurrence adds nothing, so each feature is listed once.
HISTORY_FEATURES = [
    "flag_approved_order_mean",
    "daytime_in_minutes_mean",
    "sales_amount_mean",
    "sales_amount_sum",
    "sales_value_sum",
    "freight_mean",
    "product_weight_g_mean",
    "flag_approved_order_mean_national",
    "flag_new_client_mean",
    "flag_new_client_mean_national",
    "daytime_in_minutes_mean_national",
    "sales_amount_mean_national",
    "freight_mean_national",
    "product_weight_g_mean_national",
]

# Row offsets of the lag features and their suffixes.
LAGS = [(1, "_lag"), (2, "_lag2"), (3, "_lag3"), (4, "_lag4"), (12, "_lag12")]

TARGET_SOURCE = "sales_amount_sum"


def target_name(horizon: int) -> str:
    return f"target_{horizon}_semana"


def series_window(keys=SERIES_KEYS, order=SERIES_ORDER):
    return Window.partitionBy(*keys).orderBy(*order)


def national_context_join(city: DataFrame, national: DataFrame) -> DataFrame:
    """City weekly rows LEFT national rows of the same week and category;
    the national measures get the ``_national`` suffix."""
    nat = national.select(
        *NATIONAL_KEYS, *[F.col(m).alias(m + NATIONAL_SUFFIX) for m in MEASURE_NAMES]
    )
    return city.join(nat, NATIONAL_KEYS, "left")


def history_columns(features=HISTORY_FEATURES, keys=SERIES_KEYS, order=SERIES_ORDER):
    """Lag, expanding-mean and relative-deviation columns.

    The expanding mean is the running sum over the series divided by the
    row number, current row included; it is NULL on a NULL row, while
    that row still counts in later denominators. The deviation is
    (value - mean) / mean, NULL where the mean is 0.
    """
    w = series_window(keys, order)
    cum = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rn = F.row_number().over(w)
    cols = []
    for f in features:
        c = F.col(f)
        for k, suffix in LAGS:
            cols.append(F.lag(c, k).over(w).alias(f + suffix))
        mean = F.when(c.isNotNull(), F.sum(c).over(cum) / rn)
        cols.append(mean.alias(f + "_historical_mean"))
        cols.append(F.try_divide(c - mean, mean).alias(f + "_historical_diff"))
    return cols


def add_history_features(df: DataFrame, features=HISTORY_FEATURES, keys=SERIES_KEYS,
                         order=SERIES_ORDER) -> DataFrame:
    return df.select("*", *history_columns(features, keys, order))


def model_table(city: DataFrame, national: DataFrame, keys=SERIES_KEYS,
                order=SERIES_ORDER) -> DataFrame:
    """The 154-column model table: city weekly measures, national
    context and seven history columns for each of 14 features.

    Series are brought together before the national measures are joined,
    so that these aren't shuffled with every row. The national table has a
    row per week and category, few enough to broadcast."""
    context = national_context_join(city.repartition(*keys), F.broadcast(national))
    return add_history_features(context, keys=keys, order=order)


def add_targets(df: DataFrame, horizons=(1,), source: str = TARGET_SOURCE, keys=SERIES_KEYS,
                order=SERIES_ORDER) -> DataFrame:
    """``target_<h>_semana``: the source value ``h`` rows later in the
    series, NULL at the series end."""
    w = series_window(keys, order)
    return df.select(
        "*", *[F.lead(F.col(source), h).over(w).cast("double").alias(target_name(h)) for h in horizons]
    )


def model_columns(df: DataFrame, date_col: str = WEEK, exclude=()) -> list:
    """Feature columns of a model table: all but the date, targets and
    ``exclude``."""
    skip = {date_col, *exclude}
    return [c for c in df.columns if c not in skip and not (c.startswith("target_") and c.endswith("_semana"))]
