"""Period statistics: the 26 measures of a group of order lines.

One ``groupBy().agg()`` computes all measures. Exact medians use
Spark's ``median`` aggregate, whose buffer is a map of distinct value to
count that is combined map-side, so a hot group costs memory in its
distinct values rather than its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (input column, statistic, output type) in output order.
MEASURES = [
    ("year", "min", "int"),
    ("month", "min", "int"),
    ("day_of_month", "max", "int"),
    ("flag_holiday", "max", "int"),
    ("flag_approved_order", "mean", "double"),
    ("flag_new_client", "mean", "double"),
    ("daytime_in_minutes", "mean", "double"),
    ("daytime_in_minutes", "median", "double"),
    ("daytime_in_minutes", "min", "int"),
    ("daytime_in_minutes", "max", "int"),
    ("sales_amount", "sum", "bigint"),
    ("sales_amount", "mean", "double"),
    ("sales_amount", "median", "double"),
    ("sales_amount", "min", "bigint"),
    ("sales_amount", "max", "bigint"),
    ("sales_value", "sum", "double"),
    ("sales_value", "mean", "double"),
    ("sales_value", "median", "double"),
    ("sales_value", "min", "double"),
    ("sales_value", "max", "double"),
    ("freight", "mean", "double"),
    ("freight", "median", "double"),
    ("freight", "min", "double"),
    ("freight", "max", "double"),
    ("product_weight_g", "mean", "double"),
    ("product_weight_g", "median", "double"),
]

MEASURE_NAMES = [f"{c}_{s}" for c, s, _ in MEASURES]

# Measures set to 0 for a week without orders when gaps are filled.
SALES_MEASURES = [n for n in MEASURE_NAMES if n.startswith(("sales_amount_", "sales_value_"))]

WEEK = "order_purchase_date"
DAY = "order_purchase_original_date"
CATEGORY = "product_category_name"
STATE = "customer_state"
CITY = "customer_city"
NATIONAL_KEYS = [WEEK, CATEGORY]
CITY_KEYS = [WEEK, CATEGORY, STATE, CITY]

_STATS = {
    "min": F.min,
    "max": F.max,
    "sum": F.sum,
    "mean": F.avg,
    "median": F.median,
}


def measure_exprs(measures=MEASURES, median=None):
    """Aggregate expressions for ``measures``; ``median`` overrides the
    median function (e.g. an approximate percentile)."""
    out = []
    for col, stat, typ in measures:
        fn = median if (stat == "median" and median is not None) else _STATS[stat]
        out.append(fn(F.col(col)).cast(typ).alias(f"{col}_{stat}"))
    return out


def period_stats(df: DataFrame, keys, measures=MEASURES, median=None) -> DataFrame:
    """The measures per group of ``keys``; rows with a NULL key drop out.

    With no keys the result is one row over all input rows.
    """
    keys = list(keys)
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    exprs = measure_exprs(measures, median)
    if keys:
        return df.groupBy(*keys).agg(*exprs)
    return df.agg(*exprs)


def national_weekly(lines: DataFrame) -> DataFrame:
    """Measures per (week, category) over all places."""
    return period_stats(lines, NATIONAL_KEYS)


def city_weekly(lines: DataFrame) -> DataFrame:
    """Measures per (week, category, state, city)."""
    return period_stats(lines, CITY_KEYS)


def all_cities_weekly(lines: DataFrame) -> DataFrame:
    """``city_weekly`` for lines of many cities.

    Most groups have only a few lines, and a line is smaller than partial
    results of 26 measures, so the lines themselves are brought together.
    """
    used = dict.fromkeys([*CITY_KEYS, *[c for c, _, _ in MEASURES]])
    return city_weekly(lines.select(*used).repartition(*CITY_KEYS))


def daily_stats(lines: DataFrame) -> DataFrame:
    """Measures per (day, category) over all places."""
    return period_stats(lines, [DAY, CATEGORY])


def approx_medians(lines: DataFrame, keys=CITY_KEYS, accuracy: int = 1000,
                   columns=("daytime_in_minutes", "sales_value", "freight", "product_weight_g")) -> DataFrame:
    """Approximate medians per group with bounded memory.

    ``percentile_approx`` keeps a quantile sketch of size about
    ``accuracy`` per group; the answer is a value of the group whose rank
    error is at most count / accuracy.
    """
    keys = list(keys)
    for k in keys:
        lines = lines.where(F.col(k).isNotNull())
    return lines.groupBy(*keys).agg(
        *[F.percentile_approx(F.col(c), 0.5, accuracy).cast("double").alias(f"{c}_median")
          for c in columns]
    )
