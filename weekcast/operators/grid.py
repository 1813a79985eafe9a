"""Date bounds, date spines, series grids and gap filling.

Grids are built after weekly aggregation, so their size is series x
weeks, not orders. The week spine comes from ``sequence`` over the
one-row bounds, and a series gets its weeks by exploding that spine
per series row, which keeps the work distributed over series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.operators.aggregation import CATEGORY, CITY, MEASURE_NAMES, SALES_MEASURES, STATE, WEEK

SERIES = [CATEGORY, STATE, CITY]


def date_bounds(df: DataFrame, date_col: str) -> DataFrame:
    """One row: min_date, max_date and span_days between them."""
    return df.agg(F.min(date_col).alias("min_date"), F.max(date_col).alias("max_date")).select(
        "min_date", "max_date", F.datediff("max_date", "min_date").cast("int").alias("span_days")
    )


def date_spine(bounds: DataFrame, step_days: int = 1, name: str = "day") -> DataFrame:
    """Every ``step_days``-th day from min_date to max_date inclusive."""
    return bounds.select(
        F.explode(
            F.sequence("min_date", "max_date", F.expr(f"make_interval(0, 0, 0, {int(step_days)})"))
        ).alias(name)
    ).where(F.col(name).isNotNull())


def series_date_grid(weekly: DataFrame, series=SERIES, date_col: str = WEEK,
                     step_days: int = 7) -> DataFrame:
    """Every series of ``weekly`` crossed with every week of one global
    range from its smallest to its largest date.

    The bounds enter as scalar subqueries (no join); each distinct
    series row then expands its own week sequence.
    """
    lo = weekly.select(F.min(date_col)).scalar()
    hi = weekly.select(F.max(date_col)).scalar()
    interval = F.expr(f"make_interval(0, 0, 0, {int(step_days)})")
    return weekly.select(*series).distinct().select(
        F.explode(F.sequence(lo, hi, interval)).alias(date_col), *series
    )


def gap_fill(grid: DataFrame, weekly: DataFrame, series=SERIES, date_col: str = WEEK,
             zero_columns=SALES_MEASURES, measures=MEASURE_NAMES) -> DataFrame:
    """Grid LEFT weekly; missing sales measures become 0, others NULL."""
    joined = grid.join(weekly, [date_col, *series], "left")
    zero = set(zero_columns)
    out = []
    for m in measures:
        if m in zero:
            dtype = dict(weekly.dtypes)[m]
            out.append(F.coalesce(F.col(m), F.lit(0).cast(dtype)).alias(m))
        else:
            out.append(F.col(m))
    return joined.select(date_col, *series, *out)


def series_inventory(lines: DataFrame, series=SERIES, date_col: str = WEEK) -> DataFrame:
    """First week, last week and active weeks of every series."""
    df = lines
    for k in series:
        df = df.where(F.col(k).isNotNull())
    return df.groupBy(*series).agg(
        F.min(date_col).alias("first_week"),
        F.max(date_col).alias("last_week"),
        F.count_distinct(date_col).alias("active_weeks"),
    )
