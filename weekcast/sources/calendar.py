"""National holiday calendar generated from date rules.

The rule table is a parameter: fixed (month, day, name) rules plus
Easter Sunday. Years come from the data as a sequence; each year row
expands its rules, and Easter is computed with the Gregorian computus
(anonymous Gregorian algorithm) in integer arithmetic, so the calendar
is built entirely by Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fixed-date national holidays as (month, day, name), in calendar order.
FIXED_HOLIDAYS = [
    (1, 1, "new_year"),
    (4, 21, "founders_day"),
    (5, 1, "labour_day"),
    (9, 7, "independence_day"),
    (10, 12, "childrens_day"),
    (11, 2, "remembrance_day"),
    (11, 15, "republic_day"),
    (12, 25, "christmas"),
]
EASTER = "easter"


def easter_sunday(year: Column) -> Column:
    """Date of Easter Sunday in the Gregorian calendar for ``year``."""
    y = year.cast("int")
    a = F.pmod(y, F.lit(19))
    b = F.floor(y / 100).cast("int")
    c = F.pmod(y, F.lit(100))
    d = F.floor(b / 4).cast("int")
    e = F.pmod(b, F.lit(4))
    f = F.floor((b + 8) / 25).cast("int")
    g = F.floor((b - f + 1) / 3).cast("int")
    h = F.pmod(19 * a + b - d - g + 15, F.lit(30))
    i = F.floor(c / 4).cast("int")
    k = F.pmod(c, F.lit(4))
    ll = F.pmod(32 + 2 * e + 2 * i - h - k, F.lit(7))
    m = F.floor((a + 11 * h + 22 * ll) / 451).cast("int")
    month = F.floor((h + ll - 7 * m + 114) / 31).cast("int")
    day = F.pmod(h + ll - 7 * m + 114, F.lit(31)) + 1
    return F.make_date(y, month, day)


def holiday_calendar(years: DataFrame, year_col: str = "year", fixed=FIXED_HOLIDAYS,
                     with_easter: bool = True) -> DataFrame:
    """(holiday_date, holiday_name, year) for every year row and rule."""
    rules = [F.struct(F.lit(m).alias("m"), F.lit(d).alias("d"), F.lit(n).alias("n")) for m, d, n in fixed]
    y = F.col(year_col).cast("int")
    fixed_rows = years.select(y.alias("year"), F.explode(F.array(*rules)).alias("r")).select(
        F.make_date("year", "r.m", "r.d").alias("holiday_date"),
        F.col("r.n").alias("holiday_name"),
        "year",
    )
    if not with_easter:
        return fixed_rows
    easter = years.select(
        easter_sunday(y).alias("holiday_date"), F.lit(EASTER).alias("holiday_name"), y.alias("year")
    )
    return fixed_rows.unionByName(easter)


def years_of(df: DataFrame, ts_col: str) -> DataFrame:
    """One row per year from the smallest to the largest year of
    ``ts_col`` (bounds as scalar subqueries)."""
    lo = df.select(F.min(F.year(ts_col))).scalar()
    hi = df.select(F.max(F.year(ts_col))).scalar()
    spark = df.sparkSession
    return spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("year")).where(
        F.col("year").isNotNull()
    )
