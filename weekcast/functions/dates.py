"""Calendar column expressions (all JVM-side built-ins).

Weeks start on Monday; day, week and month columns are DATE so that
they compare and join exactly across engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_start(ts) -> Column:
    """Calendar day of a timestamp."""
    return F.to_date(_col(ts))


def week_start(ts) -> Column:
    """Monday on or before the timestamp's day."""
    return F.trunc(F.to_date(_col(ts)), "week")


def month_start(ts) -> Column:
    """First day of the timestamp's month."""
    return F.trunc(F.to_date(_col(ts)), "month")


def minute_of_day(ts) -> Column:
    """Minutes since midnight: hour * 60 + minute."""
    c = _col(ts)
    return (F.hour(c) * 60 + F.minute(c)).cast("int")


def weekday_name(day) -> Column:
    """Full English weekday name, e.g. ``Monday``."""
    return F.date_format(_col(day), "EEEE")


def next_month(month: str) -> str:
    """``YYYY-MM`` of the month after ``month``."""
    y, m = (int(x) for x in month.split("-")[:2])
    y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return f"{y:04d}-{m:02d}"


def month_range_filter(ts, first_month: str, last_month: str) -> Column:
    """Purchase month between two ``YYYY-MM`` months inclusive.

    Written on the raw timestamp as ``first <= ts < month after last``
    with constant bounds, so the predicate reaches the Parquet scan.
    """
    c = _col(ts)
    lo = F.lit(f"{first_month}-01 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{next_month(last_month)}-01 00:00:00").cast("timestamp_ntz")
    return (c >= lo) & (c < hi)
