"""Time-ordered train / validation split and its snapshots.

Training rows lie before the split date; validation rows start
``7 * horizon`` days after it, so no training label reaches into a
validation week. Snapshots are written partitioned by split date and
subset, and read back with partition pruning.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators.aggregation import WEEK
from weekcast.sources.versioned import VersionedStore

TRAIN = "train"
VALIDATION = "validation"


def as_date(d):
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d))


def gap_days(horizon: int = 1) -> int:
    return 7 * horizon


def subset_column(split_date, horizon: int = 1, date_col: str = WEEK):
    """'train', 'validation', or NULL for the gap between them."""
    split = as_date(split_date)
    first_val = split + _dt.timedelta(days=gap_days(horizon))
    d = F.col(date_col)
    return F.when(d < F.lit(split), TRAIN).when(d >= F.lit(first_val), VALIDATION)


def temporal_split(df: DataFrame, split_date, horizon: int = 1, date_col: str = WEEK) -> DataFrame:
    """Rows tagged with ``subset``; rows of the gap are dropped."""
    return df.withColumn("subset", subset_column(split_date, horizon, date_col)).where(
        F.col("subset").isNotNull()
    )


def train_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("subset") == TRAIN)


def validation_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("subset") == VALIDATION)


def write_snapshot(split: DataFrame, path: str, split_date) -> None:
    """Add one split's rows under ``split_date=<d>/subset=<s>``.

    Snapshots of other dates stay; a split date that is already present
    is an error rather than being replaced or written twice.
    """
    from weekcast.session import parquet_exists

    d = as_date(split_date)
    if parquet_exists(split.sparkSession, path):
        existing = split.sparkSession.read.parquet(path).where(F.col("split_date") == F.lit(d)).limit(1)
        if existing.count():
            raise ValueError(f"snapshot for split date {d} already exists in {path}")
    (
        split.withColumn("split_date", F.lit(d))
        .write.mode("append")
        .partitionBy("split_date", "subset")
        .parquet(path)
    )


def replace_snapshot(split: DataFrame, store: VersionedStore, split_date) -> None:
    """Store one split date's rows in place of those of an earlier run;
    other split dates stay as they are."""
    store.publish(snapshots=(split.withColumn("split_date", F.lit(as_date(split_date))), "split_date"))


def read_snapshot_pair(spark: SparkSession, path: str, current_date, days: int = 7,
                       subset: str = VALIDATION) -> DataFrame:
    """Validation rows of ``current_date`` (side 'current') and of
    ``days`` earlier (side 'reference'), reading only those partitions."""
    cur = as_date(current_date)
    ref = cur - _dt.timedelta(days=days)
    snap = spark.read.parquet(path).where(
        F.col("split_date").isin(ref, cur) & (F.col("subset") == subset)
    )
    return snap.withColumn(
        "side", F.when(F.col("split_date") == F.lit(cur), "current").otherwise("reference")
    )
