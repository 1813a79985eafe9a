"""Data profiling: missing values, distinct values and frequencies.

Column-wise profiles are computed from one unpivoted pass: rows become
(column_name, value) pairs, counted per pair with map-side combining,
so the cost is one shuffle of distinct pairs whatever the number of
columns, and a hot value is pre-aggregated before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, null_count, row_count, column_count)
    for every column with at least one NULL; one scan of ``df``."""
    cols = df.columns
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(cols)
    ]))
    return (
        row.select(F.col("_rows").alias("row_count"), pairs.alias("p"))
        .select(
            F.lit(table_name).alias("table_name"),
            "p.column_name",
            F.col("p.null_count").cast("bigint").alias("null_count"),
            F.col("row_count").cast("bigint"),
            F.lit(len(cols)).cast("int").alias("column_count"),
        )
        .where(F.col("null_count") > 0)
    )


def unpivot_values(df: DataFrame, columns) -> DataFrame:
    """(column_name, value) for every non-NULL cell of ``columns``,
    values as strings."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns
    ]))
    return df.select(pairs.alias("p")).select("p.column_name", "p.value").where(
        F.col("value").isNotNull()
    )


def value_counts(df: DataFrame, columns) -> DataFrame:
    """(column_name, value, count) per distinct non-NULL value."""
    return unpivot_values(df, columns).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("count")
    )


def distinct_counts(df: DataFrame, columns) -> DataFrame:
    """Exact distinct non-NULL values per column."""
    return value_counts(df, columns).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_count")
    )


def value_distribution(df: DataFrame, columns) -> DataFrame:
    """Count and share of each value; shares of a column sum to 1.

    Column totals are one row per column, a bounded table that is
    broadcast back onto the value counts.
    """
    counts = value_counts(df, columns)
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("_total"))
    return counts.join(F.broadcast(totals), "column_name").select(
        "column_name", "value", "count", (F.col("count") / F.col("_total")).alias("share")
    )


def top_values(distribution: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent values per column, ranked by count
    descending, ties by value."""
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    return (
        distribution.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("column_name", "rank", "value", "count", "share")
    )


def approx_distinct(df: DataFrame, table_name: str, columns, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-NULL values per column;
    ``rsd`` is the relative standard deviation of each estimate."""
    row = df.agg(*[F.approx_count_distinct(c, rsd).alias(f"_e{i}") for i, c in enumerate(columns)])
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_e{i}").cast("double").alias("estimate"))
        for i, c in enumerate(columns)
    ]))
    return row.select(pairs.alias("p")).select(
        F.lit(table_name).alias("table_name"), "p.column_name", "p.estimate"
    )
