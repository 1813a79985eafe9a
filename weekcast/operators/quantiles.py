"""Exact quantiles of groups of any size.

Spark's exact percentile keeps all distinct values of a group in one task.
Here no task does: values are counted, the counts are added up over slices of
the value range, and running totals over the slices tell which slices hold
the wanted ranks. Only those slices' values are put in order, each by
itself. A slice is a fixed part of the number line, about a thousandth of
a value wide, so a group has a bounded number of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 1000  # per factor of e between two values
UNIT = 1e-3  # below this, slices have equal widths


def value_slice(value: str) -> F.Column:
    """Number of the value's slice, which never falls as the value rises."""
    return F.floor(F.signum(value) * F.log1p(F.abs(F.col(value)) / UNIT) * SLICES)


def exact_quantiles(rows: DataFrame, keys, column: str, shares) -> DataFrame:
    """The quantiles of ``column`` at each of ``shares`` (0 to 1), per group of ``keys``.

    The quantile at share p of n sorted values lies at position p * (n - 1),
    interpolated between neighbours. NULL values are left out; a group
    without others has no row. Returns the keys, ``share`` and ``quantile``.
    """
    keys = [*keys]
    wanted = F.explode(F.array(*[F.lit(float(p)) for p in shares])).alias("share")
    counts = rows.where(F.col(column).isNotNull()).groupBy(*keys, F.col(column).cast("double").alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_slice", value_slice("_value"))
    group = Window.partitionBy(*keys)
    slices = counts.groupBy(*keys, "_slice").agg(F.sum("_n").alias("_n")).select(
        *keys, "_slice", F.sum("_n").over(group.orderBy("_slice")).alias("_until"), F.sum("_n").over(group).alias("_all"), "_n")
    position = F.col("share") * (F.col("_all") - 1)
    ranks = slices.select("*", wanted).select(
        *keys, "_slice", "share", (F.col("_until") - F.col("_n")).alias("_before"), "_until",
        F.explode(F.array(F.struct(F.floor(position).alias("rank"), (1 - position + F.floor(position)).alias("weight")),
                          F.struct((F.floor(position) + 1).alias("rank"), (position - F.floor(position)).alias("weight")))).alias("_at"))
    ranks = ranks.where((F.col("_at.weight") > 0) & (F.col("_at.rank") >= F.col("_before")) & (F.col("_at.rank") < F.col("_until")))
    chosen = ranks.groupBy(*keys, "_slice", "_before").agg(F.collect_list(F.struct("share", "_at.rank", "_at.weight")).alias("_ranks"))
    placed = counts.join(chosen, [*keys, "_slice"]).withColumn(
        "_end", F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_slice").orderBy("_value")))
    hit = placed.select(*keys, "_value", "_n", "_end", F.explode("_ranks").alias("_r")).where(
        (F.col("_r.rank") < F.col("_end")) & (F.col("_r.rank") >= F.col("_end") - F.col("_n")))
    return hit.groupBy(*keys, F.col("_r.share").alias("share")).agg(F.sum(F.col("_value") * F.col("_r.weight")).alias("quantile"))
