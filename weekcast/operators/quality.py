"""Regression quality of predictions on monitoring frames.

Rows need a prediction and a target; error = prediction - target and
the absolute percentage error is defined only where the target is not
0. Statistics are grouped aggregates per side (and week), quantiles are
exact interpolated percentiles (position p * (n - 1)) that no single
task sorts all errors for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions import stats
from weekcast.operators.quantiles import exact_quantiles


def scored_rows(frames: DataFrame) -> DataFrame:
    """Rows with both values, with ``error`` and ``ape`` columns."""
    error = F.col("prediction") - F.col("target")
    ape = F.when(F.col("target") != 0, F.lit(100.0) * F.abs(error) / F.abs(F.col("target")))
    return frames.where(F.col("prediction").isNotNull() & F.col("target").isNotNull()).select(
        "*", error.alias("error"), ape.alias("ape")
    )


def regression_quality(frames: DataFrame, side: str = "side") -> DataFrame:
    rows = scored_rows(frames)
    e, t = F.col("error"), F.col("target")
    sst = F.var_pop(t) * F.count(F.lit(1))
    return rows.groupBy(side).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(e).alias("mean_error"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg("ape").alias("mape"),
        F.stddev_samp(e).alias("error_std"),
        F.stddev_samp(F.abs(e)).alias("abs_error_std"),
        F.stddev_samp("ape").alias("ape_std"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.when(sst != 0, 1 - F.sum(e * e) / sst).alias("r2"),
        F.max(F.abs(e)).alias("max_abs_error"),
    )


def error_over_time(frames: DataFrame, date_col: str = "order_purchase_date", side: str = "side") -> DataFrame:
    return scored_rows(frames).groupBy(side, date_col).agg(
        F.avg("prediction").alias("prediction"),
        F.avg("target").alias("target"),
        F.avg("error").alias("error"),
        F.avg("ape").alias("ape"),
    )


def error_distribution(frames: DataFrame, bins: int = 10, side: str = "side") -> DataFrame:
    """Counts per side on ``bins`` equal-width bins shared by both sides,
    empty bins included; the last bin also holds the maximum."""
    rows = scored_rows(frames)
    lo = rows.select(F.min("error")).scalar()
    hi = rows.select(F.max("error")).scalar()
    width = (hi - lo) / bins
    # as many bins as have a printed start at or below the error
    b = F.when(hi == lo, F.lit(1)).otherwise(
        sum((F.col("error") >= lo + F.lit(k) * width).cast("int") for k in range(1, bins)) + F.lit(1))
    counts = rows.groupBy(side, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rows.select(side).distinct().select(side, F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, [side, "bin"], "left").select(
        side, F.col("bin").cast("int").alias("bin"),
        (lo + (F.col("bin") - 1) * width).cast("double").alias("bin_start"),
        (lo + F.col("bin") * width).cast("double").alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def error_normality(frames: DataFrame, side: str = "side") -> DataFrame:
    """Error percentiles 1..99 beside those of a normal distribution
    with the errors' mean and sample standard deviation."""
    rows = scored_rows(frames)
    normal = F.create_map(*[F.lit(x) for k in range(1, 100) for x in (k, stats.normal_quantile(k / 100.0))])
    spread = rows.groupBy(side).agg(F.avg("error").alias("mu"), F.stddev_samp("error").alias("sd"))
    percentile = F.round(F.col("share") * 100).cast("int")
    found = exact_quantiles(rows, [side], "error", [k / 100.0 for k in range(1, 100)]).withColumn("percentile", percentile)
    return found.join(F.broadcast(spread), side).select(
        side, "percentile", F.col("quantile").alias("error_quantile"),
        (F.col("mu") + F.col("sd") * normal[F.col("percentile")]).alias("normal_quantile"),
    )


def error_bias(frames: DataFrame, low: float = 0.05, high: float = 0.95, side: str = "side") -> DataFrame:
    """Under-, majority- and over-predicted groups split at the error
    quantiles ``low`` and ``high`` of each side."""
    rows = scored_rows(frames)
    cuts = exact_quantiles(rows, [side], "error", [low, high]).groupBy(side).agg(
        F.array(F.min("quantile"), F.max("quantile")).alias("_q"))
    grouped = rows.join(F.broadcast(cuts), side).withColumn(
        "error_group",
        F.when(F.col("error") <= F.col("_q")[0], "under")
        .when(F.col("error") >= F.col("_q")[1], "over")
        .otherwise("majority"),
    )
    return grouped.groupBy(side, "error_group").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("error").alias("mean_error"),
        F.stddev_samp("error").alias("std_error"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg("target").alias("mean_target"),
    )
