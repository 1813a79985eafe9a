"""Two-sample drift tests between a reference and a current frame.

Every test is a function of per-value counts, so both frames are first
unpivoted into one table of (column, value, reference count, current
count): one pass over the rows and one shuffle of distinct values,
combined map-side. Everything after that runs on that count table and
on one summary row per column, whose size is bounded by the number of
columns and is broadcast where it is joined back.

Conventions (all thresholds are parameters):

* each column drops its NULLs per side;
* a column is categorical if it is a string, or numeric with at most
  ``max_categorical`` distinct reference values;
* Kolmogorov-Smirnov, chi-square and the z-test score a p-value (drift
  below ``p_threshold``); Wasserstein and Jensen-Shannon score a distance
  (drift at or above ``distance_threshold``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions import stats
from weekcast.operators.quantiles import value_slice

REFERENCE = "reference"
CURRENT = "current"

MAX_CATEGORICAL = 5
SMALL_SAMPLE = 1000
P_THRESHOLD = 0.05
DISTANCE_THRESHOLD = 0.1
STD_FLOOR = 0.001


def value_counts(frames: DataFrame, columns, side_col: str = "side") -> DataFrame:
    """(column_name, numeric, num, str, c_r, c_c) per distinct value.

    ``frames`` holds both sides, told apart by ``side_col``.
    """
    types = dict(frames.dtypes)
    items = []
    for c in columns:
        if types[c] == "string":
            items.append(F.struct(F.lit(c).alias("column_name"), F.lit(False).alias("numeric"),
                                  F.lit(None).cast("double").alias("num"), F.col(c).alias("str")))
        else:
            items.append(F.struct(F.lit(c).alias("column_name"), F.lit(True).alias("numeric"),
                                  F.col(c).cast("double").alias("num"), F.lit(None).cast("string").alias("str")))
    cells = frames.select(F.col(side_col).alias("_side"), F.explode(F.array(*items)).alias("v")).select(
        "_side", "v.*"
    ).where(F.col("num").isNotNull() | F.col("str").isNotNull())
    return counts_of(cells)


def counts_of(cells: DataFrame) -> DataFrame:
    """Count unpivoted cells (``_side``, column_name, numeric, num, str)."""
    return cells.groupBy("column_name", "numeric", "num", "str").agg(
        F.count_if(F.col("_side") == REFERENCE).alias("c_r"),
        F.count_if(F.col("_side") == CURRENT).alias("c_c"),
    )


def merge_counts(*counts: DataFrame) -> DataFrame:
    """Add count tables of the same columns (used when current rows
    arrive in batches)."""
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.groupBy("column_name", "numeric", "num", "str").agg(
        F.sum("c_r").alias("c_r"), F.sum("c_c").alias("c_c")
    )


def column_summary(counts: DataFrame, columns=None, numeric_of=None,
                   max_categorical: int = MAX_CATEGORICAL) -> DataFrame:
    """One row per column: value counts per side, distinct values,
    reference mean and population standard deviation, categorical flag.

    ``columns`` with ``numeric_of`` (name -> bool) adds columns that have
    no values at all, so that every examined column gets a row.
    """
    first = counts.groupBy("column_name").agg(
        F.first("numeric").alias("numeric"),
        F.sum("c_r").alias("n_r"), F.sum("c_c").alias("n_c"),
        F.count_if(F.col("c_r") > 0).alias("d_r"), F.count(F.lit(1)).alias("d_all"),
        F.try_divide(F.sum(F.col("num") * F.col("c_r")), F.sum("c_r")).alias("mean_r"),
    )
    spread = counts.join(F.broadcast(first.select("column_name", "mean_r", "n_r")), "column_name").groupBy(
        "column_name"
    ).agg(
        F.sqrt(F.try_divide(F.sum(F.col("c_r") * F.pow(F.col("num") - F.col("mean_r"), 2)),
                            F.first("n_r"))).alias("std_r")
    )
    summary = first.join(spread, "column_name", "left")
    if columns is not None:
        spark = counts.sparkSession
        names = spark.createDataFrame([(c, bool(numeric_of[c])) for c in columns],
                                      "column_name string, numeric_all boolean")
        summary = names.join(summary.drop("numeric"), "column_name", "left").select(
            "column_name", F.col("numeric_all").alias("numeric"),
            *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("n_r", "n_c", "d_r", "d_all")],
            "mean_r", "std_r",
        )
    return summary.withColumn(
        "categorical", (~F.col("numeric")) | (F.col("d_r") <= max_categorical)
    ).withColumn("both_sides", (F.col("n_r") > 0) & (F.col("n_c") > 0))


def _with_summary(counts: DataFrame, summary: DataFrame) -> DataFrame:
    return counts.join(F.broadcast(summary.drop("numeric")), "column_name")


def ecdf_stats(counts: DataFrame, summary: DataFrame) -> DataFrame:
    """KS statistic and Wasserstein distance per numeric column.

    Empirical distribution functions come from running sums over the
    column's distinct values in order; the area between them is summed
    over the gaps to the next distinct value. So that no task has to sort
    all values of a column, the sums run within slices of the value range;
    each slice adds the totals of those before it.
    """
    num = _with_summary(counts.where(F.col("numeric")), summary).where(F.col("both_sides")).select(
        "column_name", "num", "c_r", "c_c", "n_r", "n_c", value_slice("num").alias("_slice")
    )
    along = Window.partitionBy("column_name").orderBy("_slice")
    slices = num.groupBy("column_name", "_slice").agg(
        F.sum("c_r").alias("_r"), F.sum("c_c").alias("_c"), F.min("num").alias("_first")
    ).select(
        "column_name", "_slice", (F.sum("_r").over(along) - F.col("_r")).alias("_r_before"),
        (F.sum("_c").over(along) - F.col("_c")).alias("_c_before"), F.lead("_first").over(along).alias("_next"),
    )
    w = Window.partitionBy("column_name", "_slice").orderBy("num")
    gaps = num.join(slices, ["column_name", "_slice"]).select(
        "column_name",
        F.abs((F.col("_r_before") + F.sum("c_r").over(w)) / F.col("n_r")
              - (F.col("_c_before") + F.sum("c_c").over(w)) / F.col("n_c")).alias("gap"),
        (F.coalesce(F.lead("num").over(w), F.col("_next")) - F.col("num")).alias("width"),
    )
    return gaps.groupBy("column_name").agg(
        F.max("gap").alias("ks_statistic"),
        F.sum(F.coalesce(F.col("gap") * F.col("width"), F.lit(0.0))).alias("wasserstein"),
    )


def ks_test(counts: DataFrame, summary: DataFrame, p_threshold: float = P_THRESHOLD,
            ecdf: DataFrame | None = None) -> DataFrame:
    """KS statistic and p-value; ``ecdf`` reuses ``ecdf_stats``."""
    ecdf = ecdf if ecdf is not None else ecdf_stats(counts, summary)
    s = ecdf.join(F.broadcast(summary), "column_name")
    lam = F.col("ks_statistic") * F.sqrt(F.col("n_r") * F.col("n_c") / (F.col("n_r") + F.col("n_c")))
    p = F.when(F.col("ks_statistic") == 0, F.lit(1.0)).otherwise(stats.ks_p_value(lam))
    return s.select("column_name", F.col("ks_statistic").alias("statistic"), p.alias("p_value")).withColumn(
        "drifted", F.col("p_value") < p_threshold
    )


def wasserstein_test(counts: DataFrame, summary: DataFrame, threshold: float = DISTANCE_THRESHOLD,
                     std_floor: float = STD_FLOOR, ecdf: DataFrame | None = None) -> DataFrame:
    """Wasserstein distance and its normalised score; ``ecdf`` reuses
    ``ecdf_stats``."""
    ecdf = ecdf if ecdf is not None else ecdf_stats(counts, summary)
    s = ecdf.join(F.broadcast(summary), "column_name")
    score = F.col("wasserstein") / F.greatest(F.coalesce(F.col("std_r"), F.lit(0.0)), F.lit(std_floor))
    return s.select("column_name", F.col("wasserstein").alias("distance"), score.alias("score")).withColumn(
        "drifted", F.col("score") >= threshold
    )


def categorical_stats(counts: DataFrame, summary: DataFrame) -> DataFrame:
    """One row per categorical column with values on both sides, with
    the sums the chi-square, z and Jensen-Shannon tests need, so the
    three tests share one pass over the value counts."""
    cat = _with_summary(counts, summary).where(F.col("categorical") & F.col("both_sides"))
    p = F.col("c_r") / F.col("n_r")
    q = F.col("c_c") / F.col("n_c")
    m = (p + q) / 2
    expected = p * F.col("n_c")
    return cat.groupBy("column_name").agg(
        F.max((F.col("c_r") == 0) & (F.col("c_c") > 0)).alias("unseen"),
        F.sum(F.when(F.col("c_r") > 0, F.pow(F.col("c_c") - expected, 2) / expected)).alias("chi_stat"),
        F.count(F.lit(1)).alias("k"),
        F.sum(F.when(p > 0, p * F.log(p / m)).otherwise(F.lit(0.0))).alias("kl_p"),
        F.sum(F.when(q > 0, q * F.log(q / m)).otherwise(F.lit(0.0))).alias("kl_q"),
        F.min_by(F.struct("c_r", "c_c"), F.struct("num", "str")).alias("v"),
        F.first("n_r").alias("n"), F.first("n_c").alias("m"),
    )


def chi_square_test(counts: DataFrame, summary: DataFrame, p_threshold: float = P_THRESHOLD,
                    cat_stats: DataFrame | None = None) -> DataFrame:
    """Current counts against reference shares scaled to the current
    total; a value unseen in the reference makes the statistic NULL and
    the p-value 0."""
    s = cat_stats if cat_stats is not None else categorical_stats(counts, summary)
    stat = F.when(~F.col("unseen"), F.col("chi_stat"))
    p = (F.when(F.col("unseen"), F.lit(0.0)).when(F.col("k") <= 1, F.lit(1.0))
         .otherwise(stats.chi2_p_value(F.col("chi_stat"), (F.col("k") - 1).cast("double"))))
    return s.select("column_name", stat.alias("statistic"), p.alias("p_value")).withColumn(
        "drifted", F.col("p_value") < p_threshold
    )


def z_test(counts: DataFrame, summary: DataFrame, p_threshold: float = P_THRESHOLD,
           cat_stats: DataFrame | None = None) -> DataFrame:
    """Pooled two-proportion z-test for columns with at most two values
    over both sides (such columns are always categorical)."""
    s = (cat_stats if cat_stats is not None else categorical_stats(counts, summary)).where(F.col("k") <= 2)
    p1 = F.col("v.c_r") / F.col("n")
    p2 = F.col("v.c_c") / F.col("m")
    pooled = (F.col("n") * p1 + F.col("m") * p2) / (F.col("n") + F.col("m"))
    var = pooled * (1 - pooled) * (1 / F.col("n") + 1 / F.col("m"))
    stat = F.when(pooled * (1 - pooled) > 0, F.abs(p1 - p2) / F.sqrt(var)).otherwise(F.lit(0.0))
    p = F.when(pooled * (1 - pooled) > 0, stats.two_sided_normal_p_value(stat)).otherwise(F.lit(1.0))
    return s.select("column_name", stat.alias("statistic"), p.alias("p_value")).withColumn(
        "drifted", F.col("p_value") < p_threshold
    )


def jensen_shannon_test(counts: DataFrame, summary: DataFrame, threshold: float = DISTANCE_THRESHOLD,
                        cat_stats: DataFrame | None = None) -> DataFrame:
    s = cat_stats if cat_stats is not None else categorical_stats(counts, summary)
    dist = F.sqrt(F.greatest(F.lit(0.0), 0.5 * F.col("kl_p") + 0.5 * F.col("kl_q")))
    return s.select("column_name", dist.alias("distance")).withColumn("drifted", F.col("distance") >= threshold)


def column_drift(counts: DataFrame, summary: DataFrame, reference_rows,
                 small_sample: int = SMALL_SAMPLE, p_threshold: float = P_THRESHOLD,
                 distance_threshold: float = DISTANCE_THRESHOLD) -> DataFrame:
    """Pick a test per column and report (column_name, test, score,
    threshold, drifted).

    ``reference_rows`` (a number or a scalar Column) is the reference
    frame's row count; at most ``small_sample`` rows selects the p-value
    tests, more selects the distance tests.
    """
    small = F.lit(reference_rows) <= small_sample if not isinstance(reference_rows, F.Column) \
        else reference_rows <= small_sample
    ecdf = ecdf_stats(counts, summary).persist()
    ks = ks_test(counts, summary, p_threshold, ecdf).select("column_name", F.col("p_value").alias("ks"))
    cat_stats = categorical_stats(counts, summary).persist()
    z = z_test(counts, summary, p_threshold, cat_stats).select("column_name", F.col("p_value").alias("z"))
    chi = chi_square_test(counts, summary, p_threshold, cat_stats).select(
        "column_name", F.col("p_value").alias("chi"))
    wd = wasserstein_test(counts, summary, distance_threshold, ecdf=ecdf).select(
        "column_name", F.col("score").alias("wd"))
    js = jensen_shannon_test(counts, summary, distance_threshold, cat_stats).select(
        "column_name", F.col("distance").alias("js"))
    s = summary
    for t in (ks, z, chi, wd, js):
        s = s.join(t, "column_name", "left")
    test = (
        F.when(small & ~F.col("categorical"), "ks")
        .when(small & (F.col("d_all") <= 2), "z")
        .when(small, "chisquare")
        .when(~F.col("categorical"), "wasserstein")
        .otherwise("jensenshannon")
    )
    s = s.withColumn("test", test)
    score = (F.when(F.col("test") == "ks", F.col("ks")).when(F.col("test") == "z", F.col("z"))
             .when(F.col("test") == "chisquare", F.col("chi")).when(F.col("test") == "wasserstein", F.col("wd"))
             .otherwise(F.col("js")))
    score = F.when(F.col("both_sides"), score)
    is_p = F.col("test").isin("ks", "z", "chisquare")
    threshold = F.when(is_p, F.lit(p_threshold)).otherwise(F.lit(distance_threshold))
    drifted = F.when(score.isNull(), F.lit(False)).when(is_p, score < p_threshold).otherwise(
        score >= distance_threshold)
    return s.select("column_name", "test", score.alias("score"), threshold.alias("threshold"),
                    drifted.alias("drifted"))


def dataset_drift(columns: DataFrame, share: float = 0.5) -> DataFrame:
    """Drifted columns, total columns, their share in percent and the
    data-set verdict (1 when at least ``share`` of columns drifted)."""
    return columns.agg(
        F.count_if(F.col("drifted")).alias("drifted_columns"),
        F.count(F.lit(1)).alias("total_columns"),
    ).select(
        "drifted_columns", "total_columns",
        (F.lit(100.0) * F.col("drifted_columns") / F.col("total_columns")).alias("drift_share"),
        F.when(F.col("drifted_columns") / F.col("total_columns") >= share, 1).otherwise(0).cast("int")
        .alias("dataset_drift"),
    )
