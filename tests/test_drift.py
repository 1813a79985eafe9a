"""Drift statistics against brute-force computations on built samples."""

import math
import random

import pytest
from pyspark.sql import functions as F

from weekcast.functions import stats
from weekcast.operators import drift, quality


def frames(spark, ref, cur, cat_ref=None, cat_cur=None):
    rows = [("reference", float(x), c) for x, c in zip(ref, cat_ref or [None] * len(ref))]
    rows += [("current", float(x), c) for x, c in zip(cur, cat_cur or [None] * len(cur))]
    return spark.createDataFrame(rows, "side string, x double, c string")


def inputs(df, cols=("x", "c")):
    counts = drift.value_counts(df, list(cols))
    types = dict(df.dtypes)
    summary = drift.column_summary(counts, list(cols), {c: types[c] != "string" for c in cols})
    return counts, summary


def ecdf(sample, v):
    return sum(1 for s in sample if s <= v) / len(sample)


def brute_ks(a, b):
    return max(abs(ecdf(a, v) - ecdf(b, v)) for v in set(a) | set(b))


def brute_wasserstein(a, b):
    vs = sorted(set(a) | set(b))
    return sum(abs(ecdf(a, v) - ecdf(b, v)) * (vs[i + 1] - v) for i, v in enumerate(vs[:-1]))


def test_ks_and_wasserstein_worked_example(spark):
    counts, summary = inputs(frames(spark, [1, 2, 3, 4], [3, 4, 5, 6]), ["x"])
    ks = drift.ks_test(counts, summary).first()
    wd = drift.wasserstein_test(counts, summary).first()
    assert ks.statistic == 0.5
    assert wd.distance == 2 and math.isclose(wd.score, 1.788854, rel_tol=1e-6)


def test_numeric_tests_match_brute_force(spark):
    rng = random.Random(7)
    # made-up samples with ties and a shifted current side
    ref = [round(rng.gauss(0, 1), 1) for _ in range(300)]
    cur = [round(rng.gauss(0.3, 1.2), 1) for _ in range(200)]
    counts, summary = inputs(frames(spark, ref, cur), ["x"])
    ks = drift.ks_test(counts, summary).first()
    wd = drift.wasserstein_test(counts, summary).first()
    d = brute_ks(ref, cur)
    assert math.isclose(ks.statistic, d, rel_tol=1e-9)
    lam = d * math.sqrt(300 * 200 / 500)
    series = 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 200))
    assert math.isclose(ks.p_value, min(1, max(0, series)), abs_tol=1e-9)
    assert math.isclose(wd.distance, brute_wasserstein(ref, cur), rel_tol=1e-9)
    mean = sum(ref) / len(ref)
    std = math.sqrt(sum((v - mean) ** 2 for v in ref) / len(ref))
    assert math.isclose(wd.score, wd.distance / std, rel_tol=1e-9)


def test_categorical_tests_match_brute_force(spark):
    ref = ["a"] * 50 + ["b"] * 30 + ["c"] * 20
    cur = ["a"] * 30 + ["b"] * 30 + ["c"] * 40
    df = frames(spark, [0.0] * len(ref), [0.0] * len(cur), ref, cur)
    counts, summary = inputs(df)
    chi = drift.chi_square_test(counts, summary).where(F.col("column_name") == "c").first()
    exp = {"a": 50, "b": 30, "c": 20}
    obs = {"a": 30, "b": 30, "c": 40}
    stat = sum((obs[k] - exp[k]) ** 2 / exp[k] for k in exp)
    assert math.isclose(chi.statistic, stat)
    assert math.isclose(chi.p_value, math.exp(-stat / 2), rel_tol=1e-9)
    js = drift.jensen_shannon_test(counts, summary).where(F.col("column_name") == "c").first()
    p = {k: v / 100 for k, v in exp.items()}
    q = {k: v / 100 for k, v in obs.items()}
    div = sum(0.5 * p[k] * math.log(p[k] / ((p[k] + q[k]) / 2)) + 0.5 * q[k] * math.log(q[k] / ((p[k] + q[k]) / 2))
              for k in p)
    assert math.isclose(js.distance, math.sqrt(div), rel_tol=1e-9)


def test_unseen_category_is_drift(spark):
    counts, summary = inputs(frames(spark, [0.0, 0.0], [0.0, 0.0], ["a", "b"], ["a", "z"]))
    chi = drift.chi_square_test(counts, summary).where(F.col("column_name") == "c").first()
    assert chi.statistic is None and chi.p_value == 0 and chi.drifted


def test_z_test_two_values(spark):
    ref = ["y"] * 60 + ["n"] * 40
    cur = ["y"] * 40 + ["n"] * 60
    counts, summary = inputs(frames(spark, [0.0] * 100, [0.0] * 100, ref, cur))
    z = drift.z_test(counts, summary).where(F.col("column_name") == "c").first()
    p = 0.5
    stat = 0.2 / math.sqrt(p * (1 - p) * (2 / 100))
    assert math.isclose(z.statistic, stat) and math.isclose(z.p_value, math.erfc(stat / math.sqrt(2)))
    constant = drift.z_test(counts, summary).where(F.col("column_name") == "x").first()
    assert constant.p_value == 1


def test_equal_samples_do_not_drift(spark):
    vals = [float(i % 17) for i in range(120)]
    counts, summary = inputs(frames(spark, vals, vals, [str(v) for v in vals], [str(v) for v in vals]))
    cols = drift.column_drift(counts, summary, 120).collect()
    assert not any(r.drifted for r in cols)
    assert drift.ks_test(counts, summary).first().statistic == 0


def test_column_drift_rules(spark):
    ref = [float(i) for i in range(2000)]
    counts, summary = inputs(frames(spark, ref, ref, ["a"] * 2000, ["b"] * 2000))
    got = {r.column_name: r for r in drift.column_drift(counts, summary, 2000).collect()}
    assert got["x"].test == "wasserstein" and got["c"].test == "jensenshannon" and got["c"].drifted
    small = {r.column_name: r.test for r in drift.column_drift(counts, summary, 1000).collect()}
    assert small == {"x": "ks", "c": "z"}


def test_p_value_functions():
    assert math.isclose(stats.chi2_sf(3.841458820694124, 1), 0.05, rel_tol=1e-7)
    assert math.isclose(stats.chi2_sf(18.307038053275146, 10), 0.05, rel_tol=1e-7)
    assert math.isclose(stats.kolmogorov_sf(1.3580986393225505), 0.05, rel_tol=1e-6)
    assert stats.kolmogorov_sf(0.1) == pytest.approx(1.0)
    assert math.isclose(stats.normal_sf(1.959963984540054), 0.025, rel_tol=1e-9)


def test_quality_reports(spark):
    df = spark.createDataFrame(
        [("reference", 1.0, 2.0), ("reference", 3.0, 3.0), ("reference", 5.0, 0.0), ("current", 2.0, 1.0),
         ("current", None, 1.0)], "side string, prediction double, target double")
    q = {r.side: r for r in quality.regression_quality(df).collect()}
    ref = q["reference"]
    assert ref.rows == 3 and math.isclose(ref.mean_error, (-1 + 0 + 5) / 3)
    assert math.isclose(ref.mape, 25.0) and ref.max_abs_error == 5
    sse, mean_t = 1 + 0 + 25, 5 / 3
    sst = sum((t - mean_t) ** 2 for t in (2, 3, 0))
    assert math.isclose(ref.r2, 1 - sse / sst)
    assert q["current"].error_std is None
    hist = quality.error_distribution(df).collect()
    assert len(hist) == 20 and sum(r["count"] for r in hist) == 4
    norm = quality.error_normality(df).where(F.col("side") == "reference").orderBy("percentile").collect()
    assert len(norm) == 99 and math.isclose(norm[49].error_quantile, 0.0)


def test_ecdf_over_many_slices(spark):
    rng = random.Random(11)
    # made-up continuous samples: every value distinct, so many slices are used
    ref = [rng.uniform(0, 100) for _ in range(1500)]
    cur = [rng.uniform(10, 120) for _ in range(900)]
    counts, summary = inputs(frames(spark, ref, cur), ["x"])
    s = drift.ecdf_stats(counts, summary).first()
    assert math.isclose(s.ks_statistic, brute_ks(ref, cur), rel_tol=1e-9)
    assert math.isclose(s.wasserstein, brute_wasserstein(ref, cur), rel_tol=1e-9)
