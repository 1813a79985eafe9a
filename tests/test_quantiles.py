"""Exact quantiles against Spark's single-task percentile."""

import random

import pytest
from pyspark.sql import functions as F

from weekcast.operators.quantiles import exact_quantiles, value_slice

SHARES = [0.0, 0.05, 0.25, 0.5, 0.95, 1.0]


def test_quantiles_equal_sorted_values(spark):
    rng = random.Random(8)
    draws = {"normal": lambda: rng.gauss(0, 1), "ties": lambda: float(rng.randrange(5)), "wide": lambda: rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 12),
             "narrow": lambda: 1e6 + rng.random(), None: rng.random}
    rows = [(k, draw()) for k, draw in draws.items() for _ in range(999)] + [("one", 7.5), ("two", 1.0), ("two", 2.0), ("ties", None), ("none", None)]
    df = spark.createDataFrame(rows, "key string, value double")
    got = {(r.key, r.share): r.quantile for r in exact_quantiles(df, ["key"], "value", SHARES).collect() if r.key}
    for r in df.where("value IS NOT NULL AND key IS NOT NULL").groupBy("key").agg(F.percentile("value", SHARES).alias("q")).collect():
        for share, want in zip(SHARES, r.q, strict=True):
            assert got.pop((r.key, share)) == pytest.approx(want, rel=1e-12)
    assert got == {}


def test_slices_rise_with_values(spark):
    values = sorted(random.Random(9).choice([-1, 1]) * 10 ** random.Random(i).uniform(-9, 300) for i in range(5000))
    df = spark.createDataFrame([(i, v) for i, v in enumerate([-1e308, *values, 1e308])], "i int, value double")
    slices = [r[0] for r in df.orderBy("i").select(value_slice("value")).collect()]
    assert slices == sorted(slices)
