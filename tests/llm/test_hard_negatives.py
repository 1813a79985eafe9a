"""Hard negatives against brute force. All vectors here are made up for the tests."""

import math
import random

from pyspark.sql import functions as F

from weekcast.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label int, anchor string"


def brute_force(rows):
    """Every anchor against every row, by plain sorting."""
    rows = [(i, label, [math.floor(hn.SCALE * x) for x in v]) for i, v, label, _ in dict.fromkeys((r[0], tuple(r[1]) if r[1] else None, *r[2:]) for r in rows)
            if None not in (i, v, label) and v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, label, a in [r for r in rows if r[0] % 5 == 0]:
        ranked = sorted((-sum(map(int.__mul__, a, v)), j, other) for j, other, v in rows if j != i)
        for p, pid, _ in [r for r in ranked if r[2] == label][:hn.POSITIVES]:
            fit = [r for r in ranked if r[2] != label and 50 * -p <= 100 * -r[0] <= 95 * -p][:hn.NEGATIVES]
            found += [(i, pid, k, j, -p, -s) for k, (s, j, _) in enumerate(fit, 1)]
    return sorted(found)


def mined(spark, rows, **options):
    vectors = spark.createDataFrame(rows, SCHEMA)
    return sorted(map(tuple, hn.hard_negatives(vectors, F.col("vec_id") % 5 == 0, **options).collect()))


def test_negatives_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 1) for _ in range(6)], rng.randrange(3), "x") for i in range(400)]
    rows += [(i, rows[i % 7][1], i % 3, None) for i in range(400, 700)]  # many equal vectors, so many ties
    rows += [(700, None, 1, None), (701, [None] + [1.0] * 5, 1, None), (702, [float("nan")] * 6, 1, None), (703, [float("inf")] * 6, 1, None),
             (704, [1.0] * 6, None, None), (None, [1.0] * 6, 1, None), (705, [0.0] * 6, 2, None), (710, [], 1, None), rows[0], rows[5]]
    want = brute_force(rows)
    assert len(want) > 500
    assert mined(spark, rows) == want
    assert mined(spark, rows, shard_rows=150) == want


def test_large_components_stay_exact(spark):
    rng = random.Random(6)
    rows = [(i, [float(rng.randrange(1 << 20)) for _ in range(4)], i % 2, None) for i in range(60)]
    assert mined(spark, rows) == brute_force(rows) != []


def test_few_rows_give_what_there_is(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(0, [1.0], 1, None)]) == []
    assert mined(spark, [(0, [1.0], 1, None), (1, [1.0], 1, None), (2, [0.9], 2, None)]) == [(0, 1, 1, 2, 65536, 58880)]


def test_reading_stops_before_all_rows_are_met():
    import numpy as np

    x = np.sort(np.random.default_rng(7).integers(-999, 999, (5000, 2)), axis=0)
    lists = hn.SortedLists(np.arange(5000), np.zeros(5000, np.int64), x)
    met = 0
    for rows, scores, bound in lists.meet(np.array([3, 2])):
        met += len(rows)
        if bound < np.sort(scores)[-5]:
            break
    assert met < 100
