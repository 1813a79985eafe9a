"""Periodic runs against brute force. All texts here are made up for the tests."""

import random

from weekcast.llm import periodic_runs, queries


def brute_force(words):
    """Runs by comparing words at every distance."""
    found = []
    for period in range(1, len(words) // periodic_runs.REPEATS + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop + period - start
            run = words[start:start + length]
            if length >= max(periodic_runs.SHORTEST, periodic_runs.REPEATS * period) and all(run[:-q] != run[q:] for q in range(1, period)):
                found.append((start, length, period))
            start = max(stop, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def random_words(rng):
    words = [f"w{rng.randrange(rng.choice([1, 2, 3, 50]))}" for _ in range(rng.randrange(60))]
    return words[:20] + words[:rng.randrange(1, 9)] * rng.randrange(1, 7) + words[20:]


def test_runs_equal_brute_force():
    rng = random.Random(3)
    for _ in range(1000):
        words = random_words(rng)
        assert periodic_runs.find_runs(words) == brute_force(words)


def test_long_repetitive_texts_take_little_time():
    assert periodic_runs.find_runs(["a"] * 200_000) == [(0, 200_000, 1)]
    assert periodic_runs.find_runs([i % 999 for i in range(100_000)]) == [(0, 100_000, 999)]


def test_every_text_keeps_one_period_of_its_runs(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "é\x85 " * 9, "a b " * 3000, *[" \t".join(random_words(rng)) for _ in range(300)]]
    rows = [(i, t, "clash", None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[5], (None, "x " * 8, None, None)], "doc_id long, text string, runs string, n_words string")
    got = periodic_runs.collapse_runs(docs).collect()
    assert len(got) == len(rows) + 2
    for row in got:
        words = (texts[row.doc_id] if row.doc_id is not None else "x " * 8) or ""
        words = [w.decode() for w in words.encode().split()]
        runs = brute_force(words) if len(words) < 1000 else [(0, 6000, 2)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == runs
        assert (row.n_words, row.text) == (len(words), " ".join(w for i, w in enumerate(words) if i not in dropped))


def test_figures_name_the_run_that_repeats_most(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b x y y y y y y y y"), (2, None)], "doc_id long, text string")
    first, second = queries.run_figures(docs).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 9, 8, 1, 8000)
    assert second[1:6] == (0, None, None, None, None) and second.runs_sha256 == second.collapsed_sha256
    assert periodic_runs.collapse_runs(docs.limit(0)).collect() == []
