"""The recurrent language model against brute force and on held-out texts. All texts here are made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from weekcast.llm import recurrent_lm as lm


def sentences(seed, n):
    """Texts in two invented languages; which one shows in every word but the shared first."""
    rng = random.Random(seed)
    return [" ".join(["start"] + [f"{rng.choice('ab')}{language}{rng.randrange(20)}" for _ in range(rng.randrange(20, 60))])
            for language in rng.choices("xy", k=n)]


@pytest.fixture(scope="module")
def trained(spark):
    texts = [*sentences(1, 10_000), None, "", "ONCE only"]
    return texts, lm.train(spark.createDataFrame([(t, 1) for t in texts], "text string, word int"))


def scores(spark, model, texts):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    return sorted(lm.log_likelihoods(docs, model).collect(), key=lambda r: r.doc_id)


def test_counts_and_base_scores_equal_brute_force(spark, trained):
    texts, model = trained

    def tokens(text):
        return [*(text or "").lower().split(), None]

    counts = Counter(w for t in texts for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    assert (model.tokens, model.distinct) == (total, distinct)
    asked = [None, "", " \n", "Start never-met", "once ONCE again", "start " * 30_000, *texts[:50]]
    for text, row in zip(asked, scores(spark, model, asked), strict=True):
        words = tokens(text)
        assert (row.n_tokens, row.n_known) == (len(words), sum(w in counts for w in words))
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words))
        assert math.isfinite(row.score) and row.score < 0


def test_held_out_texts_are_likelier_than_by_word_shares(spark, trained):
    held_out = scores(spark, trained[1], sentences(2, 200))
    assert sum(r.score > r.base_score for r in held_out) > 190
    per_word = sum(r.score - r.base_score for r in held_out) / sum(r.n_tokens for r in held_out)
    assert per_word > 0.5 * math.log10(2)  # knowing the language halves the choice of words


def test_probabilities_add_up_to_one(trained):
    w, state = trained[1].weights, np.random.default_rng(3).normal(0, 1, (lm.UNITS, 1)).astype(np.float32)
    places = np.arange(lm.PLACES + lm.N_BANDS)
    found, _ = lm._predict(w, np.repeat(state, len(places), 1), places, None)
    assert np.exp(found.astype(float)).sum() == pytest.approx(1, abs=1e-4)


def test_gradient_equals_differences():
    rng = np.random.default_rng(4)
    w = lm.Weights(rng.normal(0, 0.3, lm.Weights().flat.shape).astype(np.float32))
    inputs, targets = rng.integers(0, lm.PLACES + lm.N_BANDS, (2, 5, 7))
    targets[3:, 5] = -1
    window = inputs, targets, rng.random((5, 7)) < 0.2, rng.normal(0, 1, (lm.UNITS, 7)).astype(np.float32)
    grad = lm.Weights()
    lm.read_window(w, *window, grad)
    for name in lm.SHAPES:
        way = lm.Weights()
        getattr(way, name)[:] = getattr(grad, name) / np.linalg.norm(getattr(grad, name))
        up, down = (lm.read_window(lm.Weights(w.flat + step * way.flat), *window)[0].sum(dtype=float) for step in (0.01, -0.01))
        assert (down - up) / 0.02 == pytest.approx(float(grad.flat @ way.flat), rel=1e-2)


def test_the_state_lasts_from_window_to_window():
    rng = np.random.default_rng(5)
    w = lm.Weights(rng.normal(0, 0.3, lm.Weights().flat.shape).astype(np.float32))
    sizes = [1, 300, 5, 70]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    places = rng.integers(1, lm.PLACES, offsets[-1])
    places[offsets[1:] - 1] = lm.END
    together = lm.read_texts(w, places, offsets)
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        inputs = np.concatenate([[lm.END], places[a:b - 1]])[:, None]
        alone, _ = lm.read_window(w, inputs, places[a:b, None], np.zeros((b - a, 1), bool), np.zeros((lm.UNITS, 1), np.float32))
        assert np.allclose(together[a:b], alone[:, 0], atol=1e-3)


def test_without_training_texts_the_base_score_is_zero(spark):
    model = lm.train(spark.createDataFrame([], "text string"))
    first, second = scores(spark, model, [None, "some words"])
    assert (first.base_score, first.n_known, second.base_score, second.n_known) == (0, 0, 0, 0)
    assert math.isfinite(second.score)
    assert scores(spark, model, []) == []
