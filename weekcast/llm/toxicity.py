"""Toxic passages as maximum-scoring segments of word log-odds.

Each word weighs the log-odds of meeting it in toxic rather than in clean
texts. The counts behind it have a Dirichlet prior that is centred on the word's beginning
(its first letters), which in turn leans on a shorter one, so unseen
forms of a known stem keep its weight and rare words stay near zero. A
linear scan over the weights finds every segment that can't be extended
or trimmed to score more. A segment's score is that of its best stretch, in
which a word counts a few times at most. Scores of the best segments of clean texts
follow an extreme-value distribution; it turns segment scores into
expected chance counts, and the significant ones together give the
text's probability.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.llm.words import normalised

STEMS = (3, 4, 5, 6, 7)  # letters of the beginnings that words lean on
PRIOR = 8.0  # words that a prior counts for
RARE = 4  # units that occur less often say nothing
REPEATS = 5  # a word counts so often in one stretch of text, or in the counts of one text, at most
ORDINARY = 1.0  # log-odds nearer to zero than this are noise
DRIFT = 0.05  # taken from every word, so that ordinary text scores below zero
CHANCE = 0.1  # significant passages are expected less often than this in a clean text
TOXIC_SAMPLE, CLEAN_SAMPLE = 2000, 4000  # labelled texts that the model is fitted on, at most
MEMO = 500_000  # words whose weight a task remembers


def _units(word: str) -> list[str]:
    """The word's beginnings, short to long, then the word itself (marked by a blank)."""
    return [word[:n] for n in STEMS if len(word) >= n] + [word + " "]


def _unit_counts(words: list[str]) -> dict[str, int]:
    """How often each unit occurs in one text, repeats beyond ``REPEATS`` left out."""
    found: Counter = Counter()
    for word, n in Counter(words).items():
        for unit in _units(word):
            found[unit] += n
    return {unit: min(n, REPEATS) for unit, n in found.items()}


def _logit(p: float) -> float:
    return math.log(p / (1 - p))


class _Weights(dict):
    """Word weights, worked out on first use."""

    def __init__(self, counts: dict, base: float, own: dict | None = None, toxic: int = 0):
        """``own``: unit counts to leave out again, of a text that is ``toxic`` or not."""
        self.counts, self.base, self.own, self.toxic = counts, base, own or {}, toxic
        self.zero = _logit(base)

    def __missing__(self, word: str) -> float:
        share = self.base
        for unit in _units(word):
            if unit in self.counts:
                toxic, clean = self.counts[unit]
                own = self.own.get(unit, 0)
                toxic, clean = toxic - own * self.toxic, clean - own * (1 - self.toxic)
                share = (toxic + PRIOR * share) / (toxic + clean + PRIOR)
        if len(self) >= MEMO:
            self.clear()
        odds = _logit(share) - self.zero
        self[word] = weight = (odds if abs(odds) > ORDINARY else 0.0) - DRIFT
        return weight


def segments(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, score), from left to right."""
    total = np.cumsum(weights)
    found: list[list] = []  # first, last, sum before, sum after, place of the nearest segment to the left with a lower sum before (-1: none)
    for i in np.flatnonzero(weights > 0).tolist():
        new = [i, i, float(total[i] - weights[i]), float(total[i])]
        k = len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= new[2]:
                k = found[k][4]
            if k < 0 or found[k][3] >= new[3]:
                break
            new = [found[k][0], new[1], found[k][2], new[3]]
            k, left = found[k][4], k
            del found[left:]
        found.append([*new, k])
    return [(a, b, after - before) for a, b, before, after, _ in found]


def _best_stretch(words: list[str], scores: np.ndarray) -> float:
    """Highest score of a stretch in which repeats of a toxic word beyond ``REPEATS`` count as ordinary."""
    at, total, best, uses = np.flatnonzero(scores > 0), np.cumsum(scores), 0.0, defaultdict(deque)
    before = scores[at] - total[at]  # added to the sum so far, the score of the stretch from each toxic word on
    for i, place in enumerate(at.tolist()):
        latest = uses[words[place]]
        latest.append(i)
        if len(latest) > REPEATS:  # stretches that hold more uses count the latest ones
            before[:latest.popleft() + 1] -= scores[place] + DRIFT
        best = max(best, float(total[place] + before[:i + 1].max()))
    return best


def passages(words: list[str], weights: _Weights) -> list[tuple[int, int, float]]:
    """Maximal scoring segments of a text (first, last, score), repeats damped in the scores only."""
    scores, found = np.fromiter(map(weights.__getitem__, words), float, len(words)), []
    for a, b, score in segments(scores):
        if b - a >= REPEATS:
            own = words[a:b + 1]
            if max(Counter(own[i] for i in np.flatnonzero(scores[a:b + 1] > 0).tolist()).values()) > REPEATS:
                score = _best_stretch(own, scores[a:b + 1])
        found.append((a, b, score))
    return found


@dataclass
class ToxicityModel:
    """Counts in toxic and clean texts by word unit, and the calibration of segment scores."""

    counts: dict = field(repr=False)
    base: float
    rate: float = 1.0  # of the extreme-value distribution
    scale: float = 1.0
    intercept: float = 0.0
    slope: float = 1.0

    def evidence(self, found: list, n: int) -> tuple[float, list]:
        """Sum of the significant segments' log rarity, and these segments with their chance counts."""
        rare = [(a, b, s, self.scale * n * math.exp(-self.rate * s)) for a, b, s in found]
        rare = [x for x in rare if x[3] < CHANCE]
        return sum(math.log(CHANCE / (self.scale * n)) + self.rate * s for _, _, s, _ in rare), rare

    def probability(self, evidence):
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * np.log1p(evidence), -500, 500)))


def _count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic, clean = Counter(), Counter()
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            (toxic if label else clean).update(_unit_counts(normalised(text).decode().split()))
        units = list(toxic.keys() | clean.keys())
        yield pa.RecordBatch.from_pydict({"unit": pa.array(units, pa.string()), "toxic": pa.array([toxic[u] for u in units], pa.int64()), "clean": pa.array([clean[u] for u in units], pa.int64())})


def _fit_extremes(best: np.ndarray, sizes: np.ndarray) -> tuple[float, float]:
    """Rate and scale of the best segment scores of clean texts (maximum likelihood)."""
    def slope(rate: float) -> float:
        weight = sizes * np.exp(-rate * best)
        return 1 / rate - best.mean() + (best * weight).sum() / weight.sum()

    low, high = 0.05, 5.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if slope(middle) > 0 else (low, middle)
    return low, float(1 / (sizes * np.exp(-low * best)).mean())


def _fit_probability(x: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve; a small ridge keeps them finite for separable data."""
    design, beta = np.stack([np.ones_like(x), x], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        ridge = np.diag([1e-3, 1e-2 * weight.sum() / len(x)])
        step = np.linalg.solve(design.T * (weight * p * (1 - p)) @ design + ridge, design.T @ (weight * (toxic - p)) - ridge @ beta)
        beta += np.clip(step, -5, 5)
    return float(beta[0]), float(beta[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, toxic_sample: int = TOXIC_SAMPLE, clean_sample: int = CLEAN_SAMPLE) -> ToxicityModel:
    """Fit the model on labelled texts.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows with a NULL are
    skipped), ``docs`` has ``doc_id`` and ``text``. Of each class at most
    the given number of texts is used, chosen by a hash of the id; so the
    model's size is bounded. Without labels of both classes nothing tells
    toxic texts from others, so none is: the probability is 0 everywhere.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    shares = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    total, n_toxic = sum(shares.values()), shares.get(1, 0)
    base = (n_toxic + 0.5) / (total + 1)
    if not 0 < n_toxic < total:
        return ToxicityModel({}, base, intercept=-math.inf, slope=0.0)
    pick = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for k, n in ((1, toxic_sample), (0, clean_sample))]
    sample = docs.select("doc_id", "text").join(F.broadcast(pick[0].union(pick[1])), "doc_id").dropDuplicates(["text"]).select("text", "toxic").persist()
    units = sample.mapInArrow(_count_units, "unit string, toxic long, clean long").groupBy("unit").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") + F.col("clean") >= RARE).toPandas()
    counts = dict(zip(units["unit"], zip(units["toxic"].tolist(), units["clean"].tolist(), strict=True), strict=True))
    whole = units[units["unit"].str.endswith(" ")]
    model = ToxicityModel(counts, float((whole["toxic"].sum() + 0.5) / (whole["toxic"].sum() + whole["clean"].sum() + 1)))
    del units, whole
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Segments of each sampled text under counts without that text."""
        model = shared.value
        for batch in batches:
            toxic = batch.column("toxic").to_pylist()
            words = [normalised(t).decode().split() for t in batch.column("text").to_pylist()]
            scores = []
            for own, label in zip(words, toxic, strict=True):
                weights = _Weights(model.counts, model.base, _unit_counts(own), label)
                scores.append([s for *_, s in passages(own, weights)])
            yield pa.RecordBatch.from_pydict({"toxic": pa.array(toxic, pa.int32()), "n": pa.array(map(len, words), pa.int64()), "scores": pa.array(scores, pa.list_(pa.float64()))})

    rows = sample.mapInArrow(held, "toxic int, n long, scores array<double>").toPandas()
    sample.unpersist()
    shared.unpersist()
    toxic, n = rows["toxic"].to_numpy(), np.maximum(rows["n"].to_numpy(), 1)
    best = np.array([max(s, default=0.0) for s in rows["scores"]])
    if 0 < toxic.sum() < len(toxic):
        model.rate, model.scale = _fit_extremes(best[toxic == 0], n[toxic == 0].astype(float))
        evidence = np.array([model.evidence([(0, 0, s) for s in scores], k)[0] for scores, k in zip(rows["scores"], n, strict=True)])
        weight = np.where(toxic == 1, n_toxic / total / toxic.mean(), (1 - n_toxic / total) / (1 - toxic.mean()))
        model.intercept, model.slope = _fit_probability(np.log1p(evidence), toxic, weight)
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Toxicity of whole texts: ``score`` (0 to 1) and the significant ``passages``.

    A passage has its first and last word (counted from 0 over words of
    letters and digits), its score and how often chance would give one.
    NULL and empty texts have no passage and the score of clean text.
    """
    shared = SparkContext.getOrCreate().broadcast(model)
    memo: dict = {}

    @F.pandas_udf("score double, passages array<struct<first:int,last:int,score:double,chance:double>>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        weights = memo.setdefault("weights", _Weights(model.counts, model.base))
        evidence, found = [], []
        for text in texts:
            words = normalised(text).decode().split()
            total, rare = model.evidence(passages(words, weights), max(1, len(words)))
            evidence.append(total)
            found.append([dict(zip(("first", "last", "score", "chance"), x, strict=True)) for x in rare])
        return pd.DataFrame({"score": model.probability(np.array(evidence, float)), "passages": found})

    return judge.asNondeterministic()(text)  # so that a later filter doesn't run it twice
