"""Log-likelihood of whole documents under a gated recurrent language model.

The model reads one token at a time and keeps a state from the first to the
last token of a document. Its softmax has two levels: it first
predicts a class of words, then the word within the class. The most frequent
words have places of their own in these classes. All others fall into bands by
frequency, in which each word has its share of the band's tokens. So the
network stays small at every size of the corpus, while every word has the
probability that the counts of the whole corpus give it.

Word counts are a distributed table. The most frequent words, of bounded
number, go to every task; the others are looked up by a join. Training is
data-parallel: in each round the tasks train on all their documents from the
same weights, and the weights are averaged by number of tokens.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.stored import stored
from weekcast.llm.words import slices, word_hashes

UNITS = 16  # of the state
CLASSES, CLASS_WORDS = 16, 32
PLACES = CLASSES * CLASS_WORDS  # words that the network tells apart, the end of a text among them
FREQUENT = 1 << 18  # words whose counts every task knows, at most; words met once stand for those not met yet
BANDS = (1 << 10, 1 << 12, 1 << 14, 1 << 16, FREQUENT)  # ranks at which bands of frequent words end; one more band holds the rest
N_BANDS = len(BANDS) + 1

LANES = 512  # documents read side by side
STEPS = 16  # tokens that an error is traced back
PASSAGE = 1024  # tokens that training reads in a row at most, so that no long text is left to read alone
PART = 16 << 20  # bytes of text that a task reads at once
RATE = 0.01
ROUNDS = (1, 3, 12)  # shares of the documents that the rounds train on
LEADING = np.uint64(44)  # bits after the leading ones of a hash
BLOCK = 4096  # weights averaged together

END = 0  # place of the end of a text, which also stands before its first word

SHAPES = {"inputs": (PLACES + N_BANDS, 3 * UNITS), "recurrent": (3 * UNITS, UNITS),
          "classes": (CLASSES + N_BANDS, UNITS), "class_bias": (CLASSES + N_BANDS,), "words": (PLACES, UNITS), "word_bias": (PLACES,)}


class Weights:
    """All weights in one vector, with a view for each part."""

    def __init__(self, flat: np.ndarray | None = None):
        sizes = [int(np.prod(shape)) for shape in SHAPES.values()]
        self.flat = np.zeros(sum(sizes), np.float32) if flat is None else flat
        for (name, shape), part in zip(SHAPES.items(), np.split(self.flat, np.cumsum(sizes)[:-1]), strict=True):
            setattr(self, name, part.reshape(shape))


def _choose(weights: np.ndarray, bias: np.ndarray, states: np.ndarray, chosen: np.ndarray, grad: tuple | None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of one row of ``weights`` for each state (columns); with ``grad``, also the states' error."""
    every = np.arange(len(chosen))
    logits = weights @ states + bias[:, None]
    top = logits.max(0)
    found = logits[chosen, every] - top
    shares = np.exp(logits - top)
    total = np.ones(len(shares), np.float32) @ shares
    found -= np.log(total)
    if not grad:
        return found, None
    shares /= total
    shares[chosen, every] -= 1
    grad[0][:] += shares @ states.T
    grad[1][:] += shares.sum(1)
    return found, weights.T @ shares


def _predict(w: Weights, states: np.ndarray, places: np.ndarray, grad: Weights | None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of each place after its state (columns); with ``grad``, also the error of the states."""
    kinds = np.where(places < PLACES, places // CLASS_WORDS, places - PLACES + CLASSES)
    order = np.argsort(kinds.astype(np.uint8), kind="stable")
    kinds, places, states = kinds[order], places[order], states[:, order]
    scores, errors = _choose(w.classes, w.class_bias, states, kinds, grad and (grad.classes, grad.class_bias))
    bounds = np.searchsorted(kinds, np.arange(CLASSES + 1)).tolist()
    for kind, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if a < b:
            own = slice(kind * CLASS_WORDS, (kind + 1) * CLASS_WORDS)
            more, wrong = _choose(w.words[own], w.word_bias[own], states[:, a:b], places[a:b] - own.start, grad and (grad.words[own], grad.word_bias[own]))
            scores[a:b] += more
            if grad:
                errors[:, a:b] += wrong
    found = np.empty_like(scores)
    found[order] = scores
    if grad:
        back = np.empty_like(errors)
        back[:, order] = errors
        errors = back
    return found, errors


def read_window(w: Weights, inputs: np.ndarray, targets: np.ndarray, begins: np.ndarray, state: np.ndarray, grad: Weights | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Log-probabilities of the targets (steps x lanes; -1: none) and the last state (units x lanes).

    Lanes start from ``state``, and anew where a text ``begins``. With
    ``grad`` the gradient of the summed loss is added there, errors being
    traced back to the window's first step.
    """
    steps, lanes = inputs.shape
    keep = (~begins).astype(np.float32)
    fed = np.ascontiguousarray(w.inputs[inputs].transpose(0, 2, 1))
    before, gates, fresh, inner = (np.empty((steps, n * UNITS, lanes), np.float32) for n in (1, 2, 1, 1))
    states = np.empty((UNITS, steps, lanes), np.float32)
    for t in range(steps):
        state = np.multiply(state, keep[t], out=before[t])
        back = w.recurrent @ state
        gate = np.tanh(0.5 * (fed[t, :2 * UNITS] + back[:2 * UNITS]), out=gates[t])
        gate *= 0.5
        gate += 0.5
        inner[t] = back[2 * UNITS:]
        new = np.tanh(fed[t, 2 * UNITS:] + gate[UNITS:] * inner[t], out=fresh[t])
        state = states[:, t] = new + gate[:UNITS] * (state - new)
    real = np.flatnonzero(targets.ravel() >= 0)
    found = np.zeros(targets.size, np.float32)
    found[real], errors = _predict(w, states.reshape(UNITS, -1)[:, real], targets.ravel()[real], grad)
    if grad:
        wrong = np.zeros((UNITS, steps * lanes), np.float32)
        wrong[:, real] = errors
        wrong = wrong.reshape(UNITS, steps, lanes)
        to_inputs, to_back = np.empty_like(fed), np.empty_like(fed)
        later = np.zeros((UNITS, lanes), np.float32)
        for t in reversed(range(steps)):
            error, update, reset, new = wrong[:, t] + later, gates[t, :UNITS], gates[t, UNITS:], fresh[t]
            kept = error * update
            to_new = (error - kept) * (1 - new * new)
            to_inputs[t, :UNITS] = (before[t] - new) * kept * (1 - update)
            passed = to_new * reset
            to_inputs[t, UNITS:2 * UNITS] = passed * inner[t] * (1 - reset)
            to_inputs[t, 2 * UNITS:] = to_new
            to_back[t, :2 * UNITS] = to_inputs[t, :2 * UNITS]
            to_back[t, 2 * UNITS:] = passed
            later = (kept + w.recurrent.T @ to_back[t]) * keep[t]
        grad.recurrent += np.matmul(to_back, before.transpose(0, 2, 1)).sum(0)
        order = np.argsort(inputs.ravel().astype(np.uint16), kind="stable")
        places = inputs.ravel()[order]
        firsts = np.flatnonzero(np.diff(places, prepend=-1))
        grad.inputs[places[firsts]] += np.add.reduceat(to_inputs.transpose(0, 2, 1).reshape(-1, 3 * UNITS)[order], firsts)
    return found.reshape(targets.shape), state


def _side_by_side(offsets: np.ndarray) -> np.ndarray:
    """Positions of all tokens, dealt to lanes text by text (steps x lanes; -1: none), the longest lane first."""
    sizes = np.diff(offsets)
    lanes = [(0, i) for i in range(min(LANES, len(sizes)))]
    placed = []
    for text in np.argsort(-sizes, kind="stable").tolist():
        used, lane = lanes[0]
        heapq.heapreplace(lanes, (used + int(sizes[text]), lane))
        placed.append((used, lane, text))
    rank = {lane: i for i, (_, lane) in enumerate(sorted(lanes, reverse=True))}
    at = np.full((max(lanes)[0], len(lanes)), -1, np.int64)
    for used, lane, text in placed:
        at[used:used + sizes[text], rank[lane]] = np.arange(offsets[text], offsets[text + 1])
    return at


def read_texts(w: Weights, places: np.ndarray, offsets: np.ndarray, learn=None) -> np.ndarray:
    """Log-probability of every token of the texts, each of which ends with ``END``.

    ``learn``, called after each window with its gradient and number of tokens, may change the weights.
    """
    if learn:
        offsets = np.union1d(offsets, np.arange(0, len(places), PASSAGE))
    at = _side_by_side(offsets)
    found = np.zeros(len(places), np.float32)
    before = np.concatenate([[END], places[:-1]])  # the place before each token; texts follow each other's end
    first = np.zeros(len(places), bool)
    first[offsets[:-1]] = True
    state = np.zeros((UNITS, at.shape[1]), np.float32)
    steps = STEPS if learn else 4 * STEPS
    for step in range(0, len(at), steps):
        here = at[step:step + steps]
        here = here[:, :int((here[0] >= 0).sum())]
        real = here >= 0
        grad = Weights() if learn else None
        scores, state = read_window(w, np.where(real, before[here], END), np.where(real, places[here], -1), first[here] & real, state[:, :here.shape[1]], grad)
        found[here[real]] = scores[real]
        if learn:
            learn(grad, int(real.sum()))
    return found


class _Adam:
    """Adaptive steps against the mean gradient of a window."""

    def __init__(self, w: Weights):
        self.w, self.mean, self.square, self.n, self.tokens = w, np.zeros_like(w.flat), np.zeros_like(w.flat), 0, 0

    def __call__(self, grad: Weights, tokens: int) -> None:
        self.n, self.tokens = self.n + 1, self.tokens + tokens
        g = grad.flat / np.float32(max(tokens, LANES))
        g *= min(1.0, 1 / (float(np.sqrt(g @ g)) + 1e-9))
        self.mean += np.float32(0.1) * (g - self.mean)
        self.square += np.float32(0.01) * (g * g - self.square)
        rate = RATE * (1 - 0.99 ** self.n) ** 0.5 / (1 - 0.9 ** self.n)
        self.w.flat -= np.float32(rate) * self.mean / (np.sqrt(self.square) + np.float32(1e-8))


@dataclass
class LanguageModel:
    """Counts of the frequent words, the network's weights, and where the other words' counts are."""

    keys: np.ndarray = field(repr=False)  # hashes of the frequent words, in order
    counts: np.ndarray = field(repr=False)
    places: np.ndarray = field(repr=False)
    tokens: int
    distinct: int
    texts: int
    weights: Weights = field(default_factory=Weights, repr=False)
    rare: DataFrame | None = field(default=None, repr=False)  # word, n
    firsts: np.ndarray | None = field(default=None, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"rare": None, "firsts": None, "weights": self.weights.flat}

    def __setstate__(self, state):
        self.__dict__.update(state, weights=Weights(state["weights"].copy()))

    def look_up(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of every token among the frequent words (-1: another word, -2: end), text offsets, and hashes."""
        hashes, offsets = word_hashes(texts)
        if self.firsts is None:  # hashes are spread evenly, so few keys share their leading bits
            self.firsts = np.searchsorted(self.keys >> LEADING, np.arange((1 << 20) + 1, dtype=np.uint64)).astype(np.int32)
            self.most = int(np.diff(self.firsts).max(initial=0))
        found, at = np.full(len(hashes), -1), self.firsts[hashes >> LEADING]
        keys = np.append(self.keys, np.zeros(self.most, np.uint64))
        for k in range(self.most):
            found = np.where(keys[at + k] == hashes, at + k, found)
        return np.insert(found, offsets[1:], -2), offsets + np.arange(len(offsets)), np.insert(hashes, offsets[1:], 0)

    def token_places(self, found: np.ndarray) -> np.ndarray:
        return np.append(self.places, [END, PLACES + N_BANDS - 1])[found]


def _lower(column: pa.Array) -> list[bytes]:
    return [(t or b"").lower() for t in column.cast(pa.binary()).to_pylist()]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, most=PART):
            words, counts = np.unique(word_hashes(_lower(part.column("text")))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts, pa.int64())], ["word", "n"])


def _vocabulary(keys: np.ndarray, counts: np.ndarray, total: int, distinct: int, texts: int) -> LanguageModel:
    """Places and first weights, from the frequent words (most frequent first) and the size of the corpus."""
    rank = np.arange(1, len(keys) + 1)  # the end of a text has the first place
    places = np.where(rank < PLACES, rank, PLACES + np.searchsorted(BANDS, rank))
    order = np.argsort(keys)
    model = LanguageModel(keys[order], counts[order], places[order], total + texts, distinct + (texts > 0), texts)
    kinds = np.bincount(places, counts, PLACES + N_BANDS)
    kinds[END], kinds[-1] = texts, total - counts.sum()
    w, rng = model.weights, np.random.default_rng(0)
    for part in (w.inputs, w.recurrent, w.classes, w.words):
        part[:] = rng.normal(0, 0.1, part.shape)
    w.word_bias[:] = np.log(np.where(kinds[:PLACES] > 0, kinds[:PLACES], 1e-6))
    w.class_bias[:] = np.log(np.concatenate([kinds[:PLACES].reshape(CLASSES, -1).sum(1), kinds[PLACES:]]) + 0.5)
    w.word_bias -= w.word_bias.max()
    w.class_bias -= w.class_bias.max()
    return model


def _least_count(words: DataFrame) -> int:
    """The count from which words are frequent, so that at most ``FREQUENT`` are."""
    step = F.floor(F.log2("n") * 16)  # counts within 4.5 % share a step
    steps = words.where("n > 1").groupBy(step.alias("step")).agg(F.min("n").alias("least"), F.count(F.lit(1)).alias("words")).orderBy(F.desc("step")).collect()
    room, least = FREQUENT, np.iinfo(np.int64).max
    for row in steps:
        room -= row["words"]
        if room < 0:
            break
        least = row["least"]
    return int(least)


def _average(parts: pa.Table) -> pa.Table:
    share = parts["tokens"].to_numpy() / max(1, parts["tokens"].to_numpy().sum())
    weights = np.stack([np.frombuffer(x, np.float32) for x in parts["weights"].to_pylist()])
    return pa.table({"block": parts["block"][:1], "weights": pa.array([(share @ weights).astype(np.float32).tobytes()], pa.binary())})


def train(docs: DataFrame) -> LanguageModel:
    """Learn word counts and network weights from all texts of ``docs`` (column ``text``; NULL counts as empty)."""
    docs = docs.select("text")
    words = docs.mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = stored(words, "word_counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    top = words.where(F.col("n") >= _least_count(words)).orderBy(F.desc("n"), "word").toPandas()
    model = _vocabulary(top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64), total, distinct, docs.count())
    model.rare = words
    spark, share = docs.sparkSession, F.pmod(F.xxhash64("text"), F.lit(sum(ROUNDS)))
    for i, size in enumerate(ROUNDS):
        shared = spark.sparkContext.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            model = shared.value
            w = Weights(model.weights.flat.copy())
            step = _Adam(w)
            for batch in batches:
                for part in slices(batch, most=PART):
                    found, offsets, _ = model.look_up(_lower(part.column("text")))
                    read_texts(w, model.token_places(found), offsets, step)
            if step.tokens:
                blocks = [w.flat[a:a + BLOCK].tobytes() for a in range(0, len(w.flat), BLOCK)]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array([step.tokens] * len(blocks), pa.int64()), pa.array(blocks, pa.binary())], ["block", "tokens", "weights"])

        first = sum(ROUNDS[:i])
        trained = docs.where(share.between(first, first + size - 1)).mapInArrow(learn, "block int, tokens long, weights binary")
        blocks = trained.groupBy("block").applyInArrow(_average, "block int, weights binary").orderBy("block").collect()
        if blocks:
            model.weights = Weights(np.frombuffer(b"".join(r.weights for r in blocks), np.float32).copy())
        shared.unpersist()
    return model


def log_likelihoods(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Log-likelihood (base 10) of every whole text of ``docs`` (``doc_id``, ``text``).

    Tokens are the words (runs of characters other than ASCII white space,
    A-Z lower-cased) and one end of text. Returned are ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens that the training texts have),
    ``base_score`` (each token by its smoothed share of the training tokens
    alone) and ``score`` (the recurrent model's). NULL and empty texts have
    the end only. Rows are scored one by one, repeated ones too; other
    columns are ignored. Without training texts the base score is 0.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    norm = float(np.log10(model.tokens + 0.5 * (model.distinct + 1)))
    rare_tokens = model.tokens - model.texts - int(model.counts.sum())
    rare_words = model.distinct - (model.texts > 0) - len(model.keys)
    rare_norm = float(np.log10(rare_tokens + 0.5 * (rare_words + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        band = model.places >= PLACES
        bands = np.bincount(model.places[band] - PLACES, model.counts[band], N_BANDS)
        within = np.zeros(len(model.places) + 2)
        within[:-2][band] = np.log10(model.counts[band] / bands[model.places[band] - PLACES])
        within[-1] = -rare_norm  # the words' own counts are added later
        base = np.append(np.log10(model.counts + 0.5), [np.log10(model.texts + 0.5), 0]) - norm
        for batch in batches:
            for part in slices(batch, most=PART):
                found, offsets, hashes = model.look_up(_lower(part.column("text")))
                scores = read_texts(model.weights, model.token_places(found), offsets) / np.log(10) + within[found]
                rare = found == -1
                rare_offsets = np.concatenate([[0], np.cumsum(rare)])[offsets]
                known = np.add.reduceat(~rare, offsets[:-1], dtype=np.int64) - (model.texts == 0)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.diff(offsets), pa.int64()), pa.array(known, pa.int64()),
                    pa.array(np.add.reduceat(base[found], offsets[:-1])), pa.array(np.add.reduceat(scores, offsets[:-1])),
                    pa.ListArray.from_arrays(pa.array(rare_offsets, pa.int32()), pa.array(hashes[rare].view(np.int64)))],
                    ["doc_id", "n_tokens", "known", "base", "scored", "rare"])

    schema = f"doc_id {id_type}, n_tokens long, known long, base double, scored double, rare array<long>"
    read = stored(docs.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "scored_texts")
    tokens = read.select("row", F.explode("rare").alias("word"))
    counted = tokens.join(model.rare, "word", "left").groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("counts"))
    more, counts = F.coalesce("more", F.lit(0)), F.coalesce("counts", F.lit(0.0))
    return read.drop("rare").join(counted, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + more).alias("n_known"), (F.col("base") + counts).alias("base_score"), (F.col("scored") + counts).alias("score"))
