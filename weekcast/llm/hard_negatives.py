"""Hard negatives by the threshold algorithm.

Embedding models learn most from negatives that lie close to an anchor,
yet not so close that they may be unlabelled positives. For each anchor and
positive, this operator finds the highest-scoring rows of other labels
within a window below the positive's score.

Rows are dealt to shards of bounded size. A shard keeps one sorted list of
its rows per dimension. An anchor reads all lists at once, from the top
where its component is positive and from the bottom where it is negative,
and scores each row that it meets. The values last read bound the scores of
all rows not met yet. Once that threshold lies below what is still wanted,
the rest of the shard can't matter. Anchors stream past the shards in
batches; only the few best rows of each shard are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.llm.stored import stored

POSITIVES = 5  # per anchor
NEGATIVES = 3  # per anchor and positive
WINDOW = (50, 95)  # a negative's score in percent of the positive's, lowest and highest
SCALE = 256  # components are rounded down to this fraction
SHARD_ROWS = 16_384
FIRST_READS = 64  # entries that an anchor reads from each list at first; then four times as many

EXACT = 1 << 53  # integers below this are exact in floating point


class SortedLists:
    """Rows of a shard with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray):
        self.ids, self.labels, self.whole, self.x = ids, labels, x, x
        self.largest = int(np.abs(x).max(initial=0))
        self.order = np.argsort(x, axis=0, kind="stable")
        self.values = np.take_along_axis(x, self.order, axis=0)

    def suit(self, anchors: np.ndarray) -> None:
        """Score in floating point, which is faster, where that can't lose a digit."""
        exact = self.largest * int(np.abs(anchors).max(initial=0)) * anchors.shape[1] < EXACT
        if exact != (self.x.dtype == float):
            self.x = self.whole.astype(float) if exact else self.whole

    def meet(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Rows in the order met, their scores, and a bound on the scores of all rows still to come."""
        n, read, until = len(self.ids), 0, FIRST_READS
        high, low = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        unmet = np.ones(n, bool)
        while read < n:
            until = min(until, n)
            if until < n:
                new = np.zeros(n, bool)
                new[self.order[n - until:n - read, high]] = True
                new[self.order[read:until, low]] = True
                rows = np.flatnonzero(new & unmet)
                bound = self.values[n - until, high] @ anchor[high] + self.values[until - 1, low] @ anchor[low]
            else:
                rows, bound = np.flatnonzero(unmet), -np.inf
            unmet[rows] = False
            yield rows, (self.x @ anchor)[rows] if 4 * len(rows) > n else self.x[rows] @ anchor, bound
            read, until = until, until * 4


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smaller id."""
    if len(ids) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))


def _top(lists: SortedLists, anchor: np.ndarray, wanted, windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores the ids and scores of its ``k`` best rows; ``wanted`` tells which rows count."""
    best = [(np.empty(0, np.int64), np.empty(0, lists.x.dtype))] * len(windows)
    for rows, scores, bound in lists.meet(anchor):
        rows_wanted = wanted(rows)
        ids, scores = lists.ids[rows[rows_wanted]], scores[rows_wanted]
        done = True
        for i, (lowest, highest) in enumerate(windows):
            floor = best[i][1][-1] if len(best[i][0]) == k else -np.inf
            fit = (scores >= max(lowest, floor)) & (scores <= highest)
            if fit.any():
                every = np.concatenate([best[i][0], ids[fit]]), np.concatenate([best[i][1], scores[fit]])
                places = _best(*every, k)
                best[i] = every[0][places], every[1][places]
            done &= bound < lowest or (len(best[i][0]) == k and bound < best[i][1][-1])
        if done:
            break
    return best


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, pa.RecordBatch]]:
    """Each shard's rows with one batch of anchors after the other, from rows sorted by shard and kind."""
    shard, rows, table = None, [], None
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        kinds = batch.column("anchor").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(shards) != 0) | (np.diff(kinds.astype(np.int8)) != 0)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if b == a:
                continue
            part = batch.slice(a, b - a)
            if shards[a] != shard:
                shard, rows, table = shards[a], [], None
            if not kinds[a]:
                rows.append(part)
                continue
            if rows:
                rows, table = [], pa.Table.from_batches(rows).combine_chunks()
            if table is not None:
                yield table, part


def _positives(k: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, by_label = None, {}
        for table, anchors in _shards(batches):
            if table is not current:
                current, by_label = table, {}
                labels, x, ids = table["label"].to_numpy(), _matrix(table["x"].chunk(0)), table["vec_id"].to_numpy()
            queries, out = _matrix(anchors.column("x")), []
            for anchor_id, label, anchor in zip(anchors.column("vec_id").to_pylist(), anchors.column("label").to_pylist(), queries, strict=True):
                if label not in by_label:
                    own = labels == label
                    by_label[label] = SortedLists(ids[own], labels[own], x[own])
                lists = by_label[label]
                lists.suit(queries)
                found = _top(lists, anchor.astype(lists.x.dtype), lambda rows, lists=lists, own=anchor_id: lists.ids[rows] != own, [(-np.inf, np.inf)], k)
                out += [(anchor_id, int(i), int(s)) for i, s in zip(*found[0], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out, strict=True) if out else ([], [], []))], ["anchor_id", "positive_id", "positive_score"])
    return find


def _negatives(k: int, lowest: int, highest: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = lists = None
        for table, anchors in _shards(batches):
            queries, out = _matrix(anchors.column("x")), []
            if table is not current:
                current = table
                lists = SortedLists(table["vec_id"].to_numpy(), table["label"].to_numpy(), _matrix(table["x"].chunk(0)))
            lists.suit(queries)
            for anchor_id, label, anchor, positives in zip(anchors.column("vec_id").to_pylist(), anchors.column("label").to_pylist(), queries, anchors.column("positives").to_pylist(), strict=True):
                windows = [(-(-lowest * p["score"] // 100), highest * p["score"] // 100) for p in positives]
                found = _top(lists, anchor.astype(lists.x.dtype), lambda rows, own=label: lists.labels[rows] != own, windows, k)
                out += [(anchor_id, p["id"], p["score"], int(i), int(s)) for p, best in zip(positives, found, strict=True) for i, s in zip(*best, strict=True)]
            names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out, strict=True) if out else [[]] * len(names))], names)
    return find


def _first(df: DataFrame, keys: list[str], score: str, row_id: str, k: int) -> DataFrame:
    """The ``k`` highest scores of each group, ties by smaller id, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The closest rows of other labels below each anchor's positives.

    ``vectors`` has ``vec_id`` (integer), ``label`` (integer) and
    ``embedding`` (numbers); other columns are ignored. ``is_anchor`` picks
    the anchors among them. Components are multiplied by ``SCALE`` and
    rounded down; a score is the integer inner product with the anchor.
    Higher scores come first, ties by smaller ``vec_id``. An anchor's
    positives are its first ``positives`` other rows of the same label. For
    each of them, the first ``negatives`` rows of other labels are returned
    whose score lies within ``window`` percent of the positive's.

    Rows with a NULL id or label, a NULL or empty vector, or a NULL or
    non-finite component take no part. Repeated rows count once. All
    vectors must have the same length; scores must fit 64 bits.
    """
    finite = F.forall("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    known = reduce(Column.__and__, [F.col("vec_id").isNotNull(), F.col("label").isNotNull(), F.size("embedding") > 0, finite])
    whole = F.transform("embedding", lambda v: F.floor(v.cast("double") * SCALE).cast("long"))
    rows = vectors.where(known).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("x"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = stored(rows.distinct(), "vectors")
    shards = max(1, -(-rows.count() // shard_rows))
    placed = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn("anchor", F.lit(False))
    anchors = rows.where("anchor").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def past_shards(with_anchors: DataFrame) -> DataFrame:
        every = placed.unionByName(with_anchors, allowMissingColumns=True)
        return every.repartition(4 * shards, "shard").sortWithinPartitions("shard", "anchor")

    near = past_shards(anchors).mapInArrow(_positives(positives), "anchor_id long, positive_id long, positive_score long")
    chosen = _first(near, ["anchor_id"], "positive_score", "positive_id", positives)
    chosen = stored(chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")), "positives")
    far = past_shards(anchors.join(chosen, "vec_id")).mapInArrow(_negatives(negatives, *window), "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _first(far, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
