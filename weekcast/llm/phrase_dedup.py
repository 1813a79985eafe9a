"""Removal of repeated word passages with sharded phrase automata.

Every window of ``WINDOW`` consecutive words that also starts earlier in
the corpus (in a document with a smaller id, or earlier in the same one)
loses its words. The corpus is far larger than any automaton, so the work
is sharded twice, by phrase and by document:

1. Each document proposes short phrases, chosen by content in such a way
   that equal windows propose an equal phrase. Grouping the phrases'
   hashes confirms which of them recur anywhere.
2. Each shard of documents compiles the recurring phrases it holds into
   one Aho-Corasick automaton over words and streams all its documents
   through it. A phrase's hash can be turned back into its spelling. Only windows around a located phrase can be repeats; they are
   hashed to 128 bits.
3. Grouping those windows by hash finds the later occurrences, whose
   words are removed from the documents.

Hashes travel packed in arrays, and each task first settles the repeats
among its own documents, so a passage that very many documents share
is compared once per shard and not once per document. Groups are sized by
the text they cover: more text gives more groups, not larger ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.words import inside, mix, slices, unmix, window_hashes, word_hashes

WINDOW = 20
PHRASE = 5
GROUP_CHARS = 12_000_000  # characters of text behind one group of hashes or documents

_PHRASES = "bucket int, phrases binary, shards binary, twice binary"
_WINDOWS = "bucket int, shard int, high binary, low binary, docs binary, starts binary"
LETTERS = 3  # characters that stand for a word; few distinct ones keep the automaton's branches short
CODE = 4 * LETTERS  # bits of a word's hash behind them; those of a phrase fit into 64


def _pack(array: np.ndarray, dtype) -> bytes:
    return array.astype(dtype).tobytes()


def _unpack(column: pa.ChunkedArray, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _starts(sorted_keys: np.ndarray) -> np.ndarray:
    """Positions at which a new value begins in a sorted array."""
    return np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]]))


def _runs(sorted_keys: np.ndarray) -> list[tuple[int, int]]:
    """Begin and end of each run of equal values in a sorted array."""
    cuts = [*_starts(sorted_keys), len(sorted_keys)] if len(sorted_keys) else []
    return list(zip(cuts[:-1], cuts[1:], strict=True))


def _chosen(phrases: np.ndarray, width: int) -> np.ndarray:
    """Positions of the smallest of every ``width`` consecutive phrases."""
    n = len(phrases) - width + 1
    if n <= 0:
        return np.empty(0, np.int64)
    low, reach = phrases, 1
    while reach * 2 <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < width:
        low = np.minimum(low[:n], low[width - reach:width - reach + n])
    # a phrase is chosen if a window that covers it has it as its smallest
    wide = np.concatenate([np.zeros(width - 1, np.uint64), low, np.zeros(width - 1, np.uint64)])
    reach = 1
    while reach * 2 <= width:
        wide = np.maximum(wide[:-reach], wide[reach:])
        reach *= 2
    if reach < width:
        wide = np.maximum(wide[:len(phrases)], wide[width - reach:width - reach + len(phrases)])
    return np.flatnonzero(wide == phrases)


def _phrase_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of the phrase at each position, made of its words' codes alone."""
    n, codes = max(0, len(words) - PHRASE + 1), words >> np.uint64(64 - CODE)
    packed = np.zeros(n, np.uint64)
    for k in range(PHRASE):
        packed = packed << np.uint64(CODE) | codes[k:n + k]
    return mix(packed)


def _texts(batch: pa.RecordBatch | pa.Table) -> list[bytes]:
    return [x or b"" for x in batch.column("text").cast(pa.binary()).to_pylist()]


def _proposed(texts: list[bytes], window: int):
    """Words of the texts and the phrases they propose: (hashes, offsets, phrase hashes, positions)."""
    words, offsets = word_hashes(texts)
    phrases = _phrase_hashes(words)
    ids, places = [], []
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        if b - a >= window:
            at = _chosen(phrases[a:b - PHRASE + 1], window - PHRASE + 1) + a
            places.append(at)
            ids.append(phrases[at])
    if not ids:
        return words, offsets, np.empty(0, np.uint64), np.empty(0, np.int64)
    return words, offsets, np.concatenate(ids), np.concatenate(places)


def _by_bucket(keys: np.ndarray, groups: int, *columns: tuple[np.ndarray, type]) -> Iterator[tuple]:
    """Rows (bucket, packed column, ...) of the entries in each bucket of ``keys``."""
    bucket = (keys >> np.uint64(20)) % np.uint64(groups)
    order = np.argsort(bucket, kind="stable")
    for a, b in _runs(bucket[order]):
        own = order[a:b]
        yield (int(bucket[own[0]]), *(_pack(c[own], kind) for c, kind in columns))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


_PHRASE_ROWS = pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in ("phrases", "shards", "twice"))])
_SHARD_ROWS = pa.schema([("shard", pa.int32()), ("phrases", pa.binary())])
_WINDOW_ROWS = pa.schema([("bucket", pa.int32()), ("shard", pa.int32()), *((c, pa.binary()) for c in ("high", "low", "docs", "starts"))])
_LATER_ROWS = pa.schema([("shard", pa.int32()), ("docs", pa.binary()), ("starts", pa.binary())])
_KEPT_ROWS = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])


def _propose(groups: int, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                _, offsets, phrases, places = _proposed(_texts(part), window)
                if not len(phrases):
                    continue
                shards = part.column("shard").to_numpy()[np.searchsorted(offsets, places, "right") - 1]
                order = np.lexsort((shards, phrases))
                phrases, shards = phrases[order], shards[order]
                begin = _starts(phrases)
                twice = np.repeat(np.diff([*begin, len(phrases)]) > 1, np.diff([*begin, len(phrases)]))
                one = np.concatenate([[True], (phrases[1:] != phrases[:-1]) | (shards[1:] != shards[:-1])])
                phrases, shards, twice = phrases[one], shards[one], twice[one]
                yield _batch([*_by_bucket(phrases, groups, (phrases, "<u8"), (shards, "<i4"), (twice, "<u1"))], _PHRASE_ROWS)
    return run


def _confirm(table: pa.Table) -> pa.Table:
    """The recurring phrases of one bucket, for each shard of documents that has them."""
    phrases, shards, twice = (_unpack(table.column(c), k) for c, k in (("phrases", "<u8"), ("shards", "<i4"), ("twice", "<u1")))
    order = np.argsort(phrases, kind="stable")
    phrases, shards, twice = phrases[order], shards[order], twice[order]
    begin = _starts(phrases)
    sizes = np.diff([*begin, len(phrases)])
    recurs = np.repeat((sizes > 1) | (np.maximum.reduceat(twice, begin) > 0), sizes)
    phrases, shards = phrases[recurs], shards[recurs]
    order = np.argsort(shards, kind="stable")
    rows = [(int(shards[order[a]]), _pack(np.unique(phrases[order[a:b]]), "<u8")) for a, b in _runs(shards[order])]
    return pa.Table.from_batches([_batch(rows, _SHARD_ROWS)], _SHARD_ROWS)


def _spelled(codes: np.ndarray) -> str:
    """``LETTERS`` characters for each word code."""
    letters = (codes[:, None] >> (np.arange(LETTERS, dtype=np.uint64) * np.uint64(4))) & np.uint64(15)
    return (letters.astype(np.uint8) + np.uint8(64)).tobytes().decode("ascii")


def _spelled_phrases(phrases: np.ndarray) -> Iterator[str]:
    """The spelling of each phrase, from its hash."""
    packed = unmix(phrases)
    codes = (packed[:, None] >> (np.arange(PHRASE - 1, -1, -1, dtype=np.uint64) * np.uint64(CODE))) & np.uint64((1 << CODE) - 1)
    text, size = _spelled(codes.ravel()), PHRASE * LETTERS
    return (text[i:i + size] for i in range(0, len(text), size))


def _locate(groups: int, window: int):
    def run(docs: pa.Table, recurring: pa.Table) -> pa.Table:
        """Stream the documents of a shard through the automaton of its recurring phrases."""
        known, found = np.unique(_unpack(recurring.column("phrases"), "<u8")), []
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for phrase in _spelled_phrases(known):
            automaton.add_word(phrase)
        automaton.make_automaton()
        for part in slices(docs.sort_by("doc_id")) if len(known) else ():
            words, offsets = word_hashes(_texts(part))
            if len(words) < window:
                continue
            text, bounds = _spelled(words >> np.uint64(64 - CODE)), (offsets * LETTERS).tolist()
            ends = np.fromiter((a + end for a, b in zip(bounds[:-1], bounds[1:], strict=True) if b - a >= window * LETTERS for end, _ in automaton.iter(text[a:b])), np.int64)
            ends = ends[ends % LETTERS == LETTERS - 1] // LETTERS
            n = len(words) - window + 1
            near = np.zeros(n + 1, np.int32)  # windows that hold the located phrase
            np.add.at(near, np.clip(ends - window + 1, 0, n), 1)
            np.add.at(near, np.clip(ends - PHRASE + 2, 0, n), -1)
            starts = np.flatnonzero((np.cumsum(near[:-1]) > 0) & inside(offsets, window, n))
            high, low = window_hashes(words, window)[starts], window_hashes(mix(words), window)[starts]
            doc = np.searchsorted(offsets, starts, "right") - 1
            found.append((high, low, part.column("doc_id").to_numpy()[doc], starts - offsets[doc]))
        rows = []
        if found:
            high, low, ids, starts = (np.concatenate(x) for x in zip(*found, strict=True))
            first, later = _later(high, low, ids, starts) if len(high) else (np.empty(0, np.int64),) * 2
            shard = docs.column("shard")[0].as_py()
            rows = [(b, shard, *packed) for b, *packed in _by_bucket(high[first], groups, (high[first], "<u8"), (low[first], "<u8"), (ids[first], "<i8"), (starts[first], "<i4"))]
            if len(later):  # a bucket of the shard's own
                rows.append((groups + shard, shard, b"", b"", _pack(ids[later], "<i8"), _pack(starts[later], "<i4")))
        return pa.Table.from_batches([_batch(rows, _WINDOW_ROWS)], _WINDOW_ROWS)
    return run


def _later(high: np.ndarray, low: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first window of each content, and all windows that have an earlier equal one."""
    order = np.lexsort((starts, docs, low, high))
    new = np.concatenate([[True], (high[order][1:] != high[order][:-1]) | (low[order][1:] != low[order][:-1])])
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    return order[new], order[(docs[order] != docs[first]) | (starts[order] != starts[first])]


def _settle(table: pa.Table) -> pa.Table:
    """The windows of one bucket that also start earlier, for each shard of documents."""
    high, low, docs, starts = (_unpack(table.column(c), k) for c, k in (("high", "<u8"), ("low", "<u8"), ("docs", "<i8"), ("starts", "<i4")))
    shards = np.repeat(table.column("shard").to_numpy(), [len(x) // 8 for x in table.column("docs").to_pylist()])
    # windows without a hash are known to be repeats
    own = _later(high, low, docs, starts)[1] if len(high) else np.arange(len(docs))
    own = own[np.argsort(shards[own], kind="stable")]
    rows = [(int(shards[own[a]]), _pack(docs[own[a:b]], "<i8"), _pack(starts[own[a:b]], "<i4")) for a, b in _runs(shards[own])]
    return pa.Table.from_batches([_batch(rows, _LATER_ROWS)], _LATER_ROWS)


def _remove(window: int):
    def run(docs: pa.Table, later: pa.Table) -> pa.Table:
        """The documents of a shard without the words that later windows cover."""
        marked, starts = _unpack(later.column("docs"), "<i8"), _unpack(later.column("starts"), "<i4")
        order = np.argsort(marked, kind="stable")
        marked, starts, rows = marked[order], starts[order], []
        for doc_id, text in zip(docs.column("doc_id").to_pylist(), _texts(docs), strict=True):
            words = text.split()
            a, b = np.searchsorted(marked, [doc_id, doc_id + 1])
            keep = np.zeros(len(words) + 1, np.int32)
            np.add.at(keep, starts[a:b], 1)
            np.add.at(keep, starts[a:b] + window, -1)
            kept = np.flatnonzero(np.cumsum(keep[:-1]) == 0) if b > a else None
            left = words if kept is None else [words[i] for i in kept.tolist()]
            rows.append((doc_id, len(words), len(words) - len(left), b" ".join(left).decode()))
        return pa.Table.from_batches([_batch(rows, _KEPT_ROWS)], _KEPT_ROWS)
    return run


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, group_chars: int = GROUP_CHARS) -> DataFrame:
    """Cut every passage that repeats an earlier one out of the documents.

    Reads ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns for each document ``doc_id``, ``n_words``, ``n_removed`` and
    ``text``, the kept words joined by one blank. A NULL or empty text has
    no words. Rows with equal ``doc_id`` must be copies and are treated
    alike; rows without a ``doc_id`` have no place in the order of
    documents and are left out. An empty table gives an empty result.
    """
    if window < 2 * PHRASE:
        raise ValueError(f"window must be at least {2 * PHRASE} words")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = math.ceil(chars / group_chars) or 1
    sharded = docs.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int"))
    shards = sharded.groupBy("shard")
    recurring = sharded.mapInArrow(_propose(groups, window), _PHRASES).groupBy("bucket").applyInArrow(_confirm, "shard int, phrases binary")
    windows = shards.cogroup(recurring.groupBy("shard")).applyInArrow(_locate(groups, window), _WINDOWS)
    later = windows.groupBy("bucket").applyInArrow(_settle, "shard int, docs binary, starts binary")
    return shards.cogroup(later.groupBy("shard")).applyInArrow(_remove(window), "doc_id long, n_words long, n_removed long, text string")
