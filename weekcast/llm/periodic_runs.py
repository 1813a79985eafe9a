"""Periodic runs: stretches of text that repeat the same words over and over.

Generated and scraped texts often fall into loops. A run is a stretch of
words with smallest period ``q`` that no neighbouring word extends. Every
run begins with a square, one stretch of ``q`` words written twice. To
find the squares, the words are appended one by one to a suffix
automaton's tree of suffixes, in which each state knows where it occurred
last. A new word makes itself the last occurrence of all states on its
path to the root. A link-cut tree keeps these paths as segments that share
a last occurrence, so that one word changes few of them. Where the
distance to a segment's last occurrence is at most the segment's longest
suffix, a square ends.

Words of a run belong to triples of words that occur three times or more
in the text. Only stretches of such triples enter an automaton; ordinary
prose has hardly any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from weekcast.llm.words import inside, mix, slices, window_hashes, word_hashes

SHORTEST = 6  # words of a run, at least
REPEATS = 4  # periods of a run, at least
TRIPLE = 3  # words in a row that every run of this size repeats as often

RUN = "struct<start:bigint,length:bigint,period:bigint>"


def _suffix_states(words: list) -> tuple[list[int], list[int], list[int]]:
    """Suffix automaton of ``words``: link and longest suffix of each state, and the state of each prefix.

    State 1 is the empty suffix; 0 stands for no state.
    """
    moves: list[dict] = [{}, {}]
    link, longest, prefixes = [0, 0], [0, 0], []
    last = 1
    for size, word in enumerate(words, 1):
        new = len(moves)
        moves.append({})
        longest.append(size)
        link.append(1)
        at = last
        while at and word not in moves[at]:
            moves[at][word] = new
            at = link[at]
        if at:
            target = moves[at][word]
            if longest[target] > longest[at] + 1:  # only the target's shorter suffixes end here, too
                split = len(moves)
                moves.append(dict(moves[target]))
                longest.append(longest[at] + 1)
                link.append(link[target])
                link[target] = split
                while at and moves[at].get(word) == target:
                    moves[at][word] = split
                    at = link[at]
                target = split
            link[new] = target
        prefixes.append(new)
        last = new
    return link, longest, prefixes


class _LastOccurrences:
    """Link-cut tree over suffix states; each preferred path shares one last occurrence, kept at its splay root."""

    def __init__(self, link: list[int], longest: list[int]):
        self.parent, self.longest = link[:], longest
        self.above, self.below, self.last = [0] * len(link), [0] * len(link), [0] * len(link)

    def _splay(self, x: int) -> None:
        parent, above, below = self.parent, self.above, self.below
        top = x
        while True:
            p = parent[x]
            if not p or (above[p] != x and below[p] != x):
                break
            g = parent[p]
            inner = g and (above[g] == p or below[g] == p)
            top = g if inner else p
            for y in ((p, x) if (above[g] == p) == (above[p] == x) else (x, x)) if inner else (x,):
                up = parent[y]
                high = parent[up]
                if above[up] == y:
                    moved = above[up] = below[y]
                    below[y] = up
                else:
                    moved = below[up] = above[y]
                    above[y] = up
                if moved:
                    parent[moved] = up
                if high:
                    if above[high] == up:
                        above[high] = y
                    elif below[high] == up:
                        below[high] = y
                parent[y], parent[up] = high, y
        self.last[x] = self.last[top]

    def occur(self, state: int, end: int) -> list[tuple[int, int]]:
        """Make ``end`` the last occurrence of ``state`` and all its suffixes.

        Returns the segments changed: their former last occurrence (0: none) and longest suffix.
        """
        found, deeper, x = [], 0, state
        while x:
            self._splay(x)
            cut = self.below[x]
            if cut:
                self.last[cut] = self.last[x]
            found.append((self.last[x], self.longest[x]))
            self.below[x] = deeper
            deeper, x = x, self.parent[x]
        self._splay(state)
        self.last[state] = end
        return found


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a list of words, by start, then period."""
    link, longest, prefixes = _suffix_states(words)
    tree, runs, reached = _LastOccurrences(link, longest), [], {}
    for end, state in enumerate(prefixes, 1):
        for before, suffix in tree.occur(state, end):
            period = end - before
            if before and period <= suffix and reached.get(period, 0) < end:
                stop = end
                while stop < len(words) and words[stop] == words[stop - period]:
                    stop += 1
                reached[period] = stop
                start = end - 2 * period
                if stop - start >= max(SHORTEST, REPEATS * period):
                    runs.append((start, stop - start, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _stretches(texts: list[bytes]) -> list[list[tuple[int, int]]]:
    """Per text, the stretches (first, end) of words that runs can lie in."""
    hashes, offsets = word_hashes(texts)
    found: list[list[tuple[int, int]]] = [[] for _ in texts]
    if len(hashes) < SHORTEST:
        return found
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(offsets))
    triples = window_hashes(hashes, TRIPLE)
    triples ^= mix(owner[:len(triples)] + np.uint64(1))
    _, kind, counts = np.unique(triples, return_inverse=True, return_counts=True)
    often = (counts[kind] >= TRIPLE) & inside(offsets, TRIPLE, len(triples))
    steps = np.zeros(len(hashes) + 1, np.int64)
    starts = np.flatnonzero(often)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + TRIPLE, -1)
    covered = np.concatenate([[False], np.cumsum(steps)[:-1] > 0, [False]])
    covered_from, covered_to = np.flatnonzero(covered[1:] & ~covered[:-1]), np.flatnonzero(~covered[1:] & covered[:-1])
    for a, b in zip(covered_from.tolist(), covered_to.tolist(), strict=True):
        first, last = np.searchsorted(offsets, [a, b - 1], "right") - 1
        for text in range(first, last + 1):  # stretches of neighbouring texts can touch
            start, end = max(a, int(offsets[text])), min(b, int(offsets[text + 1]))
            if end - start >= SHORTEST:
                found[text].append((start - int(offsets[text]), end - int(offsets[text])))
    return found


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            texts = [t or b"" for t in part.column("text").cast(pa.binary()).to_pylist()]
            sizes, runs, kept = [], [], []
            for text, stretches in zip(texts, _stretches(texts), strict=True):
                words = text.split()
                own = [(a + start, length, period) for a, b in stretches for start, length, period in find_runs(words[a:b])]
                sizes.append(len(words))
                runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in own])
                if own:
                    dropped = np.zeros(len(words) + 1, np.int64)
                    for start, length, period in own:
                        dropped[start + period] += 1
                        dropped[start + length] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)]
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(sizes, pa.int64()),
                pa.array(runs, pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))),
                pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every text and keep one period of each.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and
    rows are treated one by one, repeated ones too. Words are runs of
    characters other than ASCII white space. Returned are ``doc_id``,
    ``n_words``, ``runs`` (start, length and period in words, by start, then
    period) and ``text``: the words left when each run loses all but its
    first period, joined by one blank. NULL and empty texts have no words. A
    text is handled as a whole; a long one needs memory in proportion to
    its longest repetitive stretch.
    """
    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(_collapse, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words bigint, runs array<{RUN}>, text string")
