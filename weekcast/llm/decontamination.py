"""Benchmark questions in documents, found through templates.

Numbers, names and units become typed slots, so a question that was given
other figures keeps its template. Windows of template words are looked up
in a hash table of the benchmark's windows; windows that are mostly slots
say little about a question and are looked up by their actual words. Each
hit aligns a document with an item, and all their words on that diagonal
are compared. The aligned slots must then be consistent: equal fillings of
the item stand for equal ones in the document and different ones for
different ones.

The benchmark's table is shipped to the tasks in blocks of bounded size;
each block is held against all documents, which are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.words import inside, only_words, placed_words, slices, window_hashes, word_hashes

WINDOW = 5
WORDED = 3  # other words than slots in a window that tells a question
COVERED = 0.8  # part of an item's words that must be found
LEAST_WORDS = 8  # shorter items are too common as phrases
BLOCK_ITEMS = 20_000  # benchmark items that a task holds at once

# Units of measurement that figures carry.
UNITS = ["mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "miles", "mile", "mg", "g", "kg", "grams", "pounds", "ml", "l", "liters", "litres", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "dollars", "euros", "cents", "percent", "degrees"]

# Numbers written as words. "One" is left out, as it mostly isn't a figure.
NUMBER_WORDS = ["two", "three", "four", "five", "six", "seven", "eight", "nine", "ten", "eleven", "twelve", "thirteen", "fourteen", "fifteen", "sixteen", "seventeen", "eighteen", "nineteen", "twenty", "thirty", "forty", "fifty", "sixty", "seventy", "eighty", "ninety", "hundred", "thousand", "million"]

# Words that often start a sentence and are no names there.
STARTERS = ["a", "after", "all", "an", "and", "are", "as", "at", "before", "but", "by", "can", "do", "does", "each", "every", "for", "from", "he", "her", "his", "how", "i", "if", "in", "is", "it", "its", "many", "my", "no", "of", "on", "one", "or", "our", "she", "so", "some", "that", "the", "their", "then", "there", "these", "they", "this", "those", "to", "was", "we", "were", "what", "when", "where", "which", "while", "who", "why", "with", "you", "your"]

NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))  # template values of the slots; other words have their hash
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?:\n")] = True  # a word after one of these starts a sentence, and has a capital even if it is no name
_DIGITS = np.zeros(256, bool)
_DIGITS[48:58] = True
_UNIT_HASHES, _NUMBER_HASHES, _STARTER_HASHES = (np.sort(word_hashes([x.encode() for x in words])[0]) for words in (UNITS, NUMBER_WORDS, STARTERS))
_FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("n_words", pa.int32()), ("n_found", pa.int32()), ("changed", pa.bool_())])


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values occur in a short sorted array."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


class Templates:
    """Template values of all words of some texts, with what fills the slots."""

    def __init__(self, texts: list[str]):
        whole = [(t or "").encode("utf-8", "replace") for t in texts]
        lower = [(t or "").lower().encode("utf-8", "replace") for t in texts]
        lower = [x if len(x) == len(y) else y.lower() for x, y in zip(lower, whole, strict=True)]  # bytes must stay in place
        lower = [only_words(x) for x in lower]
        values, self.offsets, at = placed_words(lower)
        raw, low = (np.frombuffer(b"\n".join(x) + b"\n\n\n\n", np.uint8) for x in (whole, lower))
        first = raw[at]
        changed = lambda k: (raw[at + k] != low[at + k]) & (low[at + k] != 32)
        wide = first >= 0xC0  # letters of two bytes
        capital = np.where(wide, changed(1), changed(0)) & ~np.where(wide, changed(2) | changed(3), changed(1))
        ends = np.cumsum(_ENDS[raw], dtype=np.int32)[at]
        starts = np.concatenate([[True], ends[1:] != ends[:-1]]) if len(at) else np.empty(0, bool)
        name = capital & ~(starts & _among(values, _STARTER_HASHES))
        number = _DIGITS[first] | _among(values, _NUMBER_HASHES)
        self.words = values
        self.values = np.where(number, NUMBER, np.where(name, NAME, np.where(_among(values, _UNIT_HASHES), UNIT, values)))
        n = max(0, len(values) - WINDOW + 1)
        self.inside = inside(self.offsets, WINDOW, n)
        worded = np.concatenate([[0], np.cumsum(self.values > UNIT)])
        self.worded = (worded[WINDOW:] - worded[:-WINDOW])[:n]

    def windows(self, template: np.ndarray, actual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of windows, of some by their template and of some by their actual words."""
        places = [np.flatnonzero(x & self.inside) for x in (template, actual)]
        hashes = [window_hashes(x, WINDOW)[at] for x, at in zip((self.values, self.words), places, strict=True)]
        return np.concatenate(places), np.concatenate(hashes)


def _in_runs(equal: np.ndarray) -> np.ndarray:
    """Which words are equal together with enough neighbours to fill a window."""
    n, out = len(equal) - WINDOW + 1, np.zeros(len(equal), bool)
    if n > 0:
        whole = equal[:n].copy()
        for k in range(1, WINDOW):
            whole &= equal[k:n + k]
        for k in range(WINDOW):
            out[k:n + k] |= whole
    return out


class Items:
    """Hash table of one block of benchmark items."""

    def __init__(self, rows: list[tuple[int, str]]):
        self.ids = [item_id for item_id, _ in rows]
        self.templates = Templates([text for _, text in rows])
        own = self.templates
        owner = self.owner(np.arange(len(own.worded)))
        own.inside &= np.diff(own.offsets)[owner] >= LEAST_WORDS
        # an item without a worded window is known by those with the most words
        most = np.zeros(len(rows), np.int64)
        np.maximum.at(most, owner[own.inside], own.worded[own.inside])
        at, hashes = own.windows((own.worded > 0) & (own.worded >= np.minimum(most, WORDED)[owner]), own.worded < WORDED)
        order = np.argsort(hashes, kind="stable")
        self.places, self.hashes = at[order], hashes[order]
        # a first look at some bits of a hash spares most windows the search
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(self.hashes >> np.uint64(44)).astype(np.int64)] = True

    def owner(self, words: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.templates.offsets, words, "right") - 1

    def find(self, texts: list[str]) -> list[tuple[int, int, int, int, bool]]:
        """(text, item id, the item's words, words found, whether slots differ) for every item in the texts."""
        own = Templates(texts)
        maybe, hashes = own.windows(own.worded > 0, own.worded < WORDED)
        known = self.seen[(hashes >> np.uint64(44)).astype(np.int64)]
        maybe, hashes = maybe[known], hashes[known]
        first = np.searchsorted(self.hashes, hashes, "left")
        number = np.searchsorted(self.hashes, hashes, "right") - first
        docs = np.searchsorted(own.offsets, maybe, "right") - 1
        aligned: dict = defaultdict(set)  # shifts at which a text and an item have a window in common
        for place, a, n, doc in zip(*(x[number > 0].tolist() for x in (maybe, first, number, docs)), strict=True):
            places = self.places[a:a + n]
            for word, item in zip(places.tolist(), self.owner(places).tolist(), strict=True):
                aligned[doc, item].add(place - word)
        found = []
        for (doc, item), shifts in aligned.items():
            size = int(self.templates.offsets[item + 1] - self.templates.offsets[item])
            n_found, same = self._covered(own, doc, item, shifts)
            if n_found >= COVERED * size:
                found.append((doc, self.ids[item], size, n_found, not same))
        return found

    def _equal(self, own: Templates, doc: int, item: int, shift: int, kind: str) -> np.ndarray:
        """The item's words that the text has at this shift, compared by template values or by actual words."""
        begin, end = (int(x) for x in self.templates.offsets[item:item + 2])
        a = max(begin, int(own.offsets[doc]) - shift)
        b = max(a, min(end, int(own.offsets[doc + 1]) - shift))
        equal = np.zeros(end - begin, bool)
        equal[a - begin:b - begin] = self.templates.words[a:b] == own.words[a + shift:b + shift]
        if kind == "values":  # equal words count too, though a text without capitals shows no names
            equal[a - begin:b - begin] |= self.templates.values[a:b] == own.values[a + shift:b + shift]
        return _in_runs(equal)

    def _covered(self, own: Templates, doc: int, item: int, shifts: set) -> tuple[int, bool]:
        """Most words found from one shift on, and whether all slots are unchanged; an added word moves the rest to the next shifts."""
        begin, end = (int(x) for x in self.templates.offsets[item:item + 2])
        slots = self.templates.values[begin:end] <= UNIT
        kind = "words" if slots.all() else "values"  # slots alone are no template
        equal = {shift: self._equal(own, doc, item, shift, kind) for shift in shifts}
        best = (0, False)
        for start in sorted(shifts):
            near = range(start, start + (end - begin) // 5 + 1)
            if np.logical_or.reduce([equal[shift] for shift in near if shift in equal]).sum() < COVERED * (end - begin):
                continue
            at = self._placed(own, doc, item, near, kind)
            covered = at >= 0
            pairs = set(zip(*(x.tolist() for x in (self.templates.values[begin:end][covered & slots], self.templates.words[begin:end][covered & slots], own.words[at[covered & slots]])), strict=True))
            consistent = len({x[:2] for x in pairs}) == len(pairs) == len({(x[0], x[2]) for x in pairs})
            if consistent:
                best = max(best, (int(covered.sum()), all(x[1] == x[2] for x in pairs)))
        return best

    def _placed(self, own: Templates, doc: int, item: int, shifts: range, kind: str) -> np.ndarray:
        """One place in the text for each of the item's words, in order; -1 for words that it lacks.

        Unchanged words are placed before those that only share a template,
        and earlier shifts before later ones. So a phrase that an item
        repeats isn't taken for its neighbour.
        """
        begin, end = (int(x) for x in self.templates.offsets[item:item + 2])
        words, at = np.arange(begin, end), np.full(end - begin, -1)
        for by in dict.fromkeys(("words", kind)):
            for shift in shifts:
                if (at >= 0).all():
                    return at
                before = np.maximum.accumulate(at)
                after = np.minimum.accumulate(np.where(at < 0, np.iinfo(at.dtype).max, at)[::-1])[::-1]
                free = (at < 0) & (words + shift > before) & (words + shift < after)
                at = np.where(free & self._equal(own, doc, item, shift, by), words + shift, at)
        return at


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents contain, re-parameterised ones included.

    Reads ``doc_id`` and ``text`` of the documents, ``item_id`` and
    ``text`` of the benchmark. Returns a row for each document and item:
    ``doc_id``, ``item_id``, ``n_words`` (of the item), ``n_found`` and
    ``changed`` (some slot has another filling). Documents without an item
    don't appear; NULL texts contain none, and items of fewer than eight
    words are skipped. An empty benchmark gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text IS NOT NULL")
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL")
    context, found, block = docs.sparkSession.sparkContext, [], []

    def search(rows: list) -> DataFrame:
        items = context.broadcast(Items(rows))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    ids = part.column("doc_id").to_pylist()
                    hits = [(ids[i], *x) for i, *x in items.value.find(part.column("text").to_pylist())]
                    if hits:
                        yield pa.RecordBatch.from_pydict(dict(zip(_FOUND.names, zip(*hits, strict=True), strict=True)), schema=_FOUND)

        return docs.mapInArrow(run, "doc_id long, item_id long, n_words int, n_found int, changed boolean")

    for row in benchmark.toLocalIterator():  # a block at a time
        block.append(tuple(row))
        if len(block) == BLOCK_ITEMS:
            found.append(search(block))
            block = []
    if block or not found:
        found.append(search(block))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result
