"""Near-duplicate classes by order-sensitive MinHash and banded alignment.

A sketch value of a text takes, under one random order, the ``TAKEN``
smallest of its word shingles (each labelled with how often it occurred
before) and keeps them in the order of the text. Two texts agree on a
value if they share these shingles in the same order, so agreement
follows edit similarity rather than mere overlap.

Texts that agree on all values of a band are candidates. A band's group
can hold a large share of the corpus, so one text of each group leads and
is compared with the others, and the next turn takes other leaders, until
they connect little that is new. What a group still holds apart is then
compared pair by pair, so no similar candidates are missed.

Every text carries a bitmap of its shingles. The bits in which two texts
differ are at most the shingles in which they differ, so pairs that differ
in too many can't be similar and are dropped during the join. The others
are aligned. Classes are the connected components of the aligned links.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.llm.components import connected
from weekcast.llm.stored import stored
from weekcast.llm.words import mix, normalised, slices, window_hashes, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
TAKEN = 2
VALUES, ROWS = 48, 3  # sketch values, and how many of them make a band
BANDS = 2 * VALUES // ROWS  # each value is in two, with other companions; finds 99.9 % of the pairs whose similarity is just SIMILARITY
BITS = 1024  # of a text's bitmap
FEW = 200  # links of a turn from which further leaders connect too little
SLICE = 1000  # members of a group that a task compares at once with those that no leader connected

_PLACE = np.uint64((1 << 24) - 1)
_SKETCHED = pa.schema([("doc_id", pa.int64()), ("high", pa.int64()), ("low", pa.int64()), ("size", pa.int64()), ("bands", pa.list_(pa.int64())), ("bits", pa.list_(pa.int64()))])
_WORDS = pa.schema([("doc_id", pa.int64()), ("words", pa.binary())])
_TESTED = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("similarity", pa.float64())])


def _occurrences(shingles: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Shingles labelled with the number of equal ones before them in their text."""
    key = mix(shingles + owner.astype(np.uint64))
    order = np.argsort(key, kind="stable")
    new = np.concatenate([[True], key[order][1:] != key[order][:-1]]) if len(key) else np.empty(0, bool)
    begin = np.flatnonzero(new)
    count = np.empty(len(key), np.uint64)
    count[order] = np.arange(len(key)) - np.repeat(begin, np.diff([*begin, len(key)]))
    return mix(shingles + count * np.uint64(0xA24BAED4963EE407))


def order_sketches(values: np.ndarray, begins: np.ndarray, sizes: np.ndarray, n: int) -> np.ndarray:
    """``n`` order-sensitive sketch values for each text, one row a text.

    Text ``i`` owns ``sizes[i]`` (at least ``TAKEN``) entries of ``values``
    from ``begins[i]`` on; the texts adjoin.
    """
    place = (np.arange(len(values)) - np.repeat(begins, sizes)).astype(np.uint64) & _PLACE
    out = np.empty((len(begins), n), np.uint64)
    factors = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    for k in range(n):
        ranks = ((values * factors[k]) & ~_PLACE) | place
        found = []
        for _ in range(TAKEN):
            least = np.minimum.reduceat(ranks, begins) & _PLACE
            found.append(least.astype(np.int64))
            ranks[begins + found[-1]] = np.uint64(2**64 - 1)
        total = np.full(len(begins), k, np.uint64)
        for at in np.sort(np.stack(found), axis=0):
            total = mix(total + values[begins + at])
        out[:, k] = total
    return out


def bitmaps(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """``BITS`` bits for each of ``n`` texts; every value of a text flips one of them."""
    at = owner * BITS + (values % np.uint64(BITS)).astype(np.int64)
    return np.packbits((np.bincount(at, minlength=n * BITS) & 1).astype(bool).reshape(n, BITS), axis=1).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words, offsets = word_hashes([normalised(t) for t in part.column("text").to_pylist()])
            n_words, owner = np.diff(offsets), np.repeat(np.arange(part.num_rows), np.diff(offsets))
            place = np.arange(len(words)) - offsets[owner]
            ids = []
            for salt in (1, 2):  # the whole text, as 128 bits
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words + mix(place.astype(np.uint64) * np.uint64(2) + np.uint64(salt))))])
                ids.append(mix(sums[offsets[1:]] - sums[offsets[:-1]] + n_words.astype(np.uint64)).view(np.int64))
            whole = place[:max(0, len(words) - SHINGLE + 1)] <= n_words[owner[:max(0, len(words) - SHINGLE + 1)]] - SHINGLE
            shingles, owner = window_hashes(words, SHINGLE)[whole], owner[:len(whole)][whole]
            sizes = np.bincount(owner, minlength=part.num_rows)
            used = sizes >= TAKEN
            values = _occurrences(shingles, owner)[used[owner]] if len(owner) else shingles
            bands, bits = ([[] for _ in range(part.num_rows)] for _ in range(2))
            if used.any():
                own_sizes = sizes[used]
                begins = np.concatenate([[0], np.cumsum(own_sizes)[:-1]])
                found = order_sketches(values, begins, own_sizes, VALUES)
                found = np.concatenate([found.reshape(-1, VALUES // ROWS, ROWS), found.reshape(-1, ROWS, VALUES // ROWS).transpose(0, 2, 1)], axis=1)
                maps = bitmaps(values, np.repeat(np.arange(len(own_sizes)), own_sizes), len(own_sizes)).tolist()
                keys = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(len(found), 0)
                for r in range(ROWS):
                    keys = mix(keys + found[:, :, r])
                for i, own, bitmap in zip(np.flatnonzero(used), keys.view(np.int64).tolist(), maps, strict=True):
                    bands[i], bits[i] = own, bitmap
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids[0]), pa.array(ids[1]), pa.array(sizes, pa.int64()), *(pa.array(x, pa.list_(pa.int64())) for x in (bands, bits))], schema=_SKETCHED)


def _pack_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words, offsets = word_hashes([normalised(t) for t in part.column("text").to_pylist()])
            short = (words >> np.uint64(32)).astype("<u4")
            packed = [short[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(packed, pa.binary())], schema=_WORDS)


def _shingles(words: bytes) -> np.ndarray:
    return window_hashes(mix(np.frombuffer(words, "<u4").astype(np.uint64)), SHINGLE)


def aligned_similarity(a: list, b: list, least: float = SIMILARITY) -> float:
    """Shared part of two shingle sequences: aligned / (all - aligned), 0 if below ``least``.

    The alignment keeps the order of both sequences and runs in a band
    around the diagonal: pairs further apart than the differences that
    ``least`` allows can't be part of a good enough one. Columns of the
    band are computed at once, as bits of one integer.
    """
    total = len(a) + len(b)
    need = least * total / (1 + least)
    if min(len(a), len(b)) < need - 1e-9:
        return 0.0
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < min(len(a), len(b)) - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    a, b = a[head:len(a) - tail], b[head:len(b) - tail]
    left, right = set(a), set(b)
    if head + tail + min(sum(x in right for x in a), sum(x in left for x in b)) < need - 1e-9:
        return 0.0  # too few in common, in whatever order
    band = int(total - 2 * need) + 1
    places = defaultdict(int)
    for i, x in enumerate(a):
        places[x] |= 1 << i
    row = full = (1 << len(a)) - 1
    near = (1 << (2 * band + 1)) - 1
    for j, x in enumerate(b):
        if x in places:
            low = max(0, j - band)
            found = row & ((places[x] >> low & near >> max(0, band - j)) << low)
            row = (row + found | row - found) & full
    same = head + tail + len(a) - row.bit_count()
    return same / (total - same) if total and same >= need - 1e-9 else 0.0


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for one, other in zip(batch.column("words_a").to_pylist(), batch.column("words_b").to_pylist(), strict=True):
            found.append(aligned_similarity(*(_shingles(x).tolist() for x in (one, other))))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found, pa.float64())], schema=_TESTED)


def _possible(one: str, other: str) -> Column:
    """Whether two texts, structs with ``size`` and ``bits``, differ in few enough shingles to be similar."""
    bits = [F.bit_count(F.get(f"{one}.bits", F.lit(i)).bitwiseXOR(F.get(f"{other}.bits", F.lit(i)))) for i in range(BITS // 64)]
    sizes = F.col(f"{one}.size"), F.col(f"{other}.size")
    most = (sizes[0] + sizes[1]) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6
    return (F.abs(sizes[0] - sizes[1]) <= most) & (reduce(Column.__add__, bits) <= most)


def _led(members: DataFrame, turn: int) -> DataFrame:
    """Possible pairs of each group's leader of this turn with the members that aren't connected with it."""
    leaders = members.groupBy("band").agg(F.min(F.struct(F.xxhash64("text.doc_id", "band", F.lit(turn)).alias("order"), "text")).alias("first"), F.min("text.label").alias("least"), F.max("text.label").alias("most"))
    leaders = leaders.where("least <> most").select("band", F.col("first.text").alias("other"))
    return members.join(leaders, "band").where((F.col("text.label") != F.col("other.label")) & _possible("text", "other"))


def _apart(members: DataFrame) -> DataFrame:
    """All possible pairs of members of a group that aren't connected.

    Those outside the group's largest connected part are compared with
    every member, slice by slice, so that no task gets a whole group.
    """
    parts = members.groupBy("band", F.col("text.label").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    groups = parts.groupBy("band").agg(F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("n")).where("n > main.n")
    groups = groups.select("band", F.col("main.label").alias("main"), F.ceil(F.col("n") / SLICE).alias("slices"))
    open_ = stored(members.join(groups, "band"), "open_groups")
    rest = open_.where("text.label <> main").select("band", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"), F.col("text").alias("other"))
    sliced = open_.select("band", F.pmod(F.xxhash64("text.doc_id"), "slices").alias("slice"), "text")
    return sliced.join(rest, ["band", "slice"]).where((F.col("text.label") != F.col("other.label")) & _possible("text", "other"))


def _links(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Aligned links (``a`` < ``b``) that connect all similar texts that share a band.

    ``texts`` has the columns ``doc_id``, ``size``, ``bands`` and ``bits``.
    Texts that links connect already aren't compared again.
    """
    parallel = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    labelled, tested, turn, last = texts.withColumn("label", F.col("doc_id")), None, 0, False
    while True:
        members = labelled.select(F.explode("bands").alias("band"), F.struct("doc_id", "label", "size", "bits").alias("text"))
        pairs = _apart(members) if last else _led(members, turn)
        pairs = pairs.select(F.least("text.doc_id", "other.doc_id").alias("a"), F.greatest("text.doc_id", "other.doc_id").alias("b"))
        pairs = pairs.repartition(parallel, "a", "b").distinct()  # a fixed number: pairs are small rows, but aligning them is work
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        joined = pairs.join(words.select(F.col("doc_id").alias("a"), F.col("words").alias("words_a")), "a").join(words.select(F.col("doc_id").alias("b"), F.col("words").alias("words_b")), "b")
        new = stored(joined.mapInArrow(_align, "a long, b long, similarity double"), "aligned")
        tested = new if tested is None else tested.union(new)
        found = tested.where("similarity > 0")
        if last:
            return found
        turn, last = turn + 1, new.where("similarity > 0").count() <= FEW
        parts = connected(found).select(F.col("node").alias("doc_id"), "component")
        labelled = stored(texts.join(parts, "doc_id", "left").withColumn("label", F.coalesce("component", "doc_id")).drop("component"), "labelled")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Assign every document to its class of near-duplicate texts.

    Texts are compared as lower-case words of letters and digits, in
    shingles of ``SHINGLE`` words; texts link if the shingles aligned in
    order make up ``SIMILARITY`` of all. Texts of fewer than six words
    link only if their words are equal. NULL and empty texts have no
    words and are copies of each other.

    Reads ``doc_id`` (integer; rows without one are left out, rows with an
    equal one must be copies) and ``text``. Returns ``doc_id``, ``copy_of``
    (smallest id with the same words), ``class_id`` (smallest id of the
    class) and ``n_links`` (aligned links found for the text); one row a
    document id.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    sketched = stored(docs.mapInArrow(_sketch, "doc_id long, high long, low long, size long, bands array<long>, bits array<long>"), "sketches")
    texts = stored(sketched.groupBy("high", "low").agg(F.min("doc_id").alias("copy_of"), F.min(F.struct("size", "bands", "bits")).alias("sketch")), "texts")
    bands = texts.select(F.explode("sketch.bands").alias("band"), F.col("copy_of").alias("doc_id"))
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = bands.join(shared, "band", "left_semi").select("doc_id").distinct()
    candidates = stored(texts.select(F.col("copy_of").alias("doc_id"), "sketch.*").join(candidates, "doc_id", "left_semi"), "candidates")
    words = stored(docs.mapInArrow(_pack_words, "doc_id long, words binary").join(candidates.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "words")
    links = _links(candidates, words)
    classes = connected(links)
    ends = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().groupBy(F.col("a").alias("copy_of")).agg(F.count(F.lit(1)).alias("n_links"))
    named = texts.select("high", "low", "copy_of").join(classes.withColumnRenamed("node", "copy_of"), "copy_of", "left").join(ends, "copy_of", "left")
    return sketched.select("doc_id", "high", "low").distinct().join(named, ["high", "low"]).select(
        "doc_id", "copy_of", F.coalesce("component", "copy_of").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
