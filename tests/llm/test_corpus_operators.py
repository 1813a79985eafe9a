"""Text operators against brute force, exact round trips and planted cases.

All texts here are made up for the tests.
"""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from weekcast.llm import components, decontamination, license_scan, line_dedup, line_quality, mixing, near_dedup, phrase_dedup, token_counts, toxicity, warc

WORD = r"[^\x20\x09-\x0D]+"
DOCS = "doc_id long, text string, lang string, source string, n_chars int, bucket string"


def prose(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def rows():
    """Copies, near copies, shared passages, repeats within a text, and odd rows."""
    base, shared = prose(1, 300), prose(2, 30)
    near = base[:100] + ["changed"] + base[101:]
    texts = [" ".join(base), " ".join(near), " ".join(base), " ".join(prose(3, 80) + shared + prose(4, 50)), " ".join(prose(5, 20) + shared),
             None, "", " \n\t ", "one", " ".join(prose(6, 25) * 3), " ".join(prose(7, 5000)), "a b é\n" * 40,
             "\n".join(f"line {k % 4} of text." for k in range(12)), "\n".join(f"line {k % 4} of text." for k in range(7))]
    return [(i, t, "en" if i % 2 else None, f"src{i % 3}", None, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*rows(), rows()[3], (None, "no id", None, None, None, None)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("group_chars", [500, phrase_dedup.GROUP_CHARS])
def test_passages_equal_brute_force(docs, group_chars):
    seen, want = set(), {}
    for doc_id, text, *_ in rows():
        words, cut = re.findall(WORD, text or ""), set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                cut.update(range(i, i + 20))
            seen.add(window)
        want[doc_id] = (len(words), len(cut), " ".join(w for i, w in enumerate(words) if i not in cut))
    got = phrase_dedup.remove_repeated_passages(docs, group_chars=group_chars).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == want
    assert sum(x[1] for x in want.values()) > 600


def test_phrases_are_spelled_from_their_hashes():
    from weekcast.llm.words import word_hashes

    words = word_hashes([" ".join(prose(13, 50)).encode()])[0]
    text = phrase_dedup._spelled(words >> (64 - phrase_dedup.CODE))
    size = phrase_dedup.LETTERS
    want = [text[i * size:(i + phrase_dedup.PHRASE) * size] for i in range(46)]
    assert list(phrase_dedup._spelled_phrases(phrase_dedup._phrase_hashes(words))) == want


def test_a_shard_sends_one_of_equal_windows():
    import numpy as np
    import pyarrow as pa

    text = " ".join(prose(12, 20))
    docs = pa.table({"doc_id": pa.array(range(50), pa.int64()), "text": [text] * 50, "shard": pa.array([0] * 50, pa.int32())})
    recurring = phrase_dedup._confirm(pa.Table.from_batches(phrase_dedup._propose(1, 20)(docs.to_batches())))
    rows = phrase_dedup._locate(1, 20)(docs, recurring).to_pylist()
    assert [np.frombuffer(r["docs"], "<i8").tolist() for r in rows] == [[0], list(range(1, 50))]


def test_near_duplicates_share_a_class(docs):
    got = {r.doc_id: r for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert [got[i].class_id for i in range(8)] == [0, 0, 0, 3, 4, 5, 5, 5]
    assert got[2].copy_of == 0 and got[1].copy_of == 1 and got[1].n_links == 1
    assert len(got) == len(rows())


def test_near_duplicate_classes_equal_brute_force(spark):
    """Copies of one text with 0 to 9 changed words: some are near it, some near another copy only."""
    rng, base, texts = random.Random(5), prose(11, 120, 5000), []
    for i in range(150):
        words = list(texts[rng.randrange(i)].split()) if i and i % 3 == 0 else list(base)
        for k in range(i % 10 if i % 3 else 1):
            words[rng.randrange(120)] = f"new{i}x{k}"
        texts.append(" ".join(words))
    shingles = [[tuple(t.split()[k:k + 5]) for k in range(116)] for t in texts]
    want = list(range(150))
    for i in range(150):
        for j in range(i):
            if near_dedup.aligned_similarity(shingles[j], shingles[i]):
                low, high = sorted((want[i], want[j]))
                want = [low if x == high else x for x in want]
    got = near_dedup.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == dict(enumerate(want))
    assert 10 < len(set(want)) < 140


def test_pairs_among_unlike_texts_of_a_group_are_found(spark):
    """All texts share a long passage; each has one barely similar partner and is unlike the others."""
    rng, passage, texts = random.Random(3), prose(12, 110, 5000), []
    for i in range(150):
        one = passage + [f"own{i}x{k}" for k in range(50)]
        other = list(one)
        for at in rng.sample(range(10, 150, 10), 3):
            other[at] = f"new{i}x{at}"
        texts += [" ".join(one), " ".join(other)]
    got = near_dedup.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i in range(300)}


def test_components_end_with_the_round_that_settles_them(spark, monkeypatch):
    """A path, a cycle and a star; then their stars again, for which one round is enough."""
    written, store = [], components.stored
    monkeypatch.setattr(components, "stored", lambda df, name: written.append(name) or store(df, name))
    path, cycle, star = [(i, i + 1) for i in range(40)], [(100, 101), (101, 102), (102, 100)], [(209, i) for i in range(200, 209)]
    got = {(r.node, r.component) for r in components.connected(spark.createDataFrame(path + cycle + star, "a long, b long")).collect()}
    assert got == {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 103)} | {(i, 200) for i in range(200, 210)}
    written.clear()
    again = components.connected(spark.createDataFrame(sorted(got), "a long, b long"))
    assert {(r.node, r.component) for r in again.collect()} == got
    assert len(written) == 1


def test_alignment_keeps_order():
    a = list(range(100))
    assert near_dedup.aligned_similarity(a, a) == 1
    assert near_dedup.aligned_similarity(a, a[:50] + [-1] + a[51:]) == pytest.approx(99 / 101)
    assert near_dedup.aligned_similarity(a, a[50:] + a[:50]) == 0  # the same shingles in another order
    assert near_dedup.aligned_similarity([], []) == 0


def test_lines_equal_brute_force(docs):
    seen, want = set(), {}
    for doc_id, text, *_ in rows():
        lines = text.split("\n") if text is not None else []
        full, cut = [i for i, x in enumerate(lines) if x.strip(" \t\r")], set()
        for k in range(len(full) - 2):
            window = tuple(lines[i].strip(" \t\r") for i in full[k:k + 3])
            if window in seen:
                cut.update(full[k:k + 3])
            seen.add(window)
        want[doc_id] = None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in cut)
    out = line_dedup.remove_repeated_lines(docs)
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.where("doc_id IS NOT NULL").collect()} == want


def test_quality_figures_equal_brute_force(docs):
    got = {r.doc_id: r for r in line_quality.quality(docs).collect()}
    for doc_id, text, *_ in rows():
        words = re.findall(WORD, text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        counts, covered = Counter(windows), set()
        for i, window in enumerate(windows):
            if counts[window] > 1:
                covered.update(range(i, i + 8))
        lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_bad_lines_are_removed_before_the_verdict(spark):
    good = "\n\n".join(" ".join(prose(i, 14)) + "." for i in range(8))
    menu = "\n".join(["Home", "About us", "Contact", "Our latest news", "Sign in", "Help"])
    texts = [good, f"{menu}\n{good}\nAll rights reserved", "\n".join([menu] * 3 + ["Opening hours", "Jobs"]), "\n".join(["Roses", "are red", "", "Violets", "are blue"])]
    got = line_quality.quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in got] == [good, good, "", texts[3]]
    assert [r.kept for r in got] == [True, True, False, False]
    assert [r.lost_chars for r in got] == [0, len(menu.replace("\n", "")) + 19, len(texts[2].replace("\n", "")), 0]


def test_toxic_words_are_learned_with_their_forms(spark):
    rng = random.Random(0)
    made = [(i, " ".join(prose(i, 60) + ([f"zorgle{rng.randrange(500)}" for _ in range(3)] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table, table.where("doc_id < 300"))
    held = table.where("doc_id >= 300").union(spark.createDataFrame([(900, None, 0), (901, "", 0)], table.schema))
    got = held.select("toxic", toxicity.toxicity(F.col("text"), model).alias("t")).collect()
    assert all((r.t.score >= 0.3) == bool(r.toxic) for r in got)
    assert toxicity.fit_toxicity(table, table.where("toxic = 0")).slope == 0


def test_segments_are_maximal():
    import numpy as np

    assert toxicity.segments(np.array([-1.0, 2, -1, 3, -9, 1])) == [(1, 3, 4.0), (5, 5, 1.0)]
    assert toxicity.segments(np.array([])) == []


def test_later_toxic_passages_are_found():
    weights = dict.fromkeys(prose(8, 5000), -toxicity.DRIFT) | {"zorgle": 3.0, "blarg": 2.0}
    text = [w for k in range(6) for w in ["zorgle", *prose(k, 100)]] + ["zorgle"] * 4 + prose(9, 300) + ["zorgle", "blarg"] * 8
    found = [(a, b, round(score, 6)) for a, b, score in toxicity.passages(text, weights)]
    assert found[-2:] == [(606, 609, 12.0), (910, 925, 25.0)]


def test_best_stretch_equals_brute_force():
    import numpy as np

    rng = random.Random(3)
    for _ in range(30):
        words = [rng.choice("aaabcdefgh") for _ in range(60)]
        weights = {w: {"a": 1.0, "b": 2.5, "c": -2.0}.get(w, -toxicity.DRIFT) for w in "abcdefgh"}
        want = 0.0
        for i in range(60):
            for j in range(i + 1, 61):
                uses = Counter(words[i:j])
                want = max(want, sum(weights[w] * n if weights[w] < 0 else weights[w] * min(n, 5) - toxicity.DRIFT * max(0, n - 5) for w, n in uses.items()))
        assert toxicity._best_stretch(words, np.array([weights[w] for w in words])) == pytest.approx(want)


@pytest.mark.parametrize("least", [0, 10_000_000])
def test_archives_round_trip(spark, least):
    html = [f"<p>{' '.join(prose(i % 40, 50))}</p>" for i in range(100)] + [None, "", "é\r\n\r\n"]
    pages = spark.createDataFrame([(i, f"http://example.org/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    folder, manifest = warc.write_archives(pages, least)
    newest = {h or "": i for i, h in enumerate(html)}
    got = {r.page_id: r for r in warc.read_archives(folder, manifest).collect()}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        refers_to = newest[h or ""] if least == 0 and newest[h or ""] != i else None
        payload = (h or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest, got[i].refers_to) == (len(payload), warc.payload_digest(payload), refers_to)


def test_token_counts_equal_brute_force():
    pieces = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁a": -2.5, "bab": -4.0}

    def best(path):
        if not path:
            return 0.0, 0
        options = [(best(path[:-1])[0] - 14.0 * len(path[-1].encode()), best(path[:-1])[1] + len(path[-1].encode()))]
        options += [(best(path[:-len(p)])[0] + w, best(path[:-len(p)])[1] + 1) for p, w in pieces.items() if path.endswith(p)]
        return max(options, key=lambda x: (x[0], -x[1]))

    words = ["ab", "abab", "aé", "b", "babab", "abba"]
    assert token_counts.word_token_counts(words, token_counts.piece_ends(pieces)) == {w: best("▁" + w)[1] for w in words}


def test_licences_are_recognised():
    known = license_scan._by_start(license_scan.known_sentences())
    scan = lambda text: [x[0] for x in license_scan.match_rules(license_scan.recognise(text, known))]
    mit = ".\n".join(license_scan.SENTENCES[k] for k in ("mit-grant", "mit-notice", "mit-warranty")).replace("software and", "software\nand")
    assert scan(mit) == ["MIT"]
    assert scan("Intro.\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0.") == ["MIT", "CC-BY-NC-4.0"]
    bsd = ".\n".join(license_scan.SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"))
    assert scan(bsd.replace("*", "Example Tools, Inc.")) == scan(bsd.replace("*", "the copyright holder")) == ["BSD-3-Clause"]
    assert scan(bsd.replace("*", "many words " * 10)) == ["BSD-2-Clause"]  # too long for a name
    assert scan("// SPDX-License-Identifier: LGPL-2.1-or-later\nint main() {}\n# SPDX-License-Identifier: MIT") == ["LGPL-2.1", "MIT"]
    assert scan("This text is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.") == ["CC-BY-SA-3.0"]
    assert scan(license_scan.SENTENCES["agpl-free"] + ".") == ["AGPL-3.0"]
    assert scan("We read the MIT License. It was released under stress.") == []
    assert all(any(k in " ".join(words) for k in license_scan.KEYWORDS) for words in license_scan.known_sentences())


def test_changed_questions_are_found(spark):
    items = spark.createDataFrame([(1, "A train with 12 wagons carries 40 tons of coal and 12 tons of ore to Anna in how many hours?"), (2, None), (3, "too short")], "item_id long, text string")
    texts = ["Before. A train with 7 wagons carries 95 tons of coal and 7 tons of ore to Maria in how many hours? After",
             "A train with 7 wagons carries 95 tons of coal and 8 tons of ore to Maria in how many hours?", None, "", "A train with wagons."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = decontamination.find_benchmark_items(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.changed) for r in got] == [(0, 1, True)]
    assert decontamination.find_benchmark_items(docs, items.limit(0)).count() == 0


def test_mix_fills_shortages_from_siblings(spark):
    made = [(i, "t " * 10, "en" if i % 2 else "de", "big" if i >= 100 else "small", None, None) for i in range(1000)]
    docs = spark.createDataFrame(made, DOCS)
    domain = F.when(F.col("source") == "big", "big").otherwise("small")
    got = mixing.mix_sources(docs, domain, {"domain": {"big": 0.5, "small": 0.5}}, part=0.5, max_epochs=2).groupBy("domain").agg(F.sum("n_tokens").alias("n"), F.max("epoch").alias("e")).collect()
    assert {r.domain: (r.n, r.e) for r in got} == {"small": (2000, 2), "big": (3000, 1)}


def test_empty_tables_give_empty_results(empty):
    assert phrase_dedup.remove_repeated_passages(empty).count() == 0
    assert near_dedup.near_duplicate_classes(empty).count() == 0
    assert line_dedup.remove_repeated_lines(empty).count() == 0
    assert line_quality.quality(empty).count() == 0
    assert mixing.mix_sources(empty, F.lit("all"), {}).count() == 0


def benchmark_hits(item, *texts):
    """(text, words found, whether slots differ) for the texts that hold the item."""
    return [(doc, n, changed) for doc, _, _, n, changed in decontamination.Items([(1, item)]).find(list(texts))]


def test_questions_of_mostly_slots_are_found():
    item = "Put these numbers in order from smallest to largest: 12, 7, 30, 4, 19, 25, 8, 3"
    other = "Put these numbers in order from smallest to largest: 5, 6, 31, 2, 18, 24, 9, 1"
    assert benchmark_hits(item, f"Some text before. {item} and after", other, "Sizes are 12, 7, 30, 4, 19, 25, 8, 3") == [(0, 17, False), (1, 17, True)]
    units = "Add 12 km 5 m 30 cm and 14 km 6 m 40 cm"  # no window has three plain words
    assert benchmark_hits(units, units, units.replace("12", "13"), "12 km 5 m 30 cm") == [(0, 14, False), (1, 14, True)]
    figures = "12 7 30 4 19 25 8 3"
    assert benchmark_hits(figures, figures, "1 2 3 4 5 6 7 8 9") == [(0, 8, False)]


def test_questions_with_repeated_phrases_are_found():
    item = "A stone falls from a high tower and hits the ground at what speed?\nA) 40 meters per second B) 50 meters per second C) 60 meters per second D) 70 meters per second"
    changed = item.replace("40", "41").replace("50", "52").replace("60", "63").replace("70", "74")
    longer = item.replace("high tower", "very high tower")
    shorter = item.replace("high tower", "tower")
    clash = item.replace("50", "40")  # two figures of the question can't both become 40
    got = benchmark_hits(item, item, f"Before. {changed} E) 80 meters per second", longer, shorter, clash)
    assert [(doc, differs) for doc, _, differs in got] == [(0, False), (1, True), (2, False), (3, False)]
    assert got[0][1] == len(item.split())


def test_questions_with_other_names_and_number_words_are_found():
    item = "Betty saves money. Betty has 50 dollars. Anna gives her 15 dollars. How much money does she need for three red balls?"
    renamed = item.replace("Betty", "Clara").replace("Anna", "Julia")
    spelled = item.replace("three", "seven")
    clash = item.replace("Anna", "Betty")  # two persons of the question can't be one
    got = benchmark_hits(item, item, renamed, spelled, clash, item.lower(), "Clara saves money for a red ball.")
    assert [(doc, differs) for doc, _, differs in got] == [(0, False), (1, True), (2, True), (4, False)]
    assert all(n == len(item.split()) for _, n, _ in got)


def test_pipeline_keeps_documents_without_id_and_one_of_repeated_rows(spark, tmp_path):
    item = "How many apples does a farmer with two large orchards pick in one week?"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = [" ".join(prose(i, 60)) for i in range(3)]
    made = [(0, texts[0]), (0, texts[0]), (1, texts[0]), (2, texts[1]), (None, texts[2]), (None, f"Before. {item}"), (3, item)]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, str(tmp_path))
    assert Counter(map(tuple, kept.collect())) == Counter([made[0], *made[3:]])
    clean = corpus_pipeline.drop_benchmark_items(spark, kept, str(tmp_path))
    assert Counter(map(tuple, clean.collect())) == Counter([made[0], made[3], made[4]])


def test_pipeline_mix_returns_texts(spark):
    texts = [" ".join(prose(i, 40)) for i in range(60)]
    made = [(i if i % 3 else None, text, "en", f"src{i % 2}", i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string, source string, key int")  # a column of the documents may be named like one of the stage
    mixed = corpus_pipeline.mix(spark, docs, "").collect()
    known = {text: (doc_id, source) for doc_id, text, _, source, _ in made}
    assert mixed and all(known[r.text] == (r.doc_id, r.source) and r.n_tokens == len(r.text.split()) for r in mixed)
    assert len({(r.text, r.epoch) for r in mixed}) == len(mixed)
    assert 0.3 * len(made) < len(mixed) <= 0.5 * len(made)


def test_tabs_within_lines_tell_lines_apart(spark):
    texts = ["a b\nc d\ne f", "a\tb\nc\td\ne\tf", "\ta b \nc d\t\n e f\r"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in line_dedup.remove_repeated_lines(docs).orderBy("doc_id").collect()] == [texts[0], texts[1], ""]


def test_an_excluded_name_leaves_its_budget_to_others(spark):
    leaves = spark.createDataFrame([("x", "en", "s", 5000), ("x", "de", "s", 5000), ("y", "de", "s", 9000)], "domain string, lang string, source string, tokens long")
    weights = {"domain": {"x": 0.5, "y": 0.5}, "lang": {"de": 0}}
    shares = {(r.domain, r.lang): r.share for r in mixing.leaf_budgets(leaves, weights, 5000, 1.0).collect()}
    assert shares == {("x", "en"): 5000, ("x", "de"): 0, ("y", "de"): 0}


def test_without_labels_no_text_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 1)], [(1, 0)]):
        model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [r.t.score < 1e-9 for r in docs.select(toxicity.toxicity(F.col("text"), model).alias("t")).collect()] == [True, True]


def test_segments_of_a_long_text_are_maximal_and_quick():
    import time

    import numpy as np

    def maximal(weights, start=0):
        """The best stretch, shortest first, then those on both sides of it."""
        total = np.concatenate([[0], np.cumsum(weights)])
        pairs = [(total[b] - total[a], a - b, a, b) for a in range(len(weights)) for b in range(a + 1, len(weights) + 1)]
        if not pairs or max(pairs)[0] <= 0:
            return []
        score, _, a, b = max(pairs)
        return [*maximal(weights[:a], start), (start + a, start + b - 1, score), *maximal(weights[b:], start + b)]

    rng = np.random.default_rng(9)
    for _ in range(200):
        weights = rng.integers(-4096, 4096, rng.integers(0, 25)) / 1024 + rng.integers(1, 99, 1) / 2**20
        assert toxicity.segments(weights) == maximal(weights)
    start = time.time()
    assert len(toxicity.segments(np.tile([1.0, -1.001], 100_000))) == 100_000
    assert time.time() - start < 5


def test_records_carry_their_date():
    head = warc._record(1, "http://a.example", b"x", None, "2024-01-31T12:00:00Z").split(b"\r\n\r\n")[0]
    assert b"\r\nWARC-Date: 2024-01-31T12:00:00Z" in head
