"""Line-first quality rules, written with DataFrame functions only.

Lines are judged first: those that look like navigation, symbol litter,
shouting, site boilerplate or bare lists of words are removed, as are runs
of menu entries. A document that loses too much of its text that way, or
keeps too few words, is rejected, as is one that is short or repeats itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30  # percent of the words
MOST_LOST = 30  # percent of the text's characters in failing lines
LONG_LINE = 12  # words from which a line must have a sentence's punctuation

# Five or more lines in a row that have one to three words each and no punctuation.
MENU = r"(?m)^(?:[ \t]*+[^\s.!?…:;,。！？]++(?:[ \t]++[^\s.!?…:;,。！？]++){0,2}+[ \t\r]*+(?:\n|\z)){5,}+"

# Phrases of site boilerplate.
BOILERPLATE = ["all rights reserved", "cookie policy", "enable javascript", "lorem ipsum", "privacy policy", "terms of service", "terms of use"]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def line_fails(line: Column) -> Column:
    """Whether a line, a struct as in ``clean_lines``, breaks a rule; lines without a word never do."""
    characters, letters = F.length(line["compact"]), F.length(line["letters"])
    rules = [
        (characters - F.length(_without(line["compact"], SYMBOLS))) * 10 > characters,  # symbol litter and separators of navigation bars
        (letters >= 20) & (F.length(F.regexp_replace(line["letters"], r"\P{Lu}+", "")) * 2 > letters),  # shouting
        F.lower(line["line"]).rlike("|".join(BOILERPLATE)),
        (line["words"] >= LONG_LINE) & ~line["line"].rlike(r"[.!?…:;。！？]"),  # lists of words
    ]
    return (characters > 0) & reduce(Column.__or__, rules)


def clean_lines(text: Column) -> Column:
    """The lines of a text that stay, each with its number of ``words``."""
    lines = F.transform(F.split(F.regexp_replace(text, MENU, ""), "\n"), lambda x: F.struct(
        x.alias("line"), _without(x, " \t\r").alias("compact"), F.regexp_replace(x, r"\P{L}+", "").alias("letters"),
        F.size(F.array_remove(F.split(x, BLANKS), "")).alias("words")))
    return F.filter(lines, lambda x: ~line_fails(x))


def quality(docs: DataFrame) -> DataFrame:
    """Judge whole texts; one row a document, with the figures behind the verdict.

    Reads ``doc_id`` and ``text``; a NULL text has no words. Returns
    ``doc_id``, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words in windows of eight that occur at
    least twice in the text), ``base_failed`` (short or repetitive), ``kept``,
    ``lost_chars`` (in removed lines) and ``text`` without those lines. The
    figures before ``kept`` describe the text as it was.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, BLANKS), "")
    rows = docs.select(
        "doc_id", text.alias("text"),
        F.transform(words, lambda w: F.xxhash64(w)).alias("words"),
        F.filter(F.split(text, "\n"), lambda x: F.length(_without(x, " \t\x0b\x0c\r")) > 0).alias("lines"),
        clean_lines(text).alias("clean"),
    )
    n = F.size("words")
    # positions and hashes of all windows; texts too short for two have none
    at = lambda i, k: F.element_at("words", (i + k).cast("int"))
    rows = rows.withColumn("windows", F.when(n > REPEAT_WINDOW, F.transform(F.sequence(F.lit(1), F.greatest(n - REPEAT_WINDOW + 1, F.lit(1))), lambda i: F.xxhash64(*[at(i, k) for k in range(REPEAT_WINDOW)]))).otherwise(F.array().cast("array<bigint>")))
    repeated = F.size("windows") > F.size(F.array_distinct("windows"))
    pairs = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("sorted", F.when(repeated, pairs))
    same = lambda i, j: F.get("sorted", i)["h"].eqNullSafe(F.get("sorted", j)["h"])
    starts = F.sort_array(F.transform(F.filter("sorted", lambda x, i: same(i, i - 1) | same(i, i + 1)), lambda x: x["i"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, i: F.struct((done["n"] + i + REPEAT_WINDOW - F.greatest(done["end"], i)).alias("n"), (i + REPEAT_WINDOW).alias("end")),
        lambda done: done["n"])
    count = lambda name, size: F.aggregate(name, F.lit(0), lambda total, x: total + size(x))
    rows = rows.select(
        "doc_id", n.cast("long").alias("n_words"),
        F.length(_without(F.col("text"), " \t\n\x0b\x0c\r")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(_without(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.length(_without(F.col("text"), "\n")).alias("chars"), count("clean", lambda x: F.length(x["line"])).alias("left_chars"),
        count("clean", lambda x: x["words"]).alias("left_words"), F.array_join("clean.line", "\n").alias("text"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED)
    lost = (F.col("chars") - F.col("left_chars")).cast("long")
    rows = rows.withColumns({"base_failed": failed, "lost_chars": lost})
    kept = ~F.col("base_failed") & (F.col("left_words") >= LEAST_WORDS) & (F.col("lost_chars") * 100 <= F.col("chars") * MOST_LOST)
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "lost_chars", "text")
