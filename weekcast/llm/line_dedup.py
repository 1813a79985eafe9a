"""Removal of repeated runs of lines, written with DataFrame functions only.

Three consecutive lines make a window. Windows that occur again later in
the corpus (by document id, then position) cover lines to remove; the
covered positions of a document are merged, so overlapping windows remove
a longer passage as a whole and leave its first occurrence as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.stored import stored

LINES = 3


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Positions of the lines to remove: ``doc_id`` and ``removed`` (sorted, from 0).

    Lines are compared without blanks and tabs at their ends. Lines without a word
    take no part: windows reach across them and they are never removed.
    """
    lines = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("at"), F.btrim(x, F.lit(" \t\r")).alias("line")))
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.filter(lines, lambda x: x["line"] != "").alias("lines"))
    rows = rows.where(F.size("lines") >= LINES)
    rows = rows.select("doc_id", F.transform("lines", lambda x: F.struct(x["at"].alias("at"), F.xxhash64(x["line"]).alias("one"), F.xxhash64(x["line"], F.lit(1)).alias("two"))).alias("lines"))
    part = lambda i, k: F.element_at("lines", i + k)
    window = lambda i: F.struct(
        F.xxhash64(*[part(i, k)["one"] for k in range(LINES)]).alias("high"),
        F.xxhash64(*[part(i, k)["two"] for k in range(LINES)]).alias("low"),
        F.array(*[part(i, k)["at"] for k in range(LINES)]).alias("covers"))
    windows = rows.select("doc_id", F.explode(F.transform(F.sequence(F.lit(1), F.size("lines") - LINES + 1), window)).alias("w"))
    windows = stored(windows.select("doc_id", "w.*"), "line_windows")
    place = F.struct("doc_id", F.element_at("covers", 1))
    first = windows.groupBy("high", "low").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("high", "low", "first")
    later = windows.join(first, ["high", "low"]).where(place > F.col("first"))
    return later.groupBy("doc_id").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("covers")))).alias("removed"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with every repeated run of three or more lines cut out.

    All columns stay and ``text`` is shortened; a text that repeats
    earlier ones in whole becomes empty. NULL texts, empty ones and texts
    of fewer than three lines don't change, nor do rows without a
    ``doc_id``. Rows with an equal ``doc_id`` must be copies.
    """
    cut = repeated_lines(docs.select("doc_id", "text")).select(F.col("doc_id").alias("cut_id"), "removed").alias("cut")
    joined = docs.alias("docs").join(cut, F.col("docs.doc_id") == F.col("cut.cut_id"), "left")
    lines = F.split("docs.text", "\n")
    flags = F.transform(lines, lambda x, i: F.when(~F.array_contains("cut.removed", i), x))
    kept = F.array_join(F.filter(flags, lambda x: x.isNotNull()), "\n")
    text = F.when(F.col("cut.removed").isNull(), F.col("docs.text")).otherwise(kept)
    return joined.select(*[text.alias("text") if c == "text" else F.col(f"docs.`{c}`") for c in docs.columns])
