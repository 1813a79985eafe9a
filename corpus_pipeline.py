"""From raw documents to a training mix, in stages.

Every stage takes the session, the documents that the stage before kept
and the folder of the other tables, and returns a DataFrame. ``run``
writes each result as Parquet below the session's shared folder and reads
it again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm import decontamination, line_dedup, mixing, near_dedup, queries, toxicity
from weekcast.llm.stored import stored


def by_key(docs: DataFrame) -> DataFrame:
    """Each document as ``doc`` with a ``key``: its id, or a hash of its text if it has none."""
    return docs.select(F.coalesce("doc_id", F.xxhash64("text")).alias("key"), F.struct("*").alias("doc"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold."""
    model = queries.toxicity_model(spark, docs, data_dir)
    scored = docs.select(F.struct("*").alias("doc"), toxicity.toxicity(F.col("text"), model).alias("toxicity"))
    return scored.where(F.col("toxicity.score") < queries.TOXIC).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without runs of lines that occur earlier."""
    return line_dedup.remove_repeated_lines(docs)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of every near-duplicate class, once; documents without an id have no class and stay."""
    first = near_dedup.near_duplicate_classes(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id IS NULL"))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    keyed = by_key(docs)
    found = decontamination.find_benchmark_items(keyed.select(F.col("key").alias("doc_id"), "doc.text"), queries.table(spark, data_dir, "benchmark"))
    contaminated = stored(found.select(F.col("doc_id").alias("key")).distinct(), "contaminated")
    return keyed.join(contaminated, "key", "left_anti").select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: a row for each document and epoch that takes it, with the cleaned text."""
    keyed = by_key(docs)
    known = keyed.select(F.col("key").alias("doc_id"), "doc.text", "doc.lang", "doc.source")
    taken = mixing.mix_sources(known, queries.domain(), queries.MIX_WEIGHTS).withColumnRenamed("doc_id", "key").distinct()
    return taken.join(keyed, "key").select("doc.doc_id", "domain", "lang", "source", "n_tokens", "epoch", "doc.text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_of_each_class),
    ("decontamination", drop_benchmark_items),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = queries.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
