"""The text operators applied to the tables of a data folder.

Each function takes the session and the folder with ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``labels.parquet`` and covers
the whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm import decontamination, hard_negatives, license_scan, line_dedup, line_quality, mixing, near_dedup, periodic_runs, phrase_dedup, recurrent_lm, token_counts, toxicity, warc

# Target weights of the training mix. The crawl is the largest source; the others are curated collections.
CRAWL = "src0"
MIX_WEIGHTS = {"domain": {"crawl": 0.3, "curated": 0.7}, "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}}
TOXIC = 0.3  # score from which a document counts as toxic
ANCHOR_STEP = 50  # one embedding in so many is an anchor


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def domain() -> Column:
    return F.when(F.col("source") == CRAWL, "crawl").otherwise("curated")


def held_out() -> Column:
    """Whether a document's label is kept for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    return toxicity.fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out()))


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark questions found in documents, with other figures or names too."""
    return decontamination.find_benchmark_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without runs of lines that occur earlier in the corpus."""
    return line_dedup.remove_repeated_lines(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and epochs that make up half the corpus' tokens at the target weights."""
    return mixing.mix_sources(table(spark, data_dir, "documents"), domain(), MIX_WEIGHTS)


def passage_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat earlier passages, with a digest of what is kept."""
    kept = phrase_dedup.remove_repeated_passages(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, and its significant passages."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", toxicity.toxicity(F.col("text"), toxicity_model(spark, docs, data_dir)).alias("toxicity"))
    return scored.select("doc_id", held_out().alias("held_out"), "toxicity.score", (F.col("toxicity.score") >= TOXIC).cast("int").alias("predicted"), "toxicity.passages")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read the archives back: one row a page."""
    folder, manifest = warc.write_archives(table(spark, data_dir, "pages"))
    return warc.read_archives(folder, manifest).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_dedup.near_duplicate_classes(table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and tokens of every document, with the vocabulary in the folder that TOKENIZER_DIR names."""
    pieces = token_counts.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return table(spark, data_dir, "documents").select("doc_id", token_counts.count_tokens(F.col("text"), pieces).alias("counts")).select("doc_id", "counts.*")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in documents, with their place; one row for each."""
    found = table(spark, data_dir, "documents").select("doc_id", F.explode(license_scan.licenses(F.col("text"))).alias("found"))
    return found.select("doc_id", "found.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and verdict of every document, and its text without bad lines."""
    return line_quality.quality(table(spark, data_dir, "documents"))


def run_figures(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of each text, the one that repeats most often, and digests of all runs and of the text without them."""
    found = periodic_runs.collapse_runs(docs)
    ranked = F.transform("runs", lambda r: F.struct((-r.length / r.period).alias("repeats"), r.start.alias("start"), r.period.alias("period"), r.length.alias("length")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("most", F.array_min(ranked)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))


def anchor_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every row whose id is divisible by ``ANCHOR_STEP``, among all rows."""
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % ANCHOR_STEP == 0)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document under a language model that has not seen a fifth of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    model = recurrent_lm.train(docs.where(~unseen))
    return recurrent_lm.log_likelihoods(docs, model).select(
        "doc_id", unseen.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
