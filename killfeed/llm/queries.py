"""The operators applied to a folder of tables (documents, pages, benchmark, labels), with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from killfeed.llm import (
    contamination, host_rules, html_text, language_id, language_model, mixing, near_duplicates, quality_model, ranked_search,
    repeated_passages, repeated_windows, token_alignment,
)

#: Score from which a document counts as good.
GOOD = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(n: int) -> Column:
    """A stable fold from 0 to n - 1 for each document, from its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(n))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of the others; a seventh of them is held out from learning."""
    scores = language_model.score(_table(spark, folder, "documents"), _fold(7) != 2)
    return scores.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in phrases of benchmark items, and a digest of those items' ids."""
    found = contamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page, from its text, its markup and its host."""
    return language_id.identify(_table(spark, folder, "pages"), _table(spark, folder, "documents"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return html_text.extract(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality; a fifth of the labels is held out from learning."""
    scores = quality_model.quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"), _fold(5) != 0)
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def judge_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document, and whether it is kept after its own verdict and its host's."""
    return host_rules.apply_rules(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of half as many words again as the corpus takes from each document."""
    sized = _table(spark, folder, "documents").select("doc_id", "source", F.expr(mixing.WORDS).alias("size"))
    return mixing.mix(sized, mixing.repeating_weights(sized)).select("doc_id", "size", "source_size", "target", "taken")


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and the hash of the rest."""
    found = repeated_passages.without_repeats(_table(spark, folder, "documents"))
    return found.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match the text of each benchmark item best."""
    return ranked_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def cut_repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat earlier text, and the hash of the others."""
    found = repeated_windows.without_repeated_windows(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def align_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens correspond in every document."""
    return token_alignment.aligned(_table(spark, folder, "documents"))
