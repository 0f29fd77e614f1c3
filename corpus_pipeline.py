"""Prepare documents for training a language model: filter, deduplicate, decontaminate and mix.

Each stage takes the documents that the one before kept (doc_id, text, source
and any further columns) and returns them with the same columns. Rows that share
a doc_id are copies of one document, of which the near-duplicates stage keeps
one. A document without an id can't be told from others and is left out.
The last returns the mix: the documents it takes, and how often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from killfeed.llm import contamination, mixing, near_duplicates, quality_model, repeated_passages
from killfeed.llm.queries import GOOD
from killfeed.session import Scratch

#: Bytes from which a passage that also occurs elsewhere is cut: passages of over 50 words are seldom shorter.
PASSAGE = 240


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model, learned from all labels, takes for bad."""
    scores = quality_model.quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), F.lit(True))
    return docs.join(scores.where(F.col("score") >= GOOD).select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = near_duplicates.near_duplicates(docs)
    kept = docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    return kept.dropDuplicates(["doc_id"]).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur in other places too; characters that a cut splits go with it."""
    others = tuple(c for c in docs.columns if c != "text")
    found = repeated_passages.without_repeats(docs, PASSAGE, columns=others)
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    text = F.when(F.col("n_removed") > 0, F.replace(text, F.lit("�"), F.lit(""))).otherwise(text)
    return _measured(found.select("doc.*", text.alias("text")), docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the words that lie in phrases of the benchmark."""
    others = tuple(c for c in docs.columns if c != "text")
    found = contamination.contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), with_text=True, columns=others)
    return _measured(found.select("doc.*", F.col("clean_text").alias("text")), docs)


def take_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix, with copies: how often it takes each."""
    sized = docs.select("doc_id", "source", F.expr(mixing.WORDS).alias("size"))
    return mixing.take(docs, mixing.mix(sized, mixing.repeating_weights(sized)))


def _measured(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """Documents with changed texts in the columns of ``docs``, with their lengths brought up to date."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", cut_benchmark),
    ("source mixing", take_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents in ``folder``, each written before the next reads it."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, folder), f"stage{i}")
        if i:
            scratch.drop(f"stage{i - 1}")
    return docs
