"""Tell the language of web pages by Bayes' rule from several kinds of evidence.

The text speaks through the frequencies of three-letter strings in documents of
known language. The language that the markup declares counts as far as it has
agreed with the texts. What is usual on the page's host is the prior, shrunk
towards its address suffix and that towards all pages; a page has no say in its
own prior.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from killfeed.llm.html_text import host_of, main_text
from killfeed.session import Scratch

#: Three-letter strings are hashed to so many features.
FEATURES = 1 << 14
#: Neighbouring strings overlap and tell less than their number: the weight of each, and the most that a text counts for.
WEIGHT, MOST = 0.3, 200.0
#: Pages whose features are held at once.
PAGES = 256
#: Pages' worth of trust in the wider group when a host or suffix has few pages, and in the common rate of a declaration.
TRUST = 5.0

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))
_DECLARED = r"(?is)<html\b[^>]*?\slang\s*=\s*[\x22']?\s*([a-z]{2,3})\b"


def features(text: str | None) -> np.ndarray:
    """Counts of the hashed three-byte strings of a text's words."""
    x = np.frombuffer(b" " + b" ".join((text or "").encode().translate(_FOLD).split()) + b" ", np.uint8).astype(np.uint32)
    if len(x) < 4:
        return np.zeros(FEATURES, np.int64)
    mixed = (x[:-2] * np.uint32(65_537) + x[1:-1] * np.uint32(257) + x[2:]) * np.uint32(2_654_435_761)
    return np.bincount(mixed >> np.uint32(18), minlength=FEATURES)


def learn(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``documents`` (text, lang) and the log-probability of every feature in each."""

    def count(batches):
        sums: dict = defaultdict(lambda: np.zeros(FEATURES, np.int64))
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"].to_pylist()):
                sums[lang] += features(text.as_py())
        for lang, own in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * FEATURES, "feature": np.arange(FEATURES), "n": own})

    rows = documents.where("lang is not null").select("text", "lang").mapInArrow(count, "lang string, feature long, n long")
    sums = rows.groupBy("lang", "feature").agg(F.sum("n").alias("n")).groupBy("lang").agg(
        F.expr("transform(array_sort(collect_list(struct(feature, n))), x -> x.n)").alias("n")).orderBy("lang").collect()
    counts = np.array([r.n for r in sums], float).reshape(-1, FEATURES) + 0.5
    return [r.lang for r in sums], np.log(counts / counts.sum(1, keepdims=True))


def _counts(pages: DataFrame, key: str, name: str) -> DataFrame:
    """For every value of ``key``, the number of pages by the language of their text."""
    own = pages.where(F.col(key).isNotNull() & F.col("text_lang").isNotNull()).groupBy(key, "text_lang").agg(F.count("*").alias("n"))
    return own.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("text_lang", "n"))).alias(name))


def identify(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """Every page's page_id, url, declared language, text_lang (by text alone), lang and its probability.

    Languages are those of ``documents``. A page without text (null html too)
    has no text_lang and goes by the other evidence; without a host or
    declaration that part is silent. Repeated rows stay. If ``documents`` names
    no language, lang is null.
    """
    languages, logs = learn(documents)
    scratch = Scratch(pages.sparkSession, "language-id")
    pages = pages.select("page_id", "url", "html", F.nullif(F.lower(F.regexp_extract("html", _DECLARED, 1)), F.lit("")).alias("declared"))

    def read(batches):
        for batch in (b.slice(i, PAGES) for b in batches for i in range(0, b.num_rows, PAGES)):
            counts = np.array([features(main_text(x.as_py())) for x in batch["html"]], float).reshape(-1, FEATURES)
            scores, n = counts @ logs.T, counts.sum(1)
            scores *= np.minimum(WEIGHT, MOST / np.maximum(n, 1))[:, None]
            best = [languages[i] if k and languages else None for i, k in zip(scores.argmax(1) if languages else n, n)]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], batch["declared"], pa.array(best, pa.string()),
                                              pa.array(list(scores), pa.list_(pa.float64()))],
                                             ["page_id", "url", "declared", "text_lang", "scores"])

    read_ = pages.mapInArrow(read, "page_id long, url string, declared string, text_lang string, scores array<double>")
    host = host_of(F.col("url"))
    read_ = scratch.save(read_.withColumn("host", host).withColumn("suffix", F.substring_index(host, ".", -1)), "read")
    if not languages:
        return read_.select("page_id", "url", "declared", "text_lang", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"))

    total = {r.text_lang: r.n for r in read_.groupBy("text_lang").agg(F.count("*").alias("n")).collect()}
    usual = {lang: (total.get(lang, 0) + 1) / (sum(total.get(x, 0) for x in languages) + len(languages)) for lang in languages}
    known = read_
    for key in ("host", "suffix", "declared"):
        known = known.join(_counts(read_, key, f"{key}_counts"), key, "left")

    def others(key: str, lang: str) -> tuple[Column, Column]:
        """Other pages with the same value of ``key``: those in the language, and all."""
        counts = F.col(f"{key}_counts")
        own = F.coalesce(F.element_at(counts, lang), F.lit(0)) - F.coalesce(F.col("text_lang") == lang, F.lit(False)).cast("int")
        every = F.coalesce(F.aggregate(F.map_values(counts), F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0).cast("long"))
        return F.greatest(own, F.lit(0)), F.greatest(every - F.col("text_lang").isNotNull().cast("int"), F.lit(0))

    def evidence(i: int, lang: str) -> Column:
        prior = F.lit(usual[lang])
        for key in ("suffix", "host"):
            own, every = others(key, lang)
            prior = (own + TRUST * prior) / (every + TRUST)
        own, every = others("declared", lang)
        # P(declared | lang) up to a factor that is the same for all languages.
        declared = (own + TRUST * usual[lang]) / (every + TRUST) / usual[lang]
        return F.struct((F.col("scores")[i] + F.log(prior) + F.when(F.col("declared").isNull(), 0.0).otherwise(F.log(declared))).alias("score"),
                        F.lit(lang).alias("lang"))

    judged = known.withColumn("all", F.array(*(evidence(i, lang) for i, lang in enumerate(languages)))).withColumn("best", F.array_max("all"))
    share = F.aggregate("all", F.lit(0.0), lambda a, x: a + F.exp(x["score"] - F.col("best.score")))
    return judged.select("page_id", "url", "declared", "text_lang", F.col("best.lang").alias("lang"), (1 / share).alias("probability"))
