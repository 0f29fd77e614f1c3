"""Quality rules for documents and for the hosts they come from.

A host with few documents says little about itself: its share of failed
documents is shrunk towards that of all hosts by a beta prior fitted to the
spread between hosts, so one bad page does not condemn a site.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from killfeed.session import Scratch

#: Fewest words of a document, and the largest share (%) of its words in repeated runs of three.
MIN_WORDS, MAX_REPEATED = 50, 50
#: A host goes when more than this share of its documents is expected to fail.
MAX_FAILING = 0.5

_SPACE, _SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"


def repeated_words(words: list[bytes]) -> int:
    """Number of words inside runs of three words that occur at least twice."""
    if len(words) < 4:
        return 0
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    x = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    _, pairs = np.unique(x[:-1] * len(numbers) + x[1:], return_inverse=True)
    _, place, counts = np.unique(pairs[:-1] * len(numbers) + x[2:], return_inverse=True, return_counts=True)
    again = counts[place] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift:len(words) - 2 + shift] |= again
    return int(inside.sum())


def _measure(batches):
    for batch in batches:
        rows = []
        for text in batch["text"].cast(pa.binary()):
            text = text.as_py() or b""
            words = text.split()
            lines = [line for line in text.split(b"\n") if line.strip(_SPACE)]
            rows.append((len(words), len(text) - len(text.translate(None, _SPACE)), len(text) - len(text.translate(None, _SYMBOLS)),
                         len(lines) - len(set(lines)), repeated_words(words)))
        n_words, spaces, symbols, lines, repeated = np.array(rows, np.int64).reshape(-1, 5).T
        length = pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["host"], *map(pa.array, (n_words, length - spaces, symbols, lines, repeated))],
            ["doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])


def judge_hosts(documents: DataFrame) -> DataFrame:
    """Hosts with n, failed, and rate: the share of failing documents to expect from each.

    ``documents`` has host and base_failed. The prior's mean is the share over
    all documents; its weight follows from how much more the hosts differ than
    chance explains. Hosts that differ no more than that get the common share.
    """
    hosts = documents.where("host is not null").groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    share = F.col("failed") / F.col("n")
    n_hosts, n, failed, squares = hosts.agg(F.count("*"), F.sum("n"), F.sum("failed"), F.sum(F.col("n") * share * share)).first()
    n = n or 1
    mean = (failed or 0) / n
    chance = mean * (1 - mean)
    excess = (squares or 0) / n - mean * mean - chance * n_hosts / n
    weight = min(max(chance / excess - 1, 1.0), 1e9) if excess > 0 else 1e9
    return hosts.withColumn("rate", (F.col("failed") + mean * weight) / (F.col("n") + weight))


def apply_rules(documents: DataFrame, host: str = "source", max_failing: float = MAX_FAILING) -> DataFrame:
    """Every document with its counts, whether it fails the rules itself, and whether it is kept.

    Returns doc_id, host, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, host_rate and kept. A null text has no words
    and fails. A document without a host is judged alone. Repeated rows stay
    and count; an empty table gives no rows.
    """
    scratch = Scratch(documents.sparkSession, "host-rules")
    counted = documents.select("doc_id", F.col(host).cast("string").alias("host"), "text").mapInArrow(
        _measure, "doc_id long, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    counted = scratch.save(counted.withColumn("base_failed", failed), "counted")
    rates = scratch.save(judge_hosts(counted).select("host", "n", F.col("rate").alias("host_rate")), "rates")
    # Hosts with more than a thousandth of the documents are fewer than a thousand: these are broadcast, so no task gets a large host.
    large = F.col("n") > (rates.agg(F.sum("n")).first()[0] or 0) / 1000
    named = F.broadcast(rates.where(large).select(F.col("host").alias("large_host"), F.col("host_rate").alias("large_rate")))
    marked = counted.join(named, F.col("host") == F.col("large_host"), "left")
    alone = F.col("host").isNull() | F.col("large_host").isNotNull()
    others = marked.where(~alone).join(rates.where(~large).drop("n"), "host", "left")
    judged = marked.where(alone).withColumn("host_rate", F.col("large_rate")).unionByName(others).drop("large_host", "large_rate")
    return judged.withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_failing))
