"""Score the quality of documents with gradient-boosted trees over statistics of their text.

Statistics are computed once for every document. The trees are fitted on
histograms of a bounded sample of labelled documents; each is a complete binary
tree in flat arrays, and scoring walks all rows of a batch down a tree at once.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from killfeed.session import Scratch

#: Most labelled documents to fit on; of more, those with the smallest hashes are taken.
SAMPLE = 20_000
#: Trees, their depth, the step after each, histogram bins and the least weight of a leaf.
TREES, DEPTH, STEP, BINS, LEAF = 60, 4, 0.15, 64, 2.0

_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n", b".", b",", b"!?",
            b"#*$%&|<>", b"|", b"@:/_=-+", bytes(range(128, 256)))
_IN_CLASS = np.array([[b in c for c in _CLASSES] for b in range(256)], np.float64)
N_STATISTICS = len(_CLASSES) + 9


def statistics(text: bytes) -> list[float]:
    """Shares of kinds of characters, and the size and repetition of words and lines; all 0 for no text."""
    if not text:
        return [0.0] * N_STATISTICS
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _IN_CLASS / len(text)
    words = text.split()
    lines = [x for x in text.split(b"\n") if x]
    n = max(len(words), 1)
    counts = Counter(words)
    return [*shares, math.log1p(len(text)), math.log1p(len(words)), len(text) / n, len(counts) / n,
            max(counts.values(), default=0) / n, 1 - len(set(lines)) / max(len(lines), 1), len(text) / max(len(lines), 1),
            max(map(len, words), default=0), len({w[-1:] for w in words}) / min(n, 40)]


def fit(x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Trees for statistics ``x`` and labels ``y`` (0 or 1): per tree the feature and limit of each node, and the leaves."""
    x, y = x.reshape(-1, N_STATISTICS), np.asarray(y, float)
    rate = (y.sum() + 1) / (len(y) + 2)
    start = math.log(rate / (1 - rate))
    limits = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T if len(x) else np.zeros((N_STATISTICS, BINS - 1))
    bins = np.stack([np.searchsorted(limits[f], x[:, f], "left") for f in range(N_STATISTICS)], 1)
    cells = bins + BINS * np.arange(N_STATISTICS)
    inner, width = (1 << DEPTH) - 1, BINS * N_STATISTICS
    features, cuts, leaves = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1))
    margin = np.full(len(y), start)
    for tree in range(TREES if 0 < y.sum() < len(y) else 0):
        p = 1 / (1 + np.exp(-margin))
        slope, weight = p - y, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for depth in range(DEPTH):
            first, n = (1 << depth) - 1, 1 << depth
            flat = ((node - first)[:, None] * width + cells).ravel()
            g, h = (np.bincount(flat, np.repeat(v, N_STATISTICS), n * width).reshape(n, N_STATISTICS, BINS).cumsum(2) for v in (slope, weight))
            g_all, h_all = g[:, :1, -1:], h[:, :1, -1:]
            gain = g ** 2 / (h + 1) + (g_all - g) ** 2 / (h_all - h + 1) - g_all ** 2 / (h_all + 1)
            gain[(h < LEAF) | (h_all - h < LEAF)] = 0
            best = gain.reshape(n, -1).argmax(1)
            feature, at = np.divmod(best, BINS)
            useful = gain.reshape(n, -1)[np.arange(n), best] > 1e-9
            features[tree, first:first + n] = feature
            cuts[tree, first:first + n] = np.where(useful, limits[feature, np.minimum(at, BINS - 2)], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(x)), features[tree, node]] > cuts[tree, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, v, inner + 1) for v in (slope, weight))
        leaves[tree] = -STEP * g / (h + 1)
        margin += leaves[tree, leaf]
    return {"start": np.array(start), "features": features, "cuts": cuts, "leaves": leaves}


def predict(model: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """The chance of label 1 for each row of statistics."""
    margin, rows = np.full(len(x), float(model["start"])), np.arange(len(x))
    for features, cuts, leaves in zip(model["features"], model["cuts"], model["leaves"]):
        node = np.zeros(len(x), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[rows, features[node]] > cuts[node])
        margin += leaves[node - len(features)]
    return 1 / (1 + np.exp(-margin))


def quality(documents: DataFrame, labels: DataFrame, training: Column) -> DataFrame:
    """Every document's doc_id and score: the chance that its quality label is 1.

    ``labels`` has doc_id and quality (0, 1 or null); only documents for which
    ``training``, an expression on doc_id, is true are learned from. Null texts
    count as empty and get a score too. Without labels of both kinds all scores
    are the same. Repeated rows stay; an empty table gives no rows.
    """
    scratch = Scratch(documents.sparkSession, "quality-model")

    def measure(batches):
        for batch in batches:
            found = np.array([statistics(t.as_py() or b"") for t in batch["text"].cast(pa.binary())], np.float64)
            values = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), N_STATISTICS).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], values], ["doc_id", "statistics"])

    measured = scratch.save(documents.select("doc_id", "text").mapInArrow(measure, "doc_id long, statistics array<double>"), "statistics")
    known = labels.where(training & F.col("quality").isNotNull()).select("doc_id", "quality")
    # Few more than the sample pass this limit, so tasks don't each send a whole sample.
    share = min(1.2 * SAMPLE / max(known.count(), 1), 1)
    near = known.where(F.xxhash64("doc_id") <= int(-2**63 + share * (2**64 - 1)) if share < 1 else F.lit(True))
    sample = measured.select("doc_id", "statistics").join(near, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).collect()
    model = fit(np.array([r.statistics for r in sample]), np.array([r.quality for r in sample]))

    def judge(batches):
        for batch in batches:
            x = batch["statistics"].flatten().to_numpy().reshape(-1, N_STATISTICS)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(predict(model, x))], ["doc_id", "score"])

    return measured.mapInArrow(judge, "doc_id long, score double")
