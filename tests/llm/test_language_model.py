"""The distributed automaton scores like a plain dictionary of n-gram counts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from killfeed.llm.language_model import score


def plain(docs, training, order, min_history, prior):
    grams = Counter()
    texts = {i: [w for w in (t or "").lower().split(" ") if w] + [None] for i, t in docs}
    for i, words in texts.items():
        if training(i):
            path = [None, *words]
            for at in range(1, len(path)):
                grams[path[at],] += 1
                for n in range(2, order + 1):
                    if at - n + 1 >= 0:
                        grams[tuple(path[at - n + 1:at + 1])] += 1
    total = sum(c for g, c in grams.items() if len(g) == 1)
    kinds = sum(len(g) == 1 for g in grams)
    out = {}
    for i, words in texts.items():
        path, base, whole = [None, *words], 0.0, 0.0
        for at in range(1, len(path)):
            p = (grams[path[at],] + 1) / (total + kinds + 1)
            base += math.log10(p)
            for n in range(2, order + 1):
                history = tuple(path[max(at - n + 1, 0):at])
                if len(history) < n - 1 or grams[history] < min_history:
                    break
                p = (grams[(*history, path[at])] + prior * p) / (grams[history] + prior)
            whole += math.log10(p)
        out[i] = (len(words), sum(grams[w,] > 0 for w in words), total, base, whole)
    return out


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_those_of_plain_counts(frame, order):
    rng = random.Random(order)
    docs = [(i, " ".join(rng.choice(["a", "B", "b", "cc", "d", "é"]) for _ in range(rng.randrange(30)))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "never seen words"), (63, "a b " * 3000)]
    expected = plain(docs, lambda i: i % 3 != 2, order, 4, 2.5)
    got = score(frame(docs), F.col("doc_id") % 3 != 2, order, min_history=4, prior=2.5).collect()
    assert len(got) == len(docs)
    for r in got:
        assert tuple(r)[1:4] == expected[r.doc_id][:3]
        assert (r.base_score, r.score) == pytest.approx(expected[r.doc_id][3:])


def test_an_empty_table_has_no_scores(frame):
    assert score(frame([]), F.lit(True)).count() == 0


def test_histories_help_on_held_out_text(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    held = score(docs, F.col("doc_id") % 5 != 0, min_history=20).where("doc_id % 5 = 0")
    base, full = held.agg(F.sum("base_score"), F.sum("score")).first()
    assert full > base


def test_every_history_of_training_text_counts_by_default(frame):
    docs = [(i, f"rare{i % 7} words follow each other") for i in range(21)]
    expected = plain(docs, lambda i: i % 3 != 2, 3, 1, 100.0)
    for r in score(frame(docs), F.col("doc_id") % 3 != 2).collect():
        assert (r.base_score, r.score) == pytest.approx(expected[r.doc_id][3:])
        assert r.score > r.base_score
