"""Ranked search against scores computed query by query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from killfeed.llm import ranked_search as r

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain(docs, items, top):
    own = [(i, terms(t)) for i, t in docs]
    n_docs, n_terms = sum(bool(t) for _, t in own), sum(len(t) for _, t in own)
    held = Counter(t for _, words in own for t in set(words))
    out = []
    for item, text in dict.fromkeys(items):
        found = []
        for doc, words in own:
            count, m = Counter(words), 75 + 25 * len(words) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 12 * m))
                        for t in terms(text) if t in count)
            found += [(-score, doc)] * (score > 0)
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:top], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("part,cells", [(1 << 20, 4 << 20), (200, 300)])
def test_equals_scores_of_single_queries(frame, spark, monkeypatch, part, cells):
    monkeypatch.setattr(r, "PART_BYTES", part)
    monkeypatch.setattr(r, "CELLS", cells)
    rng = random.Random(part)
    words = ["a", "B", "é", "d4", "Ee", "f", "g", "h", "i"]
    some = lambda n: ". ".join(rng.choices(words, range(9, 0, -1), k=n))
    docs = [(i, some(rng.randrange(40))) for i in range(90)] + [(90, None), (91, ""), (92, "--"), (93, "a " * 500)]
    docs += [(94 + i, docs[3][1]) for i in range(9)]
    items = [(f"q{i}", some(rng.randrange(1, 15))) for i in range(20)] + [("q3", "other a"), (None, "a a a f"), ("none", "zzz"), ("empty", "")]
    bench = spark.createDataFrame(items + items[:3] + [("null", None)], "item_id string, text string")
    got = sorted((tuple(x) for x in r.search(frame(docs), bench, 7).collect()), key=repr)
    assert got == plain(docs, items, 7)


def test_queries_share_sums():
    queries = r.SharedQueries(["a b c d e x", "a b c d e y", "e d c b a", "q", ""])
    assert sum(map(len, queries.sums)) + sum(len(left) for left, _ in queries.steps) < 18
    values = np.arange(len(queries.numbers), dtype=np.int64)[:, None] ** 2
    own = lambda text: sum(queries.numbers[t.encode()] ** 2 for t in text.split())
    assert queries.scores(values)[:, 0].tolist() == [own(t) for t in ("a b c d e x", "a b c d e y", "e d c b a", "q", "")]


def test_empty_tables(frame, spark):
    bench = spark.createDataFrame([("q", "a")], "item_id string, text string")
    for docs, items in (([], bench), ([(1, "a")], bench.limit(0)), ([(1, None)], bench)):
        found = r.search(frame(docs), items)
        assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.count() == 0
