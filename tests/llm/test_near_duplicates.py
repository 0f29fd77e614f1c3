"""Fingerprints and links against plain loops over all pairs."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from killfeed.llm import near_duplicates as nd
from killfeed.llm.components import components
from killfeed.session import Scratch


def plain_print(text, k=4):
    words = [w for w in text.split(" ") if w]
    runs = [" ".join(words[i:i + k]) for i in range(max(len(words) - k + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(n, linked):
    root = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_documents_are_linked_as_by_all_pairs(frame):
    rng = random.Random(3)
    texts = []
    for i in range(150):
        words = [rng.choice("abcdefgh") * rng.randrange(1, 4) for _ in range(rng.randrange(60, 200))]
        texts.append(" ".join(words))
        for _ in range(i % 4):
            words = list(words)
            words[rng.randrange(len(words))] = "new"
            texts.append(" ".join(words))
    texts += ["", "one two", "one two", texts[0]]
    prints = [plain_print(t) for t in texts]
    root = roots(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    got = {r.doc_id: r for r in nd.near_duplicates(frame(list(enumerate(texts)))).collect()}
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == root
    assert any(r != i for i, r in enumerate(root))


@pytest.mark.parametrize("spread", [6, 14, 64])
def test_links_lose_nothing_in_sparse_or_crowded_buckets(spark, spread):
    rng = np.random.default_rng(spread)
    flips = (rng.random((700, spread)) < 0.2) @ (np.uint64(1) << np.arange(spread, dtype=np.uint64))
    values = np.unique(flips.astype(np.uint64) ^ np.uint64(0xF0F0_1234_5678_9ABC))
    prints = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    found = nd.links(prints).collect()
    at = {int(v): i for i, v in enumerate(values.view(np.int64))}
    pairs = {tuple(sorted((at[r.a], at[r.b]))) for r in found}
    near = np.bitwise_count(values[:, None] ^ values) <= 4
    assert all(near[i, j] for i, j in pairs)

    def merged(linked):
        root = np.arange(len(values))
        for i, j in linked:
            root[root == max(root[i], root[j])] = min(root[i], root[j])
        return root.tolist()

    assert merged(pairs) == merged(zip(*np.nonzero(near)))


def test_thresholds_add_up_under_the_chosen_masks():
    cost, units = nd._thresholds([[0, 5, 9], [0, 1, 100], [0, 2, 3]], 4)
    assert (cost, units) == (9, [1, 1, 2]) and sum(units) == 4


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    df = spark.createDataFrame(edges, "a long, b long").select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"))
    found = {r.node: r.root for r in components(df, Scratch(spark, "test")).collect()}
    names = {r.h: r.id for r in spark.range(202).select("id", F.xxhash64("id").alias("h")).collect()}
    groups = {}
    for node, root in found.items():
        groups.setdefault(root, set()).add(names[node])
    assert sorted(map(sorted, groups.values())) == [list(range(41)), list(range(100, 140)), [200, 201]]


def test_nulls_and_empty_table(frame):
    got = nd.near_duplicates(frame([(5, None), (3, ""), (9, " ")])).collect()
    assert {(r.fingerprint, r.component_id) for r in got} == {("0" * 16, 3)}
    assert nd.near_duplicates(frame([])).count() == 0
