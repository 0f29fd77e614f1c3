import random
from collections import defaultdict

import pytest

from killfeed.llm import mixing


def fair(sizes, weights, budget, repeats):
    """Shares by repeated dealing: sources that reach their limit drop out and the rest is dealt again."""
    left, got, open_ = budget * sum(sizes.values()), dict.fromkeys(sizes, 0.0), set(sizes)
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total >= repeats * sizes[s]}
        if not full:
            return got | {s: left * weights[s] / total for s in open_}
        got |= {s: repeats * sizes[s] for s in full}
        left -= sum(repeats * sizes[s] for s in full)
        open_ -= full
    return got


@pytest.mark.parametrize("ranges", [7, 100_000])
def test_sources_come_near_their_targets(spark, monkeypatch, ranges):
    monkeypatch.setattr(mixing, "RANGE_ROWS", ranges)
    rng = random.Random(2)
    rows = [(i, rng.choice(["hot"] * 9 + ["b", "c", "d", "é", None]), rng.randrange(40)) for i in range(3000)]
    rows += [(5000, "tiny", 3), (5001, "none", 0), (5002, "none", None), (5000, "tiny", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int")
    weights = {r.source: r.weight for r in mixing.repeating_weights(docs).collect()}
    assert [weights[s] for s in ("b", "c", "d", "hot", "none", "tiny", "é", None)] == [5, 2, 1, 5, 2, 1, 5, 2]
    got = mixing.mix(docs, mixing.repeating_weights(docs)).collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        assert r.taken in (0, r.size, 2 * r.size)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    expected = fair(sizes, weights, 1.5, 2)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
        assert abs(taken[r.source] - r.target) <= 80
    again = mixing.mix(docs.repartition(5), mixing.repeating_weights(docs)).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, again))


def test_documents_taken_are_those_of_the_mix(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["hot"] * 9 + ["b", "c", None]), " word" * rng.randrange(30), i) for i in range(2000)]
    rows += [(3000, "b", None, 0), (3001, "b", " \t", 0), (None, "b", "x", 0), (3002, "b", "é", 0), (3002, "b", "é", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, last long")
    mixed = mixing.mix(sized := docs.selectExpr("doc_id", "source", f"{mixing.WORDS} AS size"), mixing.repeating_weights(sized))
    expected = {r.doc_id: r.taken // r.size for r in mixed.where("taken > 0 and doc_id is not null").collect()}
    got = mixing.take(docs, mixed).collect()
    assert {r.doc_id: r.copies for r in got} == expected and set(expected.values()) == {1, 2}
    assert all((r.doc_id, r.source, r.text, r.last) in rows for r in got)


def test_empty_and_wordless_tables(spark):
    for rows in ([], [(1, "a", 0), (2, None, None)]):
        docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
        assert [r.taken for r in mixing.mix(docs, mixing.repeating_weights(docs)).collect()] == [0] * len(rows)
