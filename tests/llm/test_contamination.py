"""Benchmark phrases found by the index against a search at every word."""

import random
import re

import pytest

from killfeed.llm import contamination as c


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, window):
    out = {}
    for doc, text in docs:
        own, hit, named = words(text), set(), set()
        for item, phrase in items:
            phrase = words(phrase)
            for part in {tuple(phrase[i:i + window]) for i in range(max(len(phrase) - window, 0) + 1)} - {()}:
                for at in range(len(own) - len(part) + 1):
                    if tuple(own[at:at + len(part)]) == part:
                        hit |= set(range(at, at + len(part)))
                        named.add(str(item))
        out[doc] = (len(own), len(hit), sorted(named))
    return out


@pytest.mark.parametrize("window", [1, 3, 4])
@pytest.mark.parametrize("shard,part", [(500, 60), (1 << 20, 1 << 20)])
def test_equals_a_search_at_every_word(frame, spark, monkeypatch, window, shard, part):
    monkeypatch.setattr(c, "SHARD_BYTES", shard)
    monkeypatch.setattr(c, "PART_BYTES", part)
    rng = random.Random(window)
    some = lambda n: " ".join(rng.choice(["a", "B.", "c,", "é", "D-e", "ff"]) for _ in range(n))
    docs = [(i, some(rng.randrange(25))) for i in range(50)] + [(50, None), (51, "..."), (52, "a " * 400), (53, "zz zz")]
    items = [(i, some(rng.randrange(2, 9))) for i in range(12)] + [(20, "a"), (21, ""), (22, None), (23, "zz other")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in c.contamination(frame(docs), bench, window).collect()}
    assert got == plain(docs, items, window)


def test_hit_words_are_cut_from_the_text(frame, spark):
    bench = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    docs = [(1, "Start; ONE, two, three two three. End"), (2, "one two"), (3, None)]
    got = {r.doc_id: r.clean_text for r in c.contamination(frame(docs), bench, 3, with_text=True).collect()}
    assert got == {1: "Start;  two three. End", 2: "one two", 3: None}


def test_empty_tables(frame, spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert c.contamination(frame([]), none).count() == 0
    assert [r.n_hit for r in c.contamination(frame([(1, "a b")]), none).collect()] == [0]
