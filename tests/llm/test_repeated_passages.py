"""Removal of repeated byte strings against a search of every start."""

import random
from collections import Counter

import pytest

from killfeed.llm import repeated_passages
from killfeed.llm.repeated_passages import without_repeats


def plain(docs, length):
    texts = {i: (t or "").encode() for i, t in docs}
    found = Counter(t[s:s + length] for t in texts.values() for s in range(len(t) - length + 1))
    out = {}
    for i, t in texts.items():
        gone = [False] * len(t)
        for s in range(len(t) - length + 1):
            if found[t[s:s + length]] > 1:
                gone[s:s + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g))
    return out


@pytest.mark.parametrize("length", [8, 13, 40])
@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_equals_a_search_of_every_start(frame, length, block_bytes, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", block_bytes)
    rng = random.Random(length)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 9)))
    shared = [" ".join(word() for _ in range(12)) for _ in range(6)]
    docs = []
    for i in range(120):
        parts = [" ".join(word() for _ in range(rng.randrange(1, 10))) for _ in range(3)]
        if i % 3:
            passage = rng.choice(shared)
            a, b = sorted(rng.sample(range(len(passage)), 2))
            parts.insert(rng.randrange(3), passage[a:b])
        docs.append((i, " ".join(parts)))
    docs += [(200, None), (201, ""), (202, docs[5][1]), (203, docs[5][1]), (204, "xy" * 90), (205, "z" * 100), (206, docs[7][1][3:])]
    expected = plain(docs, length)
    assert {r.doc.doc_id: tuple(r)[1:4] + (bytes(r.kept),) for r in without_repeats(frame(docs), length).collect()} == expected


def test_empty_table(frame):
    assert without_repeats(frame([])).count() == 0


def test_texts_shorter_than_a_passage_stay(frame):
    assert [r.n_removed for r in without_repeats(frame([(1, "same"), (2, "same")])).collect()] == [0, 0]
