"""Removal of repeated windows of words against a search of every window."""

import random

import pytest

from killfeed.llm import repeated_windows
from killfeed.llm.repeated_windows import Automaton, without_repeated_windows


def plain(docs, window):
    seen, out = set(), {}
    for i, text in sorted(docs, key=lambda d: d[0]):
        words = (text or "").split()
        gone = [False] * len(words)
        for s in range(len(words) - window + 1):
            key = tuple(words[s:s + window])
            if key in seen:
                gone[s:s + window] = [True] * window
            seen.add(key)
        out[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    return out


@pytest.mark.parametrize("window", [2, 5, 20])
@pytest.mark.parametrize("small", [False, True])
def test_equals_a_search_of_every_window(frame, window, small, monkeypatch):
    if small:
        for name, value in (("BLOCK_BYTES", 900), ("SHARD_PASSAGES", 50), ("AUTOMATON_WORDS", 30), ("FREQUENT", 5)):
            monkeypatch.setattr(repeated_windows, name, value)
    rng = random.Random(window)
    some = lambda n: " ".join(rng.choice("abcdefgé") for _ in range(n))
    shared = [some(40) for _ in range(5)]
    docs = []
    for i in range(150):
        passage = rng.choice(shared).split()
        a, b = sorted(rng.sample(range(len(passage)), 2))
        docs.append((i, " ".join([some(rng.randrange(12)), *passage[a:b], some(rng.randrange(12))])))
    docs += [(200, None), (201, ""), (202, docs[5][1]), (203, docs[5][1]), (204, "xy " * 90), (205, "z\n" * 70), (-3, docs[7][1])]
    got = {r.doc_id: tuple(r)[1:] for r in without_repeated_windows(frame(rng.sample(docs, len(docs))), window).collect()}
    assert got == plain(docs, window)


def test_one_of_the_rows_that_share_an_id_keeps_its_text(frame):
    text = " ".join(f"word{i}" for i in range(30))
    got = [tuple(r) for r in without_repeated_windows(frame([(1, text)] * 3 + [(None, text)])).collect()]
    assert sorted(got, key=repr) == sorted([(1, 30, 0, text), (1, 30, 30, ""), (1, 30, 30, ""), (None, 30, 30, "")], key=repr)


def test_empty_table(frame):
    assert without_repeated_windows(frame([])).count() == 0


def test_automaton_knows_every_string_added():
    rng = random.Random(1)
    added, automaton = [], Automaton()
    for _ in range(60):
        text = [rng.randrange(3) for _ in range(rng.randrange(1, 12))]
        strings = {tuple(x[i:j]) for x in added for i in range(len(x)) for j in range(i + 1, len(x) + 1)}
        expected = [max([0, *(n for n in range(1, e + 1) if tuple(text[e - n:e]) in strings)]) for e in range(1, len(text) + 1)]
        assert automaton.matches(text) == expected
        automaton.add(text)
        added.append(text)
