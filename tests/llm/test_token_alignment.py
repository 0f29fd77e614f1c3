"""Token alignment against plain tokenizers and a search for all common ends."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from killfeed.llm import token_alignment as t

TEXTS = [None, "", " ", "one", "Two words", "a  b   c ", "\n\n x\t\t y  ", "<|endoftext|> <s> </s> <unk>", "é ü 😀😀 日本語テキスト", "x▁y",
         "  lead", "\x00\x01 z", "naïve café naïve café", "a" * 300, "Two words", "don't 12345 -- ===", "word " * 40 + "zürich"]


def plain(docs):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, t.BYTE_LEVEL))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, t.PIECES))
    letters = {c: b for b, c in zip([*range(33, 127), *range(161, 173), *range(174, 256)], map(chr, [*range(33, 127), *range(161, 173), *range(174, 256)]))}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in letters.values())}
    own = []
    for _, text in docs:
        groups = []
        if text:
            a = first.encode(" " + text, add_special_tokens=False).ids
            b = second.encode(text)
            a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
            b_bytes = [bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
            if b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
                a_ends, b_ends = np.cumsum([len(x) for x in a_bytes]).tolist(), np.cumsum([len(x) for x in b_bytes]).tolist()
                i = j = 0
                for end in sorted({*a_ends} & {*b_ends}):
                    k, m = a_ends.index(end) + 1, b_ends.index(end) + 1
                    groups.append((a[i:k], b[j:m]))
                    i, j = k, m
        own.append(groups)
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in own]
    held = Counter(link for x in links for link in x)
    most = {}
    for (x, _), n in held.items():
        most[x] = max(most.get(x, 0), n)
    out = []
    for (doc, _), groups, count in zip(docs, own, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        out.append((doc, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), count.total(),
                    sum(n for link, n in count.items() if held[link] == most[link[0]]), sum(n * held[link] for link, n in count.items()),
                    hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_equals_a_search_for_all_common_ends(frame, monkeypatch, small):
    if small:
        for name, value in (("CHUNK_BYTES", 100), ("CHUNKS", 2), ("LARGE", 3), ("KNOWN_WORDS", 5), ("KEYS_PER_TASK", 20)):
            monkeypatch.setattr(t, name, value)
    docs = list(enumerate(TEXTS))
    assert sorted(tuple(r) for r in t.aligned(frame(docs)).collect()) == plain(docs)


def test_documents_of_the_tables(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    expected = plain([(r.doc_id, r.text) for r in docs.collect()])
    assert sorted(tuple(r) for r in t.aligned(docs).collect()) == expected


def test_empty_table(frame):
    assert t.aligned(frame([])).count() == 0


def test_groups_without_a_common_end_stay_whole():
    a, b = np.array([1, 4, 6, 9, 12]), np.array([2, 3, 6, 8, 10, 12])
    assert t.groups(a, b, np.array([5]), np.array([6])).tolist() == [[0, 3, 0, 3], [3, 5, 3, 6]]
