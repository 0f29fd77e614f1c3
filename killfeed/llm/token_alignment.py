"""Align the tokens that two tokenizers make of the same text, and find the partners they meet most.

Both tokenizers cut a text into stretches of bytes. Where a token of each ends at
the same byte, the text can be cut for both. Such cuts are found by divide and
conquer: every stretch of text looks for a common end near its middle by bisecting
the other tokenizer's ends, and both halves go on alone. A stretch without a
common end inside is a group: its tokens correspond to each other only as a whole.
All stretches of many documents take each step together, as arrays.

Tokens of one group are linked. Over the corpus, the number of documents that
hold a link tells how well it is founded. Documents travel in blocks, and a block
asks once for each distinct link it holds.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import re
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from killfeed.llm.blocks import ANSWERED, KEYS_PER_TASK, mix, pack, speaks_for, totals, unpack, with_answers
from killfeed.session import Scratch

#: Files of the two tokenizers within a folder of vocabularies.
BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Bytes of text that are tokenized and aligned at once; a longer text alone.
CHUNK_BYTES = 1 << 20
#: Chunks of text in a block.
CHUNKS = 8
#: Links within a group from which equal ones are added up before they are written out.
LARGE = 4096

#: Words of which the second tokenizer's tokens are remembered.
KNOWN_WORDS = 1 << 18
#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WORD = re.compile(" +[^ ]*")
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_BLOCK = ("block string, doc_ids array<bigint>, " + ", ".join(f"{c} array<bigint>" for c in _COUNTS) +
          ", groups array<string>, sizes binary, places binary, times binary, links binary, n_distinct long")
_RESULT = "doc_id long, " + ", ".join(f"{c} long" for c in _COUNTS) + ", n_best long, count_sum long, groups_sha256 string"


class Tokenizers:
    """Both tokenizers, with the bytes of all their tokens."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        # Byte-level vocabularies write bytes as printable characters: themselves, or else the next free one from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        spelt = lambda name: bytes(byte_of[c] for c in name)
        model = json.loads(byte_level)["model"]
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        by_rank = list(dict.fromkeys([*byte_of, *merged]))
        self.first = Encoding("byte-level", pat_str=SPLIT, special_tokens={}, mergeable_ranks={spelt(x): i for i, x in enumerate(by_rank)})
        self.first_ids = np.array([model["vocab"][x] for x in by_rank], np.int64)
        names = {model["vocab"][x]: spelt(x) for x in by_rank}
        self.first_bytes = pa.array([names.get(i, b"") for i in range(max(names) + 1)], pa.large_binary())

        self.second = SentencePieceProcessor(model_proto=pieces)
        ids = range(self.second.get_piece_size())
        spelt = [self.second.id_to_piece(i).replace("\u2581", " ") for i in ids]
        self.second_bytes = pa.array([bytes([int(x[3:-1], 16)]) if self.second.is_byte(i) else x.encode() for i, x in zip(ids, spelt)],
                                     pa.large_binary())
        # Where no piece has a space after another character, words can be told apart before they are encoded.
        self.by_word = not any(" " in x.lstrip(" ") for x in spelt)
        self._forget()

        size = max(len(self.first_bytes), len(self.second_bytes))
        if size > 1 << 16:
            raise ValueError("links hold token ids of 16 bits; a vocabulary is larger")
        #: Decimal ids, each followed by one of the three separators.
        self.written = pa.array([f"{i}{s}" for s in ",|;" for i in range(size)], pa.large_string())
        self.size = size

    def encode_first(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts, each with a leading space, one after another, and where each text ends."""
        found = [self.first.encode_to_numpy(" " + t, disallowed_special=()) for t in texts]
        return self.first_ids[np.concatenate([np.empty(0, np.uint32), *found])], np.cumsum([len(x) for x in found], dtype=np.int64)

    def encode_second(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`encode_first`. Each word is encoded once, with the spaces before it."""
        if len(self.words) > KNOWN_WORDS:
            self._forget()
        words, number = self.words, self.words.setdefault
        parts = [_WORD.findall(" " + t) if self.by_word else [" " + t] for t in texts]
        known = len(words)
        which = np.fromiter((number(w, len(words)) for own in parts for w in own), np.int64, sum(map(len, parts)))
        new = self.second.encode([w[1:] for w in islice(words, known, None)], num_threads=1)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(new), np.int32, sum(map(len, new))))
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(x) for x in new], dtype=np.int64))
        sizes = self.ends[which + 1] - self.ends[which]
        ends = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(self.ends[which] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids.astype(np.int64), ends[np.cumsum([len(own) for own in parts], dtype=np.int64)]

    def _forget(self) -> None:
        # A space at the end of a text is a word that can't be encoded alone: the encoder adds one itself.
        self.words = {" ": 0}
        self.ids, self.ends = np.array([self.second.piece_to_id("\u2581")], np.int32), np.array([0, 1], np.int64)


def _joined(pieces: pa.Array, ids: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Where every token ends, and the bytes of all of them together."""
    if not len(ids):
        return np.empty(0, np.int64), b""
    _, ends, data = pieces.take(pa.array(ids, pa.int64())).buffers()
    return np.frombuffer(ends, np.int64)[1:len(ids) + 1], data.to_pybytes()


def groups(a_ends: np.ndarray, b_ends: np.ndarray, a_docs: np.ndarray, b_docs: np.ndarray) -> np.ndarray:
    """The smallest stretches that both tokenizers cut out, as rows (first and end of a's tokens, then of b's).

    ``a_docs`` and ``b_docs`` are the numbers of tokens at which documents end;
    both tokenizers' ends agree there.
    """
    open_ = np.stack([a_docs - np.diff(a_docs, prepend=0), a_docs, b_docs - np.diff(b_docs, prepend=0), b_docs], 1)
    open_, leaves = open_[open_[:, 0] < open_[:, 1]], []
    while len(open_):
        halves, step = [], 0
        while len(open_):
            a0, a1, b0, b1 = open_.T
            reach = a1 - a0 - 2  # inner ends, less one
            # Ends are tried from the middle outwards, once on each side.
            inside = (step <= reach) & (b1 - b0 > 1)
            leaves.append(open_[~inside])
            open_ = open_[inside]
            if not len(open_):
                break
            a0, a1, b0, b1 = open_.T
            reach = a1 - a0 - 2
            tried = a0 + reach // 2 + ((step + 1) // 2 if step % 2 else -(step // 2))
            at = np.searchsorted(b_ends, a_ends[tried])
            common = b_ends[at] == a_ends[tried]
            a0, a1, b0, b1 = open_[common].T
            tried, at = tried[common] + 1, at[common] + 1
            halves += [np.stack([a0, tried, b0, at], 1), np.stack([tried, a1, at, b1], 1)]
            open_, step = open_[~common], step + 1
        open_ = np.concatenate(halves) if halves else open_
    found = np.concatenate(leaves) if leaves else np.empty((0, 4), np.int64)
    return found[np.argsort(found[:, 0])]


def _links(a: np.ndarray, b: np.ndarray, found: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct links of each document: the document, the link as one number, and how often it has it."""
    a0, a1, b0, b1 = found.T
    sizes = (a1 - a0) * (b1 - b0)
    single, several = np.flatnonzero(sizes == 1), np.flatnonzero((sizes > 1) & (sizes < LARGE))
    own, wide = sizes[several], (b1 - b0)[several]
    inner = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
    down, across = np.divmod(inner, np.repeat(wide, own))
    rows = np.concatenate([doc[single] << 32 | a[a0[single]] << 16 | b[b0[single]],
                           np.repeat(doc[several], own) << 32 | a[np.repeat(a0[several], own) + down] << 16 | b[np.repeat(b0[several], own) + across]])
    rows.sort()
    new = np.flatnonzero(np.diff(rows, prepend=-1))
    rows, times = rows[new], np.diff(new, append=len(rows))
    if len(large := np.flatnonzero(sizes >= LARGE)):  # equal links are added up before they are written out
        more = [(rows, times)]
        for g in large.tolist():
            (x, m), (y, n) = np.unique(a[a0[g]:a1[g]], return_counts=True), np.unique(b[b0[g]:b1[g]], return_counts=True)
            more.append(((doc[g] << 32 | x[:, None] << 16 | y).ravel(), np.outer(m, n).ravel()))
        rows, place = np.unique(np.concatenate([r for r, _ in more]), return_inverse=True)
        times = np.zeros(len(rows), np.int64)
        np.add.at(times, place, np.concatenate([t for _, t in more]))
    return rows >> 32, rows & 0xFFFFFFFF, times


def align(texts: list[str | None], tokenizers: Tokenizers) -> tuple[dict, np.ndarray, np.ndarray, np.ndarray]:
    """Counts and written groups of each text, and its distinct links: the text, the link and how often it has it."""
    full = [i for i, t in enumerate(texts) if t]
    (a, a_docs), (b, b_docs) = tokenizers.encode_first([texts[i] for i in full]), tokenizers.encode_second([texts[i] for i in full])
    (a_ends, a_text), (b_ends, b_text) = _joined(tokenizers.first_bytes, a), _joined(tokenizers.second_bytes, b)
    right = np.zeros(len(full), bool)
    a_at = b_at = 0
    for k, i in enumerate(full):
        a_to, b_to = (int(ends[docs[k] - 1]) if docs[k] else 0 for ends, docs in ((a_ends, a_docs), (b_ends, b_docs)))
        text = b" " + texts[i].encode()
        right[k] = a_text[a_at:a_to] == text and b_text[b_at:b_to] == text
        a_at, b_at = a_to, b_to
    if not right.all():  # such texts have no tokens
        keep_a, keep_b = (np.repeat(right, np.diff(docs, prepend=0)) for docs in (a_docs, b_docs))
        a, b = a[keep_a], b[keep_b]
        a_docs, b_docs = (np.cumsum(np.diff(docs, prepend=0) * right) for docs in (a_docs, b_docs))
        a_ends, b_ends = _joined(tokenizers.first_bytes, a)[0], _joined(tokenizers.second_bytes, b)[0]

    found = groups(a_ends, b_ends, a_docs, b_docs)
    a0, a1, b0, b1 = found.T
    doc = np.searchsorted(a_docs, a0, "right")
    order = np.empty(len(a) + len(b), np.int64)
    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[a1 - 1], last_b[b1 - 1] = 1, 2
    order[np.arange(len(a)) + np.repeat(b0, a1 - a0)] = a + last_a * tokenizers.size
    order[np.arange(len(b)) + np.repeat(a1, b1 - b0)] = b + last_b * tokenizers.size
    ends, text = _joined(tokenizers.written, order)
    n, out = len(texts), {}
    place = np.array(full, np.int64)
    for name, values in (("n_a", np.diff(a_docs, prepend=0)), ("n_b", np.diff(b_docs, prepend=0)), ("n_groups", np.bincount(doc, minlength=len(full))),
                         ("n_links", np.bincount(doc, (a1 - a0) * (b1 - b0), len(full)))):
        out[name] = np.zeros(n, np.int64)
        out[name][place] = values.astype(np.int64)
    out["groups"], begin = [""] * n, 0
    for k, i in enumerate(full):
        if right[k] and a_docs[k] + b_docs[k]:
            end = int(ends[a_docs[k] + b_docs[k] - 1])
            out["groups"][i] = hashlib.sha256(text[begin:end - 1]).hexdigest()
            begin = end
    of, links, times = _links(a, b, found, doc)
    return out, place[of], links, times


def _encoder(files):
    """Blocks of aligned documents: their counts, and their links as places among the block's distinct ones."""

    def encode(batches):
        tokenizers, task = Tokenizers(*files.value), TaskContext.get().partitionId()
        ids, texts, size, chunks, made = [], [], 0, [], 0

        def block():
            every = np.concatenate([c[3] for c in chunks])
            links = np.unique(every)
            place = np.searchsorted(links, every)
            sizes = [np.bincount(c[2], minlength=len(c[0])) for c in chunks]
            return pa.RecordBatch.from_pydict({
                "block": [f"{task}-{made}"], "doc_ids": pa.array([[i for c in chunks for i in c[0]]], pa.list_(pa.int64())),
                **{k: pa.array([np.concatenate([c[1][k] for c in chunks])], pa.list_(pa.int64())) for k in _COUNTS},
                "groups": [[g for c in chunks for g in c[1]["groups"]]], "sizes": [pack(np.concatenate(sizes).astype(np.int64))],
                "places": [pack(place.astype(np.uint32))], "times": [pack(np.concatenate([c[4] for c in chunks]))],
                "links": [pack(np.diff(links, prepend=0))], "n_distinct": [len(links)]})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc_id)
                texts.append(text.as_py())
                size += len(texts[-1] or "") + 64
                if size >= CHUNK_BYTES:
                    chunks.append((ids, *align(texts, tokenizers)))
                    ids, texts, size = [], [], 0
                if len(chunks) == CHUNKS:
                    yield block()
                    chunks, made = [], made + 1
        if ids:
            chunks.append((ids, *align(texts, tokenizers)))
        if chunks:
            yield block()

    return encode


def _ask(parts: int):
    """Sends each block's links, with the number of its documents that hold them, to the tasks that count them."""

    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                links = np.cumsum(unpack(row["links"], np.int64))
                held = np.bincount(unpack(row["places"], np.uint32), minlength=len(links))
                part = _part(links, parts)
                for own in np.unique(part).tolist():
                    at = part == own
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([own], pa.int32()), "block": [row["block"]],
                        "links": [pack(np.diff(links[at], prepend=0))], "held": [pack(held[at])]})

    return ask


def _part(links: np.ndarray, parts: int) -> np.ndarray:
    """All links of one first token have the same part."""
    return (mix((links >> 16).astype(np.uint64)) % np.uint64(parts)).astype(np.int64)


def _count(rows: pa.Table) -> pa.Table:
    """In how many documents each link is, and as the lowest bit whether no other link of its first token is in more."""
    links = [np.cumsum(unpack(x, np.int64)) for x in rows["links"].to_pylist()]
    distinct, place = np.unique(np.concatenate(links), return_inverse=True)
    sums = np.zeros(len(distinct), np.int64)
    np.add.at(sums, place, np.concatenate([unpack(x, np.int64) for x in rows["held"].to_pylist()]))
    new = np.flatnonzero(np.append(True, np.diff(distinct >> 16) != 0))
    best = sums == np.repeat(np.maximum.reduceat(sums, new), np.diff(np.append(new, len(sums))))
    answers = np.split((2 * sums + best)[place], np.cumsum([len(x) for x in links])[:-1])
    n = len(answers)
    return pa.table({"block": rows["block"], "level": pa.array([0] * n, pa.int32()), "part": rows["part"],
                     "totals": pa.array([pack(x) for x in answers], pa.binary()), "distinct": pa.array([0] * n, pa.int64())})


def _finisher(parts: int):
    def finish(batches):
        for batch in batches:
            for row in batch.to_pylist():
                sizes, place, times = unpack(row["sizes"], np.int64), unpack(row["places"], np.uint32), unpack(row["times"], np.int64)
                links = np.cumsum(unpack(row["links"], np.int64))
                # Answers come part by part, and within a part in the order of the links.
                in_order = np.argsort(_part(links, parts), kind="stable")
                documents, best = np.zeros(len(links), np.int64), np.zeros(len(links), bool)
                documents[in_order], best[in_order] = totals(row), speaks_for(row)
                doc = np.repeat(np.arange(len(sizes)), sizes)
                sums = [np.zeros(len(sizes), np.int64) for _ in range(2)]
                for out, values in zip(sums, (best, documents)):
                    np.add.at(out, doc, times * values[place])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), **{c: pa.array(row[c], pa.int64()) for c in _COUNTS},
                    "n_best": sums[0], "count_sum": sums[1], "groups_sha256": pa.array(row["groups"], pa.string())})

    return finish


def aligned(documents: DataFrame, folder: str | None = None, byte_level: str = BYTE_LEVEL, pieces: str = PIECES) -> DataFrame:
    """How the tokens of a byte-level tokenizer (a) and of a piece tokenizer (b) correspond in every whole text.

    ``folder`` holds the vocabulary files and defaults to the environment's
    TOKENIZER_DIR. Texts are read with a leading space. Returns doc_id, the
    numbers of tokens of each (n_a, n_b), of groups and of links between tokens
    (n_links), n_best (links that no other of their a token exceeds in documents),
    count_sum (the documents of each link, added up) and groups_sha256, the hash
    of the groups written as ids (``a1,a2|b1;a3|b2``). Texts that are null or
    empty, or that a tokenizer's tokens don't spell out exactly, have no tokens:
    zeros and an empty string. Repeated rows count each; an empty table gives no rows.
    """
    spark = documents.sparkSession
    folder = folder or os.environ["TOKENIZER_DIR"]
    contents = []
    for name in (byte_level, pieces):
        with open(os.path.join(folder, name), "rb") as file:
            contents.append(file.read())
    files, scratch = spark.sparkContext.broadcast(contents), Scratch(spark, "token-alignment")
    blocks = scratch.save(documents.select("doc_id", "text").mapInArrow(_encoder(files), _BLOCK), "blocks")
    asked = blocks.agg(F.sum("n_distinct")).first()[0] or 0
    parts = max(1, math.ceil(asked / KEYS_PER_TASK))
    held = blocks.select("block", "links", "places").mapInArrow(_ask(parts), "part int, block string, links binary, held binary")
    return with_answers(blocks, held.groupBy("part").applyInArrow(_count, ANSWERED)).mapInArrow(_finisher(parts), _RESULT)
