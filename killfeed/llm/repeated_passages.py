"""Remove passages of many bytes that occur more than once in the corpus, by one doubling of named strings.

Every position has a name, a hash of the string that starts there, so positions
with equal strings share it. Spark counts the names, and only positions whose
name repeats go on to the full length, where the name is that of the pair
(name here, name half a length further on). Two thoughts keep this small:

* The first names, of half the length, are needed at few positions. Every
  string of the full length is represented by the half-length string within it
  that has the smallest hash, so equal strings are represented alike. About one
  position in a hundred is.
* A representative stands for a run of starts. Where the whole stretch of text
  that the run covers repeats, all its starts do, and only the starts near the
  edges of a repeat are named one by one.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from killfeed.llm.blocks import ASKED, count_keys, mix, pack, request, speaks_for, totals, unpack, with_answers
from killfeed.session import Scratch

#: Bytes that a passage must have to be removed where it repeats.
LENGTH = 400
#: Bytes of text in a block; a longer document has a block of its own.
BLOCK_BYTES = 2 << 20

_BASE = 0xD6E8FEB86659FD93
_LETTERS = mix(np.arange(256, dtype=np.uint64))
_BLOCK = "block string, docs binary, lengths binary, text binary, n_bytes long"


def _pack_texts(batches):
    """Blocks of whole documents, one after another, with the columns that go along."""
    task, made = TaskContext.get().partitionId(), 0
    docs, texts, size = [], [], 0

    def block():
        table = pa.Table.from_batches(docs).combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(table)
        return pa.RecordBatch.from_pydict({
            "block": [f"{task}-{made}"], "docs": [sink.getvalue().to_pybytes()],
            "lengths": [pack(np.fromiter(map(len, texts), np.int64, len(texts)))],
            "text": [pack(np.frombuffer(b"".join(texts), np.uint8))], "n_bytes": [size]})

    for batch in batches:
        column, own, begin = batch["text"].cast(pa.binary()), batch.select(["doc"]), 0
        for i, text in enumerate(column, 1):
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            if size >= BLOCK_BYTES or i == batch.num_rows:
                docs.append(own.slice(begin, i - begin))
                begin = i
            if size >= BLOCK_BYTES:
                yield block()
                made, docs, texts, size = made + 1, [], [], 0
    if texts:
        yield block()


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class Names:
    """Names of the substrings of a text, given as 64-bit letters: equal strings have equal names."""

    def __init__(self, letters: np.ndarray):
        room = 1 << max(len(letters), 1).bit_length()
        self.sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(letters * _powers(_BASE, room)[:len(letters)], dtype=np.uint64, out=self.sums[1:])
        self.back = _powers(pow(_BASE, -1, 1 << 64), room)

    def __call__(self, start, end) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.back[start]

    def all(self, length: int) -> np.ndarray:
        """Of the strings of that length at every position."""
        n = max(len(self.sums) - length, 0)
        return (self.sums[length:] - self.sums[:n]) * self.back[:n]


def runs(names: Names, lengths: np.ndarray, length: int):
    """The representatives' ranks, and the first and last start that each stands for."""
    half, n = length // 2, int(lengths.sum())
    if n < length:
        return np.empty(0, np.uint64), *(np.empty(0, np.int64),) * 3
    ranks = mix(names.all(half))
    place = np.uint64((1 << n.bit_length()) - 1)
    least, size, window = (ranks & ~place) | np.arange(len(ranks), dtype=np.uint64), 1, length - half + 1
    while 2 * size <= window:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < window:
        least = np.minimum(least[:size - window], least[window - size:])
    ends = np.cumsum(lengths)
    fits = lengths >= length
    step = np.zeros(n + 1, np.int8)
    step[(ends - lengths)[fits]] += 1
    step[(ends - length + 1)[fits]] -= 1
    starts = np.flatnonzero(np.cumsum(step[:len(least)], dtype=np.int8))
    chosen = (least[starts] & place).astype(np.int64)
    new = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    last = starts[np.append(new[1:], len(starts)) - 1] if len(new) else new
    # The smallest hashes lie close together; mixed again, they spread over all ranges of keys.
    return mix(ranks[chosen[new]]), chosen[new], starts[new], last


def _first_request(row: dict, names: Names, length: int):
    """Asks how often each representative occurs, and how often with all the text its run covers."""
    ranks, chosen, first, last = runs(names, unpack(row["lengths"], np.int64), length)
    stretch = mix(names(first, last + length), mix((chosen - first).astype(np.uint64), last - first))
    asked, place = request(row["block"], np.concatenate([ranks, stretch]))
    return asked, place, first, last


def _second_request(row: dict, names: Names, length: int):
    """Asks how often the strings at single starts occur, where the first answers leave it open.

    Also returns the runs whose starts all repeat.
    """
    _, place, first, last = _first_request(row, names, length)
    alone, whole = np.split(totals(row, 0)[place], 2)
    chosen = speaks_for(row, 0)[place[len(first):]]
    _, earliest = np.unique(place[len(first):], return_index=True)
    once = np.zeros(len(first), bool)
    once[earliest] = True
    # Of equal stretches one speaks for all, with their number.
    unclear = np.flatnonzero((alone > whole) & chosen & once)
    sizes = last[unclear] - first[unclear] + 1
    starts = np.repeat(first[unclear] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    half = length // 2
    pairs = mix(names(starts, starts + half), names(starts + half, starts + length))
    asked, place = request(row["block"], pairs, np.repeat(whole[unclear], sizes))
    return asked, place, starts, first[whole > 1], last[whole > 1]


def without_repeats(documents: DataFrame, length: int = LENGTH, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Every document without the bytes that lie in a string of ``length`` bytes occurring elsewhere too.

    Elsewhere is any other start, in the same document or another; strings do
    not reach over the end of a document, and are judged on the texts as given.
    Returns doc (a struct of ``columns``), n_bytes, n_removed, n_spans (removed
    stretches) and kept (binary: a cut may fall within a character). A null text counts as empty,
    repeated rows are each other's copies, and an empty table gives no rows.
    """
    scratch = Scratch(documents.sparkSession, "repeated-passages")
    read = documents.select(F.struct(*columns).alias("doc"), "text")
    # Answers come back to the blocks twice; dealt by block, the texts stay in place then.
    blocks = scratch.save_dealt(read.mapInArrow(_pack_texts, _BLOCK), "blocks", "block")
    n_bytes = blocks.agg(F.sum("n_bytes")).first()[0] or 0

    def ask(step):
        def each(batches):
            for batch in batches:
                for row in batch.to_pylist():
                    asked = step(row, Names(_LETTERS[unpack(row["text"], np.uint8)]), length)[0]
                    yield pa.RecordBatch.from_pylist([asked], schema=ASKED)
        return each

    halves = scratch.save(count_keys(blocks, ask(_first_request), 4 * n_bytes // length, 0), "halves")
    rows = with_answers(blocks, halves)
    fulls = scratch.save(count_keys(rows, ask(_second_request), n_bytes // 16, 1), "fulls")

    def cut(batches):
        for batch in batches:
            for row in batch.to_pylist():
                text, lengths = unpack(row["text"], np.uint8), unpack(row["lengths"], np.int64)
                _, place, starts, first, last = _second_request(row, Names(_LETTERS[text]), length)
                single = starts[totals(row, 1)[place] > 1]
                step = np.zeros(len(text) + 1, np.int32)
                for begin, end in ((single, single + length), (first, last + length)):
                    np.add.at(step, begin, 1)
                    np.add.at(step, end, -1)
                gone = np.cumsum(step[:-1]) > 0
                ends = np.cumsum(lengths)
                spans, removed, kept = [], [], []
                for a, b in zip((ends - lengths).tolist(), ends.tolist()):
                    own = gone[a:b]
                    removed.append(int(own.sum()))
                    spans.append(int(own[0]) + int((own[1:] & ~own[:-1]).sum()) if removed[-1] else 0)
                    kept.append((text[a:b][~own] if removed[-1] else text[a:b]).tobytes())
                docs = pa.ipc.open_stream(row["docs"]).read_all()["doc"].combine_chunks()
                yield pa.RecordBatch.from_pydict({"doc": docs, "n_bytes": lengths, "n_removed": removed,
                                                  "n_spans": spans, "kept": pa.array(kept, pa.binary())})

    schema = read.select("doc").schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    return with_answers(blocks, halves, fulls).mapInArrow(cut, schema)
