"""Find and cut passages of benchmark items in training documents, with an FM-index of each shard of text.

A shard is a few megabytes of documents. Only stretches of words that all occur
in the benchmark can hold a benchmark phrase, so only these enter its index.
Backward search narrows a range of the sorted suffixes by one word at a time,
for all phrases together; ranks come from a wavelet matrix. Sampled suffix
positions tell where the matches lie, and overlapping matches merge into spans.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from killfeed.session import Scratch

#: Consecutive words that make a phrase; an item with fewer is one phrase.
WINDOW = 10
#: Bytes of documents in a shard.
SHARD_BYTES = 16 << 20
#: Bytes of benchmark text that tasks hold at once, as phrases of about 75 times that; a larger benchmark is searched part by part.
PART_BYTES = 2 << 20
#: Every so many positions of the text, the index keeps where the suffix lies.
SAMPLE = 8

# Words are runs of ASCII letters (A-Z count as a-z), digits and all characters beyond ASCII.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORDS).split()


class Phrases:
    """The phrases of benchmark items, as numbers of words."""

    def __init__(self, items: list[tuple], window: int):
        self.numbers: dict[bytes, int] = {}
        owners = defaultdict(set)
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for i in range(max(len(words) - window, 0) + 1 if words else 0):
                owners[tuple(words[i:i + window])].add(item)
        self.owners = list(owners.values())
        lengths = np.fromiter(map(len, owners), np.int64, len(owners))
        self.shortest = int(lengths.min(initial=window))
        self.by_length = [(int(n), np.flatnonzero(lengths == n), np.array([p for p in owners if len(p) == n], np.int64))
                          for n in np.unique(lengths)]


class Index:
    """An FM-index of numbers, in which 0 separates stretches; phrases do not reach over a 0."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        gaps = text == 0
        # Each separator is a letter of its own, so comparing two suffixes ends with their stretch.
        rank = np.where(gaps, np.cumsum(gaps), gaps.sum() + text).astype(np.int64)
        step = 1
        while True:
            after = np.zeros(n, np.int64)
            after[:-step or None] = rank[step:]
            pair = rank * (int(rank.max(initial=0)) + 1) + after
            distinct, rank = np.unique(pair, return_inverse=True)
            if len(distinct) == n or step >= n:
                break
            rank, step = rank + 1, 2 * step
        suffixes = np.empty(n, np.int64)
        suffixes[rank] = np.arange(n)
        last = text[suffixes - 1]  # the first suffix follows the final separator
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        begins = np.concatenate([[True], gaps[:-1]])
        self.sampled = (suffixes % SAMPLE == 0) | begins[suffixes]
        self.position = suffixes
        self.levels = []
        for bit in reversed(range(int(text.max(initial=0)).bit_length())):
            ones = last >> bit & 1
            self.levels.append((bit, n - int(ones.sum()), np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        self.position = np.where(self.sampled, suffixes, -1)
        self.size = n

    def rank(self, letter: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often the letter precedes the first ``end`` sorted suffixes."""
        start = np.zeros_like(end)
        for bit, zeros, ones in self.levels:
            one = (letter >> bit & 1).astype(bool)
            start, end = (np.where(one, zeros + ones[x], x - ones[x]) for x in (start, end))
        return end - start

    def before(self, row: np.ndarray) -> np.ndarray:
        """The letter that precedes each of the given sorted suffixes."""
        letter = np.zeros_like(row)
        for bit, zeros, ones in self.levels:
            one = ones[row + 1] > ones[row]
            letter |= one.astype(np.int64) << bit
            row = np.where(one, zeros + ones[row], row - ones[row])
        return letter

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``phrases`` that occur, once for each occurrence, and the positions where."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for column in range(phrases.shape[1] - 1, -1, -1):
            letter = phrases[which, column]
            known = letter < len(self.smaller) - 1
            which, letter, low, high = which[known], letter[known], low[known], high[known]
            low, high = (self.smaller[letter] + self.rank(letter, x) for x in (low, high))
            alive = low < high
            which, low, high = which[alive], low[alive], high[alive]
        counts = high - low
        row = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        steps = np.zeros(len(row), np.int64)
        while len(walking := np.flatnonzero(~self.sampled[row])):
            letter = self.before(row[walking])
            row[walking] = self.smaller[letter] + self.rank(letter, row[walking])
            steps[walking] += 1
        return np.repeat(which, counts), self.position[row] + steps


def _search(numbers: list[np.ndarray], phrases: Phrases):
    """For each document the words inside a phrase, as a mask, and the items whose phrases occur."""
    whole = np.concatenate([x for own in numbers for x in (own, [0])]).astype(np.int64)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], whole > 0, [0]])))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= phrases.shortest
    step = np.zeros(len(whole) + 1, np.int64)
    step[starts[long]] += 1
    step[np.minimum(ends[long] + 1, len(whole))] -= 1  # with the separator after it
    kept = np.flatnonzero(np.cumsum(step[:-1]) > 0)
    hits, bounds = np.zeros(len(whole) + 1, np.int64), np.cumsum([len(x) + 1 for x in numbers])
    items = defaultdict(set)
    if len(kept) and phrases.owners:
        text = whole[kept]
        index = Index(text)
        for length, owners, rows in phrases.by_length:
            which, at = index.find(rows)
            np.add.at(hits, kept[at], 1)
            np.add.at(hits, kept[at] + length, -1)
            for doc, phrase in set(zip(np.searchsorted(bounds, kept[at], "right").tolist(), owners[which].tolist())):
                items[doc] |= phrases.owners[phrase]
    inside = np.cumsum(hits[:-1]) > 0
    return [inside[end - len(x) - 1:end - 1] for x, end in zip(numbers, bounds)], items


def _cut(text: str, inside: np.ndarray) -> str:
    """The text without the stretches of words marked in ``inside``."""
    data, out, end = text.encode(), [], 0
    places = [m.span() for m in _WORD.finditer(data)]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], inside, [0]])))
    for a, b in zip(edges[::2], edges[1::2]):
        out.append(data[end:places[a][0]])
        end = places[b - 1][1]
    return b"".join([*out, data[end:]]).decode()


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, with_text: bool = False,
                  columns: tuple[str, ...] = ()) -> DataFrame:
    """Every document with the number of its words inside benchmark phrases and the items they come from.

    ``benchmark`` has item_id and text. Returns doc_id, n_words, n_hit and items
    (item ids as sorted strings), and with ``with_text`` also clean_text: the
    text without the spans that were hit. If ``columns`` are named, they go
    along in a struct doc that takes the place of doc_id. Null or wordless texts
    have no words and match nothing; repeated rows stay; an empty benchmark hits
    nothing. An item without an id counts for hits but is not listed.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null")
    parts = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / PART_BYTES))
    scratch = Scratch(documents.sparkSession, "contamination")
    found = documents.select(F.struct(*(columns or ("doc_id",))).alias("doc"), "text",
                             F.lit(None).cast("binary").alias("inside"), F.array().cast("array<string>").alias("items"))
    result = found.select("doc").schema.add("n_words", "long").add("n_hit", "long").add(found.schema["items"])
    if with_text:
        result = result.add("clean_text", "string")
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        phrases = documents.sparkSession.sparkContext.broadcast(Phrases([tuple(r) for r in own], window))
        last = part == parts - 1
        found = found.mapInArrow(_searcher(phrases, last, with_text), result if last else found.schema)
        if not last:
            found = scratch.save(found, "found")
    return found if columns else found.select("doc.doc_id", *result.names[1:])


def _searcher(phrases, last: bool, with_text: bool):
    def search(batches):
        docs, rows, size = [], [], 0

        def shard():
            masks, items = _search([r[2] for r in rows], phrases.value)
            out = defaultdict(list)
            for i, ((text, before, _, named), inside) in enumerate(zip(rows, masks)):
                if before is not None:
                    inside = inside | np.frombuffer(before, bool)
                named = sorted({*named, *(x for x in items.get(i, ()) if x is not None)})
                if last:
                    out["n_words"].append(len(inside))
                    out["n_hit"].append(int(inside.sum()))
                else:
                    out["text"].append(text)
                    out["inside"].append(inside.tobytes())
                out["items"].append(named)
                if last and with_text:
                    out["clean_text"].append(_cut(text, inside) if inside.any() else text)
            kinds = {"items": pa.list_(pa.string()), "inside": pa.binary(), "text": pa.string(), "clean_text": pa.string()}
            return pa.RecordBatch.from_pydict(
                {"doc": pa.concat_arrays(docs)} | {k: pa.array(v, kinds.get(k, pa.int64())) for k, v in out.items()})

        for batch in batches:
            begin = 0
            for end, (text, before, named) in enumerate(zip(*batch.columns[1:]), 1):
                text = text.as_py()
                words = words_of(text)
                numbers = np.fromiter(map(phrases.value.numbers.get, words, repeat(0)), np.int32, len(words))
                rows.append((text if with_text or not last else None, before.as_py(), numbers, named.as_py()))
                size += len(text or "") + 64
                if size >= SHARD_BYTES or end == batch.num_rows:
                    docs.append(batch["doc"].slice(begin, end - begin))
                    begin = end
                if size >= SHARD_BYTES:
                    yield shard()
                    docs, rows, size = [], [], 0
        if rows:
            yield shard()

    return search
