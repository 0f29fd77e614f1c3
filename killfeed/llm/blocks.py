"""Blocks of documents, and counts of hashed keys over all blocks.

Corpus-wide counts of n-grams or byte strings would need a shuffled row for
every occurrence. Here documents travel in blocks of a few megabytes. A block
asks once for each distinct 64-bit key it holds; the keys are range-partitioned
and sorted, totals are summed per key, and every block gets its totals back in
the order in which it asked. A key that fills the corpus costs one entry per
block, so no task grows with a frequent key.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that one counting task holds at a time, on average.
KEYS_PER_TASK = 1 << 20

ASKED = pa.schema([("block", pa.string()), ("keys", pa.binary()), ("weights", pa.binary())])
ANSWERED = "block string, level int, part int, totals binary, distinct long"


def pack(values: np.ndarray) -> bytes:
    """Compress an array: the bytes of equal significance are stored together, where they repeat."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(data: bytes, dtype) -> np.ndarray:
    """The array that :func:`pack` stored."""
    n, width = int.from_bytes(data[:8], "little"), np.dtype(dtype).itemsize
    if not n:
        return np.empty(0, dtype)
    planes = pa.decompress(memoryview(data)[8:], decompressed_size=n * width, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, n).T).view(dtype).reshape(n)


def mix(a: np.ndarray, b: np.ndarray | int = 0) -> np.ndarray:
    """Combine 64-bit keys, in order, into well-spread 64-bit keys."""
    x = (a ^ np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9) + np.asarray(b, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def request(block: str, keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[dict, np.ndarray]:
    """A row of ``ASKED`` for the distinct keys, and for each given key its place among them."""
    distinct, place = np.unique(keys, return_inverse=True)
    sums = np.bincount(place, weights, len(distinct)).astype(np.int64)
    return {"block": block, "keys": pack(np.diff(distinct, prepend=np.uint64(0))), "weights": pack(sums)}, place


def _first_of_each(place: np.ndarray, n: int) -> np.ndarray:
    """Marks one entry of every distinct key."""
    marks = np.zeros(len(place), np.int64)
    at = np.empty(n, np.int64)
    at[place[::-1]] = np.arange(len(place))[::-1]
    marks[at] = 1
    return marks


def count_keys(blocks: DataFrame, ask: Callable, expected: int, level: int = 0) -> DataFrame:
    """Total weight of every key over all blocks, as rows of ``ANSWERED``.

    ``ask`` turns batches of blocks into batches of ``ASKED``: one row per block
    with its sorted distinct keys and their weights. It runs in the same Python
    process that cuts the keys into ranges, so a task needs only one. One block
    is chosen for each key to stand for all that hold it.
    ``expected`` is the rough number of keys; it only sets how finely
    the work is cut. ``distinct`` sums to the number of keys of positive weight.
    """
    parts = max(1, math.ceil(expected / KEYS_PER_TASK))
    bounds = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)

    def cut(batches):
        for batch in ask(batches):
            for row in batch.to_pylist():
                keys, weights = np.cumsum(unpack(row["keys"], np.uint64), dtype=np.uint64), unpack(row["weights"], np.int64)
                edges = [0, *np.searchsorted(keys, bounds), len(keys)]
                full = [i for i in range(parts) if edges[i] < edges[i + 1]]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(full, pa.int32()),
                    "block": pa.array([row["block"]] * len(full), pa.string()),
                    "keys": pa.array([pack(np.diff(keys[edges[i]:edges[i + 1]], prepend=np.uint64(0))) for i in full], pa.binary()),
                    "weights": pa.array([pack(weights[edges[i]:edges[i + 1]]) for i in full], pa.binary()),
                })

    def total(rows: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(x, np.uint64), dtype=np.uint64) for x in rows["keys"].to_pylist()]
        weights = np.concatenate([unpack(x, np.int64) for x in rows["weights"].to_pylist()])
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.zeros(len(distinct), np.int64)
        np.add.at(sums, place, weights)
        answers = np.split(2 * sums[place] + _first_of_each(place, len(distinct)), np.cumsum([len(k) for k in keys])[:-1])
        n = len(answers)
        return pa.table({
            "block": rows["block"], "level": pa.array([level] * n, pa.int32()), "part": rows["part"],
            "totals": pa.array([pack(x) for x in answers], pa.binary()),
            "distinct": pa.array([int((sums > 0).sum())] + [0] * (n - 1), pa.int64()),
        })

    pieces = blocks.mapInArrow(cut, "part int, block string, keys binary, weights binary")
    return pieces.groupBy("part").applyInArrow(total, ANSWERED)


def with_answers(blocks: DataFrame, *answers: DataFrame) -> DataFrame:
    """Blocks with the totals they asked for, as column ``answers``."""
    rows = answers[0]
    for more in answers[1:]:
        rows = rows.unionByName(more)
    own = rows.groupBy("block").agg(F.collect_list(F.struct("level", "part", "totals")).alias("answers"))
    return blocks.join(own, "block", "left")


def _answer(row: dict, level: int) -> np.ndarray:
    parts = sorted((a["part"], a["totals"]) for a in row["answers"] or () if a["level"] == level)
    return np.concatenate([np.empty(0, np.int64), *(unpack(x, np.int64) for _, x in parts)])


def totals(row: dict, level: int = 0) -> np.ndarray:
    """The totals of a block's request of that level, in the order of its distinct keys."""
    return _answer(row, level) >> 1


def speaks_for(row: dict, level: int = 0) -> np.ndarray:
    """Whether this block, of all that asked for a key, was chosen to stand for them; in the same order."""
    return (_answer(row, level) & 1).astype(bool)
