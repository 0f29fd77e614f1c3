"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Two fingerprints that differ in at most d of 64 bits agree closely in some
group of bits: if group i is given the threshold t_i and the t_i + 1 add up to
d + 1, then some group differs in at most t_i bits. Groups and thresholds are
chosen for the corpus at hand: bits that tend to agree go into one group, and
dynamic programming deals out the thresholds so that the fewest pairs, as
counted between neighbouring rows of all fingerprints, must be compared. The
choice changes the cost, never the result.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from killfeed.llm.components import components
from killfeed.session import Scratch

#: Words in a shingle, and bits in which linked fingerprints may differ.
SHINGLE, DISTANCE = 4, 4
#: What one more row to shuffle costs, in compared pairs.
ROW_COST = 200
#: Buckets up to this size are compared pair by pair, all buckets at once.
SMALL = 48

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def simhash(text: bytes, shingle: int = SHINGLE) -> int:
    """The 64-bit majority of the hashes of all runs of ``shingle`` words; fewer words are one run, none give 0."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    ends = ends[min(shingle, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], 42) for a, b in zip(starts.tolist(), ends.tolist())), np.uint64, len(ends))
    ones = sum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.uint32).astype(np.int64)
               for part in np.split(hashes, range(8192, len(hashes), 8192)))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Rows (doc_id, fingerprint long) for all documents; a null text counts as empty."""

    def of(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            found = [simhash(x.as_py() or b"", shingle) for x in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(of, "doc_id long, fingerprint long")


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _grouped(together: np.ndarray, n: int) -> list[list[int]]:
    """Cut the 64 bits into n groups of near-equal size, each grown from a free bit by those most correlated with it."""
    free, groups = set(range(64)), []
    for i in range(n):
        group = [min(free)]
        free.discard(group[0])
        for _ in range(64 * (i + 1) // n - 64 * i // n - 1):
            best = max(sorted(free), key=lambda b: together[b, group].sum())
            group.append(best)
            free.discard(best)
        groups.append(sorted(group))
    return groups


def _thresholds(costs: list[list[float]], units: int) -> tuple[float, list[int]]:
    """The cheapest way to deal ``units`` to the groups, where group i costs costs[i][u] if it gets u."""
    best = {0: (0.0, [])}
    for own in costs:
        best = {total: min((best[total - u][0] + c, best[total - u][1] + [u]) for u, c in enumerate(own) if total - u in best)
                for total in range(units + 1) if any(total - u in best for u in range(len(own)))}
    return best[units]


def plan(prints: DataFrame, distance: int = DISTANCE) -> list[int]:
    """Bit masks such that any two fingerprints within ``distance`` agree fully under one of them."""

    def measured(batches):
        n, ones, both = 0, np.zeros(64), np.zeros((64, 64))
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy(zero_copy_only=False)).astype(np.float32)
            n, ones, both = n + len(bits), ones + bits.sum(0), both + bits.T @ bits
        yield pa.RecordBatch.from_pydict({"n": [n], "sums": [np.concatenate([ones, both.ravel()])]})

    def added(rows):
        return sum(r["n"] for r in rows), sum(np.array(r["sums"]) for r in rows)

    schema = "n long, sums array<double>"
    n, sums = added(_summed(prints.mapInArrow(measured, schema)))
    if n < 2:
        return [0]
    ones, both = sums[:64] / n, sums[64:].reshape(64, 64) / n
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    together = np.abs(both - np.outer(ones, ones)) / np.outer(spread, spread)
    layouts = [_grouped(together, k) for k in range(2, distance + 2)]
    masks = np.array([sum(1 << b for b in g) for groups in layouts for g in groups], np.uint64)

    def compared(batches):
        n, near = 0, np.zeros((len(masks), 3))
        for batch in batches:
            x = np.sort(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            x *= np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))  # a random order
            for shift in range(1, min(17, len(x))):
                differing = x[shift:] ^ x[:-shift]
                n += len(differing)
                for i, mask in enumerate(masks):
                    near[i] += np.cumsum(np.bincount(np.bitwise_count(differing & mask), minlength=3)[:3])
        yield pa.RecordBatch.from_pydict({"n": [n], "sums": [near.ravel()]})

    pairs, near = added(_summed(prints.mapInArrow(compared, schema)))
    near, at, best = near.reshape(-1, 3) / max(pairs, 1) * n * n / 2, 0, None
    for groups in layouts:
        costs = []
        for g in groups:
            rows = [comb(len(g), t) for t in range(3)]
            # Each pair of equal values meets once under every mask of its group.
            costs.append([0.0] + [near[at, t] * (rows[t] if t else 1) + ROW_COST * rows[t] * n for t in range(3)])
            at += 1
        cost, units = _thresholds(costs, distance + 1)
        if best is None or cost < best[0]:
            best = cost, [(g, u - 1) for g, u in zip(groups, units) if u]
    return [sum(1 << b for b in g if b not in off) for g, t in best[1] for off in combinations(g, t)]


def _summed(partial: DataFrame) -> list:
    """One row (n, sums) of the sums over all tasks."""
    total = partial.select("n", F.posexplode("sums")).groupBy("pos").agg(F.sum("n").alias("n"), F.sum("col").alias("s"))
    return total.agg(F.coalesce(F.max("n"), F.lit(0)).alias("n"), F.expr(
        "transform(array_sort(collect_list(struct(pos, s))), x -> x.s)").alias("sums")).collect()


def _linked(values: np.ndarray, bucket: np.ndarray, distance: int):
    """Pairs of ``values`` within ``distance`` that connect each bucket as all such pairs would."""
    starts = np.flatnonzero(np.diff(bucket, prepend=bucket[0] - 1)) if len(bucket) else np.empty(0, np.int64)
    sizes = np.diff(np.append(starts, len(values)))
    large = np.repeat(sizes > SMALL, sizes)
    some, own = values[~large], bucket[~large]
    a, b = [], []
    for shift in range(1, int(sizes[sizes <= SMALL].max(initial=1))):
        near = np.flatnonzero((own[shift:] == own[:-shift]) & (np.bitwise_count(some[shift:] ^ some[:-shift]) <= distance))
        a.append(some[near])
        b.append(some[near + shift])
    for start, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
        left = values[start:start + size]
        while len(left):  # a new tree of links; what it has reached needs no comparison with the rest again
            queue, left = [left[0]], left[1:]
            while queue and len(left):
                x = queue.pop()
                near = np.bitwise_count(left ^ x) <= distance
                if near.any():
                    reached, left = left[near], left[~near]
                    a.append(np.full(len(reached), x))
                    b.append(reached)
                    queue.extend(reached)
    return (np.concatenate(x) if x else np.empty(0, np.uint64) for x in (a, b))


def links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Pairs (a, b) of the distinct fingerprints in ``prints`` that connect all that differ in ``distance`` bits or fewer."""
    masks = [m - (1 << 64) if m >> 63 else m for m in plan(prints, distance)]
    probes = prints.select("fingerprint", F.explode(F.array(*(F.lit(m).cast("long") for m in masks))).alias("mask"))
    probes = probes.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))
    sorted_ = probes.repartition("mask", "value").sortWithinPartitions("mask", "value")

    def compare(batches):
        held: list = []  # the last bucket may go on in the next batch
        for batch in batches:
            columns = [np.concatenate([*(h[i] for h in held), batch[c].to_numpy(zero_copy_only=False)])
                       for i, c in enumerate(("fingerprint", "mask", "value"))] if not held or _differs(held, batch) else None
            if columns is None:
                held.append([batch[c].to_numpy(zero_copy_only=False) for c in ("fingerprint", "mask", "value")])
                continue
            prints_, mask, value = columns
            new = np.flatnonzero((np.diff(mask) != 0) | (np.diff(value) != 0))
            last = new[-1] + 1 if len(new) else 0
            bucket = np.cumsum(np.concatenate([[0], (np.diff(mask) != 0) | (np.diff(value) != 0)]))
            held = [[c[last:] for c in columns]]
            if last:
                yield pair(prints_[:last], bucket[:last])
        if held:
            rest = np.concatenate([h[0] for h in held])
            yield pair(rest, np.zeros(len(rest), np.int64))

    def _differs(held, batch):
        return batch.num_rows and (batch["mask"][-1].as_py(), batch["value"][-1].as_py()) != (held[0][1][0], held[0][2][0])

    def pair(values, bucket):
        a, b = _linked(values.view(np.uint64), bucket, distance)
        return pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

    return sorted_.mapInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Every document with its fingerprint (16 hex digits) and component_id, the smallest doc_id it is linked to.

    Links join fingerprints that differ in ``distance`` bits or fewer, and reach
    over chains. Texts without a word, null ones too, have the fingerprint zero
    and are linked like any other. Repeated rows stay, and an empty table gives
    no rows. Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "near-duplicates")
    prints = scratch.save(fingerprints(documents, shingle), "prints")
    distinct = scratch.save(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    edges = links(distinct.select("fingerprint"), distance)
    # The hash of a long is one-to-one, and puts the nodes in random order.
    found = components(edges.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b")), scratch)
    placed = distinct.withColumn("node", F.xxhash64("fingerprint")).join(found, "node", "left")
    placed = scratch.save(placed.select("fingerprint", "first_id", F.coalesce("root", "node").alias("root")), "placed")
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    owner = placed.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(owner, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
