"""Rank all documents for each of many queries, sharing the work that queries have in common.

A document's score for a query is a sum over the query's terms. Queries share terms,
and often whole sets of them, so their common parts are summed only once: terms
that stand side by side in several queries, ordered by how many queries hold them,
become a node, nodes that stand side by side become further nodes, and so on.
The result is a graph in which every query is the sum of a few nodes. For a chunk of
documents each node is an array of partial scores, made once from two earlier
nodes, and the queries add up theirs.

Scores are whole numbers, so they don't depend on the order of additions.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from killfeed.llm.contamination import words_of

#: Documents returned for a query.
TOP = 20
#: Bytes of queries that tasks hold at once; more queries are answered part by part.
PART_BYTES = 1 << 20
#: Partial scores held at once: nodes of the graph times documents.
CELLS = 4 << 20
#: Groups in which tasks' best documents of a query meet before the last choice.
GROUPS = 256
#: Length's share in how much a term counts, in hundredths.
LENGTH_SHARE = 25

_LAST = np.iinfo(np.int64).max


class SharedQueries:
    """Queries as sums over a graph of shared sets of terms."""

    def __init__(self, texts: list[str]):
        own = [words_of(t) for t in texts]
        held = Counter(t for words in own for t in set(words))
        #: Terms by number; those in most queries first.
        self.numbers = {t: i for i, (t, _) in enumerate(sorted(held.items(), key=lambda x: (-x[1], x[0])))}
        rows = [sorted(map(self.numbers.__getitem__, words)) for words in own]
        at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        nodes = np.array([n for r in rows for n in r], np.int64)
        #: Pairs of nodes whose sums are the next nodes, step by step.
        self.steps: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = len(self.numbers)
        while True:
            pair = np.where(at[1:] == at[:-1], nodes[:-1] * self.size + nodes[1:], -1)
            distinct, place, count = np.unique(pair, return_inverse=True, return_counts=True)
            # The more frequent of overlapping pairs wins.
            worth = np.where((pair >= 0) & (count[place] > 1), count[place] * len(distinct) + place, 0)
            chosen = (worth > 0) & (worth > np.append(0, worth[:-1])) & (worth >= np.append(worth[1:], 0))
            shared = np.bincount(place[chosen], minlength=len(distinct)) > 1
            chosen &= shared[place]
            if not chosen.any():
                break
            made = np.flatnonzero(shared)
            number = np.full(len(distinct), -1)
            number[made] = self.size + np.arange(len(made))
            first = np.flatnonzero(chosen)
            self.steps.append((distinct[made] // self.size, distinct[made] % self.size))
            nodes[first] = number[place[first]]
            nodes, at = np.delete(nodes, first + 1), np.delete(at, first + 1)
            self.size += len(made)
        self.sums = [x for x in np.split(nodes, np.searchsorted(at, np.arange(1, len(rows))))]

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Scores of every query for documents, from those of the single terms (a row for each term)."""
        nodes = np.empty((self.size, terms.shape[1]), np.int64)
        nodes[:len(terms)] = terms
        end = len(terms)
        for left, right in self.steps:
            np.add(nodes[left], nodes[right], out=nodes[end:end + len(left)])
            end += len(left)
        return np.stack([nodes[own].sum(0) for own in self.sums])


def _numbers(words: list[bytes], numbers: dict) -> np.ndarray:
    return np.fromiter((numbers[w] for w in words if w in numbers), np.int64)


def _counter(shared):
    """For each term of the queries the documents that hold it; after them all documents with terms, and all terms."""

    def count(batches):
        numbers = shared.value.numbers
        total = np.zeros(len(numbers) + 2, np.int64)
        for batch in batches:
            for text in batch["text"]:
                words = words_of(text.as_py())
                total[np.unique(_numbers(words, numbers))] += 1
                total[-2:] += (len(words) > 0, len(words))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": found, "n": total[found]})

    return count


def _best(found: list[tuple], top: int) -> tuple[np.ndarray, ...]:
    """The highest scores of each query, equal ones by document."""
    query, doc, score = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((doc, -score, query))
    query, doc, score = query[order], doc[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < top], doc[rank < top], score[rank < top]


def _ranker(shared, weights: np.ndarray, n_docs: int, n_terms: int, top: int):
    """The best documents of each task for every query."""

    def rank(batches):
        queries = shared.value
        width, terms = max(1, CELLS // queries.size), len(weights)
        best = (np.empty(0, np.int64),) * 3
        least = np.ones(len(queries.sums), np.int64)
        ids, lengths, numbers = [], [], []

        def add(best):
            at = np.repeat(np.arange(len(ids)), [len(x) for x in numbers])
            times = np.bincount(np.concatenate(numbers) * len(ids) + at, minlength=terms * len(ids))
            some = np.flatnonzero(times)
            term, doc = np.divmod(some, len(ids))
            measure = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * n_docs // n_terms for n in lengths], np.int64)
            own = np.zeros(len(times), np.int64)
            own[some] = weights[term] * (1_000_000_000 * times[some] // (1000 * times[some] + 12 * measure[doc]))
            scores = queries.scores(own.reshape(terms, len(ids)))
            query, doc = np.nonzero(scores >= least[:, None])
            best = _best([best, (query, np.array(ids, np.int64)[doc], scores[query, doc])], top)
            # Only documents that reach a query's last place so far can still enter.
            filled = np.flatnonzero(np.bincount(best[0], minlength=len(least)) == top)
            least[filled] = best[2][np.searchsorted(best[0], filled, "right") - 1]
            return best

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = words_of(text.as_py())
                ids.append(_LAST if doc_id is None else doc_id)
                lengths.append(len(words))
                numbers.append(_numbers(words, queries.numbers))
                if len(ids) == width:
                    best = add(best)
                    ids, lengths, numbers = [], [], []
        if ids:
            best = add(best)
        task = np.full(len(best[0]), TaskContext.get().partitionId() % GROUPS, np.int64)
        yield pa.RecordBatch.from_pydict({
            "query": best[0], "doc_id": pa.array(best[1], mask=best[1] == _LAST), "score": best[2], "task": task})

    return rank


def search(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents with the highest scores for the text of every item.

    ``documents`` needs doc_id (long) and text, ``items`` item_id and text. Terms
    are runs of ASCII letters (A-Z count as a-z), digits and characters beyond
    ASCII. A term adds the more, the fewer documents hold it, the more often the document
    does, and the shorter that is. Returns item_id, rank (from 1), doc_id and
    score (above 0), equal scores by ascending doc_id. Null texts have no terms, a
    document without an id comes last among equals, repeated items are answered
    once, and repeated documents are ranked each. Items with one id and different
    texts are different items. No row for items that match nothing.
    """
    spark = documents.sparkSession
    asked = items.select("item_id", "text").where("text is not null").distinct()
    parts = max(1, math.ceil((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / PART_BYTES))
    read, results = documents.select("doc_id", "text"), []
    for part in range(parts):
        own = asked.where(F.pmod(F.xxhash64(F.col("item_id").cast("string"), "text"), F.lit(parts)) == part).collect()
        names = spark.createDataFrame([(r.item_id, i) for i, r in enumerate(own)], items.select("item_id").schema.add("query", "long"))
        if not any(words_of(r.text) for r in own):
            continue
        shared = spark.sparkContext.broadcast(SharedQueries([r.text for r in own]))
        held = {r.term: r.n for r in read.select("text").mapInArrow(_counter(shared), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
        terms = len(shared.value.numbers)
        n_docs, n_terms = held.get(terms, 0), held.get(terms + 1, 0)
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(t, 0) + 1))) for t in range(terms)], np.int64)
        found = read.mapInArrow(_ranker(shared, weights, n_docs, max(n_terms, 1), top), "query long, doc_id long, score long, task long")
        for keys in (("query", "task"), ("query",)):
            order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
            found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        results.append(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    if not results:
        return asked.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).where("false")
    out = results[0]
    for more in results[1:]:
        out = out.unionAll(more)
    return out
