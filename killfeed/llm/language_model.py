"""Score documents with a backoff n-gram model learned from the corpus itself.

The model is a weighted automaton. A state is a history of one or more words
that training text holds (``MIN_HISTORY`` times at least); reading a word follows
the arc of the n-gram, or else the failure arc to the next shorter history. The
weights are

    p(w | h) = (c(hw) + PRIOR * p(w | h')) / (c(h) + PRIOR)

where h' is h without its first word, so the failure arc of h weighs
PRIOR / (c(h) + PRIOR) and every state's probabilities sum to one over the
known words and one unknown word. The shortest history is empty, with
p(w) = (c(w) + 1) / (N + V + 1).

The whole automaton is as large as the corpus and never gathers anywhere: each
block of documents receives the counts of just the arcs its own words follow.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from killfeed.llm.blocks import ASKED, count_keys, mix, pack, request, totals, unpack, with_answers
from killfeed.session import Scratch

#: Longest n-gram, in words.
ORDER = 3
#: Occurrences in training text from which a history is a state of its own.
MIN_HISTORY = 1
#: Weight of the shorter history's estimate, in occurrences.
PRIOR = 100.0
#: Bytes of text in a block; a longer document has a block of its own.
BLOCK_BYTES = 4 << 20

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
END = np.uint64(0x656E64)
_BLOCK = ("block string, doc_ids array<bigint>, lengths binary, training binary, tokens binary, vocabulary binary, "
          "n_tokens long, n_words long, train_tokens long")


def _encode(batches):
    """Blocks of documents as numbers: a word's number is its place in the block's own vocabulary, most frequent first."""
    task, made = TaskContext.get().partitionId(), 0
    docs: list = []
    size = 0

    def block():
        nonlocal made
        made += 1
        tokens = np.concatenate([d[2] for d in docs])
        words = np.fromiter((xxhash.xxh64_intdigest(w) for w in numbers), np.uint64, len(numbers))
        words[0] = END
        by_count = np.argsort(-np.bincount(tokens, minlength=len(words)), kind="stable")
        place = np.empty(len(words), np.uint32)
        place[by_count] = np.arange(len(words), dtype=np.uint32)
        lengths, training = np.array([len(d[2]) for d in docs], np.int64), np.array([d[1] for d in docs], np.uint8)
        return pa.RecordBatch.from_pylist([{
            "block": f"{task}-{made}", "doc_ids": [d[0] for d in docs], "lengths": pack(lengths), "training": pack(training),
            "tokens": pack(place[tokens]), "vocabulary": pack(words[by_count]), "n_tokens": len(tokens),
            "n_words": len(words), "train_tokens": int(lengths[training > 0].sum()),
        }], schema=pa.schema([("block", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.binary()),
                              ("training", pa.binary()), ("tokens", pa.binary()), ("vocabulary", pa.binary()),
                              ("n_tokens", pa.int64()), ("n_words", pa.int64()), ("train_tokens", pa.int64())]))

    def fresh():
        d = defaultdict()
        d.default_factory = d.__len__
        d[b""]  # the end of a text is number 0; no word is empty
        return d

    numbers = fresh()
    for batch in batches:
        texts = batch.column(1).cast(pa.binary())
        for i in range(batch.num_rows):
            text = (texts[i].as_py() or b"").translate(LOWER)
            words = text.split()
            row = np.zeros(len(words) + 1, np.int64)
            row[:-1] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
            docs.append((batch.column(0)[i].as_py(), bool(batch.column(2)[i].as_py()), row))
            size += len(text) + 8
            if size >= BLOCK_BYTES:
                yield block()
                docs, size, numbers = [], 0, fresh()
    if docs:
        yield block()


def _climb(row: dict, levels: int, min_history: int) -> list[tuple[dict, np.ndarray, np.ndarray]]:
    """Walk a block's texts through the automaton, for n-grams of up to ``levels`` words.

    Returns for each n-gram length the request for the n-grams that leave a
    state and, at every token, its n-gram's count and that of its history (0:
    no such state). The counts are 0 where the block has no answers yet.
    """
    tokens, vocabulary = unpack(row["tokens"], np.uint32), unpack(row["vocabulary"], np.uint64)
    lengths = unpack(row["lengths"], np.int64)
    first = np.cumsum(lengths) - lengths
    training = np.repeat(unpack(row["training"], np.uint8), lengths)
    words = vocabulary[tokens]
    steps: list = []
    for n in range(levels):
        if n == 0:
            arcs, known, history = words, np.ones(len(tokens), bool), np.zeros(len(tokens), np.int64)
            keys, weights = vocabulary, np.bincount(tokens, training, len(vocabulary))
        else:
            shorter, history = np.roll(arcs, 1), np.roll(count, 1)
            # A text starts in the state of the end before it; longer histories don't reach over a start.
            shorter[first], history[first] = END, ends if n == 1 else 0
            arcs, known = mix(shorter, words), history >= min_history
            keys, weights = arcs[known], training[known]
        asked, place = request(row["block"], keys, weights)
        found = totals(row, n) if row.get("answers") else ()
        count = np.zeros(len(tokens), np.int64)
        if len(found):
            found = found[place]
            count[known] = found[tokens] if n == 0 else found
            ends = found[np.flatnonzero(vocabulary == END)[0]] if n == 0 else 0
        steps.append((asked, count, np.where(known, history, 0)))
    return steps


def score(documents: DataFrame, training: Column, order: int = ORDER, min_history: int = MIN_HISTORY, prior: float = PRIOR) -> DataFrame:
    """Log10 probability of every whole text under the model and under single-word counts.

    ``documents`` needs ``doc_id`` and ``text``; rows where ``training`` is true
    are learned from. Words are runs of other than ASCII white space, A-Z in
    lower case, and each text ends with one end token. A null text counts as
    empty, repeated rows are scored and counted each, and an empty table gives
    no rows. Returns doc_id, n_tokens, n_known (tokens that training text
    holds), train_tokens, base_score and score.
    """
    scratch = Scratch(documents.sparkSession, "language-model")
    read = documents.select("doc_id", "text", F.coalesce(training, F.lit(True)).alias("training"))
    blocks = scratch.save(read.mapInArrow(_encode, _BLOCK), "blocks")
    n_train, n_tokens, n_words = (x or 0 for x in blocks.agg(F.sum("train_tokens"), F.sum("n_tokens"), F.sum("n_words")).first())

    answers: list = []
    for level in range(order):
        def ask(batches, level=level):
            for batch in batches:
                for row in batch.to_pylist():
                    yield pa.RecordBatch.from_pylist([_climb(row, level + 1, min_history)[-1][0]], schema=ASKED)

        rows = with_answers(blocks, *answers) if answers else blocks
        answers.append(scratch.save(count_keys(rows, ask, n_tokens if level else n_words, level), f"counts{level + 1}"))
    n_distinct = answers[0].agg(F.sum("distinct")).first()[0] or 0

    def follow(batches):
        for batch in batches:
            for row in batch.to_pylist():
                steps = _climb(row, order, min_history)
                lengths, count = unpack(row["lengths"], np.int64), steps[0][1]
                first = np.cumsum(lengths) - lengths
                p = (count + 1) / (n_train + n_distinct + 1)
                base = np.log10(p)
                for _, more, history in steps[1:]:
                    p = np.where(history > 0, (more + prior * p) / (history + prior), p)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "n_tokens": lengths,
                    "n_known": np.add.reduceat((count > 0).astype(np.int64), first),
                    "train_tokens": np.full(len(lengths), n_train, np.int64),
                    "base_score": np.add.reduceat(base, first), "score": np.add.reduceat(np.log10(p), first),
                })

    return with_answers(blocks, *answers).mapInArrow(
        follow, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
