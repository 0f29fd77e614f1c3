"""Remove words that repeat earlier text, found with suffix automata of reference shards.

A passage counts as repeated if so many consecutive words of it occur earlier in
the corpus. The reference is the corpus itself, so it grows with the documents
and can't be broadcast whole. Text that may repeat is dealt to shards instead:

* Every window of words is represented by the shorter string within it that has
  the smallest hash. Windows whose representative occurs once are unique. The
  others form passages, one for each stretch of windows that share one.
* A shard holds the passages of a range of representatives, so equal windows
  meet in it. It goes through them in the order of the corpus, streams each
  through a suffix automaton of all before it, and notes where the longest match
  that ends at a word is as long as a window. New text then joins the automaton.

Copies within a block of documents ask once. The windows of a very frequent
representative are dealt one by one, so no shard grows with a common line.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from killfeed.llm.blocks import ANSWERED, ASKED, count_keys, mix, pack, request, totals, unpack, with_answers
from killfeed.llm.repeated_passages import Names, runs
from killfeed.session import Scratch

#: Consecutive words that make a passage repeated.
WINDOW = 20
#: Bytes of text in a block; a longer document has a block of its own.
BLOCK_BYTES = 8 << 20
#: Passages that one shard holds, on average.
SHARD_PASSAGES = 1 << 17
#: Words of an automaton after which the next representative begins a new one.
AUTOMATON_WORDS = 1 << 16
#: Occurrences from which a representative's windows are dealt one by one.
FREQUENT = 1 << 14

_BLOCK = "block string, docs binary, lengths binary, tokens binary, vocabulary binary, n_words long"
_PASSAGES = ("part int, block string, keys binary, doc_ids binary, texts binary, starts binary, lengths binary, "
             "tokens binary, letters binary")


class Automaton:
    """The suffix automaton of passages that are added one after another."""

    def __init__(self):
        self.arcs: list[dict] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, arcs: dict, link: int, length: int) -> int:
        self.arcs.append(arcs)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, letter: int, target: int) -> int:
        """The state for just the strings that ``state`` and the letter make, taken out of ``target`` if need be."""
        arcs, link, length = self.arcs, self.link, self.length
        if length[target] == length[state] + 1:
            return target
        own = self._state(dict(arcs[target]), link[target], length[state] + 1)
        link[target] = own
        while state >= 0 and arcs[state].get(letter) == target:
            arcs[state][letter] = own
            state = link[state]
        return own

    def add(self, passage: list[int]) -> None:
        arcs, link, length = self.arcs, self.link, self.length
        last = 0
        for letter in passage:
            target = arcs[last].get(letter)
            if target is not None:
                last = self._split(last, letter, target)
                continue
            new, state = self._state({}, 0, length[last] + 1), last
            while state >= 0 and letter not in arcs[state]:
                arcs[state][letter] = new
                state = link[state]
            if state >= 0:
                link[new] = self._split(state, letter, arcs[state][letter])
            last = new

    def matches(self, passage: list[int]) -> list[int]:
        """For every word the length of the longest string ending there that was added before."""
        arcs, link, length = self.arcs, self.link, self.length
        state = size = 0
        found = []
        for letter in passage:
            while state and letter not in arcs[state]:
                state = link[state]
                size = length[state]
            target = arcs[state].get(letter)
            if target is not None:
                state, size = target, size + 1
            found.append(size)
        return found


def _pack_words(batches):
    """Blocks of whole documents in the order of the corpus, as numbers of the block's own vocabulary."""
    task, made = TaskContext.get().partitionId(), 0
    docs, numbers, size = [], {}, 0

    def block():
        docs.sort(key=lambda d: d[:3])
        ids = pa.table({"doc_id": pa.array([d[3] for d in docs], pa.int64()), "text": pa.array([d[2] for d in docs], pa.uint64())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, ids.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(ids)
        tokens = np.concatenate([d[4] for d in docs])
        return pa.RecordBatch.from_pydict({
            "block": [f"{task}-{made}"], "docs": [sink.getvalue().to_pybytes()],
            "lengths": [pack(np.fromiter((len(d[4]) for d in docs), np.int64, len(docs)))], "tokens": [pack(tokens)],
            "vocabulary": [pack(np.frombuffer(b" ".join(numbers), np.uint8))], "n_words": [len(tokens)]})

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())):
            text = text.as_py() or b""
            words = text.split()
            own = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint32, len(words))
            docs.append((doc_id is None, doc_id or 0, xxhash.xxh64_intdigest(text), doc_id, own))
            size += len(text) + 64
            if size >= BLOCK_BYTES:
                yield block()
                made, docs, numbers, size = made + 1, [], {}, 0
    if docs:
        yield block()


def _letters(row: dict) -> tuple[list[bytes], np.ndarray]:
    """The block's vocabulary, and its hashes."""
    words = unpack(row["vocabulary"], np.uint8).tobytes().split()
    return words, np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


class _Passages:
    """The passages of a block that may repeat earlier text, and the windows they hold."""

    def __init__(self, row: dict, window: int):
        self.window, self.lengths = window, unpack(row["lengths"], np.int64)
        self.tokens = unpack(row["tokens"], np.uint32)
        self.vocabulary, self.letters = _letters(row)
        names = Names(mix(self.letters)[self.tokens])
        keys, _, first, last = runs(names, self.lengths, window)
        self.asked, place = request(row["block"], keys)
        if not row.get("answers"):
            return
        count = totals(row, 0)[place]
        whole, single = (count > 1) & (count < FREQUENT), count >= FREQUENT
        sizes = (last - first + 1)[single]
        alone = np.repeat(first[single] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        self.keys = np.concatenate([keys[whole], mix(names(alone, alone + window))])
        self.first, self.last = np.concatenate([first[whole], alone]), np.concatenate([last[whole], alone])
        in_order = np.argsort(self.first, kind="stable")
        self.keys, self.first, self.last = self.keys[in_order], self.first[in_order], self.last[in_order]
        content = mix(names(self.first, self.last + window), (self.last - self.first).astype(np.uint64))
        _, new = np.unique(content, return_index=True)
        #: The first passage of each content, by key; all later ones repeat it.
        self.new = new[np.lexsort((self.first[new], self.keys[new]))]


def _spread(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All positions from each first to its last."""
    sizes = last - first + 1
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _ask(bounds: np.ndarray, window: int):
    """Sends every new passage to the shard that holds its key."""

    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                own = _Passages(row, window)
                ids = pa.ipc.open_stream(row["docs"]).read_all()
                texts = ids["text"].to_numpy()
                doc_ids = ids["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
                begins = np.cumsum(own.lengths) - own.lengths
                keys, first, last = own.keys[own.new], own.first[own.new], own.last[own.new]
                doc = np.searchsorted(begins, first, "right") - 1
                edges = [0, *np.searchsorted(keys, bounds), len(keys)]
                for part in range(len(edges) - 1):
                    at = slice(edges[part], edges[part + 1])
                    if at.start == at.stop:
                        continue
                    used, tokens = np.unique(own.tokens[_spread(first[at], last[at] + window - 1)], return_inverse=True)
                    columns = {
                        "keys": keys[at], "doc_ids": doc_ids[doc[at]], "texts": texts[doc[at]], "starts": first[at] - begins[doc[at]],
                        "lengths": last[at] - first[at] + window, "tokens": tokens.astype(np.uint32), "letters": own.letters[used]}
                    yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "block": [row["block"]]} |
                                                     {k: [pack(v)] for k, v in columns.items()})

    return ask


def _match(window: int):
    """Tells for every window of a shard's passages whether it occurs earlier in the corpus."""

    def match(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        kinds = {"keys": np.uint64, "doc_ids": np.int64, "texts": np.uint64, "starts": np.int64, "lengths": np.int64}
        parts = {k: [unpack(x, kind) for x in rows[k].to_pylist()] for k, kind in kinds.items()}
        all_ = {k: np.concatenate(v) for k, v in parts.items()}
        letters = np.concatenate([unpack(a, np.uint64)[unpack(b, np.uint32)] for a, b in zip(rows["letters"].to_pylist(), rows["tokens"].to_pylist())])
        ends = np.cumsum(all_["lengths"])
        windows = all_["lengths"] - window + 1
        flag_ends = np.cumsum(windows)
        flags = np.zeros(windows.sum(), np.int64)
        automaton, seen, words, key = Automaton(), set(), 0, None
        for i in np.lexsort((all_["starts"], all_["texts"], all_["doc_ids"], all_["keys"])).tolist():
            if all_["keys"][i] != key:
                key, seen = all_["keys"][i], set()
                if words > AUTOMATON_WORDS:
                    automaton, words = Automaton(), 0
            own = letters[ends[i] - all_["lengths"][i]:ends[i]]
            known = flags[flag_ends[i] - windows[i]:flag_ends[i]]
            if (content := own.tobytes()) in seen:
                known[:] = 1
                continue
            seen.add(content)
            passage = own.tolist()
            known[:] = np.array(automaton.matches(passage)[window - 1:]) >= window
            if not known.all():
                automaton.add(passage)
                words += len(passage)
        # Totals keep their lowest bit for other uses.
        answers = np.split(2 * flags, np.cumsum([int((x - window + 1).sum()) for x in parts["lengths"]])[:-1])
        n = len(answers)
        return pa.table({"block": rows["block"], "level": pa.array([1] * n, pa.int32()), "part": rows["part"],
                         "totals": pa.array([pack(x) for x in answers], pa.binary()), "distinct": pa.array([0] * n, pa.int64())})

    return match


def without_repeated_windows(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document without the words that lie in ``window`` consecutive words occurring earlier in the corpus.

    ``documents`` needs ``doc_id`` (long) and ``text``. Earlier means in a
    document with a smaller id, or further up in the same one; windows are judged
    on the texts as given and don't reach over the end of a document. Words are
    runs of other than ASCII white space; ``window`` is 2 or more. Returns
    doc_id, n_words, n_removed and kept (the remaining words, joined by one
    space). A null text has no words, rows that share an id come in the order of
    their texts' hashes, so one copy stays, rows without an id come last, and an
    empty table gives no rows.
    """
    scratch = Scratch(documents.sparkSession, "repeated-windows")
    blocks = scratch.save_dealt(documents.select("doc_id", "text").mapInArrow(_pack_words, _BLOCK), "blocks", "block")
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0

    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist([_Passages(row, window).asked], schema=ASKED)

    expected = 4 * n_words // (window + 2)
    counts = scratch.save(count_keys(blocks, ask, expected, 0), "counts")
    shards = max(1, math.ceil(expected / SHARD_PASSAGES))
    bounds = np.array([(i << 64) // shards for i in range(1, shards)], np.uint64)
    passages = with_answers(blocks, counts).mapInArrow(_ask(bounds, window), _PASSAGES)
    matched = scratch.save(passages.groupBy("part").applyInArrow(_match(window), ANSWERED), "matched")

    def cut(batches):
        for batch in batches:
            for row in batch.to_pylist():
                own = _Passages(row, window)
                repeated = np.ones(len(own.first), bool)
                repeated[own.new] = False
                starts = _spread(own.first[own.new], own.last[own.new])[totals(row, 1) > 0]
                step = np.zeros(len(own.tokens) + 1, np.int64)
                for begin, end in ((starts, starts + window), (own.first[repeated], own.last[repeated] + window)):
                    np.add.at(step, begin, 1)
                    np.add.at(step, end, -1)
                stays = np.cumsum(step[:-1]) == 0
                ends = np.cumsum(own.lengths)
                kept, removed = [], []
                for a, b in zip((ends - own.lengths).tolist(), ends.tolist()):
                    words = own.tokens[a:b][stays[a:b]].tolist()
                    removed.append(b - a - len(words))
                    kept.append(b" ".join(map(own.vocabulary.__getitem__, words)))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.ipc.open_stream(row["docs"]).read_all()["doc_id"].combine_chunks(), "n_words": own.lengths,
                    "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    return with_answers(blocks, counts, matched).mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
