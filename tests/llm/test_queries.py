"""The jobs over whole folders of tables, against plain loops that compute the same columns."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from killfeed.llm import queries

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha256(data) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def fold(doc_id: int, n: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def by_document(df):
    rows = [r.asDict() for r in df.collect()]
    found = {r.pop("doc_id"): r for r in rows}
    assert len(found) == len(rows)
    return found


def test_base_scores_come_from_training_text_alone(spark, sf0001, texts):
    tokens = {i: [*SPACED.findall(t.translate(LOWER)), None] for i, t in texts.items()}
    counts = Counter(t for i, ts in tokens.items() if fold(i, 7) != 2 for t in ts)
    total, distinct = sum(counts.values()), len(counts)
    found = by_document(queries.score_documents(spark, sf0001))
    assert found.keys() == texts.keys()
    for i, ts in tokens.items():
        row = found[i]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (fold(i, 7) == 2, len(ts), total)
        assert row["n_known"] == sum(t in counts for t in ts)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in ts))
        assert row["score"] < 0


def test_benchmark_phrases_in_documents(spark, sf0001, texts):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    owners = defaultdict(set)
    for item in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect():
        own = words(item.text)
        for k in range(max(len(own) - 9, 1) if own else 0):
            owners[tuple(own[k:k + 10])].add(str(item.item_id))
    expected = {}
    for i, text in texts.items():
        own, hit, items = words(text), set(), set()
        for size in {len(w) for w in owners}:
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in owners:
                    hit.update(range(k, k + size))
                    items |= owners[tuple(own[k:k + size])]
        expected[i] = {"n_words": len(own), "n_hit": len(hit), "n_items": len(items),
                       "items_sha256": sha256(",".join(sorted(items))), "contaminated": bool(hit)}
    assert by_document(queries.find_contamination(spark, sf0001)) == expected
    assert any(row["contaminated"] for row in expected.values())


def test_quality_is_predicted_for_every_document(spark, sf0001, texts):
    found = by_document(queries.classify_quality(spark, sf0001))
    assert found.keys() == texts.keys()
    for i, row in found.items():
        assert row["held_out"] == (fold(i, 5) == 0) and 0 <= row["score"] <= 1
        assert row["predicted"] == (row["score"] >= 0.3)


def test_pages_keep_their_keys(spark, sf0001):
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{sf0001}/pages.parquet").collect()}
    rows = queries.extract_main_text(spark, sf0001).collect()
    assert {r.page_id: r.url for r in rows} == pages and len(rows) == len(pages)
    for r in rows:
        assert r.n_chars == len(r.text) and r.text == r.text.strip() and "<p>" not in r.text


def test_rule_counts(spark, sf0001, texts):
    found = by_document(queries.judge_by_host(spark, sf0001))
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        words, row = SPACED.findall(text), found[i]
        windows = defaultdict(list)
        for k in range(len(words) - 2):
            windows[tuple(words[k:k + 3])].append(k)
        repeated = {k + n for places in windows.values() if len(places) > 1 for k in places for n in range(3)}
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(repeated)
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_sources_share_the_mix_by_weight(spark, sf0001, texts):
    source = {r.doc_id: r.source for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "source").collect()}
    size = {i: len(SPACED.findall(t)) for i, t in texts.items()}
    held = Counter()
    for i, s in source.items():
        held[s] += size[i]
    order = sorted(held, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    target, free, left = {}, set(order), 1.5 * sum(held.values())
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * share > 2 * held[s]}
        target |= {s: 2.0 * held[s] for s in full} if full else {s: weight[s] * share for s in free}
        left -= sum(2 * held[s] for s in full)
        free = free - full if full else set()

    found = by_document(queries.mix_sources(spark, sf0001))
    taken, largest = Counter(), Counter()
    for i, row in found.items():
        s = source[i]
        assert (row["size"], row["source_size"]) == (size[i], held[s])
        assert row["target"] == pytest.approx(target[s]) and 0 <= row["taken"] <= 2 * size[i]
        taken[s] += row["taken"]
        largest[s] = max(largest[s], size[i])
    assert found.keys() == texts.keys()
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in order)
    assert by_document(queries.mix_sources(spark, sf0001)) == found


def test_strings_of_400_bytes_that_start_twice_go(spark, sf0001, texts):
    data = {i: t.encode() for i, t in texts.items()}
    starts = Counter(hash(d[k:k + 400]) for d in data.values() for k in range(len(d) - 399))
    expected = {}
    for i, d in data.items():
        removed = bytearray(len(d))
        for k in range(len(d) - 399):
            if starts[hash(d[k:k + 400])] > 1:
                removed[k:k + 400] = b"\1" * 400
        expected[i] = {"n_bytes": len(d), "n_removed": sum(removed), "n_spans": len(re.findall(b"\1+", removed)),
                       "kept_sha256": sha256(bytes(b for b, gone in zip(d, removed) if not gone))}
    assert by_document(queries.cut_repeated_passages(spark, sf0001)) == expected
    assert any(row["n_removed"] for row in expected.values())


def test_fingerprints_and_their_components(spark, sf0001, texts):
    prints = {}
    for i, text in texts.items():
        words = SPACED.findall(text.translate(LOWER))
        shingles = [" ".join(words[k:k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    component = {}
    for first in sorted(prints):
        reached = [] if first in component else [first]
        while reached:
            i = reached.pop()
            component[i] = first
            reached += [j for j in prints if j not in component and j not in reached and (prints[i] ^ prints[j]).bit_count() <= 4]
    expected = {i: {"fingerprint": f"{p:016x}", "component_id": component[i]} for i, p in prints.items()}
    assert by_document(queries.link_near_duplicates(spark, sf0001)) == expected


def test_windows_of_20_words_stay_where_they_come_first(spark, sf0001, texts):
    seen, expected = set(), {}
    for i in sorted(texts):
        words = SPACED.findall(texts[i])
        removed = set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                removed.update(range(k, k + 20))
            seen.add(window)
        expected[i] = {"n_words": len(words), "n_removed": len(removed),
                       "kept_sha256": sha256(" ".join(w for k, w in enumerate(words) if k not in removed))}
    assert by_document(queries.cut_repeated_windows(spark, sf0001)) == expected
    assert any(row["n_removed"] for row in expected.values())
