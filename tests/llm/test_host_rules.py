import random
import re

from pyspark.sql import functions as F

from killfeed.llm.host_rules import apply_rules, repeated_words


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_counts_equal_plain_loops(frame):
    rng = random.Random(5)
    docs = [(i, "".join(rng.choice(["a", "b", " ", "\n", "#", "é", " ", "\r", "a b a\n"]) for _ in range(rng.randrange(60)))) for i in range(200)]
    docs += [(300, None), (301, ""), (302, "x\n" * 5000)]
    got = {r.doc_id: r for r in apply_rules(frame(docs)).collect()}
    for i, text in docs:
        if i != 302:
            assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == plain(text)
    assert (got[302].n_dup_lines, got[302].n_repeat_words, got[302].base_failed) == (4999, 5000, True)
    assert repeated_words([b"a"] * 3) == 0


def test_small_hosts_are_judged_by_what_is_usual(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good if i % 10 else "", f"h{i % 40}") for i in range(2000)]
    rows += [(5000 + i, good if i % 10 == 0 else "short", "junk") for i in range(200)] + [(9000, good, None), (9001, "", "once"), (9002, good, "once")]
    got = apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    rates = {r.host: r.host_rate for r in got.select("host", "host_rate").distinct().collect()}
    assert rates["junk"] > 0.8 and rates["once"] < 0.5 and rates[None] is None
    kept = {r.doc_id for r in got.where("kept").collect()}
    assert 5000 not in kept and {9000, 9002, 1} <= kept and 9001 not in kept
    assert got.where(F.col("host") == "junk").where("not base_failed").count() == 20


def test_empty_table(frame):
    assert apply_rules(frame([])).count() == 0
