"""Stages of the corpus pipeline on small made-up documents and on the tables."""

import corpus_pipeline as p


def test_planted_cases_go_and_others_stay(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept, last = docs, None
    for name, stage in p.STAGES:
        last, kept = kept, stage(spark, kept, sf001)
        assert kept.columns == docs.columns + (["copies"] if name == "source mixing" else [])
        kept = spark.createDataFrame(kept.toPandas(), kept.schema)
        assert 0.5 * last.count() < kept.count() <= last.count()
    assert kept.where("n_chars <> length(text)").isEmpty()
    assert {r.copies for r in kept.select("copies").distinct().collect()} == {1, 2}


def test_all_stages_run_on_null_and_empty_texts(spark, sf0001):
    schema = "doc_id long, text string, lang string, source string, n_chars long, size string"
    docs = spark.createDataFrame([(1, None, None, None, None, "x"), (2, "", "en", "a", 0, None), (3, "é" * 300 + "x", "fr", "a", 301, None)], schema)
    for rows in (docs, docs.limit(0)):
        for _, stage in p.STAGES:
            assert stage(spark, rows, sf0001).count() <= 3


def test_one_of_the_rows_that_repeat_a_document_stays_whole(spark, sf0001):
    text = " ".join(f"word{i}" for i in range(300))
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(1, text, "en", "a", len(text))] * 3 + [(2, "another short text", "en", "a", 18)] * 2, schema)
    stages = dict(p.STAGES)
    kept = stages["near-duplicates"](spark, docs, sf0001)
    kept = stages["repeated passages"](spark, kept, sf0001)
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, text), (2, "another short text")]
    for name in ("benchmark decontamination", "source mixing"):
        assert stages[name](spark, docs, sf0001).count() <= docs.count()


def test_run_writes_each_stage(spark, sf0001):
    assert p.run(spark, sf0001).count() > 0


def test_a_short_passage_that_repeats_is_cut(spark, sf0001):
    own = [" ".join(f"{w}{k}" for k in range(120)) for w in ("alpha", "beta", "gamma")]
    passage = " ".join(f"w{k:03d}" for k in range(55))
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(i, f"{t} {passage} {t[::-1]}" if i < 2 else t, "en", "a", 1) for i, t in enumerate(own)], schema)
    assert len(passage) < 400
    got = {r.doc_id: r.text for r in dict(p.STAGES)["repeated passages"](spark, docs, sf0001).collect()}
    assert "w030" not in got[0] + got[1] and got[2] == own[2]
    # The ends of the surrounding words are alike too.
    assert all(got[i].startswith(own[i][:-5]) and got[i].endswith(own[i][::-1][5:]) for i in (0, 1))
