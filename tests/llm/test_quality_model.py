import numpy as np
from pyspark.sql import functions as F

from killfeed.llm import quality_model as q


def test_trees_learn_a_rule_of_two_statistics():
    rng = np.random.default_rng(1)
    x = rng.random((4000, q.N_STATISTICS))
    y = ((x[:, 2] > 0.6) ^ (x[:, 5] > 0.3)).astype(int)
    model = q.fit(x[:3000], y[:3000])
    assert ((q.predict(model, x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def test_held_out_accuracy_on_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    rows = q.quality(docs, labels, ~held).where(held).join(labels, "doc_id").select("score", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == k] for k in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.9


def test_odd_rows_get_scores(frame, spark):
    docs = frame([(1, None), (2, ""), (2, ""), (3, "word " * 50_000), (4, "#")])
    for labels in ([], [(1, 1), (1, 0), (2, None), (3, 1)]):
        got = q.quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"), F.lit(True)).collect()
        assert sorted(r.doc_id for r in got) == [1, 2, 2, 3, 4] and all(0 <= r.score <= 1 for r in got)
    assert q.quality(frame([]), spark.createDataFrame([], "doc_id long, quality int"), F.lit(True)).count() == 0
