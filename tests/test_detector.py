"""The learned kill-line detector agrees with the grammar and finds kills in a format it has not seen."""

from pyspark.sql import functions as F

from killfeed.plans.detector import FLAG_AT, score_lines
from killfeed.sources import tables


def says_kill():
    return F.col("kill_probability") >= FLAG_AT


def test_held_out_accuracy(spark, sf001):
    scored = score_lines(tables.feed_records(spark, sf001)).where("held_out")
    assert scored.agg(F.avg((says_kill() == F.col("grammar_kill")).cast("double"))).first()[0] >= 0.95


def test_a_changed_format_is_flagged(spark, sf001):
    drifted = F.col("record_offset") % 3 == 0
    records = tables.feed_records(spark, sf001).withColumn(
        "value", F.when(drifted, F.replace("value", F.lit("matou"), F.lit("eliminou"))).otherwise(F.col("value")))
    scored = score_lines(records).where(~F.col("grammar_kill")).cache()
    new = F.col("line").rlike(r"\*\*.+eliminou.+\*\*.+\*\*")
    found, missed = scored.where(new).agg(F.count_if(says_kill()), F.count_if(~says_kill())).first()
    assert found > 50 and found > 9 * missed
    talk = scored.where(~F.col("line").contains("**"))
    assert talk.agg(F.avg(says_kill().cast("double"))).first()[0] < 0.02


def test_records_are_decoded_once(spark, sf001):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    records = tables.feed_records(spark, sf001).limit(500).localCheckpoint()
    score_lines(records.mapInArrow(counted, records.schema)).write.format("noop").mode("overwrite").save()
    assert read.value == 500
