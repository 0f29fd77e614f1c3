"""Tables written between steps."""

from pyspark.sql import functions as F

from killfeed.session import Scratch


def test_joins_leave_a_dealt_table_in_place(spark):
    rows = spark.range(1000).select(F.concat(F.lit("k"), F.col("id") % 100).alias("key"), "id")
    dealt = Scratch(spark, "test").save_dealt(rows, "rows", "key")
    other = rows.groupBy("key").agg(F.sum("id").alias("total"))
    joined = dealt.hint("merge").join(other, "key", "left")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 1
    assert sorted(joined.collect()) == sorted(rows.join(other, "key").collect())
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("dealt_")]
