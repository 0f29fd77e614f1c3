"""Writing jobs: reruns change nothing, and streams end where batch jobs do."""

from pyspark.sql import functions as F

from helpers import spark_rows
from killfeed.catalog import JOBS
from killfeed.operators.players import player_stats
from killfeed.plans import ingest
from killfeed.session import new_run_dir
from killfeed.sources import tables


def test_ingest_twice_changes_nothing(spark, sf0001):
    root = new_run_dir(spark, "t-ingest")
    once = spark_rows(ingest.ingest_feed(spark, sf0001, root))
    events_once = spark_rows(ingest.store_from_tables(spark, sf0001, root).events())
    twice = spark_rows(ingest.ingest_feed(spark, sf0001, root))
    assert once == twice
    assert spark_rows(ingest.store_from_tables(spark, sf0001, root).events()) == events_once


def test_ingest_equals_merge_and_silver(spark, sf0001):
    assert spark_rows(JOBS["ingest_feed"](spark, sf0001)) == spark_rows(JOBS["merge_player_stats"](spark, sf0001))
    merged = JOBS["silver_merge"](spark, sf0001)
    base = tables.kill_events(spark, sf0001)
    new = JOBS["new_kills"](spark, sf0001)
    assert merged.count() == base.count() + new.count()
    assert merged.where(F.col("processed_at").isNull()).count() == base.where(F.col("processed_at").isNull()).count()


def test_replay_equals_ingest(spark, sf0001):
    assert spark_rows(JOBS["replay_session"](spark, sf0001)) == spark_rows(JOBS["ingest_feed"](spark, sf0001))


def test_evolve_twice_changes_nothing_more(spark, sf0001, tmp_path):
    from killfeed.plans.events import evolve_event_schema

    first = evolve_event_schema(spark, sf0001, out_dir=str(tmp_path / "kill_events.parquet"))
    assert first.where(F.col("processed_at").isNull()).count() == 0
    assert first.count() == tables.kill_events(spark, sf0001).count()
    assert spark_rows(evolve_event_schema(spark, str(tmp_path), out_dir=str(tmp_path / "again"))) == spark_rows(first)
    assert not (tmp_path / "again").exists()


def test_evolve_rewrites_only_files_with_gaps(spark, sf0001, tmp_path):
    from killfeed.plans.events import evolve_event_schema

    events = tables.kill_events(spark, sf0001)
    table = str(tmp_path / "kill_events.parquet")
    events.drop("processed_at").coalesce(1).write.parquet(f"{table}/format=1 old")
    current = events.withColumn("processed_at", F.timestamp_seconds(F.lit(5)))
    current.coalesce(1).write.parquet(f"{table}/format=2 new")
    evolved = evolve_event_schema(spark, str(tmp_path), out_dir=str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == events.count()
    at = {r.processed_at: r["count"] for r in evolved.groupBy("processed_at").count().collect()}
    assert len(at) == 2 and set(at.values()) == {events.count()}
    plain = events.drop("processed_at")
    assert spark_rows(evolved.drop("processed_at")) == spark_rows(plain.union(plain))
    assert sum("new" in path for path in evolved.inputFiles()) == 1
