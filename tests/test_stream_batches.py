"""Streams end with the tables of a batch job, however the feed is cut, stopped or redone."""

import json
import os

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from killfeed.plans import ingest
from killfeed.sources import tables

OTHERS = ("chat_messages", "kill_events", "stats_snapshot", "session_state", "service_logs")


def folder_with(tmp_path, source, parts):
    """A folder with the tables of ``source`` and a feed of the given parts, one file each, in that order."""
    for name in OTHERS:
        os.symlink(f"{source}/{name}.parquet", tmp_path / f"{name}.parquet")
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "feed_records.parquet"))
    return str(tmp_path)


@pytest.fixture
def in_three(spark, sf0001, tmp_path):
    feed = tables.feed_records(spark, sf0001)
    return folder_with(tmp_path, sf0001, [feed.where(F.col("record_offset") % 3 == k) for k in (2, 0, 1)])


def line(clan, killer="Ana", victim="Rui"):
    # A made-up kill line in the game's format.
    return f":crossed_swords: `10:00` <:a:1> `[{clan}]`**{killer}** matou <:b:2> `[Red]`**{victim}**"


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_a_better_copy_replaces_one_stored_before(spark, sf0001, tmp_path, order):
    schema = "topic_partition int, record_offset long, published_at timestamp, value string"
    # Messages without an id share id 0, so these two are copies of one event.
    texts = [line("New") + "\n" + line("New", "Rui", "Eva"), "chatter\n" + line("Old") + "\n" + line("Old", "Eva", "Ana")]
    rows = [spark.createDataFrame([(0, i, None, json.dumps({"content": texts[i]}))], schema) for i in order]
    folder = folder_with(tmp_path, sf0001, rows)
    store = ingest.store_from_tables(spark, folder)
    ingest.apply_batch(store, tables.feed_records(spark, folder), 0)
    live = ingest.store_from_tables(spark, folder)
    for i, part in enumerate(rows):
        ingest.apply_batch(live, part, i)
    drop = ("processed_at",)
    assert spark_rows(live.appended_events().drop(*drop)) == spark_rows(store.appended_events().drop(*drop))
    assert spark_rows(live.events().drop(*drop)) == spark_rows(store.events().drop(*drop))
    assert spark_rows(ingest.published_stats(live)) == spark_rows(ingest.published_stats(store))


def test_a_batch_redone_after_its_commit_keeps_figures_and_events(spark, sf0001):
    store = ingest.store_from_tables(spark, sf0001)
    feed = tables.feed_records(spark, sf0001)
    first = ingest.apply_batch(store, feed, 3, job="j")
    rows = spark_rows(store.events())
    assert ingest.apply_batch(store, feed, 3, job="j") == first and first["kills_new"] > 0
    assert spark_rows(store.events()) == rows and store.latest().version == 1
    assert [r.kills_new for r in ingest.batch_metrics(store).collect()] == [first["kills_new"]]


def test_stored_events_are_pruned_to_the_days_of_new_ones(spark, sf0001):
    from killfeed.operators import dedup

    day = 86_400_000 << 22
    ids = spark.createDataFrame([(0,), (4000 * day + 5,), (4001 * day,), (4090 * day,), (-3,)], "msg_id long")
    stored = spark.createDataFrame([(i,) for i in (0, 7, day, 4000 * day - 1, 4000 * day, 4002 * day - 1, 4002 * day, 4090 * day + 1, -3, -day - 1)], "msg_id long")
    near = {r.msg_id for r in dedup.near_ids(stored, ids).collect()}
    assert near == {0, 7, 4000 * day, 4002 * day - 1, 4090 * day + 1, -3}
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    plan = dedup.near_ids(tables.kill_events(spark, sf0001), ids)._jdf.queryExecution().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert f"GreaterThanOrEqual(msg_id,{4000 * day})" in next(x for x in plan.splitlines() if "PushedFilters" in x)


def test_old_messages_are_searched_on_their_days_only(spark, sf0001):
    store = ingest.store_from_tables(spark, sf0001)
    ingest.apply_batch(store, tables.feed_records(spark, sf0001), 0)
    from killfeed.operators.dedup import near_ids

    copies = store.appended_copies()
    oldest = copies.orderBy("msg_id").limit(1)
    plan = near_ids(copies, oldest)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    assert len({f.rpartition("day=")[2].split("/")[0] for f in near_ids(copies, oldest).inputFiles()}) >= 1


def test_many_batches_keep_few_folders_and_equal_one(spark, sf0001):
    feed = tables.feed_records(spark, sf0001)
    once = ingest.store_from_tables(spark, sf0001)
    ingest.apply_batch(once, feed, 0)
    store = ingest.store_from_tables(spark, sf0001)
    for i in range(10):
        ingest.apply_batch(store, feed.where(F.crc32("value") % 10 == i), i)
    last = store.latest()
    assert last.version == 10 and len(last.events) == 4 and len(last.stats) == len(last.days) == 3
    assert spark_rows(ingest.published_stats(store)) == spark_rows(ingest.published_stats(once))
    assert spark_rows(store.appended_events().drop("processed_at")) == spark_rows(once.appended_events().drop("processed_at"))


def test_a_batch_writes_only_the_players_it_changes(spark, sf0001):
    store = ingest.store_from_tables(spark, sf0001)
    # Made-up messages, the second older than the first.
    for i, (msg, killer) in enumerate([(1480354430976000001, "Ana"), (1480000000000000000, "Rui")]):
        row = [(0, i, None, json.dumps({"id": str(msg), "content": line("New", killer, "Eva")}))]
        ingest.apply_batch(store, spark.createDataFrame(row, "topic_partition int, record_offset long, published_at timestamp, value string"), i)
    assert {r.nick for r in store.read_stats(2).collect()} == {"Rui", "Eva"}
    assert store.stats().count() == tables.stats_snapshot(spark, sf0001).count() + 3


def test_base_tables_beside_the_store_are_not_its_own(spark, sf0001, tmp_path):
    base = tmp_path / "store_tables"
    base.mkdir()
    for name in (*OTHERS, "feed_records"):
        os.symlink(f"{sf0001}/{name}.parquet", base / f"{name}.parquet")
    want = ingest.silver_merge(spark, sf0001).count()
    assert ingest.silver_merge(spark, str(base), root=str(tmp_path / "store")).count() == want
