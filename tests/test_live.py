"""The live service against a replay of the same messages, and reports about past days."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import duckdb_rows, spark_rows
from killfeed.operators.players import player_stats
from killfeed.plans import clans, feed, ingest, live, players, session
from killfeed.plans.inputs import stored_events
from killfeed.session import new_run_dir
from killfeed.sources import tables


@pytest.fixture
def messages_in_parts(spark, sf0001, tmp_path):
    for name in ("kill_events", "stats_snapshot", "session_state"):
        os.symlink(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    chat = tables.chat_messages(spark, sf0001)
    for k in (2, 0, 1):
        chat.where(F.crc32("id") % 3 == k).coalesce(1).write.mode("append").parquet(str(tmp_path / "chat_messages.parquet"))
    return str(tmp_path)


def test_live_service_equals_a_replay_however_messages_come(spark, sf0001, messages_in_parts):
    after, stop = tables.session_state(spark, sf0001).select("last_msg_id", "stop_id").first()
    root = new_run_dir(spark, "t-replay")
    added = ingest.replay_range(spark, sf0001, after, stop, root)
    want = spark_rows(ingest.published_stats(ingest.store_from_tables(spark, sf0001, root)))
    assert added.count() > 0

    service = new_run_dir(spark, "t-live")
    assert spark_rows(live.collect_live(spark, messages_in_parts, service, files=1)) == want
    store = ingest.store_from_tables(spark, messages_in_parts, f"{service}/store")
    assert spark_rows(store.appended_events().select(*added.columns)) == spark_rows(added)
    state = live.collected(spark, service).first()
    ids = [int(r.id) for r in tables.chat_messages(spark, sf0001).select("id").collect() if r.id.isdigit()]
    assert state.last_msg_id == max(i for i in ids if i > after and (not stop or i < stop))
    assert state.reached_stop == any(stop and i >= stop for i in ids)

    # The same messages once more, after a restart.
    tables.chat_messages(spark, sf0001).coalesce(1).write.mode("append").parquet(f"{messages_in_parts}/chat_messages.parquet")
    assert spark_rows(live.collect_live(spark, messages_in_parts, service)) == want


def test_without_messages_stats_stay(spark, sf0001, tmp_path):
    for name in ("kill_events", "stats_snapshot", "session_state"):
        os.symlink(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    tables.chat_messages(spark, sf0001).limit(0).write.parquet(str(tmp_path / "chat_messages.parquet"))
    assert spark_rows(live.collect_live(spark, str(tmp_path))) == spark_rows(tables.stats_snapshot(spark, sf0001))


def test_history_holds_the_stats_of_every_past_day(spark, sf0001):
    history = players.stats_history(spark, sf0001).persist()
    events = stored_events(spark, sf0001)
    columns = tables.STATS_COLUMNS
    assert spark_rows(history.where("valid_to is null").select(*columns)) == spark_rows(player_stats(events))
    day = "2026-03-10"
    until = events.where(F.to_date(F.timestamp_millis(F.shiftright("msg_id", 22) + F.lit(1420070400000))) <= day)
    at = history.where((F.col("valid_from") <= day) & (F.coalesce("valid_to", F.lit("9999-12-31").cast("date")) >= day))
    assert spark_rows(at.select(*columns)) == spark_rows(player_stats(until))


DELAYS = """
WITH d AS (
  SELECT msg_id, floor((epoch_us(min(processed_at)) - ((msg_id >> 22) + 1420070400000) * 1000) / 1000.0)::BIGINT AS delay
  FROM kill_events WHERE msg_id <> 0 AND processed_at IS NOT NULL GROUP BY msg_id)
SELECT make_timestamp(((msg_id >> 22) + 1420070400000) * 1000)::DATE AS day, count(*), quantile_disc(delay, 0.5), quantile_disc(delay, 0.99) FROM d GROUP BY 1
"""


def test_delays_to_the_store_equal_sql(spark, sf0001):
    got = feed.delivery_delay(spark, sf0001)
    assert got.where("published > 0").count() > 0
    assert spark_rows(got.where("stored > 0").select("day", "stored", "store_p50_ms", "store_p99_ms")) == duckdb_rows(sf0001, DELAYS)


def test_battle_map_adds_up_to_the_battles(spark, sf0001):
    found = clans.clan_battle_map(spark, sf0001)
    assert found.where("a_wins + b_wins + draws <> battles or a_share not between 0 and 1").isEmpty()
    assert found.agg(F.sum("battles")).first()[0] == clans.clan_battles(spark, sf0001).count()


def test_session_span_comes_from_file_footers(spark, sf0001):
    with session.settings(spark, session._FROM_FOOTERS):
        span = session._spanned(tables.kill_events(spark, sf0001))
        assert "PushedAggregation: [COUNT(*), MIN(msg_id), MAX(msg_id)]" in span._jdf.queryExecution().toString()
    assert tuple(session._id_span(spark, sf0001)) == tuple(_ for _ in session._spanned(tables.kill_events(spark, sf0001)).first())
