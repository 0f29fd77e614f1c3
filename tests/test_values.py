"""Values of jobs that no reference SQL covers, on small made-up rows or recomputed from their parts."""

import json
import os

import pytest
from pyspark.sql import functions as F

from helpers import duckdb_rows, spark_rows
from killfeed.operators.graph import bradley_terry, pagerank
from killfeed.plans import feed, ingest, leagues, players, rivals
from killfeed.plans.reference_sql import ORACLES
from killfeed.sources import tables
from killfeed.sources.envelopes import classify_records


@pytest.fixture
def small(spark, sf0001, tmp_path):
    """A channel with five made-up messages, of which ids 20 and 30 lie between the cursor and the stop."""
    rows = [(i, t, None) for i, t in (("10", "a"), ("30", "ção \"x\""), ("20", None), ("20", None), ("40", "d"), ("x", "e"))]
    spark.createDataFrame(rows, tables.CHAT_MESSAGES).write.parquet(str(tmp_path / "chat_messages.parquet"))
    spark.createDataFrame([(5, 40, 30, 10)], tables.SESSION_STATE).write.parquet(str(tmp_path / "session_state.parquet"))
    for name in ("kill_events", "stats_snapshot"):
        os.symlink(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_replay_of_a_range_adds_its_events_once(spark, sf0001, tmp_path):
    added = ingest.replay_range(spark, sf0001, root=str(tmp_path / "s"))
    rows = spark_rows(added)
    assert rows and spark_rows(ingest.replay_range(spark, sf0001, root=str(tmp_path / "s"))) == rows
    assert added.where("msg_id <= 1480354430976000000 or msg_id >= 1485427861094400000").isEmpty()
    key = ["msg_id", "killer", "victim", "minute"]
    assert added.join(tables.kill_events(spark, sf0001), key).isEmpty()
    assert spark.read.parquet(str(tmp_path / "s/session_state")).first().last_msg_id > 1480354430976000000


def test_archive_keeps_each_record_once(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(feed, "OFFSETS_PER_BLOCK", 7)
    path = str(tmp_path / "archive")
    report = spark_rows(feed.archive_stream(spark, sf0001, path))
    assert report == duckdb_rows(sf0001, ORACLES["archive_stream"])
    assert spark_rows(feed.archive_stream(spark, sf0001, path)) == report
    kept = spark.read.schema(tables.FEED_RECORDS).parquet(path).drop("day")
    assert spark_rows(kept) == spark_rows(tables.feed_records(spark, sf0001))


def test_gold_publish_and_player_card(spark, sf0001):
    assert spark_rows(ingest.gold_publish(spark, sf0001)) == spark_rows(players.merge_player_stats(spark, sf0001))
    card = players.player_card(spark, sf0001).first()
    own = tables.stats_snapshot(spark, sf0001).where(F.col("nick") == card.nick).first()
    assert (card.kills, card.deaths) == (own.kills, own.deaths)
    fights = rivals.nemesis(spark, sf0001).where(F.col("nick") == card.nick).first()
    assert card.nemesis == fights.nemesis


@pytest.mark.parametrize("value", ['{"id":"1"} x', '{"id":"1"}{"id":"2"}', '{"id":"1"},{"id":"2"}', '{"id":"1"}] x', '{"id":"1"}} x', '{"id":"1"', "[1]", "x"])
def test_a_record_is_one_json_object_alone(spark, value):
    bad = spark.createDataFrame([(0, 1, None, value), (0, 2, None, ' {"id":"7","content":"c"}\n')], tables.FEED_RECORDS)
    assert {(r.record_offset, r.reason, r.msg_id) for r in classify_records(bad).collect()} >= {(2, None, 7)}
    assert classify_records(bad).where("record_offset = 1").first().reason == "bad_json"


def test_negative_counts_are_reported(spark, tmp_path):
    row = [("a", "c", 3, -1, None, 1, 0, 0, 0), ("b", "c", -1, -1, None, 0, 0, 0, 0)]
    spark.createDataFrame(row, tables.STATS_SNAPSHOT).write.parquet(str(tmp_path / "stats_snapshot.parquet"))
    got = players.validate_stats_snapshot(spark, str(tmp_path)).where("rule = 'negative'")
    assert {r.nick for r in got.collect()} == {"a", "b"}


def test_ratings_raise_unless_they_converge(spark):
    events = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "c")], "killer string, victim string")
    for rate, limit in ((pagerank, "max_iter"), (bradley_terry, "max_newton")):
        with pytest.raises(RuntimeError):
            rate(events, **{limit: 1})


def test_daily_elo_and_lookalikes(spark, tmp_path):
    day = 86_400_000 << 22
    kills = [(day, "a", "b"), (day + 1, "b", "a"), (day + 2, "a", "c"), (3 * day, "c", "a"), (3 * day, "d", "d")]
    spark.createDataFrame([(m, 0, "10:00", "x", k, "y", v, None) for m, k, v in kills * 2], tables.KILL_EVENTS).write.parquet(str(tmp_path / "kill_events.parquet"))
    ratings, events = dict.fromkeys("abcd", 1000.0), dict.fromkeys("abcd", 0)
    for group in (kills[:3], kills[3:4]):
        change, n = dict.fromkeys("abcd", 0.0), dict.fromkeys("abcd", 0)
        for _, k, v in group:
            gain = 1 - 1 / (1 + 10 ** ((ratings[v] - ratings[k]) / 400))
            change[k], change[v], n[k], n[v] = change[k] + gain, change[v] - gain, n[k] + 1, n[v] + 1
        ratings = {p: r + min(32, 700 / max(n[p], 1)) * change[p] for p, r in ratings.items()}
        events = {p: events[p] + n[p] for p in events}
    got = {r.nick: r for r in leagues.daily_elo(spark, str(tmp_path)).collect()}
    assert {p: r.events for p, r in got.items()} == events and {p: r.rating for p, r in got.items()} == pytest.approx(ratings)

    nicks = ["José", "JOSÉ", "Jose", "Rei 7", "REI7", "ß", "SS", "x"]
    spark.createDataFrame([(n, "c", 1, 1, None, 0, 0, 0, 0) for n in nicks], tables.STATS_SNAPSHOT).write.parquet(str(tmp_path / "stats_snapshot.parquet"))
    groups = {(r.group_nick, r.nicks) for r in leagues.lookalike_nicks(spark, str(tmp_path)).collect()}
    assert groups == {("JOSÉ", 2), ("REI7", 2), ("SS", 2)}


def test_revenge_is_found_across_spans_and_ends_in_time(spark, tmp_path):
    kills = [("A", "B", 599_000), ("B", "A", 601_000), ("A", "B", 601_000), ("B", "C", 5), ("C", "B", 600_005), ("C", "D", 7), ("D", "C", 600_008),
             ("A", "A", 8)]
    rows = [((ms << 22) + i, None, "x", "k", killer, "k", victim, None) for i, (killer, victim, ms) in enumerate(kills)]
    rows.append((0, None, "x", "k", "D", "k", "B", None))
    spark.createDataFrame(rows, tables.KILL_EVENTS).write.parquet(str(tmp_path / "kill_events.parquet"))
    assert {tuple(r) for r in rivals.revenge_kills(spark, str(tmp_path)).collect()} == {
        ("A", 1, 0, None), ("B", 3, 1, 2000), ("C", 2, 1, 600_000), ("D", 1, 0, None)}
