"""Live streak alerts equal a plain walk through all new events, however the stream is cut."""

import os

import pytest
from killfeed.operators.players import participations
from killfeed.operators.streaks import streaks_reached
from killfeed.plans import feed
from killfeed.sources import tables

COLUMNS = ("nick", "clan", "streak", "msg_id", "victim", "minute")


def walked(spark, folder):
    """The alerts by a loop over the new events in order."""
    streak = {r.nick: r.cur_kill_streak for r in tables.stats_snapshot(spark, folder).collect()}
    alerts = []
    for e in sorted(feed.new_kills(spark, folder).collect(), key=lambda e: (e.msg_id, e.line_no, e.killer.encode(), e.victim.encode(), e.minute)):
        streak[e.killer] = streak.get(e.killer, 0) + 1
        if streak[e.killer] in (3, 5, 10):
            alerts.append((e.killer, e.killer_clan, streak[e.killer], e.msg_id, e.victim, e.minute))
        streak[e.victim] = 0
    return sorted(alerts, key=repr)


def test_streaks_go_on_over_chunks_and_from_stored_ones(spark):
    # Made-up events: Ana kills without end and dies once, after her 30th kill here.
    events = spark.range(60).selectExpr("id AS msg_id", "0 AS line_no", "'10:00' AS minute", "IF(id = 30, 'Eva', 'Ana') AS killer", "'R' AS killer_clan",
                                        "IF(id = 30, 'Ana', 'Rui') AS victim", "'B' AS victim_clan")
    entering = spark.createDataFrame([("Ana", 4)], "nick string, cur_kill_streak long")
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = streaks_reached(participations(events), entering, (5, 20, 29)).select("nick", "streak", "msg_id")
        assert sorted(map(tuple, got.collect())) == [("Ana", 5, 0), ("Ana", 5, 35), ("Ana", 20, 15), ("Ana", 20, 50), ("Ana", 29, 24), ("Ana", 29, 59)]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
