"""Laws the player tables obey, checked on the real tables."""

from pyspark.sql import functions as F

from helpers import duckdb_rows, spark_rows
from killfeed.catalog import JOBS
from killfeed.operators.dedup import compact_events
from killfeed.operators.players import merge_player_stats, player_stats
from killfeed.plans.reference_sql import ORACLES
from killfeed.sources import tables
from killfeed.sources.tables import STATS_COLUMNS


def test_many_small_chunks_change_nothing(spark, sf001):
    """With many tiny range chunks, busy players span several chunks; the result is the same."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "97")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = spark_rows(JOBS["player_stats"](spark, sf001))
        sessions = spark_rows(JOBS["player_sessions"](spark, sf001))
        switches = spark_rows(JOBS["clan_switches"](spark, sf001))
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert got == duckdb_rows(sf001, ORACLES["player_stats"])
    assert sessions == duckdb_rows(sf001, ORACLES["player_sessions"])
    assert switches == duckdb_rows(sf001, ORACLES["clan_switches"])


def test_split_merge_equals_full_rebuild(spark, sf001):
    events = compact_events(tables.kill_events(spark, sf001))
    cut = events.select(F.percentile_approx("msg_id", 0.5)).first()[0]
    first = player_stats(events.where(F.col("msg_id") <= cut))
    merged = merge_player_stats(first, events.where(F.col("msg_id") > cut)).select(*STATS_COLUMNS)
    assert spark_rows(merged) == spark_rows(player_stats(events))


def test_order_and_repeats_do_not_matter(spark, sf001):
    raw = tables.kill_events(spark, sf001)
    shuffled = raw.unionByName(raw).repartition(13, "victim")
    assert spark_rows(player_stats(compact_events(shuffled))) == spark_rows(player_stats(compact_events(raw)))


def test_stats_laws(spark, odd):
    s = JOBS["player_stats"](spark, odd)
    n_events = JOBS["compact_kill_events"](spark, odd).count()
    tot = s.agg(F.sum("kills"), F.sum("deaths")).first()
    assert tot[0] == tot[1] == n_events
    assert s.where((F.col("cur_kill_streak") > 0) & (F.col("cur_death_streak") > 0)).count() == 0
    assert s.where((F.col("kill_streak") < F.col("cur_kill_streak")) | (F.col("death_streak") < F.col("cur_death_streak"))).count() == 0


def test_strict_rows_are_lenient_rows(spark, odd):
    strict = JOBS["parse_kills_strict"](spark, odd)
    lenient = JOBS["parse_kills"](spark, odd)
    assert strict.subtract(lenient).count() == 0


def test_decoded_and_quarantined_partition_the_records(spark, odd):
    d = JOBS["decode_messages"](spark, odd).select("topic_partition", "record_offset")
    q = JOBS["quarantine_messages"](spark, odd).select("topic_partition", "record_offset")
    all_ = tables.feed_records(spark, odd).select("topic_partition", "record_offset")
    assert d.count() + q.count() == all_.count()
    assert d.unionByName(q).distinct().count() == all_.count()


def test_approximate_answers_within_bounds(spark, sf001):
    exact = {r.day: r.n for r in duckdb_exact_players(spark, sf001)}
    for r in JOBS["approx_players_per_day"](spark, sf001).collect():
        assert abs(r.players - exact[r.day]) <= 0.05 * exact[r.day]
    kills = sorted(r.kills for r in JOBS["player_totals"](spark, sf001).collect())
    n = len(kills)
    q = JOBS["approx_kill_quantiles"](spark, sf001).first()
    for p, v in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
        ranks = [i + 1 for i, k in enumerate(kills) if k == v]
        assert any((p - 0.01) * n <= rk <= (p + 0.01) * n for rk in ranks)


def duckdb_exact_players(spark, folder):
    from killfeed.functions.snowflake import snowflake_ms, utc_date
    from killfeed.operators.players import participations

    ev = compact_events(tables.kill_events(spark, folder)).where(F.col("msg_id") != 0)
    p = participations(ev).select(utc_date(snowflake_ms(F.col("msg_id"))).alias("day"), "nick")
    return p.groupBy("day").agg(F.count_distinct("nick").alias("n")).collect()


def test_no_python_in_batch_plans(spark, sf001):
    for name in ("player_stats", "parse_kills", "merge_player_stats", "clan_standings", "ingest_metrics"):
        plan = JOBS[name](spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name
