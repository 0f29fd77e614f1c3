"""Ordered operators give the same result however Spark cuts and merges the ranges."""

import pytest
from pyspark.sql import functions as F

from helpers import duckdb_rows, spark_rows
from killfeed.catalog import JOBS
from killfeed.operators.positions import with_position
from killfeed.plans.reference_sql import ORACLES


@pytest.fixture(params=["true", "false"])
def merging(spark, request):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, request.param)
    yield
    spark.conf.unset(key)


@pytest.mark.parametrize("name", ["player_sessions", "player_rank", "clan_standings", "clan_ranking", "clan_switches", "clan_list", "clan_streaks", "clan_battles", "ingest_metrics"])
def test_jobs_are_exact_over_many_ranges(spark, data_root, merging, name):
    folder = f"{data_root}/sf0.1" if name != "ingest_metrics" else f"{data_root}/sf0.01"
    assert spark_rows(JOBS[name](spark, folder)) == duckdb_rows(folder, ORACLES[name])


def test_positions_of_many_players(spark, merging):
    players = spark.range(150_000).select(F.concat(F.lit("player "), "id").alias("nick"), (F.xxhash64("id") % 1000).alias("kills"))
    got = with_position(players, [F.col("kills").desc(), F.col("nick")]).toPandas()
    want = got.sort_values(["kills", "nick"], ascending=[False, True])
    assert list(want["position"]) == list(range(1, 150_001))
