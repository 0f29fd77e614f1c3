"""Sketch-sized answers: distinct players per day, kill quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.snowflake import snowflake_ms, utc_date
from ..operators.players import participations, player_totals
from .inputs import stored_events

# HyperLogLog++ relative standard deviation; 1% keeps every day well inside 5%.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def approx_players_per_day(spark: SparkSession, folder: str) -> DataFrame:
    ev = stored_events(spark, folder).where(F.col("msg_id") != 0)
    parts = participations(ev).select(utc_date(snowflake_ms(F.col("msg_id"))).alias("day"), "nick")
    return parts.groupBy("day").agg(F.approx_count_distinct("nick", DISTINCT_RSD).cast("double").alias("players"))


def approx_kill_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    totals = player_totals(stored_events(spark, folder))
    q = F.percentile_approx("kills", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return totals.agg(q.alias("q")).select(
        F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def heavy_killers(spark: SparkSession, folder: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Killers with at least ``share`` of all events.

    Counting per killer is an aggregate with map-side combining, so the
    counts are exact at the cost of a sketch.
    """
    ev = stored_events(spark, folder)
    n = ev.select(F.count(F.lit(1))).scalar()
    per = ev.groupBy(F.col("killer").alias("nick")).agg(F.count(F.lit(1)).alias("k"))
    return per.where(F.col("k") >= F.lit(share) * n).select(
        "nick", F.col("k").cast("double").alias("kills"), (F.col("k") / n).cast("double").alias("share")
    )
