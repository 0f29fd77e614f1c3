"""Who fights whom: head-to-head scorecards, nemesis and prey, revenge, clan matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.snowflake import exact_div, snowflake_ms
from .inputs import stored_events

# A player who kills their killer within this time of dying has taken revenge.
REVENGE_MS = 10 * 60 * 1000


def _non_self(events: DataFrame) -> DataFrame:
    return events.where(F.col("killer") != F.col("victim"))


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    ev = _non_self(stored_events(spark, folder))
    a = F.least("killer", "victim")
    b = F.greatest("killer", "victim")
    pairs = ev.select(a.alias("a"), b.alias("b"), "killer").groupBy("a", "b").agg(
        F.count_if(F.col("killer") == F.col("a")).alias("a_kills_b"),
        F.count_if(F.col("killer") == F.col("b")).alias("b_kills_a"),
    )
    return pairs.select(
        "a", "b", "a_kills_b", "b_kills_a",
        (F.col("a_kills_b") + F.col("b_kills_a")).alias("total"),
        F.when(F.col("a_kills_b") > F.col("b_kills_a"), F.col("a"))
        .when(F.col("b_kills_a") > F.col("a_kills_b"), F.col("b")).alias("leader"),
    )


def nemesis_of(events: DataFrame) -> DataFrame:
    """Per nick on either side of a non-self event: nemesis and prey with their counts."""
    counts = _non_self(events).groupBy("killer", "victim").agg(F.count(F.lit(1)).alias("c"))
    sides = counts.select(F.inline(F.array(
        F.struct(F.col("victim").alias("nick"), F.lit(True).alias("lost"), F.col("killer").alias("other"), F.col("c")),
        F.struct(F.col("killer").alias("nick"), F.lit(False).alias("lost"), F.col("victim").alias("other"), F.col("c")),
    )))

    # Most events first, then the smallest nick: the minimum of (-count, nick).
    def top(side):
        return F.min(F.when(side, F.struct((-F.col("c")).alias("n"), F.col("other").alias("o"))))

    best = sides.groupBy("nick").agg(top(F.col("lost")).alias("a"), top(~F.col("lost")).alias("b"))
    return best.select(
        "nick", F.col("a.o").alias("nemesis"), F.coalesce(-F.col("a.n"), F.lit(0)).cast("long").alias("nemesis_kills"),
        F.col("b.o").alias("prey"), F.coalesce(-F.col("b.n"), F.lit(0)).cast("long").alias("prey_kills"),
    )


def nemesis(spark: SparkSession, folder: str) -> DataFrame:
    return nemesis_of(stored_events(spark, folder))


def clan_vs_clan(spark: SparkSession, folder: str) -> DataFrame:
    ev = stored_events(spark, folder)
    return ev.groupBy("killer_clan", "victim_clan").agg(
        F.count(F.lit(1)).alias("kills"),
        F.count_if(F.col("killer") == F.col("victim")).alias("self_kills"),
    )


def self_kills(spark: SparkSession, folder: str) -> DataFrame:
    ev = stored_events(spark, folder).where(F.col("killer") == F.col("victim"))
    return ev.groupBy(F.col("killer").alias("nick")).agg(F.count(F.lit(1)).alias("self_kills"))


def revenge_kills(spark: SparkSession, folder: str, within_ms: int = REVENGE_MS) -> DataFrame:
    """Per player killed by others: deaths, how many they avenged by killing the killer soon after, and the fastest revenge.

    Times are those of the messages, so events without a message id don't count;
    a revenge comes in a later millisecond. Each two players' fights are cut into
    spans of ``within_ms``, and every kill is also shown to the span before its
    own. A task thus compares two spans, however long two players' history is.
    """
    events = _non_self(stored_events(spark, folder)).where(F.col("msg_id") != 0)
    fights = events.select("killer", "victim", F.least("killer", "victim").alias("a"), F.greatest("killer", "victim").alias("b"),
                           snowflake_ms(F.col("msg_id")).alias("ms"))
    shown = fights.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("early")).withColumn(
        "span", exact_div(F.col("ms"), within_ms) - F.col("early"))
    soon = Window.partitionBy("a", "b", "span").orderBy("ms").rangeBetween(1, within_ms)
    by_a, by_b = (F.min(F.when(F.col("killer") == F.col(side), F.col("ms"))).over(soon) for side in ("a", "b"))
    answered = shown.withColumn("answer", F.when(F.col("victim") == F.col("a"), by_a).otherwise(by_b)).where("early = 0")
    return answered.groupBy(F.col("victim").alias("nick")).agg(
        F.count("*").alias("deaths"), F.count("answer").alias("avenged"), F.min(F.col("answer") - F.col("ms")).alias("fastest_ms"))
