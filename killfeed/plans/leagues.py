"""Players over longer times: weekly rankings, retention, day-by-day ratings, and nicks that look alike."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.snowflake import snowflake_ms, utc_date
from ..operators.players import participations
from ..session import Scratch
from ..sources import tables
from .inputs import stored_events

#: Rating of a new player, and the most that one event and one day can change it by.
START, PER_EVENT, PER_DAY = 1000.0, 32.0, 700.0

# Unicode's white space.
SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")


def _weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Participations of events with a message time, with the Monday of their week."""
    parts = participations(stored_events(spark, folder).where("msg_id <> 0"))
    return parts.select("nick", "side_rank", F.trunc(utc_date(snowflake_ms(F.col("msg_id"))), "week").alias("week"))


def weekly_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Each week's players ranked by kills, with their movement since the week before."""
    counts = _weekly(spark, folder).groupBy("week", "nick").agg(
        F.count_if(F.col("side_rank") == 0).alias("kills"), F.count_if(F.col("side_rank") == 1).alias("deaths"))
    # Ranks come from how many players have each number of kills, which is a short list per week.
    above = Window.partitionBy("week").orderBy(F.col("kills").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.groupBy("week", "kills").agg(F.count("*").alias("n")).select(
        "week", "kills", (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).alias("rank"))
    ranked = counts.join(ranks, ["week", "kills"])
    own = Window.partitionBy("nick").orderBy("week")
    last_week = F.lag("week").over(own) == F.date_sub("week", 7)
    return ranked.withColumn("previous_rank", F.when(last_week, F.lag("rank").over(own))).select(
        "week", "nick", "kills", "deaths", "rank", "previous_rank", (F.col("previous_rank") - F.col("rank")).alias("rank_change"))


def player_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the players who first appeared in a week, how many are active in it and in each later week."""
    active = _weekly(spark, folder).select("nick", "week").distinct()
    active = active.withColumn("cohort_week", F.min("week").over(Window.partitionBy("nick")))
    counts = active.groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_no")).agg(
        F.count("*").alias("players"))
    size = F.max(F.when(F.col("week_no") == 0, F.col("players"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("players") / F.col("cohort_size"))


@F.pandas_udf(StringType())
def look(nicks: pd.Series) -> pd.Series:
    """What is left of a nick without its case, white space and choice among equivalent characters."""
    def plain(nick: str) -> str:
        folded = unicodedata.normalize("NFKC", nick).casefold()
        return SPACE.sub("", unicodedata.normalize("NFKC", folded))

    return nicks.map(plain)


def lookalike_nicks(spark: SparkSession, folder: str) -> DataFrame:
    """Players whose nicks differ only in case, spacing or Unicode form."""
    players = tables.stats_snapshot(spark, folder).select("nick", "clan", "kills", "deaths").withColumn("look", look("nick"))
    groups = players.groupBy("look").agg(F.min("nick").alias("group_nick"), F.count("*").alias("nicks")).where("nicks > 1")
    return players.join(groups, "look").select("nick", "group_nick", "nicks", "clan", "kills", "deaths")


def daily_elo(spark: SparkSession, folder: str) -> DataFrame:
    """Elo ratings updated once per UTC day from all of its kills, so their order doesn't matter.

    A day's update is two joins and an aggregate over that day's pairs; days
    follow one another, so the number of steps is that of days with events.
    """
    scratch = Scratch(spark, "daily-elo")
    events = stored_events(spark, folder).select("killer", "victim", utc_date(snowflake_ms(F.col("msg_id"))).alias("day"))
    pairs = scratch.save(events.groupBy("day", "killer", "victim").agg(F.count("*").alias("n")), "pairs")
    nicks = pairs.select(F.explode(F.array("killer", "victim")).alias("nick")).distinct()
    ratings = scratch.save(nicks.select("nick", F.lit(START).alias("rating"), F.lit(0).cast("long").alias("events")), "ratings")
    fights = pairs.where("killer <> victim")
    for (day,) in fights.select("day").distinct().orderBy("day").collect():
        k, v = (ratings.select(F.col("nick").alias(side), F.col("rating").alias(f"{side}_rating")) for side in ("killer", "victim"))
        met = fights.where(F.col("day") == F.lit(day)).join(k, "killer").join(v, "victim")
        gain = F.col("n") * (1 - 1 / (1 + F.pow(F.lit(10.0), (F.col("victim_rating") - F.col("killer_rating")) / 400)))
        sides = met.select(F.inline(F.array(F.struct(F.col("killer").alias("nick"), gain.alias("score"), "n"),
                                            F.struct(F.col("victim").alias("nick"), (-gain).alias("score"), "n"))))
        change = sides.groupBy("nick").agg((F.least(F.lit(PER_EVENT), PER_DAY / F.sum("n")) * F.sum("score")).alias("change"), F.sum("n").alias("n"))
        ratings = scratch.save(ratings.join(change, "nick", "left").select(
            "nick", (F.col("rating") + F.coalesce("change", F.lit(0.0))).alias("rating"),
            (F.col("events") + F.coalesce("n", F.lit(0))).alias("events")), "ratings")
        scratch.keep_latest("ratings")
    return ratings
