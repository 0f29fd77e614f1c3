"""Clan reports over the serving stats snapshot, and clans' streaks and battles over the stored events.

Players carry their whole history into their current clan, so the snapshot's
clan figures aggregate player rows. Streaks and battles go by the clans written
on each event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ratios import clan_kd
from ..functions.snowflake import instant, snowflake_ms
from ..operators.ordered import running_total
from ..operators.players import ORDER, participations
from ..operators.positions import with_position
from ..operators.sessions import play_sessions
from ..sources import tables
from .inputs import stored_events

# Dashboard selections used when none are given.
DEFAULT_CLAN = "Lobos"
DEFAULT_RIGHT_CLAN = "Red"
DEFAULT_RANKING_CLAN = "Clã X"
# Two clans that meet again after a longer time fight a new battle.
BATTLE_GAP_MS = 5 * 60 * 1000


def clan_list(spark: SparkSession, folder: str) -> DataFrame:
    clans = tables.stats_snapshot(spark, folder).select("clan").distinct()
    # Clan names are free text, so their number is bounded only by the players:
    # positions come from range partitions, not a single ordered window.
    return with_position(clans, [F.col("clan").asc()])


def clan_standings(spark: SparkSession, folder: str) -> DataFrame:
    s = tables.stats_snapshot(spark, folder)
    g = s.groupBy("clan").agg(
        F.sum("kills").cast("long").alias("kills"),
        F.sum("deaths").cast("long").alias("deaths"),
        F.count(F.lit(1)).alias("members"),
    )
    kd = clan_kd(F.col("kills"), F.col("deaths"))
    out = g.select(
        "clan", "kills", "deaths", "members", kd.alias("kd"),
        F.when(F.col("deaths") == 0, F.lit("∞")).otherwise(kd.cast("string")).alias("kd_label"),
    )
    return with_position(out, [F.col("kills").desc(), F.col("clan").asc()])


def _scorecard(s: DataFrame, clan: str, prefix: str) -> list:
    mine = F.col("clan") == F.lit(clan)
    return [
        F.count_if(mine).alias(f"{prefix}members"),
        F.coalesce(F.sum(F.when(mine, F.col("kills"))), F.lit(0)).cast("long").alias(f"{prefix}kills"),
        F.coalesce(F.sum(F.when(mine, F.col("deaths"))), F.lit(0)).cast("long").alias(f"{prefix}deaths"),
    ]


def clan_scorecard(spark: SparkSession, folder: str, clan: str = DEFAULT_CLAN) -> DataFrame:
    s = tables.stats_snapshot(spark, folder).where(F.col("clan") == F.lit(clan))
    return s.agg(*_scorecard(s, clan, "")).select(F.lit(clan).alias("clan"), "members", "kills", "deaths")


def clan_matchup(
    spark: SparkSession, folder: str, left: str = DEFAULT_CLAN, right: str = DEFAULT_RIGHT_CLAN
) -> DataFrame:
    """Two clans side by side from one scan and one conditional aggregate."""
    s = tables.stats_snapshot(spark, folder).where(F.col("clan").isin(left, right))
    return s.agg(*_scorecard(s, left, "left_"), *_scorecard(s, right, "right_")).select(
        F.lit(left).alias("left_clan"), F.lit(right).alias("right_clan"),
        "left_members", "left_kills", "left_deaths", "right_members", "right_kills", "right_deaths",
    )


def clan_ranking(spark: SparkSession, folder: str, clan: str = DEFAULT_RANKING_CLAN) -> DataFrame:
    s = tables.stats_snapshot(spark, folder).where(F.col("clan") == F.lit(clan)).select(
        "nick", "kills", "kill_streak", "deaths", "death_streak", "kd"
    )
    return with_position(s, [F.col("kills").desc(), F.col("nick").asc()])


def clan_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each clan's longest run of kills by its members without a death in the clan, the earliest on a tie."""
    parts = participations(stored_events(spark, folder)).select("clan", *ORDER)
    order = [F.col(c).asc_nulls_first() for c in ORDER]
    # Kills between the same two deaths have as many deaths before them.
    runs = running_total(parts, "clan", order, F.col("side_rank"), "deaths").groupBy(
        "clan", (F.col("deaths") - F.col("side_rank")).alias("run")).agg(
        F.count_if(F.col("side_rank") == 0).alias("kill_streak"),
        F.min(F.when(F.col("side_rank") == 0, F.col("msg_id"))).alias("first_msg_id"),
        F.max(F.when(F.col("side_rank") == 0, F.col("msg_id"))).alias("last_msg_id"))
    best = F.max_by(F.struct("kill_streak", "first_msg_id", "last_msg_id"), F.struct("kill_streak", -F.col("run")))
    return runs.groupBy("clan").agg(best.alias("best")).select("clan", "best.*")


def clan_battles(spark: SparkSession, folder: str, gap_ms: int = BATTLE_GAP_MS) -> DataFrame:
    """Fights between each two clans: a longer gap than ``gap_ms`` between their kills starts a new one."""
    events = stored_events(spark, folder).where("msg_id <> 0 and killer_clan <> victim_clan").select(
        F.struct(F.least("killer_clan", "victim_clan").alias("clan_a"), F.greatest("killer_clan", "victim_clan").alias("clan_b")).alias("nick"),
        snowflake_ms(F.col("msg_id")).alias("t"), (F.col("killer_clan") > F.col("victim_clan")).cast("int").alias("side_rank"), "killer", "victim")
    starts = play_sessions(events, gap_ms).select("nick", F.col("start_t").alias("t"), F.lit(1).alias("starts"))
    # Every event belongs to the battle that started last.
    marked = events.withColumn("starts", F.lit(0)).unionByName(starts, allowMissingColumns=True)
    numbered = running_total(marked, "nick", [F.col("t").asc(), F.col("starts").desc()], F.col("starts"), "battle").where("starts = 0")
    battles = numbered.groupBy("nick", "battle").agg(
        F.min("t").alias("start_t"), F.max("t").alias("end_t"),
        F.count_if(F.col("side_rank") == 0).alias("a_kills"), F.count_if(F.col("side_rank") == 1).alias("b_kills"))
    fighters = numbered.select("nick", "battle", F.explode(F.array("killer", "victim")).alias("fighter")).distinct().groupBy(
        "nick", "battle").agg(F.count("*").alias("fighters"))
    a, b = F.col("a_kills"), F.col("b_kills")
    return battles.join(fighters, ["nick", "battle"]).select(
        "nick.*", instant(F.col("start_t")).alias("battle_start"), instant(F.col("end_t")).alias("battle_end"), "a_kills", "b_kills", "fighters",
        F.when(a > b, F.col("nick.clan_a")).when(b > a, F.col("nick.clan_b")).alias("winner"))


def clan_battle_map(spark: SparkSession, folder: str, gap_ms: int = BATTLE_GAP_MS) -> DataFrame:
    """How the battles of each two clans ended; a share of 0.5 marks an even pair."""
    won = lambda c: F.count_if(F.col("winner") == F.col(c))
    pairs = clan_battles(spark, folder, gap_ms).groupBy("clan_a", "clan_b").agg(
        F.count("*").alias("battles"), won("clan_a").alias("a_wins"), won("clan_b").alias("b_wins"), F.count_if(F.col("winner").isNull()).alias("draws"))
    return pairs.withColumn("a_share", (F.col("a_wins") + F.col("draws") / 2) / F.col("battles"))
