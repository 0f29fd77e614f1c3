"""Player tables: totals, K/D, clan, streaks, ranks, profiles and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ratios import player_kd as kd_expr
from ..functions.text import streak_tier
from ..operators import players as ops
from ..operators.positions import with_position, with_rank_desc
from ..sources import tables
from ..sources.tables import STATS_COLUMNS
from .inputs import stored_events
from .rivals import nemesis_of

# The player the profile job shows when none is chosen.
DEFAULT_CARD_NICK = "Vortex_BR"


def player_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: the nine-column player table from the whole stored event history."""
    return ops.player_stats(stored_events(spark, folder))


def player_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ops.player_totals(stored_events(spark, folder))


def player_kd(spark: SparkSession, folder: str) -> DataFrame:
    t = ops.player_totals(stored_events(spark, folder))
    return t.select("nick", kd_expr(F.col("kills"), F.col("deaths")).alias("kd"))


def player_clan(spark: SparkSession, folder: str) -> DataFrame:
    parts = ops.participations(stored_events(spark, folder))
    return parts.groupBy("nick").agg(F.max_by("clan", F.struct(*ops.ORDER)).alias("clan"))


def current_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return player_stats(spark, folder).select("nick", "cur_kill_streak", "cur_death_streak")


def best_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return player_stats(spark, folder).select("nick", "kill_streak", "death_streak")


def participations(spark: SparkSession, folder: str) -> DataFrame:
    return ops.participations(stored_events(spark, folder)).select(
        "msg_id", "killer", "victim", "minute", "side", "nick", "clan"
    )


def streak_tiers(spark: SparkSession, folder: str) -> DataFrame:
    s = tables.stats_snapshot(spark, folder)
    return s.select("nick", "kill_streak", streak_tier(F.col("kill_streak")).alias("tier"))


def player_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot players by kills: shared ``rank`` for ties and a total ``position``."""
    s = tables.stats_snapshot(spark, folder).select("nick", "kills", "deaths", "kd")
    ranked = with_rank_desc(s, "kills")
    return with_position(ranked, [F.col("kills").desc(), F.col("nick").asc()]).select(
        "nick", "kills", "deaths", "kd", "rank", "position"
    )


def player_card(spark: SparkSession, folder: str, nick: str = DEFAULT_CARD_NICK) -> DataFrame:
    """One player's profile from the snapshot plus rivals from the stored events."""
    snap = tables.stats_snapshot(spark, folder)
    me = snap.where(F.col("nick") == F.lit(nick))
    # rank = 1 + players with more kills; a scalar subquery over the snapshot.
    my_kills = me.select(F.max("kills"))
    above = snap.where(F.col("kills") > my_kills.scalar()).select(F.count(F.lit(1)))
    ev = stored_events(spark, folder).where(
        (F.col("killer") == F.lit(nick)) | (F.col("victim") == F.lit(nick))
    )
    riv = nemesis_of(ev).where(F.col("nick") == F.lit(nick))
    out = me.join(riv, "nick", "left")
    return out.select(
        "nick", "clan", "kills", "deaths", "kd", "kill_streak",
        (above.scalar() + 1).cast("long").alias("rank"),
        streak_tier(F.col("kill_streak")).alias("tier"),
        "nemesis", F.coalesce(F.col("nemesis_kills"), F.lit(0)).cast("long").alias("nemesis_kills"),
        "prey", F.coalesce(F.col("prey_kills"), F.lit(0)).cast("long").alias("prey_kills"),
    )


_COMPARED = ("clan", "kills", "deaths", "kd", "kill_streak", "death_streak", "cur_kill_streak", "cur_death_streak")


def reconcile_stats_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every (nick, field) where the serving snapshot and a rebuild disagree."""
    snap = tables.stats_snapshot(spark, folder)
    rebuilt = ops.player_stats(stored_events(spark, folder))

    def as_text(df: DataFrame, tag: str) -> DataFrame:
        return df.select(
            "nick", F.lit(True).alias(f"in_{tag}"),
            *[F.col(c).cast("string").alias(f"{tag}_{c}") for c in _COMPARED],
        )

    both = as_text(snap, "s").join(as_text(rebuilt, "r"), "nick", "full")
    pairs = F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(f"s_{c}").alias("snapshot_value"), F.col(f"r_{c}").alias("rebuilt_value"))
        for c in _COMPARED
    ])
    missing = F.col("in_s").isNull() | F.col("in_r").isNull()
    return (
        both.select("nick", missing.alias("_missing"), F.inline(pairs))
        .where(F.col("_missing") | ~F.col("snapshot_value").eqNullSafe(F.col("rebuilt_value")))
        .select("nick", "field", "snapshot_value", "rebuilt_value")
    )


def validate_stats_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (nick, rule) the snapshot breaks; a clean snapshot gives none."""
    s = tables.stats_snapshot(spark, folder)
    k, d = F.col("kills"), F.col("deaths")
    ks, ds = F.col("kill_streak"), F.col("death_streak")
    ck, cd = F.col("cur_kill_streak"), F.col("cur_death_streak")

    def ceil_div(a, b):
        b = F.when(b > 0, b)  # negative counts break their own rule
        return ((a + b - 1) - F.pmod(a + b - 1, b)) / b

    rules = [
        ("kd", ~F.col("kd").eqNullSafe(kd_expr(k, d))),
        ("negative", (k < 0) | (d < 0) | (ks < 0) | (ds < 0) | (ck < 0) | (cd < 0)),
        ("best_bounds", (ks > k) | (ds > d)),
        ("current_bounds", (ck > ks) | (cd > ds)),
        ("both_current", (ck > 0) & (cd > 0)),
        ("best_floor", (ks < ceil_div(k, d + 1)) | (ds < ceil_div(d, k + 1))),
    ]
    flags = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull()
    )
    return s.select("nick", F.explode(flags).alias("rule"))


def merge_player_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot advanced by the stream's events that are not stored yet."""
    from .feed import new_kills

    prior = tables.stats_snapshot(spark, folder)
    return ops.merge_player_stats(prior, new_kills(spark, folder)).select(*STATS_COLUMNS)


def stats_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every player's stats as they stood at the end of any past day: one row per player and active day."""
    return ops.stats_by_day(stored_events(spark, folder))
