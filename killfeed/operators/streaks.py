"""The kills at which a player's run of kills without a death reaches given lengths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ordered import CHUNK, chunk_window, ordered_chunks, running
from .players import ORDER


def streaks_reached(parts: DataFrame, entering: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Participation rows whose kill brings the nick's current streak to one of ``lengths``, as ``streak``.

    ``entering`` has the streak (``cur_kill_streak``) that a nick came with; a
    nick without a row there starts at 0. A very active player's rows are
    scanned in several chunks, each of which takes over the streak before it.
    """
    order = [F.col(c).asc_nulls_first() for c in ORDER]
    w = chunk_window("nick", order=order)
    n, died = F.col("n"), F.max(F.when(F.col("side_rank") == 1, F.col("n")))
    rows = ordered_chunks(parts.select("nick", "clan", *ORDER), "nick", order, reread=True).withColumn("n", F.row_number().over(w))
    kills = rows.withColumn("died", died.over(running(w))).where(
        (F.col("side_rank") == 0) & (F.col("died").isNull() | (n - F.col("died")).isin(*lengths)))

    # Kills are counted over all chunks; a streak is what was added since the last death.
    chunks = rows.groupBy("nick", CHUNK).agg(F.count_if(F.col("side_rank") == 0).alias("kills"), F.count("*").alias("rows"), died.alias("died"))
    before = Window.partitionBy("nick").orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("killed", F.coalesce(F.sum("kills").over(before), F.lit(0)))
    at_death = F.when(F.col("died").isNotNull(), F.col("killed") + F.col("kills") - (F.col("rows") - F.col("died")))
    chunks = chunks.withColumn("at_death", at_death).withColumn("at_death", F.max("at_death").over(before))
    came_with = F.coalesce(F.col("cur_kill_streak"), F.lit(0))
    opening = chunks.join(entering.select("nick", "cur_kill_streak"), "nick", "left").select(
        "nick", CHUNK, (F.col("killed") - F.coalesce(F.col("at_death"), -came_with)).alias("opening"))
    streak = F.when(F.col("died").isNull(), F.col("opening") + n).otherwise(n - F.col("died")).cast("int")
    return kills.join(opening, ["nick", CHUNK]).withColumn("streak", streak).where(F.col("streak").isin(*lengths)).drop(CHUNK, "n", "died", "opening")
