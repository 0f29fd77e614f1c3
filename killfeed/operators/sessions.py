"""Ordered per-player scans built on range chunks: play sessions and clan changes.

Both need the previous row of the same player. Inside a chunk that is a
``lag``; across a chunk border it comes from the previous chunk's summary,
which a small window over one row per (nick, chunk) provides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ordered import CHUNK, chunk_window, ordered_chunks, running
from .players import ORDER


def _by_chunk() -> Window:
    return Window.partitionBy("nick").orderBy(CHUNK)


def play_sessions(timed: DataFrame, gap_ms: int) -> DataFrame:
    """Sessions of ``(nick, t, side_rank)`` rows; a gap above ``gap_ms`` starts a new one.

    Returns ``nick, start_t, end_t, kills, deaths`` with times in milliseconds.
    """
    order = [F.col("t").asc()]
    w = chunk_window("nick", order=order)
    rows = ordered_chunks(timed.select("nick", "t", "side_rank"), "nick", order, reread=True).select(
        "nick", CHUNK, "t", "side_rank", F.lag("t").over(w).alias("prev_t")
    )
    starts = F.col("prev_t").isNotNull() & (F.col("t") - F.col("prev_t") > gap_ms)
    rows = rows.withColumn("seg", F.sum(F.when(starts, 1).otherwise(0)).over(running(w)))
    segs = rows.groupBy("nick", CHUNK, "seg").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"),
        F.count_if(F.col("side_rank") == 0).alias("kills"),
        F.count_if(F.col("side_rank") == 1).alias("deaths"),
    )
    chunks = segs.groupBy("nick", CHUNK).agg(
        F.min("first_t").alias("c_first"), F.max("last_t").alias("c_last"),
        F.max(F.when(F.col("seg") > 0, F.col("first_t"))).alias("c_inner_start"),
    )
    prev_last = F.lag("c_last").over(_by_chunk())
    chunks = chunks.withColumn("opens", prev_last.isNull() | (F.col("c_first") - prev_last > gap_ms))
    own_last = F.coalesce(F.col("c_inner_start"), F.when(F.col("opens"), F.col("c_first")))
    carry = F.last(own_last, ignorenulls=True).over(_by_chunk().rowsBetween(Window.unboundedPreceding, -1))
    chunks = chunks.select(
        "nick", CHUNK, F.when(F.col("opens"), F.col("c_first")).otherwise(carry).alias("seg0_start")
    )
    tagged = segs.join(chunks, ["nick", CHUNK]).select(
        "nick", F.when(F.col("seg") == 0, F.col("seg0_start")).otherwise(F.col("first_t")).alias("start_t"),
        "last_t", "kills", "deaths",
    )
    return tagged.groupBy("nick", "start_t").agg(
        F.max("last_t").alias("end_t"), F.sum("kills").cast("long").alias("kills"),
        F.sum("deaths").cast("long").alias("deaths"),
    )


def clan_changes(parts: DataFrame) -> DataFrame:
    """Every participation whose clan differs from the same nick's previous one.

    Returns ``nick, seq, msg_id, from_clan, to_clan`` with ``seq`` counting the
    changes of each nick from 1.
    """
    order = [F.col(c).asc_nulls_first() for c in ORDER]
    w = chunk_window("nick", order=order)
    rows = ordered_chunks(parts.select("nick", "clan", *ORDER), "nick", order, reread=True).select(
        "nick", CHUNK, "clan", *ORDER,
        F.lag("clan").over(w).alias("prev"), F.row_number().over(w).alias("rn"),
    )
    changed = F.col("prev").isNotNull() & (F.col("clan") != F.col("prev"))
    rows = rows.withColumn("f", changed).withColumn("cum", F.sum(F.when(changed, 1).otherwise(0)).over(running(w)))
    summ = rows.groupBy("nick", CHUNK).agg(
        F.min_by("clan", "rn").alias("first_clan"), F.max_by("clan", "rn").alias("last_clan"),
        F.min_by("msg_id", "rn").alias("first_msg"), F.count_if("f").alias("inner"),
    )
    prev_last = F.lag("last_clan").over(_by_chunk())
    summ = summ.withColumn("prev_last", prev_last).withColumn(
        "g", F.when(F.col("prev_last").isNotNull() & (F.col("first_clan") != F.col("prev_last")), 1).otherwise(0)
    )
    before = F.coalesce(
        F.sum(F.col("g") + F.col("inner")).over(_by_chunk().rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    summ = summ.withColumn("before", before)
    inner = rows.where("f").join(summ.select("nick", CHUNK, "before", "g"), ["nick", CHUNK]).select(
        "nick", (F.col("before") + F.col("g") + F.col("cum")).cast("long").alias("seq"), "msg_id",
        F.col("prev").alias("from_clan"), F.col("clan").alias("to_clan"),
    )
    border = summ.where(F.col("g") == 1).select(
        "nick", (F.col("before") + 1).cast("long").alias("seq"), F.col("first_msg").alias("msg_id"),
        F.col("prev_last").alias("from_clan"), F.col("first_clan").alias("to_clan"),
    )
    return inner.unionByName(border)
