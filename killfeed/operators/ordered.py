"""Ordered per-player scans that stay balanced when one player is very active.

Streaks, clan changes and play sessions need each player's participations in
order. A window partitioned by nick alone would put a very active player's
whole history into one task. Instead, rows are range-partitioned on
``(nick, order...)``: Spark samples the keys and cuts the ordered stream into
contiguous, similarly sized chunks, so a heavy player spans many chunks. The
ordered work runs inside each ``(nick, chunk)`` and only one small summary
row per chunk is combined per player afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

CHUNK = "chunk"


def ordered_chunks(df: DataFrame, by: str | None, order: Sequence[Column], reread: bool = False) -> DataFrame:
    """Tag rows with the index of the contiguous range chunk they fall in.

    Chunks are consecutive in ``(by, order...)``: every row of chunk ``i`` sorts
    before every row of chunk ``i + 1``. Adaptive execution may merge
    neighbouring ranges, which keeps them contiguous.

    Spark samples the cut points anew for every shuffle. A caller that uses the
    tagged rows more than once must set ``reread``: they are then written
    once, and all uses see the same chunks.
    """
    keys = [F.col(by), *order] if by else order
    tagged = df.repartitionByRange(*keys).withColumn(CHUNK, F.spark_partition_id())
    return materialize(tagged, "chunks") if reread else tagged


def chunk_window(*by: str, order: Sequence[Column]) -> Window:
    return Window.partitionBy(*by, CHUNK).orderBy(*order)


def running(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_total(df: DataFrame, by: str, order: Sequence[Column], value: Column, name: str) -> DataFrame:
    """``name`` = sum of ``value`` over rows of the same ``by`` up to this one in ``order``."""
    w = chunk_window(by, order=order)
    rows = ordered_chunks(df, by, order, reread=True).withColumn("_run", F.sum(value).over(running(w)))
    chunk_sums = rows.groupBy(by, CHUNK).agg(F.sum(value).alias("_s"))
    prior = chunk_sums.select(
        by, CHUNK,
        F.coalesce(F.sum("_s").over(Window.partitionBy(by).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
    )
    out = rows.join(prior, [by, CHUNK]).withColumn(name, (F.col("_before") + F.col("_run")).cast("long"))
    return out.drop(CHUNK, "_run", "_before")
