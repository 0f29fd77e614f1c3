"""Global 1-based positions and tie-sharing ranks without a single-partition window.

A window with no partition key moves every row into one task. Here rows are
range-partitioned on the sort order, numbered inside each range, and shifted
by the row count of all earlier ranges; only one count per range goes
through a tiny window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ordered import CHUNK, ordered_chunks


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the row's 1-based place in ``order`` (which must be total)."""
    ranged = ordered_chunks(df, None, order, reread=True)
    local = ranged.withColumn("_r", F.row_number().over(Window.partitionBy(CHUNK).orderBy(*order)))
    sizes = ranged.groupBy(CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: the offset table is bounded by the partition count.
    offsets = sizes.select(
        CHUNK,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    out = local.join(F.broadcast(offsets), CHUNK).withColumn(name, (F.col("_off") + F.col("_r")).cast("long"))
    return out.drop(CHUNK, "_r", "_off")


def with_rank_desc(df: DataFrame, value: str, name: str = "rank") -> DataFrame:
    """Add ``name`` = 1 + number of rows with a larger ``value`` (ties share, gaps follow).

    Works on the histogram of distinct values, which an aggregate shrinks
    before any ordering is needed. For counts (the use here) the histogram is
    small by construction: k distinct non-negative values sum to at least
    k(k-1)/2, so a total of N kills allows at most about sqrt(2N) of them
    (1.5 million for 10^12 events), so Spark can broadcast it, or split a value
    that many rows share.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    ranks = hist.select(
        value,
        (F.coalesce(F.sum("_c").over(Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)),
                    F.lit(0)) + 1).cast("long").alias(name),
    )
    return df.join(ranks, value, "left")
