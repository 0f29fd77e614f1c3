"""Keeping one event per key.

The event key is ``(msg_id, killer, victim, minute)`` compared as exact binary
strings; clans and the line position are not part of it. Dedup is an
aggregate on the key, so repeats collapse map-side before the shuffle and a
repeated key never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.snowflake import MS_PER_DAY, SNOWFLAKE_EPOCH_MS, exact_div
from ..sources.tables import EVENT_COLUMNS, EVENT_KEY


PLACE = ("line_no", "topic_partition", "record_offset")

#: Separate ranges of days that a search among stored events may have.
MOST_SPANS = 64


def dedup_kills(parsed: DataFrame, with_place: bool = False, copies: str | None = None) -> DataFrame:
    """Feed events: the first occurrence of each key wins.

    First means the smallest ``line_no``, then the smallest
    ``(topic_partition, record_offset)``, which ``with_place`` adds. ``copies``
    names a further column for the number of occurrences.
    """
    others = [c for c in ("killer_clan", "victim_clan", "processed_at") if c in parsed.columns]
    counts = [F.count("*").alias(copies)] if copies else []
    kept = parsed.groupBy(*EVENT_KEY).agg(F.min(F.struct(*PLACE, *others)).alias("_w"), *counts)
    more = [c for c in ("processed_at", *PLACE[1:]) if c in others or with_place and c in PLACE]
    return kept.select(
        "msg_id", F.col("_w.line_no").alias("line_no"), "minute",
        F.col("_w.killer_clan").alias("killer_clan"), "killer",
        F.col("_w.victim_clan").alias("victim_clan"), "victim", *(F.col(f"_w.{c}").alias(c) for c in more), *([copies] if copies else []),
    )


def compact_events(events: DataFrame) -> DataFrame:
    """Stored events: one row per key of the stored event table.

    The kept row has the smallest ``line_no`` (null after any number), then
    the smallest killer clan, then victim clan, then the earliest
    ``processed_at`` (null last).
    """
    best = F.min(
        F.struct(
            F.col("line_no").isNull().alias("a"), F.col("line_no").alias("line_no"),
            F.col("killer_clan").alias("killer_clan"), F.col("victim_clan").alias("victim_clan"),
            F.col("processed_at").isNull().alias("b"), F.col("processed_at").alias("processed_at"),
        )
    ).alias("_w")
    return events.groupBy(*EVENT_KEY).agg(best).select(
        "msg_id", F.col("_w.line_no").alias("line_no"), "minute",
        F.col("_w.killer_clan").alias("killer_clan"), "killer",
        F.col("_w.victim_clan").alias("victim_clan"), "victim",
        F.col("_w.processed_at").alias("processed_at"),
    )


def new_kills(feed_events: DataFrame, stored: DataFrame) -> DataFrame:
    """Feed events whose key matches no stored row (a left anti join on the key)."""
    keys = stored.select(*EVENT_KEY)
    return feed_events.join(keys, list(EVENT_KEY), "left_anti").select(*EVENT_COLUMNS)


def near_ids(stored: DataFrame, ids: DataFrame) -> DataFrame:
    """Stored rows whose id may equal one in ``ids`` (msg_id): those of the same UTC days.

    The days become ranges of ids that reach the table scan, so one very old
    message doesn't stretch the search over all history. A table that is
    partitioned by ``day`` is read on those days only.
    """
    days = sorted(r.d for r in ids.select(F.shiftright("msg_id", 22).alias("ms")).select(
        exact_div(F.col("ms"), MS_PER_DAY).alias("d")).distinct().collect())
    spans: list[list[int]] = []
    for day in days:
        if spans and day == spans[-1][1] + 1:
            spans[-1][1] = day
        else:
            spans.append([day, day])
    while len(spans) > MOST_SPANS:  # the two with the fewest days between them become one
        i = min(range(1, len(spans)), key=lambda i: spans[i][0] - spans[i - 1][1])
        spans[i - 1][1] = spans.pop(i)[1]
    inside = F.lit(False)
    for first, last in spans:
        low, high = ((day * MS_PER_DAY) << 22 for day in (first, last + 1))
        own = F.col("msg_id").between(max(low, -2**63), min(high - 1, 2**63 - 1))
        if "day" in stored.columns:
            own &= F.col("day").between(*(F.date_from_unix_date(F.lit(d + SNOWFLAKE_EPOCH_MS // MS_PER_DAY)) for d in (first, last)))
        inside |= own
    return stored.where(inside)
