"""Reports and upkeep over the stored event table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.snowflake import (
    MS_PER_DAY, MS_PER_HOUR, floor_to, instant, snowflake_ms, utc_date, utc_minute_label, utc_minute_of_day,
)
from ..operators.dedup import compact_events
from ..operators.players import participations
from ..operators.sessions import play_sessions, clan_changes
from ..session import new_run_dir
from ..sources import tables
from ..sources.tables import KILL_EVENTS
from .inputs import stored_events

# Processing time given to rows stored before the column existed, unless a run time is passed.
DEFAULT_RUN_TS = datetime(2026, 4, 1, tzinfo=timezone.utc)
# Play sessions end after this much time without an event.
SESSION_GAP_MS = 30 * 60 * 1000

_EVENT_COLS = ("msg_id", "line_no", "minute", "killer_clan", "killer", "victim_clan", "victim", "processed_at")


def _timed(events: DataFrame) -> DataFrame:
    """Events that carry a message time (message id not 0), with ``ms``."""
    return events.where(F.col("msg_id") != 0).withColumn("ms", snowflake_ms(F.col("msg_id")))


def compact_kill_events(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the event table with one row per event key; returns the written table."""
    out = out_dir or new_run_dir(spark, "kill_events_compacted")
    stored_events(spark, folder).select(*_EVENT_COLS).write.mode("overwrite").parquet(out)
    return spark.read.schema(KILL_EVENTS).parquet(out)


def evolve_event_schema(
    spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS, out_dir: str | None = None
) -> DataFrame:
    """Bring an event table to the current schema, filling ``processed_at`` where missing.

    Only files that lack the column or have nulls in it are written anew, under
    ``out_dir``; the others stay where they are. The returned table is both
    together, so ``out_dir`` alone is the whole table only if no file was current.
    A second run finds nothing to fill and writes nothing.

    The declared schema gives nulls for a column that a file lacks. The search
    reads that column alone, and file statistics spare it the files without nulls.
    """
    ev = tables.kill_events(spark, folder)
    file = F.col("_metadata.file_path")
    old = [r[0] for r in ev.where(F.col("processed_at").isNull()).select(file).distinct().collect()]
    if not old:
        return ev.select(*_EVENT_COLS)
    out = out_dir or new_run_dir(spark, "kill_events_evolved")
    filled = F.coalesce(F.col("processed_at"), F.lit(run_ts).cast("timestamp"))
    ev.where(file.isin(old)).withColumn("processed_at", filled).select(*_EVENT_COLS).write.mode("overwrite").parquet(out)
    return spark.read.schema(KILL_EVENTS).parquet(out).unionByName(ev.where(~file.isin(old)).select(*_EVENT_COLS))


def snowflake_time(spark: SparkSession, folder: str) -> DataFrame:
    ids = tables.kill_events(spark, folder).select("msg_id").distinct()
    ms = snowflake_ms(F.col("msg_id"))
    return ids.select("msg_id", instant(ms).alias("created_at"), utc_minute_label(ms).alias("created_minute"))


def kills_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    counts = stored_events(spark, folder).groupBy("minute").agg(F.count(F.lit(1)).alias("kills"))
    # One row per distinct minute label (two characters, a colon, two characters):
    # a small, fixed label space, so one ordered window is fine.
    return counts.select("minute", "kills", F.row_number().over(Window.orderBy("minute")).cast("long").alias("position"))


def minute_intensity(spark: SparkSession, folder: str) -> DataFrame:
    counts = stored_events(spark, folder).groupBy("minute").agg(F.count(F.lit(1)).alias("kills"))
    peak = F.max("kills").over(Window.partitionBy())
    pct = F.floor(F.col("kills").cast("double") / peak.cast("double") * F.lit(100.0)).cast("long")
    return counts.select("minute", "kills", pct.alias("pct_of_peak"))


def recent_kills(spark: SparkSession, folder: str, limit: int = 30) -> DataFrame:
    order = [F.col("msg_id").desc(), F.col("line_no").desc_nulls_last(), F.col("killer").asc(),
             F.col("victim").asc(), F.col("minute").asc()]
    events = tables.kill_events(spark, folder)
    # Each id has one event at least, so the newest events are among those of the newest ids.
    newest = events.select("msg_id").distinct().orderBy(F.col("msg_id").desc()).limit(limit).agg(F.min("msg_id")).first()[0]
    top = compact_events(events.where(F.col("msg_id") >= F.lit(newest))).orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"),
        "msg_id", "line_no", "minute", "killer_clan", "killer", "victim_clan", "victim",
    )


def kills_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    ev = _timed(stored_events(spark, folder))
    return ev.groupBy(instant(floor_to(F.col("ms"), MS_PER_HOUR)).alias("window_start")).agg(
        F.count(F.lit(1)).alias("kills"),
        F.count_distinct("killer").alias("killers"),
        F.count_distinct("victim").alias("victims"),
    )


def daily_player_activity(spark: SparkSession, folder: str) -> DataFrame:
    parts = participations(_timed(stored_events(spark, folder)).drop("ms"))
    parts = parts.withColumn("day", utc_date(snowflake_ms(F.col("msg_id"))))
    return parts.groupBy("day", "nick").agg(
        F.count_if(F.col("side_rank") == 0).alias("kills"),
        F.count_if(F.col("side_rank") == 1).alias("deaths"),
    )


def clock_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Gap between the written minute and the message's UTC minute, in -720..719."""
    ev = _timed(stored_events(spark, folder)).where(F.col("minute").rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"))
    written = F.substring("minute", 1, 2).cast("int") * 60 + F.substring("minute", 4, 2).cast("int")
    off = F.pmod(written - utc_minute_of_day(F.col("ms")), F.lit(1440))
    signed = F.when(off >= 720, off - 1440).otherwise(off).cast("int")
    return ev.groupBy(signed.alias("offset_minutes")).agg(F.count(F.lit(1)).alias("events"))


def validate_kill_events(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of nine rules over the raw event table; always nine rows."""
    ev = tables.kill_events(spark, folder)
    ms = snowflake_ms(F.col("msg_id"))
    late = (F.col("msg_id") != 0) & (F.unix_micros("processed_at") > (ms + MS_PER_DAY) * 1000)
    good_minute = F.col("minute").rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]\z")
    simple = ev.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("msg_id") == 0).alias("zero_msg_id"),
        F.count_if(~good_minute | F.col("minute").isNull()).alias("bad_minute"),
        F.count_if(F.col("line_no").isNull()).alias("null_line_no"),
        F.count_if(F.col("processed_at").isNull()).alias("null_processed_at"),
        F.count_if(F.col("killer") == F.col("victim")).alias("self_kills"),
        F.count_if(late).alias("late"),
    )
    distinct_rows = ev.groupBy(*_EVENT_COLS).count().select(F.count(F.lit(1)))
    distinct_keys = ev.groupBy("msg_id", "killer", "victim", "minute").count().select(F.count(F.lit(1)))
    rules = F.array(
        F.struct(F.lit("rows").alias("rule"), F.col("rows").alias("rows")),
        F.struct(F.lit("exact_duplicates").alias("rule"), (F.col("rows") - distinct_rows.scalar()).alias("rows")),
        F.struct(F.lit("repeated_keys").alias("rule"), (F.col("rows") - distinct_keys.scalar()).alias("rows")),
        *[F.struct(F.lit(r).alias("rule"), F.col(r).alias("rows")) for r in
          ("zero_msg_id", "bad_minute", "null_line_no", "null_processed_at", "self_kills", "late")],
    )
    return simple.select(F.inline(rules)).select("rule", F.col("rows").cast("long").alias("rows"))


def player_sessions(spark: SparkSession, folder: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    parts = participations(_timed(stored_events(spark, folder)).drop("ms"))
    timed = parts.select("nick", snowflake_ms(F.col("msg_id")).alias("t"), "side_rank")
    s = play_sessions(timed, gap_ms)
    return s.select(
        "nick", instant(F.col("start_t")).alias("session_start"), instant(F.col("end_t")).alias("session_end"),
        "kills", "deaths",
    )


def clan_switches(spark: SparkSession, folder: str) -> DataFrame:
    parts = participations(stored_events(spark, folder))
    return clan_changes(parts)
