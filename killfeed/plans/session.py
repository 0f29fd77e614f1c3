"""The control panel's session figures: counts, status and duration."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.snowflake import snowflake_ms
from ..functions.text import duration_text
from ..session import settings
from ..sources import tables
from .inputs import stored_events

# Reporting instant used when none is passed, so reports are reproducible.
DEFAULT_NOW = datetime(2026, 4, 1, tzinfo=timezone.utc)
LIVE_STOP_LABEL = "∞ (live)"


def status_columns(state: DataFrame) -> DataFrame:
    stop, cur = F.col("stop_id"), F.col("last_msg_id")
    return state.select(
        F.when((stop != 0) & (cur >= stop - 1), F.lit("STOPPED")).otherwise(F.lit("LIVE")).alias("status"),
        F.when(stop == 0, F.lit(LIVE_STOP_LABEL)).otherwise(stop.cast("string")).alias("stop_label"),
        cur.alias("cursor"),
        "poll_interval",
    )


def session_status(spark: SparkSession, folder: str) -> DataFrame:
    return status_columns(tables.session_state(spark, folder)).select("status", "stop_label", "cursor")


def _counts(spark: SparkSession, folder: str) -> dict:
    snap = tables.stats_snapshot(spark, folder)
    return {
        "players": snap.select(F.count(F.lit(1))).scalar(),
        "events": stored_events(spark, folder).select(F.count(F.lit(1))).scalar(),
        "clans": snap.select(F.count_distinct("clan")).scalar(),
    }


def session_totals(spark: SparkSession, folder: str) -> DataFrame:
    c = _counts(spark, folder)
    return spark.range(1).select(*[v.alias(k) for k, v in c.items()])


# With these, counts and extremes come from the footers of Parquet files.
_FROM_FOOTERS = {"spark.sql.sources.useV1SourceList": "", "spark.sql.parquet.aggregatePushdown": "true"}


def _id_span(spark: SparkSession, folder: str):
    """Number of stored rows, smallest and largest id. Repeated events don't matter for what it is used for."""
    with settings(spark, _FROM_FOOTERS):
        return _spanned(tables.kill_events(spark, folder)).first()


def _spanned(events: DataFrame) -> DataFrame:
    return events.agg(F.count("*").alias("n"), F.min("msg_id").alias("lo"), F.max("msg_id").alias("hi"))


def _duration(spark: SparkSession, folder: str, now: datetime) -> DataFrame:
    """One row: ``mode``, ``duration_ms``, ``duration_text`` plus the status columns."""
    span = spark.createDataFrame([_id_span(spark, folder)], "n bigint, lo bigint, hi bigint")
    status = status_columns(tables.session_state(spark, folder))
    stopped = status.select((F.first("status") == "STOPPED").alias("s")).scalar()
    now_ms = int(now.timestamp() * 1000)
    no_data = (F.col("n") == 0) | (F.col("lo") == 0)
    mode = F.when(no_data, F.lit("no_data")).when(stopped, F.lit("finished")).otherwise(F.lit("running"))
    lo_ms, hi_ms = snowflake_ms(F.col("lo")), snowflake_ms(F.col("hi"))
    ms = F.when(no_data, F.lit(None).cast("long")).when(stopped, hi_ms - lo_ms).otherwise(F.lit(now_ms) - lo_ms)
    return span.select(mode.alias("mode"), ms.alias("duration_ms")).withColumn(
        "duration_text", duration_text(F.col("duration_ms"))
    )


def session_duration(spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    return _duration(spark, folder, now)


def session_summary(spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    c = _counts(spark, folder)
    status = status_columns(tables.session_state(spark, folder))
    d = _duration(spark, folder, now)
    first = {k: status.select(F.first(k)).scalar() for k in ("status", "stop_label", "cursor", "poll_interval")}
    return d.select(
        *[v.alias(k) for k, v in c.items()],
        *[v.alias(k) for k, v in first.items()],
        "mode", "duration_ms", "duration_text",
    )
