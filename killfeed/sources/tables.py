"""The tables of a kill-feed deployment, with their declared schemas.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reading with a
declared schema skips footer inference and keeps column pruning and filter
pushdown working at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CHAT_MESSAGES = (
    "id string, content string, "
    "embeds array<struct<title:string, description:string, fields:array<struct<name:string, value:string>>>>"
)
FEED_RECORDS = "topic_partition int, record_offset bigint, published_at timestamp, value string"
KILL_EVENTS = (
    "msg_id bigint, line_no int, minute string, killer_clan string, killer string, "
    "victim_clan string, victim string, processed_at timestamp"
)
STATS_SNAPSHOT = (
    "nick string, clan string, kills bigint, deaths bigint, kd decimal(18,2), kill_streak bigint, "
    "death_streak bigint, cur_kill_streak bigint, cur_death_streak bigint"
)
SESSION_STATE = "start_id bigint, stop_id bigint, poll_interval int, last_msg_id bigint"
SERVICE_LOGS = "logged_at timestamp, service string, line string"

SCHEMAS = {
    "chat_messages": CHAT_MESSAGES,
    "feed_records": FEED_RECORDS,
    "kill_events": KILL_EVENTS,
    "stats_snapshot": STATS_SNAPSHOT,
    "session_state": SESSION_STATE,
    "service_logs": SERVICE_LOGS,
}

EVENT_COLUMNS = ("msg_id", "line_no", "minute", "killer_clan", "killer", "victim_clan", "victim")
EVENT_KEY = ("msg_id", "killer", "victim", "minute")
STATS_COLUMNS = (
    "nick", "clan", "kills", "deaths", "kd", "kill_streak", "death_streak", "cur_kill_streak", "cur_death_streak",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def chat_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "chat_messages")


def feed_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_records")


def kill_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "kill_events")


def stats_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stats_snapshot")


def session_state(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "session_state")


def service_logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "service_logs")
