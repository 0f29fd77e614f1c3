"""The live service: collect channel messages as they appear, publish them, and keep events and stats current.

Two streams in a chain. The first takes raw messages within the session's range,
publishes one JSON envelope for each and then moves the cursor. The second
reads what was published, a table of records or a broker's topic, and applies it
to the event store. Each has a checkpoint of its own, so both go on where they stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..session import new_run_dir
from ..sources import tables
from ..sources.chat import flatten_embeds, in_range, numeric_id
from ..sources.envelopes import encode_envelope
from ..sources.fs import list_names
from ..sources.tables import CHAT_MESSAGES, FEED_RECORDS
from ..streaming.jobs import run_ingest
from ..streaming.source import file_records, file_stream, kafka_records, write_topic
from .ingest import published_stats, store_from_tables

# Files of the message table that a micro-batch takes.
BATCH_FILES = 64

_CURSOR = "start_id bigint, stop_id bigint, last_msg_id bigint, reached_stop boolean"


def collected(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The collection's state: its range, the last id published, and whether a message at or past the stop came.

    Two places take turns, so a write that breaks off leaves the state before
    it. With ``before`` it is the state that this batch began with.
    """
    names = list_names(spark, f"{root}/cursor")
    if before is not None:
        names = [n for n in names if n == ("start" if before == 0 else f"turn{(before - 1) % 2}")]
    found = spark.read.schema(_CURSOR).parquet(*(f"{root}/cursor/{n}" for n in names))
    return found.groupBy("start_id", "stop_id").agg(F.max("last_msg_id").alias("last_msg_id"), F.bool_or("reached_stop").alias("reached_stop"))


def _begin(spark: SparkSession, folder: str, root: str) -> None:
    """Fix the range once, so that a restart collects the same messages, and make the table of records."""
    if not list_names(spark, f"{root}/cursor/start"):
        state = tables.session_state(spark, folder)
        state.select(F.col("last_msg_id").alias("start_id"), "stop_id", "last_msg_id", F.lit(False).alias("reached_stop")).write.mode(
            "overwrite").parquet(f"{root}/cursor/start")
    spark.createDataFrame([], FEED_RECORDS).write.mode("overwrite").parquet(f"{root}/published/start")


def publish_stream(spark: SparkSession, messages: DataFrame, root: str, every: str | None = None,
                   servers: str | None = None, topic: str | None = None) -> StreamingQuery:
    """Start publishing raw messages (id, content, embeds) as they come, in any order and however often."""
    start, stop = collected(spark, root, before=0).select("start_id", "stop_id").first()
    ids = numeric_id(F.col("id"))

    def each(batch: DataFrame, batch_id: int) -> None:
        own = flatten_embeds(batch.where(in_range(ids, start, stop))).select(
            ids.alias("msg_id"), encode_envelope(F.col("id"), F.col("content")).alias("value"))
        if servers:
            write_topic(own, servers, topic)
        else:
            own.orderBy("msg_id").select(
                F.lit(0).alias("topic_partition"), F.col("msg_id").alias("record_offset"), F.current_timestamp().alias("published_at"), "value",
            ).write.mode("overwrite").parquet(f"{root}/published/{batch_id:012d}")
        last, reached = batch.agg(F.max(F.when(in_range(ids, start, stop), ids)), F.bool_or((ids > start) & (ids >= stop) & F.lit(stop != 0))).first()
        collected(spark, root, before=batch_id).select(
            "start_id", "stop_id", F.greatest("last_msg_id", F.lit(last).cast("long")).alias("last_msg_id"),
            (F.col("reached_stop") | F.lit(bool(reached))).alias("reached_stop"),
        ).write.mode("overwrite").parquet(f"{root}/cursor/turn{batch_id % 2}")

    writer = messages.writeStream.foreachBatch(each).option("checkpointLocation", f"{root}/publishing")
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def start(spark: SparkSession, folder: str, root: str, servers: str | None = None, topic: str | None = None,
          every: str | None = "10 seconds", files: int = BATCH_FILES, messages: DataFrame | None = None):
    """Start the service under ``root``; yields its two running queries, the second once it is asked for.

    ``messages`` is any stream of raw messages and defaults to the folder's table.
    They are published to a Kafka topic if one is named, else to a table.
    """
    _begin(spark, folder, root)
    if messages is None:
        messages = file_stream(spark, tables.table_path(folder, "chat_messages"), CHAT_MESSAGES, files)
    yield publish_stream(spark, messages, root, every, servers, topic)
    records = kafka_records(spark, servers, topic) if servers else file_records(spark, f"{root}/published/*", files)
    # Copies of a message may be published in any order, so their places on the stream say nothing.
    yield run_ingest(spark, store_from_tables(spark, folder, f"{root}/store"), records, f"{root}/ingesting", processing_time=every, in_order=False)


def collect_live(spark: SparkSession, folder: str, root: str | None = None, files: int = BATCH_FILES) -> DataFrame:
    """Run the service until all present messages are processed; returns the player stats."""
    root = root or new_run_dir(spark, "collect_live")
    for query in start(spark, folder, root, every=None, files=files):
        query.awaitTermination()
    return published_stats(store_from_tables(spark, folder, os.path.join(root, "store")))
