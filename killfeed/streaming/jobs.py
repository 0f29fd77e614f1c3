"""Checkpointed stream jobs.

* ``run_ingest``: parse, store new events, then advance player stats, one
  committed store version per micro-batch (``foreachBatch``).
* ``dedup_stream``: kill events with redeliveries dropped however late they
  come (``dropDuplicates`` with no watermark).
* ``kills_per_minute_stream``, ``recent_kills_stream``: live tables over the
  deduplicated events.
* ``player_stats_stream``: per-player rows kept current from empty state.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import dedup_kills
from ..operators.lines import split_lines
from ..operators.parse import parse_kills
from ..plans.ingest import apply_batch, apply_events
from ..session import materialize, settings
from ..sources.envelopes import accepted_content
from ..sources.fs import list_names
from ..sources.store import EventStore
from ..sources.tables import EVENT_COLUMNS, EVENT_KEY

RECENT_LIMIT = 30


# Keys that never expire are kept on disk, and a checkpoint writes only what changed.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _trigger(writer, processing_time: str | None):
    return writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)


def _start_with_disk_state(spark: SparkSession, writer, processing_time: str | None):
    """Start a query that keeps its state on disk; it copies the session's settings as it starts."""
    with settings(spark, DISK_STATE):
        return _trigger(writer, processing_time).start()


def run_ingest(
    spark: SparkSession,
    store: EventStore,
    records: DataFrame,
    checkpoint: str,
    processing_time: str | None = None,
    parser: str = "lenient",
    run_ts: datetime | None = None,
    on_events_written: Callable[[int], None] | None = None,
    in_order: bool = True,
    alert_at: Sequence[int] = (),
):
    """Start the ingest stream; runs until caught up unless ``processing_time`` is given.

    A batch with no new kills commits nothing. A batch interrupted after its
    events are written is redone completely on restart: the store's next
    version is still the same, its folders are overwritten, and it commits once.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        apply_batch(store, batch, batch_id, run_ts=run_ts, parser=parser, on_events_written=on_events_written,
                    job=checkpoint, in_order=in_order, alert_at=alert_at)

    writer = records.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _trigger(writer, processing_time).start()


def record_events(records: DataFrame) -> DataFrame:
    """Lenient kill rows of each record, as the batch jobs parse them."""
    return parse_kills(split_lines(accepted_content(records)))


def dedup_stream(records: DataFrame) -> DataFrame:
    """Kill events with every repeat of a key dropped, however late it arrives.

    State holds one entry per key and never expires: a watermark would drop
    old backfills that must still be recognised as repeats.
    """
    return record_events(records).dropDuplicates(list(EVENT_KEY)).select(*EVENT_COLUMNS)


def write_appends(df: DataFrame, path: str, checkpoint: str, processing_time: str | None = None):
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return _start_with_disk_state(df.sparkSession, writer.outputMode("append"), processing_time)


def kills_per_minute_stream(events: DataFrame, path: str, checkpoint: str, processing_time: str | None = None):
    """Running count per minute label. The label set is bounded, so each batch
    rewrites the whole (small) table under ``path/b=<batch>``."""
    counts = events.groupBy("minute").agg(F.count(F.lit(1)).alias("kills"))

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"b={batch_id:012d}"))

    writer = counts.writeStream.outputMode("complete").foreachBatch(each).option("checkpointLocation", checkpoint)
    return _start_with_disk_state(events.sparkSession, writer, processing_time)


def recent_order() -> list[Column]:
    return [F.col("msg_id").desc(), F.col("line_no").desc_nulls_last(), F.col("killer").asc(),
            F.col("victim").asc(), F.col("minute").asc()]


def recent_kills_stream(spark: SparkSession, events: DataFrame, path: str, checkpoint: str,
                        processing_time: str | None = None, limit: int = RECENT_LIMIT):
    """The newest ``limit`` events: each batch merges its own top rows with the previous list."""
    schema = "msg_id bigint, line_no int, minute string, killer_clan string, killer string, victim_clan string, victim string"

    def before(batch_id: int) -> DataFrame:
        # A batch that is redone must not read the list it is about to replace.
        done = sorted(d for d in list_names(spark, path) if d.startswith("b=") and int(d[2:]) < batch_id)
        if not done:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(os.path.join(path, done[-1]))

    def each(batch: DataFrame, batch_id: int) -> None:
        top = batch.select(*EVENT_COLUMNS).orderBy(*recent_order()).limit(limit)
        merged = before(batch_id).unionByName(top).orderBy(*recent_order()).limit(limit)
        merged.write.mode("overwrite").parquet(os.path.join(path, f"b={batch_id:012d}"))

    writer = events.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _start_with_disk_state(spark, writer, processing_time)


def player_stats_stream(store: EventStore, records: DataFrame, updates: str, checkpoint: str,
                        processing_time: str | None = None):
    """Keep each player's stats row current; every batch also writes the rows it changed.

    The store is the memory of keys seen, so a better copy that comes later
    still takes effect. A batch redone after its commit writes its rows again.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        apply_events(store, materialize(dedup_kills(batch, with_place=True), "batch"), batch_id, job=checkpoint)
        after = store.latest()
        if (after.info.get("job"), after.info.get("batch_id")) == (checkpoint, batch_id):
            store.read_stats(after.version).write.mode("overwrite").parquet(os.path.join(updates, f"b={batch_id:012d}"))

    writer = record_events(records).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _trigger(writer, processing_time).start()
