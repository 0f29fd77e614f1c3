"""Ingest jobs: stream records in, new events and advanced player stats out.

One batch of stream records goes through decode (rejects to quarantine),
line split, kill parsing and dedup; only event keys the store does not hold
yet are appended, with one processing time, and the stats are advanced from
the previous committed version. Events and stats become visible together
through the store's commit marker, so reruns and retries change nothing.

The same batch step serves the batch jobs and the streaming job.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.snowflake import snowflake_ms, utc_date
from ..operators.dedup import PLACE, dedup_kills, near_ids
from ..operators.lines import split_lines
from ..operators.parse import parse_kills, parse_kills_strict
from ..operators.players import day_summaries, extend_days, participations, stats_from_days
from ..operators.streaks import streaks_reached
from ..session import materialize, new_run_dir
from ..sources import tables
from ..sources.envelopes import classify_records
from ..sources.chat import flatten_embeds, in_range, numeric_id
from ..sources.fs import list_names
from ..sources.repair import repaired_messages
from ..sources.store import Commit, EventStore
from ..sources.tables import EVENT_COLUMNS, EVENT_KEY, STATS_COLUMNS

PARSERS = {"lenient": parse_kills, "strict": parse_kills_strict}
METRICS = (
    "batch_id bigint, version bigint, records bigint, kills_found bigint, kills_new bigint, "
    "delta_ms bigint, total_ms bigint"
)


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0)


def changed_days(store: EventStore, committed: Commit, new_events: DataFrame) -> DataFrame:
    """The summaries of all player days that ``new_events`` change.

    New events that come after all others of a player's day extend its summary.
    Where one comes earlier, or replaces a stored copy, the day is summed up again
    from its events; no other day is read. So results don't depend on arrival order.
    """
    parts = participations(new_events)
    fresh = day_summaries(parts)
    if not committed.days:
        return fresh
    own = ["nick", "day"]
    before = store.days(committed).join(fresh.select(*own, F.col("first_place").alias("first_new")), own)
    replaced = participations(new_events.where("replaces")).select("nick", utc_date(snowflake_ms(F.col("msg_id"))).alias("day"))
    late = materialize(before.where(F.col("first_new") < F.col("last_place")).select(*own).union(replaced).distinct(), "late")
    before = before.drop("first_new")
    days = [r.day for r in late.select("day").distinct().collect()]
    if not days:
        return extend_days(before, fresh)
    history = store.appended_copies(committed).unionByName(new_events).where(F.col("day").isin(days))
    again = day_summaries(participations(dedup_kills(history)).withColumn("day", utc_date(snowflake_ms(F.col("msg_id")))).join(late, own, "left_semi"))
    return extend_days(before.join(late, own, "left_anti"), fresh.join(late, own, "left_anti")).unionByName(again)


def changed_stats(store: EventStore, committed: Commit, days: DataFrame) -> DataFrame:
    """Stats of the players of ``days``: their base rows advanced by all their days, of which ``days`` replace stored ones."""
    nicks = days.select("nick").distinct()
    kept = store.days(committed).join(nicks, "nick", "left_semi").join(days.select("nick", "day"), ["nick", "day"], "left_anti")
    return stats_from_days(store.base_stats(committed).join(nicks, "nick", "left_semi"), kept.unionByName(days))


def changed_alerts(store: EventStore, committed: Commit, new_events: DataFrame, days: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Alerts for streaks of ``lengths`` kills that a version adds, corrects or withdraws.

    ``days`` are the player days it changes. A player's events are read from the
    first of these days on, as a late event can move every later streak.
    """
    since = materialize(days.groupBy("nick").agg(F.min("day").alias("since")), "since")
    first = since.agg(F.min("since")).first()[0]
    later = F.col("day") >= F.col("since")
    entering = stats_from_days(store.base_stats(committed).join(since, "nick", "left_semi"),
                               store.days(committed).join(since, "nick").where(~later).drop("since"))
    events = dedup_kills(store.appended_copies(committed).unionByName(new_events).where(F.col("day") >= F.lit(first)))
    parts = participations(events).withColumn("day", utc_date(snowflake_ms(F.col("msg_id")))).join(since, "nick").where(later)
    key, told = ["nick", "msg_id", "victim", "minute"], ("clan", "streak", "day")
    now = streaks_reached(parts, entering, lengths).withColumn("day", utc_date(snowflake_ms(F.col("msg_id"))))
    had = store.alerts(committed).where(~F.col("withdrawn")).join(since, "nick").where(later)
    both = now.select(*key, F.struct(*told).alias("now")).join(had.select(*key, F.struct(*told).alias("had")), key, "full")
    return both.where(~F.col("now").eqNullSafe(F.col("had"))).select(
        *key, F.inline(F.array(F.coalesce("now", "had"))), F.col("now").isNull().alias("withdrawn"))


def apply_batch(
    store: EventStore,
    records: DataFrame,
    batch_id: int,
    run_ts: datetime | None = None,
    parser: str = "lenient",
    on_events_written: Callable[[int], None] | None = None,
    job: str | None = None,
    in_order: bool = True,
    alert_at: Sequence[int] = (),
) -> dict:
    """Apply one batch of stream records to the store; returns the batch's counters.

    ``job`` names a stream job whose batches may be redone (see :func:`apply_events`).
    Of an event's copies the first on the stream counts, or without ``in_order``
    the one of the smallest line and clans, wherever it stands.
    """
    started = time.time()
    classified = classify_records(records)
    rejects = classified.where(F.col("reason").isNotNull()).select("topic_partition", "record_offset", "value", "reason")
    rejects.write.mode("overwrite").parquet(os.path.join(store.root, "quarantine", f"b={batch_id}"))
    place = (F.col("topic_partition"), F.col("record_offset")) if in_order else (
        F.lit(0).alias("topic_partition"), F.lit(0).cast("long").alias("record_offset"))
    accepted = classified.select(*place, "msg_id", F.when(F.col("reason").isNull(), F.col("content")).alias("content"))
    # Written once, the batch's events also tell how many kills they stand for, so the records are parsed only here.
    path = os.path.join(store.root, "found", f"b={batch_id}")
    dedup_kills(PARSERS[parser](split_lines(accepted)), with_place=True, copies="copies").write.mode("overwrite").parquet(path)
    found = store.spark.read.parquet(path)
    counts = {"records": records.count(), "kills_found": found.agg(F.sum("copies")).first()[0] or 0}
    return apply_events(store, found.drop("copies"), batch_id, run_ts, on_events_written, counts, started, job, alert_at)


def apply_events(
    store: EventStore,
    events: DataFrame,
    batch_id: int,
    run_ts: datetime | None = None,
    on_events_written: Callable[[int], None] | None = None,
    counts: dict | None = None,
    started: float | None = None,
    job: str | None = None,
    alert_at: Sequence[int] = (),
) -> dict:
    """Append the unseen keys of ``events`` and advance the stats, under one commit.

    ``events`` has one row per key with its place on the stream. A key that
    this store appended from a place further back is replaced, so the result
    does not depend on how the stream is cut into batches. The version is the
    next after the last committed one: a retry of an unfinished batch rewrites
    the same folders and commits once. A batch that ``job`` redoes after its
    commit changes nothing and reports the figures of the first time. With
    ``alert_at`` the commit also has alerts for streaks of so many kills.
    """
    started = started or time.time()
    committed = store.latest()
    if job and (committed.info.get("job"), committed.info.get("batch_id")) == (job, batch_id):
        return _write_metrics(store, committed.info["metrics"])
    version = committed.version + 1
    run_ts = run_ts or _now()
    metrics = {"batch_id": batch_id, "version": None, "records": None, "kills_found": None,
               "kills_new": 0, "delta_ms": None, "total_ms": None, **(counts or {})}
    if events.isEmpty():
        return _finish(store, metrics, started)
    key, copy = list(EVENT_KEY), F.struct(*PLACE, "killer_clan", "victim_clan")
    unseen = events.join(near_ids(store.base_events(committed), events).select(*key), key, "left_anti")
    had = near_ids(store.appended_copies(committed), events).groupBy(*key).agg(F.min(copy).alias("had"))
    fresh = unseen.join(had, key, "left").where(F.col("had").isNull() | (copy < F.col("had"))).select(
        *events.columns, F.lit(run_ts).cast("timestamp").alias("processed_at"), F.col("had").isNotNull().alias("replaces"),
        utc_date(snowflake_ms(F.col("msg_id"))).alias("day"))
    written = {"events": store.write(fresh, "events", version)}
    new = store.read_events(version)
    n_written, metrics["kills_new"] = new.agg(F.count("*"), F.count_if(~F.col("replaces"))).first()
    metrics["delta_ms"] = int((time.time() - started) * 1000)
    if n_written == 0:
        return _finish(store, metrics, started)
    if on_events_written is not None:
        on_events_written(batch_id)
    stamp = F.lit(version).cast("long").alias("version")
    written["days"] = store.write(changed_days(store, committed, new).select("*", stamp), "days", version)
    written["stats"] = store.write(changed_stats(store, committed, store.read_days(version)).select("*", stamp), "stats", version)
    if alert_at:
        alerts = changed_alerts(store, committed, new, store.read_days(version), alert_at)
        written["alerts"] = store.write(alerts.select("*", stamp), "alerts", version)
    metrics |= {"version": version, "total_ms": int((time.time() - started) * 1000)}
    store.commit(committed, version, written,
                 {"job": job, "batch_id": batch_id, "processed_at": run_ts.isoformat(), "metrics": metrics})
    return _write_metrics(store, metrics)


def _finish(store: EventStore, metrics: dict, started: float) -> dict:
    return _write_metrics(store, metrics | {"total_ms": int((time.time() - started) * 1000)})


def _write_metrics(store: EventStore, metrics: dict) -> dict:
    store.spark.createDataFrame([metrics], METRICS).write.mode("overwrite").parquet(
        os.path.join(store.root, "metrics", f"b={metrics['batch_id']}")
    )
    return metrics


def batch_metrics(store: EventStore) -> DataFrame:
    if not list_names(store.spark, os.path.join(store.root, "metrics")):
        return store.spark.createDataFrame([], METRICS)
    cols = [c.split()[0] for c in METRICS.split(", ")]
    return store.spark.read.parquet(os.path.join(store.root, "metrics")).select(*cols)


def store_from_tables(spark: SparkSession, folder: str, root: str | None = None) -> EventStore:
    """A store whose base is the folder's event table and stats snapshot (referenced, not copied)."""
    root = root or new_run_dir(spark, "store")
    return EventStore.create(spark, root, tables.table_path(folder, "kill_events"),
                             tables.table_path(folder, "stats_snapshot"))


def published_stats(store: EventStore) -> DataFrame:
    return store.stats().select(*STATS_COLUMNS)


def ingest_feed(spark: SparkSession, folder: str, root: str | None = None,
                run_ts: datetime | None = None) -> DataFrame:
    """The deployed job over the whole stream; returns the new stats snapshot."""
    store = store_from_tables(spark, folder, root)
    apply_batch(store, tables.feed_records(spark, folder), batch_id=0, run_ts=run_ts)
    return published_stats(store)


def gold_publish(spark: SparkSession, folder: str, root: str | None = None,
                 jdbc_url: str | None = None, jdbc_table: str = "player_stats") -> DataFrame:
    """Publish new events and advanced stats under one commit.

    With ``jdbc_url`` the committed snapshot is also exported to a serving
    database (overwriting ``jdbc_table``) after the commit.
    """
    stats = ingest_feed(spark, folder, root)
    if jdbc_url:
        stats.write.mode("overwrite").jdbc(jdbc_url, jdbc_table)
    return stats


def silver_merge(spark: SparkSession, folder: str, root: str | None = None,
                 run_ts: datetime | None = None) -> DataFrame:
    """The stored event table with the stream's unseen keys appended; returns the merged table."""
    store = store_from_tables(spark, folder, root)
    apply_batch(store, tables.feed_records(spark, folder), batch_id=0, run_ts=run_ts)
    return store.events()


def rebuild_session(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Fresh event and stats tables rebuilt from the whole stream; prior tables ignored."""
    store = EventStore.create(spark, root or new_run_dir(spark, "rebuild"))
    apply_batch(store, tables.feed_records(spark, folder), batch_id=0)
    return published_stats(store)


def replay_session(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rewind the cursor to the start id and reprocess the stream, keeping the stored tables.

    Keys that are stored already add nothing, so a replay may be repeated.
    """
    store = store_from_tables(spark, folder, root)
    state = tables.session_state(spark, folder)
    state.select("start_id", "stop_id", "poll_interval", F.col("start_id").alias("last_msg_id")).write.mode(
        "overwrite").parquet(os.path.join(store.root, "session_state"))
    apply_batch(store, tables.feed_records(spark, folder), batch_id=0)
    return published_stats(store)


def replay_range(spark: SparkSession, folder: str, start_id: int = 1480354430976000000, stop_id: int = 1485427861094400000,
                 root: str | None = None) -> DataFrame:
    """Collect the channel's messages between two ids again, keeping the stored tables; returns the events this adds.

    Both bounds are exclusive, and a stop of 0 is none. The new events and the
    advanced stats become visible together. The session state beside them holds
    the range, the last id collected, and whether a message at or past the stop exists.
    """
    store = store_from_tables(spark, folder, root)
    ids = numeric_id(F.col("id"))
    chat = tables.chat_messages(spark, folder)
    messages = flatten_embeds(chat.where(in_range(ids, start_id, stop_id))).select(
        F.lit(0).alias("topic_partition"), F.lit(0).cast("long").alias("record_offset"), ids.alias("msg_id"), "content")
    state = tables.session_state(spark, folder)

    def save(last: int, reached: bool) -> None:
        state.select(F.lit(start_id).alias("start_id"), F.lit(stop_id).alias("stop_id"), "poll_interval",
                     F.lit(last).alias("last_msg_id"), F.lit(reached).alias("reached_stop"),
                     ).write.mode("overwrite").parquet(os.path.join(store.root, "session_state"))

    # A replay that stops on the way has the cursor at its start, so the next one takes the range again.
    save(start_id, False)
    events = materialize(dedup_kills(parse_kills(split_lines(messages)), with_place=True), "replayed")
    apply_events(store, events, batch_id=0)
    last, reached = chat.where(ids > start_id).agg(
        F.max(F.when(in_range(ids, start_id, stop_id), ids)), F.coalesce(F.bool_or((ids >= stop_id) & F.lit(stop_id != 0)), F.lit(False))).first()
    save(start_id if last is None else last, reached)
    return store.appended_events().select(*EVENT_COLUMNS)


def apply_repairs(store: EventStore, run_ts: datetime | None = None) -> DataFrame:
    """Repair what can be of the store's quarantined records, once each; returns the events this adds.

    Events and stats change under one commit, and then the records are marked. If
    the job stops in between, the next run finds their events stored and only marks them.
    """
    messages = materialize(repaired_messages(store.quarantine().where(~F.col("repaired")).drop("repaired")), "repaired")
    # Which record a copy of an event came with says nothing here, so all stand at one place.
    at_once = messages.select(F.lit(0).alias("topic_partition"), F.lit(0).cast("long").alias("record_offset"), "msg_id", "content")
    found = materialize(dedup_kills(parse_kills(split_lines(at_once)), with_place=True), "found")
    events = found.join(near_ids(store.appended_copies(), found).select(*EVENT_KEY), list(EVENT_KEY), "left_anti")
    before = store.latest().version
    # Batches of a stream count up from 0, repairs down from -1.
    applied = apply_events(store, materialize(events, "missing"), batch_id=-1 - before, run_ts=run_ts)
    store.mark_repaired(messages)
    added = store.read_events(applied["version"]) if applied["version"] else store.appended_copies().limit(0)
    return added.select(*EVENT_COLUMNS)


def repair_quarantine(spark: SparkSession, folder: str, root: str | None = None, run_ts: datetime | None = None) -> DataFrame:
    """Ingest the stream, then repair the records it set aside; returns the events that only those held."""
    store = store_from_tables(spark, folder, root)
    apply_batch(store, tables.feed_records(spark, folder), batch_id=0, run_ts=run_ts)
    return apply_repairs(store, run_ts)
