"""Jobs over the message stream: decoding, lines, kill parsing, dedup and diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.snowflake import exact_div, snowflake_ms, utc_date, utc_date_of_timestamp
from ..operators import dedup as dd
from ..operators.lines import LINE_BREAKS, split_lines as split_op
from ..operators.ordered import running_total
from ..operators.parse import is_kill_line, kill_texts, parse_kill_texts, parse_kills as parse_op, parse_kills_strict as strict_op
from ..session import materialize, new_run_dir
from ..sources import envelopes, tables
from ..sources.tables import EVENT_KEY
from .inputs import decoded, feed_events, feed_kills

# Shown instead of an empty message in diagnostics.
EMPTY_CONTENT = "(vazio)"
HEAD_CHARS = 120
# Consecutive offsets of a stream partition that one task compares.
OFFSETS_PER_BLOCK = 1_000_000


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    return decoded(spark, folder).select("topic_partition", "record_offset", "msg_id", "content")


def quarantine_messages(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the records that cannot be decoded to a quarantine table; returns it."""
    out = out_dir or new_run_dir(spark, "quarantine")
    envelopes.quarantine_messages(tables.feed_records(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def split_lines(spark: SparkSession, folder: str) -> DataFrame:
    return split_op(decoded(spark, folder))


def parse_kills(spark: SparkSession, folder: str) -> DataFrame:
    return feed_kills(spark, folder)


def parse_kills_strict(spark: SparkSession, folder: str) -> DataFrame:
    return strict_op(split_op(envelopes.accepted_content(tables.feed_records(spark, folder))))


def dedup_kills(spark: SparkSession, folder: str) -> DataFrame:
    return feed_events(spark, folder)


def new_kills(spark: SparkSession, folder: str) -> DataFrame:
    """Stream events whose key is not in the stored event table yet."""
    events = materialize(feed_events(spark, folder), "events")
    return dd.new_kills(events, dd.near_ids(tables.kill_events(spark, folder), events))


def unparsed_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded records in which no line is a kill, with the start of their text."""
    d = decoded(spark, folder)
    lines = F.split(F.col("content"), LINE_BREAKS, -1)
    no_kill = ~F.exists(lines, is_kill_line)
    head = F.when(F.col("content") == "", F.lit(EMPTY_CONTENT)).otherwise(F.substring("content", 1, HEAD_CHARS))
    return d.where(no_kill).select("topic_partition", "record_offset", "msg_id", head.alias("content_head"))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    d = decoded(spark, folder).where(F.col("msg_id") != 0)
    g = d.groupBy("msg_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("published_at").alias("first_published_at"),
        F.max("published_at").alias("last_published_at"),
        F.count_distinct("content").alias("distinct_contents"),
    )
    return g.where(F.col("deliveries") >= 2)


def ingest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per decoded record: kills found, kills new to the store, running total of new kills.

    A key is new in the first record (by partition and offset) that carries
    it, provided no stored row has it. The stream is decoded and searched for
    kills once, and the kills are written by record. The running total is a
    prefix sum per stream partition, computed over range chunks so a single
    busy partition is still spread over many tasks.
    """
    record = ("topic_partition", "record_offset")
    records = materialize(decoded(spark, folder).select(*record, "msg_id", kill_texts(F.col("content")).alias("kills")), "records")
    first = parse_kill_texts(records, "kills").groupBy(*EVENT_KEY).agg(F.min(F.struct(*record)).alias("_f"))
    stored = dd.near_ids(tables.kill_events(spark, folder), records.where(F.size("kills") > 0)).select(*EVENT_KEY)
    fresh = first.join(stored, list(EVENT_KEY), "left_anti").groupBy("_f").agg(F.count("*").alias("kills_new"))
    per = records.join(fresh.select("_f.*", "kills_new"), list(record), "left").select(
        *record, "msg_id", F.size("kills").cast("long").alias("kills_found"), F.coalesce("kills_new", F.lit(0)).alias("kills_new"))
    return running_total(per, "topic_partition", [F.col("record_offset").asc()], F.col("kills_new"), "total_new")


def audit_event_store(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per UTC day, stream events that were not stored and stored events the stream doesn't have.

    Compares where both should exist: from the stream's first message id to the
    session's cursor. The unmatched events of both sides are written for repair.
    """
    first = decoded(spark, folder).agg(F.min(F.when(F.col("msg_id") != 0, F.col("msg_id")))).first()[0]
    cursor = tables.session_state(spark, folder).agg(F.max("last_msg_id")).first()[0]
    both = F.col("msg_id").between(F.lit(first), F.lit(cursor))
    clans = ("killer_clan", "victim_clan")

    def side(events: DataFrame, name: str) -> DataFrame:
        return events.where(both).select(*EVENT_KEY, F.struct(*clans).alias(name))

    sent = side(feed_events(spark, folder), "sent")
    stored = side(dd.compact_events(tables.kill_events(spark, folder).where(both)), "stored")
    compared = materialize(sent.join(stored, list(EVENT_KEY), "full"), "audit")
    compared.where("sent is null or stored is null").write.mode("overwrite").parquet(out_dir or new_run_dir(spark, "unmatched"))
    return compared.groupBy(utc_date(snowflake_ms(F.col("msg_id"))).alias("day")).agg(
        F.count_if(F.col("sent").isNotNull() & F.col("stored").isNotNull()).alias("matched"),
        F.count_if(F.col("stored").isNull()).alias("not_stored"), F.count_if(F.col("sent").isNull()).alias("not_in_feed"),
        F.count_if(F.col("sent") != F.col("stored")).alias("clan_differs"))


def delivery_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of message time, how long messages took to the stream and their kills to the event store.

    Median and 99th percentile are exact: delays are counted by value, and the
    counts summed up over range chunks, so a busy day needs no task of its own.
    """
    def delays(rows: DataFrame, at: str, kind: str) -> DataFrame:
        first = rows.where((F.col("msg_id") != 0) & F.col(at).isNotNull()).groupBy("msg_id").agg(F.min(at).alias("at"))
        ms = snowflake_ms(F.col("msg_id"))
        return first.select(F.struct(utc_date(ms).alias("day"), F.lit(kind).alias("kind")).alias("own"),
                            (exact_div(F.unix_micros("at"), 1000) - ms).alias("delay"))

    found = delays(decoded(spark, folder), "published_at", "publish").unionByName(delays(tables.kill_events(spark, folder), "processed_at", "store"))
    counts = running_total(found.groupBy("own", "delay").agg(F.count("*").alias("n")), "own", [F.col("delay").asc()], F.col("n"), "upto")
    totals = counts.groupBy("own").agg(F.max("upto").alias("total"))
    least = lambda p: F.min(F.when(F.col("upto") * 100 >= F.col("total") * p, F.col("delay")))
    per = counts.join(totals, "own").groupBy("own").agg(F.first("total").alias("total"), least(50).alias("p50"), least(99).alias("p99"))
    of = lambda kind, c: F.max(F.when(F.col("own.kind") == kind, F.col(c)))
    return per.groupBy("own.day").agg(
        F.coalesce(of("publish", "total"), F.lit(0)).alias("published"), of("publish", "p50").alias("publish_p50_ms"), of("publish", "p99").alias("publish_p99_ms"),
        F.coalesce(of("store", "total"), F.lit(0)).alias("stored"), of("store", "p50").alias("store_p50_ms"), of("store", "p99").alias("store_p99_ms"))


def archive_stream(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Add the stream's records to an archive by day, each once, and report days with the offsets lost before them.

    ``archive`` may hold records of earlier runs; those are not added again. It
    reads back as ``feed_records`` with a ``day`` column.
    """
    path = archive or new_run_dir(spark, "archive")
    place = ["topic_partition", "record_offset"]
    records = tables.feed_records(spark, folder).dropDuplicates(place).withColumn("day", utc_date_of_timestamp(F.col("published_at")))
    schema = tables.FEED_RECORDS + ", day date"
    # Makes the folder on the first run, so that it can be read.
    spark.createDataFrame([], schema).write.mode("append").partitionBy("day").parquet(path)
    kept = spark.read.schema(schema).parquet(path).select(*place, "day")
    records.join(kept, [*place, "day"], "left_anti").repartitionByRange("day", *place).write.mode("append").partitionBy("day").parquet(path)

    # Offsets are compared within stretches of them, so a partition's records need not pass through one task.
    block = F.floor(F.col("record_offset") / OFFSETS_PER_BLOCK).alias("block")
    kept = spark.read.schema(schema).parquet(path).select(*place, "day", block)
    before = F.lag("record_offset").over(Window.partitionBy("topic_partition", "block").orderBy("record_offset"))
    blocks = kept.withColumn("lost", F.col("record_offset") - before - 1).groupBy("topic_partition", "block", "day").agg(
        F.count("*").alias("records"), F.min("record_offset").alias("first"), F.max("record_offset").alias("last"),
        F.coalesce(F.sum("lost"), F.lit(0)).alias("lost"))
    own = Window.partitionBy("topic_partition", "block")
    ends = blocks.withColumn("opens", F.col("first") == F.min("first").over(own)).withColumn("block_last", F.max("last").over(own))
    border = Window.partitionBy("topic_partition").orderBy("block")
    opening = ends.where("opens").withColumn("lost", F.col("lost") + F.coalesce(F.col("first") - F.lag("block_last").over(border) - 1, F.lit(0)))
    return opening.unionByName(ends.where("not opens")).groupBy("topic_partition", "day").agg(
        F.sum("records").alias("records"), F.min("first").alias("first_offset"), F.max("last").alias("last_offset"), F.sum("lost").alias("lost"))
