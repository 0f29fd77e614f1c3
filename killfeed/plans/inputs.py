"""Derived inputs shared by many jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.dedup import compact_events, dedup_kills
from ..operators.lines import split_lines
from ..operators.parse import parse_kills
from ..sources import tables
from ..sources.envelopes import accepted_content, decode_messages


def stored_events(spark: SparkSession, folder: str) -> DataFrame:
    """The stored event table compacted to one row per event key."""
    return compact_events(tables.kill_events(spark, folder))


def decoded(spark: SparkSession, folder: str) -> DataFrame:
    return decode_messages(tables.feed_records(spark, folder))


def feed_kills(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient kill rows of every decoded stream record."""
    return parse_kills(split_lines(accepted_content(tables.feed_records(spark, folder))))


def feed_events(spark: SparkSession, folder: str) -> DataFrame:
    """The stream's kills with one row per event key."""
    return dedup_kills(feed_kills(spark, folder))
