"""Kill-line extraction from message lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.grammar import LENIENT_PATTERN, STRICT_PATTERN, groups_of_match, kill_fields, might_be_kill, to_java
from ..functions.snowflake import snowflake_ms, utc_minute_label
from .lines import LINE_BREAKS

KEY_COLUMNS = ("topic_partition", "record_offset", "msg_id")


def _parse(lines: DataFrame, pattern: str, keep: tuple[str, ...], fill_minute: bool) -> DataFrame:
    candidates = lines.where(might_be_kill(F.col("line")))
    # The search runs once per line: a line without a match yields no row from
    # the generator, so no filter can copy the search into a predicate.
    found = F.array_remove(F.array(F.regexp_extract(F.col("line"), to_java(pattern), 0)), "")
    return _fields(candidates.select(*keep, "line_no", F.explode(found).alias("_m")), pattern, (*keep, "line_no"), fill_minute)


def _fields(hits: DataFrame, pattern: str, keep: tuple[str, ...], fill_minute: bool) -> DataFrame:
    """The fields of each matched text ``_m``."""
    f = groups_of_match(F.col("_m"), pattern)
    matched = hits.select(
        *keep, f["time"].alias("_t"),
        f["killer_clan"].alias("killer_clan"), f["killer"].alias("killer"),
        f["victim_clan"].alias("victim_clan"), f["victim"].alias("victim"),
    )
    if fill_minute:
        minute = F.when(F.col("_t") != "", F.col("_t")).otherwise(utc_minute_label(snowflake_ms(F.col("msg_id"))))
    else:
        minute = F.col("_t")
    return matched.select(
        *keep, minute.alias("minute"), "killer_clan", "killer", "victim_clan", "victim"
    )


def parse_kills(lines: DataFrame, keep: tuple[str, ...] = KEY_COLUMNS) -> DataFrame:
    """Lenient grammar. An untimed kill takes its message's UTC ``HH:MM``."""
    return _parse(lines, LENIENT_PATTERN, keep, fill_minute=True)


def kill_texts(content: Column) -> Column:
    """The matched text of every kill in a message, as an array: keeps the message's row where it has none."""
    lines = F.filter(F.split(content, LINE_BREAKS, -1), might_be_kill)
    return F.array_remove(F.transform(lines, lambda line: F.regexp_extract(line, to_java(LENIENT_PATTERN), 0)), "")


def parse_kill_texts(messages: DataFrame, texts: str, keep: tuple[str, ...] = KEY_COLUMNS) -> DataFrame:
    """One row per text of :func:`kill_texts`, with the fields of :func:`parse_kills` but for the line number."""
    return _fields(messages.select(*keep, F.explode(texts).alias("_m")), LENIENT_PATTERN, keep, fill_minute=True)


def parse_kills_strict(lines: DataFrame, keep: tuple[str, ...] = KEY_COLUMNS) -> DataFrame:
    """Strict grammar: written time and exactly one emoji before each player."""
    return _parse(lines, STRICT_PATTERN, keep, fill_minute=False)


def is_kill_line(line_col) -> "F.Column":
    """True when a line is a kill under the lenient grammar."""
    return might_be_kill(line_col) & (kill_fields(line_col, LENIENT_PATTERN)["match"] != "")
