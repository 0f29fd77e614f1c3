"""Service log views: severity labels, event counts and logged kill counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.snowflake import utc_date_of_timestamp
from ..functions.text import severity
from ..sources import tables
from ..sources.envelopes import parsed_once

_OBJECT_START = r"^[ \t\n\r]*\{"
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _json_object(line: Column) -> Column:
    """The parsed line (column ``_v``) when it is a JSON object as written, else null."""
    return F.when(line.rlike(_OBJECT_START), F.col("_v"))


def _string_key(v: Column, key: str) -> Column:
    x = F.variant_get(v, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(v, f"$.{key}", "string"))


def _integer_key(v: Column, key: str) -> Column:
    x = F.variant_get(v, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(x).isin(*_INTEGER_TYPES), F.try_variant_get(v, f"$.{key}", "bigint"))


def log_severity(spark: SparkSession, folder: str) -> DataFrame:
    logs = tables.service_logs(spark, folder)
    return logs.select("logged_at", "service", "line", severity(F.col("line")).alias("severity"))


def log_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    logs = parsed_once(tables.service_logs(spark, folder).distinct(), "line", "_v")
    v = _json_object(F.col("line"))
    return logs.select("service", _string_key(v, "event").alias("event")).groupBy("service", "event").agg(
        F.count(F.lit(1)).alias("lines")
    )


def log_kill_counters(spark: SparkSession, folder: str) -> DataFrame:
    logs = parsed_once(tables.service_logs(spark, folder).distinct(), "line", "_v")
    v = _json_object(F.col("line"))
    rows = logs.select(
        "logged_at", _string_key(v, "event").alias("event"),
        _integer_key(v, "kills_found").alias("kf"), _integer_key(v, "kills_new").alias("kn"),
        _integer_key(v, "total_new").alias("tn"),
    ).where(F.col("event") == "kills_processed")
    return rows.groupBy(utc_date_of_timestamp(F.col("logged_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.coalesce("kf", F.lit(0))), F.lit(0)).cast("long").alias("kills_found"),
        F.coalesce(F.sum(F.coalesce("kn", F.lit(0))), F.lit(0)).cast("long").alias("kills_new"),
        F.max("tn").alias("max_total_new"),
    )
