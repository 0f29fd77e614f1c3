"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb

TABLES = ("chat_messages", "feed_records", "kill_events", "stats_snapshot", "session_state", "service_logs")


def norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def rows(seq):
    return sorted((tuple(norm(x) for x in r) for r in seq), key=repr)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    return rows(con.execute(sql).fetchall())


def spark_rows(df):
    return rows(df.collect())
