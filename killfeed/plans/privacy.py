"""Erasing a player on request, without touching anyone else's figures."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources import tables
from ..sources.fs import move_new
from ..sources.tables import FEED_RECORDS

#: Tables that may hold a nick, and their columns that do.
NICK_COLUMNS = {
    "chat_messages": ("content", "embeds"),
    "feed_records": ("value",),
    "kill_events": ("killer", "victim"),
    "stats_snapshot": ("nick",),
    "service_logs": ("line",),
}


def _in_text(text: Column, nick: str, alias: str) -> Column:
    """``**nick**`` becomes ``**alias**``, also where JSON writes the nick with escapes."""
    for written in dict.fromkeys((nick, json.dumps(nick, ensure_ascii=False)[1:-1])):
        # Neighbours may share their asterisks, and one pass replaces only every other of those.
        for _ in range(2):
            text = F.replace(text, F.lit(f"**{written}**"), F.lit(f"**{alias}**"))
    return text


def _renamed(column: str, nick: str, alias: str) -> Column:
    """A column of :data:`NICK_COLUMNS` with the nick replaced; nulls stay, at any level."""
    c = F.col(column)
    if column in ("killer", "victim", "nick"):
        return F.when(c == nick, alias).otherwise(c)
    if column != "embeds":
        return _in_text(c, nick, alias)
    text = lambda x, names: [_in_text(x[n], nick, alias).alias(n) for n in names]
    fields = lambda e: F.transform(e["fields"], lambda f: F.when(f.isNotNull(), F.struct(*text(f, ("name", "value")))))
    return F.transform(c, lambda e: F.when(e.isNotNull(), F.struct(*text(e, ("title", "description")), fields(e).alias("fields"))))


def forget_player(spark: SparkSession, folder: str, nick: str = "Vortex_BR", alias: str = "apagado-1",
                  out: str | None = None, archive: str | None = None) -> DataFrame:
    """Write the folder's tables anew with ``nick`` replaced by ``alias``; returns each table's rows and how many changed.

    ``out``, a new folder, appears at once with all tables and can take the old
    folder's place. An archive of the stream is written there too, as ``archive``.
    Nicks are compared exactly. An alias that another player has is refused.
    """
    if "*" in alias or json.dumps(alias, ensure_ascii=False) != f'"{alias}"':
        raise ValueError("an alias can't have asterisks or characters that JSON escapes")

    def differs(columns: tuple[str, ...], old: str, new: str) -> Column:
        changes = [~_renamed(c, old, new).eqNullSafe(F.col(c)) for c in columns]
        return F.count_if(changes[0] | changes[-1])

    found = [(name, *tables.read_table(spark, folder, name).agg(
        F.count("*"), differs(columns, nick, alias), differs(columns, alias, alias + "-")).first()) for name, columns in NICK_COLUMNS.items()]
    if any(changed for *_, changed, _ in found) and any(taken for *_, taken in found):
        raise ValueError(f"another player is called {alias}")

    out = out or new_run_dir(spark, "forgotten")
    unfinished = f"{out}-{uuid.uuid4().hex}"
    for name, columns in NICK_COLUMNS.items():
        renamed = {c: _renamed(c, nick, alias) for c in columns}
        tables.read_table(spark, folder, name).withColumns(renamed).write.parquet(tables.table_path(unfinished, name))
    tables.session_state(spark, folder).write.parquet(tables.table_path(unfinished, "session_state"))
    if archive:
        kept = spark.read.schema(f"{FEED_RECORDS}, day date").parquet(archive)
        kept.withColumn("value", _renamed("value", nick, alias)).hint("rebalance", "day").write.partitionBy("day").parquet(f"{unfinished}/archive")
    move_new(spark, unfinished, out)
    return spark.createDataFrame([row[:3] for row in found], "table_name string, total_rows bigint, changed_rows bigint")
