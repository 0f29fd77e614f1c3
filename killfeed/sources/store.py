"""An event table and a player-stats table that change together.

Spark has no transaction across Parquet tables, so the store keeps a commit
log. Version ``v`` writes its new events (by UTC day), the summaries of the
player days they change and the stats of the players they touch to folders of
its own, and then, last, the marker ``_commits/<v>.json`` that lists all folders
to read. Readers open only what the newest marker lists, so they never see
events without the stats built from them. A writer that dies before the
marker leaves folders no marker names; the retry overwrites them.

What a batch writes follows what it changes. So that the list of folders stays
short, every few folders of one kind are folded into one, and so are the folded
ones. Folders that were folded stay where they are for readers that began before.

Base tables (an existing event table and stats snapshot) are referenced by
path in version 0 and never copied.

File-system access goes through Hadoop's FileSystem API, so the same code
works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import dedup_kills
from .tables import KILL_EVENTS

# Appended events also say where on the stream they were, and whether a later
# version replaces a copy of the same event that stood further back.
APPENDED = f"{KILL_EVENTS}, topic_partition int, record_offset bigint, replaces boolean"

BASE_STATS = (
    "nick string, clan string, kills bigint, deaths bigint, kd decimal(18,2), kill_streak bigint, "
    "death_streak bigint, cur_kill_streak bigint, cur_death_streak bigint"
)
_PLACE = "struct<msg_id:bigint, line_no:int, killer:string, victim:string, minute:string, side_rank:int>"
# Tables of which later versions replace rows: their columns and keys.
REPLACED = {
    "stats": (BASE_STATS, ("nick",)),
    "days": ("nick string, day date, kills bigint, deaths bigint, lead_k bigint, lead_d bigint, best_k bigint, best_d bigint, "
             f"tail_k bigint, tail_d bigint, clan string, first_place {_PLACE}, last_place {_PLACE}", ("nick", "day")),
    "alerts": ("nick string, clan string, streak int, msg_id bigint, victim string, minute string, day date, withdrawn boolean",
               ("nick", "msg_id", "victim", "minute")),
}

#: Folders of one kind that are folded into one.
FOLD = 8


@dataclass
class Commit:
    """The folders that make up a version. A folder's name ends in the number of times its rows were folded."""

    version: int
    events: list[str] = field(default_factory=list)
    stats: list[str] = field(default_factory=list)
    days: list[str] = field(default_factory=list)
    alerts: list[str] = field(default_factory=list)
    base_stats: str | None = None
    info: dict = field(default_factory=dict)


class EventStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- layout -------------------------------------------------------------
    def folder(self, table: str, version: int, folded: int = 0) -> str:
        """Where a version writes its rows of ``events``, ``stats``, ``days`` or ``alerts``."""
        return f"{self.root}/{table}/v={version}-{folded}"

    def _commit_path(self, v: int) -> str:
        return os.path.join(self.root, "_commits", f"{v:020d}.json")

    # -- commit log ---------------------------------------------------------
    @classmethod
    def create(cls, spark: SparkSession, root: str, base_events: str | None = None,
               base_stats: str | None = None) -> "EventStore":
        """Start a store whose version 0 is the given base tables (or empty)."""
        store = cls(spark, root)
        if store.latest() is None:
            store._write_commit(Commit(0, [base_events] if base_events else [], base_stats=base_stats))
        return store

    def latest(self) -> Commit | None:
        d = self._Path(os.path.join(self.root, "_commits"))
        if not self._fs.exists(d):
            return None
        names = [s.getPath().getName() for s in self._fs.listStatus(d)]
        versions = sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())
        if not versions:
            return None
        stream = self._fs.open(self._Path(self._commit_path(versions[-1])))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = "".join(iter(reader.readLine, None))
        finally:
            stream.close()
        return Commit(**json.loads(text))

    def _write_commit(self, c: Commit) -> None:
        final = self._Path(self._commit_path(c.version))
        tmp = self._Path(self._commit_path(c.version) + ".tmp")
        out = self._fs.create(tmp, True)
        try:
            out.write(bytearray(json.dumps(c.__dict__).encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(tmp, final):
            raise RuntimeError(f"version {c.version} is already committed")

    def write(self, rows: DataFrame, table: str, version: int, folded: int = 0) -> str:
        """Write a version's rows of a table, replacing those of an attempt that wasn't committed; returns the folder."""
        path = self.folder(table, version, folded)
        if table == "events":
            # Even files within each day, whatever a day's share.
            rows.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(path)
        else:
            rows.write.mode("overwrite").parquet(path)
        return path

    def commit(self, before: Commit, version: int, written: dict[str, str], info: dict) -> None:
        """Make a version visible: the folders of the version before it and those ``written``, by table."""
        listed = {table: getattr(before, table) for table in ("events", *REPLACED)}
        for table, path in written.items():
            paths = [*getattr(before, table), path]
            while (tail := self._tail(paths)) is not None:
                folded = int(tail[0].rpartition("-")[2]) + 1
                rows = self._events(tail) if table == "events" else self._newest(table, tail, keep_version=True)
                paths = paths[:-FOLD] + [self.write(rows, table, version, folded)]
            listed[table] = paths
        self._write_commit(Commit(version, base_stats=before.base_stats, info=info, **listed))

    def _tail(self, paths: list[str]) -> list[str] | None:
        """The last folders of a table, if enough of them were folded equally often."""
        tail = [p for p in paths if self._is_own(p)][-FOLD:]
        return tail if len(tail) == FOLD and len({p.rpartition("-")[2] for p in tail}) == 1 else None

    # -- readers ------------------------------------------------------------
    def _is_own(self, path: str) -> bool:
        return path.startswith(self.root + "/")

    def _events(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], f"{APPENDED}, day date")
        found = self.spark.read.schema(f"{APPENDED}, v string, day date").option("basePath", f"{self.root}/events").parquet(*paths)
        return found.drop("v")

    def _newest(self, table: str, paths: list[str], keep_version: bool = False) -> DataFrame:
        """The row of the latest version for every key."""
        columns, key = REPLACED[table]
        if not paths:
            return self.spark.createDataFrame([], columns)
        rows = self.spark.read.schema(f"{columns}, version bigint").parquet(*paths)
        names = rows.columns if keep_version else rows.columns[:-1]
        if len(paths) > 1:
            others = [c for c in rows.columns if c not in key]
            rows = rows.groupBy(*key).agg(F.max_by(F.struct(*others), "version").alias("_r")).select(*key, "_r.*")
        return rows.select(*names)

    def base_events(self, c: Commit | None = None) -> DataFrame:
        base = [p for p in (c or self.latest()).events if not self._is_own(p)]
        if not base:
            return self.spark.createDataFrame([], KILL_EVENTS)
        return self.spark.read.schema(KILL_EVENTS).parquet(*base)

    def appended_copies(self, c: Commit | None = None) -> DataFrame:
        """Every copy of an event this store wrote, replaced ones too, with its UTC ``day``."""
        return self._events([p for p in (c or self.latest()).events if self._is_own(p)])

    def appended_events(self, c: Commit | None = None) -> DataFrame:
        """Events this store appended (everything except the base table), the first copy on the stream of each."""
        return dedup_kills(self.appended_copies(c))

    def events(self, c: Commit | None = None) -> DataFrame:
        return self.base_events(c).unionByName(self.appended_events(c))

    def base_stats(self, c: Commit | None = None) -> DataFrame:
        c = c or self.latest()
        if c.base_stats:
            return self.spark.read.schema(BASE_STATS).parquet(c.base_stats)
        return self.spark.createDataFrame([], BASE_STATS)

    def days(self, c: Commit | None = None) -> DataFrame:
        """Summaries of the appended events, one per player and UTC day."""
        return self._newest("days", (c or self.latest()).days)

    def stats(self, c: Commit | None = None) -> DataFrame:
        """One row per player: the latest written, or else that of the base snapshot."""
        c = c or self.latest()
        if not c.stats:
            return self.base_stats(c)
        changed = self._newest("stats", c.stats)
        return self.base_stats(c).join(changed.select("nick"), "nick", "left_anti").unionByName(changed)

    def alerts(self, c: Commit | None = None) -> DataFrame:
        """Every alert ever written, those withdrawn marked."""
        return self._newest("alerts", (c or self.latest()).alerts)

    def read_events(self, version: int) -> DataFrame:
        """The events that a version wrote, committed or not."""
        return self._events([self.folder("events", version)])

    def read_days(self, version: int) -> DataFrame:
        """The summaries of player days that a version wrote."""
        return self._newest("days", [self.folder("days", version)])

    def read_stats(self, version: int) -> DataFrame:
        """The stats rows that a version wrote: those of the players it changed."""
        return self._newest("stats", [self.folder("stats", version)])

    def read_alerts(self, version: int) -> DataFrame:
        """What a version announced and withdrew."""
        return self._newest("alerts", [self.folder("alerts", version)])

    def quarantine(self) -> DataFrame:
        """Stream records that could not be decoded, from all batches, and whether they were ``repaired`` since."""
        place, schema = "topic_partition int, record_offset bigint", "value string, reason string"
        path, repaired = f"{self.root}/quarantine", f"{self.root}/repaired"
        if not self._fs.exists(self._Path(path)):
            return self.spark.createDataFrame([], f"{place}, {schema}, repaired boolean")
        found = self.spark.read.schema(f"{place}, {schema}, b long").parquet(path).drop("b")
        if not self._fs.exists(self._Path(repaired)):
            return found.withColumn("repaired", F.lit(False))
        marks = self.spark.read.schema(place).parquet(repaired).distinct().withColumn("repaired", F.lit(True))
        return found.join(marks, ["topic_partition", "record_offset"], "left").fillna(False, ["repaired"])

    def mark_repaired(self, records: DataFrame) -> None:
        """Note that the events of these quarantined records (topic_partition, record_offset) are stored."""
        records.select("topic_partition", "record_offset").write.mode("append").parquet(f"{self.root}/repaired")
