"""Session helpers: where jobs may write, and a default session for the CLI."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """Shared folder for tables written by jobs and for lineage cuts.

    Uses the cluster's checkpoint folder (``spark.checkpoint.dir``). A session
    on one machine may have none; it then gets a fresh local folder. On a
    cluster a missing setting is an error, because executors do not share
    local disks.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        named = tempfile.mkdtemp(prefix="killfeed-checkpoints-")
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir() or named


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Settings of the session that hold inside the block and go back to what they were."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used, under the shared work folder."""
    return os.path.join(work_dir(spark), "killfeed", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df, name: str):
    """Write ``df`` under the shared work folder and read it back.

    Cuts lineage like a checkpoint, and the new plan is a plain file scan, so
    iterative jobs do not drag constraints of earlier steps along.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables that one job writes under the shared folder and may drop again.

    Each table gets a new folder, so only folders made by this object are
    ever removed.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_run_dir(spark, name)
        self.made: dict[str, list[str]] = {}
        self.count = 0

    def save(self, df, name: str):
        """Write ``df`` and read it back: cuts lineage and keeps one stable copy of its rows."""
        versions = self.made.setdefault(name, [])
        self.count += 1
        path = f"{self.root}/{name}-{self.count}"
        df.write.parquet(path)
        versions.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def save_dealt(self, df, name: str, key: str):
        """As :meth:`save`, with the rows dealt to the shuffle partitions by ``key``.

        Joins on that column then move only the other side.
        """
        self.count += 1
        path, table = f"{self.root}/{name}-{self.count}", f"dealt_{uuid.uuid4().hex}"
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        df.repartition(parts, key).write.format("parquet").bucketBy(parts, key).option("path", path).saveAsTable(table)
        self.made.setdefault(name, []).append(path)
        saved = self.spark.table(table)
        # Removes only the catalogue's entry: the files lie at a path of their own and stay.
        self.spark.sql(f"DROP TABLE {table}")
        return saved

    def keep_latest(self, name: str) -> None:
        """Remove all but the last table saved under ``name``, as in iterations."""
        *older, last = self.made[name]
        self.made[name] = older
        self.drop(name)
        self.made[name] = [last]

    def drop(self, *names: str) -> None:
        """Remove all tables saved under ``names``, once nothing reads them any more."""
        for made in [m for name in names for m in self.made.pop(name, [])]:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(made)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def local_session(shuffle_partitions: int = 8) -> SparkSession:
    """The session of the command line: on the master that ``spark-submit`` names, else on this machine's cores."""
    builder = SparkSession.builder.appName("killfeed").config("spark.ui.enabled", "false")
    if not SparkConf().get("spark.master", None):
        builder = builder.master("local[*]").config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
