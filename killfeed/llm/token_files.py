"""Count the tokens of each document in flat files of token ids that have no index.

The files hold token ids of fixed width, little-endian, one document after
another, each ended by a separator id. Spark reads them in splits of any size:
it cuts the bytes at a byte value that the separator doesn't contain, so a
separator never lies across a cut. Where a piece begins, and with it which
matches are whole tokens, follows from a running total of the sizes before it;
a running maximum of the last separator stitches documents over the cuts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from killfeed.session import Scratch


def _scanner(separator: bytes):
    """For every piece of a split its size and where, in bytes, the separator's bytes stand."""

    def scan(batches):
        number = 0
        for batch in batches:
            sizes = np.array([len(x.as_buffer() or b"") for x in batch["value"]], np.int64)
            files, begins = batch["file"].to_pylist(), batch["split"].to_pylist()
            edges = [i for i in range(batch.num_rows) if not i or (files[i], begins[i]) != (files[i - 1], begins[i - 1])]
            for a, b in zip(edges, [*edges[1:], batch.num_rows]):
                number += 1
                data = np.frombuffer(cut.join(x.as_buffer().to_pybytes() for x in batch["value"][a:b]) + cut, np.uint8)
                at = np.flatnonzero(data[:len(data) - len(separator) + 1] == separator[0]) if len(data) >= len(separator) else np.empty(0, np.int64)
                for i, byte in enumerate(separator[1:], 1):
                    at = at[data[at + i] == byte]
                yield pa.RecordBatch.from_pydict({
                    "file": [files[a]], "file_size": [batch["file_size"][a].as_py()], "split": [begins[a]], "piece": [number],
                    "size": [int(sizes[a:b].sum()) + b - a], "at": pa.array([at], pa.list_(pa.int64()))})

    cut = _cut_byte(separator)
    return scan


def _cut_byte(separator: bytes) -> bytes:
    return next(bytes([b]) for b in (10, *range(1, 128)) if b not in separator)


def document_lengths(spark: SparkSession, path: str, separator: int, width: int = 2) -> DataFrame:
    """Every document in the files under ``path``: file, first_token (its place there), n_tokens and ended.

    Separators are not counted. Tokens after the last separator of a file are a
    document with ended false; empty documents have 0 tokens, and empty files none.

    A task holds what lies between two bytes of the value that splits are cut at
    (10, unless the separator contains it). Token files have it every few
    thousand bytes; a file without any is read whole by one task.
    """
    mark = separator.to_bytes(width, "little")
    lines = spark.read.option("lineSep", _cut_byte(mark).decode()).text(path).select(
        F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("file_size"), F.col("_metadata.file_block_start").alias("split"))
    pieces = Scratch(spark, "token-files").save(lines.mapInArrow(
        _scanner(mark), "file string, file_size long, split long, piece long, size long, at array<long>"), "pieces")

    in_file, in_split = Window.partitionBy("file"), Window.partitionBy("file", "split")
    earlier = (Window.unboundedPreceding, -1)
    splits = pieces.groupBy("file", "file_size", "split").agg(F.sum("size").alias("size"))
    # Line readers skip a byte-order mark at the start of a file; its three bytes are missing from the sizes.
    skipped = F.when(F.col("file_size") - F.sum("size").over(in_file) >= 2, 3).otherwise(0)
    splits = splits.select("file", "split", (F.coalesce(F.sum("size").over(in_file.orderBy("split").rowsBetween(*earlier)), F.lit(0)) + skipped).alias("begin"))
    begin = F.col("begin") + F.coalesce(F.sum("size").over(in_split.orderBy("piece").rowsBetween(*earlier)), F.lit(0))
    placed = pieces.join(splits, ["file", "split"]).withColumn("begin", begin).withColumn(
        "ends", F.expr(f"transform(filter(at, x -> (x + begin) % {width} = 0), x -> (x + begin) div {width})"))

    last = F.array_max("ends")
    before = placed.groupBy("file", "file_size", "split").agg(F.max(last).alias("last"))
    tails = before.groupBy("file", "file_size").agg((F.coalesce(F.max("last"), F.lit(-1)) + 1).alias("first_token"))
    before = before.select("file", "split", F.max("last").over(in_file.orderBy("split").rowsBetween(*earlier)).alias("last_before"))
    carried = F.coalesce(F.max(last).over(in_split.orderBy("piece").rowsBetween(*earlier)), F.col("last_before"), F.lit(-1))
    whole = placed.join(before, ["file", "split"]).withColumn("carried", carried).where(F.size("ends") > 0).select("file", F.explode(F.expr(
        "zip_with(concat(array(carried), slice(ends, 1, size(ends) - 1)), ends, (a, b) -> struct(a + 1 as first_token, b - a - 1 as n_tokens))")).alias("d"))
    rest = tails.withColumn("n_tokens", F.floor(F.col("file_size") / width) - F.col("first_token")).where("n_tokens > 0")
    return whole.select("file", "d.*", F.lit(True).alias("ended")).unionByName(rest.select("file", "first_token", "n_tokens", F.lit(False).alias("ended")))
