"""Connected components of a graph of any size, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from killfeed.session import Scratch


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Rows (node, root) for every node of ``edges`` (a long, b long); nodes that are connected share their root.

    In each round every node moves to the smallest node beside it, and edges
    follow their ends, until none is left. Node ids should be in random order
    (hashes), so that the number of nodes falls by a constant factor a round.
    """
    edges = scratch.save(edges.where("a <> b").distinct(), "edges")
    found = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = scratch.save(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root")), "moved")
        if found is None:
            found = moved
        else:
            later = moved.select(F.col("node").alias("root"), F.col("root").alias("next"))
            found = found.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        a, b = (moved.select(F.col("node").alias(c), F.col("root").alias(f"to_{c}")) for c in "ab")
        edges = edges.join(a, "a").join(b, "b").where("to_a <> to_b").select(
            F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct()
        edges = scratch.save(edges, "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) if found is None else found
