"""Player ratings from the kill graph: PageRank and Bradley-Terry strength."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.graph import bradley_terry, pagerank
from .inputs import stored_events


def kill_graph_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank on victim -> killer edges: being killed by strong players counts more."""
    return pagerank(stored_events(spark, folder))


def bradley_terry_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Strength per player such that P(A kills B in an encounter) = s_A / (s_A + s_B)."""
    return bradley_terry(stored_events(spark, folder))
