"""Connected components of an edge list, by repeated contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.session import shared_dir


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``edges`` (a, b), both 64-bit integers.

    Each pass points every node to its smallest neighbour and merges it with that
    neighbour, so the edge list shrinks until none is left.  A star, however
    large, ends after one pass, and its edges are pre-aggregated before the
    shuffle.  Passes are cut with checkpoints in the shared folder.
    """
    shared_dir(spark)
    edges = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    steps = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        step = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("to")).select(F.col("a").alias("from"), "to").checkpoint()
        steps.append(step)
        for end in ("a", "b"):
            edges = edges.join(step, edges[end] == step["from"]).drop(end, "from").withColumnRenamed("to", end)
        edges = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    # From the last pass back to the first: only nodes that a pass still had are looked up in the next.
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    for step in reversed(steps):
        roots = step.join(roots, step["to"] == roots["node"], "left").select(F.col("from").alias("node"), F.coalesce("root", "to").alias("root"))
    return roots.checkpoint()
