"""Connected components of a graph that stays distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandflow.llm.tables import written


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Tie each node's larger neighbours, or its smaller ones and itself, to the smallest of them all.

    The smallest is found by an aggregate and joined back, so a node with very
    many neighbours is never gathered in one task.
    """
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))) if large else edges
    lowest = both.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least"))
    joined = both.join(written(lowest, "star") if large else lowest, "high")
    if large:
        tied = joined.filter("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        tied = joined.select(F.explode(F.array("low", "high")).alias("high"), F.col("least").alias("low"))
    return tied.filter("high > low").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Node and smallest node of its component, from edges (high, low) with high > low.

    Alternates large and small stars (Kiveris and others, 2014) until nothing
    changes, which takes a number of steps that grows with the logarithm of the
    graph. Nodes without edges and the smallest nodes themselves have no row.
    """
    state = None
    while True:
        marks = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(high, low))")).first()
        if tuple(marks) == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state = tuple(marks)
        edges = written(_star(written(_star(edges, large=True), "large-star"), large=False), "small-star")
