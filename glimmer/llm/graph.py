"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glimmer.llm.tasks import written


def _stars(links: DataFrame, from_larger: bool) -> DataFrame:
    """Points neighbours of each node at its smallest neighbour (or itself).

    ``from_larger`` moves the neighbours above the node, else the node and those below it.
    """
    if from_larger:
        both = links.union(links.select("b", "a"))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = both.join(least, "a")
    if from_larger:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = (moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of ``links(a, b)``; component is the smallest id reachable.

    Alternates two star-forming steps until nothing moves. The number of steps
    grows with the logarithm of the longest chain, and no step holds more links
    than the one before it. Links from a node to itself are ignored.
    """
    state, before = written(links.select("a", "b").where("a != b").distinct(), "links"), None
    while True:
        state = written(_stars(_stars(state, True), False), "links")
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (state.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .union(state.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()))
