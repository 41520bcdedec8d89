"""Connected components by repeated contraction, with every step a join or an aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.llm.shared import Workspace


def connected_components(edges: DataFrame, work: Workspace, name: str) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is one of its nodes.

    In each round every node joins its smallest neighbour and the edges between
    merged nodes are contracted. With ids that are hashes, a constant share of
    the nodes disappears per round, so rounds grow with the logarithm of the
    longest chain.
    """
    left = edges.where("a != b").select("a", "b")
    left = work.keep(left.union(left.select("b", "a")).distinct(), f"{name}-edges-0")
    steps: list[DataFrame] = []
    while not left.isEmpty():
        at = len(steps)
        # Two hops: the smallest neighbour's own smallest neighbour is in the same component.
        smallest = left.groupBy("a").agg(F.min("b").alias("b"))
        first = work.keep(smallest.select(F.col("a").alias("node"), F.least("a", "b").alias("to")), f"{name}-first-{at}")
        second = first.select(F.col("node").alias("to"), F.col("to").alias("further"))
        merged = work.keep(first.join(second, "to").select("node", F.col("further").alias("to")), f"{name}-merged-{at}")
        steps.append(merged)
        contracted = left.join(merged.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
        contracted = contracted.join(merged.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
        left = work.keep(contracted.where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(),
                         f"{name}-edges-{at + 1}")
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    result = steps[-1].withColumnRenamed("to", "component")
    for merged in reversed(steps[:-1]):
        later = result.select(F.col("node").alias("to"), "component")
        result = merged.join(later, "to", "left").select("node", F.coalesce("component", "to").alias("component"))
    return work.keep(result, f"{name}-components")
