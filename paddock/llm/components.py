"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (long columns ``a``, ``b``) with its component.

    Returns ``node``, ``root``: two nodes share a root exactly when a path
    joins them. NULL ends and self-loops are ignored; an empty table gives an
    empty result.

    Each round hooks every node to its smallest neighbour (or itself) and
    replaces edge ends by what they hooked to. When node values are hashes, as
    fingerprints are, a round removes a constant share of the nodes, so the
    number of rounds grows with the logarithm of the graph. Only edges between
    nodes that still differ stay, and a node's links meet in a pre-aggregated
    minimum, never in one task.
    """
    left = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    left = stored(left, "edges")
    labels = None
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        hooks = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("hook")), "hooks")
        if labels is None:
            labels = hooks.withColumnRenamed("hook", "root")
        else:
            moved = hooks.select(F.col("node").alias("root"), "hook")
            labels = labels.join(moved, "root", "left").select("node", F.coalesce("hook", "root").alias("root"))
        to_a = hooks.select(F.col("node").alias("a"), F.col("hook").alias("hook_a"))
        to_b = hooks.select(F.col("node").alias("b"), F.col("hook").alias("hook_b"))
        left = (
            left.join(to_a, "a").join(to_b, "b").where("hook_a <> hook_b")
            .select(F.least("hook_a", "hook_b").alias("a"), F.greatest("hook_a", "hook_b").alias("b"))
            .distinct()
        )
        left = stored(left, "edges")
    if labels is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stored(labels, "components")
