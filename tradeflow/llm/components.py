"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.shared import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Every node repeatedly takes the smallest label among its neighbours' and
    then that label's own label, so long chains shorten by half or more each
    time. Labels live in stored tables; minima are taken before each shuffle.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component"))
    while True:
        near = both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        step = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("jump"))
        moved = stored(step.join(jump, "next").select("node", "component", F.least("next", "jump").alias("next")))
        changed = moved.where("component != next").limit(1).count()
        labels = moved.select("node", F.col("next").alias("component"))
        if not changed:
            return labels
