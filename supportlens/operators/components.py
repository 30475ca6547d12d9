"""Connected components of a graph, by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each id of ``edges`` (columns ``a`` and ``b``, of one type).

    Returns (id, component) for every id on an edge.  Each pass takes the
    smallest label among the neighbours and then follows that label's own
    label, so chains shorten by half.  Null ends are left out; loops and
    repeated edges do no harm; without edges the result is empty.
    """
    edges = edges.where("a is not null and b is not null")
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels.id == near.a).select("id", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        target = labels.select(F.col("id").alias("next"), F.col("component").alias("jump"))
        moved = stored(lower.join(target, "next").select("id", "old", F.least("next", "jump").alias("component")), "labels")
        labels = moved.select("id", "component")
        if moved.where("component <> old").isEmpty():
            return labels
