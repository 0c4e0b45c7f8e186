"""Connected components of a graph that stays distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``: longs) with the smallest node of its component.

    Each round points a node to the smallest label among itself and its
    neighbours and then follows that pointer once more, so labels travel twice as
    far every round.  Rounds end when no label changes.  Returns ``node`` and
    ``component``.
    """
    both = stored(edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        offered = both.join(labels.select(F.col("node").alias("a"), "component"), "a").groupBy(F.col("b").alias("node")).agg(F.min("component").alias("offer"))
        nearer = labels.join(offered, "node").select("node", F.col("component").alias("old"), F.least("component", "offer").alias("via"))
        onward = labels.select(F.col("node").alias("via"), F.col("component").alias("next"))
        moved = stored(nearer.join(onward, "via").select("node", F.least("via", "next").alias("component"), (F.least("via", "next") < F.col("old")).alias("changed")), "labels")
        labels = moved.select("node", "component")
        if moved.where("changed").isEmpty():
            return labels
