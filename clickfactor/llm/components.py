"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfactor.llm.storage import discard, store


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of edges ``a``, ``b``.

    Nodes take the smallest label around them, then the label of that label, so
    that the rounds grow with the logarithm of a component's width.
    """
    both = store(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = store(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
        "node", F.least("node", "near").alias("component")), "labels")
    last = labels
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("to"), F.col("component").alias("beyond"))
        step = store(lower.join(jump, F.col("component") == F.col("to")).select(
            "node", "old", F.least("component", "beyond").alias("component")), "labels")
        discard(last)
        last, labels = step, step.select("node", "component")
        if step.where("component != old").isEmpty():
            discard(both)
            return labels
