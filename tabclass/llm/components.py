"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.llm.text import saved


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is one of its nodes.

    Every node points to its smallest neighbour or itself, pointers are followed to
    their ends, and the links between what remains are contracted; this repeats until
    no link is left.  Only minima are aggregated, so a node may have any number of links.
    """
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).filter("a != b")
    labels = None
    while True:
        step = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")))
        while True:
            ends = step.select(F.col("node").alias("component"), F.col("component").alias("end"))
            jumped = saved(step.join(ends, "component").select("node", F.col("end").alias("component"), (F.col("end") != F.col("component")).alias("moved")))
            step = jumped.select("node", "component")
            if jumped.filter("moved").isEmpty():
                break
        if labels is None:
            labels = step
        else:
            later = step.select(F.col("node").alias("component"), F.col("component").alias("end"))
            labels = saved(labels.join(later, "component", "left").select("node", F.coalesce("end", "component").alias("component")))
        both = saved(
            both.join(step.select(F.col("node").alias("a"), F.col("component").alias("x")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("component").alias("y")), "b")
            .filter("x != y")
            .select(F.col("x").alias("a"), F.col("y").alias("b"))
            .distinct()
        )
        if both.isEmpty():
            return labels
