"""Connected components of a graph, by the least id that reaches each node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnwise.session import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node of its component) for every node of ``edges`` (a, b).

    Each turn hands roots to neighbours and then from each root's own root on, so chains halve.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).filter("a is not null and b is not null")
    both = cut_lineage(both.distinct())
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root"))
    while True:
        roots = cut_lineage(roots)
        near = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        closer = roots.join(near, "node").select("node", F.least("root", "near").alias("next"), "root")
        jump = roots.select(F.col("node").alias("next"), F.col("root").alias("far"))
        closer = cut_lineage(closer.join(jump, "next", "left").select("node", "root", F.least("next", "far").alias("next")))
        if closer.filter("next <> root").isEmpty():
            return roots
        roots = closer.select("node", F.col("next").alias("root"))
