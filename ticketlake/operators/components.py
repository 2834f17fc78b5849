"""Connected components of an edge table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.plans.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for each node of `edges` (a, b) but the roots, the smallest of their component.

    Each turn links the neighbours of a node to the smallest of them, first the
    larger ones, then the smaller ones; the edges become stars in a number of
    turns that grows with the logarithm of the longest path. Minima are taken
    before rows move and stored before they are joined, as Spark can split a node with
    very many edges over several tasks only where a join reads both sides from a shuffle.
    """
    edges = edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where("lo < hi").distinct()
    edges, state = materialize(edges, "edges"), None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if seen == state:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
        state = seen
        both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(edges.select("lo", "hi"))
        least = materialize(both.groupBy("node").agg(F.min("other").alias("root")).select("node", F.least("node", "root").alias("root")), "least")
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("hi"), F.col("root").alias("lo"))
        large = large.union(edges.join(least.withColumnRenamed("node", "hi"), "hi").select("hi", "root")).where("lo < hi").distinct()
        large = materialize(large, "large")
        least = large.groupBy("hi").agg(F.min("lo").alias("root"))
        small = large.join(least, "hi").select(F.col("lo").alias("hi"), F.col("root").alias("lo")).where("lo < hi")
        edges = materialize(small.union(least).distinct(), "edges")
