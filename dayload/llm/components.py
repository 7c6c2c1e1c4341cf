"""Connected components of large graphs by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayload.llm.tables import written


def _star(pairs: DataFrame) -> DataFrame:
    """Link every node's neighbours to the smallest of the node and its neighbours. ``pairs`` is (node, other)."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    return pairs.join(least, "node")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that can be reached, for every node of an edge (``a``, ``b``).

    Large stars and small stars by turns: each round hooks neighbours to the
    smallest one, first those above a node and then those below it. The number
    of rounds grows with the logarithm of the graph's size, and no node's
    neighbours are ever gathered in one place. Edges from a node to itself and
    repeated edges do no harm; edges with a null end are left out.
    """
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    links = links.where(edges["a"].isNotNull() & edges["b"].isNotNull() & (F.col("node") != F.col("other"))).distinct()
    links = written(links, "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        up = _star(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        hooked = _star(up)
        down = hooked.select(F.col("other").alias("node"), F.col("least").alias("other")).unionByName(
            hooked.select("node", F.col("least").alias("other"))
        )
        links = written(down.where("node != other").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("other").alias("node")).distinct()
    return links.withColumnRenamed("other", "component").unionByName(roots.withColumn("component", F.col("node")))
