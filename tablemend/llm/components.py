"""Connected components of an edge table, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``.

    ``component`` is the smallest node that can be reached. Each round links every node's
    larger neighbours, and then its smaller ones, to the smallest neighbour, until all
    edges lead from a node straight to its component. A node with very many edges is
    never gathered in one task: minima are aggregated before the shuffle, and the joins
    are ordinary ones, which Spark splits where a key is hot. Edges with a NULL end are
    left out; an edge from a node to itself only makes the node known.
    """
    links = (edges.where("a is not null and b is not null")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    nodes = links
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        links = (small.select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b")))
                 .where("a <> b").distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return (roots.join(links.withColumnRenamed("a", "node"), "node", "left")
            .select("node", F.coalesce("b", "node").alias("component")))
