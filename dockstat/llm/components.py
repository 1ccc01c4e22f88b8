"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .folders import written


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, root) per node of ``links`` (a, b); the nodes of a
    component have the same root, one of them.

    Each round merges every node into the first of its neighbours, in an
    order that changes from round to round, so that paths shrink by a share
    of their length and rounds stay few.  Neighbours are compared by a plain
    aggregation, so a node may have any number of them.  Links to null are
    left out.
    """
    links = written(links.select("a", "b").where("a != b").distinct(), "links")
    roots, turn = None, 0
    while not links.isEmpty():
        order = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("place"), F.col(c).alias("node"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        steps = written(both.groupBy("a").agg(F.min(order("b")).alias("first"))
                        .select(F.col("a").alias("node"), F.least(order("a"), "first")["node"].alias("to")), "steps")
        if roots is None:
            roots = steps.withColumnRenamed("to", "root")
        else:
            onward = steps.withColumnRenamed("node", "root")
            roots = written(roots.join(onward, "root", "left")
                            .select("node", F.coalesce("to", "root").alias("root")), "roots")
        first = steps.select(F.col("node").alias("a"), F.col("to").alias("new_a"))
        second = steps.select(F.col("node").alias("b"), F.col("to").alias("new_b"))
        links = written(links.join(first, "a").join(second, "b")
                        .select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
                        .where("a != b").distinct(), "links")
        turn += 1
    return links.selectExpr("a node", "b root") if roots is None else roots
