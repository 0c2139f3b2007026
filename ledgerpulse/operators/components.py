"""Connected components of a large, sparse link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize_round


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; a component is named by its least node.

    Each round hangs a node below the least neighbour of its neighbours, until
    every component is a star around its least node.  Rounds grow with the
    logarithm of the longest chain.  Tables are stored between the joins, so
    Spark can split the partition that holds the members of a giant component.
    Null ends are ignored.
    """
    links = materialize_round(
        links.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("below")).distinct()
    )
    while not links.isEmpty():
        above = materialize_round(links.groupBy("node").agg(F.min("below").alias("least")))
        moved = materialize_round(
            links.join(above.select(F.col("node").alias("below"), F.col("least").alias("lower")), "below", "left")
            .select("node", F.coalesce("lower", "below").alias("below"), F.col("lower").isNotNull().alias("changed"))
        )
        least = materialize_round(moved.groupBy("node").agg(
            F.min("below").alias("least"), F.max(F.col("changed") | F.lit(False)).alias("changed"),
            F.max("below").alias("most"),
        ))
        if least.filter(F.col("changed") | (F.col("least") != F.col("most"))).isEmpty():
            return least.select("node", F.col("least").alias("component")).unionByName(
                least.select(F.col("least").alias("node"), F.col("least").alias("component")).distinct())
        joined = moved.select("node", "below").distinct().join(least.select("node", "least"), "node")
        links = materialize_round(
            least.select("node", F.col("least").alias("below")).unionByName(
                joined.filter(F.col("below") != F.col("least")).select(F.col("below").alias("node"), F.col("least").alias("below"))
            ).distinct()
        )
    return links.select("node", F.col("below").alias("component"))
