"""Close-knit groups: users who share several circles, and how deep in such a group each one is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbering import number_rows
from ..session import materialize
from .components import connected_components


def sharing_links(members: DataFrame, min_shared: int = 2) -> DataFrame:
    """Both directions (user_id, other) of all links between users with ``min_shared`` or more common circles.

    ``members`` has the distinct (user_id, account_id) rows.  Each user's circles
    are ordered from small to large.  Two linked users share a circle that is
    not among the last ``min_shared - 1`` of either, so only the others bring
    pairs together, and the largest circle of all never does.
    """
    members = materialize(members)
    sizes = materialize(members.groupBy("account_id").agg(F.count(F.lit(1)).alias("people")))
    ordered = number_rows(members.join(sizes, "account_id"), [F.col("user_id"), F.col("people"), F.col("account_id")], "place")
    last = materialize(ordered.groupBy("user_id").agg(F.max("place").alias("last"), F.count(F.lit(1)).alias("circles")))
    heads = materialize(ordered.join(last, "user_id").filter(F.col("place") <= F.col("last") - (min_shared - 1)).select(
        "account_id", F.struct("circles", "user_id").alias("user")))
    pairs = materialize(
        heads.withColumnRenamed("user", "few").join(heads.withColumnRenamed("user", "many"), "account_id")
        .filter("few < many").select(F.col("few.user_id").alias("few"), F.col("many.user_id").alias("many")).distinct())
    # The circles of the user with fewer of them are looked up among those of the other.
    shared = pairs.join(members.withColumnRenamed("user_id", "few"), "few").join(members.withColumnRenamed("user_id", "many"), ["many", "account_id"])
    links = materialize(shared.groupBy("few", "many").count().filter(F.col("count") >= min_shared))
    return links.select(F.col("few").alias("user_id"), F.col("many").alias("other")).union(links.select("many", "few"))


def core_numbers(links: DataFrame) -> DataFrame:
    """(user_id, links, core_number): the greatest k for which a user is in a set whose members have k links within it.

    Starting from the number of links, each round lowers a user's value to the
    greatest k for which k neighbours have at least k.  The values never rise,
    so the rounds end when their sum stays.
    """
    degrees = materialize(links.groupBy("user_id").agg(F.count(F.lit(1)).alias("links")))
    cores, before = degrees.select("user_id", F.col("links").alias("core")), None
    downwards = Window.partitionBy("user_id").orderBy(F.col("core").desc())
    while (total := cores.agg(F.sum("core")).first()[0]) != before:
        before = total
        counted = links.join(cores.withColumnRenamed("user_id", "other"), "other").groupBy("user_id", "core").count()
        cores = materialize(counted.withColumn("as_deep", F.sum("count").over(downwards)).groupBy("user_id").agg(
            F.max(F.least("core", "as_deep")).alias("core")))
    return degrees.join(cores, "user_id").select("user_id", "links", F.col("core").cast("int").alias("core_number"))


def core_groups(links: DataFrame, cores: DataFrame) -> DataFrame:
    """(user_id, core_id): the least user reachable over users whose core number is at least one's own.

    A link belongs to every depth up to the lesser core number of its ends.  All
    depths are connected at once, as one graph whose nodes are (depth, user).
    """
    numbers = cores.select("user_id", "core_number")
    depths = F.array(*[F.lit(r[0]) for r in numbers.select("core_number").distinct().collect()]).cast("array<int>")
    deep = (
        links.filter("user_id < other").join(numbers, "user_id")
        .join(numbers.select(F.col("user_id").alias("other"), F.col("core_number").alias("other_core")), "other")
        .withColumn("depth", F.explode(F.filter(depths, lambda d: d <= F.least("core_number", "other_core")))))
    found = connected_components(deep.select(F.struct("depth", "user_id").alias("a"), F.struct("depth", F.col("other").alias("user_id")).alias("b")))
    return found.select(F.col("node.user_id").alias("user_id"), F.col("node.depth").alias("core_number"), F.col("component.user_id").alias("core_id")).join(
        numbers, ["user_id", "core_number"]).select("user_id", "core_id")
