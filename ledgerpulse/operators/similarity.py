"""Pairs of groups with nearly the same members, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbering import number_rows
from ..session import materialize


def similar_groups(members: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs (a, b, shared, union) of groups whose common members are ``percent`` or more of all members of the two.

    ``members`` has the distinct (group, member) rows.  Members are ordered from
    rare to frequent.  A partner must share so many members that it shares one
    of the first few; only groups that meet there, and whose sizes allow the
    percentage, are compared.  So a member of very many groups joins only groups
    that have hardly anyone else.
    """
    members = materialize(members)
    spread = materialize(members.groupBy("member").agg(F.count(F.lit(1)).alias("groups")))
    ordered = number_rows(members.join(spread, "member"), [F.col("group"), F.col("groups"), F.col("member")], "place")
    sizes = materialize(ordered.groupBy("group").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size")))
    needed = F.ceil(F.col("size") * percent / 100)
    heads = materialize(ordered.join(sizes, "group").filter(F.col("place") - F.col("first") <= F.col("size") - needed).select(
        "member", "group", "size"))
    a, b = (heads.select("member", F.col("group").alias(side), F.col("size").alias(f"size_{side}")) for side in "ab")
    least, most = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    pairs = materialize(a.join(b, "member").filter((F.col("a") < F.col("b")) & (100 * least >= percent * most)).drop("member").distinct())
    counted = pairs.join(members.withColumnRenamed("group", "a"), "a").join(members.withColumnRenamed("group", "b"), ["b", "member"]).groupBy(
        "a", "b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("shared"))
    union = F.col("size_a") + F.col("size_b") - F.col("shared")
    return counted.filter(100 * F.col("shared") >= percent * union).select("a", "b", "shared", union.alias("union"))
