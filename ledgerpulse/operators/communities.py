"""Communities of a link table by modularity: groups with more links inside than chance would give them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, materialize_round
from .components import connected_components

#: Merges that raise modularity by less do not count.
LEAST_GAIN = 1e-9


def modularity(links: DataFrame, groups: DataFrame) -> float:
    """Share of ``links(a, b)`` inside ``groups(user_id, group)`` less the share expected by chance."""
    total = links.count()
    ends = links.join(groups.toDF("a", "group_a"), "a").join(groups.toDF("b", "group_b"), "b")
    sides = ends.select(F.explode(F.array("group_a", "group_b")).alias("group"), (F.col("group_a") == F.col("group_b")).alias("inside"))
    found = sides.groupBy("group").agg(F.count(F.lit(1)).alias("ends"), F.count_if("inside").alias("inside")).agg(
        F.sum(F.col("inside") / (2 * total) - F.pow(F.col("ends") / (2 * total), 2))).first()[0]
    return found or 0.0


def merge_groups(links: DataFrame, groups: DataFrame) -> DataFrame:
    """Merge ``groups(user_id, group)`` along ``links(a, b)`` until no merge of two raises modularity.

    In each round every group picks the neighbour with which it gains most, and
    groups join larger ones that stay where they are.  If so many join the same
    group that together they might lose, only those join that gain in any case,
    or else the best of them.  So every round raises modularity.
    """
    total = float(links.count())
    between = materialize_round(
        links.join(groups.toDF("a", "from"), "a").join(groups.toDF("b", "to"), "b").groupBy("from", "to").agg(F.count(F.lit(1)).alias("links")))
    while True:
        sides = between.select("from", "to", "links").union(between.select("to", "from", "links"))
        ends = sides.groupBy("from").agg(F.sum("links").alias("ends"))
        around = sides.filter(F.col("from") != F.col("to")).groupBy("from", "to").agg(F.sum("links").alias("links"))
        gain = F.col("links") / total - F.col("ends") * F.col("to_ends") / (2 * total * total)
        offers = around.join(ends, "from").join(ends.toDF("to", "to_ends"), "to").withColumn("gain", gain).filter(F.col("gain") > LEAST_GAIN)
        best = offers.groupBy("from").agg(F.max(F.struct("gain", (-F.col("to")).alias("least"), "to", "links", "ends", "to_ends")).alias("best"))
        joining = materialize_round(best.select("from", "best.*").filter(F.struct("ends", "from") < F.struct("to_ends", "to")))
        if joining.isEmpty():
            return groups
        joining = joining.join(joining.select(F.col("from").alias("to")), "to", "left_anti")
        crowd = joining.groupBy("to").agg(F.sum("ends").alias("crowd"), F.max(F.struct("gain", "from")).alias("first"))
        together = F.col("links") / total - F.col("ends") * (F.col("to_ends") + (F.col("crowd") - F.col("ends")) / 2) / (2 * total * total)
        moves = joining.join(crowd, "to").withColumn("safe", together > 0)
        settled = moves.groupBy("to").agg(F.max("safe").alias("any_safe"))
        moves = materialize_round(moves.join(settled, "to").filter(
            F.col("safe") | (~F.col("any_safe") & (F.col("from") == F.col("first.from")))).select(F.col("from").alias("old"), F.col("to").alias("new")))
        groups = materialize_round(groups.join(moves, F.col("group") == F.col("old"), "left").select("user_id", F.coalesce("new", "group").alias("group")))
        between = materialize_round(
            between.join(moves.toDF("from", "new_from"), "from", "left").join(moves.toDF("to", "new_to"), "to", "left")
            .groupBy(F.coalesce("new_from", "from").alias("from"), F.coalesce("new_to", "to").alias("to")).agg(F.sum("links").alias("links")))


def communities(links: DataFrame, known: DataFrame) -> DataFrame:
    """(user_id, community_id, community_size) for every user of the distinct ``links(a, b)``.

    Merging starts once from single users and once from the connected parts of
    the ``known(user_id, group)`` groups; the grouping with the higher
    modularity is kept, so it is never worse than the known one.  A community is
    named by its least user.
    """
    links = materialize_round(links)
    users = materialize_round(links.select(F.explode(F.array("a", "b")).alias("user_id")).distinct())
    inside = links.join(known.toDF("a", "group"), "a").join(known.toDF("b", "other"), "b").filter(F.col("group") == F.col("other"))
    parts = users.join(connected_components(inside.select("a", "b")), F.col("user_id") == F.col("node"), "left")
    starts = (users.select("user_id", F.col("user_id").alias("group")), parts.select("user_id", F.coalesce("component", "user_id").alias("group")))
    found = max((merge_groups(links, materialize_round(start)) for start in starts), key=lambda groups: modularity(links, groups))
    named = materialize(found.groupBy("group").agg(F.min("user_id").alias("community_id"), F.count(F.lit(1)).alias("community_size")))
    return found.join(named, "group").select("user_id", "community_id", "community_size")
