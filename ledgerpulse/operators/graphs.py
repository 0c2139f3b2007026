"""Iterative graph jobs over the invitation and co-membership graphs.

All three are driven by a short loop on the Spark driver that only decides
*whether* to run another round; every round is a distributed join plus
aggregate over edge and label tables.  Each round's result is checkpointed
into the session's checkpoint folder, which cuts the lineage (so plans do not
grow with the number of rounds) and lets a lost executor's work be re-read
instead of recomputed from the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, materialize_round
from .components import connected_components
from .trees import referral_forest_edges, tree_depths


def referral_depths(memberships: DataFrame) -> DataFrame:
    """Every real user reachable from a self-founded root: (user_id, root_user_id, depth)."""
    return tree_depths(referral_forest_edges(memberships)).select("user_id", "root_user_id", "depth")


def referral_tree_summary(depths: DataFrame) -> DataFrame:
    """Per root: direct referrals, whole tree size below it and deepest level."""
    return depths.groupBy("root_user_id").agg(
        F.count(F.when(F.col("depth") == 2, F.lit(1))).cast("long").alias("direct_referrals"),
        F.count(F.when(F.col("depth") >= 2, F.lit(1))).cast("long").alias("tree_size"),
        F.max("depth").cast("int").alias("max_depth"),
    )


def co_membership_components(memberships: DataFrame) -> DataFrame:
    """Connected components of real users linked by a shared circle: (user_id, component_id, component_size).

    Every member of a circle is linked to the circle's least member, which
    connects the same users as linking all pairs.  A component is named by its
    least user id.
    """
    members = materialize(memberships.filter(F.col("is_dummy") == 0).select("user_id", "account_id").distinct())
    least = materialize(members.groupBy("account_id").agg(F.min("user_id").alias("least")))
    links = members.join(least, "account_id").select(F.col("user_id").alias("a"), F.col("least").alias("b"))
    found = connected_components(links)
    users = members.select("user_id").distinct().join(found, F.col("user_id") == F.col("node"), "left").select(
        "user_id", F.coalesce("component", "user_id").alias("component_id"))
    users = materialize(users)
    sizes = materialize(users.groupBy("component_id").agg(F.count(F.lit(1)).cast("long").alias("component_size")))
    return users.join(sizes, "component_id").select("user_id", "component_id", "component_size")


def invitation_edges(memberships: DataFrame) -> DataFrame:
    """Distinct (user_id -> invite_user_id) credit edges of real members, no self or 0 inviter."""
    return memberships.filter(
        (F.col("is_dummy") == 0) & F.col("invite_user_id").isNotNull() & (F.col("invite_user_id") != 0)
        & (F.col("invite_user_id") != F.col("user_id"))
    ).select(F.col("user_id").alias("src"), F.col("invite_user_id").alias("dst")).distinct()


def influence_rank(memberships: DataFrame, damping: float = 0.85, tol: float = 2e-4) -> DataFrame:
    """Damped random-walk rank over invitation edges: (user_id, rank), summing to 1.

    Invitees pass their rank to their inviters; users with no out-edge spread
    theirs evenly over all nodes.  Power iteration stops when no rank moves by
    more than ``tol`` of its value, which puts every rank within
    ``tol * d / (1 - d)`` relative of the fixed point (about 0.1% for the
    defaults).
    """
    edges = materialize(invitation_edges(memberships))
    out_deg = edges.groupBy(F.col("src").alias("user_id")).agg(F.count(F.lit(1)).alias("deg"))
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("user_id")).distinct()
    nodes = materialize(nodes.join(out_deg, "user_id", "left"))
    n = nodes.count()
    ranks, dangling = nodes.withColumn("rank", F.lit(1.0 / max(n, 1))), nodes.filter("deg IS NULL").count() / max(n, 1)
    worst = tol if n else None
    while worst is not None and worst >= tol:
        base = (1.0 - damping) / n + damping * dangling / n
        sent = ranks.filter("deg IS NOT NULL").select(F.col("user_id").alias("src"), (F.col("rank") / F.col("deg")).alias("sent"))
        inflow = edges.join(sent, "src").groupBy(F.col("dst").alias("user_id")).agg(F.sum("sent").alias("inflow"))
        step = materialize_round(ranks.join(inflow, "user_id", "left").select(
            "user_id", "deg", F.col("rank").alias("before"),
            (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
        ))
        # One small aggregate per round: the convergence test and the next round's dangling mass.
        worst, dangling = step.agg(
            F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank")),
            F.coalesce(F.sum(F.when(F.col("deg").isNull(), F.col("rank"))), F.lit(0.0)),
        ).first()
        ranks = step.drop("before")
    return ranks.select("user_id", "rank")
