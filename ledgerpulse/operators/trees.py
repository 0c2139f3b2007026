"""The first-touch referral forest: roots, depths, and everyone below a referrer.

Every pass doubles how far a user's pointer reaches, so passes grow with the
logarithm of the deepest line of referrals.  The rows of each pass are stored,
and sums below a user are pre-aggregated, so a referrer with a third of all
users below them burdens no single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbering import running_sum
from ..session import materialize, materialize_round
from . import attribution as R


def referral_forest_edges(memberships: DataFrame) -> DataFrame:
    """(user_id, parent) of real users' first rows; parent = inviter (self for roots)."""
    first = R.first_memberships(memberships).filter(F.col("is_dummy") == 0)
    return first.select("user_id", F.col("invite_user_id").alias("parent")).distinct()


def tree_depths(edges: DataFrame) -> DataFrame:
    """(user_id, parent, root_user_id, depth) for every user of ``edges`` whose chain of parents ends in a root.

    A root is its own parent and has depth 1.  Chains that end in NULL, in a
    user without a row or in a loop never reach a root; their users get no row.
    Each pass replaces a pointer by the pointer of the user it points to.  When
    a pass reaches no root any more, the users left over run in loops.
    """
    at_root = F.col("up") == F.col("user_id")
    pointers = materialize(edges.select("user_id", "parent", F.col("parent").alias("up"), F.when(
        F.col("parent") == F.col("user_id"), 0).otherwise(1).cast("long").alias("steps")))
    done, left = pointers.filter(at_root).withColumn("found", F.lit(True)), pointers.filter(~at_root)
    reached = done
    while not reached.isEmpty():
        targets = done.select("user_id", "up", "steps", "found").unionByName(
            left.select("user_id", "up", "steps", F.lit(False).alias("found"))).select(
            F.col("user_id").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"), "found")
        moved = materialize_round(left.join(targets, "up").select(
            "user_id", "parent", F.col("next").alias("up"), (F.col("steps") + F.col("more")).alias("steps"), "found"))
        reached, left = moved.filter("found"), moved.filter("not found").drop("found")
        done = done.unionByName(reached)
    return done.select("user_id", "parent", F.col("up").alias("root_user_id"), (F.col("steps") + 1).cast("int").alias("depth"))


def downline(depths: DataFrame, own: DataFrame, measures: list[str]) -> DataFrame:
    """Every user's place in the forest and the sums over all users below them.

    ``depths`` comes from :func:`tree_depths`, and ``own(user_id, *measures)``
    has what each user counts for.  ``position`` numbers users 1..n, parents
    before children, so that exactly the users below someone have positions
    after theirs up to their ``last_position``.
    """
    depths = materialize(depths)
    deepest = depths.agg(F.max("depth")).first()[0] or 0
    sums = ["users", *measures]
    # Pass by pass: the ancestor 2^k steps up, and the sums over users less than 2^k steps below, oneself included.
    below = materialize(depths.join(own, "user_id", "left").select(
        "user_id", "depth", F.when(F.col("depth") > 1, F.col("parent")).alias("up"), F.lit(1).cast("long").alias("users"),
        *[F.coalesce(m, F.lit(0)).cast("long").alias(m) for m in measures]))
    jumps = []
    for _ in range(max(deepest - 1, 0).bit_length()):
        jumps.append(below.select("user_id", "up"))
        given = materialize(below.filter("up IS NOT NULL").groupBy("up").agg(*[F.sum(s).alias(f"more_{s}") for s in sums]).withColumnRenamed("up", "of"))
        above = below.select(F.col("user_id").alias("up"), F.col("up").alias("next"))
        below = materialize_round(below.join(given, F.col("user_id") == F.col("of"), "left").join(above, "up", "left").select(
            "user_id", "depth", F.col("next").alias("up"), *[(F.col(s) + F.coalesce(f"more_{s}", F.lit(0))).alias(s) for s in sums]))
    # A child starts after its parent and the whole lines of its earlier siblings; roots are siblings.
    siblings = below.select("user_id", *sums).join(depths.select("user_id", "depth", F.when(F.col("depth") > 1, F.col("parent")).alias("parent")), "user_id")
    placed = running_sum(siblings, [F.col("parent").asc_nulls_first(), F.col("user_id")], "users", "before")
    first = materialize(placed.groupBy("parent").agg(F.min("before").alias("start")).withColumnRenamed("parent", "of"))
    paths = materialize(placed.join(first, F.col("parent").eqNullSafe(F.col("of"))).select(
        "user_id", "depth", *sums, (F.col("before") - F.col("start") + 1).alias("position")))
    for jump in jumps:
        above = paths.select(F.col("user_id").alias("up"), F.col("position").alias("more"))
        paths = materialize_round(paths.join(jump, "user_id").join(above, "up", "left").select(
            "user_id", "depth", *sums, (F.col("position") + F.coalesce("more", F.lit(0))).alias("position")))
    own_values = own.select(F.col("user_id").alias("of"), *[F.col(m).alias(f"own_{m}") for m in measures])
    return paths.join(own_values, F.col("user_id") == F.col("of"), "left").select(
        "user_id", "depth", "position", (F.col("position") + F.col("users") - 1).alias("last_position"),
        (F.col("users") - 1).alias("users"), *[(F.col(m) - F.coalesce(f"own_{m}", F.lit(0))).alias(m) for m in measures])
