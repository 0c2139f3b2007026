"""First-touch attribution and the referral tiers built on it.

A user's *first row* is the memberships row with the lowest ``id`` among all of
that user's rows -- placeholders and rows without an inviter included, and
chosen before any other filter.  Stored copies of that row are all first rows.
Invite credit and the three referral tiers all start from first rows.

Scale: the lowest id per user is a partial (map-side) aggregate, so a user
with millions of rows ships one row per map task; the rows are then matched
back on ``id`` alone, which spreads evenly even when one user is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

MEMBERSHIP_COLUMNS = ["id", "user_id", "account_id", "invite_user_id", "is_dummy", "create_time"]
TIER_COLUMNS = ["user_id", "invite_user_id", "create_time"]


def first_memberships(memberships: DataFrame) -> DataFrame:
    """Each user's lowest-id memberships rows (all copies), columns unchanged."""
    lowest = memberships.groupBy("user_id").agg(F.min("id").alias("id")).select("id")
    return memberships.select(*MEMBERSHIP_COLUMNS).join(lowest, "id", "left_semi")


def referral_tiers(memberships: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The first rows and the three tiers, stored so that a job works them out once."""
    first = materialize(first_memberships(memberships))
    tier1 = tier1_rows(first)
    tier2 = materialize(tier2_rows(first, tier1))
    return first, tier1, tier2, tier3_rows(first, tier2)


def credited_invites(first_rows: DataFrame, real_only: bool = True) -> DataFrame:
    """First rows that credit an inviter: inviter not NULL, not 0 and not the member."""
    inv, uid = F.col("invite_user_id"), F.col("user_id")
    cond = inv.isNotNull() & (inv != 0) & (inv != uid)
    if real_only:
        cond = cond & (F.col("is_dummy") == 0)
    return first_rows.filter(cond)


def tier1_rows(first_rows: DataFrame) -> DataFrame:
    """Real first rows the member founded: the tier-1 referrers, one row per stored row."""
    return first_rows.filter(
        (F.col("invite_user_id") == F.col("user_id")) & (F.col("is_dummy") == 0)
    ).select(*TIER_COLUMNS)


def _invited_real(first_rows: DataFrame) -> DataFrame:
    return first_rows.filter(
        (F.col("is_dummy") == 0) & (F.col("user_id") != F.col("invite_user_id"))
    )


def tier2_rows(first_rows: DataFrame, tier1: DataFrame) -> DataFrame:
    """Real first rows invited by a tier-1 user (membership test: never multiplies rows)."""
    inviters = tier1.select(F.col("user_id").alias("invite_user_id"))
    return _invited_real(first_rows).join(inviters, "invite_user_id", "left_semi").select(*TIER_COLUMNS)


def tier3_rows(first_rows: DataFrame, tier2: DataFrame) -> DataFrame:
    """Real first rows invited by a tier-2 user, repeated once per matching tier-2 row.

    The tier-2 rows are joined as they are: against an aggregate of them Spark
    could not split the partition of an inviter with very many invitees.
    """
    inviters = tier2.select(F.col("user_id").alias("invite_user_id"))
    return _invited_real(first_rows).join(inviters, "invite_user_id", "inner").select(*TIER_COLUMNS)


def _left_by_parts(left: DataFrame, right: DataFrame, key: str, right_cols: list[str]) -> DataFrame:
    """``left`` left-joined to ``right`` on ``key``, as an inner join plus the unmatched left rows.

    One key of ``right`` may hold a large share of its rows (a promoter's
    invitees).  Adaptive execution can split a skewed partition on either side
    of an inner join, but not on the non-preserved side of an outer join, so
    the matches come from an inner join and the rows without a match from an
    anti join against the distinct keys of ``right`` (one row per key).
    """
    matched = left.join(right, key, "inner")
    unmatched = left.join(right.select(key).distinct(), key, "left_anti").select(
        *left.columns, *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols]
    )
    cols = left.columns + right_cols
    return matched.select(*cols).unionByName(unmatched.select(*cols))


def referral_paths(tier1: DataFrame, tier2: DataFrame, tier3: DataFrame) -> DataFrame:
    """Every tier-1 -> tier-2 -> tier-3 path; a missing lower level is NULL.

    Every tier-2 inviter is a tier-1 user and every tier-3 inviter a tier-2
    user, so outer joins keep no unmatched right rows and left joins are exact;
    each left join is computed as matches plus unmatched rows so that a
    prolific referrer's paths are spread over many tasks.
    """
    a = tier1.select(F.col("user_id"))
    b = tier2.select(F.col("invite_user_id").alias("user_id"), F.col("user_id").alias("lv2"))
    c = tier3.select(F.col("invite_user_id").alias("lv2"), F.col("user_id").alias("lv3"))
    ab = _left_by_parts(a, b, "user_id", ["lv2"])
    return _left_by_parts(ab, c, "lv2", ["lv3"]).select("user_id", "lv2", "lv3")


def path_counts(tier1: DataFrame, tier2: DataFrame, tier3: DataFrame) -> DataFrame:
    """Per distinct tier-1 user: paths with a tier-2 user and paths with a tier-3 user.

    Computed from counts, not by expanding paths: a tier-2 row b adds
    ``max(1, k_b)`` paths with b present and ``k_b`` with a tier-3 user, where
    ``k_b`` is the number of tier-3 rows invited by b; every tier-1 row of the
    user repeats those sums.  This equals counting the expanded paths but never
    materialises a prolific referrer's path list.
    """
    k = tier3.groupBy(F.col("invite_user_id").alias("lv2")).agg(F.count(F.lit(1)).alias("k"))
    per_b = (
        tier2.select(F.col("invite_user_id").alias("user_id"), F.col("user_id").alias("lv2"))
        .join(k, "lv2", "left")
        .select(
            "user_id",
            F.greatest(F.coalesce(F.col("k"), F.lit(0)), F.lit(1)).alias("p2"),
            F.coalesce(F.col("k"), F.lit(0)).alias("p3"),
        )
        .groupBy("user_id")
        .agg(F.sum("p2").alias("p2"), F.sum("p3").alias("p3"))
    )
    copies = tier1.groupBy("user_id").agg(F.count(F.lit(1)).alias("copies"))
    return copies.join(per_b, "user_id", "left").select(
        "user_id",
        (F.col("copies") * F.coalesce(F.col("p2"), F.lit(0))).cast("long").alias("count_lv2"),
        (F.col("copies") * F.coalesce(F.col("p3"), F.lit(0))).cast("long").alias("count_lv3"),
    )
