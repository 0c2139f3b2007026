"""Referral tiers, paths and leaderboard on the hand fixture, plus invariants."""

from __future__ import annotations
from helpers import rows
from pyspark.sql import functions as F

from ledgerpulse.operators import activity as A
from ledgerpulse.operators import attribution as R
from ledgerpulse.sources.tables import tables_from_rows


def test_path_counts_equal_expanded_paths(spark):
    """Counting from per-level sums equals counting expanded paths, copies included."""
    # Made-up memberships: user 1 founds, copies of first rows, a tier-2 user with 3 invitees.
    mem = [
        (1, 1, 10, 1, 0, 100), (1, 1, 10, 1, 0, 100),
        (2, 2, 10, 1, 0, 101), (3, 3, 10, 1, 0, 102), (3, 3, 10, 1, 0, 102),
        (4, 4, 10, 2, 0, 103), (5, 5, 10, 2, 0, 104), (6, 6, 10, 2, 0, 105),
        (7, 7, 11, 3, 0, 106), (8, 8, 12, 8, 0, 107), (9, 9, 12, 8, 1, 108),
        (10, 10, 12, 0, 0, 109), (11, 11, 12, None, 0, 110),
    ]
    t = tables_from_rows(spark, {"memberships": mem})
    first = R.first_memberships(t.memberships)
    t1 = R.tier1_rows(first)
    t2 = R.tier2_rows(first, t1)
    t3 = R.tier3_rows(first, t2)
    paths = R.referral_paths(t1, t2, t3)
    brute = paths.groupBy("user_id").agg(
        F.count("lv2").alias("count_lv2"), F.count("lv3").alias("count_lv3")
    )
    assert rows(R.path_counts(t1, t2, t3)) == rows(brute)
    # Users 4-6 once each; user 7 once per tier-2 copy of user 3.
    assert t3.count() == 3 + 2
    # Two tier-1 copies of user 1, each over tier-2 rows 2 (3 below), 3 and 3 (2 below each).
    assert rows(R.path_counts(t1, t2, t3)) == [(1, 2 * (3 + 2 + 2), 2 * (3 + 2 + 2)), (8, 0, 0)]


def test_first_memberships_before_filters(hand):
    first = rows(R.first_memberships(hand.memberships), ["user_id", "id"])
    assert dict(first) == {1: 2, 2: 3, 3: 4, 4: 6, 5: 7, 6: 8, 7: 1, 8: 9, 9: 14, 10: 10, 11: 12}


def test_owner_charged_circles(hand):
    assert rows(A.owner_charged_circles(hand)) == [(1, 2), (7, 1)]
