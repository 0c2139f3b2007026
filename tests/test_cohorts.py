"""Cohort reports on hand-made rows: week boundaries, flags and the activation window's ends.

All rows are made up for the tests.  2025-03-03 and 2025-03-10 are Mondays.
"""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerpulse.plans import cohorts
from ledgerpulse.sources.tables import tables_from_rows

MON_03 = 1740960000  # 2025-03-03 00:00:00 UTC
MON_10 = 1741564800
MON_24 = 1742774400
MON_31 = 1743379200
WEEK = 604800


def _charge(cid, uid, add_time, is_delete=0):
    return (cid, uid, 100, 1, is_delete, add_time, add_time, "")


def test_weekly_member_retention(spark):
    t = tables_from_rows(spark, {
        "user_info": [
            (1, "a", MON_10 - 1),   # last second of the week of 03-03
            (2, "a", MON_03),       # first second of the same week
            (3, "a", MON_03 + 50),  # placeholder only: not a new real member
            (4, "b", None),         # no registration time
            (5, None, MON_10),      # NULL channel is its own group
        ],
        "memberships": [
            (1, 1, 100, 1, 0, MON_03), (2, 2, 100, 1, 0, MON_03), (3, 3, 100, 1, 1, MON_03),
            (4, 5, 100, 2, 0, MON_10), (5, 4, 100, 1, 0, MON_03),
        ],
        "charges": [
            _charge(1, 1, MON_10),             # user 1, week 1
            _charge(2, 2, MON_10 + 99, 1),     # deleted: never counts
            _charge(3, 2, MON_24 + 10),        # user 2, week 3
            _charge(4, 2, None),               # no entry time
            _charge(5, 5, MON_31 + 5),         # user 5, week 3 after 03-10
            _charge(6, 1, MON_31 + 5),         # user 1, week 4
            _charge(7, 1, MON_31 + 6),         # a second charge in the same week
        ],
    })
    got = sorted(
        (tuple(r) for r in cohorts.weekly_member_retention(t, MON_31 + 2 * WEEK - 1).collect()),
        key=lambda r: (r[0], r[1] is not None),
    )
    assert got == [
        (dt.date(2025, 3, 3), "a", 2, 1, 0, 1, 1),
        (dt.date(2025, 3, 10), None, 1, 0, 0, 1, None),  # the fourth week is not over yet
    ]


def test_inviter_cohort_quality(spark):
    t = tables_from_rows(spark, {
        "user_info": [
            (20, "a", 1_000_000), (21, "a", 2_000_000), (22, "b", 3_000_000), (23, "b", 4_000_000),
            (24, "a", 5_000_000), (24, "c", 5_000_000),  # one user, two channel records
        ],
        "memberships": [
            (1, 21, 100, 20, 0, 0), (1, 21, 100, 20, 0, 0),  # an exact repeat of a first row
            (2, 22, 100, 20, 0, 0), (3, 24, 100, 20, 0, 0),
            (4, 23, 101, 23, 0, 0),                          # a founder: credits nobody
            (5, 21, 101, 23, 0, 0),                          # not 21's first row
        ],
        "charges": [
            _charge(1, 21, 2_000_000 + WEEK - 1),  # last second inside the week: activated
            _charge(2, 22, 3_000_000 + WEEK),      # first second after it: not activated
            _charge(3, 23, 4_000_000),             # at registration: activated
            _charge(4, 24, 5_000_000 - 1),         # before registration: not activated
        ],
    })
    rows = cohorts.inviter_cohort_quality(t).collect()
    assert len(rows) == 1
    r = rows[0]
    # Channel rates: a = 1/3 (users 20, 21, 24), b = 1/2 (22, 23), c = 0 (24).
    assert (r["invite_user_id"], r["invitee_registrations"], r["activated_registrations"]) == (20, 4, 1)
    assert r["expected_activated"] == pytest.approx(1 / 3 + 1 / 2 + 1 / 3 + 0)
    assert r["activation_lift"] == pytest.approx(6 / 7)


def test_circle_dormancy(spark):
    as_of = MON_31
    quiet = as_of - 7 * 86400
    t = tables_from_rows(spark, {
        "circles": [
            (100, 1, 1, 0, MON_03, "busy"),      # charged inside the last week
            (101, 1, 1, 0, MON_03, "quiet"),     # newest live charge exactly 7 days old: still active
            (102, 1, 1, 0, MON_03, "stale"),     # newest live charge older; a newer one is deleted
            (103, 1, 2, 0, MON_03, "never"),     # no charge at all
            (104, 1, 2, 1, MON_03, "deleted"),   # deleted circle: not counted
            (105, 1, 2, 0, MON_03, "ghosts"),    # placeholders only: not counted
            (106, 1, None, 0, MON_03, "nocls"),  # no class
            (107, 1, 9, 0, as_of, "late"),       # created at the run time: not counted
            (107, 1, 9, 0, as_of, "late"),
        ],
        "memberships": [
            (1, 1, 100, 1, 0, MON_03), (2, 1, 101, 1, 0, MON_03), (3, 1, 102, 1, 0, MON_03),
            (4, 1, 103, 1, 0, MON_03), (5, 1, 104, 1, 0, MON_03), (6, 2, 105, 1, 1, MON_03),
            (7, 1, 106, 1, 0, MON_03), (8, 1, 107, 1, 0, MON_03),
        ],
        "charges": [
            (1, 1, 100, 1, 0, None, as_of - 10, ""),
            (2, 1, 101, 1, 0, None, quiet, ""),
            (3, 1, 102, 1, 0, None, quiet - 1, ""),
            (4, 1, 102, 1, 1, None, as_of - 5, ""),
            (5, 1, 106, 1, 0, None, as_of, ""),   # at the run time: not before it
        ],
        "circle_classes": [(1, "school"), (2, "team"), (3, "party")],
    })
    got = sorted(
        (tuple(r) for r in cohorts.circle_dormancy(t, as_of).collect()),
        key=lambda r: (r[0] is not None, r[0]),
    )
    assert got == [
        (None, None, 1, 1, 1),
        (1, "school", 3, 1, 0),
        (2, "team", 1, 1, 1),
        (3, "party", 0, 0, 0),
    ]
