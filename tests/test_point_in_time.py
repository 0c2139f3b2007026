"""Past-hour rebuild: every stored table equals its statement over the tables cut back to that hour."""

from __future__ import annotations

import math

import duckdb


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


def test_cut_keeps_undated_rows_and_participants_follow_their_charge(spark):
    from ledgerpulse.sources.tables import tables_as_of, tables_from_rows

    # Made-up rows; the cut is at 1000.
    t = tables_from_rows(spark, {
        "user_info": [(1, "a", 999), (2, "a", 1000), (3, "b", None)],
        "charges": [(10, 1, 5, 1, 0, 900, 999, ""), (11, 1, 5, 1, 0, 900, 1000, ""),
                    (12, 1, 5, 1, 0, None, None, "")],
        "circle_charges": [(5, 10, 1), (5, 11, 2), (5, 12, 3)],
        "app_sessions": [(1, 1, "d", 999), (2, 1, "d", 1000)],
        "charge_categories": [(1, "food")],
    })
    past = tables_as_of(t, 1000)
    assert sorted(r["user_id"] for r in past.user_info.collect()) == [1, 3]
    assert sorted(r["charge_id"] for r in past.charges.collect()) == [10, 12]
    assert sorted(r["user_id"] for r in past.circle_charges.collect()) == [1, 3]
    assert [r["session_id"] for r in past.app_sessions.collect()] == [1]
    assert past.charge_categories.count() == 1


def test_flags_are_those_of_the_hour(spark):
    from ledgerpulse.sources.tables import tables_as_of, tables_from_rows

    # Made-up rows; the hour is 1000.
    t = tables_from_rows(spark, {
        "circles": [(c, 1, 1, 0, 100, "") for c in (1, 2, 3, 4)],
        "circle_history": [
            (1, 1, 0, 100), (2, 1, 1, 500), (3, 1, 0, 1000),  # deleted at 1000, restored since
            (4, 2, 1, 700), (5, 2, 0, 700),                   # two versions at once: the later one holds
            (6, 3, 1, 2000),                                  # changed only later
        ],
    })
    assert {r.account_id: r.is_delete for r in tables_as_of(t, 1000).circles.collect()} == {1: 1, 2: 0, 3: 0, 4: 0}
