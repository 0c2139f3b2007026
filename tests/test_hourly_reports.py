"""Hourly reports on the hand fixture: every spine row, count and id checked."""

from __future__ import annotations

from conftest import AS_OF
from helpers import rows

from ledgerpulse.functions.windows import HourlyRuns
from ledgerpulse.plans import hourly
from ledgerpulse.sources.tables import tables_from_rows

RUN = HourlyRuns.single(AS_OF)
STAMPS = ("02", "1970-01-01", 10000)


def test_user_activity_report(hand):
    df = hourly.user_activity_report(hand, RUN)
    assert df.columns == ["id", "user_id", "reg_from", "created_quanzi", "joined_quanzi",
                          "charge_num", "invited_users", "run_hour", "run_date", "run_time"]
    got = rows(df, ["user_id", "reg_from", "created_quanzi", "joined_quanzi", "charge_num", "invited_users"])
    assert got == sorted([
        (1, "web", 1, 1, 1, 1), (1, "web", 1, 1, 1, 1), (2, "mini", 0, 1, 1, 2),
        (3, "ads", 0, 1, 0, 1), (4, "mini", 0, 1, 1, 0), (5, "mini", 0, 1, 0, 0),
        (6, "", 1, 1, 0, 0), (7, "old", 0, 0, 0, 1), (8, None, 0, 1, 0, 0),
        (9, "ads", 0, 0, 0, 0), (10, "ghost", 0, 0, 0, 0), (11, None, 0, 1, 0, 0),
    ], key=lambda r: tuple((v is not None, v) for v in r))
    ids = rows(df, ["id", "user_id"])
    assert [i for i, _ in ids] == list(range(1, 13))
    assert [u for _, u in ids] == [1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11]
    assert {tuple(r) for r in df.select("run_hour", "run_date", "run_time").collect()} == {STAMPS}


def test_owner_activity_report(hand):
    df = hourly.owner_activity_report(hand, RUN)
    got = rows(df, ["id", "create_user_id", "created_quanzi", "invited_users"])
    assert got == [(1, 7, 0, 0), (2, 9, 0, 0), (3, 1, 1, 3), (4, 3, 1, 0), (5, 6, 1, 1)]


def test_circle_class_report(hand):
    df = hourly.circle_class_report(hand, RUN)
    got = rows(df, ["id", "class_id", "class_name", "quanzi_num", "quanzhu_num", "quanzi_users"])
    assert got == [(1, 1, "school", 2, 1, 6), (2, 2, "team", 1, 1, 2),
                   (3, 3, "party", 0, 0, 0), (4, 4, "trip", 0, 0, 0)]


def test_charge_category_report(hand):
    df = hourly.charge_category_report(hand, RUN)
    got = rows(df, ["id", "name", "charge_num", "charge_users"])
    assert got == [(1, None, 0, 0), (2, "food", 4, 3), (3, "taxi", 0, 0)]


def test_channel_conversion_report(hand):
    df = hourly.channel_conversion_report(hand, RUN)
    got = rows(df, ["id", "reg_from", "chanel_users", "sess_users"])
    assert got == [(1, "ads", 1, 0), (2, "mini", 3, 2), (3, "old", 0, 0), (4, "web", 0, 0)]


def test_many_runs_equal_single_runs(hand):
    """A backfill series gives, per run time, exactly the single-run report."""
    series = HourlyRuns(AS_OF - 3600, AS_OF + 3600)
    for name, build in hourly.HOURLY_REPORTS.items():
        many = build(hand, series)
        for h in series.run_times:
            single = build(hand, HourlyRuns.single(h))
            part = many.filter(many.run_time == h)
            cols = [c for c in single.columns if c != "id"]
            assert rows(part, cols) == rows(single, cols), (name, h)
            assert sorted(r[0] for r in part.select("id").collect()) == list(range(1, single.count() + 1))


def test_series_with_missing_and_repeated_keys(spark):
    """Members without an id, users with two channels, circles without an owner or stored twice."""
    t = tables_from_rows(spark, {
        "user_info": [(1, "web", 7000), (1, "ads", 7000), (2, None, 8000), (None, "web", 8000)],
        "circles": [(100, None, 1, 0, 7000, "x"), (101, 1, 1, 0, 7100, "y"), (101, 1, 1, 0, 7100, "y")],
        "memberships": [(1, None, 100, None, 0, 7000), (2, 1, 101, 1, 0, 7100), (3, 2, 101, 1, 0, 8000)],
    })
    series = HourlyRuns(AS_OF, AS_OF + 3600)

    def found(report):
        return sorted((r["run_time"], *r[:-3]) for r in report(t, series).collect())

    assert found(hourly.user_activity_report) == [
        (AS_OF, 1, None, None, 0, 0, 0, 0), (AS_OF, 2, 1, "ads", 1, 1, 0, 1),
        (AS_OF, 3, 1, "web", 1, 1, 0, 1), (AS_OF, 4, 2, None, 0, 1, 0, 0),
        (AS_OF + 3600, 1, None, None, 0, 0, 0, 0), (AS_OF + 3600, 2, 1, "ads", 0, 0, 0, 0),
        (AS_OF + 3600, 3, 1, "web", 0, 0, 0, 0), (AS_OF + 3600, 4, 2, None, 0, 0, 0, 0),
    ]
    assert found(hourly.owner_activity_report) == [
        (AS_OF, 1, None, 0, 0), (AS_OF, 2, 1, 1, 1), (AS_OF + 3600, 1, None, 0, 0), (AS_OF + 3600, 2, 1, 0, 0),
    ]
