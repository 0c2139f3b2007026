"""Runnable jobs: read the raw tables from a folder, compute, store, read back.

Every function here takes ``(spark, path, ...)`` where ``path`` is a folder of
``<table>.parquet`` inputs.  Jobs that the hourly schedule stores replace a
named table in a :class:`TableStore` (by default under the session's warehouse
folder) and return the stored rows.

The clock: a job's ``as_of`` defaults to the *extract clock*, the top of the
hour after the newest ledger entry (``charges.add_time``) in the inputs, so
running a job twice over the same extract gives the same answer.  A live
hourly schedule passes the current time instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.windows import HOUR, HourlyRuns, Periods
from ..operators import activity as A
from ..operators import attribution as R
from ..operators import graphs as G
from ..operators import sketches as S
from ..operators.communities import communities
from ..session import materialize
from ..streaming.alerts import stream_circle_alerts
from ..streaming.reports import (
    stream_category_hourly_counts,
    stream_channel_signups_hourly,
    stream_charge_upsert,
    stream_circle_class_hourly,
    stream_first_native_session,
    stream_hourly_active_users,
    stream_membership_upsert,
    stream_new_member_conversion,
)
from ..sources.sinks import TableStore, qualified
from ..sources.tables import Tables, load_tables, tables_as_of
from . import audits as V
from . import calendar as C
from . import cohorts as K
from . import growth, hourly, referrals
from . import models as M
from . import profiles as P
from . import category_hours as H
from . import usage as U
from .cleaning import clean_tables_publish as publish_clean_tables
from .credit import channel_conversion_credit as credit_channels
from .erasure import erase_users
from .paths import activation_paths as find_activation_paths


STREAMING_JOBS = [
    stream_category_hourly_counts, stream_channel_signups_hourly, stream_circle_class_hourly,
    stream_hourly_active_users, stream_first_native_session, stream_membership_upsert,
    stream_charge_upsert, stream_new_member_conversion, stream_circle_alerts,
]


def extract_clock(t: Tables) -> int:
    """Top of the hour after the newest ``charges.add_time`` (one small aggregate)."""
    newest = t.charges.agg(F.max("add_time")).first()[0]
    if newest is None:
        raise ValueError("charges hold no add_time: pass as_of explicitly")
    return (int(newest) // HOUR + 1) * HOUR


def extract_days(t: Tables, days: int = 7) -> tuple[dt.date, dt.date]:
    """The ``days`` UTC days ending on the day of the newest ledger entry."""
    last = dt.datetime.fromtimestamp(extract_clock(t) - 1, tz=dt.timezone.utc).date()
    return last - dt.timedelta(days=days - 1), last


def _as_of(t: Tables, as_of: int | None) -> int:
    return extract_clock(t) if as_of is None else int(as_of)


def _single(t: Tables, as_of: int | None) -> HourlyRuns:
    return HourlyRuns.single(_as_of(t, as_of))


def _hourly_job(name: str, spark: SparkSession, path: str, as_of, tz, store) -> DataFrame:
    t = load_tables(spark, path)
    df = hourly.HOURLY_REPORTS[name](t, _single(t, as_of), tz)
    return TableStore(spark, store).publish(df, name)


# --- the five hourly reports -------------------------------------------------

def user_activity_report(spark: SparkSession, path: str, as_of: int | None = None,
                         tz: str = "UTC", store: str | None = None) -> DataFrame:
    """Per member activity in the hour before ``as_of``; stored as ``user_activity_report``."""
    return _hourly_job("user_activity_report", spark, path, as_of, tz, store)


def owner_activity_report(spark: SparkSession, path: str, as_of: int | None = None,
                          tz: str = "UTC", store: str | None = None) -> DataFrame:
    """Per circle owner activity in the hour before ``as_of``; stored as ``owner_activity_report``."""
    return _hourly_job("owner_activity_report", spark, path, as_of, tz, store)


def circle_class_report(spark: SparkSession, path: str, as_of: int | None = None,
                        tz: str = "UTC", store: str | None = None) -> DataFrame:
    """Per circle class growth in the hour before ``as_of``; stored as ``circle_class_report``."""
    return _hourly_job("circle_class_report", spark, path, as_of, tz, store)


def charge_category_report(spark: SparkSession, path: str, as_of: int | None = None,
                           tz: str = "UTC", store: str | None = None) -> DataFrame:
    """Per spending category usage in the hour before ``as_of``; stored as ``charge_category_report``."""
    return _hourly_job("charge_category_report", spark, path, as_of, tz, store)


def channel_conversion_report(spark: SparkSession, path: str, as_of: int | None = None,
                              tz: str = "UTC", store: str | None = None) -> DataFrame:
    """Per channel native-app conversion of the hour's new members; stored as ``channel_conversion_report``."""
    return _hourly_job("channel_conversion_report", spark, path, as_of, tz, store)


# --- referral tiers ----------------------------------------------------------

def referral_tier1(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Tier-1 referrers, stored as ``referral_tier1``."""
    t = load_tables(spark, path)
    return TableStore(spark, store).publish(referrals.referral_tier1(t), "referral_tier1")


def referral_tier2(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Tier-2 users, stored as ``referral_tier2``."""
    t = load_tables(spark, path)
    return TableStore(spark, store).publish(referrals.referral_tier2(t), "referral_tier2")


def referral_tier3(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Tier-3 users, stored as ``referral_tier3``."""
    t = load_tables(spark, path)
    return TableStore(spark, store).publish(referrals.referral_tier3(t), "referral_tier3")


def referral_leaderboard(spark: SparkSession, path: str, as_of: int | None = None,
                         tz: str = "UTC", store: str | None = None) -> DataFrame:
    """Tier-1 referrers ranked by referral paths, stored as ``referral_leaderboard``."""
    t = load_tables(spark, path)
    df = referrals.referral_leaderboard(t, _as_of(t, as_of), tz)
    return TableStore(spark, store).publish(df, "referral_leaderboard")


def _refresh_tiers(t: Tables, store: TableStore, as_of: int, tz: str) -> DataFrame:
    """Store tier 1, tier 2 from stored tier 1, tier 3 from stored tier 2, then the leaderboard."""
    first = materialize(R.first_memberships(t.memberships))
    tier1 = store.publish(referrals._numbered(R.tier1_rows(first)), "referral_tier1")
    tier2 = store.publish(referrals._numbered(R.tier2_rows(first, tier1)), "referral_tier2")
    tier3 = store.publish(referrals._numbered(R.tier3_rows(first, tier2)), "referral_tier3")
    board = referrals.leaderboard(tier1, tier2, tier3, as_of, tz)
    return store.publish(board, "referral_leaderboard")


def referral_tiers_refresh(spark: SparkSession, path: str, as_of: int | None = None,
                           tz: str = "UTC", store: str | None = None) -> DataFrame:
    """The referral job: store the three tiers in order, then the leaderboard from them."""
    t = load_tables(spark, path)
    return _refresh_tiers(t, TableStore(spark, store), _as_of(t, as_of), tz)


def referral_paths(spark: SparkSession, path: str) -> DataFrame:
    """Every tier-1 -> tier-2 -> tier-3 path (lower levels NULL where absent)."""
    return referrals.referral_paths(load_tables(spark, path))


# --- the scheduled refresh and the backfill ----------------------------------

REFRESH_ORDER = list(hourly.HOURLY_REPORTS) + [
    "referral_tier1", "referral_tier2", "referral_tier3", "referral_leaderboard",
]


def _row_counts(store: TableStore, names: list[str]) -> DataFrame:
    parts = [
        store.read(n).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(n).alias("report"), "row_count"
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hourly_refresh(spark: SparkSession, path: str, as_of: int | None = None,
                   tz: str = "UTC", store: str | None = None) -> DataFrame:
    """Rebuild and store all nine growth tables for one ``as_of``; one row count per table."""
    t = load_tables(spark, path)
    return _refresh_all(t, TableStore(spark, store), _as_of(t, as_of), tz)


def _refresh_all(t: Tables, ts: TableStore, as_of: int, tz: str) -> DataFrame:
    """Store the five hourly reports and the referral tables at ``as_of``; return their row counts."""
    runs = HourlyRuns.single(as_of)
    for name, build in hourly.HOURLY_REPORTS.items():
        ts.publish(build(t, runs, tz), name)
    _refresh_tiers(t, ts, as_of, tz)
    return _row_counts(ts, REFRESH_ORDER)


def point_in_time_report_rebuild(spark: SparkSession, path: str, as_of: int | None = None,
                                 tz: str = "UTC", store: str | None = None) -> DataFrame:
    """Rebuild all nine growth tables for a past hour over the rows that existed at that hour.

    Every table is first cut back to the rows whose own arrival time is
    before ``as_of`` (:func:`~ledgerpulse.sources.tables.tables_as_of`), so
    spines, first memberships, earliest circles, app users and the referral
    tiers are those of that hour, not of today.  Flags are those of that hour
    where the flag histories record them.  The tables are stored under ``point_in_time/at_<as_of>`` in
    the store; one row count per table is returned.  By default the hour is
    the one a day before the extract clock.
    """
    t = load_tables(spark, path)
    as_of = extract_clock(t) - 24 * HOUR if as_of is None else int(as_of)
    if as_of % HOUR:
        raise ValueError("as_of must be a whole hour")
    root = TableStore(spark, store).path(f"point_in_time/at_{as_of}")
    return _refresh_all(tables_as_of(t, as_of), TableStore(spark, root), as_of, tz)


MANIFEST = "hourly_backfill_progress"


def hourly_backfill(spark: SparkSession, path: str, first_hour: int | None = None,
                    last_hour: int | None = None, tz: str = "UTC", store: str | None = None,
                    chunk_hours: int = 24) -> DataFrame:
    """Rebuild the five hourly reports for every hour in ``[first_hour, last_hour]``.

    Each report has a history table ``<report>_history`` partitioned by
    ``run_time``.  Hours are processed in chunks; every chunk is computed in one
    pass per report (each row falls in at most one hour's window), its slices
    are replaced, and its hours are then recorded.  A backfill that was stopped
    resumes after the recorded hours when it is called again with the same
    input folder, range and zone; one that had finished starts anew, so that
    corrected data replace the stored slices.  By default the range is the 24
    hours ending at the extract clock.
    """
    t = load_tables(spark, path)
    if last_hour is None:
        last_hour = extract_clock(t)
    if first_hour is None:
        first_hour = last_hour - 23 * HOUR
    if first_hour % HOUR or last_hour % HOUR or last_hour < first_hour:
        raise ValueError("first_hour and last_hour must be whole hours with first <= last")
    ts = TableStore(spark, store)
    hours = list(range(first_hour, last_hour + 1, HOUR))
    run = f"{qualified(spark, path)} {first_hour} {last_hour} {tz}"
    recorded = ts.read_history(MANIFEST)
    marks = [] if recorded is None else recorded.filter(F.col("run") == run).select("attempt", "run_time").collect()
    attempt = sum(m["run_time"] is None for m in marks)  # finished attempts are closed by a row without an hour
    done = {m["run_time"] for m in marks if m["attempt"] == attempt}
    todo = [h for h in hours if h not in done]

    def record(finished: list[int | None]) -> None:
        rows = [(run, attempt, h) for h in finished]
        ts.append(spark.createDataFrame(rows, "run string, attempt int, run_time long").coalesce(1), MANIFEST)

    for start in range(0, len(todo), chunk_hours):
        chunk = todo[start:start + chunk_hours]
        # A chunk must be a contiguous series of hours; split where resumed hours leave gaps.
        series: list[list[int]] = [[chunk[0]]]
        for h in chunk[1:]:
            if h == series[-1][-1] + HOUR:
                series[-1].append(h)
            else:
                series.append([h])
        for s in series:
            runs = HourlyRuns(s[0], s[-1])
            for name, build in hourly.HOURLY_REPORTS.items():
                ts.write_slices(build(t, runs, tz), f"{name}_history", "run_time")
        record(chunk)
    record([None])
    counts = None
    for name in hourly.HOURLY_REPORTS:
        per = (
            ts.read_history(f"{name}_history")
            .filter(F.col("run_time").between(first_hour, last_hour))
            .groupBy("run_time").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
            .select(F.col("run_time").cast("long"), F.lit(name).alias("report"), "row_count")
        )
        counts = per if counts is None else counts.unionByName(per)
    return counts


# --- metric queries (one as_of, not stored) ----------------------------------

def _metric(build, spark: SparkSession, path: str, as_of: int | None) -> DataFrame:
    t = load_tables(spark, path)
    return build(t, _single(t, as_of)).drop("run_time")


def first_memberships(spark: SparkSession, path: str) -> DataFrame:
    """Each user's lowest-id memberships rows, copies included."""
    return R.first_memberships(load_tables(spark, path).memberships)


def circles_created_by_member(spark: SparkSession, path: str, as_of: int | None = None) -> DataFrame:
    return _metric(A.circles_created_by_member, spark, path, as_of)


def circles_joined(spark: SparkSession, path: str, as_of: int | None = None) -> DataFrame:
    return _metric(A.circles_joined, spark, path, as_of)


def charges_by_member(spark: SparkSession, path: str, as_of: int | None = None) -> DataFrame:
    return _metric(A.charges_by_member, spark, path, as_of)


def first_touch_invites(spark: SparkSession, path: str, as_of: int | None = None) -> DataFrame:
    return _metric(A.first_touch_invites, spark, path, as_of)


def circles_created_by_owner(spark: SparkSession, path: str, as_of: int | None = None) -> DataFrame:
    return _metric(A.circles_created_by_owner, spark, path, as_of)


def owner_invites(spark: SparkSession, path: str, as_of: int | None = None) -> DataFrame:
    return _metric(A.owner_invites, spark, path, as_of)


def new_circles_by_class(spark: SparkSession, path: str, as_of: int | None = None) -> DataFrame:
    return _metric(A.new_circles_by_class, spark, path, as_of)


def charges_by_category(spark: SparkSession, path: str, as_of: int | None = None) -> DataFrame:
    return _metric(A.charges_by_category, spark, path, as_of)


def new_member_cohort(spark: SparkSession, path: str, as_of: int | None = None) -> DataFrame:
    return _metric(A.new_member_cohort, spark, path, as_of)


def cohort_conversion(spark: SparkSession, path: str, as_of: int | None = None) -> DataFrame:
    return _metric(A.cohort_conversion, spark, path, as_of)


def native_app_users(spark: SparkSession, path: str) -> DataFrame:
    return A.native_app_users(load_tables(spark, path))


def owner_charged_circles(spark: SparkSession, path: str) -> DataFrame:
    return A.owner_charged_circles(load_tables(spark, path))



# --- calendar reports (default: the week ending at the extract clock) --------

def _days(t: Tables, first_day, last_day) -> Periods:
    if first_day is None or last_day is None:
        d0, d1 = extract_days(t)
        first_day = d0 if first_day is None else first_day
        last_day = d1 if last_day is None else last_day
    return Periods.days(first_day, last_day)


def _hours(t: Tables, start_hour, end_hour, span: int = 168) -> Periods:
    end = extract_clock(t) if end_hour is None else int(end_hour)
    start = end - span * HOUR if start_hour is None else int(start_hour)
    return Periods.hours(start, end)


def _daily(build, spark: SparkSession, path: str, first_day, last_day) -> DataFrame:
    t = load_tables(spark, path)
    return build(t, _days(t, first_day, last_day))


def daily_charge_category_report(spark: SparkSession, path: str, first_day=None, last_day=None) -> DataFrame:
    """Per UTC day and category name ever used: charges and recording users entered that day."""
    return _daily(C.daily_charge_category_report, spark, path, first_day, last_day)


def daily_circle_class_report(spark: SparkSession, path: str, first_day=None, last_day=None) -> DataFrame:
    """Per UTC day and class: new circles with a real member, their owners and real members."""
    return _daily(C.daily_circle_class_report, spark, path, first_day, last_day)


def daily_channel_cohort_conversion(spark: SparkSession, path: str, first_day=None, last_day=None) -> DataFrame:
    """Per registration day and channel: new real members and their native-app conversion rate."""
    return _daily(C.daily_channel_cohort_conversion, spark, path, first_day, last_day)


def daily_native_app_users(spark: SparkSession, path: str, first_day=None, last_day=None) -> DataFrame:
    """Per UTC day: native-app users, all session users and native sessions."""
    return _daily(C.daily_native_app_users, spark, path, first_day, last_day)


def registration_cohort_charge_activation(spark: SparkSession, path: str, first_day=None, last_day=None) -> DataFrame:
    """Per registration day and channel: registered users and those charging within a week."""
    return _daily(C.registration_cohort_charge_activation, spark, path, first_day, last_day)


def late_charge_entry_by_day(spark: SparkSession, path: str, first_day=None, last_day=None) -> DataFrame:
    """Per entry day: back-dated, future-dated and undated charges."""
    return _daily(C.late_charge_entry_by_day, spark, path, first_day, last_day)


def daily_user_activity(spark: SparkSession, path: str, first_day=None, last_day=None) -> DataFrame:
    """Per UTC day and user: circles founded and joined, live charges and first-touch invitees."""
    return _daily(C.daily_user_activity, spark, path, first_day, last_day)


def daily_owner_activity(spark: SparkSession, path: str, first_day=None, last_day=None) -> DataFrame:
    """Per UTC day and owner: live circles created and credited new real members."""
    return _daily(C.daily_owner_activity, spark, path, first_day, last_day)


def class_daily_charge_average(spark: SparkSession, path: str, first_day=None, last_day=None) -> DataFrame:
    """Per class and UTC day: active circles, charges per circle and mean real members."""
    return _daily(C.class_daily_charge_average, spark, path, first_day, last_day)


def hourly_activity_series(spark: SparkSession, path: str, start_hour=None, end_hour=None) -> DataFrame:
    """Per clock hour (default: the week before the extract clock): the growth series."""
    t = load_tables(spark, path)
    return C.hourly_activity_series(t, _hours(t, start_hour, end_hour))


MINI_PROGRAM_CHANNELS = ("mini_program",)


def mini_program_app_reflow(spark: SparkSession, path: str, channels=MINI_PROGRAM_CHANNELS,
                            start_hour=None, end_hour=None) -> DataFrame:
    """Per sign-up hour: real members from mini-program channels and those who later opened the app."""
    t = load_tables(spark, path)
    return C.mini_program_app_reflow(t, channels, _hours(t, start_hour, end_hour))


# --- all-time profiles and audits --------------------------------------------

def _all_time(build, spark: SparkSession, path: str) -> DataFrame:
    return build(load_tables(spark, path))


def circle_activity_summary(spark: SparkSession, path: str) -> DataFrame:
    return _all_time(P.circle_activity_summary, spark, path)


def owner_all_time_summary(spark: SparkSession, path: str) -> DataFrame:
    return _all_time(P.owner_all_time_summary, spark, path)


def user_profile_summary(spark: SparkSession, path: str) -> DataFrame:
    return _all_time(P.user_profile_summary, spark, path)


def category_share_by_class(spark: SparkSession, path: str) -> DataFrame:
    return _all_time(P.category_share_by_class, spark, path)


def channel_invite_matrix(spark: SparkSession, path: str) -> DataFrame:
    return _all_time(P.channel_invite_matrix, spark, path)


def invitee_app_conversion_by_inviter(spark: SparkSession, path: str) -> DataFrame:
    return _all_time(P.invitee_app_conversion_by_inviter, spark, path)


def circle_size_histogram(spark: SparkSession, path: str) -> DataFrame:
    return _all_time(P.circle_size_histogram, spark, path)


def charge_split_participation(spark: SparkSession, path: str) -> DataFrame:
    return _all_time(P.charge_split_participation, spark, path)


def top_inviters(spark: SparkSession, path: str, k: int = 100) -> DataFrame:
    return P.top_inviters(load_tables(spark, path), k)


def referral_tier_by_channel(spark: SparkSession, path: str) -> DataFrame:
    return _all_time(P.referral_tier_by_channel, spark, path)


def creator_referral_tiers(spark: SparkSession, path: str) -> DataFrame:
    return _all_time(P.creator_referral_tiers, spark, path)


def boundary_loss_audit(spark: SparkSession, path: str) -> DataFrame:
    return _all_time(P.boundary_loss_audit, spark, path)


def weekly_member_retention(spark: SparkSession, path: str) -> DataFrame:
    """Per registration week and channel: new real members and those charging in each of the next four weeks."""
    t = load_tables(spark, path)
    return K.weekly_member_retention(t, extract_clock(t))


def inviter_cohort_quality(spark: SparkSession, path: str) -> DataFrame:
    """Per inviter: invitees activated within a week of registration, against their channels' rates."""
    return _all_time(K.inviter_cohort_quality, spark, path)


def circle_dormancy(spark: SparkSession, path: str, as_of: int | None = None, idle_days: int = 7) -> DataFrame:
    """Per class: live circles with real members at ``as_of`` and those without a live charge for ``idle_days``."""
    t = load_tables(spark, path)
    return K.circle_dormancy(t, _as_of(t, as_of), idle_days)


def input_load_validation(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Load the eight tables with declared types (failing on a mismatch) and store the problem counts."""
    t = load_tables(spark, path)
    return TableStore(spark, store).publish(V.input_load_validation(t), "input_load_validation")


# --- graph jobs ---------------------------------------------------------------

def referral_depth_unbounded(spark: SparkSession, path: str) -> DataFrame:
    """Every real user in the first-touch referral forest with its root and depth (no depth limit)."""
    return G.referral_depths(load_tables(spark, path).memberships)


def referral_tree_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per root referrer: direct referrals, tree size and depth of the whole tree."""
    return G.referral_tree_summary(G.referral_depths(load_tables(spark, path).memberships))


def circle_co_membership_components(spark: SparkSession, path: str) -> DataFrame:
    """Communities of real users connected through shared circles."""
    return G.co_membership_components(load_tables(spark, path).memberships)


def invite_influence_rank(spark: SparkSession, path: str) -> DataFrame:
    """Damped random-walk influence rank over the invitation graph."""
    return G.influence_rank(load_tables(spark, path).memberships)


# --- approximate aggregates ----------------------------------------------------

def approx_hourly_charging_users(spark: SparkSession, path: str, start_hour=None, end_hour=None) -> DataFrame:
    """Per clock hour (default: the week before the extract clock): estimated charging users."""
    t = load_tables(spark, path)
    return S.approx_hourly_charging_users(t, _hours(t, start_hour, end_hour))


def approx_distinct_users_by_channel(spark: SparkSession, path: str) -> DataFrame:
    return S.approx_distinct_users_by_channel(load_tables(spark, path))


def approx_charge_lag_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return S.approx_charge_lag_quantiles(load_tables(spark, path))


def approx_top_chargers(spark: SparkSession, path: str, start_time=None, end_time=None, k: int = 100) -> DataFrame:
    """Top ``k`` users by live charges entered in a range (default: the week before the extract clock)."""
    t = load_tables(spark, path)
    end = extract_clock(t) if end_time is None else int(end_time)
    start = end - 7 * 86400 if start_time is None else int(start_time)
    return S.top_chargers(t, start, end, k)



# --- model-based reports --------------------------------------------------------

def app_conversion_propensity(spark: SparkSession, path: str, as_of: int | None = None) -> DataFrame:
    """Per registered user: modelled probability of ever using the native app."""
    t = load_tables(spark, path)
    return M.app_conversion_propensity(t, _as_of(t, as_of))


def hourly_charge_forecast(spark: SparkSession, path: str, cutoff: int | None = None) -> DataFrame:
    """Next-day charges per hour and category name (default cutoff: start of the extract's last day)."""
    t = load_tables(spark, path)
    if cutoff is None:
        cutoff = ((extract_clock(t) - 1) // 86400) * 86400
    return M.hourly_charge_forecast(t, int(cutoff))


def circle_activity_propensity(spark: SparkSession, path: str, cutoff: int | None = None) -> DataFrame:
    """Per live circle: probability of a charge in the day from ``cutoff`` on (default: the extract's last day)."""
    t = load_tables(spark, path)
    return M.circle_activity_propensity(t, newest_charge(t) - 24 * HOUR if cutoff is None else int(cutoff))


# --- growth reports ---------------------------------------------------------------

def newest_charge(t: Tables) -> int:
    """The newest ``charges.add_time``."""
    return int(t.charges.agg(F.max("add_time")).first()[0])


def activation_survival_curve(spark: SparkSession, path: str, start_time: int | None = None,
                              as_of: int | None = None) -> DataFrame:
    """Per channel and day since registration: the share of users still without a charge (default: all time)."""
    t = load_tables(spark, path)
    if start_time is None:
        start_time = t.charges.agg(F.min("add_time")).first()[0]
    return growth.activation_survival_curve(t, int(start_time), newest_charge(t) if as_of is None else int(as_of))


def member_lifecycle_funnel(spark: SparkSession, path: str) -> DataFrame:
    return _all_time(growth.member_lifecycle_funnel, spark, path)


def invite_abuse_signals(spark: SparkSession, path: str) -> DataFrame:
    return _all_time(growth.invite_abuse_signals, spark, path)


def growth_speed_board(spark: SparkSession, path: str, as_of: int | None = None, store: str | None = None) -> DataFrame:
    """Growth of classes, categories and channels over the last hour; stored as ``growth_speed_board``."""
    t = load_tables(spark, path)
    board = growth.growth_speed_board(t, newest_charge(t) if as_of is None else int(as_of))
    return TableStore(spark, store).publish(board, "growth_speed_board")


def referral_tier_history(spark: SparkSession, path: str, first_day: dt.date | None = None,
                          last_day: dt.date | None = None, store: str | None = None) -> DataFrame:
    """Days on which users were in each referral tier (default: all days); stored as ``referral_tier_history``.

    The stored history is replaced, so a later ``last_day`` extends it without
    repeating rows.
    """
    t = load_tables(spark, path)
    if first_day is None or last_day is None:
        ends = t.memberships.agg(F.min("create_time"), F.max("create_time")).first()
        oldest, newest = (dt.datetime.fromtimestamp(e, tz=dt.timezone.utc).date() for e in ends)
        first_day, last_day = first_day or oldest, last_day or newest
    return TableStore(spark, store).publish(growth.referral_tier_history(t, first_day, last_day), "referral_tier_history")


def clean_tables_publish(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Publish clean and quarantined versions of the growing tables; one row of counts per table."""
    return publish_clean_tables(load_tables(spark, path), TableStore(spark, store))


# --- use of circles and apps ------------------------------------------------------

def category_users_any_period(spark: SparkSession, path: str, store: str | None = None,
                              arrived: DataFrame | None = None) -> DataFrame:
    """Exact charges and users per category for every day, week and month, from the table ``category_hours``.

    The table is built from the whole ledger, or brought up to date with newly
    ``arrived`` charges.  ``category_hours.category_use`` answers any other range.
    """
    t, tables = load_tables(spark, path), TableStore(spark, store)
    H.store_category_hours(t, tables, arrived)
    hours = tables.read_history(H.TABLE)
    if hours is None:
        hours = H.category_hours(t.charges, t.charge_categories)
    return H.category_use_by_period(hours)


def charge_entry_sessions(spark: SparkSession, path: str) -> DataFrame:
    return _all_time(U.charge_entry_sessions, spark, path)


def circle_member_days(spark: SparkSession, path: str, as_of: int | None = None) -> DataFrame:
    """Per circle: charges per day of real membership up to ``as_of`` (default: the newest entry)."""
    t = load_tables(spark, path)
    return U.circle_member_days(t, newest_charge(t) if as_of is None else int(as_of))


def referral_downline(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Everyone below every referrer and what they do; stored as ``referral_downline``."""
    return TableStore(spark, store).publish(U.referral_downline(load_tables(spark, path)), "referral_downline")


def duplicate_circles(spark: SparkSession, path: str) -> DataFrame:
    return _all_time(U.duplicate_circles, spark, path)


def channel_conversion_credit(spark: SparkSession, path: str) -> DataFrame:
    """Credit of each sign-up channel for users of the native app, through the referrers above them."""
    return _all_time(credit_channels, spark, path)


def committed_member_cores(spark: SparkSession, path: str, min_shared: int = 2) -> DataFrame:
    """Users who share ``min_shared`` or more circles with others, and how close-knit their group is."""
    return U.committed_member_cores(load_tables(spark, path), min_shared)


def invitation_communities(spark: SparkSession, path: str) -> DataFrame:
    """Communities of users who mostly invite each other."""
    t = load_tables(spark, path)
    links = G.invitation_edges(t.memberships).select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    trees = G.referral_depths(t.memberships).groupBy("user_id").agg(F.min("root_user_id"))
    return communities(links, trees)


def activation_paths(spark: SparkSession, path: str, least_share: float = 0.01) -> DataFrame:
    """Steps that at least ``least_share`` of all charging users take, in this order, before their first charge."""
    return find_activation_paths(load_tables(spark, path), least_share)


def user_erasure(spark: SparkSession, path: str, requests: DataFrame | None = None, store: str | None = None) -> DataFrame:
    """Erase the users of ``requests(user_id)`` from all tables; the new ones are stored as ``erased_<table>``.

    Without requests, users whose id is divisible by 97 stand in for them.
    """
    t = load_tables(spark, path)
    return erase_users(t, t.user_info.filter("user_id % 97 = 0") if requests is None else requests, TableStore(spark, store))
