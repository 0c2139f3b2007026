"""The five hourly growth reports.

Each report gives every key of its *spine* a row -- also keys with no
activity in the hour, which get zeros -- numbers the rows with a gap-free
``id`` and stamps them with the run's hour, date and epoch second.  All five
accept an :class:`HourlyRuns`; a single run is the usual hourly report, a
series of runs is a backfill computed in one pass, with ``id`` restarting at 1
in every run.

The reports keep the established definitions of the hourly jobs, including
their quirks:

* ``user_activity_report`` joins invite counts on the inviter alone although
  they are grouped by inviter *and invitee channel*, so an inviter whose new
  invitees came through several channels gets one row per channel, and every
  member gets one row per own ``user_info`` row.  The ``reg_from`` shown is
  the member's own.
* ``owner_activity_report`` attaches invite counts to owners with a new live
  circle only; other owners show 0 invites and share one NULL sort key.
* ``charge_category_report`` merges categories that share a name; a NULL name
  stays in the spine with zeros.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbering import number_rows
from ..functions.stamps import stamp_columns, stamp_table
from ..functions.windows import HourlyRuns
from ..operators import activity as A
from ..operators.attribution import first_memberships
from ..sources.tables import Tables

STAMPS = ["run_hour", "run_date", "run_time"]


def _spine(keys: DataFrame, runs: HourlyRuns) -> DataFrame:
    """Every spine key once per run."""
    return keys.select(runs.run_time_column().alias("run_time"), *keys.columns)


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)


def _finish(
    df: DataFrame, runs: HourlyRuns, order: list[Column], columns: list[str], tz: str,
    time_name: str = "run_time",
) -> DataFrame:
    """Number rows per run and append the run stamps."""
    if runs.is_single:
        numbered = number_rows(df.drop("run_time"), order)
        return numbered.select("id", *columns, *stamp_columns(runs.first, tz, time_name))
    numbered = number_rows(df, order, group_cols=["run_time"])
    stamps = F.broadcast(stamp_table(df.sparkSession, runs.run_times, tz))
    return numbered.join(stamps, "run_time", "inner").select(
        "id", *columns, "run_hour", "run_date", F.col("run_time").alias(time_name)
    )


def user_activity_report(t: Tables, runs: HourlyRuns, tz: str = "UTC") -> DataFrame:
    """Per member: circles created and joined, charges and first-touch invitees in the hour.

    Members get their channels before they are repeated for every run, and the
    few active ones get all their counts in one table: the repeated rows are
    then dealt out and sorted once less, and share a task with fewer other rows.
    """
    own_channel = t.user_info.select("user_id", "reg_from")
    spine = _spine(t.memberships.select("user_id").distinct().join(own_channel, "user_id", "left"), runs)
    keys = ["run_time", "user_id"]
    invites = A.first_touch_invites(t, runs, first_memberships(t.memberships)).select(
        "run_time", F.col("invite_user_id").alias("user_id"), "invited_users"
    )
    counts = [A.circles_created_by_member(t, runs), A.circles_joined(t, runs), A.charges_by_member(t, runs)]
    active = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts).groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("created_quanzi", "joined_quanzi", "charge_num")])
    joined = (
        spine.join(active, keys, "left")
        .join(invites, keys, "left")
        .select(
            "run_time", "user_id", "reg_from",
            _zero("created_quanzi"), _zero("joined_quanzi"), _zero("charge_num"), _zero("invited_users"),
        )
    )
    order = [F.col("user_id").asc_nulls_first(), F.col("reg_from").asc_nulls_first(),
             F.col("invited_users").asc()]
    cols = ["user_id", "reg_from", "created_quanzi", "joined_quanzi", "charge_num", "invited_users"]
    return _finish(joined, runs, order, cols, tz)


def owner_activity_report(t: Tables, runs: HourlyRuns, tz: str = "UTC") -> DataFrame:
    """Per circle owner: live circles created in the hour and invites credited to active owners.

    The few active owners get their invites before they meet the spine: most of
    its rows have no active owner, and all of a run's would meet in one task.
    """
    spine = _spine(t.circles.select("create_user_id").distinct(), runs)
    created = A.circles_created_by_owner(t, runs).withColumnRenamed("create_user_id", "active_owner")
    invites = A.owner_invites(t, runs).withColumnRenamed("invite_user_id", "active_owner")
    active = created.join(invites, ["run_time", "active_owner"], "left").withColumnRenamed("run_time", "m_run_time")
    joined = spine.join(
        active,
        (F.col("run_time") == F.col("m_run_time")) & (F.col("create_user_id") == F.col("active_owner")),
        "left",
    ).select(
        "run_time", "active_owner", "create_user_id",
        _zero("created_quanzi"), _zero("invited_users"),
    )
    order = [F.col("active_owner").asc_nulls_first(), F.col("create_user_id").asc_nulls_first()]
    return _finish(joined, runs, order, ["create_user_id", "created_quanzi", "invited_users"], tz)


def circle_class_rows(t: Tables, runs: HourlyRuns) -> DataFrame:
    """Every class once per run, with its new circles, owners and real members."""
    spine = _spine(
        t.circle_classes.select(F.col("id").alias("class_id"), F.col("name").alias("class_name")), runs
    )
    m = A.new_circles_by_class(t, runs).withColumnRenamed("cls_id", "class_id")
    joined = spine.join(m, ["run_time", "class_id"], "left").select(
        "run_time", "class_id", "class_name",
        _zero("quanzi_num"), _zero("quanzhu_num"), _zero("quanzi_users"),
    )
    return joined


def circle_class_report(t: Tables, runs: HourlyRuns, tz: str = "UTC") -> DataFrame:
    """Per circle class: new circles with a real member, their owners and real members."""
    cols = ["class_id", "class_name", "quanzi_num", "quanzhu_num", "quanzi_users"]
    return _finish(circle_class_rows(t, runs), runs, [F.col("class_id").asc_nulls_first()], cols, tz)


def used_category_names(t: Tables) -> DataFrame:
    """Distinct names of categories that some charge has used at any time (NULL included)."""
    used = t.charges.select(F.col("cate_fid").alias("id")).distinct()
    return t.charge_categories.join(used, "id", "left_semi").select("name").distinct()


def charge_category_rows(t: Tables, runs: HourlyRuns) -> DataFrame:
    """Every used category name once per run, with its charges and recording users."""
    spine = _spine(used_category_names(t), runs)
    m = A.charges_by_category(t, runs).select(
        F.col("run_time").alias("m_run_time"), F.col("name").alias("m_name"), "charge_num", "charge_users"
    )
    joined = spine.join(
        m, (F.col("run_time") == F.col("m_run_time")) & (F.col("name") == F.col("m_name")), "left"
    ).select("run_time", "name", _zero("charge_num"), _zero("charge_users"))
    return joined


def charge_category_report(t: Tables, runs: HourlyRuns, tz: str = "UTC") -> DataFrame:
    """Per category name ever used: charges and recording users entered in the hour."""
    joined = charge_category_rows(t, runs)
    return _finish(joined, runs, [F.col("name").asc_nulls_first()], ["name", "charge_num", "charge_users"], tz)


def conversion_channels(t: Tables) -> DataFrame:
    """Non-empty channels of users holding a real membership, at any time."""
    return (
        t.user_info.filter(F.col("reg_from") != "")
        .join(A.real_member_ids(t), "user_id", "left_semi")
        .select("reg_from")
        .distinct()
    )


def channel_conversion_rows(t: Tables, runs: HourlyRuns) -> DataFrame:
    """Every conversion channel once per run, with its new real members and those who ever used the native app."""
    spine = _spine(conversion_channels(t), runs)
    return spine.join(A.cohort_conversion(t, runs), ["run_time", "reg_from"], "left").select(
        "run_time", "reg_from", _zero("chanel_users"), _zero("sess_users")
    )


def channel_conversion_report(t: Tables, runs: HourlyRuns, tz: str = "UTC") -> DataFrame:
    """Per channel: real members registered in the hour and how many ever used the native app."""
    cols = ["reg_from", "chanel_users", "sess_users"]
    return _finish(channel_conversion_rows(t, runs), runs, [F.col("reg_from").asc_nulls_first()], cols, tz)


HOURLY_REPORTS = {
    "user_activity_report": user_activity_report,
    "owner_activity_report": owner_activity_report,
    "circle_class_report": circle_class_report,
    "charge_category_report": charge_category_report,
    "channel_conversion_report": channel_conversion_report,
}
