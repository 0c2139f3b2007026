"""Windowed activity metrics behind the hourly reports.

Each metric takes the raw :class:`~ledgerpulse.sources.tables.Tables` and an
:class:`~ledgerpulse.functions.windows.HourlyRuns` and returns one row per
``(run_time, key)`` with activity.  With a single run this is the metric at
that ``as_of``; with a series of runs every hour of a backfill comes out of
the same scan, since each timestamp belongs to at most one open window.

Conventions shared by all metrics:

* *live* means ``is_delete = 0``, *real* means ``is_dummy = 0``; a NULL flag
  or key fails every test, as in SQL.
* Counts are exact distinct counts.  Spark plans ``count(DISTINCT x)`` per key
  as an aggregate on ``(key, x)`` first, so a hot key (one account writing a
  tenth of all charges) is split across tasks by ``x`` before its counts meet.
* Flags are applied per metric, never at load time: each metric tests only
  the flags its definition names.
* Where one key may hold a large share of the rows to be tested (invitations
  by a promoter), the key side of a semi join stays as stored: Spark can then
  split the hot partition, which it cannot against an aggregate on the key.
  Elsewhere the key side is de-duplicated first, so that a key repeated very
  often on that side travels once per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.windows import HourlyRuns
from ..sources.tables import Tables
from .attribution import first_memberships

cd = F.count_distinct


def _windowed(df: DataFrame, col: str, runs: HourlyRuns) -> DataFrame:
    """Rows of ``df`` whose ``col`` lies in some run's window, tagged with that run."""
    return (
        df.filter(runs.in_range(F.col(col)))
        .withColumn("run_time", runs.run_of(F.col(col)))
        .filter(F.col("run_time").isNotNull())
    )


def live_circle_ids(t: Tables) -> DataFrame:
    return t.circles.filter(F.col("is_delete") == 0).select("account_id").distinct()


def circles_created_by_member(t: Tables, runs: HourlyRuns) -> DataFrame:
    """Per member: live circles founded (own founding membership row) created in the window.

    A founding row has ``invite_user_id = user_id`` and a non-zero inviter;
    ``is_dummy`` and the circle's recorded owner are not tested.
    """
    founders = t.memberships.filter(
        (F.col("invite_user_id") == F.col("user_id")) & (F.col("invite_user_id") != 0)
    ).select("user_id", "account_id")
    new_live = _windowed(
        t.circles.filter(F.col("is_delete") == 0), "create_time", runs
    ).select("account_id", "run_time")
    return (
        founders.join(new_live, "account_id", "inner")
        .groupBy("run_time", "user_id")
        .agg(cd("account_id").alias("created_quanzi"))
    )


def circles_joined(t: Tables, runs: HourlyRuns) -> DataFrame:
    """Per member: live circles entered as a real member in the window (founding included)."""
    joins = _windowed(
        t.memberships.filter(F.col("is_dummy") == 0), "create_time", runs
    ).select("run_time", "user_id", "account_id")
    return (
        joins.join(live_circle_ids(t), "account_id", "left_semi")
        .groupBy("run_time", "user_id")
        .agg(cd("account_id").alias("joined_quanzi"))
    )


def charges_by_member(t: Tables, runs: HourlyRuns) -> DataFrame:
    """Per user holding any membership: live charges whose expense time is in the window.

    Aggregated before the membership test, so the test sees one row per user.
    """
    per_user = (
        _windowed(t.charges.filter(F.col("is_delete") == 0), "charge_time", runs)
        .groupBy("run_time", "user_id")
        .agg(cd("charge_id").alias("charge_num"))
    )
    members = t.memberships.select("user_id").distinct()
    return per_user.join(members, "user_id", "left_semi").select("run_time", "user_id", "charge_num")


def first_touch_invites(t: Tables, runs: HourlyRuns, first_rows: DataFrame | None = None) -> DataFrame:
    """Per (inviter, invitee channel): invitees registered in the window, by first-touch credit.

    Placeholders are credited too; the channel is each of the invitee's
    ``user_info`` rows' ``reg_from`` as stored (NULL and '' are own groups).
    """
    first_rows = first_memberships(t.memberships) if first_rows is None else first_rows
    credited = first_rows.filter(
        F.col("invite_user_id").isNotNull()
        & (F.col("invite_user_id") != 0)
        & (F.col("invite_user_id") != F.col("user_id"))
    ).select("user_id", "invite_user_id")
    new_users = _windowed(t.user_info, "reg_time", runs).select("user_id", "reg_from", "run_time")
    return (
        credited.join(new_users, "user_id", "inner")
        .groupBy("run_time", "invite_user_id", "reg_from")
        .agg(cd("user_id").alias("invited_users"))
    )


def circles_created_by_owner(t: Tables, runs: HourlyRuns) -> DataFrame:
    """Per ``circles.create_user_id`` (NULL one group): live circles created in the window."""
    return (
        _windowed(t.circles.filter(F.col("is_delete") == 0), "create_time", runs)
        .groupBy("run_time", "create_user_id")
        .agg(cd("account_id").alias("created_quanzi"))
    )


def owner_invites(t: Tables, runs: HourlyRuns) -> DataFrame:
    """Per inviter: real members registered in the window after the inviter's first circle.

    Any membership row counts (not only first rows); self-invites and deleted
    circles count.  The credited rows are dealt out anew before they are counted:
    an aggregate that took over the join's partitions would keep Spark from
    splitting the one of a prolific inviter.
    """
    owned = t.circles.select(F.col("create_user_id").alias("owner"), F.col("create_time").alias("owned_since"))
    new_users = _windowed(t.user_info, "reg_time", runs).select("user_id", "reg_time", "run_time")
    real = t.memberships.filter(F.col("is_dummy") == 0).select("user_id", "invite_user_id")
    owns = (F.col("invite_user_id") == F.col("owner")) & (F.col("owned_since") < F.col("reg_time"))
    return (
        new_users.join(real, "user_id", "inner")
        .join(owned, owns, "left_semi")
        .repartition("run_time", "invite_user_id", "user_id")
        .groupBy("run_time", "invite_user_id")
        .agg(cd("user_id").alias("invited_users"))
    )


def new_circles_by_class(t: Tables, runs: HourlyRuns) -> DataFrame:
    """Per known class: new circles with a real member, their owners and real members.

    Deleted circles count; members count whenever they joined.
    """
    classes = t.circle_classes.select(F.col("id").alias("cate_class_id")).distinct()
    new = _windowed(t.circles, "create_time", runs).join(classes, "cate_class_id", "left_semi")
    real = t.memberships.filter(F.col("is_dummy") == 0).select(
        "account_id", F.col("user_id").alias("member_id")
    )
    return (
        new.select("run_time", "cate_class_id", "account_id", "create_user_id")
        .join(real, "account_id", "inner")
        .groupBy("run_time", F.col("cate_class_id").alias("cls_id"))
        .agg(
            cd("account_id").alias("quanzi_num"),
            cd("create_user_id").alias("quanzhu_num"),
            cd("member_id").alias("quanzi_users"),
        )
    )


def charges_by_category(t: Tables, runs: HourlyRuns) -> DataFrame:
    """Per category name as stored: charges and recording users entered in the window.

    Deleted charges count.  Categories sharing a name merge; NULL is one group.
    """
    cats = t.charge_categories.select(F.col("id").alias("cate_fid"), "name")
    return (
        _windowed(t.charges, "add_time", runs)
        .select("run_time", "cate_fid", "charge_id", "user_id")
        .join(cats, "cate_fid", "inner")
        .groupBy("run_time", "name")
        .agg(cd("charge_id").alias("charge_num"), cd("user_id").alias("charge_users"))
    )


def real_member_ids(t: Tables) -> DataFrame:
    return t.memberships.filter(F.col("is_dummy") == 0).select("user_id").distinct()


def new_member_cohort(t: Tables, runs: HourlyRuns) -> DataFrame:
    """Distinct (user, channel) registered in the window through a non-empty channel, holding a real membership."""
    regs = _windowed(
        t.user_info.filter(F.col("reg_from") != ""), "reg_time", runs
    ).select("run_time", "user_id", "reg_from")
    return regs.join(real_member_ids(t), "user_id", "left_semi").distinct()


def native_app_users(t: Tables) -> DataFrame:
    """Distinct users with any session whose device id is neither NULL nor ''."""
    return t.app_sessions.filter(F.col("device_id") != "").select("user_id").distinct()


def cohort_conversion(t: Tables, runs: HourlyRuns) -> DataFrame:
    """Per channel: the window's new real members and how many ever used the native app."""
    cohort = new_member_cohort(t, runs)
    app = native_app_users(t).filter(F.col("user_id").isNotNull()).withColumn("__app", F.col("user_id"))
    return (
        cohort.join(app, "user_id", "left")
        .groupBy("run_time", "reg_from")
        .agg(cd("user_id").alias("chanel_users"), cd("__app").alias("sess_users"))
    )


def owner_charged_circles(t: Tables) -> DataFrame:
    """Per owner (NULL one value): circles with at least one shared-charge participant row, all time."""
    charged = t.circle_charges.select("account_id").distinct()
    return (
        t.circles.select("create_user_id", "account_id")
        .join(charged, "account_id", "left_semi")
        .groupBy("create_user_id")
        .agg(cd("account_id").alias("charged_quanzi_num"))
    )


def charge_activation(charges: DataFrame, regs: DataFrame, within: int = 7 * 86400) -> DataFrame:
    """``regs`` (with ``user_id`` and ``reg_time``) plus ``activated``: a live charge entered in ``[reg_time, reg_time + within)``.

    The charges side is first reduced to the earliest and latest entry per
    (user, UTC day) -- a partial aggregate, so a user with a huge ledger ships
    one row per day.  A registration at ``r`` is activated when one of the few
    days that ``[r, r + within)`` touches has an entry inside it: ``latest >= r``
    and ``earliest < r + within`` on that day decide this exactly, because the
    interval covers each touched day to its end or from its start.  A NULL
    ``reg_time`` is never activated.  ``within`` must be a day or more.
    """
    if within < 86400:
        raise ValueError("within must be a day or more")
    day = 86400
    daily = (
        charges.filter((F.col("is_delete") == 0) & F.col("add_time").isNotNull())
        .groupBy("user_id", F.floor(F.col("add_time") / day).cast("long").alias("cday"))
        .agg(F.min("add_time").alias("first_add"), F.max("add_time").alias("last_add"))
    )
    touched = regs.select("user_id", "reg_time").distinct().select(
        "user_id", "reg_time",
        F.explode(F.sequence(
            F.floor(F.col("reg_time") / day).cast("long"),
            F.floor((F.col("reg_time") + within - 1) / day).cast("long"),
        )).alias("cday"),
    )
    hits = (
        touched.join(daily, ["user_id", "cday"], "inner")
        .filter((F.col("last_add") >= F.col("reg_time")) & (F.col("first_add") < F.col("reg_time") + within))
        .select("user_id", "reg_time")
        .distinct()
        .withColumn("__hit", F.lit(True))
    )
    return regs.join(hits, ["user_id", "reg_time"], "left").withColumn(
        "activated", F.coalesce(F.col("__hit"), F.lit(False))
    ).drop("__hit")
