"""Calendar reports: per UTC day or per clock hour over a requested range.

Unlike the hourly run reports, these use half-open periods
(``start <= t < start + period``), so no timestamp is lost on a boundary.
Each report labels rows with their period in one pass over the range, so a
week of days costs one scan per input, not seven.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.windows import DAY, Periods, epoch_day
from ..operators import activity as A
from ..operators.attribution import first_memberships
from ..sources.tables import Tables
from . import hourly

cd = F.count_distinct
WEEK = 7 * DAY


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)


def _labelled(df: DataFrame, col: str, periods: Periods, name: str = "period") -> DataFrame:
    return df.filter(periods.in_range(F.col(col))).withColumn(name, periods.start_of(F.col(col)))


def _flagged(cond: Column) -> Column:
    """Rows meeting ``cond`` (a conditional count; NULL conditions do not count)."""
    return F.count(F.when(cond, F.lit(1)))


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", epoch_day(F.col("run_time"))).drop("run_time")


def daily_charge_category_report(t: Tables, days: Periods) -> DataFrame:
    """Per day and category name ever used: charges and recording users entered that day."""
    rows = hourly.charge_category_rows(t, days)
    return _with_day(rows).select("day", "name", "charge_num", "charge_users")


def daily_circle_class_report(t: Tables, days: Periods) -> DataFrame:
    """Per day and class: new circles with a real member, their owners and real members."""
    rows = hourly.circle_class_rows(t, days)
    return _with_day(rows).select(
        "day", "class_id", "class_name", "quanzi_num", "quanzhu_num", "quanzi_users"
    )


def daily_channel_cohort_conversion(t: Tables, days: Periods) -> DataFrame:
    """Per registration day and channel: new real members and the share that ever used the app."""
    rows = A.cohort_conversion(t, days)
    return _with_day(rows).select(
        "day", "reg_from", "chanel_users", "sess_users",
        (F.col("sess_users") / F.col("chanel_users")).cast("double").alias("conversion_rate"),
    )


def daily_native_app_users(t: Tables, days: Periods) -> DataFrame:
    """Per day: native-app users, users of any session type and native sessions."""
    s = _labelled(t.app_sessions, "start_time", days, "run_time")
    native = F.col("device_id") != ""
    per_day = s.groupBy("run_time").agg(
        cd(F.when(native, F.col("user_id"))).alias("native_users"),
        cd("user_id").alias("session_users"),
        cd(F.when(native, F.col("session_id"))).alias("native_sessions"),
    )
    spine = t.spark.range(1).select(days.starts_column().alias("run_time"))
    out = spine.join(per_day, "run_time", "left").select(
        "run_time", _zero("native_users"), _zero("session_users"), _zero("native_sessions")
    )
    return _with_day(out).select("day", "native_users", "session_users", "native_sessions")


def hourly_activity_series(t: Tables, hours: Periods) -> DataFrame:
    """Per clock hour: new users, circles, real memberships, charges entered and native-app users."""
    parts = [
        _labelled(t.user_info, "reg_time", hours, "hour_start")
        .groupBy("hour_start").agg(cd("user_id").alias("new_users")),
        _labelled(t.circles, "create_time", hours, "hour_start")
        .groupBy("hour_start").agg(cd("account_id").alias("new_circles")),
        _labelled(t.memberships.filter(F.col("is_dummy") == 0), "create_time", hours, "hour_start")
        .groupBy("hour_start").agg(cd("id").alias("new_memberships")),
        _labelled(t.charges, "add_time", hours, "hour_start")
        .groupBy("hour_start").agg(cd("charge_id").alias("charges_added")),
        _labelled(t.app_sessions.filter(F.col("device_id") != ""), "start_time", hours, "hour_start")
        .groupBy("hour_start").agg(cd("user_id").alias("native_users")),
    ]
    out = t.spark.range(1).select(hours.starts_column().alias("hour_start"))
    for p in parts:
        out = out.join(p, "hour_start", "left")
    return out.select(
        "hour_start", *[_zero(c) for c in
                        ["new_users", "new_circles", "new_memberships", "charges_added", "native_users"]]
    )


def registration_cohort_charge_activation(t: Tables, days: Periods) -> DataFrame:
    """Per registration day and channel: registered users, and those with a live charge within 7 days.

    Only charges entered from the first day to a week after the last can
    activate anyone, so the charges scan is limited to that range.
    """
    regs = _labelled(t.user_info, "reg_time", days, "run_time").select("run_time", "user_id", "reg_from", "reg_time")
    lo, hi = days.start, days.end + WEEK
    charges = t.charges.filter((F.col("add_time") >= lo) & (F.col("add_time") < hi))
    marked = A.charge_activation(charges, regs, WEEK)
    out = marked.groupBy("run_time", "reg_from").agg(
        cd("user_id").alias("registered"),
        cd(F.when(F.col("activated"), F.col("user_id"))).alias("activated"),
    )
    return _with_day(out).select("day", "reg_from", "registered", "activated")


def late_charge_entry_by_day(t: Tables, days: Periods) -> DataFrame:
    """Per entry day: charges entered, back-dated by over a day, future-dated, or without expense time.

    Copies of a charge are identical, so the entries are de-duplicated once
    and then counted with plain conditional sums.
    """
    entries = (
        _labelled(t.charges, "add_time", days, "run_time")
        .select("run_time", "charge_id", "charge_time", "add_time")
        .distinct()
    )
    per_day = entries.groupBy("run_time").agg(
        F.count(F.lit(1)).alias("charges_added"),
        _flagged(F.col("charge_time") < F.col("add_time") - DAY).alias("backdated"),
        _flagged(F.col("charge_time") > F.col("add_time")).alias("future_dated"),
        _flagged(F.col("charge_time").isNull()).alias("missing_charge_time"),
    )
    spine = t.spark.range(1).select(days.starts_column().alias("run_time"))
    out = spine.join(per_day, "run_time", "left").select(
        "run_time", *[_zero(c) for c in ["charges_added", "backdated", "future_dated", "missing_charge_time"]]
    )
    return _with_day(out).select("day", "charges_added", "backdated", "future_dated", "missing_charge_time")


def daily_user_activity(t: Tables, days: Periods) -> DataFrame:
    """Per (day, user) with any activity: circles founded and joined, live charges, first-touch invitees."""
    keys = ["run_time", "user_id"]
    created = A.circles_created_by_member(t, days)
    joined = A.circles_joined(t, days)
    charged = (
        _labelled(t.charges.filter(F.col("is_delete") == 0), "charge_time", days, "run_time")
        .groupBy("run_time", "user_id").agg(cd("charge_id").alias("charge_num"))
    )
    credited = first_memberships(t.memberships).filter(
        F.col("invite_user_id").isNotNull() & (F.col("invite_user_id") != 0)
        & (F.col("invite_user_id") != F.col("user_id"))
    ).select("user_id", "invite_user_id")
    regs = _labelled(t.user_info, "reg_time", days, "run_time").select("user_id", "run_time")
    invited = (
        credited.join(regs, "user_id", "inner")
        .groupBy("run_time", F.col("invite_user_id").alias("inviter"))
        .agg(cd("user_id").alias("invited_users"))
        .withColumnRenamed("inviter", "user_id")
    )
    out = (
        created.join(joined, keys, "full").join(charged, keys, "full").join(invited, keys, "full")
        .select("run_time", "user_id", *[_zero(c) for c in
                                         ["created_quanzi", "joined_quanzi", "charge_num", "invited_users"]])
    )
    return _with_day(out).select(
        "day", "user_id", "created_quanzi", "joined_quanzi", "charge_num", "invited_users"
    )


def daily_owner_activity(t: Tables, days: Periods) -> DataFrame:
    """Per (day, owner): live circles created, and real members registered that day the owner invited.

    Invites count whether or not the owner created a circle that day.
    """
    created = A.circles_created_by_owner(t, days).filter(F.col("create_user_id").isNotNull()).select(
        "run_time", F.col("create_user_id").alias("owner_id"), "created_quanzi"
    )
    invited = A.owner_invites(t, days).select(
        "run_time", F.col("invite_user_id").alias("owner_id"), "invited_users"
    )
    out = created.join(invited, ["run_time", "owner_id"], "full").select(
        "run_time", "owner_id", _zero("created_quanzi"), _zero("invited_users")
    )
    return _with_day(out).select("day", "owner_id", "created_quanzi", "invited_users")


def class_daily_charge_average(t: Tables, days: Periods) -> DataFrame:
    """Per class and day: active circles, their live charges, charges per circle and mean real members.

    A circle is active on a day when it has a live charge entered that day;
    its real members are those who joined before the day ended.
    """
    classes = t.circle_classes.select(F.col("id").alias("class_id"))
    circle_class = (
        t.circles.select("account_id", F.col("cate_class_id").alias("class_id"))
        .join(classes, "class_id", "left_semi").distinct()
    )
    charged = (
        _labelled(t.charges.filter(F.col("is_delete") == 0), "add_time", days, "run_time")
        .select("run_time", "account_id", "charge_id")
        .join(circle_class, "account_id", "inner")
    )
    per_class = charged.groupBy("run_time", "class_id").agg(
        cd("account_id").alias("active_circles"), cd("charge_id").alias("charge_num")
    )
    active = charged.select("run_time", "class_id", "account_id").distinct()
    real = t.memberships.filter(F.col("is_dummy") == 0).select("account_id", "user_id", "create_time")
    members = (
        active.join(real, "account_id", "left")
        .withColumn("__m", F.when(F.col("create_time") < F.col("run_time") + days.step, F.col("user_id")))
        .groupBy("run_time", "class_id", "account_id").agg(cd("__m").alias("real_members"))
        .groupBy("run_time", "class_id").agg(F.avg("real_members").alias("avg_real_members"))
    )
    spine = t.circle_classes.select(days.starts_column().alias("run_time"), F.col("id").alias("class_id"))
    out = (
        spine.join(per_class, ["run_time", "class_id"], "left")
        .join(members, ["run_time", "class_id"], "left")
        .select(
            "run_time", "class_id", _zero("active_circles"), _zero("charge_num"),
            F.when(F.col("active_circles") > 0, F.col("charge_num") / F.col("active_circles"))
            .cast("double").alias("avg_charges_per_circle"),
            F.col("avg_real_members").cast("double"),
        )
    )
    return _with_day(out).select(
        "day", "class_id", "active_circles", "charge_num", "avg_charges_per_circle", "avg_real_members"
    )


def mini_program_app_reflow(t: Tables, channels: Sequence[str], hours: Periods) -> DataFrame:
    """Per sign-up hour: real members from mini-program channels, and those who later opened the app.

    Sessions are reduced to each user's latest native start first, since
    "some native session at or after the registration" holds exactly when the
    latest one is.
    """
    regs = (
        _labelled(t.user_info.filter(F.col("reg_from").isin(list(channels))), "reg_time", hours, "hour_start")
        .join(A.real_member_ids(t), "user_id", "left_semi")
        .select("hour_start", "user_id", "reg_time")
    )
    latest = (
        t.app_sessions.filter(F.col("device_id") != "")
        .groupBy("user_id").agg(F.max("start_time").alias("last_native"))
    )
    per_hour = (
        regs.join(latest, "user_id", "left")
        .groupBy("hour_start")
        .agg(
            cd("user_id").alias("registered"),
            cd(F.when(F.col("last_native") >= F.col("reg_time"), F.col("user_id"))).alias("reflowed"),
        )
    )
    spine = t.spark.range(1).select(hours.starts_column().alias("hour_start"))
    return spine.join(per_hour, "hour_start", "left").select(
        "hour_start", _zero("registered"), _zero("reflowed")
    )
