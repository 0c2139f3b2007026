"""Reports on how the community grows: activation, funnels, invitations, tier changes and growth rates."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.windows import DAY, HOUR, ChosenRuns
from ..operators import attribution as R
from ..operators.ordered import exact_medians, first_not_before
from ..session import materialize
from ..sources.tables import Tables
from . import hourly

cd = F.count_distinct


def activation_survival_curve(t: Tables, start_time: int, as_of: int) -> DataFrame:
    """Per sign-up channel and day since registration: users at risk, activated, and the share still inactive.

    A user is at risk on each whole day that ends by ``as_of``, until the day
    of the first live charge; so users who registered late count only for the
    days that could be watched (the Kaplan-Meier estimate).  Charges shrink to
    the first and last entry of each user and calendar day before the join: on
    the day of registration any later entry means day 0, and on later days the
    first entry decides.
    """
    users = t.user_info.filter(F.col("reg_time").between(start_time, as_of - 1)).groupBy("reg_from", "user_id").agg(
        F.min("reg_time").alias("reg_time"))
    entered = t.charges.filter((F.col("is_delete") == 0) & (F.col("add_time") < as_of)).groupBy(
        "user_id", F.floor(F.col("add_time") / DAY).alias("day")
    ).agg(F.min("add_time").alias("first"), F.max("add_time").alias("last"))
    registered_on = F.floor(F.col("reg_time") / DAY)
    first_after = F.when(F.col("day") > registered_on, F.col("first")).when(
        (F.col("day") == registered_on) & (F.col("last") >= F.col("reg_time")), F.col("reg_time"))
    left = users.join(entered, "user_id", "left").groupBy("reg_from", "user_id", "reg_time").agg(
        F.min(first_after).alias("activated_at"))
    watched = F.floor((F.lit(as_of) - F.col("reg_time")) / DAY)
    active_on = F.floor((F.col("activated_at") - F.col("reg_time")) / DAY)
    ends = left.filter(watched > 0).groupBy(
        "reg_from", F.least(watched - 1, active_on).cast("int").alias("day_number")
    ).agg(F.count(F.lit(1)).alias("gone"), F.count(F.when(active_on < watched, 1)).alias("activated"))
    days = ends.groupBy("reg_from").agg(F.max("day_number").alias("last_day")).select(
        F.col("reg_from").alias("channel"), F.explode(F.sequence(F.lit(0), "last_day")).alias("day"))
    rows = days.join(ends, F.col("channel").eqNullSafe(F.col("reg_from")) & (F.col("day") == F.col("day_number")), "left")
    onwards = Window.partitionBy("channel").orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.partitionBy("channel").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counted = rows.withColumn("at_risk", F.sum(F.coalesce("gone", F.lit(0))).over(onwards)).withColumn(
        "activated", F.coalesce("activated", F.lit(0)))
    return counted.select(
        F.col("channel").alias("reg_from"), F.col("day").alias("day_number"), "at_risk", "activated",
        F.product(1 - F.col("activated") / F.col("at_risk")).over(so_far).alias("inactive_share"),
    )


def member_lifecycle_funnel(t: Tables) -> DataFrame:
    """Per sign-up channel and step (registered, joined, charged, invited): users who reach it and their median wait.

    Each step is the earliest event of its kind that is not before the step
    before it.  A user counts in each of their channels.
    """
    reached = t.user_info.filter(F.col("reg_time").isNotNull()).groupBy("reg_from", "user_id").agg(
        F.min("reg_time").alias("at1"))
    joined = t.memberships.filter(F.col("is_dummy") == 0).select("user_id", F.col("create_time").alias("event"))
    charged = t.charges.filter(F.col("is_delete") == 0).select("user_id", F.col("add_time").alias("event"))
    invited = materialize(R.credited_invites(R.first_memberships(t.memberships)).select(
        F.col("invite_user_id").alias("user_id"), F.col("create_time").alias("event")))
    for step, events in enumerate((joined, charged, invited), 2):
        reached = first_not_before(reached, events, "user_id", after=f"at{step - 1}", found=f"at{step}")
    steps = F.array(*[
        F.struct(F.lit(i).alias("step"), F.col(f"at{i}").isNotNull().alias("reached"),
                 (F.col(f"at{i}") - F.col(f"at{i - 1}") if i > 1 else F.lit(None).cast("long")).alias("wait"))
        for i in range(1, 5)
    ])
    waits = materialize(reached.select("reg_from", F.explode(steps).alias("s")).select("reg_from", "s.*"))
    medians = exact_medians(waits, ["reg_from", "step"], "wait").select(
        F.col("reg_from").alias("channel"), F.col("step").alias("of_step"), F.col("median").alias("median_wait"))
    users = waits.groupBy("reg_from", "step").agg(F.count(F.when(F.col("reached"), 1)).alias("users"))
    return users.join(medians, F.col("reg_from").eqNullSafe(F.col("channel")) & (F.col("step") == F.col("of_step")), "left").select(
        "reg_from", "step", "users", "median_wait")


def invite_abuse_signals(t: Tables) -> DataFrame:
    """Per inviter: invitees, most of them within any hour, and those who are silent or share a device.

    Invitees are real users credited to the inviter by their first membership.
    The busiest hour starts at some invitation; invitations are compared within
    two-hour stretches, so an inviter with very many spreads over tasks.
    """
    invitees = materialize(R.credited_invites(R.first_memberships(t.memberships)).select(
        F.col("invite_user_id").alias("inviter_id"), "user_id", "create_time").distinct())
    hour = F.floor(F.col("create_time") / HOUR)
    stretch = Window.partitionBy("inviter_id", "stretch").orderBy("create_time").rangeBetween(0, HOUR - 1)
    peaks = invitees.withColumn("stretch", F.explode(F.array(hour, hour - 1))).withColumn(
        "together", F.count(F.lit(1)).over(stretch)).groupBy("inviter_id").agg(F.max("together").alias("peak_hour_invitees"))

    active = t.charges.filter(F.col("is_delete") == 0).select("user_id").union(t.app_sessions.select("user_id")).distinct()
    silent = invitees.join(active, "user_id", "left_anti").groupBy("inviter_id").agg(cd("user_id").alias("silent_invitees"))

    devices = t.app_sessions.filter(F.trim("device_id") != "").select("user_id", "device_id").distinct()
    people = invitees.select("inviter_id", "user_id").union(invitees.select("inviter_id", "inviter_id")).distinct()
    used = materialize(people.join(devices, "user_id"))
    shared = used.groupBy("inviter_id", "device_id").count().filter("count > 1").drop("count")
    sharing = used.filter("user_id <> inviter_id").join(materialize(shared), ["inviter_id", "device_id"]).groupBy(
        "inviter_id").agg(cd("user_id").alias("shared_device_invitees"))

    counts = invitees.groupBy("inviter_id").agg(cd("user_id").alias("invitees"))
    joined = reduce(lambda a, b: a.join(b, "inviter_id", "left"), (peaks, silent, sharing), counts)
    return joined.select("inviter_id", "invitees", "peak_hour_invitees", *[
        F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("silent_invitees", "shared_device_invitees")])


#: What the growth board compares: each report's rows, item and measures.
BOARD = {
    "circle_class_report": (hourly.circle_class_rows, "class_id", ("quanzi_num", "quanzhu_num", "quanzi_users")),
    "charge_category_report": (hourly.charge_category_rows, "name", ("charge_num", "charge_users")),
    "channel_conversion_report": (hourly.channel_conversion_rows, "reg_from", ("chanel_users", "sess_users")),
}


def growth_speed_board(t: Tables, as_of: int) -> DataFrame:
    """Measures of the class, category and channel reports at ``as_of``, an hour before and a day before, with growth."""
    moments = {"this_hour": as_of, "hour_before": as_of - HOUR, "day_before": as_of - DAY}
    parts = []
    for report, (rows, item, measures) in BOARD.items():
        values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])
        parts.append(rows(t, ChosenRuns(tuple(moments.values()))).select(
            F.lit(report).alias("report"), F.col(item).cast("string").alias("item"), "run_time", F.explode(values).alias("m")))
    values = reduce(DataFrame.unionByName, parts).groupBy("report", "item", "m.measure").agg(*[
        F.coalesce(F.sum(F.when(F.col("run_time") == run, F.col("m.value"))), F.lit(0)).alias(moment)
        for moment, run in moments.items()])
    growth = [F.try_divide(F.col("this_hour") - F.col(b), F.col(b)).cast("double").alias(name)
              for b, name in (("hour_before", "hour_growth"), ("day_before", "day_growth"))]
    return values.select("*", *growth)


def referral_tier_history(t: Tables, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """When each user was in which referral tier, under which inviter: (user_id, tier, invite_user_id, valid_from, valid_to).

    A user's first membership can change when a row with a lower id arrives
    late, and with it the tier of everyone below.  So first memberships get the
    days on which they held, and each tier the days on which its user's and the
    inviter's conditions held together.  ``valid_to`` is NULL for what still
    holds on ``last_day``.
    """
    day = F.date_from_unix_date(F.floor(F.col("create_time") / DAY).cast("int"))
    until = dt.date(9999, 12, 31)
    arrived = t.memberships.groupBy("user_id", day.alias("day")).agg(
        F.min(F.struct("id", "invite_user_id", "is_dummy")).alias("row"))
    so_far = Window.partitionBy("user_id").orderBy("day")
    held = arrived.withColumn("row", F.min("row").over(so_far)).withColumn(
        "until", F.coalesce(F.date_sub(F.lead("day").over(so_far), 1), F.lit(until)))
    real = materialize(held.filter("row.is_dummy = 0").select(
        "user_id", F.col("row.invite_user_id").alias("invite_user_id"), F.col("day").alias("since"), "until"))
    tiers = [real.filter("user_id = invite_user_id").withColumn("tier", F.lit(1))]
    for tier in (2, 3):
        above = materialize(tiers[-1].select(
            F.col("user_id").alias("above"), F.col("since").alias("above_since"), F.col("until").alias("above_until")))
        tiers.append(
            real.filter("user_id <> invite_user_id").join(above, F.col("invite_user_id") == F.col("above"))
            .withColumns({"since": F.greatest("since", "above_since"), "until": F.least("until", "above_until")})
            .filter("since <= until").select("user_id", "invite_user_id", "since", "until").withColumn("tier", F.lit(tier))
        )
    within = reduce(DataFrame.unionByName, tiers).withColumns({
        "since": F.greatest("since", F.lit(first_day)), "until": F.least("until", F.lit(last_day))}).filter("since <= until")
    in_order = Window.partitionBy("user_id", "tier", "invite_user_id").orderBy("since", "until")
    starts = F.coalesce(F.col("since") > F.date_add(F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), 1), F.lit(True))
    runs = within.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(in_order))
    return runs.groupBy("user_id", "tier", "invite_user_id", "run").agg(
        F.min("since").alias("valid_from"), F.max("until").alias("last")
    ).select("user_id", "tier", "invite_user_id", "valid_from", F.when(F.col("last") < F.lit(last_day), F.col("last")).alias("valid_to"))
