"""Cohort and retention reports: how new members keep using the ledger, whose invitees do, which circles go quiet.

* ``weekly_member_retention`` follows each registration week's new real
  members (per channel) through the next calendar weeks: how many of them
  record a live charge in week 1, 2, ... after the week they registered.
* ``inviter_cohort_quality`` compares each inviter's first-touch invitees with
  what their channels predict: invitees activated within 7 days of
  registration, against the sum of their channels' activation rates.
* ``circle_dormancy`` counts, per circle class, the live circles with real
  members that have gone without a live charge for a number of days.

Weeks start on Monday, UTC.  The member reports cover the whole tables; a
registration is a distinct ``(user, channel, reg_time)`` record of
``user_info``, so a user with two records is followed in each channel, as in
the other channel cohorts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.windows import DAY
from ..operators import activity as A
from ..operators import attribution as R
from ..session import materialize
from ..sources.tables import Tables

cd = F.count_distinct
WEEK = 7 * DAY


def week_index(c: Column) -> Column:
    """Monday-based UTC week number (1970-01-01 was a Thursday, so shift by three days)."""
    return F.floor((F.floor(c / DAY) + 3) / 7).cast("long")


def week_start_date(wk: Column) -> Column:
    """The Monday that starts week ``wk``, as a date."""
    return F.date_from_unix_date((wk * 7 - 3).cast("int"))


def weekly_member_retention(t: Tables, as_of: int, weeks: int = 4) -> DataFrame:
    """Per registration week and channel: new real members, and those active in each of the next ``weeks`` weeks.

    *New real member*: a ``user_info`` record whose user holds a real
    membership (at any time), counted in the week of its ``reg_time``.
    *Active in week k*: a live charge entered (``add_time``) in the k-th
    calendar week after the registration week; NULL for weeks that end after
    ``as_of``, up to which the tables reach.

    The charges side shrinks to distinct ``(user, week)`` pairs before any
    join (partial aggregation absorbs heavy recorders); each member then
    probes the ``weeks`` following weeks by key, so the join is an equi-join
    on ``(user, week)`` with no range condition.
    """
    real = t.memberships.filter(F.col("is_dummy") == 0).select("user_id").distinct()
    cohort = (
        t.user_info.filter(F.col("reg_time").isNotNull())
        .join(real, "user_id", "left_semi")
        .select("user_id", "reg_from", week_index(F.col("reg_time")).alias("wk"))
    )
    active = (
        t.charges.filter((F.col("is_delete") == 0) & F.col("add_time").isNotNull())
        .select("user_id", week_index(F.col("add_time")).alias("awk"))
        .distinct()
        .withColumn("__active", F.lit(True))
    )
    probes = cohort.select(
        "user_id", "reg_from", "wk", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("k")
    ).withColumn("awk", F.col("wk") + F.col("k"))
    marked = probes.join(active, ["user_id", "awk"], "left")
    as_of_week = week_index(F.lit(as_of))
    out = marked.groupBy("wk", "reg_from").agg(
        cd("user_id").alias("new_members"),
        *[F.when(F.col("wk") + i < as_of_week, cd(F.when((F.col("k") == i) & F.col("__active"), F.col("user_id"))))
          .alias(f"week{i}_active") for i in range(1, weeks + 1)],
    )
    return out.select(
        week_start_date(F.col("wk")).alias("reg_week"), "reg_from", "new_members",
        *[f"week{i}_active" for i in range(1, weeks + 1)],
    )


def inviter_cohort_quality(t: Tables, within: int = WEEK) -> DataFrame:
    """Per inviter: first-touch real invitees' registrations, how many activated, and how many their channels predict.

    A registration is *activated* when its user enters a live charge within
    ``within`` seconds of ``reg_time``.  A channel's rate is the share of all
    its registrations (invited or not) that activated.  ``expected_activated``
    sums those rates over the inviter's invitee registrations;
    ``activation_lift`` is activated over expected (NULL when nothing was
    expected).  Invitees without a registration record are not counted.
    """
    regs = t.user_info.filter(F.col("reg_time").isNotNull()).select("user_id", "reg_from", "reg_time").distinct()
    marked = materialize(A.charge_activation(t.charges, regs, within))
    rates = marked.groupBy(F.col("reg_from").alias("rate_from")).agg(
        F.avg(F.when(F.col("activated"), F.lit(1.0)).otherwise(F.lit(0.0))).alias("rate")
    )
    invitees = R.credited_invites(R.first_memberships(t.memberships), real_only=True).select(
        "user_id", "invite_user_id"
    ).distinct()
    rated = (
        invitees.join(marked, "user_id", "inner")
        .join(materialize(rates), F.col("reg_from").eqNullSafe(F.col("rate_from")), "inner")
    )
    out = rated.groupBy("invite_user_id").agg(
        F.count(F.lit(1)).alias("invitee_registrations"),
        F.count(F.when(F.col("activated"), F.lit(1))).alias("activated_registrations"),
        F.sum("rate").alias("expected_activated"),
    )
    return out.select(
        "invite_user_id", "invitee_registrations", "activated_registrations", "expected_activated",
        F.when(F.col("expected_activated") > 0,
               F.col("activated_registrations") / F.col("expected_activated")).alias("activation_lift"),
    )


def circle_dormancy(t: Tables, as_of: int, idle_days: int = 7) -> DataFrame:
    """Per circle class: live circles with a real member at ``as_of``, and those gone quiet.

    A circle counts when it is live, was created before ``as_of`` and has a
    real member added before ``as_of``.  It is *dormant* when its newest live
    charge entered before ``as_of`` (by ``add_time``) is older than
    ``idle_days`` days, or when it has none (``never_charged_circles`` counts
    those apart).  Rows: every known class (zeros when it has no circles) and
    every stored class id without a known class (name NULL; one row for NULL).

    The charges side is one maximum per circle -- a partial aggregate, so the
    busiest circle ships one row per task -- before it meets the circles.
    """
    quiet_before = as_of - idle_days * DAY
    members = (
        t.memberships.filter((F.col("is_dummy") == 0) & (F.col("create_time") < as_of)).select("account_id").distinct()
    )
    live = (
        t.circles.filter((F.col("is_delete") == 0) & (F.col("create_time") < as_of))
        .join(members, "account_id", "left_semi")
        .select("account_id", F.col("cate_class_id").alias("class_id"))
    )
    newest = (
        t.charges.filter((F.col("is_delete") == 0) & (F.col("add_time") < as_of))
        .groupBy("account_id").agg(F.max("add_time").alias("last_add"))
    )
    last = F.col("last_add")
    per_class = live.join(newest, "account_id", "left").groupBy("class_id").agg(
        cd("account_id").alias("live_circles"),
        cd(F.when(last.isNull() | (last < quiet_before), F.col("account_id"))).alias("dormant_circles"),
        cd(F.when(last.isNull(), F.col("account_id"))).alias("never_charged_circles"),
    )
    classes = t.circle_classes.select(F.col("id").alias("known_id"), F.col("name").alias("class_name"))
    counts = ["live_circles", "dormant_circles", "never_charged_circles"]
    return per_class.join(classes, F.col("class_id") == F.col("known_id"), "full").select(
        F.coalesce(F.col("class_id"), F.col("known_id")).alias("class_id"), "class_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
    )
