"""Reports on how circles and apps are used: where charges are entered, and how intensively circles are kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.windows import DAY
from ..operators.cores import core_groups, core_numbers, sharing_links
from ..operators.intervals import flag_spans, latest_before, merged_spans, overlap_seconds
from ..operators.similarity import similar_groups
from ..operators.trees import downline, referral_forest_edges, tree_depths
from ..session import materialize
from ..sources.tables import Tables


def charge_entry_sessions(t: Tables) -> DataFrame:
    """For each live charge, its user's latest session, and latest native-app session, up to its entry.

    ``seconds_since`` tells how long before the entry a session began.  Charges
    without a session so far, or without an entry time, have nulls.
    """
    charges = t.charges.filter("is_delete = 0").dropDuplicates(["charge_id"]).select("user_id", F.col("add_time").alias("time"), "charge_id")
    native = F.coalesce(F.col("device_id") != "", F.lit(False))
    began = F.struct("start_time", "session_id", native.alias("native"))
    sessions = t.app_sessions.filter("user_id IS NOT NULL").select(
        "user_id", F.col("start_time").alias("time"), began.alias("latest"), F.when(native, began).alias("latest_native"))
    found = latest_before(charges.unionByName(sessions, allowMissingColumns=True), "user_id", "time", ["latest", "latest_native"])
    return found.filter("charge_id IS NOT NULL").select(
        "charge_id", "user_id", "latest.session_id", F.col("latest.native").alias("native_app"),
        (F.col("time") - F.col("latest.start_time")).alias("seconds_since"),
        F.col("latest_native.session_id").alias("native_session_id"),
        (F.col("time") - F.col("latest_native.start_time")).alias("native_seconds_since"))


def circle_member_days(t: Tables, as_of: int) -> DataFrame:
    """Per circle: days of real membership while the circle was live, live charges, and charges per such day.

    A user with several memberships in a circle counts once at a time.  Flags
    are those of the time, as the flag histories record them.
    """
    live = flag_spans(t.circles, t.circle_history, "circle_history", as_of)
    real = flag_spans(t.memberships, t.membership_history, "membership_history", as_of)
    members = t.memberships.select("id", "account_id", "user_id").dropDuplicates(["id"]).join(real, "id").drop("id")
    seconds = materialize(overlap_seconds(merged_spans(members, ["account_id", "user_id"]), live, "account_id"))
    charged = materialize(t.charges.filter((F.col("is_delete") == 0) & (F.col("add_time") < as_of)).groupBy("account_id").agg(
        F.count_distinct("charge_id").alias("live_charges")))
    days = F.coalesce("seconds", F.lit(0)) / F.lit(float(DAY))
    charges = F.coalesce("live_charges", F.lit(0))
    return t.circles.select("account_id").distinct().join(seconds, "account_id", "left").join(charged, "account_id", "left").select(
        "account_id", days.alias("member_days"), charges.alias("live_charges"),
        F.when(days > 0, charges / days).alias("charges_per_member_day"))


def referral_downline(t: Tables) -> DataFrame:
    """For every referrer: everyone below them at any depth, their live charges and how many use the native app.

    Those below a user are the users with a ``position`` above the user's own and
    up to ``last_position``.
    """
    charges = t.charges.filter("is_delete = 0").groupBy("user_id").agg(F.count_distinct("charge_id").alias("charges"))
    natives = t.app_sessions.filter(F.col("device_id") != "").select("user_id").distinct().withColumn("app_users", F.lit(1).cast("long"))
    own = materialize(charges.join(natives, "user_id", "full").fillna(0))
    found = downline(tree_depths(referral_forest_edges(t.memberships)), own, ["charges", "app_users"])
    return found.select("user_id", "depth", "position", "last_position", F.col("users").alias("downline_users"),
                        F.col("charges").alias("downline_charges"), F.col("app_users").alias("downline_app_users"))


def duplicate_circles(t: Tables, min_percent: int = 80) -> DataFrame:
    """Pairs of live circles with nearly the same real members: ``min_percent`` or more of both are members of each."""
    live = t.circles.filter("is_delete = 0").select("account_id").distinct()
    members = t.memberships.filter("is_dummy = 0").join(live, "account_id", "left_semi").select(
        F.col("account_id").alias("group"), F.col("user_id").alias("member")).distinct()
    return similar_groups(members, min_percent).select(
        F.col("a").alias("account_a"), F.col("b").alias("account_b"), F.col("shared").alias("shared_members"),
        (F.col("shared") / F.col("union")).alias("member_share"))


def committed_member_cores(t: Tables, min_shared: int = 2) -> DataFrame:
    """Per user linked by ``min_shared`` common circles: number of links, depth in the close-knit core, and the core's least user."""
    links = materialize(sharing_links(t.memberships.filter("is_dummy = 0").select("user_id", "account_id").dropna().distinct(), min_shared))
    cores = materialize(core_numbers(links))
    return cores.join(core_groups(links, cores), "user_id").select("user_id", "links", "core_number", "core_id")
