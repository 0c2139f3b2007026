"""All-time profiles and mixes: per circle, per owner, per user, per channel.

These read full history.  Each aggregates its large inputs down to one row per
key before joining them, so joins meet one row per circle, owner or user
rather than one row per ledger entry, and hot keys are absorbed by partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators import activity as A
from ..operators import attribution as R
from ..sources.tables import Tables

cd = F.count_distinct


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)


def circle_activity_summary(t: Tables) -> DataFrame:
    """One row per circle: owner, class, state, real and placeholder members, live charges, last entry."""
    circles = t.circles.select("account_id", "create_user_id", "cate_class_id", "is_delete").distinct()
    members = t.memberships.groupBy("account_id").agg(
        cd(F.when(F.col("is_dummy") == 0, F.col("user_id"))).alias("real_members"),
        cd(F.when(F.col("is_dummy") == 1, F.col("user_id"))).alias("placeholders"),
    )
    charges = (
        t.charges.filter((F.col("is_delete") == 0) & F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(cd("charge_id").alias("live_charges"), cd("user_id").alias("chargers"),
             F.max("add_time").alias("last_add_time"))
    )
    return circles.join(members, "account_id", "left").join(charges, "account_id", "left").select(
        "account_id", "create_user_id", "cate_class_id", "is_delete",
        _zero("real_members"), _zero("placeholders"), _zero("live_charges"), _zero("chargers"),
        "last_add_time",
    )


def owner_all_time_summary(t: Tables) -> DataFrame:
    """Per owner: circles created, live circles, real people invited, live charges in their circles."""
    owned = t.circles.filter(F.col("create_user_id").isNotNull()).select(
        "create_user_id", "account_id", "is_delete"
    )
    circles = owned.groupBy("create_user_id").agg(
        cd("account_id").alias("circles_created"),
        cd(F.when(F.col("is_delete") == 0, F.col("account_id"))).alias("live_circles"),
    )
    invited = (
        t.memberships.filter((F.col("is_dummy") == 0) & (F.col("invite_user_id") != F.col("user_id")))
        .groupBy(F.col("invite_user_id").alias("create_user_id"))
        .agg(cd("user_id").alias("members_invited"))
    )
    per_circle = (
        t.charges.filter((F.col("is_delete") == 0) & F.col("account_id").isNotNull())
        .select("account_id", "charge_id").distinct()
    )
    circle_owner = owned.select("account_id", "create_user_id").distinct()
    charged = (
        per_circle.join(circle_owner, "account_id", "inner")
        .groupBy("create_user_id").agg(cd("charge_id").alias("circle_charges_live"))
    )
    return (
        circles.join(invited, "create_user_id", "left").join(charged, "create_user_id", "left")
        .select("create_user_id", _zero("circles_created"), _zero("live_circles"),
                _zero("members_invited"), _zero("circle_charges_live"))
    )


def user_profile_summary(t: Tables) -> DataFrame:
    """One row per user known to user_info or memberships, over all time."""
    first, tier1, tier2, tier3 = R.referral_tiers(t.memberships)
    users = t.user_info.select("user_id").union(t.memberships.select("user_id")).distinct()
    registered = t.user_info.select("user_id").distinct().withColumn("registered", F.lit(True))
    owned = t.circles.filter(F.col("create_user_id").isNotNull()).groupBy(
        F.col("create_user_id").alias("user_id")).agg(cd("account_id").alias("circles_owned"))
    joined = t.memberships.filter(F.col("is_dummy") == 0).groupBy("user_id").agg(
        cd("account_id").alias("circles_joined"))
    first_row = first.select(
        "user_id", F.col("id").alias("first_membership_id"), F.col("invite_user_id").alias("first_inviter")
    ).distinct()
    charges = t.charges.filter(F.col("is_delete") == 0).groupBy("user_id").agg(
        cd("charge_id").alias("live_charges"))
    native = A.native_app_users(t).filter(F.col("user_id").isNotNull()).withColumn("native_app", F.lit(True))
    tiers = (
        tier1.select("user_id", F.lit(1).alias("referral_tier"))
        .union(tier2.select("user_id", F.lit(2)))
        .union(tier3.select("user_id", F.lit(3)))
        .groupBy("user_id").agg(F.min("referral_tier").cast("int").alias("referral_tier"))
    )
    return (
        users.join(registered, "user_id", "left")
        .join(owned, "user_id", "left")
        .join(joined, "user_id", "left")
        .join(first_row, "user_id", "left")
        .join(charges, "user_id", "left")
        .join(native, "user_id", "left")
        .join(tiers, "user_id", "left")
        .select(
            "user_id",
            F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
            _zero("circles_owned"), _zero("circles_joined"),
            "first_membership_id", "first_inviter", _zero("live_charges"),
            F.coalesce(F.col("native_app"), F.lit(False)).alias("native_app"),
            "referral_tier",
        )
    )


def category_share_by_class(t: Tables) -> DataFrame:
    """Per class and category name: live charges and their share of the class's categorized charges."""
    classes = t.circle_classes.select(F.col("id").alias("class_id"), F.col("name").alias("class_name"))
    cats = t.charge_categories.select(F.col("id").alias("cate_fid"), "name")
    circle_class = t.circles.select("account_id", F.col("cate_class_id").alias("class_id")).distinct()
    pairs = (
        t.charges.filter(F.col("is_delete") == 0)
        .select("charge_id", "account_id", "cate_fid").distinct()
        .join(cats, "cate_fid", "inner")
        .join(circle_class, "account_id", "inner")
        .join(classes, "class_id", "inner")
    )
    per_name = pairs.groupBy("class_id", "class_name", "name").agg(cd("charge_id").alias("charge_num"))
    totals = pairs.groupBy("class_id").agg(cd("charge_id").alias("class_total"))
    return per_name.join(totals, "class_id", "inner").select(
        "class_id", "class_name", "name", F.col("charge_num").cast("long"),
        (F.col("charge_num") / F.col("class_total")).cast("double").alias("share"),
    )


def _credited_real(t: Tables) -> DataFrame:
    return R.credited_invites(R.first_memberships(t.memberships), real_only=True).select(
        "user_id", "invite_user_id"
    )


def _channels(t: Tables, users: DataFrame, user_col: str, out_col: str) -> DataFrame:
    """Each user's stored channels (NULL for users without a user_info row)."""
    ui = t.user_info.select(F.col("user_id").alias(user_col), F.col("reg_from").alias(out_col), F.lit(1).alias("__k"))
    return users.join(ui, user_col, "left").drop("__k")


def channel_invite_matrix(t: Tables) -> DataFrame:
    """First-touch real invitees per (inviter channel, invitee channel), over all time."""
    credited = _credited_real(t).select(F.col("user_id").alias("invitee"), F.col("invite_user_id").alias("inviter"))
    with_invitee = _channels(t, credited, "invitee", "invitee_reg_from")
    both = _channels(t, with_invitee, "inviter", "inviter_reg_from")
    return both.groupBy("inviter_reg_from", "invitee_reg_from").agg(cd("invitee").alias("invitees"))


def invitee_app_conversion_by_inviter(t: Tables) -> DataFrame:
    """Per inviter: first-touch real invitees and those who became native-app users."""
    native = A.native_app_users(t).filter(F.col("user_id").isNotNull()).withColumn("__app", F.col("user_id"))
    per = (
        _credited_real(t).join(native, "user_id", "left")
        .groupBy("invite_user_id")
        .agg(cd("user_id").alias("invitees"), cd("__app").alias("app_invitees"))
    )
    return per.select("invite_user_id", "invitees", "app_invitees",
                      (F.col("app_invitees") / F.col("invitees")).cast("double").alias("app_rate"))


def circle_size_histogram(t: Tables) -> DataFrame:
    """Per class (NULL one value): number of circles having each count of real members."""
    circles = t.circles.select("account_id", "cate_class_id").distinct()
    sizes = t.memberships.filter(F.col("is_dummy") == 0).groupBy("account_id").agg(
        cd("user_id").alias("real_members"))
    return (
        circles.join(sizes, "account_id", "left")
        .select("account_id", "cate_class_id", _zero("real_members"))
        .groupBy("cate_class_id", "real_members").agg(cd("account_id").alias("circles"))
    )


def charge_split_participation(t: Tables) -> DataFrame:
    """Per circle: shared charges, distinct participants and participants who are not real members."""
    parts = t.circle_charges.select("account_id", "charge_id", "user_id")
    real = (
        t.memberships.filter(F.col("is_dummy") == 0).select("account_id", "user_id").distinct()
        .withColumn("__member", F.lit(True))
    )
    outside_users = (
        parts.select("account_id", "user_id").distinct()
        .join(real, ["account_id", "user_id"], "left")
        .filter(F.col("__member").isNull())
        .groupBy("account_id").agg(cd("user_id").alias("outside_participants"))
    )
    return (
        parts.groupBy("account_id").agg(cd("charge_id").alias("split_charges"), cd("user_id").alias("participants"))
        .join(outside_users, "account_id", "left")
        .select("account_id", "split_charges", "participants", _zero("outside_participants"))
    )


def top_inviters(t: Tables, k: int = 100) -> DataFrame:
    """The ``k`` inviters with the most first-touch real invitees (ties by inviter id).

    ``orderBy(...).limit(k)`` is planned as a per-partition top-``k`` merged in
    one task, so only ``k`` rows per partition ever meet; the final rank runs
    over those ``k`` rows.
    """
    counts = _credited_real(t).groupBy("invite_user_id").agg(cd("user_id").alias("invited_users"))
    order = [F.col("invited_users").desc(), F.col("invite_user_id").asc()]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.select("rank", "invite_user_id", "invited_users")


def referral_tier_by_channel(t: Tables) -> DataFrame:
    """Per channel: distinct tier-1, tier-2 and tier-3 referral users."""
    _, tier1, tier2, tier3 = R.referral_tiers(t.memberships)
    tiers = (
        tier1.select("user_id", F.lit(1).alias("tier"))
        .union(tier2.select("user_id", F.lit(2)))
        .union(tier3.select("user_id", F.lit(3)))
        .distinct()
    )
    with_channel = _channels(t, tiers, "user_id", "reg_from")
    return with_channel.groupBy("reg_from").agg(
        *[cd(F.when(F.col("tier") == n, F.col("user_id"))).alias(f"tier{n}_users") for n in (1, 2, 3)]
    )


def creator_referral_tiers(t: Tables) -> DataFrame:
    """Tiers by the creator of the circle each user first joined, as the tier comments describe."""
    first = R.first_memberships(t.memberships).filter(F.col("is_dummy") == 0).select("user_id", "account_id").distinct()
    owners = t.circles.filter(F.col("create_user_id").isNotNull()).select(
        "account_id", F.col("create_user_id").alias("creator_id")).distinct()
    creator = first.join(owners, "account_id", "inner").select("user_id", "creator_id")
    tier1 = creator.filter(F.col("user_id") == F.col("creator_id")).select("user_id", "creator_id")
    others = creator.filter(F.col("user_id") != F.col("creator_id"))
    tier2 = others.join(tier1.select(F.col("user_id").alias("creator_id")), "creator_id", "left_semi")
    tier3 = others.join(tier2.select(F.col("user_id").alias("creator_id")), "creator_id", "left_semi")
    return (
        tier1.select("user_id", F.lit(1).alias("tier"), "creator_id")
        .union(tier2.select("user_id", F.lit(2), "creator_id"))
        .union(tier3.select("user_id", F.lit(3), "creator_id"))
        .groupBy("user_id").agg(F.min("tier").cast("int").alias("tier"), F.min("creator_id").alias("creator_id"))
    )


BOUNDARY_COLUMNS = [
    ("user_info", "reg_time"), ("circles", "create_time"), ("memberships", "create_time"),
    ("charges", "charge_time"), ("charges", "add_time"),
]


def boundary_loss_audit(t: Tables) -> DataFrame:
    """Per windowed time column: non-NULL rows and rows exactly on a whole hour (missed by every run)."""
    out = None
    for table, col in BOUNDARY_COLUMNS:
        c = F.col(col)
        part = getattr(t, table).agg(
            F.count(c).cast("long").alias("total_rows"),
            F.count(F.when(F.pmod(c, F.lit(3600)) == 0, F.lit(1))).cast("long").alias("boundary_rows"),
        ).select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "total_rows", "boundary_rows")
        out = part if out is None else out.unionByName(part)
    return out
