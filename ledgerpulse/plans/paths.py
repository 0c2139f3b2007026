"""The steps that users commonly take between signing up and their first charge."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.windows import DAY
from ..session import materialize
from ..sources.tables import Tables


def frequent_paths(steps: DataFrame, least_users: float) -> DataFrame:
    """(path, users) of all step sequences that ``least_users`` or more users follow, of any length.

    ``steps`` has distinct (user_id, step, time) rows.  A user follows a path by
    steps at rising times, each at most a day after the one before.  Paths grow
    by one step a round, and only from frequent ones.  Whether a step can
    follow depends on the path's first end on the step's own calendar day and
    on its last end on the day before, so these two are all that is kept of a
    user's day, however many steps it has.
    """
    steps = materialize(steps.withColumn("day", F.floor(F.col("time") / DAY)))
    path, found = F.col("step"), []
    taken = steps
    while True:
        ends = materialize(taken.groupBy("user_id", path.alias("path"), "day").agg(F.min("time").alias("first"), F.max("time").alias("last")))
        users = ends.select("path", "user_id").distinct().groupBy("path").agg(F.count(F.lit(1)).alias("users"))
        frequent = materialize(users.filter(F.col("users") >= least_users))
        found.append(frequent)
        if frequent.isEmpty():
            return reduce(DataFrame.unionByName, found)
        open_ends = ends.join(frequent.select("path"), "path", "left_semi")
        same_day = open_ends.select("user_id", "path", "day", F.col("first").alias("after"), F.lit(None).cast("long").alias("since"))
        next_day = open_ends.select("user_id", "path", F.col("day") + 1, F.lit(None).cast("long"), F.col("last"))
        taken = steps.join(materialize(same_day.union(next_day)), ["user_id", "day"]).filter(
            (F.col("time") > F.col("after")) | (F.col("time") - F.col("since") <= DAY))
        path = F.concat_ws(">", "path", "step")


def activation_paths(t: Tables, least_share: float = 0.01) -> DataFrame:
    """Paths from sign-up to the first live charge that at least ``least_share`` of all charging users follow.

    Steps: ``found`` a circle, ``join`` one, ``invite`` somebody, open the
    native ``app`` or the ``mini``-program.
    """
    registered = t.user_info.filter("reg_time IS NOT NULL").groupBy("user_id").agg(F.min("reg_time").alias("start"))
    entries = materialize(t.charges.filter("is_delete = 0").select("user_id", "add_time").distinct())
    users = materialize(entries.join(registered, "user_id").filter("add_time >= start").groupBy("user_id", "start").agg(
        F.min("add_time").alias("end")))
    real = t.memberships.filter("is_dummy = 0")
    own = F.coalesce(F.col("invite_user_id") == F.col("user_id"), F.lit(False))
    native = F.coalesce(F.col("device_id") != "", F.lit(False))
    steps = reduce(DataFrame.union, [
        real.select("user_id", F.when(own, "found").otherwise("join").alias("step"), F.col("create_time").alias("time")),
        real.filter("invite_user_id <> user_id").select("invite_user_id", F.lit("invite"), "create_time"),
        t.app_sessions.select("user_id", F.when(native, "app").otherwise("mini"), "start_time"),
    ])
    within = materialize(steps).join(users, "user_id").filter("time BETWEEN start AND end").select("user_id", "step", "time").distinct()
    total = users.count()
    return frequent_paths(within, least_share * total).select("path", "users", (F.col("users") / F.lit(float(total))).alias("share"))
