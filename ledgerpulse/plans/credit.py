"""Credit for native-app users, shared among the sign-up channels on the way to them.

Each user's path runs through the channels of the referrers above them to their
own, and ends in a conversion or a loss.  Together the paths form an absorbing
Markov chain.  A channel's effect is what the chance of a conversion would lose
without it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.trees import downline, referral_forest_edges, tree_depths
from ..session import materialize
from ..sources.tables import Tables

#: Most channels for which the chain is solved: a matrix of 32 MB.
MAX_CHANNELS = 2_000
START, CONVERTED, LOST = "start", "converted", "lost"


def channel_steps(t: Tables) -> DataFrame:
    """(from_kind, from_channel, to_kind, to_channel, paths): how many users' paths take each step.

    No path is written out: the step to a user is on the path of everyone below
    them, so it counts as often as there are registered users there.
    """
    converted = t.app_sessions.filter(F.col("device_id") != "").select("user_id").distinct().withColumn("converted", F.lit(True))
    users = materialize(t.user_info.groupBy("user_id").agg(F.min("reg_from").alias("channel")).join(converted, "user_id", "left"))
    forest = materialize(tree_depths(referral_forest_edges(t.memberships)))
    known = users.select("user_id", F.lit(1).cast("long").alias("known"))
    below = downline(forest, known, ["known"]).select("user_id", F.col("known").alias("below"))
    channels = users.select("user_id", "channel", F.lit(1).alias("registered"))
    steps = forest.join(below, "user_id").join(channels, "user_id", "left").join(
        channels.select(F.col("user_id").alias("parent"), F.col("channel").alias("above")), "parent", "left").select(
        F.when(F.col("depth") == 1, START).otherwise("channel").alias("from_kind"), F.when(F.col("depth") > 1, F.col("above")).alias("from_channel"),
        F.lit("channel").alias("to_kind"), F.col("channel").alias("to_channel"),
        (F.col("below") + F.coalesce("registered", F.lit(0))).alias("paths"))
    alone = users.join(forest, "user_id", "left_anti").select(
        F.lit(START).alias("from_kind"), F.lit(None).cast("string").alias("from_channel"), F.lit("channel").alias("to_kind"),
        F.col("channel").alias("to_channel"), F.lit(1).cast("long").alias("paths"))
    ends = users.select(
        F.lit("channel").alias("from_kind"), F.col("channel").alias("from_channel"),
        F.when(F.col("converted"), CONVERTED).otherwise(LOST).alias("to_kind"), F.lit(None).cast("string").alias("to_channel"),
        F.lit(1).cast("long").alias("paths"))
    return steps.unionByName(alone).unionByName(ends).filter("paths > 0").groupBy(
        "from_kind", "from_channel", "to_kind", "to_channel").agg(F.sum("paths").alias("paths"))


def channel_conversion_credit(t: Tables) -> DataFrame:
    """(reg_from, own_conversions, credit): conversions of a channel's own users, and its share of all conversions.

    Credits add up to all conversions.  The steps between channels are solved as
    one small matrix, so more than ``MAX_CHANNELS`` channels raise an error:
    merge rare ones first.
    """
    steps = materialize(channel_steps(t))
    channels = [r[0] for r in steps.filter("to_kind = 'channel'").select("to_channel").distinct().limit(MAX_CHANNELS + 1).collect()]
    if len(channels) > MAX_CHANNELS:
        raise ValueError(f"more than {MAX_CHANNELS} sign-up channels")
    place = {c: i for i, c in enumerate(channels, 1)}
    moves, own = np.zeros((len(place) + 1,) * 2), np.zeros(len(place) + 1)
    ends = np.zeros(len(place) + 1)
    for row in steps.collect():
        source = 0 if row["from_kind"] == START else place[row["from_channel"]]
        if row["to_kind"] == "channel":
            moves[source, place[row["to_channel"]]] = row["paths"]
        else:
            ends[source] += row["paths"]
            own[source] += row["paths"] * (row["to_kind"] == CONVERTED)
    leaving = np.maximum(moves.sum(axis=1) + ends, 1)
    visits = np.linalg.inv(np.eye(len(leaving)) - moves / leaving[:, None])
    chance = visits @ (own / leaving)
    # Paths that would be lost without a channel: those that ever reach it and convert from there.
    effects = (visits[0] / visits.diagonal() * chance)[1:]
    credit = own.sum() * effects / effects.sum() if own.any() else effects * 0
    rows = [(c, int(own[i]), float(credit[i - 1])) for c, i in place.items()]
    return t.spark.createDataFrame(rows, "reg_from string, own_conversions long, credit double")
