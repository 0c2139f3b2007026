"""Exact order statistics and next-event lookups that keep no group in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.windows import DAY, HOUR
from ..session import materialize


def _same(keys: list[str], prefix: str) -> Column:
    return reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"{prefix}{k}")) for k in keys])


def exact_medians(df: DataFrame, keys: list[str], value: str, width: int = HOUR) -> DataFrame:
    """(keys, median) of the whole numbers in ``value``; nulls do not count, and groups of nulls have no row.

    Values are counted first.  Sums over stretches of ``width`` numbers tell in
    which of them a group's middle lies, and only those are put in order, so a
    task sorts at most ``width`` numbers or one group's stretches.
    """
    counts = materialize(df.filter(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("value")).agg(
        F.count(F.lit(1)).alias("n")).withColumn("stretch", F.floor(F.col("value") / width)))
    group = Window.partitionBy(*keys)
    placed = counts.groupBy(*keys, "stretch").agg(F.sum("n").alias("n")).withColumns({
        "upto": F.sum("n").over(group.orderBy("stretch")), "total": F.sum("n").over(group)})
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = placed.filter((F.col("upto") >= low) & (F.col("upto") - F.col("n") < high)).select(
        *[F.col(k).alias(f"of_{k}") for k in keys], F.col("stretch").alias("of_stretch"),
        (F.col("upto") - F.col("n")).alias("before"), low.alias("low"), high.alias("high"))
    ordered = Window.partitionBy(*keys, "stretch").orderBy("value")
    ranked = counts.join(middle, _same([*keys, "stretch"], "of_")).withColumn("upto", F.col("before") + F.sum("n").over(ordered))
    ends = [F.min(F.when(F.col("upto") >= F.col(end), F.col("value"))) for end in ("low", "high")]
    return ranked.groupBy(*keys).agg(((ends[0] + ends[1]) / 2).alias("median"))


def first_not_before(rows: DataFrame, events: DataFrame, user: str, after: str, found: str) -> DataFrame:
    """``rows`` with ``found``: their user's earliest event at or after the time ``after``, null if there is none.

    ``events`` has the columns ``user`` and ``event`` (epoch seconds); ``rows``
    are distinct.  Events shrink to the first and last of each user and day
    before they meet the rows.  That decides all but rows whose time lies
    between the two on one day; only these look at single events, and only at
    that day's, so a user with very many events is spread over days.
    """
    day = F.floor(F.col("event") / DAY)
    days = events.groupBy(F.col(user).alias("of_user"), day.alias("day")).agg(
        F.min("event").alias("first"), F.max("event").alias("last"))
    within = (F.col("first") < F.col(after)) & (F.col("last") >= F.col(after))
    near = materialize(
        rows.join(days, F.col(user) == F.col("of_user"), "left").groupBy(*rows.columns).agg(
            F.min(F.when(F.col("first") >= F.col(after), F.col("first"))).alias(found),
            F.coalesce(F.max(within), F.lit(False)).alias("within")))
    single = events.select(F.col(user).alias("of_user"), "event", day.alias("day"))
    same_day = near.filter("within").drop(found, "within").join(single, (F.col(user) == F.col("of_user")) & (
        F.floor(F.col(after) / DAY) == F.col("day")) & (F.col("event") >= F.col(after)))
    return near.filter(~F.col("within")).drop("within").unionByName(
        same_day.groupBy(*rows.columns).agg(F.min("event").alias(found)))
