"""Exact category use for any span of hours, answered from stored hours.

The table ``category_hours`` has a slice for each hour of the ledger, with a row
for each user and category name and the number of charges that the user entered.
These rows are exact sets: a longer span is their union, so its users are counted
without reading the ledger again.  (Bitmaps would be larger: Spark's take 4 KB
for each range of 32,768 ids, and an hour has about three users of a category in
one.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.windows import HOUR, epoch_day
from ..session import materialize
from ..sources.sinks import TableStore
from ..sources.tables import Tables

TABLE = "category_hours"


def _hour(time: str) -> Column:
    return F.col(time) - F.pmod(F.col(time), F.lit(HOUR))


def category_hours(charges: DataFrame, categories: DataFrame) -> DataFrame:
    """(hour_start, name, user_id, charges): each user's distinct charges per hour entered and category name."""
    named = charges.join(categories.select(F.col("id").alias("cate_fid"), "name"), "cate_fid")
    return named.filter("add_time IS NOT NULL").select(
        _hour("add_time").alias("hour_start"), "name", "user_id", "charge_id"
    ).distinct().groupBy("hour_start", "name", "user_id").agg(F.count(F.lit(1)).alias("charges"))


def store_category_hours(t: Tables, store: TableStore, arrived: DataFrame | None = None) -> None:
    """Bring the stored hours up to date.

    ``arrived`` holds newly arrived charges.  Only the hours into which they fall
    are worked out anew, from the ledger and these charges together, so late
    charges are added and repeated ones change nothing.  Without it all hours
    are replaced.
    """
    charges = t.charges
    if arrived is not None:
        touched = materialize(arrived.select(_hour("add_time").alias("touched")).distinct())
        charges = charges.unionByName(arrived.select(charges.columns)).join(touched, _hour("add_time") == F.col("touched"), "left_semi")
    # An hour goes to one file where it can; tasks are added as the ledger grows, so that none sorts more than the others.
    hours = category_hours(charges, t.charge_categories).hint("rebalance", "hour_start")
    store.write_slices(hours, TABLE, "hour_start", replace_all=arrived is None)


def category_use(hours: DataFrame, first_hour: int, end_hour: int) -> DataFrame:
    """Per category name: charges and distinct users in the stored hours from ``first_hour`` to before ``end_hour``."""
    if first_hour % HOUR or end_hour % HOUR:
        raise ValueError("first_hour and end_hour must be whole hours")
    inside = (F.col("hour_start") >= first_hour) & (F.col("hour_start") < end_hour)
    return hours.filter(inside).groupBy("name", "user_id").agg(F.sum("charges").alias("charges")).groupBy("name").agg(
        F.sum("charges").alias("charge_num"), F.count(F.lit(1)).alias("charge_users"))


def category_use_by_period(hours: DataFrame) -> DataFrame:
    """Charges and distinct users per category name for every UTC day, week (from Monday) and month.

    Days are summed up once; weeks and months are unions of days.
    """
    days = hours.groupBy(epoch_day(F.col("hour_start")).alias("day"), "name", "user_id").agg(F.sum("charges").alias("charges"))
    periods = F.array(*[
        F.struct(F.lit(period).alias("period"), F.trunc("day", period).alias("period_start") if period != "day" else F.col("day").alias("period_start"))
        for period in ("day", "week", "month")])
    return days.select(F.explode(periods).alias("in"), "name", "user_id", "charges").groupBy("in", "name", "user_id").agg(
        F.sum("charges").alias("charges")
    ).groupBy("in", "name").agg(F.sum("charges").alias("charge_num"), F.count(F.lit(1)).alias("charge_users")).select(
        "in.*", "name", "charge_num", "charge_users")
