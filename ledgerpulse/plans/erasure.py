"""Erase people from all tables that hold their data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.sinks import TableStore
from ..sources.tables import Tables

#: Columns that name a user: rows go with their owner, mentions of others are blanked.
OWNERS = {"user_info": "user_id", "memberships": "user_id", "charges": "user_id", "circle_charges": "user_id", "app_sessions": "user_id"}
MENTIONS = {"circles": "create_user_id", "memberships": "invite_user_id"}
#: Rows that go with a deleted row of another table: that table, its key, and the column that holds the key.
BELONGS = {"circle_charges": ("charges", "charge_id", "charge_id"), "charge_history": ("charges", "charge_id", "charge_id"),
           "membership_history": ("memberships", "id", "membership_id")}
TABLES = ("user_info", "circles", "memberships", "charges", "circle_charges", "app_sessions", "membership_history", "charge_history")


def erase_users(t: Tables, requests: DataFrame, store: TableStore) -> DataFrame:
    """Store ``erased_<table>`` for eight tables, without the users of ``requests(user_id)``; return what changed in each.

    Fails if a stored table still names one of them.  Without requests the new
    tables equal the old ones.
    """
    gone = materialize(requests.select(F.col("user_id").alias("gone")).dropna().distinct())
    deleted = {
        parent: materialize(getattr(t, parent).join(gone, F.col("user_id") == F.col("gone"), "left_semi").select(F.col(key).alias("gone_key")).distinct())
        for parent, key in {(parent, key) for parent, key, _ in BELONGS.values()}
    }
    counts, named = [], []
    for name in TABLES:
        old = getattr(t, name)
        rows, changed = old, gone.limit(0)
        if name in OWNERS:
            rows = rows.join(gone, F.col(OWNERS[name]) == F.col("gone"), "left_anti")
        if name in BELONGS:
            parent, _, column = BELONGS[name]
            rows = rows.join(deleted[parent], F.col(column) == F.col("gone_key"), "left_anti")
        if name in MENTIONS:
            mention = MENTIONS[name]
            changed = rows.join(gone, F.col(mention) == F.col("gone"), "left_semi")
            rows = rows.join(gone, F.col(mention) == F.col("gone"), "left").withColumn(mention, F.when(F.col("gone").isNull(), F.col(mention)))
        new = store.publish(rows.select(old.columns), f"erased_{name}")
        for column in sorted({OWNERS.get(name), MENTIONS.get(name)} - {None}):
            named.append(new.join(gone, F.col(column) == F.col("gone"), "left_semi").select(F.lit(f"erased_{name}.{column}").alias("column")))
        counts += [counted.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), "rows")
                   for kind, counted in (("read", old), ("changed", changed), ("left", new))]
    left = reduce(DataFrame.union, named).first()
    if left:
        raise RuntimeError(f"{left[0]} still names an erased user")
    found = reduce(DataFrame.union, counts).groupBy("table_name").agg(*[
        F.sum(F.when(F.col("kind") == kind, F.col("rows"))).alias(f"rows_{kind}") for kind in ("read", "changed", "left")])
    return materialize(found.select("table_name", "rows_read", (F.col("rows_read") - F.col("rows_left")).alias("rows_deleted"), "rows_changed", "rows_left"))
