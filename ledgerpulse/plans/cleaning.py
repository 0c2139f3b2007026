"""Clean copies of the raw tables, with contradictory and orphaned rows set aside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.sinks import TableStore
from ..sources.tables import SCHEMAS, Tables

#: Each growing table's key; participant rows have none.
KEYS = {"user_info": "user_id", "circles": "account_id", "memberships": "id", "charges": "charge_id",
        "circle_charges": None, "app_sessions": "session_id"}
#: Tables whose rows must belong to a row of another table, and by which column.
BELONGS = {"memberships": ("circles",), "charges": ("circles",), "circle_charges": ("circles", "charges")}
REASONS = {"circles": "unknown circle", "charges": "unknown charge"}


def _listed(keys: DataFrame) -> DataFrame:
    """A list of keys, held so that Spark knows its true size when it plans the join with all rows.

    A short list then goes to the rows; the rows travel to the list only if it is long.
    """
    keys = keys.persist()
    keys.count()
    return keys


def split_rows(t: Tables, name: str) -> DataFrame:
    """Distinct rows of a table with ``copies``, how often each occurs, and ``reasons`` to set it aside; stored.

    A key with differing rows is contradictory, and all of them are named so.
    A row without a circle is no orphan; one without a charge is.
    """
    columns = SCHEMAS[name].fieldNames()
    distinct = rows = materialize(getattr(t, name).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")))
    found: list[Column] = []
    lists: list[DataFrame] = []
    if KEYS[name]:
        key = KEYS[name]
        lists.append(_listed(distinct.groupBy(F.col(key).alias("clashing")).count().filter("count > 1").select("clashing")))
        rows = rows.join(lists[-1], F.col(key) == F.col("clashing"), "left")
        found.append(F.when(F.col("clashing").isNotNull(), "contradictory key"))
    for parent in BELONGS.get(name, ()):
        key, lost = KEYS[parent], f"lost_{parent}"
        known = materialize(getattr(t, parent).select(key).distinct())
        lists.append(_listed(distinct.select(key).distinct().join(known, key, "left_anti").withColumnRenamed(key, lost)))
        rows = rows.join(lists[-1], F.col(key) == F.col(lost), "left")
        orphan = F.col(lost).isNotNull() | (F.col(key).isNull() & F.lit(parent == "charges"))
        found.append(F.when(orphan, REASONS[parent]))
    split = materialize(rows.select(*columns, "copies", F.array_compact(F.array(*found)).alias("reasons")))
    for keys in lists:
        keys.unpersist()
    return split


def clean_tables_publish(t: Tables, store: TableStore) -> DataFrame:
    """Store ``clean_<table>`` and ``quarantine_<table>`` for the six growing tables; return their row counts."""
    counts = []
    for name in KEYS:
        rows = split_rows(t, name)
        clean = F.size("reasons") == 0
        store.publish(rows.filter(clean).drop("copies", "reasons"), f"clean_{name}")
        store.publish(rows.filter(~clean).drop("copies"), f"quarantine_{name}")
        counts.append(rows.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).alias("raw_rows"),
            F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated_rows"),
            F.count(F.when(~clean, 1)).alias("quarantined_rows"), F.count(F.when(clean, 1)).alias("clean_rows"),
        ).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, counts)
