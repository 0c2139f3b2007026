"""Joins and sums over time that stay even when one user or circle holds much of the data.

A key's rows are cut into slices of time.  Each slice is worked out on its own,
and a small table with a row for each key and slice carries over what came
before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.windows import DAY, HOUR
from ..session import materialize
from ..sources.tables import FLAG_HISTORIES


def latest_before(moments: DataFrame, key: str, time: str, values: Sequence[str], width: int = HOUR) -> DataFrame:
    """``moments`` with each of ``values`` replaced by its greatest so far: that of the key's rows up to ``time``.

    If the values are structs that begin with their time, this is an as-of join
    of the rows that lack a value with the latest row that has one.  Rows at the
    same time see each other; those without a time see nothing.
    """
    moments = materialize(moments.withColumn("slice", F.floor(F.col(time) / width)))
    before = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.filter(F.col(key).isNotNull() & F.col("slice").isNotNull()).groupBy(key, "slice").agg(
        *[F.max(v).alias(v) for v in values]).select(key, "slice", *[F.max(v).over(before).alias(f"earlier_{v}") for v in values])
    so_far = Window.partitionBy(key, "slice").orderBy(time)
    others = [c for c in moments.columns if c not in (*values, "slice")]
    return moments.join(carried, [key, "slice"], "left").select(
        *others, *[F.coalesce(F.max(v).over(so_far), F.col(f"earlier_{v}")).alias(v) for v in values])


def flag_spans(rows: DataFrame, history: DataFrame | None, name: str, as_of: int) -> DataFrame:
    """Spans (key, start, end) before ``as_of`` in which the flag of an item of ``rows`` was 0.

    ``history`` is the flag history called ``name``.  An item exists from its
    ``create_time`` on.  Its own flag holds until its first version, a version
    until the next one; of versions that start together the last one holds.
    """
    _, key, versioned, flag = FLAG_HISTORIES[name]
    items = rows.select(F.col(key).alias("item"), "create_time", F.col(flag).alias("flag")).dropDuplicates(["item"])
    states = items.select("item", "create_time", F.lit(None).cast("long").alias("since"), F.lit(None).cast("long").alias("version"), "flag")
    if history is not None:
        versions = history.select(F.col(versioned).alias("item"), F.col("valid_from").alias("since"), F.col("version_id").alias("version"),
                                  F.col(flag).alias("flag")).distinct()
        states = states.unionByName(versions.join(items.select("item", "create_time"), "item"))
    onwards = Window.partitionBy("item").orderBy(F.col("since").asc_nulls_first(), "version")
    start, end = F.greatest("create_time", "since"), F.least(F.coalesce(F.lead("since").over(onwards), F.lit(as_of)), F.lit(as_of))
    return states.select(F.col("item").alias(key), "flag", start.alias("start"), end.alias("end")).filter(
        "flag = 0 AND start < end").drop("flag")


def merged_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Spans (keys, start, end) that cover the same time as the overlapping or touching ``spans`` of each key."""
    before = Window.partitionBy(*keys).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = spans.withColumn("new", F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True)).cast("int"))
    runs = reached.withColumn("run", F.sum("new").over(Window.partitionBy(*keys).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*keys, "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run")


def _edges(spans: DataFrame, key: str, name: str, other: str) -> DataFrame:
    """+1 at the start and -1 at the end of every span."""
    ends = F.array(F.struct(F.col("start").alias("time"), F.lit(1).alias("step")), F.struct(F.col("end").alias("time"), F.lit(-1).alias("step")))
    return spans.select(key, F.explode(ends).alias("edge")).select(
        key, "edge.time", F.col("edge.step").alias(name), F.lit(0).alias(other))


def overlap_seconds(spans: DataFrame, within: DataFrame, key: str, width: int = DAY) -> DataFrame:
    """(key, seconds): the time that the ``spans`` of a key share with the key's spans in ``within``.

    Overlapping ``spans`` count each, those of ``within`` must not overlap.  The
    ends of all spans are swept in order of time, which pairs no spans: between
    two ends the number of open spans counts while one of ``within`` is open.
    """
    ends = _edges(spans, key, "spans", "within").unionByName(_edges(within, key, "within", "spans"))
    steps = materialize(ends.groupBy(key, "time").agg(F.sum("spans").alias("spans"), F.sum("within").alias("within"))
                        .withColumn("slice", F.floor(F.col("time") / width)))
    ordered = Window.partitionBy(key).orderBy("slice")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    slices = steps.groupBy(key, "slice").agg(F.sum("spans").alias("spans"), F.sum("within").alias("within"), F.min("time").alias("first")).select(
        key, "slice", F.lead("first").over(ordered).alias("next"), *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("spans", "within")])
    inside = Window.partitionBy(key, "slice").orderBy("time")

    def now(name: str) -> Column:
        return F.sum(name).over(inside) + F.col(f"{name}_before")

    lasts = F.coalesce(F.lead("time").over(inside), F.col("next"), F.col("time")) - F.col("time")
    return steps.join(slices, [key, "slice"]).select(key, (now("spans") * now("within") * lasts).alias("seconds")).groupBy(key).agg(
        F.sum("seconds").alias("seconds"))
