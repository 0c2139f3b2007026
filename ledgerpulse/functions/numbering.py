"""Gap-free row numbers that do not funnel a table through one task.

``row_number() OVER (ORDER BY ...)`` without ``PARTITION BY`` moves every row
into a single partition.  Report ids must be ``1..n`` in sort order, so here
the table is range-partitioned and sorted by the full key (a distributed
sort), each row takes ``monotonically_increasing_id()`` -- which increases
along the sorted order inside a partition -- and a small table of per-partition
counts turns that into a global, gap-free position.  The counts table has one
row per (partition, group) pair that holds rows, so it is bounded by the
partition count plus the group count, and is broadcast.

The sorted, tagged rows are checkpointed once before the counts are taken.
Counting and numbering must see the *same* partitions: two separate sorts of
the same input may sample different range bounds, and adaptive execution may
coalesce their partitions differently, which would misalign partition ids.
The checkpoint also means the (possibly long) plan that produced the rows runs
once, not once per side.

With ``group_cols`` the numbering restarts at 1 in every group (for example,
one run time of a backfill).  Such rows are usually written to one folder per
group, for which Spark needs them sorted by group, and stored rows lose the
order that Spark knows of.  So they are stored as dealt out, unsorted, and the
one sort when they are read serves both the numbers and the writer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, shared_checkpoint_dir

_PID = "__part"
_POS = "__pos"
#: The bits of ``monotonically_increasing_id()`` that count the rows of a partition.
_ROW_BITS = 2**33 - 1


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    id_col: str = "id",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Prepend ``id_col``: 1..n within each group, following ``order``.

    Ties in ``order`` are numbered in no defined order; add a tie-breaker to
    ``order`` where the ids of tied rows must be reproducible.
    """
    if group_cols:
        return _number_groups(df, order, id_col, group_cols)
    cols = df.columns
    shared_checkpoint_dir(df.sparkSession)
    ranked = (
        df.orderBy(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    stats = ranked.groupBy(_PID).agg(F.min(_POS).alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.select(
        F.col(_PID).alias("__spid"),
        (F.coalesce(F.sum("__n").over(before), F.lit(0)) - F.col("__first")).alias("__shift"),
    )
    return ranked.join(F.broadcast(stats), F.col(_PID) == F.col("__spid"), "inner").select(
        (F.col(_POS) + F.col("__shift") + F.lit(1)).cast("long").alias(id_col),
        *[F.col(c) for c in cols],
    )


def _number_groups(df: DataFrame, order: Sequence[Column], id_col: str, group_cols: Sequence[str]) -> DataFrame:
    """:func:`number_rows` restarting in every group; the rows of a partition come sorted by group."""
    groups = [F.col(g).asc_nulls_first() for g in group_cols]
    dealt = materialize(df.repartitionByRange(*groups, *order).withColumn(_PID, F.spark_partition_id()))
    so_far = (Window.unboundedPreceding, -1)
    in_group = F.sum("__n").over(Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(*so_far))
    in_partition = F.sum("__n").over(Window.partitionBy(_PID).orderBy(*groups).rowsBetween(*so_far))
    shifts = dealt.groupBy(_PID, *group_cols).agg(F.count(F.lit(1)).alias("__n")).select(
        F.col(_PID).alias("__spid"),
        *[F.col(g).alias(f"__g{i}") for i, g in enumerate(group_cols)],
        (F.coalesce(in_group, F.lit(0)) - F.coalesce(in_partition, F.lit(0))).alias("__shift"),
    )
    cond = F.col(_PID) == F.col("__spid")
    for i, g in enumerate(group_cols):
        cond = cond & F.col(g).eqNullSafe(F.col(f"__g{i}"))
    ranked = dealt.sortWithinPartitions(*groups, *order).withColumn(
        _POS, F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS)))
    return ranked.join(F.broadcast(shifts), cond, "inner").select(
        (F.col(_POS) + F.col("__shift") + F.lit(1)).cast("long").alias(id_col), *df.columns)


def running_sum(df: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before this one in ``order``.

    Every partition of one stored, distributed sort sums up its own rows; a table
    with a row for each partition adds what came before.  ``order`` must be
    without ties.
    """
    shared_checkpoint_dir(df.sparkSession)
    ranked = df.orderBy(*order).withColumn(_PID, F.spark_partition_id()).withColumn(
        _POS, F.monotonically_increasing_id()).checkpoint(eager=True)
    so_far = Window.partitionBy(_PID).orderBy(_POS).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("__spid").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranked.groupBy(F.col(_PID).alias("__spid")).agg(F.sum(value).alias("__sum")).select(
        "__spid", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__earlier"))
    summed = ranked.withColumn("__before", F.coalesce(F.sum(value).over(so_far), F.lit(0)))
    return summed.join(F.broadcast(totals), F.col(_PID) == F.col("__spid")).select(
        *df.columns, (F.col("__before") + F.col("__earlier")).alias(name))
