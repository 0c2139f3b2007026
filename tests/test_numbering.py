"""Gap-free row numbers over many partitions, with and without restart groups."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerpulse.functions.numbering import number_rows


def _with_small_partitions(spark, fn):
    """Run ``fn`` with many shuffle partitions and tiny adaptive targets, so partitions are coalesced unevenly."""
    saved = {k: spark.conf.get(k, None) for k in (
        "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )}
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    try:
        return fn()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_ids_follow_the_order_without_gaps(spark):
    def run():
        # A wide payload column makes the numbered rows much larger than the keys alone.
        df = spark.range(0, 20000).select(
            ((F.col("id") * 7919) % 20011).alias("k"),
            F.repeat(F.lit("x"), 50).alias("payload"),
        )
        return number_rows(df, [F.col("k").asc()]).select("id", "k").collect()

    rows = _with_small_partitions(spark, run)
    got = sorted((r["id"], r["k"]) for r in rows)
    assert [i for i, _ in got] == list(range(1, 20001))
    keys = [k for _, k in got]
    assert keys == sorted(keys)


def test_ids_restart_in_every_group(spark):
    def run():
        df = spark.range(0, 12000).select(
            (F.col("id") % 5).alias("g"), (F.col("id") * 31 % 12007).alias("k"),
            F.repeat(F.lit("y"), 40).alias("payload"),
        )
        return number_rows(df, [F.col("k").desc()], group_cols=["g"]).select("g", "id", "k").collect()

    rows = _with_small_partitions(spark, run)
    by_group: dict[int, list[tuple[int, int]]] = {}
    for r in rows:
        by_group.setdefault(r["g"], []).append((r["id"], r["k"]))
    assert sorted(by_group) == [0, 1, 2, 3, 4]
    for g, pairs in by_group.items():
        pairs.sort()
        assert [i for i, _ in pairs] == list(range(1, len(pairs) + 1)), g
        ks = [k for _, k in pairs]
        assert ks == sorted(ks, reverse=True), g


def test_numbered_groups_need_no_second_sort(spark):
    """A writer of one folder per group asks for rows sorted by group: they are."""
    df = spark.range(1000).selectExpr("IF(id % 7 = 0, NULL, id % 5) AS g", "id AS k")
    numbered = number_rows(df, [F.col("k").asc()], group_cols=["g"])
    plan = numbered.sortWithinPartitions("g")._jdf.queryExecution().executedPlan().toString()
    assert plan.splitlines()[1].startswith("+- Project"), plan
    assert numbered.filter("g IS NULL").agg(F.min("id"), F.max("id"), F.count_distinct("id")).first() == (1, 143, 143)
