"""Stored category hours, sessions behind charges, member days and referral lines, beyond what their SQL states."""

from __future__ import annotations

import random

import pytest
from conftest import data_dir
from helpers import rows
from pyspark.sql import functions as F

from ledgerpulse.operators.intervals import latest_before, merged_spans, overlap_seconds
from ledgerpulse.operators.similarity import similar_groups
from ledgerpulse.operators.trees import downline, tree_depths
from ledgerpulse.plans import category_hours as H
from ledgerpulse.plans.usage import charge_entry_sessions
from ledgerpulse.sources.sinks import TableStore
from ledgerpulse.sources.tables import SCHEMAS, load_tables, tables_from_rows
from ledgerpulse.streaming.alerts import stream_circle_alerts

CATEGORIES = [(1, "food"), (2, "food"), (3, None)]


def charge(id_, user, category, add_time, deleted=0):
    return (id_, user, 1, category, deleted, add_time, add_time, None)


def test_arrived_charges_change_only_their_hours(spark, scratch_dir):
    ledger = [charge(1, 1, 1, 10), charge(2, 1, 2, 20), charge(3, 2, 3, 3700), charge(4, 2, 9, 30), charge(5, 3, 1, None)]
    t = tables_from_rows(spark, {"charges": ledger, "charge_categories": CATEGORIES})
    store = TableStore(spark, scratch_dir)
    H.store_category_hours(t, store)
    before = store.read_history(H.TABLE)
    assert rows(before, ["hour_start", "name", "user_id", "charges"]) == [(0, "food", 1, 2), (3600, None, 2, 1)]
    untouched = {f for f in before.inputFiles() if "hour_start=0" in f}
    arrived = spark.createDataFrame([charge(3, 2, 3, 3700), charge(6, 1, 1, 3800), charge(6, 1, 1, 3800)], t.charges.schema)
    for _ in range(2):  # loading the same charges again changes nothing
        H.store_category_hours(t, store, arrived)
        spark.catalog.refreshByPath(store.path(H.TABLE))
        after = store.read_history(H.TABLE)
        assert rows(after, ["hour_start", "name", "user_id", "charges"]) == [(0, "food", 1, 2), (3600, None, 2, 1), (3600, "food", 1, 1)]
    assert untouched == {f for f in after.inputFiles() if "hour_start=0" in f}
    assert rows(H.category_use(after, 0, 7200)) == [(None, 1, 1), ("food", 3, 1)]
    with pytest.raises(ValueError):
        H.category_use(after, 1, 3600)


def test_writers_of_hours_grow_with_the_ledger(spark, scratch_dir):
    """A ledger too large for one task a core is written by more of them; a low target size stands for a large ledger."""
    t, store = load_tables(spark, data_dir("sf0.001")), TableStore(spark, scratch_dir)
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100b", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "100b",
                "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false", "spark.sql.shuffle.partitions": "64"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        H.store_category_hours(t, store)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    writers = {f.rsplit("/", 1)[1].split("-")[1] for f in store.read_history(H.TABLE).inputFiles()}
    assert len(writers) > spark.sparkContext.defaultParallelism


def test_any_range_of_hours_equals_the_ledger(spark, scratch_dir):
    t, store = load_tables(spark, data_dir("sf0.001")), TableStore(spark, scratch_dir)
    H.store_category_hours(t, store)
    first, end = 1741255200, 1741428000
    inside = t.charges.filter((F.col("add_time") >= first) & (F.col("add_time") < end))
    direct = inside.join(t.charge_categories, F.col("id") == F.col("cate_fid")).groupBy("name").agg(
        F.count_distinct("charge_id"), F.count_distinct("user_id"))
    assert rows(H.category_use(store.read_history(H.TABLE), first, end)) == rows(direct) != []


def test_sessions_are_carried_across_slices(spark):
    random_ = random.Random(2)
    sessions = [(i, random_.choice([1, 2, None]), random_.choice(["d", "", None, " "]), random_.randrange(40_000)) for i in range(60)]
    charges = [charge(i, random_.choice([1, 2, 3]), 1, random_.choice([None, random_.randrange(50_000)])) for i in range(80)]
    found = charge_entry_sessions(tables_from_rows(spark, {"charges": charges, "app_sessions": sessions})).collect()
    assert len(found) == 80
    for r in found:
        entered = charges[r["charge_id"]][6]
        earlier = sorted((s[3], s[0], bool(s[2])) for s in sessions if s[1] == r["user_id"] and entered is not None and s[3] <= entered)
        native = [s for s in earlier if s[2]]
        expected = (earlier[-1][1], earlier[-1][2], entered - earlier[-1][0]) if earlier else (None,) * 3
        assert tuple(r)[2:5] == expected
        assert tuple(r)[5:] == ((native[-1][1], entered - native[-1][0]) if native else (None,) * 2)


def test_a_hot_user_is_spread_over_slices(spark):
    """No task sorts all the rows of a user who has them all."""
    moments = spark.range(20_000).select(F.lit(1).alias("user"), (F.col("id") * 60).alias("time"), F.when(F.col("id") % 50 == 0, F.col("id")).alias("seen"))
    found = latest_before(moments, "user", "time", ["seen"])
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 1 and max(sizes) < 20_000
    assert found.filter(F.col("seen") != F.floor(F.col("time") / 3000) * 50).isEmpty()


def test_overlaps_equal_a_count_of_seconds(spark):
    random_ = random.Random(4)

    def spans(keys, most):
        return [(random_.randrange(keys), *sorted(random_.sample(range(300), 2))) for _ in range(most)]

    schema = "key int, start long, end long"
    many, cover = spans(4, 60), spans(4, 12)
    merged = merged_spans(spark.createDataFrame(cover, schema), ["key"])
    within = {k: {s for key, a, b in cover if key == k for s in range(a, b)} for k in range(4)}
    expected = {k: sum(len(within[k] & set(range(a, b))) for key, a, b in many if key == k) for k in range(4)}
    for width in (7, 86_400):
        found = overlap_seconds(spark.createDataFrame(many, schema), merged, "key", width)
        assert {r["key"]: r["seconds"] for r in found.collect()} == expected


def chain(length: int) -> list[tuple[int, int]]:
    return [(i, max(i - 1, 0)) for i in range(length)]


def test_downline_equals_plain_walks(spark):
    random_ = random.Random(6)
    parents = {i: i if i < 4 else random_.randrange(i) for i in range(120)} | {200: 201, 201: 200, 202: 999, 203: None, 204: 203}
    edges = spark.createDataFrame([(u, p) for u, p in parents.items()], "user_id long, parent long")
    own = spark.createDataFrame([(u, u % 5) for u in list(parents)[::2]], "user_id long, charges long")

    def above(user):
        return [user, *above(parents[user])] if parents[user] != user else [user]

    lines = {u: above(u) for u in range(120)}
    depths = tree_depths(edges)
    assert {r["user_id"]: (r["root_user_id"], r["depth"]) for r in depths.collect()} == {u: (line[-1], len(line)) for u, line in lines.items()}
    found = {r["user_id"]: r for r in downline(depths, own, ["charges"]).collect()}
    assert sorted(r["position"] for r in found.values()) == list(range(1, 121))
    counted = {r["user_id"]: r["charges"] for r in own.collect()}
    for user, r in found.items():
        below = {u for u, line in lines.items() if user in line[1:]}
        assert below == {u for u, o in found.items() if r["position"] < o["position"] <= r["last_position"]}
        assert (r["users"], r["charges"]) == (len(below), sum(counted.get(u, 0) for u in below))


def test_long_chain_takes_few_rounds(spark):
    edges = spark.createDataFrame(chain(3000), "user_id long, parent long")
    before = len(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    depths = tree_depths(edges)
    assert depths.agg(F.max("depth")).first()[0] == 3000
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - before < 150


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_similar_groups_equal_all_pairs(spark, percent):
    """One member is in every group and one alone in many: made up to be hard for the first members to tell apart."""
    random_ = random.Random(8)
    groups = {g: {0, *random_.sample(range(1, 12), random_.randint(0, 9))} for g in range(60)} | {g: {5} for g in range(60, 75)}
    table = spark.createDataFrame([(g, m) for g, ms in groups.items() for m in ms], "group long, member long")
    expected = [(a, b, len(groups[a] & groups[b]), len(groups[a] | groups[b])) for a in groups for b in groups if a < b]
    assert rows(similar_groups(table, percent)) == sorted(e for e in expected if 100 * e[2] >= percent * e[3])


def test_a_late_charge_corrects_alerts(spark, tmp_path):
    """Made-up charges: a burst that a late charge moves forward, and a silence that one ends."""
    def arrive(part, times):
        rows_ = [charge(part * 1000 + i, 1, 1, time) for i, time in enumerate(times)]
        spark.createDataFrame(rows_, SCHEMAS["charges"]).coalesce(1).write.mode("append").parquet(str(tmp_path / f"feed/{part}"))

    def alerts():
        found = stream_circle_alerts(spark, str(tmp_path / "feed/*"), store=str(tmp_path / "store"), file_glob="*.parquet")
        return rows(found, ["kind", "raised_at", "entries"])

    arrive(1, [*range(1000, 1100, 10), 200_000])
    assert alerts() == [("burst", 1090, 10), ("silence", 87_490, 10)] == alerts()
    arrive(2, [995, 50_000])
    assert alerts() == [("burst", 1080, 10), ("silence", 136_400, 1)]
