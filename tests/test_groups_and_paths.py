"""Close-knit cores, invitation communities, activation paths and erasure against plain versions."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import duckdb
import pytest
from conftest import data_dir
from helpers import rows
from pyspark.sql import functions as F

from ledgerpulse.operators.communities import communities, merge_groups, modularity
from ledgerpulse.operators.components import connected_components
from ledgerpulse.operators.graphs import referral_depths
from ledgerpulse.plans import jobs
from ledgerpulse.plans.erasure import TABLES, erase_users
from ledgerpulse.plans.paths import activation_paths, frequent_paths
from ledgerpulse.plans.reference_sql import sql_for
from ledgerpulse.plans.usage import committed_member_cores
from ledgerpulse.sources.sinks import TableStore
from ledgerpulse.sources.tables import load_tables, tables_from_rows

DAY = 86_400


def reachable(start, near, allowed):
    seen, left = {start}, [start]
    while left:
        for other in near[left.pop()] - seen:
            if other in allowed:
                seen.add(other)
                left.append(other)
    return seen


@pytest.mark.parametrize("min_shared", [2, 3])
def test_cores_equal_plain_peeling(spark, min_shared):
    random_ = random.Random(min_shared)
    members = {(u, c) for c in range(45) for u in random_.sample(range(70), random_.choice([1, 2, 3, 5, 9]))} | {(u, 99) for u in range(70)}
    stored = [(i, u, c, u, 0, 10) for i, (u, c) in enumerate(sorted(members))]
    stored += stored[:20] + [(900 + u, u, 98, u, 1, 10) for u in range(9)]  # repeated rows and placeholders change nothing
    circles = defaultdict(set)
    for user, circle in members:
        circles[user].add(circle)
    near = defaultdict(set)
    for a, b in combinations(circles, 2):
        if len(circles[a] & circles[b]) >= min_shared:
            near[a].add(b)
            near[b].add(a)
    core, left = {}, set(near)
    for k in range(1, 99):
        while thin := {u for u in left if len(near[u] & left) < k}:
            core |= dict.fromkeys(thin, k - 1)
            left -= thin
    expected = [(u, len(near[u]), core[u], min(reachable(u, near, {o for o in near if core[o] >= core[u]}))) for u in sorted(near)]
    assert rows(committed_member_cores(tables_from_rows(spark, {"memberships": stored}), min_shared)) == expected


def plain_modularity(links, group):
    total, ends, inside = len(links), defaultdict(int), 0
    for a, b in links:
        inside += group[a] == group[b]
        ends[group[a]] += 1
        ends[group[b]] += 1
    return inside / total - sum((e / (2 * total)) ** 2 for e in ends.values())


def assert_lawful(links, group):
    """Communities are connected, and merging any two does not raise modularity."""
    near, ends, between = defaultdict(set), defaultdict(int), defaultdict(int)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
        ends[group[a]] += 1
        ends[group[b]] += 1
        between[frozenset((group[a], group[b]))] += 1
    members = defaultdict(set)
    for user, name in group.items():
        members[name].add(user)
    for name, users in members.items():
        assert name == min(users) and reachable(name, near, users) == users
    for pair, count in between.items():
        if len(pair) == 2:
            a, b = pair
            assert count / len(links) - ends[a] * ends[b] / (2 * len(links) ** 2) <= 1e-9


def test_planted_communities_are_recovered(spark):
    random_ = random.Random(1)
    links = {(a, b) for a, b in combinations(range(60), 2) if random_.random() < (0.6 if a // 12 == b // 12 else 0.01)}
    links |= {(60, u) for u in range(61, 160)}  # one promoter who invited all of them
    table = spark.createDataFrame(sorted(links), "a long, b long")
    found = communities(table, spark.createDataFrame([], "user_id long, group long"))
    group = {r.user_id: r.community_id for r in found.collect()}
    assert group == {u: u // 12 * 12 if u < 60 else 60 for u in range(160)}
    assert {r.community_size for r in found.collect()} == {12, 100}
    single = spark.createDataFrame([(u, u) for u in group], "user_id long, group long")
    assert modularity(table, single) == pytest.approx(plain_modularity(links, {u: u for u in group}))
    assert modularity(table, merge_groups(table, single)) == pytest.approx(plain_modularity(links, group))


def test_size_estimates_do_not_grow_with_the_rounds(spark):
    """Spark multiplies the sizes of joined tables; over many rounds such a number would fill the driver's memory."""
    links = spark.createDataFrame([(i, i + 1) for i in range(8)], "a long, b long")
    single = spark.range(9).select(F.col("id").alias("user_id"), F.col("id").alias("group"))
    for found in (merge_groups(links, single), connected_components(links)):
        assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() < 200


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_invitation_communities_keep_their_laws(spark, scale):
    folder = data_dir(scale)
    links = duckdb.sql(f"""SELECT DISTINCT least(user_id, invite_user_id), greatest(user_id, invite_user_id)
        FROM '{folder}/memberships.parquet' WHERE is_dummy = 0 AND invite_user_id NOT IN (0, user_id)""").fetchall()
    found = jobs.invitation_communities(spark, folder).collect()
    group = {r.user_id: r.community_id for r in found}
    assert len(group) == len(found) and set(group) == {u for link in links for u in link}
    assert_lawful(links, group)
    roots = {r.user_id: r.root_user_id for r in referral_depths(load_tables(spark, folder).memberships).collect()}
    assert plain_modularity(links, group) >= plain_modularity(links, {u: roots.get(u, f"alone {u}") for u in group}) - 1e-12


def test_frequent_paths_equal_a_plain_search(spark):
    random_ = random.Random(9)
    steps = {(u, random_.choice("abc"), random_.choice([random_.randrange(5 * DAY), DAY, 2 * DAY])) for u in range(25) for _ in range(random_.randint(1, 7))}
    followed = defaultdict(set)

    def walk(user, path, time):
        followed[path].add(user)
        for other, step, at in steps:
            if other == user and 0 < at - time <= DAY:
                walk(user, f"{path}>{step}", at)

    for user, step, time in steps:
        walk(user, step, time)
    table = spark.createDataFrame(sorted(steps), "user_id long, step string, time long")
    assert rows(frequent_paths(table, 3)) == sorted((p, len(u)) for p, u in followed.items() if len(u) >= 3)
    assert frequent_paths(table.limit(0), 3).count() == 0


def test_steps_between_sign_up_and_first_charge(spark, hand):
    tables = tables_from_rows(spark, {
        "user_info": [(1, "web", 100), (1, "ads", 150), (2, "web", 100), (3, "web", None)],
        "charges": [(1, 1, 5, 1, 0, 0, 50, None), (2, 1, 5, 1, 1, 0, 160, None), (3, 1, 5, 1, 0, 0, 400, None), (4, 2, 5, 1, 0, 0, 300, None), (5, 3, 5, 1, 0, 0, 300, None)],
        "memberships": [(1, 1, 5, 1, 0, 100), (2, 2, 5, 1, 0, 200), (3, 3, 5, 1, 1, 250), (4, 1, 6, None, 0, 401)],
        "app_sessions": [(1, 1, "d", 400), (2, 2, None, 300), (3, 2, "", 99)],
    })
    assert rows(activation_paths(tables)) == sorted(
        [(p, 1, 0.5) for p in ("found", "invite", "app", "found>invite", "invite>app", "found>app", "found>invite>app", "join", "mini", "join>mini")])


def test_erasure_equals_its_sql_and_repeats_without_effect(spark, scratch_dir):
    for scale in ("odd",):
        folder, con = data_dir(scale), duckdb.connect()
        for name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
        store = f"{scratch_dir}/{scale}"
        assert rows(jobs.user_erasure(spark, folder, store=store)) == sorted(con.execute(sql_for("user_erasure")).fetchall())
        again = jobs.user_erasure(spark, folder, store=store)
        kept = TableStore(spark, store)
        assert {r.table_name: r.rows_left for r in again.collect()} == {n: kept.read(f"erased_{n}").count() for n in TABLES}


def test_erasing_people_from_erased_tables_changes_nothing(spark, scratch_dir, hand):
    requests = spark.createDataFrame([(1,), (1,), (None,)], "user_id long")
    store = TableStore(spark, scratch_dir)
    first = {r.table_name: r for r in erase_users(hand, requests, store).collect()}
    assert (first["memberships"].rows_deleted, first["memberships"].rows_changed) == (2, 3)
    assert (first["circles"].rows_changed, first["circle_charges"].rows_deleted) == (2, 3)
    left = tables_from_rows(spark, {name: [tuple(r) for r in store.read(f"erased_{name}").collect()] for name in TABLES})
    assert {(r.rows_deleted, r.rows_changed) for r in erase_users(left, requests, TableStore(spark, f"{scratch_dir}/again")).collect()} == {(0, 0)}
