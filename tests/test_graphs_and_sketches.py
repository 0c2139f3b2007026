"""Graph jobs against plain-Python brute force, and sketches against exact counts (sf0.01)."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from ledgerpulse.operators import graphs as G
from ledgerpulse.sources.tables import load_tables, tables_from_rows


@pytest.fixture(scope="module")
def mem_rows():
    return pq.read_table(f"{data_dir('sf0.01')}/memberships.parquet").to_pylist()


def _first_rows(rows):
    low = {}
    for r in rows:
        if r["user_id"] not in low or r["id"] < low[r["user_id"]]:
            low[r["user_id"]] = r["id"]
    return {r["user_id"]: r for r in rows if r["id"] == low[r["user_id"]]}


def test_components_match_union_find(spark, mem_rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_circle = defaultdict(list)
    for r in mem_rows:
        if r["is_dummy"] == 0:
            parent.setdefault(r["user_id"], r["user_id"])
            by_circle[r["account_id"]].append(r["user_id"])
    for users in by_circle.values():
        for u in users[1:]:
            a, b = find(users[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    for u in parent:
        comp[find(u)].append(u)
    expected = {u: (min(m), len(m)) for m in comp.values() for u in m}
    t = load_tables(spark, data_dir("sf0.01"))
    got = {r[0]: (r[1], r[2]) for r in G.co_membership_components(t.memberships).collect()}
    assert got == expected


def test_components_on_a_long_chain(spark):
    # Made-up chain of 40 users, each circle shared by two neighbours, plus a loner.
    mem = [(i, i, 1000 + i, i, 0, 0) for i in range(1, 41)] + [(100 + i, i + 1, 1000 + i, i, 0, 0) for i in range(1, 40)]
    mem.append((500, 77, 5000, 77, 0, 0))
    t = tables_from_rows(spark, {"memberships": mem})
    got = {r[0]: (r[1], r[2]) for r in G.co_membership_components(t.memberships).collect()}
    assert got == {**{u: (1, 40) for u in range(1, 41)}, 77: (77, 1)}


def test_depths_match_walk(spark, mem_rows):
    first = _first_rows(mem_rows)
    real = {u: r["invite_user_id"] for u, r in first.items() if r["is_dummy"] == 0}
    expected = {}

    def resolve(u, seen=()):
        if u in expected:
            return expected[u]
        p = real.get(u)
        if p is None or u in seen:
            return None
        if p == u:
            expected[u] = (u, 1)
            return expected[u]
        if p not in real:
            return None
        up = resolve(p, seen + (u,))
        if up is None:
            return None
        expected[u] = (up[0], up[1] + 1)
        return expected[u]

    for u in real:
        resolve(u)
    t = load_tables(spark, data_dir("sf0.01"))
    got = {r[0]: (r[1], r[2]) for r in G.referral_depths(t.memberships).collect()}
    assert got == {u: v for u, v in expected.items() if v is not None}


def test_depth_cycles_and_dead_ends(spark):
    # Made-up forest: 1 root; 2 <- 1; 3 <- 2; 4 <-> 5 loop; 6 invited by 0; 7 by a placeholder-first user 8.
    mem = [(1, 1, 9, 1, 0, 0), (2, 2, 9, 1, 0, 0), (3, 3, 9, 2, 0, 0), (4, 4, 9, 5, 0, 0), (5, 5, 9, 4, 0, 0),
           (6, 6, 9, 0, 0, 0), (7, 7, 9, 8, 0, 0), (8, 8, 9, 8, 1, 0)]
    t = tables_from_rows(spark, {"memberships": mem})
    got = sorted(tuple(r) for r in G.referral_depths(t.memberships).collect())
    assert got == [(1, 1, 1), (2, 1, 2), (3, 1, 3)]


def test_influence_rank_fixed_point(spark, mem_rows):
    edges = {(r["user_id"], r["invite_user_id"]) for r in mem_rows
             if r["is_dummy"] == 0 and r["invite_user_id"] not in (None, 0) and r["invite_user_id"] != r["user_id"]}
    nodes = sorted({u for e in edges for u in e})
    idx = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _ in edges:
        out[idx[s]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = np.full(n, 0.15 / n) + 0.85 * r[out == 0].sum() / n
        for s, d in edges:
            nxt[idx[d]] += 0.85 * r[idx[s]] / out[idx[s]]
        if np.abs(nxt - r).max() < 1e-15:
            break
        r = nxt
    t = load_tables(spark, data_dir("sf0.01"))
    got = {u: v for u, v in G.influence_rank(t.memberships).collect()}
    assert set(got) == set(nodes)
    worst = max(abs(got[u] - r[idx[u]]) / r[idx[u]] for u in nodes)
    assert worst < 0.01
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_referral_tree_summary_counts_each_level(spark):
    # Made up: 1 founded a circle and invited 2 and 3; 2 invited 4; 9 founded one alone; 5 is a placeholder.
    t = tables_from_rows(spark, {"memberships": [
        (1, 1, 10, 1, 0, 0), (2, 2, 10, 1, 0, 0), (3, 3, 10, 1, 0, 0), (4, 4, 10, 2, 0, 0), (5, 9, 11, 9, 0, 0),
        (6, 5, 11, 9, 1, 0), (7, 4, 11, 9, 0, 0),
    ]})
    found = {tuple(r) for r in G.referral_tree_summary(G.referral_depths(t.memberships)).collect()}
    assert found == {(1, 2, 3, 3), (9, 0, 0, 1)}
