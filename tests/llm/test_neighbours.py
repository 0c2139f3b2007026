from __future__ import annotations

import numpy as np
from ledgerpulse.llm import neighbours
from ledgerpulse.llm.neighbours import nearest_neighbours
from pyspark.sql import functions as F


def plain(ids, vectors, query, k):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    score = (unit * unit[ids.index(query)]).sum(axis=1)
    order = [i for i in np.lexsort((ids, -score.round(12))) if ids[i] != query]
    return [(ids[i], score[i]) for i in order[:k]]


def test_recall_and_order(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 64)
    random = np.random.default_rng(4)
    vectors = random.normal(size=(1500, 12)) + 3 * random.normal(size=(9, 12))[random.integers(9, size=1500)]
    vectors[200:500] = vectors[200]  # one vector, many times
    ids = list(range(1500))
    table = spark.createDataFrame(list(zip(ids, vectors.tolist(), strict=True)), "vec_id long, vector array<double>")
    found: dict[int, list] = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        assert r.rank == len(found.setdefault(r.query_id, [])) + 1
        found[r.query_id].append((r.vec_id, r.score))
    assert len(found) == 150 and all(len(f) == 5 for f in found.values())
    hits = 0
    for query, near in found.items():
        true = plain(ids, vectors, query, 5)
        hits += len({i for i, _ in near} & {i for i, _ in true})
        assert near == sorted(near, key=lambda x: (-x[1], x[0]))
    assert hits / 750 >= 0.9
    assert [i for i, _ in found[200]] == [201, 202, 203, 204, 205]


def test_rare_vectors_among_many_copies_keep_their_neighbours(spark):
    """What suffices for copies, whose neighbours lie in one leaf, must not decide for the other vectors."""
    random = np.random.default_rng(7)
    vectors = random.normal(size=(3000, 32))
    copied = random.random(3000) < 0.95
    vectors[copied] = vectors[random.integers(30, size=copied.sum())]
    ids = list(range(3000))
    table = spark.createDataFrame(list(zip(ids, vectors.tolist(), strict=True)), "vec_id long, vector array<double>")
    rare = [i for i in ids if not copied[i] and i >= 30]
    found = nearest_neighbours(table, F.col("vec_id") % 5 == 0).orderBy("query_id", "rank").collect()
    for query in (i for i in rare if i % 5 == 0):
        near = [r.score for r in found if r.query_id == query]
        assert np.allclose(near, [score for _, score in plain(ids, vectors, query, 5)], atol=1e-12)


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [1.0, None]),
            (7, [inf, 1.0]), (8, []), (9, [1.0, 1.0, 1.0]), (None, [1.0, 0.0]), (10, [-1e30, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>").selectExpr("*", "1 as leaf", "2 as rank")
    found = [(r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in nearest_neighbours(table, F.col("vec_id") % 5 == 0).collect()]
    assert sorted(found) == [(0, 1, 1, 1.0), (0, 2, 2, 0.0), (0, 3, 10, -1.0), (10, 1, 2, 0.0), (10, 2, 0, -1.0), (10, 3, 1, -1.0)]
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
    assert nearest_neighbours(table, F.lit(False)).count() == 0
