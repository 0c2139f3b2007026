"""Nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under a
leaf.  A query walks the tree best bin first: a priority queue holds the nodes
seen so far, and the one whose centre is most similar is opened next.  What the
first leaves hold tells how near a better vector must be; every other leaf that
reaches so far is then searched too, so no query misses a neighbour.  Small
leaves that lie together form a section.  Queries and sections meet in blocks of
bounded size, so neither a crowded leaf nor a popular one ends in a single task.
"""

from __future__ import annotations

from heapq import heappop, heappush
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

SAMPLE_ROWS = 20_000
BRANCHES, LEAF_ROWS = 8, 100
#: Leaves that a query visits before the others are ruled out or searched.
FIRST_LEAVES = 8
#: Most vectors, and most queries, that one block compares.
BLOCK = 2_048
_FOUND = "query_id long, vec_id long, score double"
#: Scores that differ by less may be rounded apart; they are worked out before they are compared.
_ROUNDING = 1e-9


class Leaf(NamedTuple):
    """Vectors filed under a leaf, the distance from its centre to the farthest of them, and its section."""

    rows: int
    radius: float
    section: int


class KMeansTree:
    """Centres of nested k-means clusters; ``children`` of a leaf are empty."""

    def __init__(self, vectors: np.ndarray, seed: int = 5) -> None:
        """Split unit ``vectors`` until clusters are small or cannot be split."""
        self.centres: list[np.ndarray] = [vectors.mean(axis=0)]
        self.children: list[list[int]] = [[]]
        random, open_nodes = np.random.default_rng(seed), [(0, vectors)]
        while open_nodes:
            node, rows = open_nodes.pop()
            if len(rows) <= LEAF_ROWS:
                continue
            centres, nearest = self._cluster(rows, random)
            if len(centres) < 2:
                continue
            for i, centre in enumerate(centres):
                self.children[node].append(len(self.centres))
                open_nodes.append((len(self.centres), rows[nearest == i]))
                self.centres.append(centre)
                self.children.append([])
        self.matrix = np.stack(self.centres)

    @staticmethod
    def _cluster(rows: np.ndarray, random: np.random.Generator, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
        distinct = np.unique(rows[random.permutation(len(rows))[:50 * BRANCHES]], axis=0)
        centres = distinct[random.permutation(len(distinct))[:BRANCHES]]
        nearest = np.argmax(rows @ centres.T, axis=1)
        for _ in range(rounds):
            centres = np.stack([rows[nearest == i].mean(axis=0) for i in np.unique(nearest)])
            centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
            nearest = np.argmax(rows @ centres.T, axis=1)
        used, nearest = np.unique(nearest, return_inverse=True)
        return centres[used], nearest

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each unit vector is filed under."""
        found, open_nodes = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if not self.children[node]:
                found[rows] = node
            elif len(rows):
                nearest = np.argmax(vectors[rows] @ self.matrix[self.children[node]].T, axis=1)
                open_nodes += [(child, rows[nearest == i]) for i, child in enumerate(self.children[node])]
        return found

    def best_bins(self, vector: np.ndarray, leaves: dict[int, Leaf], visits: int, least_rows: int) -> list[int]:
        """The ``visits`` most promising leaves with rows, or more to reach ``least_rows``."""
        similar = self.matrix @ vector
        queue, found, rows = [(0.0, 0)], [], 0
        while queue and (len(found) < visits or rows < least_rows):
            _, node = heappop(queue)
            for child in self.children[node]:
                heappush(queue, (-similar[child], child))
            if not self.children[node] and node in leaves:
                found.append(node)
                rows += leaves[node].rows
        return found

    def bins_within(self, vector: np.ndarray, leaves: dict[int, Leaf], least: float) -> list[int]:
        """All leaves that may hold a vector with a cosine of ``least`` or more."""
        names = np.fromiter(leaves, np.int64)
        gap = np.linalg.norm(self.matrix[names] - vector, axis=1) - [leaf.radius for leaf in leaves.values()]
        # For unit vectors the cosine is 1 - distance ** 2 / 2.
        return names[1 - np.maximum(gap, 0) ** 2 / 2 >= least - _ROUNDING].tolist()


def _unit(vectors: pd.Series | list) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    return _normal(rows)


def _normal(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite part, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _compare(k: int):
    """Function that finds each query's ``k`` nearest vectors within a block, as far as they reach its ``least`` score."""

    def compare(_: tuple, members: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        if len(members) and len(queries):
            vectors, ids = _unit(members["vector"]), members["vec_id"].to_numpy()
            wanted, names, least = _unit(queries["vector"]), queries["vec_id"].to_numpy(), queries["least"].to_numpy() - _ROUNDING
            rough = wanted @ vectors.T
            rough[names[:, None] == ids] = -np.inf
            for i in np.flatnonzero(rough.max(axis=1) >= least):
                at = np.flatnonzero((rough[i] >= least[i]) & np.isfinite(rough[i]))
                if len(at) > k:
                    at = at[rough[i, at] >= np.partition(rough[i, at], len(at) - k)[len(at) - k] - _ROUNDING]
                # Summed alike for each row, so that equal vectors tie exactly.
                score = (vectors[at] * wanted[i]).sum(axis=1)
                best = np.lexsort((ids[at], -score))[:k]
                found.append((np.full(len(best), names[i]), ids[at][best], score[best]))
        columns = map(np.concatenate, zip(*found, strict=True)) if found else ([], [], [])
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return compare


def _sectioned(filed: DataFrame) -> dict[int, Leaf]:
    """The leaves with rows; neighbouring ones share a section as long as one block holds it."""
    leaves, section, held = {}, 0, 0
    for name, rows, radius in filed.groupBy("leaf").agg(F.count(F.lit(1)), F.max("distance")).orderBy("leaf").collect():
        if held and held + rows > BLOCK:
            section, held = section + 1, 0
        leaves[name], held = Leaf(rows, radius, section), held + rows
    return leaves


def _search(filed: DataFrame, queries: DataFrame, leaves: dict[int, Leaf], bins, k: int) -> DataFrame:
    """The ``k`` best in the sections of the leaves that ``bins(vector, least)`` names: (query_id, rank, vec_id, score)."""

    def route(batches):
        for batch in batches:
            found = zip(_unit(batch["vector"]), batch["least"], strict=True) if len(batch) else []
            yield batch.assign(sections=[sorted({leaves[name].section for name in bins(v, least)}) for v, least in found])

    routed = materialize(queries.mapInPandas(route, "vec_id long, vector array<double>, least double, sections array<long>"))
    routed = routed.withColumn("section", F.explode("sections")).drop("sections")
    held = filed.groupBy("section").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("member_blocks"))
    asked = routed.groupBy("section").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("query_blocks"))
    parts = F.broadcast(materialize(held.join(asked, "section")))  # a row for each leaf of the tree at most

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.join(parts, "section").withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s"))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).drop("member_blocks", "query_blocks")

    key = ["section", "member_block", "query_block"]
    near = dealt(filed, "member_block", "query_block").groupBy(*key).cogroup(
        dealt(routed, "query_block", "member_block").groupBy(*key)).applyInPandas(_compare(k), _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The ``k`` most similar other rows of each query row by cosine: (query_id, rank, vec_id, score).

    ``vectors`` holds ``vec_id`` and ``vector``; ``is_query`` selects the rows
    to search for.  The tree is fitted on at most ``sample_rows`` vectors, taken
    in hash order of their ids; the result is exact whatever the sample.
    Rows without an id or a usable vector, or with another length than most,
    take no part.  Ties go to the smaller ``vec_id``; with fewer other rows all
    are returned.
    """
    rows = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).filter(
        F.col("vec_id").isNotNull() & usable(F.col("vector")))
    length = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    rows = rows.filter(F.size("vector") == F.lit(length))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toPandas()["vector"]
    if sample.empty:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    tree = rows.sparkSession.sparkContext.broadcast(KMeansTree(_unit(sample)))

    def file(batches):
        for batch in batches:
            units = _unit(batch["vector"]) if len(batch) else np.empty((0, length))
            leaf = tree.value.leaves_of(units)
            yield batch.assign(leaf=leaf, distance=np.linalg.norm(units - tree.value.matrix[leaf], axis=1))

    filed = materialize(rows.mapInPandas(file, "vec_id long, vector array<double>, leaf long, distance double"))
    leaves = _sectioned(filed)
    sections = filed.sparkSession.createDataFrame([(name, leaf.section) for name, leaf in leaves.items()], "leaf long, section long")
    filed = filed.join(F.broadcast(sections), "leaf").select("vec_id", "vector", "section")
    queries = rows.filter(is_query)
    first = _search(filed, queries.withColumn("least", F.lit(float("-inf"))), leaves,
                    lambda vector, _: tree.value.best_bins(vector, leaves, FIRST_LEAVES, k + 1), k)
    least = materialize(first.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least")))
    bounded = queries.join(least, "vec_id", "left").select("vec_id", "vector", F.coalesce("least", F.lit(float("-inf"))).alias("least"))
    return _search(filed, bounded, leaves, lambda vector, least: tree.value.bins_within(vector, leaves, least), k)
