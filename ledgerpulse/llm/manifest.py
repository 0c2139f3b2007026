"""Merkle manifest of a dataset: one digest vouches for every row.

Rows are leaves of a tree for each group (such as a source), and the roots of
these trees are leaves of one more.  Every inner node is stored under its digest
with the digests of its children, so equal parts are stored once.  A proof is
read off that store from the top: the request for a leaf descends by the digits
of its rank, collects the children that it passes by, and reverses the list.
Requests for leaves below the same node travel as one.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbering import number_rows
from ..session import materialize

#: Children of a node.
WIDTH = 16


class Manifest(NamedTuple):
    """A stored manifest.

    ``leaves`` has each input ``row`` (a struct), its ``leaf`` digest, its
    ``tree`` and its ``rank`` there.  ``records`` maps the ``digest`` of each
    inner node to its ``children``.  ``tops`` has the digest of each tree and
    its height; tree 0 holds the others.
    """

    leaves: DataFrame
    records: DataFrame
    tops: DataFrame


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value in UTF-8 after its length in bytes and a colon; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _grow(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Records of all levels, and (tree, height, digest) of each tree, for ``leaves(tree, rank, last, digest)``.

    ``last`` is the greatest rank of the tree.  A tree is done when one node is left.
    """
    level, height, records, tops = leaves, 0, [], []
    while True:
        tops.append(level.filter("last = 0").select("tree", F.lit(height).alias("height"), "digest"))
        level = level.filter("last > 0")
        if level.isEmpty():
            return records, reduce(DataFrame.unionByName, tops)
        height += 1
        runs = level.groupBy("tree", F.expr(f"rank div {WIDTH}").alias("rank")).agg(
            F.sort_array(F.collect_list(F.struct("rank", "digest"))).digest.alias("children"),
            F.expr(f"first(last) div {WIDTH}").alias("last"))
        level = materialize(runs.withColumn("digest", F.sha2(F.array_join("children", ""), 256)))
        records.append(level.select("digest", "children"))


def build_manifest(rows: DataFrame, leaf: Column, group: str, order: str) -> Manifest:
    """Manifest of all ``rows``: a tree for each ``group``, its leaves ascending by ``order``.

    ``leaf`` is the digest of a row.  All columns of ``rows`` are stored with the
    leaves, so leave out long texts once they are digested.  Nulls come first; rows that tie in
    ``order`` are ordered by their digest.  Groups ascend as their UTF-8 bytes.
    A table without rows has no tops.
    """
    placed = number_rows(
        rows.select(F.struct("*").alias("row"), F.col(group).alias("group"), F.col(order).alias("order"), leaf.alias("leaf")),
        [F.col("group").asc_nulls_first(), F.col("order").asc_nulls_first(), F.col("leaf")], "place")
    # A tree is named by the place of its first leaf, so trees ascend as their groups do.
    groups = materialize(placed.groupBy("group").agg(F.min("place").alias("tree"), (F.count(F.lit(1)) - 1).alias("last")))
    leaves = materialize(placed.join(groups.withColumnRenamed("group", "named"), F.col("group").eqNullSafe(F.col("named"))).select(
        "row", "leaf", "tree", (F.col("place") - F.col("tree")).alias("rank"), "last"))
    records, tops = _grow(leaves.select("tree", "rank", "last", F.col("leaf").alias("digest")))
    tops = materialize(tops)
    trees = tops.count()
    above, root = _grow(materialize(number_rows(tops.select("tree", "digest"), [F.col("tree")], "place").select(
        F.lit(0).cast("long").alias("tree"), (F.col("place") - 1).alias("rank"), F.lit(trees - 1).alias("last"), "digest")))
    records = [r.select("digest", "children") for r in records + above] or [
        leaves.select(F.col("leaf").alias("digest"), F.array("leaf").alias("children")).limit(0)]
    return Manifest(leaves, materialize(reduce(DataFrame.unionByName, records).dropDuplicates(["digest"])),
                    materialize(tops.unionByName(root)))


def _descend(records: DataFrame, starts: DataFrame, requests: DataFrame) -> DataFrame:
    """``requests`` with the ``subroot`` and ``path`` of their leaf.

    ``starts`` has the (tree, height, digest, path) from which a descent begins,
    and ``requests`` the (tree, rank) of the leaves sought, besides other columns.
    """
    sought = requests.select("tree", "rank", F.struct("*").alias("request"))
    at = starts.select("tree", F.lit(0).cast("long").alias("rank"), "digest", "path", F.col("digest").alias("subroot"), "height")
    # A tree of one leaf has nothing to descend.
    found = sought.join(at.filter("height = 0").drop("rank"), "tree").select("request", "subroot", "path")
    here = at.limit(0)
    for height in range(starts.agg(F.coalesce(F.max("height"), F.lit(0))).first()[0], 0, -1):
        nodes = here.unionByName(at.filter(F.col("height") == height))
        opened = materialize(nodes.join(records, "digest").select(
            "tree", F.col("rank").alias("above"), "path", "subroot", "children", F.lit(height - 1).alias("height")))
        below = sought if height == 1 else sought.select("tree", F.expr(f"rank div {WIDTH ** (height - 1)}").alias("rank")).distinct()
        digit = (F.col("rank") % WIDTH).cast("int")
        passed = F.struct(
            F.array_join(F.slice("children", F.lit(1), digit), "").alias("before"),
            F.array_join(F.slice("children", digit + 2, F.lit(WIDTH)), "").alias("after"))
        here = below.withColumn("above", F.expr(f"rank div {WIDTH}")).join(opened, ["tree", "above"]).select(
            *below.columns, F.get("children", digit).alias("digest"), F.concat("path", F.array(passed)).alias("path"), "subroot", "height")
    if "request" in here.columns:
        found = found.unionByName(here.select("request", "subroot", "path"))
    return found.select("request.*", "subroot", "path")


def prove(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """Leaves with their ``subroot`` and the ``path`` that leads from them to the root.

    ``requests`` is a part of ``manifest.leaves``, by default all.  The path is an
    array with an entry for each level, lowest first: the digests of the other
    nodes of the run, joined, ``before`` and ``after`` the leaf's own node.
    """
    requests = manifest.leaves if requests is None else requests
    tops = manifest.tops
    start = tops.filter("tree = 0").withColumn("path", F.expr("cast(array() as array<struct<before string, after string>>)"))
    trees = materialize(number_rows(tops.filter("tree > 0"), [F.col("tree")], "place").select(
        F.lit(0).cast("long").alias("tree"), (F.col("place") - 1).alias("rank"), F.col("tree").alias("inner"), "height", "digest"))
    starts = materialize(_descend(manifest.records, start, trees).select(F.col("inner").alias("tree"), "height", "digest", "path"))
    found = _descend(manifest.records, starts, requests)
    return found.withColumn("path", F.reverse("path"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest and a path lead to; any other leaf leads elsewhere."""
    return F.aggregate(path, leaf, lambda own, run: F.sha2(F.concat(run.before, own, run.after), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all digests in a path, in order."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run.before, run.after)), ""), 256)
