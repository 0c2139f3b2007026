"""Near-duplicate detection with an LSH forest of MinHash orders.

A document's set holds the hashes of its distinct word shingles.  Each tree of
the forest shuffles all hashes in its own way and sorts a set by it; the first
hashes in that order are the set's signature.  Two sets share the first ``d``
with a probability near their similarity to the power ``d``.  Sets with a
common prefix form a region.  The sets of a region are compared whole.  A region
that holds more than a task should compare is dealt into parts, and every two
parts meet in a task of their own, so no pair of a crowded region is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest, xxh64_intdigest

from ..operators.components import connected_components
from ..session import materialize
from .common import broadcast_if_small

#: Trees, and the depth of a region: 24 trees of depth 3 miss one in 30 million pairs with a similarity of 0.8,
#: and one in 200,000 where the sets have only four and five shingles.
TREES = 24
DEPTH = 3
#: A region is dealt into parts if its sets hold more hashes (8 MB) and are more than a few, which only very long texts explain.
REGION_HASHES = 1_000_000
FEW = 32

_SHUFFLES = np.random.default_rng(11).integers(0, 1 << 63, TREES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, words: int = 4) -> np.ndarray:
    """Sorted distinct hashes of a whole text's shingles.

    A-Z is lower-cased and words are split at ASCII white space.  A text with
    fewer words than a shingle is one shingle; without words the set is empty.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    k = max(min(words, len(parts)), 1)
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*(parts[i:] for i in range(k)), strict=False)), repeat(0))
    return np.unique(np.fromiter(hashes, np.uint64))


def prefix(hashes: np.ndarray, tree: int, depth: int) -> int:
    """Hash of the first ``depth`` members of a set in the order of a tree."""
    order = hashes * _SHUFFLES[tree]
    if len(order) > depth:
        order = np.partition(order, depth - 1)[:depth]
    return int(np.uint64(xxh64_intdigest(np.sort(order).tobytes(), depth)).astype(np.int64))


def linked_sets(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set the place of the first one that it reaches over links.

    Sets are linked if their common hashes make up ``percent`` or more of all
    hashes in the two.  An index from each hash to its sets counts the common
    ones; hashes of a single set are left out of it.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, hashes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts[hashes] > 1
    owner, hashes = owner[common], hashes[common]
    holders = np.split(owner[np.argsort(hashes, kind="stable")], np.cumsum(np.bincount(hashes, minlength=1))[:-1])
    held = np.split(hashes, np.searchsorted(owner, np.arange(1, len(sets))))
    first = np.arange(len(sets))
    for i, own in enumerate(held):
        if len(own):
            both = np.bincount(np.concatenate([holders[h] for h in own]), minlength=len(sets))
            near = np.flatnonzero(100 * both >= percent * (sizes + sizes[i] - both))
            reached = np.unique(first[near])
            if len(reached) > 1:
                first[np.isin(first, reached)] = reached[0]
    return first.tolist()


def _dealt(members: DataFrame, regions: DataFrame, limit: int) -> DataFrame:
    """(region, set): the sets of each region, or of every two parts of a region with more than ``limit`` hashes."""
    crowded = (F.col("hashes") > limit) & (F.col("sets") > FEW)
    parts = F.when(crowded, F.ceil(2 * F.col("hashes") / limit)).otherwise(1).cast("long")
    own = members.join(regions.withColumn("parts", parts), ["tree", "prefix"]).withColumn("part", F.pmod(F.xxhash64("set"), F.col("parts")))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: (other != F.col("part")) | (F.col("parts") == 1))
    return own.withColumn("other", F.explode(others)).select(
        F.xxhash64("tree", "prefix", F.least("part", "other"), F.greatest("part", "other")).alias("region"), "set")


def forest_links(keys: DataFrame, hashes: DataFrame, percent: int = 80, limit: int = REGION_HASHES) -> DataFrame:
    """Links (a, b) that connect all sets of a region that are near each other.

    ``keys`` has (set, size, tree, prefix) for the regions, and ``hashes`` the
    (set, hashes) of their sets; both are stored tables.
    """

    def compare(region: pd.DataFrame) -> pd.DataFrame:
        names = region["set"].tolist()
        found = linked_sets([h.astype(np.uint64) for h in region["hashes"]], percent)
        return pd.DataFrame([(names[a], names[b]) for b, a in enumerate(found) if a != b], columns=["a", "b"])

    mark = F.xxhash64("set")
    regions = keys.groupBy("tree", "prefix").agg(
        F.count(F.lit(1)).alias("sets"), F.sum("size").alias("hashes"), F.bit_xor(mark).alias("mark"),
        F.sum(mark.cast("decimal(20,0)")).alias("total")).filter("sets > 1")
    # A pair of near-duplicates meets in many trees: regions with the same sets are compared once.
    regions = materialize(regions.groupBy("sets", "hashes", "mark", "total").agg(F.min(F.struct("tree", "prefix")).alias("chosen")))
    placed = _dealt(keys, regions.select("chosen.*", "sets", "hashes"), limit)
    return placed.join(hashes, "set").groupBy("region").applyInPandas(compare, "a string, b string")


def near_duplicates(documents: DataFrame, words: int = 4, percent: int = 80, limit: int = REGION_HASHES) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents``.

    Rows are linked if ``percent`` or more of their distinct shingles of
    ``words`` words are common.  ``component_id`` is the least ``doc_id``
    reachable over links, the row's own included, and ``kept`` marks its rows.
    Null texts and those without words have no shingles and are linked with
    nothing.  Rows that repeat a ``doc_id`` keep a row each.  A row without a
    ``doc_id`` is linked like any other and never kept; its ``component_id`` is
    null if no row with an id is reachable.
    """

    @F.pandas_udf("size long, set string, prefixes array<long>")
    def read(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for hashes in (shingle_set(t, words) for t in batch):
                found = len(hashes) > 0
                rows.append((len(hashes), xxh3_128_hexdigest(hashes.tobytes()) if found else None,
                             [prefix(hashes, tree, DEPTH) for tree in range(TREES * found)]))
            yield pd.DataFrame(rows, columns=["size", "set", "prefixes"])

    @F.pandas_udf("array<long>")
    def read_hashes(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([shingle_set(t, words).astype(np.int64) for t in batch])

    text_hash = F.xxhash64("text").alias("text_hash")
    marked = materialize(documents.select("doc_id", text_hash, read("text").alias("read")).select("doc_id", "text_hash", "read.*"))
    # Equal sets are one from here on; one of their rows stands for them.
    sets = materialize(marked.dropna(subset=["set"]).groupBy("set").agg(
        F.min("doc_id").alias("least"), F.min(F.struct("doc_id", "text_hash", "size", "prefixes")).alias("row")))
    keys = sets.select("set", "row.size", F.posexplode("row.prefixes").alias("tree", "prefix"))
    met = materialize(keys.groupBy("tree", "prefix").agg(F.count(F.lit(1)).alias("sets")).filter("sets > 1").select("tree", "prefix"))
    keys = materialize(keys.join(met, ["tree", "prefix"]))
    chosen = sets.join(keys.select("set").distinct(), "set", "left_semi").select("set", F.col("row.doc_id").alias("id"), "row.text_hash")
    texts = documents.select("doc_id", "text", text_hash).join(
        broadcast_if_small(materialize(chosen)), ["text_hash"]).filter(F.col("doc_id").eqNullSafe(F.col("id")))
    hashes = materialize(texts.select("set", read_hashes("text").alias("hashes")).dropDuplicates(["set"]))

    groups = materialize(connected_components(forest_links(keys, hashes, percent, limit)))
    grouped = materialize(sets.join(groups, F.col("set") == F.col("node"), "left").select(
        "set", "least", F.coalesce("component", "set").alias("component")))
    least = materialize(grouped.groupBy("component").agg(F.min("least").alias("component_id")))
    named = materialize(grouped.join(least, "component").select("set", "component_id"))
    component = F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return marked.join(named, "set", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
