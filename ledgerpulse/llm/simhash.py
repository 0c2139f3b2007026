"""SimHash near-duplicate detection with pivot distance tables.

Every text gets a 64-bit fingerprint of its word shingles.  Equal fingerprints
are merged first, so copies cost one row.  Each remaining fingerprint has a
table of Hamming distances to fixed reference fingerprints (the pivots).  By the triangle inequality two fingerprints can only be close
if all their pivot distances are close, so candidate pairs are found by equal
stretches of the table, discarded by their largest coordinate difference, and
the survivors verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..operators.components import connected_components
from ..session import materialize

BITS = 64
#: The first pivot; each other pivot is this one with one segment of its bits flipped.
PIVOT = 0x5BF0_3635_D1A9_8E47
SEGMENT = 2
#: Buckets with more fingerprints are linked through shared neighbours instead of pairwise.
CROWD = 32


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """Signed 64-bit SimHash of a whole text.

    A-Z is lower-cased, words are split at ASCII white space, and each shingle,
    repeats included, votes with its XXH64.  A text with fewer words than a
    shingle votes once, as a whole; one without words, or null, gets 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    votes, total = np.zeros(BITS, np.int64), len(words) - k + 1
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*(words[i:] for i in range(k)), strict=False)), repeat(seed))
    for start in range(0, total, 1 << 16):
        block = np.fromiter(hashes, ">u8", min(1 << 16, total - start))
        votes += np.unpackbits(block.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > total).view(">i8")[0])


def add_fingerprints(documents: DataFrame, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, simhash) for every row of ``documents``."""

    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words, seed) for t in batch], dtype="int64")

    return documents.select("doc_id", simhash("text").alias("simhash"))


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))


def pivots() -> list[int]:
    """The reference fingerprints, as signed numbers."""
    flips = [0] + [(1 << SEGMENT) - 1 << at for at in range(0, BITS, SEGMENT)]
    return [_signed(PIVOT ^ flip) for flip in flips]


def pivot_table(simhash: Column) -> Column:
    """Array of a fingerprint's Hamming distances to all pivots."""
    return F.array(*[distance(simhash, F.lit(p).cast("long")).cast("tinyint") for p in pivots()])


def _bucket_keys(table: Column, max_distance: int) -> Column:
    """Keys of which two fingerprints within ``max_distance`` bits share at least one.

    A differing bit changes the distances of one segment's pivot, relative to
    the first pivot.  Of ``max_distance + 3`` groups of segments at least three
    are therefore equal, and each choice of three groups is a key.
    """
    groups = max_distance + 3
    relative = [table[i + 1] - table[0] for i in range(BITS // SEGMENT)]
    return F.array(*[
        F.xxhash64(F.lit(n), *[c for i, c in enumerate(relative) if i % groups in chosen])
        for n, chosen in enumerate(combinations(range(groups), 3))
    ])


def _neighbours(simhash: Column, radius: int) -> Column:
    """Array of all fingerprints within ``radius`` (0 or 1) bits."""
    flips = [0] + [_signed(1 << b) for b in range(BITS)] * radius
    return F.array(*[simhash.bitwiseXOR(F.lit(f).cast("long")) for f in flips])


def link_fingerprints(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_distance`` (0 to 2) bits apart.

    ``fingerprints`` is a stored table of distinct ``simhash`` values, each with
    an ``id``.  In buckets of up to ``CROWD`` members all pairs are checked
    against the pivot tables.  In larger ones pairs would grow with the square
    of the bucket, so their members meet at shared neighbours instead: two
    fingerprints are within two bits exactly if some fingerprint is within one
    bit of both.  At most 65 fingerprints meet at one neighbour.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    if max_distance == 0:
        return fingerprints.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    tables = fingerprints.withColumn("table", pivot_table(F.col("simhash")))
    keyed = tables.select(F.explode(_bucket_keys(F.col("table"), max_distance)).alias("bucket"), "simhash", "id")
    sizes = materialize(keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).filter("members > 1"))
    shared = materialize(keyed.join(sizes, "bucket"))

    few = shared.filter(F.col("members") <= CROWD).withColumn("table", pivot_table(F.col("simhash")))
    left, right = (few.select("bucket", *[F.col(c).alias(f"{c}_{side}") for c in ("simhash", "id", "table")]) for side in "ab")
    apart = reduce(F.greatest, [F.abs(F.col("table_a")[i] - F.col("table_b")[i]) for i in range(len(pivots()))])
    pairs = (
        left.join(right, "bucket").filter(F.col("simhash_a") < F.col("simhash_b"))
        .filter(apart <= max_distance)
        .filter(distance(F.col("simhash_a"), F.col("simhash_b")) <= max_distance)
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    )
    crowded = shared.filter(F.col("members") > CROWD).select("simhash", "id").distinct()
    meeting = (
        crowded.select(F.explode(_neighbours(F.col("simhash"), 1)).alias("at"), "simhash", "id")
        .groupBy("at").agg(F.collect_list(F.struct("simhash", "id")).alias("near")).filter(F.size("near") > 1)
    )
    if max_distance == 1:  # they meet at the fingerprints themselves: one of each pair is the meeting point
        met = meeting.select("at", F.explode("near").alias("a"), F.expr("filter(near, x -> x.simhash = at)[0].id").alias("b"))
        met = met.select(F.col("a.id").alias("a"), "b").dropna()
    else:
        met = meeting.select(F.explode("near.id").alias("a"), F.array_min("near.id").alias("b"))
    return pairs.unionByName(met.filter(F.col("a") != F.col("b"))).distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_distance: int = 2, seed: int = 42) -> DataFrame:
    """(doc_id, simhash, component_id) for every row of ``documents``.

    Rows whose fingerprints differ in at most ``max_distance`` bits are linked;
    ``component_id`` is the least ``doc_id`` reachable over links, the row's own
    included.  Texts without words share fingerprint 0 and so one component.
    Rows that repeat a ``doc_id`` keep a row each.  A null ``doc_id`` links
    nothing, but its row still gets the component of its fingerprint (null if
    no row with an id has it).
    """
    marked = materialize(add_fingerprints(documents, shingle_words, seed))
    distinct = materialize(marked.groupBy("simhash").agg(F.min("doc_id").alias("id")))
    components = connected_components(link_fingerprints(distinct, max_distance))
    named = materialize(
        distinct.join(components, F.col("id") == F.col("node"), "left")
        .select("simhash", F.coalesce("component", "id").alias("component_id"))
    )
    return marked.join(named, "simhash").select("doc_id", "simhash", "component_id")
