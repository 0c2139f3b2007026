"""Benchmark decontamination with spaced-seed hashing.

A benchmark passage may reach a corpus with some words replaced.  Fixed masks
select a few words out of a stretch and ignore the others, so a hash of the
selected words survives replacements at the ignored places.  Hashes of the
benchmark are joined with those at every position of every document, and each
hit is verified on the words around it.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .common import broadcast_if_small

WINDOW = 13
REPLACED = 2
#: Items with fewer words must occur word for word.
SHORTEST_CHANGED = 7
#: Places of the words that masks select, by the fewest words of the items they serve.
#: Whichever words of an item may be replaced, one of its masks fits between them.
SPACED = {13: ((0, 1, 2, 7, 8, 10), (0, 1, 2, 4, 5, 6)), 10: ((0, 1, 2, 3), (0, 1, 2, 4)), 7: ((0, 1, 3, 4),)}
#: Benchmark hashes that are sent to the executors at a time (about 60 bytes each).
BLOCK_ROWS = 2_000_000


def masks(length: int) -> tuple[tuple[int, ...], ...]:
    """The masks for items of ``length`` words; items that must be whole have one, which selects every word."""
    if length < SHORTEST_CHANGED:
        return (tuple(range(length)),)
    return SPACED[max(least for least in SPACED if least <= length)]


def least_equal(length: int) -> int:
    """Equal words that make an overlap with an item of ``length`` words, or with 13 successive words of a longer one."""
    if length < SHORTEST_CHANGED:
        return length
    return WINDOW - REPLACED if length >= WINDOW else ceil(length * 4 / 5)


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words: runs of letters, digits and marks, in lower case."""
    words = F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seed(mask: tuple[int, ...]) -> Column:
    """Hash of the words that ``mask`` selects from place ``at`` on; null where it does not fit."""
    picked = F.xxhash64(F.lit(str(mask)), *[F.get("words", F.col("at") + i) for i in mask])
    return F.when(F.col("at") + mask[-1] < F.size("words"), picked)


def _positions(df: DataFrame, seeds: list[Column]) -> DataFrame:
    """One row for each place of ``words`` and each of ``seeds`` that is not null there."""
    placed = df.filter(F.size("words") > 0).withColumn("at", F.explode(F.sequence(F.lit(0), F.size("words") - 1)))
    return placed.withColumn("seed", F.explode(F.array(*seeds))).filter(F.col("seed").isNotNull())


def _compared() -> Column:
    """(recent, best, total) of an item laid over the document's ``part`` that starts ``missing`` words later.

    One pass over the item's words keeps the last ``WINDOW`` comparisons as
    bits, the most equal words seen in any window, and all equal words.
    """
    same = F.transform("item_words", lambda w, i: F.coalesce(
        F.get("part", i - F.col("missing")) == w, F.lit(False)).cast("int"))

    def step(state: Column, equal: Column) -> Column:
        recent = F.shiftleft(state.recent, 1).bitwiseOR(equal).bitwiseAND(F.lit((1 << WINDOW) - 1))
        return F.struct(recent.alias("recent"), F.greatest(state.best, F.bit_count(recent)).alias("best"),
                        (state.total + equal).alias("total"))

    return F.aggregate(same, F.struct(*[F.lit(0).alias(c) for c in ("recent", "best", "total")]), step)


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, shortest: int = 1) -> DataFrame:
    """Benchmark passages in documents: (doc_id, text_hash, item_id, equal_words), a row for each pair.

    A document overlaps an item if, laid side by side, some 13 successive words
    differ in at most two; of items with 7 to 12 words at least four fifths must
    be equal, and shorter items must occur word for word.  Case and punctuation
    do not count.  ``equal_words`` counts the item's words found in place.
    Items with fewer than ``shortest`` words are left out: raise it where a
    benchmark holds everyday words or phrases.  Null and empty texts overlap
    nothing.
    """
    items = materialize(
        benchmark.select("item_id", word_hashes(F.col("text")).alias("words"))
        .filter(F.size("words") >= max(shortest, 1)).distinct()
        .select("item_id", "words", F.xxhash64("item_id", "words").alias("item"))
    )
    size = F.least(F.size("words"), F.lit(WINDOW))
    lengths = sorted(r[0] for r in items.select(size).distinct().collect()) or [WINDOW]
    used = dict.fromkeys(m for n in lengths for m in masks(n))
    own = [F.when(size.isin([n for n in lengths if m in masks(n)]), _seed(m)) for m in used]
    seeds = materialize(_positions(items, own).select("item", "seed", F.col("at").alias("place"), F.size("words").alias("width")).distinct())
    blocks = max(ceil(seeds.count() / BLOCK_ROWS), 1)
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), word_hashes(F.col("text")).alias("words"))
    needed = F.element_at(F.array(*[F.lit(least_equal(n)) for n in range(1, WINDOW + 1)]), F.least(F.size("item_words"), F.lit(WINDOW)))
    start = F.col("at") - F.col("place")
    found = None
    for block in range(blocks):
        in_block = F.pmod("item", F.lit(blocks)) == block
        known = F.broadcast(items.filter(in_block).select("item", "item_id", F.col("words").alias("item_words")))
        # Neighbouring hits point to the same part of the document: it is kept once, and only it travels on.
        parts = _positions(texts, [_seed(m) for m in used]).join(F.broadcast(seeds.filter(in_block)), "seed").select(
            "doc_id", "text_hash", "item", F.greatest(-start, F.lit(0)).alias("missing"),
            F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("width")).alias("part"),
        ).distinct()
        hits = parts.join(known, "item").withColumn("compared", _compared())
        block_found = hits.filter(F.col("compared.best") >= needed).groupBy("doc_id", "text_hash", "item_id").agg(
            F.max("compared.total").cast("long").alias("equal_words"))
        found = block_found if found is None else found.unionByName(block_found)
    return found


def decontaminate(documents: DataFrame, benchmark: DataFrame, shortest: int = 1) -> DataFrame:
    """``documents`` without those that overlap an item of ``benchmark`` with ``shortest`` or more words; all columns stay."""
    leaked = broadcast_if_small(materialize(
        benchmark_overlaps(documents, benchmark, shortest).select("doc_id", "text_hash").distinct()))
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    return rows.join(
        leaked, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "left_anti"
    ).select("row.*")
