"""Mixing sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .common import WORD

#: Seeded slices of a source; a fractional repetition takes some of them.
SLICES = 4096
#: Most slices of all sources together whose choice is sent whole to every executor.
BROADCAST_SLICES = 2_000_000


def word_count(text: str = "text") -> Column:
    """Words of a whole text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _slice(doc_id: str, text: str, seed: int) -> Column:
    """A row's seeded slice.  Copies of a text fall into different slices by their ids."""
    return F.pmod(F.xxhash64(F.lit(seed), doc_id, text), F.lit(SLICES)).cast("int")


def _chosen(slices: Column, wanted: Column) -> Column:
    """Slices out of ``slices(slice, words)`` whose words come near ``wanted``.

    In seeded order every slice is taken that still fits, so a very long text
    is passed over where smaller ones fill its place.  The smallest slice
    passed over follows if the sum comes nearer with it.
    """
    none = F.lit(None).cast("struct<words:bigint,slice:int>")
    start = F.struct(wanted.cast("double").alias("left"), F.array().cast("array<int>").alias("taken"), none.alias("spare"))

    def step(state: Column, one: Column) -> Column:
        fits = (state.left > 0) & (one.words <= state.left)
        return F.struct(
            F.when(fits, state.left - one.words).otherwise(state.left).alias("left"),
            F.when(fits, F.concat(state.taken, F.array(one.slice))).otherwise(state.taken).alias("taken"),
            F.when(fits, state.spare).otherwise(F.least(state.spare, F.struct(one.words, one.slice))).alias("spare"))

    return F.aggregate(F.array_sort(slices), start, step, lambda s: F.when(
        s.spare.words < 2 * s.left, F.concat(s.taken, F.array(s.spare.slice))).otherwise(s.taken))


def fill_targets(sources: DataFrame, total: float, max_epochs: float = 3.0) -> DataFrame:
    """Add each source's ``target`` to ``sources(source, weight, source_size)``.

    ``total`` is shared out by weight.  Sources whose share exceeds
    ``max_epochs`` times their size are clamped there, and what they leave goes
    to the others by weight, until no share is too large.  Sources with no
    positive weight get 0.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    weight = F.greatest(F.coalesce("weight", F.lit(0)).cast("double"), F.lit(0.0))
    level = 0.0
    while True:
        clamped = weight * F.lit(level) >= cap
        free, taken = sources.agg(
            F.sum(F.when(~clamped, weight)), F.sum(F.when(clamped & (weight > 0), cap))
        ).first()
        if not free:
            level = float("inf")
            break
        raised = (total - (taken or 0.0)) / free
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    share = F.when(weight > 0, cap) if level == float("inf") else F.least(weight * F.lit(level), cap)
    return sources.withColumn("target", F.coalesce(share, F.lit(0.0)))


def mix_sources(documents: DataFrame, weights: DataFrame, fraction: float = 1.0, max_epochs: float = 3.0,
                seed: int = 17) -> DataFrame:
    """``documents`` with ``copies``, how often each enters the mix, and ``size``, ``source_size`` and ``target``.

    Columns of these names are replaced.  ``weights`` has one row per
    ``source`` with its ``weight``; null names the documents without a source,
    and sources without a row weigh nothing.  The mix aims at ``fraction`` of
    all words.  A source with a target of 2.3 times its size has every document
    twice and, of the 4,096 seeded slices its documents fall into, some whose
    words come near the remaining 0.3.  The same rows and seed give the same
    mix.  Documents without words have size 0 and follow their slice.
    """
    slices = materialize(
        documents.groupBy("source", _slice("doc_id", "text", seed).alias("slice")).agg(F.sum(word_count()).alias("words")))
    plan = materialize(slices.groupBy("source").agg(F.sum("words").alias("source_size")).join(
        weights.select(F.col("source").alias("weighted"), "weight"), F.col("source").eqNullSafe(F.col("weighted")), "left"
    ).drop("weighted"))
    total = plan.agg(F.sum("source_size")).first()[0] or 0
    plan = fill_targets(plan, total * fraction, max_epochs).withColumn(
        "whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    )

    rest = F.col("target") - F.col("whole") * F.col("source_size")
    filled = slices.groupBy(F.col("source").alias("planned")).agg(F.collect_list(F.struct("slice", "words")).alias("slices"))
    choice = materialize(
        plan.join(filled, F.col("source").eqNullSafe(F.col("planned")))
        .select("planned", "source_size", "target", "whole", _chosen(F.col("slices"), rest).alias("again")))
    if slices.count() <= BROADCAST_SLICES:
        choice = F.broadcast(choice)
    rows = documents.select(F.struct("*").alias("row"), word_count().alias("size")).join(
        choice, F.col("row.source").eqNullSafe(F.col("planned")))
    extra = F.array_contains("again", _slice("row.doc_id", "row.text", seed))
    added = ("size", "source_size", "target", "copies")
    return rows.withColumn("copies", F.col("whole") + extra.cast("int")).select(
        *[F.col(f"row.`{c}`") for c in documents.columns if c not in added], *added)
