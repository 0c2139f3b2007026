"""Removal of boilerplate lines that are spread over many sites.

A line's spread is the number of distinct sites that carry it.  HyperLogLog
sketches estimate it for every line hash; they are merged by the aggregation,
so a line that a third of all pages share costs one small sketch per task.
Only lines whose estimate lies near the threshold get an exact distinct count.

Lines of a much copied document are spread as widely.  They differ from
boilerplate in their surroundings: pages with boilerplate have text of their
own, copies do not.  A line counts as a page's own only if it resembles no
widespread line, so a copy with edited words is still a copy.  Near copies count
as one page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .common import broadcast_if_small

#: Relative standard error of the sketches, and how many of these errors count as near the threshold.
SKETCH_ERROR = 0.1
NEAR = 4


def line_hash(line: Column) -> Column:
    """Hash of a line, blind to case and outer blanks; null for a blank line."""
    bare = F.lower(F.trim(line))
    return F.when(bare != "", F.xxhash64(bare))


def widespread_lines(lines: DataFrame, min_sites: int = 5) -> DataFrame:
    """Distinct ``line`` hashes of ``lines(line, site)`` that occur on at least ``min_sites`` sites."""
    spread = materialize(
        lines.groupBy("line").agg(F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"))
        .filter(F.col("sites") >= min_sites * (1 - NEAR * SKETCH_ERROR))
    )
    unsure = F.col("sites") < min_sites * (1 + NEAR * SKETCH_ERROR)
    exact = (
        lines.join(broadcast_if_small(materialize(spread.filter(unsure).select("line"))), "line", "left_semi").distinct()
        .groupBy("line").count().filter(F.col("count") >= min_sites)
    )
    return materialize(spread.filter(~unsure).select("line").unionByName(exact.select("line")))


def _line_parts(text: Column) -> Column:
    """Array of (line, low, high, size) for a text: each line's hash, the least and greatest hash of its word triples, and its length.

    An edited line mostly keeps one of the two marks.
    """
    def triples(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + n) for n in range(3)]))

    lines = F.split(text, "\n")
    hashes = F.transform(F.transform(lines, lambda x: F.split(F.lower(F.trim(x)), r"\s+")), triples)
    return F.zip_with(lines, hashes, lambda x, h: F.struct(
        line_hash(x).alias("line"), F.array_min(h).alias("low"), F.array_max(h).alias("high"), F.length(x).alias("size")))


def _pages(parts: DataFrame, common: DataFrame, min_own: float) -> DataFrame:
    """(identity, text, common, ample, mark) for each page with ``common`` lines.

    ``ample`` tells whether lines that resemble no widespread line make up a
    share of ``min_own``.  ``mark`` is equal for near copies: it is the least
    mark of the page, or of its own lines if they are ample.
    """
    marked = parts.join(common, "line", "left")
    known = materialize(marked.filter("shared").select(F.explode(F.array("low", "high")).alias("mark")).distinct())
    known = broadcast_if_small(known)
    for side in ("low", "high"):
        marked = marked.join(known.select(F.col("mark").alias(side), F.lit(True).alias(f"{side}_known")), side, "left")
    own = F.coalesce("shared", "low_known", "high_known").isNull()
    sums = marked.groupBy("identity", "text").agg(
        F.collect_set(F.when(F.col("shared"), F.col("line"))).alias("common"), F.min("low").alias("mark"),
        F.min(F.when(own, F.col("low"))).alias("own_mark"), (F.sum(F.when(own, F.col("size")).otherwise(0)) / F.sum("size")).alias("own"))
    ample = F.col("own") >= min_own
    return materialize(sums.filter(F.size("common") > 0).select(
        "identity", "text", "common", ample.alias("ample"), F.when(ample, F.col("own_mark")).otherwise(F.col("mark")).alias("mark")))


def boilerplate_lines(pages: DataFrame, min_pages: int) -> DataFrame:
    """Distinct ``line`` hashes of the widespread lines that at least ``min_pages`` different pages with ample text of their own carry.

    They must also be no fewer than the documents that were copied with the line.
    """
    groups = pages.select(F.explode("common").alias("line"), "ample", "mark").distinct()
    return materialize(
        groups.groupBy("line").agg(F.count(F.when(F.col("ample"), 1)).alias("pages"), F.count(F.when(~F.col("ample"), 1)).alias("copied"))
        .filter((F.col("pages") >= min_pages) & (F.col("pages") >= F.col("copied"))).select("line"))


def strip_boilerplate(documents: DataFrame, min_sites: int = 5, min_own: float = 0.2, site: str = "source") -> DataFrame:
    """``documents`` without the lines that different pages on ``min_sites`` or more sites share.

    The column ``site`` names the site; all documents without one count as one
    site.  Every row and column stays; only ``text`` changes, and
    ``removed_lines`` is added (replacing a column of that name).  Boilerplate
    goes from every text, however little remains.  Lines that are widespread
    only because a document was copied stay, for document-level de-duplication
    to decide; so do those whose pages mostly have less than ``min_own`` of
    their characters in other lines.  Blank lines are never boilerplate; null
    and empty texts stay as they are.
    """
    rows = documents.select(F.struct("*").alias("row"))
    pieces = F.split("row.text", "\n")
    identity = F.xxhash64("row.doc_id", "row.text")
    parts = materialize(
        rows.select(identity.alias("identity"), F.xxhash64("row.text").alias("text"), F.xxhash64(f"row.{site}").alias("site"),
                    F.explode(_line_parts(F.col("row.text"))).alias("part"))
        .select("identity", "text", "site", "part.*").dropna(subset=["line"]))
    common = broadcast_if_small(widespread_lines(parts.select("line", "site"), min_sites).select("line", F.lit(True).alias("shared")))
    pages = _pages(parts.drop("site"), common, min_own)
    boilerplate = broadcast_if_small(boilerplate_lines(pages, min_sites))
    found = materialize(
        pages.select("identity", F.explode("common").alias("line")).join(boilerplate, "line", "left_semi")
        .groupBy("identity").agg(F.collect_set("line").alias("common"))
    )
    kept = F.filter(pieces, lambda x: ~F.coalesce(F.array_contains("common", line_hash(x)), F.lit(False)))
    cut = rows.withColumn("key", identity).join(found, F.col("key") == F.col("identity"), "left").select(
        "row", F.when(F.col("common").isNotNull(), kept).alias("kept"))
    return cut.select(
        *[F.coalesce(F.array_join("kept", "\n"), F.col("row.text")).alias("text") if c == "text"
          else F.col(f"row.`{c}`") for c in documents.columns if c != "removed_lines"],
        F.coalesce(F.size(pieces) - F.size("kept"), F.lit(0)).alias("removed_lines"),
    )
