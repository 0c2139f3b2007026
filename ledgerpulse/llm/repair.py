"""Repair of conversation structure by weighted interval parsing.

A sound conversation is an optional system turn, then user and assistant turns
in alternation.  The repair grammar describes it in Chomsky normal form.  Its
symbols are pairs of places: ``(p, q)`` leads from what the conversation ended
with at ``p`` to what it ends with at ``q``, ``(p, q)`` can always be split into
``(p, r) (r, q)``, and single turns are kept, given another role, deleted or
inserted at a cost.  The cell of a span of turns holds the cheapest edits for
every symbol; cells are closed under insertion and combined from short spans to
long ones.  Because symbols chain like the steps of a path, every way to split
a span gives the same cell, so one split a span is enough and a conversation of
any length can be parsed in pieces by many tasks.
"""

from __future__ import annotations

from functools import cache
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbering import number_rows
from ..session import materialize

#: What a conversation ends with: nothing yet, or a turn of this role.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The places between which a turn may stand, by the initial of its role.
TURNS = {
    "s": [(NOTHING, SYSTEM)],
    "u": [(NOTHING, USER), (SYSTEM, USER), (ASSISTANT, USER)],
    "a": [(USER, ASSISTANT)],
}
#: Costs of the edits; a truncated turn that stays costs ``TRUNCATED`` more.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Turns, and later spans, that one task combines.
PIECE = 512

Cell = dict[tuple[int, int], tuple[int, str]]
CELL = "array<struct<start int, end int, cost long, audit string>>"


class Repair(NamedTuple):
    """``conversations`` has a row of counts, cost and edits for each; ``turns`` the repaired turns."""

    conversations: DataFrame
    turns: DataFrame


def combine(left: Cell, right: Cell) -> Cell:
    """Cell of two neighbouring spans: the least (cost, audit) for each symbol."""
    found: Cell = {}
    for (start, middle), (cost, audit) in left.items():
        for (begin, end), (more, rest) in right.items():
            if begin == middle:
                edits = (cost + more, audit + rest)
                found[start, end] = min(found.get((start, end), edits), edits)
    return found


@cache
def insertions() -> Cell:
    """Cell of an empty span: no edit, or the cheapest inserted turns between two places."""
    cell = {(p, p): (0, "") for p in range(4)}
    one = cell | {step: (INSERT, "I") for step in TURNS["u"] + TURNS["a"]}
    while (wider := combine(cell, one)) != cell:
        cell = wider
    return cell


@cache
def turn_cell(initial: str, fault: str | None) -> Cell:
    """Cell of one turn, by the initial of its role and its fault."""
    cell = {(p, p): (DELETE, "D") for p in range(4)}
    if fault not in ("blank", "duplicate"):
        more = TRUNCATED * (fault == "truncated")
        cell |= {step: (REROLE + more, "R") for step in TURNS["u"] + TURNS["a"]}
        cell |= {step: (more, "K") for step in TURNS.get(initial, ())}
    return combine(combine(insertions(), cell), insertions())


def parse(cells: list[Cell]) -> Cell:
    """Cell of successive spans, combined two by two until one is left."""
    while len(cells) > 1:
        cells = [combine(*cells[i:i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0]


def _stored(cell: Cell) -> list[tuple]:
    return [(*places, *edits) for places, edits in cell.items()]


def _parse_turns(turns):
    return _stored(parse([turn_cell(t["initial"], t["fault"]) for t in turns]))


def _parse_spans(spans):
    return _stored(parse([{(e["start"], e["end"]): (e["cost"], e["audit"]) for e in s["cell"]} for s in spans]))


def _cut(audit, pieces):
    """The part of an audit that belongs to each piece, and the number of the first turn that it leaves.

    Numbers start at -1 if the repaired conversation has a system turn, which makes its length odd.
    """
    number, at, parts = -((len(audit) - audit.count("D")) % 2), 0, []
    for last, piece in enumerate(pieces, 1 - len(pieces)):
        start, turns = at, piece["turns"]
        while at < len(audit) and (turns or last == 0):
            turns -= audit[at] != "I"
            at += 1
        parts.append((piece["place"], number, audit[start:at]))
        number += at - start - audit.count("D", start, at)
    return parts


def _edits(audit, place, number):
    found = []
    for edit in audit:
        found.append((edit, None if edit == "I" else place, None if edit == "D" else number))
        place += edit != "I"
        number += edit != "D"
    return found


def _marked(conversations: DataFrame) -> DataFrame:
    """All turns in order, with their ``place``, the ``initial`` of their role and their first ``fault``."""
    turns = number_rows(
        conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]),
        [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")], "place"
    ).withColumn("said", F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    again = materialize(turns.groupBy("conv_id", "said").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times"))
                        .filter("times > 1").select(F.col("conv_id").alias("of"), F.col("said").alias("same"), "first"))
    ending = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(ending == "", "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(~ending.isin(".", "!", "?"), "truncated"))
    return materialize(
        turns.join(again, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("said") == F.col("same")), "left")
        .select("conv_id", "turn", "place", "role", "text", F.substring("role", 1, 1).alias("initial"), fault.alias("fault")))


def repair_conversations(conversations: DataFrame) -> Repair:
    """The cheapest edits that make every conversation sound, and the turns that they leave.

    Turns are ordered by ``turn`` (null first), then role and text; a null role
    or text counts as one space, and rows without a ``conv_id`` form one
    conversation.  ``conversations`` counts ``gaps`` in the turn numbers, turns
    that are ``blank``, ``duplicate`` or ``truncated`` (by their first fault) and
    ``illegal`` neighbours, and has the ``cost`` and the ``audit``: a letter for
    each edit in order (Keep, Rerole, Delete, Insert); ties go to the least
    audit.  ``turns`` has (conv_id, number, edit, role, text) for each turn that
    is kept, changed or inserted, ``number`` ascending.
    """
    parse_turns, parse_spans = F.udf(_parse_turns, CELL), F.udf(_parse_spans, CELL)
    cut = F.udf(_cut, "array<struct<place long, number long, audit string>>")
    list_edits = F.udf(_edits, "array<struct<edit string, place long, number long>>")
    rows = _marked(conversations)
    after = rows.select((F.col("place") + 1).alias("place"), F.col("conv_id").alias("of"), F.col("initial").alias("before"))
    sound = F.concat("before", "initial").isin("su", "ua", "au")
    illegal = rows.join(after, "place").filter(F.col("conv_id").eqNullSafe(F.col("of")) & ~sound).groupBy("conv_id").count()
    counts = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    faults = rows.groupBy("conv_id").agg(*[
        F.count(F.when(F.col("fault") == f, 1)).alias(f) for f in ("blank", "duplicate", "truncated")])

    turn = F.struct("place", "initial", "fault")
    pieces = materialize(rows.groupBy("conv_id", F.expr(f"place div {PIECE}").alias("piece")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    ).select("conv_id", "piece", F.col("turns")[0].place.alias("place"), F.size("turns").alias("turns"), parse_turns("turns").alias("cell")))
    spans = pieces.select("conv_id", "piece", "cell")
    while not spans.groupBy("conv_id").count().filter("count > 1").isEmpty():
        spans = materialize(spans.groupBy("conv_id", F.expr(f"piece div {PIECE}").alias("piece")).agg(
            F.sort_array(F.collect_list(F.struct("piece", "cell"))).alias("spans")
        ).select("conv_id", "piece", parse_spans("spans").alias("cell")))
    whole = F.filter("cell", lambda e: (e.start == NOTHING) & e.end.isin(NOTHING, ASSISTANT))
    best = materialize(spans.select("conv_id", F.array_min(F.transform(whole, lambda e: F.struct(e.cost, e.audit))).alias("best"))
                       .select("conv_id", "best.*"))

    def beside(df: DataFrame, other: DataFrame) -> DataFrame:
        return df.join(other.withColumnRenamed("conv_id", "of"), F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")

    report = beside(beside(beside(best, counts), faults), illegal.withColumnRenamed("count", "illegal")).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", F.coalesce("illegal", F.lit(0)).alias("illegal"), "cost", "audit")

    parts = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "turns"))).alias("pieces"))
    edits = beside(best, parts).select("conv_id", F.explode(cut("audit", "pieces")).alias("part")).select(
        "conv_id", F.explode(list_edits("part.audit", "part.place", "part.number")).alias("edit")).select("conv_id", "edit.*")
    left = edits.filter("number IS NOT NULL").join(rows.select("place", "role", "text"), "place", "left")
    given = F.when(F.col("number") % 2 == 0, "user").otherwise("assistant")
    turns = left.select("conv_id", "number", "edit", F.when(F.col("edit") == "K", F.col("role")).otherwise(given).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return Repair(report, turns)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines, by ``number``; read as a stream, however long."""

    def digest(batches):
        conv_id, seen = None, None
        for batch in batches:
            for of, line in zip(batch["conv_id"], batch["line"], strict=True):
                of = None if pd.isna(of) else of
                if seen is None or of != conv_id:
                    if seen is not None:
                        yield pd.DataFrame({"conv_id": pd.Series([conv_id], dtype=object), "sha256": [seen.hexdigest()]})
                    conv_id, seen = of, sha256(line.encode())
                else:
                    seen.update(b"\n" + line.encode())
        if seen is not None:
            yield pd.DataFrame({"conv_id": pd.Series([conv_id], dtype=object), "sha256": [seen.hexdigest()]})

    lines = turns.select("conv_id", "number", F.concat_ws(":", "role", "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "number").select("conv_id", "line").mapInPandas(
        digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
