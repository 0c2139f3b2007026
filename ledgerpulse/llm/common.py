"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word of running text: anything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Most rows a table may hold to be sent whole to every executor.
BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast when a count proves it small; else let Spark shuffle it."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def held_out(doc_id: str) -> Column:
    """Whether a document is kept out of training: a third of all ids, chosen by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))
