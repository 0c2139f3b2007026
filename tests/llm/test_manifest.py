"""The manifest against a plain recursive computation, and against altered rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerpulse.llm.manifest import build_manifest, fold, path_digest, prove, row_digest

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a list of leaves and the siblings of each leaf, lowest level first."""
    level, siblings, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for leaf, place in enumerate(at):
            run = place // 16 * 16
            siblings[leaf] += [d for i, d in enumerate(level[run:run + 16], run) if i != place]
        level, at = [digest(*level[i:i + 16]) for i in range(0, len(level), 16)], [i // 16 for i in at]
    return level[0], siblings


def plain_manifest(rows: list[tuple]) -> dict[int, tuple]:
    """doc_id -> (leaf, subroot, root, digest of the proof) for rows with distinct ids."""
    def leaf(row):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources}
    built = {s: plain_tree([leaf(r) for r in trees[s]]) for s in sources}
    root, upper = plain_tree([built[s][0] for s in sources])
    return {r[0]: (leaf(r), built[s][0], root, digest(*built[s][1][i], *upper[n]))
            for n, s in enumerate(sources) for i, r in enumerate(trees[s])}


@pytest.mark.parametrize("sizes", [[1], [17], [1, 16, 300, 2], [3] * 20 + [40]])
def test_proofs_equal_plain_ones_and_find_altered_rows(spark, sizes):
    rows, names = [], [None, "é", "b", "a", "\U0001f600", *[f"s{i}" for i in range(20)]]
    for place, size in enumerate(sizes):
        for _ in range(size):
            rows.append((len(rows) * 7 % 1009, names[place], None if len(rows) % 3 else "en", len(rows), f"Text é {len(rows)}"))
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    manifest = build_manifest(table, row_digest(*map(F.col, COLUMNS)), "source", "doc_id")
    seen = row_digest(*[F.col(f"row.{c}") for c in COLUMNS])
    altered = row_digest(*[F.upper("row.text") if c == "text" else F.col(f"row.{c}") for c in COLUMNS])
    root = manifest.tops.filter("tree = 0").first()["digest"]
    found = prove(manifest).select(
        "row.doc_id", "leaf", "subroot", fold(seen, F.col("path")), path_digest(F.col("path")), fold(altered, F.col("path"))).collect()
    assert {r[0]: (r[1], r[2], r[3], r[4]) for r in found} == plain_manifest(rows)
    assert len(found) == len(rows) and all(r[3] == root != r[5] for r in found)
    part = manifest.leaves.filter("row.doc_id % 5 = 0")
    assert {tuple(r) for r in prove(manifest, part).select("row.doc_id", path_digest(F.col("path"))).collect()} == {
        (r[0], r[4]) for r in found if r[0] % 5 == 0}


def test_odd_rows(spark, odd_documents, no_documents):
    leaf = row_digest(*map(F.col, COLUMNS))
    manifest = build_manifest(odd_documents, leaf, "source", "doc_id")
    root = manifest.tops.filter("tree = 0").first()["digest"]
    found = prove(manifest).select(fold(F.col("leaf"), F.col("path"))).collect()
    assert [r[0] for r in found] == [root] * odd_documents.count()
    assert prove(build_manifest(no_documents, leaf, "source", "doc_id")).count() == 0
