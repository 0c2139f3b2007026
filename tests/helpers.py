"""Small comparison helpers for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame


def rows(df: DataFrame, cols: list[str] | None = None) -> list[tuple]:
    cols = cols or df.columns
    return sorted(
        (tuple(r[c] for c in cols) for r in df.select(*cols).collect()),
        key=lambda r: tuple((v is not None, v) for v in r),
    )
