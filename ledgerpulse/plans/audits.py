"""Input validation: count duplicate, key and reference problems without touching the inputs.

The raw extracts are never cleaned, so the reports depend on how dirty they
are.  This job counts, per table, exact repeats, NULL keys, keys carried by
conflicting rows, and references to rows that do not exist.  Loading itself
already fails on a column whose type differs from the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import SCHEMAS, Tables

# (child table, column, parent table, parent column) pairs checked for dangling references.
REFERENCES = [
    ("circles", "cate_class_id", "circle_classes", "id"),
    ("memberships", "account_id", "circles", "account_id"),
    ("memberships", "user_id", "user_info", "user_id"),
    ("charges", "cate_fid", "charge_categories", "id"),
    ("charges", "account_id", "circles", "account_id"),
    ("circle_charges", "charge_id", "charges", "charge_id"),
    ("app_sessions", "user_id", "user_info", "user_id"),
]
NO_KEY = {"circle_charges"}


def _row(table: str, check: str, n) -> DataFrame:
    return n.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                    F.col("bad_rows").cast("long").alias("bad_rows"))


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("bad_rows"))


def table_checks(name: str, df: DataFrame) -> DataFrame:
    """Repeated rows, NULL keys and conflicting keys of one table, in two passes over it.

    Pass one counts rows and NULL keys; pass two de-duplicates the rows and
    groups the distinct rows by key, giving the distinct row count and the
    keys held by more than one distinct row.  The two one-row results meet in a
    union and a sum, not a join.
    """
    key = F.col(SCHEMAS[name].fieldNames()[0])
    zero = F.lit(0).cast("long")
    raw = df.agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(key.isNull(), F.lit(1))).alias("null_keys"),
    ).select("rows", "null_keys", zero.alias("distinct_rows"), zero.alias("conflicts"))
    per_key = df.distinct().groupBy(key.alias("__key")).agg(F.count(F.lit(1)).alias("versions"))
    dist = per_key.agg(
        F.sum("versions").alias("distinct_rows"),
        F.count(F.when(F.col("__key").isNotNull() & (F.col("versions") > 1), F.lit(1))).alias("conflicts"),
    ).select(zero.alias("rows"), zero.alias("null_keys"),
             F.coalesce(F.col("distinct_rows"), zero).alias("distinct_rows"), "conflicts")
    totals = raw.unionByName(dist).agg(*[F.sum(c).alias(c) for c in ["rows", "null_keys", "distinct_rows", "conflicts"]])
    checks = [("repeated_row", F.col("rows") - F.col("distinct_rows"))]
    if name not in NO_KEY:
        checks += [("null_key", F.col("null_keys")), ("key_conflict", F.col("conflicts"))]
    found = totals.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check_name"), v.cast("long").alias("bad_rows")) for c, v in checks
    ])).alias("c"))
    return found.select(F.lit(name).alias("table_name"), "c.check_name", "c.bad_rows")


def reference_checks(t: Tables) -> list[DataFrame]:
    out = []
    for child, col, parent, pcol in REFERENCES:
        keys = getattr(t, parent).select(F.col(pcol).alias("__key")).distinct()
        dangling = (
            getattr(t, child).filter(F.col(col).isNotNull())
            .join(keys, F.col(col) == F.col("__key"), "left_anti")
        )
        out.append(_row(child, f"missing_{child}_{col}", _count(dangling)))
    return out


def input_load_validation(t: Tables) -> DataFrame:
    """One row per (table_name, check_name) with the number of bad rows; zeros listed too."""
    parts = [table_checks(name, getattr(t, name)) for name in SCHEMAS] + reference_checks(t)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
