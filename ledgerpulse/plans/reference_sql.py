"""Plain SQL statements of what the batch queries return, for cross-checking.

Each ``sql/<query>.sql`` file (streaming reports: ``streaming/sql``) states
one query's result -- for a stream, its final state -- over views named
after the raw tables, in a portable SQL dialect (it runs on DuckDB and is
close to Spark SQL).  They use the extract clock of :mod:`.jobs` as the run
time.  Tests run them on another engine and compare results row for row;
they are not used by the jobs themselves.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
STREAM_SQL_DIR = Path(__file__).parent.parent / "streaming" / "sql"
_PARTS = {"clock": "_clock.sql", "tiers": "_tiers.sql", "days": "_days.sql", "hours": "_hours.sql",
          "credited": "_credited.sql"}
REFRESH_REPORTS = [
    "user_activity_report", "owner_activity_report", "circle_class_report",
    "charge_category_report", "channel_conversion_report",
    "referral_tier1", "referral_tier2", "referral_tier3", "referral_leaderboard",
]


def _read(file: str) -> str:
    return (SQL_DIR / file).read_text().strip()


# Rows of each table that existed at a past hour: arrival before it, or undated.
_ARRIVAL = {"user_info": "reg_time", "circles": "create_time", "memberships": "create_time",
            "charges": "add_time", "app_sessions": "start_time"}

# Where a table's flags of a past hour are kept: history table, its key, the flag, the table's key.
_FLAGS = {
    "circles": ("circle_history", "account_id", "is_delete", "account_id"),
    "memberships": ("membership_history", "membership_id", "is_dummy", "id"),
    "charges": ("charge_history", "charge_id", "is_delete", "charge_id"),
}


def _refresh_counts(clock: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS report, count(*)::BIGINT AS row_count FROM ({_statement(n, clock)}) AS q{i}"
        for i, n in enumerate(REFRESH_REPORTS)
    )


def _point_in_time(as_of: int | None) -> str:
    """The refresh counts over the tables cut back to a past hour (default: a day before the extract clock)."""
    if as_of is None:
        past = "past AS (SELECT (max(add_time) // 3600 + 1) * 3600 - 86400 AS as_of FROM charges)"
    else:
        past = f"past AS (SELECT CAST({int(as_of)} AS BIGINT) AS as_of)"
    arrived = {t: f"({c} IS NULL OR {c} < (SELECT as_of FROM past))" for t, c in _ARRIVAL.items()}
    views = ",\n".join(
        f"{t} AS (SELECT * FROM {t} WHERE {cond})" if t not in _FLAGS else
        "{0} AS (SELECT r.* REPLACE (coalesce(h.flag, r.{3}) AS {3}) FROM {0} r LEFT JOIN ("
        "SELECT {2} AS item, arg_max({3}, (valid_from, version_id)) AS flag FROM {1} "
        "WHERE valid_from < (SELECT as_of FROM past) GROUP BY {2}) h ON h.item = r.{4} WHERE {5})".format(t, *_FLAGS[t], cond)
        for t, cond in arrived.items()
    )
    counts = _refresh_counts("clock AS (SELECT as_of FROM past)")
    return f"WITH {past},\n{views}\nSELECT * FROM (\n{counts}\n) AS reports"


def _statement(name: str, clock: str | None) -> str:
    parts = {k: _read(v) for k, v in _PARTS.items()}
    if clock is not None:
        parts["clock"] = clock
    return _read(f"{name}.sql").format(**parts)


def sql_for(name: str, as_of: int | None = None) -> str:
    """The reference statement of query ``name``; ``as_of`` replaces the extract clock."""
    clock = None if as_of is None else f"clock AS (SELECT CAST({int(as_of)} AS BIGINT) AS as_of)"
    if name == "referral_tiers_refresh":  # it returns the leaderboard
        return _statement("referral_leaderboard", clock)
    if name == "hourly_refresh":
        return _refresh_counts(clock)
    if name == "point_in_time_report_rebuild":
        return _point_in_time(as_of)
    if (STREAM_SQL_DIR / f"{name}.sql").exists():
        return (STREAM_SQL_DIR / f"{name}.sql").read_text().strip()
    return _statement(name, clock)


def available() -> list[str]:
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
    streams = sorted(p.stem for p in STREAM_SQL_DIR.glob("*.sql"))
    return names + streams + ["hourly_refresh", "point_in_time_report_rebuild", "referral_tiers_refresh"]
