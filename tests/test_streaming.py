"""Streaming reports: rows arrive in several files across two runs, with replays and late rows.

The first run sees part of each feed; the second run resumes from the
checkpoint and sees the rest plus a file that re-delivers rows already seen.
The final state must equal the batch statement over all rows.
"""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from conftest import data_dir

from ledgerpulse.plans import jobs
from ledgerpulse.plans.reference_sql import sql_for

FEEDS = {
    "stream_category_hourly_counts": ["charges"],
    "stream_channel_signups_hourly": ["user_info"],
    "stream_circle_class_hourly": ["circles"],
    "stream_hourly_active_users": ["app_sessions"],
    "stream_first_native_session": ["app_sessions"],
    "stream_membership_upsert": ["memberships"],
    "stream_charge_upsert": ["charges"],
    "stream_new_member_conversion": ["user_info", "app_sessions"],
    "stream_circle_alerts": ["charges"],
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


@pytest.fixture(scope="module")
def feed(tmp_path_factory):
    """Split each odd table into three part files, rows reversed so late rows come last."""
    src = data_dir("odd")
    out = tmp_path_factory.mktemp("feed")
    staged = {}
    for table in ["charges", "user_info", "circles", "app_sessions", "memberships"]:
        rows = pq.read_table(f"{src}/{table}.parquet")
        rows = rows.take(list(range(rows.num_rows - 1, -1, -1)))
        n = rows.num_rows
        cuts = [0, n // 3, 2 * n // 3, n]
        staged[table] = [rows.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(3)]
        staged[table].append(rows.slice(0, n // 5))  # a re-delivery of rows already sent
    pq.write_table(pq.read_table(f"{src}/charge_categories.parquet"), f"{out}/charge_categories.parquet")
    return str(out), staged


def _drop(folder, staged, tables, parts):
    for table in tables:
        for i in parts:
            pq.write_table(staged[table][i], os.path.join(folder, f"{table}-part{i}.parquet"))


def test_streams_resume_and_ignore_replays(spark, feed, tmp_path):
    folder, staged = feed
    con = duckdb.connect()
    src = data_dir("odd")
    for t in ["charges", "user_info", "circles", "app_sessions", "memberships", "charge_categories"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{src}/{t}.parquet')")
    for name, tables in FEEDS.items():
        feed_dir = tmp_path / name
        feed_dir.mkdir()
        os.link(f"{folder}/charge_categories.parquet", feed_dir / "charge_categories.parquet")
        run = getattr(jobs, name)
        glob = "*-part*.parquet"
        _drop(str(feed_dir), staged, tables, [0])
        run(spark, str(feed_dir), store=str(tmp_path / "store"), file_glob=glob, max_files_per_trigger=1).collect()
        _drop(str(feed_dir), staged, tables, [1, 2, 3])
        df = run(spark, str(feed_dir), store=str(tmp_path / "store"), file_glob=glob, max_files_per_trigger=1)
        got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
        rel = con.execute(sql_for(name))
        expected = Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())
        assert df.columns == [d[0] for d in rel.description], name
        assert got == expected, (name, list((got - expected).items())[:3], list((expected - got).items())[:3])


def test_the_latest_row_of_each_key_is_read(spark, tmp_path):
    from ledgerpulse.streaming.feeds import read_latest, write_slice

    path, schema, expected = str(tmp_path / "log"), "k long, v long", {}
    batches = [[(k, b * 100 + k) for k in range(b % 3, 12, 2 + b % 2)] for b in range(4)]
    for b, rows in [*enumerate(batches), (3, batches[3]), (4, [])]:  # batch 3 is delivered twice, batch 4 is empty
        write_slice(spark.createDataFrame(rows, schema), path, b)
        expected.update(dict(rows))
        assert {r.k: r.v for r in read_latest(spark, path, ["k"], schema).collect()} == expected


def test_a_stream_keeps_its_place_in_another_working_folder(spark):
    from ledgerpulse.streaming.feeds import stream_home

    assert stream_home(spark, "/s", "r", "/data/x") == stream_home(spark, "/s", "r", "file:/data/x")
    assert stream_home(spark, "/s", "r", "/data/x") != stream_home(spark, "/s", "r", "/data/y")
