"""Stored jobs: refresh replaces tables, backfill resumes without losing or duplicating hours."""

from __future__ import annotations

import os

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from ledgerpulse.plans import jobs
from ledgerpulse.sources.sinks import TableStore
from ledgerpulse.sources.tables import SchemaMismatch, check_schema

HOUR = 3600


def test_hourly_refresh_twice_keeps_one_copy(spark, scratch_dir):
    folder = data_dir("sf0.001")
    first = {r[0]: r[1] for r in jobs.hourly_refresh(spark, folder, store=scratch_dir).collect()}
    second = {r[0]: r[1] for r in jobs.hourly_refresh(spark, folder, store=scratch_dir).collect()}
    assert first == second and len(first) == 9
    single = jobs.user_activity_report(spark, folder, store=scratch_dir + "/alone").count()
    assert first["user_activity_report"] == single


def test_backfill_resumes_and_matches_single_runs(spark, scratch_dir):
    folder = data_dir("sf0.001")
    end = 1741564800
    part = jobs.hourly_backfill(spark, folder, end - 2 * HOUR, end - HOUR, store=scratch_dir).collect()
    assert len(part) == 2 * 5
    full = {(r[0], r[1]): r[2] for r in
            jobs.hourly_backfill(spark, folder, end - 4 * HOUR, end, store=scratch_dir, chunk_hours=2).collect()}
    assert len(full) == 5 * 5
    for h in [end - 4 * HOUR, end - HOUR, end]:
        single = jobs.owner_activity_report(spark, folder, as_of=h, store=scratch_dir + "/single").count()
        assert full[(h, "owner_activity_report")] == single
    hist = TableStore(spark, scratch_dir).read_history("user_activity_report_history")
    per_hour = hist.groupBy("run_time").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("top"))
    assert per_hour.filter(F.col("n") != F.col("top")).count() == 0


def _counts(rows):
    return {(r.run_time, r.report): r.row_count for r in rows.collect()}


def test_backfills_of_two_inputs_share_a_store(spark, scratch_dir):
    hours = (1741564800 - HOUR, 1741564800)
    for folder in (data_dir("sf0.001"), data_dir("sf0.01"), data_dir("sf0.001")):
        found = _counts(jobs.hourly_backfill(spark, folder, *hours, store=scratch_dir))
        for hour in hours:
            single = jobs.user_activity_report(spark, folder, as_of=hour, store=f"{scratch_dir}/single").count()
            assert found[hour, "user_activity_report"] == single


def test_stopped_backfill_resumes_and_finished_one_starts_anew(spark, scratch_dir, monkeypatch):
    folder, end, built = data_dir("sf0.001"), 1741564800, []
    reports = dict(jobs.hourly.HOURLY_REPORTS)

    def build(t, runs, tz, stop_at=end - HOUR):
        built.append(runs.first)
        if runs.first == stop_at and len(built) == 3:
            raise RuntimeError("stopped")
        return reports["circle_class_report"](t, runs, tz)

    monkeypatch.setattr(jobs.hourly, "HOURLY_REPORTS", {"circle_class_report": build})
    run = lambda: _counts(jobs.hourly_backfill(spark, folder, end - 3 * HOUR, end, store=scratch_dir, chunk_hours=1))
    with pytest.raises(RuntimeError, match="stopped"):
        run()
    full = run()
    assert built == [end - 3 * HOUR, end - 2 * HOUR, end - HOUR, end - HOUR, end]
    assert run() == full and len(full) == 4
    assert built[5:] == [end - h * HOUR for h in (3, 2, 1, 0)]


def test_snapshots_are_named_and_survive_a_failed_write(spark):
    store = TableStore(spark)
    for n in (3, 5):
        assert store.publish(spark.range(n), "snapshot_test").count() == n
        assert spark.table("snapshot_test").count() == store.read("snapshot_test").count() == n
    with pytest.raises(Exception, match="made up"):
        store.publish(spark.range(9).selectExpr("id", "raise_error('made up') AS x"), "snapshot_test")
    assert spark.table("snapshot_test").count() == store.read("snapshot_test").count() == 5


def test_jobs_open_only_the_tables_they_read(spark, scratch_dir):
    os.symlink(f"{data_dir('sf0.001')}/memberships.parquet", f"{scratch_dir}/memberships.parquet")
    assert jobs.referral_leaderboard(spark, scratch_dir, as_of=1741564800, store=f"{scratch_dir}/store").count() > 0
    assert jobs.first_memberships(spark, scratch_dir).count() > 0


def test_type_mismatch_fails(spark):
    bad = spark.createDataFrame([("1", "web", 5)], "user_id string, reg_from string, reg_time long")
    try:
        check_schema("user_info", bad)
    except SchemaMismatch as e:
        assert "user_info.user_id" in str(e)
    else:
        raise AssertionError("a string user_id must be rejected")
