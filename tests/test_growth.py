"""Growth reports: tier history against the tiers of each day, the board against single reports, and the circle model."""

from __future__ import annotations

import datetime as dt

import duckdb
from conftest import data_dir
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerpulse.plans import jobs
from ledgerpulse.sources.tables import load_tables

DAY = 86400


def test_board_compares_three_single_runs(spark, scratch_dir):
    folder, as_of = data_dir("sf0.01"), 1741392000
    board = {(r.report, r.item, r.measure): r for r in jobs.growth_speed_board(spark, folder, as_of, store=scratch_dir).collect()}
    for moment, run in (("this_hour", as_of), ("hour_before", as_of - 3600), ("day_before", as_of - DAY)):
        names = jobs.charge_category_report(spark, folder, as_of=run, store=f"{scratch_dir}/single").collect()
        assert {r.name: r.charge_num for r in names} == {
            item: r[moment] for (report, item, measure), r in board.items() if measure == "charge_num"}
    for r in board.values():
        assert r.hour_growth == ((r.this_hour - r.hour_before) / r.hour_before if r.hour_before else None)
        assert r.day_growth == ((r.this_hour - r.day_before) / r.day_before if r.day_before else None)


def test_circle_propensity_ranks_at_least_as_well_as_recent_charges(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    cutoff = jobs.newest_charge(t) - DAY
    live = t.charges.filter("is_delete = 0")
    recent = live.filter(F.col("add_time").between(cutoff - 7 * DAY, cutoff - 1)).groupBy("account_id").agg(
        F.countDistinct("charge_id").cast("double").alias("recent"))
    label = live.filter(F.col("add_time").between(cutoff, cutoff + DAY - 1)).select("account_id", F.lit(1.0).alias("label")).distinct()
    scored = jobs.circle_activity_propensity(spark, data_dir("sf0.01")).join(recent, "account_id", "left").join(
        label, "account_id", "left").fillna(0.0).cache()
    assert scored.count() == t.circles.filter(f"is_delete = 0 AND create_time < {cutoff}").select("account_id").distinct().count()
    auc = BinaryClassificationEvaluator(labelCol="label")
    assert auc.setRawPredictionCol("p_active").evaluate(scored) >= auc.setRawPredictionCol("recent").evaluate(scored) - 0.02
    means = scored.agg(F.avg("p_active"), F.avg("label")).first()
    assert abs(means[0] - means[1]) < 0.15
