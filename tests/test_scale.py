"""Hot keys: one key that holds a large share of the rows must not keep them in one task."""

from __future__ import annotations

import pytest

from ledgerpulse.functions.windows import HourlyRuns
from ledgerpulse.operators import activity as A
from ledgerpulse.operators import attribution as R
from ledgerpulse.operators.components import connected_components
from ledgerpulse.session import materialize
from ledgerpulse.sources.tables import tables_from_frames, tables_from_rows

ROWS = 120_000


@pytest.fixture()
def small_partitions(spark):
    """Treat a few dozen kilobytes as a skewed partition and broadcast nothing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "30k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_promoters_invitees_are_split(spark, small_partitions):
    """Made-up memberships: user 1 invited half of all users, the others few each."""
    rows = spark.range(2, ROWS).selectExpr(
        "id", "xxhash64(id) AS user_id", "1L AS account_id", "IF(id % 2 = 0, 1L, id % 5000) AS invite_user_id", "0 AS is_dummy", "5L AS create_time")
    rows = materialize(rows.repartition(8))
    tier2 = materialize(spark.range(1, 5000).selectExpr("id AS user_id", "0L AS invite_user_id", "5L AS create_time"))
    assert "skew=true" in _final_plan(R.tier3_rows(rows, tier2))

    empty = tables_from_rows(spark, {})
    t = tables_from_frames({
        **{n: getattr(empty, n) for n in ("charges", "circle_charges", "app_sessions", "charge_categories", "circle_classes")},
        "memberships": rows,
        "user_info": materialize(rows.selectExpr("user_id", "'web' AS reg_from", "7000L AS reg_time")),
        "circles": materialize(tier2.selectExpr("user_id AS account_id", "user_id AS create_user_id", "1L AS cate_class_id",
                                                "0 AS is_delete", "create_time", "'' AS title")),
    })
    assert "skew=true" in _final_plan(A.owner_invites(t, HourlyRuns.single(10000)))


def test_one_giant_component(spark, small_partitions):
    links = spark.range(1, ROWS).selectExpr("id AS a", "IF(id % 3 = 0, 0L, id - 1) AS b")
    found = connected_components(links)
    assert found.groupBy("component").count().collect() == [(0, ROWS)]
