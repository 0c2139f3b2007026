"""Clean and quarantined rows, and how the rows travel to be split."""

from __future__ import annotations

from ledgerpulse.plans import cleaning
from ledgerpulse.sources.sinks import TableStore
from ledgerpulse.sources.tables import tables_from_rows


def test_rows_are_set_aside_with_every_reason(spark, scratch_dir):
    """Made-up rows: repeated, contradictory, without a key, a circle or a charge."""
    t = tables_from_rows(spark, {
        "circles": [(1, 1, 1, 0, 5, "a"), (1, 1, 1, 0, 5, "a"), (None, 1, 1, 0, 5, "b"), (None, 1, 1, 0, 5, "c")],
        "charges": [(1, 1, 1, 1, 0, 5, 5, None), (1, 1, 1, 1, 0, 5, 5, None), (2, 1, 1, 1, 0, 5, 5, "x"), (2, 1, 9, 1, 0, 5, 5, "x"),
                    (3, 1, None, 1, 0, 5, 5, "")],
        "circle_charges": [(1, 1, 1), (1, 1, 1), (None, 3, 1), (1, None, 1), (9, 8, 1)],
    })
    store = TableStore(spark, scratch_dir)
    counts = {r[0]: tuple(r)[1:] for r in cleaning.clean_tables_publish(t, store).collect()}
    assert counts == {"user_info": (0, 0, 0, 0), "memberships": (0, 0, 0, 0), "app_sessions": (0, 0, 0, 0),
                      "circles": (4, 1, 0, 3), "charges": (5, 1, 2, 2), "circle_charges": (5, 1, 2, 2)}
    aside = {(r.charge_id, r.account_id): r.reasons for r in store.read("quarantine_charges").collect()}
    assert aside == {(2, 1): ["contradictory key"], (2, 9): ["contradictory key", "unknown circle"]}
    aside = {(r.charge_id, r.account_id): r.reasons for r in store.read("quarantine_circle_charges").collect()}
    assert aside == {(None, 1): ["unknown charge"], (8, 9): ["unknown circle", "unknown charge"]}
    assert {r.charge_id for r in store.read("clean_charges").collect()} == {1, 3}


def test_rows_stay_in_place_when_few_are_faulty(spark, monkeypatch):
    """A short list of faulty keys goes to the rows, however large the tables are."""
    empty = tables_from_rows(spark, {})
    rows = spark.range(20_000)
    t = cleaning.Tables(**{**vars(empty), "circles": rows.selectExpr(
        "id AS account_id", "id AS create_user_id", "1L AS cate_class_id", "0 AS is_delete", "5L AS create_time", "'' AS title"),
        "memberships": rows.selectExpr("id", "id AS user_id", "id + 5 AS account_id", "id AS invite_user_id", "0 AS is_dummy", "5L AS create_time")})
    plans = []
    monkeypatch.setattr(cleaning, "materialize", lambda df, store=cleaning.materialize: (
        plans.append(df._jdf.queryExecution().executedPlan().toString()), store(df))[1])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        assert cleaning.split_rows(t, "memberships").filter("size(reasons) > 0").count() == 5
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plans[-1].count("LeftOuter, BuildRight") == 2, plans[-1]
