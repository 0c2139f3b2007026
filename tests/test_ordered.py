"""Medians and next events against plain Python, with one group that holds most rows."""

from __future__ import annotations

import random
from statistics import median

import pytest

from ledgerpulse.operators.ordered import exact_medians, first_not_before


@pytest.mark.parametrize("width", [1, 7, 3600])
def test_medians_equal_plain_ones(spark, width):
    random_ = random.Random(width)
    groups = {("hot", 1): 3001, ("hot", 2): 2, (None, 1): 10, ("one", None): 1, ("even", 3): 400}
    rows = [(*g, random_.choice([random_.randrange(-50, 50), random_.randrange(100_000)])) for g, n in groups.items() for _ in range(n)]
    table = spark.createDataFrame(rows + [("hot", 1, None), ("nulls", 1, None)], "a string, b int, wait long")
    found = {(r.a, r.b): r["median"] for r in exact_medians(table, ["a", "b"], "wait", width).collect()}
    assert found == {g: median(w for *of, w in rows if tuple(of) == g) for g in groups}
    assert exact_medians(table.limit(0), ["a", "b"], "wait").count() == 0


def test_first_event_not_before_a_time(spark):
    random_ = random.Random(2)
    day = 86400
    events = [(1, random_.randrange(30 * day)) for _ in range(4000)]  # one busy user
    events += [(random_.randrange(2, 60), random_.randrange(5 * day)) for _ in range(300)] + [(None, 5), (3, None), (70, day), (70, day)]
    rows = [(c, u, random_.randrange(31 * day if u == 1 else 5 * day)) for u in range(1, 71) for c in ("web", None)]
    rows += [("day", 70, day), ("late", 70, day + 1), ("none", None, 3), ("never", 3, None)]
    found = first_not_before(
        spark.createDataFrame(rows, "channel string, user_id long, since long"),
        spark.createDataFrame(events, "user_id long, event long"), "user_id", after="since", found="next").collect()
    assert len(found) == len(rows)
    for r in found:
        later = [e for u, e in events if None not in (u, e, r.since) and u == r.user_id and e >= r.since]
        assert r.next == min(later, default=None), r
