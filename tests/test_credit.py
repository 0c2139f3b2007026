"""Channel credit against paths written out and walked one by one."""

from __future__ import annotations

from collections import Counter

import pytest
from conftest import data_dir

from ledgerpulse.plans.credit import channel_conversion_credit
from ledgerpulse.sources.tables import load_tables, tables_from_rows


def walked(t) -> dict:
    """channel -> (own conversions, credit), by pushing all paths' steps through the chain with each channel removed."""
    channels: dict = {}
    for u, c, _ in t.user_info.collect():
        channels[u] = min(filter(lambda x: x is not None, (channels.get(u), c)), default=None, key=lambda x: x.encode())
    first: dict = {}
    for m in sorted(t.memberships.collect(), key=lambda m: m["id"]):
        first.setdefault(m["user_id"], m)
    parents = {u: m["invite_user_id"] for u, m in first.items() if m["is_dummy"] == 0}
    native = {s["user_id"] for s in t.app_sessions.collect() if s["device_id"]}

    def line(user):
        seen = [user]
        while parents.get(seen[-1]) != seen[-1]:
            if parents.get(seen[-1]) in (None, *seen):
                return [user]
            seen.append(parents[seen[-1]])
        return seen[::-1]

    steps: Counter = Counter()
    for user in channels:
        path = ["start", *[(channels.get(u),) for u in line(user)], "converted" if user in native else "lost"]
        steps.update(zip(path, path[1:]))
    total = Counter()
    for (a, _), n in steps.items():
        total[a] += n

    def chance(removed):
        mass, reached = {"start": 1.0}, 0.0
        while sum(mass.values()) > 1e-13:
            new: Counter = Counter()
            for (a, b), n in steps.items():
                if a in mass and b != removed:
                    new[b] += mass[a] * n / total[a]
            reached += new.pop("converted", 0)
            new.pop("lost", 0)
            mass = new
        return reached

    everyone = chance(None)
    states = {b for _, b in steps if isinstance(b, tuple)}
    effects = {c: 1 - chance(c) / everyone if everyone else 0 for c in states}
    won = sum(u in native for u in channels)
    return {c[0]: (steps[c, "converted"], won * e / sum(effects.values()) if won else 0) for c, e in effects.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_credit_equals_walked_paths(spark, scale):
    t = load_tables(spark, data_dir(scale))
    found = {r["reg_from"]: (r["own_conversions"], r["credit"]) for r in channel_conversion_credit(t).collect()}
    expected = walked(t)
    assert found.keys() == expected.keys()
    for channel, (own, credit) in expected.items():
        assert found[channel] == (own, pytest.approx(credit, abs=1e-7))
    assert sum(c for _, c in found.values()) == pytest.approx(sum(o for o, _ in found.values()))


def test_nobody_converted(spark, hand):
    assert channel_conversion_credit(tables_from_rows(spark, {})).count() == 0
    t = tables_from_rows(spark, {"user_info": [(1, "web", 5)]})
    assert [tuple(r) for r in channel_conversion_credit(t).collect()] == [("web", 0, 0.0)]
