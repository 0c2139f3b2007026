from __future__ import annotations

import pytest
from ledgerpulse.llm.mixing import fill_targets, mix_sources


def plain_targets(sizes, weights, total, most=3.0):
    targets, free = {}, {s for s in sizes if weights[s] > 0}
    while free:
        left = total - sum(targets.values())
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        full = {s for s in free if share[s] >= most * sizes[s]}
        if not full:
            return targets | share
        targets |= {s: most * sizes[s] for s in full}
        free -= full
    return targets


@pytest.mark.parametrize("fraction", [0.4, 1.0, 2.5, 9.0])
def test_targets_are_filled_up_to_their_caps(spark, fraction):
    sizes, weights = {"a": 10, "b": 500, "c": 40, "d": 3000, "e": 7}, {"a": 5.0, "b": 1.0, "c": 2.0, "d": 1.0, "e": 0.0}
    table = spark.createDataFrame([(s, weights[s], sizes[s]) for s in sizes], "source string, weight double, source_size long")
    total = fraction * sum(sizes.values())
    found = {r.source: r.target for r in fill_targets(table, total).collect()}
    assert found == pytest.approx({"e": 0.0} | plain_targets(sizes, weights, total))


def test_mix_meets_its_targets_and_repeats_exactly(spark):
    rows = [(i, "w " * (1 + i % 7), "abc"[min(i % 10 // 4, 2)] if i % 11 else None) for i in range(4000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 1), ("b", 1), ("c", 9), (None, 4)], "source string, weight int")
    found = mix_sources(documents, weights).collect()
    assert len(found) == len(rows)
    for source in ("a", "b", "c", None):
        own = [r for r in found if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].target, rel=0.01)
        assert {r.copies for r in own} <= {int(own[0].target / own[0].source_size) + i for i in (0, 1)}
    assert max(r.copies for r in found) == 3
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(documents.repartition(7), weights).collect()))


@pytest.mark.parametrize("seed", range(4))
def test_a_very_long_text_does_not_keep_a_source_from_its_target(spark, seed):
    """One text holds a third of its source's words, and the target asks for half or for nine tenths of them."""
    rows = [(0, "w " * 6000, "a")] + [(i, "w " * (10 + i % 5), "a") for i in range(1, 1001)] + [(9000, "w " * 100_000, "b")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    for share in (0.5, 0.9):
        size = sum(len(t) // 2 for _, t, s in rows if s == "a")
        found = mix_sources(documents, weights, fraction=share * size / (size + 100_000), seed=seed).filter("source = 'a'").collect()
        assert sum(r.size * r.copies for r in found) == pytest.approx(share * size, abs=10)
        assert {r.copies for r in found} == {0, 1}


def test_odd_rows_and_no_rows(spark, odd_documents, no_documents):
    weights = spark.createDataFrame([("a", 1), (None, 1)], "source string, weight int")
    found = mix_sources(odd_documents, weights).collect()
    assert len(found) == odd_documents.count()
    assert all(r.copies == 0 for r in found if r.source in ("b", "c"))
    assert mix_sources(no_documents, weights).count() == 0
