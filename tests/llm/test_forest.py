"""The LSH forest against brute force over made-up texts."""

from __future__ import annotations

import random

import pytest

from ledgerpulse.llm.forest import near_duplicates
from tests.helpers import rows


def brute_force(texts: dict[int, str | None], words: int = 4, percent: int = 80) -> dict[int, tuple[int, int]]:
    """doc_id -> (number of shingles, least doc_id of its component), by comparing all pairs."""
    sets = {}
    for doc_id, text in texts.items():
        parts = (text or "").lower().split()
        sets[doc_id] = {tuple(parts[i:i + words]) for i in range(max(len(parts) - words + 1, 1))} if parts else set()
    least = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = sorted((least[a], least[b]))[::-1]
                least = {d: new if c == old else c for d, c in least.items()}
    return {d: (len(sets[d]), least[d]) for d in sets}


def edited(words, random_: random.Random, copies: int, length: int, edits: int) -> list[str]:
    """Copies of one made-up text, each with up to ``edits`` words replaced."""
    base, made = words(length), []
    for _ in range(copies):
        copy = list(base)
        for place in random_.sample(range(length), random_.randint(0, edits)):
            copy[place] = f"x{random_.randrange(10**6)}"
        made.append(" ".join(copy))
    return made


@pytest.mark.parametrize("limit", [1_000_000, 3_000])
def test_components_equal_all_pairs(spark, words, limit):
    """With the low limit crowded regions are dealt into parts."""
    random_ = random.Random(5)
    texts = [" ".join(words(random_.randint(1, 60))) for _ in range(60)]
    for length in (5, 12, 60, 200):
        texts += edited(words, random_, 12, length, length // 20 + 1)
    texts += edited(words, random_, 70, 90, 1) + [None, "", " \n", "one", "ONE", "one two", "a b c d", "A b c D a b c d"]
    random_.shuffle(texts)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(documents, limit=limit).collect()}
    assert found == brute_force(dict(enumerate(texts)))


def test_pairs_in_a_crowd_of_similar_texts_are_found(spark, words):
    """Made-up texts that all resemble each other, but reach the threshold only two by two."""
    common = words(150)
    texts = []
    for i in range(100):
        pair = [f"p{i}x{j}" for j in range(12)]
        texts += [" ".join(common + pair + [f"o{i}x{side}x{j}" for j in range(15)]) for side in "ab"]
    expected = brute_force(dict(enumerate(texts)))
    assert len({least for _, least in expected.values()}) == 100
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(documents, limit=5_000).collect()}
    assert found == expected


def test_alike_crowd_is_dealt_into_blocks(spark, words):
    """Sets that agree on every prefix stay one component though no task sees them all."""
    base = " ".join(words(4000))
    documents = spark.createDataFrame([(i, f"{base} end{i}") for i in range(40)], "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicates(documents, limit=30_000).collect()} == {0}


def test_odd_rows(spark, odd_documents, no_documents):
    found = rows(near_duplicates(odd_documents))
    assert [r for r in found if r[0] == 5] == [(5, 1, 5, True)] * 2
    assert (1, 0, 1, True) in found and (None, 0, None, False) in found and (None, 1, None, False) in found
    assert len(found) == odd_documents.count()
    assert rows(near_duplicates(no_documents)) == []
