from __future__ import annotations

import random

from ledgerpulse.operators.components import connected_components
from ledgerpulse.llm.simhash import CROWD, fingerprint, link_fingerprints, near_duplicates
from xxhash import xxh64_intdigest


def union_find(nodes, links):
    top = {n: n for n in nodes}

    def find(n):
        while top[n] != n:
            n = top[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        top[b] = a
    return {n: find(n) for n in nodes}


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c < "\x80" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64 if bits >> 63 else 0)


def test_fingerprint_matches_a_plain_version(words):
    for text in (None, "", " \n", "One", "one TWO", "Éa b\tc\nd", " ".join(words(400)), "same " * 50):
        assert fingerprint(text) == plain_fingerprint(text)


def test_links_connect_exactly_the_close_fingerprints(spark):
    random_ = random.Random(3)
    prints = {random_.getrandbits(64) for _ in range(150)}
    for base in list(prints)[:4]:  # dense groups, larger than a bucket that is compared pairwise
        prints |= {base ^ 1 << random_.randrange(64) ^ 1 << random_.randrange(64) ^ random_.choice((0, 1 << 9)) for _ in range(3 * CROWD)}
    prints = sorted(prints)
    rows = [(i, p - (1 << 64 if p >> 63 else 0)) for i, p in enumerate(prints)]
    table = spark.createDataFrame(rows, "id long, simhash long")
    for most in (0, 1, 2):
        close = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= most]
        found = [(r.a, r.b) for r in link_fingerprints(table, most).collect()]
        assert {(max(p), min(p)) for p in found} <= set(close)
        assert union_find(range(len(prints)), found) == union_find(range(len(prints)), close)


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 300)] + [(500, 400), (400, 500), (7, 7), (600, None)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 300)} | {400: 400, 500: 400}


def test_near_duplicates(spark, words, odd_documents, no_documents):
    text = words(600)
    changed = text[:300] + ["changed"] + text[301:]
    rows = [(9, " ".join(text)), (3, " ".join(text).upper()), (5, " ".join(changed)), (4, " ".join(words(600))), (8, None), (6, "")]
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[9].component_id == found[3].component_id == 3
    assert (found[5].component_id == 3) == ((found[5].simhash ^ found[9].simhash).bit_count() <= 2)
    assert found[4].component_id == 4
    assert found[8].component_id == found[6].component_id == 6
    odd = near_duplicates(odd_documents).collect()
    assert len(odd) == odd_documents.count()
    assert {r.component_id for r in odd if r.doc_id == 5} == {5}
    assert near_duplicates(no_documents).count() == 0
