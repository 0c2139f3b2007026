from __future__ import annotations

import random
from itertools import combinations

from ledgerpulse.llm.contamination import REPLACED, WINDOW, benchmark_overlaps, decontaminate, least_equal, masks


def test_a_mask_fits_between_any_replaced_words():
    for length in range(1, 21):
        for replaced in combinations(range(min(length, WINDOW)), min(length, WINDOW) - least_equal(length)):
            assert any(not {at + i for i in mask} & set(replaced)
                       for mask in masks(length) for at in range(min(length, WINDOW) - max(mask))), (length, replaced)


def laid_over(document, wanted):
    """Whether a document overlaps an item, by comparing them at every offset."""
    width = min(WINDOW, len(wanted))
    flags = [[0 <= o + i < len(document) and document[o + i] == w for i, w in enumerate(wanted)]
             for o in range(-len(wanted), len(document))]
    return any(sum(f[k:k + width]) >= least_equal(len(wanted)) for f in flags for k in range(len(wanted) - width + 1))


def compare_with_all_offsets(spark, items, texts):
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(90, None), (None, "")], "item_id long, text string")
    documents = spark.createDataFrame([(n, ", ".join(t).title()) for n, t in enumerate(texts)], "doc_id long, text string")
    expected = {(n, i) for n, t in enumerate(texts) for i, w in items if laid_over(t, w)}
    assert {(r.doc_id, r.item_id) for r in benchmark_overlaps(documents, benchmark).collect()} == expected
    clean = {r.doc_id for r in decontaminate(documents, benchmark).collect()}
    assert clean == set(range(len(texts))) - {n for n, _ in expected}
    return benchmark, documents, expected


def test_every_allowed_replacement_in_items_of_all_lengths(spark, words):
    """Each document holds one item with as many words replaced as allowed, or one more, at every choice of places."""
    items = [(n, [f"{w}{n}" for w in words(n)]) for n in range(1, 21)]
    texts = []
    for n, text in items:
        allowed = n - least_equal(n) if n <= WINDOW else REPLACED
        for changes in (allowed, allowed + 1):
            for places in list(combinations(range(min(n, WINDOW)), changes))[:80]:
                texts.append(words(3) + ["replaced" if i in places else w for i, w in enumerate(text)] + words(n % 4))
    benchmark, documents, expected = compare_with_all_offsets(spark, items, texts)
    longer = {(r.doc_id, r.item_id) for r in benchmark_overlaps(documents, benchmark, shortest=8).collect()}
    assert longer == {(n, i) for n, i in expected if i >= 8}


def test_overlaps_with_replaced_words(spark, words):
    random_ = random.Random(5)
    items = [(i, words(n)) for i, n in enumerate([13, 14, 20, 45, 8, 12, 3])]
    texts = []
    for n in range(240):
        passage = list(random_.choice(items)[1])
        for at in random_.sample(range(len(passage)), min(random_.randint(0, 4), len(passage))):
            passage[at] = "replaced"
        around = words(60)
        texts.append(around[:n % 50] + passage + around[n % 50:])
    compare_with_all_offsets(spark, items, texts)


def test_odd_rows_and_no_rows(spark, odd_documents, no_documents):
    benchmark = spark.createDataFrame([(1, "word word word word word word word word"), (1, None), (None, "a b c d e f g h")],
                                      "item_id long, text string")
    assert {r.doc_id for r in benchmark_overlaps(odd_documents, benchmark).collect()} == {6}
    kept = decontaminate(odd_documents, benchmark)
    assert kept.columns == odd_documents.columns
    assert kept.count() == odd_documents.count() - 1
    assert decontaminate(odd_documents, benchmark.limit(0)).count() == odd_documents.count()
    assert benchmark_overlaps(no_documents, benchmark).count() == 0
