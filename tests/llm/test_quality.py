from __future__ import annotations

from ledgerpulse.llm.quality import ngrams, score_quality, train_quality


def corpus(words, n):
    """Invented prose with label 1 and three kinds of junk with label 0."""
    junk = (lambda w: "!! ".join(w).upper(), lambda w: " | ".join(w), lambda w: " ".join([w[0]] * len(w)))
    rows = []
    for i in range(n):
        text = words(20 + i % 90)
        rows.append((i, junk[i // 15 % 3](text), 0) if i % 5 == 0 else (i, ". ".join(" ".join(text[j:j + 9]) for j in range(0, len(text), 9)), 1))
    return rows


def test_held_out_documents_are_told_apart(spark, words):
    rows = corpus(words, 900)
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, label) for i, _, label in rows if i % 3] + [(None, 1), (1, None)], "doc_id long, quality int")
    scored = {r.doc_id: r.score for r in score_quality(documents, train_quality(documents, labels)).collect()}
    right = [(scored[i] >= 0.5) == bool(label) for i, _, label in rows if i % 3 == 0]
    assert sum(right) / len(right) > 0.97


def test_odd_rows_and_no_rows(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(5, 1), (6, 0), (None, 1)], "doc_id long, quality int")
    weights = train_quality(odd_documents, labels)
    found = score_quality(odd_documents, weights)
    assert found.columns == odd_documents.columns
    assert all(0 <= r.score <= 1 for r in found.collect())
    assert {r.score for r in score_quality(odd_documents, train_quality(no_documents, labels)).collect()} == {0.5}
    assert score_quality(no_documents, weights).count() == 0
    assert len(ngrams(None)) == len(ngrams(" \n")) == 0
