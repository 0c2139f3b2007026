"""The pipeline's stages on invented documents: what each must drop, and what it must leave alone."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline


@pytest.fixture(scope="module")
def folder(spark, new_words, tmp_path_factory):
    """Prose, junk, near copies, pages with a common line and a leaked benchmark item."""
    words = new_words(7)
    prose = lambda n=120: " ".join(words(n))
    rows = [(i, f"{prose()}\nSubscribe to our newsletter\n{prose()}") for i in range(60)]
    leaked, copied = prose(20), prose(400)
    rows += [(100 + i, "!! ".join(words(60)).upper() + "!!") for i in range(20)]
    rows += [(200, copied), (201, copied), (202, copied.upper()), (300, f"{prose(50)} {leaked} {prose(50)}"), (400, None), (401, "")]
    path = str(tmp_path_factory.mktemp("corpus"))
    documents = spark.createDataFrame([(i, t, "en", f"s{i % 7}", len(t or "")) for i, t in rows],
                                      "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(not 100 <= i < 200)) for i, _ in rows], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id for r in docs.collect()})
    good = set(range(60))
    assert good | {200, 201, 202, 300} <= kept[0] and not kept[0] & set(range(100, 200))
    assert kept[1] == kept[0]
    assert not docs.filter("text LIKE '%newsletter%' OR n_chars <> length(text)").count()
    assert good | {200, 300} <= kept[2] and not kept[2] & {201, 202}
    assert kept[3] == kept[2] - {300}


def test_run_repeats_documents(spark, folder):
    mixed = pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in mixed} <= {*range(60), 200, 400, 401}
    assert len({(r.doc_id, r.copy) for r in mixed}) == len(mixed) and max(r.copy for r in mixed) <= 3


def test_odd_rows_and_no_rows(spark, folder, odd_documents, no_documents):
    for name, stage in pipeline.STAGES:
        found = stage(spark, odd_documents, folder)
        assert set(odd_documents.columns) <= set(found.columns), name
        if name in ("lines", "benchmark"):
            assert found.count() == odd_documents.count()
        elif name == "near duplicates":
            assert sorted(str(r.doc_id) for r in found.collect()) == ["1", "4", "5", "6", "7", "None", "None"]
        assert stage(spark, no_documents, folder).count() == 0


def test_texts_that_share_an_id_stay(spark, folder, words):
    """Made-up ids that repeat: different texts are kept, equal ones once."""
    one, other = " ".join(words(80)), " ".join(words(80))
    docs = spark.createDataFrame([(1, one), (1, other), (1, other), (2, one), (None, one), (None, one)], "doc_id long, text string")
    kept = pipeline.keep_one_of_near_duplicates(spark, docs, folder)
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == sorted([("1", one), ("1", other), ("None", one)])
