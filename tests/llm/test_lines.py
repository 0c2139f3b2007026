from __future__ import annotations

import pytest

from ledgerpulse.llm.lines import strip_boilerplate, widespread_lines


def test_spread_is_exact_around_the_threshold(spark):
    rows = [(line, site) for line in range(1, 41) for site in range(line) for _ in range(2)]
    found = {r.line for r in widespread_lines(spark.createDataFrame(rows, "line long, site long"), min_sites=12).collect()}
    assert found == set(range(12, 41))


def test_boilerplate_goes_and_copies_stay(spark, words):
    page = lambda: " ".join(words(30))
    copied = "\n".join(page() for _ in range(4))
    rows = [(i, f"Accept all cookies\n{page()}\n\n{page()}\n  ACCEPT all cookies ", f"s{i % 8}") for i in range(40)]
    rows += [(100 + i, copied, f"s{i % 8}") for i in range(16)]
    rows += [(200, f"Accept all cookies\n{page()}\nseen on few sites", "s1"), (201, f"{page()}\nseen on few sites", "s2")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as removed_lines", "2 as line")
    found = {r.doc_id: r for r in strip_boilerplate(documents, min_sites=5).collect()}
    for doc_id, text, _ in rows:
        kept = text if 100 <= doc_id < 200 else "\n".join(x for x in text.split("\n") if x.strip().lower() != "accept all cookies")
        assert found[doc_id].text == kept
        assert found[doc_id].removed_lines == text.count("\n") - kept.count("\n")


@pytest.mark.parametrize("seed", range(6))
def test_short_pages_are_cleaned_and_edited_copies_stay(spark, new_words, seed):
    words = new_words(seed)
    page = lambda n: " ".join(words(n))
    banner, footer = page(55), "\n".join(page(12) for _ in range(4))
    short = [f"{banner}\n{page(40)}\n{footer}" for _ in range(30)] + [f"{banner}\ntiny page", banner]
    article = [words(25) for _ in range(12)]
    edited = []
    for i in range(30):
        lines = [list(line) for line in article]
        for n in range(i % 6):
            lines[(i * 5 + n * 7) % 12][(i + n) % 25] = f"edit{i}"
        edited.append("\n".join(map(" ".join, lines)))
    mirrors = "\n".join(page(25) for _ in range(12))
    edited += [f"{page(10)}\n{mirrors}" for _ in range(20)]
    rows = [(i, text, f"s{i % 8}") for i, text in enumerate(short + edited)]
    found = {r.doc_id: r.text for r in strip_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [found[i] for i in range(32)] == [text.split("\n")[1] for text in short[:31]] + [""]
    assert [found[i] for i in range(32, len(rows))] == edited


def test_odd_rows_and_no_rows(odd_documents, no_documents):
    found = strip_boilerplate(odd_documents, min_sites=2)
    assert found.columns == [*odd_documents.columns, "removed_lines"]
    assert sorted(map(str, found.drop("removed_lines").collect())) == sorted(map(str, odd_documents.collect()))
    assert strip_boilerplate(no_documents).count() == 0
