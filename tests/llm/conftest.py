"""Rows made up for the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def new_words():
    """Makes a maker of invented prose from a seed."""
    def seeded(seed):
        random_ = random.Random(seed)
        vocabulary = ["".join(random_.choices("abcdefghijklmnoprstuvw", k=random_.randint(2, 8))) for _ in range(900)]
        return lambda n: random_.choices(vocabulary, k=n)

    return seeded


@pytest.fixture()
def words(new_words):
    """A maker of invented prose that starts anew for each test."""
    return new_words(7)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, blank, repeated and long texts, null ids and sources, and columns with names used inside operators."""
    rows = [
        (1, None, None, None, None), (2, "", "en", "a", 0), (3, " \n\t ", "en", "a", 4), (4, "one", None, "b", 3),
        (5, "one two", "en", None, 7), (5, "one two", "en", None, 7), (None, "one two three four", "de", "b", 18),
        (None, None, None, None, None), (6, "word " * 30_000, "en", "a", 150_000), (7, "123 !!! ☃ \U0001f600", "en", "c", 14),
    ]
    odd = spark.createDataFrame(rows, DOCUMENTS)
    for name in ("id", "hash", "text_hash", "item", "line", "site", "slice", "words", "score", "row", "kept", "common", "copies"):
        odd = odd.selectExpr("*", f"'extra' as {name}")
    return odd


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
