"""Language identification by rank-order profiles.

A profile is a language's most frequent letter n-grams in order of frequency.
A text is given the language whose profile is least out of place: the summed
differences between the ranks of the text's own most frequent n-grams and
their ranks in the profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: N-grams in a profile, and compared of each text.
PROFILE = 400
UNKNOWN = "und"
_EDGE = 1  # stands for whatever separates words
_MERGE_AT = 2_000_000

#: Language names with their profiles: n-gram codes in ascending order and the rank of each.
Profiles = dict[str, tuple[np.ndarray, np.ndarray]]


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three letters in a whole text, as numbers, with their counts.

    Case is ignored, words are padded with one edge on either side, and no
    n-gram spans two words.  A text without letters, or null, has none.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    padded = np.concatenate(([_EDGE], np.where(letter, codes, _EDGE), [_EDGE])).astype(np.int64)
    one = padded[np.append(True, (padded[1:] != _EDGE) | (padded[:-1] != _EDGE))]
    two = (one[:-1] << 21) + one[1:]
    three = ((two[:-1] << 21) + one[2:])[one[1:-1] != _EDGE]
    return np.unique(np.concatenate((one[one != _EDGE], two, three)), return_counts=True)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parts: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
    held: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            grams, counts = letter_ngrams(text)
            parts.setdefault(lang, []).append((grams, counts))
            held[lang] = held.get(lang, 0) + len(grams)
            if held[lang] > _MERGE_AT:
                grams, counts = _merged(parts.pop(lang))
                held[lang] = 0
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})
    for lang, found in parts.items():
        grams, counts = _merged(found)
        yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})


def learn_profiles(documents: DataFrame, size: int = PROFILE) -> Profiles:
    """Profiles of every ``lang`` in ``documents``, counted over all their whole texts.

    Rows without a language or text teach nothing.  Ties in frequency go to the
    n-gram with the smaller code.
    """
    known = documents.select("lang", "text").dropna()
    counts = known.mapInPandas(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    top = counts.withColumn("rank", rank).filter(F.col("rank") < size).drop("n").orderBy("lang", "gram").toPandas()
    return {lang: (rows["gram"].to_numpy(), rows["rank"].to_numpy()) for lang, rows in top.groupby("lang")}


def identify(text: str | None, profiles: Profiles, size: int = PROFILE) -> tuple[str, float]:
    """The language whose profile fits best, and how well: 1 for the same order, 0 for nothing in common."""
    grams, counts = letter_ngrams(text)
    if not len(grams) or not profiles:
        return UNKNOWN, 0.0
    grams = grams[np.argsort(-counts, kind="stable")[:size]]
    ranks = np.arange(len(grams))
    best, least = UNKNOWN, np.inf
    for lang, (known, places) in profiles.items():
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        off = np.where(known[at] == grams, np.abs(places[at] - ranks), size).sum()
        if off < least:
            best, least = lang, off
    return best, float(1 - least / (size * len(grams)))


def predict_language(documents: DataFrame, profiles: Profiles) -> DataFrame:
    """(doc_id, lang_pred, score) for every row; ``und`` and 0 for texts without a letter."""
    shared = documents.sparkSession.sparkContext.broadcast(profiles)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([identify(t, shared.value) for t in batch], columns=["lang_pred", "score"])

    return documents.select("doc_id", predict("text").alias("found")).select("doc_id", "found.*")
