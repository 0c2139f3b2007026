from __future__ import annotations

import random
from collections import Counter

from ledgerpulse.llm.language import UNKNOWN, learn_profiles, letter_ngrams, predict_language

#: Invented languages: syllables that their words are made of.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["sch", "en", "ung", "ber", "ich"], "cc": ["ção", "ñe", "ll", "os", "que"]}


def sentence(lang, n, random_=random.Random(2)):
    return " ".join("".join(random_.choices(SYLLABLES[lang], k=random_.randint(1, 3))) for _ in range(n)).capitalize() + "."


def test_ngrams_match_a_plain_version():
    for text in ("Ab b", "é-É  é\n12 xyz!", "\U0001f600", "a"):
        plain = Counter()
        for word in "".join(c if c.isalpha() else " " for c in text.lower()).split():
            padded = f" {word} "
            plain.update(word)
            plain.update(padded[i:i + 2] for i in range(len(padded) - 1))
            plain.update(padded[i:i + 3] for i in range(len(padded) - 2))
        grams, counts = letter_ngrams(text)
        named = Counter()
        for gram, n in zip(grams.tolist(), counts.tolist(), strict=True):
            codes = [gram >> shift & 0x1FFFFF for shift in (42, 21, 0)]
            named["".join(" " if c == 1 else chr(c) for c in codes if c)] = n
        named.pop("  ", None)
        assert named == plain


def test_held_out_texts_get_their_language(spark, odd_documents, no_documents):
    rows = [(i, sentence(lang, 5 + i % 60), lang) for i in range(200) for lang in SYLLABLES]
    documents = spark.createDataFrame([(i, text, lang) for i, (_, text, lang) in enumerate(rows)], "doc_id long, text string, lang string")
    profiles = learn_profiles(documents.filter("doc_id % 4 != 0"))
    assert set(profiles) == set(SYLLABLES)
    found = {r.doc_id: r for r in predict_language(documents, profiles).collect()}
    right = [found[i].lang_pred == rows[i][2] for i in range(0, len(rows), 4)]
    assert sum(right) / len(right) > 0.98
    odd = predict_language(odd_documents, profiles).collect()
    assert len(odd) == odd_documents.count()
    assert {(r.lang_pred, r.score) for r in odd if r.doc_id in (1, 2, 3, 7)} == {(UNKNOWN, 0.0)}
    assert all(0 <= r.score <= 1 for r in odd)
    assert learn_profiles(no_documents) == {}
    assert {r.lang_pred for r in predict_language(documents, {}).collect()} == {UNKNOWN}
