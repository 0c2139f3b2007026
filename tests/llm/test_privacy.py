from __future__ import annotations

import re

from ledgerpulse.llm.privacy import PATTERNS, STRICT, find_personal_data, labeler_reliability, propose_spans

#: The strict rules in their plain form.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Invented personal data among look-alikes.
TEXTS = [
    "Write to a.b+c@mail.example.com, x@y and d@e@f.org.uk; a@b.c_d@e.f", "\U0001f600 1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 001.002.003.004",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112, 4111  1111 1111 1111 and 5500005555555559.", "call +1 (535) 555-5412 or +49 30 1234567-, +12 3",
    'the api token = "4534254f83b7e27b3670756d7cab6da61ccfcea9" ends', "plain words only", "", None, "7" * 20_000, "a" * 20_000 + "@b", "1.2.3.4",
]


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else (int(c) * 2 - 9 if c > "4" else int(c) * 2) for i, c in enumerate(reversed(digits))) % 10 == 0


def holds(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": all(int(p) <= 255 for p in match.split(".")) if kind == "ip" else False,
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def test_strict_spans_match_the_plain_rules(spark):
    documents = spark.createDataFrame([*enumerate(TEXTS), (10, "1.2.3.4"), (None, "1.2.3.4")], "doc_id long, text string").selectExpr("*", "1 as kind", "2 as spans")
    found = find_personal_data(documents).collect()
    assert len(found) == len(TEXTS) + 2
    for row in found:
        text = (TEXTS[row.doc_id] if row.doc_id is not None else "1.2.3.4") or ""
        expected = sorted((m.start(), i, kind, m.end()) for i, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text) if holds(kind, m[0]))
        assert [(s.start, s.kind, s.end) for s in row.spans if s.strict] == [(a, kind, b) for a, _, kind, b in expected]
        assert all(text[s.start:s.end] == s.match for s in row.spans)
    assert "secret" in {s.kind for r in found if r.doc_id == 4 for s in r.spans}
    assert find_personal_data(documents.limit(0)).count() == 0
    assert list(PLAIN) == list(STRICT)


def test_a_text_is_searched_once_for_each_kind(spark):
    """Made-up texts without personal data, empty ones and none; the plan names each search and each cut once."""
    documents = spark.createDataFrame([(1, "a @ b + c . d 5"), (2, ""), (3, None), (None, "@")], "doc_id long, text string")
    spans = propose_spans(documents)
    assert spans.count() == 0
    plan = spans._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == plan.count("split(text") == len(PATTERNS)


def test_unreliable_labelers_lose_weight():
    votes = [((1, 1, 1), 400), ((1, 1, -1), 380), ((-1, -1, 1), 390), ((-1, -1, -1), 410), ((0, 0, 1), 10)]
    truth = labeler_reliability(votes)
    assert truth[1, 1, -1] > 0.9 and truth[-1, -1, 1] < 0.1 and 0.3 < truth[0, 0, 1] < 0.7
