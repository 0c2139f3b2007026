"""Personal data in texts, found by weak supervision.

Patterns propose spans.  Those that pass a strict rule (an address, a card
number with a right checksum) always count.  Looser proposals, such as long
digit groups and key-like tokens, are judged: labelers vote from the span's
form, from small gazetteers and from the words before it;
expectation-maximisation estimates how reliable each labeler is from their
agreements alone; and a logistic classifier trained on the resulting
probabilities decides.  Votes and features take few values, so both fits work
on counts of their combinations.
"""

from __future__ import annotations

from functools import reduce
from math import exp, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

#: Kinds of span in the order in which spans at the same place are listed; the first four have strict rules.
KINDS = ("email", "ip", "card", "phone", "account", "secret")
STRICT = KINDS[:4]

#: What proposes spans.  Repetitions are possessive and cannot start inside a run, so long runs take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_/+=-])(?=[A-Za-z_/+=-]*+[0-9])(?=[0-9_/+=-]*+[A-Za-z])[A-Za-z0-9_/+=-]{20,}+",
}
#: A character without which a pattern matches nothing.
NEEDED = {"email": "@", "ip": ".", "phone": "+"}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

#: Words that announce personal data or credentials (English, German, French, Spanish).
CUES = (
    "account", "card", "iban", "key", "konto", "karte", "carte", "compte", "cuenta", "tarjeta", "number", "nummer",
    "password", "passwort", "secret", "token", "api", "ssn", "passport",
)
#: First digits of payment cards: Visa, Mastercard, American Express, Diners Club, JCB, Discover.
ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[04-9]|6)"
#: Prefixes of published keys and tokens.
KEY_PREFIXES = r"^(?:sk-|pk-|ghp_|gho_|xox[abp]-|AKIA|AIza|eyJ)"
_CONTEXT = 24


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn checksum."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: F.when(d == "", 0).otherwise(F.ascii(d) - 48))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def _searched(documents: DataFrame) -> DataFrame:
    """(doc_id, text_hash) with each kind's matches and the pieces of text between them.

    A text is searched once for a kind, and only if it has the character that
    every match needs; it is cut up only where something was found.
    """
    none = F.array().cast("array<string>")

    def found(kind: str) -> Column:
        matches = F.regexp_extract_all("text", F.lit(PATTERNS[kind]), F.lit(0))
        return F.when(F.col("text").contains(NEEDED[kind]), matches).otherwise(none) if kind in NEEDED else F.coalesce(matches, none)

    return documents.select(
        "doc_id", "text", F.xxhash64("text").alias("text_hash"), *[found(k).alias(f"{k}_found") for k in PATTERNS]
    ).select(
        "doc_id", "text_hash", *[f"{k}_found" for k in PATTERNS],
        *[F.when(F.size(f"{k}_found") > 0, F.split("text", p, -1)).otherwise(none).alias(f"{k}_gaps") for k, p in PATTERNS.items()])


def _proposals(kind: str) -> Column:
    """All matches of a kind's pattern, each with what lies between it and the one before."""
    gaps, found = F.col(f"{kind}_gaps"), F.col(f"{kind}_found")
    both = F.arrays_zip(gaps.alias("gap"), found.alias("match"), F.slice(gaps, 2, 2**31 - 1).alias("next"))
    return F.transform(both, lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("place"), F.length(x["gap"]).cast("long").alias("gap"), x["match"].alias("match"),
        F.lower(F.right(x["gap"], F.lit(_CONTEXT))).alias("before"), F.coalesce(F.left(x["next"], F.lit(1)), F.lit("")).alias("after")))


def propose_spans(documents: DataFrame) -> DataFrame:
    """(doc_id, text_hash, kind, start, end, match, before, after, strict) of every proposed span.

    Places count code points from 0, ends are exclusive.  ``before`` holds up
    to 24 lower-case characters in front of the span, ``after`` the next one.
    Rows that repeat an id and text are taken once.
    """
    proposed = (
        _searched(documents).select("doc_id", "text_hash", F.explode(F.concat(*[_proposals(k) for k in PATTERNS])).alias("span"))
        .select("doc_id", "text_hash", "span.*").filter(F.col("match").isNotNull()).distinct()
    )
    length = F.length("match").cast("long")
    upto = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    digits = F.regexp_replace("match", "[^0-9]", "")
    n = F.length(digits)
    card = (F.col("kind") == "card") & F.when(n.between(14, 19), _luhn(digits)).otherwise(False)
    strict = (
        (F.col("kind") == "email") | card | ((F.col("kind") == "phone") & n.between(10, 15))
        | ((F.col("kind") == "ip") & F.col("match").rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
    )
    apart = ~F.right("before", F.lit(1)).rlike(r"[\p{L}0-9+.]") & ~F.col("after").rlike(r"\p{L}")
    placed = proposed.withColumn("end", F.sum(F.col("gap") + length).over(upto)).withColumn("strict", strict)
    return placed.select(
        "doc_id", "text_hash",
        F.when((F.col("kind") == "card") & ~F.col("strict"), "account").otherwise(F.col("kind")).alias("kind"),
        (F.col("end") - length).alias("start"), "end", "match", "before", "after", "strict",
    ).filter(F.col("strict") | (F.col("kind") == "secret") | ((F.col("kind") == "account") & n.between(9, 19) & apart))


def _votes() -> dict[str, Column]:
    """Labelers: 1 for personal data, -1 against, 0 for no opinion."""
    last = F.right("before", F.lit(1))
    distinct = F.size(F.array_distinct(F.split("match", "")))
    bounded = last.rlike(r"^[\s\"'(:=]?$") & F.col("after").rlike(r"^[\s\"').,;:]?$")
    return {
        "form": F.when(F.col("strict"), 1).when(distinct <= 4, -1).when(F.length("match") >= 14, 1).otherwise(0),
        "gazetteer": F.when(F.col("kind").isin("card", "account"), F.when(F.col("match").rlike(ISSUERS), 1).otherwise(0))
        .when(F.col("kind") == "secret", F.when(F.col("match").rlike(KEY_PREFIXES), 1).otherwise(0))
        .when(F.col("match").rlike(r"^(?:0|127|255)\."), -1).otherwise(0),
        "context": F.when(F.col("before").rlike(rf"\b(?:{'|'.join(CUES)})\b"), 1).otherwise(0),
        "edges": F.when(bounded, 1).otherwise(-1),
    }


def _features() -> dict[str, Column]:
    """0/1 traits of a span on which the final classifier decides."""
    match = F.col("match")
    return {
        **{kind: F.col("kind") == kind for kind in KINDS},
        "long": F.length(match) >= 14, "very long": F.length(match) >= 32,
        "varied": F.size(F.array_distinct(F.split(match, ""))) > 4,
        "cue": F.col("before").rlike(rf"\b(?:{'|'.join(CUES)})\b"),
        "quoted": F.right("before", F.lit(1)).isin("'", '"'),
        "after letter": F.right("before", F.lit(1)).rlike(r"^[\p{L}0-9+.@/#-]$"),
        "before letter": F.col("after").rlike(r"^[\p{L}0-9@/#-]$"),
    }


def labeler_reliability(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability of personal data for each combination of votes, by expectation-maximisation.

    ``patterns`` lists combinations with their counts.  The first guess is the
    majority of votes; then the labelers' error rates and the probabilities
    are estimated from each other in turn.  A vote of 0 says nothing.
    """
    truth = {votes: 1 / (1 + exp(-2 * sum(votes))) for votes, _ in patterns}
    for _ in range(rounds if patterns else 0):
        total = sum(n for _, n in patterns)
        share = (sum(n * truth[v] for v, n in patterns) + 1) / (total + 2)
        rates = []
        for j in range(len(patterns[0][0])):
            seen = [[2.0, 1.0], [1.0, 2.0]]  # [is personal][voted for]: a weak belief that labelers are right
            for votes, n in patterns:
                if votes[j]:
                    seen[1][votes[j] > 0] += n * truth[votes]
                    seen[0][votes[j] > 0] += n * (1 - truth[votes])
            rates.append([[x / sum(row) for x in row] for row in seen])
        for votes, _ in patterns:
            odds = log(share / (1 - share)) + sum(
                log(rate[1][v > 0] / rate[0][v > 0]) for v, rate in zip(votes, rates, strict=True) if v)
            truth[votes] = 1 / (1 + exp(-max(-30.0, min(30.0, odds))))
    return truth


def fit_logistic(rows: list[tuple[tuple[bool, ...], float, float]], rounds: int = 300) -> list[float]:
    """Weights, the intercept last, for ``rows`` of (traits, count, summed probability)."""
    total = sum(n for _, n, _ in rows) or 1.0
    weights = [0.0] * (len(rows[0][0]) + 1 if rows else 1)
    for _ in range(rounds):
        slope = [0.0002 * w for w in weights]
        for traits, n, positive in rows:
            x = (*traits, True)
            p = 1 / (1 + exp(-sum(w for w, on in zip(weights, x, strict=True) if on)))
            for i, on in enumerate(x):
                slope[i] += on * (n * p - positive) / total
        weights = [w - 2.0 * g for w, g in zip(weights, slope, strict=True)]
    return weights


def judge_spans(spans: DataFrame) -> DataFrame:
    """Add ``probability`` to stored, proposed ``spans``: 1 for strict ones, else the trained classifier's."""
    votes, traits = _votes(), _features()
    known = [F.coalesce(c, F.lit(False)) for c in traits.values()]
    counted = spans.groupBy(F.array(*votes.values()).alias("votes"), F.array(*known).alias("traits")).count().collect()
    patterns: dict[tuple[int, ...], int] = {}
    for r in counted:
        patterns[tuple(r["votes"])] = patterns.get(tuple(r["votes"]), 0) + r["count"]
    truth = labeler_reliability(sorted(patterns.items()))
    weights = fit_logistic([(tuple(r["traits"]), r["count"], r["count"] * truth[tuple(r["votes"])]) for r in counted])
    odds = reduce(lambda a, b: a + b, [F.when(c, w).otherwise(0.0) for c, w in zip(known, weights, strict=False)], F.lit(weights[-1]))
    return spans.withColumn("probability", F.when(F.col("strict"), 1.0).otherwise(1 / (1 + F.exp(-odds))))


def find_personal_data(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """(doc_id, spans) for every row; spans are structs (start, kind, end, match, strict) in text order.

    Strict spans and those judged at least ``threshold`` probable are listed;
    texts without any, null and empty ones get an empty array.  Spans of
    different kinds may overlap.
    """
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    found = judge_spans(materialize(propose_spans(documents))).filter(F.col("probability") >= threshold)
    listed = found.groupBy(F.col("doc_id").alias("id"), "text_hash").agg(F.sort_array(F.collect_list(
        F.struct("start", order.alias("listed"), "kind", "end", "match", "strict"))).alias("spans"))
    rows = documents.select("doc_id", F.xxhash64("text").alias("hash"))
    return rows.join(
        materialize(listed), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("text_hash")), "left"
    ).select("doc_id", F.coalesce("spans", F.array().cast(listed.schema["spans"].dataType)).alias("spans"))
