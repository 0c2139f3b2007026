"""Conversation repair against a search through all cheap edits, on made-up turns."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from heapq import heappop, heappush

import pytest

from ledgerpulse.llm import repair
from ledgerpulse.llm.repair import conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def plain(turns: list[tuple]) -> tuple:
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, digest) by uniform-cost search over edit sequences."""
    turns = sorted(((t, r or " ", x or " ") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
    numbers = {t for t, _, _ in turns if t is not None}
    faults = []
    for i, (_, role, text) in enumerate(turns):
        end = text.strip(" \t\n\v\f\r")[-1:]
        again = (role, text) in [t[1:] for t in turns[:i]]
        faults.append("blank" if not end else "duplicate" if again else "truncated" if end not in ".!?" else None)
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    heap, done = [(0, "", 0, ())], set()
    while True:
        cost, audit, at, kept = heappop(heap)
        roles = "".join(r[0] for r, _ in kept)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            digest = sha256("\n".join(f"{r}:{x}" for r, x in kept).encode()).hexdigest()
            return (max(numbers, default=0) - min(numbers, default=1) + 1 - len(numbers), faults.count("blank"), faults.count("duplicate"),
                    faults.count("truncated"), illegal, cost, audit, digest)
        if (at, roles[-1:], bool(roles)) in done:
            continue
        done.add((at, roles[-1:], bool(roles)))
        steps = [(2, "I", at, (r, "")) for r in ("user", "assistant")]
        if at < len(turns):
            _, role, text = turns[at]
            steps.append((3, "D", at + 1, None))
            if faults[at] not in ("blank", "duplicate"):
                more = faults[at] == "truncated"
                steps += [(more, "K", at + 1, (role, text))] + [(2 + more, "R", at + 1, (r, text)) for r in ("user", "assistant")]
        for more, edit, to, turn in steps:
            new = kept + ((turn,) if turn else ())
            if re.fullmatch("(s?(ua)*u?)?", "".join(r[0] for r, _ in new)):
                heappush(heap, (cost + more, audit + edit, to, new))


def damaged(random_: random.Random, turns: int) -> list[tuple]:
    """A made-up conversation with wrong roles, repeated, blank and cut-off turns."""
    roles, texts = ["system", "user", "assistant", "tool", None], ["Yes.", "No!", "Why?", "and so", " ", "", None, "ok.\n"]
    return [(random_.choice([None, i, i, i, i + 1]), random_.choices(roles, [1, 6, 6, 1, 1])[0],
             random_.choice(texts) if random_.random() < 0.4 else f"Text {i}.") for i in range(turns)]


def found(spark, conversations: dict[int | None, list[tuple]]) -> dict:
    rows = [(c, *t) for c, turns in conversations.items() for t in turns]
    repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    digests = {r[0]: r[1] for r in conversation_digests(repaired.turns).collect()}
    return {r[0]: (*r[1:], digests.get(r[0], sha256(b"").hexdigest())) for r in repaired.conversations.collect()}


@pytest.mark.parametrize("piece", [512, 4])
def test_repairs_are_the_cheapest(spark, monkeypatch, piece):
    """With short pieces long conversations are parsed by several tasks in several rounds."""
    monkeypatch.setattr(repair, "PIECE", piece)
    random_ = random.Random(3)
    made = {i: damaged(random_, random_.randint(1, 9)) for i in range(150)} | {i: damaged(random_, 40) for i in range(200, 206)}
    made[None] = damaged(random_, 6)
    made[300] = [(i, ("user", "assistant")[i % 2], f"Sound {i}.") for i in range(10)]
    assert found(spark, made) == {c: plain(turns) for c, turns in made.items()}


def test_no_conversations_and_extra_columns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(empty).conversations.count() == conversation_digests(repair_conversations(empty).turns).count() == 0
    more = spark.createDataFrame([(1, 0, "user", "Hi.")], SCHEMA).selectExpr("*", "1 as place", "2 as number", "3 as cell")
    assert repair_conversations(more).conversations.first()["audit"] == "KI"
