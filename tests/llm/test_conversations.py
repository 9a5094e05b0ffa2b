"""Conversation repair against an exhaustive search over plain strings, on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from pixledger.llm import conversations

FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
FIELDS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def searched(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cheapest edits, found by trying paths in the order of their cost and letters."""
    open_, done = [(0, "", 0, "", 0)], set()
    while True:
        cost, letters, *place = heapq.heappop(open_)
        at, last, inserted = place
        if at > len(turns):
            return cost, letters
        if tuple(place) in done:
            continue
        done.add(tuple(place))
        go = lambda more, letter, to, role, n=0: heapq.heappush(open_, (cost + more, letters + letter, to, role, n))
        if at == len(turns) and last in ("", "a"):
            go(0, "", at + 1, last)
        for role in "ua":
            if inserted < 2 and (last, role) in FOLLOWS:
                go(3, "I", at, role, inserted + 1)
        if at < len(turns):
            initial, fault = turns[at]
            go(4, "D", at + 1, last)
            if fault not in ("blank", "duplicate"):
                for role, own, letter in ((initial, 0, "K"), ("u", 3, "R"), ("a", 3, "R")):
                    if (last, role) in FOLLOWS:
                        go(own + 3 * (fault == "truncated"), letter, at + 1, role)


@pytest.mark.parametrize("longest", [8, 150])
def test_edits_are_the_cheapest_and_first_in_the_alphabet(longest):
    rng = random.Random(longest)
    for _ in range(1500 if longest < 10 else 12):
        faults = [None] * (5 if longest < 10 else 40) + ["blank", "duplicate", "truncated"]
        roles = [rng.choice("suuuaaaax") if longest < 10 or rng.random() < 0.05 else "ua"[k % 2] for k in range(rng.randint(longest // 2, longest))]
        turns = [(role, rng.choice(faults)) for role in roles]
        assert conversations.cheapest_edits(turns) == searched(turns)


def test_a_long_conversation_takes_time_in_proportion():
    turns = [("ua"[k % 2], "truncated" if k % 7 == 0 else None) for k in range(60_000)]
    assert conversations.cheapest_edits([("a", None), *turns]) == (3 + 3 * 8572, "I" + "K" * 60_001)


def test_reports_and_repaired_turns(spark):
    rows = [
        ("sound", 0, "system", "Be kind."), ("sound", 1, "user", "Hi!"), ("sound", 2, "assistant", "Hello."),
        ("faulty", 7, "user", "What is it?"), ("faulty", 2, "user", " \t\n"), ("faulty", None, "user", "First."), ("faulty", 4, "assistant", "It is"),
        ("faulty", 5, "user", "First."), ("faulty", 5, "user", "First."),
        ("null", None, None, None), (None, 1, "user", "No key."), (None, 1, None, "No role."), ("empty", 3, "user", ""),
    ]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "id string, turn long, role string, text string, name string")
    found = {r.id: r for r in conversations.repair_report(turns, spark.createDataFrame([("gone",), ("gone",), ("sound",)], "id string")).collect()}
    digest = lambda *said: hashlib.sha256("\n".join(said).encode()).hexdigest()
    assert {k: tuple(r[f] for f in FIELDS) for k, r in found.items()} == {
        "sound": (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi!", "assistant:Hello.")),
        "faulty": (2, 1, 2, 1, 3, 18, "KDKDDKI", digest("user:First.", "assistant:It is", "user:What is it?", "assistant:")),
        "null": (0, 1, 0, 0, 0, 4, "D", digest("")),
        None: (0, 0, 0, 0, 1, 6, "RR", digest("user:No role.", "assistant:No key.")),
        "empty": (0, 1, 0, 0, 0, 4, "D", digest("")),
        "gone": (0, 0, 0, 0, 0, 0, "", digest("")),
    }
    repaired = sorted(tuple(r)[1:] for r in conversations.repaired_turns(turns).where("id = 'faulty'").collect())
    assert repaired == [(0, "user", "First."), (1, "assistant", "It is"), (2, "user", "What is it?"), (3, "assistant", "")]
    assert conversations.repair_report(turns.limit(0)).count() == 0


def test_repair_leaves_nothing_to_repair(spark):
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["system", "user", "assistant", "tool"]), rng.choice(["", "Yes.", f"Word {c} {t}.", f"Cut {t}"]))
            for c in range(60) for t in range(rng.randrange(12))]
    repaired = conversations.repaired_turns(spark.createDataFrame(rows, "id long, turn long, role string, text string"))
    said: dict[int, list] = {}
    for r in repaired.collect():
        said.setdefault(r.id, []).append((r.turn, r.role))
    for turns in said.values():
        roles = [role for _, role in sorted(turns)]
        pairs = roles[len(roles) % 2:]
        assert roles[:len(roles) % 2] in ([], ["system"]) and pairs == ["user", "assistant"] * (len(pairs) // 2) and pairs
