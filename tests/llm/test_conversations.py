"""Conversation repair against a plain search. All chat messages are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import plain

from workforce.llm import conversations as C


def made_up_messages(seed: int) -> list[tuple]:
    """(conv_id, turn, role, text) with every fault, odd roles and NULLs; (turn, role, text) differ in their turn."""
    rng, rows = random.Random(seed), []
    for conversation in [*range(300), None]:
        for turn in rng.sample(range(12), rng.randrange(1, 9)):
            role = rng.choice(("user", "assistant", "user", "assistant", "system", "tool", "", None))
            text = rng.choice(("Yes.", "No!", "Why?", "Because", "and then \t", "", " \n", None, "Fine. \n"))
            rows.append((conversation, turn if turn else None, role, text))
    return rows


def test_repairs_equal_a_plain_search(spark):
    rows = made_up_messages(3)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as audit", "2 as digest")
    groups = defaultdict(list)
    for conversation, turn, role, text in rows:
        groups[conversation].append((turn, role or "", text or ""))
    want = {c: plain.repair(sorted(g, key=lambda m: m[0] or -1)) for c, g in groups.items()}
    repairs = C.plan_repairs(frame)
    assert {r[0]: tuple(r[1:]) for r in repairs.collect()} == {c: w[:-1] for c, w in want.items()}
    mended = defaultdict(list)
    for r in sorted(C.repaired_messages(frame, repairs).collect(), key=lambda r: r.position):
        assert r.position == len(mended[r.conv_id])
        mended[r.conv_id].append((r.role, r.text))
    assert all(mended[c] == w[-1] for c, w in want.items())
    digests = {c: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in w[-1]).encode()).hexdigest() for c, w in want.items()}
    assert {r.conv_id: r.repaired_sha256 for r in C.repair_report(frame).collect()} == digests


def test_inserting_wins_where_it_is_cheaper(monkeypatch):
    """With dear deletions, messages are inserted instead."""
    monkeypatch.setattr(C, "DELETE_COST", 20)
    monkeypatch.setattr(C, "RENAME_COST", 20)
    assert C.cheapest_edits("suu", bytes([C.SOUND] * 3)) == (10, "KKIKI")
    assert C.cheapest_edits("a", bytes([C.SOUND])) == (5, "IK")


def test_long_conversations_take_linear_time():
    """Many messages that all have the wrong role, which a search without bounds would not end."""
    cost, audit = C.cheapest_edits("u" * 200_001, bytes([C.SOUND] * 200_001))
    assert cost == 100_002 and len(audit) == 200_001


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert C.repair_report(empty).count() == 0
