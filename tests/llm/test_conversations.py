"""Conversation repair against a search of all edits. All turns are made up for the tests."""

import hashlib
import random
from functools import cache

import pytest

from slotcast.llm import conversations
from slotcast.llm.conversations import plan_repairs, repair_report, repaired_turns

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def best_repair(rows):
    """Cheapest cost, then smallest letters, with the turns that result."""
    @cache
    def solve(i, last, inserted):
        options = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        answer = NEXT[last]

        def add(cost, letter, rest, *turn):
            options.append((cost + rest[0], letter + rest[1], (*turn, *rest[2])))

        if inserted < 3:
            add(2, "I", solve(i, answer, inserted + 1), (NAMES[answer], ""))
        if i < len(rows):
            role, text, fault = rows[i]
            add(3, "D", solve(i + 1, last, 0))
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                add(2 + cut, "R", solve(i + 1, answer, 0), (NAMES[answer], text))
                if role[:1] == answer or (role[:1] == "s" and not last):
                    add(cut, "K", solve(i + 1, role[:1], 0), (role, text))
        return min(options, key=lambda o: o[:2], default=(10**9, "", ()))
    return solve(0, "", 0)


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        rest = text.rstrip(" \t\n\v\f\r")
        out.append((role, text, "blank" if not rest else "duplicate" if (role, text) in seen
                    else "" if rest[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    return tuple(out)


@pytest.mark.parametrize("block_bits", [1, 16])
def test_repairs_equal_a_search_of_all_edits(spark, monkeypatch, block_bits):
    monkeypatch.setattr(conversations, "BLOCK_BITS", block_bits)
    rng = random.Random(11)
    made = {c: [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]),
                 rng.choice(["One.", "Two!", "Three?", "cut off", " \t", "", "Ende é.", "x" * 50_000 + "."]))
                for _ in range(rng.randrange(1, 14))] for c in range(60)}
    made[None] = [("user", "Hi."), ("user", "Hi."), ("assistant", "Ho. ")]
    rows = [(c, t * (1 + (c or 0) % 2), role, text, -1) for c, turns in made.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    ids = spark.createDataFrame([(c,) for c in [*made, 99]], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(turns, ids).collect()}
    assert got.pop(99) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    for conv, own in made.items():
        rows = faults(own)
        cost, letters, kept = best_repair(rows)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(own, own[1:])]
        assert got[conv] == (
            (len(own) - 1) * ((conv or 0) % 2), *[sum(r[2] == f for r in rows) for f in ("blank", "duplicate", "truncated")],
            sum(p not in ("su", "ua", "au") for p in pairs), cost, letters,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest())


def test_nulls_ties_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame([
        (1, None, "user", "First."), (1, 0, None, "Second."), (1, 5, "user", None), (1, 5, "user", "Third."), (1, 5, "user", "Third.")], schema)
    report, letters = plan_repairs(turns)
    assert tuple(report.first()) == (1, 4, 1, 1, 0, 4, 10, "KRKDDI")
    turns_after = [tuple(r) for r in repaired_turns(turns, letters).collect()]
    assert [t[1] for t in turns_after] == list(range(len(turns_after)))
    assert [t[2] for t in turns_after] == ["user", "assistant"] * (len(turns_after) // 2)
    empty = spark.createDataFrame([], schema)
    report, letters = plan_repairs(empty)
    assert report.count() == 0 and repaired_turns(empty, letters).count() == 0
