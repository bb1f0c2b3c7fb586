"""Conversation repair against a plain search, on turns made up for the test."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from dealerlens.llm.conversation_repair import repair

SCHEMA = "conv_id long, turn int, role string, text string, audit int, mark string"


def plain_repair(rows):
    """Faults, least cost, least audit and hash of one conversation, edit by edit."""
    faults, seen = [], set()
    for _, role, text in rows:
        visible = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen
                      else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    needed = {"": "u", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(i, state, inserted):
        found = [(0, "", ())] if i == len(rows) and state in ("", "a") else []
        given = needed[state]
        if inserted < 3:
            cost, audit, left = best(i, given, inserted + 1)
            found.append((cost + 3, "I" + audit, ((given, None), *left)))
        if i < len(rows):
            cost, audit, left = best(i + 1, state, 0)
            found.append((cost + 4, "D" + audit, left))
            if faults[i] not in ("blank", "duplicate"):
                more, initial = 3 * (faults[i] == "truncated"), rows[i][1][:1]
                if initial and initial == given or (state, initial) == ("", "s"):
                    cost, audit, left = best(i + 1, initial, 0)
                    found.append((cost + more, "K" + audit, ((None, i), *left)))
                cost, audit, left = best(i + 1, given, 0)
                found.append((cost + more + 3, "R" + audit, ((given, i), *left)))
        return min(found, key=lambda f: f[:2]) if found else (10**9, "", ())

    cost, audit, left = best(0, "", 0)
    names = {"u": "user", "a": "assistant"}
    text = "\n".join(f"{names[r] if r else rows[i][1]}:{'' if i is None else rows[i][2]}" for r, i in left)
    turns = [t for t, _, _ in rows if t is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256(text.encode()).hexdigest())


def test_repairs_are_the_cheapest_and_least(spark):
    rng = random.Random(3)
    roles = ["user", "assistant"] * 3 + ["system", "tool", ""]
    texts = ["Yes.", "No!", "Why?", "it stops", "", " \t", "end. \n"]
    conversations = {
        i: [(turn, rng.choice(roles), f"{rng.choice(texts)}" if rng.random() < 0.6 else f"Line {turn}.")
            for turn in sorted(rng.sample(range(20), rng.randint(1, 9)))] for i in range(250)}
    conversations[900] = [(t, "user" if t % 3 else "assistant", f"Turn {t}.") for t in range(700)]
    conversations[901] = [(None, "user", "No turn."), (4, "assistant", "x" * 300_000 + ".")]
    rows = [(i, *row, 7, "z") for i, own in conversations.items() for row in own]
    rng.shuffle(rows)
    found = {r[0]: tuple(r[1:]) for r in repair(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == conversations.keys()
    for i, own in conversations.items():
        if i != 900:
            assert found[i] == plain_repair(own), own
    assert len(found[900][6]) >= 700 and found[900][5] == found[900][6].count("R") * 3 + found[900][
        6].count("I") * 3 + found[900][6].count("D") * 4


@pytest.mark.parametrize("rows, audit", [
    ([(1, 0, None, None)], "D"),
    ([(None, None, "user", "Hello."), (None, None, "assistant", "Hello.")], None),
    ([(1, 0, "user", "Same."), (1, 0, "user", "Same.")], None),
])
def test_nulls_and_ties_give_one_repair(spark, rows, audit):
    got = [repair(spark.createDataFrame(order, "conv_id long, turn int, role string, text string")).collect()
           for order in (rows, rows[::-1])]
    assert got[0] == got[1] and len(got[0]) == 1
    assert audit is None or got[0][0]["audit"] == audit


def test_no_turns(spark):
    assert repair(spark.createDataFrame([], SCHEMA)).collect() == []
