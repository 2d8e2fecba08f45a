"""Repaired conversations against a search over all edits. All messages are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from repo_pulse.llm import conversation_repair
from repo_pulse.llm.conversation_repair import repair, repair_report, repaired_turns

WHITE = " \t\n\x0b\x0c\r"


def faults_of(rows):
    found, seen = [], set()
    for role, text in rows:
        end = text.rstrip(WHITE)
        found.append("blank" if not end else "duplicate" if (role, text) in seen else
                     "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def plain(rows):
    """Cheapest edits, found by trying them all in order of cost and then of their letters."""
    faults = faults_of(rows)
    queue = [(0, "", 0, "", ())]
    done = set()
    while queue:
        cost, edits, i, said, out = heapq.heappop(queue)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", said):
            return cost, edits, out
        if (i, said[-1:]) in done:
            continue
        done.add((i, said[-1:]))
        steps = [("I", 5, i, new, "") for new in ("user", "assistant")]
        if i < len(rows):
            role, text = rows[i]
            steps.append(("D", 2, i + 1, None, ""))
            if faults[i] in ("", "truncated"):
                extra = 5 if faults[i] else 0
                steps += [("K", extra, i + 1, role, text)]
                steps += [("R", 1 + extra, i + 1, new, text) for new in ("user", "assistant")]
        for edit, price, j, role, text in steps:
            now = said + (role[:1] or "-" if role is not None else "")
            if re.fullmatch("(s?(ua)*u?)?", now):
                heapq.heappush(queue, (cost + price, edits + edit, j, now, out + (((role, text),) if role is not None else ())))


def random_rows(chance, n):
    roles = ["user", "assistant"] * 3 + ["system", "tool", ""]
    texts = ["Yes.", "No!", "Well?", "cut off", " \t", "", "Fine. \n"] + [f"Text {i}." for i in range(40)]
    return [(chance.choice(roles) if chance.random() < 0.4 else roles[i % 2], chance.choice(texts)) for i in range(n)]


@pytest.mark.parametrize("block", [64, 3])
def test_repairs_equal_those_found_by_trying_all(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK_MESSAGES", block)
    chance = random.Random(block)
    talks = {i: random_rows(chance, chance.randint(1, 14)) for i in range(150)}
    talks |= {900: [("system", "Only this.")], 901: [("user", "x" * 100_000 + ".")], 902: [("user", "")] * 9}
    rows = [(i, t, role, text, "clash") for i, talk in talks.items() for t, (role, text) in enumerate(talk)]
    chance.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, block string")
    repaired = repair(turns)
    got = {r.conv_id: r for r in repair_report(repaired).collect()}
    messages = {}
    for r in sorted(repaired_turns(repaired).collect(), key=lambda r: (r.block, r.position)):
        messages.setdefault(r.conv_id, []).append((r.role, r.text))
    assert len(got) == len(talks)
    for i, talk in talks.items():
        cost, edits, out = plain(talk)
        faults, row = faults_of(talk), got[i]
        assert (row.cost, row.audit, tuple(messages.get(i, ()))) == (cost, edits, out), talk
        assert (row.blank, row.duplicate, row.truncated) == tuple(
            map(faults.count, ("blank", "duplicate", "truncated")))
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest()


def test_odd_messages(spark):
    rows = [(1, None, "user", "First."), (1, None, "user", "First."), (1, 4, "assistant", "Then."), (2, 1, None, None),
            (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."), (None, 2, "assistant", "Me.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.audit, r.duplicate, r.blank) for r in repair_report(repair(turns)).collect()}
    assert got == {1: ("KDK", 1, 0), 2: ("D", 0, 1), None: ("KKD", 1, 0)}
    assert repair_report(repair(turns.limit(0))).count() == 0
    gaps = {r.conv_id: r.gaps for r in conversation_repair.missing_turns(turns).collect()}
    assert gaps == {1: 0, 2: 0, None: 0}
