"""Conversation repair against a plain shortest-path search, on turns made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from dwcforge.llm.conversations import cheapest_edits, repair_conversations, repair_report

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    return found


def shortest(turns):
    """Cost, edits and lines of the cheapest repair, the first in alphabetical order."""
    found, heap, done = faults(turns), [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, i, last, lines = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, edits, "\n".join(lines)
        if (i, last) in done:
            continue
        done.add((i, last))
        for new in set("ua") & set(NEXT[last]):
            heapq.heappush(heap, (cost + 3, edits + "I", i, new, (*lines, NAMES[new] + ":")))
        if i == len(turns):
            continue
        heapq.heappush(heap, (cost + 4, edits + "D", i + 1, last, lines))
        role, text = turns[i]
        if found[i] in ("", "truncated"):
            extra = 3 if found[i] else 0
            if role[:1] and role[0] in NEXT[last]:
                heapq.heappush(heap, (cost + extra, edits + "K", i + 1, role[0], (*lines, f"{role}:{text}")))
            for new in set("ua") & set(NEXT[last]):
                heapq.heappush(heap, (cost + extra + 3, edits + "R", i + 1, new, (*lines, f"{NAMES[new]}:{text}")))


def invented(seed, size):
    make = random.Random(seed)
    texts = ["Yes.", "No!", "cut off", "", " \n", *(f"Turn {i}?" for i in range(size))]
    return [(make.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), make.choice(texts)) for _ in range(size)]


def test_repair_equals_the_shortest_path(spark):
    conversations = {i: invented(i, i % 12 + 1) for i in range(60)} | {99: invented(99, 2500)}
    rows = [(c, n, role, text, "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, report string")
    found = {r.conv_id: r for r in repair_report(turns.repartition(7)).collect()}
    assert found.keys() == conversations.keys()
    for conv_id, own in conversations.items():
        cost, edits, lines = shortest(own)
        report, kinds = found[conv_id], faults(own)
        assert (report.cost, report.audit) == (cost, edits)
        assert report.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert (report.blank, report.duplicate, report.truncated) == tuple(map(kinds.count, ("blank", "duplicate", "truncated")))
        initials = [role[:1] for role, _ in own]
        assert report.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_numbers_nulls_and_copies(spark):
    rows = [
        (1, None, "system", "Hello."), (1, 3, "user", "Hi."), (1, 3, "user", "Hi."), (1, 7, None, None), (1, 7, "assistant", "Bye."),
        (None, None, "user", "a" * 200_000 + "."), (None, None, "user", "a" * 200_000 + "."), (2, None, None, None),
    ]
    turns = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    found = {r.conv_id: r for r in repair_report(turns).collect()}
    assert (found["1"].gaps, found["1"].audit, found["1"].blank, found["1"].duplicate) == (3, "KKDDK", 1, 1)
    assert (found[None].gaps, found[None].audit, found[None].cost) == (0, "KDI", 7)
    assert (found["2"].gaps, found["2"].audit, found["2"].cost) == (0, "D", 4)
    assert repair_report(turns.filter("false")).collect() == []
    first = repair_conversations(turns.filter("conv_id = '1'")).first()
    assert [t.role for t in first.turns] == ["system", "user", "assistant"]


@pytest.mark.parametrize("size", [0, 1, 2, 63, 64, 65])
def test_edits_of_every_length(size):
    cost, edits, states = cheapest_edits(bytes([1] * size))
    assert len(edits) == len(states) == size + 1
    assert cost == shortest([("user", f"{i}.") for i in range(size)])[0]
