"""Conversation repair against a search over all edits, and against a plain reading of the rules."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import groupby

import pytest

from fieldfill.llm import conversation_repair as repair

COMPLETE, POSSIBLE = re.compile(r"(s?(ua)+)?"), re.compile(r"(s?(ua)*u?)?")


def cheapest_of_all(turns):
    """Cost and letters of the best edits, by trying edits in order of cost and letters."""
    waiting, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, done, roles = heapq.heappop(waiting)
        if done == len(turns) and COMPLETE.fullmatch(roles):
            return cost, audit
        if (audit, done, roles) in seen:
            continue
        seen.add((audit, done, roles))
        ways = [(cost + 3, audit + "I", done, roles + r) for r in "ua"]
        if done < len(turns):
            role, fault = turns[done]
            ways.append((cost + 4, audit + "D", done + 1, roles))
            if fault not in ("blank", "duplicate"):
                more = 3 if fault == "truncated" else 0
                ways.append((cost + more, audit + "K", done + 1, roles + (role or "?")))
                ways += [(cost + more + 3, audit + "R", done + 1, roles + r) for r in "ua"]
        for way in ways:
            if POSSIBLE.fullmatch(way[3]):
                heapq.heappush(waiting, way)


@pytest.mark.parametrize("block", [1, 2, 3, 512])
def test_no_cheaper_or_smaller_edits_exist(block):
    rng = random.Random(block)
    for _ in range(800):
        turns = [(rng.choice(["s", "u", "u", "a", "a", "t", ""]), rng.choice([None, None, None, "blank", "duplicate", "truncated"]))
                 for _ in range(rng.randrange(7))]
        assert repair.cheapest_edits(turns, block) == cheapest_of_all(turns)


def test_long_conversations_are_the_same_in_blocks():
    rng = random.Random(0)
    turns = [(rng.choice("sua"), rng.choice([None, "truncated", "duplicate"])) for _ in range(3000)]
    assert repair.cheapest_edits(turns, 64) == repair.cheapest_edits(turns, 5000)


def plain_report(rows):
    """The report of one conversation's (turn, role, text) rows, and its repaired turns."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, steps = [], []
    for i, (_, role, text) in enumerate(rows):
        seen = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = ("blank" if not seen else "duplicate" if (role, text) in [r[1:] for r in rows[:i]]
                 else "truncated" if seen[-1] not in ".!?" else None)
        faults.append(fault)
        steps.append((role[:1], fault))
    numbers = {t for t, _, _ in rows if t is not None}
    cost, audit = cheapest_of_all(steps)
    turns, left = [], list(rows)
    for letter in audit:
        _, role, text = left.pop(0) if letter != "I" else (None, "", "")
        if letter in "IR":
            role = "assistant" if turns and turns[-1][0][0] == "u" else "user"
        if letter != "D":
            turns.append((role, text))
    sha = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in turns).encode()).hexdigest()
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(steps, steps[1:])), cost, audit, sha), turns


def test_report_and_repaired_turns(spark):
    """All turns here are made up for the test."""
    rng = random.Random(5)
    texts = ["Hello.", "Why?", "No end", "", " \t", None, "Line.\nMore!", "Bonjour ", "x\u000b.", "Sí.\u0085"]
    rows = [(c, rng.choice([None, *range(9)]), rng.choice(["user", "user", "assistant", "assistant", "system", "tool", None]),
             rng.choice(texts), "clash") for c in range(60) for _ in range(rng.randrange(7))]
    rows += [(None, 1, "user", "Lost.", "clash"), (500, 3, "assistant", "a" * 3_000_000 + ".", "clash")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    ids = spark.createDataFrame([(r[0],) for r in rows] + [(999,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(table, ids).collect()}
    turns = repair.repaired_turns(table, repair.plan_repairs(table)).orderBy("conv_id", "turn").collect()
    turns = {c: [(r.role, r.text) for r in group] for c, group in groupby(turns, lambda r: r.conv_id)}
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got.keys() == {r[0] for r in rows}
    for conv_id, found in got.items():
        report, repaired = plain_report([r[1:4] for r in rows if r[0] == conv_id])
        assert found == report
        assert turns.get(conv_id, []) == repaired
        assert COMPLETE.fullmatch("".join(r[0] for r, _ in repaired))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repair_report(empty, empty).count() == 0
