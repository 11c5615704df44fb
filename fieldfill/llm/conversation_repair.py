"""Repair the order of speakers in conversations at the least cost.

A good conversation is empty, or an optional system turn followed by one or more pairs of a user's and an
assistant's turn. Turns may be kept, given to the other speaker, deleted or inserted, each at a price. The cheapest edits are a
shortest path through a graph without cycles, whose nodes are (turns done, what came last). The weight of an
edge is one integer: its high digits hold the cost, and its low digits hold the letters of its edits, in places that belong to the
turn. Adding weights thus adds costs and lines up letters, and the least integer is the cheapest repair, of
equal ones the first in the alphabet.

Long conversations are decided in blocks of turns, and their texts pass by one at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldfill.llm.text_features import python_rows
from fieldfill.sources.workspace import materialize

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
# What came last, and which role initials may follow: nothing yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Letters of the edits as digits, in alphabetical order; 0 fills up a turn's places at their end.
LETTERS = " DIKR"
DIGIT = 3
# Two insertions before a turn or at the end are enough: a third one would only repeat the pair.
PLACES = 3
# Turns whose letters one integer holds.
BLOCK = 512

BLANK, DUPLICATE, CUT = "blank", "duplicate", "truncated"


@cache
def _edits(initial: str | None, fault: str | None) -> tuple[tuple[int, int, int, int], ...]:
    """(from, to, cost, letters as digits) of all ways past one turn; ``initial`` None stands for the end."""
    found = []

    def go(first: int, last: int, cost: int, letters: str) -> None:
        def end(to: int, more: int, letter: str) -> None:
            code = 0
            for place in (letters + letter).ljust(PLACES):
                code = code << DIGIT | LETTERS.index(place)
            found.append((first, to, cost + more, code))

        if initial is None:
            if last in COMPLETE:
                end(last, 0, "")
        else:
            end(last, DELETE, "D")
            if fault not in (BLANK, DUPLICATE):
                unfinished = TRUNCATED if fault == CUT else 0
                if initial in FOLLOWS[last]:
                    end(FOLLOWS[last][initial], KEEP + unfinished, "K")
                for to in FOLLOWS[last].values():
                    if to in ROLES:
                        end(to, REROLE + unfinished, "R")
        if len(letters) < PLACES - 1:
            for to in FOLLOWS[last].values():
                if to in ROLES:
                    go(first, to, cost + INSERT, letters + "I")

    for first in FOLLOWS:
        go(first, first, 0, "")
    return tuple(found)


def cheapest_edits(turns: list[tuple[str, str | None]], block: int = BLOCK) -> tuple[int, str]:
    """Cost and letters of the best edits for turns of (role initial, fault).

    K keeps a turn, R gives it to the speaker whose turn it is, D deletes it and I inserts an empty one. Works
    from the end; between blocks only costs are carried on, since letters that come
    later cannot change which of two different beginnings is smaller.
    """
    steps = [*turns, (None, None)]
    costs: dict[int, int] = dict.fromkeys(FOLLOWS, 0)
    blocks = []
    for start in range((len(steps) - 1) // block * block, -1, -block):
        part = steps[start:start + block]
        width = DIGIT * PLACES * len(part)
        best = {last: (cost << width, last) for last, cost in costs.items()}
        for done, (initial, fault) in enumerate(reversed(part)):
            shift, before = DIGIT * PLACES * done, {}
            for first, to, cost, letters in _edits(initial, fault):
                if to in best:
                    weight = best[to][0] + (cost << width) + (letters << shift)
                    if first not in before or weight < before[first][0]:
                        before[first] = weight, best[to][1]
            best = before
        costs = {first: weight >> width for first, (weight, _) in best.items()}
        blocks.append({first: (_letters(weight, width), last) for first, (weight, last) in best.items()})
    last, audit = START, []
    for found in reversed(blocks):
        letters, last = found[last]
        audit.append(letters)
    return costs[START], "".join(audit)


def _letters(weight: int, width: int) -> str:
    """The letters in the low ``width`` bits, without the places left free."""
    digits = oct(weight & (1 << width) - 1 | 1 << width)[3:]
    return digits.translate({48: None, **{48 + i: letter for i, letter in enumerate(LETTERS) if i}})


def with_faults(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, fault``: blank and truncated turns; repeated ones show only in order."""
    said = F.regexp_extract("text", r"(?s)^.*([^\x20\x09-\x0D])", 1)
    fault = F.when(said == "", BLANK).when(~said.isin(".", "!", "?"), CUT)
    whole = conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return whole.withColumn("fault", fault)


def _mapped(rows: DataFrame, work: Callable[[Iterable[pa.RecordBatch]], Iterator[tuple]], columns: str) -> DataFrame:
    """The tuples that ``work`` makes of sorted rows, as ``conv_id`` and the given columns, in batches of bounded text."""
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def run(batches):
        made, size = [], 0
        for row in work(batches):
            made.append(row)
            size += 200 + len(row[-1])
            if size > 4 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), arrow)], schema=arrow)
                made, size = [], 0
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), arrow)], schema=arrow)

    return rows.mapInArrow(run, schema)


def _in_order(rows: DataFrame, *order: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """(conv_id, its rows without the id) for rows sorted by conversation; each must be read to its end before the next."""
    rows = (row for batch in batches for row in python_rows(*batch.columns))
    waiting = next(rows, None)

    def of(conv_id):
        nonlocal waiting
        while waiting is not None and waiting[0] == conv_id:
            row, waiting = waiting, next(rows, None)
            yield row[1:]

    while waiting is not None:
        yield waiting[0], of(waiting[0])


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Faults and best edits of each conversation: ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``.

    Turns are taken by number, nulls first, and those of one number by role and text. A turn's first fault counts:
    without visible characters, said before by the same role, or without a closing mark. ``gaps`` are numbers
    missing between the first and the last turn, ``illegal`` neighbours whose roles may not follow each
    other. Reads ``conv_id, turn, role, text``; a null role or text is empty. Tasks keep a digest
    and two letters of each turn of one conversation, not its text. An empty table gives no rows.
    """
    def plan(batches):
        for conv_id, turns in _conversations(batches):
            faults, seen, steps = dict.fromkeys((BLANK, DUPLICATE, CUT), 0), set(), []
            first = last = None
            numbers = illegal = 0
            for turn, initial, fault, said in turns:
                if fault != BLANK and said in seen:
                    fault = DUPLICATE
                seen.add(said)
                if fault:
                    faults[fault] += 1
                if turn is not None and turn != last:
                    first, last, numbers = turn if first is None else first, turn, numbers + 1
                illegal += bool(steps) and steps[-1][0] + initial not in ("su", "ua", "au")
                steps.append((initial, fault))
            gaps = last - first + 1 - numbers if numbers else 0
            yield conv_id, gaps, *faults.values(), illegal, *cheapest_edits(steps)

    said = F.unhex(F.sha2(F.to_json(F.struct("role", "text")), 256))
    turns = (_in_order(with_faults(conversations), "turn", "role", "text")
             .select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault", said.alias("said")))
    return _mapped(turns, plan, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def edited(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The (role, text) turns that are left after the edits of ``audit``, from those before."""
    last = START
    for letter in audit:
        role, text = next(turns) if letter != "I" else ("", "")
        if letter == "K":
            last = FOLLOWS[last][role[0]]
        elif letter in "IR":
            last = ASSISTANT if last == USER else USER
            role = ROLES[last]
        if letter != "D":
            yield role, text


def _with_plans(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of each conversation in order, behind a row that holds its edits as text."""
    turns = with_faults(conversations).select("conv_id", F.lit(1).alias("part"), "turn", "role", "text")
    edits = plans.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
                         F.lit("").alias("role"), F.col("audit").alias("text"))
    return _in_order(turns.unionByName(edits), "part", "turn", "role", "text").select("conv_id", "role", "text")


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations after the edits of ``plan_repairs``: ``conv_id, turn, role, text``, turns numbered from 0."""
    def repair(batches):
        for conv_id, turns in _conversations(batches):
            _, audit = next(turns)
            for turn, (role, text) in enumerate(edited(audit, turns)):
                yield conv_id, turn, role, text

    return _mapped(_with_plans(conversations, plans), repair, "turn long, role string, text string")


def repaired_digests(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: SHA-256 of the repaired conversation, its ``role:text`` turns joined by newlines."""
    def digest(batches):
        for conv_id, turns in _conversations(batches):
            _, audit = next(turns)
            sha, between = hashlib.sha256(), ""
            for role, text in edited(audit, turns):
                sha.update(f"{between}{role}:{text}".encode("utf-8", "replace"))
                between = "\n"
            yield conv_id, sha.hexdigest()

    return _mapped(_with_plans(conversations, plans), digest, "repaired_sha256 string")


def repair_report(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, edits and digest of the repaired text for every ``conv_id`` of ``conv_ids``, each once.

    Conversations without turns have zeros, no edits and the digest of an empty text.
    """
    plans = materialize(plan_repairs(conversations), "repairs")
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    report = conv_ids.select("conv_id").distinct()
    for found in (plans, repaired_digests(conversations, plans)):
        found = found.withColumnRenamed("conv_id", "_id")
        report = report.join(found, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    return report.select("conv_id", *(F.coalesce(c, F.lit(empty.get(c, 0))).alias(c) for c in report.columns[1:]))
