"""Repair of damaged conversations by the cheapest edits, found by Hirschberg's divide and conquer."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What is wrong with a turn; the first that fits counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
ROLES = "sua"
# What an edit costs: keep a turn, change its role, delete it, insert an empty one; and what a truncated turn costs that stays.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
STAYS_TRUNCATED = 5
# How far a repaired conversation has come: nothing yet, or its last role.
OPEN, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
FAR = 1 << 60
# The longest runs of turns whose repair is remembered.
REMEMBERED = 16
# What is still missing at the end, for each state: the cost and the edits.
ENDS = ((0, ""), (2 * COSTS["I"], "II"), (COSTS["I"], "I"), (0, ""))
MEETS = tuple(tuple((0 if s == state else FAR, "") for s in STATES) for state in STATES)


def following(state: int) -> int:
    """The role that an inserted or changed turn gets: users and assistants take turns."""
    return ASSISTANT if state == USER else USER


@lru_cache(maxsize=None)
def crossings(kind: int) -> list[tuple[int, int, int, str]]:
    """The ways over one turn: (state before, state after, cost, edits), the least edits of the cheapest ones.

    ``kind`` is four times the role (its place in ``ROLES``, or 3 for any other) plus the fault.
    """
    role, fault = divmod(kind, 4)
    best = {}
    for before in STATES:
        for inserted in range(3):
            state = before
            for _ in range(inserted):
                state = following(state)
            ways = [(state, "D", 0)]
            if fault not in (BLANK, DUPLICATE):
                extra = STAYS_TRUNCATED if fault == TRUNCATED else 0
                ways.append((following(state), "R", extra))
                if role + 1 == following(state) or (role + 1 == SYSTEM and state == OPEN):
                    ways.append((role + 1, "K", extra))
            for after, edit, extra in ways:
                way = (inserted * COSTS["I"] + COSTS[edit] + extra, "I" * inserted + edit)
                best[before, after] = min(best.get((before, after), way), way)
    return [(*ends, *way) for ends, way in best.items()]


def forward(kinds: Sequence[int], start: int) -> list[tuple[int, int]]:
    """For each state after ``kinds``: the cost to get there from ``start``, and the rank of its least edits.

    An edit leads from a state to one other, so different states always have different edits, and no
    list of edits begins another one. The ranks of the last turn and one turn's edits thus order them all.
    """
    at = [(0 if s == start else FAR, s) for s in STATES]
    for kind in kinds:
        ways = [(FAR, 0, "")] * 4
        for before, after, cost, edits in crossings(kind):
            if at[before][0] < FAR:
                ways[after] = min(ways[after], (at[before][0] + cost, at[before][1], edits))
        order = sorted(STATES, key=lambda s: ways[s][1:])
        at = [(ways[s][0], order.index(s)) for s in STATES]
    return at


def backward(kinds: Sequence[int], end: Sequence[tuple[int, str]]) -> list[int]:
    """For each state before ``kinds``, the cost to get to the end."""
    left = [cost for cost, _ in end]
    for kind in reversed(kinds):
        costs = [FAR] * 4
        for before, after, cost, _ in crossings(kind):
            costs[before] = min(costs[before], cost + left[after])
        left = costs
    return left


def cheapest_edits(kinds: bytes, start: int = OPEN, end: Sequence[tuple[int, str]] = ENDS) -> str:
    """The edits that repair turns of these kinds at the least cost; of equal ones, the first in ASCII order.

    The costs from the start and from the end meet in the middle of the conversation. The cheapest state
    there, or the one with the least edits before it, splits the problem in two, so no table of all turns
    and states is held. Answers for short runs of turns, which come again and again, are remembered.
    """
    return (remembered if len(kinds) <= REMEMBERED else halves)(kinds, start, end)


def halves(kinds: bytes, start: int, end: Sequence[tuple[int, str]]) -> str:
    """See :func:`cheapest_edits`."""
    if not kinds:
        return end[start][1]
    if len(kinds) == 1:
        return min((cost + end[after][0], edits + end[after][1])
                   for before, after, cost, edits in crossings(kinds[0]) if before == start)[1]
    middle = len(kinds) // 2
    before, after = forward(kinds[:middle], start), backward(kinds[middle:], end)
    state = min(STATES, key=lambda s: (before[s][0] + after[s], before[s][1]))
    return cheapest_edits(kinds[:middle], start, MEETS[state]) + cheapest_edits(kinds[middle:], state, end)


@lru_cache(maxsize=1 << 16)
def remembered(kinds: bytes, start: int, end: Sequence[tuple[int, str]]) -> str:
    """See :func:`cheapest_edits`."""
    return halves(kinds, start, end)


def faults() -> Column:
    """What is wrong with a turn that ``again`` marks as a repetition or not."""
    return (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(F.col("again"), DUPLICATE)
            .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(SOUND))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn of every conversation with the edit that repairs it, and the turns to insert.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. A repaired conversation is
    empty, or users and assistants take turns, a user first and an assistant last, after at most one
    system turn. Blank turns and repetitions of an earlier role and text are deleted.

    Returns conv_id, place (from 0), turn, fault, was (the role before), edit (K keep, R change the role,
    D delete, I insert), role and text. Rows of a conversation follow each other, in order, in one partition.

    Turns go by number, nulls first, equal numbers by role and text. A null role or text counts as one space,
    null ids as one conversation. An empty table gives no rows. A task reads a conversation twice, first the
    faults and then the texts, and holds a few bytes for each turn in between, however long the texts are.
    """
    again = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    role = F.when(F.col("role") == "", 0).otherwise(F.position(F.substring("role", 1, 1), F.lit(ROLES)))
    rows = (turns.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text"))
            .withColumn("again", F.row_number().over(again) > 1)
            .withColumn("kind", (F.when(role > 0, role - 1).otherwise(3) * 4 + faults())
                        .cast("tinyint"))
            .withColumn("reading", F.explode(F.array(F.lit(0), F.lit(1)).cast("array<tinyint>")))
            .repartition("conv_id").sortWithinPartitions("conv_id", "reading", "turn", "role", "text", "again"))
    second = F.col("reading") == 1
    return rows.select("conv_id", "reading", "kind", "turn", F.when(second, F.col("role")).alias("role"),
                       F.when(second, F.col("text")).alias("text")).mapInArrow(
        edited, turns.select("conv_id").schema.add("place", "long").add("turn", "long").add("fault", "byte")
        .add("was", "string").add("edit", "string").add("role", "string").add("text", "string"))


def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of sorted conversations, each of which comes twice."""
    kinds, steps, turn, place, state, last = bytearray(), [], 0, 0, OPEN, 1
    for batch in batches:
        rows, ids, places, edits, roles = [], [], [], [], []
        for i, (reading, kind) in enumerate(zip(batch["reading"].to_pylist(), batch["kind"].to_pylist())):
            if reading == 0:
                if last:
                    kinds.clear()
                kinds.append(kind)
            elif not last:
                # Each turn's edit with the insertions before it, then the insertions at the end.
                steps, turn, place, state = re.findall("I*[DKR]|I+", cheapest_edits(bytes(kinds))), 0, 0, OPEN
            last = reading
            if reading == 0:
                continue
            turn += 1
            for edit in steps[turn - 1] + ("".join(steps[turn:]) if turn == len(kinds) else ""):
                if edit != "D":
                    state = kind // 4 + 1 if edit == "K" else following(state)
                ids.append(i)
                rows.append(None if edit == "I" else i)
                places.append(place)
                edits.append(edit)
                roles.append(("user", "assistant")[state == ASSISTANT] if edit in "RI" else None)
                place += 1
        if rows:
            old = batch.select(["turn", "kind", "role", "text"]).take(pa.array(rows, pa.int32()))
            gone = pc.equal(pa.array(edits), "D")
            yield pa.RecordBatch.from_arrays([
                batch["conv_id"].take(pa.array(ids)), pa.array(places, pa.int64()), old["turn"],
                pc.bit_wise_and(old["kind"], pa.scalar(3, pa.int8())), old["role"], pa.array(edits),
                pc.if_else(gone, None, pc.coalesce(pa.array(roles, pa.string()), old["role"])),
                pc.if_else(gone, None, pc.fill_null(old["text"], "")),
            ], ["conv_id", "place", "turn", "fault", "was", "edit", "role", "text"])


def repair_summaries(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_conversations``.

    Returns conv_id, gaps (turn numbers missing between the first and the last), how many turns are blank,
    duplicate and truncated, illegal (neighbours whose roles may not follow each other), cost, audit (the
    edits in order) and repaired_sha256, the digest of the repaired ``role:text`` lines. Texts are digested
    as they pass, so a task holds no conversation.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished() -> tuple:
            gaps = turns[1] - turns[0] + 1 - turns[2] if turns[2] else 0
            return (conv, gaps, *faults[1:], illegal, cost, audit.decode(), digest.hexdigest())

        done, conv, digest = [], None, None
        for batch in batches:
            for now, place, turn, fault, was, edit, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if digest:
                        done.append(finished())
                    conv, turns, faults, illegal, cost = now, [0, 0, 0], [0] * 4, 0, 0
                    audit, digest, before, between = bytearray(), hashlib.sha256(), None, b""
                audit += edit.encode()
                cost += COSTS[edit]
                if edit != "I":
                    faults[fault] += 1
                    cost += STAYS_TRUNCATED if fault == TRUNCATED and edit != "D" else 0
                    illegal += before is not None and before + was[:1] not in ("su", "ua", "au")
                    before = was[:1]
                    if turn is not None and (not turns[2] or turn != turns[1]):
                        turns = [turns[0] if turns[2] else turn, turn, turns[2] + 1]
                if edit != "D":
                    digest.update(between + f"{role}:{text}".encode())
                    between = b"\n"
            if len(done) > 1000:
                yield pa.RecordBatch.from_pylist(rows_of(done), schema)
                done = []
        if digest:
            done.append(finished())
            yield pa.RecordBatch.from_pylist(rows_of(done), schema)

    fields = ["conv_id", *names, "audit", "repaired_sha256"]
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in names), ("audit", pa.string()),
                        ("repaired_sha256", pa.string())])

    def rows_of(done: list[tuple]) -> list[dict]:
        return [dict(zip(fields, row)) for row in done]

    return repaired.mapInArrow(summed, "conv_id long, " + ", ".join(f"{c} long" for c in names)
                               + ", audit string, repaired_sha256 string")
