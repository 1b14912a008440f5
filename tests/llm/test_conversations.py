"""Conversation repair against all possible edits. The chat turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from payweave.llm import conversations as c

GOOD = re.compile(r"(s?(ua)+)?")


def all_repairs(turns):
    """Every list of edits with up to two insertions at a place: (cost, edits, repaired turns)."""
    seen, kinds = set(), []
    for role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        fault = 1 if not bare else 2 if (role, text) in seen else 3 if bare[-1] not in ".!?" else 0
        seen.add((role, text))
        kinds.append(fault)
    ways = []
    inserts = [[("I", 5, (r, "")) for r in new] for new in ((), ("user",), ("assistant",), ("user", "assistant"),
                                                             ("assistant", "user"))]
    for (role, text), fault in zip(turns, kinds):
        extra = 5 if fault == 3 else 0
        own = [("D", 2, None)]
        if fault not in (1, 2):
            own += [("K", extra, (role, text)), ("R", 1 + extra, ("user", text)), ("R", 1 + extra, ("assistant", text))]
        ways.append([[*new, edit] for new in inserts for edit in own])
    ways.append(inserts)
    for way in itertools.product(*ways):
        flat = [e for part in way for e in part]
        out = [e[2] for e in flat if e[2]]
        if GOOD.fullmatch("".join((r[:1] if r[:1] in "sua" else "x") or "x" for r, _ in out)):
            yield sum(e[1] for e in flat), "".join(e[0] for e in flat), out


def summaries(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string, edit long")
    return {r.conv_id: r for r in c.repair_summaries(c.repair_conversations(turns)).collect()}


@pytest.fixture(scope="module")
def chats():
    rng = random.Random(4)
    texts = ["Yes.", "No", " ", "", "Why? \n", "é!", "a.b"]
    return {i: [(rng.choice(["user", "assistant", "system", "tool", "", "user", "assistant"]), rng.choice(texts))
                for _ in range(rng.choice([1, 2, 3, 3]))] for i in range(120)}


def test_cheapest_first_repair_of_all_is_taken(spark, chats):
    found = summaries(spark, [(i, n, role, text, "x", 1) for i, chat in chats.items()
                              for n, (role, text) in enumerate(chat)])
    for i, chat in chats.items():
        cost, audit, out = min(all_repairs(chat))
        lines = "\n".join(f"{role}:{text}" for role, text in out)
        assert (found[i].cost, found[i].audit) == (cost, audit), chat
        assert found[i].repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert found[i].illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(chat, chat[1:]))


def test_halves_agree_with_one_pass_over_all_states():
    """A plain table of the least (cost, edits) for each state gives the same repair of long conversations."""
    rng = random.Random(8)
    for n in [*range(5, 40), 700]:
        kinds = bytes(rng.choice([0, 4, 8, 12, 1, 5, 3, 7, 11, 15, 6, 4, 8]) for _ in range(n))
        best = {c.OPEN: (0, "")}
        for kind in kinds:
            ways = {}
            for before, after, cost, edits in c.crossings(kind):
                if before in best:
                    way = (best[before][0] + cost, best[before][1] + edits)
                    ways[after] = min(ways.get(after, way), way)
            best = ways
        assert c.cheapest_edits(kinds) == min((w[0] + c.ENDS[s][0], w[1] + c.ENDS[s][1]) for s, w in best.items())[1]


def test_nulls_repeated_rows_and_gaps(spark):
    found = summaries(spark, [
        (1, None, "user", "First.", None, None), (1, 2, "assistant", "Second.", None, None),
        (1, 2, "assistant", "Second.", None, None), (1, 6, None, None, None, None),
        (None, None, None, None, None, None), (2, 5, "user", "x" * 100_000, "", 0)])
    assert found[1][1:8] == (3, 1, 1, 0, 2, 4, "KKDD")
    assert found[None][1:8] == (0, 1, 0, 0, 0, 2, "D")
    assert found[2][1:8] == (0, 0, 0, 1, 0, 2, "D")
    assert summaries(spark, []) == {}


def test_repaired_turns_come_whole(spark):
    turns = spark.createDataFrame([(1, 0, "system", "Be brief."), (1, 1, "assistant", "Hello."), (1, 2, "user", "Hi."),
                                   (1, 3, "assistant", "")], "conv_id long, turn long, role string, text string")
    rows = [tuple(r)[1:] for r in c.repair_conversations(turns).collect()]
    assert rows == [(0, 0, 0, "system", "K", "system", "Be brief."), (1, 1, 0, "assistant", "R", "user", "Hello."),
                    (2, 2, 0, "user", "R", "assistant", "Hi."), (3, 3, 1, "assistant", "D", None, None)]
