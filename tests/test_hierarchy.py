"""Reporting lines by pointer doubling against a step-by-step walk, including loops."""

from __future__ import annotations

import datetime as dt
import random

from payweave.operators.hierarchy import reporting_lines
from payweave.plans import hierarchy


def walk(managers: dict[int, int | None], node: int):
    """Follow managers one step at a time; stop at the top or before the first repeat."""
    seen, chain, cur = {node}, [], managers[node]
    while cur is not None:
        if cur in seen:
            return chain, True, cur
        chain.append(cur)
        seen.add(cur)
        cur = managers[cur]
    return chain, False, None


def _check(spark, managers):
    edges = spark.createDataFrame([(k, v) for k, v in managers.items()], "node bigint, manager bigint")
    got = {r["node"]: (list(r["path"]), r["cycle"], r["repeat"]) for r in reporting_lines(edges).collect()}
    want = {n: walk(managers, n) for n in managers}
    assert got == {n: (list(c), cy, rep) for n, (c, cy, rep) in want.items()}


def test_chains_loops_and_self_loops(spark):
    managers = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 7: 6, 8: 7, 9: 8,   # a chain of depth 8
                10: 11, 11: 12, 12: 10,                                  # a loop of three
                13: 10,                                                   # a tail into the loop
                14: 14,                                                   # a self loop
                15: 16, 16: 16,                                           # a tail into a self loop
                17: None}
    _check(spark, managers)


def test_random_forests_with_loops(spark):
    rng = random.Random(5)
    managers = {}
    for n in range(1, 301):
        managers[n] = None if rng.random() < 0.05 else rng.randint(1, 300)
    _check(spark, managers)


def _asg_rows(spark, rows):
    d = dt.date(2020, 1, 1)
    end = dt.date(4712, 12, 31)
    full = [(a, a * 10, "Y", "ACTIVE", "Y", 1, m, d, end) for a, m in rows]
    return spark.createDataFrame(full, "assignment_id bigint, person_id bigint, primary_flag string, "
                                       "assignment_status_type string, effective_latest_change string, "
                                       "effective_sequence int, manager_assignment_id bigint, "
                                       "effective_start_date date, effective_end_date date")


def test_management_chain_and_cycle_audit(spark):
    # 5 reports to 4, 4 to 3, 3 to 2, 2 to 3 (a loop); 6 reports to a manager that is not current
    asg = _asg_rows(spark, [(2, 3), (3, 2), (4, 3), (5, 4), (6, 99), (7, None)])
    chain = {r["assignment_id"]: r for r in hierarchy.management_chain(asg, dt.date(2025, 1, 1)).collect()}
    assert chain[7]["depth"] == 0 and chain[7]["top_assignment_id"] == 7 and chain[7]["chain"] == []
    assert chain[6]["depth"] == 0 and chain[6]["top_assignment_id"] == 6
    assert chain[5]["in_cycle"] and chain[5]["chain"] == [4, 3, 2] and chain[5]["depth"] is None
    assert chain[2]["in_cycle"] and chain[2]["chain"] == [3]
    lines = reporting_lines(hierarchy.current_manager_edges(asg, dt.date(2025, 1, 1)))
    on_cycle = sorted(r["node"] for r in lines.where("cycle AND repeat = node").collect())
    assert on_cycle == [2, 3]
