"""Exact order statistics through a sketch bracket, against sorting each group."""

from __future__ import annotations

import math
import random

from payweave.operators.quantiles import kth_values, nearest_rank


def test_bracket_path_matches_sorting(spark):
    rng = random.Random(3)
    rows = []
    for g, n in (("big", 6000), ("dups", 3000), (None, 2500), ("tiny", 7)):
        for _ in range(n):
            v = rng.randint(0, 40) if g == "dups" else round(rng.lognormvariate(3, 1), 2)
            rows.append((g, float(v)))
    rows.append(("big", None))
    df = spark.createDataFrame(rows, "g string, v double")
    targets = {"p10": nearest_rank(10), "p50": nearest_rank(50), "p90": nearest_rank(90),
               "lo": (0.5, lambda n: ((n + 1) / 2).cast("bigint"))}
    # a coarse sketch forces every group above 100 values through the bracket
    got = {r["g"]: r for r in kth_values(df, ["g"], "v", targets, accuracy=100).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[g]["n"] == n
        for name, pct in (("p10", 10), ("p50", 50), ("p90", 90)):
            assert got[g][name] == vals[math.ceil(pct * n / 100) - 1], (g, name)
        assert got[g]["lo"] == vals[(n + 1) // 2 - 1]


def test_single_value_groups(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 7.0), (2, 7.0)], "g int, v double")
    got = {r["g"]: r["p50"] for r in kth_values(df, ["g"], "v", {"p50": nearest_rank(50)}).collect()}
    assert got == {1: 5.0, 2: 7.0}
