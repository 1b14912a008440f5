"""The version in force on a date, found in one pass, equals the dated join, and is one version where several overlap."""

from __future__ import annotations

import datetime as dt
import random

from payweave.operators.temporal import with_version_in_force

from .frames import rows_multiset

FIRST = dt.date(2024, 1, 1)


def day(n: int) -> dt.date:
    return FIRST + dt.timedelta(n)


def found(rows, versions):
    return with_version_in_force(rows, "at", versions, ["k"], "s", "e", ["v"])


def test_equals_the_dated_join(spark):
    draw = random.Random(3)
    versions = []
    for k in range(20):
        at = draw.randrange(10)
        for v in range(draw.randrange(6)):
            end = at + draw.randrange(5)
            versions.append((k, day(at), day(end), None if v == 2 else v))
            at = end + draw.choice((1, 1, 4))
    versions += versions[:5] + [(None, day(0), day(90), 7), (3, day(5), day(4), 8)]
    rows = [(draw.choice((*range(22), None)), draw.choice((*map(day, range(40)), None)), i % 50) for i in range(400)]
    left = spark.createDataFrame(rows, "k int, at date, n int")
    right = spark.createDataFrame(versions, "k int, s date, e date, v int")
    expected = [(*r, next((v for k, s, e, v in versions if k == r[0] and r[0] is not None and r[1] and s <= r[1] <= e),
                          None)) for r in rows]
    got = found(left, right)
    assert got.columns == ["k", "at", "n", "v"] and rows_multiset(got.collect()) == rows_multiset(expected)
    assert found(left.limit(0), right).isEmpty() and found(left, right.limit(0)).where("v is null").count() == len(rows)


def test_overlaps_fail(spark):
    """Overlapping versions do not fail the job or repeat rows: the latest-starting valid one counts."""
    rows = spark.createDataFrame([(1, day(3)), (1, day(9)), (1, day(13))], "k int, at date")
    versions = spark.createDataFrame([(1, day(0), day(9), 1), (1, day(9), day(12), 2)], "k int, s date, e date, v int")
    expected = [(1, day(3), 1), (1, day(9), 2), (1, day(13), None)]
    assert rows_multiset(found(rows, versions).collect()) == rows_multiset(expected)
    assert found(rows, versions).count() == 3 and found(rows, versions).select("k").collect() == [(1,)] * 3


def test_overlapping_versions(spark):
    """An older version is in force again once a newer one inside it has ended; ties go by the named columns."""
    draw = random.Random(5)
    versions = []
    for i in range(60):
        at = draw.randrange(20)
        versions.append((i % 6, day(at), day(at + draw.randrange(15)), i, draw.randrange(1000)))
    rows = [(k, day(n)) for k in range(6) for n in range(40)]
    expected = [(k, at, max(((s, i, v) for key, s, e, i, v in versions if key == k and s <= at <= e),
                            default=(None,))[-1]) for k, at in rows]
    got = with_version_in_force(spark.createDataFrame(rows, "k int, at date"), "at", spark.createDataFrame(
        versions, "k int, s date, e date, i int, v int"), ["k"], "s", "e", ["v"], then=["i"])
    assert rows_multiset(got.collect()) == rows_multiset(expected)
