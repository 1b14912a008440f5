"""Extract archive: kept runs read back whole, documents are stored once, storage stays bounded. People are made up."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from payweave.plans.extract_archive import DocumentArchive

SCHEMA = "person_id bigint, name string, posts array<string>"


def at(day: int) -> dt.datetime:
    return dt.datetime(2025, 1, day)


def kept(archive):
    rows = {}
    for r in archive.read().collect():
        rows.setdefault(r["run_ts"], {})[r["person_id"]] = (r["name"], r["posts"])
    return rows


def test_kept_runs_are_whole_after_changes_removals_and_failures(spark, tmp_path):
    rng, archive = random.Random(2), DocumentArchive(spark, str(tmp_path / "archive"), keep=2)
    people, runs = {i: ("n", ["a"]) for i in range(30)}, {}
    for day in range(1, 8):
        for i in rng.sample(sorted(people), 4):
            people[i] = (rng.choice(["n", "m", None]), rng.choice([["a"], [], ["a", None]]))
        people.pop(rng.choice(sorted(people)))
        people[100 + day] = ("new", [])
        documents = spark.createDataFrame([(i, *p) for i, p in people.items()], SCHEMA)
        if day == 4:
            def fail(_):
                raise OSError("no delivery")
            with pytest.raises(OSError):
                archive.add(at(day), documents, fail)
            continue
        archive.add(at(day), documents)
        runs[at(day)] = dict(people)
        assert kept(archive) == dict(sorted(runs.items())[-2:])
    assert len(os.listdir(tmp_path / "archive" / "documents")) == 3
    with pytest.raises(ValueError):
        archive.add(at(7), documents)


def test_unchanged_documents_are_not_stored_again(spark, tmp_path):
    archive = DocumentArchive(spark, str(tmp_path / "archive"), keep=2)
    documents = spark.createDataFrame([(1, "n", ["a"]), (2, None, None)], SCHEMA)
    for day in range(1, 6):
        archive.add(at(day), documents)
        assert [run["stored"] for run in archive.state()[2]][-1] == (2 if day == 1 else 0)
    assert kept(archive) == {at(4): {1: ("n", ["a"]), 2: (None, None)}, at(5): {1: ("n", ["a"]), 2: (None, None)}}
    assert archive.state()[1] == 1
