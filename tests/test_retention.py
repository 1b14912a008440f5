"""Purged copies lose people who left long ago, with every reference to them, and nothing else."""

from __future__ import annotations

import datetime as dt

from payweave.plans.retention import PERSONAL_TABLES, retention_purge_job
from payweave.sources.tables import Tables

from .frames import rows_multiset
from .test_rules import DAY, JOB, OPEN, tables


def stay(person: int, end: dt.date | None) -> dict:
    return {"person_id": person, "period_of_service_id": person, "date_start": dt.date(2011, 1, 1), "actual_termination_date": end}


def test_who_goes_and_what_still_names_them(spark, tmp_path):
    """1 left a day too long ago, 2 exactly at the limit, 3 was employed again, 4 has no period of service."""
    limit = dt.date(2019, 3, 14)
    folder = tables(
        spark, tmp_path / "in",
        persons=[OPEN | {"person_id": i, "contact_of_person_id": c} for i, c in ((1, 2), (2, 1), (3, 4), (4, None))],
        service_periods=[stay(1, limit - dt.timedelta(1)), stay(2, limit), stay(3, dt.date(2012, 1, 1)), stay(3, None)],
        assignments=[JOB | {"person_id": p, "assignment_id": a, "manager_assignment_id": m}
                     for p, a, m in ((1, 10, 20), (1, 11, None), (2, 11, 10), (2, 20, 11), (3, 30, 99), (3, 30, 99))])
    removed = retention_purge_job(spark, folder, DAY, 6, str(tmp_path / "out")).collect()
    assert sorted(tuple(r)[:3] for r in removed) == [("assignments", 1, 2), ("persons", 1, 1), ("service_periods", 1, 1)]
    kept = Tables(spark, str(tmp_path / "out"))
    assert sorted(tuple(r) for r in kept.persons.select("person_id", "contact_of_person_id").collect()) == [
        (2, None), (3, 4), (4, None)]
    # 11 is also an assignment of someone who stays, and 99 was never known.
    links = kept.assignments.select("person_id", "assignment_id", "manager_assignment_id").collect()
    assert rows_multiset(links) == rows_multiset([(2, 11, None), (2, 20, 11), (3, 30, 99), (3, 30, 99)])


def test_a_purged_copy_loses_nothing_more(spark, sf0001, tmp_path):
    removed = retention_purge_job(spark, sf0001, out_dir=str(tmp_path / "once"))
    lost = dict(removed.groupBy("table_name").sum("rows_removed").collect())
    before, after = Tables(spark, sf0001), Tables(spark, str(tmp_path / "once"))
    assert lost and all(before[t].count() - after[t].count() == lost.get(t, 0) for t in PERSONAL_TABLES)
    again = retention_purge_job(spark, str(tmp_path / "once"), out_dir=str(tmp_path / "twice"))
    assert again.isEmpty()
