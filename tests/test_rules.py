"""Business rules on small made-up tables, each at the edge where it decides."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from payweave.plans import census, extract, journal, payroll
from payweave.sources.tables import SCHEMAS, table_path

DAY = dt.date(2025, 3, 14)
OPEN = {"effective_start_date": dt.date(2020, 1, 1), "effective_end_date": dt.date(4712, 12, 31)}
JOB = OPEN | {"assignment_id": 1, "person_id": 1, "period_of_service_id": 1, "payroll_relationship_id": 1,
              "assignment_type": "E", "assignment_status_type": "ACTIVE", "primary_flag": "Y",
              "primary_assignment_flag": "Y", "effective_latest_change": "Y", "effective_sequence": 1,
              "legislation_code": "GB", "legal_entity_id": 9, "fte_value": Decimal(1)}
PAID = {"run_result_id": 1, "input_name": "Pay Value", "result_value": "100", "element_type_id": 5,
        "payroll_rel_action_id": 1, "payroll_relationship_id": 1, "person_id": 1, "assignment_id": 1,
        "time_period_id": 3, "period_category": "E", "period_start_date": dt.date(2025, 3, 1),
        "period_end_date": dt.date(2025, 3, 31), "process_sub_date": dt.date(2025, 3, 27), "action_status": "C"}


def tables(spark, tmp_path, **rows) -> str:
    for name, schema in SCHEMAS.items():
        filled = [dict.fromkeys(schema.fieldNames()) | r for r in rows.get(name, [])]
        spark.createDataFrame(filled, schema).coalesce(1).write.parquet(table_path(str(tmp_path), name))
    return str(tmp_path)


def test_leaver_window(spark, tmp_path):
    """Leavers stay from 30 days back to 180 days ahead; active people stay unless they leave later than that."""
    cases = [("ACTIVE", None, True), ("ACTIVE", 180, True), ("ACTIVE", 181, False), ("ACTIVE", -31, True),
             ("INACTIVE", None, False), ("INACTIVE", -30, True), ("INACTIVE", -31, False), ("INACTIVE", 180, True),
             ("INACTIVE", 181, False)]
    people = range(len(cases))
    folder = tables(
        spark, tmp_path,
        persons=[OPEN | {"person_id": i, "name_type": "GLOBAL", "system_person_type": "EMP"} for i in people],
        org_units=[OPEN | {"org_unit_id": 9, "unit_kind": "EMPLOYER", "language": "US", "name": "Us"}],
        assignments=[JOB | {"assignment_id": i, "person_id": i, "period_of_service_id": i,
                            "assignment_status_type": cases[i][0]} for i in people],
        service_periods=[{"period_of_service_id": i, "person_id": i, "actual_termination_date":
                          None if cases[i][1] is None else DAY + dt.timedelta(cases[i][1])} for i in people])
    listed = {r["person_id"] for r in census.census_population_job(spark, folder, DAY, ["Us"]).collect()}
    assert listed == {i for i in people if cases[i][2]}


def test_version_inside_a_period_covers_neither_end(spark, tmp_path):
    spans = [(1, 10), (11, 20), (21, 31)]
    folder = tables(spark, tmp_path, pay_results=[PAID], assignments=[
        JOB | {"effective_start_date": dt.date(2025, 3, a), "effective_end_date": dt.date(2025, 3, b)} for a, b in spans])
    got = journal.assignment_versions_covering_period_job(spark, folder).collect()
    assert {(r["effective_start_date"].day, r["covers_start"], r["covers_end"]) for r in got} == {
        (1, True, False), (21, False, True)}


def test_result_without_assignment_applies_to_all_of_its_relationship(spark, tmp_path):
    folder = tables(
        spark, tmp_path, pay_results=[PAID, PAID | {"run_result_id": 2, "assignment_id": None}],
        assignments=[JOB, JOB | {"assignment_id": 2}, JOB | {"assignment_id": 3, "payroll_relationship_id": 2}])
    got = payroll.results_to_assignments_job(spark, folder).collect()
    assert sorted((r["run_result_id"], r["assignment_id"], r["by_wildcard"]) for r in got) == [
        (1, 1, False), (2, 1, True), (2, 2, True)]


def test_newest_assignment_of_another_type_hides_older_ones(spark, tmp_path):
    newer = {"assignment_id": 2, "effective_start_date": dt.date(2024, 1, 1)}
    folder = tables(spark, tmp_path, assignments=[
        JOB, JOB | newer | {"assignment_type": "N"}, JOB | {"person_id": 2, "assignment_id": 3},
        JOB | newer | {"person_id": 2, "assignment_id": 4}])
    got = extract.latest_primary_assignment_job(spark, folder, DAY).collect()
    assert [(r["person_id"], r["assignment_id"]) for r in got] == [(2, 4)]


def test_pay_to_leavers(spark, tmp_path):
    """Pay for a period that starts after the employment ended counts; for the leaving month it does not."""
    folder = tables(
        spark, tmp_path, assignments=[JOB, JOB | {"assignment_id": 2, "period_of_service_id": 2}],
        service_periods=[{"period_of_service_id": 1, "actual_termination_date": dt.date(2025, 2, 28)},
                         {"period_of_service_id": 2, "actual_termination_date": dt.date(2025, 3, 1)}],
        pay_results=[PAID, PAID, PAID | {"run_result_id": 2, "assignment_id": 2}])
    assert [tuple(r) for r in payroll.leaver_pay_after_termination_job(spark, folder).collect()] == [
        (3, 5, 1, 1, Decimal(100))]


def test_someones_contact_is_not_extracted(spark, tmp_path):
    person = OPEN | {"name_type": "GLOBAL", "system_person_type": "EMP"}
    folder = tables(spark, tmp_path, persons=[person | {"person_id": 1, "contact_of_person_id": 2},
                                              person | {"person_id": 2}])
    assert [r["person_id"] for r in extract.extract_root_people_job(spark, folder, DAY).collect()] == [1]
