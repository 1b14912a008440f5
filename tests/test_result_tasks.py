"""Payroll results are de-duplicated in as many tasks as their number needs."""

from __future__ import annotations

import datetime as dt

import pytest

from payweave.plans.anomaly import pay_anomaly_scores_job
from payweave.plans.payroll import month_over_month_pay_variance_job, year_to_date_totals_job
from payweave.sources import tables
from payweave.sources.tables import ROWS_A_TASK, SCHEMAS, by_run_result, distinct_results


def results(spark):
    return spark.range(1000).selectExpr("id % 500 as run_result_id", "'Pay Value' as input_name")


def test_tasks_are_not_merged(spark):
    once = distinct_results(results(spark))
    assert once.count() == 500
    assert once.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_more_results_take_more_tasks(spark):
    assert by_run_result(results(spark), 20 * ROWS_A_TASK).rdd.getNumPartitions() == 20


@pytest.fixture
def twenty_people(spark, tmp_path):
    """Two months of made-up pay of twenty people: 100, then 200."""
    schema = SCHEMAS["pay_results"]
    rows = []
    for person in range(20):
        for month in (1, 2):
            day = dt.date(2025, month, 1)
            row = dict.fromkeys(schema.fieldNames()) | {
                "run_result_id": 2 * person + month, "input_name": "Pay Value", "result_value": f"{month}00",
                "element_type_id": 7, "person_id": person, "time_period_id": month, "period_category": "E",
                "period_start_date": day, "period_end_date": day, "action_status": "C"}
            rows.append(tuple(row.values()))
    spark.createDataFrame(rows, schema).write.parquet(tables.table_path(str(tmp_path), "pay_results"))
    return str(tmp_path)


@pytest.mark.parametrize("job, rows", [(month_over_month_pay_variance_job, 20), (year_to_date_totals_job, 40),
                                       (pay_anomaly_scores_job, 40)])
def test_pay_histories_take_more_tasks_as_results_grow(spark, twenty_people, monkeypatch, job, rows):
    monkeypatch.setattr(tables, "ROWS_A_TASK", 2)
    report = job(spark, twenty_people)
    assert report.count() == rows
    assert report.rdd.getNumPartitions() == 20
