"""Plan shape: filters reach the scan, no Python in the plans, no joins without a key."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from payweave.plans import audits, benefits, census, extract, journal, payroll, workforce

JOBS = [census.employee_census_job, benefits.benefit_costs_monthly_job, journal.payroll_journal_job,
        extract.person_documents_job, payroll.period_to_date_balances_job, payroll.result_values_wide_job,
        workforce.headcount_by_month_job, audits.history_overlap_audit_job, benefits.benefit_zero_fill_job]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_keyless_join(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_period_filter_is_pushed_to_the_fact_scan(spark, sf001):
    plan = plan_of(journal.journal_element_lines_job(spark, sf001))
    scans = [s for s in plan.split("\n") if "FileScan parquet" in s and "pay_results" in s]
    assert scans and all("PushedFilters: [" in s for s in scans)
    assert any(re.search(r"PushedFilters: \[.*In\(period_name", s) for s in scans)


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = formatted_plan(payroll.payroll_cost_by_element_month_job(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^\n]*)>", plan)
    assert schemas
    for schema in schemas:
        assert "creation_ts" not in schema and "period_name" not in schema
