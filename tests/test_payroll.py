"""Payroll jobs without an exact reference statement: sketches, loads and failure rules."""

from __future__ import annotations

import csv
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from payweave.plans import census, journal, payroll
from payweave.sources.tables import HR_TABLES, SCHEMAS, Tables


def test_approx_percentiles_within_rank_error(spark, sf001):
    approx = {r["position_id"]: r for r in payroll.approx_pay_percentiles_by_position_job(spark, sf001).collect()}
    entries = defaultdict(list)
    for r in payroll._position_entries(Tables(spark, sf001), payroll.params.AS_OF).collect():
        entries[r["position_id"]].append(r["salary_amount"])
    assert set(approx) == set(entries)
    for pos, vals in entries.items():
        vals.sort()
        n = len(vals)
        assert approx[pos]["n"] == n
        for x in (10, 50, 90):
            v = approx[pos][f"p{x}"]
            assert v in vals
            exact_rank = math.ceil(x * n / 100)
            ranks = [i + 1 for i, w in enumerate(vals) if w == v]
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_approx_distinct_people_within_error(spark, sf001):
    got = {(r[0], r[1]): r[2] for r in payroll.approx_distinct_people_per_element_job(spark, sf001).collect()}
    exact = {(r[0], r[1]): r[2] for r in Tables(spark, sf001).pay_results.where("action_status = 'C'").groupBy(
        "element_type_id", F.year("period_end_date").alias("year")).agg(F.countDistinct("person_id")).collect()}
    assert set(got) == set(exact)
    within = 0
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        within += abs(got[k] - n) <= 0.05 * n
    assert within >= 0.95 * len(exact)


def test_ingest_writes_partitions_and_rerun_is_identical(spark, sf001, tmp_path):
    out = str(tmp_path / "ingest")
    columns = ["run_result_id", "input_name", "value_num", "bad_value"]
    rows = payroll.payroll_results_ingest(spark, sf001, out)
    first = sorted(map(tuple, rows.select(*columns).collect()))
    assert first == sorted(map(tuple, payroll.payroll_results_ingest(spark, sf001).select(*columns).collect()))
    again = payroll.payroll_results_ingest(spark, sf001, out)
    assert sorted(map(tuple, again.select(*columns).collect())) == first
    clean = spark.read.parquet(payroll.results_path(out))
    assert clean.where("bad_value").count() == 0
    parts = {p for p in os.listdir(payroll.results_path(out)) if p.startswith("time_period_id=")}
    assert len(parts) == again.select("time_period_id").distinct().count()
    q = payroll.ingested_results(spark, out, quarantined=True)
    assert q.count() == sum(r[3] for r in first) > 0
    assert {r[0] for r in q.select("reason").distinct().collect()} <= {"decimal comma", "not a number"}
    assert payroll.ingested_results(spark, out).count() == len(first) - q.count()


def test_corrected_period_leaves_the_quarantine(spark, tmp_path):
    # made-up result row, first with a value that does not parse, then corrected
    row = dict.fromkeys(SCHEMAS["pay_results"].fieldNames()) | {"run_result_id": 1, "input_name": "Pay Value",
                                                                "time_period_id": 7}
    out, left = str(tmp_path / "out"), []
    for value in ("1,5", "1.5"):
        folder = str(tmp_path / value)
        spark.createDataFrame([row | {"result_value": value}], SCHEMAS["pay_results"]).write.parquet(
            f"{folder}/pay_results.parquet")
        payroll.payroll_results_ingest(spark, folder, out)
        left.append(payroll.ingested_results(spark, out, quarantined=True).count())
    assert left == [1, 0]
    assert payroll.ingested_results(spark, out).count() == 1


def test_bad_value_rules(spark):
    # made-up result rows: reference text, blanks, a decimal comma and plain numbers
    rows = [("Reference", "REF/1"), ("Pay Value", " 12.5 "), ("Pay Value", ""), ("Pay Value", None),
            ("Pay Value", "-33,32"), ("Hours", "abc"), ("Reference", "12")]
    df = payroll.value_checks(spark.createDataFrame(rows, "input_name string, result_value string"))
    got = [(r["value_num"] is not None, r["bad_value"]) for r in df.collect()]
    assert got == [(False, False), (True, False), (False, False), (False, False), (False, True), (False, True),
                   (True, False)]


def test_hr_tables_load_counts(spark, tmp_path):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    folder = odd if os.path.isdir(odd) else os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = str(tmp_path / "hr")
    stats = {r["table_name"]: r for r in payroll.hr_tables_load(spark, folder, out).collect()}
    assert set(stats) == set(HR_TABLES)
    import pyarrow.parquet as pq
    for name in HR_TABLES:
        df = pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pandas()
        for c in df.columns:
            if df[c].dtype == object and df[c].map(lambda v: isinstance(v, str)).any():
                df[c] = df[c].map(lambda v: None if isinstance(v, str) and v.strip(" ") == "" else v)
        written = len({repr(tuple(r)) for r in df.itertuples(index=False)})
        assert stats[name]["rows_read"] == len(df)
        assert stats[name]["rows_written"] == written, name
        assert stats[name]["repeats_dropped"] == len(df) - written
    again = {r["table_name"]: tuple(r) for r in payroll.hr_tables_load(spark, folder, out).collect()}
    assert again == {k: tuple(v) for k, v in stats.items()}


def test_conflicting_input_values_fail(spark, tmp_path):
    base = dict.fromkeys(SCHEMAS["pay_results"].fieldNames())
    a = dict(base, run_result_id=1, input_name="Pay Value", result_value="10", element_type_id=5)
    b = dict(a, result_value="11")
    folder = tmp_path / "t"
    folder.mkdir()
    spark.createDataFrame([a, b], SCHEMAS["pay_results"]).write.parquet(str(folder / "pay_results.parquet"))
    with pytest.raises(Exception, match="conflicting values"):
        payroll.result_values_wide_job(spark, str(folder)).collect()
    with pytest.raises(Exception, match="conflicting values"):
        payroll.result_values_wide_job(spark, str(folder)).count()
    with pytest.raises(Exception, match="conflicting values"):
        payroll.result_values_wide_job(spark, str(folder)).select("pay_value").collect()


def test_feeds_run_on_the_loaded_folder(spark, sf001, tmp_path):
    payroll.hr_tables_load(spark, sf001, str(tmp_path))
    loaded = census.employee_census_job(spark, str(tmp_path), output_path=None)
    assert loaded.count() == census.employee_census_job(spark, sf001, output_path=None).count() > 0


def test_census_file_is_written_after_a_shuffle(spark, sf001, tmp_path):
    rows = census.employee_census_job(spark, sf001, output_path=str(tmp_path / "census"))
    files = [f for f in os.listdir(tmp_path / "census") if f.startswith("part-")]
    assert len(files) == 1
    with open(tmp_path / "census" / files[0]) as file:
        assert sum(1 for _ in csv.reader(file)) == 1 + rows.count()


def test_journal_reads_only_its_periods_of_ingested_results(spark, sf001, tmp_path):
    out = str(tmp_path / "ingest")
    payroll.payroll_results_ingest(spark, sf001, out)
    for job in (journal.payroll_journal_job, journal.journal_from_results_job):
        ingested = job(spark, sf001, output_path=None, results_dir=out)
        assert sorted(map(repr, ingested.collect())) == sorted(map(repr, job(spark, sf001, output_path=None).collect()))
        plan = ingested._jdf.queryExecution().executedPlan().toString()
        scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "table#" in line]
        assert scans and all("dynamicpruning" in line for line in scans), plan
