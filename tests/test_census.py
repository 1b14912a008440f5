"""Census feed: exact pay rates, population rules, decoding and the change log."""

from __future__ import annotations

import datetime as dt
import os
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payweave.plans import census, params
from payweave.plans.census import pay_rate_columns
from payweave.sources.tables import Tables

RATE_SCHEMA = T.StructType([
    T.StructField("fpt", T.StringType()), T.StructField("h", T.DecimalType(10, 4)),
    T.StructField("d", T.DecimalType(10, 4)), T.StructField("s", T.DecimalType(18, 2)),
])


def _q(x: Fraction, places: str, mode) -> Decimal:
    sign = -1 if x < 0 else 1
    v = (Decimal(abs(x.numerator)) / Decimal(x.denominator)).quantize(Decimal(places), rounding=mode)
    return sign * v


def brute_rates(fpt, h, d, s):
    """The pay-rate rules written out with exact fractions."""
    pt = fpt == "PART_TIME"
    hh = Fraction(h) if h is not None else Fraction(0)
    h1 = _q(Fraction(h), "0.1", ROUND_HALF_UP) if h is not None else None
    days = d if pt else None
    avg = hol = None
    if pt and d not in (None, 0):
        avg = _q(Fraction(_q(hh / Fraction(d), "0.0001", ROUND_HALF_UP)), "0.01", ROUND_DOWN)
        if h1 not in (None, 0) and s not in (None, 0):
            t = _q(hh / Fraction(d), "0.01", ROUND_DOWN)
            hol = _q(Fraction(s) / 52 / Fraction(h1) * Fraction(t), "0.01", ROUND_HALF_UP)
    fte = None
    if h1 not in (None, 0) and s is not None:
        fte = _q(Fraction(37.5) / Fraction(h1) * Fraction(s), "0.01", ROUND_HALF_UP)
    return days, avg, hol, fte


def _rates(spark, rows):
    df = spark.createDataFrame(rows, RATE_SCHEMA).select(*pay_rate_columns("fpt", "h", "d", "s"))
    return [tuple(r) for r in df.collect()]


def test_pay_rate_examples(spark):
    rows = [("PART_TIME", Decimal("30"), Decimal("4"), Decimal("26000")),
            ("PART_TIME", Decimal("29.9998"), Decimal("4"), Decimal("20800"))]
    got = _rates(spark, rows)
    assert [g[1:] for g in got] == [(Decimal("7.50"), Decimal("125.00"), Decimal("32500.00")),
                                    (Decimal("7.50"), Decimal("99.87"), Decimal("26000.00"))]


def test_pay_rate_edge_rows(spark):
    # zero and missing hours, days and salary, and a full-timer
    rows = [("PART_TIME", Decimal("0"), Decimal("3"), Decimal("20000")),
            ("PART_TIME", None, Decimal("3"), Decimal("20000")),
            ("PART_TIME", Decimal("20"), Decimal("0"), Decimal("20000")),
            ("PART_TIME", Decimal("20"), None, None),
            ("FULL_TIME", Decimal("40"), Decimal("5"), Decimal("30000")),
            (None, Decimal("0.04"), Decimal("5"), Decimal("30000"))]
    got = _rates(spark, rows)
    assert got == [brute_rates(*r) for r in rows]


def test_pay_rates_match_exact_rules_on_the_tables(spark, sf001):
    t = Tables(spark, sf001)
    asg = t.assignments.select("full_part_time", "normal_hours", "days_per_week").distinct()
    sal = t.salaries.select("salary_amount").distinct().limit(40)
    rows = [(r[0], r[1], r[2], s[0]) for r in asg.collect() for s in sal.collect()]
    assert rows
    assert _rates(spark, rows) == [brute_rates(*r) for r in rows]


def test_census_pay_rates_has_one_row_per_version_and_salary(spark, sf001):
    df = census.census_pay_rates_job(spark, sf001)
    keys = ["assignment_id", "effective_start_date", "effective_sequence", "salary_id"]
    assert df.count() == df.select(*keys).distinct().count()


def test_employee_census_has_one_row_per_population_row(spark, sf001):
    pop = census.census_population_job(spark, sf001)
    feed = census.employee_census_job(spark, sf001)
    assert feed.count() == pop.count()
    assert len(feed.columns) == 33
    types = dict(feed.dtypes)
    assert types["SalaryAmount"] == "decimal(18,2)" and types["ContractualHours"] == "decimal(10,1)"


def test_employee_census_formats(spark, sf001):
    rows = census.employee_census_job(spark, sf001).collect()
    for r in rows:
        for c in ("Birthdate", "GroupStartDate", "StartDate", "LeaveDate"):
            v = r[c]
            assert v is None or dt.datetime.strptime(v, "%d/%m/%Y")
        assert r["EmployeeStatus"] in ("Active", "Inactive")
        assert r["CountryIdentifier"] in (None, "IRL", "GBR")
        assert (r["CountryIdentifier"] is None) == (r["Location"] is None)
        assert r["PMIBenefitsDay1"] in (None, "TRUE", "FALSE")


def test_employee_census_writes_one_delimited_file(spark, sf001, tmp_path):
    out = str(tmp_path / "census")
    df = census.employee_census_job(spark, sf001, output_path=out)
    files = [p for p in (tmp_path / "census").iterdir() if p.name.startswith("part-")]
    assert len(files) == 1
    lines = files[0].read_text().splitlines()
    assert lines[0].split(",")[0] == "EmployeeNumber"
    assert len(lines) == df.count() + 1


def test_change_log_of_equal_dates_is_empty(spark, sf001):
    d = dt.date(2025, 3, 14)
    assert census.census_change_log_job(spark, sf001, old_date=d, new_date=d).count() == 0


def test_change_log_matches_brute_force(spark, sf001):
    old, new = dt.date(2024, 9, 30), dt.date(2025, 3, 14)
    got = {(r[0], r[1]) for r in census.census_change_log_job(spark, sf001, old_date=old, new_date=new).collect()}

    def rows(d):
        out = {}
        for r in census.employee_census_job(spark, sf001, as_of=d).collect():
            out.setdefault(r["EmployeeNumber"], []).append(tuple(r))
        return {k: sorted(v, key=repr) for k, v in out.items()}

    a, b = rows(old), rows(new)
    want = set()
    for k in set(a) | set(b):
        if k not in a:
            want.add((k, "ADDED"))
        elif k not in b:
            want.add((k, "REMOVED"))
        elif a[k] != b[k]:
            want.add((k, "CHANGED"))
    assert got == want


def test_ambiguous_code_fails(spark):
    from payweave.operators.joins import decode_lookup
    codes = spark.createDataFrame([("M",), ("F",)], "code string")
    lk = spark.createDataFrame(
        [("PER_SEX_CODES", "M", "Male", "Y", "US"), ("PER_SEX_CODES", "M", "Man", "Y", "US"),
         ("PER_SEX_CODES", "F", "Female", "Y", "US")],
        "lookup_type string, lookup_code string, meaning string, enabled_flag string, language string")
    with pytest.raises(Exception, match="ambiguous PER_SEX_CODES code: M"):
        decode_lookup(codes, lk, "PER_SEX_CODES", "code", "US").collect()
    with pytest.raises(Exception, match="ambiguous PER_SEX_CODES code: M"):
        decode_lookup(codes, lk, "PER_SEX_CODES", "code", "US").select("code").count()
    ok = decode_lookup(codes.where(F.col("code") == "F"), lk, "PER_SEX_CODES", "code", "US").collect()
    assert ok[0]["meaning"] == "Female"


def test_period_of_service_is_optional_and_the_persons_own(spark, sf0001, tmp_path):
    """Of active people, those whose period is missing or belongs to someone else stay, without dates."""
    for name in os.listdir(sf0001):
        if name != "service_periods.parquet":
            os.symlink(os.path.join(sf0001, name), tmp_path / name)
    periods = Tables(spark, sf0001).service_periods
    kind = F.col("period_of_service_id") % 3
    periods.where(kind != 0).withColumn("person_id", F.col("person_id") + F.when(kind == 1, 1).otherwise(0)).write.parquet(
        str(tmp_path / "service_periods.parquet"))

    def people(folder):
        pop = census.census_population(Tables(spark, str(folder)), params.AS_OF, params.EMPLOYERS, "US")
        return {(r.a_person_id, r.a_period_of_service_id): r for r in pop.collect()}

    before, after = people(sf0001), people(tmp_path)
    active = {k for k, r in before.items() if r.a_assignment_status_type == "ACTIVE"}
    assert active <= set(after)
    for (_, period), row in after.items():
        assert (row.sp_date_start is None) == (period % 3 != 2)
        assert row.a_assignment_status_type == "ACTIVE" or period % 3 == 2
