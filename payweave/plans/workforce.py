"""Workforce analytics over the effective-dated HR history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payweave.functions.dates import lit_date, month_bounds, valid_on
from payweave.operators.joins import attach_unit_name
from payweave.operators.quantiles import kth_values
from payweave.operators.temporal import latest_version, merge_versions
from payweave.plans import params
from payweave.plans.census import distinct_assignments, distinct_persons
from payweave.sources.tables import Tables


def _active_employee_rows(assignments: DataFrame) -> DataFrame:
    return distinct_assignments(assignments.where(
        (F.col("assignment_type") == "E") & (F.col("primary_flag") == "Y")
        & (F.col("effective_latest_change") == "Y") & (F.col("assignment_status_type") == "ACTIVE")))


def headcount_by_month_job(spark: SparkSession, base_dir: str, month_from: dt.date = params.MONTH_FROM,
                           month_to: dt.date = params.MONTH_TO) -> DataFrame:
    """Active employees per month end, employer and department.

    Each version is expanded only onto the month ends of the range it covers
    (``sequence`` of months, a narrow per-row step), so the month axis never
    needs a join without a key.
    """
    first = month_bounds(month_from)[1]
    last = month_bounds(month_to)[1]
    rows = _active_employee_rows(Tables(spark, base_dir).assignments).where(
        (F.col("effective_start_date") <= F.lit(last)) & (F.col("effective_end_date") >= F.lit(first)))
    lo = F.trunc(F.greatest("effective_start_date", F.lit(first)), "MM")
    hi = F.trunc(F.least("effective_end_date", F.lit(last)), "MM")
    months = F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))
    ends = rows.select("person_id", "legal_entity_id", "organization_id", "effective_start_date",
                       "effective_end_date", F.explode(months).alias("_m")).withColumn("month_end", F.last_day("_m"))
    ends = ends.where((F.col("month_end") >= F.col("effective_start_date"))
                      & (F.col("month_end") <= F.col("effective_end_date")))
    return ends.groupBy("month_end", "legal_entity_id", "organization_id").agg(
        F.countDistinct("person_id").alias("headcount"))


def joiners_and_leavers_by_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods of service starting and ending per month and employer."""
    sp = Tables(spark, base_dir).service_periods.dropDuplicates(["period_of_service_id"])
    joins = sp.select(F.trunc("date_start", "MM").alias("month"), "legal_entity_id",
                      F.lit(1).alias("j"), F.lit(0).alias("l"))
    leaves = sp.where(F.col("actual_termination_date").isNotNull()).select(
        F.trunc("actual_termination_date", "MM").alias("month"), "legal_entity_id", F.lit(0).alias("j"),
        F.lit(1).alias("l"))
    g = joins.unionByName(leaves).groupBy("month", "legal_entity_id").agg(
        F.sum("j").cast("bigint").alias("joiners"), F.sum("l").cast("bigint").alias("leavers"))
    return g.where((F.col("joiners") > 0) | (F.col("leavers") > 0))


def fte_by_department_job(spark: SparkSession, base_dir: str, as_of: dt.date = params.AS_OF,
                          lang: str = params.LANG) -> DataFrame:
    """Headcount and total FTE per department on a date."""
    t = Tables(spark, base_dir)
    rows = _active_employee_rows(t.assignments).where(valid_on(as_of))
    g = rows.groupBy("organization_id").agg(F.countDistinct("person_id").alias("headcount"),
                                            F.sum("fte_value").cast(T.DecimalType(18, 4)).alias("total_fte"))
    named = attach_unit_name(g, t.org_units, "organization_id", "DEPARTMENT", lang, lit_date(as_of),
                             "department_name")
    return named.select("organization_id", "department_name", "headcount", "total_fte")


def whole_years(start: Column, end: Column) -> Column:
    """Completed years from ``start`` to ``end``; a year completes on the anniversary."""
    before_anniversary = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start)))
    return F.year(end) - F.year(start) - F.when(before_anniversary, 1).otherwise(0)


def tenure_band(years: Column) -> Column:
    return (F.when(years < 1, "<1").when(years <= 2, "1-2").when(years <= 5, "3-5").when(years <= 10, "6-10")
            .otherwise(">10"))


def tenure_distribution_job(spark: SparkSession, base_dir: str, as_of: dt.date = params.AS_OF) -> DataFrame:
    """Active employees by length-of-service band."""
    t = Tables(spark, base_dir)
    pop = _active_employee_rows(t.assignments).where(valid_on(as_of)).select(
        "person_id", "period_of_service_id").distinct()
    sp = t.service_periods.dropDuplicates(["period_of_service_id"]).select(
        F.col("period_of_service_id").alias("_pos"), "date_start")
    j = pop.join(sp, F.col("period_of_service_id") == F.col("_pos"))
    band = tenure_band(whole_years(F.col("date_start"), lit_date(as_of)))
    return j.groupBy(band.alias("band")).agg(F.count("*").alias("headcount"))


def salary_history_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each salary change with the previous amount and the percentage change.

    The previous row is the latest-starting row of the person that started
    strictly earlier (ties by salary id): a range frame over the start day,
    bounded by the person's own history.
    """
    s = Tables(spark, base_dir).salaries.dropDuplicates(["salary_id"])
    day = F.datediff("date_from", F.lit(dt.date(1900, 1, 1)))
    w = Window.partitionBy("person_id").orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    prev = F.max(F.struct("date_from", "salary_id", "salary_amount")).over(w)
    j = s.withColumn("_p", prev).where(F.col("_p").isNotNull())
    p, n = F.col("_p.salary_amount"), F.col("salary_amount")
    pct = F.when((p != 0) & p.isNotNull() & n.isNotNull(), (n - p).cast("double") / p.cast("double") * 100)
    return j.select("salary_id", "person_id", "date_from", p.cast(T.DecimalType(18, 2)).alias("previous_amount"),
                    n.cast(T.DecimalType(18, 2)).alias("new_amount"), pct.alias("change_pct"))


def span_of_control_job(spark: SparkSession, base_dir: str, as_of: dt.date = params.AS_OF) -> DataFrame:
    """Direct reports per manager assignment on a date."""
    a = distinct_assignments(Tables(spark, base_dir).assignments.where(
        valid_on(as_of) & (F.col("primary_flag") == "Y") & (F.col("effective_latest_change") == "Y")
        & (F.col("assignment_status_type") == "ACTIVE") & F.col("manager_assignment_id").isNotNull()))
    return a.groupBy("manager_assignment_id").agg(F.countDistinct("assignment_id").alias("direct_reports"))


def gender_pay_gap_job(spark: SparkSession, base_dir: str, as_of: dt.date = params.AS_OF) -> DataFrame:
    """Mean and median hourly pay gap between men and women per employer."""
    t = Tables(spark, base_dir)
    asg = _active_employee_rows(t.assignments).where(valid_on(as_of) & (F.col("normal_hours") > 0)).select(
        "person_id", "assignment_id", "legal_entity_id", "normal_hours").distinct()
    sal = t.salaries.where(
        valid_on(as_of, "date_from", "date_to") & F.col("salary_amount").isNotNull()).dropDuplicates(["salary_id"]).select(
        F.col("person_id").alias("_sp"), "salary_amount")
    sex = distinct_persons(t.persons.where(
        (F.col("name_type") == "GLOBAL") & valid_on(as_of) & F.col("sex").isin("M", "F"))).select(
        F.col("person_id").alias("_pp"), "sex")
    e = asg.join(sal, F.col("person_id") == F.col("_sp")).join(sex, F.col("person_id") == F.col("_pp"))
    e = e.withColumn("hourly", F.col("salary_amount").cast("double") / (F.col("normal_hours").cast("double") * 52))
    g = e.groupBy("legal_entity_id").agg(
        F.count(F.when(F.col("sex") == "M", 1)).alias("n_male"),
        F.count(F.when(F.col("sex") == "F", 1)).alias("n_female"),
        F.avg(F.when(F.col("sex") == "M", F.col("hourly"))).alias("_mm"),
        F.avg(F.when(F.col("sex") == "F", F.col("hourly"))).alias("_mf"))
    # Exact medians without holding an employer's entries in one task: the two middle ranks.
    mid = kth_values(e, ["legal_entity_id", "sex"], "hourly",
                     {"lo": (0.5, lambda n: ((n + 1) / 2).cast("bigint")),
                      "hi": (0.5, lambda n: (n / 2).cast("bigint") + 1)})
    med = mid.groupBy("legal_entity_id").agg(
        F.max(F.when(F.col("sex") == "M", (F.col("lo") + F.col("hi")) / 2)).alias("_dm"),
        F.max(F.when(F.col("sex") == "F", (F.col("lo") + F.col("hi")) / 2)).alias("_df"))
    g = g.join(med, "legal_entity_id", "left")
    ok = (F.col("n_male") > 0) & (F.col("n_female") > 0)
    return g.select("legal_entity_id", "n_male", "n_female",
                    F.when(ok, (F.col("_mm") - F.col("_mf")) / F.col("_mm") * 100).alias("mean_gap_pct"),
                    F.when(ok, (F.col("_dm") - F.col("_df")) / F.col("_dm") * 100).alias("median_gap_pct"))


def rehire_gaps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive periods of service of re-employed people with the break between them."""
    sp = Tables(spark, base_dir).service_periods.dropDuplicates(["period_of_service_id"])
    w = Window.partitionBy("person_id").orderBy("date_start", "period_of_service_id")
    n = sp.select("person_id", "period_of_service_id", "actual_termination_date",
                  F.lead("period_of_service_id").over(w).alias("next_period_id"),
                  F.lead("date_start").over(w).alias("next_start"))
    n = n.where(F.col("next_period_id").isNotNull())
    return n.select("person_id", F.col("period_of_service_id").alias("previous_period_id"), "next_period_id",
                    F.col("actual_termination_date").alias("previous_termination"), "next_start",
                    F.datediff("next_start", "actual_termination_date").cast("int").alias("gap_days"))


TRACKED = ("organization_id", "position_id", "location_id", "assignment_status_type", "normal_hours",
           "primary_flag")


def assignment_daily_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One version per assignment and day, adjacent versions with equal tracked attributes merged."""
    a = distinct_assignments(Tables(spark, base_dir).assignments.where(F.col("effective_latest_change") == "Y"))
    a = a.select("assignment_id", "effective_start_date", "effective_sequence", "effective_end_date", *TRACKED)
    daily = latest_version(a, ["assignment_id", "effective_start_date"], ["effective_sequence"])
    merged = merge_versions(daily, ["assignment_id"], TRACKED, "effective_start_date", "effective_end_date")
    return merged.select("assignment_id", "effective_start_date", "effective_end_date", *TRACKED)
