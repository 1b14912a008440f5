"""Daily employee census feed and its building blocks.

The census lists current primary employee assignments of chosen employers,
plus recent and upcoming leavers, with identity, job, pay rates and address.
Every history is filtered to its valid version first, then the person-keyed
joins run together so they can share one hash partitioning by ``person_id``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payweave.functions.dates import lit_date, uk_date_text, valid_on
from payweave.functions.exact import ratio_round, ratio_truncate
from payweave.functions.text import humanize_code
from payweave.operators.joins import attach_unit_name, decode_lookup
from payweave.operators.temporal import assignments_as_of as _assignments_as_of
from payweave.plans import params
from payweave.session import AUTO, resolve_output
from payweave.sources.sinks import deliver_feed
from payweave.sources.tables import Tables

# Leaver window around the census date, in days.
LEAVER_DAYS_BACK = 30
LEAVER_DAYS_AHEAD = 180
# Standard full-time weekly hours and weeks per year of the pay-rate formulas.
STANDARD_WEEKLY_HOURS = "37.5"
WEEKS_PER_YEAR = 52


def distinct_persons(persons: DataFrame) -> DataFrame:
    """Person versions with exact repeats removed (copies share person, name type and start)."""
    return persons.dropDuplicates(["person_id", "name_type", "effective_start_date"])


def distinct_assignments(assignments: DataFrame) -> DataFrame:
    """Assignment versions with exact repeats removed (copies share id, start and sequence)."""
    return assignments.dropDuplicates(["assignment_id", "effective_start_date", "effective_sequence"])


def census_population(t: Tables, as_of: dt.date, employers: Sequence[str], lang: str) -> DataFrame:
    """Census rows before decoration: person, assignment, service period and optional matches.

    The service period must belong to both the assignment and the person.
    Without one, an active assignment counts as not ending.

    Returned columns carry a prefix per source (``p_``, ``a_``, ``sp_``,
    ``e_``, ``s_``, ``ad_``) so the feed can pick what it shows.
    """
    d = lit_date(as_of)
    persons = distinct_persons(t.persons.where(
        valid_on(as_of) & (F.col("name_type") == "GLOBAL") & F.col("system_person_type").isin("EMP", "EX_EMP")
    ))
    employer_ids = t.org_units.where(
        (F.col("unit_kind") == "EMPLOYER") & (F.col("language") == lang) & valid_on(as_of)
        & F.col("name").isin(*employers)
    ).select(F.col("org_unit_id").alias("_emp"))
    asg = distinct_assignments(t.assignments.where(
        valid_on(as_of) & (F.col("assignment_type") == "E") & (F.col("primary_assignment_flag") == "Y")
        & (F.col("effective_latest_change") == "Y") & F.col("fte_value").isNotNull()
    ))
    asg = asg.join(employer_ids, asg["legal_entity_id"] == employer_ids["_emp"], "left_semi")
    sp = t.service_periods.dropDuplicates(["period_of_service_id"])

    p = persons.select([F.col(c).alias(f"p_{c}") for c in persons.columns])
    a = asg.select([F.col(c).alias(f"a_{c}") for c in asg.columns])
    s = sp.select([F.col(c).alias(f"sp_{c}") for c in sp.columns])
    core = p.join(a, F.col("p_person_id") == F.col("a_person_id")).join(
        s, (F.col("a_period_of_service_id") == F.col("sp_period_of_service_id"))
        & (F.col("p_person_id") == F.col("sp_person_id")), "left")

    term = F.col("sp_actual_termination_date")
    ahead = F.date_add(d, LEAVER_DAYS_AHEAD)
    back = F.date_sub(d, LEAVER_DAYS_BACK)
    active = F.col("a_assignment_status_type") == "ACTIVE"
    keep = (active & (term.isNull() | (term <= ahead))) | (~active & (term >= back) & (term <= ahead))
    core = core.where(keep)

    emails = t.emails.where(F.col("email_type") == "W1").dropDuplicates(["email_address_id"])
    e = emails.select([F.col(c).alias(f"e_{c}") for c in emails.columns])
    sal = t.salaries.where(valid_on(as_of, "date_from", "date_to")).dropDuplicates(["salary_id"])
    sa = sal.select([F.col(c).alias(f"s_{c}") for c in sal.columns])
    adr = t.addresses.where(valid_on(as_of)).dropDuplicates(["address_id", "effective_start_date"])
    ad = adr.select([F.col(c).alias(f"ad_{c}") for c in adr.columns])
    return (core.join(e, F.col("p_person_id") == F.col("e_person_id"), "left")
            .join(sa, F.col("p_person_id") == F.col("s_person_id"), "left")
            .join(ad, F.col("p_person_id") == F.col("ad_person_id"), "left"))


def census_population_job(spark: SparkSession, base_dir: str, as_of: dt.date = params.AS_OF,
                          employers: Sequence[str] = params.EMPLOYERS, lang: str = params.LANG) -> DataFrame:
    """Who the daily census lists, as ids of the matched rows."""
    pop = census_population(Tables(spark, base_dir), as_of, employers, lang)
    return pop.select(
        F.col("p_person_id").alias("person_id"), F.col("a_assignment_id").alias("assignment_id"),
        F.col("sp_period_of_service_id").alias("period_of_service_id"),
        F.col("e_email_address_id").alias("email_address_id"), F.col("s_salary_id").alias("salary_id"),
        F.col("ad_address_id").alias("address_id"),
    )


def pay_rate_columns(full_part_time: str, hours: str, days: str, salary: str) -> list:
    """Part-time hours per day, holiday cost per day and FTE salary, exactly.

    ``h1`` is weekly hours rounded to one place. Hours per day shown is
    ``(h or 0) / d`` rounded to 4 places then truncated to 2; the copy inside
    holiday cost is truncated straight to 2. Holiday cost is
    ``s * t / (52 * h1)`` and FTE salary ``37.5 * s / h1``, each divided last and
    rounded half away from zero to 2 places.
    """
    pt = F.col(full_part_time) == "PART_TIME"
    h = F.coalesce(F.col(hours), F.lit(0).cast(T.DecimalType(10, 4)))
    d = F.col(days)
    s = F.col(salary)
    h1 = F.round(F.col(hours), 1)
    avg4 = ratio_round(h, 4, d, 4, 4, T.DecimalType(20, 4))
    avg = ratio_truncate(avg4, 4, F.lit(1), 0, 2, T.DecimalType(10, 2))
    t = ratio_truncate(h, 4, d, 4, 2, T.DecimalType(20, 2))
    holiday = ratio_round(s * t, 4, h1 * WEEKS_PER_YEAR, 1, 2, T.DecimalType(18, 2))
    holiday_ok = d.isNotNull() & (d != 0) & h1.isNotNull() & (h1 != 0) & s.isNotNull() & (s != 0)
    fte = ratio_round(s * F.lit(STANDARD_WEEKLY_HOURS).cast(T.DecimalType(3, 1)), 3, h1, 1, 2,
                      T.DecimalType(18, 2))
    return [
        F.when(pt, d).cast(T.DecimalType(10, 4)).alias("DaysPerWeek"),
        F.when(pt & d.isNotNull() & (d != 0), avg).alias("AverageHoursPerDay"),
        F.when(pt & holiday_ok, holiday).alias("HolidayCostPerDay"),
        F.when(h1.isNotNull() & (h1 != 0), fte).alias("FTESalary"),
    ]


def census_pay_rates(t: Tables, as_of: dt.date) -> DataFrame:
    asg = distinct_assignments(t.assignments.where(
        valid_on(as_of) & (F.col("primary_assignment_flag") == "Y") & (F.col("effective_latest_change") == "Y")))
    sal = t.salaries.where(valid_on(as_of, "date_from", "date_to")).dropDuplicates(["salary_id"]).select(
        F.col("person_id").alias("_sp"), "salary_id", "salary_amount")
    j = asg.join(sal, asg["person_id"] == sal["_sp"], "left")
    return j.select("assignment_id", "effective_start_date", "effective_sequence", "salary_id",
                    *pay_rate_columns("full_part_time", "normal_hours", "days_per_week", "salary_amount"))


def census_pay_rates_job(spark: SparkSession, base_dir: str, as_of: dt.date = params.AS_OF) -> DataFrame:
    """Exact part-time and FTE pay rates of current primary assignments."""
    return census_pay_rates(Tables(spark, base_dir), as_of)


def census_code_decode(t: Tables, lang: str) -> DataFrame:
    sex = t.persons.where(F.col("sex").isNotNull()).select(
        F.lit("sex").alias("code_type"), F.col("sex").alias("code")).distinct()
    country = t.addresses.where(F.col("country").isNotNull()).select(
        F.lit("country").alias("code_type"), F.col("country").alias("code")).distinct()
    lk = t.lookups.distinct()
    return decode_lookup(sex, lk, "PER_SEX_CODES", "code", lang).unionByName(
        decode_lookup(country, lk, "COUNTRY_NAMES", "code", lang))


def census_code_decode_job(spark: SparkSession, base_dir: str, lang: str = params.LANG) -> DataFrame:
    """Display meanings of the sex and country codes in use; fails on an ambiguous code."""
    return census_code_decode(Tables(spark, base_dir), lang)


def org_at_start(asg: DataFrame, org_units: DataFrame, lang: str, at: str = "effective_start_date",
                 prefix: str = "") -> DataFrame:
    """Department, position and location names valid on each row's ``at`` date."""
    at_col = F.col(at)
    out = attach_unit_name(asg, org_units, f"{prefix}organization_id", "DEPARTMENT", lang, at_col, "department_name")
    out = attach_unit_name(out, org_units, f"{prefix}position_id", "POSITION", lang, at_col, "position_name")
    return attach_unit_name(out, org_units, f"{prefix}location_id", "LOCATION", lang, at_col, "location_name")


def assignment_org_at_start_job(spark: SparkSession, base_dir: str, lang: str = params.LANG) -> DataFrame:
    """Org names of each assignment version as they stood on the version's start date."""
    t = Tables(spark, base_dir)
    asg = distinct_assignments(t.assignments).select(
        "assignment_id", "effective_start_date", "effective_sequence", "organization_id", "position_id",
        "location_id")
    return org_at_start(asg, t.org_units, lang).select(
        "assignment_id", "effective_start_date", "effective_sequence", "department_name", "position_name",
        "location_name")


def assignments_as_of_job(spark: SparkSession, base_dir: str, as_of: dt.date = params.AS_OF) -> DataFrame:
    """Point-in-time snapshot: one version per assignment, the last change of the day."""
    t = Tables(spark, base_dir)
    snap = _assignments_as_of(t.assignments, as_of)
    return snap.select("assignment_id", "person_id", "effective_start_date", "effective_end_date",
                       "effective_sequence", "assignment_type", "assignment_status_type", "primary_flag",
                       "organization_id", "position_id", "location_id", "manager_assignment_id")


def _flag_text(c: str):
    return F.when(F.col(c) == "Y", "TRUE").when(F.col(c) == "N", "FALSE")


CENSUS_COLUMNS = (
    "EmployeeNumber", "Title", "FirstName", "Surname", "PreferredName", "Email", "Gender", "Birthdate",
    "GroupStartDate", "StartDate", "JobTitle", "Company", "Location", "Department", "EmploymentType",
    "EmployeeStatus", "SalaryAmount", "ContractualHours", "DaysPerWeek", "AverageHoursPerDay",
    "HolidayCostPerDay", "FTESalary", "Address1", "Address2", "City", "County", "Country", "Postcode",
    "CountryIdentifier", "PMIBenefitsDay1", "DentalBenefitsDay1", "LeaveDate", "FTE",
)


def employee_census(t: Tables, as_of: dt.date, employers: Sequence[str], lang: str) -> DataFrame:
    """The 33-column census record of every census population row."""
    pop = census_population(t, as_of, employers, lang)
    pop = org_at_start(pop, t.org_units, lang, at="a_effective_start_date", prefix="a_")
    lk = t.lookups.distinct()
    pop = decode_lookup(pop, lk, "PER_SEX_CODES", "p_sex", lang, out="gender_meaning")
    pop = decode_lookup(pop, lk, "COUNTRY_NAMES", "ad_country", lang, out="country_meaning")
    rates = pay_rate_columns("a_full_part_time", "a_normal_hours", "a_days_per_week", "s_salary_amount")
    loc = F.col("location_name")
    return pop.select(
        F.col("p_person_number").alias("EmployeeNumber"),
        F.col("p_title").alias("Title"),
        F.col("p_first_name").alias("FirstName"),
        F.col("p_last_name").alias("Surname"),
        F.col("p_preferred_first_name").alias("PreferredName"),
        F.col("e_email_address").alias("Email"),
        F.col("gender_meaning").alias("Gender"),
        uk_date_text("p_date_of_birth").alias("Birthdate"),
        uk_date_text("sp_date_start").alias("GroupStartDate"),
        uk_date_text("a_effective_start_date").alias("StartDate"),
        F.col("position_name").alias("JobTitle"),
        F.col("department_name").alias("Company"),
        loc.alias("Location"),
        F.col("a_business_function").alias("Department"),
        humanize_code("a_full_part_time").alias("EmploymentType"),
        F.when(F.col("a_assignment_status_type") == "ACTIVE", "Active").otherwise("Inactive").alias("EmployeeStatus"),
        F.col("s_salary_amount").cast(T.DecimalType(18, 2)).alias("SalaryAmount"),
        F.round(F.col("a_normal_hours"), 1).cast(T.DecimalType(10, 1)).alias("ContractualHours"),
        *rates,
        F.col("ad_address_line_1").alias("Address1"),
        F.col("ad_address_line_2").alias("Address2"),
        F.col("ad_town_or_city").alias("City"),
        F.col("ad_region_2").alias("County"),
        F.col("country_meaning").alias("Country"),
        F.col("ad_postal_code").alias("Postcode"),
        F.when(loc.isNull(), F.lit(None).cast("string")).when(loc == "Dublin", "IRL").otherwise("GBR")
        .alias("CountryIdentifier"),
        _flag_text("a_medical_day1").alias("PMIBenefitsDay1"),
        _flag_text("a_dental_day1").alias("DentalBenefitsDay1"),
        uk_date_text("sp_actual_termination_date").alias("LeaveDate"),
        F.col("a_fte_value").cast(T.DecimalType(10, 4)).alias("FTE"),
    )


def employee_census_job(spark: SparkSession, base_dir: str, as_of: dt.date = params.AS_OF,
                        employers: Sequence[str] = params.EMPLOYERS, lang: str = params.LANG,
                        output_path: str | None = AUTO) -> DataFrame:
    """Daily census feed, also written as one delimited file with a header.

    ``output_path`` defaults to a fresh folder under the shared checkpoint
    folder; pass ``None`` to only return the rows.
    """
    out = employee_census(Tables(spark, base_dir), as_of, employers, lang)
    target = resolve_output(spark, output_path, "census")
    if target is not None:
        return deliver_feed(out, target, single_file=True)
    return out


def census_change_log(t: Tables, old_date: dt.date, new_date: dt.date, employers: Sequence[str],
                      lang: str) -> DataFrame:
    """Employees whose census rows were added, removed or changed between two dates.

    Each side is reduced to one row per employee holding the sorted multiset
    of its full rows (as struct, so nulls compare equal), then the two sides
    are full-outer-joined on the employee number.
    """
    def side(d: dt.date, name: str) -> DataFrame:
        rows = employee_census(t, d, employers, lang)
        packed = F.struct(*[F.col(c) for c in CENSUS_COLUMNS])
        return rows.groupBy("EmployeeNumber").agg(F.sort_array(F.collect_list(packed)).alias(name))

    old, new = side(old_date, "_old"), side(new_date, "_new")
    j = old.join(new, "EmployeeNumber", "full")
    change = (F.when(F.col("_old").isNull(), "ADDED").when(F.col("_new").isNull(), "REMOVED")
              .when(~F.col("_old").eqNullSafe(F.col("_new")), "CHANGED"))
    return j.select("EmployeeNumber", change.alias("change")).where(F.col("change").isNotNull())


def census_change_log_job(spark: SparkSession, base_dir: str, old_date: dt.date = params.CENSUS_OLD_DATE,
                          new_date: dt.date = params.CENSUS_NEW_DATE,
                          employers: Sequence[str] = params.EMPLOYERS, lang: str = params.LANG) -> DataFrame:
    """Which employees' census records changed between two census dates."""
    return census_change_log(Tables(spark, base_dir), old_date, new_date, employers, lang)
