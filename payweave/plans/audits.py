"""Data-quality audits over the HR and payroll tables.

They find the input defects that make the feeds wrong in quiet ways:
overlapping or gapped histories (point-in-time joins return several rows or
none), dangling ids, ambiguous lookups, missing or shared work e-mails,
duplicate people and inconsistent postcodes.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payweave.functions.dates import valid_on
from payweave.functions.text import normalise_name
from payweave.operators.temporal import interval_overlap_days, overlapping_pairs
from payweave.plans import params
from payweave.plans.census import distinct_assignments, distinct_persons
from payweave.sources.tables import Tables

# (referencing table, column, owning table, column) checked by the orphan audit.
REFERENCES = (
    ("assignments", "person_id", "persons", "person_id"),
    ("salaries", "person_id", "persons", "person_id"),
    ("addresses", "person_id", "persons", "person_id"),
    ("emails", "person_id", "persons", "person_id"),
    ("service_periods", "person_id", "persons", "person_id"),
    ("pay_results", "person_id", "persons", "person_id"),
    ("assignments", "period_of_service_id", "service_periods", "period_of_service_id"),
    ("assignments", "manager_assignment_id", "assignments", "assignment_id"),
    ("salaries", "assignment_id", "assignments", "assignment_id"),
    ("element_entries", "assignment_id", "assignments", "assignment_id"),
    ("pay_results", "assignment_id", "assignments", "assignment_id"),
    ("balances", "assignment_id", "assignments", "assignment_id"),
    ("element_entries", "element_type_id", "pay_elements", "element_type_id"),
    ("pay_results", "element_type_id", "pay_elements", "element_type_id"),
    ("balances", "payroll_rel_action_id", "pay_results", "payroll_rel_action_id"),
)


def orphan_references_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct dangling ids and the rows holding them, per reference (zero rows included)."""
    t = Tables(spark, base_dir)

    def values(table: str, labels: dict[str, str]) -> DataFrame:
        """The non-null ids of several columns of one table, read in one pass: (label, id)."""
        stacked = F.explode(F.array(*[F.struct(F.lit(label).alias("label"), F.col(col).alias("id"))
                                      for label, col in labels.items()])).alias("v")
        return t[table].select(stacked).select("v.*").where(F.col("id").isNotNull())

    held, owned = {}, {}
    for src, col, owner, ocol in REFERENCES:
        held.setdefault(src, {})[f"{src}.{col}"] = col
        owned.setdefault(owner, {})[f"{owner}.{ocol}"] = ocol
    owner_of = F.create_map(*[F.lit(x) for src, col, owner, ocol in REFERENCES
                              for x in (f"{src}.{col}", f"{owner}.{ocol}")])
    refs = reduce(DataFrame.unionByName, [values(*x) for x in held.items()]).groupBy(
        F.col("label").alias("reference"), "id").agg(F.count("*").alias("n")).withColumn(
        "owner", owner_of[F.col("reference")])
    owners = reduce(DataFrame.unionByName, [values(*x) for x in owned.items()]).distinct().select(
        F.col("label").alias("owner"), "id", F.lit(True).alias("found"))
    missing = F.col("found").isNull()
    counts = refs.join(owners, ["owner", "id"], "left").groupBy("reference").agg(
        F.count(F.when(missing, 1)).alias("missing_values"),
        F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("rows_affected"))
    # References without any id have no rows above, but are part of the report.
    listed = spark.range(1).select(F.explode(owner_of).alias("reference", "owner"))
    return listed.join(counts, "reference", "left").select(
        "reference", "owner", F.coalesce("missing_values", F.lit(0)).cast("bigint").alias("missing_values"),
        F.coalesce("rows_affected", F.lit(0)).cast("bigint").alias("rows_affected"))


def lookup_ambiguity_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup codes with several enabled rows, and ledger meanings mapped by several rows."""
    lk = Tables(spark, base_dir).lookups.distinct()
    codes = lk.where(F.col("enabled_flag") == "Y").groupBy("lookup_type", "lookup_code", "language").agg(
        F.count("*").alias("rows")).where(F.col("rows") > 1).select(
        F.lit("CODE").alias("kind"), "lookup_type", "language", F.col("lookup_code").alias("value"), "rows")
    meanings = lk.where(F.col("lookup_type") == "LEDGER_ACCOUNT_MAP").groupBy("lookup_type", "meaning", "language").agg(
        F.count("*").alias("rows")).where(F.col("rows") > 1).select(
        F.lit("MEANING").alias("kind"), "lookup_type", "language", F.col("meaning").alias("value"), "rows")
    return codes.unionByName(meanings)


def email_anomalies_job(spark: SparkSession, base_dir: str, as_of: dt.date = params.AS_OF) -> DataFrame:
    """Current people without a work e-mail or with several, and work addresses shared by different people."""
    t = Tables(spark, base_dir)
    pop = distinct_assignments(t.assignments.where(
        valid_on(as_of) & (F.col("primary_flag") == "Y") & (F.col("effective_latest_change") == "Y"))).select(
        "person_id").distinct()
    work = t.emails.where((F.col("email_type") == "W1") & F.col("email_address").isNotNull()).select(
        "person_id", F.lower(F.trim("email_address")).alias("addr")).distinct()
    per_person = work.groupBy("person_id").agg(F.count("*").alias("n"))
    none = pop.join(per_person, "person_id", "left_anti").select(
        "person_id", F.lit("NO_WORK_EMAIL").alias("issue"), F.lit(None).cast("string").alias("detail"))
    several = pop.join(per_person.where(F.col("n") >= 2), "person_id", "left_semi").select(
        "person_id", F.lit("SEVERAL_WORK_EMAILS").alias("issue"), F.lit(None).cast("string").alias("detail"))
    shared_addr = work.groupBy("addr").agg(F.count("*").alias("holders")).where(F.col("holders") > 1)
    shared = work.join(shared_addr, "addr", "left_semi").select(
        "person_id", F.lit("SHARED_ADDRESS").alias("issue"), F.col("addr").alias("detail"))
    return none.unionByName(several).unionByName(shared)


def person_duplicate_candidates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of person ids sharing a normalised (first name, last name, date of birth)."""
    p = Tables(spark, base_dir).persons.where(F.col("name_type") == "GLOBAL").select(
        "person_id", normalise_name("first_name").alias("f"), normalise_name("last_name").alias("l"),
        "date_of_birth").where(F.col("f").isNotNull() & F.col("l").isNotNull() & F.col("date_of_birth").isNotNull())
    keys = p.distinct()
    a = keys.select(F.col("person_id").alias("person_id_1"), "f", "l", "date_of_birth")
    b = keys.select(F.col("person_id").alias("person_id_2"), "f", "l", "date_of_birth")
    pairs = a.join(b, ["f", "l", "date_of_birth"]).where(F.col("person_id_1") < F.col("person_id_2"))
    return pairs.groupBy("person_id_1", "person_id_2").agg(F.min("date_of_birth").alias("date_of_birth"))


def standard_postcode(code: F.Column, country: F.Column) -> F.Column:
    """Postcode without spaces, upper case, with the national spacing for GB and IE."""
    c = F.upper(F.regexp_replace(code, " ", ""))
    n = F.length(c)
    gb = F.concat(F.expr("substring(_pc, 1, length(_pc) - 3)"), F.lit(" "), F.expr("substring(_pc, -3, 3)"))
    ie = F.concat(F.expr("substring(_pc, 1, 3)"), F.lit(" "), F.expr("substring(_pc, 4)"))
    return c, F.when((country == "GB") & (n >= 5) & (n <= 7), gb).when((country == "IE") & (n == 7), ie).otherwise(
        F.col("_pc"))


def address_standardization_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postcodes in one spacing and case, flagging those that changed."""
    a = Tables(spark, base_dir).addresses.where(
        F.col("postal_code").isNotNull()).dropDuplicates(["address_id", "effective_start_date"])
    compact, std = standard_postcode(F.col("postal_code"), F.col("country"))
    a = a.withColumn("_pc", compact).withColumn("postal_code_std", std)
    return a.select("address_id", "effective_start_date", "postal_code", "postal_code_std",
                    (F.col("postal_code_std") != F.col("postal_code")).alias("changed"))


def _overlaps(df: DataFrame, table: str, keys: list[str], entity: str, detail: str | None, start: str,
              end: str) -> DataFrame:
    j = overlapping_pairs(df, keys, start, end)
    return j.select(
        F.lit(table).alias("table_name"), F.col(f"a_{entity}").cast("bigint").alias("entity_id"),
        (F.col(f"a_{detail}") if detail else F.lit(None)).cast("string").alias("detail"),
        F.col("a_s").alias("start_1"), F.col("b_s").alias("start_2"),
        interval_overlap_days(F.col("a_s"), F.col("a_e"), F.col("b_s"), F.col("b_e")).cast("int").alias("overlap_days"))


def history_overlap_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of versions of one entity whose validity intervals share a day.

    Versions meet only within the entity and the calendar year of the later
    start (see ``overlapping_pairs``), so a long history is never compared
    pair by pair.
    """
    t = Tables(spark, base_dir)
    persons = distinct_persons(t.persons)
    asg = distinct_assignments(t.assignments.where(F.col("effective_latest_change") == "Y"))
    sal = t.salaries.dropDuplicates(["salary_id"])
    adr = t.addresses.dropDuplicates(["address_id", "effective_start_date"])
    return (_overlaps(persons, "persons", ["person_id", "name_type"], "person_id", "name_type",
                      "effective_start_date", "effective_end_date")
            .unionByName(_overlaps(asg, "assignments", ["assignment_id"], "assignment_id", None,
                                   "effective_start_date", "effective_end_date"))
            .unionByName(_overlaps(sal, "salaries", ["person_id"], "person_id", None, "date_from", "date_to"))
            .unionByName(_overlaps(adr, "addresses", ["person_id", "address_type"], "person_id", "address_type",
                                   "effective_start_date", "effective_end_date")))


def _gaps(df: DataFrame, table: str, entity: str, start: str, end: str) -> DataFrame:
    day = F.datediff(F.col(start), F.lit(dt.date(1900, 1, 1)))
    w = Window.partitionBy(entity).orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    m = df.select(entity, F.col(start).alias("_s"), F.max(end).over(w).alias("_prev_end"))
    g = m.where(F.col("_prev_end").isNotNull() & (F.col("_s") > F.date_add("_prev_end", 1)))
    return g.select(F.lit(table).alias("table_name"), F.col(entity).cast("bigint").alias("entity_id"),
                    F.date_add("_prev_end", 1).alias("gap_start"), F.date_sub("_s", 1).alias("gap_end"),
                    F.datediff("_s", "_prev_end").cast("int") - 1).toDF(
        "table_name", "entity_id", "gap_start", "gap_end", "gap_days").distinct()


def history_gap_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaps between consecutive salary and assignment versions where nothing is in force."""
    t = Tables(spark, base_dir)
    sal = t.salaries.dropDuplicates(["salary_id"])
    asg = distinct_assignments(t.assignments.where(F.col("effective_latest_change") == "Y"))
    return (_gaps(sal, "salaries", "person_id", "date_from", "date_to")
            .unionByName(_gaps(asg, "assignments", "assignment_id", "effective_start_date", "effective_end_date")))
