"""Person extract: one nested document per person, full or changes-only.

A document holds the person's details, their latest primary assignment(s)
with manager and hire data, home postcode, work e-mail and person types, as
``PERSON_TREE`` describes. Child lists are small, bounded by a person's own
history, and sorted, so two documents with the same content compare equal
whatever order rows arrived in. All child
frames are keyed by ``person_id``, so their joins share one hash partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payweave.functions.dates import lit_date, valid_on
from payweave.functions.text import first_space_last
from payweave.operators.joins import attach_unit_name
from payweave.operators.temporal import latest_version, latest_with_ties
from payweave.operators.trees import Block, build_documents
from payweave.plans import params
from payweave.plans.census import distinct_assignments, distinct_persons
from payweave.sources.tables import Tables

# Person types the extract covers, and assignment types it keeps.
EXTRACT_PERSON_TYPES = ("EMP", "CWK", "PWK", "EX_EMP")
EXTRACT_ASSIGNMENT_TYPES = ("E", "C", "P")

PERSON_FIELDS = ("Person_Number", "Title", "First_Name", "Last_Name", "Middle_Name", "Preferred_First_Name",
                 "Preferred_Surname")
ASG_FIELDS = ("Business_Function", "Position_Name", "Department_Name", "Department_ID", "Location_Name",
              "Position_ID", "Location_ID", "Manager_Email_Address", "Manager_Name", "Manager_Number",
              "Person_Assignment_Number", "Contact_Following_End_of_Employment", "Effective_Start_Date",
              "Manager_Assignment_Number", "Hire_Date", "Termination_Date", "Last_day_in_the_office")
HIRE_FIELDS = ("Contact_Following_End_of_Employment", "Hire_Date", "Termination_Date", "Last_day_in_the_office")
DOC_COLUMNS = ("person_id", *PERSON_FIELDS, *ASG_FIELDS, "Personal_Postal_Code", "Work_Email_Address",
               "Person_Type")
# The 28 fields of the flat delivery, in tree order.
FLAT_FIELDS = ("Person_Number", "Title", "First_Name", "Last_Name", "Middle_Name", "Person_Id",
               "Preferred_First_Name", "Preferred_Surname", *ASG_FIELDS, "Personal_Postal_Code",
               "Work_Email_Address", "Person_Type")


def extract_root_people(persons: DataFrame, as_of: dt.date) -> DataFrame:
    """People the extract covers: an allowed type at any date, a current or future row, nobody's contact."""
    typed = persons.where(F.col("system_person_type").isin(*EXTRACT_PERSON_TYPES)).select("person_id")
    current = persons.where(F.col("effective_end_date") >= lit_date(as_of)).select("person_id")
    contacts = persons.where(F.col("contact_of_person_id").isNotNull()).select(
        F.col("contact_of_person_id").alias("person_id"))
    return (typed.distinct().join(current, "person_id", "left_semi")
            .join(contacts, "person_id", "left_anti"))


def extract_root_people_job(spark: SparkSession, base_dir: str, as_of: dt.date = params.AS_OF) -> DataFrame:
    """People the person extract covers."""
    return extract_root_people(Tables(spark, base_dir).persons, as_of)


def latest_home_address(addresses: DataFrame) -> DataFrame:
    """Each person's newest-created HOME address rows, ties kept."""
    home = addresses.where(F.col("address_type") == "HOME").dropDuplicates(["address_id", "effective_start_date"])
    return latest_with_ties(home, ["person_id"], "creation_date")


def latest_home_address_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each person's newest-created home address rows, keeping ties."""
    return latest_home_address(Tables(spark, base_dir).addresses).select(
        "person_id", "address_id", "effective_start_date", "postal_code", "creation_date")


def latest_primary_assignment(assignments: DataFrame, as_of: dt.date) -> DataFrame:
    """Latest-starting primary assignment rows per person, kept only for allowed types still open on ``as_of``.

    The type and end tests apply after the maximum: a newest row of another
    type leaves the person without an assignment.
    """
    rows = distinct_assignments(assignments.where(
        (F.col("effective_latest_change") == "Y") & (F.col("primary_flag") == "Y")))
    newest = latest_with_ties(rows, ["person_id"], "effective_start_date")
    return newest.where(F.col("assignment_type").isin(*EXTRACT_ASSIGNMENT_TYPES)
                        & (F.col("effective_end_date") >= lit_date(as_of)))


def latest_primary_assignment_job(spark: SparkSession, base_dir: str, as_of: dt.date = params.AS_OF) -> DataFrame:
    """Each person's latest-starting primary assignment, if employee, contingent or pending."""
    return latest_primary_assignment(Tables(spark, base_dir).assignments, as_of).select(
        "person_id", "assignment_id", "effective_start_date", "effective_sequence", "assignment_type")


def _global_persons_on(persons: DataFrame, as_of: dt.date) -> DataFrame:
    return distinct_persons(persons.where((F.col("name_type") == "GLOBAL") & valid_on(as_of)))


def extract_manager_details(t: Tables, lpa: DataFrame, as_of: dt.date) -> DataFrame:
    """Manager assignment number, person number, name and work e-mail per extracted assignment row.

    ``lpa`` rows keep their own columns; manager columns are added with left
    joins, so a missing manager gives nulls and several matches several rows.
    """
    mgr_asg = distinct_assignments(t.assignments.where(
        valid_on(as_of) & (F.col("effective_latest_change") == "Y"))).select(
        F.col("assignment_id").alias("_ma"), F.col("assignment_number").alias("Manager_Assignment_Number"),
        F.col("person_id").alias("_mp"))
    mgr_person = _global_persons_on(t.persons, as_of).select(
        F.col("person_id").alias("_mpp"), F.col("person_number").alias("Manager_Number"),
        first_space_last("first_name", "last_name").alias("Manager_Name"))
    mgr_email = t.emails.where(F.col("email_type") == "W1").dropDuplicates(["email_address_id"]).select(
        F.col("person_id").alias("_mep"), F.col("email_address").alias("Manager_Email_Address"))
    out = lpa.join(mgr_asg, F.col("manager_assignment_id") == F.col("_ma"), "left")
    out = out.join(mgr_person, F.col("_mp") == F.col("_mpp"), "left")
    out = out.join(mgr_email, F.col("_mp") == F.col("_mep"), "left")
    return out.drop("_ma", "_mp", "_mpp", "_mep")


def extract_manager_details_job(spark: SparkSession, base_dir: str, as_of: dt.date = params.AS_OF) -> DataFrame:
    """Manager details for each extracted assignment."""
    t = Tables(spark, base_dir)
    lpa = latest_primary_assignment(t.assignments, as_of)
    return extract_manager_details(t, lpa, as_of).select(
        "assignment_id", "manager_assignment_id", "Manager_Assignment_Number", "Manager_Number", "Manager_Name",
        "Manager_Email_Address")


def _person_details(persons: DataFrame, as_of: dt.date) -> DataFrame:
    """The GLOBAL row valid on ``as_of`` (latest start among them), else the earliest later one."""
    g = distinct_persons(persons.where(F.col("name_type") == "GLOBAL"))
    d = lit_date(as_of)
    valid = valid_on(as_of)
    g = g.where(valid | (F.col("effective_start_date") > d))
    start_days = F.datediff(F.col("effective_start_date"), F.lit(dt.date(1900, 1, 1)))
    g = g.withColumn("_valid", valid.cast("int")).withColumn(
        "_rank", F.when(valid, start_days).otherwise(-start_days))
    cols = {"person_number": "Person_Number", "title": "Title", "first_name": "First_Name",
            "last_name": "Last_Name", "middle_name": "Middle_Name",
            "preferred_first_name": "Preferred_First_Name", "preferred_surname": "Preferred_Surname"}
    g = g.select("person_id", "_valid", "_rank", *[F.col(k).alias(v) for k, v in cols.items()])
    return latest_version(g, ["person_id"], ["_valid", "_rank"]).drop("_valid", "_rank")


# The document: what each element shows, where its rows come from and how they belong together.
PERSON_TREE = Block("people", {"person_id": "person_id"}, children={
    "Person_Details": Block("details", {name: name for name in PERSON_FIELDS}, {"person_id": "person_id"}, repeats=False),
    "Asg": Block("assignments", {
        "Business_Function": "business_function",
        "Position_Name": "position_name", "Department_Name": "department_name", "Department_ID": "organization_id",
        "Location_Name": "location_name", "Position_ID": "position_id", "Location_ID": "location_id",
        "Manager_Email_Address": "Manager_Email_Address", "Manager_Name": "Manager_Name",
        "Manager_Number": "Manager_Number", "Person_Assignment_Number": "assignment_number",
        "Effective_Start_Date": "effective_start_date", "Manager_Assignment_Number": "Manager_Assignment_Number",
    }, {"person_id": "person_id"}, children={
        "Hire": Block("service_periods", {
            "Contact_Following_End_of_Employment": "contact_after_leaving", "Hire_Date": "date_start",
            "Termination_Date": "actual_termination_date", "Last_day_in_the_office": "last_working_date",
        }, {"period_of_service_id": "period_of_service_id"}, repeats=False),
    }),
    "Postal": Block("home_addresses", {"Personal_Postal_Code": "postal_code"}, {"person_id": "person_id"}),
    "Email": Block("emails", {"Work_Email_Address": "email_address"}, {"person_id": "person_id"}, "email_type = 'W1'"),
    "Person_type": Block("types", {"Person_Type": "system_person_type"}, {"person_id": "person_id"}),
})


def person_documents_nested(t: Tables, as_of: dt.date, lang: str) -> DataFrame:
    """Nested documents: person details, Asg list (with Hire), Postal, Email and Person_type lists."""
    lpa = extract_manager_details(t, latest_primary_assignment(t.assignments, as_of), as_of)
    at = F.greatest(lit_date(as_of), F.col("effective_start_date"))
    for kind, id_col in (("DEPARTMENT", "organization_id"), ("POSITION", "position_id"), ("LOCATION", "location_id")):
        lpa = attach_unit_name(lpa, t.org_units, id_col, kind, lang, at, f"{kind.lower()}_name")
    return build_documents(PERSON_TREE, {
        "people": extract_root_people(t.persons, as_of),
        "details": _person_details(t.persons, as_of),
        "assignments": lpa,
        "service_periods": t.service_periods.dropDuplicates(["period_of_service_id"]),
        "home_addresses": latest_home_address(t.addresses),
        "emails": t.emails.dropDuplicates(["email_address_id"]),
        "types": t.persons.where(F.col("effective_end_date") >= lit_date(as_of)).select(
            "person_id", "system_person_type").distinct(),
    })


def documents_to_columns(nested: DataFrame, *keys: str) -> DataFrame:
    """Column form of the documents: ``keys`` (the person's id), person fields and one aligned array per Asg field."""
    def asg_field(name: str) -> Column:
        path = f"x.Hire.{name}" if name in HIRE_FIELDS else f"x.{name}"
        return F.transform("Asg", lambda x: _path(x, path)).alias(name)

    return nested.select(
        *(keys or ("person_id",)),
        *[F.col(f"Person_Details.{c}").alias(c) for c in PERSON_FIELDS],
        *[asg_field(n) for n in ASG_FIELDS],
        F.transform("Postal", lambda x: x["Personal_Postal_Code"]).alias("Personal_Postal_Code"),
        F.transform("Email", lambda x: x["Work_Email_Address"]).alias("Work_Email_Address"),
        F.transform("Person_type", lambda x: x["Person_Type"]).alias("Person_Type"),
    )


def _path(x: Column, path: str) -> Column:
    parts = path.split(".")[1:]
    for p in parts:
        x = x[p]
    return x


def person_documents(t: Tables, as_of: dt.date, lang: str) -> DataFrame:
    return documents_to_columns(person_documents_nested(t, as_of, lang))


def person_documents_job(spark: SparkSession, base_dir: str, as_of: dt.date = params.AS_OF,
                         lang: str = params.LANG) -> DataFrame:
    """One nested person document per extracted person, in column form."""
    return person_documents(Tables(spark, base_dir), as_of, lang)


def flatten_documents(nested: DataFrame) -> DataFrame:
    """Text rows of the 28 fields: one per Asg element x Postal x Email x Person_type (empty lists give one null)."""
    rows = (nested.select("person_id", "Person_Details", F.explode_outer("Asg").alias("a"), "Postal", "Email",
                          "Person_type")
            .select("*", F.explode_outer("Postal").alias("p")).drop("Postal")
            .select("*", F.explode_outer("Email").alias("e")).drop("Email")
            .select("*", F.explode_outer("Person_type").alias("ty")).drop("Person_type"))

    def text(c: Column, dtype: str = "string") -> Column:
        if dtype == "date":
            return F.date_format(c, "yyyy-MM-dd")
        return c.cast("string")

    asg_cols = []
    for n in ASG_FIELDS:
        src = F.col(f"a.Hire.{n}") if n in HIRE_FIELDS else F.col(f"a.{n}")
        kind = "date" if n in ("Effective_Start_Date", "Hire_Date", "Termination_Date",
                               "Last_day_in_the_office") else "string"
        asg_cols.append(text(src, kind).alias(n))
    person = {c: F.col(f"Person_Details.{c}").cast("string").alias(c) for c in PERSON_FIELDS}
    return rows.select(
        person["Person_Number"], person["Title"], person["First_Name"], person["Last_Name"],
        person["Middle_Name"], F.col("person_id").cast("string").alias("Person_Id"),
        person["Preferred_First_Name"], person["Preferred_Surname"], *asg_cols,
        F.col("p.Personal_Postal_Code").alias("Personal_Postal_Code"),
        F.col("e.Work_Email_Address").alias("Work_Email_Address"),
        F.col("ty.Person_Type").alias("Person_Type"),
    )


def extract_flat_rows_job(spark: SparkSession, base_dir: str, as_of: dt.date = params.AS_OF,
                          lang: str = params.LANG) -> DataFrame:
    """Person documents flattened into text rows of the 28 extract fields."""
    return flatten_documents(person_documents_nested(Tables(spark, base_dir), as_of, lang))


def document_digest(documents: DataFrame) -> Column:
    """A digest of everything but the person's id. Lists are sorted when documents are built, so their order never counts."""
    content = F.struct(*[c for c in documents.columns if c != "person_id"])
    return F.sha2(F.to_json(content, {"ignoreNullFields": "false"}), 256)


def diff_digests(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Persons that are NEW, CHANGED or REMOVED between two tables of person_id and ``digest``."""
    both = baseline.select("person_id", F.col("digest").alias("_a")).join(
        current.select("person_id", F.col("digest").alias("_b")), "person_id", "full")
    change = (F.when(F.col("_a").isNull(), "NEW").when(F.col("_b").isNull(), "REMOVED")
              .when(F.col("_a") != F.col("_b"), "CHANGED"))
    return both.select("person_id", change.alias("change")).where(F.col("change").isNotNull())


def diff_documents(baseline: DataFrame, current: DataFrame, key: str = "person_id") -> DataFrame:
    """Persons whose documents differ: NEW, CHANGED or REMOVED.

    Child lists are already sorted, so list-as-multiset comparison is plain
    null-safe equality of the packed document.
    """
    cols = [c for c in current.columns if c != key]
    a = baseline.select(key, F.struct(*cols).alias("_a"))
    b = current.select(key, F.struct(*cols).alias("_b"))
    j = a.join(b, key, "full")
    change = (F.when(F.col("_a").isNull(), "NEW").when(F.col("_b").isNull(), "REMOVED")
              .when(~F.col("_a").eqNullSafe(F.col("_b")), "CHANGED"))
    return j.select(key, change.alias("change"), "_b").where(F.col("change").isNotNull())


def snapshot_diff_job(spark: SparkSession, base_dir: str, baseline_date: dt.date = params.EXTRACT_BASELINE_DATE,
                      current_date: dt.date = params.AS_OF, lang: str = params.LANG) -> DataFrame:
    """New, changed and removed persons between person documents at two dates."""
    t = Tables(spark, base_dir)
    return diff_documents(person_documents(t, baseline_date, lang), person_documents(t, current_date, lang)).select(
        "person_id", "change")
