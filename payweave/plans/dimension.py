"""One lookup history per assignment that merges personal, job and salary changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payweave.operators.temporal import merge_versions, split_at_changes
from payweave.sources.tables import Tables

JOB_COLUMNS = ("person_id", "assignment_type", "assignment_status_type", "organization_id", "position_id",
               "location_id", "legal_entity_id", "manager_assignment_id", "normal_hours", "fte_value")
PERSON_COLUMNS = ("last_name", "system_person_type")
SALARY_COLUMNS = ("salary_amount", "currency_code")
COLUMNS = ("person_id", *PERSON_COLUMNS, *JOB_COLUMNS[1:], *SALARY_COLUMNS)


def employee_history_dimension_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every assignment's history with the person's and salary's values of the same days, one row per change.

    Each assignment's days are cut wherever any source changes. A piece then
    has one valid version per source, the latest; neighbouring pieces with
    equal values are joined again. All steps work within one assignment's or
    person's history.
    """
    t = Tables(spark, base_dir)
    jobs = t.assignments.where(F.col("effective_latest_change") == "Y").select(
        "assignment_id", F.col("effective_start_date").alias("s"), F.col("effective_end_date").alias("e"),
        F.struct("effective_start_date", "effective_sequence", *JOB_COLUMNS).alias("job"))
    people = t.persons.where(F.col("name_type") == "GLOBAL").select(
        "person_id", F.col("effective_start_date").alias("s"), F.col("effective_end_date").alias("e"),
        F.struct("effective_start_date", *PERSON_COLUMNS).alias("person")).distinct()
    pay = t.salaries.select("assignment_id", F.col("date_from").alias("s"), F.col("date_to").alias("e"),
                            F.struct("date_from", "salary_id", *SALARY_COLUMNS).alias("pay"))

    holders = jobs.select("assignment_id", F.col("job.person_id").alias("person_id")).distinct()
    changes = reduce(DataFrame.unionByName, [df.select("assignment_id", "s", "e") for df in (
        jobs, pay, people.join(holders, "person_id"))])
    pieces = split_at_changes(changes, ["assignment_id"], "s", "e")

    piece = ["assignment_id", "valid_from", "valid_to"]
    valid = (F.col("valid_from") >= F.col("s")) & (F.col("valid_from") <= F.col("e"))

    def latest(df: DataFrame, key: str, versions: DataFrame, column: str, how: str) -> DataFrame:
        """The latest of ``versions`` valid in each piece, as ``column``."""
        held = [c for c in df.columns if c not in piece]
        there = versions.withColumnRenamed(key, "_key")
        return df.join(there, (F.col(key) == F.col("_key")) & valid, how).groupBy(*piece).agg(
            *[F.max(c).alias(c) for c in held], F.max(column).alias(column))

    rows = latest(pieces, "assignment_id", jobs, "job", "inner").withColumn("person_id", F.col("job.person_id"))
    rows = latest(latest(rows, "person_id", people, "person", "left"), "assignment_id", pay, "pay", "left")
    flat = rows.select(*piece, *[F.col(f"job.{c}").alias(c) for c in JOB_COLUMNS],
                       *[F.col(f"person.{c}").alias(c) for c in PERSON_COLUMNS],
                       *[F.col(f"pay.{c}").alias(c) for c in SALARY_COLUMNS])
    return merge_versions(flat, ["assignment_id"], COLUMNS, "valid_from", "valid_to")
