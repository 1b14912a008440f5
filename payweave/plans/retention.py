"""Removal of people who left long ago from all HR and payroll tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payweave.functions.dates import lit_date
from payweave.plans import params
from payweave.session import fresh_output_dir
from payweave.sources.tables import Tables, table_path

# Every table that holds rows about a person.
PERSONAL_TABLES = ("persons", "addresses", "emails", "service_periods", "assignments", "salaries", "element_entries",
                   "pay_results", "balances")
RETENTION_YEARS = 6


def expired_people(service_periods: DataFrame, as_of: dt.date, years: int) -> DataFrame:
    """People whose every period of service ended more than ``years`` ago: (person_id, left_on)."""
    cutoff = F.add_months(lit_date(as_of), -12 * years)
    over = F.coalesce(F.col("actual_termination_date") < cutoff, F.lit(False))
    return service_periods.groupBy("person_id").agg(
        F.bool_and(over).alias("over"), F.max("actual_termination_date").alias("left_on")).where("over").drop("over")


def without_references(rows: DataFrame, column: str, gone: DataFrame) -> DataFrame:
    """``rows`` with ``column`` set to null where it names one of the single-column ``gone``."""
    ids = gone.toDF("_gone")
    return rows.join(ids, F.col(column) == F.col("_gone"), "left").withColumn(
        column, F.when(F.isnull("_gone"), F.col(column))).drop("_gone")


def retention_purge_job(spark: SparkSession, base_dir: str, as_of: dt.date = params.AS_OF, years: int = RETENTION_YEARS,
                        out_dir: str | None = None) -> DataFrame:
    """Copy all tables about people without those who left more than ``years`` before ``as_of``.

    Someone with an open or recent period of service stays, and so does someone
    without any. References to removed people and assignments become null; all
    other rows and values, repeated rows included, stay as they are. The copies
    go under ``out_dir`` (by default a fresh folder under the shared checkpoint
    folder); the tables in ``base_dir`` are not touched. Returns what was removed
    per table and person.
    """
    t = Tables(spark, base_dir)
    target = (out_dir or fresh_output_dir(spark, "retention")).rstrip("/")
    path = f"{target}/removed_people"
    expired_people(t.service_periods, as_of, years).write.parquet(path)
    people = spark.read.parquet(path)
    ids = people.select("person_id")
    removed = []
    for table in PERSONAL_TABLES:
        kept = t[table].join(ids, "person_id", "left_anti")
        if table == "persons":
            kept = without_references(kept, "contact_of_person_id", ids)
        if table == "assignments":
            gone = t[table].join(ids, "person_id", "left_semi").select("assignment_id").distinct()
            kept = without_references(kept, "manager_assignment_id",
                                      gone.join(kept.select("assignment_id"), "assignment_id", "left_anti"))
        kept.select(*t[table].columns).write.parquet(table_path(target, table))
        removed.append(t[table].groupBy("person_id").agg(F.count("*").alias("rows_removed")).join(people, "person_id")
                       .select(F.lit(table).alias("table_name"), "person_id", "rows_removed", "left_on"))
    return reduce(DataFrame.unionByName, removed)
