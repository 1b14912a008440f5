"""Declared schemas and readers for the workforce and payroll tables.

Every input is read with an explicit ``StructType`` (never inferred), so a
changed export fails loudly at the scan instead of silently re-typing a column.
Histories are effective-dated on the closed interval
``[effective_start_date, effective_end_date]`` with ``4712-12-31`` as open end.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampType()
_I = T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_EFF = (("effective_start_date", _D), ("effective_end_date", _D))

SCHEMAS: dict[str, T.StructType] = {
    "persons": _struct(
        ("person_id", _L), ("person_number", _S), *_EFF, ("name_type", _S),
        ("title", _S), ("first_name", _S), ("middle_name", _S), ("last_name", _S),
        ("preferred_first_name", _S), ("preferred_surname", _S), ("sex", _S),
        ("date_of_birth", _D), ("system_person_type", _S), ("contact_of_person_id", _L),
    ),
    "addresses": _struct(
        ("address_id", _L), ("person_id", _L), ("address_type", _S),
        ("address_line_1", _S), ("address_line_2", _S), ("town_or_city", _S),
        ("region_2", _S), ("country", _S), ("postal_code", _S),
        ("creation_date", _TS), *_EFF,
    ),
    "emails": _struct(
        ("email_address_id", _L), ("person_id", _L), ("email_type", _S),
        ("email_address", _S), ("date_from", _D), ("date_to", _D),
    ),
    "service_periods": _struct(
        ("period_of_service_id", _L), ("person_id", _L), ("legal_entity_id", _L),
        ("date_start", _D), ("actual_termination_date", _D),
        ("last_working_date", _D), ("contact_after_leaving", _S),
    ),
    "assignments": _struct(
        ("assignment_id", _L), ("person_id", _L), ("period_of_service_id", _L),
        ("payroll_relationship_id", _L), ("assignment_number", _S),
        ("assignment_type", _S), ("assignment_status_type", _S),
        ("primary_flag", _S), ("primary_assignment_flag", _S),
        ("effective_latest_change", _S), ("effective_sequence", _I),
        ("legislation_code", _S), ("full_part_time", _S),
        ("normal_hours", T.DecimalType(10, 4)), ("days_per_week", T.DecimalType(10, 4)),
        ("business_function", _S), ("medical_day1", _S), ("dental_day1", _S),
        ("organization_id", _L), ("position_id", _L), ("location_id", _L),
        ("legal_entity_id", _L), ("manager_assignment_id", _L),
        ("fte_value", T.DecimalType(10, 4)), *_EFF,
    ),
    "salaries": _struct(
        ("salary_id", _L), ("person_id", _L), ("assignment_id", _L),
        ("salary_amount", T.DecimalType(18, 2)), ("currency_code", _S),
        ("date_from", _D), ("date_to", _D),
    ),
    "org_units": _struct(
        ("org_unit_id", _L), ("unit_kind", _S), ("name", _S), ("language", _S), *_EFF,
    ),
    "lookups": _struct(
        ("lookup_type", _S), ("lookup_code", _S), ("meaning", _S),
        ("description", _S), ("tag", _S), ("enabled_flag", _S),
        ("language", _S), ("source_lang", _S),
    ),
    "pay_elements": _struct(
        ("element_type_id", _L), ("element_name", _S), ("classification_name", _S),
        ("input_names", T.ArrayType(_S)),
        ("object_groups", T.ArrayType(_struct(
            ("object_group_id", _L), ("base_name", _S), ("description", _S)))),
        ("language", _S), ("source_lang", _S), *_EFF,
    ),
    "element_entries": _struct(
        ("element_entry_id", _L), ("person_id", _L), ("assignment_id", _L),
        ("element_type_id", _L), ("entry_type", _S), *_EFF,
    ),
    "pay_results": _struct(
        ("run_result_id", _L), ("input_name", _S), ("result_value", _S),
        ("element_type_id", _L), ("payroll_rel_action_id", _L),
        ("payroll_action_id", _L), ("payroll_relationship_id", _L),
        ("person_id", _L), ("assignment_id", _L), ("payroll_term_id", _L),
        ("payroll_id", _L), ("time_period_id", _L), ("period_name", _S),
        ("period_category", _S), ("period_start_date", _D),
        ("period_end_date", _D), ("process_sub_date", _D),
        ("action_status", _S), ("retro_component_id", _L), ("action_seq", _L),
        ("creation_ts", _TS),
    ),
    "balances": _struct(
        ("payroll_rel_action_id", _L), ("assignment_id", _L),
        ("balance_type_id", _L), ("balance_name", _S),
        ("balance_dimension_id", _L), ("dimension_name", _S),
        ("legislation_code", _S), ("balance_value", T.DecimalType(18, 4)),
        ("person_id", _L), ("payroll_relationship_id", _L),
        ("time_period_id", _L), ("period_end_date", _D), ("action_status", _S),
    ),
}

HR_TABLES = (
    "persons", "addresses", "emails", "service_periods", "assignments",
    "salaries", "element_entries", "org_units", "lookups", "pay_elements",
    "balances",
)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset each)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


# One row for each pay period, which names its partition.
PERIODS = _struct(("period_name", _S), ("time_period_id", _L))


def ingested_path(results_dir: str, name: str) -> str:
    """Where an ingest keeps table ``name``: pay_results (clean and quarantined rows apart) or pay_periods."""
    return f"{results_dir.rstrip('/')}/{name}"


def read_ingested(spark: SparkSession, results_dir: str) -> DataFrame:
    """All ingested payroll results, clean or not, with the columns of the raw ones."""
    schema = SCHEMAS["pay_results"]
    return spark.read.schema(schema).parquet(ingested_path(results_dir, "pay_results")).select(*schema.fieldNames())


RESULT_KEY = ("run_result_id", "input_name")


def distinct_results(results: DataFrame, *columns: str, rows: int = 0, by: Sequence[str] = ("run_result_id",)) -> DataFrame:
    """Distinct payroll result rows, reduced to their key and ``columns`` (all columns if none are named).

    Rows equal in run result and input are copies, so filter them first. The
    kept columns are all grouping keys, which Spark de-duplicates by hash; a
    de-duplication on the key alone would carry text in aggregate buffers and
    sort the fact table instead. Rows are dealt out by run result before that:
    hardly any are copies, so a first pass where they are read would only fill
    the memory of those tasks. Copies agree in every column, so a report may
    have the rows dealt out ``by`` the columns that it groups by next, which
    saves it a shuffle; no few values of these may hold most rows. ``rows`` is
    as in ``deal_out``.
    """
    if columns:
        results = results.select(*dict.fromkeys((*RESULT_KEY, *columns)))
    return deal_out(results, by, rows).distinct()


# Results that one task holds in hash tables, where their number is known.
ROWS_A_TASK = 250_000


def by_run_result(results: DataFrame, rows: int = 0) -> DataFrame:
    """Payroll results dealt out by run result, as ``deal_out`` does."""
    return deal_out(results, ["run_result_id"], rows)


def deal_out(df: DataFrame, by: Sequence[str], rows: int = 0) -> DataFrame:
    """Rows dealt out by the columns ``by``, to all of the session's shuffle partitions or more.

    A fixed number keeps Spark from merging them into a few tasks, whose hash
    tables would be large. Give the number of ``rows``, where a scan's metadata
    tells it, so that larger tables get more tasks.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(partitions, math.ceil(rows / ROWS_A_TASK)), *by)


class Tables:
    """Lazy, cached access to the named tables of one folder.

    Each attribute is a fresh logical scan; Catalyst prunes columns and pushes
    filters into it, so handing the whole table around costs nothing.
    """

    def __init__(self, spark: SparkSession, base_dir: str, results_dir: str | None = None):
        """``results_dir`` holds payroll results that an ingest has written by period, to be read instead of the raw ones."""
        self.spark = spark
        self.base_dir = base_dir
        self.results_dir = results_dir
        self._cache: dict[str, DataFrame] = {}
        self._result_rows: int | None = None

    def of_periods(self, names: Sequence[str]) -> Tables:
        """These tables with the payroll results of the named pay periods only.

        Ingested results are bound through the small table of periods: its few ids
        prune the partitions when the query runs, so other periods are never read.
        """
        bound = Tables(self.spark, self.base_dir, self.results_dir)
        named = F.col("period_name").isin(*names)
        results = self["pay_results"].where(named)
        if self.results_dir:
            periods = self.spark.read.schema(PERIODS).parquet(ingested_path(self.results_dir, "pay_periods"))
            results = results.join(F.broadcast(periods.where(named).select("time_period_id")), "time_period_id", "left_semi")
        bound._cache = {**self._cache, "pay_results": results}
        return bound

    def results(self, condition=None, *columns: str, by: Sequence[str] = ("run_result_id",)) -> DataFrame:
        """Distinct payroll results with their key and ``columns``, filtered before de-duplication.

        Copies of a result are identical, so filtering first is exact and lets
        the predicate reach the scan. The table's rows are counted once, from
        the files' metadata, so that a larger table is dealt out to more tasks.
        """
        df = self["pay_results"]
        if self._result_rows is None:
            self._result_rows = df.count()
        return distinct_results(df if condition is None else df.where(condition), *columns, rows=self._result_rows, by=by)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = (read_ingested(self.spark, self.results_dir) if self.results_dir and name == "pay_results"
                                 else read_table(self.spark, self.base_dir, name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)


def blank_to_null(df: DataFrame) -> DataFrame:
    """Turn text values that are empty or only spaces into null; keep the rest as is."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(
                F.when(F.trim(F.col(f.name)) == "", F.lit(None).cast(_S))
                .otherwise(F.col(f.name)).alias(f.name)
            )
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
