"""Join operators of the payroll and HR feeds.

Every temporal join keeps an equality key (relationship, person, unit id) and
puts the date containment in the residual, so the plan is a hash or sort-merge
join rather than a nested loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def primary_current_rows(assignments: DataFrame) -> DataFrame:
    """Primary (``primary_flag``), last-change-of-day assignment rows."""
    return assignments.where((F.col("primary_flag") == "Y") & (F.col("effective_latest_change") == "Y"))


def results_to_assignments(results: DataFrame, assignments: DataFrame, at: str = "process_sub_date",
                           asg_cols: Sequence[str] = ("assignment_id", "effective_start_date",
                                                      "effective_sequence")) -> DataFrame:
    """Resolve each result to the primary assignment rows it applies to on its ``at`` date.

    A result with an assignment id matches that assignment's rows of the same
    payroll relationship; a null id is a wildcard over every qualifying
    assignment of the relationship (``by_wildcard``). Null never equals a
    stored id. The two cases are separate equi-joins, so the specific case
    hashes on (relationship, assignment) and only the wildcard fans out.

    Returns the result columns plus ``asg_<col>`` for each of ``asg_cols`` and
    ``by_wildcard``.
    """
    asg = primary_current_rows(assignments).select(
        F.col("payroll_relationship_id").alias("_rel"),
        F.col("effective_start_date").alias("_s"),
        F.col("effective_end_date").alias("_e"),
        *[F.col(c).alias(f"asg_{c}") for c in asg_cols if c != "assignment_id"],
        F.col("assignment_id").alias("asg_assignment_id"),
    )
    dated = (F.col(at) >= F.col("_s")) & (F.col(at) <= F.col("_e"))
    specific = results.where(F.col("assignment_id").isNotNull()).join(
        asg,
        (F.col("payroll_relationship_id") == F.col("_rel"))
        & (F.col("assignment_id") == F.col("asg_assignment_id")) & dated,
        "inner",
    ).withColumn("by_wildcard", F.lit(False))
    wildcard = results.where(F.col("assignment_id").isNull()).join(
        asg, (F.col("payroll_relationship_id") == F.col("_rel")) & dated, "inner",
    ).withColumn("by_wildcard", F.lit(True))
    return specific.unionByName(wildcard).drop("_rel", "_s", "_e")


def unit_names(org_units: DataFrame, kind: str, lang: str) -> DataFrame:
    """Name versions of one kind of org unit in one language: (unit_id, start, end, name)."""
    units = org_units.dropDuplicates(["org_unit_id", "unit_kind", "language", "effective_start_date"])
    return units.where((F.col("unit_kind") == kind) & (F.col("language") == lang)).select(
        F.col("org_unit_id").alias("_uid"),
        F.col("effective_start_date").alias("_us"),
        F.col("effective_end_date").alias("_ue"),
        F.col("name").alias("_uname"),
    )


def attach_unit_name(df: DataFrame, org_units: DataFrame, id_col: str, kind: str, lang: str,
                     at: Column, out: str) -> DataFrame:
    """Left-join the name of unit ``id_col`` valid on ``at``; several valid versions give several rows.

    ``org_units`` is a small dimension; no broadcast hint is forced, so Spark's
    size check (``autoBroadcastJoinThreshold``, re-checked at runtime by
    adaptive execution) decides, and a large unit table falls back to a
    shuffled join.
    """
    names = unit_names(org_units, kind, lang)
    joined = df.join(
        names,
        (F.col(id_col) == F.col("_uid")) & (at >= F.col("_us")) & (at <= F.col("_ue")),
        "left",
    )
    return joined.withColumnRenamed("_uname", out).drop("_uid", "_us", "_ue")


def few_rows(df: DataFrame, most: int = 10_000) -> list[Row]:
    """The rows of a small mapping, to be put into a plan. Fails if there are more than ``most``."""
    rows = df.limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"a mapping of ({', '.join(df.columns)}) has more than {most} rows")
    return rows


def unless(wrong: Column, message: Column) -> Column:
    """A filter that keeps every row, and fails the job with ``message`` on one where ``wrong`` is true."""
    return F.when(wrong, F.raise_error(message).cast("boolean")).otherwise(True)


def decode_lookup(codes: DataFrame, lookups: DataFrame, lookup_type: str, code_col: str, lang: str,
                  out: str = "meaning") -> DataFrame:
    """Left-join the meaning of enabled code ``code_col`` of ``lookup_type`` in ``lang``.

    A code that resolves to two or more enabled rows is ambiguous: the job
    raises an error naming the code rather than multiplying rows. The check is
    an aggregate over the (small) lookup table joined to the codes in use, so
    only codes that occur can fail. The check is a filter, so it runs even when
    nothing reads the meaning.
    """
    lk = lookups.where(
        (F.col("lookup_type") == lookup_type) & (F.col("enabled_flag") == "Y") & (F.col("language") == lang)
    ).groupBy(F.col("lookup_code").alias("_code")).agg(F.count("*").alias("_n"), F.min("meaning").alias("_m"))
    joined = codes.join(lk, F.col(code_col) == F.col("_code"), "left")
    message = F.concat(F.lit(f"ambiguous {lookup_type} code: "), F.col("_code"))
    return joined.where(unless(F.col("_n") > 1, message)).withColumnRenamed("_m", out).drop("_code", "_n")
