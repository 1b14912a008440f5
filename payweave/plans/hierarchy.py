"""Management structure reports over current assignments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payweave.operators.hierarchy import reporting_lines
from payweave.operators.temporal import assignments_as_of
from payweave.plans import params
from payweave.sources.tables import Tables


def current_manager_edges(assignments: DataFrame, as_of: dt.date) -> DataFrame:
    """(node, manager) per current primary active assignment; a manager that is not current counts as none."""
    cur = assignments_as_of(assignments, as_of).where(
        (F.col("primary_flag") == "Y") & (F.col("assignment_status_type") == "ACTIVE")).select(
        F.col("assignment_id").alias("node"), F.col("manager_assignment_id").alias("_m"))
    ids = cur.select(F.col("node").alias("_id"))
    return cur.join(ids, F.col("_m") == F.col("_id"), "left").select(
        "node", F.when(F.col("_id").isNotNull(), F.col("_m")).alias("manager"))


def management_chain(assignments: DataFrame, as_of: dt.date) -> DataFrame:
    lines = reporting_lines(current_manager_edges(assignments, as_of))
    depth = F.when(~F.col("cycle"), F.size("path"))
    top = F.when(~F.col("cycle"), F.when(F.size("path") == 0, F.col("node")).otherwise(F.element_at("path", -1)))
    return lines.select(F.col("node").alias("assignment_id"), depth.cast("int").alias("depth"),
                        top.cast("bigint").alias("top_assignment_id"), F.col("path").alias("chain"),
                        F.col("cycle").alias("in_cycle"))


def management_chain_job(spark: SparkSession, base_dir: str, as_of: dt.date = params.AS_OF) -> DataFrame:
    """Each current assignment's reporting line up to the top manager."""
    return management_chain(Tables(spark, base_dir).assignments, as_of)


def org_headcount_rollup_job(spark: SparkSession, base_dir: str, as_of: dt.date = params.AS_OF) -> DataFrame:
    """Direct and all-level report counts per current assignment.

    Total reports come from exploding each chain into (member, ancestor)
    pairs; ids on a chain are distinct, so a plain count per ancestor is exact
    and combines map-side even for the top manager that everyone reports to.
    """
    t = Tables(spark, base_dir)
    edges = current_manager_edges(t.assignments, as_of)
    chain = management_chain(t.assignments, as_of)
    direct = edges.where(F.col("manager").isNotNull()).groupBy(F.col("manager").alias("_a")).agg(
        F.count("*").alias("direct_reports"))
    total = chain.select("assignment_id", F.explode("chain").alias("_a")).where(
        F.col("_a") != F.col("assignment_id")).groupBy("_a").agg(F.count("*").alias("total_reports"))
    return (edges.select(F.col("node").alias("assignment_id"))
            .join(direct, F.col("assignment_id") == F.col("_a"), "left").drop("_a")
            .join(total, F.col("assignment_id") == F.col("_a"), "left").drop("_a")
            .select("assignment_id", F.coalesce("direct_reports", F.lit(0)).cast("bigint").alias("direct_reports"),
                    F.coalesce("total_reports", F.lit(0)).cast("bigint").alias("total_reports")))


def manager_cycle_audit_job(spark: SparkSession, base_dir: str, as_of: dt.date = params.AS_OF) -> DataFrame:
    """Current assignments lying on a loop of manager links."""
    lines = reporting_lines(current_manager_edges(Tables(spark, base_dir).assignments, as_of))
    on_cycle = lines.where(F.col("cycle") & (F.col("repeat") == F.col("node")))
    return on_cycle.select(
        F.col("node").alias("assignment_id"), (F.size("path") + 1).cast("int").alias("cycle_length"),
        F.least(F.col("node"), F.coalesce(F.array_min("path"), F.col("node"))).cast("bigint").alias("cycle_min_id"))
