"""Payroll fact jobs: ingest, resolution to assignments, totals and reconciliations.

Payroll results are the largest table and one element ('Basic Salary') can
hold a large share of rows, so every report here is an aggregate with a
map-side partial step (sums, counts, sketches) keyed by period, element or
action, and windows only run over bounded groups (an element's months within
one person and year, a relationship's actions within one period).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payweave.functions.dates import valid_on
from payweave.functions.numbers import AMOUNT_PATTERN, AMOUNT_TYPE, is_blank, parse_amount
from payweave.operators.joins import results_to_assignments, unless
from payweave.operators.quantiles import kth_values, nearest_rank
from payweave.plans import params
from payweave.plans.census import distinct_assignments
from payweave.session import AUTO, fresh_output_dir, resolve_output
from payweave.sources.tables import (HR_TABLES, RESULT_KEY, SCHEMAS, Tables, blank_to_null, by_run_result,
                                     distinct_results, ingested_path, read_table, table_path)

TOTAL = T.DecimalType(38, 2)
MONEY = T.DecimalType(18, 2)
# The seven numeric inputs of a run result, and the free-text one.
NUMERIC_INPUTS = (("Pay Value", "pay_value"), ("Amount Deducted", "amount_deducted"),
                  ("Contribution Amount", "contribution_amount"), ("Net Pay", "net_pay"),
                  ("Amount", "amount"), ("Hours", "hours"), ("Rate", "rate"))
TEXT_INPUT = "Reference"
# The two tables that checked results go to.
CLEAN, QUARANTINE = "clean", "quarantine"
# Rows of a pay period that an ingest de-duplicates and writes in one piece.
ROWS_A_PIECE = 500_000


def value_checks(df: DataFrame) -> DataFrame:
    """Add ``value_num`` (parsed amount) and ``bad_value`` (non-blank, non-reference text that does not parse)."""
    v = F.col("result_value")
    bad = ((F.col("input_name") != TEXT_INPUT) & v.isNotNull() & ~is_blank(v)
           & ~F.trim(v).rlike(AMOUNT_PATTERN))
    return df.withColumn("value_num", parse_amount(v)).withColumn("bad_value", F.coalesce(bad, F.lit(False)))


def bad_value_reason(v: str = "result_value"):
    t = F.trim(F.col(v))
    return (F.when(t.rlike(r"^-?[0-9]+,[0-9]+$"), "decimal comma")
            .otherwise("not a number"))


def payroll_results_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct result rows with parsed amounts, optionally written to tables partitioned by pay period.

    Rows whose value does not parse go to a quarantine table, with a reason, and
    all others to a clean one. One pass writes both. A small table names the
    periods, so that later jobs find their partitions. The load replaces exactly the
    periods in the input, so a corrected period leaves the quarantine. Rows are
    shuffled once, by period and, in large periods, by pieces of it: copies meet
    there, and each task writes what it has de-duplicated.
    """
    raw = read_table(spark, base_dir, "pay_results")
    rows = value_checks(distinct_results(raw))
    if out_dir is None:
        return rows
    pieces = raw.groupBy("time_period_id").agg(F.ceil(F.count("*") / ROWS_A_PIECE).alias("_pieces"))
    dealt = raw.join(F.broadcast(pieces), "time_period_id", "left").select(
        *raw.columns, F.pmod(F.xxhash64("run_result_id"), F.coalesce("_pieces", F.lit(1))).alias("_piece"))
    once = dealt.repartition("time_period_id", "_piece").distinct().drop("_piece")
    checked = value_checks(once).withColumn("reason", F.when(F.col("bad_value"), bad_value_reason())).withColumn(
        "table", F.when(F.col("bad_value"), QUARANTINE).otherwise(CLEAN))
    (checked.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("table", "time_period_id")
     .parquet(ingested_path(out_dir, "pay_results")))
    (raw.select("period_name", "time_period_id").distinct().coalesce(1).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("time_period_id")
     .parquet(ingested_path(out_dir, "pay_periods")))
    # A period of the input without rows in one of the tables keeps none there from an earlier load.
    periods = value_checks(raw).groupBy("time_period_id").agg(
        F.bool_and("bad_value").alias(CLEAN), F.bool_and(~F.col("bad_value")).alias(QUARANTINE))
    for period in periods.where(F.col(CLEAN) | F.col(QUARANTINE)).collect():
        empty = f"{results_path(out_dir, CLEAN if period[CLEAN] else QUARANTINE)}/time_period_id={period['time_period_id']}"
        checked.drop("table", "time_period_id").limit(0).write.mode("overwrite").parquet(empty)
    written = ingested_results(spark, out_dir).unionByName(ingested_results(spark, out_dir, quarantined=True).drop("reason"))
    return written.join(periods, "time_period_id", "left_semi").select(*rows.columns)


def results_path(out_dir: str, table: str = CLEAN) -> str:
    """Where the clean or the quarantine table of an ingest lies."""
    return f"{ingested_path(out_dir, 'pay_results')}/table={table}"


def ingested_results(spark: SparkSession, out_dir: str, quarantined: bool = False) -> DataFrame:
    """The clean rows of an ingest, or with ``quarantined`` those whose value does not parse."""
    schema = value_checks(spark.createDataFrame([], SCHEMAS["pay_results"])).schema
    if quarantined:
        schema = T.StructType([*schema, T.StructField("reason", T.StringType())])
    return spark.read.schema(schema).parquet(results_path(out_dir, QUARANTINE if quarantined else CLEAN))


def payroll_results_ingest_job(spark: SparkSession, base_dir: str, out_dir: str | None = AUTO) -> DataFrame:
    """Load payroll results with their schema, parse amounts, quarantine unparseable ones, write clean tables.

    ``out_dir`` defaults to a fresh folder under the shared checkpoint folder;
    pass the same folder again to replace the periods of a rerun, or ``None``
    to only return the rows.
    """
    return payroll_results_ingest(spark, base_dir, resolve_output(spark, out_dir, "ingest"))


def hr_tables_load(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                   tables: Iterable[str] = HR_TABLES) -> DataFrame:
    """Read each HR table with its schema, blank text to null, drop exact repeats, write it.

    The written folder is laid out like ``base_dir``, so the feeds can read it.
    Returns one row of counts per table. ``rows_written`` is counted on the
    written table, so the figure is what downstream jobs will see.
    """
    target = (out_dir or fresh_output_dir(spark, "hr-load")).rstrip("/")
    stats = []
    for name in tables:
        src = read_table(spark, base_dir, name)
        cleaned = blank_to_null(src).distinct()
        path = table_path(target, name)
        cleaned.write.mode("overwrite").parquet(path)
        read = src.count()
        written = spark.read.schema(SCHEMAS[name]).parquet(path).count()
        stats.append((name, read, written, read - written))
    schema = "table_name string, rows_read bigint, rows_written bigint, repeats_dropped bigint"
    return spark.createDataFrame(stats, schema)


def hr_tables_load_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the HR history tables into clean tables for the feeds."""
    return hr_tables_load(spark, base_dir, out_dir)


def results_to_assignments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payroll result with the primary assignment rows it applies to on its submission date."""
    t = Tables(spark, base_dir)
    res = t.results(None, "payroll_relationship_id", "assignment_id", "process_sub_date")
    m = results_to_assignments(res, distinct_assignments(t.assignments))
    return m.select("run_result_id", "input_name", F.col("asg_assignment_id").alias("assignment_id"),
                    F.col("asg_effective_start_date").alias("effective_start_date"),
                    F.col("asg_effective_sequence").alias("effective_sequence"), "by_wildcard")


def _pay_values(t: Tables, *columns: str, monthly: bool = False, by: Sequence[str] = ("run_result_id",)) -> DataFrame:
    """Distinct Pay Value results of completed actions: their key, ``columns`` and the parsed amount ``v``.

    ``by`` is as in ``distinct_results``.
    """
    wanted = (F.col("input_name") == "Pay Value") & (F.col("action_status") == "C")
    if monthly:
        wanted = wanted & (F.col("period_category") == "E")
    return t.results(wanted, *columns, "result_value", by=by).withColumn("v", parse_amount("result_value"))


# One person's pay of one element over time. Results dealt out by it are totalled and compared where they are.
PAY_HISTORY = ("person_id", "element_type_id")
# What resolving a result to its assignments and placing it in a month needs.
RESOLVED_BY = ("payroll_relationship_id", "assignment_id", "process_sub_date", "period_start_date", "person_id")


def payroll_cost_by_element_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly totals per payroll and element from completed actions."""
    r = _pay_values(Tables(spark, base_dir), "period_start_date", "payroll_id", "element_type_id", "person_id")
    return r.groupBy(F.trunc("period_start_date", "MM").alias("month"), "payroll_id", "element_type_id").agg(
        F.count("*").alias("result_rows"), F.countDistinct("person_id").alias("persons"),
        F.sum("v").cast(TOTAL).alias("total"))


def payroll_cost_by_department_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly cost per department of the assignment each result applies to on its submission date."""
    t = Tables(spark, base_dir)
    m = results_to_assignments(_pay_values(t, *RESOLVED_BY, monthly=True), distinct_assignments(t.assignments),
                               asg_cols=("assignment_id", "organization_id"))
    return m.groupBy(F.trunc("period_start_date", "MM").alias("month"),
                     F.col("asg_organization_id").alias("organization_id")).agg(
        F.countDistinct("person_id").alias("persons"), F.sum("v").cast(TOTAL).alias("total"))


def month_over_month_pay_variance_job(spark: SparkSession, base_dir: str, threshold_pct: float = 20) -> DataFrame:
    """Large month-over-month changes in a person's pay per element.

    The previous month is the row before in a window of one person's months of
    one element, a few dozen rows.
    """
    r = _pay_values(Tables(spark, base_dir), *PAY_HISTORY, "period_start_date", monthly=True, by=PAY_HISTORY)
    totals = r.groupBy(*PAY_HISTORY, F.trunc("period_start_date", "MM").alias("month")).agg(
        F.sum("v").cast(TOTAL).alias("total")).where(F.col("total").isNotNull())
    before = Window.partitionBy(*PAY_HISTORY).orderBy("month")
    j = totals.select("*", F.col("total").alias("current_total"), F.lag("total").over(before).alias("previous_total"),
                      F.lag("month").over(before).alias("_before")).where(
        F.col("_before") == F.add_months("month", -1))
    cur, pre = F.col("current_total"), F.col("previous_total")
    # Both sides share one decimal type: comparing decimal(38,2) with decimal(38,6) widens to a
    # bounded common type that rounds the finer side and misses changes just above the threshold.
    cmp_type = T.DecimalType(34, 6)
    change = (F.abs(cur - pre) * 100).cast(cmp_type)
    limit = (F.lit(str(threshold_pct)).cast(T.DecimalType(10, 4)) * F.abs(pre)).cast(cmp_type)
    flagged = j.where((change > limit) | ((pre == 0) & (cur != 0)))
    return flagged.select("person_id", "element_type_id", "month", "previous_total", "current_total",
                          F.when(pre != 0, (cur - pre).cast("double") / F.abs(pre).cast("double") * 100).alias("change_pct"))


def retro_adjustments_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retroactive adjustments per period, element and retro component."""
    t = Tables(spark, base_dir)
    r = t.results(F.col("retro_component_id").isNotNull() & (F.col("input_name") == "Pay Value"), "time_period_id",
                  "element_type_id", "retro_component_id", "person_id", "result_value").withColumn(
        "v", parse_amount("result_value"))
    return r.groupBy("time_period_id", "element_type_id", "retro_component_id").agg(
        F.count("*").alias("result_rows"), F.countDistinct("person_id").alias("persons"),
        F.sum("v").cast(TOTAL).alias("total"), F.count(F.when(F.col("v") < 0, 1)).alias("negative_rows"))


def year_to_date_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running year-to-date pay per person and element, month by month."""
    r = _pay_values(Tables(spark, base_dir), *PAY_HISTORY, "period_end_date", by=PAY_HISTORY)
    m = r.groupBy(*PAY_HISTORY, F.trunc("period_end_date", "MM").alias("month")).agg(
        F.sum("v").alias("month_total"))
    w = (Window.partitionBy(*PAY_HISTORY, F.year("month")).orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return m.select("person_id", "element_type_id", "month", F.col("month_total").cast(TOTAL).alias("month_total"),
                    F.sum("month_total").over(w).cast(TOTAL).alias("ytd_total"))


def result_values_wide_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per run result with one column per input; fails on conflicting values of one input.

    The rows are dealt out by run result once. There, redelivered copies
    collapse, so an input conflicts exactly when two of its rows are left, and
    one hash aggregate pivots the numeric inputs. The reference texts are
    joined to it, since text in an aggregate would sort every row.
    """
    results = Tables(spark, base_dir).pay_results
    rows = by_run_result(results.select("run_result_id", "input_name", "result_value", "element_type_id",
                                        "payroll_rel_action_id", "time_period_id"), results.count()).distinct()
    inputs = [*NUMERIC_INPUTS, (TEXT_INPUT, "reference")]
    aggs = [F.count(F.when(F.col("input_name") == name, 1)).alias(f"_rows_{col}") for name, col in inputs]
    aggs += [F.max(F.when(F.col("input_name") == name, parse_amount("result_value"))).alias(col)
             for name, col in NUMERIC_INPUTS]
    wide = rows.groupBy("run_result_id").agg(
        F.min("element_type_id").alias("element_type_id"),
        F.min("payroll_rel_action_id").alias("payroll_rel_action_id"),
        F.min("time_period_id").alias("time_period_id"), *aggs)
    conflict = F.greatest(*[F.col(f"_rows_{col}") for _, col in inputs]) > 1
    wide = wide.where(unless(conflict, F.concat(F.lit("conflicting values for run result "),
                                                F.col("run_result_id").cast("string"))))
    references = rows.where(F.col("input_name") == TEXT_INPUT).select("run_result_id", "result_value")
    out_cols = ["run_result_id", "element_type_id", "payroll_rel_action_id", "time_period_id",
                *[col for _, col in NUMERIC_INPUTS], "reference"]
    return wide.join(references.withColumnRenamed("result_value", "reference"), "run_result_id", "left").select(*out_cols)


def _position_entries(t: Tables, as_of: dt.date) -> DataFrame:
    asg = distinct_assignments(t.assignments.where(
        valid_on(as_of) & (F.col("assignment_type") == "E") & (F.col("primary_flag") == "Y")
        & (F.col("effective_latest_change") == "Y") & (F.col("assignment_status_type") == "ACTIVE"))).select(
        "person_id", "position_id")
    sal = t.salaries.where(
        valid_on(as_of, "date_from", "date_to") & F.col("salary_amount").isNotNull()).dropDuplicates(["salary_id"]).select(
        F.col("person_id").alias("_sp"), "salary_amount")
    return asg.join(sal, F.col("person_id") == F.col("_sp")).select("position_id", "salary_amount")


def pay_percentiles_by_position_job(spark: SparkSession, base_dir: str, as_of: dt.date = params.AS_OF) -> DataFrame:
    """Exact nearest-rank salary percentiles (10th, 50th, 90th) per position.

    The X-th percentile is the smallest entry with at least ``ceil(X * n / 100)``
    entries at or below it, selected with ``kth_values``: a sketch brackets the
    rank and only the few salaries inside the bracket are ordered, so a
    position holding a large share of employees never lands in one task.
    """
    e = _position_entries(Tables(spark, base_dir), as_of)
    out = kth_values(e, ["position_id"], "salary_amount",
                     {"p10": nearest_rank(10), "p50": nearest_rank(50), "p90": nearest_rank(90)})
    return out.select("position_id", F.col("n").cast("bigint").alias("n"),
                      *[F.col(c).cast(MONEY).alias(c) for c in ("p10", "p50", "p90")])


def approx_pay_percentiles_by_position_job(spark: SparkSession, base_dir: str,
                                           as_of: dt.date = params.AS_OF, accuracy: int = 10000) -> DataFrame:
    """Approximate salary percentiles per position from a mergeable quantile sketch (rank error ~1/accuracy)."""
    e = _position_entries(Tables(spark, base_dir), as_of)
    q = F.percentile_approx("salary_amount", [0.1, 0.5, 0.9], accuracy)
    g = e.groupBy("position_id").agg(F.count("*").alias("n"), q.alias("_q"))
    return g.select("position_id", "n", *[F.col("_q")[i].cast(MONEY).alias(f"p{x}")
                                          for i, x in enumerate((10, 50, 90))])


def approx_distinct_people_per_element_job(spark: SparkSession, base_dir: str, log_entries: int = 13) -> DataFrame:
    """Distinct people paid per element and year from a theta sketch.

    The sketch keeps ``2 ** log_entries`` hashes: it counts exactly up to there
    and with a relative error of about 1% beyond.
    """
    r = Tables(spark, base_dir).pay_results.where(F.col("action_status") == "C")
    return r.groupBy("element_type_id", F.year("period_end_date").alias("year")).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("person_id", log_entries)).cast("bigint").alias("people"))


def gross_to_net_reconciliation_job(spark: SparkSession, base_dir: str, lang: str = params.LANG) -> DataFrame:
    """Earnings minus deductions against reported net pay per completed action."""
    t = Tables(spark, base_dir)
    r = t.results(F.col("action_status") == "C", "payroll_rel_action_id", "element_type_id",
                  "result_value").withColumn("v", parse_amount("result_value"))
    cls = t.pay_elements.where(F.col("language") == lang).groupBy(F.col("element_type_id").alias("_el")).agg(
        F.max("classification_name").alias("_cls"))
    j = r.join(cls, F.col("element_type_id") == F.col("_el"), "left")
    pay = F.col("input_name") == "Pay Value"
    zero = F.lit(0).cast(AMOUNT_TYPE)

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("v"))), zero).cast(AMOUNT_TYPE)

    g = j.groupBy("payroll_rel_action_id").agg(
        total(pay & F.col("_cls").endswith("Earnings")).alias("gross"),
        total(pay & F.col("_cls").endswith("Deductions")).alias("deductions"),
        total(F.col("input_name") == "Net Pay").alias("net_reported"))
    return g.withColumn("difference",
                        (F.col("gross") - F.col("deductions") - F.col("net_reported")).cast(AMOUNT_TYPE))


class Feed(NamedTuple):
    """A balance is fed by one input of the elements whose class has an ending, times a scale."""

    balance_name: str
    class_ending: str
    input_name: str
    scale: int


GROSS_PAY = Feed("Gross Pay", "Earnings", "Pay Value", 1)
NET_PAY = (Feed("Net Pay", "Earnings", "Pay Value", 1), Feed("Net Pay", "Deductions", "Pay Value", -1))
DEFAULT_FEEDS = (GROSS_PAY, Feed("Total Deductions", "Deductions", "Pay Value", 1), *NET_PAY)


def balance_feeds(pay_elements: DataFrame, feeds: Sequence[Feed] = DEFAULT_FEEDS, lang: str = params.LANG) -> DataFrame:
    """The elements that feed each balance: balance_name, element_type_id, input_name and scale."""
    listed = F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in Feed(*feed)._asdict().items()])
                       for feed in feeds])
    return (pay_elements.where(F.col("language") == lang)
            .select("element_type_id", "classification_name", F.inline(listed))
            .where(F.col("classification_name").endswith(F.col("class_ending")))
            .select("balance_name", "element_type_id", "input_name", "scale").distinct())


def period_to_date_balances(results: DataFrame, feeds: DataFrame) -> DataFrame:
    """Period-to-date balance per relationship action from the results that feed each balance.

    Feeding amounts are summed per (relationship, period, action sequence,
    balance). Each action of a (relationship, period) gets one marker row per
    balance fed in that period; markers and sums are stacked and a running sum
    over the action sequence (range frame, so equal sequences count) gives
    each marker its value. A (relationship, period) holds a handful of
    actions, so the window's groups stay small.
    """
    f = feeds.select(F.col("balance_name"), F.col("element_type_id").alias("_fe"),
                     F.col("input_name").alias("_fi"), F.col("scale").cast("int").alias("scale")).distinct()
    feeds_it = (F.col("element_type_id") == F.col("_fe")) & (F.col("input_name") == F.col("_fi"))
    feeding = distinct_results(results.join(f, feeds_it, "left_semi"), "element_type_id", "result_value",
                               "payroll_relationship_id", "time_period_id", "action_seq")
    fed = feeding.withColumn("v", parse_amount("result_value")).where(F.col("v").isNotNull()).join(f, feeds_it)
    contrib = fed.groupBy("payroll_relationship_id", "time_period_id", "action_seq", "balance_name").agg(
        F.sum(F.col("v") * F.col("scale")).alias("amt"), F.count("*").alias("rows"))
    actions = results.select("payroll_rel_action_id", "payroll_relationship_id", "time_period_id",
                       "action_seq").distinct()
    balances = contrib.select("payroll_relationship_id", "time_period_id", "balance_name").distinct()
    markers = actions.join(balances, ["payroll_relationship_id", "time_period_id"]).select(
        "payroll_relationship_id", "time_period_id", "balance_name", "action_seq", "payroll_rel_action_id",
        F.lit(None).cast(contrib.schema["amt"].dataType).alias("amt"), F.lit(0).cast("bigint").alias("rows"))
    stacked = contrib.select("payroll_relationship_id", "time_period_id", "balance_name", "action_seq",
                             F.lit(None).cast("bigint").alias("payroll_rel_action_id"), "amt", "rows"
                             ).unionByName(markers)
    w = (Window.partitionBy("payroll_relationship_id", "time_period_id", "balance_name").orderBy("action_seq")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    running = stacked.select("payroll_rel_action_id", "balance_name", F.sum("amt").over(w).alias("value"),
                             F.sum("rows").over(w).alias("fed_rows"))
    return running.where(F.col("payroll_rel_action_id").isNotNull() & (F.col("fed_rows") > 0)).select(
        "payroll_rel_action_id", "balance_name", F.col("value").cast(AMOUNT_TYPE).alias("value"))


def period_to_date_balances_job(spark: SparkSession, base_dir: str, feeds: DataFrame | None = None) -> DataFrame:
    """Period-to-date balances derived from feeding results."""
    t = Tables(spark, base_dir)
    return period_to_date_balances(t.pay_results, feeds if feeds is not None else balance_feeds(t.pay_elements))


def feeds_frame(spark: SparkSession, feeds: Sequence[tuple[str, int, str, int]]) -> DataFrame:
    """A feeds frame from (balance_name, element_type_id, input_name, scale) tuples."""
    return spark.createDataFrame(list(feeds), "balance_name string, element_type_id bigint, input_name string, scale int")


def duplicate_result_rows_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Result rows delivered more than once, with the number of distinct versions.

    Keys are counted first; only the few rows of repeated keys are compared in full.
    """
    pr = Tables(spark, base_dir).pay_results
    repeated = pr.groupBy(*RESULT_KEY).agg(F.count("*").alias("copies")).where(F.col("copies") > 1)
    versions = pr.join(repeated, list(RESULT_KEY)).distinct()
    return versions.groupBy(*RESULT_KEY, "copies").agg(F.count("*").alias("distinct_versions"))


def unparseable_result_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null, blank and unparseable values per element and input (reference text excluded)."""
    r = Tables(spark, base_dir).results(F.col("input_name") != TEXT_INPUT, "element_type_id", "result_value")
    v = F.col("result_value")
    g = r.groupBy("element_type_id", "input_name").agg(
        F.count(F.when(v.isNull(), 1)).alias("null_rows"),
        F.count(F.when(v.isNotNull() & is_blank(v), 1)).alias("blank_rows"),
        F.count(F.when(v.isNotNull() & ~is_blank(v) & ~F.trim(v).rlike(AMOUNT_PATTERN), 1)).alias("bad_rows"))
    return g.where((F.col("null_rows") > 0) | (F.col("blank_rows") > 0) | (F.col("bad_rows") > 0))


def late_flags(df: DataFrame, lag_days: int) -> DataFrame:
    """Add ``is_late`` and ``delay_days`` (whole days from midnight of the submission date)."""
    deadline = F.date_add("process_sub_date", lag_days).cast("timestamp")
    return df.withColumn("is_late", F.col("creation_ts") > deadline).withColumn(
        "delay_days", F.datediff(F.to_date("creation_ts"), F.col("process_sub_date")).cast("int"))


def late_payroll_results_job(spark: SparkSession, base_dir: str, lag_days: int = 7) -> DataFrame:
    """Results recorded well after their period was submitted, per period and element."""
    late = late_flags(Tables(spark, base_dir).pay_results, lag_days).where("is_late")
    r = distinct_results(late, "time_period_id", "element_type_id", "delay_days")
    return r.groupBy("time_period_id", "element_type_id").agg(
        F.count("*").alias("late_rows"), F.max("delay_days").cast("int").alias("max_delay_days"))


def payroll_cost_by_location_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly completed payroll cost per work location of the assignment each result applies to."""
    t = Tables(spark, base_dir)
    m = results_to_assignments(_pay_values(t, *RESOLVED_BY, monthly=True), distinct_assignments(t.assignments),
                               asg_cols=("assignment_id", "location_id"))
    return m.groupBy(F.trunc("period_start_date", "MM").alias("month"),
                     F.col("asg_location_id").alias("location_id")).agg(
        F.countDistinct("person_id").alias("persons"), F.sum("v").cast(TOTAL).alias("total"))


def leaver_pay_after_termination_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed Pay Value results for periods starting after the assignment's service period ended.

    Each result is resolved to the assignment it applies to on its submission
    date; when that assignment's period of service has an actual termination
    date before the pay period starts, the payment went to a leaver (a likely
    overpayment). One row per (pay period, element) with such results.
    """
    t = Tables(spark, base_dir)
    r = _pay_values(t, *RESOLVED_BY, "time_period_id", "element_type_id")
    m = results_to_assignments(r, distinct_assignments(t.assignments),
                               asg_cols=("assignment_id", "period_of_service_id"))
    sp = t.service_periods.dropDuplicates(["period_of_service_id"]).select(
        F.col("period_of_service_id").alias("_pos"), F.col("actual_termination_date").alias("_term"))
    late = m.join(sp, F.col("asg_period_of_service_id") == F.col("_pos")).where(
        F.col("_term") < F.col("period_start_date"))
    # A wildcard result can match several assignments of one leaver; count each result once.
    once = distinct_results(late, "time_period_id", "element_type_id", "person_id", "v")
    return once.groupBy("time_period_id", "element_type_id").agg(
        F.count("*").alias("result_rows"), F.countDistinct("person_id").alias("persons"),
        F.sum("v").cast(TOTAL).alias("total"))
