"""Payroll journal feed: balances and element results mapped to ledger accounts.

Two branches make journal lines, a balance branch (period-to-date balances of
completed actions) and an element branch (element results of the bound
periods); the feed sums their debits and credits per batch, account and memo.
Period names are bound as a parameter list, which becomes an ``IN`` filter
pushed to the fact scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payweave.functions.dates import fiscal_batch_id, payroll_line_memo, uk_date_text, valid_on
from payweave.functions.numbers import AMOUNT_TYPE, fixed2_text, parse_amount
from payweave.functions.text import split_after, split_before
from payweave.operators.joins import few_rows, results_to_assignments
from payweave.plans import params
from payweave.plans.census import distinct_assignments
from payweave.plans.payroll import GROSS_PAY, NET_PAY, Feed, balance_feeds, period_to_date_balances
from payweave.session import AUTO, resolve_output
from payweave.sources.sinks import deliver_feed
from payweave.sources.tables import Tables

LEDGER_MAP_TYPE = "LEDGER_ACCOUNT_MAP"
# Lookup codes of balance mappings match this LIKE pattern ('_' is any one character).
BALANCE_CODE_PATTERN = "BAL_%"
# Element inputs whose values are journalled.
JOURNAL_INPUTS = ("Pay Value", "Contribution Amount", "Amount Deducted", "Net Pay")
# Analysis columns the journal leaves blank.
BLANK = " "
BLANK_COLUMNS = ("Sales_Organisation", "Item_Class", "Item_class_Internal_id", "Location", "Business_Line")
LINE_COLUMNS = ("External_Id", "Subsidiary", "Date", "Currency", "Account", "Account_Internal_ID",
                *BLANK_COLUMNS, "Debit", "Credit", "Header_Memo", "Line_Memo")
GROUP_COLUMNS = tuple(c for c in LINE_COLUMNS if c not in ("Debit", "Credit"))


class Company(NamedTuple):
    """A ledger company: the legislation its payroll runs under and the fixed fields of its journal lines."""

    legislation_code: str
    subsidiary: str
    currency: str
    memo_text: str

    def column(self) -> Column:
        return F.struct(*[F.lit(v).alias(n) for n, v in self._asdict().items()])


UK_COMPANY = Company("GB", "2", "GBP", "UK Payroll")
GROUP_COMPANIES = (UK_COMPANY, Company("IE", "3", "EUR", "IE Payroll"))


def with_companies(df: DataFrame, companies: Sequence[Company]) -> DataFrame:
    """Each row once per distinct company of its ``legislation_code``, with that ``company``; others are dropped."""
    listed = F.array(*[c.column() for c in dict.fromkeys(companies)])
    return df.withColumn("company", F.explode(
        F.filter(listed, lambda c: c["legislation_code"] == F.col("legislation_code"))))


def ledger_mapping_resolution(lookups: DataFrame) -> DataFrame:
    """Ledger mapping rows split into kind, account, internal id and sign tag."""
    m = lookups.where(F.col("lookup_type") == LEDGER_MAP_TYPE).distinct()
    kind = F.when(F.col("lookup_code").like(BALANCE_CODE_PATTERN), "BALANCE").otherwise("ELEMENT")
    return m.select("lookup_code", "meaning", "description", kind.alias("kind"),
                    split_before("description").alias("Account"),
                    split_after("description").alias("Account_Internal_ID"), "tag", "language")


def ledger_mapping_resolution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ledger mapping lookup split into kind, account, internal id and sign tag."""
    return ledger_mapping_resolution(Tables(spark, base_dir).lookups)


def period_label_columns(period_end: str = "period_end_date", memo_text: Column | str = UK_COMPANY.memo_text
                         ) -> list[Column]:
    text = F.lit(memo_text)
    return [fiscal_batch_id(period_end).alias("External_Id"), uk_date_text(period_end).alias("Date"),
            payroll_line_memo(period_end, F.concat(F.lit(" "), text)).alias("Line_Memo")]


def journal_period_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fiscal batch id, journal date and line memo per payroll period end."""
    pr = Tables(spark, base_dir).pay_results
    return pr.select("time_period_id", "period_end_date").distinct().select(
        "time_period_id", "period_end_date", *period_label_columns())


def debit_credit(v: Column, tag: Column) -> tuple[Column, Column]:
    """Absolute ``v`` as a debit when its sign agrees with the ``+``/``-`` tag, else as a credit.

    Zero, null or any other tag gives two nulls.
    """
    agree = ((tag == "+") & (v > 0)) | ((tag == "-") & (v < 0))
    differ = ((tag == "+") & (v < 0)) | ((tag == "-") & (v > 0))
    a = F.abs(v).cast(AMOUNT_TYPE)
    return F.when(agree, a), F.when(differ, a)


def _line(df: DataFrame, v: Column) -> DataFrame:
    """Journal lines of mapped rows that carry their ``company``."""
    debit, credit = debit_credit(v, F.col("tag"))
    return df.select(
        *period_label_columns(memo_text=F.col("company.memo_text")),
        F.col("company.subsidiary").alias("Subsidiary"), F.col("company.currency").alias("Currency"),
        "Account", "Account_Internal_ID",
        *[F.lit(BLANK).alias(c) for c in BLANK_COLUMNS],
        debit.alias("Debit"), credit.alias("Credit"),
        F.col("meaning").alias("Header_Memo"),
    ).select(*LINE_COLUMNS)


def assignment_versions_covering_period(actions: DataFrame, assignments: DataFrame) -> DataFrame:
    """Pair actions with assignment versions valid on the period's first or last day.

    Each (action, version) pair appears once with ``covers_start`` /
    ``covers_end``; a version strictly inside the period matches neither end.
    """
    a = assignments.select(
        F.col("person_id").alias("_ap"), "assignment_id", "effective_start_date", "effective_end_date",
        "effective_sequence", "legislation_code")
    s, e = F.col("effective_start_date"), F.col("effective_end_date")
    covers_start = (F.col("period_start_date") >= s) & (F.col("period_start_date") <= e)
    covers_end = (F.col("period_end_date") >= s) & (F.col("period_end_date") <= e)
    j = actions.join(a, (F.col("person_id") == F.col("_ap")) & (covers_start | covers_end))
    return j.withColumn("covers_start", covers_start).withColumn("covers_end", covers_end).drop("_ap")


def assignment_versions_covering_period_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assignment versions covering each payroll action's first or last period day."""
    t = Tables(spark, base_dir)
    actions = t.pay_results.select("payroll_rel_action_id", "person_id", "period_start_date",
                                   "period_end_date").distinct()
    asg = distinct_assignments(t.assignments.where(
        (F.col("effective_latest_change") == "Y") & (F.col("primary_flag") == "Y")))
    return assignment_versions_covering_period(actions, asg).select(
        "payroll_rel_action_id", "assignment_id", "effective_start_date", "effective_sequence",
        "covers_start", "covers_end")


def _explode_mapping(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Attach every row of a bounded mapping dimension to every row of ``df``.

    The ledger mapping is a handful of lookup rows; it is collected once and
    expanded with ``explode`` of a literal array, a narrow step per partition.
    """
    rows = few_rows(mapping.select("meaning", "Account", "Account_Internal_ID", "tag"))
    arr_type = T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in
                                         ("meaning", "Account", "Account_Internal_ID", "tag")]))
    arr = F.array(*[F.struct(*[F.lit(r[n]).cast("string").alias(n) for n in
                               ("meaning", "Account", "Account_Internal_ID", "tag")]) for r in rows]).cast(arr_type)
    return df.withColumn("_m", F.explode(arr)).select("*", "_m.*").drop("_m")


def journal_balance_lines(t: Tables, period_names: Sequence[str], as_of: dt.date, legacy_fanout: bool = False,
                          companies: Sequence[Company] = (UK_COMPANY,), feeds: Sequence[Feed] = (),
                          lang: str = params.LANG) -> DataFrame:
    """Lines for mapped period-to-date balances of completed actions in the bound periods.

    Balances are the stored ones, or with ``feeds`` worked out for each action from
    the results that feed them. A company's lines are those of assignments and
    balances under its legislation. By default each (action, assignment, mapping row) gives one line.
    ``legacy_fanout=True`` reproduces the unguarded report: two assignment
    versions covering the period's first and last day both give lines, and
    mapping rows sharing a meaning match each other again (n rows, n * n lines).
    """
    legislated = F.col("legislation_code").isin(*{c.legislation_code for c in companies})
    t = t.of_periods(period_names)
    rows = t.pay_results.where((F.col("action_status") == "C") & (F.col("period_category") == "E"))
    # Each action's people and periods, and whether it has an amount, in one pass.
    actions = rows.groupBy("payroll_rel_action_id").agg(
        F.collect_set(F.struct("person_id", "period_start_date", "period_end_date")).alias("periods"),
        F.bool_or(F.upper("input_name") == "AMOUNT").alias("has_amount"),
    ).where("has_amount").select("payroll_rel_action_id", F.inline("periods"))
    living = t.persons.where(valid_on(as_of)).select(F.col("person_id").alias("_pp")).distinct()
    actions = actions.join(living, F.col("person_id") == F.col("_pp"), "left_semi")

    asg = distinct_assignments(t.assignments.where(
        (F.col("assignment_type") == "E") & (F.col("primary_flag") == "Y") & (F.col("effective_latest_change") == "Y")
        & (F.col("assignment_status_type") == "ACTIVE") & legislated))
    # One pair per (action, assignment): two versions covering the period's start and
    # end must not double the balance.
    pairs = assignment_versions_covering_period(actions, asg).select(
        "payroll_rel_action_id", "assignment_id", "period_end_date", "legislation_code")
    if not legacy_fanout:
        pairs = pairs.distinct()

    mapping = ledger_mapping_resolution(t.lookups).where(F.col("kind") == "BALANCE")
    lines = _explode_mapping(with_companies(pairs, companies), mapping)
    if legacy_fanout:
        again = mapping.select(F.col("meaning").alias("_again"))
        lines = lines.join(again, F.col("meaning") == F.col("_again")).drop("_again")

    if feeds:
        # Every assignment of an action shows the action's whole balance.
        balances = period_to_date_balances(t.pay_results.where(F.col("action_status") == "C"),
                                           balance_feeds(t.pay_elements, feeds, lang))
        valued = lines.join(balances.select(F.col("payroll_rel_action_id").alias("_ba"),
                                            F.col("balance_name").alias("_bn"), F.col("value").alias("_v")),
                            (F.col("payroll_rel_action_id") == F.col("_ba")) & (F.col("meaning") == F.col("_bn")), "left")
        return _line(valued, F.round(F.col("_v"), 2))

    # Balances of all periods are stored together; the few bound ones are picked before anything is shuffled.
    periods = rows.select("time_period_id").distinct()
    bal = t.balances.where((F.col("dimension_name") == "_REL_PTD") & legislated & (F.col("balance_value") != 0)).join(
        periods, "time_period_id", "left_semi").select(
        "assignment_id", "balance_dimension_id", "balance_type_id", "payroll_rel_action_id", "balance_name",
        "balance_value", "legislation_code").distinct()
    sums = bal.groupBy(F.col("payroll_rel_action_id").alias("_ba"), F.col("assignment_id").alias("_bs"),
                       F.col("balance_name").alias("_bn"), F.col("legislation_code").alias("_bl")).agg(
        F.sum("balance_value").alias("_v"))
    valued = lines.join(sums, (F.col("payroll_rel_action_id") == F.col("_ba"))
                        & (F.col("assignment_id") == F.col("_bs")) & (F.col("meaning") == F.col("_bn"))
                        & (F.col("company.legislation_code") == F.col("_bl")), "left")
    return _line(valued, F.round(F.col("_v"), 2))


def journal_balance_lines_job(spark: SparkSession, base_dir: str,
                              period_names: Sequence[str] = params.PERIOD_NAMES,
                              as_of: dt.date = params.AS_OF, legacy_fanout: bool = False) -> DataFrame:
    """Journal lines of mapped balances of completed actions in the bound periods."""
    return journal_balance_lines(Tables(spark, base_dir), period_names, as_of, legacy_fanout)


def eligible_element_results(t: Tables, bound: Column) -> DataFrame:
    """Distinct results the element branch journals: monthly, ``bound`` rows, no retro, journal inputs."""
    return t.results(
        (F.col("period_category") == "E") & bound & F.col("retro_component_id").isNull()
        & F.col("input_name").isin(*JOURNAL_INPUTS),
        "result_value", "element_type_id", "payroll_relationship_id", "person_id", "assignment_id", "period_end_date",
        "process_sub_date")


def in_periods(period_names: Sequence[str]) -> Column:
    return F.col("period_name").isin(*period_names)


def element_names_on(results: DataFrame, pay_elements: DataFrame, lang: str) -> DataFrame:
    """Join each result to its element's name in ``lang`` valid on the submission date."""
    el = pay_elements.where(F.col("language") == lang).dropDuplicates(
        ["element_type_id", "language", "effective_start_date"]).select(
        F.col("element_type_id").alias("_el"), F.col("effective_start_date").alias("_es"),
        F.col("effective_end_date").alias("_ee"), "element_name")
    return results.join(el, (F.col("element_type_id") == F.col("_el"))
                        & (F.col("process_sub_date") >= F.col("_es")) & (F.col("process_sub_date") <= F.col("_ee")))


def mapped_element_results(t: Tables, bound: Column, lang: str) -> DataFrame:
    """Journal-eligible results with each matched assignment's legislation and each mapping of their element."""
    res = eligible_element_results(t, bound)
    persons = t.persons.select(F.col("person_id").alias("_pp"), F.col("effective_start_date").alias("_ps"),
                               F.col("effective_end_date").alias("_pe"))
    res = res.join(persons, (F.col("person_id") == F.col("_pp")) & (F.col("process_sub_date") >= F.col("_ps"))
                   & (F.col("process_sub_date") <= F.col("_pe")), "left_semi")
    matched = results_to_assignments(res, distinct_assignments(t.assignments),
                                     asg_cols=("assignment_id", "legislation_code")).withColumnRenamed(
        "asg_legislation_code", "legislation_code")
    named = element_names_on(matched, t.pay_elements, lang)
    mapping = ledger_mapping_resolution(t.lookups).where(F.col("kind") == "ELEMENT").select(
        "meaning", "Account", "Account_Internal_ID", "tag")
    return named.join(mapping, F.col("element_name") == F.col("meaning"))


def journal_element_lines(t: Tables, bound: Column, lang: str, company: Company = UK_COMPANY) -> DataFrame:
    """Lines for mapped element results of ``bound`` rows, all in one company's name."""
    mapped = mapped_element_results(t, bound, lang).withColumn("company", company.column())
    return _line(mapped, parse_amount("result_value"))


def journal_element_lines_job(spark: SparkSession, base_dir: str,
                              period_names: Sequence[str] = params.PERIOD_NAMES,
                              lang: str = params.LANG) -> DataFrame:
    """Journal lines of mapped element results of the bound periods."""
    return journal_element_lines(Tables(spark, base_dir), in_periods(period_names), lang)


def summed_lines(lines: DataFrame) -> DataFrame:
    """Journal rows: debits and credits summed per batch, account and memo, as text, sorted by memo."""
    summed = lines.groupBy(*GROUP_COLUMNS).agg(F.sum("Debit").alias("_d"), F.sum("Credit").alias("_c"))
    return summed.select(
        *[c for c in GROUP_COLUMNS if c not in ("Header_Memo", "Line_Memo")],
        fixed2_text("_d").alias("Debit"), fixed2_text("_c").alias("Credit"), "Header_Memo", "Line_Memo",
    ).select(*LINE_COLUMNS).orderBy(F.asc_nulls_last("Header_Memo"))


def payroll_journal(t: Tables, period_names: Sequence[str], as_of: dt.date, lang: str, legacy_fanout: bool = False,
                    company: Company = UK_COMPANY, feeds: Sequence[Feed] = ()) -> DataFrame:
    """The journal feed of one company: the summed lines of both branches."""
    t = t.of_periods(period_names)
    return summed_lines(journal_balance_lines(t, period_names, as_of, legacy_fanout, (company,), feeds, lang).unionByName(
        journal_element_lines(t, in_periods(period_names), lang, company)))


def deliver_journal(journal: DataFrame, output_path: str | None, kind: str) -> DataFrame:
    """Write a journal as one sorted delimited file with a header, unless the path is ``None``; return its rows."""
    target = resolve_output(journal.sparkSession, output_path, kind)
    if target is None:
        return journal
    return deliver_feed(journal, target, single_file=True, sort_by=[F.asc_nulls_last("Header_Memo")])


def payroll_journal_job(spark: SparkSession, base_dir: str, period_names: Sequence[str] = params.PERIOD_NAMES,
                        as_of: dt.date = params.AS_OF, lang: str = params.LANG,
                        output_path: str | None = AUTO, legacy_fanout: bool = False,
                        company: Company = UK_COMPANY, results_dir: str | None = None) -> DataFrame:
    """Payroll journal feed, also written as one sorted delimited file with a header.

    ``output_path`` defaults to a fresh folder under the shared checkpoint
    folder; pass ``None`` to only return the rows. ``results_dir`` names the folder
    of an earlier results ingest, of which only the bound periods are read.
    """
    t = Tables(spark, base_dir, results_dir)
    return deliver_journal(payroll_journal(t, period_names, as_of, lang, legacy_fanout, company), output_path, "journal")


def journal_from_results_job(spark: SparkSession, base_dir: str, period_names: Sequence[str] = params.PERIOD_NAMES,
                             as_of: dt.date = params.AS_OF, lang: str = params.LANG, output_path: str | None = AUTO,
                             company: Company = UK_COMPANY, feeds: Sequence[Feed] = (GROSS_PAY, *NET_PAY),
                             results_dir: str | None = None) -> DataFrame:
    """Payroll journal for a system without stored balances, delivered like the usual one.

    An action's balances are the sums of the results that feed them, from the
    start of the period up to the action.
    """
    t = Tables(spark, base_dir, results_dir)
    return deliver_journal(payroll_journal(t, period_names, as_of, lang, company=company, feeds=feeds), output_path,
                           "journal-from-results")


def group_payroll_journal_job(spark: SparkSession, base_dir: str, period_names: Sequence[str] = params.PERIOD_NAMES,
                              as_of: dt.date = params.AS_OF, lang: str = params.LANG,
                              companies: Sequence[Company] = GROUP_COMPANIES,
                              output_path: str | None = AUTO) -> DataFrame:
    """Payroll journal of several ledger companies in one pass, delivered like the single journal.

    Each company takes the balances and element results of assignments under
    its own legislation. A company listed twice is posted once.
    """
    t = Tables(spark, base_dir)
    companies = [Company(*c) for c in companies]
    elements = with_companies(mapped_element_results(t, in_periods(period_names), lang), companies)
    lines = journal_balance_lines(t, period_names, as_of, companies=companies).unionByName(
        _line(elements, parse_amount("result_value")))
    return deliver_journal(summed_lines(lines), output_path, "group-journal")


def journal_late_corrections_job(spark: SparkSession, base_dir: str,
                                 postings: Sequence[tuple[str, dt.datetime]] = params.POSTINGS,
                                 lang: str = params.LANG, output_path: str | None = AUTO) -> DataFrame:
    """Follow-up journal of element results that arrived after their period's journal was posted.

    ``postings`` names each posted period and when it was posted. Balances
    carry no creation time, so only element lines can be told apart.
    """
    late = reduce(or_, [(F.col("period_name") == name) & (F.col("creation_ts") > F.lit(str(at)).cast("timestamp"))
                        for name, at in postings], F.lit(False))
    lines = journal_element_lines(Tables(spark, base_dir), late, lang)
    return deliver_journal(summed_lines(lines), output_path, "late-journal")


def journal_balance_check_job(spark: SparkSession, base_dir: str,
                              period_names: Sequence[str] = params.PERIOD_NAMES, as_of: dt.date = params.AS_OF,
                              lang: str = params.LANG) -> DataFrame:
    """Total debits against total credits per journal batch and date."""
    j = payroll_journal(Tables(spark, base_dir), period_names, as_of, lang)
    dec = T.DecimalType(38, 2)
    g = j.groupBy("External_Id", "Date").agg(
        F.count("*").alias("lines"),
        F.coalesce(F.sum(F.col("Debit").cast(dec)), F.lit(0)).cast(dec).alias("total_debit"),
        F.coalesce(F.sum(F.col("Credit").cast(dec)), F.lit(0)).cast(dec).alias("total_credit"))
    return g.withColumn("difference", (F.col("total_debit") - F.col("total_credit")).cast(dec))


def unmapped_elements_with_results_job(spark: SparkSession, base_dir: str,
                                       period_names: Sequence[str] = params.PERIOD_NAMES,
                                       lang: str = params.LANG) -> DataFrame:
    """Elements with journal-eligible results that no ledger mapping covers."""
    t = Tables(spark, base_dir)
    res = eligible_element_results(t, in_periods(period_names))
    el = t.pay_elements.where(F.col("language") == lang).dropDuplicates(
        ["element_type_id", "language", "effective_start_date"]).select(
        F.col("element_type_id").alias("_el"), F.col("effective_start_date").alias("_es"),
        F.col("effective_end_date").alias("_ee"), "element_name")
    named = res.join(el, (F.col("element_type_id") == F.col("_el")) & (F.col("process_sub_date") >= F.col("_es"))
                     & (F.col("process_sub_date") <= F.col("_ee")), "left")
    mapped_names = ledger_mapping_resolution(t.lookups).where(F.col("kind") == "ELEMENT").select(
        F.col("meaning").alias("_mn")).distinct()
    unmapped = named.join(mapped_names, F.col("element_name") == F.col("_mn"), "left_anti")
    return unmapped.groupBy("element_type_id", "element_name").agg(
        F.count("*").alias("result_rows"), F.sum(parse_amount("result_value")).cast(AMOUNT_TYPE).alias("total_value"))
