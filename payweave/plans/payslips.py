"""Payslips: what a person earned in a pay period, what was deducted, and the balances after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payweave.functions.numbers import AMOUNT_TYPE, parse_amount
from payweave.operators.temporal import version_lists, version_on
from payweave.operators.trees import Block, build_documents
from payweave.plans import params
from payweave.sources.tables import Tables

PAYSLIP = ("person_id", "time_period_id", "period_end_date")
_OF_PAYSLIP = {name: name for name in PAYSLIP}
_AMOUNTS = {"element_name": "element_name", "amount": "amount"}

PAYSLIP_TREE = Block("payslips", {
    **_OF_PAYSLIP, "person_number": "person.person_number", "first_name": "person.first_name",
    "last_name": "person.last_name", "net_pay": "net_pay",
}, children={
    "earnings": Block("amounts", _AMOUNTS, _OF_PAYSLIP, "class = 'Earnings'"),
    "deductions": Block("amounts", _AMOUNTS, _OF_PAYSLIP, "class = 'Deductions'"),
    "balances": Block("balances", {"balance_name": "balance_name", "dimension_name": "dimension_name",
                                   "balance_value": "balance_value"}, {"payroll_rel_action_id": "last_action"}),
})
COLUMNS = (*PAYSLIP, "person_number", "first_name", "last_name", "earnings", "deductions", "net_pay", "balances")


def payslip_documents(t: Tables, lang: str) -> DataFrame:
    """One document per person and pay period with completed results.

    Amounts are summed per element before they are put into lists, so a document
    holds a line for each element paid, and balances come from the period's last
    action. Element names and people's names are looked up in whole histories,
    which keeps overlapping versions from multiplying results.
    """
    results = t.results(F.col("action_status") == "C", *PAYSLIP, "element_type_id", "process_sub_date", "result_value",
                        "action_seq", "payroll_rel_action_id").withColumn("v", parse_amount("result_value"))
    names = version_lists(t.persons.where(F.col("name_type") == "GLOBAL"), ["person_id"], "effective_start_date",
                          "effective_end_date", ["person_number", "first_name", "last_name"])
    payslips = (results.groupBy(*PAYSLIP).agg(
        F.sum(F.when(F.col("input_name") == "Net Pay", F.col("v"))).cast(AMOUNT_TYPE).alias("net_pay"),
        F.max(F.struct("action_seq", "payroll_rel_action_id"))["payroll_rel_action_id"].alias("last_action"))
        .join(names, "person_id", "left").withColumn("person", version_on(F.col("period_end_date"))))

    elements = version_lists(t.pay_elements.where(F.col("language") == lang), ["element_type_id"], "effective_start_date",
                             "effective_end_date", ["element_name", "classification_name"])
    amounts = (results.where((F.col("input_name") == "Pay Value") & F.col("v").isNotNull())
               .join(elements, "element_type_id").withColumn("element", version_on(F.col("process_sub_date")))
               .withColumn("class", F.regexp_extract("element.classification_name", "(Earnings|Deductions)$", 1))
               .where(F.col("class") != "")
               .groupBy(*PAYSLIP, "class", F.col("element.element_name").alias("element_name"))
               .agg(F.sum("v").cast(AMOUNT_TYPE).alias("amount")))
    return build_documents(PAYSLIP_TREE, {"payslips": payslips, "amounts": amounts, "balances": t.balances}).select(*COLUMNS)


def payslip_documents_job(spark: SparkSession, base_dir: str, lang: str = params.LANG) -> DataFrame:
    """Payslips of every person and pay period."""
    return payslip_documents(Tables(spark, base_dir), lang)
