"""Monthly benefit cost feed and benefit reports.

Actual costs come from this month's ``Pay Value`` results of benefit
elements, resolved to the assignment they apply to on the submission date;
zero rows fill in every (current primary assignment, benefit item) pair that
had no result in the item's group this month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payweave.functions.dates import in_month_of, month_bounds, valid_on
from payweave.functions.exact import ratio_round
from payweave.functions.numbers import minimal_text, parse_amount
from payweave.operators.joins import few_rows, results_to_assignments
from payweave.operators.temporal import as_of as valid_as_of
from payweave.operators.temporal import overlapping_pairs
from payweave.plans import params
from payweave.plans.census import distinct_assignments, distinct_persons
from payweave.session import AUTO, resolve_output
from payweave.sources.sinks import deliver_feed
from payweave.sources.tables import Tables

COST_KEYS = ("EmployeeNumber", "CategoryKey", "ItemExternalID", "ItemName", "Type")
MONEY = T.DecimalType(18, 2)
FORECAST = T.DecimalType(38, 2)


def person_numbers(persons: DataFrame) -> DataFrame:
    """Distinct (person_id, person_number) pairs, so person versions never multiply amounts."""
    return persons.select("person_id", "person_number").distinct()


def item_lookups(lookups: DataFrame, item_type: str, lang: str) -> DataFrame:
    """Benefit item rows: code, item name (meaning) and category (description) in one language."""
    return lookups.where(
        (F.col("lookup_type") == item_type) & (F.col("language") == lang) & (F.col("source_lang") == lang)
    ).select(F.col("lookup_code").alias("ItemExternalID"), F.col("meaning").alias("ItemName"),
             F.col("description").alias("CategoryKey")).distinct()


def element_groups(pay_elements: DataFrame, prefix: str) -> DataFrame:
    """One row per (element version, benefit group) with the group's item code (name minus ``prefix``)."""
    g = pay_elements.select("element_type_id", "language", "effective_start_date", "effective_end_date",
                            F.explode("object_groups").alias("g"))
    return g.select("element_type_id", "language", "effective_start_date", "effective_end_date",
                    F.col("g.object_group_id").alias("object_group_id"),
                    F.col("g.description").alias("Type"),
                    F.replace(F.col("g.base_name"), F.lit(prefix), F.lit("")).alias("item_code"))


def _submitted(first: dt.date, last: dt.date) -> Column:
    """Monthly payroll submitted from ``first`` to ``last``."""
    return ((F.col("period_category") == "E") & (F.col("process_sub_date") >= F.lit(first))
            & (F.col("process_sub_date") <= F.lit(last)))


def benefit_actual_costs_by_month(t: Tables, month_from: dt.date, month_to: dt.date, lang: str,
                                  item_type: str, prefix: str, legacy_fanout: bool = False) -> DataFrame:
    """Actual benefit cost per month of submission, employee and item.

    All months of the range are computed in one pass; ``month`` is the first
    day of the submission month, which is the monthly feed's ``as_of`` month.

    By default an enrolment is an existence test (several concurrent entries
    count once) and each person contributes one employee number.
    ``legacy_fanout=True`` reproduces the unguarded report instead: every
    concurrent entry and every person version multiplies the cost.
    """
    first, _ = month_bounds(month_from)
    _, last = month_bounds(month_to)
    res = t.results(_submitted(first, last) & (F.col("input_name") == "Pay Value"), "result_value", "element_type_id",
                    "payroll_relationship_id", "person_id", "assignment_id", "process_sub_date", "period_start_date")
    matched = results_to_assignments(res, distinct_assignments(t.assignments),
                                     asg_cols=("assignment_id", "period_of_service_id"))
    groups = element_groups(t.pay_elements.where(F.col("language") == lang)
                            .dropDuplicates(["element_type_id", "language", "effective_start_date"]), prefix)
    groups = groups.select(F.col("element_type_id").alias("_el"), F.col("effective_start_date").alias("_gs"),
                           F.col("effective_end_date").alias("_ge"), "Type", "item_code")
    entries = t.element_entries.select(F.col("person_id").alias("_ep"), F.col("element_type_id").alias("_ee"),
                                       F.col("effective_start_date").alias("_es"),
                                       F.col("effective_end_date").alias("_ex"))
    sp = t.service_periods.select(F.col("period_of_service_id").alias("_pos"),
                                  F.col("actual_termination_date").alias("_term")).dropDuplicates(["_pos"])
    enrolled = matched.join(
        entries,
        (F.col("person_id") == F.col("_ep")) & (F.col("element_type_id") == F.col("_ee"))
        & (F.col("process_sub_date") >= F.col("_es")) & (F.col("process_sub_date") <= F.col("_ex")),
        "inner" if legacy_fanout else "left_semi")
    term = F.col("_term")
    kept = enrolled.join(sp, F.col("asg_period_of_service_id") == F.col("_pos")).where(
        term.isNull() | (F.trunc(term, "MM") == F.trunc(F.col("period_start_date"), "MM")))
    with_groups = kept.join(
        groups,
        (F.col("element_type_id") == F.col("_el"))
        & (F.col("process_sub_date") >= F.col("_gs")) & (F.col("process_sub_date") <= F.col("_ge")))
    items = item_lookups(t.lookups, item_type, lang)
    numbers = (distinct_persons(t.persons).select("person_id", "person_number") if legacy_fanout
               else person_numbers(t.persons))
    costed = with_groups.join(items, F.col("item_code") == F.col("ItemExternalID")).join(
        numbers.withColumnRenamed("person_id", "_pn"), F.col("person_id") == F.col("_pn"))
    return costed.groupBy(
        F.trunc("process_sub_date", "MM").alias("month"),
        F.col("person_number").alias("EmployeeNumber"), "CategoryKey", "ItemExternalID", "ItemName", "Type",
    ).agg(F.round(F.sum(parse_amount("result_value")), 2).cast(MONEY).alias("EmployeeCost"))


def benefit_actual_costs(t: Tables, as_of: dt.date, lang: str, item_type: str, prefix: str,
                         legacy_fanout: bool = False) -> DataFrame:
    return benefit_actual_costs_by_month(t, as_of, as_of, lang, item_type, prefix, legacy_fanout).drop("month")


def benefit_actual_costs_job(spark: SparkSession, base_dir: str, as_of: dt.date = params.AS_OF,
                             lang: str = params.LANG, item_type: str = params.BENEFIT_ITEM_TYPE,
                             prefix: str = params.BENEFIT_GROUP_PREFIX, legacy_fanout: bool = False) -> DataFrame:
    """This month's actual benefit cost per employee and item."""
    return benefit_actual_costs(Tables(spark, base_dir), as_of, lang, item_type, prefix, legacy_fanout)


def benefit_catalogue(t: Tables, lang: str, item_type: str, prefix: str) -> DataFrame:
    """Benefit items with their groups: (object_group_id, CategoryKey, ItemExternalID, ItemName, Type)."""
    groups = element_groups(t.pay_elements, prefix).select("object_group_id", "Type", "item_code").distinct()
    items = item_lookups(t.lookups, item_type, lang)
    return groups.join(items, F.col("item_code") == F.col("ItemExternalID")).select(
        "object_group_id", "CategoryKey", "ItemExternalID", "ItemName", "Type").distinct()


def benefit_zero_fill(t: Tables, as_of: dt.date, lang: str, item_type: str, prefix: str) -> DataFrame:
    """Zero rows for (current primary assignment, item) pairs without a result in the item's group.

    The groups charged this month are gathered into one set per assignment,
    which the population meets in a single join of one row each. Only then is an
    assignment expanded onto the items that are left. The catalogue (benefit
    items times their groups) is small; it is collected once and expanded as a
    literal array, which needs no join key.
    """
    catalogue = [r.asDict() for r in few_rows(benefit_catalogue(t, lang, item_type, prefix))]
    cat_type = T.ArrayType(T.StructType([
        T.StructField("object_group_id", T.LongType()), T.StructField("CategoryKey", T.StringType()),
        T.StructField("ItemExternalID", T.StringType()), T.StructField("ItemName", T.StringType()),
        T.StructField("Type", T.StringType())]))
    cat_col = F.array(*[F.struct(
        F.lit(c["object_group_id"]).cast("bigint").alias("object_group_id"),
        F.lit(c["CategoryKey"]).cast("string").alias("CategoryKey"),
        F.lit(c["ItemExternalID"]).cast("string").alias("ItemExternalID"),
        F.lit(c["ItemName"]).cast("string").alias("ItemName"),
        F.lit(c["Type"]).cast("string").alias("Type")) for c in catalogue]).cast(cat_type)

    pop = distinct_assignments(t.assignments.where(
        valid_on(as_of) & (F.col("primary_flag") == "Y") & (F.col("effective_latest_change") == "Y")
    )).select("assignment_id", "person_id")

    first, last = month_bounds(as_of)
    # Only whether an element had a result counts here, so the results' own keys are not needed.
    res = t.pay_results.where(_submitted(first, last)).select(
        "element_type_id", "payroll_relationship_id", "assignment_id", "process_sub_date").distinct()
    matched = results_to_assignments(res, distinct_assignments(t.assignments), asg_cols=("assignment_id",))
    groups = element_groups(t.pay_elements, prefix).select(
        F.col("element_type_id").alias("_el"), F.col("effective_start_date").alias("_gs"),
        F.col("effective_end_date").alias("_ge"), F.col("object_group_id").alias("_g"))
    charged = matched.join(
        groups,
        (F.col("element_type_id") == F.col("_el"))
        & (F.col("process_sub_date") >= F.col("_gs")) & (F.col("process_sub_date") <= F.col("_ge")),
    ).groupBy(F.col("asg_assignment_id").alias("_a")).agg(F.collect_set("_g").alias("_charged"))

    def uncharged(item: Column) -> Column:
        return ~F.coalesce(F.array_contains("_charged", item["object_group_id"]), F.lit(False))

    zero = pop.join(charged, F.col("assignment_id") == F.col("_a"), "left").select(
        "assignment_id", "person_id", F.inline(F.filter(cat_col, uncharged)))
    numbered = zero.join(person_numbers(t.persons).withColumnRenamed("person_id", "_pn"),
                         F.col("person_id") == F.col("_pn"))
    return numbered.select(F.col("person_number").alias("EmployeeNumber"), "CategoryKey", "ItemExternalID",
                           "ItemName", "Type", F.lit(0).cast(MONEY).alias("EmployeeCost")).distinct()


def benefit_zero_fill_job(spark: SparkSession, base_dir: str, as_of: dt.date = params.AS_OF,
                          lang: str = params.LANG, item_type: str = params.BENEFIT_ITEM_TYPE,
                          prefix: str = params.BENEFIT_GROUP_PREFIX) -> DataFrame:
    """Zero cost rows for current assignments and items without a payroll result this month."""
    return benefit_zero_fill(Tables(spark, base_dir), as_of, lang, item_type, prefix)


def benefit_costs_monthly(t: Tables, as_of: dt.date, lang: str, item_type: str, prefix: str,
                          legacy_fanout: bool = False) -> DataFrame:
    """The monthly feed: actual and zero rows summed per key, minimal text cost, sorted by employee."""
    both = benefit_actual_costs(t, as_of, lang, item_type, prefix, legacy_fanout).unionByName(
        benefit_zero_fill(t, as_of, lang, item_type, prefix))
    summed = both.groupBy(*COST_KEYS).agg(F.round(F.sum("EmployeeCost"), 2).alias("_cost"))
    return summed.select(*COST_KEYS, minimal_text("_cost").alias("EmployeeCost")).orderBy(
        F.asc_nulls_last("EmployeeNumber"))


def benefit_costs_monthly_job(spark: SparkSession, base_dir: str, as_of: dt.date = params.AS_OF,
                              lang: str = params.LANG, item_type: str = params.BENEFIT_ITEM_TYPE,
                              prefix: str = params.BENEFIT_GROUP_PREFIX,
                              output_path: str | None = AUTO, legacy_fanout: bool = False) -> DataFrame:
    """Monthly benefit cost feed, also written as sorted delimited part files with headers.

    ``output_path`` defaults to a fresh folder under the shared checkpoint
    folder; pass ``None`` to only return the rows.
    """
    out = benefit_costs_monthly(Tables(spark, base_dir), as_of, lang, item_type, prefix, legacy_fanout)
    target = resolve_output(spark, output_path, "benefit-costs")
    if target is not None:
        return deliver_feed(out, target, sort_by=[F.asc_nulls_last("EmployeeNumber")])
    return out


def benefit_cost_trend_job(spark: SparkSession, base_dir: str, month_from: dt.date = params.MONTH_FROM,
                           month_to: dt.date = params.MONTH_TO, lang: str = params.LANG,
                           item_type: str = params.BENEFIT_ITEM_TYPE,
                           prefix: str = params.BENEFIT_GROUP_PREFIX) -> DataFrame:
    """Benefit cost per item and month as the monthly feed would have reported it."""
    costs = benefit_actual_costs_by_month(Tables(spark, base_dir), month_from, month_to, lang, item_type, prefix)
    return costs.groupBy("month", "ItemExternalID").agg(
        F.countDistinct("EmployeeNumber").alias("employees"),
        F.sum("EmployeeCost").cast(MONEY).alias("total_cost"))


def benefit_elements(pay_elements: DataFrame) -> DataFrame:
    return pay_elements.where(F.size("object_groups") > 0).select("element_type_id").distinct()


def benefit_enrolment_reconciliation_job(spark: SparkSession, base_dir: str,
                                         as_of: dt.date = params.AS_OF) -> DataFrame:
    """Enrolments not charged this month, and charges without an enrolment."""
    t = Tables(spark, base_dir)
    first, last = month_bounds(as_of)
    benefit = benefit_elements(t.pay_elements)
    enrolled = valid_as_of(t.element_entries, last).select("person_id", "element_type_id").distinct()
    charged = t.pay_results.where(
        (F.col("input_name") == "Pay Value") & (F.col("period_category") == "E") & in_month_of("process_sub_date", as_of)
    ).select("person_id", "element_type_id").distinct()
    enrolled = enrolled.join(benefit, "element_type_id", "left_semi")
    charged = charged.join(benefit, "element_type_id", "left_semi")
    a = enrolled.join(charged, ["person_id", "element_type_id"], "left_anti").withColumn(
        "status", F.lit("ENROLLED_NOT_CHARGED"))
    b = charged.join(enrolled, ["person_id", "element_type_id"], "left_anti").withColumn(
        "status", F.lit("CHARGED_NOT_ENROLLED"))
    return a.unionByName(b)


def item_codes(t: Tables, lang: str, item_type: str) -> DataFrame:
    """Every benefit item's code, once."""
    return t.lookups.where((F.col("lookup_type") == item_type) & (F.col("language") == lang)).select(
        F.col("lookup_code").alias("ItemExternalID")).distinct()


def active_people(t: Tables, as_of: dt.date) -> DataFrame:
    """Ids of people with an active primary assignment on ``as_of``."""
    return t.assignments.where(
        valid_on(as_of) & (F.col("primary_flag") == "Y") & (F.col("effective_latest_change") == "Y")
        & (F.col("assignment_status_type") == "ACTIVE")).select("person_id").distinct()


def enrolled_people(t: Tables, as_of: dt.date, prefix: str) -> DataFrame:
    """Active people enrolled in an element of each item's group on ``as_of``: (ItemExternalID, person_id), once."""
    item_elements = element_groups(t.pay_elements, prefix).select(
        F.col("item_code").alias("ItemExternalID"), "element_type_id").distinct()
    entries = valid_as_of(t.element_entries, as_of).select("person_id", "element_type_id")
    return (entries.join(active_people(t, as_of), "person_id", "left_semi").join(item_elements, "element_type_id")
            .select("ItemExternalID", "person_id").distinct())


def benefit_takeup_by_item_job(spark: SparkSession, base_dir: str, as_of: dt.date = params.AS_OF,
                               lang: str = params.LANG, item_type: str = params.BENEFIT_ITEM_TYPE,
                               prefix: str = params.BENEFIT_GROUP_PREFIX) -> DataFrame:
    """Share of current employees enrolled in each benefit item."""
    t = Tables(spark, base_dir)
    enrolled = enrolled_people(t, as_of, prefix).groupBy("ItemExternalID").agg(F.count("*").alias("enrolled"))
    out = item_codes(t, lang, item_type).join(enrolled, "ItemExternalID", "left").withColumn(
        "headcount", active_people(t, as_of).agg(F.count("*")).scalar())
    n = F.col("headcount")
    enrolled_n = F.coalesce("enrolled", F.lit(0)).cast("bigint")
    return out.select(
        "ItemExternalID", enrolled_n.alias("enrolled"), "headcount",
        F.when(n > 0, enrolled_n / n).cast("double").alias("takeup_rate"))


def benefit_cost_forecast_job(spark: SparkSession, base_dir: str, as_of: dt.date = params.AS_OF,
                              lang: str = params.LANG, item_type: str = params.BENEFIT_ITEM_TYPE,
                              prefix: str = params.BENEFIT_GROUP_PREFIX) -> DataFrame:
    """Next month's expected cost per benefit item.

    People enrolled both on ``as_of`` and on the first of next month are
    expected to cost what they cost this month; those without a cost this month
    get the item's mean cost per employee number.
    """
    t = Tables(spark, base_dir)
    month = month_bounds(as_of)[1] + dt.timedelta(days=1)
    enrolled = enrolled_people(t, as_of, prefix).join(
        enrolled_people(t, month, prefix), ["ItemExternalID", "person_id"], "left_semi")
    costs = benefit_actual_costs(t, as_of, lang, item_type, prefix).groupBy("ItemExternalID", "EmployeeNumber").agg(
        F.sum("EmployeeCost").alias("cost")).where(F.col("cost").isNotNull())
    by_person = costs.join(person_numbers(t.persons), F.col("EmployeeNumber") == F.col("person_number")).groupBy(
        "ItemExternalID", "person_id").agg(F.sum("cost").alias("cost"))
    priced = enrolled.join(by_person, ["ItemExternalID", "person_id"], "left").groupBy("ItemExternalID").agg(
        F.count("*").alias("enrolled"), F.count(F.when(F.col("cost").isNull(), 1)).alias("unpriced"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast(FORECAST).alias("known"))
    usual = costs.groupBy("ItemExternalID").agg(F.count("*").alias("n"), F.sum("cost").cast(FORECAST).alias("total"))
    out = item_codes(t, lang, item_type).join(priced, "ItemExternalID", "left").join(usual, "ItemExternalID", "left")
    # known + unpriced * total / n as one fraction, so that it is rounded once.
    expected = ratio_round((F.col("known") * F.col("n") + F.col("unpriced") * F.col("total")).cast(FORECAST), 2,
                           F.col("n"), 0, 2, FORECAST)
    forecast = F.when(F.coalesce("unpriced", F.lit(0)) == 0, F.coalesce("known", F.lit(0))).otherwise(expected)
    return out.select(F.lit(month).alias("month"), "ItemExternalID",
                      F.coalesce("enrolled", F.lit(0)).cast("bigint").alias("enrolled"),
                      F.coalesce("unpriced", F.lit(0)).cast("bigint").alias("unpriced"),
                      forecast.cast(FORECAST).alias("forecast_cost"))


def concurrent_entries_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overlapping element entries of the same person and element (they double unguarded costs).

    Entry versions are paired with the calendar-year bucketed interval join of
    ``overlapping_pairs``, then ordered by entry id.
    """
    t = Tables(spark, base_dir)
    e = t.element_entries.dropDuplicates(["element_entry_id", "effective_start_date"]).select(
        "element_entry_id", "person_id", "element_type_id", "effective_start_date", "effective_end_date")
    j = overlapping_pairs(e, ["person_id", "element_type_id"], "effective_start_date", "effective_end_date")
    j = j.where(F.col("a_row.element_entry_id") != F.col("b_row.element_entry_id"))
    ida, idb = F.col("a_row.element_entry_id"), F.col("b_row.element_entry_id")
    start = F.greatest("a_s", "b_s")
    end = F.least("a_e", "b_e")
    return j.select(F.col("a_person_id").alias("person_id"), F.col("a_element_type_id").alias("element_type_id"),
                    F.least(ida, idb).alias("entry_id_1"), F.greatest(ida, idb).alias("entry_id_2"),
                    start.alias("overlap_start"), end.alias("overlap_end"),
                    (F.datediff(end, start) + 1).cast("int").alias("overlap_days"))
