"""The guarded feeds against the unguarded fan-out the original reports had (legacy_fanout)."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from payweave.plans import benefits, journal
from payweave.sources.tables import Tables


def test_balance_lines_legacy_fanout_squares_repeated_meanings(spark, sf001):
    t = Tables(spark, sf001)
    guarded = journal.journal_balance_lines(t, ["3 2025 GB Monthly", "3 2025 IE Monthly"], journal.params.AS_OF)
    legacy = journal.journal_balance_lines(t, ["3 2025 GB Monthly", "3 2025 IE Monthly"], journal.params.AS_OF,
                                           legacy_fanout=True)
    mapping = journal.ledger_mapping_resolution(t.lookups).where("kind = 'BALANCE'")
    per_meaning = Counter(r["meaning"] for r in mapping.collect())
    g = Counter(r["Header_Memo"] for r in guarded.collect())
    lg = Counter(r["Header_Memo"] for r in legacy.collect())
    assert set(g) == set(lg)
    for meaning in g:
        # every guarded line meets each mapping row of its meaning again; covering versions can add more
        assert lg[meaning] >= g[meaning] * per_meaning[meaning]
    assert sum(lg.values()) > sum(g.values())


def test_benefit_costs_legacy_fanout_multiplies_by_person_versions(spark, sf001):
    t = Tables(spark, sf001)
    as_of = benefits.params.AS_OF
    args = (t, as_of, "US", benefits.params.BENEFIT_ITEM_TYPE, benefits.params.BENEFIT_GROUP_PREFIX)
    keys = ["EmployeeNumber", "CategoryKey", "ItemExternalID", "ItemName", "Type"]
    guarded = {tuple(r[k] for k in keys): r["EmployeeCost"] for r in benefits.benefit_actual_costs(*args).collect()}
    legacy = {tuple(r[k] for k in keys): r["EmployeeCost"]
              for r in benefits.benefit_actual_costs(*args, legacy_fanout=True).collect()}
    assert set(guarded) == set(legacy)
    versions = {r[0]: r[1] for r in t.persons.dropDuplicates(["person_id", "name_type", "effective_start_date"])
                .groupBy("person_number").agg(F.count("*")).collect()}
    multiplied = 0
    for k, cost in guarded.items():
        if not cost or abs(cost) < 1:
            continue
        # costs are rounded to cents after summing, so the factor is exact up to rounding
        factor = float(legacy[k]) / float(cost)
        assert factor >= versions[k[0]] - 0.01
        multiplied += factor > 1.01
    assert multiplied > 0
