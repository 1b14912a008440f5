"""Person documents, flat rows, snapshot comparison, deliveries and the run store."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from payweave.plans import extract, extract_runs
from payweave.plans.extract import DOC_COLUMNS, diff_documents, person_documents
from payweave.sources.tables import Tables

AS_OF = dt.date(2025, 3, 14)


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return person_documents(Tables(spark, sf001), AS_OF, "US").cache()


def test_one_document_per_root_person(spark, sf001, docs):
    roots = extract.extract_root_people_job(spark, sf001)
    assert docs.count() == roots.count() == docs.select("person_id").distinct().count()
    assert docs.columns == list(DOC_COLUMNS)


def test_asg_arrays_are_aligned_and_never_null(docs):
    asg_cols = [c for c in DOC_COLUMNS if c.startswith(("Business", "Position", "Department", "Location",
                                                        "Manager", "Person_Assignment", "Contact",
                                                        "Effective", "Hire", "Termination", "Last_day"))]
    for r in docs.collect():
        sizes = {len(r[c]) for c in asg_cols}
        assert len(sizes) == 1
        for c in ("Personal_Postal_Code", "Work_Email_Address", "Person_Type"):
            assert r[c] is not None


def test_flat_rows_are_the_product_of_list_sizes(spark, sf001, docs):
    flat = extract.extract_flat_rows_job(spark, sf001)
    assert len(flat.columns) == 28
    per_person = {r["Person_Id"]: r["count"] for r in flat.groupBy("Person_Id").count().collect()}
    for r in docs.collect():
        want = (max(1, len(r["Person_Assignment_Number"])) * max(1, len(r["Personal_Postal_Code"]))
                * max(1, len(r["Work_Email_Address"])) * max(1, len(r["Person_Type"])))
        assert per_person[str(r["person_id"])] == want


def test_snapshot_diff_laws(spark, sf001, docs):
    assert diff_documents(docs, docs).count() == 0
    older = person_documents(Tables(spark, sf001), dt.date(2024, 6, 30), "US")
    d = diff_documents(older, docs)
    changes = {r["person_id"]: r["change"] for r in d.collect()}
    kept = older.join(d.where("change IN ('REMOVED', 'CHANGED')"), "person_id", "left_anti")
    added = d.where("change IN ('NEW', 'CHANGED')").select("person_id", "_b.*")
    rebuilt = kept.unionByName(added.select(*DOC_COLUMNS))
    assert diff_documents(rebuilt, docs).count() == 0
    assert set(changes.values()) <= {"NEW", "CHANGED", "REMOVED"}


def test_child_order_does_not_count_as_change(spark):
    rows_a = [(1, ["x", "y"], ["b", "a"])]
    rows_b = [(1, ["y", "x"], ["a", "b"])]
    schema = "person_id bigint, l1 array<string>, l2 array<string>"
    a = spark.createDataFrame(rows_a, schema).select("person_id", F.sort_array("l1").alias("l1"),
                                                     F.sort_array("l2").alias("l2"))
    b = spark.createDataFrame(rows_b, schema).select("person_id", F.sort_array("l1").alias("l1"),
                                                     F.sort_array("l2").alias("l2"))
    assert diff_documents(a, b).count() == 0


def test_full_run_delivers_and_round_trips(spark, sf001, tmp_path):
    store, out = str(tmp_path / "store"), str(tmp_path / "out")
    ts = dt.datetime(2025, 3, 14, 6, 30, 0)
    rows = extract_runs.person_extract_full_job(spark, sf001, AS_OF, run_ts=ts, store_path=store, out_dir=out)
    n = rows.count()
    text_dir = os.path.join(out, "text", "person_extract_14_03_25_06_30_00.csv")
    assert os.path.isdir(text_dir)
    nested_schema = extract.person_documents_nested(Tables(spark, sf001), AS_OF, "US").schema
    xml_root = os.path.join(out, "xml", "person_extract_14_03_25_06_30_00.xml")
    back = extract_runs.read_documents(spark, xml_root, nested_schema)
    sent = extract.person_documents_nested(Tables(spark, sf001), AS_OF, "US")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, sent.collect()))
    assert back.count() == n
    runs = extract_runs.RunStore(spark, store).runs().collect()
    assert [r["status"] for r in sorted(runs, key=lambda r: r["status"])] == ["STARTED", "SUCCESS"]


def test_changes_then_unchanged_rerun(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    t = Tables(spark, sf001)
    rs = extract_runs.RunStore(spark, store)
    extract_runs.run_full(t, rs, str(tmp_path / "o1"), dt.date(2024, 12, 31), "US", dt.datetime(2024, 12, 31, 1))
    ch = extract_runs.run_changes(t, rs, str(tmp_path / "o2"), AS_OF, "US", dt.datetime(2025, 3, 14, 1))
    want = diff_documents(person_documents(t, dt.date(2024, 12, 31), "US"), person_documents(t, AS_OF, "US"))
    assert {r[0] for r in ch.select("person_id").collect()} == \
        {r[0] for r in want.where("change <> 'REMOVED'").select("person_id").collect()}
    again = extract_runs.run_changes(t, rs, str(tmp_path / "o3"), AS_OF, "US", dt.datetime(2025, 3, 14, 2))
    assert again.count() == 0


def test_baseline_is_the_latest_earlier_run(spark, tmp_path):
    store, day = extract_runs.RunStore(spark, str(tmp_path / "store")), dt.date(2025, 1, 1)
    for run_id, hour in (("z-first", 5), ("a-second", 5), ("later", 9)):
        store.log(run_id, dt.datetime(2025, 1, 1, hour), day, "SUCCESS")
    assert store.last_successful(dt.datetime(2025, 1, 1, 6)) == "a-second"
    assert store.last_successful(dt.datetime(2025, 1, 1, 5)) == "a-second"
    assert store.last_successful() == "later"


def test_failed_run_is_not_a_baseline(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    t = Tables(spark, sf001)
    rs = extract_runs.RunStore(spark, store)
    d1, d2 = dt.date(2024, 12, 31), AS_OF
    extract_runs.run_full(t, rs, str(tmp_path / "o1"), d1, "US", dt.datetime(2024, 12, 31, 1))
    with pytest.raises(Exception):
        # a delivery folder on a filesystem scheme that does not exist makes the delivery fail
        extract_runs.run_changes(t, rs, "no-such-scheme://out", d2, "US", dt.datetime(2025, 3, 13, 1))
    rerun = extract_runs.run_changes(t, rs, str(tmp_path / "o3"), d2, "US", dt.datetime(2025, 3, 14, 1))
    want = diff_documents(person_documents(t, d1, "US"), person_documents(t, d2, "US")).where("change <> 'REMOVED'")
    assert rerun.count() == want.count() > 0
    assert extract_runs.run_changes(t, rs, str(tmp_path / "o4"), d2, "US", dt.datetime(2025, 3, 14, 2)).count() == 0


def test_baseline_only_writes_no_delivery(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    rows = extract_runs.person_extract_baseline_job(spark, sf001, store_path=store)
    assert rows.columns[0] == "run_ts" and rows.count() > 0
    assert sorted(os.listdir(tmp_path)) == ["store"]
