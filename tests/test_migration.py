"""The masked copy hides values but keeps what joins and repeats depend on; loadable records stay loadable."""

from __future__ import annotations

from payweave.plans.migration import MASKED_COLUMNS, hr_migration_load_set_job, masked, masked_test_copy_job
from payweave.sources.tables import SCHEMAS, Tables, table_path

from .frames import rows_multiset


def pairs(spark, secret, names):
    # made-up names
    df = spark.createDataFrame([(n, n) for n in names], "first string, name string")
    return dict(map(tuple, masked(df, ("name",), secret).collect()))


def test_replacements(spark):
    names = ["Ada", "ada", " Ada", "", "  ", None, "xx", "Zoë"]
    new = pairs(spark, "one", names)
    assert [new[n] for n in ("", "  ", None)] == ["", "  ", None]
    changed = [new[n] for n in names if n and n.strip()]
    assert len(set(changed)) == len(changed) and not set(changed) & set(names)
    assert pairs(spark, "one", names[::-1]) == new
    assert not set(pairs(spark, "two", names).values()) & set(changed)
    # A copy of a copy: earlier replacements are originals now.
    again = pairs(spark, "one", names + changed)
    assert not {again[c] for c in changed} & set(names + changed)


def test_masked_copy_keeps_everything_else(spark, sf0001, tmp_path):
    masked_test_copy_job(spark, sf0001, "secret", str(tmp_path))
    before, after = Tables(spark, sf0001), Tables(spark, str(tmp_path))
    for table, columns in MASKED_COLUMNS.items():
        kept = [c for c in SCHEMAS[table].fieldNames() if c not in columns and c != "date_of_birth"]
        assert rows_multiset(after[table].select(kept).collect()) == rows_multiset(before[table].select(kept).collect())
    births = after.persons.where("date_of_birth is not null").selectExpr("month(date_of_birth)", "day(date_of_birth)")
    assert {tuple(r) for r in births.collect()} == {(1, 1)}


def test_loadable_records_are_loadable_again(spark, sf001, tmp_path):
    first = hr_migration_load_set_job(spark, sf001, str(tmp_path / "first"))
    loadable = first.where("status = 'LOAD'").groupBy("table_name").count().collect()
    again = hr_migration_load_set_job(spark, str(tmp_path / "first" / "load"), str(tmp_path / "again"))
    assert first.where("status = 'REJECT'").count() > 0 == again.where("status = 'REJECT'").count()
    assert rows_multiset(again.groupBy("table_name").count().collect()) == rows_multiset(loadable)
    rejected = spark.read.parquet(table_path(str(tmp_path / "first" / "rejected"), "persons"))
    assert {r[0] for r in rejected.select("reason").distinct().collect()} == {"OVERLAP"}
