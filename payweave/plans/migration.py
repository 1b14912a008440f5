"""HR tables for other systems: a checked load set and a comparison for migrations, and a masked copy for testing."""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payweave.session import fresh_output_dir
from payweave.sources.tables import SCHEMAS, Tables, table_path

# Migrated tables in load order, with the parents each needs: (column, parent table).
LOAD_ORDER = {
    "persons": (),
    "service_periods": (("person_id", "persons"),),
    "addresses": (("person_id", "persons"),),
    "emails": (("person_id", "persons"),),
    "assignments": (("person_id", "persons"), ("period_of_service_id", "service_periods")),
    "salaries": (("assignment_id", "assignments"),),
    "element_entries": (("assignment_id", "assignments"),),
}
# Columns besides the entity's id within which versions must not overlap.
HISTORY_KEYS = {"persons": ("name_type",)}


def entity_id(table: str) -> str:
    return SCHEMAS[table].fieldNames()[0]


def overlapping_entities(rows: DataFrame, table: str) -> DataFrame:
    """Ids of entities with two versions that share a day.

    In order of their start, a version overlaps an earlier one exactly when it
    starts by the latest end so far. The window holds one entity's history.
    """
    history = Window.partitionBy(entity_id(table), *HISTORY_KEYS.get(table, ())).orderBy(
        "effective_start_date", "effective_end_date").rowsBetween(Window.unboundedPreceding, -1)
    real = rows.where(F.col("effective_start_date") <= F.col("effective_end_date"))
    return real.withColumn("_until", F.max("effective_end_date").over(history)).where(
        F.col("effective_start_date") <= F.col("_until")).select(F.col(entity_id(table)).alias("entity_id")).distinct()


def hr_migration_load_set_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split HR entities into records that another system can load and records it would reject.

    An entity is rejected as a whole when its versions overlap, else when a
    parent it needs is missing or rejected itself. Writes one table of loadable
    records per input and one of rejected records with their ``reason`` under
    ``out_dir`` (by default a fresh folder under the shared checkpoint folder),
    and returns each entity's status. Tables are judged parents first, and
    every table reads its parents' stored statuses.
    """
    t = Tables(spark, base_dir)
    target = (out_dir or fresh_output_dir(spark, "migration")).rstrip("/")
    found: dict[str, DataFrame] = {}
    for table, parents in LOAD_ORDER.items():
        rows = t[table].distinct()
        if table == "assignments":
            rows = rows.where(F.col("effective_latest_change") == "Y")
        judged = rows.withColumn("entity_id", F.col(entity_id(table)))
        orphan = F.lit(False)
        for column, parent in parents:
            ready = found[parent].where(F.col("status") == "LOAD").select(
                F.col("entity_id").alias(f"_{parent}"))
            judged = judged.join(ready, F.col(column) == F.col(f"_{parent}"), "left")
            orphan = orphan | F.col(f"_{parent}").isNull()
        status = judged.groupBy("entity_id").agg(F.count("*").alias("record_count"), F.bool_or(orphan).alias("_orphan"))
        reason = F.when(F.col("_orphan"), "PARENT")
        if "effective_end_date" in rows.columns:
            status = status.join(overlapping_entities(rows, table).withColumn("_overlap", F.lit(True)), "entity_id",
                                 "left")
            reason = F.when(F.col("_overlap"), "OVERLAP").otherwise(reason)
        path = f"{target}/status/{table}"
        status.withColumn("reason", reason).select(
            F.lit(table).alias("table_name"), "entity_id", "record_count",
            F.when(F.col("reason").isNull(), "LOAD").otherwise("REJECT").alias("status"), "reason",
        ).write.mode("overwrite").parquet(path)
        found[table] = spark.read.parquet(path)
        decided = rows.join(found[table].select(F.col("entity_id").alias(entity_id(table)), "status", "reason"),
                            entity_id(table))
        decided.where(F.col("status") == "LOAD").select(*rows.columns).write.mode("overwrite").parquet(
            table_path(f"{target}/load", table))
        decided.where(F.col("status") == "REJECT").select(*rows.columns, "reason").write.mode("overwrite").parquet(
            table_path(f"{target}/rejected", table))
    return reduce(DataFrame.unionByName, found.values())


def compare_records(old: DataFrame, new: DataFrame, table: str) -> DataFrame:
    """Entities of ``table`` whose records differ between two systems, and the columns that changed.

    An entity's record is its set of distinct rows, where null equals null. Rows
    and values are compared by grouping both systems' on them, so partial
    aggregates run before each shuffle and no entity's history is gathered.
    """
    columns = SCHEMAS[table].fieldNames()
    sides = old.select(*columns, F.lit(False).alias("new")).unionByName(new.select(*columns, F.lit(True).alias("new")))
    held = [F.bool_or(~F.col("new")).alias("in_old"), F.bool_or("new").alias("in_new")]
    rows = sides.groupBy(*columns).agg(*held).withColumn("entity_id", F.col(entity_id(table)))
    changed = F.col("in_old") != F.col("in_new")
    entities = rows.groupBy("entity_id").agg(F.bool_or("in_old").alias("had"), F.bool_or("in_new").alias("has"),
                                             F.bool_or(changed).alias("changed")).where("changed")
    values = rows.join(entities.where("had and has"), "entity_id", "left_semi").select("entity_id", "in_old", "in_new", F.explode(
        F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("v"))
    names = (values.groupBy("entity_id", "v").agg(F.bool_or("in_old").alias("in_old"), F.bool_or("in_new").alias("in_new"))
             .where(changed).groupBy("entity_id").agg(F.sort_array(F.collect_set("v.name")).alias("changed_columns")))
    status = F.when(~F.col("has"), "MISSING").when(~F.col("had"), "EXTRA").otherwise("DIFFERENT")
    return entities.join(names, "entity_id", "left").select(
        F.lit(table).alias("table_name"), "entity_id", status.alias("status"),
        F.coalesce("changed_columns", F.array().cast("array<string>")).alias("changed_columns"))


def compare_systems(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """Missing, extra and changed HR records of a new system after a migration, over all migrated tables."""
    return reduce(DataFrame.unionByName, (compare_records(old[table], new[table], table) for table in LOAD_ORDER))


# Text that identifies a person, per table.
MASKED_COLUMNS = {
    "persons": ("person_number", "first_name", "middle_name", "last_name", "preferred_first_name",
                "preferred_surname"),
    "addresses": ("address_line_1", "address_line_2", "postal_code"),
    "emails": ("email_address",),
    "assignments": ("assignment_number",),
}
# Replacements start with a run of this letter, which no hexadecimal digest holds.
MARK = "x"


def keyed_digest(text: Column, secret: str, column: str) -> Column:
    """A digest of ``text`` that only holders of the secret can compute: hashed with it twice, as in HMAC."""
    keys = [hashlib.sha256(f"{step}:{column}:{secret}".encode()).hexdigest() for step in ("inner", "outer")]
    return F.sha2(F.concat(F.lit(keys[1]), F.sha2(F.concat(F.lit(keys[0]), text), 256)), 256)


def masked(df: DataFrame, columns: tuple[str, ...], secret: str) -> DataFrame:
    """``df`` with equal texts of a column replaced by equal digests, and birth dates moved to 1 January.

    Null and blank texts stay. A replacement starts with one more mark than any
    original of its column does, so it never equals an original.
    """
    marks = [F.coalesce(F.max(F.length(F.regexp_extract(c, f"^{MARK}*", 0))), F.lit(0)).alias(c) for c in columns]
    longest = df.agg(*marks).first()
    new = {c: F.when(F.trim(c) != "", F.concat(F.lit(MARK * (longest[c] + 1)), keyed_digest(F.col(c), secret, c)))
           .otherwise(F.col(c)) for c in columns}
    if "date_of_birth" in df.columns:
        new["date_of_birth"] = F.trunc("date_of_birth", "year")
    return df.withColumns(new)


def masked_test_copy_job(spark: SparkSession, base_dir: str, secret: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Copy the people tables with personal values replaced, so that the feeds can run outside production.

    The same ``secret`` gives the same copy every time; without one, each run
    draws its own. Returns the masked persons.
    """
    secret = secret or secrets.token_hex(32)
    target = out_dir or fresh_output_dir(spark, "masked")
    t = Tables(spark, base_dir)
    for table, columns in MASKED_COLUMNS.items():
        masked(t[table], columns, secret).write.mode("overwrite").parquet(table_path(target, table))
    return Tables(spark, target).persons
