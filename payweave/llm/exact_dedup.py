"""Exact de-duplication of texts by merging runs of digests in a tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payweave.llm.common import keep_rows, row_key, stored, table

# ASCII white space, which does not count when texts are compared.
WHITESPACE = r"[\x20\x09-\x0D]+"
GROUP = ["digest", "size"]


def duplicate_groups(docs: DataFrame, fan_in: int = 16) -> DataFrame:
    """The group of equal texts each row of ``docs`` (doc_id, text) belongs to.

    Texts are equal when they agree after white space is deleted; a null text counts as empty. Every
    partition first reduces its rows to one sorted run with a row per digest. Then ``fan_in``
    neighbouring runs at a time merge into one, round after round, each keeping the best row and the
    count of every digest whose text size also agrees. The winners go back down by way of the runs, so
    that a text repeated across a third of the corpus is never gathered in one task: a task joins at
    most the copies that one input partition held.

    The best row has the most characters before deletion, then the smallest id (a null id comes last).
    Of exact repeats of a row one stays. An empty table gives an empty result; columns other than
    doc_id and text are ignored.

    Returns doc_id, row_key, keep_id, group_size, kept and text_sha256.
    """
    bare = F.regexp_replace(F.coalesce("text", F.lit("")), WHITESPACE, "")
    rows = stored(docs.select(
        "doc_id", row_key().alias("row_key"), F.unhex(F.sha2(bare, 256)).alias("digest"),
        F.octet_length(bare).alias("size"), F.coalesce(F.char_length("text"), F.lit(0)).alias("chars"),
        F.monotonically_increasing_id().alias("row"), F.spark_partition_id().alias("run")), "digests")
    best = F.struct((-F.col("chars")).alias("shorter"), F.isnull("doc_id").alias("no_id"), "doc_id", "row")
    runs = rows.groupBy(*GROUP, "run").agg(F.min(best).alias("best"), F.count("*").alias("n"))
    merged, width = runs, (rows.agg(F.max("run")).first()[0] or 0) + 1
    while True:
        merged = (merged.withColumn("run", F.expr(f"run div {fan_in}")).groupBy(*GROUP, "run")
                  .agg(F.min("best").alias("best"), F.sum("n").alias("n")))
        width = -(-width // fan_in)
        if width == 1:
            break
    winners = runs.select(*GROUP, "run").join(merged.drop("run"), GROUP)
    return rows.join(winners, [*GROUP, "run"]).select(
        "doc_id", "row_key", F.col("best.doc_id").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    return keep_rows(docs, duplicate_groups(docs).where("kept"))


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which document with an equal text stays."""
    return duplicate_groups(table(spark, folder, "documents")).drop("row_key")
