"""Shuffled training shards by a two-pass external shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payweave.llm.common import row_key, table
from payweave.session import fresh_output_dir

SHARDS = 16
ADDED = ["shard", "bucket", "position"]


def shard_of(shards: int, seed: int) -> Column:
    """The shard from 0 to ``shards`` - 1 whose hash with the document's id is highest.

    Only the id and the number of shards decide. With one more shard, a document either stays or moves
    into the new one.
    """
    offers = [F.struct(F.xxhash64(F.lit(seed), F.col("doc_id"), F.lit(i)).alias("offer"), F.lit(i).alias("shard"))
              for i in range(shards)]
    return F.greatest(*offers)["shard"] if shards > 1 else F.lit(0)


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, bucket_bytes: int = 32 << 20,
                 seed: int = 23) -> DataFrame:
    """Write ``docs`` to ``path`` as ``shards`` folders of shuffled rows, and return what was written.

    The first pass scatters rows by seeded hashes into buckets that fit in a task's memory: each shard
    gets as many as the corpus needs at ``bucket_bytes`` each. The second pass loads one bucket a task,
    shuffles it by Fisher-Yates from a seed of its own and writes it. A bucket's rows are put in order
    before the shuffle, so a repeated task writes the same file.

    Null and empty texts count one byte. Rows with equal ids share a shard, exact repeats also a bucket.
    An empty table writes no rows. All columns are kept, but columns named shard, bucket or position are
    replaced: ``position`` is the place in the bucket, and buckets follow each other within a shard.
    """
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0
    buckets = -(-size // (shards * bucket_bytes)) or 1
    kept = [c for c in docs.columns if c not in ADDED]
    rows = docs.select(F.struct(*kept).alias("row"), shard_of(shards, seed).alias("shard"), row_key().alias("key"))
    rows = rows.select("row", "shard", F.expr(f"cast(pmod(key, {buckets}) as int)").alias("bucket"), "key")

    def shuffled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        bucket = pa.Table.from_batches(held)
        held.clear()
        keys = bucket["key"].to_numpy()
        places = np.argsort(keys, kind="stable")
        np.random.default_rng([seed, bucket["shard"][0].as_py(), bucket["bucket"][0].as_py()]).shuffle(places)
        for at in range(0, len(places), 1000):
            part = bucket.take(pa.array(places[at:at + 1000])).drop_columns("key")
            part = part.append_column("position", pa.array(np.arange(at, at + part.num_rows)))
            yield from part.combine_chunks().to_batches()

    schema = rows.drop("key").schema.add("position", "long")
    (rows.repartitionById(shards * buckets, F.expr(f"shard * {buckets} + bucket")).mapInArrow(shuffled, schema)
     .select("row.*", *ADDED).sortWithinPartitions("shard", "position")
     .write.partitionBy("shard").parquet(path))
    return docs.sparkSession.read.schema(docs.select(*kept).schema.add("bucket", "integer").add("position", "long")
                                         .add("shard", "integer")).parquet(path)


def with_slots(written: DataFrame) -> DataFrame:
    """``written`` with ``slot``, a row's place in its shard, counted from 0 without gaps."""
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (written.groupBy("shard", "bucket").agg(F.count("*").alias("rows"))
              .select("shard", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    return (written.join(starts, ["shard", "bucket"]).withColumn("slot", F.col("start") + F.col("position"))
            .drop("start"))


def shards_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the documents as shuffled shards and list where each one went.

    ``output`` is the folder to write, by default a fresh one in the shared checkpoint storage.
    ``grown_shard`` is a document's shard if there were one more.
    """
    seed = 23
    written = write_shards(table(spark, folder, "documents"), output or fresh_output_dir(spark, "shards"), seed=seed)
    listed = written.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"), *ADDED)
    return with_slots(listed).select("doc_id", "size", "text_crc32", "law", "shard", "slot",
                                     shard_of(SHARDS + 1, seed).alias("grown_shard"))
