"""What the text operators share: reading tables, stored intermediate results, row identity and linked groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payweave.session import fresh_output_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written to a fresh folder in the shared checkpoint storage and read back.

    Cuts the lineage, so that what follows neither recomputes ``df`` nor loses it with an executor.
    """
    path = fresh_output_dir(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """Tells apart rows that share a ``doc_id``; exact repeats of a row have equal keys."""
    return F.xxhash64("doc_id", "text")


def hash_fraction(*parts: Column) -> Column:
    """A reproducible number in [0, 1) drawn from the hash of ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``kept`` (doc_id, row_key) names, each once, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(0)).alias("id"), row_key().alias("key"))
    wanted = kept.select(F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("row_key").alias("key"))
    return rows.join(wanted, ["id", "key"], "left_semi").dropDuplicates(["id", "key"]).select("row.*")


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: (node, root), roots excluded.

    ``edges`` holds pairs of longs (a, b). Alternates two contractions: every node hands its larger
    neighbours, then its smaller ones, to the smallest id it knows, until only stars are left. That
    takes a number of rounds logarithmic in the longest chain. Minima are combined before each
    shuffle, and adaptive execution splits the joins' hot keys.
    """
    def oriented(pairs: DataFrame) -> DataFrame:
        return (pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def summary(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    pairs, before = stored(oriented(edges), "links"), None
    while (now := summary(pairs)) != before:
        before = now
        both = pairs.union(pairs.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = oriented(both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select("b", "m").union(smallest.select("a", "m")).toDF("a", "b")
        pairs = stored(oriented(small), "links")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept out of training: the checksum of its id falls in ``fold``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` documents, drawn by hash, with their ``label``: (doc_id, text, label), stored.

    ``labels`` holds (doc_id, label); rows without a label are ignored. The drawn labels are few enough
    to send to every task, so the documents are not shuffled.
    """
    drawn = (labels.where("label is not null").dropDuplicates(["doc_id"])
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return stored(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), "sample")
