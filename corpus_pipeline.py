"""From raw documents to packed training sequences: filter, de-duplicate, mix and pack.

Each stage takes (spark, docs, folder), where ``folder`` also holds the tables of labels, and returns
the documents it keeps with their columns unchanged; the last one returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payweave.llm import exact_dedup, mixing, packing, quality, simhash
from payweave.llm.common import stored, table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    return quality.keep_good_documents(docs, quality.training_labels(spark, folder))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def target_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents until each source has its share, in random order."""
    return mixing.mix_sources(docs, mixing.WEIGHTS).select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_texts),
    ("SimHash near-dedup", distinct_fingerprints),
    ("mixing sources to target weights", target_mix),
    ("best-fit packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each stored before the next one reads it."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
    return docs
