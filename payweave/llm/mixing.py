"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payweave.llm.common import hash_fraction, table

# Share of the training mix by source; the other sources divide the rest in proportion to their size.
WEIGHTS = {"src0": 0.15, "src1": 0.10, "src2": 0.08}


def poisson_steps(rate: float) -> list[float]:
    """Distribution function of a Poisson variable with mean ``rate`` at 0, 1, 2, ... until it reaches 1."""
    steps, total = [], 0.0
    while total < 1 - 1e-12 and len(steps) < rate + 12 * math.sqrt(rate) + 30:
        k = len(steps)
        total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate > 0 else 1.0
        steps.append(total)
    return steps


def repetition_rates(docs: DataFrame, weights: dict[str, float], epochs: float = 1.0) -> dict[str | None, float]:
    """How often to repeat each source's text on average; None stands for all sources without a weight.

    The driver receives one size for each weight and one for the rest, however many sources there are.
    """
    named = F.when(F.col("source").isin(list(weights)), F.col("source"))
    sizes = {r[0]: r[1] for r in docs.groupBy(named).agg(F.sum(F.octet_length("text"))).collect()}
    total = sum(n or 0 for n in sizes.values())
    shares = weights | {None: max(0.0, 1 - sum(weights.values()))}
    present = sum(share for s, share in shares.items() if sizes.get(s)) or 1.0
    return {s: epochs * share / present * total / sizes[s] if sizes.get(s) else 0.0 for s, share in shares.items()}


def mix_sources(docs: DataFrame, weights: dict[str, float], epochs: float = 1.0, seed: int = 17) -> DataFrame:
    """``docs`` with each source repeated to make up its share of the text, in random order.

    ``weights`` gives shares of the bytes returned, which come to about ``epochs`` times the input's. A
    document is repeated as often as a Poisson variable says whose mean is its source's repetition rate.
    The variable is drawn by inverting the distribution at a hash of the document, so every run and
    every repeated task returns the same copies. They are dealt out and ordered by a second hash.

    A null source belongs to the sources without a weight. Null and empty texts are drawn like others.
    Exact repeats of a row are drawn alike. A source without any text is left out, and the others
    share its weight. An empty table gives an empty result. All columns are kept; ``copy`` counts a document's copies from 0 and replaces an
    input column of that name.
    """
    chances = {s: F.array(*map(F.lit, poisson_steps(rate)))
               for s, rate in repetition_rates(docs, weights, epochs).items()}
    reached = chances.pop(None)
    for source, steps in chances.items():
        reached = F.when(F.col("source") == source, steps).otherwise(reached)
    draw = hash_fraction(F.lit(seed), F.col("doc_id"), F.col("text"))
    names = [c for c in docs.columns if c != "copy"]
    drawn = docs.select(F.struct(*names).alias("row"), reached.alias("reached"), draw.alias("draw"))
    times = F.size(F.filter("reached", lambda p: p <= F.col("draw")))
    copies = (drawn.select("row", times.alias("times")).where("times > 0")
              .select("row", F.explode(F.expr("sequence(0, times - 1)")).alias("copy")))
    place = F.xxhash64(F.lit(seed + 1), "row.doc_id", "row.text", "copy")
    return (copies.withColumn("place", place).repartition("place").sortWithinPartitions("place")
            .select("row.*", "copy"))


def mixed_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix: every copy of every document, shuffled."""
    return mix_sources(table(spark, folder, "documents"), WEIGHTS)
