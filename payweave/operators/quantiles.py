"""Exact order statistics per group without holding a whole group in one task.

For every group the k-th smallest value (k given per group, e.g. a nearest
rank) is found in three aggregate steps:

1. a mergeable quantile sketch (``percentile_approx``, rank error n/accuracy)
   brackets the target rank with two values ``lo`` and ``hi``;
2. the exact number of values below ``lo`` is counted with a map-side
   combined aggregate;
3. only the distinct values inside ``[lo, hi]`` (about 6n/accuracy of them)
   are counted and ordered, and the running count from step 2 picks the k-th.

Groups of at most ``accuracy`` values skip the bracket and order their
distinct values directly, which is bounded by the same size. A bracket that
misses its rank (it cannot with the sketch's guarantee) raises an error
rather than returning a wrong value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null-safe equality (a null key is a group of its own), keeping one copy of the keys."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def kth_values(df: DataFrame, keys: Sequence[str], value: str, targets: dict[str, tuple[float, Callable[[Column], Column]]],
               accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per group of ``keys``: ``n`` and, for each target name, the k-th smallest non-null ``value``.

    ``targets`` maps an output name to ``(fraction, rank_of_n)``: ``fraction``
    is where the rank lies as a share of ``n`` (within 1/n), ``rank_of_n``
    gives the 1-based rank from the group size column ``n``.
    """
    keys = list(keys)
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    margin = 3.0 / accuracy
    pcts = []
    for frac, _ in targets.values():
        pcts += [max(0.0, frac - margin), min(1.0, frac + margin)]
    stats = vals.groupBy(*keys).agg(F.count("*").alias("n"), F.percentile_approx("_v", pcts, accuracy).alias("_q"))
    small = F.col("n") <= accuracy
    per_target = []
    for i, (name, (_, rank_of_n)) in enumerate(targets.items()):
        per_target.append(stats.select(
            *keys, "n", F.lit(name).alias("_t"), rank_of_n(F.col("n")).cast("bigint").alias("_k"),
            F.when(~small, F.col("_q")[2 * i]).alias("_lo"), F.when(~small, F.col("_q")[2 * i + 1]).alias("_hi")))
    bounds = per_target[0]
    for b in per_target[1:]:
        bounds = bounds.unionByName(b)

    joined = _join_null_safe(vals, bounds, keys)
    below = joined.groupBy(*keys, "_t").agg(
        F.count(F.when(F.col("_lo").isNotNull() & (F.col("_v") < F.col("_lo")), 1)).alias("_below"))
    inside = joined.where(F.col("_lo").isNull() | ((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))))
    counts = inside.groupBy(*keys, "_t", "_k", "_v").agg(F.count("*").alias("_c"))
    w = Window.partitionBy(*keys, "_t").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = _join_null_safe(counts, below, keys + ["_t"]).withColumn("_cum", F.col("_below") + F.sum("_c").over(w))
    picked = ranked.groupBy(*keys, "_t").agg(
        F.min(F.when(F.col("_cum") >= F.col("_k"), F.col("_v"))).alias("_pick"),
        F.max("_below").alias("_below"), F.max("_k").alias("_k"))
    checked = picked.withColumn("_pick", F.when(
        F.col("_pick").isNull() | (F.col("_below") >= F.col("_k")),
        F.raise_error(F.lit("quantile bracket missed its rank")).cast(vals.schema["_v"].dataType),
    ).otherwise(F.col("_pick")))
    wide = checked.groupBy(*keys).pivot("_t", list(targets)).agg(F.first("_pick"))
    return _join_null_safe(stats.select(*keys, "n"), wide, keys, "left")


def nearest_rank(pct: int) -> tuple[float, Callable[[Column], Column]]:
    """Target for the nearest-rank X-th percentile: rank ceil(X * n / 100), in integer arithmetic."""
    return pct / 100.0, lambda n: ((n * pct + 99) / 100).cast("bigint")
