"""Operators over effective-dated histories.

Conventions: a version is valid on ``d`` when ``start <= d <= end`` (closed on
both ends). "Latest" picks are written as an aggregate of the ordering key
(partial, map-side combined) joined back on (key, max), never as a window over
the key: a window puts every row of a hot key into one task, while an aggregate
combines per map task first and the join back lets adaptive execution split a
skewed key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payweave.functions.dates import valid_on


def as_of(df: DataFrame, d: dt.date | str | Column, start: str = "effective_start_date",
          end: str = "effective_end_date") -> DataFrame:
    """Versions valid on ``d`` (closed interval)."""
    return df.where(valid_on(d, start, end))


def latest_version(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Rows that tie on ``keys + order`` must be copies (the tables promise this
    for their version keys). Implemented as ``max(struct(order, rest))`` so the
    pick is a single map-side-combined aggregate.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_v")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in list(order) + rest]).select(*df.columns)


def latest_with_ties(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Every row whose ``order`` equals the greatest ``order`` of its ``keys`` (ties kept).

    Rows with a null ``order`` never qualify.
    """
    top = df.groupBy(*keys).agg(F.max(order).alias("_top"))
    cond = [df[k] == top[k] for k in keys] + [df[order] == top["_top"]]
    return df.join(top, cond, "left_semi")


def version_lists(df: DataFrame, keys: Sequence[str], start: str, end: str, columns: Sequence[str]) -> DataFrame:
    """Each key's whole history in ``versions``, latest start first, for ``version_on``. Repeated rows count once."""
    version = F.struct(F.col(start).alias("start"), F.col(end).alias("end"), *columns)
    return df.groupBy(*keys).agg(F.sort_array(F.collect_set(version), asc=False).alias("versions"))


def version_on(d: Column) -> Column:
    """The latest-starting one of ``versions`` that is valid on ``d``, or null. Never multiplies rows."""
    return F.get(F.filter("versions", lambda v: (v["start"] <= d) & (v["end"] >= d)), F.lit(0))


def with_version_in_force(rows: DataFrame, at: str, versions: DataFrame, keys: Sequence[str], start: str, end: str,
                          columns: Sequence[str], then: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``columns`` of the version of their ``keys`` that is valid on ``at``, null where none is.

    Where versions overlap, the latest-starting valid one counts, and of those
    the one with the greatest ``then`` columns, so rows never multiply. Each
    history is cut where a version starts or has ended. Its pieces and the rows
    are stacked and put in order of date once, and each row takes the piece that
    began last. One task holds the rows of a key, so use keys that one
    assignment or person bounds. Repeated versions count once; null keys and
    dates match nothing.
    """
    matchable = reduce(and_, (F.col(k).isNotNull() for k in keys))
    packed, real = F.struct(*rows.columns), matchable & (F.col(start) <= F.col(end))
    version = F.struct(F.col(start).alias("start"), *[F.col(c).alias(f"_{i}") for i, c in enumerate(then)],
                       F.struct(*columns).alias("version"), F.col(end).alias("end"))
    history = versions.where(real).groupBy(*keys).agg(F.sort_array(F.collect_set(version), asc=False).alias("versions"))
    cuts = F.array_distinct(F.flatten(F.transform("versions", lambda v: F.array(v["start"], F.date_add(v["end"], 1)))))
    pieces = history.select(*keys, "versions", F.explode(cuts).alias("_on")).select(
        *keys, "_on", F.struct(version_on(F.col("_on"))["version"].alias("version")).alias("_piece"))
    dated = rows.where(matchable).select(*keys, F.col(at).alias("_on"), packed.alias("_row"))
    stacked = pieces.unionByName(dated, allowMissingColumns=True)
    earlier = Window.partitionBy(*keys).orderBy("_on", F.isnotnull("_row")).rowsBetween(Window.unboundedPreceding, -1)
    placed = stacked.withColumn("_before", F.last("_piece", ignorenulls=True).over(earlier))
    found = placed.where("_row is not null").select("_row.*", *[F.col(f"_before.version.{c}").alias(c) for c in columns])
    return found.unionByName(rows.where(~matchable), allowMissingColumns=True)


def assignments_as_of(assignments: DataFrame, d: dt.date | str) -> DataFrame:
    """The single version of each assignment in force on ``d``, last change of the day.

    Among rows valid on ``d`` with ``effective_latest_change = 'Y'``: per
    ``assignment_id`` the latest start, then the highest sequence.
    """
    cur = as_of(assignments, d).where(F.col("effective_latest_change") == "Y")
    return latest_version(cur, ["assignment_id"], ["effective_start_date", "effective_sequence"])


def interval_overlap_days(s1: Column, e1: Column, s2: Column, e2: Column) -> Column:
    """Days shared by two closed intervals (inclusive); <= 0 when disjoint."""
    return F.datediff(F.least(e1, e2), F.greatest(s1, s2)) + 1


def overlapping_pairs(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Unordered pairs of different rows of one entity whose closed intervals share a day.

    A pair of overlapping intervals always overlaps on the later start date.
    So each row is expanded onto the calendar years it covers (clamped at the
    latest start in the data, which bounds the expansion by the calendar span,
    not by the data size) and joined on (entity, year) with rows *starting* in
    that year. Only rows whose intervals can meet are compared, instead of
    every pair of rows of an entity, and each overlapping pair is found once,
    in the year of its later start. Keys compare null-safe.

    Returns ``a_<key>`` / ``b_<key>`` columns, ``a_row`` / ``b_row`` (the full
    rows as structs) and ``a_s, a_e, b_s, b_e``, with ``a`` the earlier start
    (ties broken by the row struct).
    """
    rows = df.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col(start).alias("_s"), F.col(end).alias("_e"),
                     F.struct(*df.columns).alias("_row"))
    horizon = rows.agg(F.max("_s")).first()[0]
    if horizon is None:
        horizon = dt.date(1900, 1, 1)
    last = F.least(F.col("_e"), F.lit(horizon))
    years = F.sequence(F.year("_s"), F.greatest(F.year(last), F.year("_s")))
    a = rows.select(*[F.col(f"_k_{k}").alias(f"a_{k}") for k in keys], F.col("_s").alias("a_s"),
                    F.col("_e").alias("a_e"), F.col("_row").alias("a_row"), F.explode(years).alias("_y"))
    b = rows.select(*[F.col(f"_k_{k}").alias(f"b_{k}") for k in keys], F.col("_s").alias("b_s"),
                    F.col("_e").alias("b_e"), F.col("_row").alias("b_row"), F.year("_s").alias("_yb"))
    cond = [F.col(f"a_{k}").eqNullSafe(F.col(f"b_{k}")) for k in keys] + [F.col("_y") == F.col("_yb")]
    later = (F.col("a_s") < F.col("b_s")) | ((F.col("a_s") == F.col("b_s")) & (F.col("a_row") < F.col("b_row")))
    j = a.join(b, cond + [F.col("b_s") <= F.col("a_e")]).where(later)
    return j.drop("_y", "_yb")


def split_at_changes(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Each key's time cut at every start and after every end of its rows: (keys, valid_from, valid_to).

    Pieces that no row covers, between two histories, are included.
    """
    cuts = df.select(*keys, F.explode(F.array(F.col(start), F.date_add(end, 1))).alias("valid_from")).distinct()
    following = Window.partitionBy(*keys).orderBy("valid_from")
    return cuts.withColumn("valid_to", F.date_sub(F.lead("valid_from").over(following), 1)).where(
        F.col("valid_to").isNotNull())


def merge_versions(df: DataFrame, keys: Sequence[str], columns: Sequence[str], start: str, end: str) -> DataFrame:
    """Versions without overlaps, where adjoining ones of equal ``columns`` (null equals null) become one.

    A version starts a new run unless it begins the day after the one before
    ends, with the same values; runs are numbered by a running sum.
    """
    history = Window.partitionBy(*keys).orderBy(start)
    same = F.col(start) == F.date_add(F.lag(end).over(history), 1)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(history))
    runs = df.withColumn("_new", F.when(same, 0).otherwise(1)).withColumn(
        "_run", F.sum("_new").over(history.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*keys, "_run").agg(
        F.min(start).alias(start), F.max_by(end, start).alias(end), *[F.first(c).alias(c) for c in columns],
    ).select(*keys, start, end, *columns)
