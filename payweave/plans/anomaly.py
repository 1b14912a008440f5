"""Unsupervised scoring of unusual monthly pay.

A unit is one person's total completed ``Pay Value`` for one element in one
pay period. Each unit's magnitude is compared on a log scale with

* the person's own history for the element (median over their periods), and
* the element's peers in the same period (median across people),

and scored by the sum of both deviations, measured in the element's own
spread so elements with steady and with volatile pay rank on one scale.
Medians come from ``percentile_approx``, a mergeable sketch with a map-side
partial step, so even an element holding a large share of all rows never
lands in one task. The medians of peers, a row for each element and period,
are sent to the units instead of gathering a period's units in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payweave.functions.numbers import parse_amount
from payweave.session import checkpoint_dir
from payweave.sources.tables import ROWS_A_TASK, Tables, deal_out, distinct_results

HISTORY = ("person_id", "element_type_id")
UNIT_KEYS = (*HISTORY, "time_period_id")
# Floor of the element's spread on the log scale, so near-constant elements do not divide by ~0.
SPREAD_FLOOR = 0.05
# Falls are scored at this fraction of rises: a planted or keyed-in error inflates pay,
# while a lower month is usually a partial period.
FALL_WEIGHT = 0.25
SKETCH_ACCURACY = 1000


def pay_units(results: DataFrame, rows: int = 0) -> DataFrame:
    """Per (person, element, period): sum of numeric Pay Value results of completed actions.

    ``rows`` is the number of results, where it is known, so that more of them get more tasks.
    """
    r = distinct_results(results.where((F.col("input_name") == "Pay Value") & (F.col("action_status") == "C")),
                         *UNIT_KEYS, "result_value", rows=rows, by=HISTORY)
    r = r.withColumn("v", parse_amount("result_value")).where(F.col("v").isNotNull())
    return r.groupBy(*UNIT_KEYS).agg(F.sum("v").alias("amount"))


def _median(c: str | Column) -> Column:
    return F.percentile_approx(c, 0.5, SKETCH_ACCURACY)


def _deviation(d: Column) -> Column:
    return F.when(d > 0, d).otherwise(-d * FALL_WEIGHT)


def pay_anomaly_scores(results: DataFrame) -> DataFrame:
    """Score every unit; higher means more unusual. Scores are finite and never null.

    ``l = log(1 + |amount|)``; the score is the deviation of ``l`` from the
    person's own median for the element plus its deviation from the period's
    peer median, in units of the element's median absolute deviation.
    """
    rows = results.count()
    units = pay_units(results, rows).withColumn("l", F.log1p(F.abs(F.col("amount").cast("double"))))
    # Four passes read the units, so they are worked out once and kept in the checkpoint folder.
    checkpoint_dir(results.sparkSession)
    units = units.select(*UNIT_KEYS, "l").checkpoint()
    # Sketches lose accuracy when merged, so the peers' medians take no more tasks than the number of results needs.
    full = units.coalesce(max(1, math.ceil(rows / ROWS_A_TASK)))
    peer = full.groupBy("element_type_id", "time_period_id").agg(_median("l").alias("peer_med"))
    el = full.groupBy("element_type_id").agg(_median("l").alias("el_med"))
    spread = full.join(F.broadcast(el), "element_type_id").groupBy("element_type_id").agg(
        _median(F.abs(F.col("l") - F.col("el_med"))).alias("el_mad"))
    peers = peer.join(F.broadcast(spread), "element_type_id")
    # Results without a person have no history to be compared with.
    own = deal_out(units.where(F.col("person_id").isNotNull()), HISTORY, rows).withColumn(
        "own_med", _median("l").over(Window.partitionBy(*HISTORY)))
    j = own.join(F.broadcast(peers), ["element_type_id", "time_period_id"])
    raw = _deviation(F.col("l") - F.col("own_med")) + _deviation(F.col("l") - F.col("peer_med"))
    score = raw / F.greatest(F.col("el_mad"), F.lit(SPREAD_FLOOR))
    return j.select(*UNIT_KEYS, F.coalesce(score, F.lit(0.0)).cast("double").alias("score"))


def pay_anomaly_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Anomaly score of each person's monthly pay per element."""
    return pay_anomaly_scores(Tables(spark, base_dir).pay_results)
