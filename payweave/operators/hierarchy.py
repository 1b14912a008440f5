"""Reporting lines over manager links, by pointer doubling.

Each node keeps the path of managers found so far and the node where the walk
continues (``head``). One round joins every open node to its head's state and
appends the head's path, so path lengths double per round and a chain of depth
``D`` resolves in about ``log2(D)`` rounds of one equi-join each. A node whose
walk revisits an id (itself or an id already on its path) is closed as a cycle
with its path cut before the first repeat. Every round's state is
checkpointed to the shared checkpoint folder, so lineage stays one round deep
and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payweave.session import checkpoint_dir

STATE_COLUMNS = ("node", "path", "head", "open", "cycle", "repeat")


def _first_repeat(arr: str, node: str) -> F.Column:
    """0-based index of the first element equal to ``node`` or to an earlier element; null if none."""
    return F.expr(
        f"array_min(filter(transform({arr}, (e, i) -> IF(e = {node} OR array_position(slice({arr}, 1, i), e) > 0,"
        f" i, NULL)), y -> y IS NOT NULL))")


def _close_on_repeat(df: DataFrame, arr: str) -> DataFrame:
    idx = _first_repeat(arr, "node")
    df = df.withColumn("_idx", idx)
    found = F.col("_idx").isNotNull()
    return df.select(
        "node",
        F.when(found, F.expr(f"slice({arr}, 1, _idx)")).otherwise(F.col(arr)).alias("path"),
        F.when(found, F.lit(None).cast("bigint")).otherwise(F.col("_head")).alias("head"),
        F.when(found, F.lit(False)).otherwise(F.col("_open")).alias("open"),
        (found | F.col("_cycle")).alias("cycle"),
        F.when(found, F.expr(f"element_at({arr}, _idx + 1)")).otherwise(F.col("_repeat")).alias("repeat"),
    )


def reporting_lines(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Full manager chain of every node.

    ``edges`` holds ``(node, manager)`` with one row per node; ``manager`` is
    null at the top and must itself be a node when not null. Returns
    ``(node, path, cycle, repeat)`` where ``path`` lists managers from the
    immediate one upward (cut before the first repeat when ``cycle``) and
    ``repeat`` is the id the walk came back to.
    """
    checkpoint_dir(edges.sparkSession)
    init = edges.select(
        F.col("node"), F.col("manager").alias("_m"),
    ).select(
        "node",
        F.when(F.col("_m").isNull(), F.array().cast("array<bigint>"))
        .when(F.col("_m") == F.col("node"), F.array().cast("array<bigint>"))
        .otherwise(F.array("_m")).alias("path"),
        F.when(F.col("_m") == F.col("node"), F.lit(None).cast("bigint")).otherwise(F.col("_m")).alias("head"),
        (F.col("_m").isNotNull() & (F.col("_m") != F.col("node"))).alias("open"),
        (F.col("_m") == F.col("node")).alias("cycle"),
        F.when(F.col("_m") == F.col("node"), F.col("node")).alias("repeat"),
    )
    state = init.withColumn("cycle", F.coalesce("cycle", F.lit(False))).checkpoint()
    for _ in range(max_rounds):
        if state.where("open").isEmpty():
            break
        heads = state.select(*[F.col(c).alias(f"h_{c}") for c in STATE_COLUMNS])
        opened = state.where("open").join(heads, F.col("head") == F.col("h_node"), "left")
        arr = F.when(F.col("h_cycle"), F.concat("path", "h_path", F.array("h_repeat"))).otherwise(
            F.concat("path", "h_path"))
        stepped = opened.select(
            "node", arr.alias("_arr"), F.col("h_head").alias("_head"), F.col("h_open").alias("_open"),
            F.col("h_cycle").alias("_cycle"), F.col("h_repeat").alias("_repeat"),
        )
        advanced = _close_on_repeat(stepped, "_arr")
        state = state.where(~F.col("open")).select(*STATE_COLUMNS).unionByName(advanced).checkpoint()
    else:
        raise RuntimeError(f"reporting lines did not resolve within {max_rounds} doubling rounds")
    return state.select("node", "path", "cycle", "repeat")
