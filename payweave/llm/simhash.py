"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payweave.llm.common import connected_components, keep_rows, row_key, stored, table

SEED = 42
# Fingerprints are cut into 16 segments of 4 bits.
SEGMENTS = 16
# Cell entries that one task compares, about, and from which size a cell is split into blocks.
TASK_ROWS = 4_000_000
CROWDED = 200


def fingerprint(text: bytes | None, words: int) -> int:
    """The 64-bit SimHash of a text's shingles: a bit is set if it is set in over half the shingle hashes.

    Words are runs of anything but ASCII white space, A-Z lower-cased. Repeated shingles count each
    time. A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    found = (text or b"").lower().split()
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words))) if len(found) > words else [found]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 4096 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """doc_id, row_key and fingerprint (a signed long) of every row of ``docs``."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), words) for t in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row_key"], pa.array(bits.view(np.int64))],
                                             ["doc_id", "row_key", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), row_key().alias("row_key"), F.col("text").cast("binary"))
    return rows.mapInArrow(hashed, "doc_id long, row_key long, fingerprint long")


def bit_counts(bits: np.ndarray) -> np.ndarray:
    """The number of ones in each 4-bit segment, in that segment's place."""
    bits = bits - ((bits >> np.uint64(1)) & np.uint64(0x5555555555555555))
    return (bits & np.uint64(0x3333333333333333)) + ((bits >> np.uint64(2)) & np.uint64(0x3333333333333333))


def steps(radius: int) -> np.ndarray:
    """What to add to a vector of bit counts to reach every vector within a Manhattan distance."""
    units = [0] + [sign << 4 * i if sign > 0 else -(1 << 4 * i) for i in range(SEGMENTS) for sign in (1, -1)]
    sums = {sum(u) for u in combinations_with_replacement(units, radius)}
    return np.array(sorted(s % (1 << 64) for s in sums), np.uint64)


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links with the same groups as the links a-b, but only one for each member."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (a, b):
            np.minimum.at(new, root[end], low)
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def close_pairs(cell: np.ndarray, bits: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of ``bits`` in the same ``cell`` that differ in at most ``max_distance`` places.

    In a small cell all are compared. In a crowded one, fingerprints are compared only if they agree on
    one of ``max_distance + 1`` blocks of bits, as near ones must; a pair may then come several times.
    """
    order = np.argsort(cell, kind="stable")
    cell, bits = cell[order], bits[order]
    edges = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1], True])
    crowded = np.repeat(np.diff(edges) > CROWDED, np.diff(edges))
    ends = [64 * i // (max_distance + 1) for i in range(max_distance + 2)]
    blocks = [np.uint64((1 << end) - (1 << start)) for start, end in zip(ends, ends[1:])]
    for some, mask in [(~crowded, np.uint64(0)), *((crowded, block) for block in blocks)]:
        where, what = cell[some], bits[some]
        order = np.lexsort([what & mask, where])
        where, what = where[order], what[order]
        at, lag = np.arange(len(where)), 1
        while len(at := at[at + lag < len(where)]) and len(
                at := at[(where[at] == where[at + lag]) & ((what[at] ^ what[at + lag]) & mask == 0)]):
            near = at[np.bitwise_count(what[at] ^ what[at + lag]) <= max_distance]
            yield what[near], what[near + lag]
            lag += 1


def near_links(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) that connect all ``fingerprint`` values of ``distinct`` within ``max_distance`` bits.

    Each fingerprint becomes the vector of its segments' bit counts. Changing a bit moves that vector by
    one step, so vectors of near fingerprints lie within ``max_distance`` steps of each other. Every
    fingerprint enters the grid cells within half that distance, where near ones must meet. Those that
    meet are compared bit by bit. A task returns one link for each member of a group it finds, not the
    group's pairs.
    """
    reach = steps((max_distance + 1) // 2)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)
            cell = bit_counts(bits)[:, None] + reach
            yield pa.RecordBatch.from_arrays([pa.array(cell.ravel().view(np.int64)),
                                              pa.array(np.repeat(bits, len(reach)).view(np.int64))], ["cell", "bits"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b["cell"].to_numpy(zero_copy_only=False), b["bits"].to_numpy(zero_copy_only=False)) for b in batches]
        if not parts:
            return
        cell, bits = (np.concatenate(x) for x in zip(*parts))
        a, b = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for one, other in close_pairs(cell, bits.view(np.uint64), max_distance):
            a.append(one)
            b.append(other)
            if sum(map(len, a)) > 1_000_000:
                a, b = ([x] for x in forest(np.concatenate(a), np.concatenate(b)))
        a, b = forest(np.concatenate(a), np.concatenate(b))
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    entered = distinct.select("fingerprint").mapInArrow(cells, "cell long, bits long")
    tasks = -(-distinct.count() * len(reach) // TASK_ROWS)
    usual = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = entered.repartition(tasks, "cell") if tasks > usual else entered.repartition("cell")
    return dealt.mapInArrow(compared, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = 3, max_distance: int = 2) -> DataFrame:
    """The group of near-duplicates each row of ``docs`` (doc_id, text) belongs to.

    Rows link when their fingerprints differ in at most ``max_distance`` bits, and groups follow links.
    Equal fingerprints are reduced to one before any comparison, so thousands of copies cost no more
    than one. Null, empty and blank texts have fingerprint 0 and link like any other. Repeated rows share
    a group; a null id never names a group unless it holds nothing else. An empty table gives an empty
    result, and columns other than doc_id and text are ignored.

    Returns doc_id, row_key, fingerprint (long), root and component_id, the group's smallest doc_id. Only
    root, a fingerprint of the group, tells groups apart: ids may be null or repeated.
    """
    rows = stored(fingerprints(docs, words), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    members = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = members.join(groups, "root").select("fingerprint", "root", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "row_key", "fingerprint", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates (the smallest id), all columns kept."""
    groups = near_duplicate_groups(docs, words, max_distance)
    first = groups.groupBy("root").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key")).alias("first"))
    return keep_rows(docs, first.select("first.doc_id", "first.row_key"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
