"""Approximate nearest neighbours by multiprobe p-stable hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payweave.llm.common import stored, table
from payweave.session import fresh_output_dir

NEAREST = 10
# Every hundredth vector is a query.
QUERY_STEP = 100
# Numbers in a block of queries that is compared with all vectors.
BLOCK = 1_000_000
# Vectors in one search task, about.
TASK_BYTES = 64 << 20


class Hashing(NamedTuple):
    """Gaussian projections of vectors, cut into cells; a bucket is a combination of cells of one table.

    ``codes`` gives each table's cells random odd factors, so that a step to the next cell adds that
    cell's factor to the bucket's code.
    """

    lines: np.ndarray  # table, number, projection
    shifts: np.ndarray
    factors: np.ndarray

    @classmethod
    def drawn(cls, size: int, scale: float, tables: int, hashes: int, width: float) -> Hashing:
        rng = np.random.default_rng(11)
        return cls(rng.normal(0, 1 / (width * scale or 1), (tables, size, hashes)), rng.random((tables, 1, hashes)),
                   rng.integers(0, 1 << 62, (tables, hashes), np.int64) * 2 + 1)

    def places(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.lines + self.shifts

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of every vector in each table."""
        return (np.floor(self.places(vectors)).astype(np.int64) * self.factors[:, None]).sum(axis=2)

    def probes(self, vectors: np.ndarray, sets: np.ndarray) -> np.ndarray:
        """The buckets to visit for every vector in each table; ``sets`` comes from ``probe_sets``."""
        places = self.places(vectors)
        inside = places - np.floor(places)
        order = np.argsort(np.minimum(inside, 1 - inside), axis=2)
        steps = np.where(inside < 0.5, -1, 1) * self.factors[:, None]
        return self.codes(vectors)[:, :, None] + np.take_along_axis(steps, order, axis=2) @ sets.T


def probe_sets(hashes: int, probes: int) -> np.ndarray:
    """Which cells to leave, in order of the chance that a near vector lies there.

    Column i stands for the projection whose nearest cell border is the i-th closest: 1 crosses that
    border, -1 the opposite one. The chance falls with the sum of squared distances to the crossed
    borders, whose expected values are known for sorted distances.
    """
    rank, n = np.arange(1, hashes + 1), hashes
    near = rank * (rank + 1) / (4 * (n + 1) * (n + 2))
    far = 1 - rank / (n + 1) + near
    sets = np.array(list(product((0, 1, -1), repeat=hashes)), np.int64)
    order = np.argsort(np.where(sets == 1, near, 0).sum(axis=1) + np.where(sets == -1, far, 0).sum(axis=1), kind="stable")
    return sets[order[:probes]]


def comparable(vectors: DataFrame) -> DataFrame:
    """The rows of (vec_id, embedding) without null and zero vectors and those with null or non-finite numbers."""
    wide = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (vectors.where("embedding is not null and vec_id is not null").where(finite)
            .where(F.exists("embedding", lambda x: x != 0))
            .select(F.col("vec_id").cast("long"), wide.alias("embedding")))


def usable(vectors: DataFrame) -> tuple[DataFrame, int, float]:
    """The comparable rows of the most common size, that size and their typical length."""
    rows = comparable(vectors)
    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    common = (rows.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.avg(square).alias("s"))
              .orderBy(F.desc("n"), "size").first())
    size, scale = (common["size"], common["s"] ** 0.5) if common else (1, 1.0)
    return rows.where(F.size("embedding") == size), size, scale


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def closest(ids: np.ndarray, far: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` ids with the smallest distances, and these; ties go to the smaller id."""
    best = np.lexsort((ids, far))[:most]
    return ids[best], far[best]


def distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = points - point
    return np.sqrt(np.einsum("ij,ij->i", apart, apart))


def compared_with_all(rows: DataFrame, queries: DataFrame, size: int, most: int) -> DataFrame:
    """The ``most`` nearest of ``rows`` to each of ``queries``, once for every task: rep, vec_id and score.

    Each block of queries goes to all tasks, so the vectors stay where they are. The work is the number
    of queries times that of vectors.
    """
    spark, waiting = rows.sparkSession, queries.select("vec_id", "embedding").toLocalIterator()
    path, schema = fresh_output_dir(spark, "compared"), "rep long, vec_id long, score double"
    spark.createDataFrame([], schema).write.parquet(path)
    while block := list(islice(waiting, max(1, BLOCK // size))):
        names, points = np.array([q.vec_id for q in block]), np.array([q.embedding for q in block])

        def scanned(batches: Iterator[pa.RecordBatch], names: np.ndarray = names,
                    points: np.ndarray = points) -> Iterator[pa.RecordBatch]:
            best = [(np.zeros(0, np.int64), np.zeros(0))] * len(points)
            for b in batches:
                ids, here = b["vec_id"].to_numpy(), matrix(b["embedding"], size)
                best = [closest(np.append(near, ids), np.append(far, distances(here, point)), most)
                        for (near, far), point in zip(best, points)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(names, [len(near) for near, _ in best])),
                 pa.array(np.concatenate([near for near, _ in best])),
                 pa.array(np.concatenate([far for _, far in best]))], ["rep", "vec_id", "score"])

        rows.select("vec_id", "embedding").mapInArrow(scanned, schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, tables: int = 4, hashes: int = 10,
            width: float = 2.5, probes: int = 600, most: int = 100_000) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries``: query_id, rank, vec_id and score.

    Both tables hold (vec_id, embedding); a query does not find the vector with its own id. Every vector
    is indexed in ``tables`` hash tables. A query visits ``probes`` buckets of each, the likeliest first,
    and the vectors found there are compared exactly, by Euclidean distance; ties go to the smaller id.
    ``width`` is a cell's width in standard deviations of the projections. More hashes make smaller
    buckets, more probes find more of the true neighbours.

    Of equal vectors only the k + 1 smallest ids are indexed, which no result can exceed, and equal
    queries are searched once. A bucket with over ``most`` vectors is split among several tasks, and
    queries visit all its parts. Vectors that can't be compared, and those of another size than most of
    ``vectors``, take no part on either side, and repeated rows count once. Queries whose buckets hold too few vectors, as in small tables or far from
    all others, are compared with all vectors: a query gets fewer than ``k`` rows only if there are fewer.
    """
    spark = vectors.sparkSession
    rows, size, scale = usable(vectors)
    same = Window.partitionBy("embedding").orderBy("vec_id")
    rows = stored(rows.dropDuplicates(["vec_id"]).withColumn("copy", F.row_number().over(same))
                  .where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    asked = comparable(queries).dropDuplicates(["vec_id"])
    asked = stored(asked.where(F.size("embedding") == size), "queries")
    distinct = asked.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
    hashing, sets = Hashing.drawn(size, scale, tables, hashes, width), probe_sets(hashes, probes)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() * tables * size * 8 // TASK_BYTES))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for codes in hashing.codes(matrix(b["embedding"], size)) if b.num_rows else ():
                yield pa.RecordBatch.from_arrays([pa.array(codes), b["vec_id"], b["embedding"]],
                                                 ["code", "vec_id", "embedding"])

    index = rows.mapInArrow(coded, "code long, vec_id long, embedding array<double>")
    splits = {r["code"]: -(-r["count"] // most)
              for r in index.groupBy("code").count().where(F.col("count") > most).collect()}

    def part(code: np.ndarray, salt: np.ndarray) -> np.ndarray:
        mixed = (code ^ (code >> 29)) * 0x2545F4914F6CDD1D + salt * 0x632BE59BD9B4E019
        return ((mixed >> 33) % parts).astype(np.int32)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            code, ids = b["code"].to_numpy(), b["vec_id"].to_numpy()
            salt = ids % np.array([splits.get(c, 1) for c in code.tolist()] or [1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(part(code, salt)), pa.array(np.zeros(len(ids), bool)), b["vec_id"], b["embedding"],
                 pa.array(code[:, None].tolist(), pa.list_(pa.int64()))],
                ["part", "query", "vec_id", "embedding", "codes"])

    def visiting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out: dict[str, list] = {"part": [], "row": [], "codes": []}
            visits = hashing.probes(matrix(b["embedding"], size), sets) if b.num_rows else np.zeros((1, 0, 1), int)
            for row in range(b.num_rows):
                codes = np.unique(visits[:, row])
                large = [(c, s) for c in codes.tolist() if c in splits for s in range(1, splits[c])]
                codes = np.concatenate([codes, np.array([c for c, _ in large], np.int64)])
                to = part(codes, np.concatenate([np.zeros(len(codes) - len(large), int), [s for _, s in large]])
                          .astype(np.int64))
                for p in np.unique(to):
                    out["part"].append(p)
                    out["row"].append(row)
                    out["codes"].append(codes[to == p])
            at = pa.array(out["row"], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(out["part"], pa.int32()), pa.array(np.ones(len(at), bool)), b["vec_id"].take(at),
                 b["embedding"].take(at), pa.array(out["codes"], pa.list_(pa.int64()))],
                ["part", "query", "vec_id", "embedding", "codes"])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(list(batches), pa.schema(
            [("part", pa.int32()), ("query", pa.bool_()), ("vec_id", pa.int64()),
             ("embedding", pa.list_(pa.float64())), ("codes", pa.list_(pa.int64()))])).combine_chunks()
        here, visits = held.filter(pa.compute.invert(held["query"])), held.filter(held["query"])
        if not (len(here) and len(visits)):
            return
        ids, first, local = np.unique(here["vec_id"].to_numpy(), return_index=True, return_inverse=True)
        points = matrix(here["embedding"].combine_chunks(), size)[first]
        code = here["codes"].combine_chunks().flatten().to_numpy()
        order = np.argsort(code, kind="stable")
        code, local = code[order], local[order]
        for start in range(0, len(visits), 1000):
            some = visits.slice(start, 1000)
            found: list[tuple] = []
            for name, point, codes in zip(some["vec_id"].to_pylist(), matrix(some["embedding"].combine_chunks(), size),
                                          some["codes"].to_pylist()):
                met = np.zeros(len(ids), bool)
                for a, b in zip(np.searchsorted(code, codes), np.searchsorted(code, codes, "right")):
                    met[local[a:b]] = True
                met = np.flatnonzero(met)
                near, far = closest(ids[met], distances(points[met], point), k + 1)
                found += zip([name] * len(near), near.tolist(), far.tolist())
            yield pa.RecordBatch.from_pydict({c: [f[i] for f in found] for i, c in enumerate(("rep", "vec_id", "score"))},
                                             pa.schema([("rep", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    schema = "part int, query boolean, vec_id long, embedding array<double>, codes array<long>"
    met = index.mapInArrow(dealt, schema).union(distinct.select("vec_id", "embedding").mapInArrow(visiting, schema))

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("rep").orderBy("score", "vec_id")
        return (found.dropDuplicates(["rep", "vec_id"]).withColumn("place", F.row_number().over(order))
                .where(F.col("place") <= k + 1))

    found = stored(best(met.repartitionById(parts, "part").mapInArrow(searched, "rep long, vec_id long, score double")),
                   "found")
    # One more than k, as a query may have found itself.
    full = found.where(F.col("place") == k + 1).select(F.col("rep").alias("vec_id"))
    short = stored(distinct.join(full, "vec_id", "left_anti"), "short")
    if not short.isEmpty():
        whole = best(compared_with_all(rows, short, size, k + 1))
        found = found.join(full.withColumnRenamed("vec_id", "rep"), "rep", "left_semi").unionByName(whole)
    names = asked.withColumnRenamed("vec_id", "query_id").join(
        distinct.withColumnRenamed("vec_id", "rep"), "embedding").select("query_id", "rep")
    own = Window.partitionBy("query_id").orderBy("place")
    return (names.join(found, "rep").where("query_id != vec_id").withColumn("rank", F.row_number().over(own))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
