"""A text quality classifier: random-indexing word vectors, pooled, and a small neural network."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payweave.llm.common import held_out, labelled_sample, table
from payweave.llm.words import split_words

# Words share 8192 vectors of 32 numbers by their hash.
BUCKETS, WIDTH = 8192, 32
# Stands for any word that repeats the one before it.
REPEAT = 0
# Labelled documents the network learns from, at most.
SAMPLE = 20_000
THRESHOLD = 0.7


def index_vectors() -> np.ndarray:
    """Where each bucket's fixed random vector has its two ones and its two minus ones; the rest is zero."""
    return np.random.default_rng(5).random((BUCKETS, WIDTH)).argsort(axis=1)[:, :4]


def word_buckets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The bucket of every word and run of marks: the first row, the buckets, and where each text's start."""
    for words in split_words(texts, fold=False, marks=True):
        hashes = words.hashes()
        buckets = 1 + (hashes % np.uint64(BUCKETS - 1)).astype(np.int64)
        buckets[1:][hashes[1:] == hashes[:-1]] = REPEAT
        yield words.row, buckets, words.starts


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Each bucket's vector: what stands next to its words anywhere in ``docs``, less the average, at length 1.

    A task adds up its neighbour counts and returns a row for each bucket; the sums of all tasks make a
    table of fixed size.
    """
    index = index_vectors()

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(BUCKETS * WIDTH, np.int64)
        for batch in batches:
            for _, buckets, starts in word_buckets(batch["text"]):
                inner = np.ones(len(buckets), bool)
                inner[starts[starts < len(buckets)]] = False
                right = np.flatnonzero(inner)
                for word, near in ((right, right - 1), (right - 1, right)):
                    for k, sign in enumerate((1, 1, -1, -1)):
                        at = buckets[word] * WIDTH + index[buckets[near], k]
                        pairs += sign * np.bincount(at, minlength=len(pairs))
        pairs = pairs.reshape(BUCKETS, WIDTH)
        seen = np.flatnonzero(pairs.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), *(pa.array(pairs[seen, k]) for k in range(WIDTH))],
            ["bucket", *(f"v{k}" for k in range(WIDTH))])

    names = [f"v{k}" for k in range(WIDTH)]
    summed = (docs.select("text").mapInArrow(gathered, "bucket long, " + ", ".join(f"{c} long" for c in names))
              .groupBy("bucket").agg(*(F.sum(c).alias(c) for c in names)).toPandas())
    vectors = np.zeros((BUCKETS, WIDTH))
    vectors[summed["bucket"].to_numpy(np.int64)] = summed[names].to_numpy(float)
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors /= np.maximum(lengths, 1)
    vectors -= (vectors * lengths).sum(axis=0) / max(lengths.sum(), 1)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean of each text's word vectors, zero for a text without words."""
    out, columns = np.zeros((len(texts), vectors.shape[1]), np.float32), np.ascontiguousarray(vectors.T)
    for row, buckets, starts in word_buckets(texts):
        counts = np.diff(starts)
        full = np.flatnonzero(counts)
        if len(full):
            for k, numbers in enumerate(columns):
                out[row + full, k] = np.add.reduceat(numbers[buckets], starts[full]) / counts[full]
    return out


class Network(NamedTuple):
    """Two layers and the temperature that its outputs are divided by."""

    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        one = np.ones((len(x), 1))
        return np.hstack([np.tanh(np.hstack([x, one]) @ self.hidden), one]) @ self.output / self.temperature

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x), -30, 30)))


def train_network(x: np.ndarray, y: np.ndarray, units: int = 16, rounds: int = 600) -> Network:
    """Fit a network to labels 0 and 1; every fifth row only sets the temperature."""
    rng = np.random.default_rng(7)
    layers = [rng.normal(0, 1, (x.shape[1] + 1, units)), rng.normal(0, 0.1, units + 1)]
    apart = np.arange(len(x)) % 5 == 4
    tx, ty = np.hstack([x[~apart], np.ones((int((~apart).sum()), 1))]), y[~apart]
    means, squares = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for t in range(1, rounds + 1 if len(tx) else 1):
        inner = np.hstack([np.tanh(tx @ layers[0]), np.ones((len(tx), 1))])
        error = (1 / (1 + np.exp(-np.clip(inner @ layers[1], -30, 30))) - ty) / len(tx)
        back = error[:, None] * layers[1][:-1] * (1 - inner[:, :-1] ** 2)
        for k, slope in enumerate((tx.T @ back, inner.T @ error)):
            slope = slope + 1e-5 * layers[k]
            means[k] = 0.9 * means[k] + 0.1 * slope
            squares[k] = 0.99 * squares[k] + 0.01 * slope ** 2
            layers[k] = layers[k] - 0.05 * means[k] / (1 - 0.9 ** t) / (np.sqrt(squares[k] / (1 - 0.99 ** t)) + 1e-8)
    network = Network(*layers)
    if apart.any():
        raw, sign = network.logits(x[apart]), 2 * y[apart] - 1
        losses = {t: np.logaddexp(0, -sign * raw / t).mean() for t in np.geomspace(0.5, 8, 40)}
        network = network._replace(temperature=float(min(losses, key=losses.get)))
    return network


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with ``score``, the chance that a row is good text.

    Word vectors come from all of ``docs``. The network learns from up to ``sample`` documents that
    ``labels`` (doc_id, label 0 or 1) marks. A word that repeats the one before it and every run of marks
    have vectors of their own, so that stuttering and symbol noise show in a document's mean.

    Whole texts are scored. Null and empty texts have a zero mean and get the network's answer to it.
    Equal texts get equal scores, an empty table gives an empty result, and without labels every score
    is 0.5. All columns are kept; one named score is replaced.
    """
    vectors = word_vectors(docs)
    features = labelled_sample(docs, labels, sample).mapInArrow(
        lambda batches: (pa.RecordBatch.from_arrays(
            [b["doc_id"], b["label"].cast(pa.float64()),
             pa.array(list(pooled(b["text"], vectors)), pa.list_(pa.float32()))],
            ["doc_id", "label", "x"]) for b in batches), "doc_id long, label double, x array<float>")
    known = features.toPandas().sort_values("doc_id")
    x = np.array(known["x"].tolist(), float).reshape(-1, WIDTH)
    network = train_network(x, known["label"].to_numpy(float))
    if not len(x):
        network = network._replace(output=np.zeros_like(network.output))

    @F.arrow_udf("double")
    def chance(texts: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(pooled(texts, vectors)))

    return docs.withColumn("score", chance("text"))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Quality labels of the documents that are not held out."""
    return table(spark, folder, "labels").where(~held_out(4, 2)).select("doc_id", F.col("quality").alias("label"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows that score below ``threshold``, columns unchanged."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    return score_quality(rows, labels).where(F.col("score") >= threshold).select("row.*")


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it was held out from training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scores = score_quality(docs, training_labels(spark, folder))
    return scores.select("doc_id", held_out(4, 2).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
