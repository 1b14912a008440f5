"""Toxic passages: the highest-scoring runs of words under log-odds, judged by extreme-value statistics."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payweave.llm.common import held_out, labelled_sample, table
from payweave.llm.words import Words, split_words

# A word is known by itself and by its beginnings of these many bytes, so that unseen forms of a word count.
STEMS = (4, 5, 6, 7, 8)
# Labelled documents to learn from, at most.
SAMPLE = 20_000
# What a word without evidence takes from a passage's score.
GAP = 0.25
# Documents' worth of prior counts, and how many deviations from even odds count as evidence.
PRIOR, EVIDENT = 20.0, 3.0
SLOTS = 1 << 20


def pieces(words: Words) -> list[np.ndarray]:
    return [words.hashes(), *(words.stems(n) for n in STEMS)]


class Lookup(NamedTuple):
    """Sorted hashes, and a table that rules out most others at once."""

    hashes: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> Lookup:
        slots = np.zeros(SLOTS, bool)
        slots[hashes % np.uint64(SLOTS)] = True
        return cls(hashes, slots)

    def find(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``found`` are in the table, and at what place."""
        at = np.flatnonzero(self.slots[found % np.uint64(SLOTS)])
        place = np.searchsorted(self.hashes, found[at])
        place[place == len(self.hashes)] = 0
        same = self.hashes[place] == found[at] if len(self.hashes) else np.zeros(0, bool)
        return at[same], place[same]


def documents_with(docs: DataFrame, known: np.ndarray | None = None) -> DataFrame:
    """In how many of ``docs`` each piece of a word occurs: (piece, n). With ``known``, of these pieces only."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = None if known is None else Lookup.of(known)
        sums = np.zeros(0 if known is None else len(known), np.int64)
        for batch in batches:
            for words in split_words(batch["text"], fold=True, marks=False):
                text = words.of_text()
                if lookup is None:
                    pairs = np.unique(np.stack([np.tile(text, 1 + len(STEMS)).astype(np.uint64),
                                                np.concatenate(pieces(words))]), axis=1)
                    found, n = np.unique(pairs[1], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["piece", "n"])
                else:
                    hits = [lookup.find(p) for p in pieces(words)]
                    seen = np.unique(np.concatenate([text[at] * len(known) + place for at, place in hits]))
                    sums += np.bincount(seen % len(known), minlength=len(known)) if len(seen) else 0
        if lookup is not None:
            yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(sums)], ["piece", "n"])

    return docs.select("text").mapInArrow(counted, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))


def log_odds(sample: DataFrame, docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of words that speak for toxicity, sorted, and the log-odds by which they do.

    Counts in toxic and in other sample documents each get a Dirichlet prior in proportion to how many
    of ``docs`` have the piece. Pieces need three toxic documents and clear evidence. The sample bounds
    how many pieces there are.
    """
    toxic, clean = sample.where("label = 1"), sample.where("label = 0")
    often = documents_with(toxic).where("n >= 3").toPandas().sort_values("piece")
    known = np.sort(often["piece"].to_numpy(np.int64).view(np.uint64))
    if not len(known):
        return known, np.zeros(0)

    def counts(part: DataFrame) -> np.ndarray:
        found, out = documents_with(part, known).toPandas(), np.zeros(len(known))
        out[np.searchsorted(known, found["piece"].to_numpy(np.int64).view(np.uint64))] = found["n"]
        return out

    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    share = (counts(docs) + 1) / (docs.count() + 2)
    odds, spread = [], 0.0
    for part, n in ((toxic, sizes.get(1, 0)), (clean, sizes.get(0, 0))):
        with_piece = counts(part) + PRIOR * share
        odds.append(np.log(with_piece / (n + PRIOR - with_piece)))
        spread = spread + 1 / with_piece
    weights = odds[0] - odds[1]
    evident = weights / np.sqrt(spread) >= EVIDENT
    return known[evident], weights[evident]


def best_runs(places: np.ndarray, gains: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs of words: first word, last word and score.

    ``places`` are the words that gain; each word takes GAP. One pass over them keeps a list of disjoint
    runs with the running totals before and after each. A new run joins back to the last one that starts
    from a lower total, if it ends on a higher one.
    """
    runs: list[tuple[int, int, float, float]] = []
    total, at = 0.0, -1
    for place, gain in zip(places.tolist(), gains.tolist()):
        low = total - GAP * (place - at - 1)
        total, at = low + gain - GAP, place
        first, high = place, total
        k = len(runs) - 1
        while k >= 0:
            if runs[k][2] >= low:
                k -= 1
            elif runs[k][3] >= high:
                break
            else:
                first, low = runs[k][0], runs[k][2]
                del runs[k:]
                k = len(runs) - 1
        runs.append((first, place, low, high))
    return [(first, last, high - low) for first, last, low, high in runs]


def passages(texts: pa.Array, lookup: Lookup, weights: np.ndarray) -> Iterator[tuple[int, int, list]]:
    """Row, number of words and scoring runs (first byte, end byte, score) of each text that has any."""
    for words in split_words(texts, fold=True, marks=False):
        gains = np.zeros(len(words.first))
        for found in pieces(words):
            at, place = lookup.find(found)
            gains[at] = np.maximum(gains[at], weights[place])
        places = np.flatnonzero(gains > GAP)
        bounds = np.searchsorted(places, words.starts)
        for t in np.flatnonzero(np.diff(bounds)):
            here, begin = places[bounds[t]:bounds[t + 1]], words.starts[t]
            runs = best_runs(here - begin, gains[here])
            yield words.row + t, int(words.starts[t + 1] - begin), [
                (int(words.first[begin + a] - words.texts[t]), int(words.last[begin + b] - words.texts[t]), score)
                for a, b, score in runs]


class Chance(NamedTuple):
    """How often clean text has a run with at least some score, and what a document's evidence means.

    ``rate * words * exp(-decay * score)`` runs are expected by chance. A document's evidence is the sum
    of its runs' surprise, the negative logarithm of that number where it is below 1.
    """

    decay: float
    rate: float
    slope: float
    offset: float

    def surprise(self, words: int, score: float) -> float:
        return max(0.0, self.decay * score - float(np.log(self.rate * words)))

    def toxic(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -30, 30)))


def calibrate(found: list[tuple[int, int, list]], clean_words: int) -> Chance:
    """Fit ``Chance`` to sample documents (label, words, scores); ``clean_words`` counts words of clean ones."""
    chance_runs = np.array([s for label, _, scores in found if label == 0 for s in scores])
    everything = np.array([s for _, _, scores in found for s in scores] or [1.0])
    lowest = float(everything.min())
    decay = (len(chance_runs) + 1) / (float((chance_runs - lowest).sum()) + 1)
    rate = (len(chance_runs) + 1) / (clean_words + 1) * float(np.exp(decay * lowest))
    chance = Chance(decay, rate, 1.0, 0.0)
    x = np.array([sum(chance.surprise(n, s) for s in scores) for _, n, scores in found])
    y = np.array([label for label, _, _ in found], float)
    design, fit = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50 if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(design @ fit, -30, 30)))
        bend = design.T @ (design * (p * (1 - p))[:, None]) + np.diag([1e-2, 1e-2])
        fit = fit - np.linalg.solve(bend, design.T @ (p - y) + 1e-2 * fit)
    return chance._replace(slope=float(fit[0]), offset=float(fit[1]))


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with the chance that a row is toxic, and where.

    Learns from up to ``sample`` documents that ``labels`` (doc_id, label 0 or 1) marks. Words get the
    log-odds of their most telling part. One scan finds every run of words whose score no longer or
    shorter run beats, and the extreme-value law of clean text says how surprising each is. ``score``
    follows from a document's total surprise; ``passages`` lists the runs with less than one chance in
    twenty: start_byte, end_byte and surprise.

    Whole texts are scored. Null, empty and harmless texts get the score of no evidence. Equal texts get
    equal scores, an empty table gives an empty result, and without toxic labels no word counts. All
    columns are kept; those named score or passages are replaced.
    """
    known = labelled_sample(docs, labels, sample)
    hashes, weights = log_odds(known, docs)
    lookup = Lookup.of(hashes)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {row: (n, [s for *_, s in runs]) for row, n, runs in passages(batch["text"], lookup, weights)}
            counts = np.concatenate([np.diff(w.starts) for w in split_words(batch["text"], True, False)] or [[]])
            scores = [found.get(i, (0, []))[1] for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch["label"].cast(pa.int64()), pa.array(counts, pa.int64()),
                                              pa.array(scores, pa.list_(pa.float64()))], ["label", "words", "scores"])

    examples = [(r["label"], max(r["words"], 1), r["scores"]) for r in
                known.mapInArrow(judged, "label long, words long, scores array<double>").collect()]
    chance = calibrate(examples, sum(n for label, n, _ in examples if label == 0))

    @F.arrow_udf("struct<score:double,passages:array<struct<start_byte:long,end_byte:long,surprise:double>>>")
    def judge(texts: pa.Array) -> pa.Array:
        evidence, spans = np.zeros(len(texts)), [[] for _ in range(len(texts))]
        for row, n, runs in passages(texts, lookup, weights):
            marked = [{"start_byte": a, "end_byte": b, "surprise": chance.surprise(n, score)} for a, b, score in runs]
            evidence[row] = sum(m["surprise"] for m in marked)
            spans[row] = [m for m in marked if m["surprise"] >= np.log(20)]
        span = pa.struct([("start_byte", pa.int64()), ("end_byte", pa.int64()), ("surprise", pa.float64())])
        return pa.StructArray.from_arrays([pa.array(chance.toxic(evidence)), pa.array(spans, pa.list_(span))],
                                          ["score", "passages"])

    others = [c for c in docs.columns if c not in ("score", "passages")]
    return docs.select(*others, judge("text").alias("judged")).select(*others, "judged.score", "judged.passages")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and toxic passages of every document, and whether it was held out from training."""
    labels = table(spark, folder, "labels").where(~held_out(5, 0)).select("doc_id", F.col("toxic").alias("label"))
    scores = score_toxicity(table(spark, folder, "documents").select("doc_id", "text"), labels)
    return scores.select("doc_id", held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
