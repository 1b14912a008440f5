"""Packing documents into fixed-length training sequences by conflict-constrained best fit."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payweave.llm.common import row_key, table

# Bytes in a sequence. Each piece of text takes one more byte, for the mark that ends it.
CAPACITY = 8192
# Documents packed together: enough to fill sequences well, few enough to search them quickly.
WINDOW = 2048
# Bytes of text that close a window early.
WINDOW_BYTES = 64 << 20


def cut(text: bytes, most: int) -> list[tuple[int, int]]:
    """Start and end of the pieces of at most ``most`` bytes that make up ``text``, no character split."""
    pieces, start = [], 0
    while len(text) - start > most:
        end = start + most
        while text[end] & 0xC0 == 0x80:
            end -= 1
        pieces.append((start, end))
        start = end
    return [*pieces, (start, len(text))]


def best_fit(items: list[tuple[int, object, object]], capacity: int) -> list[int]:
    """The bin of each item (size, source, cluster), sizes at most ``capacity``.

    Items go in by falling size. Open bins are ordered by what is left in them, and each carries two
    bitmaps: the sources and the duplicate clusters it holds. An item starts at the tightest bin with
    room and moves on to the next until one has neither its source nor its cluster; if none is left, it
    opens a bin. A null source or cluster conflicts with nothing.
    """
    repeated = [{v for v, n in Counter(x[k] for x in items).items() if n > 1 and v is not None} for k in (1, 2)]
    source_bit, cluster_bit = ({v: 1 << i for i, v in enumerate(values)} for values in repeated)
    bins: list[tuple[int, int]] = []
    sources, clusters, placed = [], [], [0] * len(items)
    for i in sorted(range(len(items)), key=lambda i: -items[i][0]):
        size, source, cluster = items[i]
        source, cluster = source_bit.get(source, 0), cluster_bit.get(cluster, 0)
        at = bisect_left(bins, (size, -1))
        while at < len(bins) and (sources[bins[at][1]] & source or clusters[bins[at][1]] & cluster):
            at += 1
        if at < len(bins):
            left, b = bins.pop(at)
        else:
            left, b = capacity, len(sources)
            sources.append(0)
            clusters.append(0)
        sources[b] |= source
        clusters[b] |= cluster
        placed[i] = b
        if left > size:
            insort(bins, (left - size, b))
    return placed


def pack(docs: DataFrame, capacity: int = CAPACITY, window: int = WINDOW, cluster: Column | None = None,
         window_bytes: int = WINDOW_BYTES) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text, source) into sequences of ``capacity`` bytes.

    No sequence holds two pieces of the same source or of the same cluster of duplicates; ``cluster``
    says which cluster a row is in (by default rows with equal texts are). Texts too long for a sequence
    are cut into pieces between characters, so that all text is packed. Documents are dealt out by hash,
    which spreads sources and copies evenly, and packed ``window`` at a time, or fewer once they have
    ``window_bytes``, so that a task's memory depends neither on the size of the corpus nor on long texts
    coming together. Only the last few sequences of a window stay part-filled.

    Null and empty texts give one piece of no bytes. A null source or cluster conflicts with nothing.
    Repeated rows are packed each time. An empty table gives an empty result. Other columns are ignored.

    Returns a row for each piece: bin_id, slot (its place in the sequence), doc_id, source, piece (its
    place in the document), start_byte, n_bytes and text.
    """
    cluster = F.xxhash64("text") if cluster is None else cluster

    def packed(rows: list[dict], first_bin: int) -> tuple[pa.RecordBatch, int]:
        pieces = [(r, k, a, b) for r in rows for k, (a, b) in enumerate(cut(r["text"], capacity - 1))]
        bins = best_fit([(b - a + 1, r["source"], r["cluster"]) for r, _, a, b in pieces], capacity)
        order = sorted(range(len(pieces)), key=bins.__getitem__)
        slots, seen = [], Counter()
        for i in order:
            slots.append(seen[bins[i]])
            seen[bins[i]] += 1
        columns = {
            "bin_id": pa.array([first_bin + bins[i] for i in order], pa.int64()), "slot": pa.array(slots, pa.int32()),
            "doc_id": pa.array([pieces[i][0]["doc_id"] for i in order], pa.int64()),
            "source": pa.array([pieces[i][0]["source"] for i in order], pa.string()),
            "piece": pa.array([pieces[i][1] for i in order], pa.int32()),
            "start_byte": pa.array([pieces[i][2] for i in order], pa.int64()),
            "n_bytes": pa.array([pieces[i][3] - pieces[i][2] for i in order], pa.int64()),
            "text": pa.array([pieces[i][0]["text"][pieces[i][2]:pieces[i][3]] for i in order], pa.binary()),
        }
        return pa.RecordBatch.from_pydict(columns), first_bin + len(seen)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, next_bin = [], 0, TaskContext.get().partitionId() << 40
        for batch in batches:
            for row in batch.to_pylist():
                rows.append(row)
                held += len(row["text"])
                if len(rows) == window or held >= window_bytes:
                    out, next_bin = packed(rows, next_bin)
                    yield out
                    rows, held = [], 0
        if rows:
            yield packed(rows, next_bin)[0]

    dealt = (docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), cluster.alias("cluster"),
                         F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"), row_key().alias("place"))
             .repartition("place").sortWithinPartitions("place"))
    schema = ("bin_id long, slot int, doc_id long, source string, piece int, start_byte long, n_bytes long, "
              "text binary")
    return dealt.mapInArrow(windows, schema).withColumn("text", F.col("text").cast("string"))


def packed_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences, one row for each piece of text."""
    return pack(table(spark, folder, "documents"))
