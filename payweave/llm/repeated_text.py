"""Removal of passages that repeat earlier documents, found by sorting fixed-length strings with equal marks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payweave.llm.common import row_key, table
from payweave.llm.words import blocks, mixed

# A repeat is at least this many bytes long.
LENGTH = 50
# Strings of this many bytes mark the places where texts are compared.
GRAM = 16
# Text in a group of documents.
GROUP_BYTES = 8 << 20
# Suffixes put in order at once, about; equal strings have equal marks and so meet in one turn.
AT_ONCE = 500_000
LAST = np.iinfo(np.int64).max
FIELDS = ("order", "row", "at", "count", "text")


def big_endian(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on, as a number that sorts like them."""
    out, width = data.astype(np.uint64), 1
    while width < 8:
        out = (out[:-width] << np.uint64(8 * width)) | out[width:]
        width *= 2
    return out


def marks(data: np.ndarray, texts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split the start positions of all strings of ``length`` bytes by the mark inside each string.

    A string's mark is the 16 bytes in it with the smallest hash, so equal strings have equal marks
    wherever they stand. Neighbouring strings mostly share one. Returns each mark's hash, and the first
    and last start position of its strings. ``texts`` says where texts start and end; no string crosses.
    """
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = big_endian(data)
    lowest = mixed(words[:-8] * np.uint64(0x9E3779B97F4A7C15) + (words[8:] ^ (words[8:] >> np.uint64(29)))
                   * np.uint64(0xC2B2AE3D27D4EB4F))
    place, width, window = np.arange(len(lowest)), 1, length - GRAM + 1
    while width < window:
        step = min(width, window - width)
        later = lowest[step:] < lowest[:-step]
        lowest = np.where(later, lowest[step:], lowest[:-step])
        place = np.where(later, place[step:], place[:-step])
        width += step
    short = np.zeros(len(data) + 1, np.int64)
    np.add.at(short, np.maximum(texts[1:] - length + 1, texts[:-1]), 1)
    np.add.at(short, texts[1:], -1)
    starts = np.flatnonzero(np.cumsum(short)[:len(place)] == 0)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    place = place[starts]
    new = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    return lowest[starts[new]], starts[new], starts[np.r_[new[1:], len(starts)] - 1]


def repeats_earlier(text: np.ndarray, starts: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether an earlier document has the ``length`` bytes that follow each of ``starts``.

    Puts the suffixes of ``text`` in order, compared as far as ``length`` and then by their document's
    place in ``order``. A suffix's longest previous factor reaches ``length`` if its previous or next
    smaller document in suffix order stands in the same run of equal beginnings. With documents
    ascending in each run, the next smaller one never does, and the previous smaller one does if the
    run starts with a smaller one.
    """
    if not len(starts):
        return np.zeros(0, bool)
    words = big_endian(text)
    keys = [words[starts + at] for at in [*range(0, length - 7, 8), length - 8]]
    suffixes = np.lexsort([order, *reversed(keys)])
    new = np.ones(len(suffixes), bool)
    new[1:] = np.any([k[suffixes[1:]] != k[suffixes[:-1]] for k in keys], axis=0)
    run = np.flatnonzero(new)[np.cumsum(new) - 1]
    found = np.zeros(len(starts), bool)
    found[suffixes] = order[suffixes] > order[suffixes[run]]
    return found


def spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """first, first + 1, ... for each of ``counts``."""
    return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def runs(found: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of true values within stretches of ``counts``: the stretch, the place in it and the length."""
    stretch, place = np.repeat(np.arange(len(counts)), counts), spread(np.zeros(len(counts), np.int64), counts)
    edge = np.ones(len(found), bool)
    edge[1:] = (found[1:] != found[:-1]) | (stretch[1:] != stretch[:-1])
    first = np.flatnonzero(edge)
    size = np.diff(np.r_[first, len(found)])
    hit = found[first] if len(found) else np.zeros(0, bool)
    return stretch[first[hit]], place[first[hit]], size[hit]


def in_order(group: pa.Table) -> pa.Table:
    return group.take(pa.array(np.argsort(group["row_key"].to_numpy(), kind="stable")))


def group_marks(texts: pa.Array, length: int) -> Iterator[tuple]:
    """Marks of a group of texts, block by block: bytes, hashes, first and last starts, row and start of its text."""
    for row, data, at in blocks(texts):
        hashes, first, last = marks(data, at, length)
        text = np.searchsorted(at, first, "right") - 1
        yield data, hashes, first, last, row + text, at[text]


def numbers(table: pa.Table, name: str, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def repeated_text(docs: DataFrame, length: int = LENGTH, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """What remains of each row of ``docs`` (doc_id, text) when text that repeats earlier documents goes.

    Removes every byte covered by a string of ``length`` bytes that also starts in a document with a
    smaller id. All strings are judged on the texts as given, so the first copy stays whole.

    1. Documents are dealt into groups of about ``group_bytes`` by hash. Each group lists its marks.
    2. Marks found in two groups go back to these groups. The rest of the text is compared no further.
    3. Each group compares the strings at marks that several of its documents share. Recurring ones without an earlier copy
       in the group go, with their text, to the task for their mark, which compares them in suffix order.
    4. Each group removes what was found.

    A passage in a third of all documents leaves each group about once, however many copies that holds.
    The texts are shuffled once, into groups; later steps reuse that shuffle.

    A null text counts as empty. Rows with equal ids do not count as earlier than each other, and a null
    id comes after all others. Repeated rows are each returned. An empty table gives an empty result;
    other columns are ignored.

    Returns doc_id, n_bytes, n_removed, n_spans (runs removed), kept_sha256 and kept (the remaining bytes
    as text where whole characters remain, else with replacement marks).
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = -(-size // group_bytes) or 1
    parts = np.uint64(4 * groups)
    texts = docs.select(F.expr(f"pmod(xxhash64(doc_id, text, 1), {groups})").alias("g"), F.col("doc_id").cast("long"),
                        row_key().alias("row_key"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))

    def by_part(hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        part = (hashes >> np.uint64(20)) % parts
        at = np.argsort(part, kind="stable")
        edges = np.flatnonzero(np.r_[True, part[at][1:] != part[at][:-1]]) if len(at) else []
        for places in np.split(at, edges[1:]) if len(at) else ():
            yield int(part[places[0]]), places

    def listed(group: pa.Table) -> pa.Table:
        hashes = np.unique(np.concatenate([m[1] for m in group_marks(group["text"].combine_chunks(), length)]))
        rows = [(p, hashes[places].tobytes()) for p, places in by_part(hashes)]
        return pa.table({"part": pa.array([p for p, _ in rows], pa.int64()),
                         "g": pa.array([group["g"][0].as_py()] * len(rows), pa.int64()),
                         "hashes": pa.array([h for _, h in rows], pa.binary())})

    def recurring(part: pa.Table) -> pa.Table:
        held = [np.frombuffer(h, np.uint64) for h in part["hashes"].to_pylist()]
        found, n = np.unique(np.concatenate(held), return_counts=True)
        found = found[n > 1]
        return pa.table({"g": part["g"], "hashes": pa.array([np.intersect1d(h, found, True).tobytes() for h in held],
                                                            pa.binary())})

    def compared(group: pa.Table, answers: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if not len(group):
            return pa.table(dict.fromkeys(exchanged.names, []), exchanged)
        group, g = in_order(group), group["g"][0].as_py()
        order = group["doc_id"].fill_null(LAST).to_numpy()
        known = np.sort(numbers(answers, "hashes", np.uint64))
        listed_marks = list(group_marks(group["text"].combine_chunks(), length))
        every, row = np.concatenate([m[1] for m in listed_marks]), np.concatenate([m[4] for m in listed_marks])
        sorted_at = np.lexsort([row, every])
        twice = (every[sorted_at][1:] == every[sorted_at][:-1]) & (row[sorted_at][1:] != row[sorted_at][:-1])
        shared = np.unique(every[sorted_at][1:][twice])
        known = np.union1d(known, shared)
        held = []
        for data, hashes, first, last, rows, begin in listed_marks:
            at = np.flatnonzero(np.isin(hashes, known))
            count = last[at] - first[at] + 1
            held.append((hashes[at], rows[at], first[at] - begin[at], count,
                         data[spread(first[at], count + length - 1)]))
        hashes, rows, at, count, text = (np.concatenate(x) for x in zip(*held))
        begin = np.cumsum(count + length - 1) - count - length + 1
        found, first_of = np.zeros(count.sum(), bool), np.cumsum(count) - count
        here = np.isin(hashes, shared)
        turns = np.uint64(1 + count[here].sum() // AT_ONCE)
        for turn in range(int(turns)):
            some = np.flatnonzero(here & (hashes % turns == turn))
            n = count[some]
            found[spread(first_of[some], n)] = repeats_earlier(
                text[spread(begin[some], n + length - 1)], spread(np.cumsum(n + length - 1) - n - length + 1, n),
                np.repeat(order[rows[some]], n), length)
        stretch, place, size = runs(found, count)
        out.append((g % int(parts), g, b"", rows[stretch].tobytes(), (at[stretch] + place).tobytes(), size.tobytes(), b""))
        stretch, place, size = runs(~found, count)
        for part, some in by_part(hashes[stretch]):
            s, p, n = stretch[some], place[some], size[some]
            out.append((part, g, order[rows[s]].tobytes(), rows[s].tobytes(), (at[s] + p).tobytes(), n.tobytes(),
                        text[spread(begin[s] + p, n + length - 1)].tobytes()))
        return pa.table([pa.array(c) for c in zip(*out)], schema=exchanged)

    def searched(part: pa.Table) -> pa.Table:
        done = part.filter(pa.compute.equal(pa.compute.binary_length(part["text"]), 0))
        open_ = part.filter(pa.compute.greater(pa.compute.binary_length(part["text"]), 0))
        out = [tuple(r[c] for c in found_in.names) for r in done.select(found_in.names).to_pylist()]
        if len(open_):
            order, rows, at, count = (numbers(open_, c) for c in FIELDS[:4])
            text = numbers(open_, "text", np.uint8)
            group = np.repeat(open_["g"].to_numpy(), [len(r) // 8 for r in open_["row"].to_pylist()])
            begin = np.cumsum(count + length - 1) - count - length + 1
            found = repeats_earlier(text, spread(begin, count), np.repeat(order, count), length)
            stretch, place, size = runs(found, count)
            for g in np.unique(group[stretch]):
                here = group[stretch] == g
                out.append((int(g), rows[stretch][here].tobytes(), (at[stretch] + place)[here].tobytes(),
                            size[here].tobytes()))
        return pa.table([pa.array(c) for c in zip(*out)] or [[]] * 4, schema=found_in)

    def removed(group: pa.Table, found: pa.Table) -> pa.Table:
        group = in_order(group)
        rows, at, count = (numbers(found, c) for c in FIELDS[1:4])
        by_row = np.argsort(rows, kind="stable")
        rows, at, count = rows[by_row], at[by_row], count[by_row]
        edges = np.searchsorted(rows, np.arange(len(group) + 1))
        out: dict[str, list] = {c: [] for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")}
        for i, text in enumerate(group["text"].to_pylist()):
            kept, spans = text, 0
            if edges[i] < edges[i + 1]:
                here = slice(edges[i], edges[i + 1])
                change = np.bincount(at[here], minlength=len(text) + 1) - np.bincount(
                    at[here] + count[here] + length - 1, minlength=len(text) + 1)
                gone = np.cumsum(change)[:-1] > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            for name, value in zip(out, (len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(),
                                         kept.decode("utf-8", "replace"))):
                out[name].append(value)
        return pa.table({"doc_id": group["doc_id"]} | out, schema=result)

    exchanged = pa.schema([("part", pa.int64()), ("g", pa.int64()), *((c, pa.binary()) for c in FIELDS)])
    found_in = pa.schema([("g", pa.int64()), *((c, pa.binary()) for c in FIELDS[1:4])])
    result = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                        ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.string())])
    grouped = texts.groupBy("g")
    known = (grouped.applyInArrow(listed, "part long, g long, hashes binary").groupBy("part")
             .applyInArrow(recurring, "g long, hashes binary"))
    sent = grouped.cogroup(known.groupBy("g")).applyInArrow(
        compared, "part long, g long, order binary, row binary, at binary, count binary, text binary")
    found = sent.groupBy("part").applyInArrow(searched, "g long, row binary, at binary, count binary")
    return grouped.cogroup(found.groupBy("g")).applyInArrow(
        removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string")


def repeated_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier ones, and the digest of what remains."""
    return repeated_text(table(spark, folder, "documents")).drop("kept")
