"""Alignment of two tokenizers over the same texts, by divide and conquer at the byte offsets where both end a token."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payweave.llm.common import stored, table

# The default tokenizers' files, and how the byte-level one splits a text before it merges bytes.
BYTE_LEVEL, SENTENCE_PIECE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Where a text can be cut without changing its tokens: one space between two characters that are none.
# Both tokenizers start a token there, with the space.
CUT = re.compile(r"(?<=\S) (?=\S)")
# Characters aligned at once. A longer text is cut.
BLOCK = 1 << 20
# A pair of tokens is one number: A's id * PAIR + B's.
PAIR = 1 << 20
LINKS = "array<struct<pair: bigint, times: bigint>>"


class Aligned(NamedTuple):
    """A text in both tokenizers."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str  # a1,a2|b1;a3|b2,b3: the ids between shared cuts
    pairs: np.ndarray  # overlapping tokens
    times: np.ndarray  # and how often they do


NOTHING = Aligned(0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64))


def shared_cuts(a: np.ndarray, b: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Which of the ascending token ends ``a`` are in ``b`` too, given the number of ``a`` up to each text's end.

    Texts end alike. Inside each one, the end nearest to the middle that bisecting finds in ``b`` cuts it in
    two, and the halves are cut in turn; a stretch without a shared end is left whole. All stretches of one
    depth are searched together.
    """
    shared = np.zeros(len(a), bool)
    shared[texts - 1] = True
    start, stop = np.append(0, texts[:-1]), texts - 1
    while len(start := start[ahead := start < stop]):
        stop = stop[ahead]
        cut, middle, step = np.full(len(start), -1), (start + stop) // 2, 0
        left = np.arange(len(start))
        while len(left):
            for at in (middle[left] + step, middle[left] - step - 1):
                at = np.clip(at, start[left], stop[left] - 1)
                hit = b[np.searchsorted(b, a[at])] == a[at]
                cut[left[hit]] = at[hit]
            step += 1
            left = left[(cut[left] < 0) & ((middle[left] + step < stop[left]) | (middle[left] - step > start[left]))]
        found = cut >= 0
        shared[cut[found]] = True
        start, stop = np.append(start[found], cut[found] + 1), np.append(cut[found], stop[found])
    return shared


class Tokenizers:
    """A byte-level tokenizer A and a sentence-piece tokenizer B."""

    def __init__(self, byte_level: str, sentence_piece: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(byte_level, "rb") as file:
            ranks = {base64.b64decode(token): int(i) for token, i in map(bytes.split, file)}
        self.a = Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=sentence_piece)
        self.b_bytes = [bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_lengths[list(ranks.values())] = list(map(len, ranks))
        self.b_lengths = np.array(list(map(len, self.b_bytes)))
        # Each id as text, before another one of its group and as the last one.
        self.a_names = np.array([[f"{i}{mark}" for i in range(len(self.a_lengths))] for mark in ",|"], object)
        self.b_names = np.array([[f"{i}{mark}" for i in range(len(self.b_bytes))] for mark in ",;"], object)

    def encoded(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of each text after a space; none where a tokenizer's bytes differ from it."""
        a, b = [self.a.encode_ordinary(" " + text) for text in texts], self.b.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            if not text or not (b"".join([self.b_bytes[k] for k in b[i]]) == (" " + text).encode()
                                == self.a.decode_bytes(a[i])):
                a[i], b[i] = [], []
        return a, b

    def align(self, texts: list[str]) -> list[Aligned]:
        """Each of ``texts`` in both tokenizers."""
        every_a, every_b = self.encoded(texts)
        full = [i for i, ids in enumerate(every_a) if ids]
        if not full:
            return [NOTHING] * len(texts)
        ids_a, ids_b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (every_a, every_b))
        texts_a, texts_b = (np.cumsum([len(ids[i]) for i in full]) for ids in (every_a, every_b))
        a, b = np.cumsum(self.a_lengths[ids_a]), np.cumsum(self.b_lengths[ids_b])
        last_a = shared_cuts(a, b, texts_a)
        last_b = np.zeros(len(b), bool)
        last_b[np.searchsorted(b, a[last_a])] = True

        # Written out, a token of A follows all of B's in earlier groups, and one of B all of A's up to its own group.
        before_b = np.append(0, np.flatnonzero(last_b) + 1)[np.cumsum(last_a) - last_a]
        before_a = (np.flatnonzero(last_a) + 1)[np.cumsum(last_b) - last_b]
        written = np.empty(len(a) + len(b), object)
        written[np.arange(len(a)) + before_b] = self.a_names[last_a.astype(int), ids_a]
        written[np.arange(len(b)) + before_a] = self.b_names[last_b.astype(int), ids_b]
        written = written.tolist()

        # Between two neighbouring ends of either one lies the overlap of exactly one pair of tokens.
        order = np.argsort(np.concatenate([a, b[~last_b]]), kind="stable")
        from_a = order < len(a)
        ends_b, ends_text = ~from_a, np.zeros(len(order), bool)
        ends_b[from_a] = last_a
        ends_text[np.flatnonzero(from_a)[texts_a - 1]] = True
        of_text, of_a, of_b = (np.cumsum(ended) - ended for ended in (ends_text, from_a, ends_b))
        keys = np.sort((of_text * PAIR + ids_a[of_a]) * PAIR + ids_b[of_b])
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        times, keys = np.diff(np.append(first, len(keys))), keys[first]
        pairs, links = keys % PAIR ** 2, np.searchsorted(keys // PAIR ** 2, np.arange(len(full) + 1))

        out, groups = [NOTHING] * len(texts), np.append(0, np.cumsum(last_a)[texts_a - 1])
        texts_a, texts_b = np.append(0, texts_a), np.append(0, texts_b)
        for k, i in enumerate(full):
            text = "".join(written[texts_a[k] + texts_b[k]:texts_a[k + 1] + texts_b[k + 1]])[:-1]
            part = slice(links[k], links[k + 1])
            out[i] = Aligned(len(every_a[i]), len(every_b[i]), int(groups[k + 1] - groups[k]), text, pairs[part], times[part])
        return out

    def align_long(self, text: str) -> Aligned:
        """A text that is aligned in blocks, each of which lists its own links."""
        found, start = [], 0
        while start < len(text):
            cut = CUT.search(text, start + BLOCK)
            end = cut.start() if cut else len(text)
            found += self.align([text[start:end]])
            start = end + 1
        if not all(block.n_a for block in found):
            return NOTHING
        return Aligned(*(sum(block[k] for block in found) for k in range(3)), ";".join(block.groups for block in found),
                       *(np.concatenate([block[k] for block in found]) for k in (4, 5)))


def runs(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Texts to align together: as many as have ``BLOCK`` characters, or a longer one alone."""
    start, size = 0, 0
    for at, text in enumerate(texts):
        if size and size + len(text) > BLOCK:
            yield start, at
            start, size = at, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def align_tokenizers(docs: DataFrame, byte_level: str | None = None, sentence_piece: str | None = None) -> DataFrame:
    """Each text of ``docs`` in two tokenizers, in groups between the byte offsets where both end a token.

    ``byte_level`` (ranks) and ``sentence_piece`` are the tokenizers' files, which every executor can open; by
    default those in the folder that TOKENIZER_DIR names there. Texts are encoded after a space.

    Returns doc_id, n_a, n_b, n_groups, groups (as ``a1,a2|b1;a3|b2,b3``) and links: pairs of overlapping
    tokens and how often they overlap. Texts over ``BLOCK`` characters may list a pair more than once.

    Null and empty texts, and those that a tokenizer doesn't give back byte for byte, have no tokens: zeros
    and empties. Repeated rows stay, other columns are ignored, and an empty table gives no rows. Long texts
    are cut where both tokenizers cut them anyway, so memory doesn't grow with them but for their groups.
    """
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = os.environ.get("TOKENIZER_DIR", "")
        both = Tokenizers(byte_level or os.path.join(folder, BYTE_LEVEL),
                          sentence_piece or os.path.join(folder, SENTENCE_PIECE))
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            for start, stop in runs(texts):
                long = len(texts[start]) > BLOCK
                found = [both.align_long(texts[start])] if long else both.align(texts[start:stop])
                ends = pa.array([0, *accumulate(len(text.pairs) for text in found)], pa.int32())
                links = pa.StructArray.from_arrays([np.concatenate([text[k] for text in found]) for k in (4, 5)],
                                                   ["pair", "times"])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][start:stop], *(pa.array([text[k] for text in found]) for k in range(4)),
                     pa.ListArray.from_arrays(ends, links)], ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        aligned, f"doc_id {key}, n_a long, n_b long, n_groups long, groups string, links {LINKS}")


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with how well its links agree with the whole corpus, in place of ``links``.

    Adds n_links, n_best (links to the token of A that their token of B is most often linked to, ties
    included) and count_sum (how often the corpus holds each link's pair, over all links). Pairs are counted
    in each document before they are exchanged. A token of B has at most as many pairs as A has ids.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "alignment")
    links = rows.select("row", F.inline("links"))
    same_b = Window.partitionBy(F.col("pair") % PAIR)
    pairs = (links.groupBy("pair").agg(F.sum("times").alias("count"))
             .withColumn("best", (F.col("count") == F.max("count").over(same_b)).cast("long")))
    sums = (links.join(pairs, "pair").groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.col("times") * F.col("best")).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum")))
    return rows.drop("links").join(sums, "row", "left").drop("row").fillna(0, ["n_links", "n_best", "count_sum"])


def alignments_job(spark: SparkSession, folder: str) -> DataFrame:
    """How the documents' tokens in two public tokenizers fit together, with a digest of each one's groups."""
    aligned = align_tokenizers(table(spark, folder, "documents")).withColumn(
        "groups_sha256", F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise(""))
    return score_links(aligned.drop("groups")).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best",
                                                      "count_sum", "groups_sha256")
