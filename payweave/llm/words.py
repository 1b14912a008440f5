"""Vectorised splitting of Arrow text columns into hashed words."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes handled at once; a longer text is handled alone.
BLOCK = 1 << 20
FACTOR = 0x9E3779B97F4A7C15
BLANK, LETTER, MARK = 0, 1, 2


def byte_classes() -> np.ndarray:
    """The class of each byte: ASCII white space and controls, letters and digits (all of UTF-8's upper half), marks."""
    classes = np.full(256, MARK, np.uint8)
    classes[:33] = BLANK
    classes[128:] = LETTER
    for first, last in ("09", "AZ", "az"):
        classes[ord(first):ord(last) + 1] = LETTER
    return classes


def powers(factor: int, n: int) -> np.ndarray:
    """1, factor, factor ** 2, ... modulo 2 ** 64."""
    out = np.ones(n, np.uint64)
    out[1:] = np.uint64(factor % (1 << 64))
    return np.multiply.accumulate(out)


def blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts: the first row, their bytes, and where each text starts (with the end)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + BLOCK, "right")) - 1)
        yield row, data[ends[row]:ends[last]], ends[row:last + 1] - ends[row]
        row = last


def mixed(sums: np.ndarray) -> np.ndarray:
    """Spread the bits of polynomial sums, which are close for close strings."""
    sums = (sums ^ (sums >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return sums ^ (sums >> np.uint64(32))


class Words(NamedTuple):
    """The words of a run of whole texts."""

    row: int  # the run's first row
    first: np.ndarray  # where each word starts in the run's bytes
    last: np.ndarray  # and ends
    texts: np.ndarray  # where each text starts in the run's bytes, and the end
    starts: np.ndarray  # each text's first word, and the number of words
    sums: np.ndarray
    down: np.ndarray

    def hashes(self) -> np.ndarray:
        return mixed((self.sums[self.last] - self.sums[self.first]) * self.down[self.first])

    def stems(self, length: int) -> np.ndarray:
        """Hashes of the words' first ``length`` bytes; a word that is no longer keeps its own hash."""
        longer = self.last - self.first > length
        end = np.where(longer, self.first + length, self.last)
        return mixed((self.sums[end] - self.sums[self.first]) * self.down[self.first] + longer.astype(np.uint64))

    def of_text(self) -> np.ndarray:
        """The text each word is in, counted from the run's first."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def split_words(texts: pa.Array, fold: bool, marks: bool) -> Iterator[Words]:
    """The words of ``texts``, a run of whole texts at a time. Null counts as empty.

    A word is a run of letters and digits. With ``fold``, A-Z count as a-z. With ``marks``, a run of
    other characters is a word too. Each prefix of a run has one polynomial sum, and a word's hash is
    the difference between its ends, so no word is handled by itself.
    """
    classes = byte_classes()
    values = np.arange(1, 257, dtype=np.uint64)
    if fold:
        values[65:91] += np.uint64(32)
    up, down = powers(FACTOR, BLOCK), powers(pow(FACTOR, -1, 1 << 64), BLOCK)
    for row, data, texts_at in blocks(texts):
        if len(data) >= len(up):
            up, down = powers(FACTOR, len(data) + 1), powers(pow(FACTOR, -1, 1 << 64), len(data) + 1)
        kind = classes[data]
        new = np.ones(len(data), bool)
        new[1:] = kind[1:] != kind[:-1]
        new[texts_at[texts_at < len(data)]] = True
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(data))[:len(first)]
        keep = kind[first] != BLANK if marks else kind[first] == LETTER
        first, last = first[keep], last[keep]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[:len(data)], out=sums[1:])
        yield Words(row, first, last, texts_at, np.searchsorted(first, texts_at), sums, down)
