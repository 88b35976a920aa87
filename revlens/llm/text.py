"""Column-at-a-time word splitting and hashing of Arrow string columns.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; only A-Z are folded to lower case.  All of these
are single bytes in UTF-8, so the functions work on the encoded bytes of a whole
column at once and never build Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"  # for Spark's regular expressions
# Odd 64-bit constants of the rolling and mixing steps.
BASE = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * STEP
    h = h ^ (h >> np.uint64(29))
    h = h * BASE
    return h ^ (h >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        steps = np.full(size, BASE)
        back = np.full(size, np.uint64(pow(int(BASE), -1, 1 << 64)))
        steps[0] = back[0] = 1
        _powers, _inverses = np.multiply.accumulate(steps), np.multiply.accumulate(back)
    return _powers, _inverses


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and n + 1 offsets of a string column; null counts as empty."""
    column = pa.concat_arrays([column.cast(pa.large_string()).fill_null("")])
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each take about ``size`` bytes; one longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = string_buffers(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


class Words:
    """The words of a string column: where each starts and ends, and its 64-bit hash.

    ``first[i]:first[i + 1]`` are the words of text i.
    """

    def __init__(self, column: pa.Array, fold: bool = True):
        data, self.offsets = string_buffers(column)
        if fold:
            data = data + ((data - np.uint8(65)) < 26).view(np.uint8) * np.uint8(32)
        self.data = data
        gap = (data == 32) | ((data - np.uint8(9)) < 5)
        opens, closes = np.ones(len(data) + 1, bool), np.ones(len(data) + 1, bool)
        opens[1:-1] = gap[:-1]
        closes[:-2] = gap[1:]
        opens[self.offsets] = True
        closes[self.offsets[1:] - 1] = True
        word = ~gap
        self.starts = np.flatnonzero(word & opens[:-1])
        self.ends = np.flatnonzero(word & closes[:-1]) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.gap = gap

    def hashes(self) -> np.ndarray:
        if not len(self.starts):
            return np.empty(0, np.uint64)
        up, down = powers(len(self.data))
        values = (self.data.astype(np.uint64) + np.uint64(1)) * up[: len(self.data)]
        values[self.gap] = 0
        return mix(np.add.reduceat(values, self.starts) * down[self.starts])


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring hashes, in order."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.full(n, np.uint64(size))
    for i in range(size):
        out = out * STEP + hashes[i: i + n]
    return mix(out)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words.

    A shorter text gives its whole word sequence as one run; a text without
    words gives an empty set.
    """
    words = Words(column)
    hashes = words.hashes()
    runs = windows(hashes, size)
    for a, b in zip(words.first[:-1], words.first[1:]):
        yield np.unique(runs[a: b - size + 1]) if b - a >= size else windows(hashes[a:b], max(b - a, 1))
