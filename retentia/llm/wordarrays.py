"""Whole columns of texts as NumPy arrays: word boundaries and hashes without a loop over words.

A column of strings arrives from Arrow as one byte buffer.  Words are maximal
runs of bytes other than space and the control characters 0x09 to 0x0D, found
for the whole buffer at once; their 64-bit hashes come from running sums over
the bytes, so the cost per byte is a few vector operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1_000_000
#: Words are hashed in runs of about this many bytes, which bounds the sums held at once.
HASHED_BYTES = 1 << 18

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[65:91] += 32

#: An odd multiplier and its inverse modulo 2**64, for running sums over bytes.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n - 1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of several texts: text i has the words first[i] up to first[i + 1]."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; with lower, A to Z count as a to z."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        out = np.empty(len(self.start), np.uint64)
        begin = 0
        while begin < len(out):
            at = self.start[begin]
            stop = max(int(np.searchsorted(self.end, at + HASHED_BYTES, "right")), begin + 1)
            start, end = self.start[begin:stop] - at, self.end[begin:stop] - at
            codes = (_LOWER if lower else _SAME)[self.data[at : at + end[-1]]]
            n = len(codes)
            sums = np.zeros(n + 1, np.uint64)
            np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _power(_BASE, n), out=sums[1:])
            out[begin:stop] = mix((sums[end] - sums[start]) * _power(_INVERSE, n)[start])
            begin = stop
        return out


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in pieces of bounded text size, in order."""
    sizes = np.frombuffer(_offsets(batch.column(column))[0], np.int64)
    begin = 0
    while begin < batch.num_rows:
        stop = int(np.searchsorted(sizes, sizes[begin] + SLICE_BYTES, "right")) - 1
        stop = min(max(stop, begin + 1), batch.num_rows)
        yield batch.slice(begin, stop - begin)
        begin = stop


def _offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets (from the column's own start) and bytes of a string column; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return np.ascontiguousarray(at - at[0]), data


def words(texts: pa.Array) -> Words:
    """Word boundaries of a column of texts; null and empty texts have no words."""
    offsets, data = _offsets(texts)
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_IS_SPACE[data], out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[1 + edges]  # a word does not run on into the next text
    ends[edges - 1] = inside[edges]
    start = np.flatnonzero(begins)
    return Words(data, offsets, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def windows(found: Words, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in the array of words) at which length words of one text begin, and the windows' hashes."""
    n = len(hashes)
    if n < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    step = _power(_BASE, n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * step, out=sums[1:])
    room = np.repeat(found.first[1:], found.counts) - np.arange(n)
    at = np.flatnonzero(room >= length)
    return at, mix((sums[at + length] - sums[at]) * _power(_INVERSE, n)[at] + np.uint64(length))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which of the 64-bit keys occur more than once.

    A count by the keys' low bits first sets apart those that are certainly
    alone, so that only the few others have to be sorted.
    """
    out = np.zeros(len(keys), bool)
    low = (keys & np.uint64((1 << max(10, int(len(keys)).bit_length() + 1)) - 1)).astype(np.int64)
    maybe = np.flatnonzero(np.bincount(low)[low] > 1) if len(keys) else np.zeros(0, np.int64)
    order = maybe[np.argsort(keys[maybe], kind="stable")]
    same = keys[order[1:]] == keys[order[:-1]]
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def covered(size: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of size places lie in a window of the given length that begins at one of the starts."""
    edge = np.bincount(starts, minlength=size + length) - np.bincount(starts + length, minlength=size + length)[: size + length]
    return np.cumsum(edge)[:size] > 0


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive bounds."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[bounds])
