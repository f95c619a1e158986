"""Hashes of words and of word windows, computed for whole Arrow text columns at once.

Words are maximal runs of characters other than ASCII white space.  A word's hash is a
polynomial over its bytes and a window's hash a polynomial over its words' hashes, both modulo
2**64; differences of running sums give every one of them without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once; a single longer text still makes one slice.
SLICE_BYTES = 1 << 20

WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**64, size=256, dtype=np.uint64)
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64, at least ``size`` of them."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        factors = np.full(size + size // 4, base, dtype=np.uint64)
        factors[0] = 1
        table = _powers[base] = np.multiply.accumulate(factors)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection of 64-bit numbers)."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """The polynomial hash of ``codes[start:end]`` for every range."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _power_table(base, len(codes) + 1)[:len(codes)], out=sums[1:])
    inverse = _power_table(pow(base, -1, 2**64), len(codes) + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts])


@dataclass
class Words:
    """The words of a slice of texts."""

    data: np.ndarray     # the texts' bytes
    starts: np.ndarray   # first byte of each word
    ends: np.ndarray     # byte after each word
    first: np.ndarray    # first word of each text, and the number of words
    bounds: np.ndarray   # first byte of each text, and the number of bytes
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all windows of ``size`` words inside one text, and their hashes."""
        counts = self.counts()
        last = np.repeat(self.first[1:], counts) - size
        at = np.flatnonzero(np.arange(len(self.hashes)) <= last)
        return at, _range_hashes(self.hashes, at, at + size, _WORD_BASE)

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of word ranges; a range of ``size`` words hashes as a window does."""
        return _range_hashes(self.hashes, starts, ends, _WORD_BASE)


def words_of(texts: pa.Array | pa.ChunkedArray, fold_case: bool = False) -> Words:
    """Find and hash the words of all ``texts`` (null: no words)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    letter = ~WHITE[data]
    start, end = letter.copy(), letter.copy()
    start[1:] &= ~letter[:-1]
    end[:-1] &= ~letter[1:]
    filled = bounds[:-1][np.diff(bounds) > 0]
    start[filled] = letter[filled]
    closing = bounds[1:][np.diff(bounds) > 0] - 1
    end[closing] = letter[closing]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    codes = _BYTE_CODES[LOWER[data] if fold_case else data]
    return Words(data, starts, ends, np.searchsorted(starts, bounds), bounds,
                 _range_hashes(codes, starts, ends, _BYTE_BASE))


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        totals = np.cumsum(sizes)
        start = 0
        while start < len(sizes):
            before = totals[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(totals, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
