"""Static binary-fuse filters: a set of 64-bit keys in about 18 bits a key, never a false negative.

A key's 16-bit fingerprint is the exclusive or of three cells in neighbouring segments.  The
cells are found by peeling: keys that own a cell alone are taken out, all at once, until none is left,
and are filled in back to front.
"""

from __future__ import annotations

import math

import numpy as np

from scriptorium.llm.wordhash import mix


def _cells(keys: np.ndarray, seed: int, segment: int, span: int) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix(keys ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64))
    mask = np.uint64(segment - 1)
    first = ((hashes >> np.uint64(32)) * np.uint64(span)) >> np.uint64(32)
    second = (first + np.uint64(segment)) ^ ((hashes >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * segment)) ^ (hashes & mask)
    prints = (mix(hashes) & np.uint64(0xFFFF)).astype(np.uint16)
    return np.stack([first, second, third]).astype(np.int64), prints


def build_filter(keys: np.ndarray) -> tuple[int, int, int, np.ndarray]:
    """The filter of a set of keys: seed, segment length, span of first cells, cells."""
    keys = np.unique(keys.astype(np.uint64))
    size = max(len(keys), 2)
    segment = min(1 << 18, 1 << int(math.log(size) / math.log(3.33) + 2.25))
    capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(size))
    span = max(1, math.ceil(capacity / segment) - 2) * segment
    for seed in range(1, 1000):
        cells, prints = _cells(keys, seed, segment, span)
        counts = np.bincount(cells.ravel(), minlength=span + 2 * segment)
        owners = np.zeros(len(counts), dtype=np.int64)
        for row in cells:
            np.bitwise_xor.at(owners, row, np.arange(len(keys)))
        peeled, single = [], np.flatnonzero(counts == 1)
        while len(single):
            taken, place = np.unique(owners[single], return_index=True)
            peeled.append((taken, single[place]))
            touched = cells[:, taken]
            np.subtract.at(counts, touched.ravel(), 1)
            np.bitwise_xor.at(owners, touched.ravel(), np.tile(taken, 3))
            touched = np.unique(touched)
            single = touched[counts[touched] == 1]
        if sum(len(taken) for taken, _ in peeled) == len(keys):
            table = np.zeros(len(counts), dtype=np.uint16)
            for taken, own in reversed(peeled):
                table[own] = prints[taken] ^ np.bitwise_xor.reduce(table[cells[:, taken]], axis=0)
            return seed, segment, span, table
    raise RuntimeError("no seed gives a filter")


def may_contain(keys: np.ndarray, seed: int, segment: int, span: int, table: np.ndarray) -> np.ndarray:
    """True for every key of the filter's set, and for one in 65,536 others."""
    cells, prints = _cells(keys.astype(np.uint64), seed, segment, span)
    return np.bitwise_xor.reduce(table[cells], axis=0) == prints
