"""Cuckoo filters over arrays of 64-bit hashes.

A filter holds a 16-bit mark of each key in one of two buckets of four cells. It
answers "never seen" with certainty and "seen" with a small error, and keys can
be removed again.
"""

from __future__ import annotations

import numpy as np

CELLS = 4
LOAD = 0.8
ROUNDS = 500


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


def marks_and_buckets(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    h = mixed(hashes.astype(np.uint64))
    return (h >> np.uint64(48)).astype(np.uint16) | np.uint16(1), (h & np.uint64(buckets - 1)).astype(np.int64)


def other_bucket(bucket: np.ndarray, mark: np.ndarray, buckets: int) -> np.ndarray:
    return bucket ^ (mixed(mark.astype(np.uint64)) & np.uint64(buckets - 1)).astype(np.int64)


def build(hashes: np.ndarray) -> np.ndarray:
    """A filter of the given hashes, sized to them; an array of buckets x cells, 0 where empty."""
    buckets = 1 << max(0, int(np.ceil(np.log2(max(1, len(hashes)) / (CELLS * LOAD)))))
    while (cells := filled(hashes, buckets)) is None:
        buckets *= 2
    return cells


def filled(hashes: np.ndarray, buckets: int) -> np.ndarray | None:
    """Put all marks in; each round every bucket takes one, and a full one evicts another to its second bucket."""
    cells = np.zeros((buckets, CELLS), np.uint16)
    marks, at = marks_and_buckets(hashes, buckets)
    for turn in range(ROUNDS + len(hashes) // buckets):
        if not len(marks):
            return cells
        order = np.argsort(at, kind="stable")
        marks, at = marks[order], at[order]
        first = np.r_[True, at[1:] != at[:-1]]
        mark, bucket = marks[first], at[first]
        empty = cells[bucket] == 0
        full = ~empty.any(1)
        cell = np.where(full, (mark + turn) % CELLS, empty.argmax(1))
        evicted = cells[bucket, cell][full]
        cells[bucket, cell] = mark
        marks = np.concatenate([marks[~first], evicted])
        at = np.concatenate([at[~first], other_bucket(bucket[full], evicted, buckets)])
    return None


def contains(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    marks, at = marks_and_buckets(hashes, len(cells))
    other = other_bucket(at, marks, len(cells))
    return ((cells[at] == marks[:, None]) | (cells[other] == marks[:, None])).any(1)


def remove(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A filter without one mark of each hash; the hashes must be in it."""
    cells = cells.copy()
    for mark, at in zip(*marks_and_buckets(hashes, len(cells)), strict=True):
        for bucket in (at, int(other_bucket(np.array([at]), np.array([mark]), len(cells))[0])):
            if len(found := np.flatnonzero(cells[bucket] == mark)):
                cells[bucket, found[0]] = 0
                break
    return cells
