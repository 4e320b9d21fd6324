"""Word shingles of texts and their SetSketch registers, for many texts at once.

Each element of a set sends a Poisson stream of points to the registers; a
register keeps its earliest point, on an exponential scale. The registers of a
union are the larger of each pair, and two sets agree in a register about as
often as they share elements.
"""

from __future__ import annotations

import numpy as np

WORDS = 5
REGISTERS, ROWS = 240, 6  # registers, and how many of them make a band
BASE = 1.02  # the exponential scale of a register
SCALE = 50.0
TOP = 65534
SURE = 12.5  # difference in log likelihood of five standard deviations

U = np.uint64
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
FACTOR = 0x9E3779B97F4A7C15
PLACES = np.array([pow(0xD6E8FEB86659FD93, k + 1, 1 << 64) for k in range(WORDS)], np.uint64)
SPELL = 1 << 20  # positions for which powers are kept at once


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


LETTERS = mixed(np.arange(1, 257, dtype=np.uint64) * U(FACTOR))
POWERS = np.multiply.accumulate(np.r_[U(1), np.full(SPELL, FACTOR, np.uint64)])
INVERSE = np.multiply.accumulate(np.r_[U(1), np.full(SPELL, pow(FACTOR, -1, 1 << 64), np.uint64)])


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words between ASCII white space, A-Z lower-cased."""
    text = text.lower()
    if len(text) > SPELL:
        words = text.split()
        step = SPELL // 8
        if max(map(len, words), default=0) > step:  # one huge word: hash it by pieces
            return np.concatenate([[long_word(w)] if len(w) > step else word_hashes(w) for w in words]).astype(np.uint64)
        parts, start, size = [], 0, 0
        for i, word in enumerate(words):
            size += len(word) + 1
            if size > SPELL - step or i + 1 == len(words):
                parts.append(word_hashes(b" ".join(words[start:i + 1])))
                start, size = i + 1, 0
        return np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    data = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[False], ~SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LETTERS[data] * POWERS[:len(data)])])
    begin, end = edges[::2], edges[1::2]
    return mixed((sums[end] - sums[begin]) * INVERSE[begin] + (end - begin).astype(np.uint64))


def long_word(word: bytes) -> int:
    total = 0
    for start in range(0, len(word), SPELL):
        total = (total * FACTOR + int(word_hashes(word[start:start + SPELL])[0])) % (1 << 64)
    return total


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word shingles; fewer words make one, none make none."""
    words = word_hashes(text)
    n = len(words) - WORDS + 1
    if n < 1:
        return mixed((words * PLACES[:len(words)]).sum(keepdims=True) + U(len(words))) if len(words) else words
    total = words[:n] * PLACES[0]
    for k in range(1, WORDS):
        total = total + words[k:k + n] * PLACES[k]
    return np.unique(mixed(total))


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """Registers of each set, one row per set."""
    first = np.full(len(sets) * REGISTERS, np.inf)
    of = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    state = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    time = np.zeros(len(state))
    while len(state):
        state = mixed(state + U(FACTOR))
        time = time - np.log(((state >> U(20)).astype(np.float64) + 0.5) / float(1 << 44)) / REGISTERS
        np.minimum.at(first, of * REGISTERS + ((state & U(0xFFFFF)) % U(REGISTERS)).astype(np.int64), time)
        # A stream ends once its points come later than every register's earliest.
        open_still = time < first.reshape(-1, REGISTERS).max(1)[of]
        state, time, of = state[open_still], time[open_still], of[open_still]
    with np.errstate(divide="ignore"):
        level = np.floor(1 - np.log(first / SCALE) / np.log(BASE))
    return np.clip(level, 0, TOP).astype(np.uint16).reshape(-1, REGISTERS)


def bands(registers: np.ndarray) -> np.ndarray:
    """A hash of each band of registers and its place, one row per set."""
    groups = registers.astype(np.uint64).reshape(len(registers), -1, ROWS)
    total = np.arange(1, groups.shape[1] + 1, dtype=np.uint64)[None, :] * U(FACTOR)
    for k in range(ROWS):
        total = mixed(total + groups[:, :, k] * U(0xA0761D6478BD642F))
    return total.view(np.int64)


def likely_similar(own: np.ndarray, own_size: int, others: np.ndarray, sizes: np.ndarray, least: float) -> np.ndarray:
    """Which sets may have a Jaccard similarity of ``least`` or more with a set.

    From how many registers are larger, smaller and equal, and from the exact
    sizes, follows a likelihood of each similarity. A set is ruled out when the
    best similarity from ``least`` on is five standard deviations worse than the
    best of all.
    """
    keep = np.flatnonzero(np.minimum(sizes, own_size) >= least * np.maximum(sizes, own_size) - 1e-9)
    equal = (others[keep] == own).sum(1)
    keep = keep[equal > REGISTERS * (least - 0.3)]
    if not len(keep):
        return keep
    above, below = (own > others[keep]).sum(1), (own < others[keep]).sum(1)
    u = own_size / (own_size + sizes[keep])
    most = np.minimum(u, 1 - u) / np.maximum(u, 1 - u)
    grid = np.linspace(0, 1, 81)[None, :] * most[:, None]
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, None) * (BASE - 1) / BASE) / np.log(BASE)
    more, less = chance(u[:, None] - (1 - u)[:, None] * grid), chance((1 - u)[:, None] - u[:, None] * grid)
    likelihood = (above[:, None] * np.log(more) + below[:, None] * np.log(less)
                  + (REGISTERS - above - below)[:, None] * np.log(np.clip(1 - more - less, 1e-9, None)))
    near = np.where(grid >= least - 0.0125, likelihood, -np.inf).max(1)
    return keep[near >= likelihood.max(1) - SURE]
