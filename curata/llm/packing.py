"""Pack tokenized documents into training sequences of fixed length.

Documents are tokenized, ended with an end mark and cut only where they exceed a
sequence. The pieces are dealt into even groups, each packed on its own: best fit
in falling order first, then a local search that exchanges pieces one for one or
two for one, or moves them, between sequences with room left. Each step makes the
squares of the fills grow, so that some sequences fill up and others empty.
"""

from __future__ import annotations

import os
import zlib
from array import array

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.common import LOWER, UPPER, groups_for, map_groups, map_rows, stored

GROUP_PIECES = 20_000
CACHED_WORDS = 400_000
MARKS = frozenset(".,;:!?")

PIECE = "piece int, start long, length long, ids_crc32 long"


class WordTokens(dict):
    """Token ids of words between spaces, as bytes; for tokenizers that never join two such words.

    Where the tokenizer parts letters from a mark after them, or ignores case, a
    new word takes its ids from those of its letters, so that fewer are encoded.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.ignores_case = self.ids_of(UPPER) == self.ids_of(LOWER)
        self.parted: dict[str, bool] = {}

    def ids_of(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def parts(self, end: str) -> bool:
        """Whether the tokenizer parts a letter from the mark after it, as it does not where lower case adds a mark."""
        if end not in self.parted:
            normal, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
            split = lambda text: [x for x, _ in splitter.pre_tokenize_str(normal.normalize_str(text) if normal else text)]
            self.parted[end] = bool(splitter) and len(end) == 2 and end[0].isalpha() and split(end)[1:] == split(end[1])
        return self.parted[end]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if word[-1:] in MARKS and self.parts(word[-2:]):
            ids = self[word[:-1]] + self[word[-1]]
        elif self.ignores_case and word.isascii() and word.isalpha() and not word.islower():
            ids = self[word.lower()]
        else:
            ids = self.ids_of(word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_TOKENS: dict[str, WordTokens] = {}


def cut_into_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 1, id_column: str = "doc_id",
                    text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """Return the pieces of each document: id, piece, start, length, ids_crc32 and, if asked for, the ids.

    ``tokenizer`` is the path of a ``tokenizers`` file on every executor. A null
    text counts as empty and gives one piece that holds the end mark. Ids are
    little-endian unsigned 32-bit numbers.
    """
    width = 4 * capacity

    def make(columns: list[list]) -> list[list]:
        tokens = _TOKENS.get(tokenizer) or _TOKENS.setdefault(tokenizer, WordTokens(tokenizer))
        out: list[tuple] = []
        for identifier, text in zip(*columns, strict=True):
            ids = tokens.encode((text or b"").decode()) + end_id.to_bytes(4, "little")
            for piece, at in enumerate(range(0, len(ids), width)):
                part = ids[at:at + width]
                out.append((identifier, piece, at // 4, len(part) // 4, zlib.crc32(part), part)[:5 + with_ids])
        return [list(c) for c in zip(*out, strict=True)] or [[]] * (5 + with_ids)

    rows = docs.select(id_column, text_column)
    id_type = rows.schema[0].dataType.simpleString()
    return map_rows(rows, make, f"`{id_column}` {id_type}, {PIECE}" + ", ids binary" * with_ids)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Put pieces, longest first, where they leave the least room; return the bin of each."""
    bins = np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = count = 0  # rooms: bit r is set if some bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at, count = capacity, count, count + 1
        bins[i] = at
        with_room[room - size].append(at)
        rooms |= 1 << (room - size)
    return bins


def best_step(own: np.ndarray, others: np.ndarray, room: np.ndarray, capacity: int) -> tuple[list[int], int] | None:
    """The exchange by which the most changes hands: what to give of ``own`` and which of ``others`` to take back.

    ``own`` are the lengths of the giver's pieces, ``others`` those that may come
    back (0: nothing does) and ``room`` what is free where they lie. One piece
    is given, or two; any two lengths are tried.
    """
    sizes, first, n = np.unique(own, return_index=True, return_counts=True)
    a, b = np.triu_indices(len(sizes))
    a, b = (x[(a < b) | (n[a] > 1)] for x in (a, b))
    totals = np.concatenate([sizes, sizes[a] + sizes[b]])
    # The least that may come back for a total, which has to fit into the room and what is taken away.
    back = np.full(capacity + 1, capacity, np.int64)
    np.minimum.at(back, others + room, others)
    back = np.minimum.accumulate(back[::-1])[::-1]
    best = int(np.argmax(totals - back[totals]))
    total = int(totals[best])
    if total <= back[total]:
        return None
    taken = int(np.flatnonzero((others + room >= total) & (others == back[total]))[0])
    if best < len(sizes):
        return [int(first[best])], taken
    pair = best - len(sizes)
    one = int(first[a[pair]])
    two = int(first[b[pair]]) if a[pair] != b[pair] else int(np.flatnonzero(own == own[one])[1])
    return [one, two], taken


def search(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Empty bins by steps that each make the sum of squared fills grow.

    The emptiest bin gives one or two pieces to a bin that is at least as full
    and gets one or none back. Ends when no fewer bins are possible or no bin
    with room finds a step.
    """
    bins, fill = bins.copy(), np.bincount(bins, lengths).astype(np.int64)
    least = -(-int(lengths.sum()) // capacity)
    moved = True
    while moved and np.count_nonzero(fill) > least:
        moved = False
        for giver in np.argsort(fill, kind="stable").tolist():
            while 0 < fill[giver] < capacity:
                taking = (fill >= fill[giver]) & (fill < capacity)
                taking[giver] = False
                own, others, takers = np.flatnonzero(bins == giver), np.flatnonzero(taking[bins]), np.flatnonzero(taking)
                step = best_step(lengths[own], np.concatenate([lengths[others], np.zeros(len(takers), np.int64)]),
                                 capacity - fill[np.concatenate([bins[others], takers])], capacity) if len(takers) else None
                if step is None:
                    break
                given, back = own[step[0]], step[1]
                taker = bins[others[back]] if back < len(others) else takers[back - len(others)]
                bins[given] = taker
                if back < len(others):
                    bins[others[back]] = giver
                fill[taker], fill[giver], moved = lengths[bins == taker].sum(), lengths[bins == giver].sum(), True
            if np.count_nonzero(fill) <= least:
                break
    return bins


def pack(pieces: DataFrame, capacity: int, length_column: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table of pieces no longer than ``capacity``.

    Pieces are dealt into groups by a hash of their whole row, so no document or
    source weighs on one group; each group leaves about one sequence unfilled.
    Rows that repeat are packed as often as they occur. The offsets within a
    sequence have no gaps. An empty table gives an empty result.
    """
    groups = groups_for(pieces.count(), GROUP_PIECES)
    columns = pieces.columns

    def run(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame[columns].sort_values([c for c in columns if frame[c].dtype != object], kind="stable", ignore_index=True)
        lengths = frame[length_column].to_numpy(np.int64)
        bins = search(lengths, best_fit(lengths, capacity), capacity)
        frame["sequence_id"] = (np.int64(key[0]) << 32) + bins
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(lengths[order])
        first = np.r_[True, bins[order][1:] != bins[order][:-1]]
        begins = ends - lengths[order]
        offset = np.empty_like(ends)
        offset[order] = begins - begins[first][np.cumsum(first) - 1]
        frame["offset"] = offset
        return frame

    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long"
    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in columns]), F.lit(groups)))
    return map_groups(dealt, ["packing_group"], run, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenize, cut and pack documents; one row per piece.

    A null or empty text becomes a piece that holds the end mark alone. Repeated
    rows are packed as often as they come. Further columns are left out.

    The pieces are written once between the two steps, since counting and
    packing both read them.
    """
    return pack(stored(cut_into_pieces(docs, tokenizer, capacity, end_id), "pieces"), capacity)


def default_tokenizer() -> str:
    """The vocabulary file that ``TOKENIZER_DIR`` holds."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
