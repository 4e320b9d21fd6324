"""Group documents whose texts are equal up to white space.

Every text gets a polynomial fingerprint. It is the sum of its bytes times
powers of a base, modulo two primes, and is put together from the fingerprints
of chunks: that of ``a + b`` is that of ``a`` shifted by the length of ``b``,
plus that of ``b``. Chunks can therefore be hashed apart and a huge text never
has to be normalised as a whole. Texts with equal fingerprints are then compared
chunk by chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import zip_longest

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.common import map_rows, stored

PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 69069 * 271 + 2)
CHUNK = 1 << 16
SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def powers(base: int, prime: int) -> np.ndarray:
    """Falling powers of the base, one for each byte of a chunk."""
    out = [1]
    for _ in range(CHUNK - 1):
        out.append(out[-1] * base % prime)
    return np.array(out[::-1], dtype=np.int64)


POWERS = [powers(b, p) for b, p in zip(BASES, PRIMES, strict=True)]


def normal_chunks(text: bytes, size: int = CHUNK) -> Iterator[bytes]:
    """The text with each run of white space as one space, in pieces of ``size`` input bytes at most."""
    after_space = False
    for start in range(0, len(text), size):
        piece = text[start:start + size].translate(SPACES)
        while b"  " in piece:
            piece = piece.replace(b"  ", b" ")
        if after_space and piece[:1] == b" ":
            piece = piece[1:]
        if piece:
            after_space = piece[-1:] == b" "
            yield piece


def chunk_print(chunk: bytes) -> tuple[int, ...]:
    """Fingerprint of up to ``CHUNK`` bytes; the sums stay below 2 to the power of 55."""
    values = np.frombuffer(chunk, np.uint8).astype(np.int64)
    return tuple(int(values @ p[CHUNK - len(values):]) % q for p, q in zip(POWERS, PRIMES, strict=True))


def combine(left: tuple[int, ...], right: tuple[int, ...], right_length: int) -> tuple[int, ...]:
    """Fingerprint of two neighbouring pieces from their own."""
    return tuple((a * pow(b, right_length, p) + c) % p for a, c, b, p in zip(left, right, BASES, PRIMES, strict=True))


def fingerprint(text: bytes) -> tuple[int, int, str]:
    """Fingerprint, length and SHA-256 of the normalised text."""
    total, length, digest = (0, 0), 0, hashlib.sha256()
    for chunk in normal_chunks(text):
        total, length = combine(total, chunk_print(chunk), len(chunk)), length + len(chunk)
        digest.update(chunk)
    return total[0] << 31 | total[1], length, digest.hexdigest()


def same_text(a: bytes, b: bytes) -> bool:
    """Compare two texts chunk by chunk, up to white space; stops at the first difference."""
    left = right = b""
    for x, y in zip_longest(normal_chunks(a), normal_chunks(b), fillvalue=b""):
        left, right = left + x, right + y
        n = min(len(left), len(right))
        if left[:n] != right[:n]:
            return False
        left, right = left[n:], right[n:]
    return left == right


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return one row per document: id, keep_id, group_size, kept and text_sha256.

    Of equal texts the row with the smallest id stays. A null text counts as
    empty, and empty texts equal each other. Rows without an id form groups of
    their own and all stay. Repeated rows each give a row. Further columns are
    left out.

    Only texts whose fingerprint occurs again are compared, each with the one
    that stays in its group. They are written to a table of their own, so the
    others are read but once more. The join has one row per key on one side, so
    Spark can split a group of any size. Texts that share a fingerprint by
    chance fall back to groups by SHA-256.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))

    def make(columns: list[list]) -> list[list]:
        return [columns[0], *map(list, zip(*map(fingerprint, columns[1]), strict=True))]

    id_type = texts.schema["id"].dataType.simpleString()
    prints = stored(map_rows(texts, make, f"id {id_type}, print long, length long, digest string"), "fingerprints")
    repeated = prints.where("id is not null").groupBy("print", "length").agg(F.min("id").alias("head"), F.count("*").alias("n")).where("n > 1")
    members = prints.join(repeated, ["print", "length"]).select("id", "head").distinct()
    asked = stored(texts.join(members, "id"), "repeated-texts")
    heads = asked.where("id = head").select("head", F.col("text").alias("head_text")).dropDuplicates(["head"])
    pairs = asked.where("id <> head").join(heads, "head").select("id", "text", "head_text")

    def differing(columns: list[list]) -> list[list]:
        return [[i for i, a, b in zip(*columns, strict=True) if not same_text(a, b)]]

    chance = map_rows(pairs, differing, f"id {id_type}").distinct().withColumn("alone", F.lit(True))
    groups = prints.join(chance, "id", "left").withColumn(
        "apart", F.when(F.col("alone") | F.col("id").isNull(), F.concat(F.col("id").isNull().cast("string"), "digest")).otherwise(""))
    sizes = groups.groupBy("print", "length", "apart").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    return groups.join(sizes, ["print", "length", "apart"]).select(
        F.col("id").alias(id_column), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))
