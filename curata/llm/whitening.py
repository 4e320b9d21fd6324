"""Whiten vectors: coordinates without correlation and of variance one, along the directions of largest variance.

The covariance matrix is never formed, since squaring would lose half the digits.
Rows are centred and reduced block by block to one triangular matrix with the
same singular values, which is small enough to be solved in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm import bidiagonal
from curata.llm.common import map_groups, show_package, stored

FAN_IN = 8  # triangular matrices that one task joins
NOISE = 1e-12  # singular values below this share of the largest are rounding errors


@dataclass(frozen=True)
class Whitening:
    """``sums`` of the ``n`` fitted vectors, and per component its ``directions`` column, ``variances`` and ``explained`` share."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return centred(vectors, self.n, self.sums) @ (self.directions / np.sqrt(self.variances))


def centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Distances from the mean; of whole numbers, the difference is taken before anything is rounded."""
    return (vectors * n - sums) / n if vectors.dtype.kind == "i" else vectors - sums / n


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors in a batch's last column as rows of a matrix."""
    column = batch.column(batch.num_columns - 1)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be whitened: finite entries only, and the table's most frequent length."""
    whole = "bigint" if vectors.schema[vector_column].dataType.elementType.simpleString() in ("tinyint", "smallint", "int", "bigint") else "double"
    rows = (vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast(f"array<{whole}>").alias("vector"))
            .where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("vector") == (length["length"] if length else 0)).where(F.size("vector") > 0)


def added_up(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all blocks of rows of what ``measure`` returns for a block, an array of fixed length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(matrix(batch))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.from_numpy_dtype(total.dtype)))], ["part"])

    kind = "double" if measure(np.ones((1, 1), dtype=np.int64)).dtype.kind == "f" else vectors.schema["vector"].dataType.elementType.simpleString()
    show_package(vectors)
    parts = vectors.select("vector").mapInArrow(run, f"part array<{kind}>")
    sums = parts.select(F.posexplode("part")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").collect()
    return np.array([r["sum"] for r in sums])


def triangle(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Triangular matrix with the singular values and right singular vectors of all centred rows."""
    size = len(sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, size))
        for batch in batches:
            r = np.linalg.qr(np.concatenate([r, centred(matrix(batch), n, sums)]), mode="r")
        if len(r):
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], ["r"])

    def join(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        r = np.concatenate([np.frombuffer(x).reshape(-1, size) for x in group.sort_values("number").r])
        return pd.DataFrame({"r": [np.linalg.qr(r, mode="r").tobytes()]})

    show_package(vectors)
    numbered = lambda df: stored(df.withColumn("number", F.monotonically_increasing_id()), "triangles")
    parts = numbered(vectors.select("vector").mapInArrow(run, "r binary"))
    while (left := parts.count()) > 1:
        groups = -(-left // FAN_IN)
        parts = numbered(map_groups(parts.withColumn("group", F.pmod(F.xxhash64("number"), F.lit(groups))), ["group"], join, "r binary"))
    r = np.frombuffer(parts.first()["r"]).reshape(-1, size)
    return np.concatenate([r, np.zeros((size - len(r), size))])


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit on all rows of ``usable_vectors``; None where they don't vary."""
    n = vectors.count()
    if not n:
        return None
    sums = added_up(vectors, lambda rows: rows.sum(axis=0))
    r = triangle(vectors, n, sums)
    diagonal, upper, basis = bidiagonal.bidiagonalise(r)
    squares = bidiagonal.dqds(diagonal, upper)
    squares = squares[:components][squares[:components] > squares[0] * NOISE ** 2]
    if not len(squares):
        return None
    directions = basis @ bidiagonal.singular_vectors(diagonal, upper, squares)
    return Whitening(n, sums, directions, squares / n, squares / np.sum(r * r))


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """Largest entry by which the covariance of the whitened vectors differs from the identity matrix."""
    def moments(rows: np.ndarray) -> np.ndarray:
        y = fitted.apply(rows) if rows.shape[1] == len(fitted.sums) else np.zeros(1)
        return np.concatenate([y.sum(axis=0), (y.T @ y).ravel()]) if y.ndim == 2 else y

    k, found = len(fitted.variances), added_up(vectors, moments) / fitted.n
    return float(np.abs(found[k:].reshape(k, k) - np.outer(found[:k], found[:k]) - np.eye(k)).max())


def exact_deviations(rows: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Squared distance of each row from the mean times the square of ``n``; null where that exceeds a long."""
    apart = rows * n - sums
    if apart.size and float(np.abs(apart).max()) ** 2 * apart.shape[1] >= 2.0 ** 62:
        exact = [sum(int(x) ** 2 for x in row) for row in apart.tolist()]
        return [x if x < 1 << 63 else None for x in exact]
    return (apart * apart).sum(axis=1).astype(np.int64).tolist()


def whiten(vectors: DataFrame, components: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Return one row per vector and component: the ID, ``component`` (from 1, by falling variance), ``n``, ``deviation``,
    ``whitened``, ``explained`` and ``identity_error``.

    ``n`` vectors were fitted: all that are returned. ``deviation`` is a vector's
    squared distance from their mean, times n squared, which is exact for vectors
    of whole numbers. ``explained`` is the component's share of the variance.

    Left out are vectors that are null or empty, hold null or non-finite entries,
    or are not as long as most. Repeated rows count as often as they come.
    Directions without variance are no components: fewer than ``components``
    come back where vectors have fewer dimensions or depend on each other, and no
    row at all where all vectors are equal. Further columns are left out.
    """
    rows = stored(usable_vectors(vectors, id_column, vector_column), "vectors")
    id_type = rows.schema["id"].dataType.simpleString()
    fitted = fit(rows, components)
    if fitted is None:
        return rows.sparkSession.createDataFrame([], f"`{id_column}` {id_type}, component int, n long, deviation long, whitened double, "
                                                     "explained double, identity_error double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch)
            y = pa.array(fitted.apply(x).ravel())
            starts = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(fitted.variances))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(exact_deviations(x, fitted.n, fitted.sums), pa.int64()),
                                              pa.ListArray.from_arrays(starts, y)], ["id", "deviation", "whitened"])

    error = identity_error(rows, fitted)
    found = rows.mapInArrow(run, f"id {id_type}, deviation long, whitened array<double>")
    shares = F.array(*[F.lit(float(x)) for x in fitted.explained])
    return (found.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select(F.col("id").alias(id_column), (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
                    "whitened", F.element_at(shares, F.col("at") + 1).alias("explained"), F.lit(error).alias("identity_error")))
