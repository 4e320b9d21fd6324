"""Helpers shared by the operators of this package."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import curata
from curata.session import run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The landed table ``name`` under ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it from there.

    Cuts the lineage and keeps costly steps from running again for each use.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, UPPER, LOWER)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it where ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def groups_for(rows: int, per_group: int) -> int:
    """How many even groups keep each at about ``per_group`` rows."""
    return max(1, -(-rows // per_group))


def show_package(df: DataFrame) -> None:
    """Let Python workers look for this package where Spark's driver found it, besides what was shipped to them."""
    home, environment = os.path.dirname(os.path.dirname(os.path.abspath(curata.__file__))), df.sparkSession.sparkContext.environment
    if home not in (known := environment.get("PYTHONPATH", "").split(os.pathsep)):
        environment["PYTHONPATH"] = os.pathsep.join(x for x in (home, *known) if x)


def map_groups(df: DataFrame, keys: list[str], make: Callable[[tuple, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``make`` on each group of rows; for groups of bounded size only."""
    show_package(df)
    return df.groupBy(*keys).applyInPandas(make, schema)


def map_rows(df: DataFrame, make: Callable[[list[list]], list[list]], schema: str) -> DataFrame:
    """Run ``make`` on the columns of each Arrow batch, as lists; it returns the output columns.

    Text columns arrive as UTF-8 bytes, which spares decoding them.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    out = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_of(batch):
                columns = make([as_bytes(c).to_pylist() for c in part.columns])
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, out, strict=True)], schema=out)

    show_package(df)
    return df.mapInArrow(run, schema)


def as_bytes(column: pa.Array) -> pa.Array:
    """A text column as binary; others as they are."""
    if pa.types.is_string(column.type):
        return column.cast(pa.binary())
    return column.cast(pa.large_binary()) if pa.types.is_large_string(column.type) else column


def parts_of(batch: pa.RecordBatch, limit: int = 32 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch of about ``limit`` bytes at most, so that long texts stay within memory."""
    step = max(1, int(batch.num_rows * min(1.0, limit / max(1, batch.nbytes))))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)
