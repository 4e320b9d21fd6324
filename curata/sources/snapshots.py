"""Dated snapshots that later runs can find.

Snapshots of one source folder share a stable place. Each build of a snapshot is
a folder of its own, which appears when it is complete, so that a rerun never
changes what an earlier run wrote.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from curata.session import output_root
from curata.sources.sinks import _fs, finished_outputs, publish


def snapshot_root(spark: SparkSession, base: str) -> str:
    """Stable snapshot folder for one source folder, so reruns find their
    finished outputs and different sources never share them."""
    tag = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/snapshots/{tag}"


def save_snapshot(df: DataFrame, folder: str, date: str) -> DataFrame:
    """Write one build of the snapshot of ``date`` under ``folder`` and return the written table."""
    path = f"{folder}/{date}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    publish(df.sparkSession, df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def latest_snapshot(spark: SparkSession, folder: str, until: str) -> DataFrame | None:
    """The newest finished build of the latest snapshot dated ``until`` or earlier; None where there is none.

    Lists folders only: one per date, then the builds of a date.
    """
    fs, jpath = _fs(spark, folder)
    dates = sorted((x.getPath().getName() for x in fs.listStatus(jpath)), reverse=True) if fs.exists(jpath) else []
    for date in dates:
        if date <= until and (builds := finished_outputs(spark, f"{folder}/{date}")):
            return spark.read.parquet(f"{folder}/{date}/{builds[-1]}")
    return None
