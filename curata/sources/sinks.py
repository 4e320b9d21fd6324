"""Writing tables, reports and snapshots.

Writes go to folders that the caller names. ``publish`` makes an output visible
only when complete: it writes to a unique staging folder and then renames it to
the final name, which is atomic on HDFS-like file systems. Nothing here deletes
a folder it did not create in the same call.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet",
                mode: str = "errorifexists", clustered: bool = False, **options) -> str:
    """Write ``df`` as a table at ``path`` and return the path.

    ``clustered`` says that the rows come from a table with the same partitions, so that they need no shuffle.
    """
    if partition_by and not clustered:  # else each task writes a file per partition value; large values are still split
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode(mode).format(fmt)
    for k, v in options.items():
        w = w.option(k, v)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None, clustered: bool = False) -> DataFrame:
    """Write ``df`` as Parquet and return the written table, cutting lineage.

    The table is read back with ``df``'s schema, so partition columns keep
    their types instead of being inferred from folder names.
    """
    write_table(df, path, partition_by, clustered=clustered)
    return spark.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds an output whose writing was finished."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def finished_outputs(spark: SparkSession, folder: str) -> list[str]:
    """Names of the finished outputs in a folder, in order; none where there is no such folder."""
    fs, jpath = _fs(spark, folder)
    names = sorted(x.getPath().getName() for x in fs.listStatus(jpath)) if fs.exists(jpath) else []
    return [x for x in names if is_complete(spark, f"{folder}/{x}")]


def landed_bytes(spark: SparkSession, pattern: str) -> int:
    """Size of all files in the folders that a path or glob pattern names."""
    fs, jpath = _fs(spark, pattern)
    return sum(fs.getContentSummary(x.getPath()).getLength() for x in fs.globStatus(jpath) or [])


def publish(spark: SparkSession, df: DataFrame, final_path: str, partition_by: list[str] | None = None,
            fmt: str = "parquet", **options) -> bool:
    """Write ``df`` so that ``final_path`` appears only when complete.

    Returns False without writing when ``final_path`` is a finished output of an
    earlier run; True after writing. A stop mid-write leaves only a staging
    folder, which a later call ignores and supersedes. An unfinished folder at
    ``final_path`` itself is set aside under another name beside it.
    """
    if is_complete(spark, final_path):
        return False
    parent = final_path.rstrip("/").rsplit("/", 1)[0]
    staging = f"{parent}/_staging-{uuid.uuid4().hex}"
    write_table(df, staging, partition_by, fmt, **options)
    fs, jstaging = _fs(spark, staging)
    _, jfinal = _fs(spark, final_path)
    if fs.exists(jfinal) and not is_complete(spark, final_path):
        fs.rename(jfinal, _fs(spark, f"{parent}/_unfinished-{uuid.uuid4().hex}")[1])
    if fs.exists(jfinal):  # a rename onto a folder could move the new one inside it
        return False
    if not fs.rename(jstaging, jfinal):
        if path_exists(spark, final_path):
            return False
        raise OSError(f"could not publish {final_path}")
    return True
