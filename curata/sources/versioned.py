"""A stored table that accepts keyed merges (upserts).

Each merge that changes something publishes a complete new version folder
``v=<n>`` (atomic rename) and a one-row log of how many rows were updated and
inserted; readers take the highest version. A merge that changes nothing
writes nothing, so re-applying a batch leaves the table as it is. Old versions
stay for audit and rollback.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.operators.relational import merge_by_key
from curata.sources.sinks import _fs, path_exists, publish, write_table


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    if not path_exists(spark, table_dir):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            out.append(int(name[2:]))
    return sorted(out)


def current_version(spark: SparkSession, table_dir: str) -> int | None:
    v = _versions(spark, table_dir)
    return v[-1] if v else None


def read_current(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    v = current_version(spark, table_dir)
    if v is None:
        raise FileNotFoundError(f"no version of {table_dir}")
    r = spark.read if schema is None else spark.read.schema(schema)
    return r.parquet(f"{table_dir}/v={v}")


def create(spark: SparkSession, table_dir: str, df: DataFrame) -> None:
    """Store ``df`` as version 0 unless the table already exists."""
    if current_version(spark, table_dir) is None:
        publish(spark, df, f"{table_dir}/v=0")


def merge_into(spark: SparkSession, table_dir: str, batch: DataFrame, keys: list[str], compare: list[str]
               ) -> tuple[DataFrame, dict]:
    """Upsert ``batch`` into the stored table by ``keys``.

    The merged rows are written once to a staging folder; the action counts
    are read from it, and when something changed the folder is renamed to the
    next version. Returns the merged rows (with ``changed``) and counts
    ``{'updated', 'inserted', 'version'}``; only those counts reach the Spark
    driver.
    """
    v = current_version(spark, table_dir)
    target = read_current(spark, table_dir, batch.schema)
    merged = merge_by_key(target, batch, keys, compare)
    staging = f"{table_dir}/_staging-{uuid.uuid4().hex}"
    write_table(merged, staging)
    staged = spark.read.schema(merged.schema).parquet(staging)
    row = staged.agg(F.count_if(F.col("_action") == "update").alias("updated"),
                     F.count_if(F.col("_action") == "insert").alias("inserted")).collect()[0]
    counts = {"updated": int(row["updated"]), "inserted": int(row["inserted"]), "version": v}
    fs, jstaging = _fs(spark, staging)
    if counts["updated"] or counts["inserted"]:
        new_v = v + 1
        _, jfinal = _fs(spark, f"{table_dir}/v={new_v}")
        if not fs.rename(jstaging, jfinal):
            raise OSError(f"could not publish version {new_v} of {table_dir}")
        log = spark.createDataFrame([(new_v, counts["updated"], counts["inserted"])],
                                    "version int, updated bigint, inserted bigint")
        publish(spark, log, f"{table_dir}/_log/v={new_v}")
        counts["version"] = new_v
        result = spark.read.schema(merged.schema).parquet(f"{table_dir}/v={new_v}")
    else:
        result = merged
        fs.delete(jstaging, True)
    return result.drop("_action"), counts
