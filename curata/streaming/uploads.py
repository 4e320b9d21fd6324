"""A running per-PIN summary of tablet uploads, kept current as site files land.

The stream reads landed score files in arrival order and keeps one state row
per normalised PIN: rows received, instruments seen, first and last upload
time and the finish-time text of the latest upload. There is no watermark, so
rows that land months after the session are still counted.

Each micro-batch's updated rows are published as ``batch=<id>`` under the
output folder, skipping a batch already published; with the checkpoint this
makes a restart after a stop count every row exactly once. The current summary
is the newest row per PIN across batches. From time to time all batches so far
are joined into one table, so that reading it stays quick however long the
stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from curata.functions import norm_pin
from curata.sources.sinks import finished_outputs, landed_bytes, publish

JOIN_EVERY = 100  # batches
BACKLOG_BATCHES = 8
SUMMARY_SCHEMA = ("norm_pin string, rows bigint, instruments bigint, first_upload timestamp_ntz, "
                  "last_upload timestamp_ntz, last_finished_text string")


JOINED = "_joined"  # Spark's readers skip folders with an underscore


def summarize(stream: DataFrame) -> DataFrame:
    """The stateful per-PIN aggregation (works on batch frames too).

    Instrument sets per PIN are bounded by the instrument catalogue, so the
    state row stays small however many rows a PIN receives.
    """
    return (stream.withColumn("norm_pin", norm_pin(F.col("PIN")))
            .groupBy("norm_pin")
            .agg(F.count(F.lit(1)).alias("rows"), F.collect_set(F.trim(F.col("Inst"))).alias("_insts"),
                 F.min("upload_ts").alias("first_upload"), F.max("upload_ts").alias("last_upload"),
                 F.max(F.struct("upload_ts", "DateFinished")).alias("_last")))


def _finish(df: DataFrame) -> DataFrame:
    return df.select("norm_pin", "rows", F.size("_insts").cast("bigint").alias("instruments"),
                     "first_upload", "last_upload",
                     F.col("_last.DateFinished").alias("last_finished_text"))


def start(spark: SparkSession, landing_dir: str, schema: StructType, out_dir: str, checkpoint: str,
          max_files_per_trigger: int = 1, available_now: bool = True, max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Start the summary stream over ``landing_dir``; batches are cut by size if ``max_bytes_per_trigger`` is given, else by files."""
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_bytes_per_trigger is None else ("maxBytesPerTrigger", max_bytes_per_trigger)
    src = spark.readStream.schema(schema).option(*limit).parquet(landing_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        publish(spark, _finish(batch), f"{out_dir}/batch={batch_id}")
        if (batch_id + 1) % JOIN_EVERY == 0:
            publish(spark, newest_rows(spark, out_dir), f"{out_dir}/{JOINED}/{batch_id:012d}")

    w = (summarize(src).writeStream.outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def newest_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest summary row per PIN with its batch, from the last joined table and the batches after it."""
    schema = f"{SUMMARY_SCHEMA}, batch bigint"
    rows = spark.read.schema(schema).parquet(out_dir)
    if joined := finished_outputs(spark, f"{out_dir}/{JOINED}"):
        rows = rows.filter(F.col("batch") > int(joined[-1])).unionByName(spark.read.schema(schema).parquet(f"{out_dir}/{JOINED}/{joined[-1]}"))
    values = [c for c in rows.columns if c not in ("norm_pin", "batch")]
    return rows.groupBy("norm_pin").agg(F.max(F.struct("batch", *values)).alias("_r")).select("norm_pin", *[f"_r.{c}" for c in (*values, "batch")])


def current_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest summary row per PIN across published batches."""
    return newest_rows(spark, out_dir).drop("batch")


def run(spark: SparkSession, landing_dir: str, schema: StructType, out_dir: str, checkpoint: str,
        max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> DataFrame:
    """Process everything landed so far, then return the current summary.

    Unless ``max_files_per_trigger`` says otherwise, a batch takes an eighth of what
    has landed. Every batch visits all partitions of the state, whose tasks each
    report to Spark's driver, so the number of batches must not grow with the
    number of files.

    Raises TimeoutError if that takes longer than ``timeout_s`` seconds; a later
    call goes on from the checkpoint.
    """
    share = max(1, landed_bytes(spark, landing_dir) // BACKLOG_BATCHES) if max_files_per_trigger is None else None
    q = start(spark, landing_dir, schema, out_dir, checkpoint, max_files_per_trigger, max_bytes_per_trigger=share)
    if q.awaitTermination(timeout_s) is False:
        q.stop()
        raise TimeoutError(f"the uploads were not processed within {timeout_s} seconds")
    if q.exception() is not None:
        raise q.exception()
    return current_summary(spark, out_dir)
