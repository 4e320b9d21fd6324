"""Shuffle rows uniformly into shards of equal size.

The rows lie in blocks, as Spark reads them. A communication matrix says how
many rows of each block go to each shard; it is drawn from the multivariate
hypergeometric distribution, which is that of a uniform shuffle with the shard
sizes fixed beforehand. Each block is permuted and cut by its line of the
matrix, the pieces are exchanged, and each shard is permuted again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curata.llm.common import groups_for, stored, unused
from curata.session import run_dir

RUN_ROWS = 100_000  # rows of one run, a piece of a shard that one task permutes


def hypergeometric(good: int, bad: int, draws: int, rng: np.random.Generator) -> int:
    """How many of ``draws`` rows, taken without replacement, are among the ``good`` ones.

    Inverts the distribution within 40 standard deviations of its mode, from
    ratios of neighbouring probabilities, so that populations of any size work.
    """
    low, high = max(0, draws - bad), min(good, draws)
    total = good + bad
    if low == high:
        return low
    mode = (draws + 1) * (good + 1) // (total + 2)
    spread = 40 + int(40 * (draws * (good / total) * (bad / total)) ** 0.5)
    first, last = max(low, mode - spread), min(high, mode + spread)
    k = np.arange(first, last, dtype=np.float64)
    steps = np.log((good - k) * (draws - k)) - np.log((k + 1) * (bad - draws + k + 1))
    chances = np.concatenate([[0.0], np.cumsum(steps)])
    sums = np.cumsum(np.exp(chances - chances.max()))
    return first + int(np.searchsorted(sums, rng.random() * sums[-1], side="right"))


def communication_matrix(blocks: list[int], shards: list[int], rng: np.random.Generator) -> np.ndarray:
    """Rows that each block sends to each shard; lines add up to ``blocks``, columns to ``shards``."""
    left, matrix = list(shards), np.zeros((len(blocks), len(shards)), dtype=np.int64)
    for i, draws in enumerate(blocks):
        others = sum(left)
        for j, size in enumerate(left):
            others -= size
            matrix[i, j] = taken = hypergeometric(size, others, draws, rng)
            left[j], draws = size - taken, draws - taken
    return matrix


def shard_rows(docs: DataFrame, shards: int, seed: int = 11) -> DataFrame:
    """Return the rows of ``docs`` with ``shard`` (from 0) and ``slot``, their place in it (gapless from 0).

    Shard sizes differ by one row at most, whatever the rows hold: nulls, equal
    rows and rows of any length are dealt like others. An empty table gives an
    empty one. Columns named ``shard`` or ``slot`` are replaced. Runs over the
    same files with the same settings agree. The columns given are exchanged
    twice, so pass only those that are needed.

    Spark's driver holds one line of the matrix per block, never rows.
    """
    kept = docs.drop("shard", "slot")
    number, place, run, first, cuts = (unused(kept, x) for x in ("row_number", "draw", "run", "first_slot", "cuts"))
    rows = stored(kept.withColumn(number, F.monotonically_increasing_id()).withColumn("slot", F.spark_partition_id()), "shard-blocks")
    blocks = sorted(rows.groupBy("slot").count().collect())
    total = sum(r["count"] for r in blocks)
    sizes = [total // shards + (j < total % shards) for j in range(shards)]
    matrix = communication_matrix([r["count"] for r in blocks], sizes, np.random.default_rng(seed))
    cut = rows.sparkSession.createDataFrame(
        [(r["slot"], line) for r, line in zip(blocks, np.cumsum(matrix, axis=1).tolist(), strict=True)], f"slot int, {cuts} array<long>")

    draw = lambda turn: F.xxhash64(F.lit(seed), F.lit(turn), number)
    within = F.row_number().over(Window.partitionBy("slot").orderBy(draw(1), number))
    dealt = (rows.withColumn("shard", within).join(cut, "slot")
             .withColumn("shard", F.size(F.filter(cuts, lambda end: end < F.col("shard")))).drop(cuts, "slot").withColumn(place, draw(2)))
    # Runs are equal ranges of random numbers; those before a run give its first slot.
    runs = groups_for(total, RUN_ROWS * shards)
    dealt = stored(dealt.withColumn(run, F.floor((F.shiftrightunsigned(place, 11) / float(1 << 53)) * runs).cast("int")), "shard-rows")
    before = Window.partitionBy("shard").orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    firsts = dealt.groupBy("shard", run).agg(F.count("*").alias("n")).select("shard", run, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(first))
    within = F.row_number().over(Window.partitionBy("shard", run).orderBy(place, number))
    return (dealt.withColumn("slot", within.cast("long")).join(firsts, ["shard", run])
            .select(*[F.col(f"`{c}`") for c in kept.columns], "shard", (F.col("slot") + F.col(first) - 1).alias("slot")))


def write_shards(docs: DataFrame, shards: int, seed: int = 11) -> str:
    """Write the rows to one folder per shard, in files that hold neighbouring slots in order; return the path."""
    path = run_dir(docs.sparkSession, "shards")
    (shard_rows(docs, shards, seed).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
    return path
