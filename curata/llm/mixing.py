"""Mix document sources to target weights, with built-in expressions only.

Each source gets a budget of words. Whole epochs of a source come first; the
rest of its budget is drawn without replacement by the method of Efraimidis and
Spirakis: a document's key is an exponential random number divided by its
quality weight, and the documents with the smallest keys are taken until their
prefix sum meets the budget. Random numbers are hashes of the document ID, so
reruns agree.

A source may hold any share of the rows. Its keys are therefore cut into ranges
of about equal size, whose sums are added up first; only the one range in which
the budget ends is sorted. How many keys lie below a given one follows from the
source's quality weights.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curata.llm.common import stored

WORD = r"[^\x20\x09-\x0D]+"
MOST_EPOCHS = 3  # a target stops at so many times its source's size
RANGE_ROWS = 2_000  # documents of one key range, about
WEIGHT_CLASSES = 10


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_weight(text: Column, words: Column) -> Column:
    """Quality weight between 0.1 and 1: low where runs of punctuation or symbols are frequent."""
    runs = F.coalesce(F.regexp_count(text, F.lit(r"[!-/:-@\[-`{-~]{2,}")), F.lit(0))
    return F.greatest(F.lit(0.1), 1 - runs / F.greatest(words, F.lit(1)))


def sampling_key(identifier: Column, weight: Column, seed: int) -> Column:
    """Exponential key of a document."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), identifier), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / weight


def weight_classes() -> Column:
    """Aggregate: share and mean of the quality weights in each tenth of their range."""
    tenth = F.least(F.floor(F.col("weight") * WEIGHT_CLASSES), F.lit(WEIGHT_CLASSES - 1))
    return F.array(*[F.struct((F.count_if(tenth == k) / F.count("*")).alias("share"), F.coalesce(F.avg(F.when(tenth == k, F.col("weight"))), F.lit(1.0)).alias("mean"))
                     for k in range(WEIGHT_CLASSES)])


def share_below(key: Column, classes: Column) -> Column:
    """Share of a source's keys that are expected below ``key``."""
    return F.aggregate(classes, F.lit(0.0), lambda total, c: total - c["share"] * F.expm1(-key * c["mean"]))


def source_targets(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """Add ``target`` to a table of one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn. Together
    they get the sum of all sizes, each ``MOST_EPOCHS`` times its own at most;
    the excess goes to the others by weight. Sources are walked in order of
    limit per weight. The level, words per unit of weight that the limits before
    a source leave, grows as long as sources are at their limit and falls after;
    its peak is the level of all that stay below.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(MOST_EPOCHS)
    walk = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before, everything = walk.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(walk.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("level", left / weight_left)
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least("limit", F.col("weight") * F.col("level")))
            .select("source", "source_size", "target"))


@dataclass(frozen=True)
class Mix:
    """``documents``: id, source, size and key of each row. ``plan``: per source its size, target, whole epochs and
    where the fractional selection ends."""

    documents: DataFrame
    plan: DataFrame


def plan_mix(docs: DataFrame, weights: list[float], seed: int = 17, id_column: str = "doc_id", text_column: str = "text",
             source_column: str = "source") -> Mix:
    """Decide how often each document is taken; ``times_taken`` applies the plan."""
    weight = prose_weight(F.col("text"), F.col("size"))
    sized = stored(
        docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), F.col(text_column).alias("text"),
                    word_count(F.col(text_column)).alias("size"))
        .select("id", "source", "size", weight.alias("weight"), sampling_key(F.col("id"), weight, seed).alias("key")), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"), weight_classes().alias("classes"))
    targets = source_targets(totals.select("source", "source_size"), weights)
    epochs = F.least(F.floor(F.try_divide("target", "source_size")), F.lit(MOST_EPOCHS))
    budgets = stored(
        targets.withColumnRenamed("source", "s").join(totals.select("source", "n", "classes"), F.col("s").eqNullSafe(F.col("source"))).drop("s")
        .withColumn("epochs", F.coalesce(epochs, F.lit(0)))
        .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumn("ranges", F.ceil(F.col("n") / RANGE_ROWS)), "mix-budgets")

    place = F.struct("key", "id")
    ranged = (with_plan(sized, budgets.select("source", "budget", "ranges", "classes"))
              .withColumn("part", F.floor(share_below(F.col("key"), F.col("classes")) * F.col("ranges"))))
    sums = ranged.groupBy("source", "part").agg(F.sum("size").alias("part_size"), F.max(place).alias("part_end"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    last = (with_plan(sums, budgets.select("source", "budget"))
            .withColumn("before", F.coalesce(F.sum("part_size").over(before), F.lit(0)))
            .withColumn("end_before", F.max("part_end").over(before))
            .where("before <= budget and before + part_size > budget")
            .select("source", F.col("part").alias("last_part"), "before", "end_before"))
    last = stored(last, "mix-ranges")
    order = Window.partitionBy("source").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, 0)
    ends = (with_plan(ranged.where("budget > 0"), last).where("part = last_part")
            .withColumn("sum", F.col("before") + F.sum("size").over(order)).where("sum <= budget")
            .groupBy("source").agg(F.max(place).alias("end"), F.max("sum").alias("sum")))
    # Without a document that fits in the last range, the selection ends where that range begins.
    ends = (with_plan(with_plan(budgets.select("source", "budget"), last), ends)
            .withColumn("end", F.coalesce("end", "end_before"))
            .withColumn("gap", F.col("budget") - F.coalesce("sum", "before", F.lit(0)))
            .select("source", "end", "gap"))
    ends = stored(ends, "mix-ends")
    # One more document, the one that comes closest, fills what the prefix leaves open.
    filler = (with_plan(sized, ends).where((F.col("end").isNull() | (place > F.col("end"))) & F.expr("abs(gap - size) < gap"))
              .groupBy("source").agg(F.min(F.struct(F.abs(F.col("gap") - F.col("size")), "key", "id")).alias("best"))
              .select("source", F.col("best.id").alias("filler")))
    plan = with_plan(with_plan(budgets.select("source", "source_size", "target", "epochs"), ends.drop("gap")), filler)
    return Mix(sized, stored(plan, "mix-plan"))


def with_plan(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """Left join with a table of one row per source; null is a source too."""
    other = per_source.withColumnRenamed("source", "other_source")
    return rows.join(other, F.col("source").eqNullSafe(F.col("other_source")), "left").drop("other_source")


def times_taken(identifier: Column, key: Column) -> Column:
    """How often the mix takes a document, from the columns of its source's plan."""
    within = F.struct(key.alias("key"), identifier.alias("id")) <= F.col("end")
    drawn = F.coalesce(within, F.lit(False)) | F.coalesce(identifier == F.col("filler"), F.lit(False))
    return (F.col("epochs") + F.when(drawn, 1).otherwise(0)).cast("int")


def mix_sources(docs: DataFrame, weights: list[float], seed: int = 17, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source") -> DataFrame:
    """Return the documents of the mix with their own columns, each as often as it is taken.

    Sizes are counted in words; a null text has none. A null source is a source
    of its own, the last. Documents without words are never drawn but come with
    whole epochs. Rows that repeat an ID are drawn together. An empty table
    gives an empty mix.
    """
    mix = plan_mix(docs, weights, seed, id_column, text_column, source_column)
    source, identifier, text = F.col(f"row.`{source_column}`"), F.col(f"row.`{id_column}`"), F.col(f"row.`{text_column}`")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).withColumn("source", source)
    key = sampling_key(identifier, prose_weight(text, word_count(text)), seed)
    return (with_plan(rows, mix.plan)
            .select("row", F.explode(F.array_repeat(F.lit(0), times_taken(identifier, key))))
            .select("row.*"))


def mix_report(docs: DataFrame, weights: list[float], seed: int = 17) -> DataFrame:
    """Return one row per document: doc_id, size, source_size, target and the words that the mix takes of it."""
    mix = plan_mix(docs, weights, seed)
    return with_plan(mix.documents, mix.plan).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * times_taken(F.col("id"), F.col("key"))).alias("taken"))
