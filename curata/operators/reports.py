"""Aggregate reports: missingness, counts, distributions and breakdowns.

All are ``groupBy`` aggregations, which Spark runs as a partial aggregate before
the shuffle and a final one after it, so hot groups are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curata.functions import outside_grace, percent
from curata.session import run_dir
from curata.sources import write_and_read


def missingness_report(df: DataFrame, as_of: str, by=("site", "instrument"), grace_days: int = 14,
                       total_when: Column | None = None, missing_when: Column | None = None,
                       drop_null_keys: bool = False) -> DataFrame:
    """Per group: ``total`` expected rows, ``missing`` rows and ``pct_missing``.

    Rows within ``grace_days`` of ``as_of`` (and rows without a date) are
    ignored first, since data of recent events may still arrive. ``total_when``
    picks the rows that count as expected (default: all kept rows) and
    ``missing_when`` those that count as missing (default: status ``NO``).
    ``pct_missing`` is rounded half to even to one decimal and is 0 when
    nothing is missing.
    """
    total_when = F.lit(True) if total_when is None else total_when
    missing_when = (F.col("status") == "NO") if missing_when is None else missing_when
    kept = df.filter(outside_grace(F.col("event_date"), as_of, grace_days))
    if drop_null_keys:
        for k in by:
            kept = kept.filter(F.col(k).isNotNull())
    total = F.coalesce(total_when, F.lit(False))
    agg = kept.groupBy(*by).agg(
        F.count_if(total).alias("total"),
        F.count_if(total & F.coalesce(missing_when, F.lit(False))).alias("missing"))
    return agg.withColumn("pct_missing", percent("missing", "total").cast("double"))


def value_counts(df: DataFrame, col: Column | str, name: str = "value", extra: dict | None = None) -> DataFrame:
    """Rows per value, plus optional extra aggregates ``{name: Column}``."""
    c = F.col(col) if isinstance(col, str) else col
    aggs = [F.count(F.lit(1)).alias("rows")] + [v.alias(k) for k, v in (extra or {}).items()]
    return df.groupBy(c.alias(name)).agg(*aggs)


def group_nonnull_counts(df: DataFrame, key: str) -> DataFrame:
    """Per non-null ``key``: ``rows`` and the non-null count of every other
    column (blank text counts as a value, NaN does not)."""
    others = [c for c in df.columns if c != key]
    types = dict(df.dtypes)

    def nonnull(c):
        col = F.col(f"`{c}`")
        if types[c] in ("double", "float"):
            return F.count(F.when(~F.isnan(col), col))
        return F.count(col)

    return (df.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("rows"), *[nonnull(c).alias(c) for c in others]))


def crosstab(df: DataFrame, row: str, col: str, values: list[str]) -> DataFrame:
    """Zero-filled contingency table of ``row`` against the listed ``col``
    values; rows with a null key drop. The pivot values are given, so Spark
    does not scan the data to find them."""
    return (df.filter(F.col(row).isNotNull() & F.col(col).isNotNull())
            .groupBy(row).pivot(col, values).count().fillna(0, subset=values)
            .select(row, *[F.col(v).cast("bigint").alias(v) for v in values]))


PERCENTILES = (0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95)


def _pct_name(q: float) -> str:
    return f"p{int(round(q * 100))}"


def long_measures(df: DataFrame, measures: list[str]) -> DataFrame:
    """Unpivot numeric measures to ``(measure, value)`` rows, nulls dropped."""
    stacked = df.select(F.explode(F.array(*[F.struct(F.lit(m).alias("measure"),
                                                      F.col(m).cast("double").alias("value"))
                                             for m in measures])).alias("m"))
    return stacked.select("m.measure", "m.value").filter(F.col("value").isNotNull())


def exact_percentiles(long: DataFrame, percentiles=PERCENTILES) -> DataFrame:
    """One row per measure of ``(measure, value)`` rows with its percentiles, interpolated between order statistics.

    Equal values are counted first, then cut into ranges. The sums of all ranges
    tell which of them hold the ranks that are asked for, and only those are
    sorted, each in a task of its own.
    """
    spark = long.sparkSession
    counted = long.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    ranged = write_and_read(spark, counted.repartitionByRange("measure", "value").withColumn("part", F.spark_partition_id()), run_dir(spark, "ranges"))
    measure = Window.partitionBy("measure")
    before = F.coalesce(F.sum("size").over(measure.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = ranged.groupBy("measure", "part").agg(F.sum("n").alias("size")).select(
        "measure", "part", "size", before.alias("before"), (F.sum("size").over(measure) - 1).alias("last"))
    places = F.array(*[F.struct(F.lit(_pct_name(q)).alias("name"), (F.col("last") * q).alias("place")) for q in percentiles])
    asked = (sums.select("measure", "part", "size", "before", F.inline(places))
             .select("*", F.explode(F.array_distinct(F.array(F.floor("place"), F.ceil("place")))).alias("rank"))
             .filter("rank >= before and rank < before + size").drop("size"))
    running = F.sum("n").over(Window.partitionBy("measure", "part").orderBy("value"))
    sorted_ranges = ranged.join(asked.select("measure", "part").distinct(), ["measure", "part"], "left_semi").withColumn("until", running)
    found = (sorted_ranges.join(asked, ["measure", "part"]).filter("rank >= before + until - n and rank < before + until")
             .groupBy("measure", "name").agg(F.min("value").alias("low"), F.max("value").alias("high"), F.first("place").alias("place")))
    share = F.col("place") - F.floor("place")
    value = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise((1 - share) * F.col("low") + share * F.col("high"))
    return found.groupBy("measure").agg(*[F.max(F.when(F.col("name") == _pct_name(q), value)).alias(_pct_name(q)) for q in percentiles])


def describe(df: DataFrame, measures: list[str], percentiles=PERCENTILES) -> DataFrame:
    """Count, mean, sample sd, min, max and exact interpolated percentiles.

    Percentiles interpolate linearly between order statistics at rank
    ``(n - 1) * q``. One row per measure, including measures with no values.
    """
    long = long_measures(df, measures)
    stats = long.groupBy("measure").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    return _all_measures(df.sparkSession, measures, stats.join(exact_percentiles(long, percentiles), "measure"),
                         ["mean", "sd", "min", "max"] + [_pct_name(q) for q in percentiles])


def approx_percentiles(df: DataFrame, measures: list[str], percentiles=PERCENTILES,
                       accuracy: int = 10000) -> DataFrame:
    """Per measure: exact count ``n`` and approximate percentiles.

    ``percentile_approx`` keeps a bounded sketch per partition and merges the
    sketches, so memory does not grow with the data. With ``accuracy`` A the
    rank error is at most n / A (0.0001 * n at the default), well inside a
    one-percent rank bound; the returned values are actual data values and are
    monotone in q.
    """
    long = long_measures(df, measures)
    qs = F.array(*[F.lit(q) for q in percentiles])
    stats = (long.groupBy("measure")
             .agg(F.count("value").alias("n"), F.percentile_approx("value", qs, accuracy).alias("_p"))
             .select("measure", "n", *[F.col("_p")[i].alias(_pct_name(q)) for i, q in enumerate(percentiles)]))
    return _all_measures(df.sparkSession, measures, stats, [_pct_name(q) for q in percentiles])


def _all_measures(spark, measures, stats: DataFrame, value_cols: list[str]) -> DataFrame:
    names = spark.createDataFrame([(m,) for m in measures], "measure string")
    out = names.join(stats, "measure", "left")
    return out.select("measure", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                      *[F.col(c).cast("double").alias(c) for c in value_cols])


def count_blanks(cols: list[str]) -> Column:
    """Aggregate expression: the number of cells equal to ``''`` among ``cols``
    (null is not blank). Built as SQL text, one sum per batch of 200 columns,
    so wide tables cost one expression parse instead of one call per column."""
    if not cols:
        return F.lit(0).cast("bigint")
    parts = []
    for i in range(0, len(cols), 200):
        terms = " + ".join(f"CASE WHEN `{c.replace('`', '``')}` = '' THEN 1 ELSE 0 END" for c in cols[i:i + 200])
        parts.append(f"sum({terms})")
    return F.expr("CAST(coalesce(" + " + ".join(parts) + ", 0) AS BIGINT)")
