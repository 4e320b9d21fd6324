"""Delimited text deliveries: tab-separated records, one a line, under a header of column names.

A backslash stands before t, n and r for a tab and line breaks inside a value and
before a backslash of the value itself; ``\\N`` alone is a null, which stays
distinct from empty text. As no record spans lines, Spark can split files of any
size. Senders may order columns as they like and add others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions.numbers import WRITTEN_NUMBER
from curata.session import run_dir
from curata.sources.sinks import write_and_read

NULL = r"\N"
ESCAPES = {"\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r"}
# How a value of each type is written; a cast alone would take 12D for a number and 2020 for a time.
WRITTEN = {
    "double": f"{WRITTEN_NUMBER}|^(NaN|-?Infinity)$",
    "int": "^[+-]?[0-9]+$",
    "bigint": "^[+-]?[0-9]+$",
    "timestamp_ntz": r"^\d{4,}-\d\d-\d\d[ T]\d\d:\d\d:\d\d([.]\d+)?$",
    "date": r"^\d{4,}-\d\d-\d\d$",
}


class DeliveryMismatch(ValueError):
    """Loaded and quarantined records do not add up to those delivered."""


@dataclass(frozen=True)
class Delivery:
    """``rows`` in the declared schema with the ``file`` they came from, and ``damaged`` records with their ``file``, raw
    ``record`` and ``reason``."""

    rows: DataFrame
    damaged: DataFrame


def write_value(value: Column, kind: str = "string") -> Column:
    """A value as text of this format; numbers and times, if ``kind`` says so, hold nothing to escape."""
    text = value.cast("string")
    for plain, escaped in ESCAPES.items() if kind == "string" else ():
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return F.coalesce(text, F.lit(NULL))


def read_text(field: Column) -> Column:
    """The text that a field stands for; parts between escaped backslashes hold the other escapes."""
    def part(x: Column) -> Column:
        for plain, escaped in list(ESCAPES.items())[1:]:
            x = F.replace(x, F.lit(escaped), F.lit(plain))
        return x

    return F.when(field.contains("\\"), F.array_join(F.transform(F.split(field, r"\\\\", -1), part), "\\")).otherwise(field)


def read_value(field: Column, kind: str) -> Column:
    """A field's value; null for ``\\N`` and for text that is no value of the type."""
    value = read_text(field) if kind == "string" else F.when(field.rlike(WRITTEN[kind]), field.try_cast(kind))
    return F.when(field != NULL, value)


def split_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return (spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(paths)
            .select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("record"), F.split("value", "\t", -1).alias("fields")))


def read_delimited(spark: SparkSession, paths: str | list[str], columns: dict[str, str]) -> Delivery:
    """Read all files in one scan, matching ``columns`` (name to type) by the names in each file's header.

    A record is damaged if its file has no header with all
    ``columns``, if it has fewer or more fields than the header, or if a field is
    no value of its column's type. Damaged records are never repaired. The
    headers are found in a pass of their own and stored, so that their size
    decides how they are joined. All records are parsed once and stored with
    what is wrong with them; both tables read that.
    """
    lines, names = split_lines(spark, paths), list(columns)
    is_header = F.array_contains("fields", names[0]) & (F.size(F.array_except(F.array(*[F.lit(n) for n in names]), "fields")) == 0)
    headers = lines.filter(is_header).groupBy(F.col("file").alias("_file")).agg(F.min("fields").alias("header"))
    headers = write_and_read(spark, headers, run_dir(spark, "delivery-headers"))
    records = lines.filter(~is_header).join(headers, F.col("file") == F.col("_file"), "left")

    raw = {name: F.get("fields", (F.array_position("header", F.lit(name)) - 1).cast("int")) for name in names}
    values = {name: read_value(raw[name], kind) for name, kind in columns.items()}
    parsed = records.select("file", "record", "header", "fields", F.struct(*[values[n].alias(n) for n in names]).alias("values"))
    wrong = [F.when((raw[n] != NULL) & F.col("values")[n].isNull(), f"not a value of {n}") for n, kind in columns.items() if kind != "string"]
    reason = F.coalesce(F.when(F.col("header").isNull(), "no header"), F.when(F.size("fields") < F.size("header"), "too few fields"),
                        F.when(F.size("fields") > F.size("header"), "too many fields"), *wrong)
    judged = parsed.select("file", "values", reason.alias("reason"), "record").withColumn("record", F.when(F.col("reason").isNotNull(), F.col("record")))
    judged = write_and_read(spark, judged, run_dir(spark, "delivery-records"))
    return Delivery(judged.filter("reason is null").select("file", "values.*"), judged.filter("reason is not null").select("file", "record", "reason"))


def load_delivery(spark: SparkSession, paths: str | list[str], columns: dict[str, str], delivered: int) -> Delivery:
    """Read a delivery, write its quarantine as a table of its own, and check that no record went missing."""
    found = read_delimited(spark, paths, columns)
    loaded = Delivery(found.rows, write_and_read(spark, found.damaged, f"{run_dir(spark, 'delivery')}/quarantine"))
    counts = loaded.rows.count(), loaded.damaged.count()
    if sum(counts) != delivered:
        raise DeliveryMismatch(f"{delivered} records delivered, {counts[0]} loaded and {counts[1]} quarantined")
    return loaded


def plain_path(path: Column) -> Column:
    """A file's path without scheme and host, and without percent codes."""
    return F.url_decode(F.replace(F.regexp_replace(path, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))


def read_manifest(spark: SparkSession, manifest: DataFrame, study: str, kind: str, columns: dict[str, str]) -> Delivery:
    """Pool the site files that a manifest (study, site, type, path) lists for one study and kind, in one scan.

    Rows and damaged records get the ``site`` of the line that names their file. Only the chosen lines reach Spark's
    driver, one per site file. A manifest without such a line gives empty tables.
    """
    chosen = manifest.filter((F.col("study") == study) & (F.col("type") == kind)).select("site", "path").collect()
    if not chosen:
        rows = spark.createDataFrame([], ", ".join(f"`{n}` {kind}" for n, kind in {"file": "string", **columns, "site": "string"}.items()))
        return Delivery(rows, spark.createDataFrame([], "file string, record string, reason string, site string"))
    sites = spark.createDataFrame(chosen, "site string, path string").select("site", F.regexp_replace("path", "^[a-z0-9]+:(//[^/]*)?", "").alias("_path"))
    found = read_delimited(spark, [r["path"] for r in chosen], columns)
    return Delivery(*[df.join(sites, plain_path(F.col("file")) == F.col("_path"), "left").drop("_path") for df in (found.rows, found.damaged)])
