"""Screen open release tiers for what may identify a person: dates, high ages and free text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from curata.functions import is_blank, to_number
from curata.plans import release
from curata.plans.households import FAMILY_RESTRICTED, family_releases
from curata.session import run_dir
from curata.sources import Tables, write_and_read

# yyyy-MM-dd, M/d/yyyy or M/d/yy without a further digit beside it, whether or not there is such a day.
DATE = r"(?<![0-9])([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/([0-9]{4}|[0-9]{2}))(?![0-9])"
WORD = r"[^ \t\r\n]+"
MOST_WORDS = 3
HIGHEST_AGE = 90


def is_age(field: Column | str) -> Column | bool:
    return (field == "age") | field.startswith("age_v") | field.endswith("_age")


def cell(field: StructField) -> Column:
    """A column's values as text; of numbers that are no ages, only whether there is one matters."""
    value = F.col(f"`{field.name}`")
    return F.when(value.isNotNull(), "0") if isinstance(field.dataType, NumericType) and not is_age(field.name) else value.cast("string")


def tally(cells: DataFrame) -> DataFrame:
    """Filled values, dates and high ages of each column, counted apart for each different ``text`` that may have more than three words.

    Other values are only counted, so the table has few rows however many different values there are. Plain searches rule
    most values out: four words have three spaces between them, or tabs or line breaks.
    """
    value = F.col("value")
    dated = (value.contains("-") | value.contains("/")) & value.rlike(DATE)
    worded = (F.substring_index(value, " ", MOST_WORDS) != value) | value.contains("\t") | value.contains("\n") | value.contains("\r")
    return cells.groupBy("source", "field", F.when(worded, value).alias("text")).agg(
        F.count(F.lit(1)).alias("filled"), F.count_if(dated).alias("dates"), F.count_if(is_age(F.col("field")) & (to_number("value") > HIGHEST_AGE)).alias("ages"))


def screen(tiers: dict[str, DataFrame]) -> DataFrame:
    """One row per source and column of its tier: how many values are ``filled``, hold ``dates`` or are ``ages`` above 90,
    and how many different ``texts`` have more than three words."""
    fields, cells = [], None
    for source, tier in tiers.items():
        fields += [(source, f.name, isinstance(f.dataType, NumericType)) for f in tier.schema]
        own = tier.select(*[cell(f).alias(f.name) for f in tier.schema]).unpivot([], [F.col(f"`{c}`") for c in tier.columns], "field", "value")
        own = own.filter(~is_blank("value")).select(F.lit(source).alias("source"), "field", "value")
        cells = own if cells is None else cells.unionByName(own)
    names = cells.sparkSession.createDataFrame(fields, "source string, field string, number boolean")
    found = tally(cells).groupBy("source", "field").agg(*[F.sum(n).alias(n) for n in ("filled", "dates", "ages")],
        F.count_if(F.regexp_count("text", F.lit(WORD)) > MOST_WORDS).alias("texts"))
    known = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    written = lambda name: F.when(F.col("number"), 0).otherwise(F.coalesce(F.col(name), F.lit(0))).cast("long").alias(name)
    return names.join(found, ["source", "field"], "left").select("source", "field", known("filled"), written("dates"), known("ages"), written("texts"))


def open_tiers(t: Tables) -> dict[str, DataFrame]:
    """The open tier of every release, by the table that it comes from and with that table's columns only."""
    inputs = release.ReleaseInputs(t, materialize=True)
    tiers = {"adult_records": release.adult_release_tiers, "toolbox_scores": release.scores_release_tiers, "toolbox_raw": release.raw_release_tiers,
             "penn": release.penn_release_tiers, "ksads": release.ksads_release_tiers}
    found = {source: tier(t, inputs)[1] for source, tier in tiers.items()}
    for who, rows in family_releases(t.child_records, t.teen_records, t.parent_records).items():
        found[f"{who}_records"] = rows.drop(*FAMILY_RESTRICTED[who])
    return {source: tier.select(*[F.col(f"`{c}`") for c in t.read(source).columns if c in tier.columns]) for source, tier in found.items()}


def screen_open_tiers(spark: SparkSession, base: str) -> DataFrame:
    """Screen the open tiers of all releases and write the report as a table."""
    return write_and_read(spark, screen(open_tiers(Tables(spark, base))), run_dir(spark, "screen_open_tiers"))
