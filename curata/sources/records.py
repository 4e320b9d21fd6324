"""Landing record exports with an explicit all-string schema.

Exports are raw-coded text: every field is read as a string, so blank and null
stay distinct and no value is guessed into a type. A landing checks the
columns against the declared field list before reading any rows, then splits
rows into landed and quarantined (missing or repeated record-event key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from curata.functions import is_blank

# Fields of the adult record export, in export order.
ADULT_FIELDS = (
    "id", "redcap_event_name", "subject_id", "dob", "psuedo_guid", "gender", "site", "racial", "ethnic",
    "v1_date", "v2_date", "v3_date", "v6_startdate", "covid_dt", "bt_covid_dt", "rt_covid_dt",
    "age", "age_v2", "age_v3", "age_v6",
    "visit", "visit2", "visit3", "visit4", "visit5", "visit6", "visit7", "visit8", "visit9",
    "covid_complete", "covid_2_complete", "covid_remote_complete", "covid_remote_summary_complete",
    "misscat___3", "misscat___4", "misscat___7", "misscat___8",
    "covid_summary_rt_pt___1", "covid_summary_rt_pt___2", "covid_summary_rt_pt___3", "covid_summary_rt_pt___4",
    "covid_summary_rt_pt___5", "covid_summary_rt_pt___6", "covid_summary_rt_pt___7", "covid_summary_rt_pt___8",
    "covid_summary_rt_pt___9", "covid_summary_rt_test", "rt_moca_score", "visit_notes",
)

# Fields of the child record export.
CHILD_FIELDS = (
    "id", "redcap_event_name", "subject_id", "dob", "gender", "site", "psuedo_guid", "intake_date", "age",
    "covidy_dt", "covidy_age", "visit", "visit2", "visit3", "visit4", "visit8",
    "covid_19_questionnaire_youth_complete", "height", "weight", "misscat___9", "misscog___1", "misscog___2",
    "misscog___3",
)

# Fields of the parent record export.
PARENT_FIELDS = (
    "id", "redcap_event_name", "child_id", "parent_id", "parent_id_dif", "p_c_race___10", "p_c_race___11",
    "p_c_race___12", "p_c_race___14", "p_c_race___18", "p_c_race___25", "p_c_race___99", "p_c_latino",
    "intake_date", "covid_dt", "covidy_dt", "visit", "visit2", "visit3", "visit4", "visit7", "visit8",
    "covid_complete", "covid_19_questionnaire_parent_complete",
)

KEY = ("id", "redcap_event_name")


class SchemaMismatch(ValueError):
    """An export's columns differ from its declared field list."""


def string_schema(fields) -> StructType:
    return StructType([StructField(f, StringType(), True) for f in fields])


def read_export(spark: SparkSession, path: str, fields) -> DataFrame:
    """Read an export with an explicit all-string schema, failing when a
    declared field is missing or an undeclared one is present."""
    found = spark.read.parquet(path).columns
    missing = [f for f in fields if f not in set(found)]
    extra = [f for f in found if f not in set(fields)]
    if missing or extra:
        raise SchemaMismatch(f"{path}: missing {missing}, unexpected {extra}")
    return spark.read.schema(string_schema(fields)).parquet(path)


def mark_bad_keys(df: DataFrame, name: str, key=KEY) -> DataFrame:
    """Add ``name``: a row is bad when a key part is null or blank, or when its
    key occurs more than once (every copy is bad).

    Key counts are a partial aggregate joined back; adaptive execution splits
    a hot key on the large side of the join.
    """
    blank = F.lit(False)
    for k in key:
        blank = blank | is_blank(F.col(k))
    marked = df.withColumn("_blank", blank)
    counts = (marked.filter(~F.col("_blank")).groupBy(*[F.col(k).alias(f"_c_{k}") for k in key])
              .agg(F.count(F.lit(1)).alias("_n")))
    cond = None
    for k in key:
        c = marked[k] == counts[f"_c_{k}"]
        cond = c if cond is None else cond & c
    j = marked.join(counts, cond, "left")
    bad = F.col("_blank") | F.coalesce(F.col("_n") > 1, F.lit(False))
    return j.select(*[marked[c] for c in df.columns], bad.alias(name))
