"""Audit of a database migration: the old export against the new server's.

The adult export is compared with its migrated copy, and the old data
dictionary with the new one. Each report is a long table; the audit writes
every report as its own table and returns their union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from curata.operators import diff as D
from curata.session import run_dir
from curata.sources import Tables, write_and_read

KEYS = ["id", "redcap_event_name"]
# Age fields compared as numbers rounded to one decimal and floored.
AGE_FIELDS = ("age", "age_v2", "age_v3", "age_v6")


def string_schema(df: DataFrame) -> StructType:
    """An explicit all-string schema with the table's own column names."""
    return StructType([StructField(c, StringType(), True) for c in df.columns])


def read_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read an export with an explicit all-string schema."""
    names = spark.read.parquet(path).columns
    schema = StructType([StructField(c, StringType(), True) for c in names])
    return spark.read.schema(schema).parquet(path)


def _pair(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, base)
    return read_as_strings(spark, t.path("adult_records")), read_as_strings(spark, t.path("migrated_records"))


def diff_schema(spark: SparkSession, base: str) -> DataFrame:
    """Columns on one side only, with both row counts."""
    return D.diff_schema(*_pair(spark, base))


def diff_keys(spark: SparkSession, base: str) -> DataFrame:
    """Records dropped or added by the migration."""
    return D.diff_keys(*_pair(spark, base), KEYS)


def diff_cells(spark: SparkSession, base: str) -> DataFrame:
    """Value cells that really changed, after format normalisation."""
    return D.diff_cells(*_pair(spark, base), KEYS, floor_cols=AGE_FIELDS)


def diff_notes_fields(spark: SparkSession, base: str) -> DataFrame:
    """Free-text cells that changed beyond white space and line breaks."""
    return D.diff_notes(*_pair(spark, base), KEYS)


def diff_dictionaries(spark: SparkSession, base: str) -> DataFrame:
    """Dictionary fields added, removed or changed between servers."""
    d = Tables(spark, base).dictionary
    return D.diff_dictionaries(d.filter(F.col("version") == "old"), d.filter(F.col("version") == "new"))


REPORT_COLS = ["report", "id", "redcap_event_name", "field", "attribute", "old_value", "new_value"]


def _long(df: DataFrame, report: Column | str) -> DataFrame:
    rep = F.lit(report) if isinstance(report, str) else report
    cols = {"report": rep}
    for c in REPORT_COLS[1:]:
        cols[c] = F.col(c).cast("string") if c in df.columns else F.lit(None).cast("string")
    return df.select(*[v.alias(k) for k, v in cols.items()])


def audit(old: DataFrame, new: DataFrame, dict_old: DataFrame, dict_new: DataFrame, out_dir: str | None = None
          ) -> DataFrame:
    """All difference reports as one long table; with ``out_dir`` each report
    is also written as its own table there (folders ``table=<report>``)."""
    spark = old.sparkSession
    schema = D.diff_schema(old, new)
    parts = {
        "schema": _long(schema.select("field", F.when(F.col("side") == "old_only", "present").alias("old_value"),
                                      F.when(F.col("side") == "new_only", "present").alias("new_value")), "schema"),
        "keys": _long(D.diff_keys(old, new, KEYS), F.col("change")),
        "cells": _long(D.diff_cells(old, new, KEYS, floor_cols=AGE_FIELDS), "cells"),
        "notes": _long(D.diff_notes(old, new, KEYS), "notes"),
        "dictionary": _long(D.diff_dictionaries(dict_old, dict_new), "dictionary"),
    }
    out = None
    for name, v in parts.items():
        v = v.withColumn("table", F.lit(name))
        out = v if out is None else out.unionByName(v)
    if out_dir is None:
        return out.drop("table")
    # One job writes every report; each lands in its own folder table=<name>.
    written = write_and_read(spark, out, out_dir, partition_by=["table"])
    return written.select(*REPORT_COLS)


def audit_migration(spark: SparkSession, base: str) -> DataFrame:
    """Every migration report in one long table, each also written alone."""
    old, new = _pair(spark, base)
    d = Tables(spark, base).dictionary
    return audit(old, new, d.filter(F.col("version") == "old"), d.filter(F.col("version") == "new"),
                 run_dir(spark, "audit_migration"))



# Reference SQL (DuckDB) over the landed tables, used by the tests as an
# independent statement of what the migration reports return.

DIFF_KEYS_SQL = """
SELECT id, redcap_event_name, 'dropped' AS change FROM (
  SELECT id, redcap_event_name FROM adult_records EXCEPT SELECT id, redcap_event_name FROM migrated_records)
UNION ALL
SELECT id, redcap_event_name, 'added' FROM (
  SELECT id, redcap_event_name FROM migrated_records EXCEPT SELECT id, redcap_event_name FROM adult_records)
"""

_DICT_SIDE = """
  SELECT DISTINCT ON (trim(field_name)) trim(field_name) AS f, form_name, section_header, field_type, field_note,
         select_choices_or_calculations, branching_logic, field_annotation
  FROM dictionary WHERE version = '{v}'
"""
_TRIMMED = ("form_name", "section_header", "field_type", "field_note")
_SQUASHED = ("select_choices_or_calculations", "branching_logic", "field_annotation")

DIFF_DICTIONARIES_SQL = ("WITH o AS (" + _DICT_SIDE.format(v="old") + "), n AS (" + _DICT_SIDE.format(v="new") + ")\n"
                         "SELECT f AS field, 'only_old' AS attribute, NULL AS old_value, NULL AS new_value "
                         "FROM o WHERE f NOT IN (SELECT f FROM n)\n"
                         "UNION ALL SELECT f, 'only_new', NULL, NULL FROM n WHERE f NOT IN (SELECT f FROM o)\n"
                         + "".join(
                             f"UNION ALL SELECT o.f, '{a}', o.{a}, n.{a} FROM o JOIN n USING (f) "
                             f"WHERE trim(coalesce(o.{a}, '')) <> trim(coalesce(n.{a}, ''))\n" for a in _TRIMMED)
                         + "".join(
                             f"UNION ALL SELECT o.f, '{a}', o.{a}, n.{a} FROM o JOIN n USING (f) "
                             f"WHERE regexp_replace(coalesce(o.{a}, ''), '\\s+', '', 'g') "
                             f"<> regexp_replace(coalesce(n.{a}, ''), '\\s+', '', 'g')\n" for a in _SQUASHED))

DIFF_SCHEMA_SQL = """
WITH o AS (SELECT column_name FROM information_schema.columns WHERE table_name = 'adult_records'),
n AS (SELECT column_name FROM information_schema.columns WHERE table_name = 'migrated_records'),
c AS (SELECT (SELECT count(*) FROM adult_records) AS old_rows, (SELECT count(*) FROM migrated_records) AS new_rows)
SELECT o.column_name AS field, 'old_only' AS side, c.old_rows, c.new_rows FROM o, c
WHERE o.column_name NOT IN (SELECT column_name FROM n)
UNION ALL
SELECT n.column_name, 'new_only', c.old_rows, c.new_rows FROM n, c
WHERE n.column_name NOT IN (SELECT column_name FROM o)
"""

_CELLS_CTE = """
o AS (
  SELECT id, redcap_event_name, field, min(v) AS old_value
  FROM (FROM adult_records UNPIVOT INCLUDE NULLS (v FOR field IN (COLUMNS(* EXCLUDE (id, redcap_event_name)))))
  GROUP BY ALL
),
n AS (
  SELECT id, redcap_event_name, field, min(v) AS new_value
  FROM (FROM migrated_records UNPIVOT INCLUDE NULLS (v FOR field IN (COLUMNS(* EXCLUDE (id, redcap_event_name)))))
  GROUP BY ALL
),
j AS (
  SELECT o.id, o.redcap_event_name, o.field, o.old_value, n.new_value,
         (contains(lower(o.field), 'note') OR contains(lower(o.field), 'other') OR contains(lower(o.field), 'des')
          OR contains(lower(o.field), 'satisf')) AS is_notes
  FROM o JOIN n ON o.id = n.id AND o.redcap_event_name = n.redcap_event_name AND o.field = n.field
)
"""

DIFF_CELLS_SQL = "WITH " + _CELLS_CTE + """,
c AS (
  SELECT *, regexp_replace(regexp_replace(old_value, '[\\r\\n]', '', 'g'), '^\\s+|\\s+$', '', 'g') AS co,
         regexp_replace(regexp_replace(new_value, '[\\r\\n]', '', 'g'), '^\\s+|\\s+$', '', 'g') AS cn,
         field IN ('age', 'age_v2', 'age_v3', 'age_v6') AS floored
  FROM j WHERE NOT is_notes AND NOT contains(field, 'complete')
),
x AS (SELECT *, TRY_CAST(co AS DOUBLE) AS xo, TRY_CAST(cn AS DOUBLE) AS xn FROM c)
SELECT id, redcap_event_name, field, old_value, new_value FROM x
WHERE CASE
  WHEN (co IS NULL OR co = '') AND (cn IS NULL OR cn = '') THEN false
  WHEN (co IS NULL OR co = '') OR (cn IS NULL OR cn = '') THEN true
  WHEN xo IS NOT NULL AND xn IS NOT NULL AND NOT isnan(xo) AND NOT isnan(xn) THEN
    CASE WHEN floored THEN floor(round_even(xo * 10, 0) / 10) <> floor(round_even(xn * 10, 0) / 10)
         ELSE xo <> xn END
  ELSE co <> cn END
"""

DIFF_NOTES_SQL = "WITH " + _CELLS_CTE + """
SELECT id, redcap_event_name, field, old_value, new_value FROM j
WHERE is_notes
  AND coalesce(regexp_replace(regexp_replace(old_value, '[\\r\\n]', '', 'g'), '^[ \\t]+|[ \\t]+$', '', 'g'), '')
   <> coalesce(regexp_replace(regexp_replace(new_value, '[\\r\\n]', '', 'g'), '^[ \\t]+|[ \\t]+$', '', 'g'), '')
"""

AUDIT_MIGRATION_SQL = (
    "SELECT 'schema' AS report, NULL::VARCHAR AS id, NULL::VARCHAR AS redcap_event_name, field, "
    "NULL::VARCHAR AS attribute, CASE WHEN side = 'old_only' THEN 'present' END AS old_value, "
    "CASE WHEN side = 'new_only' THEN 'present' END AS new_value FROM (" + DIFF_SCHEMA_SQL + ")\n"
    "UNION ALL SELECT change, id, redcap_event_name, NULL, NULL, NULL, NULL FROM (" + DIFF_KEYS_SQL + ")\n"
    "UNION ALL SELECT 'cells', id, redcap_event_name, field, NULL, old_value, new_value FROM (" + DIFF_CELLS_SQL + ")\n"
    "UNION ALL SELECT 'notes', id, redcap_event_name, field, NULL, old_value, new_value FROM (" + DIFF_NOTES_SQL + ")\n"
    "UNION ALL SELECT 'dictionary', NULL, NULL, field, attribute, old_value, new_value FROM ("
    + DIFF_DICTIONARIES_SQL + ")\n")
