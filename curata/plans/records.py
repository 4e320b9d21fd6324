"""Landing, curated-battery, interview and topic-extract jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions import event_code
from curata.operators import harmonize as H
from curata.operators import reports as R
from curata.operators import toolbox as T
from curata.operators.supplement import merge_supplement
from curata.plans.adult import ADULT_SPINE_CTE as H_SPINE_CTE
from curata.plans.adult import describe_event_gaps, visit_timing_cohorts
from curata.session import run_dir
from curata.sources import Tables, write_and_read, write_table
from curata.sources.records import ADULT_FIELDS, CHILD_FIELDS, PARENT_FIELDS, mark_bad_keys, read_export

EXPORTS = (("adult", "adult_records", ADULT_FIELDS), ("child", "child_records", CHILD_FIELDS),
           ("parent", "parent_records", PARENT_FIELDS))


def land_record_exports(spark: SparkSession, base: str) -> DataFrame:
    """Land the three record exports, each written once: valid rows in the folder ``quarantined=false``, rows with bad keys in
    ``quarantined=true``. Returns per source: input rows, landed, quarantined and distinct records."""
    t, root, out = Tables(spark, base), run_dir(spark, "land_record_exports"), None
    for source, table, fields in EXPORTS:
        marked = mark_bad_keys(read_export(spark, t.path(table), fields), "quarantined")
        part = write_and_read(spark, marked, f"{root}/{source}", ["quarantined"]).agg(
            F.lit(source).alias("source"), F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("quarantined")).alias("landed"),
            F.count_if("quarantined").alias("quarantined"), F.count_distinct(F.when(~F.col("quarantined"), F.col("id"))).alias("records"))
        out = part if out is None else out.unionByName(part)
    return out


def group_nonnull_counts(spark: SparkSession, base: str) -> DataFrame:
    """Non-null counts of every curated battery column per assessment."""
    p = Tables(spark, base).penn.select("assessment", "subid", "p_unusable", "CC", "age", "pmat_cr", "pvrt_cr",
                                        "er40_rtcr", "notes")
    return R.group_nonnull_counts(p, "assessment")


def penn_supersede_check(spark: SparkSession, base: str) -> DataFrame:
    """Subject-events with superseded or unusable battery records, with the
    counts a reviewer needs to confirm what the inventory drops."""
    p = Tables(spark, base).penn
    cc = F.coalesce(F.col("CC") == "_CC", F.lit(False))
    un = F.coalesce(F.col("p_unusable") == 1, F.lit(False))
    g = (p.groupBy(F.trim("subid").alias("subject"), F.trim("assessment").alias("event"))
         .agg(F.count(F.lit(1)).alias("rows"), F.count_if(cc).alias("corrected"), F.count_if(un).alias("unusable"),
              F.count_if(~cc & ~un).alias("usable")))
    return g.filter((F.col("corrected") > 0) | (F.col("unusable") > 0))


def cohort_label(c: str = "subid"):
    return F.when(F.col(c).contains("ADL"), "adult").when(F.col(c).contains("DEV"), "dev").otherwise("other")


def write_by_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Usable curated battery rows written as one folder per cohort, with
    each output's row and subject counts."""
    usable = T.usable_penn(Tables(spark, base).penn).withColumn("cohort", F.coalesce(cohort_label(), F.lit("other")))
    out = write_and_read(spark, usable, run_dir(spark, "write_by_cohort"), partition_by=["cohort"])
    return out.groupBy("cohort").agg(F.count(F.lit(1)).alias("rows"),
                                     F.count_distinct(F.trim("subid")).alias("subjects"))


def merged_ksads(t: Tables) -> DataFrame:
    k = t.ksads
    mood = [c for c in k.columns if c.startswith("ks_mood_")]
    return merge_supplement(k, mood)


def count_blank_cells(spark: SparkSession, base: str) -> DataFrame:
    """Blank interview item cells before and after the supplement merge."""
    t = Tables(spark, base)
    items = [c for c in t.ksads.columns if c.startswith("ks_")]
    before = t.ksads.agg(F.count(F.lit(1)).alias("rows"), R.count_blanks(items).alias("blanks"))
    after = merged_ksads(t).agg(F.count(F.lit(1)).alias("rows"), R.count_blanks(items).alias("blanks"))
    both = (before.select(F.lit(0).alias("_i"), "rows", "blanks")
            .unionByName(after.select(F.lit(1).alias("_i"), "rows", "blanks")))
    return both.agg(F.max(F.when(F.col("_i") == 0, F.col("rows"))).alias("rows_before"),
                    F.max(F.when(F.col("_i") == 0, F.col("blanks"))).alias("blanks_before"),
                    F.max(F.when(F.col("_i") == 1, F.col("rows"))).alias("rows_after"),
                    F.max(F.when(F.col("_i") == 1, F.col("blanks"))).alias("blanks_after"))


TOPIC_FORM = "covid"
TOPIC_FIELD = "rt_moca"
EXCLUDED_FORM = "register"


def topic_fields(dictionary: DataFrame, data_columns: list[str]) -> DataFrame:
    """Dictionary fields of the pandemic topic present in the data: a field
    is present as a column, or as a checkbox stem with ``___`` columns."""
    spark = dictionary.sparkSession
    cols = spark.createDataFrame([(c, c.split("___")[0] if "___" in c else None) for c in data_columns],
                                 "col string, stem string")
    present = cols.select(F.col("col").alias("_name")).unionByName(
        cols.filter(F.col("stem").isNotNull()).select(F.col("stem").alias("_name"))).distinct()
    form = F.lower(F.col("form_name"))
    d = (dictionary.filter(F.col("version") == "old").dropDuplicates(["field_name"])
         .filter((F.coalesce(form.contains(TOPIC_FORM), F.lit(False))
                  | F.coalesce(F.col("field_name").contains(TOPIC_FIELD), F.lit(False)))
                 & ~F.coalesce(form.contains(EXCLUDED_FORM), F.lit(False))))
    return (d.join(present, d["field_name"] == present["_name"], "left_semi")
            .select(F.col("field_name").alias("field"), F.col("form_name").alias("form"), "field_type"))


def subset_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Pandemic-topic dictionary fields that exist in the adult export."""
    t = Tables(spark, base)
    return topic_fields(t.dictionary, t.adult_records.columns)


TOPIC_EVENTS = ("covid_arm_1", "covid_remote_arm_1")


def build_topic_extract(spark: SparkSession, base: str) -> DataFrame:
    """Topic fields of inventoried adults at the survey and remote events;
    writes the extract, the dictionary subset and the timing summary."""
    t = Tables(spark, base)
    records = t.adult_records
    fields = topic_fields(t.dictionary, records.columns)
    root = run_dir(spark, "build_topic_extract")
    fields = write_and_read(spark, fields, f"{root}/dictionary")
    names = {r["field"] for r in fields.select("field").collect()}
    chosen = [c for c in records.columns if c in names or (c.split("___")[0] in names and "___" in c)]
    keys = (H.adult_spine(records).select(F.col("REDCap_id").alias("_id"), F.col("redcap_event").alias("_ev"),
                                          "subject").distinct())
    rows = records.filter(F.col("redcap_event_name").isin(list(TOPIC_EVENTS)))
    j = rows.join(keys, (rows["id"] == keys["_id"]) & (event_code(rows["redcap_event_name"]) == keys["_ev"]))
    extract = write_and_read(spark, j.select("id", "redcap_event_name", "subject", *chosen), f"{root}/extract")
    gaps = describe_event_gaps(spark, base)
    cohorts = visit_timing_cohorts(spark, base)
    write_table(gaps, f"{root}/timing/gaps")
    write_table(cohorts, f"{root}/timing/cohorts")
    return extract


def merge_ksads_supplement(spark: SparkSession, base: str) -> DataFrame:
    """Interviews with mood supplements merged into their regular rows."""
    return merged_ksads(Tables(spark, base))


# Reference SQL (DuckDB) over the landed tables, used by the tests as an
# independent statement of what the curated-battery jobs return.

USABLE_PENN_SQL = "NOT coalesce(p_unusable = 1, false) AND NOT coalesce(CC = '_CC', false)"

GROUP_NONNULL_COUNTS_SQL = """
SELECT assessment, count(*) AS rows, count(subid) AS subid, count(p_unusable) AS p_unusable, count(CC) AS CC,
       count(age) AS age, count(pmat_cr) AS pmat_cr, count(pvrt_cr) AS pvrt_cr, count(er40_rtcr) AS er40_rtcr,
       count(notes) AS notes
FROM penn WHERE assessment IS NOT NULL GROUP BY assessment
"""

PENN_SUPERSEDE_SQL = """
SELECT trim(subid) AS subject, trim(assessment) AS event, count(*) AS rows,
       count(*) FILTER (WHERE coalesce(CC = '_CC', false)) AS corrected,
       count(*) FILTER (WHERE coalesce(p_unusable = 1, false)) AS unusable,
       count(*) FILTER (WHERE NOT coalesce(CC = '_CC', false) AND NOT coalesce(p_unusable = 1, false)) AS usable
FROM penn GROUP BY ALL
HAVING count(*) FILTER (WHERE coalesce(CC = '_CC', false) OR coalesce(p_unusable = 1, false)) > 0
"""

WRITE_BY_COHORT_SQL = f"""
SELECT CASE WHEN contains(subid, 'ADL') THEN 'adult' WHEN contains(subid, 'DEV') THEN 'dev' ELSE 'other' END AS cohort,
       count(*) AS rows, count(DISTINCT trim(subid)) AS subjects
FROM penn WHERE {USABLE_PENN_SQL} GROUP BY 1
"""

LAND_RECORD_EXPORTS_SQL = """
WITH src AS (
  SELECT 'adult' AS source, id, redcap_event_name FROM adult_records
  UNION ALL SELECT 'child', id, redcap_event_name FROM child_records
  UNION ALL SELECT 'parent', id, redcap_event_name FROM parent_records
), marked AS (
  SELECT *, (id IS NULL OR trim(id) = '' OR redcap_event_name IS NULL OR trim(redcap_event_name) = ''
             OR count(*) OVER (PARTITION BY source, id, redcap_event_name) > 1) AS bad
  FROM src
)
SELECT source, count(*) AS rows, count(*) FILTER (WHERE NOT bad) AS landed, count(*) FILTER (WHERE bad) AS quarantined,
       count(DISTINCT id) FILTER (WHERE NOT bad) AS records
FROM marked GROUP BY source
"""

SUBSET_DICTIONARY_SQL = """
WITH cols AS (SELECT column_name AS c FROM information_schema.columns WHERE table_name = 'adult_records'),
present AS (SELECT c AS name FROM cols UNION SELECT split_part(c, '___', 1) FROM cols WHERE contains(c, '___')),
d AS (SELECT DISTINCT ON (field_name) * FROM dictionary WHERE version = 'old')
SELECT field_name AS field, form_name AS form, field_type FROM d
WHERE (coalesce(contains(lower(form_name), 'covid'), false) OR coalesce(contains(field_name, 'rt_moca'), false))
  AND NOT coalesce(contains(lower(form_name), 'register'), false)
  AND field_name IN (SELECT name FROM present)
"""

# Mood items of the interview, the columns a supplement replaces.
_MOOD_ITEMS = [f"ks_mood_{i:03d}" for i in range(1, 41)]

MERGED_KSADS_CTE = """
k_base AS (
  SELECT *, trim(replace(replace(replace(upper(patientid), 'MOOD', ''), ' ', ''), '-', '_'), '_') AS _key,
         coalesce(contains(upper(patientid), 'MOOD'), false) AS _sup
  FROM ksads
),
k_reg AS (SELECT * FROM k_base WHERE NOT _sup),
k_all AS (
  SELECT *, row_number() OVER (PARTITION BY _key, patienttype ORDER BY patientid) AS _rank FROM k_base WHERE _sup
),
k_sup AS (SELECT * EXCLUDE (_rank) FROM k_all WHERE _rank = 1),
merged AS (
  SELECT r.* EXCLUDE (_key, _sup) REPLACE (""" + ", ".join(
    f"CASE WHEN s._key IS NOT NULL THEN s.{c} ELSE r.{c} END AS {c}" for c in _MOOD_ITEMS) + """),
         CASE WHEN s._key IS NOT NULL THEN 'merged' ELSE 'regular' END AS merge_source
  FROM k_reg r LEFT JOIN k_sup s ON r._key = s._key AND r.patienttype = s.patienttype
  UNION ALL BY NAME
  SELECT s.* EXCLUDE (_key, _sup) REPLACE (s._key AS patientid), 'supplement' AS merge_source
  FROM k_sup s
  WHERE NOT EXISTS (SELECT 1 FROM k_reg r WHERE r._key = s._key AND r.patienttype = s.patienttype)
  UNION ALL BY NAME
  SELECT * EXCLUDE (_key, _sup, _rank) REPLACE (_key AS patientid), 'supplement' AS merge_source
  FROM k_all WHERE _rank > 1
)
"""

MERGE_KSADS_SUPPLEMENT_SQL = "WITH " + MERGED_KSADS_CTE + "SELECT * FROM merged"

COUNT_BLANK_CELLS_SQL = "WITH " + MERGED_KSADS_CTE + """
SELECT (SELECT count(*) FROM ksads) AS rows_before,
       (SELECT sum(len(list_filter([*COLUMNS('^ks_')], lambda x: x = ''))) FROM ksads)::BIGINT AS blanks_before,
       (SELECT count(*) FROM merged) AS rows_after,
       (SELECT sum(len(list_filter([*COLUMNS('^ks_')], lambda x: x = ''))) FROM merged)::BIGINT AS blanks_after
"""

# Topic fields of this export, in export order.
_TOPIC_COLUMNS = (["covid_dt", "bt_covid_dt", "rt_covid_dt", "covid_complete", "covid_2_complete",
                   "covid_remote_complete", "covid_remote_summary_complete"]
                  + [f"covid_summary_rt_pt___{i}" for i in range(1, 10)] + ["covid_summary_rt_test", "rt_moca_score"])

BUILD_TOPIC_EXTRACT_SQL = "WITH " + H_SPINE_CTE + """,
keys AS (SELECT DISTINCT REDCap_id, redcap_event, subject FROM adult_spine)
SELECT r.id, r.redcap_event_name, k.subject, """ + ", ".join(f"r.{c}" for c in _TOPIC_COLUMNS) + """
FROM adult_records r JOIN keys k ON r.id = k.REDCap_id
  AND k.redcap_event = CASE r.redcap_event_name WHEN 'covid_arm_1' THEN 'Covid' WHEN 'covid_remote_arm_1' THEN 'CR' END
WHERE r.redcap_event_name IN ('covid_arm_1', 'covid_remote_arm_1')
"""
