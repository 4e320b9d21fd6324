"""Exclusion-list jobs: clean the reviewers' sheets, reconcile their votes and
build the exclusion universe with its breakdown reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.operators import exclusions as X
from curata.operators import harmonize as H
from curata.plans.adult import ADULT_SPINE_CTE
from curata.plans.family import CHILD_SPINE_CTE
from curata.session import run_dir
from curata.sources import Tables, write_and_read


def read_exclusion_sheets(spark: SparkSession, base: str) -> DataFrame:
    """Clean exclusion-sheet rows with normalised subject and event."""
    return X.read_exclusion_sheets(Tables(spark, base).exclusion_list).drop("event_given")


def inventory_keys(t: Tables) -> DataFrame:
    """``(subject, event)`` of the adult and child spines."""
    a = H.adult_spine(t.adult_records).select("subject", F.col("redcap_event").alias("event"))
    c = H.child_spine(t.child_records).select("subject", F.col("redcap_event").alias("event"))
    return a.unionByName(c)


def reconcile_frame(t: Tables) -> DataFrame:
    return X.reconcile(X.read_exclusion_sheets(t.exclusion_list), inventory_keys(t))


def reconcile_exclusions(spark: SparkSession, base: str) -> DataFrame:
    """One row per excluded subject and event with votes and reasons."""
    return reconcile_frame(Tables(spark, base))


def exclusion_reason_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Exclusion reasons against reviewers, zero-filled."""
    return X.reason_crosstab(X.read_exclusion_sheets(Tables(spark, base).exclusion_list))


def build_exclusion_universe(spark: SparkSession, base: str) -> DataFrame:
    """Votes and reasons per subject and event, the study label and a release
    suggestion from imaging state; writes the universe and two breakdowns."""
    t = Tables(spark, base)
    clean = X.read_exclusion_sheets(t.exclusion_list)
    universe = X.suggest_release(X.reconcile(clean, inventory_keys(t)), t.imaging_sessions) \
        .select("subject", "event", "votes", "reasons", "in_inventory", "study", "suggest")
    root = run_dir(spark, "build_exclusion_universe")
    out = write_and_read(spark, universe, f"{root}/universe")
    write_and_read(spark, X.reason_crosstab(clean), f"{root}/reason_by_reviewer")
    votes_by_study = (out.groupBy("votes").pivot("study", ["adult", "dev", "other"]).count()
                      .fillna(0, subset=["adult", "dev", "other"]))
    write_and_read(spark, votes_by_study, f"{root}/votes_by_study")
    return out


# Reference SQL (DuckDB) over the landed tables, used by the tests as an
# independent statement of what the exclusion jobs return.

SHEETS_CTE = """
hdr AS (
  SELECT reviewer, min(line) FILTER (WHERE trim(subject_id) = 'Subject ID') AS h FROM exclusion_list GROUP BY reviewer
),
sheets AS (
  SELECT e.reviewer, e.line, upper(trim(e.subject_id)) AS subject,
    CASE WHEN e.Event IS NULL OR trim(e.Event) = '' THEN 'V1' ELSE upper(trim(e.Event)) END AS event,
    NOT (e.Event IS NULL OR trim(e.Event) = '') AS event_given,
    e.reason_for_exclusion AS reason, e.additional_information AS info, e.amt_data_collected AS amount
  FROM exclusion_list e JOIN hdr ON e.reviewer = hdr.reviewer
  WHERE e.line > hdr.h AND NOT (e.subject_id IS NULL OR trim(e.subject_id) = '')
),
first_entry AS (
  SELECT * FROM sheets QUALIFY row_number() OVER (PARTITION BY reviewer, subject, event ORDER BY line) = 1
)
"""

READ_EXCLUSION_SHEETS_SQL = "WITH " + SHEETS_CTE + """
SELECT reviewer, line, subject, event, reason, info, amount FROM sheets
"""

EXCLUSION_REASON_CROSSTAB_SQL = "WITH " + SHEETS_CTE + """
SELECT reason, count(*) FILTER (WHERE reviewer = 'list_a') AS list_a, count(*) FILTER (WHERE reviewer = 'list_b') AS list_b,
       count(*) FILTER (WHERE reviewer = 'list_c') AS list_c
FROM first_entry WHERE reason IS NOT NULL GROUP BY reason
"""


def _reconcile_sql(adult_cte: str, child_cte: str) -> str:
    return "WITH " + adult_cte + "," + child_cte + "," + SHEETS_CTE + """,
votes AS (
  SELECT subject, event, bool_or(reviewer = 'list_a') AS in_a, bool_or(reviewer = 'list_b') AS in_b,
         bool_or(reviewer = 'list_c') AS in_c,
         max(reason) FILTER (WHERE reviewer = 'list_a') AS ra, max(reason) FILTER (WHERE reviewer = 'list_b') AS rb,
         max(reason) FILTER (WHERE reviewer = 'list_c') AS rc
  FROM first_entry GROUP BY subject, event
),
known AS (
  SELECT subject, redcap_event AS event FROM adult_spine UNION SELECT subject, redcap_event FROM child_spine
),
recon AS (
  SELECT subject, event, in_a, in_b, in_c, (in_a::INT + in_b::INT + in_c::INT) AS votes,
         nullif(concat_ws('...', ra, rb, rc), '') AS reasons,
         EXISTS (SELECT 1 FROM known k WHERE k.subject = v.subject AND k.event = v.event) AS in_inventory
  FROM votes v
),
img AS (
  SELECT trim(Subject) AS s, split_part(mr_id, '_', 2) AS e,
         bool_or(coalesce(starts_with(Project, 'IMG_STAGED'), false)) AS staged
  FROM imaging_sessions GROUP BY ALL
)
"""


_RECONCILE_BASE = _reconcile_sql(ADULT_SPINE_CTE, CHILD_SPINE_CTE)

RECONCILE_EXCLUSIONS_SQL = _RECONCILE_BASE + """
SELECT subject, event, in_a, in_b, in_c, votes, reasons, in_inventory FROM recon
"""

EXCLUSION_UNIVERSE_SQL = _RECONCILE_BASE + """
SELECT r.subject, r.event, r.votes, r.reasons, r.in_inventory,
  CASE WHEN starts_with(r.subject, 'ADL') THEN 'adult' WHEN starts_with(r.subject, 'DEV') THEN 'dev'
       ELSE 'other' END AS study,
  CASE WHEN i.staged IS NULL OR i.staged THEN 1 END::INTEGER AS suggest
FROM recon r LEFT JOIN img i ON i.s = r.subject AND i.e = r.event
"""
