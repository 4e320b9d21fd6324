"""How adults' tablet scores change between visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions import split_id
from curata.operators import relational as REL
from curata.plans.adult import ADULT_SPINE_CTE
from curata.plans.release import ReleaseInputs, scores_release_tiers
from curata.plans.toolbox import RELEASE_TOOLBOX_SCORES_SQL
from curata.sources import Tables

FIRST_VISIT = "V1"


def changes_of(scores: DataFrame, spine: DataFrame, first: str = FIRST_VISIT) -> DataFrame:
    """One row per subject, instrument and later visit with a score at the first visit too.

    ``scores`` has norm_pin, Inst, RawScore and upload_ts, ``spine`` subject,
    redcap_event and event_date. Of several scores of one visit the one uploaded
    last counts, then the greatest. ``days`` lie between the earliest dates of
    both visits; null where either has none.
    """
    subject, event = split_id("norm_pin")
    known = scores.filter("RawScore is not null").select(subject.alias("subject"), "Inst", event.alias("redcap_event"), "upload_ts", "RawScore")
    last = REL.first_per_key(known, ["subject", "Inst", "redcap_event"], ["upload_ts", "RawScore"], ascending=False)
    at_first = F.col("redcap_event") == first
    later = F.when(~at_first, F.struct("redcap_event", F.col("RawScore").alias("score")))
    paired = (last.groupBy("subject", "Inst").agg(F.max(F.when(at_first, F.col("RawScore"))).alias("v1_score"), F.collect_list(later).alias("later"))
              .filter("v1_score is not null").select("subject", "Inst", "v1_score", F.inline("later")))

    dates = spine.groupBy("subject", "redcap_event").agg(F.min("event_date").alias("date"))
    begun = dates.filter(at_first).select("subject", F.col("date").alias("begun"))
    gaps = dates.join(begun, "subject").select("subject", "redcap_event", F.datediff("date", "begun").cast("int").alias("days"))
    return (paired.join(gaps, ["subject", "redcap_event"], "left")
            .select("subject", "Inst", "redcap_event", "v1_score", "score", (F.col("score") - F.col("v1_score")).alias("change"), "days"))


def score_changes(spark: SparkSession, base: str) -> DataFrame:
    """Released tablet scores of later visits against those of the first visit."""
    t = Tables(spark, base)
    inputs = ReleaseInputs(t)
    return changes_of(scores_release_tiers(t, inputs)[0], inputs.adult_spine)


# The same table in DuckDB SQL, as an independent statement of it for the tests.
SCORE_CHANGES_SQL = "WITH " + ADULT_SPINE_CTE + ", released AS (" + RELEASE_TOOLBOX_SCORES_SQL + """),
ranked AS (
  SELECT split_part(norm_pin, '_', 1) AS subject, substr(norm_pin, strpos(norm_pin, '_') + 1) AS event, Inst, RawScore,
         row_number() OVER (PARTITION BY norm_pin, Inst ORDER BY upload_ts DESC, RawScore DESC) AS place
  FROM released WHERE RawScore IS NOT NULL
),
last AS (SELECT * FROM ranked WHERE place = 1),
day AS (SELECT subject, redcap_event AS event, min(event_date) AS d FROM adult_spine GROUP BY ALL)
SELECT l.subject, l.Inst, l.event AS redcap_event, f.RawScore AS v1_score, l.RawScore AS score, l.RawScore - f.RawScore AS change,
       date_diff('day', a.d, b.d) AS days
FROM last l JOIN last f ON f.subject = l.subject AND f.Inst = l.Inst AND f.event = 'V1' AND l.event <> 'V1'
LEFT JOIN day a ON a.subject = l.subject AND a.event = 'V1' LEFT JOIN day b ON b.subject = l.subject AND b.event = l.event
"""
