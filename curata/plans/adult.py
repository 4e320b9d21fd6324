"""Adult inventory jobs.

Each public function takes ``(spark, base)``, where ``base`` is the folder of
landed tables, and returns a DataFrame. Composable pieces take DataFrames and
live in ``curata.operators``; this module wires them to the adult tables and
holds the adult study's status rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions import (
    ADULT_VISITS, ETHNIC_CODES, RACE_CODES, SEX_CODES, age_months, day_diff, has_flag, make_pin, parse_datetime,
    pin_parts, quarter_before, recode, shift_outlier, split_id, to_number, top_code,
)
from curata.operators import exclusions as X
from curata.operators import harmonize as H
from curata.operators import linkage as L
from curata.operators import relational as REL
from curata.operators import reports as R
from curata.operators import status as S
from curata.operators import toolbox as T
from curata.session import run_dir
from curata.sources import Tables, write_and_read

AS_OF = "2022-02-04"


def spine_with(records: DataFrame, carry: tuple[str, ...] = (), baseline: tuple[str, ...] = ()) -> DataFrame:
    """The adult spine carrying extra raw columns of each record row, and of its baseline row under ``b_`` names."""
    carry = (*carry, *[f"b_{c}" for c in baseline])
    ident = H.identify_records(records, [*H.ADULT_BASELINE, *baseline])
    ev = H.expand_events(ident, H.ADULT_EVENTS, ["id", "subject", "b_site", "b_gender", "b_dob", *carry])
    return (ev.filter(H.non_empty_event())
            .select(F.col("id").alias("REDCap_id"), "subject", "redcap_event", "sub_event", "event_date",
                    "event_age", "register", F.col("b_site").alias("site"),
                    H.recode(F.col("b_gender"), H.SEX_CODES).alias("sex"),
                    H.parse_date(F.col("b_dob")).alias("dob"), *carry))


def remote_visit_rules() -> list[S.Rule]:
    """Rules shared by the adult batteries: not expected outside V1, V2 and
    CR; a remote visit registered as 12 (or 11) is filed under V2 (or V1)."""
    is_cr = F.col("redcap_event") == "CR"
    reg = F.trim(F.col("register"))
    return (S.set_status(S.not_in("redcap_event", ADULT_VISITS), S.NE)
            + S.waive(is_cr & (reg == "12"), "SEE V2")
            + S.waive(is_cr & (reg == "11"), "SEE V1"))


def toolbox_status_of(sp: DataFrame, scores: DataFrame) -> DataFrame:
    """Tablet-battery status per spine row."""
    flagged = S.presence_flag(sp, T.session_keys(scores), [("subject", "subject"), ("redcap_event", "event")])
    return S.apply_rules(flagged, remote_visit_rules())


def penn_status_of(sp: DataFrame, penn: DataFrame) -> DataFrame:
    """Computerised-battery status per spine row; needs ``misscat___7``."""
    flagged = S.presence_flag(sp, T.penn_keys(penn), [("subject", "subject"), ("redcap_event", "event")])
    rules = remote_visit_rules() + S.waive(F.trim(F.col("misscat___7")) == "1", "NE PM")
    return S.apply_rules(flagged, rules)


STATUS_COLS = ["REDCap_id", "subject", "sub_event", "redcap_event", "site", "event_date", "status"]


def adult_spine(spark: SparkSession, base: str) -> DataFrame:
    """One row per adult record and sub-event with subject, date, age,
    registration and demographics."""
    return H.adult_spine(Tables(spark, base).adult_records)


def adult_toolbox_status(spark: SparkSession, base: str) -> DataFrame:
    """Tablet-battery status of every adult spine row."""
    t = Tables(spark, base)
    return toolbox_status_of(H.adult_spine(t.adult_records), t.toolbox_scores).select(*STATUS_COLS)


def adult_penn_status(spark: SparkSession, base: str) -> DataFrame:
    """Computerised-battery status of every adult spine row."""
    t = Tables(spark, base)
    return penn_status_of(spine_with(t.adult_records, ("misscat___7",)), t.penn).select(*STATUS_COLS)


def battery_statuses(sp: DataFrame, scores: DataFrame, penn: DataFrame) -> DataFrame:
    """Both battery statuses on one spine (which must carry ``misscat___7``):
    two presence joins and two rule folds over the same rows."""
    tb = S.presence_flag(sp, T.session_keys(scores), [("subject", "subject"), ("redcap_event", "event")],
                         col="toolbox_status")
    both = S.presence_flag(tb, T.penn_keys(penn), [("subject", "subject"), ("redcap_event", "event")],
                           col="penn_status")
    both = S.apply_rules(both, remote_visit_rules(), col="toolbox_status")
    penn_rules = remote_visit_rules() + S.waive(F.trim(F.col("misscat___7")) == "1", "NE PM")
    return S.apply_rules(both, penn_rules, col="penn_status")


def site_missingness_frame(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Per site and battery: expected, missing and percent missing.

    The spine is built once; both statuses are computed on it and unpivoted
    to one row per spine row and battery before the grouped count.
    """
    t = Tables(spark, base)
    st = battery_statuses(spine_with(t.adult_records, ("misscat___7",)), t.toolbox_scores, t.penn)
    long = st.select("site", "redcap_event", "event_date",
                     F.inline(F.array(F.struct(F.lit("toolbox").alias("instrument"),
                                               F.col("toolbox_status").alias("status")),
                                      F.struct(F.lit("penn").alias("instrument"),
                                               F.col("penn_status").alias("status")))))
    rep = R.missingness_report(long, as_of, total_when=S.is_in("redcap_event", ADULT_VISITS))
    return rep.select("site", "instrument", "total", "missing", "pct_missing")


def site_missingness_report(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """The adult missingness report, written as a table and read back."""
    return write_and_read(spark, site_missingness_frame(spark, base, as_of),
                          run_dir(spark, "site_missingness_report"))


def releasable_pins_of(status: DataFrame) -> DataFrame:
    """Distinct visit PINs whose status allows release (``YES``, ``YES BUT``)."""
    ok = status.filter(S.is_in("status", (S.YES, S.YES_BUT)))
    ok = ok.filter((F.trim(F.col("subject")) != "") & (F.trim(F.col("redcap_event")) != ""))
    return (ok.select(make_pin("subject", "redcap_event").alias("PIN"), "subject", "redcap_event")
            .filter(F.col("PIN").isNotNull()).dropDuplicates(["PIN"]))


def releasable_pins(spark: SparkSession, base: str) -> DataFrame:
    """Adult visit PINs whose tablet data may be released."""
    return releasable_pins_of(adult_toolbox_status(spark, base))


def count_distinct_subjects(spark: SparkSession, base: str) -> DataFrame:
    """Distinct adult subjects per inventory event (a subject's two survey
    rows of one event count once)."""
    sp = adult_spine(spark, base)
    return sp.groupBy("redcap_event").agg(F.count_distinct("subject").alias("subjects"))


def row_count_audit(spark: SparkSession, base: str) -> DataFrame:
    """Row counts around each harmonization step: export, identified records,
    with added second-survey rows, and after dropping empty events."""
    records = Tables(spark, base).adult_records
    ev = H.adult_events(records, keep_unknown=True)
    stages = ev.agg(F.count_if(~F.col("_extra")).alias("identified"),
                    F.count(F.lit(1)).alias("sub_events"),
                    F.count_if(F.col("sub_event").isNotNull() & F.coalesce(H.non_empty_event(), F.lit(False)))
                    .alias("non_empty"))
    export = records.agg(F.lit(1).alias("seq"), F.lit("export").alias("stage"),
                         F.count(F.lit(1)).cast("bigint").alias("rows"))
    later = stages.select(F.inline(F.array(
        *[F.struct(F.lit(i + 2).alias("seq"), F.lit(n).alias("stage"), F.col(n).cast("bigint").alias("rows"))
          for i, n in enumerate(["identified", "sub_events", "non_empty"])])))
    return export.unionByName(later)


def days_from_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Days since the subject's earliest dated event, per spine row."""
    sp = adult_spine(spark, base)
    return REL.days_from_baseline(sp).select("REDCap_id", "sub_event", "subject", "daysfromtime0")


def deidentify(sp: DataFrame) -> DataFrame:
    """Quarter-coarsened dates, whole-month ages (above 1260 shifted down by
    63) and year ages top-coded at 90."""
    return sp.select("REDCap_id", "sub_event", "subject",
                     quarter_before(F.col("event_date")).alias("event_quarter"),
                     shift_outlier(age_months(F.col("event_date"), F.col("dob"))).cast("int").alias("age_months"),
                     top_code(F.col("event_age"), 90.0).cast("double").alias("age_top"))


def deidentify_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Shareable dates and ages of the adult inventory."""
    return deidentify(adult_spine(spark, base))


def flag_imaging(spark: SparkSession, base: str) -> DataFrame:
    """Imaging project of each adult visit, or ``Behavioral Only`` for an
    unscanned second visit."""
    t = Tables(spark, base)
    return L.flag_imaging(H.adult_spine(t.adult_records), t.imaging_sessions) \
        .select("REDCap_id", "sub_event", "subject", "redcap_event", "IntraDB")


def recode_demographics(spark: SparkSession, base: str) -> DataFrame:
    """Baseline sex, race and ethnicity codes as labels; unmapped values pass
    through."""
    b = H.baseline_rows(Tables(spark, base).adult_records)
    return b.select(F.col("id").alias("REDCap_id"), "subject_id", "site",
                    recode("gender", SEX_CODES).alias("sex"), recode("racial", RACE_CODES).alias("race"),
                    recode("ethnic", ETHNIC_CODES).alias("ethnic_group"))


def flagged_records(spark: SparkSession, base: str) -> DataFrame:
    """Adult records whose baseline ID carries a flag suffix, with the split
    subject and flag and the recorded age."""
    b = (H.baseline_rows(Tables(spark, base).adult_records)
         .groupBy(F.col("id").alias("REDCap_id"))
         .agg(F.min(F.struct("subject_id", "age")).alias("_b"))
         .select("REDCap_id", "_b.subject_id", "_b.age"))
    subject, flag = split_id(F.col("subject_id"))
    return (b.filter(has_flag(F.col("subject_id")))
            .select("REDCap_id", "subject_id", subject.alias("subject"), flag.alias("flag"),
                    to_number(F.col("age")).alias("age")))


def event_offsets(sp: DataFrame) -> DataFrame:
    """One row per subject with a V1 row: V1 date and day offsets of the
    earliest V2 and CR dates."""
    ev, d = F.col("redcap_event"), F.col("event_date")
    g = sp.groupBy("subject").agg(F.max(ev == "V1").alias("_v1"),
                                  F.min(F.when(ev == "V1", d)).alias("v1_date"),
                                  F.min(F.when(ev == "V2", d)).alias("_v2"),
                                  F.min(F.when(ev == "CR", d)).alias("_cr"))
    return g.filter("_v1").select("subject", "v1_date",
                                  F.datediff("_v2", "v1_date").cast("int").alias("days_to_v2"),
                                  F.datediff("_cr", "v1_date").cast("int").alias("days_to_cr"))


def event_offsets_wide(spark: SparkSession, base: str) -> DataFrame:
    """Days from each adult's first visit to the second and the remote visit."""
    return event_offsets(adult_spine(spark, base))


def visit_timing_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Adults with a second or remote visit, both, and V2 after CR."""
    o = event_offsets_wide(spark, base)
    v2, cr = F.col("days_to_v2").isNotNull(), F.col("days_to_cr").isNotNull()
    return o.agg(F.count(F.lit(1)).alias("subjects"), F.count_if(v2 | cr).alias("v2_or_cr"),
                 F.count_if(v2 & cr).alias("both"),
                 F.count_if(v2 & cr & (F.col("days_to_v2") > F.col("days_to_cr"))).alias("v2_after_cr"))


GAP_MEASURES = ["days_to_v2", "days_to_cr"]


def describe_event_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sd, extremes and exact percentiles of the visit gaps."""
    return R.describe(event_offsets_wide(spark, base), GAP_MEASURES)


def approx_event_gap_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based percentiles of the visit gaps, for very many subjects."""
    return R.approx_percentiles(event_offsets_wide(spark, base), GAP_MEASURES)


def session_day_offsets(spark: SparkSession, base: str) -> DataFrame:
    """Floored days between each adult session's visit date and finish time."""
    t = Tables(spark, base)
    visits = (H.adult_spine(t.adult_records).filter(F.col("event_date").isNotNull())
              .groupBy(F.col("subject").alias("_s"), F.col("redcap_event").alias("_e"))
              .agg(F.min("event_date").alias("_d")))
    s, e = pin_parts(F.col("PIN"))
    sc = t.toolbox_scores.select("PIN", "Inst", "DateFinished", s.alias("_ps"), e.alias("_pe"))
    j = sc.join(visits, (sc["_ps"] == visits["_s"]) & (sc["_pe"] == visits["_e"]), "inner")
    return j.select("PIN", "Inst", "DateFinished",
                    day_diff(parse_datetime(F.col("DateFinished")), F.col("_d").cast("timestamp_ntz"))
                    .alias("days"))


def alias_crosswalk(spark: SparkSession, base: str) -> DataFrame:
    """Adult-to-developmental ID crosswalk of dual enrollees."""
    return L.alias_crosswalk(Tables(spark, base).aliases)


def double_status_of(status: DataFrame, scores: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Waive adult statuses to ``SEE DOUBLE`` where the person did the battery
    under their developmental ID."""
    keys = T.session_keys(scores)
    other = (crosswalk.join(keys, crosswalk["dev_id"] == keys["subject"])
             .select(F.col("adult_id").alias("_a"), F.col("event").alias("_e")).distinct()
             .withColumn("_double", F.lit(True)))
    j = status.join(other, (status["subject"] == other["_a"]) & (status["redcap_event"] == other["_e"]), "left")
    flagged = j.select(*[status[c] for c in status.columns], F.coalesce(F.col("_double"), F.lit(False)).alias("double"))
    return S.apply_rules(flagged, S.waive(F.col("double"), "SEE DOUBLE"))


def adult_double_status(spark: SparkSession, base: str) -> DataFrame:
    """Adult tablet statuses pointed to the person's other ID when needed."""
    t = Tables(spark, base)
    st = adult_toolbox_status(spark, base)
    return double_status_of(st, t.toolbox_scores, L.alias_crosswalk(t.aliases)) \
        .select("REDCap_id", "sub_event", "subject", "status", "double")


def align_to_spine(spark: SparkSession, base: str) -> DataFrame:
    """Curated battery data aligned to every expected adult visit; visits
    without data get one row of nulls."""
    t = Tables(spark, base)
    keys = (H.adult_spine(t.adult_records).filter(S.is_in("redcap_event", ADULT_VISITS))
            .select("subject", "redcap_event").distinct())
    data = (T.usable_penn(t.penn).distinct()
            .select(F.trim(F.col("subid")).alias("_s"), F.trim(F.col("assessment")).alias("_e"),
                    "age", "pmat_cr", "pvrt_cr", "er40_rtcr"))
    j = keys.join(data, (keys["subject"] == data["_s"]) & (keys["redcap_event"] == data["_e"]), "left")
    return j.select("subject", "redcap_event", "age", "pmat_cr", "pvrt_cr", "er40_rtcr")


def exclude_keys(spark: SparkSession, base: str, reviewer: str = "list_a") -> DataFrame:
    """The adult spine without one reviewer's excluded subjects and events."""
    t = Tables(spark, base)
    sheets = X.read_exclusion_sheets(t.exclusion_list).filter(F.col("reviewer") == reviewer)
    excl = sheets.select("subject", F.when(F.col("event_given"), F.col("event")).alias("event"))
    return REL.exclude_keys(H.adult_spine(t.adult_records), excl).select("REDCap_id", "sub_event", "subject", "redcap_event",
                                                            "event_date")


# Remote-visit summary parts that stand for each battery (checkbox codes).
REMOTE_PARTS = {"penn": (3, 4), "q": (5,), "toolbox": (6, 7, 8, 9)}
REMOTE_SUMMARY_FIELDS = ("covid_remote_complete", "covid_remote_summary_complete", "covid_summary_rt_test") + tuple(
    f"covid_summary_rt_pt___{k}" for k in range(1, 10))


def remote_summary_rules(battery: str) -> list[S.Rule]:
    """Remote-visit summary rules for one battery, applied after the visit
    rules: a remote visit done in test mode 1 with none of the battery's parts
    ticked is permanently missing; with a part ticked, mode 2 files the data
    under V1 and mode 3 under V2. Completion code 2 means complete."""
    cr_no = F.col("redcap_event") == "CR"
    summary_done = F.trim(F.col("covid_remote_summary_complete")) == "2"
    both_done = summary_done & (F.trim(F.col("covid_remote_complete")) == "2")
    mode = F.trim(F.col("covid_summary_rt_test"))
    ticked = F.lit(False)
    for k in REMOTE_PARTS[battery]:
        ticked = ticked | F.coalesce(F.trim(F.col(f"covid_summary_rt_pt___{k}")) == "1", F.lit(False))
    registered = F.trim(F.col("register")) == "9"
    rules = []
    if battery in ("penn", "q"):
        rules += S.recode_status(cr_no & both_done & (mode == "1") & ~ticked, S.NO, "NE PM")
    rules += S.recode_status(cr_no & registered & summary_done & ticked & (mode == "2"), S.NO, "SEE V1")
    rules += S.recode_status(cr_no & registered & summary_done & ticked & (mode == "3"), S.NO, "SEE V2")
    if battery in ("penn", "toolbox"):
        rules += S.recode_status(cr_no & registered & summary_done & (mode == "1") & ~ticked, S.NO, "NE PM")
    return rules


# Reference SQL (DuckDB) over the landed tables, used by the tests as an
# independent statement of what the adult jobs return.

ADULT_SPINE_CTE = """
adult_base AS (
  SELECT DISTINCT id, subject_id, dob, site, gender
  FROM adult_records WHERE redcap_event_name = 'visit_1_arm_1'
),
adult_ident AS (
  SELECT r.*, trim(split_part(b.subject_id, '_', 1)) AS subject,
         b.dob AS b_dob, b.site AS b_site, b.gender AS b_gender
  FROM adult_records r JOIN adult_base b ON r.id = b.id
  WHERE coalesce(strpos(b.subject_id, '_'), 0) = 0
    AND NOT coalesce(upper(trim(split_part(b.subject_id, '_', 1))) LIKE '%TEST%', false)
    AND NOT coalesce(upper(trim(split_part(b.subject_id, '_', 1))) LIKE '%TRAINING%', false)
),
adult_ev AS (
  SELECT id, subject, b_site, b_gender, b_dob, misscat___7, '1.V1' AS sub_event, 'V1' AS redcap_event,
         v1_date AS d, visit AS reg, age AS age_txt, NULL::VARCHAR AS complete, false AS survey
    FROM adult_ident WHERE redcap_event_name = 'visit_1_arm_1'
  UNION ALL SELECT id, subject, b_site, b_gender, b_dob, misscat___7, '2.F1', 'F1', v3_date, visit3, age_v3, NULL, false
    FROM adult_ident WHERE redcap_event_name = 'follow_up_1_arm_1'
  UNION ALL SELECT id, subject, b_site, b_gender, b_dob, misscat___7, '3.V2', 'V2', v2_date, visit2, age_v2, NULL, false
    FROM adult_ident WHERE redcap_event_name = 'visit_2_arm_1'
  UNION ALL SELECT id, subject, b_site, b_gender, b_dob, misscat___7, '4.F2', 'F2', v3_date, visit4, age_v3, NULL, false
    FROM adult_ident WHERE redcap_event_name = 'follow_up_2_arm_1'
  UNION ALL SELECT id, subject, b_site, b_gender, b_dob, misscat___7, '5.F3', 'F3', v3_date, visit5, age_v3, NULL, false
    FROM adult_ident WHERE redcap_event_name = 'follow_up_3_arm_1'
  UNION ALL SELECT id, subject, b_site, b_gender, b_dob, misscat___7, '6.A', 'A', v6_startdate, visit6, age_v6, NULL, false
    FROM adult_ident WHERE redcap_event_name = 'actigraphy_arm_1'
  UNION ALL SELECT id, subject, b_site, b_gender, b_dob, misscat___7, '7.Covid1', 'Covid', covid_dt, visit7, NULL,
         covid_complete, true
    FROM adult_ident WHERE redcap_event_name = 'covid_arm_1'
  UNION ALL SELECT id, subject, b_site, b_gender, b_dob, misscat___7, '8.Covid2', 'Covid', bt_covid_dt, visit8, NULL,
         covid_2_complete, true
    FROM adult_ident WHERE redcap_event_name = 'covid_arm_1' AND coalesce(contains(visit8, '8'), false)
  UNION ALL SELECT id, subject, b_site, b_gender, b_dob, misscat___7, '9.Covid Remote', 'CR', rt_covid_dt, visit9, NULL,
         covid_remote_complete, true
    FROM adult_ident WHERE redcap_event_name = 'covid_remote_arm_1'
),
adult_dated AS (
  SELECT *,
    CASE WHEN d IS NULL OR trim(d) = '' OR contains(d, '2929') OR contains(d, '####') THEN NULL
         ELSE try_strptime(d, '%Y-%m-%d')::DATE END AS event_date,
    CASE WHEN b_dob IS NULL OR trim(b_dob) = '' OR contains(b_dob, '2929') OR contains(b_dob, '####') THEN NULL
         ELSE try_strptime(b_dob, '%Y-%m-%d')::DATE END AS dob
  FROM adult_ev
),
adult_spine AS (
  SELECT id AS REDCap_id, subject, redcap_event, sub_event, event_date,
    CASE WHEN survey THEN date_diff('day', dob, event_date) / 365.2425
         ELSE TRY_CAST(trim(age_txt) AS DOUBLE) END AS event_age,
    reg AS register, b_site AS site,
    CASE b_gender WHEN '1' THEN 'M' WHEN '2' THEN 'F' ELSE b_gender END AS sex, dob, misscat___7
  FROM adult_dated
  WHERE CASE WHEN survey THEN NOT (event_date IS NULL AND coalesce(trim(complete) = '0', false))
             ELSE NOT (reg IS NULL OR trim(reg) = '') END
)
"""

ADULT_SPINE_SQL = "WITH " + ADULT_SPINE_CTE + """
SELECT REDCap_id, subject, redcap_event, sub_event, event_date, event_age, register, site, sex, dob FROM adult_spine
"""

ADULT_STATUS_CTE = ADULT_SPINE_CTE + """,
tb_keys AS (
  SELECT DISTINCT upper(trim(split_part(PIN, '_', 1))) AS subject,
         upper(trim(CASE WHEN strpos(PIN, '_') > 0 THEN substr(PIN, strpos(PIN, '_') + 1) END)) AS event
  FROM toolbox_scores
),
penn_keys AS (
  SELECT DISTINCT trim(subid) AS subject, trim(assessment) AS event FROM penn
  WHERE NOT coalesce(p_unusable = 1, false) AND NOT coalesce(CC = '_CC', false)
),
remote_rules AS (
  SELECT s.*,
    CASE WHEN EXISTS (SELECT 1 FROM tb_keys k WHERE k.subject = s.subject AND k.event = s.redcap_event)
         THEN 'YES' ELSE 'NO' END AS tb0,
    CASE WHEN EXISTS (SELECT 1 FROM penn_keys k WHERE k.subject = s.subject AND k.event = s.redcap_event)
         THEN 'YES' ELSE 'NO' END AS pn0
  FROM adult_spine s
),
waived AS (
  SELECT *,
    redcap_event IN ('V1', 'V2', 'CR') AS visit,
    redcap_event = 'CR' AND trim(register) = '12' AS to_v2,
    redcap_event = 'CR' AND trim(register) = '11' AS to_v1,
    coalesce(trim(misscat___7) = '1', false) AS pm
  FROM remote_rules
),
tb1 AS (SELECT *, CASE WHEN NOT visit THEN 'NE' ELSE tb0 END AS tb1, CASE WHEN NOT visit THEN 'NE' ELSE pn0 END AS pn1
        FROM waived),
tb2 AS (SELECT *,
  CASE WHEN coalesce(to_v2, false) THEN CASE tb1 WHEN 'NO' THEN 'SEE V2' WHEN 'YES' THEN 'YES BUT' ELSE tb1 END
       ELSE tb1 END AS tb2,
  CASE WHEN coalesce(to_v2, false) THEN CASE pn1 WHEN 'NO' THEN 'SEE V2' WHEN 'YES' THEN 'YES BUT' ELSE pn1 END
       ELSE pn1 END AS pn2 FROM tb1),
tb3 AS (SELECT *,
  CASE WHEN coalesce(to_v1, false) THEN CASE tb2 WHEN 'NO' THEN 'SEE V1' WHEN 'YES' THEN 'YES BUT' ELSE tb2 END
       ELSE tb2 END AS toolbox_status,
  CASE WHEN coalesce(to_v1, false) THEN CASE pn2 WHEN 'NO' THEN 'SEE V1' WHEN 'YES' THEN 'YES BUT' ELSE pn2 END
       ELSE pn2 END AS pn3 FROM tb2),
statuses AS (SELECT *,
  CASE WHEN pm THEN CASE pn3 WHEN 'NO' THEN 'NE PM' WHEN 'YES' THEN 'YES BUT' ELSE pn3 END ELSE pn3 END AS penn_status
  FROM tb3)
"""

ADULT_TOOLBOX_STATUS_SQL = "WITH " + ADULT_STATUS_CTE + """
SELECT REDCap_id, subject, sub_event, redcap_event, site, event_date, toolbox_status AS status FROM statuses
"""

ADULT_PENN_STATUS_SQL = "WITH " + ADULT_STATUS_CTE + """
SELECT REDCap_id, subject, sub_event, redcap_event, site, event_date, penn_status AS status FROM statuses
"""

SITE_MISSINGNESS_SQL = "WITH " + ADULT_STATUS_CTE + """,
both_rows AS (
  SELECT site, 'toolbox' AS instrument, redcap_event, event_date, toolbox_status AS status FROM statuses
  UNION ALL SELECT site, 'penn', redcap_event, event_date, penn_status FROM statuses
),
counted AS (
  SELECT site, instrument,
         count(*) FILTER (WHERE redcap_event IN ('V1', 'V2', 'CR')) AS total,
         count(*) FILTER (WHERE redcap_event IN ('V1', 'V2', 'CR') AND status = 'NO') AS missing
  FROM both_rows
  WHERE abs(date_diff('day', DATE '2022-02-04', event_date)) > 14
  GROUP BY site, instrument
)
SELECT site, instrument, total, missing,
       CASE WHEN missing = 0 OR total = 0 THEN 0.0 ELSE round_even(100.0 * missing / total, 1) END AS pct_missing
FROM counted
"""

COUNT_DISTINCT_SUBJECTS_SQL = "WITH " + ADULT_SPINE_CTE + """
SELECT redcap_event, count(DISTINCT subject) AS subjects FROM adult_spine GROUP BY redcap_event
"""

EVENT_OFFSETS_SQL = "WITH " + ADULT_SPINE_CTE + """,
offsets AS (
  SELECT subject, min(event_date) FILTER (WHERE redcap_event = 'V1') AS v1_date,
         min(event_date) FILTER (WHERE redcap_event = 'V2') AS v2,
         min(event_date) FILTER (WHERE redcap_event = 'CR') AS cr,
         bool_or(redcap_event = 'V1') AS has_v1
  FROM adult_spine GROUP BY subject
)
SELECT subject, v1_date, date_diff('day', v1_date, v2)::INTEGER AS days_to_v2,
       date_diff('day', v1_date, cr)::INTEGER AS days_to_cr
FROM offsets WHERE has_v1
"""

VISIT_TIMING_COHORTS_SQL = "WITH " + ADULT_SPINE_CTE + """,
offsets AS (
  SELECT subject,
         date_diff('day', min(event_date) FILTER (WHERE redcap_event = 'V1'),
                   min(event_date) FILTER (WHERE redcap_event = 'V2')) AS v2,
         date_diff('day', min(event_date) FILTER (WHERE redcap_event = 'V1'),
                   min(event_date) FILTER (WHERE redcap_event = 'CR')) AS cr
  FROM adult_spine GROUP BY subject HAVING bool_or(redcap_event = 'V1')
)
SELECT count(*) AS subjects, count(*) FILTER (WHERE v2 IS NOT NULL OR cr IS NOT NULL) AS v2_or_cr,
       count(*) FILTER (WHERE v2 IS NOT NULL AND cr IS NOT NULL) AS both,
       count(*) FILTER (WHERE v2 IS NOT NULL AND cr IS NOT NULL AND v2 > cr) AS v2_after_cr
FROM offsets
"""

RELEASABLE_PINS_SQL = "WITH " + ADULT_STATUS_CTE + """
SELECT DISTINCT subject || '_' || redcap_event AS PIN, subject, redcap_event FROM statuses
WHERE toolbox_status IN ('YES', 'YES BUT') AND trim(subject) <> '' AND trim(redcap_event) <> ''
"""

RECODE_DEMOGRAPHICS_SQL = """
SELECT id AS REDCap_id, subject_id, site,
  CASE gender WHEN '1' THEN 'M' WHEN '2' THEN 'F' ELSE gender END AS sex,
  CASE racial WHEN '1' THEN 'American Indian/Alaska Native' WHEN '2' THEN 'Asian'
    WHEN '3' THEN 'Black or African American' WHEN '4' THEN 'Hawaiian or Pacific Islander' WHEN '5' THEN 'White'
    WHEN '6' THEN 'More than one race' WHEN '99' THEN 'Unknown or not reported' ELSE racial END AS race,
  CASE ethnic WHEN '1' THEN 'Hispanic or Latino' WHEN '2' THEN 'Not Hispanic or Latino'
    WHEN '3' THEN 'unknown or not reported' ELSE ethnic END AS ethnic_group
FROM adult_records WHERE redcap_event_name = 'visit_1_arm_1'
"""

DAYS_FROM_BASELINE_SQL = "WITH " + ADULT_SPINE_CTE + """
SELECT REDCap_id, sub_event, subject,
       date_diff('day', min(event_date) OVER (PARTITION BY subject), event_date)::INTEGER AS daysfromtime0
FROM adult_spine
"""

ALIAS_CROSSWALK_SQL = """
WITH pairs AS (
  SELECT DISTINCT
    CASE WHEN contains(trim(subject_id2), 'ADL') THEN trim(subject_id2)
         WHEN contains(trim(subject_id1), 'ADL') THEN trim(subject_id1) END AS adult_id,
    CASE WHEN contains(trim(subject_id2), 'DEV') THEN trim(subject_id2)
         WHEN contains(trim(subject_id1), 'DEV') THEN trim(subject_id1) END AS dev_id
  FROM aliases WHERE NOT coalesce(contains(lower(Notes), 'not the same person'), false)
)
SELECT adult_id, dev_id, count(*) OVER (PARTITION BY adult_id) AS partners FROM pairs
WHERE adult_id IS NOT NULL AND dev_id IS NOT NULL
"""

_PIN_SUBJECT = "upper(trim(split_part(PIN, '_', 1)))"
_PIN_EVENT = "upper(trim(CASE WHEN strpos(PIN, '_') > 0 THEN substr(PIN, strpos(PIN, '_') + 1) END))"
_FINISHED = """(CASE WHEN DateFinished IS NULL OR contains(DateFinished, '####') OR contains(DateFinished, '2929')
    OR trim(DateFinished) = '' THEN NULL
  ELSE coalesce(try_strptime(trim(regexp_replace(DateFinished, ' +', ' ', 'g')), '%Y-%m-%d %H:%M:%S'),
                try_strptime(trim(regexp_replace(DateFinished, ' +', ' ', 'g')), '%m/%d/%y %H:%M'),
                try_strptime(trim(regexp_replace(DateFinished, ' +', ' ', 'g')), '%m/%d/%Y %H:%M:%S')) END)"""

FLAG_IMAGING_SQL = "WITH " + ADULT_SPINE_CTE + """,
best AS (
  SELECT trim(Subject) AS subject, split_part(mr_id, '_', 2) AS event, arg_min(Project, mr_id) AS project
  FROM imaging_sessions GROUP BY ALL
)
SELECT a.REDCap_id, a.sub_event, a.subject, a.redcap_event,
  CASE WHEN b.subject IS NOT NULL THEN b.project WHEN a.redcap_event = 'V2' THEN 'Behavioral Only' END AS IntraDB
FROM adult_spine a LEFT JOIN best b ON a.subject = b.subject AND a.redcap_event = b.event
"""

ALIGN_TO_SPINE_SQL = "WITH " + ADULT_SPINE_CTE + """,
keys AS (SELECT DISTINCT subject, redcap_event FROM adult_spine WHERE redcap_event IN ('V1', 'V2', 'CR')),
d AS (SELECT DISTINCT * FROM penn WHERE NOT coalesce(p_unusable = 1, false) AND NOT coalesce(CC = '_CC', false))
SELECT k.subject, k.redcap_event, d.age, d.pmat_cr, d.pvrt_cr, d.er40_rtcr
FROM keys k LEFT JOIN d ON trim(d.subid) = k.subject AND trim(d.assessment) = k.redcap_event
"""

FLAGGED_RECORDS_SQL = """
WITH b AS (SELECT DISTINCT id, subject_id, age FROM adult_records WHERE redcap_event_name = 'visit_1_arm_1')
SELECT id AS REDCap_id, subject_id, trim(split_part(subject_id, '_', 1)) AS subject,
       trim(substr(subject_id, strpos(subject_id, '_') + 1)) AS flag, TRY_CAST(trim(age) AS DOUBLE) AS age
FROM b WHERE strpos(subject_id, '_') > 0
"""

DEIDENTIFY_SQL = "WITH " + ADULT_SPINE_CTE + """,
m AS (
  SELECT *, floor(12 * (year(event_date) - year(dob)) + (month(event_date) - month(dob))
                  + (day(event_date) - day(dob)) / 31.0)::INTEGER AS months
  FROM adult_spine
)
SELECT REDCap_id, sub_event, subject, date_trunc('quarter', event_date - INTERVAL 1 DAY)::DATE AS event_quarter,
       CASE WHEN months > 1260 THEN months - 63 ELSE months END AS age_months,
       CASE WHEN event_age > 90 THEN 90.0 ELSE event_age END AS age_top
FROM m
"""

SESSION_DAY_OFFSETS_SQL = "WITH " + ADULT_SPINE_CTE + """,
v AS (SELECT subject, redcap_event, min(event_date) AS d FROM adult_spine WHERE event_date IS NOT NULL GROUP BY ALL),
s AS (SELECT PIN, Inst, DateFinished, """ + _PIN_SUBJECT + " AS ps, " + _PIN_EVENT + " AS pe, " + _FINISHED + """ AS fin
      FROM toolbox_scores)
SELECT PIN, Inst, DateFinished, floor(date_diff('second', d::TIMESTAMP, fin) / 86400.0)::INTEGER AS days
FROM s JOIN v ON s.ps = v.subject AND s.pe = v.redcap_event
"""

EXCLUDE_KEYS_SQL = "WITH " + ADULT_SPINE_CTE + """,
hdr AS (
  SELECT reviewer, min(line) FILTER (WHERE trim(subject_id) = 'Subject ID') AS h FROM exclusion_list GROUP BY reviewer
),
x AS (
  SELECT upper(trim(e.subject_id)) AS subject,
         CASE WHEN e.Event IS NULL OR trim(e.Event) = '' THEN NULL ELSE upper(trim(e.Event)) END AS event
  FROM exclusion_list e JOIN hdr ON e.reviewer = hdr.reviewer
  WHERE e.reviewer = 'list_a' AND e.line > hdr.h AND NOT (e.subject_id IS NULL OR trim(e.subject_id) = '')
)
SELECT REDCap_id, sub_event, subject, redcap_event, event_date FROM adult_spine a
WHERE NOT EXISTS (SELECT 1 FROM x WHERE x.event IS NULL AND x.subject = upper(trim(a.subject)))
  AND NOT EXISTS (SELECT 1 FROM x WHERE x.event IS NOT NULL AND x.subject = upper(trim(a.subject))
                  AND x.event = a.redcap_event)
"""

DESCRIBE_EVENT_GAPS_SQL = "WITH " + ADULT_SPINE_CTE + """,
offsets AS (
  SELECT subject,
         date_diff('day', min(event_date) FILTER (WHERE redcap_event = 'V1'),
                   min(event_date) FILTER (WHERE redcap_event = 'V2')) AS days_to_v2,
         date_diff('day', min(event_date) FILTER (WHERE redcap_event = 'V1'),
                   min(event_date) FILTER (WHERE redcap_event = 'CR')) AS days_to_cr
  FROM adult_spine GROUP BY subject HAVING bool_or(redcap_event = 'V1')
),
long AS (
  SELECT 'days_to_v2' AS measure, days_to_v2::DOUBLE AS v FROM offsets
  UNION ALL SELECT 'days_to_cr', days_to_cr::DOUBLE FROM offsets
),
stats AS (
  SELECT measure, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS min, max(v) AS max,
         quantile_cont(v, 0.05) AS p5, quantile_cont(v, 0.10) AS p10, quantile_cont(v, 0.25) AS p25,
         quantile_cont(v, 0.50) AS p50, quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.90) AS p90,
         quantile_cont(v, 0.95) AS p95
  FROM long WHERE v IS NOT NULL GROUP BY measure
)
SELECT m.measure, coalesce(s.n, 0) AS n, s.mean, s.sd, s.min, s.max, s.p5, s.p10, s.p25, s.p50, s.p75, s.p90, s.p95
FROM (VALUES ('days_to_v2'), ('days_to_cr')) m(measure) LEFT JOIN stats s USING (measure)
"""

ADULT_DOUBLE_STATUS_SQL = "WITH " + ADULT_STATUS_CTE + """,
pairs AS (
  SELECT DISTINCT
    CASE WHEN contains(trim(subject_id2), 'ADL') THEN trim(subject_id2)
         WHEN contains(trim(subject_id1), 'ADL') THEN trim(subject_id1) END AS adult_id,
    CASE WHEN contains(trim(subject_id2), 'DEV') THEN trim(subject_id2)
         WHEN contains(trim(subject_id1), 'DEV') THEN trim(subject_id1) END AS dev_id
  FROM aliases WHERE NOT coalesce(contains(lower(Notes), 'not the same person'), false)
),
dk AS (
  SELECT DISTINCT p.adult_id, k.event FROM pairs p JOIN tb_keys k ON k.subject = p.dev_id
  WHERE p.adult_id IS NOT NULL AND p.dev_id IS NOT NULL
),
d AS (
  SELECT s.*, EXISTS (SELECT 1 FROM dk WHERE dk.adult_id = s.subject AND dk.event = s.redcap_event) AS dbl
  FROM statuses s
)
SELECT REDCap_id, sub_event, subject,
  CASE WHEN dbl THEN CASE toolbox_status WHEN 'NO' THEN 'SEE DOUBLE' WHEN 'YES' THEN 'YES BUT' ELSE toolbox_status END
       ELSE toolbox_status END AS status, dbl AS double
FROM d
"""

BORROW_EVENT_SQL = "WITH " + ADULT_STATUS_CTE + """,
sc AS (SELECT """ + _PIN_SUBJECT + " AS subject, " + _PIN_EVENT + """ AS event, Inst, DateFinished, TScore
       FROM toolbox_scores),
ptr AS (SELECT DISTINCT subject, substr(toolbox_status, 5) AS e FROM statuses
        WHERE redcap_event = 'CR' AND toolbox_status IN ('SEE V1', 'SEE V2'))
SELECT * FROM sc WHERE event = 'CR'
UNION ALL SELECT sc.* FROM sc WHERE EXISTS (SELECT 1 FROM ptr WHERE ptr.subject = sc.subject AND ptr.e = sc.event)
"""

RELEASE_PENN_SQL = "WITH " + ADULT_SPINE_CTE + """,
p AS (SELECT DISTINCT * FROM penn WHERE NOT coalesce(p_unusable = 1, false) AND NOT coalesce(CC = '_CC', false)
      AND coalesce(contains(subid, 'ADL'), false))
SELECT trim(subid) AS subject, trim(assessment) AS redcap_event, p.* FROM p
WHERE EXISTS (SELECT 1 FROM adult_spine a WHERE a.subject = trim(p.subid) AND a.redcap_event = trim(p.assessment))
"""

RELEASE_ADULT_RECORDS_SQL = "WITH " + ADULT_SPINE_CTE + """,
keys AS (SELECT DISTINCT REDCap_id, redcap_event, subject FROM adult_spine)
SELECT k.subject, k.redcap_event, r.* FROM adult_records r JOIN keys k ON r.id = k.REDCap_id AND k.redcap_event =
  CASE r.redcap_event_name WHEN 'visit_1_arm_1' THEN 'V1' WHEN 'follow_up_1_arm_1' THEN 'F1'
    WHEN 'visit_2_arm_1' THEN 'V2' WHEN 'visit_3_arm_1' THEN 'V3' WHEN 'follow_up_2_arm_1' THEN 'F2'
    WHEN 'follow_up_3_arm_1' THEN 'F3' WHEN 'actigraphy_arm_1' THEN 'A' WHEN 'covid_arm_1' THEN 'Covid'
    WHEN 'covid_remote_arm_1' THEN 'CR' END
"""

ROW_COUNT_AUDIT_SQL = "WITH " + ADULT_SPINE_CTE + """
SELECT 1 AS seq, 'export' AS stage, (SELECT count(*) FROM adult_records) AS rows
UNION ALL SELECT 2, 'identified', (SELECT count(*) FROM adult_ident)
UNION ALL SELECT 3, 'sub_events', (SELECT count(*) FROM adult_ident)
  + (SELECT count(*) FROM adult_ident WHERE redcap_event_name = 'covid_arm_1' AND coalesce(contains(visit8, '8'), false))
UNION ALL SELECT 4, 'non_empty', (SELECT count(*) FROM adult_spine)
"""
