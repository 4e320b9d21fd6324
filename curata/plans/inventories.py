"""The subject-by-event inventories: adults; children with their parents; teens.

An inventory row says which instruments a visit has, lacks or never needed, who
took part, and when, in shareable form. Each build is saved as a dated snapshot
that later builds can find.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions import (
    ADULT_VISITS, DEV_VISITS, ETHNIC_CODES, RACE_CODES, age_months, make_pin, quarter_before, recode, shift_outlier, top_code,
)
from curata.operators import exclusions as X
from curata.operators import harmonize as H
from curata.operators import linkage as L
from curata.operators import patches as P
from curata.operators import relational as REL
from curata.operators import status as S
from curata.operators import toolbox as T
from curata.plans import adult, family, households
from curata.plans.people import clean_id, persons
from curata.sources import Tables
from curata.sources.snapshots import latest_snapshot, save_snapshot, snapshot_root

AS_OF = "2022-02-04"
KEYS = [("subject", "subject"), ("redcap_event", "event")]
INTERVIEWS = ("child_interview", "parent_interview", "child_mood_interview", "parent_mood_interview")


def without_excluded(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Rows that no reviewer excludes. A sheet line without an event excludes all events of its subject."""
    lines = X.read_exclusion_sheets(sheets)
    return REL.exclude_keys(rows, lines.select("subject", F.when(F.col("event_given"), F.col("event")).alias("event")))


def with_family(rows: DataFrame, pedigrees: DataFrame) -> DataFrame:
    """Add ``pedid``, the family of the row's pseudo-GUID; of several the smallest."""
    families = pedigrees.groupBy(F.col("psuedo_guid").alias("_guid")).agg(F.min("pedid").alias("pedid"))
    return rows.join(families, F.col("pseudo_guid") == F.col("_guid"), "left").drop("_guid")


def with_person(rows: DataFrame, known: DataFrame, subject: str, name: str) -> DataFrame:
    """Add ``name``, the key that all IDs of the row's person share."""
    other = known.select(F.col("id").alias("_id"), F.col("person_id").alias("_person"))
    return (rows.join(other, clean_id(subject) == F.col("_id"), "left")
            .withColumn(name, F.coalesce("_person", clean_id(subject))).drop("_id", "_person"))


def shareable() -> list:
    """Quarter of the visit and age in months, as far as they may be shared."""
    return [quarter_before(F.col("event_date")).alias("nda_interview_date"),
            shift_outlier(age_months(F.col("event_date"), F.col("dob"))).cast("int").alias("nda_age")]


def save_inventory(inventory: DataFrame, root: str, date: str, private: tuple[str, ...]) -> DataFrame:
    """Write the full inventory and a slim one without ``private`` columns and with ages top-coded at 90."""
    full = save_snapshot(inventory, f"{root}/full", date)
    save_snapshot(full.drop(*private).withColumn("event_age", top_code(F.col("event_age"), 90.0)), f"{root}/slim", date)
    return full


def adult_rows(t: Tables) -> DataFrame:
    """The adult inventory: visits that no reviewer excludes, tablet and Penn
    statuses after remote-visit rules, dual-enrollee waivers and reviewed
    corrections, imaging label, demographics, family and person key."""
    sp = adult.spine_with(t.adult_records, ("misscat___7", *adult.REMOTE_SUMMARY_FIELDS), ("racial", "ethnic", "psuedo_guid"))
    sp = without_excluded(sp, t.exclusion_list)
    tablet = S.apply_rules(adult.toolbox_status_of(sp, t.toolbox_scores), adult.remote_summary_rules("toolbox"))
    tablet = adult.double_status_of(tablet, t.toolbox_scores, L.alias_crosswalk(t.aliases))
    inv = adult.penn_status_of(tablet.withColumnRenamed("status", "Curated_TLBX").drop("double"), t.penn)
    inv = S.apply_rules(inv, adult.remote_summary_rules("penn")).withColumnRenamed("status", "Curated_Penn")
    inv = P.reviewed(inv, t.status_patches, {"toolbox_status": "Curated_TLBX", "penn_status": "Curated_Penn"})
    inv = REL.days_from_baseline(L.flag_imaging(inv, t.imaging_sessions))
    inv = P.sweep_not_expected(P.sweep_not_expected(inv, status="Curated_TLBX"), status="Curated_Penn")
    inv = with_family(inv.withColumnRenamed("b_psuedo_guid", "pseudo_guid"), t.pedigrees)
    return with_person(inv, persons(t.aliases), "subject", "person_id").select(
        "REDCap_id", "subject", "person_id", "pseudo_guid", "pedid", "redcap_event", "sub_event", "site", "sex",
        recode("b_racial", RACE_CODES).alias("race"), recode("b_ethnic", ETHNIC_CODES).alias("ethnic_group"),
        "event_date", "event_age", "daysfromtime0", *shareable(), "PIN", "IntraDB", "Curated_TLBX", "Curated_Penn")


def build_adult_inventory(spark: SparkSession, base: str, snapshot_date: str = AS_OF) -> DataFrame:
    """Build the adult inventory and save its full and slim snapshots, with the row counts around each step beside them."""
    root = f"{snapshot_root(spark, base)}/adult/inventory"
    save_snapshot(adult.row_count_audit(spark, base), f"{root}/audit", snapshot_date)
    return save_inventory(adult_rows(Tables(spark, base)), root, snapshot_date, ("event_date",))


def teen_rows(t: Tables) -> DataFrame:
    """Visits of the 18+ database that no reviewer excludes, with statuses,
    imaging label, family and shareable dates. Only the first visit has
    instruments; parents are not tested. Rows without a subject match nothing."""
    flags = ("misscat___9", "misscog___2")
    rows = without_excluded(households.teen_visits(t.teen_records, flags), t.exclusion_list).withColumnRenamed("psuedo_guid", "pseudo_guid")
    rows = S.presence_flag(rows, T.session_keys(t.toolbox_scores), KEYS, "toolbox_status")
    rows = S.presence_flag(rows, T.penn_keys(t.penn), KEYS, "penn_status")
    ticked = (F.trim(flags[0]) == "1") & (F.trim(flags[1]) == "1")
    rows = S.apply_rules(rows, S.waive(ticked, "NE PM"), "penn_status")
    rows = P.reviewed(rows, t.status_patches, {c: c for c in ("toolbox_status", "penn_status")})
    for status in ("toolbox_status", "penn_status"):
        rows = P.sweep_not_expected(rows, ("V1",), status)
    rows = with_family(REL.days_from_baseline(L.flag_imaging(rows, t.imaging_sessions, "V1")), t.pedigrees)
    return rows.select(
        "REDCap_id", "redcap_event", "subject", "PIN", "pseudo_guid", "pedid", "site", "sex", "race", "ethnic_group", "dob", "event_date",
        "event_age", "register", F.when(F.col("subject").isNotNull(), F.col("daysfromtime0")).alias("daysfromtime0"), *shareable(),
        "toolbox_status", F.when(F.col("redcap_event") == "V1", "NE AGE").otherwise(S.NE).alias("parent_toolbox_status"), "penn_status",
        "IntraDB")


def teen_inventory(spark: SparkSession, base: str) -> DataFrame:
    """The 18+ part of the developmental inventory."""
    return teen_rows(Tables(spark, base))


def child_penn_statuses(linked: DataFrame, t: Tables) -> DataFrame:
    """Add the child's Penn status to linked visits; visits that only the parent side has can hold data of the child too."""
    own = (family.child_penn_frame(t).groupBy(F.col("subject").alias("_ps"), F.col("redcap_event").alias("_pe"))
           .agg(F.min("status").alias("penn_status")))
    rows = S.presence_flag(linked, T.penn_keys(t.penn), KEYS, "_found")
    rows = rows.join(own, (F.col("subject") == F.col("_ps")) & (F.col("redcap_event") == F.col("_pe")), "left")
    unseen = F.when((F.col("_found") == S.YES) | S.is_in("redcap_event", DEV_VISITS), F.col("_found")).otherwise(S.NE)
    return rows.withColumn("penn_status", F.coalesce("penn_status", unseen)).drop("_found", "_ps", "_pe")


def with_child_facts(rows: DataFrame, t: Tables) -> DataFrame:
    """Add birth date and demographics by child, height and weight by visit."""
    facts = households.demographics_of(t.child_records, t.parent_records, t.pedigrees)
    person, visit = ["race", "ethnic_group", "pseudo_guid", "pedid"], ["height", "weight"]
    by_child = (facts.groupBy(F.col("subject").alias("_s")).agg(F.min(F.struct("REDCap_id", *person)).alias("_f"))
                .select("_s", *[f"_f.{c}" for c in person]))
    by_visit = (facts.groupBy(F.col("subject").alias("_vs"), F.col("redcap_event").alias("_ve"))
                .agg(F.min(F.struct("REDCap_id", *visit)).alias("_f")).select("_vs", "_ve", *[f"_f.{c}" for c in visit]))
    births = family.child_base(t.child_records).select(F.col("subject").alias("_bs"), "dob")
    return (rows.join(by_child, F.col("subject") == F.col("_s"), "left")
            .join(by_visit, (F.col("subject") == F.col("_vs")) & (F.col("redcap_event") == F.col("_ve")), "left")
            .join(births, F.col("subject") == F.col("_bs"), "left").drop("_s", "_vs", "_ve", "_bs"))


def family_rows(t: Tables) -> DataFrame:
    """The developmental inventory: linked child and parent visits, then teens.

    ``child_status`` and ``parent_status`` are tablet statuses, ``cohort`` is
    ``child`` or ``teen``. Teens are too old for the diagnostic interview.
    """
    rows = without_excluded(family.family_status_frame(t), t.exclusion_list)
    rows = P.reviewed(child_penn_statuses(rows, t), t.status_patches, {
        "toolbox_status": "child_status", "parent_toolbox_status": "parent_status", "penn_status": "penn_status"})
    rows = households.with_interview_statuses(rows.withColumnsRenamed({"child_status": "_child", "parent_status": "_parent"}), t.ksads)
    rows = rows.withColumnsRenamed(dict(zip(("child_status", "parent_status", "child_mood_status", "parent_mood_status"), INTERVIEWS)))
    rows = rows.withColumnsRenamed({"_child": "child_status", "_parent": "parent_status"})
    rows = with_child_facts(households.with_session_gaps(rows, t.toolbox_scores), t)
    rows = REL.days_from_baseline(L.flag_imaging(rows, t.imaging_sessions))
    visit = S.is_in("redcap_event", DEV_VISITS)
    parent_pin = F.coalesce(make_pin(F.upper("attending_parent"), F.col("redcap_event")), F.lit(""))
    rows = (rows.withColumns({"cohort": F.lit("child"), "PIN": F.when(visit, make_pin("subject", "redcap_event")).otherwise(""),
                              "ParentPIN": F.when(visit, parent_pin).otherwise("")})
            .withColumnRenamed("days", "parent_child_days").select("*", *shareable()))
    interviews = {c: F.when(F.col("redcap_event") == "V1", "NE AGE").otherwise(S.NE) for c in INTERVIEWS}
    teens = (teen_rows(t).withColumnsRenamed({"toolbox_status": "child_status", "parent_toolbox_status": "parent_status"})
             .withColumns({"cohort": F.lit("teen"), **interviews}).drop("register", "REDCap_id"))
    known = persons(t.aliases)
    both = with_person(rows.unionByName(teens, allowMissingColumns=True), known, "subject", "person_id")
    return with_person(both, known, "attending_parent", "parent_person_id").select(
        "cohort", "subject", "person_id", "pseudo_guid", "pedid", "redcap_event", "link", "attending_parent", "parent_person_id", "site", "sex",
        "race", "ethnic_group", "height", "weight", "event_date", "event_age", "daysfromtime0", "nda_interview_date", "nda_age", "PIN",
        "ParentPIN", "child_finished", "parent_finished", "parent_child_days", "IntraDB", "child_status", "parent_status", "penn_status",
        *INTERVIEWS)


def build_family_inventory(spark: SparkSession, base: str, snapshot_date: str = AS_OF, retired: tuple[str, ...] = ()) -> DataFrame:
    """Build the inventory of children, parents and teens and save its full and slim snapshots.

    ``retired`` names status columns whose instrument delivers no data any more.
    They are taken from the latest earlier snapshot; rows that it lacks get
    ``NE``. Without an earlier snapshot they are computed like the others.
    """
    inventory, root = family_rows(Tables(spark, base)), f"{snapshot_root(spark, base)}/dev/inventory"
    earlier = latest_snapshot(spark, f"{root}/full", snapshot_date) if retired else None
    if earlier is not None:
        carried = REL.carry_forward(inventory.drop(*retired), earlier, ["subject", "redcap_event"], dict.fromkeys(retired, S.NE))
        inventory = carried.select(*inventory.columns)
    return save_inventory(inventory, root, snapshot_date, ("event_date", "attending_parent", "child_finished", "parent_finished"))


# The teen inventory in DuckDB SQL, as an independent statement of it for the tests.
TEEN_INVENTORY_SQL = """
WITH base AS (
  SELECT *, trim(subject_id) AS subject,
    [coalesce(trim(sub_race___10) = '1', false), coalesce(trim(sub_race___11) = '1', false), coalesce(trim(sub_race___12) = '1', false),
     coalesce(trim(sub_race___14) = '1', false), coalesce(trim(sub_race___18) = '1', false), coalesce(trim(sub_race___25) = '1', false)] AS box
  FROM teen_records WHERE redcap_event_name = 'visit_arm_1' AND coalesce(strpos(subject_id, '_'), 0) = 0
    AND coalesce(trim(subject_id), '') <> 'TEST'
),
ev AS (
  SELECT r.id, b.subject, b.psuedo_guid AS guid, b.site, b.gender, b.dob AS dob_txt, b.box, b.sub_race___99, b.sub_latino,
    r.misscat___9 AS m9, r.misscog___2 AS m2, r.covid_complete, r.covid_19_questionnaire_youth_complete AS youth,
    CASE r.redcap_event_name WHEN 'visit_arm_1' THEN 'V1' WHEN 'follow_up_arm_1' THEN 'F1' WHEN 'covid_arm_1' THEN 'Covid'
         WHEN 'covid_2_arm_1' THEN 'Covid2' END AS event,
    CASE r.redcap_event_name WHEN 'visit_arm_1' THEN r.intake_date WHEN 'follow_up_arm_1' THEN r.v3_date
         WHEN 'covid_arm_1' THEN r.covid_dt ELSE r.covid18_dt END AS d,
    CASE r.redcap_event_name WHEN 'visit_arm_1' THEN r.visit_type WHEN 'follow_up_arm_1' THEN r.visit
         WHEN 'covid_arm_1' THEN r.visit7 ELSE r.visit8 END AS register,
    CASE r.redcap_event_name WHEN 'visit_arm_1' THEN r.age WHEN 'follow_up_arm_1' THEN r.age_v3
         WHEN 'covid_2_arm_1' THEN r.covid18_age END AS age_txt
  FROM teen_records r JOIN base b ON r.id = b.id
),
dated AS (
  SELECT *, CASE WHEN contains(d, '2929') THEN NULL ELSE try_strptime(d, '%Y-%m-%d')::DATE END AS event_date,
    CASE WHEN contains(dob_txt, '2929') THEN NULL ELSE try_strptime(dob_txt, '%Y-%m-%d')::DATE END AS dob
  FROM ev
),
spine AS (
  SELECT * FROM dated WHERE event_date IS NOT NULL
    OR NOT coalesce((event = 'Covid' AND covid_complete = '0') OR (register = '8' AND youth = '0'), false)
),
header AS (SELECT reviewer, min(line) FILTER (WHERE trim(subject_id) = 'Subject ID') AS h FROM exclusion_list GROUP BY reviewer),
excluded AS (
  SELECT upper(trim(e.subject_id)) AS subject, nullif(upper(trim(coalesce(e.Event, ''))), '') AS event
  FROM exclusion_list e JOIN header USING (reviewer) WHERE e.line > header.h
),
kept AS (
  SELECT * FROM spine s WHERE NOT EXISTS (
    SELECT 1 FROM excluded x WHERE x.subject = upper(s.subject) AND (x.event IS NULL OR x.event = s.event))
),
first_day AS (SELECT subject, min(event_date) AS t0 FROM kept GROUP BY subject),
tablet AS (
  SELECT DISTINCT upper(trim(split_part(PIN, '_', 1))) AS subject, upper(trim(substr(PIN, strpos(PIN, '_') + 1))) AS event
  FROM toolbox_scores WHERE strpos(PIN, '_') > 0
),
battery AS (
  SELECT DISTINCT trim(subid) AS subject, trim(assessment) AS event FROM penn
  WHERE NOT coalesce(p_unusable = 1, false) AND NOT coalesce(CC = '_CC', false)
),
patch AS (SELECT subject, redcap_event AS event, field, arg_max(value, seq) AS value FROM status_patches GROUP BY ALL),
scan AS (SELECT trim(Subject) AS subject, split_part(mr_id, '_', 2) AS event, arg_min(Project, mr_id) AS project FROM imaging_sessions GROUP BY ALL),
family AS (SELECT psuedo_guid, min(pedid) AS pedid FROM pedigrees GROUP BY 1),
flagged AS (
  SELECT k.*, t0, pedid, project, scan.subject IS NOT NULL AS scanned,
    EXISTS (SELECT 1 FROM tablet t WHERE t.subject = k.subject AND t.event = k.event) AS has_tablet,
    EXISTS (SELECT 1 FROM battery t WHERE t.subject = k.subject AND t.event = k.event) AS has_penn,
    coalesce(trim(m9) = '1' AND trim(m2) = '1', false) AS waived,
    (SELECT value FROM patch p WHERE p.subject = k.subject AND p.event = k.event AND p.field = 'toolbox_status') AS new_tablet,
    (SELECT value FROM patch p WHERE p.subject = k.subject AND p.event = k.event AND p.field = 'penn_status') AS new_penn,
    list_sum([CASE WHEN b THEN 1 ELSE 0 END FOR b IN box]) AS ticks,
    floor(12 * (year(event_date) - year(dob)) + (month(event_date) - month(dob)) + (day(event_date) - day(dob)) / 31.0)::INTEGER AS months
  FROM kept k LEFT JOIN first_day f ON f.subject = k.subject LEFT JOIN family ON family.psuedo_guid = k.guid
    LEFT JOIN scan ON scan.subject = k.subject AND scan.event = k.event
)
SELECT id AS REDCap_id, event AS redcap_event, subject, CASE WHEN event = 'V1' THEN subject || '_V1' ELSE '' END AS PIN, guid AS pseudo_guid,
  pedid, site, CASE gender WHEN '1' THEN 'M' WHEN '2' THEN 'F' ELSE gender END AS sex,
  CASE WHEN ticks = 1 THEN ['White', 'Black or African American', 'American Indian/Alaska Native', 'Hawaiian or Pacific Islander', 'Asian',
                            'More than one race'][list_position(box, true)]
       WHEN ticks > 1 THEN 'More than one race' WHEN trim(sub_race___99) = '1' THEN 'Unknown or not reported' END AS race,
  CASE sub_latino WHEN '1' THEN 'Hispanic or Latino' WHEN '0' THEN 'Not Hispanic or Latino' WHEN '9' THEN 'Unknown or not reported' END AS ethnic_group,
  dob, event_date, CASE WHEN event = 'Covid' THEN date_diff('day', dob, event_date) / 365.2425 ELSE TRY_CAST(trim(age_txt) AS DOUBLE) END AS event_age,
  register, date_diff('day', t0, event_date) AS daysfromtime0, date_trunc('quarter', event_date - INTERVAL 1 DAY)::DATE AS nda_interview_date,
  CASE WHEN months > 1260 THEN months - 63 ELSE months END AS nda_age,
  CASE WHEN event <> 'V1' THEN 'NE' ELSE coalesce(new_tablet, CASE WHEN has_tablet THEN 'YES' ELSE 'NO' END) END AS toolbox_status,
  CASE WHEN event = 'V1' THEN 'NE AGE' ELSE 'NE' END AS parent_toolbox_status,
  CASE WHEN event <> 'V1' THEN 'NE'
       ELSE coalesce(new_penn, CASE WHEN has_penn AND waived THEN 'YES BUT' WHEN has_penn THEN 'YES' WHEN waived THEN 'NE PM' ELSE 'NO' END)
  END AS penn_status,
  CASE WHEN scanned THEN project WHEN event = 'V1' THEN 'Behavioral Only' END AS IntraDB
FROM flagged
"""
