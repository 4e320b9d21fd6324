"""Developmental (child and parent) inventory jobs.

Children and their parents are separate record exports. Parent visits are
keyed by the child's ID and event, so linking is one full outer join; the
attending parent may change from visit to visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions import (
    DEV_VISITS, SEX_CODES, age_months, is_blank, make_pin, normalize_height, parse_date, pin_parts, quarter_before,
    recode, shift_outlier, token, top_code,
)
from curata.operators import exclusions as X
from curata.operators import harmonize as H
from curata.operators import reports as R
from curata.operators import status as S
from curata.operators import toolbox as T
from curata.operators import linkage as L
from curata.operators import patches as P
from curata.operators import relational as REL
from curata.operators.linkage import link_parent_child as link
from curata.operators.supplement import merge_supplement
from curata.session import run_dir
from curata.sources import Tables, write_and_read

AS_OF = "2022-02-04"


def child_base(child_records: DataFrame) -> DataFrame:
    """One row per child subject with birth date, site and sex from the
    baseline row (flagged records included, so parent-only visits of such
    children still find their site)."""
    b = H.subject_lookup(child_records, ["dob", "site", "gender"])
    return b.select("subject", parse_date(F.col("dob")).alias("dob"), "site",
                    recode(F.col("gender"), SEX_CODES).alias("sex"))


def linked_visits(t: Tables) -> DataFrame:
    return link(H.child_spine(t.child_records), H.parent_visits(t.parent_records), child_base(t.child_records))


def child_spine(spark: SparkSession, base: str) -> DataFrame:
    """One row per child record and event with subject, date, age,
    registration, demographics and missing-data checkboxes."""
    return H.child_spine(Tables(spark, base).child_records)


def link_parent_child(spark: SparkSession, base: str) -> DataFrame:
    """Child and parent visits joined per child and event."""
    return linked_visits(Tables(spark, base))


def toolbox_status_of(linked: DataFrame, scores: DataFrame) -> DataFrame:
    """Child and attending-parent tablet statuses per linked visit."""
    pins = T.session_pins(scores)
    child_pin = make_pin(F.col("subject"), F.col("redcap_event"))
    parent_pin = make_pin(F.upper(F.col("attending_parent")), F.col("redcap_event"))
    cp = pins.select(F.col("norm_pin").alias("_cp"), F.lit(True).alias("_c_hit"))
    pp = pins.select(F.col("norm_pin").alias("_pp"), F.lit(True).alias("_p_hit"))
    j = (linked.withColumn("_child_pin", child_pin).withColumn("_parent_pin", parent_pin)
         .join(cp, F.col("_child_pin") == F.col("_cp"), "left")
         .join(pp, F.col("_parent_pin") == F.col("_pp"), "left"))
    out = j.select(*linked.columns,
                   F.when(F.col("_c_hit"), S.YES).otherwise(S.NO).alias("child_status"),
                   F.when(F.col("_p_hit"), S.YES).otherwise(S.NO).alias("parent_status"))
    off_visit = S.not_in("redcap_event", DEV_VISITS)
    rules = S.recode_status(off_visit, S.NO, S.NE)
    return S.apply_rules(S.apply_rules(out, rules, "child_status"), rules, "parent_status")


FAMILY_STATUS_COLS = ["subject", "redcap_event", "link", "attending_parent", "child_status", "parent_status"]


def family_status_frame(t: Tables) -> DataFrame:
    return toolbox_status_of(linked_visits(t), t.toolbox_scores)


def family_toolbox_status(spark: SparkSession, base: str) -> DataFrame:
    """Tablet statuses of each linked child visit, for child and parent."""
    return family_status_frame(Tables(spark, base)).select(*FAMILY_STATUS_COLS)


def releasable_family_pins(status: DataFrame) -> DataFrame:
    """Child and parent PINs whose status allows release; ``child`` wins when
    a PIN qualifies in both roles."""
    ok = (S.YES, S.YES_BUT)
    ev = F.col("redcap_event")
    child = status.filter(S.is_in("child_status", ok) & ~is_blank("subject") & ~is_blank(ev)) \
        .select(make_pin(F.col("subject"), ev).alias("PIN"), F.lit("child").alias("role"))
    parent = status.filter(S.is_in("parent_status", ok) & ~is_blank("attending_parent") & ~is_blank(ev)) \
        .select(make_pin(F.upper(F.col("attending_parent")), ev).alias("PIN"), F.lit("parent").alias("role"))
    return child.unionByName(parent).groupBy("PIN").agg(F.min("role").alias("role"))


def family_releasable_pins(spark: SparkSession, base: str) -> DataFrame:
    """Developmental PINs whose tablet data may be released."""
    return releasable_family_pins(family_status_frame(Tables(spark, base)))


def coverage_by_age(spark: SparkSession, base: str) -> DataFrame:
    """Visits per whole-year age, and how many have child or parent tablet
    data, over all visits and imaged visits."""
    t = Tables(spark, base)
    st = family_status_frame(t).filter(F.col("event_age").isNotNull())
    img = (t.imaging_sessions.select(F.trim(F.col("Subject")).alias("_s"), token(F.col("mr_id"), 1).alias("_e"))
           .distinct().withColumn("_img", F.lit(True)))
    j = st.join(img, (st["subject"] == img["_s"]) & (st["redcap_event"] == img["_e"]), "left")
    covered = F.coalesce((F.col("child_status") == S.YES) | (F.col("parent_status") == S.YES), F.lit(False))
    imaged = F.coalesce(F.col("_img"), F.lit(False))
    return (j.groupBy(F.floor("event_age").cast("int").alias("age_year"))
            .agg(F.count(F.lit(1)).alias("visits"), F.count_if(covered).alias("covered"),
                 F.count_if(imaged).alias("imaged_visits"), F.count_if(imaged & covered).alias("imaged_covered")))


def child_penn_rules() -> list[S.Rule]:
    """Penn battery rules for children: under 8 not expected by age, off-visit
    events not expected, and the missing-cognition checkbox waiver."""
    young = F.col("event_age") < 8
    checkbox = (F.trim(F.col("misscat_9")) == "1") & (F.trim(F.col("misscog_2")) == "1")
    return (S.recode_status(young, S.NO, "NE AGE")
            + S.set_status(S.not_in("redcap_event", DEV_VISITS), S.NE)
            + S.waive(checkbox, "NE PM"))


def child_penn_frame(t: Tables) -> DataFrame:
    sp = H.child_spine(t.child_records)
    flagged = S.presence_flag(sp, T.penn_keys(t.penn), [("subject", "subject"), ("redcap_event", "event")])
    return S.apply_rules(flagged, child_penn_rules())


def child_penn_status(spark: SparkSession, base: str) -> DataFrame:
    """Penn battery status of every child spine row."""
    return child_penn_frame(Tables(spark, base)).select("REDCap_id", "subject", "redcap_event", "site",
                                                        "event_age", "status")


def child_missingness_frame(t: Tables, as_of: str = AS_OF) -> DataFrame:
    tb = family_status_frame(t).select("site", "event_date", F.col("child_status").alias("status"),
                                       F.lit("toolbox").alias("instrument"))
    pn = child_penn_frame(t).select("site", "event_date", "status", F.lit("penn").alias("instrument"))
    both = tb.unionByName(pn)
    rep = R.missingness_report(both, as_of, total_when=S.not_in("status", (S.NE, "NE AGE")), drop_null_keys=True)
    return rep.select("site", "instrument", "total", "missing", "pct_missing")


def child_missingness_report(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Developmental missingness per site and instrument, written as a table."""
    return write_and_read(spark, child_missingness_frame(Tables(spark, base), as_of),
                          run_dir(spark, "child_missingness_report"))


RACE_BOXES = (10, 11, 12, 14, 18, 25)
RACE_UNKNOWN = 99
RACE_MULTIPLE = 6


def collapse_checkboxes(df: DataFrame, stem: str, categories=RACE_BOXES, unknown: int = RACE_UNKNOWN,
                        multiple: int = RACE_MULTIPLE) -> DataFrame:
    """Collapse ``<stem>___k`` checkboxes into one code: the single ticked
    category, ``multiple`` for two or more, ``unknown`` when only the unknown
    box is ticked, else null. Adds ``race_code`` and ``ticks``."""
    def ticked(k):
        return F.coalesce(F.trim(F.col(f"{stem}___{k}")) == "1", F.lit(False))

    ticks = sum((ticked(k).cast("int") for k in categories[1:]), ticked(categories[0]).cast("int"))
    single = F.coalesce(*[F.when(ticked(k), F.lit(k)) for k in categories])
    code = (F.when(ticks == 1, single).when(ticks >= 2, F.lit(multiple))
            .when(ticked(unknown), F.lit(unknown)))
    return df.withColumn("race_code", code.cast("int")).withColumn("ticks", ticks.cast("int"))


def collapse_race_checkboxes(spark: SparkSession, base: str) -> DataFrame:
    """Parent-reported race of each child as one code."""
    b = H.baseline_rows(Tables(spark, base).parent_records)
    return collapse_checkboxes(b, "p_c_race").select(F.col("id").alias("REDCap_id"), "child_id", "race_code",
                                                     "ticks")


def normalize_heights(spark: SparkSession, base: str) -> DataFrame:
    """Typed child heights in one feet-and-inches form."""
    c = Tables(spark, base).child_records.filter(~is_blank("height"))
    return c.select("id", "redcap_event_name", F.col("height").alias("height_raw"),
                    normalize_height(F.col("height")).alias("height"))


# Reference SQL (DuckDB) over the landed tables, used by the tests as an
# independent statement of what the developmental jobs return.

DATE_SQL = ("CASE WHEN {x} IS NULL OR trim({x}) = '' OR contains({x}, '2929') OR contains({x}, '####') THEN NULL "
            "ELSE try_strptime({x}, '%Y-%m-%d')::DATE END")

CHILD_SPINE_CTE = """
child_base AS (
  SELECT DISTINCT id, subject_id, dob, site, gender, psuedo_guid
  FROM child_records WHERE redcap_event_name = 'visit_1_arm_1'
),
child_ident AS (
  SELECT r.*, trim(split_part(b.subject_id, '_', 1)) AS subject, b.dob AS b_dob, b.site AS b_site,
         b.gender AS b_gender, b.psuedo_guid AS b_guid
  FROM child_records r JOIN child_base b ON r.id = b.id
  WHERE coalesce(strpos(b.subject_id, '_'), 0) = 0
    AND NOT coalesce(trim(split_part(b.subject_id, '_', 1)) = 'TEST', false)
),
child_ev AS (
  SELECT *, 'V1' AS redcap_event, intake_date AS d, visit AS reg, age AS age_txt, NULL::VARCHAR AS complete,
         false AS survey FROM child_ident WHERE redcap_event_name = 'visit_1_arm_1'
  UNION ALL SELECT *, 'F1', intake_date, visit4, age, NULL, false
    FROM child_ident WHERE redcap_event_name = 'follow_up_1_arm_1'
  UNION ALL SELECT *, 'V2', intake_date, visit2, age, NULL, false
    FROM child_ident WHERE redcap_event_name = 'visit_2_arm_1'
  UNION ALL SELECT *, 'V3', intake_date, visit3, age, NULL, false
    FROM child_ident WHERE redcap_event_name = 'visit_3_arm_1'
  UNION ALL SELECT *, 'Covid', covidy_dt, visit8, covidy_age, covid_19_questionnaire_youth_complete, true
    FROM child_ident WHERE redcap_event_name = 'covid_arm_1'
),
child_dated AS (
  SELECT *, """ + DATE_SQL.format(x="d") + """ AS event_date, """ + DATE_SQL.format(x="b_dob") + """ AS dob_d
  FROM child_ev
),
child_spine AS (
  SELECT id AS REDCap_id, subject, redcap_event, event_date, TRY_CAST(trim(age_txt) AS DOUBLE) AS event_age,
         reg AS register, b_site AS site, CASE b_gender WHEN '1' THEN 'M' WHEN '2' THEN 'F' ELSE b_gender END AS sex,
         dob_d AS dob, b_guid AS psuedo_guid, misscat___9 AS misscat_9, misscog___1 AS misscog_1,
         misscog___2 AS misscog_2, misscog___3 AS misscog_3
  FROM child_dated
  WHERE CASE WHEN survey THEN NOT (event_date IS NULL AND coalesce(trim(complete) = '0', false))
             ELSE NOT (reg IS NULL OR trim(reg) = '') END
)
"""

CHILD_SPINE_SQL = "WITH " + CHILD_SPINE_CTE + "SELECT * FROM child_spine"

LINK_CTE = CHILD_SPINE_CTE + """,
parent_base AS (
  SELECT DISTINCT id, trim(child_id) AS child_id, trim(parent_id) AS parent_id
  FROM parent_records WHERE redcap_event_name = 'visit_1_arm_1'
),
parent_rows AS (
  SELECT p.*, b.child_id AS b_child, b.parent_id AS b_parent
  FROM parent_records p LEFT JOIN parent_base b ON p.id = b.id
),
parent_ev AS (
  SELECT id, b_child, b_parent, parent_id_dif, covid_dt, 'V1' AS redcap_event, intake_date AS d, visit AS reg,
         NULL::VARCHAR AS complete, false AS survey FROM parent_rows WHERE redcap_event_name = 'visit_1_arm_1'
  UNION ALL SELECT id, b_child, b_parent, parent_id_dif, covid_dt, 'F1', intake_date, visit4, NULL, false
    FROM parent_rows WHERE redcap_event_name = 'follow_up_1_arm_1'
  UNION ALL SELECT id, b_child, b_parent, parent_id_dif, covid_dt, 'V2', intake_date, visit2, NULL, false
    FROM parent_rows WHERE redcap_event_name = 'visit_2_arm_1'
  UNION ALL SELECT id, b_child, b_parent, parent_id_dif, covid_dt, 'V3', intake_date, visit3, NULL, false
    FROM parent_rows WHERE redcap_event_name = 'visit_3_arm_1'
  UNION ALL SELECT id, b_child, b_parent, parent_id_dif, covid_dt, 'Covid', covid_dt, visit8, covid_complete, true
    FROM parent_rows WHERE redcap_event_name = 'covid_arm_1'
),
parent_kept AS (
  SELECT *, """ + DATE_SQL.format(x="d") + """ AS p_date FROM parent_ev
  WHERE CASE WHEN survey THEN NOT ((covid_dt IS NULL OR trim(covid_dt) = '') AND coalesce(trim(complete) = '0', false))
             ELSE NOT (reg IS NULL OR trim(reg) = '') END
),
child_lookup AS (
  SELECT subject, min(struct_pack(id := id, dob := dob, site := site, gender := gender)) AS b
  FROM (SELECT trim(split_part(subject_id, '_', 1)) AS subject, id, dob, site, gender
        FROM child_records WHERE redcap_event_name = 'visit_1_arm_1') x
  WHERE subject IS NOT NULL GROUP BY subject
),
linked0 AS (
  SELECT coalesce(c.subject, p.b_child) AS subject, coalesce(c.redcap_event, p.redcap_event) AS redcap_event,
    CASE WHEN c.REDCap_id IS NOT NULL AND p.id IS NOT NULL THEN 'parentandchild'
         WHEN c.REDCap_id IS NOT NULL THEN 'child_only' ELSE 'parent_only' END AS link,
    CASE WHEN p.id IS NOT NULL THEN
      CASE WHEN trim(p.parent_id_dif) <> '' THEN trim(p.parent_id_dif) ELSE p.b_parent END END AS attending_parent,
    coalesce(c.event_date, p.p_date) AS event_date, c.event_age AS c_age, c.REDCap_id AS child_row,
    c.dob AS c_dob, c.site AS c_site, c.sex AS c_sex
  FROM child_spine c FULL JOIN parent_kept p ON c.subject = p.b_child AND c.redcap_event = p.redcap_event
),
linked AS (
  SELECT l.subject, l.redcap_event, l.link, l.attending_parent, l.event_date,
    coalesce(l.c_age, date_diff('day', CASE WHEN child_row IS NOT NULL THEN c_dob
                                            ELSE """ + DATE_SQL.format(x="cl.b.dob") + """ END, l.event_date)
                      / 365.2425) AS event_age,
    CASE WHEN child_row IS NOT NULL THEN c_site ELSE cl.b.site END AS site,
    CASE WHEN child_row IS NOT NULL THEN c_sex
         ELSE CASE cl.b.gender WHEN '1' THEN 'M' WHEN '2' THEN 'F' ELSE cl.b.gender END END AS sex
  FROM linked0 l LEFT JOIN child_lookup cl ON l.subject = cl.subject
),
pins AS (
  SELECT DISTINCT upper(trim(split_part(PIN, '_', 1))) || '_' || upper(trim(substr(PIN, strpos(PIN, '_') + 1))) AS pin
  FROM toolbox_scores WHERE strpos(PIN, '_') > 0
),
family AS (
  SELECT l.*,
    CASE WHEN EXISTS (SELECT 1 FROM pins WHERE pin = l.subject || '_' || l.redcap_event) THEN 'YES'
         WHEN l.redcap_event NOT IN ('V1', 'V2', 'V3') THEN 'NE' ELSE 'NO' END AS child_status,
    CASE WHEN EXISTS (SELECT 1 FROM pins WHERE pin = upper(l.attending_parent) || '_' || l.redcap_event) THEN 'YES'
         WHEN l.redcap_event NOT IN ('V1', 'V2', 'V3') THEN 'NE' ELSE 'NO' END AS parent_status
  FROM linked l
),
penn_keys AS (
  SELECT DISTINCT trim(subid) AS subject, trim(assessment) AS event FROM penn
  WHERE NOT coalesce(p_unusable = 1, false) AND NOT coalesce(CC = '_CC', false)
),
child_penn AS (
  SELECT s.*,
    CASE WHEN EXISTS (SELECT 1 FROM penn_keys k WHERE k.subject = s.subject AND k.event = s.redcap_event)
         THEN 'YES' ELSE 'NO' END AS p0
  FROM child_spine s
),
child_penn1 AS (
  SELECT *, CASE WHEN p0 = 'NO' AND event_age < 8 THEN 'NE AGE' ELSE p0 END AS p1 FROM child_penn
),
child_penn2 AS (
  SELECT *, CASE WHEN redcap_event NOT IN ('V1', 'V2', 'V3') THEN 'NE' ELSE p1 END AS p2 FROM child_penn1
),
child_penn3 AS (
  SELECT *, CASE WHEN coalesce(trim(misscat_9) = '1' AND trim(misscog_2) = '1', false)
                 THEN CASE p2 WHEN 'NO' THEN 'NE PM' WHEN 'YES' THEN 'YES BUT' ELSE p2 END
                 ELSE p2 END AS penn_status FROM child_penn2
)
"""

LINK_PARENT_CHILD_SQL = "WITH " + LINK_CTE + """
SELECT subject, redcap_event, link, attending_parent, event_date, event_age, site, sex FROM linked
"""

FAMILY_TOOLBOX_STATUS_SQL = "WITH " + LINK_CTE + """
SELECT subject, redcap_event, link, attending_parent, child_status, parent_status FROM family
"""

FAMILY_RELEASABLE_PINS_SQL = "WITH " + LINK_CTE + """,
cand AS (
  SELECT subject || '_' || redcap_event AS PIN, 'child' AS role FROM family
  WHERE child_status IN ('YES', 'YES BUT') AND trim(subject) <> '' AND trim(redcap_event) <> ''
  UNION ALL
  SELECT upper(attending_parent) || '_' || redcap_event, 'parent' FROM family
  WHERE parent_status IN ('YES', 'YES BUT') AND trim(attending_parent) <> '' AND trim(redcap_event) <> ''
)
SELECT PIN, min(role) AS role FROM cand WHERE PIN IS NOT NULL GROUP BY PIN
"""

CHILD_PENN_STATUS_SQL = "WITH " + LINK_CTE + """
SELECT REDCap_id, subject, redcap_event, site, event_age, penn_status AS status FROM child_penn3
"""

CHILD_MISSINGNESS_SQL = "WITH " + LINK_CTE + """,
both_rows AS (
  SELECT site, 'toolbox' AS instrument, event_date, child_status AS status FROM family
  UNION ALL SELECT site, 'penn', event_date, penn_status FROM child_penn3
),
counted AS (
  SELECT site, instrument, count(*) FILTER (WHERE status NOT IN ('NE', 'NE AGE')) AS total,
         count(*) FILTER (WHERE status = 'NO') AS missing
  FROM both_rows
  WHERE abs(date_diff('day', DATE '2022-02-04', event_date)) > 14 AND site IS NOT NULL
  GROUP BY site, instrument
)
SELECT site, instrument, total, missing,
       CASE WHEN missing = 0 OR total = 0 THEN 0.0 ELSE round_even(100.0 * missing / total, 1) END AS pct_missing
FROM counted
"""

COLLAPSE_RACE_SQL = """
WITH t AS (
  SELECT id, child_id,
    [coalesce(trim(p_c_race___10) = '1', false), coalesce(trim(p_c_race___11) = '1', false),
     coalesce(trim(p_c_race___12) = '1', false), coalesce(trim(p_c_race___14) = '1', false),
     coalesce(trim(p_c_race___18) = '1', false), coalesce(trim(p_c_race___25) = '1', false)] AS box,
    coalesce(trim(p_c_race___99) = '1', false) AS unknown
  FROM parent_records WHERE redcap_event_name = 'visit_1_arm_1'
), n AS (
  SELECT *, list_sum([CASE WHEN b THEN 1 ELSE 0 END FOR b IN box]) AS ticks FROM t
)
SELECT id AS REDCap_id, child_id,
  CASE WHEN ticks = 1 THEN [10, 11, 12, 14, 18, 25][list_position(box, true)]
       WHEN ticks >= 2 THEN 6 WHEN unknown THEN 99 END::INTEGER AS race_code,
  ticks::INTEGER AS ticks
FROM n
"""

NORMALIZE_HEIGHT_SQL = """
SELECT id, redcap_event_name, height AS height_raw,
  replace(replace(trim(replace(height, '"', ''''), ''''), ' ', ''), '''', '"') AS height
FROM child_records WHERE height IS NOT NULL AND trim(height) <> ''
"""

COVERAGE_BY_AGE_SQL = "WITH " + LINK_CTE + """,
img AS (SELECT DISTINCT trim(Subject) AS s, split_part(mr_id, '_', 2) AS e FROM imaging_sessions),
f AS (
  SELECT family.*, EXISTS (SELECT 1 FROM img WHERE img.s = family.subject AND img.e = family.redcap_event) AS imaged,
         (child_status = 'YES' OR parent_status = 'YES') AS covered
  FROM family WHERE event_age IS NOT NULL
)
SELECT floor(event_age)::INTEGER AS age_year, count(*) AS visits, count(*) FILTER (WHERE covered) AS covered,
       count(*) FILTER (WHERE imaged) AS imaged_visits, count(*) FILTER (WHERE imaged AND covered) AS imaged_covered
FROM f GROUP BY 1
"""
