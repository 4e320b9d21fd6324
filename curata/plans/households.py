"""Jobs that need a whole household: teens, what parents report about their
children, who was interviewed and tested when, and the family record release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions import (
    DEV_VISITS, SEX_CODES, event_code, is_blank, map_literal, normalize_height, normalize_ksads_id, parse_date, recode,
    split_id, to_number,
)
from curata.operators import harmonize as H
from curata.operators import release as RL
from curata.operators import status as S
from curata.operators import toolbox as T
from curata.operators.supplement import SUPPLEMENT_MARKER
from curata.plans.family import RACE_BOXES, RACE_UNKNOWN, collapse_checkboxes, linked_visits
from curata.session import run_dir
from curata.sources import Tables, write_and_read

# Labels of the collapsed race checkboxes; 6 stands for several ticked boxes.
RACE_LABELS = {
    10: "White",
    11: "Black or African American",
    12: "American Indian/Alaska Native",
    14: "Hawaiian or Pacific Islander",
    18: "Asian",
    25: "More than one race",
    6: "More than one race",
    99: "Unknown or not reported",
}
# Ethnicity codes of the parent export (field `p_c_latino`).
PARENT_LATINO_CODES = {
    "1": "Hispanic or Latino",
    "0": "Not Hispanic or Latino",
    "9": "unknown or not reported",
    "99": "unknown or not reported",
}
# Ethnicity codes of the 18+ export (field `sub_latino`).
TEEN_LATINO_CODES = {
    "1": "Hispanic or Latino",
    "0": "Not Hispanic or Latino",
    "9": "Unknown or not reported",
}

MOOD_SINCE = "2020-08-01"  # the mood interview began on this day
LEAST_INTERVIEW_AGE = 12  # younger children are not interviewed themselves


def boxes(stem: str) -> list[str]:
    return [f"{stem}___{k}" for k in (*RACE_BOXES, RACE_UNKNOWN)]


def race_label(df: DataFrame, stem: str) -> DataFrame:
    """Add ``race``, the label of the collapsed ``<stem>___k`` checkboxes."""
    return (collapse_checkboxes(df, stem)
            .withColumn("race", F.try_element_at(map_literal(RACE_LABELS), F.col("race_code"))).drop("race_code", "ticks"))


def teen_visits(records: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """One row per record and event of the 18+ export, with the row's fields named in ``more``; surveys that were sent
    but never done drop."""
    base = ["dob", "site", "gender", "psuedo_guid", "sub_latino", *boxes("sub_race")]
    second = "covid_19_questionnaire_youth_complete"
    known = H.identify_records(records, base, exact_test="TEST", baseline_event=H.TEEN_BASELINE_EVENT)
    events = H.expand_events(known, H.TEEN_EVENTS, ["id", "subject", *[f"b_{c}" for c in base], second, *more])
    undone = (((F.col("redcap_event") == "Covid") & (F.col("_complete") == "0"))
              | ((F.col("register") == "8") & (F.col(second) == "0")))
    return (race_label(events.filter(F.col("event_date").isNotNull() | ~F.coalesce(undone, F.lit(False))), "b_sub_race")
            .select(F.col("id").alias("REDCap_id"), "redcap_event", "subject", "event_date", "event_age", "register",
                    F.col("b_site").alias("site"), recode("b_gender", SEX_CODES).alias("sex"),
                    parse_date(F.col("b_dob")).alias("dob"), F.col("b_psuedo_guid").alias("psuedo_guid"), "race",
                    recode("b_sub_latino", TEEN_LATINO_CODES, passthrough=False).alias("ethnic_group"), *more))


def teen_spine(spark: SparkSession, base: str) -> DataFrame:
    """Subject, date, age, registration and demographics per record and event of the 18+ database."""
    return teen_visits(Tables(spark, base).teen_records)


def demographics_of(children: DataFrame, parents: DataFrame, pedigrees: DataFrame) -> DataFrame:
    """Demographics of each child visit. Of several parent records of a child
    the one with the smallest ID counts, of several families the smallest."""
    fields = ["p_c_latino", *boxes("p_c_race")]
    reported = (H.baseline_rows(parents).groupBy(F.trim("child_id").alias("_child"))
                .agg(F.min(F.struct("id", *fields)).alias("_p")).select("_child", *[f"_p.{c}" for c in fields]))
    reported = race_label(reported, "p_c_race").select("_child", "race",
                                                       recode("p_c_latino", PARENT_LATINO_CODES).alias("ethnic_group"))
    families = pedigrees.groupBy(F.col("psuedo_guid").alias("_guid")).agg(F.min("pedid").alias("pedid"))
    return (H.child_spine(children, more=("height", "weight"))
            .join(reported, F.col("subject") == F.col("_child"), "left")
            .join(families, F.col("psuedo_guid") == F.col("_guid"), "left")
            .select("REDCap_id", "redcap_event", "subject", "sex", "race", "ethnic_group",
                    F.col("psuedo_guid").alias("pseudo_guid"), "pedid",
                    F.when(~is_blank("height"), normalize_height(F.col("height"))).alias("height"),
                    to_number(F.col("weight")).alias("weight")))


def child_demographics(spark: SparkSession, base: str) -> DataFrame:
    """Race and ethnicity as the parent reported them, pseudo-GUID, family, height and weight per child visit."""
    t = Tables(spark, base)
    return demographics_of(t.child_records, t.parent_records, t.pedigrees)


def with_interview_statuses(children: DataFrame, interviews: DataFrame) -> DataFrame:
    """Add statuses of the regular and the mood interview, by child and by parent, to rows of children's visits."""
    subject, event = split_id(normalize_ksads_id("patientid"))
    mood = F.upper("patientid").contains(SUPPLEMENT_MARKER)
    held = {"child_status": ("Child", ~mood), "parent_status": ("Parent", ~mood),
            "child_mood_status": ("Child", mood), "parent_mood_status": ("Parent", mood)}
    usable = interviews.filter(~F.coalesce(F.trim("k_unusable") == "1", F.lit(False)) & ~F.upper("patientid").contains("CC"))
    found = usable.groupBy(subject.alias("_s"), event.alias("_e")).agg(
        *[F.max((F.col("patienttype") == who) & kind).alias(name) for name, (who, kind) in held.items()])
    out = (children.join(found, (F.col("subject") == F.col("_s")) & (F.col("redcap_event") == F.col("_e")), "left")
           .select(*children.columns, *[F.when(F.col(name), S.YES).otherwise(S.NO).alias(name) for name in held]))
    for name in held:
        rules = S.recode_status(F.col("event_age") < LEAST_INTERVIEW_AGE, S.NO, "NE AGE") if name.startswith("child") else []
        if "mood" in name:
            rules = rules + S.recode_status(F.col("event_date") < F.lit(MOOD_SINCE).cast("date"), S.NO, S.NE)
        out = S.apply_rules(out, rules + S.set_status(S.not_in("redcap_event", DEV_VISITS), S.NE), name)
    return out


def interview_statuses_of(children: DataFrame, interviews: DataFrame) -> DataFrame:
    """The interview statuses of each row of the child spine."""
    spine = children.select("REDCap_id", "redcap_event", "subject", "site", "event_date", "event_age")
    return with_interview_statuses(spine, interviews)


def interview_statuses(spark: SparkSession, base: str) -> DataFrame:
    """Which diagnostic interviews each child visit has, lacks or never needed."""
    t = Tables(spark, base)
    return interview_statuses_of(H.child_spine(t.child_records), t.ksads)


def whole_days(start: Column, end: Column) -> Column:
    """Days from ``start`` to ``end``, rounded down, without regard to time zones."""
    clock = "HH:mm:ss.SSSSSS"
    return F.datediff(end, start) - (F.date_format(end, clock) < F.date_format(start, clock)).cast("int")


def with_session_gaps(out: DataFrame, scores: DataFrame) -> DataFrame:
    """Add the first tablet finish times of child and attending parent to linked visits, and the days between them."""
    times = T.normalize_sessions(scores)[0].select("subject", "event", "first_finished").filter("first_finished is not null")
    for person, name in (("subject", "child_finished"), ("attending_parent", "parent_finished")):
        own = times.select(F.col("subject").alias("_s"), F.col("event").alias("_e"), F.col("first_finished").alias(name))
        out = out.join(own.filter(F.col("_e").isin(*DEV_VISITS)),
                       (F.upper(person) == F.col("_s")) & (F.col("redcap_event") == F.col("_e")), "left").drop("_s", "_e")
    return out.withColumn("days", whole_days(F.col("child_finished"), F.col("parent_finished")))


def session_gaps(linked: DataFrame, scores: DataFrame) -> DataFrame:
    """Tablet finish times of each linked visit and the days between them."""
    return with_session_gaps(linked.select("subject", "redcap_event", "link", "attending_parent"), scores)


def parent_child_session_gap(spark: SparkSession, base: str) -> DataFrame:
    """Days between the tablet sessions of child and parent; large gaps point to sessions filed under the wrong visit."""
    t = Tables(spark, base)
    return session_gaps(linked_visits(t), t.toolbox_scores)


# Fields that identify a person or date a visit, per export; open tiers omit them.
FAMILY_RESTRICTED = {
    "child": ["dob", "psuedo_guid", "intake_date", "covidy_dt"],
    "teen": ["dob", "psuedo_guid", "intake_date", "v3_date", "covid_dt", "covid18_dt"],
    "parent": ["intake_date", "covid_dt", "covidy_dt"],
}


def family_releases(children: DataFrame, teens: DataFrame, parents: DataFrame) -> dict[str, DataFrame]:
    """Released rows per export: those in the child or teen spine, and visits of parents whose child is in the spine."""
    spine = H.child_spine(children).select("REDCap_id", "subject", "redcap_event")

    def in_spine(records: DataFrame, rows: DataFrame, event: Column) -> DataFrame:
        keys = rows.select(F.col("REDCap_id").alias("_id"), "subject", "redcap_event").distinct()
        return (records.join(keys, (F.col("id") == F.col("_id")) & (event == F.col("redcap_event")))
                .select("id", "redcap_event_name", "subject", "redcap_event", *records.columns[2:]))

    teen_event = F.try_element_at(map_literal({e.raw_event: e.redcap_event for e in H.TEEN_EVENTS}), F.col("redcap_event_name"))
    known = spine.select(F.col("subject").alias("_known")).distinct()
    return {
        "child": in_spine(children, spine, event_code("redcap_event_name")),
        "teen": in_spine(teens, teen_visits(teens), teen_event),
        "parent": (H.parent_events(parents).withColumn("subject", F.trim("b_child_id"))
                   .join(known, F.col("subject") == F.col("_known"), "left_semi")
                   .select("id", "redcap_event_name", "subject", "redcap_event", *parents.columns[2:])),
    }


def release_family_records(spark: SparkSession, base: str) -> DataFrame:
    """Write restricted and open tiers of the child, teen and parent exports; returns all restricted rows."""
    t = Tables(spark, base)
    root, released = run_dir(spark, "release_family_records"), None
    for source, rows in family_releases(t.child_records, t.teen_records, t.parent_records).items():
        restricted, open_tier = RL.split_tiers(rows, FAMILY_RESTRICTED[source])
        RL.check_open_schema(open_tier, sum(FAMILY_RESTRICTED.values(), []))
        written = write_and_read(spark, restricted, f"{root}/{source}/restricted")
        write_and_read(spark, written.select(*open_tier.columns), f"{root}/{source}/open")
        written = written.select(F.lit(source).alias("source"), "*")
        released = written if released is None else released.unionByName(written, allowMissingColumns=True)
    return released
