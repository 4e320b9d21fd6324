"""Household jobs on small exports made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrame

from curata.operators import patches as P
from curata.plans import households as HH

CHILD = ("id redcap_event_name subject_id dob gender site psuedo_guid intake_date age covidy_dt covidy_age visit visit2 visit3 "
         "visit4 visit8 covid_19_questionnaire_youth_complete height weight misscat___9 misscog___1 misscog___2 misscog___3")
TEEN = ("id redcap_event_name subject_id dob gender site psuedo_guid sub_race___10 sub_race___11 sub_race___12 sub_race___14 "
        "sub_race___18 sub_race___25 sub_race___99 sub_latino intake_date age visit_type v3_date age_v3 visit covid_dt visit7 "
        "covid_complete covid18_dt covid18_age visit8 covid_19_questionnaire_youth_complete")
PARENT = ("id redcap_event_name child_id parent_id parent_id_dif p_c_race___10 p_c_race___11 p_c_race___12 p_c_race___14 "
          "p_c_race___18 p_c_race___25 p_c_race___99 p_c_latino intake_date covid_dt covidy_dt visit visit2 visit3 visit4 visit7 "
          "visit8 covid_complete covid_19_questionnaire_parent_complete")


def export(spark, fields: str, rows: list[dict]) -> DataFrame:
    """An export whose unnamed fields are blank."""
    names = fields.split()
    return spark.createDataFrame([tuple(r.get(n, "") for n in names) for r in rows], ", ".join(f"{n} string" for n in names))


def child(spark) -> DataFrame:
    first = {"redcap_event_name": "visit_1_arm_1", "visit": "1", "dob": "2008-01-01", "gender": "2", "site": "3"}
    return export(spark, CHILD, [
        first | {"id": "1", "subject_id": "DEV1", "psuedo_guid": "G1", "intake_date": "2018-01-01", "age": "10", "height": "5' 1\"", "weight": "90.5"},
        {"id": "1", "redcap_event_name": "visit_2_arm_1", "visit2": "2", "intake_date": "2021-01-01", "age": "13", "height": " "},
        first | {"id": "2", "subject_id": "DEV2_withdrawn", "intake_date": "2018-01-01", "age": "10"},
        first | {"id": "3", "subject_id": None, "psuedo_guid": None, "intake_date": "2929-01-01", "age": ""},
    ])


def parent(spark) -> DataFrame:
    first = {"redcap_event_name": "visit_1_arm_1", "visit": "1", "parent_id": "DEV9"}
    return export(spark, PARENT, [
        first | {"id": "11", "child_id": " DEV1 ", "p_c_race___10": "1", "p_c_race___18": "1", "p_c_latino": "99"},
        first | {"id": "12", "child_id": "DEV1", "p_c_race___11": "1", "p_c_latino": "1"},
        first | {"id": "13", "child_id": "DEV2", "p_c_latino": "0"},
        {"id": "11", "redcap_event_name": "visit_3_arm_1", "visit3": ""},
    ])


def test_teen_visits(spark):
    first = {"redcap_event_name": "visit_arm_1", "dob": "2000-01-01", "gender": "1", "site": "1", "intake_date": "2017-01-01", "age": "17"}
    got = HH.teen_visits(export(spark, TEEN, [
        first | {"id": "1", "subject_id": "DEV5", "sub_race___12": "1", "sub_latino": "0"},
        {"id": "1", "redcap_event_name": "covid_arm_1", "covid_complete": "0"},
        {"id": "1", "redcap_event_name": "covid_2_arm_1", "covid18_dt": "2020-09-01", "covid18_age": "20.7", "visit8": "8",
         "covid_19_questionnaire_youth_complete": "0"},
        first | {"id": "2", "subject_id": "DEV6_V1"},
        first | {"id": "3", "subject_id": "TEST"},
        first | {"id": "4", "subject_id": None, "sub_latino": "5"},
        {"id": "4", "redcap_event_name": "covid_2_arm_1", "visit8": "8", "covid_19_questionnaire_youth_complete": "0"},
        {"id": "4", "redcap_event_name": "follow_up_arm_1"},
        {"id": "5", "redcap_event_name": "follow_up_arm_1", "v3_date": "2019-01-01"},
    ])).select("REDCap_id", "redcap_event", "subject", "event_age", "sex", "race", "ethnic_group").collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("1", "V1", "DEV5", 17.0, "M", "American Indian/Alaska Native", "Not Hispanic or Latino"),
        ("1", "Covid2", "DEV5", 20.7, "M", "American Indian/Alaska Native", "Not Hispanic or Latino"),
        ("4", "V1", None, 17.0, "M", None, None), ("4", "F1", None, None, "M", None, None)], key=str)


def test_demographics_take_the_smallest_parent_record_and_family(spark):
    pedigrees = spark.createDataFrame([("G1", "F2"), ("G1", "F1"), ("G1", "F1"), (None, "F0")], "psuedo_guid string, pedid string")
    got = HH.demographics_of(child(spark), parent(spark), pedigrees).collect()
    assert sorted(map(tuple, got), key=str) == [
        ("1", "V1", "DEV1", "F", "More than one race", "unknown or not reported", "G1", "F1", '5"1', 90.5),
        ("1", "V2", "DEV1", "F", "More than one race", "unknown or not reported", "G1", "F1", None, None),
        ("3", "V1", None, "F", None, None, None, None, None, None)]


def test_interview_statuses(spark):
    spine = spark.createDataFrame(
        [("1", "V1", "DEV1", "3", dt.date(2018, 1, 1), 10.0), ("1", "V2", "DEV1", "3", dt.date(2021, 1, 1), 13.0),
         ("1", "V3", "DEV1", "3", None, None), ("1", "F1", "DEV1", "3", dt.date(2021, 1, 1), 13.0)],
        "REDCap_id string, redcap_event string, subject string, site string, event_date date, event_age double")
    interviews = spark.createDataFrame(
        [("DEV1_V1", "Parent", None), ("DEV1_V1", "Parent", ""), ("dev1-v2mood", "Child", ""), ("DEV1_V2", "Child", "1"),
         ("DEV1_V3_cc", "Child", ""), ("DEV1_F1", "Child", ""), (None, "Child", "")],
        "patientid string, patienttype string, k_unusable string")
    got = {r["redcap_event"]: tuple(r)[6:] for r in HH.interview_statuses_of(spine, interviews).collect()}
    assert got == {"V1": ("NE AGE", "YES", "NE AGE", "NE"), "V2": ("NO", "NO", "YES", "NO"),
                   "V3": ("NO", "NO", "NO", "NO"), "F1": ("NE", "NE", "NE", "NE")}


def test_session_gap_rounds_down(spark):
    linked = spark.createDataFrame(
        [("DEV1", "V1", "parentandchild", "dev9"), ("DEV2", "V1", "parentandchild", "DEV9"), ("DEV1", "F1", "child_only", None)],
        "subject string, redcap_event string, link string, attending_parent string")
    scores = spark.createDataFrame(
        [("DEV1_V1", "a", "2019-03-05 09:00:00"), ("DEV2_V1", "a", "2019-03-05 07:00:00"), ("DEV9_V1", "a", "2019-03-05 08:00:00"),
         ("DEV1_F1", "a", "2019-03-05 08:00:00")], "PIN string, Inst string, DateFinished string")
    got = {(r["subject"], r["redcap_event"]): r["days"] for r in HH.session_gaps(linked, scores).collect()}
    assert got == {("DEV1", "V1"): -1, ("DEV2", "V1"): 0, ("DEV1", "F1"): None}


def test_family_release_leaves_out_families_of_withdrawn_children(spark):
    teens = export(spark, TEEN, [{"id": "1", "redcap_event_name": "visit_arm_1", "subject_id": "DEV5", "age": "17"}])
    tiers = HH.family_releases(child(spark), teens, parent(spark))
    keys = {source: sorted((r["id"], r["redcap_event"], r["subject"]) for r in rows.collect()) for source, rows in tiers.items()}
    assert keys == {"child": [("1", "V1", "DEV1"), ("1", "V2", "DEV1"), ("3", "V1", None)], "teen": [("1", "V1", "DEV5")],
                    "parent": [("11", "V1", "DEV1"), ("12", "V1", "DEV1")]}


@pytest.mark.parametrize("subject,expected", [("A1", "SEE V1"), ("A 1", "NO")])
def test_reviewed_corrections_take_the_latest(spark, subject, expected):
    inventory = spark.createDataFrame([("A1", "V2", "NO")], "subject string, redcap_event string, own_status string")
    corrections = spark.createDataFrame([(2, subject, "V2", "tablet", "SEE V1"), (1, subject, "V2", "tablet", "NE"), (3, subject, "V2", "other", "YES")],
                                        "seq long, subject string, redcap_event string, field string, value string")
    assert P.reviewed(inventory, corrections, {"tablet": "own_status"}).first()["own_status"] == expected
