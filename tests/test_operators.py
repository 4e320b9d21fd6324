"""Operators on small hand-made tables with odd rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curata.operators import harmonize as H
from curata.operators import patches as P
from curata.operators import relational as REL
from curata.operators import reports as R
from curata.operators import status as S
from curata.operators.supplement import merge_supplement
from curata.plans.family import collapse_checkboxes


def test_presence_flag_counts_repeats_once(spark):
    rows = spark.createDataFrame([("S1", "V1"), ("S2", "V1"), (None, "V1")], "subject string, redcap_event string")
    found = spark.createDataFrame([("S1", "V1"), ("S1", "V1"), (None, "V1")], "subject string, event string")
    out = S.presence_flag(rows, found, [("subject", "subject"), ("redcap_event", "event")])
    got = sorted((r["subject"] or "", r["status"]) for r in out.collect())
    assert got == [("", "NO"), ("S1", "YES"), ("S2", "NO")]


def test_waivers_read_earlier_results(spark):
    df = spark.createDataFrame([("NO", True), ("YES", True), ("NE", True), ("NO", False)], "status string, p boolean")
    rules = S.waive(F.col("p"), "SEE V2") + S.waive(F.col("p"), "NE PM")
    assert [r["status"] for r in S.apply_rules(df, rules).collect()] == ["SEE V2", "YES BUT", "NE", "NO"]


def test_null_predicate_counts_as_false(spark):
    df = spark.createDataFrame([("NO", None)], "status string, reg string")
    out = S.apply_rules(df, S.set_status(F.col("reg") == "12", "NE"))
    assert out.first()["status"] == "NO"


STATUSES = ["YES", "NO", "NE", "YES BUT", "SEE V1"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.sampled_from([None] + STATUSES), st.sampled_from(STATUSES)),
                min_size=0, max_size=6),
       st.lists(st.tuples(st.sampled_from(STATUSES), st.integers(0, 3)), min_size=1, max_size=8))
def test_rule_fold_equals_sequential_application(spark, rules, rows):
    df = spark.createDataFrame(rows, "status string, k int")
    rule_objs = [S.Rule(F.col("k") == thr, src, dst) for thr, src, dst in rules]
    got = [r["status"] for r in S.apply_rules(df, rule_objs).orderBy(F.monotonically_increasing_id()).collect()]
    expected = []
    for status, k in rows:
        for thr, src, dst in rules:
            if k == thr and (src is None or src == status):
                status = dst
        expected.append(status)
    assert sorted(got) == sorted(expected)


def test_checkbox_collapse(spark):
    cols = ["p___10", "p___11", "p___12", "p___14", "p___18", "p___25", "p___99"]
    schema = ", ".join(f"{c} string" for c in cols)
    rows = [("1", "0", "0", "0", "0", "0", "0"),     # one category
            ("1", " 1", "0", "0", "0", "0", "0"),    # two: multiple
            ("0", "0", "0", "0", "0", "0", "1"),     # only unknown
            ("0", "0", "1", "0", "0", "0", "1"),     # one plus unknown
            ("", None, "0", "0", "0", "0", "0")]     # none
    out = collapse_checkboxes(spark.createDataFrame(rows, schema), "p").collect()
    assert [(r["race_code"], r["ticks"]) for r in out] == [(10, 1), (6, 2), (99, 0), (12, 1), (None, 0)]


def test_days_from_baseline(spark):
    df = spark.createDataFrame([("S", dt.date(2020, 1, 1)), ("S", None), ("S", dt.date(2020, 3, 1))],
                               "subject string, event_date date")
    got = sorted(REL.days_from_baseline(df).collect(), key=lambda r: (r["event_date"] is None, r["event_date"]))
    assert [r["daysfromtime0"] for r in got] == [0, 60, None]


def test_supplement_replaces_listed_columns_even_with_blanks(spark):
    schema = "patientid string, patienttype string, dateofinterview string, a string, b string"
    df = spark.createDataFrame([("DEV0000001_V1", "Child", "1/1/2020", "1", "2"),
                                ("dev0000001-v1 mood", "Child", "2/1/2020", "", "9"),
                                ("Mood DEV0000002_V1", "Child", "3/1/2020", "3", "")], schema)
    out = {r["patientid"]: r for r in merge_supplement(df, ["a"]).collect()}
    assert (out["DEV0000001_V1"]["a"], out["DEV0000001_V1"]["b"]) == ("", "2")
    assert out["DEV0000001_V1"]["dateofinterview"] == "1/1/2020"
    assert out["DEV0000002_V1"]["merge_source"] == "supplement"
    assert len(out) == 2


def test_missingness_denominators(spark):
    rows = [("s", "i", "YES"), ("s", "i", "NO"), ("s", "i", "NE PM"), ("s", "i", "NE")]
    df = spark.createDataFrame([(a, b, c, dt.date(2020, 1, 1)) for a, b, c in rows],
                               "site string, instrument string, status string, event_date date")
    dev = R.missingness_report(df, "2022-02-04", total_when=S.not_in("status", ("NE", "NE AGE"))).first()
    adult = R.missingness_report(df, "2022-02-04").first()
    assert (dev["total"], dev["missing"], dev["pct_missing"]) == (3, 1, 33.3)
    assert (adult["total"], adult["missing"], adult["pct_missing"]) == (4, 1, 25.0)


def test_grace_period_drops_recent_and_undated_rows(spark):
    df = spark.createDataFrame([("s", "i", "NO", dt.date(2022, 1, 25)), ("s", "i", "NO", None),
                                ("s", "i", "NO", dt.date(2022, 1, 20))],
                               "site string, instrument string, status string, event_date date")
    r = R.missingness_report(df, "2022-02-04").first()
    assert (r["total"], r["missing"]) == (1, 1)


def test_empty_surveys_and_unregistered_visits_drop(spark):
    # Invented records for the test.
    cols = ["id", "redcap_event_name", "subject_id", "dob", "site", "gender", "v1_date", "v2_date", "v3_date",
            "v6_startdate", "covid_dt", "bt_covid_dt", "rt_covid_dt", "age", "age_v2", "age_v3", "age_v6", "visit",
            "visit2", "visit3", "visit4", "visit5", "visit6", "visit7", "visit8", "visit9", "covid_complete",
            "covid_2_complete", "covid_remote_complete"]

    def row(**kw):
        return tuple(kw.get(c, "") for c in cols)

    rows = [row(id="1", redcap_event_name="visit_1_arm_1", subject_id="ADL0000001", dob="1950-01-01",
                v1_date="2020-01-01", visit="1", age="70"),
            row(id="1", redcap_event_name="covid_arm_1", covid_complete="0", visit8="7,8", covid_2_complete="2"),
            row(id="1", redcap_event_name="covid_remote_arm_1", covid_remote_complete="2"),
            row(id="1", redcap_event_name="visit_2_arm_1", v2_date="2021-01-01"),
            row(id="2", redcap_event_name="visit_1_arm_1", subject_id="ADL0000002_withdrawn", visit="1"),
            row(id="3", redcap_event_name="visit_1_arm_1", subject_id="adl test 3", visit="1"),
            row(id="4", redcap_event_name="visit_2_arm_1", visit2="2")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    got = sorted((r["REDCap_id"], r["sub_event"]) for r in H.adult_spine(df).collect())
    assert got == [("1", "1.V1"), ("1", "8.Covid2"), ("1", "9.Covid Remote")]


def test_patches_latest_wins_and_unmatched_reported(spark):
    rows = spark.createDataFrame([("A", "V2", "NO"), ("A", "V1", "YES"), ("B", "V2", "NO")],
                                 "subject string, redcap_event string, status string")
    patches = spark.createDataFrame([("A", "V2", "status", "SEE V1", 1), ("A", "V2", "status", "NE TRELLO", 2),
                                     ("Z", "V1", "status", "NE PM", 1)],
                                    "subject string, event string, column string, value string, seq int")
    out, unmatched = P.apply_patches(rows, patches)
    got = sorted((r["subject"], r["redcap_event"], r["status"], r["patched"]) for r in out.collect())
    assert got == [("A", "V1", "YES", False), ("A", "V2", "NE TRELLO", True), ("B", "V2", "NO", False)]
    assert [r["subject"] for r in unmatched.collect()] == ["Z"]


def test_sweep_blanks_pins_of_non_visits(spark):
    df = spark.createDataFrame([("S", "V1", "NO"), ("S", "F1", "YES")], "subject string, redcap_event string, "
                                                                       "status string")
    got = sorted((r["redcap_event"], r["status"], r["PIN"]) for r in P.sweep_not_expected(df).collect())
    assert got == [("F1", "NE", ""), ("V1", "NO", "S_V1")]


def test_merge_by_key_is_idempotent(spark):
    target = spark.createDataFrame([("k1", "NO"), ("k2", "YES")], "k string, status string")
    batch = spark.createDataFrame([("k1", "YES"), ("k3", "NO")], "k string, status string")
    merged = REL.merge_by_key(target, batch, ["k"], ["status"])
    got = sorted((r["k"], r["status"], r["changed"], r["_action"]) for r in merged.collect())
    assert got == [("k1", "YES", True, "update"), ("k2", "YES", False, "keep"), ("k3", "NO", True, "insert")]
    again = REL.merge_by_key(merged.drop("changed", "_action"), batch, ["k"], ["status"])
    assert all(not r["changed"] for r in again.collect())


def test_first_and_last_per_key_nulls_last(spark):
    df = spark.createDataFrame([("k", 3, "c"), ("k", None, "n"), ("k", 1, "a"), ("j", None, "z")],
                               "key string, age int, tag string")
    first = {r["key"]: r["tag"] for r in REL.first_per_key(df, ["key"], ["age"]).collect()}
    last = {r["key"]: r["tag"] for r in REL.first_per_key(df, ["key"], ["age"], ascending=False).collect()}
    assert first == {"k": "a", "j": "z"}
    assert last == {"k": "c", "j": "z"}
