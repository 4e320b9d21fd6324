"""Migration diffs on small hand-made exports."""

from __future__ import annotations

import os

from curata.operators import diff as D
from curata.plans import migration
from tests.conftest import data_dir

KEYS = ["id", "redcap_event_name"]
SCHEMA = "id string, redcap_event_name string, age string, site string, label string, visit_notes string, " \
         "form_complete string"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def cells(df):
    return sorted((r["id"], r["field"], r["old_value"], r["new_value"]) for r in df.collect())


def test_self_diff_is_empty(spark):
    old = frame(spark, [("1", "v1", "1.96", "4", "abc", "note", "2"), ("2", "v1", None, "", None, "", "0")])
    assert D.diff_cells(old, old, KEYS, floor_cols=["age"]).count() == 0
    assert D.diff_notes(old, old, KEYS).count() == 0
    assert D.diff_keys(old, old, KEYS).count() == 0


def test_value_normalisation(spark):
    old = frame(spark, [
        ("1", "v1", "1.96", "1", "abc", "x", "0"),     # age 1.96 ~ 2.0 after rounding and flooring
        ("2", "v1", "1.94", "1", "abc", "x", "0"),     # age 1.94 -> 1 differs from 2
        ("3", "v1", None, "1", None, "x", "0"),        # null against '' is equal
        ("4", "v1", "", " 7 \r\n", "abc", "x", "0"),   # outer spaces and line breaks ignored
        ("5", "v1", "", "1", "abc", "x", "0"),         # text differs
    ])
    new = frame(spark, [
        ("1", "v1", "2.0", "1.0", "abc", "x", "1"),
        ("2", "v1", "2.0", "1", "abc", "x", "1"),
        ("3", "v1", "", "1", "", "x", "0"),
        ("4", "v1", "", "7", "abc", "x", "0"),
        ("5", "v1", "", "1", "xyz", "x", "0"),
    ])
    got = cells(D.diff_cells(old, new, KEYS, floor_cols=["age"]))
    assert got == [("2", "age", "1.94", "2.0"), ("5", "label", "abc", "xyz")]


def test_missing_against_value_differs(spark):
    old = frame(spark, [("1", "v1", None, None, "a", None, "0")])
    new = frame(spark, [("1", "v1", "70.1", None, "a", None, "0")])
    assert cells(D.diff_cells(old, new, KEYS)) == [("1", "age", None, "70.1")]


def test_notes_ignore_outer_space_and_line_breaks(spark):
    old = frame(spark, [("1", "v1", "", "", "", "call back", ""), ("2", "v1", "", "", "", None, ""),
                        ("3", "v1", "", "", "", "a  b", "")])
    new = frame(spark, [("1", "v1", "", "", "", "  call back\r\n", ""), ("2", "v1", "", "", "", "", ""),
                        ("3", "v1", "", "", "", "a b", "")])
    assert cells(D.diff_notes(old, new, KEYS)) == [("3", "visit_notes", "a  b", "a b")]


def test_keys_dropped_and_added(spark):
    old = frame(spark, [("1", "v1", "", "", "", "", ""), ("2", "v1", "", "", "", "", ""),
                        ("2", "v1", "", "", "", "", "")])
    new = frame(spark, [("1", "v1", "", "", "", "", ""), ("3", "v1", "", "", "", "", "")])
    got = sorted(tuple(r) for r in D.diff_keys(old, new, KEYS).collect())
    assert got == [("2", "v1", "dropped"), ("3", "v1", "added")]


def test_wide_tables_compare_every_column(spark):
    n = 1203
    cols = [f"c{i}" for i in range(n)]
    schema = ", ".join(["id string", "redcap_event_name string"] + [f"{c} string" for c in cols])
    old = spark.createDataFrame([tuple(["1", "v1"] + ["0"] * n)], schema)
    new_vals = ["0"] * n
    for i in (5, 700, 1202):
        new_vals[i] = "9"
    new = spark.createDataFrame([tuple(["1", "v1"] + new_vals)], schema)
    got = sorted(r["field"] for r in D.diff_cells(old, new, KEYS).collect())
    assert got == ["c1202", "c5", "c700"]


def test_odd_column_names_are_quoted(spark):
    schema = "id string, redcap_event_name string, `a.b c/d` string"
    old = spark.createDataFrame([("1", "v1", "x")], schema)
    new = spark.createDataFrame([("1", "v1", "y")], schema)
    assert cells(D.diff_cells(old, new, KEYS)) == [("1", "a.b c/d", "x", "y")]


def test_dictionary_diff(spark):
    schema = ("version string, field_name string, form_name string, section_header string, field_type string, "
              "field_label string, select_choices_or_calculations string, field_note string, "
              "branching_logic string, field_annotation string")
    d = spark.createDataFrame([
        ("old", "a", "f", None, "text", "A", "1, x | 2, y", "", "[b] = '1'", None),
        ("new", " a", "f", "", "text", "Label changed", "1,x|2,y", None, "[b]='1'", ""),
        ("old", "b", "f", None, "radio", "B", "", "", "", ""),
        ("new", "b", "g", None, "radio", "B", "", "", "", ""),
        ("old", "gone", "f", None, "text", "", "", "", "", ""),
        ("new", "fresh", "f", None, "text", "", "", "", "", ""),
    ], schema)
    got = sorted(tuple(r) for r in D.diff_dictionaries(d.filter("version = 'old'"),
                                                       d.filter("version = 'new'")).collect())
    assert got == [("b", "form_name", "f", "g"), ("fresh", "only_new", None, None), ("gone", "only_old", None, None)]


def test_audit_of_export_against_itself_is_empty(spark):
    path = os.path.join(data_dir("sf0.001"), "adult_records.parquet")
    old = migration.read_as_strings(spark, path)
    d = spark.read.parquet(os.path.join(data_dir("sf0.001"), "dictionary.parquet"))
    old_dict = d.filter("version = 'old'")
    assert migration.audit(old, old, old_dict, old_dict).count() == 0
