"""File readers and small relational helpers on files and rows the tests make."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from curata.operators import relational as REL
from curata.operators.exclusions import read_exclusion_sheets
from curata.sources import delimited, files


def scratch():
    return tempfile.mkdtemp(prefix="curata-files-")


def test_read_csv_keeps_blank_and_latin1(spark):
    d = scratch()
    with open(os.path.join(d, "p.csv"), "w", encoding="latin-1") as f:
        f.write('subid,notes\nADL0000001,"caf\xe9, ok"\nADL0000002,\n')
    rows = files.read_csv(spark, os.path.join(d, "p.csv"), ["subid", "notes"], encoding="ISO-8859-1").collect()
    assert [(r.subid, r.notes) for r in rows] == [("ADL0000001", "caf\xe9, ok"), ("ADL0000002", None)]


def test_read_record_export_json_array(spark):
    d = scratch()
    # Invented records for the test.
    with open(os.path.join(d, "export.json"), "w") as f:
        json.dump([{"id": "1", "redcap_event_name": "visit_1_arm_1", "visit": "1"},
                   {"id": "1", "redcap_event_name": "covid_arm_1", "visit": ""}], f)
    df = files.read_record_export(spark, os.path.join(d, "export.json"), ["id", "redcap_event_name", "visit", "age"])
    assert df.columns == ["id", "redcap_event_name", "visit", "age"]
    assert [(r.visit, r.age) for r in df.collect()] == [("1", None), ("", None)]


def test_control_sheet_lines_then_header_detection(spark):
    d = scratch()
    # An invented exclusion sheet with preamble lines and a header line.
    with open(os.path.join(d, "list_a.csv"), "w") as f:
        f.write("Exclusions as reviewed\n\nSubject ID,Event,Reason,Info,Amount\nadl0000009 ,v2,Data quality,,\n")
    cols = ["subject_id", "Event", "reason_for_exclusion", "additional_information", "amt_data_collected"]
    lines = files.read_control_sheet(spark, os.path.join(d, "list_a.csv"), cols)
    lines = lines.withColumn("reviewer", F.lit("list_a"))
    got = read_exclusion_sheets(lines).collect()
    assert [(r.subject, r.event, r.reason) for r in got] == [("ADL0000009", "V2", "Data quality")]


FIELDS = {"PIN": "string", "score": "double", "items": "int", "landed": "timestamp_ntz", "note": "string"}
# Made-up values with everything that the format has to escape.
TEXTS = ["", None, r"\N", "N", "a\tb", "\\t", "\\\t", "x\r\ny\n", "\\", '"q", \'s\'', " outer ", "\u2028é漢\x00", "\\\\n\n"]


def test_delimited_text_keeps_every_value(spark):
    when = dt.datetime(2021, 1, 13, 4, 5, 6, 70)
    rows = [(f"P{i}", [1.1, None, -1e-300, float("inf"), 5.0][i % 5], [None, -3][i % 2], [when, None][i % 2], text) for i, text in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, ", ".join(" ".join(x) for x in FIELDS.items()))
    path = scratch() + "/out"
    # The columns come in another order, with one more that nobody asked for.
    names = ["extra", "note", "landed", "items", "PIN", "score"]
    lines = df.withColumn("extra", F.lit("-")).select(F.concat_ws("\t", *[delimited.write_value(F.col(n)) for n in names]).alias("value"))
    spark.createDataFrame([("\t".join(names),)], "value string").union(lines).coalesce(1).write.text(path)
    found = delimited.load_delivery(spark, path, FIELDS, len(rows))
    assert found.damaged.count() == 0
    assert sorted(map(repr, (tuple(r) for r in found.rows.drop("file").collect()))) == sorted(map(repr, rows))
    with pytest.raises(delimited.DeliveryMismatch):
        delimited.load_delivery(spark, path, FIELDS, len(rows) + 1)


def test_records_are_parsed_once_for_both_tables(spark):
    path = scratch() + "/out"
    # Made-up records: a good one, one cut short and one without a number.
    spark.createDataFrame([("PIN\tscore",), ("a\t1.5",), ("b",), ("c\tx",)], "value string").coalesce(1).write.text(path)
    found = delimited.read_delimited(spark, path, {"PIN": "string", "score": "double"})
    assert [tuple(r) for r in found.rows.select("PIN", "score").collect()] == [("a", 1.5)]
    assert {(r["record"], r["reason"]) for r in found.damaged.collect()} == {("b", "too few fields"), ("c\tx", "not a value of score")}
    assert all(f.endswith(".parquet") for table in (found.rows, found.damaged) for f in table.inputFiles())


def test_damaged_records_are_set_aside_and_sites_come_from_the_manifest(spark):
    d = scratch()
    good, header = "P1\t1.5\t2\t2021-01-01 00:00:00\tok", "PIN\tscore\titems\tlanded\tnote"
    damaged = {"P2\t1.5": "too few fields", good + "\tx": "too many fields", good.replace("1.5", "12D"): "not a value of score",
               good.replace("2021-01-01 00:00:00", "2021"): "not a value of landed", good.replace("\t2\t", "\t\t"): "not a value of items"}
    files = {"a b+%20.txt": [header, good, *damaged], "c.txt": [header, good, good], "headless.txt": [good], "other.txt": [header, good]}
    for name, lines in files.items():
        with open(os.path.join(d, name), "w") as f:
            f.write("\n".join(lines))
    manifest = spark.createDataFrame([("adult", str(i), "scores" if name != "other.txt" else "items", os.path.join(d, name)) for i, name in enumerate(files)],
                                     "study string, site string, type string, path string")
    found = delimited.read_manifest(spark, manifest, "adult", "scores", FIELDS)
    assert sorted((r.site, r.PIN, r.score) for r in found.rows.collect()) == [("0", "P1", 1.5), ("1", "P1", 1.5), ("1", "P1", 1.5)]
    assert {(r.site, r.record): r.reason for r in found.damaged.collect()} == {("0", k): v for k, v in damaged.items()} | {("2", good): "no header"}
    assert delimited.read_manifest(spark, manifest, "dev", "scores", FIELDS).rows.count() == 0


def test_helpers(spark):
    df = spark.createDataFrame([("A1", "V1", None, 1), ("A2", None, "x", None), ("D3", "V2", "y", 1)],
                               "sid string, ev string, note string, flag int")
    assert REL.keep_where(df, F.col("ev") == "V1").count() == 1
    assert REL.drop_where(df, F.col("ev") == "V1").count() == 2
    assert REL.drop_flagged(df, "flag").count() == 1
    assert REL.fill_missing(df, "ev", "note", "V9").select("ev").collect()[1][0] == "x"
    assert REL.select_by_pattern(df, include=("s", "e"), exclude=("note",)).columns == ["sid", "ev"]
    assert REL.project(df, ["sid"], {"sid": "subject"}, {"study": "adult"}).columns == ["subject", "study"]
    assert REL.slice_cohort(df, "sid", "A", other_families=("no",)).columns == ["sid", "ev", "flag"]
    assert REL.count_distinct_with_null(df, "ev").first()[0] == 3
    prov = {r.sid: r.merge for r in REL.outer_with_provenance(df.select("sid"), df.select("sid").limit(1), ["sid"])
            .collect()}
    assert sorted(prov.values()) == ["both", "left_only", "left_only"]
    allowed = spark.createDataFrame([("A1",)], "k string")
    assert [r.sid for r in REL.restrict_to_allowed(df, allowed, "sid", "k").collect()] == ["A1"]
    assert REL.extract_instrument(df, ["sid"], "ev", "V1", subjects=allowed.withColumnRenamed("k", "sid"),
                                  subject_col="sid").count() == 1
    empty = spark.createDataFrame([], "sid string")
    assert REL.extract_instrument(df, ["sid"], "ev", "V1", subjects=empty, subject_col="sid").count() == 0
    assert REL.extract_instrument(df, ["sid"], "ev", "V1").count() == 1
    assert [r.sid for r in REL.head(df, 2, ["ev"]).collect()] == ["A1", "D3"]
    assert REL.find_duplicates(df, ["flag"]).first()["rows"] == 2
