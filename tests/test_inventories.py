"""The inventory builds: invariants on the landed tables, and small rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from curata.operators import patches as P
from curata.operators.components import components
from curata.operators.status import STATUSES
from curata.plans import adult, family, households, inventories, people
from curata.sources.snapshots import latest_snapshot, save_snapshot
from tests.conftest import data_dir


def _statuses(df, cols):
    out = set()
    for c in cols:
        out |= {r[0] for r in df.select(c).distinct().collect()}
    return out


def test_adult_inventory_keys_statuses_and_rows(spark):
    base = data_dir("sf0.01")
    inv = inventories.build_adult_inventory(spark, base)
    one_list = adult.exclude_keys(spark, base).select("REDCap_id", "sub_event")
    assert inv.join(one_list, ["REDCap_id", "sub_event"], "left_anti").count() == 0
    lines = spark.read.parquet(f"{base}/exclusion_list.parquet").filter("reviewer <> 'list_a' and trim(coalesce(Event, '')) = ''")
    left = inv.join(lines.select(F.upper(F.trim("subject_id")).alias("subject")), "subject", "left_semi")
    assert left.count() == 0 and 0 < inv.count() < one_list.count()
    assert inv.groupBy("REDCap_id", "sub_event").count().filter("count > 1").count() == 0
    assert _statuses(inv, ["Curated_TLBX", "Curated_Penn"]) <= set(STATUSES)
    off = inv.filter(~F.col("redcap_event").isin("V1", "V2", "CR"))
    assert off.filter((F.col("PIN") != "") | (F.col("Curated_TLBX") != "NE") | (F.col("Curated_Penn") != "NE")).count() == 0
    assert inv.filter(F.col("nda_age") > 1260).count() == 0
    assert inv.filter("race is not null and ethnic_group is not null and pedid is not null").count() > 0.8 * inv.count()


def test_family_inventory_keys_statuses_and_teens(spark):
    base = data_dir("sf0.01")
    inv = inventories.build_family_inventory(spark, base)
    teens = inventories.teen_inventory(spark, base)
    linked = family.link_parent_child(spark, base)
    assert inv.filter("cohort = 'teen'").count() == teens.count() > 0
    assert 0 < inv.filter("cohort = 'child'").count() <= linked.count()
    assert inv.filter(F.col("subject").isNotNull()).groupBy("subject", "redcap_event").count() \
        .filter("count > 1").count() == 0
    assert _statuses(inv, ["child_status", "parent_status", "penn_status", *inventories.INTERVIEWS]) <= set(STATUSES)
    assert inv.filter(~F.col("redcap_event").isin("V1", "V2", "V3") & (F.col("PIN") != "")).count() == 0
    children = households.interview_statuses(spark, base).select("subject", "redcap_event", "child_mood_status", "parent_status")
    both = inv.filter("link <> 'parent_only'").join(children.withColumnRenamed("parent_status", "told"), ["subject", "redcap_event"])
    unlike = "(child_mood_interview = 'YES') <> (child_mood_status = 'YES') or (parent_interview = 'YES') <> (told = 'YES')"
    assert both.filter(unlike).count() == 0 < both.filter("told = 'YES'").count()


def test_retired_statuses_come_from_the_snapshot_before(spark, tmp_path, monkeypatch):
    columns = "subject string, redcap_event string, event_date string, event_age double, attending_parent string, child_finished string, " \
              "parent_finished string, child_interview string, penn_status string"
    rows = lambda *found: spark.createDataFrame([(s, "V1", "", 95.0, "", "", "", i, p) for s, i, p in found], columns)
    monkeypatch.setattr(inventories, "family_rows", lambda tables: rows(("DEV1", "YES", "NO"), ("DEV2", "NO", "NO")))
    first = inventories.build_family_inventory(spark, str(tmp_path), "2022-01-01", ("child_interview",))
    assert {(r.subject, r.child_interview) for r in first.collect()} == {("DEV1", "YES"), ("DEV2", "NO")}
    monkeypatch.setattr(inventories, "family_rows", lambda tables: rows(("DEV1", "NO", "YES"), ("DEV3", "NO", "YES")))
    second = inventories.build_family_inventory(spark, str(tmp_path), "2022-02-04", ("child_interview",))
    assert {(r.subject, r.child_interview, r.penn_status) for r in second.collect()} == {("DEV1", "YES", "YES"), ("DEV3", "NE", "YES")}
    earlier = inventories.build_family_inventory(spark, str(tmp_path), "2021-12-31", ("child_interview",))
    assert {r.child_interview for r in earlier.collect()} == {"NO"}


def test_latest_snapshot_is_the_newest_finished_build(spark, tmp_path):
    folder = str(tmp_path / "inventory")
    assert latest_snapshot(spark, folder, "2022-01-01") is None
    for date, value in (("2022-01-01", 1), ("2021-01-01", 2), ("2022-01-01", 3), ("2022-03-01", 4)):
        save_snapshot(spark.range(value, value + 1), folder, date)
    (tmp_path / "inventory" / "2022-01-01" / "99999999999999999999-unfinished").mkdir()
    assert [latest_snapshot(spark, folder, day).first()[0] for day in ("2021-06-01", "2022-02-01", "2022-03-01")] == [2, 3, 4]


def test_aliases_chain_to_one_person(spark):
    pairs = [("B1", "A1", None), ("b1 ", "C1", ""), ("C1", "D1", "Not the same person!"), ("E1", "E1", None), ("F1", " ", None), (None, "G1", None)]
    aliases = spark.createDataFrame(pairs, "subject_id1 string, subject_id2 string, Notes string")
    found = spark.createDataFrame([("c1", "child"), ("D1", "adult"), ("D1", "adult"), ("A1", "parent"), (None, "teen"), (" ", "teen")],
                                  "id string, database string")
    got = {r.id: (r.person_id, r.n_ids, r.databases) for r in people.registry(found, aliases).collect()}
    one = ("A1", 3, ["child", "parent"])
    assert got == {"A1": one, "B1": one, "C1": one, "D1": ("D1", 1, ["adult"]), "E1": ("E1", 1, [])}


@pytest.mark.parametrize("links,expected", [
    ([], {}), ([("c", "b"), ("b", "a"), ("d", "c"), ("x", "y"), ("x", "x")], {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x"})])
def test_components(spark, links, expected):
    assert {r.id: r.component for r in components(spark.createDataFrame(links, "a string, b string")).collect()} == expected


def test_the_last_correction_of_each_cell_counts(spark):
    inventory = spark.createDataFrame([("S1", "V1", "NO", "NO"), ("S2", "V1", "YES", None)], "subject string, redcap_event string, a string, b string")
    corrections = spark.createDataFrame(
        [(1, "S1", "V1", "x", "YES"), (3, "S1", "V1", "x", "NE PM"), (2, "S1", "V1", "x", "SEE V2"), (4, "S1 ", "V1", "y", "YES"), (5, "S2", "V1", "z", "NO")],
        "seq long, subject string, redcap_event string, field string, value string")
    got = P.reviewed(inventory, corrections, {"x": "a", "y": "b"}).collect()
    assert {tuple(r) for r in got} == {("S1", "V1", "NE PM", "NO"), ("S2", "V1", "YES", None)}
