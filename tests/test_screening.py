"""The screening of open tiers against a plain count over collected rows, and on values made up for the test."""

from __future__ import annotations

import re

from curata.plans import screening
from curata.sources import Tables
from tests.conftest import data_dir


def plain_screen(tiers) -> set[tuple]:
    found = set()
    for source, tier in tiers.items():
        rows = tier.collect()
        for f in tier.schema:
            values = [r[f.name] for r in rows if r[f.name] is not None and str(r[f.name]).strip(" ") != ""]
            text = [v for v in values if isinstance(v, str)]
            dates = sum(bool(re.search(r"(?<!\d)(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d\d(\d\d)?)(?!\d)", v, re.ASCII)) for v in text)
            aged = f.name == "age" or f.name.startswith("age_v") or f.name.endswith("_age")
            ages = sum(aged and bool(re.fullmatch(r"\d+(\.\d*)?", str(v).strip())) and float(v) > 90 for v in values)
            found.add((source, f.name, len(values), dates, ages, sum(len(re.findall(r"[^ \t\r\n]+", v)) > 3 for v in set(text))))
    return found


def test_report_equals_a_plain_count(spark):
    base = data_dir("odd")
    tiers = screening.open_tiers(Tables(spark, base))
    assert len(tiers) == 8 and "v1_date" not in tiers["adult_records"].columns and "subject" not in tiers["adult_records"].columns
    assert {tuple(r) for r in screening.screen_open_tiers(spark, base).collect()} == plain_screen(tiers)


def test_made_up_values(spark):
    rows = [("seen 2020-13-45 again", "91", 95.0, "one two\tthree\nfour"), ("12020-01-01", "90", 12.0, "one two\tthree\nfour"), ("x1/2/19.", "n/a", None, " "),
            ("1/2/199", None, 1e3, "one two three"), ("11/12/2019", "9e1", 0.0, None)]
    tier = spark.createDataFrame(rows, "seen string, age_v2 string, test_age double, note string")
    got = {r["field"]: tuple(r)[2:] for r in screening.screen({"made_up": tier, "empty": tier.limit(0)}).filter("source = 'made_up'").collect()}
    assert got == {"seen": (5, 3, 0, 0), "age_v2": (4, 0, 1, 0), "test_age": (4, 0, 2, 0), "note": (3, 0, 0, 1)}


def test_only_long_texts_are_told_apart(spark):
    # Made-up cells: a thousand different numbers and two different notes.
    cells = spark.range(1000).selectExpr("'made_up' as source", "'x' as field", "if(id < 990, string(id), concat('came late to visit ', id % 2)) as value")
    assert sorted((r["text"] or "", r["filled"]) for r in screening.tally(cells).collect()) == [("", 990), ("came late to visit 0", 5), ("came late to visit 1", 5)]
