"""Column functions on small hand-made values, including the awkward ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from curata import functions as C


def one(spark, expr, schema, rows):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_split_id_first_underscore_and_trim(spark):
    rows = [("S01",), ("S02_withdrawn",), ("S03_V1_A",), ("S04 _withdrawn",), ("S05_",), (None,)]
    heads = one(spark, C.id_head("s"), "s string", rows)
    tails = one(spark, C.id_tail("s"), "s string", rows)
    flags = one(spark, C.has_flag("s"), "s string", rows)
    assert heads == ["S01", "S02", "S03", "S04", "S05", None]
    assert tails == [None, "withdrawn", "V1_A", "withdrawn", "", None]
    assert flags == [False, True, True, True, True, False]


def test_pin_normalisation(spark):
    rows = [("dev0001234 _v1",), ("ADL0000001_CR",), ("NOUNDERSCORE",)]
    assert one(spark, C.norm_pin("p"), "p string", rows) == ["DEV0001234_V1", "ADL0000001_CR", None]


def test_make_pin_null_if_any_part_null(spark):
    df = spark.createDataFrame([("S", "V1"), ("S", None)], "s string, e string")
    assert [r[0] for r in df.select(C.make_pin("s", "e")).collect()] == ["S_V1", None]


def test_recode_passes_unmapped_values_through(spark):
    rows = [("1",), ("7",), ("",), (None,)]
    assert one(spark, C.recode("c", {"1": "M", "2": "F"}), "c string", rows) == ["M", "7", "", None]


def test_parse_datetime_layouts_and_sentinels(spark):
    rows = [("3/5/19 9:07",), ("3/5/2019  09:07:00",), ("2019-03-05 09:07:00",), ("####",),
            ("2929-01-01 00:00:00",), ("",), (None,), ("junk",)]
    got = one(spark, C.parse_datetime("s"), "s string", rows)
    t = dt.datetime(2019, 3, 5, 9, 7)
    assert got == [t, t, t, None, None, None, None, None]


def test_parse_date_sentinels(spark):
    rows = [("2020-01-02",), ("2929-01-01",), ("",), (None,)]
    assert one(spark, C.parse_date("s"), "s string", rows) == [dt.date(2020, 1, 2), None, None, None]


def test_age_months_by_calendar_fields(spark):
    df = spark.createDataFrame([(dt.date(2019, 1, 31), dt.date(2020, 2, 29))], "dob date, d date")
    assert df.select(C.age_months("d", "dob")).first()[0] == 12


def test_day_diff_floors(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 23, 0), dt.date(2020, 1, 2))], "t timestamp, d date")
    assert df.select(C.day_diff(F.col("t"), F.col("d").cast("timestamp"))).first()[0] == -1


def test_quarter_strictly_before(spark):
    rows = [(dt.date(2020, 4, 1),), (dt.date(2020, 4, 2),), (dt.date(2020, 1, 1),)]
    got = one(spark, C.quarter_before("d"), "d date", rows)
    assert got == [dt.date(2020, 1, 1), dt.date(2020, 4, 1), dt.date(2019, 10, 1)]


def test_top_code_and_shift(spark):
    assert one(spark, C.top_code("a", 90.0), "a double", [(90.5,), (None,), (89.0,)]) == [90.0, None, 89.0]
    assert one(spark, C.shift_outlier("m"), "m int", [(1260,), (1261,), (None,)]) == [1260, 1198, None]


def test_round_even_matches_numpy(spark):
    rows = [(0.25,), (0.35,), (2.5,), (1.015,)]
    got = one(spark, C.round_even("x", 1), "x double", rows)
    assert got == [0.2, 0.4, 2.5, 1.0]


def test_normalize_height(spark):
    rows = [("5' 10\"",), ("58 in",), ("'4'11\"",), ("4\" 11'",)]
    assert one(spark, C.normalize_height("h"), "h string", rows) == ['5"10', "58in", '4"11', '4"11']


def test_to_number_blanks_and_junk(spark):
    rows = [(" 7.5 ",), ("",), ("abc",), ("NaN",), (None,)]
    assert one(spark, C.to_number("x"), "x string", rows) == [7.5, None, None, None, None]


def test_clean_text_strips_tabs_and_line_breaks(spark):
    rows = [("\t a b \r\n",)]
    assert one(spark, C.clean_text("x"), "x string", rows) == ["a b"]


def test_concat_reasons_skips_nulls(spark):
    df = spark.createDataFrame([("a", None, "c"), (None, None, None)], "x string, y string, z string")
    assert [r[0] for r in df.select(C.concat_reasons("x", "y", "z")).collect()] == ["a...c", None]
