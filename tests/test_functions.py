"""Column expressions on small hand-made rows, boundaries included."""

import datetime

import pytest
from pyspark.sql import functions as F

from riskloom.functions.clinical import age_band, hemoglobin_range, range_flag
from riskloom.functions.numeric import clean_outcome, parse_int
from riskloom.functions.text import real_id, strip_ws
from riskloom.functions.timeparse import parse_start, utc_date


def test_strip_ws_removes_unicode_space_and_tabs(spark):
    df = spark.createDataFrame([(" a\t",), ("　b ",), ("\x1cc\x1f",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(strip_ws("s")).collect()]
    assert got == ["a", "b", "c", "", None]


def test_real_id_drops_placeholders_keeps_case(spark):
    df = spark.createDataFrame([("a",), (" a\t",), ("",), ("  ",), ("nan",), ("None",), (None,), ("A",)],
                               "p string")
    got = [r[0] for r in df.select(real_id("p")).collect()]
    assert got == ["a", "a", None, None, None, None, None, "A"]


@pytest.mark.parametrize("text,expected", [
    ("2020-01-01T08:00:00+02:00", datetime.datetime(2020, 1, 1, 6, 0)),
    ("2020-01-01T08:00:00-05:00", datetime.datetime(2020, 1, 1, 13, 0)),
    ("2020-01-01 08:00:00", datetime.datetime(2020, 1, 1, 8, 0)),
    ("2020-01-01T08:00:00.250000Z", datetime.datetime(2020, 1, 1, 8, 0, 0, 250000)),
    ("05/30/2024", None),
    ("2020-02-30T08:00:00Z", None),
    ("not recorded", None),
    ("2020-01-01", None),
    (None, None),
])
def test_parse_start(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_start("s")).first()[0] == expected


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([("2020-01-01T23:30:00Z",)], "s string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date(parse_start("s"))).first()[0] == datetime.date(2020, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_clean_outcome(spark):
    df = spark.createDataFrame([("1.0",), ("0.9",), ("yes",), ("NaN",), (None,), ("1",)], "y string")
    assert [r[0] for r in df.select(clean_outcome("y")).collect()] == [1, 0, 0, 0, 0, 1]


def test_parse_int_truncates_through_double(spark):
    df = spark.createDataFrame([("1.0",), ("2.9",), ("-1.5",), ("x",), ("1e30",)], "v string")
    assert [r[0] for r in df.select(parse_int("v")).collect()] == [1, 2, -1, None, None]


def test_age_bands_are_right_closed(spark):
    df = spark.createDataFrame([(0.0,), (30.0,), (30.5,), (90.0,), (91.0,), (float("nan"),), (None,)], "a double")
    got = [r[0] for r in df.select(age_band("a")).collect()]
    assert got == [None, "0-30", "31-45", "76-90", None, None, None]


def test_hemoglobin_range_by_gender_prefix(spark):
    df = spark.createDataFrame([("Female",), ("M",), (None,), (" F",), ("U",)], "g string")
    lo, hi = hemoglobin_range("g")
    got = [(r[0], r[1]) for r in df.select(lo, hi).collect()]
    assert got == [(12.1, 15.1), (13.8, 17.2), (12.0, 17.5), (12.0, 17.5), (12.0, 17.5)]
    flags = df.select(range_flag(F.lit(12.0), lo, hi, "low", "within", "high")).collect()
    assert [r[0] for r in flags] == ["low", "low", "within", "within", "within"]


def test_range_flag_ends_are_within(spark):
    df = spark.createDataFrame([(89.0,), (90.0,), (120.0,), (121.0,), (None,), (float("nan"),)], "v double")
    got = [r[0] for r in df.select(range_flag(F.col("v"), 90.0, 120.0)).collect()]
    assert got == ["below", "within", "within", "above", None, None]


def test_parse_start_extra_formats(spark):
    df = spark.createDataFrame([("05/30/2024",), ("2020-01-01T08:00:00+02:00",), ("x",)], "s string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = [r[0] for r in df.select(F.date_format(parse_start("s", ["MM/dd/yyyy"]),
                                                     "yyyy-MM-dd HH:mm XXX")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ["2024-05-30 09:00 +09:00", "2020-01-01 15:00 +09:00", None]
