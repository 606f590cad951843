"""Standardisation and comparison of single values, on small columns built here.

The values, tax IDs included, are made up for the tests.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from tallyspark.functions import (
    add_day,
    add_id_text,
    add_key_text,
    add_moment,
    add_number,
    add_values_differ,
    contains_match,
    padded_integer,
    type_code_text,
)


def _column(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v string")
    out = fn(df).orderBy("i").collect()
    return [r["out"] for r in out]


@pytest.mark.parametrize("text,expected", [
    ("308743.8", 308743.8), ("308743,8", 308743.8), ("1.234,56", 1234.56), ("1,234.56", 1234.56),
    ("ABC", None), ("", None), ("nan", None), ("NaN", None), ("None", None), ("1,234", 1.234),
    ("-1.234,56", -1234.56), ("1.234.567", None), ("$ 1.234,56", None), ("#VALUE!", None),
    ("-", None), ("inf", None), ("1_000", None), ("1e5", 100000.0), ("\t42 ", 42.0), (None, None),
])
def test_numbers(spark, text, expected):
    assert _column(spark, [text], lambda d: add_number(d, "out", "v")) == [expected]


@pytest.mark.parametrize("text,expected", [
    ("26/01/2026", datetime.date(2026, 1, 26)), ("26/1/2026 00:00:00", datetime.date(2026, 1, 26)),
    ("2026-01-26", datetime.date(2026, 1, 26)), ("2026-01-26 14:03:00", datetime.date(2026, 1, 26)),
    ("26-1-2026", datetime.date(2026, 1, 26)), ("2026/1/26", datetime.date(2026, 1, 26)),
    ("1/25/2026", datetime.date(2026, 1, 25)), ("31/02/2025", None), ("sin fecha", None),
    ("??/??/????", None), ("Juan", None), ("308743.8", None), ("20123254", None), (None, None),
    ("2026-01-26T10:00", datetime.date(2026, 1, 26)), ("1/1/2026 25:00", None),
])
def test_days(spark, text, expected):
    assert _column(spark, [text], lambda d: add_day(d, "out", "v")) == [expected]


def test_moments_keep_the_time(spark):
    got = _column(spark, ["2025-05-31 23:10:00", "1/5/2025 00:00:00", "30/06/2026",
                          "2025-05-31 23:10:00.25"], lambda d: add_moment(d, "out", "v"))
    assert got == [datetime.datetime(2025, 5, 31, 23, 10), datetime.datetime(2025, 5, 1),
                   datetime.datetime(2026, 6, 30), datetime.datetime(2025, 5, 31, 23, 10, 0, 250000)]


@pytest.mark.parametrize("text,expected", [
    (None, ""), ("  ", ""), ("002200000670", "2200000670"), ("360.0", "360"), ("1e3", "1000"),
    ("123,45", "123.45"), ("OP 670", "OP 670"), ("007", "7"), ("000", "0"), ("-0.0", "0"),
    ("12345678901234567890123", "12345678901234567890123"), ("1e30", "1e30"),
    ("26/01/2026", "2026-01-26"), ("0.30000000000000004", "0.3"), ("K46348199", "K46348199"),
    ("-7.50", "-7.5"),
])
def test_keys(spark, text, expected):
    assert _column(spark, [text], lambda d: add_key_text(d, "out", "v")) == [expected]


@pytest.mark.parametrize("text,expected", [
    (None, ""), ("97-10000018-4", "97100000184"), ("97 10000018 4", "97100000184"),
    (" 97100000184 ", "97100000184"), ("-5", "5"), ("97-10.000.018-4", "97-10.000.018-4"),
    ("2026-01-26", "20260126"), ("26/01/2026", "2026-01-26"), ("007", "007"), ("1,5", "1.5"),
])
def test_ids(spark, text, expected):
    assert _column(spark, [text], lambda d: add_id_text(d, "out", "v")) == [expected]


@pytest.mark.parametrize("a,b,differs", [
    ("308743.8", "308743,8", False), ("308743,8", "308743.80", False), ("308743.8", "308743.9", True),
    ("Juan", "Pedro", True), ("26/01/2026", "26/1/2026 00:00:00", False),
    ("26/01/2026", "27/01/2026", True), (None, None, False), (None, "", False), ("", " ", False),
    ("x", None, True),
])
def test_values_differ(spark, a, b, differs):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    assert add_values_differ(df, "out", "a", "b").collect()[0]["out"] is differs
    assert add_values_differ(df, "out", "b", "a").collect()[0]["out"] is differs


@pytest.mark.parametrize("a,b,match", [
    ("46348199", "K46348199", True), ("K46348199  ", "46348199", True),
    ("12345678", "87654321", False), ("AB", "XABZ", False), ("AB", "AB", True),
    ("34", "000100000034A", False), (None, "", True),
])
def test_containment(spark, a, b, match):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    assert df.select(contains_match(F.col("a"), F.col("b")).alias("m")).collect()[0]["m"] is match


def test_voucher_parts(spark):
    df = spark.createDataFrame([("81 - invoice", "1", "34"), ("14", "12345", "junk"), ("1-invoice", "1,0", "1e3"),
                                ("6 invoice", "-5", "0001-00000034"), ("81.0", None, ""),
                                (" 81", "S/N", "34.9")],
                               "t string, p string, n string")
    rows = df.select(type_code_text(F.col("t")).alias("code"), padded_integer(F.col("p"), 4).alias("p"),
                     padded_integer(F.col("n"), 8).alias("n")).collect()
    assert [(r["code"], r["p"], r["n"]) for r in rows] == [
        ("081", "0001", "00000034"), ("014", "12345", "00000000"), ("001", "0001", "00001000"),
        (None, "-005", "00000000"), (None, "0000", "00000000"), (None, "0000", "00000034"),
    ]
