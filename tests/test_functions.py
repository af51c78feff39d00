"""Column functions: trimming, splitting, number parsing, rendering and NaN-aware ranges."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tradewind.functions import min_max_text, nan_max, nan_min, parse_measure, split_fields, tab_key, trim_controls, two_decimals

# (text, value a Java-style parser gives, None when it rejects the text)
NUMBERS = [
    ("1e3", 1000.0), ("5d", 5.0), ("5D", 5.0), ("1.5f", 1.5), ("0x1p3", 8.0), ("0x1p10", 1024.0),
    ("0X.8P1", 1.0), ("-0x1p-2d", -0.25), ("NaN", math.nan), ("-NaN", math.nan), ("+NaN", math.nan),
    ("Infinity", math.inf), ("+Infinity", math.inf), ("-Infinity", -math.inf), ("1.", 1.0),
    (".5", 0.5), ("-.5e2", -50.0), ("1E+3", 1000.0), ("1e400", math.inf), ("0", 0.0), ("-3", -3.0),
    ("inf", None), ("Inf", None), ("-inf", None), ("infinity", None), ("nan", None), ("NAN", None),
    ("1,5", None), ("1_000", None), ("n/a", None), ("", None), (".", None), ("1e", None),
    ("e5", None), ("0x1p", None), ("1d5", None), ("0x10", None), ("Infinityd", None), (None, None),
]


def test_parse_measure_follows_java_grammar(spark):
    df = spark.createDataFrame([(t,) for t, _ in NUMBERS], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", parse_measure("t").alias("v")).collect()}
    for text, want in NUMBERS:
        value = got[text]
        if want is None:
            assert value is None, text
        elif math.isnan(want):
            assert value is not None and math.isnan(value), text
        else:
            assert value == want, text


TRIMS = [
    ("  w ", "w"), (" x ", "x"), ("\x00 \tab c\x1f\n", "ab c"), (" Veltoria", " Veltoria"),
    ("   ", ""), ("", ""), ("a b", "a b"), ("\t\t\tz", "z"), (None, None),
]


def test_trim_controls(spark):
    df = spark.createDataFrame([(s,) for s, _ in TRIMS], "s string")
    rows = df.select("s", trim_controls("s").alias("t"), trim_controls(trim_controls("s")).alias("tt")).collect()
    for row, (_, want) in zip(rows, TRIMS):
        assert row["t"] == want and row["tt"] == want


SPLITS = [
    ("a;;b;;", ["a", "", "b"]), (";;;", []), ("", [""]), ("abc", ["abc"]), ("a; ;", ["a", " "]),
    (";", []), ('x;"a;b";y', ["x", '"a', 'b"', "y"]), (";a", ["", "a"]),
]


def test_split_fields(spark):
    df = spark.createDataFrame([(s,) for s, _ in SPLITS], "s string")
    rows = df.select(split_fields("s").alias("f")).collect()
    assert [r["f"] for r in rows] == [want for _, want in SPLITS]


def test_two_decimals_and_ranges(spark):
    values = [1.005, 0.125, 1e20, math.nan, math.inf, -math.inf, -2.5, 185235399101.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(two_decimals("x")).collect()]
    assert got == ["1.01", "0.13", "100000000000000000000.00", "NaN", "Infinity", "-Infinity", "-2.50", "185235399101.00", None]
    row = df.select(min_max_text(F.lit(5.0), F.lit(185.25)).alias("r"), tab_key(F.lit("2016"), F.lit("USA")).alias("k")).first()
    assert row["r"] == "min=5.00, max=185.25" and row["k"] == "2016\tUSA"
    assert df.select(tab_key(F.lit("a"), F.lit(None).cast("string"))).first()[0] is None


@pytest.mark.parametrize(
    "values, lo, hi",
    [
        ([1.0, math.nan, 3.0], 1.0, 3.0),
        ([math.nan, math.nan], math.nan, math.nan),
        ([math.inf, -math.inf, 0.0], -math.inf, math.inf),
        ([-5.0, None, 2.0], -5.0, 2.0),
    ],
)
def test_nan_aware_range(spark, values, lo, hi):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = df.agg(nan_min("x").alias("lo"), nan_max("x").alias("hi")).first()
    for got, want in ((row["lo"], lo), (row["hi"], hi)):
        assert (math.isnan(got) and math.isnan(want)) or got == want
