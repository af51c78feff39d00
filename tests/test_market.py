"""The trade analyses return the rows that DuckDB computes for their SQL."""

from __future__ import annotations

import datetime
import os
import re

import pytest

from tests.conftest import assert_same_rows, data_root, duck_rows
from tradewind import analyses, market
from tradewind.sources.trades import distinct_records, load_distinct_records
from tradewind.tables import TRADE_TEXT, load_table

JOBS = {name: module for module in (market, analyses) for name in vars(module) if hasattr(module, f"{name.upper()}_SQL") and name.islower()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_analysis_matches_its_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    rows = getattr(JOBS[name], name)(spark, data_dir).collect()
    assert_same_rows(rows, duck_rows(data_dir, getattr(JOBS[name], f"{name.upper()}_SQL")))
    assert rows or folder == "odd"


def test_damaged_records_are_set_aside_and_a_rerun_changes_nothing(spark, scratch):
    line = "A;2016;1;x;Export;{};1;kg;{};c"
    texts = [line.format(5, 2), "country_or_area;year", line.format(5, 2), line.format("n/a", "?"), line.format(" ", "1,5"), "A;2016", line.format("", "")]
    rows = [("f", i, datetime.datetime(2024, 1, 1), text) for i, text in enumerate(texts)]
    lines = spark.createDataFrame(rows, "file_name string, byte_offset long, landed_at timestamp, value string")
    for _ in range(2):
        sound = load_distinct_records(spark, lines, f"{scratch}/records", f"{scratch}/quarantine")
        assert sorted((r.byte_offset, r.price, r.copies) for r in sound.collect()) == [(0, 5.0, 2), (6, None, 1)]
        damaged = spark.read.parquet(f"{scratch}/quarantine").collect()
        assert sorted((r.byte_offset, r.reason, r.copies) for r in damaged) == [(3, "bad_price", 1), (4, "bad_amount", 1), (5, "short", 1)]


def test_odd_records_keep_their_reasons(spark):
    # Made-up lines: blank and misspelt measures, fields missing at the end, and no line at all.
    line = "A;2016;1;x;Export;{};1;kg;{};{}".format
    expected = {
        line("\t", " ", "c"): None, line("inf", "1", "c"): "bad_price", line(" 7 ", "NaN", " "): None, line("1", "1 2", "c;;"): "bad_amount",
        line("?", "1", ""): "short", ";" * 12: "short", "": "short", ";;;;;x;;;;c": "bad_price", ";;;;;;;;;c;d": None,
    }
    rows = [(None, i, None, text) for i, text in enumerate([None, *expected, *expected])]
    found = distinct_records(spark.createDataFrame(rows, "file_name string, byte_offset long, landed_at timestamp, value string")).collect()
    texts = [None, *expected]
    assert {texts[r.byte_offset]: r.reason for r in found} == expected
    assert all(r.copies == 2 and r.value == (texts[r.byte_offset] if r.reason else None) for r in found)


def test_java_compiles_the_code_that_sorts_out_damaged_records(spark, sf0001):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = distinct_records(load_table(spark, sf0001, TRADE_TEXT))._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", debug.codegenString(plan))]
    assert sizes and max(sizes) < 8000  # longer methods are interpreted
