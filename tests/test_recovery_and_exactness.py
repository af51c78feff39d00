"""Full printing, recovery after a killed write, exact offsets and exact rendering."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tradewind import jobs
from tradewind.functions import trim_controls, two_decimals
from tradewind.functions.aggregates import nan_max, nan_min
from tradewind.operators.ordering import with_position
from tradewind.plans.batch import REPORT_COLUMNS, run_all_reports
from tradewind.plans.incremental import merge_in_batches
from tradewind.sinks.text import overwrite_report
from tradewind.sources.lines import scan_lines
from tradewind.sources.trades import trades_from_lines


def record(country: str = "Atland", amount: str = "1", category: str = "01_a") -> str:
    return f"{country};2016;01;x;Export;5;1;kg;{amount};{category}"


def test_reports_print_in_full_and_only_the_last_stops_at_fifteen(spark, scratch):
    lines = [record(f"Area {i:04d}", category=f"{i:04d}_c") for i in range(1200)]
    trades = trades_from_lines(spark.createDataFrame([(line,) for line in lines], "value string"), REPORT_COLUMNS)
    printed: list[str] = []
    run_all_reports(spark, trades, f"{scratch}/out", single_files=False, echo=printed.append)
    assert [p for p in printed if "_c\t" in p] == [f"{i:04d}_c\t1" for i in range(1200)]
    assert sum("min=" in p and "Area" in p for p in printed) == 15


@pytest.mark.parametrize("all_at_once", [False, True])
def test_reports_are_written_in_order_without_broadcasts(spark, scratch, all_at_once):
    lines = [record(f"Area {i * 7919 % 500:04d}", category=f"{i:04d}_c").replace("2016", str(1990 + i % 9)) for i in range(500)]
    trades = trades_from_lines(spark.createDataFrame([(line,) for line in lines], "value string").repartition(7), REPORT_COLUMNS)
    off = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    for name, value in off.items():
        spark.conf.set(name, value)
    try:
        run_all_reports(spark, trades, f"{scratch}/out", country="Area 0001", year="1990", all_at_once=all_at_once)
    finally:
        for name in off:
            spark.conf.unset(name)
    for report in range(1, 9):
        for folder in (f"{scratch}/out/q{report}", f"{scratch}/out/q{report}_single"):
            files = sorted(name for name in os.listdir(folder) if name.startswith("part-"))
            written = [line for name in files for line in open(f"{folder}/{name}", encoding="utf-8")]
            # Keys of a report have one length here, so whole lines sort as they do.
            assert written == sorted(written) and (len(written) == 500 or report not in (3, 8))
            assert len(files) == 1 or not folder.endswith("_single")


def test_a_killed_write_is_replaced_and_a_users_file_is_not(spark, scratch):
    report = spark.createDataFrame([("a", "a\t1")], "k string, line string")
    os.makedirs(f"{scratch}/killed/_temporary/0")
    overwrite_report(spark, report, ["k"], f"{scratch}/killed")
    assert [r.value for r in spark.read.text(f"{scratch}/killed").collect()] == ["a\t1"]
    os.makedirs(f"{scratch}/own")
    open(f"{scratch}/own/notes.txt", "w").close()
    with pytest.raises(FileExistsError):
        overwrite_report(spark, report, ["k"], f"{scratch}/own")


@pytest.mark.parametrize("mark", [b"", b"\xef\xbb\xbf"])
@pytest.mark.parametrize("ends", [[b"\n"], [b"\r\n"], [b"\r"], [b"\n", b"\r\n", b"\r"]])
@pytest.mark.parametrize("last_end", [True, False])
def test_byte_offsets_are_exact(spark, scratch, mark, ends, last_end):
    for n in (1, 2, 6):
        data, expected = mark, []
        for i in range(n):
            text = ("é" * i).encode() + b"x"
            expected.append((len(data), text.decode()))
            data += text + (ends[i % len(ends)] if i < n - 1 or last_end else b"")
        path = f"{scratch}/{n}.csv"
        with open(path, "wb") as file:
            file.write(data)
        assert sorted((r.byte_offset, r.value) for r in scan_lines(spark, path).collect()) == expected


@pytest.mark.parametrize("end", [b"\n", b"\r\n", b"\r"])
def test_byte_offsets_of_a_file_in_latin_1(spark, scratch, end):
    texts = ["C\u00f4te;1", "x", "", "S\u00e3o \u00e9;\u00fc"] * 3
    data = [text.encode("latin-1") for text in texts]
    with open(f"{scratch}/latin.csv", "wb") as file:
        file.write(end.join(data) + end)
    expected = [(sum(len(d) + len(end) for d in data[:i]), d.decode("utf-8", "replace")) for i, d in enumerate(data)]
    assert sorted((r.byte_offset, r.value) for r in scan_lines(spark, f"{scratch}/latin.csv").collect()) == expected


def test_ranges_do_not_depend_on_the_order_of_zeros(spark):
    for zeros in ([0.0, -0.0], [-0.0, 0.0]):
        df = spark.createDataFrame([(z,) for z in zeros], "v double").coalesce(1)
        assert [str(v) for v in df.agg(nan_min("v"), nan_max("v")).first()] == ["0.0", "0.0"]


def test_large_doubles_print_the_digits_that_identify_them(spark):
    values = [float(2**60), 2e23, -float(2**55), 1e300, 9007199254740993.0, 1.005, float("nan"), None]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(two_decimals("v")).collect()]
    assert got[:2] == ["1152921504606847000.00", "2" + "0" * 23 + ".00"]
    assert got[2:] == ["-36028797018963970.00", "1" + "0" * 300 + ".00", "9007199254740992.00", "1.01", "NaN", None]


def test_inner_space_before_a_line_separator_stays(spark):
    df = spark.createDataFrame([(" abc \u0085",)], "v string")
    assert df.select(trim_controls("v")).first()[0] == "abc \u0085"


def test_rows_of_a_missing_group_get_positions(spark):
    df = spark.createDataFrame([(None, 2), (None, 1), ("a", 3)], "g string, v int")
    assert sorted((r.v, r.line_no) for r in with_position(df, ["v"], "line_no", group="g").collect()) == [(1, 1), (2, 2), (3, 1)]


def test_a_file_with_two_landing_times_is_merged_whole(spark, scratch):
    rows = [(f"f{i}", record(), f"2024-01-0{1 + i} 00:00:00") for i in range(4)] + [("f0", record(), "2024-01-04 00:00:00")] * 5
    lines = spark.createDataFrame(rows, "file_name string, value string, landed string").withColumn("landed_at", F.to_timestamp("landed"))
    summary = merge_in_batches(spark, lines, f"{scratch}/state", batches=3)
    assert summary.agg(F.sum("rows")).first()[0] == len(rows)


def test_no_job_runs_for_a_report_whose_folder_exists(spark, sf0001, scratch):
    os.makedirs(f"{scratch}/there")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("refused", "a report that can't be written")
    try:
        with pytest.raises(FileExistsError):
            jobs.yearly_transaction_count_report(spark, sf0001, output=f"{scratch}/there")
        assert not [job for job in tracker.getJobIdsForGroup("refused") if len(tracker.getJobInfo(job).stageIds) > 1]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
