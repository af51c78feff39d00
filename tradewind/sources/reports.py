"""Reading earlier report output back into typed columns.

A report line is its tab-separated key fields followed by a value: a count
(q1 to q4), a two-decimal mean (q5, q7) or ``min=<lo>, max=<hi>`` (q6, q8).
Only ``part-`` files hold data; checksum and marker files are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators.ordering import with_position
from tradewind.sources.lines import scan_lines

COUNT_REPORTS = ("q1", "q2", "q3", "q4")
MEAN_REPORTS = ("q5", "q7")
RANGE_REPORTS = ("q6", "q8")
TWO_KEY_REPORTS = ("q8",)

_RANGE = r"^min=(.*), max=(.*)$"


def _number(text: Column) -> Column:
    return text.try_cast("double")


def key_count(report: Column) -> Column:
    return F.when(report.isin(*TWO_KEY_REPORTS), F.lit(2)).otherwise(F.lit(1))


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """Typed columns of report lines: key1, key2, n, mean, lo, hi.

    ``lines`` needs report and value columns; other columns are kept in
    front. key2 is set for q8 only; unused value columns are NULL.
    """
    report = F.col("report")
    parts = F.split(F.col("value"), "\t", -1)
    last = F.element_at(parts, -1)
    lo = F.regexp_extract(last, _RANGE, 1)
    hi = F.regexp_extract(last, _RANGE, 2)
    others = [c for c in lines.columns if c != "value"]
    return lines.select(
        *others,
        F.get(parts, 0).alias("key1"),
        F.when(report.isin(*TWO_KEY_REPORTS), F.get(parts, 1)).alias("key2"),
        F.when(report.isin(*COUNT_REPORTS), last.try_cast("bigint")).alias("n"),
        F.when(report.isin(*MEAN_REPORTS), _number(last)).alias("mean"),
        F.when(report.isin(*RANGE_REPORTS), _number(lo)).alias("lo"),
        F.when(report.isin(*RANGE_REPORTS), _number(hi)).alias("hi"),
    )


def data_lines(report_text: DataFrame) -> DataFrame:
    """Lines of data files only: names starting with 'part-'."""
    return report_text.where(F.col("file_name").startswith("part-"))


def read_report_folder(spark: SparkSession, path: str, report: str) -> DataFrame:
    """Lines of one report folder: report, file_name, line_no (1-based across files), line."""
    lines = scan_lines(spark, path, glob_filter="part-*")
    numbered = with_position(lines, ["file_name", "byte_offset"], "line_no")
    return numbered.select(
        F.lit(report).alias("report"), "file_name", "line_no", F.col("value").alias("line")
    )


def read_report_folders(spark: SparkSession, base: str, reports: list[str]) -> DataFrame:
    """Lines of several report folders under ``base`` in one scan: report, line_no, line.

    ``line_no`` restarts at 1 in each folder and follows its part files in
    name order, then the byte order within each file.
    """
    base = base.rstrip("/")
    lines = scan_lines(spark, [f"{base}/{name}" for name in reports], glob_filter="part-*")
    tagged = lines.withColumn("report", F.regexp_extract("file_path", r"/([^/]+)/[^/]+$", 1))
    numbered = with_position(tagged, ["file_name", "byte_offset"], "line_no", group="report")
    return numbered.select("report", "line_no", F.col("value").alias("line"))


def read_report_dir(spark: SparkSession, path: str, report: str) -> DataFrame:
    """One report folder parsed into typed columns: report, file_name, line_no, key1 .. hi."""
    lines = read_report_folder(spark, path, report).withColumnRenamed("line", "value")
    return parse_report_lines(lines)


def report_value(value: Column, report: Column) -> Column:
    """The part of a line after its key fields."""
    parts = F.split(value, "\t", -1)
    return F.array_join(F.slice(parts, key_count(report) + 1, F.size(parts)), "\t")
