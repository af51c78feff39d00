"""Comparison of the report lines of two runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.sources.reports import data_lines, parse_report_lines, report_value

DIFF_KEYS = ("report", "key1", "key2")


def report_run_diff(report_text: DataFrame, run_a: int, run_b: int) -> DataFrame:
    """Lines added, removed or changed between two runs, per report and key.

    A line's key is (key1, key2) and its value the rest of the line. Equal
    lines give no row; how a report was split into files does not matter.
    """
    lines = data_lines(report_text).select(
        "run_id", "report", "value", report_value(F.col("value"), F.col("report")).alias("rest")
    )
    parsed = parse_report_lines(lines).select("run_id", "report", "key1", "key2", "rest")
    a = parsed.where(F.col("run_id") == run_a).select(*DIFF_KEYS, F.col("rest").alias("value_a"))
    b = parsed.where(F.col("run_id") == run_b).select(
        *[F.col(k).alias(f"_{k}") for k in DIFF_KEYS], F.col("rest").alias("value_b")
    )
    cond = F.lit(True)
    for k in DIFF_KEYS:
        cond = cond & a[k].eqNullSafe(b[f"_{k}"])
    joined = a.join(b, cond, "full_outer")
    status = (
        F.when(F.col("value_a").isNull(), F.lit("added"))
        .when(F.col("value_b").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return joined.where(~F.col("value_a").eqNullSafe(F.col("value_b"))).select(
        *[F.coalesce(F.col(k), F.col(f"_{k}")).alias(k) for k in DIFF_KEYS],
        status.alias("status"),
        "value_a",
        "value_b",
    )
