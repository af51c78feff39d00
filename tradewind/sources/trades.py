"""Typed trade tables from raw delivered lines."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.text import trim_controls
from tradewind.operators.cleaning import MEASURES, TRADE_FIELDS, computed_once, drop_header, parse_lines
from tradewind.session import checkpointed
from tradewind.sinks.text import check_replaceable

LINE_KEYS = ("file_name", "byte_offset")
PLACE = (*LINE_KEYS, "landed_at")


def parse_trade_lines(lines: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Typed rows of the kept lines, keyed by (file_name, byte_offset).

    ``lines`` needs file_name, byte_offset and value, as the raw line table
    or :func:`tradewind.sources.lines.scan_lines` provide them.
    """
    return parse_lines(lines, columns=columns, keep=LINE_KEYS)


def trades_from_lines(lines: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Only the named typed columns of the kept lines, for the reports."""
    return parse_lines(lines, columns=columns)


def load_trade_table(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Write the typed table of all kept lines to ``path`` as Parquet and read it back.

    A rerun over the same input replaces the table instead of appending, so
    the result is the same however often it runs.
    """
    check_replaceable(spark, path)
    parse_trade_lines(lines, TRADE_FIELDS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def distinct_records(lines: DataFrame) -> DataFrame:
    """One typed row per distinct line text, headers left out: its first delivery, its number of copies, and what damages it.

    ``reason`` is short (too few fields), bad_price or bad_amount (a text that is
    no number), or NULL for a sound record. Only damaged records keep their line, as ``value``.
    """
    first = F.min(F.struct("landed_at", "file_name", "byte_offset"))
    records = drop_header(lines).groupBy("value").agg(first.alias("source"), F.count("*").alias("copies"))
    records = records.select("source.*", "copies", "value", F.col("value").alias("line"))
    # The reason reads the parsed columns; computed together with them, it would make a method too long for Java to compile.
    typed = computed_once(parse_lines(records, keep=[*PLACE, "copies", "line"], min_fields=0))

    def damaged(measure: str):
        text = F.split_part("line", F.lit(";"), F.lit(TRADE_FIELDS[measure] + 1))
        return F.col(measure).isNull() & (trim_controls(text) != "")

    reason = F.when(F.col("category").isNull(), "short")  # the last of the fields that a line must have
    for measure in MEASURES:
        reason = reason.when(damaged(measure), f"bad_{measure}")
    typed = typed.withColumn("reason", reason)
    return typed.select(*PLACE, *TRADE_FIELDS, "copies", "reason", F.when(F.col("reason").isNotNull(), F.col("line")).alias("value"))


def load_distinct_records(spark: SparkSession, lines: DataFrame, path: str, quarantine: str) -> DataFrame:
    """Write each sound record once to ``path``, typed, and each damaged one to ``quarantine``, as Parquet.

    Both tables have the place of the record's first delivery and its number of
    copies; the second has the line and the reason. A rerun replaces both. Returns the first.
    """
    for folder in (path, quarantine):
        check_replaceable(spark, folder)
    records = checkpointed(distinct_records(lines), cached=False)
    damaged = records.where("reason is not null")
    damaged.select("file_name", "byte_offset", "value", "reason", "copies").write.mode("overwrite").parquet(quarantine)
    sound = records.where("reason is null")
    sound.select(*PLACE, *TRADE_FIELDS, "copies").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
