"""Trade balance and delivery-quality views of the raw trade lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.operators.cleaning import drop_unparseable, filter_nonempty


def trade_balance_by_country_year(trades: DataFrame, export: str = "Export", imports: str = "Import") -> DataFrame:
    """Exports, imports and their difference in trade value per (country, year).

    Only valid prices of the two exact flows count; re-exports and
    re-imports are left out. A pair appears when it has at least one such
    price. Sums follow IEEE rules.
    """
    rows = drop_unparseable(filter_nonempty(trades, "country", "year"), "price").where(
        F.col("flow").isin(export, imports)
    )
    is_export = F.col("flow") == export
    totals = rows.groupBy("country", "year").agg(
        F.sum(F.when(is_export, 1).otherwise(0)).cast("bigint").alias("n_export"),
        F.coalesce(F.sum(F.when(is_export, F.col("price"))), F.lit(0.0)).alias("export_value"),
        F.sum(F.when(~is_export, 1).otherwise(0)).cast("bigint").alias("n_import"),
        F.coalesce(F.sum(F.when(~is_export, F.col("price"))), F.lit(0.0)).alias("import_value"),
    )
    return totals.withColumn("balance", F.col("export_value") - F.col("import_value"))


def repeated_line_profile(lines: DataFrame) -> DataFrame:
    """Per delivered file: its lines, repeated lines, and the earlier file it copies.

    A line is repeated when an earlier line of the same file has the same
    text. Two files are copies when they hold the same lines at the same
    byte offsets, compared through a fingerprint of (offset, line) pairs
    and the line count; ``copy_of`` names the earliest-landed such file
    (ties by name) and is NULL for the first delivery. Lines are counted per
    (file, text) with a partial aggregation, so a file holding a large share
    of the lines is spread over many tasks.
    """
    # A 256-bit hash stands for the text, so that no full line is shuffled.
    per_text = lines.groupBy("file_name", F.unhex(F.sha2("value", 256)).alias("_text")).agg(F.count(F.lit(1)).alias("_n"))
    repeats = per_text.groupBy("file_name").agg(
        F.sum("_n").cast("bigint").alias("lines"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_lines"),
    )
    fingerprints = lines.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.sum(F.xxhash64("byte_offset", "value").cast("decimal(38,0)")).alias("_print"),
        F.count(F.lit(1)).alias("_count"),
    )
    firsts = fingerprints.groupBy("_print", "_count").agg(
        F.min_by("file_name", F.struct("landed_at", "file_name")).alias("_first")
    )
    files = fingerprints.join(firsts, ["_print", "_count"]).select(
        "file_name",
        "landed_at",
        F.when(F.col("_first") != F.col("file_name"), F.col("_first")).alias("copy_of"),
    )
    return repeats.join(files, "file_name").select(
        "file_name",
        "landed_at",
        "lines",
        "distinct_lines",
        (F.col("lines") - F.col("distinct_lines")).alias("repeated_lines"),
        "copy_of",
    )
