"""Per-file profile of the lines that the cleaning rules drop or damage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.numbers import parse_measure
from tradewind.functions.text import split_fields, trim_controls
from tradewind.operators.cleaning import HEADER_PREFIX, MIN_FIELDS, TRADE_FIELDS, field

REASONS = ("header", "short", "kept", "empty_price", "bad_price", "empty_amount", "bad_amount")


def line_rejection_profile(
    lines: DataFrame, header_prefix: str = HEADER_PREFIX, min_fields: int = MIN_FIELDS
) -> DataFrame:
    """One row per (file_name, reason) with n > 0.

    Every line is exactly one of 'header', 'short' (fewer fields than
    required, blank lines included) or 'kept'. Among kept lines, empty or
    unparseable price and amount fields are counted as well. The counts are
    summed per file with a partial aggregation, then unpivoted.
    """
    header = F.col("value").startswith(header_prefix)
    split = lines.select(
        "file_name",
        header.alias("_header"),
        F.explode(F.array(split_fields("value"))).alias("fields"),
    )
    kept = ~F.col("_header") & (F.size("fields") >= min_fields)
    price = trim_controls(field(TRADE_FIELDS["price"]))
    amount = trim_controls(field(TRADE_FIELDS["amount"]))

    def flag(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    counts = split.groupBy("file_name").agg(
        flag(F.col("_header")).alias("header"),
        flag(~F.col("_header") & (F.size("fields") < min_fields)).alias("short"),
        flag(kept).alias("kept"),
        flag(kept & (price == "")).alias("empty_price"),
        flag(kept & (price != "") & parse_measure(price).isNull()).alias("bad_price"),
        flag(kept & (amount == "")).alias("empty_amount"),
        flag(kept & (amount != "") & parse_measure(amount).isNull()).alias("bad_amount"),
    )
    stacked = counts.select(
        "file_name",
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("n")) for r in REASONS])
        ).alias("_r"),
    )
    return stacked.select("file_name", "_r.reason", "_r.n").where(F.col("n") > 0)
