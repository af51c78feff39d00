"""Grouped counts, means and ranges, the one-scan summary and summary merges.

All of them are hash aggregations with a map-side partial step, so a key
holding a large share of the rows costs one partial row per task, not a
shuffle of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.functions.aggregates import nan_max, nan_min

SUMMARY_KEYS = ("country", "year", "flow")


def count_rows() -> Column:
    return F.count(F.lit(1))


def grouped_count(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    return df.groupBy(*keys).agg(count_rows().alias(name))


def grouped_mean(
    df: DataFrame, keys: Sequence[str], measure: str, name: str, count_name: str | None = None
) -> DataFrame:
    """Arithmetic mean under IEEE rules: any NaN, or both infinities, give NaN."""
    aggs = [F.avg(measure).alias(name)]
    if count_name:
        aggs.insert(0, F.count(measure).alias(count_name))
    return df.groupBy(*keys).agg(*aggs)


def grouped_range(df: DataFrame, keys: Sequence[str], measure: str, lo: str, hi: str) -> DataFrame:
    """Least and greatest value, NaN ignored unless every value is NaN."""
    return df.groupBy(*keys).agg(nan_min(measure).alias(lo), nan_max(measure).alias(hi))


def summary_aggregates() -> list[Column]:
    """Per-group state from which counts, means and ranges can be merged later."""
    return [
        count_rows().alias("rows"),
        F.count("price").alias("price_n"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("price_sum"),
        nan_min("price").alias("price_lo"),
        nan_max("price").alias("price_hi"),
        F.count("amount").alias("amount_n"),
        nan_min("amount").alias("amount_lo"),
        nan_max("amount").alias("amount_hi"),
    ]


SUMMARY_COLUMNS = (
    "rows",
    "price_n",
    "price_sum",
    "price_lo",
    "price_hi",
    "amount_n",
    "amount_lo",
    "amount_hi",
)


def trade_summary(trades: DataFrame, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    """One row per key tuple: rows, and count, sum, lowest and highest of the measures.

    The sum of a group without valid prices is 0.0 and its lowest and
    highest are NULL, the layout that stored shard summaries use.
    """
    return trades.groupBy(*keys).agg(*summary_aggregates())


def merge_summary_aggregates() -> list[Column]:
    """Aggregates that merge partial summaries into coarser ones."""
    return [
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("price_n").cast("bigint").alias("price_n"),
        F.coalesce(F.sum("price_sum"), F.lit(0.0)).alias("price_sum"),
        nan_min("price_lo").alias("price_lo"),
        nan_max("price_hi").alias("price_hi"),
        F.sum("amount_n").cast("bigint").alias("amount_n"),
        nan_min("amount_lo").alias("amount_lo"),
        nan_max("amount_hi").alias("amount_hi"),
    ]


def merge_summaries(summaries: DataFrame, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    """Merge partial summaries: counts and sums add, lo takes the least, hi the greatest."""
    return summaries.groupBy(*keys).agg(*merge_summary_aggregates())


def distinct_summaries(
    summaries: DataFrame, columns: Sequence[str] | None = None, id_column: str = "summary_id"
) -> DataFrame:
    """One row per summary id; rows sharing an id are identical copies.

    Because copies are identical, a plain ``distinct`` over the id and the
    needed columns removes them; it runs as a hash aggregation with a
    map-side step, where de-duplicating on the id alone would keep a first
    value per column and fall back to a sort-based aggregation.
    """
    wanted = [id_column, *[c for c in (columns or summaries.columns) if c != id_column]]
    return summaries.select(*wanted).distinct()


def merge_means(
    summaries: DataFrame,
    keys: Sequence[str] = ("country", "year"),
    total: str = "price_sum",
    count: str = "price_n",
) -> DataFrame:
    """Roll (sum, count) summaries up to coarser keys; divide only at the end.

    The mean is NULL when the merged count is 0. Copies must be removed first.
    """
    merged = summaries.groupBy(*keys).agg(
        F.sum(total).alias("total"), F.sum(count).cast("bigint").alias("n")
    )
    return merged.select(
        *keys, "total", "n", F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("mean")
    )


def merge_ranges(
    summaries: DataFrame,
    keys: Sequence[str] = ("year", "country"),
    lo: str = "amount_lo",
    hi: str = "amount_hi",
    count: str = "amount_n",
) -> DataFrame:
    """Roll (lowest, highest) summaries up to coarser keys.

    Groups with a zero count are skipped. Copies do not change a range, so
    no de-duplication is needed.
    """
    return (
        summaries.where(F.col(count) > 0)
        .groupBy(*keys)
        .agg(nan_min(lo).alias("lo"), nan_max(hi).alias("hi"))
    )
