"""Ordering of reports: positions in key order and previews.

Positions are computed without a global window, which would move every row
into one task: the rows are range-partitioned and sorted, each task numbers
its own rows, and a table with one row per partition supplies the offset of
each partition. That table is as small as the number of partitions, so it
is broadcast. The numbered rows are checkpointed to the session's
checkpoint folder, so the functions need one (see
:func:`tradewind.session.checkpoint_root`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.session import checkpoint_root, checkpointed

def _keys(keys: Sequence[str | Column]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def with_position(
    df: DataFrame,
    keys: Sequence[str | Column],
    name: str = "position",
    group: str | None = None,
) -> DataFrame:
    """Add a 1-based position, without gaps, in ascending order of ``keys``.

    With ``group`` the position restarts at 1 for every value of that column.
    Strings compare as UTF-8 bytes: digits before upper case before lower
    case, accented letters after 'z'. Ties get distinct positions.
    """
    checkpoint_root(df.sparkSession)
    lead = [group] if group else []
    ordered = df.orderBy(*_keys([*lead, *keys]))
    # Materialized once: partition ids and row ids must come from one run of
    # the sort, or adaptive execution may cut the partitions differently for
    # the size count and for the numbering.
    tagged = checkpointed(
        ordered.select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    # One row per partition and group: rows of a group are contiguous in a
    # sorted partition, so its first row id and its size place every row.
    pieces = tagged.groupBy("_part", *lead).agg(
        F.count(F.lit(1)).alias("_size"), F.min("_id").alias("_first")
    )
    earlier = Window.partitionBy(*lead).orderBy("_part") if lead else Window.orderBy("_part")
    offsets = pieces.select(
        "_part", *lead, "_first", (F.sum("_size").over(earlier) - F.col("_size")).alias("_before")
    )
    position = F.col("_before") + (F.col("_id") - F.col("_first")) + 1
    if lead:
        # A struct holds a missing group too, which a plain key would drop. The groups may be many, so Spark picks the join.
        key = F.struct(*lead).alias("_group")
        placed = tagged.withColumn("_group", key).join(offsets.select("_part", key, "_first", "_before"), ["_part", "_group"])
    else:
        placed = tagged.join(F.broadcast(offsets), "_part")  # one row for each partition
    return (
        placed
        .select(*df.columns, position.alias(name))
        .select(name, *df.columns)
    )


def with_position_within(
    df: DataFrame,
    group: str,
    keys: Sequence[str | Column],
    name: str = "line_no",
) -> DataFrame:
    """Add a 1-based position that restarts for each value of ``group``."""
    numbered = with_position(df, keys, name, group=group)
    return numbered.select(*df.columns, name)


def sort_by_key(report: DataFrame, key: str) -> DataFrame:
    """A one-key report with its 1-based position in ascending key order."""
    return with_position(report, [key])


def sort_by_year_country(report: DataFrame) -> DataFrame:
    """A (year, country) report with its position in year, then country order."""
    return with_position(report, ["year", "country"])


def preview(report: DataFrame, keys: Sequence[str], n: int = 15) -> DataFrame:
    """The first ``n`` rows in key order, each marked whether the report has more.

    Only ``n + 1`` rows leave the sort: Spark plans ``orderBy().limit()`` as a
    top-k that keeps ``n + 1`` rows per task, so the window that counts them
    sees at most ``n + 1`` rows.
    """
    head = with_position(report.orderBy(*_keys(keys)).limit(n + 1), keys)
    seen = F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
    return head.withColumn("truncated", seen > n).where(F.col("position") <= n)
