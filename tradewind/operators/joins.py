"""Joins whose hot keys Spark can split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.session import checkpointed

#: Tables of up to so many rows are sent to every task.
MOST_SENT = 200_000

def join_splittable(rows: DataFrame, sums: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``rows`` joined with ``sums``, which has one row for each combination of ``keys``.

    A table that was grouped by its keys is already dealt by them, so Spark would join it where it lies, and
    adaptive execution can't split a hot key there. A further key, which follows from the others, has
    both sides dealt anew for the join. ``sums`` is the small side, so that costs little.
    """
    further = F.xxhash64(*keys).alias("_further")
    return rows.select("*", further).join(sums.select("*", further), [*keys, "_further"], how).drop("_further")


def join_sums(rows: DataFrame, sums: DataFrame, keys: list[str]) -> DataFrame:
    """The same inner join, in which ``rows`` stay where they are if ``sums`` is small enough to be sent to them."""
    sums = checkpointed(sums)
    return rows.join(F.broadcast(sums), keys) if sums.count() <= MOST_SENT else join_splittable(rows, sums, keys)
