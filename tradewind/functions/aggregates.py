"""Aggregate expressions with the NaN rules of the range reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unsigned_zero(c: Column) -> Column:
    """-0.0 as 0.0: the two are equal, so which one a range ends with would depend on row order."""
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def nan_min(c: Column | str) -> Column:
    """Least value, ignoring NaN unless every value is NaN.

    Spark orders NaN above every other double, so ``min`` already does this.
    """
    return F.min(_unsigned_zero(_col(c)))


def nan_max(c: Column | str) -> Column:
    """Greatest value, ignoring NaN unless every value is NaN.

    Spark's ``max`` returns NaN as soon as one value is NaN, so NaN is first
    turned into NULL; the plain ``max`` is the fallback for all-NaN groups.
    """
    c = _unsigned_zero(_col(c))
    return F.coalesce(F.max(F.nanvl(c, F.lit(None).cast("double"))), F.max(c))
