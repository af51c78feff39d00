"""Rendering of report values: two decimals, ranges and composite keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# From here on doubles are whole numbers, and some have more digits than identify them.
_WHOLE = float(1 << 53)


def _fixed(c: Column) -> Column:
    """Two decimals of a double; a large one by the fewest digits that convert back to it, then zeros."""
    texts = [F.format_string(f"%.{digits}e", c) for digits in (14, 15, 16)]
    shortest = F.coalesce(*(F.when(text.cast("double") == c, text) for text in texts))
    digits = F.regexp_replace(F.regexp_extract(shortest, r"^-?([0-9.]+)e", 1), r"\.", "")
    exponent = F.regexp_extract(shortest, r"e\+?(\d+)$", 1).cast("int")
    large = F.concat(F.when(c < 0, "-").otherwise(""), F.rpad(digits, exponent + 1, "0"), F.lit(".00"))
    is_large = (F.abs(c) >= _WHOLE) & (F.abs(c) < float("inf"))
    return F.when(is_large, large).otherwise(F.format_string("%.2f", c))


def two_decimals(c: Column | str) -> Column:
    """Render a double with exactly two decimals, rounded half up, no grouping.

    Uses the JVM's ``%.2f`` (US locale): 1.005 gives '1.01', 1e20 gives
    '100000000000000000000.00', NaN gives 'NaN' and infinities 'Infinity' and
    '-Infinity'. NULL stays NULL.
    """
    c = _col(c)
    return F.when(c.isNotNull(), _fixed(c))


def min_max_text(lo: Column | str, hi: Column | str) -> Column:
    """Render a (lowest, highest) pair as ``min=<lo>, max=<hi>`` with two decimals."""
    lo, hi = _col(lo), _col(hi)
    return F.when(lo.isNotNull() & hi.isNotNull(), F.concat(F.lit("min="), _fixed(lo), F.lit(", max="), _fixed(hi)))


def tab_key(*cols: Column | str) -> Column:
    """Join the parts of a report key, or a key and its value, with tabs.

    NULL when any part is NULL, so a missing value never yields a short line.
    """
    parts = []
    for c in cols:
        if parts:
            parts.append(F.lit("\t"))
        parts.append(_col(c))
    return F.concat(*parts)
