"""Text expressions: trimming fields and splitting record lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of every field: U+0000 to U+0020
# (space, tab and the other control characters). U+00A0 is not among them.
CONTROL_CHARS = "".join(chr(code) for code in range(0x21))

_EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_controls(c: Column | str) -> Column:
    """Strip characters U+0000 to U+0020 from both ends of a string.

    NULL stays NULL; a string made only of such characters becomes ''.
    The regular expression only runs when the first or last character needs
    it, so the common untouched field costs two one-character comparisons.
    Spark's two-argument ``trim`` is not used: it does not always remove a
    run of several leading characters.
    """
    c = _col(c)
    needs_trim = (F.substring(c, 1, 1) <= F.lit(" ")) | (F.substring(c, -1, 1) <= F.lit(" "))
    return F.when(needs_trim, F.regexp_replace(c, _EDGE_CONTROLS, "")).otherwise(c)


def split_fields(c: Column | str, sep: str = ";") -> Column:
    """Split a line at every separator and drop the trailing empty fields.

    Quotes are ordinary characters. A line without a separator is its own
    single field, even when empty; a line made only of separators gives an
    empty list; ``'a;;b;;'`` gives ``['a', '', 'b']``.
    """
    c = _col(c)
    if len(sep) != 1:
        raise ValueError("the separator must be one character")
    quoted = "\\" + sep if not sep.isalnum() else sep
    ends_with_sep = c.endswith(sep)
    # The regular expressions only run for the few lines that end with a separator.
    stripped = F.when(ends_with_sep, F.regexp_replace(c, f"{quoted}+$", "")).otherwise(c)
    only_seps = ends_with_sep & c.rlike(f"^{quoted}+$")
    return F.when(only_seps, F.array().cast("array<string>")).otherwise(F.split(stripped, quoted, -1))
