"""Conversion of measure texts to doubles with the rules of Java's Double.parseDouble."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only spellings of the special values that a Java-style parser accepts.
JAVA_SPECIAL_SPELLINGS = ["NaN", "+NaN", "-NaN", "Infinity", "+Infinity", "-Infinity"]

# Spellings that Spark's cast also turns into NaN or an infinity, compared in
# lower case: any letter case of these is accepted by the cast.
CAST_SPECIAL_SPELLINGS = ["inf", "+inf", "-inf", "infinity", "+infinity", "-infinity", "nan", "+nan", "-nan"]

# The accepted grammar, written out for readers and for the SQL oracles:
# optional sign, then NaN, Infinity, a decimal literal with optional point,
# exponent and f/F/d/D suffix, or a hexadecimal floating literal.
JAVA_DOUBLE_PATTERN = (
    r"^[+-]?(NaN|Infinity|"
    r"(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)$"
)


def parse_measure(c: Column | str) -> Column:
    """Parse a trimmed measure text to a double, NULL when it is not a valid number.

    Spark's cast follows Java's grammar (exponents, f/F/d/D suffixes,
    hexadecimal literals, ``NaN`` and ``Infinity``) and also accepts ``inf``,
    ``infinity`` and ``nan`` in any letter case. Those extra spellings are
    rejected by looking at the text; every such spelling ends in f, y or n,
    so other texts skip the lower-casing. The cast runs once per value, and not
    on empty texts: each text that is no number costs it a Java exception, and
    many measures are empty.
    """
    c = F.col(c) if isinstance(c, str) else c
    maybe_special = F.substring(c, -1, 1).isin("f", "F", "y", "Y", "n", "N")
    cast_only = (
        maybe_special
        & F.lower(c).isin(*CAST_SPECIAL_SPELLINGS)
        & ~c.isin(*JAVA_SPECIAL_SPELLINGS)
    )
    return F.when((c != "") & ~cast_only, c.try_cast("double"))
