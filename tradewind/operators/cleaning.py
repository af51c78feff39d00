"""Cleaning steps for raw trade lines and typed trade records.

A raw line is kept when it is not a header, splits into at least ten
``;``-separated fields (after dropping trailing empty ones) and, for each
report, has the fields that report uses. Every step is a plain filter or
projection, so Spark runs them in one pipelined stage before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.functions.numbers import parse_measure
from tradewind.functions.text import split_fields, trim_controls

HEADER_PREFIX = "country_or_area"
MIN_FIELDS = 10

# Field positions of a trade record line and the names given to them.
TRADE_FIELDS = {
    "country": 0,
    "year": 1,
    "field_2": 2,
    "field_3": 3,
    "flow": 4,
    "price": 5,
    "field_6": 6,
    "field_7": 7,
    "amount": 8,
    "category": 9,
}
MEASURES = ("price", "amount")


def drop_header(lines: DataFrame, prefix: str = HEADER_PREFIX, column: str = "value") -> DataFrame:
    """Drop header lines wherever they occur.

    The test is case-sensitive and made on the untrimmed line, so
    ``' country_or_area'`` stays. It reaches the Parquet scan as a pushed
    ``StringStartsWith`` filter.
    """
    return lines.where(~F.col(column).startswith(prefix))


def split_lines(lines: DataFrame, column: str = "value", into: str = "fields") -> DataFrame:
    """Replace the line column by its list of fields.

    The split sits in a generator, so it runs once per line: without it the
    optimizer copies the split into every later filter and projection.
    """
    others = [c for c in lines.columns if c != column]
    return lines.select(*others, F.explode(F.array(split_fields(column))).alias(into))


def computed_once(rows: DataFrame) -> DataFrame:
    """The same rows, whose columns later filters and projections read instead of computing them again.

    Without it the optimizer copies the trimming and parsing of a field into every condition on it,
    and the code becomes too long for Java to compile. Select only the columns that are needed before.
    """
    return rows.select(F.explode(F.array(F.struct(*rows.columns))).alias("_row")).select("_row.*")


def require_arity(records: DataFrame, n: int = MIN_FIELDS, column: str = "fields") -> DataFrame:
    """Keep records with at least ``n`` fields; extra fields stay in the list."""
    return records.where(F.size(column) >= n)


def field(position: int, column: str = "fields") -> Column:
    """Field at a position, NULL when the list is shorter."""
    return F.get(F.col(column), position)


def project_fields(
    records: DataFrame,
    positions: dict[str, int],
    column: str = "fields",
    keep: Iterable[str] = (),
    trim: bool = True,
) -> DataFrame:
    """Pick fields by position and name them, trimmed of control characters."""
    picked = [
        (trim_controls(field(pos, column)) if trim else field(pos, column)).alias(name)
        for name, pos in positions.items()
    ]
    return records.select(*keep, *picked)


def trade_columns(columns: Iterable[str] | None = None) -> list[str]:
    """Validated list of trade columns, in record order."""
    wanted = list(TRADE_FIELDS) if columns is None else list(columns)
    unknown = [c for c in wanted if c not in TRADE_FIELDS]
    if unknown:
        raise ValueError(f"unknown trade columns: {unknown}")
    return [c for c in TRADE_FIELDS if c in wanted]


def parse_lines(
    lines: DataFrame,
    columns: Iterable[str] | None = None,
    keep: Iterable[str] = (),
    header_prefix: str = HEADER_PREFIX,
    min_fields: int = MIN_FIELDS,
) -> DataFrame:
    """Turn raw lines into typed trade rows, computing only the named columns.

    Header lines and lines with fewer than ``min_fields`` fields are dropped.
    Text fields are trimmed, empty stays ''; price and amount are doubles,
    NULL when the text is not a valid number, and the row stays.

    The split comes out of a generator, which acts as a barrier: later
    filters read the field list instead of splitting again. Trimming and
    parsing stay in one projection, where Spark evaluates each repeated
    sub-expression once; a filter pushed below it repeats only the cheap
    trim of the fields it tests.
    """
    keep = list(keep)
    columns = trade_columns(columns)
    split = require_arity(split_lines(drop_header(lines.select(*keep, "value"), header_prefix)), min_fields)
    typed = []
    for name in columns:
        text = trim_controls(field(TRADE_FIELDS[name]))
        typed.append((parse_measure(text) if name in MEASURES else text).alias(name))
    return split.select(*keep, *typed)


def filter_equals(df: DataFrame, trim: bool = False, **literals: str | None) -> DataFrame:
    """Keep rows whose columns equal the given texts exactly (case-sensitive).

    Parameters set to None are not tested. With ``trim`` the comparison uses
    the trimmed column while the rows are returned unchanged; the raw column
    must then also contain the text, a test that reaches the Parquet reader
    and cannot drop a match, since trimming only removes characters.
    """
    cond = F.lit(True)
    for name, value in literals.items():
        if value is None:
            continue
        if trim:
            cond = cond & F.col(name).contains(value) & (trim_controls(name) == F.lit(value))
        else:
            cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def filter_nonempty(df: DataFrame, *cols: str, trim: bool = False) -> DataFrame:
    """Keep rows whose named text columns are neither NULL nor ''."""
    cond = F.lit(True)
    for name in cols:
        column = trim_controls(name) if trim else F.col(name)
        cond = cond & (column != F.lit(""))
    return df.where(cond)


def drop_unparseable(df: DataFrame, measure: str) -> DataFrame:
    """Drop rows whose measure is not a number; NaN, infinities and zero stay."""
    return df.where(F.col(measure).isNotNull())


def trades_from_rows(rows: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Map the typed extract onto trade columns.

    Texts are trimmed of control characters; price is ``trade_usd`` and
    amount is ``quantity``. Only the named columns are read.
    """
    source = {
        "country": trim_controls("country"),
        "year": trim_controls("year"),
        "flow": trim_controls("flow"),
        "category": trim_controls("category"),
        "price": F.col("trade_usd"),
        "amount": F.col("quantity"),
    }
    wanted = list(source) if columns is None else list(columns)
    unknown = [c for c in wanted if c not in source]
    if unknown:
        raise ValueError(f"the typed extract has no columns {unknown}")
    return rows.select(*[source[c].alias(c) for c in wanted])
