"""Matches of a pattern in a text column, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,found:string>>"


def parts_of(text: Column, pattern: str) -> Column:
    """The text cut at each match: structs of the text before a match and the match.

    The last struct has what follows the last match, and a null match.
    """
    return F.arrays_zip(
        F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")
    ).cast("array<struct<before:string,found:string>>")


def spans_of(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their start and end, in code points, end exclusive."""
    return F.aggregate(
        parts_of(text, pattern),
        F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")),
        lambda so, part: F.struct(
            (so["at"] + F.length(part["before"]) + F.coalesce(F.length(part["found"]), F.lit(0))).alias("at"),
            F.when(part["found"].isNull(), so["spans"])
            .otherwise(
                F.concat(
                    so["spans"],
                    F.array(
                        F.struct(
                            (so["at"] + F.length(part["before"])).alias("start"),
                            (so["at"] + F.length(part["before"]) + F.length(part["found"])).alias("end"),
                            part["found"].alias("found"),
                        )
                    ),
                )
            )
            .alias("spans"),
        ),
        lambda so: so["spans"],
    )
