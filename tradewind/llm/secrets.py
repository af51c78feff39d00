"""Secrets in texts: known forms, and strings too random to be words.

Random strings are found by Shannon entropy. A window slides over each
candidate string, and the entropy of its characters follows from that of the
window before: only the counts of the character that leaves and of the one that
enters change. All steps are built-in column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.llm.matches import spans_of

ASSIGNED = r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
#: Strings that the entropy windows run over, by character class, with the least entropy in bits of a window.
RANDOM_CLASSES = {"random_hex": ("(?<![0-9A-Za-z])[0-9A-Fa-f]{20,}(?![0-9A-Za-z])", 3.0), "random_text": ("[A-Za-z0-9+/_=-]{20,}", 3.75)}
WINDOW = 20
#: Words joined by signs or by capitals, as in names; other mixes of small letters and capitals may be random.
JOINED_WORDS = r"^[/_=+-]*+(?:(?:[A-Z]++(?![a-z])|[A-Za-z][a-z]*+(?:[A-Z][a-z]++)*+)(?:[/_=+-]++|$))*+$"
#: Random-looking strings that are no secrets: numbers, UUIDs, words joined by signs, data of embedded images.
ALLOWED = [r"^[0-9]+$", r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", JOINED_WORDS, r"^(iVBORw0KGgo|R0lGOD|/9j/)"]
#: A text without any of these has no secrets.
ANY_CANDIDATE = r"""[A-Za-z0-9+/_=-]{16}|(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
KINDS = ["assign", "access", "hex", *RANDOM_CLASSES]


def plogp(count: Column) -> Column:
    """count * log2(count), 0 for no count."""
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def highest_entropy(text: Column) -> Column:
    """Highest Shannon entropy, in bits, of any ``WINDOW`` consecutive characters of ``text``.

    A window with counts c has the entropy log2(WINDOW) - sum(c * log2(c)) / WINDOW.
    The sum starts with an empty window, which first fills and then slides.
    """

    def step(so: Column, i: Column) -> Column:
        chars = so["chars"]
        window = F.slice(chars, F.greatest(i - WINDOW, F.lit(1)), F.least(i - 1, F.lit(WINDOW)))
        count = lambda char: F.size(F.filter(window, lambda c: c == char))
        leaves, enters = F.get(chars, i - WINDOW - 1), F.get(chars, i - 1)
        full = i > WINDOW
        gone = F.when(full, count(leaves)).otherwise(F.lit(0))
        there = count(enters) - F.when(full & (leaves == enters), F.lit(1)).otherwise(F.lit(0))
        total = so["total"] - plogp(gone) + plogp(gone - 1) - plogp(there) + plogp(there + 1)
        return F.struct(chars.alias("chars"), total.alias("total"), F.when(i >= WINDOW, F.least(so["least"], total)).otherwise(so["least"]).alias("least"))

    start = F.struct(F.split(text, "").alias("chars"), F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"))
    return F.aggregate(F.sequence(F.lit(1), F.length(text)), start, step, lambda so: math.log2(WINDOW) - so["least"] / WINDOW)


def kept(spans: Column, test) -> Column:
    return F.filter(spans, lambda s: test(s["found"]))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"]), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every text, one row per input row.

    Forms: ``assign`` (a name such as password or token, and a value of 8 or more
    characters), ``access`` (AKIA and at least 12 capitals or digits) and ``hex``
    (32 or more hexadecimal digits). ``random_hex`` and ``random_text`` are
    strings with a window of high entropy that overlap none of these and are not
    on the list of allowed forms.

    Returns ``id_col``, n_assign, n_access, n_hex, n_random, base_sha256 (SHA-256
    of the first three kinds' spans as text) and spans (of all kinds), each span
    as kind:start:end in code points, end exclusive, ordered by start and then
    kind. A null text counts as empty; repeated rows are kept.
    """
    text = F.coalesce(F.col("_text"), F.lit(""))

    def of_kind(kind: int, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"), s["found"].alias("found")))

    base = F.array_sort(
        F.concat(
            of_kind(1, kept(spans_of(text, ASSIGNED), lambda s: F.length(F.regexp_extract(s, ASSIGNED, 1)) >= 8)),
            of_kind(2, spans_of(text, ACCESS_KEY)),
            of_kind(3, spans_of(text, HEX)),
        )
    )

    def random(kind: int, pattern: str, least: float) -> Column:
        allowed = lambda s: F.greatest(*(s.rlike(form) for form in ALLOWED))
        return of_kind(kind, kept(spans_of(text, pattern), lambda s: ~allowed(s) & (highest_entropy(s) >= least)))

    more = F.concat(*(random(4 + i, *RANDOM_CLASSES[name]) for i, name in enumerate(RANDOM_CLASSES)))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,found:string>>")
    possible = text.rlike(ANY_CANDIDATE)
    apart = lambda s, others: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"]))
    # Each list goes through a generator, so that it is worked out once and not anew for every column that uses it.
    found = (
        docs.select(F.col(id_col), F.col(text_col).alias("_text"))
        .select(id_col, F.explode(F.array(F.struct(F.when(possible, base).otherwise(none).alias("base"), F.when(possible, more).otherwise(none).alias("more")))).alias("_found"))
        .select(id_col, F.col("_found.base").alias("_base"), F.filter("_found.more", lambda s: apart(s, F.col("_found.base"))).alias("_more"))
    )
    # A string may be in both random classes; the first keeps it.
    hexes = F.filter("_more", lambda s: s["kind"] == 4)
    more = F.filter("_more", lambda s: (s["kind"] == 4) | apart(s, hexes))
    number = lambda kind: F.size(F.filter("_base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        id_col,
        number(1).alias("n_assign"),
        number(2).alias("n_access"),
        number(3).alias("n_hex"),
        F.size(more).cast("long").alias("n_random"),
        F.sha2(listed(F.col("_base")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("_base", more))).alias("spans"),
    )
