"""Parsing of generated lines against a plain-Python model of the cleaning rules."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from tradewind.operators.cleaning import TRADE_FIELDS
from tradewind.sources.trades import parse_trade_lines

CONTROL = "".join(chr(i) for i in range(0x21))
DIGITS = re.compile(r"[0-9]+")


def model_split(line: str) -> list[str]:
    if ";" not in line:
        return [line]
    parts = line.split(";")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def model_number(text: str):
    body = text[1:] if text[:1] in "+-" else text
    sign = -1.0 if text[:1] == "-" else 1.0
    if body == "NaN":
        return math.nan
    if body == "Infinity":
        return sign * math.inf
    if body[-1:] in ("f", "F", "d", "D"):
        body = body[:-1]
    if body[:2] in ("0x", "0X"):
        mantissa, _, exponent = body[2:].replace("P", "p").partition("p")
        whole, _, frac = mantissa.partition(".")
        if not (whole or frac) or not exponent or not all(c in "0123456789abcdefABCDEF" for c in whole + frac):
            return None
        if mantissa.count(".") > 1 or not re.fullmatch(r"[+-]?[0-9]+", exponent):
            return None
        return sign * float.fromhex(f"0x{whole or '0'}.{frac or '0'}p{exponent}")
    mantissa, _, exponent = body.replace("E", "e").partition("e")
    if "e" in body.replace("E", "e") and not re.fullmatch(r"[+-]?[0-9]+", exponent):
        return None
    whole, dot, frac = mantissa.partition(".")
    if mantissa.count(".") > 1 or not (whole or frac) or not all(DIGITS.fullmatch(p) for p in (whole, frac) if p):
        return None
    return sign * float(f"{whole or '0'}.{frac or '0'}e{exponent or '0'}")


def model_parse(line: str):
    if line.startswith("country_or_area"):
        return None
    fields = model_split(line)
    if len(fields) < 10:
        return None
    out = {}
    for name, pos in TRADE_FIELDS.items():
        text = fields[pos].strip(CONTROL)
        out[name] = model_number(text) if name in ("price", "amount") else text
    return out


pieces = st.sampled_from(
    ["Brazil", " Brazil\t", " Veltoria", "2016", "", " ", ";", ";;", '"a;b"', "Export", "export",
     "1e3", "5d", "0x1p3", "0X.8P-1f", "NaN", "-Infinity", "inf", "nan", "1,5", "1_000", "-.5", "1.", ".",
     "12", "7E", "0x", "\t", "\x01", "country_or_area", "x"]
)
lines = st.lists(pieces, min_size=0, max_size=14).map(lambda ps: ";".join(ps))


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines, min_size=1, max_size=60))
@example(
    [
        ";".join([" Brazil\t", "2016", "c", "d", "Export", text, "w", "u", text, "cat"])
        for text in ("1e3", "5d", "0x1p3", "0X.8P-1f", "NaN", "-Infinity", "inf", "nan", "1,5", "-.5", "1.", ".", "7E", "")
    ]
)
def test_parse_matches_the_model(spark, batch):
    df = spark.createDataFrame([(f"f{i % 3}", i, line) for i, line in enumerate(batch)], "file_name string, byte_offset long, value string")
    got = {(r["file_name"], r["byte_offset"]): r.asDict() for r in parse_trade_lines(df).collect()}
    expected = {}
    for i, line in enumerate(batch):
        parsed = model_parse(line)
        if parsed is not None:
            expected[(f"f{i % 3}", i)] = parsed
    assert set(got) == set(expected)
    for key, want in expected.items():
        for name, value in want.items():
            assert _same(got[key][name], value), (batch[key[1]], name, got[key][name], value)
