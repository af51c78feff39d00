"""Column expressions used by the cleaning steps, the reports and the writers."""

from tradewind.functions.aggregates import nan_max, nan_min
from tradewind.functions.numbers import parse_measure
from tradewind.functions.render import min_max_text, tab_key, two_decimals
from tradewind.functions.text import CONTROL_CHARS, split_fields, trim_controls

__all__ = [
    "CONTROL_CHARS",
    "min_max_text",
    "nan_max",
    "nan_min",
    "parse_measure",
    "split_fields",
    "tab_key",
    "trim_controls",
    "two_decimals",
]
