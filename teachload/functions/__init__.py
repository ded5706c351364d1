"""Column expressions shared by the rules, curation and reports."""

from teachload.functions.keys import is_blank, nullif_blank, rnorm, tnorm, trim_spaces
from teachload.functions.hours import PLAIN_DECIMAL, parse_hours, trim_whitespace
from teachload.functions.text import concat_text, format_day, format_point

__all__ = [
    "PLAIN_DECIMAL",
    "concat_text",
    "format_day",
    "format_point",
    "is_blank",
    "nullif_blank",
    "parse_hours",
    "rnorm",
    "tnorm",
    "trim_spaces",
    "trim_whitespace",
]
