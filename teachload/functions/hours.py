"""Reading scheduled hours typed as free text.

Hours arrive as text such as ``'6'``, ``' 4 '``, ``'2.345'``, ``'n/a'``, ``'3,5'``, ``'4 hrs'`` or
``'1e1'``. A value counts as a number only in plain decimal form: optional sign, digits and an
optional decimal point, with surrounding white space ignored. Exponents, decimal commas and units
give null. The number is rounded half away from zero to two places (``2.345`` -> ``2.35``), and a
value too large for ``decimal(10,2)`` gives null, like a failed conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from teachload.functions._col import as_col

# Plain decimal: optional sign, digits with an optional fraction, or a bare fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

HOURS_TYPE = "decimal(10,2)"


def trim_whitespace(c) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks, form feed)."""
    return F.regexp_replace(as_col(c), r"^\s+|\s+$", "")


def parse_hours(c) -> Column:
    """Hours as ``decimal(10,2)``, or null when the text is not a plain decimal."""
    t = trim_whitespace(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(HOURS_TYPE))
