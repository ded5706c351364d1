"""Message text for findings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from teachload.functions._col import as_col


def concat_text(*parts) -> Column:
    """Concatenate parts as text; a null part counts as empty instead of nulling the result.

    Plain strings are literals; Columns are cast to string.
    """
    cols = [F.lit(p) if isinstance(p, str) else as_col(p).cast("string") for p in parts]
    return F.concat_ws("", *cols)


def format_day(c) -> Column:
    """A date (or the date part of a timestamp) as ``yyyy-MM-dd``."""
    return F.date_format(as_col(c), "yyyy-MM-dd")


def format_point(c, data_type: str) -> Column:
    """A range end as text: ``yyyy-MM-dd`` for a date, ``yyyy-MM-dd HH:mm`` for a timestamp."""
    pattern = "yyyy-MM-dd" if data_type == "date" else "yyyy-MM-dd HH:mm"
    return F.date_format(as_col(c), pattern)
