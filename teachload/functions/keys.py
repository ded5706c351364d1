"""Key normalisation.

Source systems pad and re-case identifiers, so the rules compare keys in two normal forms:

* ``rnorm``: trailing U+0020 spaces removed, then upper-cased. Leading spaces still count.
* ``tnorm``: leading and trailing U+0020 spaces removed, then upper-cased.

Only the plain space is removed; tabs and no-break spaces stay and make values differ.
Both are built-in expressions, so joins on them stay hash or sort-merge equi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from teachload.functions._col import as_col



def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 spaces only."""
    return F.trim(as_col(c), F.lit(" "))


def rnorm(c) -> Column:
    """Upper-case after removing trailing spaces."""
    return F.upper(F.rtrim(as_col(c), F.lit(" ")))


def tnorm(c) -> Column:
    """Upper-case after removing leading and trailing spaces."""
    return F.upper(trim_spaces(c))


def is_blank(c) -> Column:
    """True for a non-null value that is empty once outer spaces are removed."""
    return trim_spaces(c) == F.lit("")


def nullif_blank(c) -> Column:
    """``tnorm`` of the value, or null when that is empty."""
    t = tnorm(c)
    return F.when(t != F.lit(""), t)
