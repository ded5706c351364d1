"""Keeping one row per key.

A dimension listed twice would multiply every join it takes part in. ``one_per_key`` keeps one
row per normalised key with a single aggregation: ``min`` over a struct of all columns. That
aggregate is computed partially before the shuffle, so a key holding a large share of the rows
never gathers them into one task, and the surviving copy is deterministic (exact copies
collapse; among differing copies the smallest row in column order wins).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, key: Column, key_name: str = "_key") -> DataFrame:
    """One row per value of ``key``, all original columns plus the key column."""
    cols = df.columns
    return (
        df.groupBy(key.alias(key_name))
        .agg(F.min(F.struct(*[F.col(c) for c in cols])).alias("_row"))
        .select(key_name, *[F.col("_row")[c].alias(c) for c in cols])
    )
