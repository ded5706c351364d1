"""Join helpers that keep hot keys from landing in one task.

A shuffled outer join sends every row whose join key is null to the same partition, and dirty
fact tables hold many such rows (missing person ids, missing course codes). Those rows can
never match, so ``left_join_on_key`` joins on a pair (key is null, key or salt): a null key is
replaced by one of ``spread`` salt values taken from a hash of the row, which spreads those rows
over many partitions, and the flag keeps them from ever matching. The plan stays one join over
one scan. Skewed non-null keys are split by adaptive execution's skew-join handling (enabled by
``teachload.session.build_session``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SPREAD = 256


def left_join_on_key(
    left: DataFrame, right: DataFrame, left_key: Column, right_key: str, spread: int = DEFAULT_SPREAD
) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right[right_key]``, with null keys spread out.

    Returns all columns of ``left`` followed by all columns of ``right``.
    """
    salt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in left.columns]), F.lit(spread)).cast("string")
    tagged = left.withColumns({"_jnull": left_key.isNull(), "_jk": F.coalesce(left_key, salt)})
    keyed_right = right.withColumn("_rnull", F.lit(False))
    cond = (F.col("_jnull") == F.col("_rnull")) & (F.col("_jk") == keyed_right[right_key])
    return tagged.join(keyed_right, cond, "left").drop("_jnull", "_jk", "_rnull")
