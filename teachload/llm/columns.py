"""Shared column helpers: local bindings in expressions, stored intermediate tables and sums of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from teachload.session import new_work_dir


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def fresh_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    name = stem
    while name.lower() in taken:
        name += "_"
    return name


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the shared work folder and read back.

    This cuts the lineage, so later steps neither recompute it nor depend on the executors that
    computed it.
    """
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def vector_sums(rows: DataFrame, *keys: str) -> pa.Table:
    """One row for each combination of ``keys``: its ``values`` added up place by place.

    ``values`` holds numbers of 4 bytes each and comes back with 8 bytes each.
    """

    def total(group: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(v.as_buffer(), np.float32).astype(float) for v in group["values"])
        place = group.schema.get_field_index("values")
        return group.slice(0, 1).set_column(place, "values", pa.array([sums.tobytes()], pa.binary()))

    return rows.groupBy(*keys).applyInArrow(total, rows.schema).toArrow().sort_by([(k, "ascending") for k in keys])
