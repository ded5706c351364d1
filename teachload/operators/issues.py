"""The shape of a finding, and combining findings of several rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teachload.sources.schemas import ISSUE_COLUMNS, SECTIONS_TABLE


def project_issue(
    df: DataFrame,
    rule: str,
    severity: str,
    row_key: Column,
    details: Column,
    table: str = SECTIONS_TABLE,
    extra: tuple = (),
) -> DataFrame:
    """Project rows into (RuleName, Severity, TableName, RowKey, Details)."""
    return df.select(
        F.lit(rule).alias("RuleName"),
        F.lit(severity).alias("Severity"),
        F.lit(table).alias("TableName"),
        row_key.cast("string").alias("RowKey"),
        details.cast("string").alias("Details"),
        *extra,
    )


def combine_issues(*issues: DataFrame) -> DataFrame:
    """Multiset union of findings (UNION ALL by column name)."""
    cols = ISSUE_COLUMNS
    return reduce(lambda a, b: a.unionByName(b), [i.select(*cols) for i in issues])


def repeat_rows(df: DataFrame, times: Column) -> DataFrame:
    """Repeat each row ``times`` times (rows with 0 or null disappear).

    Used where a join against a pre-aggregated dimension stands for several identical matches.
    """
    out = df.where(times > 0)
    return out.withColumn("_rep", F.explode(F.sequence(F.lit(1), times.cast("int")))).drop("_rep")
