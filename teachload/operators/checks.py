"""Generic, column-parameterised checks used by the rules, curation and inspection jobs."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teachload.functions import is_blank, rnorm, tnorm
from teachload.operators.joins import left_join_on_key


def blank_keys(df: DataFrame, col: str, include_null: bool = True) -> DataFrame:
    """Rows whose ``col`` is empty after removing outer spaces (and, optionally, null)."""
    cond = is_blank(col)
    if include_null:
        cond = F.col(col).isNull() | cond
    return df.where(cond)


def usable_interval(key_col: str, start_col: str, end_col: str) -> Column:
    """A non-blank key and a non-empty range: both ends set and start strictly before end."""
    return (
        F.col(key_col).isNotNull()
        & ~is_blank(key_col)
        & F.col(start_col).isNotNull()
        & F.col(end_col).isNotNull()
        & (F.col(start_col) < F.col(end_col))
    )


def valid_intervals(
    df: DataFrame, key_col: str = "FacultyID", start_col: str = "StartDate", end_col: str = "EndDate"
) -> DataFrame:
    """Rows usable for overlap checks."""
    return df.where(usable_interval(key_col, start_col, end_col))


def normalized_differs(left, right) -> Column:
    """Both values non-blank after ``tnorm`` and different from each other."""
    lt, rt = tnorm(left), tnorm(right)
    return lt.isNotNull() & rt.isNotNull() & (lt != "") & (rt != "") & (lt != rt)


def parent_keys(parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct ``tnorm`` keys of a parent table (column ``_pk``)."""
    return parent.select(tnorm(parent_key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()


def classify_references(
    child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None
) -> DataFrame:
    """Label each child row's reference: ``Missing`` (null or blank), ``Known`` or ``Invalid``.

    Exactly one output row per child row, however many parent rows match: the parent side is
    reduced to distinct keys before the left join.
    """
    keys = parent_keys(parent, parent_key or child_key).withColumn("_known", F.lit(True))
    j = left_join_on_key(child, keys, tnorm(child_key), "_pk")
    label = (
        F.when(F.col(child_key).isNull() | is_blank(child_key), "Missing")
        .when(F.col("_known"), "Known")
        .otherwise("Invalid")
    )
    return j.select(*[F.col(c) for c in child.columns], label.alias("reference"))


def orphan_keys(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None,
                include_blank: bool = False) -> DataFrame:
    """Child rows whose key names no parent row (by ``tnorm``).

    Null and blank keys are left out unless ``include_blank``.
    """
    keys = parent_keys(parent, parent_key or child_key)
    k = tnorm(child_key)
    nonblank = child.where(F.col(child_key).isNotNull() & (k != ""))
    orphans = nonblank.join(keys, k == F.col("_pk"), "left_anti")
    if include_blank:
        orphans = orphans.unionByName(child.where(F.col(child_key).isNull() | (k == "")))
    return orphans


def duplicate_key_count(df: DataFrame, key: Column, table_name: str) -> DataFrame:
    """For one table: keys occurring more than once, and surplus rows (rows minus distinct keys)."""
    per_key = df.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("duplicated_keys"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("surplus_rows"),
    ).select(
        "table_name",
        F.coalesce("duplicated_keys", F.lit(0)).cast("bigint").alias("duplicated_keys"),
        F.coalesce("surplus_rows", F.lit(0)).cast("bigint").alias("surplus_rows"),
    )


def candidate_pair_counts(df: DataFrame, key_col: str = "FacultyID", id_col: str = "SectionID") -> DataFrame:
    """Per person key, rows and the number of ordered row pairs with ``a.id < b.id``.

    Counted without enumerating pairs: with n rows of a key and c rows per id,
    pairs = (n^2 - sum c^2) / 2. Two partial aggregations, no self-join.
    """
    rows = df.where(F.col(key_col).isNotNull() & ~is_blank(key_col))
    per_id = rows.groupBy(rnorm(key_col).alias("person_key"), F.col(id_col).alias("_id")).agg(
        F.count(F.lit(1)).alias("c")
    )
    # Rows with a null id pair with nothing, so they add to sections but not to pairs.
    paired = F.when(F.col("_id").isNotNull(), F.col("c")).otherwise(F.lit(0))
    agg = per_id.groupBy("person_key").agg(
        F.sum("c").cast("bigint").alias("sections"),
        F.sum(paired).cast("bigint").alias("_n"),
        F.sum(paired * paired).cast("bigint").alias("_s2"),
    )
    # n^2 - sum c^2 is twice the number of pairs, so the halving is exact.
    pairs = F.shiftright(F.col("_n") * F.col("_n") - F.col("_s2"), 1)
    return agg.select("person_key", "sections", pairs.cast("bigint").alias("pairs"))


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a repeatable order (nulls first); a top-k, not a full sort."""
    cols = order_by or df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


def like_to_regex(pattern: str) -> str:
    """Translate a SQL LIKE pattern (``%`` any run, ``_`` one character) to a regex."""
    out = []
    for ch in pattern:
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return "^" + "".join(out) + "$"


def profile_columns(tables: dict[str, DataFrame], like: str = "%") -> DataFrame:
    """Per matching column of each table: type, rows, nulls, blanks and distinct values.

    Column names are matched against the LIKE pattern ignoring case (metadata only). Each table
    is scanned once: one aggregation computes every statistic of its chosen columns, and the
    wide result is unpivoted to one row per column.
    """
    rx = re.compile(like_to_regex(like), re.IGNORECASE | re.DOTALL)
    parts = []
    for name, df in tables.items():
        chosen = [(c, t) for c, t in df.dtypes if rx.match(c)]
        if not chosen:
            continue
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, (c, t) in enumerate(chosen):
            col = F.col(f"`{c}`")
            aggs.append(F.count_if(col.isNull()).alias(f"n{i}"))
            blank = F.count_if(is_blank(col)) if t == "string" else F.lit(0)
            aggs.append(blank.cast("bigint").alias(f"b{i}"))
            aggs.append(F.count_distinct(col).alias(f"d{i}"))
        wide = df.agg(*aggs)
        stack = F.explode(F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(t).alias("data_type"),
                F.col(f"n{i}").cast("bigint").alias("nulls"),
                F.col(f"b{i}").cast("bigint").alias("blanks"),
                F.col(f"d{i}").cast("bigint").alias("distinct_values"),
            )
            for i, (c, t) in enumerate(chosen)
        ])).alias("_c")
        parts.append(
            wide.select(F.lit(name).alias("table_name"), F.col("_rows").cast("bigint").alias("rows"), stack)
            .select("table_name", "_c.column_name", "_c.data_type", "rows", "_c.nulls", "_c.blanks",
                    "_c.distinct_values")
        )
    if not parts:
        empty = "table_name string, column_name string, data_type string, rows long, nulls long, blanks long, distinct_values long"
        return next(iter(tables.values())).sparkSession.createDataFrame([], empty)
    return reduce(lambda a, b: a.unionByName(b), parts)


def row_count(df: DataFrame) -> DataFrame:
    """Global row count as a one-row DataFrame."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def join_on_key(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None) -> DataFrame:
    """Inner equi-join on ``rnorm`` of the key (trailing spaces and case ignored)."""
    return left.join(right, rnorm(left[key]) == rnorm(right[right_key or key]), "inner")


__all__ = [
    "blank_keys",
    "candidate_pair_counts",
    "classify_references",
    "duplicate_key_count",
    "join_on_key",
    "like_to_regex",
    "normalized_differs",
    "orphan_keys",
    "parent_keys",
    "preview",
    "profile_columns",
    "row_count",
    "usable_interval",
    "valid_intervals",
]


def enrich_sections(sections: DataFrame, faculty: DataFrame, courses: DataFrame) -> DataFrame:
    """Each section with every person and course row matching by ``tnorm``, with both raw departments.

    Unmatched sections are absent and repeated dimension rows multiply, as an inner join does.
    """
    fd = faculty.select(tnorm("FacultyID").alias("_fk"), F.col("Department").alias("FacultyDept"))
    cd = courses.select(tnorm("CourseCode").alias("_ck"), F.col("Department").alias("CourseDept"))
    j = sections.join(fd, tnorm(sections["FacultyID"]) == F.col("_fk")).join(
        cd, tnorm(sections["CourseCode"]) == F.col("_ck"))
    return j.select("SectionID", "FacultyID", "CourseCode", "FacultyDept", "CourseDept")


def dimension_duplicates(df: DataFrame, key: Column, table_name: str) -> DataFrame:
    """Keys listed more than once, with how many distinct whole rows (null equal to null) they hold."""
    whole = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return (
        df.groupBy(key.alias("key_value"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(whole).alias("distinct_rows"))
        .where(F.col("rows") > 1)
        .select(F.lit(table_name).alias("table_name"), "key_value", "rows", "distinct_rows",
                (F.col("distinct_rows") > 1).alias("conflicting"))
    )


def key_stats(df: DataFrame, table_name: str, key_col: str | None = None) -> DataFrame:
    """Rows, distinct raw keys (nulls not counted) and null keys of a table's first column."""
    k = F.col(f"`{key_col or df.columns[0]}`")
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(k).alias("distinct_keys"),
        F.count_if(k.isNull()).cast("bigint").alias("null_keys"),
    )


__all__ += ["dimension_duplicates", "enrich_sections", "key_stats"]
