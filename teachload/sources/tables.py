"""Reading the source tables.

Tables live as Parquet (``<dir>/<name>.parquet``) or arrive as CSV with a header row. Both are
read with the declared schema of ``teachload.sources.schemas``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from teachload.sources.schemas import SCHEMAS

# Text no source field holds: with it as the null marker, only unquoted empty fields read as null.
NULL_MARKER = "\ue000"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (all columns; Catalyst prunes them)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def load_csv(spark: SparkSession, path: str, schema, multi_line: bool = True) -> DataFrame:
    """Intake of a comma-separated source with a header row, read with a declared schema.

    Leading and trailing white space is kept, quotes are escaped by doubling, and values may
    span lines. An unquoted empty field is null, while a quoted empty field (``""``) stays an
    empty string. Schema inference is never used.

    A file whose values may span lines is read by a single task. Set ``multi_line`` to False for large
    files without such values, which Spark then splits over many tasks.
    """
    return (
        spark.read.schema(schema)
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A raw source as Parquet (``<name>.parquet``) or, if there is none, CSV (``<name>.csv``)."""
    from teachload.sources.storage import path_exists

    parquet = table_path(tables_dir, name)
    if path_exists(spark, parquet):
        return scan_table(spark, tables_dir, name)
    return load_csv(spark, f"{tables_dir.rstrip('/')}/{name}.csv", SCHEMAS[name])
