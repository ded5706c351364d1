"""Row checks on arriving assignments: missing or unknown people and bad hours.

Each row is checked on its own against the static faculty table (a stream-static join on the
faculty keys), so no state is kept between batches beyond the source offsets and the sink log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from teachload.operators.issues import combine_issues
from teachload.operators.rules import bad_hours, unassigned
from teachload.streaming.sources import assignment_stream, run_to_sink


def row_check_findings(sections: DataFrame, faculty: DataFrame, max_hours: float = 40) -> DataFrame:
    """Unassigned and BadHours findings of each row (works on streaming or batch sections)."""
    return combine_issues(unassigned(sections, faculty), bad_hours(sections, max_hours))


def start_row_checks(
    spark: SparkSession,
    source_dir: str,
    faculty: DataFrame,
    sink: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the streaming row checks; returns the StreamingQuery."""
    stream = assignment_stream(spark, source_dir, pattern, max_files_per_trigger)
    return run_to_sink(row_check_findings(stream, faculty), sink, checkpoint, available_now)
