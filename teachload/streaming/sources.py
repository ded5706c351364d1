"""Streaming reads of assignment files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from teachload.sources.schemas import ASSIGNMENTS


def assignment_stream(
    spark: SparkSession, source_dir: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Assignment rows of the Parquet files in ``source_dir`` whose names match ``pattern``."""
    r = spark.readStream.schema(ASSIGNMENTS).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source_dir)


def run_to_sink(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True, name: str | None = None):
    """Append ``df`` to a Parquet sink; with ``available_now`` process what is there and stop."""
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start(sink)
