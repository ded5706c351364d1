"""The rejected sections carry every reason and complement the curated rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from teachload.plans import jobs


def test_rejected_and_curated_partition_the_deduplicated_sections(spark, data_root):
    tables = f"{data_root}/sf0.01"
    cur, rej = jobs._curated(spark, tables)
    a = spark.read.parquet(f"{tables}/assignments.parquet")
    dedup = a.select(F.upper(F.trim("SectionID", F.lit(" ")))).distinct().count()
    rejected = jobs.rejected_sections(spark, tables)
    assert rejected.count() + cur.count() == dedup
    assert rejected.where(F.size("reasons") == 0).count() == 0
    summary = {r.reason: r.sections for r in jobs.rejected_reasons_summary(spark, tables).collect()}
    assert summary["any"] == rejected.count()
    exploded = rejected.select(F.explode("reasons").alias("r")).groupBy("r").count().collect()
    assert {r.r: r["count"] for r in exploded} == {k: v for k, v in summary.items() if k != "any"}
