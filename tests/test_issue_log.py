"""The issue log store: dense ids above the high-water mark, snapshots, resets and reviews."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from teachload.plans import jobs
from teachload.session import new_work_dir
from teachload.sources.schemas import  ISSUES
from teachload.sources.tables import table_path


def _issues(spark, n, rule="Overload"):
    rows = [(rule, "High", "campus_sections_assignments", f"K{i}", f"detail {i}") for i in range(n)]
    return spark.createDataFrame(rows, ISSUES).repartition(3)


def test_validation_rerun_appends_everything_but_overlaps(spark, data_root):
    tables = f"{data_root}/sf0.001"
    second = jobs.validation_rerun(spark, tables, "2026-01-05 06:00:00", "2026-01-12 06:00:00")
    assert second.where(F.col("RuleName") == "TimeOverlap").count() == 0
    seed_top = spark.read.parquet(table_path(tables, "issue_log")).agg(F.max("IssueID")).collect()[0][0]
    ids = [r.IssueID for r in second.collect()]
    assert len(ids) == len(set(ids)) and min(ids) > seed_top
    rules_only = jobs.run_all_rules(spark, tables).where(F.col("RuleName") != "TimeOverlap")
    assert second.count() == rules_only.count()


def test_idempotent_run_skips_logged_keys(spark, data_root):
    tables = f"{data_root}/sf0.001"
    appended = jobs.validation_run_idempotent(spark, tables, "2026-01-05 06:00:00")
    seed = spark.read.parquet(table_path(tables, "issue_log"))
    logged = seed.select("RuleName", "TableName", "RowKey").distinct()
    clash = appended.join(logged, [appended.RuleName.eqNullSafe(logged.RuleName),
                                   appended.TableName.eqNullSafe(logged.TableName),
                                   appended.RowKey.eqNullSafe(logged.RowKey)], "left_semi")
    assert clash.count() == 0


def test_overlap_details_of_timestamps(spark):
    from pyspark.sql import types as T
    from teachload.operators.rules import time_overlaps
    schema = T.StructType([T.StructField(c, T.StringType()) for c in
                           ["SectionID", "FacultyID", "CourseCode", "Term", "MeetingPattern", "ScheduledHoursPerWeek"]]
                          + [T.StructField("StartDate", T.TimestampNTZType()), T.StructField("EndDate", T.TimestampNTZType())])
    t = dt.datetime(2025, 1, 6, 9, 0)
    rows = [("A", "F1", None, None, None, None, t, t + dt.timedelta(hours=2)),
            ("B", "F1", None, None, None, None, t + dt.timedelta(hours=1), t + dt.timedelta(hours=3)),
            ("C", "F1", None, None, None, None, t + dt.timedelta(hours=3), t + dt.timedelta(hours=4))]
    out = time_overlaps(spark.createDataFrame(rows, schema)).collect()
    assert [(r.RowKey, r.Details) for r in out] == [
        ("A|B", "FacultyID=F1; A=A [2025-01-06 09:00 - 2025-01-06 11:00]; B=B [2025-01-06 10:00 - 2025-01-06 12:00]")]
