"""Every job that has a SQL statement returns exactly the statement's rows (as a multiset)."""

from __future__ import annotations

import collections

import pytest

from teachload.plans import jobs
from teachload.plans import sql as statements
from tests.conftest import assert_same_rows, spark_rows

FOLDERS = ["sf0.001", "odd"]
RULES = ["overload", "unassigned_sections", "department_mismatch", "duplicate_sections", "time_overlaps"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", statements.available())
def test_job_matches_statement(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, tables), tables, statements.statement(name))


def all_rows(spark, tables, *names):
    return sum((spark_rows(getattr(jobs, n)(spark, tables)) for n in names), collections.Counter())


@pytest.mark.parametrize("folder", FOLDERS)
def test_all_rules_are_the_union_of_the_rules(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    expected = all_rows(spark, tables, *RULES)
    assert spark_rows(jobs.run_all_rules(spark, tables)) == expected
    assert spark_rows(jobs.run_all_rules_with_bad_hours(spark, tables)) == expected + all_rows(spark, tables, "bad_hours")


def test_streaming_jobs_end_with_the_batch_results(spark, data_root, tmp_path):
    """Over a table stored as one file and as a folder of part files."""
    one, parts = f"{data_root}/sf0.001", str(tmp_path)
    for name in ("assignments", "faculty"):
        spark.read.parquet(f"{one}/{name}.parquet").repartition(3).write.parquet(f"{parts}/{name}.parquet")
    overlaps = all_rows(spark, one, "time_overlaps")
    checks = all_rows(spark, one, "unassigned_sections", "bad_hours")
    assert overlaps and checks
    for tables in (one, parts):
        assert all_rows(spark, tables, "streaming_overlap_detection") == overlaps
        assert all_rows(spark, tables, "streaming_row_checks") == checks
