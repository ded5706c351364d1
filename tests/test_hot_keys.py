"""A person and a course holding a third of all rows: results stay exact when hot partitions split."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from teachload.plans import jobs
from teachload.plans import sql as statements
from teachload.session import new_work_dir
from teachload.sources.schemas import ASSIGNMENTS, COURSES, FACULTY, ISSUE_LOG
from tests.conftest import assert_same_rows

SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2KB",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def hot_tables(spark):
    rnd = random.Random(11)
    base = dt.date(2024, 1, 1)
    people = [f"P{i:04d}" for i in range(300)]
    faculty = [(p, None, None, p, rnd.choice(["Physics", "Biology", " physics"]), None, None, None,
                rnd.choice([8, 10, 12, None]), None) for p in people] + [("HOT", None, None, "Hot", "Physics", None,
                                                                         None, None, 10, None)]
    courses = [(f"C{i:03d}", None, rnd.choice(["Physics", "Biology"]), 3, 3, None, "Online") for i in range(60)]
    courses.append(("MATH100", None, "Mathematics", 3, 3, None, "Online"))
    rows = []
    for i in range(3000):
        hot = i % 3 == 0
        fid = "HOT" if hot else rnd.choice(people + [None, "", "UNKNOWN"])
        code = "MATH100" if i % 3 == 1 else rnd.choice([c[0] for c in courses])
        start = base + dt.timedelta(days=rnd.randrange(0, 700))
        end = start + dt.timedelta(days=rnd.randrange(-5, 40))
        rows.append((f"S{i:05d}", fid, code, "Fall 2024", None, rnd.choice(["3", "4", "n/a", None]), start, end))
    folder = new_work_dir(spark, "hot-keys")
    spark.createDataFrame(rows, ASSIGNMENTS).repartition(8).write.parquet(f"{folder}/assignments.parquet")
    spark.createDataFrame(faculty, FACULTY).write.parquet(f"{folder}/faculty.parquet")
    spark.createDataFrame(courses, COURSES).write.parquet(f"{folder}/courses.parquet")
    spark.createDataFrame([], ISSUE_LOG).write.parquet(f"{folder}/issue_log.parquet")
    return folder


@pytest.fixture()
def skew_session(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", ["overload",
                                  "classify_faculty_refs", "duplicate_sections", "unassigned_by_department_term"])
def test_hot_keys_exact(skew_session, hot_tables, name):
    assert_same_rows(getattr(jobs, name)(skew_session, hot_tables), hot_tables, statements.statement(name))


def test_hot_course_join_is_split(skew_session, hot_tables):
    df = jobs.department_mismatch(skew_session, hot_tables)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true)" in final


def test_hot_person_overlaps_spread_over_bins(skew_session, hot_tables):
    df = jobs.time_overlaps(skew_session, hot_tables)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in final and "BroadcastNestedLoopJoin" not in final
