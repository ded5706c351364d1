"""Physical plans: no Cartesian or nested-loop joins, no Python in the hot path, scans pruned."""

from __future__ import annotations

import pytest

from teachload.operators.likely_keys import one_edit_apart
from teachload.plans import jobs

BATCH_JOBS = [
    "overload", "overload_by_term", "overload_deduped", "overload_drilldown", "unassigned_sections",
    "department_mismatch", "department_mismatch_deduped", "department_mismatch_allowed", "duplicate_sections",
    "time_overlaps", "time_overlaps_new", "bad_hours", "run_all_rules_with_bad_hours", "enrich_sections",
    "classify_faculty_refs", "candidate_section_pairs", "orphan_course_refs", "orphan_availability",
    "stale_overlap_issues", "department_exception_drilldown", "invalid_reviews", "overview_kpis",
    "overview_kpis_approx", "workload_distribution", "top_faculty", "faculty_profile", "faculty_availability",
    "course_profile", "utilization_by_department", "overload_conflict_summary", "unassigned_by_department_term",
    "term_trend", "rejected_reasons_summary", "department_term_distinct_approx", "profile_columns",
    "duplicate_dimension_keys", "exception_summary", "recurring_issues",
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_pair_explosion_or_python(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_open_exceptions_filter_reaches_the_scan(spark, data_root):
    text = plan_text(jobs.open_exceptions(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(Status), EqualTo(Status,Open)]" in text


def test_overload_reads_only_the_columns_it_needs(spark, data_root):
    text = plan_text(jobs.overload(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<FacultyID:string,ScheduledHoursPerWeek:string>" in text
    assert "ReadSchema: struct<FacultyID:string,MaxLoadHoursPerWeek:int>" in text


def test_exception_summary_aggregates_before_the_shuffle(spark, data_root):
    df = jobs.exception_summary(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in text


def test_the_many_forms_of_keys_are_never_broadcast(spark):
    keys = spark.createDataFrame([("F1",), ("F23",)], "k string")
    df = one_edit_apart(keys, keys)
    df.collect()  # adaptive execution may still change the join
    assert "BroadcastHashJoin" not in plan_text(df)


def test_overlaps_meet_the_log_before_their_texts_are_made(spark, data_root):
    text = plan_text(jobs.time_overlaps_new(spark, f"{data_root}/sf0.001"))
    assert text.index("AS Details") < text.index("LeftAnti")  # plans list the last step first


def test_conflict_summary_curates_the_sections_once(spark, data_root):
    files = jobs.overload_conflict_summary(spark, f"{data_root}/sf0.001").inputFiles()
    assert files and not any("assignments" in f for f in files)
