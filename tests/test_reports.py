"""Dashboard reports: exact answers on the hand-made fixture and consistency laws on larger tables."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from teachload.functions import tnorm
from teachload.plans import curate, jobs, reports
from teachload.sources.schemas import ISSUE_LOG
from tests.fixture_data import courses_df, d, faculty_df, sections_df

D = decimal.Decimal


@pytest.fixture(scope="module")
def curated(spark):
    cur, _ = curate.curate(sections_df(spark), faculty_df(spark), courses_df(spark))
    return cur


def test_top_faculty_ranks_by_hours_then_key(spark, curated):
    rows = [tuple(r) for r in reports.top_faculty(curated, 5).collect()]
    assert rows == [(1, "F1", D("14.35"), 3), (2, "F3", D("10.00"), 1)]
    assert [r.faculty_key for r in reports.top_faculty(curated, 1).collect()] == ["F1"]


def test_faculty_profile_includes_people_without_sections(spark, curated):
    rows = {r.faculty_key: r for r in reports.faculty_profile(curated, faculty_df(spark)).collect()}
    assert set(rows) == {"F1", "F2", "F3", "F4"}
    assert rows["F1"].section_ids == ["S01", "S02", "S04"] and rows["F1"].overloaded
    assert rows["F2"].sections == 0 and rows["F2"].hours == D("0.00") and rows["F2"].section_ids == []
    assert rows["F3"].Department == "PHYSICS" and not rows["F3"].overloaded
    assert rows["F4"].Department is None and rows["F4"].overloaded is False


def test_course_profile(spark, curated):
    rows = {r.course_key: r for r in reports.course_profile(curated, courses_df(spark)).collect()}
    assert (rows["P1"].sections, rows["P1"].hours, rows["P1"].terms, rows["P1"].instructors) == (4, D("24.35"), 2, 2)
    assert rows["B1"].sections == 0 and rows["P2"].hours == D("0.00")


def test_workload_distribution_adds_up(spark, curated):
    rows = reports.workload_distribution(curated).collect()
    by_dim = {}
    for r in rows:
        by_dim.setdefault(r.dimension, []).append(r)
    assert set(by_dim) == {"department", "term", "delivery_mode"}
    for dim_rows in by_dim.values():
        assert sum(r.sections for r in dim_rows) == 4
    assert {(r.value, r.sections) for r in by_dim["term"]} == {("T1", 3), ("T2", 1)}


def test_overload_conflict_summary(spark, curated):
    rows = {r.faculty_key: r for r in reports.overload_conflict_summary(curated).collect()}
    # F1: 14.35 hours against 8; S01 and S04 share their dates exactly, so they overlap.
    assert rows["F1"].excess_hours == D("6.35") and rows["F1"].overlap_keys == ["S01|S04"]
    assert "F3" not in rows


def test_department_utilization_counts_each_member_once(spark, curated):
    rows = {(r.Department, r.Term): r for r in reports.utilization_by_department(curated).collect()}
    t1 = rows[("PHYSICS", "T1")]
    assert (t1.hours, t1.teaching_members, t1.capacity, t1.band) == (D("22.00"), 2, 18, "red")
    assert rows[("PHYSICS", "T2")].band == "green"


def test_term_trend_follows_calendar_order(spark):
    rows = [("A1", "F1", "P1", term, "2", d(1, 6), d(2, 3)) for term in
            ["Fall 2024", "Winter 2025", "Spring 2025", "Fall 2025", "Fall 2025", "Summer 2025"]]
    rows = [(f"S{i}", *r[1:]) for i, r in enumerate(rows)]
    cur, _ = curate.curate(sections_df(spark, rows), faculty_df(spark), courses_df(spark))
    out = {r.Term: (r.prev_term, r.hours, r.change) for r in reports.term_trend(cur).collect()}
    assert out == {
        "Fall 2024": (None, D("2.00"), None),
        "Winter 2025": ("Fall 2024", D("2.00"), D("0.00")),
        "Spring 2025": ("Winter 2025", D("2.00"), D("0.00")),
        "Fall 2025": ("Spring 2025", D("4.00"), D("2.00")),
    }


def test_filters(spark, curated):
    f = reports.filter_workload
    assert f(curated).count() == 4
    assert f(curated, terms=["T2"]).count() == 1
    assert f(curated, departments=["  physics"]).count() == 4
    assert f(curated, faculty_ids=["f3 "]).count() == 1
    assert f(curated, terms=[]).count() == 0


def test_rejected_reason_counts(spark):
    _, rej = curate.curate(sections_df(spark), faculty_df(spark), courses_df(spark))
    got = {r.reason: r.sections for r in reports.rejected_reasons_summary(rej).collect()}
    assert got == {"unassigned": 4, "unknown course": 1, "bad hours": 3, "department mismatch": 2, "any": 8}


def test_availability_slots(spark):
    from teachload.sources.schemas import AVAILABILITY
    # Invented availability rows.
    rows = [
        ("F1", "Mon", "09:00", "11:00"), ("F1", "Mon", "09:00", "11:00"), ("F1 ", "MON", "9:00", "11:00"),
        ("F1", "tuesday", "13:00", "14:30"), ("F1", "Sat", "09:00", "10:00"), ("F1", "Wed", "9am", "11:00"),
        ("F2", "Fri", "12:00", "10:00"), ("F2", "Thu", None, "10:00"),
    ]
    df = spark.createDataFrame(rows, AVAILABILITY)
    for merge, f1 in ((True, (2, 2, 3.5, 2)), (False, (2, 3, 5.5, 2))):
        out = {r.faculty_key: tuple(r)[1:] for r in reports.faculty_availability(df, merge).collect()}
        assert out == {"F1": f1, "F2": (0, 0, 0.0, 2)}


@pytest.fixture(scope="module")
def big_curated(spark, data_root):
    cur, rej = jobs._curated(spark, f"{data_root}/sf0.01")
    return cur.cache(), rej


def test_reports_agree_with_curated_totals(spark, big_curated):
    cur, rej = big_curated
    n, hours = cur.agg(F.count(F.lit(1)), F.sum("Hours")).collect()[0]
    wd = reports.workload_distribution(cur).groupBy("dimension").agg(F.sum("sections"), F.sum("hours")).collect()
    assert all(r[1] == n and r[2] == hours for r in wd)
    assert reports.utilization_by_department(cur).agg(F.sum("hours")).collect()[0][0] == hours
    assert reports.faculty_term_load(cur).agg(F.sum("sections")).collect()[0][0] == n
    kpis = reports.overview_kpis(cur, spark.createDataFrame([], ISSUE_LOG)).collect()[0]
    assert (kpis.sections, kpis.scheduled_hours) == (n, hours)
    assert cur.select("SectionID").distinct().count() == n


def test_sketch_estimates_stay_within_bounds(spark, big_curated):
    cur, _ = big_curated
    exact = {(r.Department, r.Term): r for r in cur.groupBy(F.col("FacultyDept").alias("Department"), "Term").agg(
        F.count_distinct(tnorm("FacultyID")).alias("people"), F.count_distinct(tnorm("CourseCode")).alias("courses")
    ).collect()}
    for r in reports.department_term_distinct_approx(cur).collect():
        e = exact[(r.Department, r.Term)]
        for est, true in ((r.people, e.people), (r.courses, e.courses)):
            assert est == true if true < 100 else abs(est - true) <= 0.05 * true
    empty_log = spark.createDataFrame([], ISSUE_LOG)
    a = reports.overview_kpis(cur, empty_log, approximate=True).collect()[0]
    x = reports.overview_kpis(cur, empty_log).collect()[0]
    assert abs(a.faculty - x.faculty) <= 0.05 * x.faculty and abs(a.courses - x.courses) <= 0.05 * x.courses
