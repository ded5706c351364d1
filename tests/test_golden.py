"""The rules, curation and utilisation on the hand-made fixture, compared string for string."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

from teachload.operators import rules
from teachload.plans import curate, reports
from teachload.session import new_work_dir
from tests.fixture_data import courses_df, faculty_df, sections_df

EXPECTED = collections.Counter({
    ("Overload", "F1", "Assigned 8.35 > Maxload 8"): 1,
    ("Overload", "F2", "Assigned 14.00 > Maxload 12"): 1,
    ("Unassigned", None, "Missing Faculty ID"): 1,
    ("Unassigned", "", "Missing Faculty ID"): 1,
    ("Unassigned", "ZZ", "Invalid FacultyID: ZZ (not found in campus_faculty)"): 3,
    ("DepartmentMismatch", "S03", "FacultyDept=PHYSICS; CourseDept=BIOLOGY; FacultyID=f1 ; CourseCode=B1"): 1,
    ("DepartmentMismatch", "S05", "FacultyDept=BIOLOGY; CourseDept=PHYSICS; FacultyID=F2; CourseCode=P2"): 4,
    ("DuplicateSection", "S10", "SectionID appears 2 times"): 1,
    ("TimeOverlap", "S01|S03", "FacultyID=F1; A=S01 [2025-01-06 - 2025-02-03]; B=S03 [2025-01-20 - 2025-01-27]"): 1,
    ("TimeOverlap", "S09|S10", "FacultyID=ZZ; A=S09 [2025-01-06 - 2025-02-03]; B=S10 [2025-01-13 - 2025-01-20]"): 2,
})

SEVERITY = {"Overload": "High", "Unassigned": "High", "DepartmentMismatch": "Medium",
            "DuplicateSection": "Medium", "TimeOverlap": "High"}


def _triples(df):
    return collections.Counter((r.RuleName, r.RowKey, r.Details) for r in df.collect())


def test_five_rules_give_sixteen_findings(spark):
    out = rules.run_validations(sections_df(spark), faculty_df(spark), courses_df(spark))
    rows = out.collect()
    assert len(rows) == 16
    assert _triples(out) == EXPECTED
    assert all(r.Severity == SEVERITY[r.RuleName] for r in rows)
    assert {r.TableName for r in rows} == {"campus_sections_assignments"}


def test_bad_hours_flags_unreadable_negative_and_null(spark):
    out = rules.bad_hours(sections_df(spark))
    assert sorted((r.RowKey, r.Details) for r in out.collect()) == [
        ("S03", "Bad hours: n/a"), ("S11", "Bad hours: -1"), ("S12", "Bad hours: ")]


def test_overload_options(spark):
    s, f = sections_df(spark), faculty_df(spark)
    assert [r.RowKey for r in rules.overload(s, f, dedupe_dimensions=True).collect()] == ["F1"]
    by_term = rules.overload(s, f, by=["Term"]).collect()
    assert [(r.RowKey, r.Term, r.Details) for r in by_term] == [("F2", "T1", "Assigned 14.00 > Maxload 12")]


def test_unassigned_keyed_by_section(spark):
    out = rules.unassigned(sections_df(spark), faculty_df(spark), row_key="SectionID")
    assert sorted(r.RowKey for r in out.collect()) == ["S07", "S08", "S09", "S10", "S10"]


def test_overload_drilldown_sums_to_the_finding(spark):
    rows = rules.overload_drilldown(sections_df(spark), faculty_df(spark)).collect()
    f1 = [r for r in rows if r.RowKey == "F1"]
    assert sorted(r.SectionID for r in f1) == ["S01", "S02", "S03"]
    assert sum(r.hours for r in f1 if r.hours is not None) == decimal.Decimal("8.35")
    assert len([r for r in rows if r.RowKey == "F2"]) == 2  # F2 is listed twice


def test_curation_keeps_four_sections(spark):
    cur, rej = curate.curate(sections_df(spark), faculty_df(spark), courses_df(spark))
    assert sorted(r.SectionID for r in cur.collect()) == ["S01", "S02", "S04", "S06"]
    reasons = {r.SectionID: set(r.reasons) for r in rej.collect()}
    assert reasons["S03"] == {"bad hours", "department mismatch"}
    assert reasons["S12"] == {"unknown course", "bad hours"}
    assert reasons["S07"] == {"unassigned"}
    # Curated and rejected together are the deduplicated sections (S10 once).
    assert cur.count() + rej.count() == 12


def test_utilization_bands(spark):
    cur, _ = curate.curate(sections_df(spark), faculty_df(spark), courses_df(spark))
    bands = {(r.faculty_key, r.Term): r.band for r in reports.utilization_by_faculty(cur).collect()}
    assert bands == {("F1", "T1"): "red", ("F1", "T2"): "green", ("F3", "T1"): "yellow"}


def test_term_date_mismatch(spark):
    rows = [
        ("T1", "F1", "P1", "Fall 2024", "3", dt.date(2024, 9, 5), dt.date(2024, 12, 1)),
        ("T2", "F1", "P1", "Fall 2024", "3", dt.date(2024, 11, 2), dt.date(2024, 12, 1)),   # late, inside
        ("T3", "F1", "P1", "Fall 2024", "3", dt.date(2025, 1, 10), dt.date(2025, 4, 1)),    # next term
        ("T4", "F1", "P1", "Spring 2025", "3", dt.date(2035, 5, 7), dt.date(2035, 8, 1)),   # ten years off
        ("T5", "F1", "P1", "Summer 2025", "3", dt.date(2025, 7, 1), dt.date(2025, 8, 1)),   # unreadable term
        ("T6", "F1", "P1", None, "3", dt.date(2025, 7, 1), dt.date(2025, 8, 1)),
        ("T7", "F1", "P1", "Winter 2025", "3", None, None),
    ]
    out = rules.term_date_mismatch(sections_df(spark, rows)).collect()
    assert sorted((r.RowKey, r.Details) for r in out) == [
        ("T3", "Term=Fall 2024; StartDate=2025-01-10"), ("T4", "Term=Spring 2025; StartDate=2035-05-07")]
