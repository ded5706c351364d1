"""Edge cases of reports and of issue numbering."""

from __future__ import annotations

from teachload.operators.checks import profile_columns
from teachload.plans import reports
from teachload.session import new_work_dir


def test_profile_without_matching_column_is_empty(spark):
    df = profile_columns({"t": spark.range(3)}, like="zzz%")
    assert df.columns[0] == "table_name" and len(df.columns) == 7 and df.count() == 0


def test_term_with_line_break_is_no_term(spark):
    df = spark.createDataFrame([("Fall 2024",), ("Fall 2024\n",)], "t string")
    assert df.where(df.t.rlike(reports.TERM_PATTERN)).count() == 1


def test_nothing_rejected_counts_zero(spark):
    rejected = spark.createDataFrame([], "reasons array<string>")
    assert [tuple(r) for r in reports.rejected_reasons_summary(rejected).collect()] == [("any", 0)]


def test_only_exact_repeats_of_a_slot_count_once(spark):
    slot = ("F1", "Mon", "09:00", "10:00")
    df = spark.createDataFrame([slot, slot, ("F1 ", *slot[1:])], "FacultyID string, Day string, AvailableStart string, AvailableEnd string")
    assert reports.faculty_availability(df).first().slots == 2
    assert reports.faculty_availability(df, merge_spellings=True).first().slots == 1
