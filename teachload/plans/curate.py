"""Curation: the deduplicated, valid sections that every report reads.

Each of the three tables is first reduced to one row per ``tnorm`` key (see
``teachload.operators.dedupe``). A section is then rejected, with every reason that applies, when

* ``unassigned``: its FacultyID is null, blank or names no person;
* ``unknown course``: its CourseCode names no course;
* ``bad hours``: its hours are unreadable, at most 0 or above ``max_hours``;
* ``department mismatch``: both departments are non-blank and differ.

Overloads and overlaps stay, because the reports must show them. Curated and rejected rows
together are exactly the deduplicated sections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teachload.functions import is_blank, nullif_blank, parse_hours, tnorm
from teachload.operators.checks import normalized_differs
from teachload.operators.dedupe import one_per_key
from teachload.operators.joins import left_join_on_key

CURATED_COLUMNS = [
    "SectionID", "FacultyID", "CourseCode", "Term", "MeetingPattern", "Hours", "StartDate", "EndDate",
    "FacultyDept", "CourseDept", "DeliveryMode", "MaxLoadHoursPerWeek",
]

REASONS = ["unassigned", "unknown course", "bad hours", "department mismatch"]


def unique_faculty(faculty: DataFrame) -> DataFrame:
    """One faculty row per ``tnorm(FacultyID)`` (column ``_fk``), the copy curation keeps."""
    return one_per_key(faculty, tnorm("FacultyID"), "_fk")


def unique_courses(courses: DataFrame) -> DataFrame:
    """One course row per ``tnorm(CourseCode)`` (column ``_ck``), the copy curation keeps."""
    return one_per_key(courses, tnorm("CourseCode"), "_ck")


def flag_sections(
    sections: DataFrame, faculty: DataFrame, courses: DataFrame, max_hours: float = 40
) -> DataFrame:
    """Deduplicated sections with their person and course columns and a ``reasons`` array."""
    s = one_per_key(sections, tnorm("SectionID"), "_sk").drop("_sk")
    f = unique_faculty(faculty).select(
        "_fk", F.col("Department").alias("_fdept"), "MaxLoadHoursPerWeek")
    c = unique_courses(courses).select(
        "_ck", F.col("Department").alias("_cdept"), "DeliveryMode")
    j = left_join_on_key(s, f, tnorm("FacultyID"), "_fk")
    j = left_join_on_key(j, c, tnorm("CourseCode"), "_ck").withColumn("Hours", parse_hours("ScheduledHoursPerWeek"))
    h = F.col("Hours")
    checks = [
        F.col("FacultyID").isNull() | is_blank("FacultyID") | F.col("_fk").isNull(),
        F.col("_ck").isNull(),
        h.isNull() | (h <= 0) | (h > F.lit(max_hours)),
        normalized_differs(F.col("_fdept"), F.col("_cdept")),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for cond, name in zip(checks, REASONS)]),
        lambda r: r.isNotNull(),
    )
    return j.withColumn("reasons", reasons)


def curated_rows(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.size("reasons") == 0).select(
        "SectionID", "FacultyID", "CourseCode", "Term", "MeetingPattern", "Hours", "StartDate", "EndDate",
        nullif_blank(F.col("_fdept")).alias("FacultyDept"),
        nullif_blank(F.col("_cdept")).alias("CourseDept"),
        "DeliveryMode", "MaxLoadHoursPerWeek",
    )


def rejected_rows(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.size("reasons") > 0).select(
        "SectionID", "FacultyID", "CourseCode", "Term", "MeetingPattern", "ScheduledHoursPerWeek",
        "StartDate", "EndDate", "reasons",
    )


def curate(
    sections: DataFrame, faculty: DataFrame, courses: DataFrame, max_hours: float = 40
) -> tuple[DataFrame, DataFrame]:
    """(curated, rejected) as lazy DataFrames sharing one plan."""
    flagged = flag_sections(sections, faculty, courses, max_hours)
    return curated_rows(flagged), rejected_rows(flagged)


def store_flagged(
    sections: DataFrame, faculty: DataFrame, courses: DataFrame, path: str, max_hours: float = 40
) -> DataFrame:
    """The flagged sections written once to ``path`` and read back, for jobs that use them repeatedly.

    Later steps read finished files, so they neither repeat the joins nor depend on the executors
    that did them.
    """
    flagged = flag_sections(sections, faculty, courses, max_hours)
    flagged.write.mode("errorifexists").parquet(path)
    return sections.sparkSession.read.schema(flagged.schema).parquet(path)


def write_curated(
    sections: DataFrame, faculty: DataFrame, courses: DataFrame, out_dir: str, max_hours: float = 40
) -> tuple[str, str]:
    """Store the curated and rejected tables under ``out_dir``; returns their paths."""
    flagged = store_flagged(sections, faculty, courses, f"{out_dir}/flagged_sections", max_hours)
    cur, rej = f"{out_dir}/curated_sections", f"{out_dir}/rejected_sections"
    curated_rows(flagged).write.mode("errorifexists").parquet(cur)
    rejected_rows(flagged).write.mode("errorifexists").parquet(rej)
    return cur, rej
