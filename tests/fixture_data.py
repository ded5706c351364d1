"""A small hand-made campus data set with one planted problem per row (all values invented)."""

from __future__ import annotations

import datetime as dt

from teachload.sources.schemas import ASSIGNMENTS, COURSES, FACULTY


def d(month: int, day: int) -> dt.date:
    return dt.date(2025, month, day)


FACULTY_ROWS = [
    ("F1", "Physics", 8),
    ("F2", "Biology", 12),
    ("F2", "Biology", 12),
    ("F3", " physics ", 10),
    ("F4", None, None),
]

COURSE_ROWS = [("P1", "Physics"), ("B1", "Biology"), ("P2", "Physics"), ("P2", "Physics")]

# SectionID, FacultyID, CourseCode, Term, Hours, Start, End
SECTION_ROWS = [
    ("S01", "F1", "P1", "T1", "6", d(1, 6), d(2, 3)),
    ("S02", "F1", "P1", "T2", "2.345", d(2, 3), d(3, 3)),
    ("S03", "f1 ", "B1", "T1", "n/a", d(1, 20), d(1, 27)),
    ("S04", " F1", "P1", "T1", "6", d(1, 6), d(2, 3)),
    ("S05", "F2", "P2", "T1", "7", d(1, 6), d(2, 3)),
    ("S06", "F3", "P1", "T1", "10", d(1, 13), d(1, 13)),
    ("S07", None, "P1", "T1", "3", d(1, 6), d(2, 3)),
    ("S08", "", "P1", "T1", "3", d(1, 6), d(2, 3)),
    ("S09", "ZZ", "P1", "T1", "3", d(1, 6), d(2, 3)),
    ("S10", "ZZ", "P1", "T1", "3", d(1, 13), d(1, 20)),
    ("S10", "ZZ", "P1", "T1", "3", d(1, 13), d(1, 20)),
    ("S11", "F4", "B1", "T1", "-1", None, None),
    ("S12", "F3", "QQ", "T1", None, d(1, 6), d(2, 3)),
]


def faculty_df(spark, rows=FACULTY_ROWS):
    full = [(fid, None, None, f"Name {fid}", dept, None, "Full-Time", None, mx, None) for fid, dept, mx in rows]
    return spark.createDataFrame(full, FACULTY)


def courses_df(spark, rows=COURSE_ROWS):
    full = [(code, f"Course {code}", dept, 3, 3, None, "Online") for code, dept in rows]
    return spark.createDataFrame(full, COURSES)


def sections_df(spark, rows=SECTION_ROWS):
    full = [(sid, fid, code, term, None, hours, start, end) for sid, fid, code, term, hours, start, end in rows]
    return spark.createDataFrame(full, ASSIGNMENTS)
