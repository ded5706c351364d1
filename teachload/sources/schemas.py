"""Declared schemas of the source tables and the issue log.

Sources are always read with these schemas, never inferred, so that dirty values (padded ids,
unparseable hours, empty strings) reach the rules unchanged. Hours stay text on purpose.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DateType()
TS = T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FACULTY = _schema(
    ("FacultyID", S), ("FirstName", S), ("LastName", S), ("FullName", S), ("Department", S),
    ("Rank", S), ("EmployeeType", S), ("Campus", S), ("MaxLoadHoursPerWeek", I), ("Email", S),
)

COURSES = _schema(
    ("CourseCode", S), ("CourseName", S), ("Department", S), ("Credits", I),
    ("ContactHoursPerWeek", I), ("Term", S), ("DeliveryMode", S),
)

AVAILABILITY = _schema(
    ("FacultyID", S), ("Day", S), ("AvailableStart", S), ("AvailableEnd", S),
)

ASSIGNMENTS = _schema(
    ("SectionID", S), ("FacultyID", S), ("CourseCode", S), ("Term", S), ("MeetingPattern", S),
    ("ScheduledHoursPerWeek", S), ("StartDate", D), ("EndDate", D),
)

ISSUE_LOG = _schema(
    ("IssueID", L), ("RuleName", S), ("Severity", S), ("TableName", S), ("RowKey", S),
    ("Details", S), ("DetectedOn", TS), ("Status", S),
)

ISSUE_REVIEWS = _schema(
    ("IssueID", L), ("Status", S), ("ReviewedOn", TS), ("ReviewedBy", S), ("Comment", S),
)

ALLOWED_DEPT_PAIRS = _schema(
    ("FacultyDepartment", S), ("CourseDepartment", S), ("Reason", S),
)

# The findings a rule returns before they are logged.
ISSUES = _schema(
    ("RuleName", S), ("Severity", S), ("TableName", S), ("RowKey", S), ("Details", S),
)

ISSUE_COLUMNS = [f.name for f in ISSUES.fields]
LOG_COLUMNS = [f.name for f in ISSUE_LOG.fields]

SCHEMAS = {
    "faculty": FACULTY,
    "courses": COURSES,
    "availability": AVAILABILITY,
    "assignments": ASSIGNMENTS,
    "issue_log": ISSUE_LOG,
    "issue_reviews": ISSUE_REVIEWS,
    "allowed_dept_pairs": ALLOWED_DEPT_PAIRS,
}

# The table that every coded rule reports on.
SECTIONS_TABLE = "campus_sections_assignments"
