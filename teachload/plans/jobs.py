"""Ready-to-run jobs over a folder of source tables.

Every job takes a SparkSession and the folder holding the tables (``<name>.parquet``), reads
what it needs with declared schemas and returns a DataFrame. Jobs that store results write under
a fresh folder below ``spark.checkpoint.dir`` and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from teachload.functions import rnorm, tnorm
from teachload.operators import checks, rules
from teachload.operators.availability import availability_conflicts as find_availability_conflicts
from teachload.operators.likely_keys import likely_faculty_ids as find_likely_ids
from teachload.operators.meetings import meeting_conflicts
from teachload.operators.peak_load import peak_weekly_load as find_peak_load
from teachload.plans import curate as cur
from teachload.plans import log_reports, reports, staffing
from teachload.plans.publish import publish
from teachload.plans.staffing_plan import staffing_plan as plan_staffing
from teachload.plans.validation import validation_run as run_and_log
from teachload.session import new_work_dir, ship_package
from teachload.sources.export import export_csv, read_csv_export
from teachload.sources.issue_log import IssueLog, open_exceptions as open_rows
from teachload.sources.schemas import ISSUE_LOG, ISSUES, LOG_COLUMNS, SCHEMAS
from teachload.sources.storage import is_folder, path_exists
from teachload.sources.tables import read_source, scan_table, table_path
from teachload.streaming.overlaps import start_overlap_detection
from teachload.streaming.row_checks import start_row_checks

SOURCE_TABLES = ["faculty", "courses", "availability", "assignments"]


def _t(spark: SparkSession, tables_dir: str, *names: str):
    out = [scan_table(spark, tables_dir, n) for n in names]
    return out[0] if len(out) == 1 else out


def _curated(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The curated and the rejected sections, made from the source tables."""
    return cur.curate(*_t(spark, tables_dir, "assignments", "faculty", "courses"))


def _curated_rows(spark: SparkSession, tables_dir: str, curated: str | None = None) -> DataFrame:
    """The curated sections: read from the folder ``curated`` if given, else made from the source tables."""
    return _curated(spark, tables_dir)[0] if curated is None else spark.read.parquet(curated)


def _seeded_log(spark: SparkSession, tables_dir: str) -> IssueLog:
    """A working issue log whose first segment is the stored ``issue_log`` table (not copied).

    Without a stored log the working log starts empty.
    """
    seed = table_path(tables_dir, "issue_log")
    return IssueLog.create(spark, new_work_dir(spark, "issue-log"), seed=seed if path_exists(spark, seed) else None)


# -- inspection -----------------------------------------------------------------------------

def profile_columns(spark: SparkSession, tables_dir: str, like: str = "%") -> DataFrame:
    """Type, rows, nulls, blanks and distinct values of every matching column of the source and log tables."""
    names = ["faculty", "courses", "availability", "assignments", "issue_log", "issue_reviews", "allowed_dept_pairs"]
    return checks.profile_columns({n: scan_table(spark, tables_dir, n) for n in names}, like)


def duplicate_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person ids and course codes listed more than once, and whether their copies differ."""
    f, c = _t(spark, tables_dir, "faculty", "courses")
    return checks.dimension_duplicates(f, tnorm("FacultyID"), "faculty").unionByName(
        checks.dimension_duplicates(c, tnorm("CourseCode"), "courses"))


def duplicate_key_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyed table: keys listed more than once and the surplus rows they add."""
    s, f, c = _t(spark, tables_dir, "assignments", "faculty", "courses")
    return (
        checks.duplicate_key_count(s, rnorm("SectionID"), "assignments")
        .unionByName(checks.duplicate_key_count(f, tnorm("FacultyID"), "faculty"))
        .unionByName(checks.duplicate_key_count(c, tnorm("CourseCode"), "courses"))
    )


def blank_faculty_refs(spark: SparkSession, tables_dir: str, include_null: bool = True) -> DataFrame:
    """Assignment rows whose person id is blank (and, by default, null)."""
    return checks.blank_keys(_t(spark, tables_dir, "assignments"), "FacultyID", include_null).select(
        "SectionID", "FacultyID")


def orphan_course_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course codes used by sections but missing from the catalogue, with section counts."""
    s, c = _t(spark, tables_dir, "assignments", "courses")
    return checks.orphan_keys(s, c, "CourseCode").groupBy("CourseCode").agg(F.count(F.lit(1)).alias("sections"))


def orphan_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Availability rows of null, blank or unknown person ids, counted per raw id."""
    a, f = _t(spark, tables_dir, "availability", "faculty")
    orphans = checks.orphan_keys(a, f, "FacultyID", include_blank=True)
    return orphans.groupBy("FacultyID").agg(F.count(F.lit(1)).alias("slots"))


def classify_faculty_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every assignment row's person reference labelled Known, Missing or Invalid."""
    s, f = _t(spark, tables_dir, "assignments", "faculty")
    return checks.classify_references(s, f, "FacultyID").select("SectionID", "FacultyID", "reference")


def candidate_section_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person, the section pairs an overlap check must compare (counted, not listed)."""
    return checks.candidate_pair_counts(_t(spark, tables_dir, "assignments"))


def enrich_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each section joined to its person and course rows, with both raw departments."""
    s, f, c = _t(spark, tables_dir, "assignments", "faculty", "courses")
    return checks.enrich_sections(s, f, c)


def valid_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignment rows usable for overlap checks: a person id and a non-empty date range."""
    return checks.valid_intervals(_t(spark, tables_dir, "assignments")).select(
        "SectionID", "FacultyID", "StartDate", "EndDate")


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` assignment rows in a repeatable order, for inspection."""
    return checks.preview(_t(spark, tables_dir, "assignments"), n)


def intake_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each source unchanged under a work folder and report rows and key counts of what was stored.

    A source is ``<name>.parquet`` or, failing that, ``<name>.csv`` (header row), read with its
    declared schema either way.
    """
    out = new_work_dir(spark, "intake")
    stats = None
    for name in SOURCE_TABLES:
        path = f"{out}/{name}"
        read_source(spark, tables_dir, name).write.parquet(path)
        st = checks.key_stats(spark.read.schema(SCHEMAS[name]).parquet(path), name)
        stats = st if stats is None else stats.unionByName(st)
    return stats


# -- rules ------------------------------------------------------------------------------------

def overload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overload findings: summed weekly hours above the person's limit."""
    s, f = _t(spark, tables_dir, "assignments", "faculty")
    return rules.overload(s, f)


def overload_by_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overload findings per term."""
    s, f = _t(spark, tables_dir, "assignments", "faculty")
    return rules.overload(s, f, by=["Term"])


def overload_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overload findings with repeated faculty rows collapsed first."""
    s, f = _t(spark, tables_dir, "assignments", "faculty")
    return rules.overload(s, f, dedupe_dimensions=True)


def overload_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The assignment rows behind each overload finding."""
    s, f = _t(spark, tables_dir, "assignments", "faculty")
    return rules.overload_drilldown(s, f)


def unassigned_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unassigned findings: null, blank or unknown person ids."""
    s, f = _t(spark, tables_dir, "assignments", "faculty")
    return rules.unassigned(s, f)


def unassigned_by_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unassigned findings keyed by the section."""
    s, f = _t(spark, tables_dir, "assignments", "faculty")
    return rules.unassigned(s, f, row_key="SectionID")


def department_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DepartmentMismatch findings: person's and course's departments differ."""
    s, f, c = _t(spark, tables_dir, "assignments", "faculty", "courses")
    return rules.department_mismatch(s, f, c)


def department_mismatch_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DepartmentMismatch findings with repeated faculty and course rows collapsed first."""
    s, f, c = _t(spark, tables_dir, "assignments", "faculty", "courses")
    return rules.department_mismatch(s, f, c, dedupe_dimensions=True)


def department_mismatch_allowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DepartmentMismatch findings minus the permitted department pairs."""
    s, f, c, a = _t(spark, tables_dir, "assignments", "faculty", "courses", "allowed_dept_pairs")
    return rules.department_mismatch(s, f, c, allowed=a)


def duplicate_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DuplicateSection findings: section ids on more than one row."""
    return rules.duplicate_sections(_t(spark, tables_dir, "assignments"))


def time_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TimeOverlap findings: pairs of one person's sections with overlapping dates."""
    return rules.time_overlaps(_t(spark, tables_dir, "assignments"))


def time_overlaps_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TimeOverlap findings whose pair is not logged yet."""
    s, log = _t(spark, tables_dir, "assignments", "issue_log")
    return rules.new_time_overlaps(s, log)


def bad_hours(spark: SparkSession, tables_dir: str, max_hours: float = 40) -> DataFrame:
    """BadHours findings: hours unreadable, not positive or above ``max_hours``."""
    return rules.bad_hours(_t(spark, tables_dir, "assignments"), max_hours)


def term_date_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TermDateMismatch findings: start dates outside their term's season."""
    return rules.term_date_mismatch(_t(spark, tables_dir, "assignments"))


def run_all_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five coded rules as one set of findings."""
    s, f, c = _t(spark, tables_dir, "assignments", "faculty", "courses")
    return rules.run_validations(s, f, c)


def run_all_rules_with_bad_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five coded rules and BadHours as one set of findings."""
    s, f, c = _t(spark, tables_dir, "assignments", "faculty", "courses")
    return rules.run_validations(s, f, c, include_bad_hours=True)


# -- validation runs and the log ----------------------------------------------------------------

def validation_run(spark: SparkSession, tables_dir: str, run_at: dt.datetime | str | None = None) -> DataFrame:
    """One scheduled run: the five rules appended to a working copy of the log; returns the new rows."""
    s, f, c = _t(spark, tables_dir, "assignments", "faculty", "courses")
    return run_and_log(s, f, c, _seeded_log(spark, tables_dir), run_at)


def validation_rerun(
    spark: SparkSession, tables_dir: str, run_at_1: dt.datetime | str | None = None,
    run_at_2: dt.datetime | str | None = None,
) -> DataFrame:
    """Two runs on unchanged inputs; returns what the second appends."""
    s, f, c = _t(spark, tables_dir, "assignments", "faculty", "courses")
    log = _seeded_log(spark, tables_dir)
    run_and_log(s, f, c, log, run_at_1)
    return run_and_log(s, f, c, log, run_at_2)


def validation_run_idempotent(spark: SparkSession, tables_dir: str, run_at: dt.datetime | str | None = None) -> DataFrame:
    """A run that appends only findings not yet logged; returns the new rows."""
    s, f, c = _t(spark, tables_dir, "assignments", "faculty", "courses")
    return run_and_log(s, f, c, _seeded_log(spark, tables_dir), run_at, idempotent=True)


def validation_run_allowed(spark: SparkSession, tables_dir: str, run_at: dt.datetime | str | None = None) -> DataFrame:
    """A run with the department allow-list in force; returns the new rows."""
    s, f, c, a = _t(spark, tables_dir, "assignments", "faculty", "courses", "allowed_dept_pairs")
    return run_and_log(s, f, c, _seeded_log(spark, tables_dir), run_at, allowed=a)


def close_reviewed_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply reviews to a working copy of the log (new snapshot) and quarantine invalid reviews."""
    log = _seeded_log(spark, tables_dir)
    reviews = _t(spark, tables_dir, "issue_reviews")
    current = log.read()
    log_reports.invalid_reviews(reviews, current).write.parquet(f"{log.root}/_quarantined_reviews")
    return log.replace(log_reports.apply_reviews(current, reviews))


def reset_issue_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty a working copy of the log, keeping schema and IssueID high-water mark."""
    return _seeded_log(spark, tables_dir).reset()


def open_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows with Status exactly 'Open'."""
    return open_rows(_t(spark, tables_dir, "issue_log"))


def exception_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue counts by rule, severity and status."""
    return log_reports.exception_summary(_t(spark, tables_dir, "issue_log"))


def log_summary_upkeep(spark: SparkSession, tables_dir: str, run_at: dt.datetime | str | None = None) -> DataFrame:
    """The summary stored with a working copy of the log: at first, after the reviews and after a validation run."""
    log = _seeded_log(spark, tables_dir)
    s, f, c, reviews = _t(spark, tables_dir, "assignments", "faculty", "courses", "issue_reviews")
    at = lambda stage: log.summary().select(F.lit(stage).alias("stage"), "*")
    stored = at("stored")
    log.replace(log_reports.apply_reviews(log.read(), reviews))
    reviewed = at("reviewed")
    run_and_log(s, f, c, log, run_at)
    return stored.unionByName(reviewed).unionByName(at("appended"))


def recurring_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings logged more than once, with first and last detection."""
    return log_reports.recurring_issues(_t(spark, tables_dir, "issue_log"))


def stale_overlap_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open overlap findings that today's assignments no longer produce."""
    log, s = _t(spark, tables_dir, "issue_log", "assignments")
    return log_reports.stale_overlap_issues(log, rules.time_overlaps(s))


def issue_runs_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings per detection date and rule."""
    return log_reports.issue_runs_trend(_t(spark, tables_dir, "issue_log"))


def issue_resolution_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule: reviewed and closed issues and days from detection to closing."""
    log, r = _t(spark, tables_dir, "issue_log", "issue_reviews")
    return log_reports.issue_resolution_summary(log, r)


def open_issue_age(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Open issues per rule and the age of the oldest as of ``as_of`` (default now)."""
    return log_reports.open_issue_age(_t(spark, tables_dir, "issue_log"), as_of)


def department_exception_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open issues per department reached through the finding's person, and rule."""
    log, s, f = _t(spark, tables_dir, "issue_log", "assignments", "faculty")
    return log_reports.department_exception_drilldown(log, s, f)


def invalid_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews that cannot be applied to the log, with the reason."""
    r, log = _t(spark, tables_dir, "issue_reviews", "issue_log")
    return log_reports.invalid_reviews(r, log)


def export_exceptions_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the open exceptions as CSV and return them as read back."""
    path = export_csv(open_rows(_t(spark, tables_dir, "issue_log")), new_work_dir(spark, "open-exceptions") + "/csv")
    return read_csv_export(spark, path, ISSUE_LOG)


def export_department_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One CSV folder per department (``Department=<name>``; rows without one in the null folder)."""
    log, s, f = _t(spark, tables_dir, "issue_log", "assignments", "faculty")
    rows = log_reports.issue_departments(log, s, f)
    path = export_csv(rows, new_work_dir(spark, "department-exceptions") + "/csv", partition_by=["Department"])
    schema = T.StructType([*ISSUE_LOG.fields, T.StructField("Department", T.StringType())])
    return read_csv_export(spark, path, schema).select("Department", *LOG_COLUMNS)


# -- curation and reports ---------------------------------------------------------------------
#
# Reports on curated sections make these from the source tables, or read them from a folder that
# ``write_curated`` stored, named by ``curated``. Dashboards with several pages should store them once.

def curate_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the curated and rejected sections; returns the curated rows as stored."""
    s, f, c = _t(spark, tables_dir, "assignments", "faculty", "courses")
    cur_path, _ = cur.write_curated(s, f, c, new_work_dir(spark, "curated"))
    return spark.read.parquet(cur_path)


def rejected_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated sections curation rejects, raw columns plus every reason that applies."""
    return _curated(spark, tables_dir)[1]


def rejected_reasons_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected sections per reason, plus 'any'."""
    return reports.rejected_reasons_summary(_curated(spark, tables_dir)[1])


def overview_kpis(spark: SparkSession, tables_dir: str, curated: str | None = None) -> DataFrame:
    """Headline figures: curated sections, hours, people, courses, open exceptions."""
    return reports.overview_kpis(_curated_rows(spark, tables_dir, curated), _t(spark, tables_dir, "issue_log"))


def overview_kpis_approx(spark: SparkSession, tables_dir: str, curated: str | None = None) -> DataFrame:
    """Headline figures with sketch-based distinct counts."""
    return reports.overview_kpis(_curated_rows(spark, tables_dir, curated), _t(spark, tables_dir, "issue_log"), approximate=True)


def workload_distribution(spark: SparkSession, tables_dir: str, curated: str | None = None) -> DataFrame:
    """Curated sections and hours by department, term and delivery mode."""
    return reports.workload_distribution(_curated_rows(spark, tables_dir, curated))


def top_faculty(spark: SparkSession, tables_dir: str, n: int = 10, curated: str | None = None) -> DataFrame:
    """The ``n`` people with the most curated hours."""
    return reports.top_faculty(_curated_rows(spark, tables_dir, curated), n)


def faculty_profile(spark: SparkSession, tables_dir: str, curated: str | None = None) -> DataFrame:
    """Per person: curated sections, hours against limit, overload flag."""
    return reports.faculty_profile(_curated_rows(spark, tables_dir, curated), _t(spark, tables_dir, "faculty"))


def faculty_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person: available weekdays, slots and weekly hours."""
    return reports.faculty_availability(_t(spark, tables_dir, "availability"))


def course_profile(spark: SparkSession, tables_dir: str, curated: str | None = None) -> DataFrame:
    """Per course: attributes with curated sections, hours, terms and instructors."""
    return reports.course_profile(_curated_rows(spark, tables_dir, curated), _t(spark, tables_dir, "courses"))


def faculty_term_load(spark: SparkSession, tables_dir: str, curated: str | None = None) -> DataFrame:
    """Curated hours and sections per person and term."""
    return reports.faculty_term_load(_curated_rows(spark, tables_dir, curated))


def utilization_by_faculty(spark: SparkSession, tables_dir: str, curated: str | None = None) -> DataFrame:
    """Percent of weekly limit per person and term, with a band."""
    return reports.utilization_by_faculty(_curated_rows(spark, tables_dir, curated))


def utilization_by_department(spark: SparkSession, tables_dir: str, curated: str | None = None) -> DataFrame:
    """Percent of teaching capacity per department and term, with a band."""
    return reports.utilization_by_department(_curated_rows(spark, tables_dir, curated))


def overload_conflict_summary(spark: SparkSession, tables_dir: str, curated: str | None = None) -> DataFrame:
    """Per person: hours above the limit and overlapping section pairs."""
    if curated is None:  # the hours and the pairs both need them
        curated = new_work_dir(spark, "conflict-summary")
        _curated(spark, tables_dir)[0].write.option("compression", "zstd").parquet(curated)
    return reports.overload_conflict_summary(_curated_rows(spark, tables_dir, curated))


def unassigned_by_department_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and invalid person references by course department and term."""
    s, f, c = _t(spark, tables_dir, "assignments", "faculty", "courses")
    return reports.unassigned_by_department_term(s, f, c)


def term_trend(spark: SparkSession, tables_dir: str, curated: str | None = None) -> DataFrame:
    """Curated hours per department and term with the change from the previous term."""
    return reports.term_trend(_curated_rows(spark, tables_dir, curated))


def filter_workload(
    spark: SparkSession, tables_dir: str, terms: list[str] | None = None,
    departments: list[str] | None = None, faculty_ids: list[str] | None = None, curated: str | None = None,
) -> DataFrame:
    """Curated sections filtered by terms, departments and people."""
    return reports.filter_workload(_curated_rows(spark, tables_dir, curated), terms, departments, faculty_ids)


def department_term_distinct_approx(spark: SparkSession, tables_dir: str, curated: str | None = None) -> DataFrame:
    """Per department and term: sections and estimated distinct people and courses."""
    return reports.department_term_distinct_approx(_curated_rows(spark, tables_dir, curated))


def section_meeting_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of one person's sections that meet on the same weekday at the same time."""
    return meeting_conflicts(_t(spark, tables_dir, "assignments"))


def unassigned_section_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unassigned section by course department and term, with what is needed to staff it."""
    s, f, c = _t(spark, tables_dir, "assignments", "faculty", "courses")
    return reports.unassigned_section_list(s, f, c)


def course_workload(spark: SparkSession, tables_dir: str, curated: str | None = None) -> DataFrame:
    """Curated sections and hours of each course by term and person."""
    return reports.course_workload(_curated_rows(spark, tables_dir, curated))


def department_term_monitor(spark: SparkSession, tables_dir: str, curated: str | None = None) -> DataFrame:
    """Percent load, double-booked and unassigned sections per department and term."""
    s, f, c = _t(spark, tables_dir, "assignments", "faculty", "courses")
    if curated is None:
        curated, _ = cur.write_curated(s, f, c, new_work_dir(spark, "monitor"))
    return reports.department_term_monitor(_curated_rows(spark, tables_dir, curated), s, f, c)


def publish_dashboards(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the curated sections and nine report tables made from them; lists the tables with their totals."""
    s, f, c = _t(spark, tables_dir, "assignments", "faculty", "courses")
    return publish(s, f, c, out_dir or new_work_dir(spark, "dashboards"))


def availability_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sections that meet outside the stated availability of their person."""
    s, a, f = _t(spark, tables_dir, "assignments", "availability", "faculty")
    return find_availability_conflicts(s, a, f)


def staffing_shortlist(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` best people for every unassigned section that could be staffed."""
    ship_package(spark.sparkContext)
    s, f, c, a = _t(spark, tables_dir, "assignments", "faculty", "courses", "availability")
    flagged = cur.store_flagged(s, f, c, new_work_dir(spark, "staffing"))
    return staffing.staffing_shortlist(flagged, f, a, k)


def staffing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every open section with the person who gets it in one plan for all of them."""
    ship_package(spark.sparkContext)
    s, f, c, a = _t(spark, tables_dir, "assignments", "faculty", "courses", "availability")
    work = new_work_dir(spark, "staffing-plan")
    return plan_staffing(cur.store_flagged(s, f, c, f"{work}/flagged"), f, a, work)


def peak_weekly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person the highest weekly hours at any one time and the days above the limit."""
    return find_peak_load(*_t(spark, tables_dir, "assignments", "faculty"))


def likely_faculty_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known person ids one typing error away from those that name nobody."""
    return find_likely_ids(*_t(spark, tables_dir, "assignments", "faculty"))


def cross_department_teaching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teaching across each pair of departments, beside the allow-list."""
    return rules.cross_department_teaching(*_t(spark, tables_dir, "assignments", "faculty", "courses", "allowed_dept_pairs"))


def issue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Today's findings of all six rules against the log: new, open, returned or resolved."""
    s, f, c, log = _t(spark, tables_dir, "assignments", "faculty", "courses", "issue_log")
    findings = rules.run_validations(s, f, c, include_bad_hours=True)
    names = ["Overload", "Unassigned", "DepartmentMismatch", "DuplicateSection", "TimeOverlap", "BadHours"]
    return log_reports.issue_reconciliation(findings, log, names)


# -- streaming --------------------------------------------------------------------------------

def _stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern that stream one table, stored as one file or as a folder of parts."""
    path = table_path(tables_dir, name)
    return (path, "*.parquet") if is_folder(spark, path) else (tables_dir, f"{name}.parquet")


def streaming_row_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the assignments table through the row checks; returns the sink."""
    work = new_work_dir(spark, "stream-row-checks")
    source, pattern = _stream_source(spark, tables_dir, "assignments")
    q = start_row_checks(spark, source, _t(spark, tables_dir, "faculty"), f"{work}/sink", f"{work}/checkpoint", pattern)
    q.awaitTermination()
    return spark.read.schema(ISSUES).parquet(f"{work}/sink")


def streaming_overlap_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the assignments table through the overlap detection; returns the sink."""
    work = new_work_dir(spark, "stream-overlaps")
    source, pattern = _stream_source(spark, tables_dir, "assignments")
    q = start_overlap_detection(spark, source, f"{work}/sink", f"{work}/checkpoint", pattern)
    q.awaitTermination()
    return spark.read.schema(ISSUES).parquet(f"{work}/sink")
