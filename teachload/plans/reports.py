"""Dashboard reports as DataFrames.

Most reports read the curated sections (``teachload.plans.curate``). Term comes from the section,
DeliveryMode from the course and Department from the person, except where a report says it uses
the course's department. Every report is an aggregation that Spark computes partially before
its shuffle, so a busy person, course or department never gathers its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from teachload.functions import nullif_blank, tnorm
from teachload.operators.availability import slot
from teachload.operators.checks import classify_references
from teachload.operators.intervals import DEFAULT_BIN_DAYS, overlap_pairs
from teachload.operators.joins import left_join_on_key
from teachload.operators.meetings import count_in_conflict
from teachload.operators.checks import usable_interval
from teachload.plans.curate import unique_courses, unique_faculty

HOURS_SUM = "decimal(20,2)"

# Accuracy of the distinct-count sketches: 2^14 buckets give about 0.8% standard error, so the
# 5% bound holds with a wide margin, and small sets are counted exactly.
SKETCH_LG_K = 14


def _zero_hours():
    return F.lit(0).cast(HOURS_SUM)


def _sum_hours(c="Hours"):
    return F.sum(c).cast(HOURS_SUM)


def _approx_distinct(c):
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_LG_K)).cast("bigint")


def overview_kpis(curated: DataFrame, log: DataFrame, approximate: bool = False) -> DataFrame:
    """One row: curated sections, scheduled hours, distinct people and courses, open exceptions.

    Both inputs are tagged and unioned, so a single aggregation produces the row (no join).
    With ``approximate`` the two distinct counts use HLL sketches instead of exact distincts.
    """
    c = curated.select(
        F.lit(True).alias("_cur"), "Hours", tnorm("FacultyID").alias("_f"), tnorm("CourseCode").alias("_c"),
        F.lit(False).alias("_open"))
    o = log.select(
        F.lit(False).alias("_cur"), F.lit(None).cast("decimal(10,2)").alias("Hours"),
        F.lit(None).cast("string").alias("_f"), F.lit(None).cast("string").alias("_c"),
        (F.col("Status") == "Open").alias("_open"))
    u = c.unionByName(o)
    distinct = _approx_distinct if approximate else F.count_distinct
    return u.agg(
        F.count_if("_cur").cast("bigint").alias("sections"),
        F.coalesce(_sum_hours(), _zero_hours()).alias("scheduled_hours"),
        distinct(F.col("_f")).cast("bigint").alias("faculty"),
        distinct(F.col("_c")).cast("bigint").alias("courses"),
        F.count_if(F.coalesce("_open", F.lit(False))).cast("bigint").alias("open_exceptions"),
    )


def workload_distribution(curated: DataFrame) -> DataFrame:
    """Sections and hours by person's department, by term and by delivery mode, in one pass."""
    g = curated.groupingSets([["FacultyDept"], ["Term"], ["DeliveryMode"]], "FacultyDept", "Term", "DeliveryMode").agg(
        F.count(F.lit(1)).alias("sections"), _sum_hours().alias("hours"),
        F.grouping_id().alias("_gid"))
    # grouping_id bits are (FacultyDept, Term, DeliveryMode); the grouped column has bit 0.
    dim = F.when(F.col("_gid") == 3, "department").when(F.col("_gid") == 5, "term").otherwise("delivery_mode")
    value = F.when(F.col("_gid") == 3, F.col("FacultyDept")).when(F.col("_gid") == 5, F.col("Term")).otherwise(
        F.col("DeliveryMode"))
    return g.select(dim.alias("dimension"), value.alias("value"), "sections", "hours")


def faculty_term_load(curated: DataFrame) -> DataFrame:
    """Hours and sections per person (``tnorm``) and term."""
    return curated.groupBy(tnorm("FacultyID").alias("faculty_key"), "Term").agg(
        F.count(F.lit(1)).alias("sections"), _sum_hours().alias("hours"),
        F.max("MaxLoadHoursPerWeek").alias("MaxLoadHoursPerWeek"))


def load_band(hours, capacity) -> F.Column:
    """'red' above 100% of capacity, 'yellow' from 85% to 100%, 'green' below; exact decimals."""
    h = hours.cast("decimal(38,2)")
    cap = capacity.cast("decimal(38,2)")
    ok = capacity.isNotNull() & (capacity != 0) & hours.isNotNull()
    return (
        F.when(~ok, F.lit(None).cast("string"))
        .when(h > cap, "red")
        .when(h * 100 >= cap * 85, "yellow")
        .otherwise("green")
    )


def _pct(hours, capacity) -> F.Column:
    return F.when(capacity.isNotNull() & (capacity != 0),
                  hours.cast("double") * 100.0 / capacity.cast("double"))


def utilization_by_faculty(curated: DataFrame) -> DataFrame:
    """Percent of maximum weekly load per person and term, with a traffic-light band."""
    t = faculty_term_load(curated)
    cap = F.col("MaxLoadHoursPerWeek")
    return t.select("faculty_key", "Term", "hours", "MaxLoadHoursPerWeek",
                    _pct(F.col("hours"), cap).alias("utilization_pct"),
                    load_band(F.col("hours"), cap).alias("band"))


def utilization_by_department(curated: DataFrame) -> DataFrame:
    """Percent of teaching capacity used per department and term.

    Capacity counts each teaching member's limit once per group: hours are first summed per
    (department, term, member), then per (department, term).
    """
    members = curated.groupBy("FacultyDept", "Term", tnorm("FacultyID").alias("_m")).agg(
        F.sum("Hours").alias("_h"), F.max("MaxLoadHoursPerWeek").alias("_cap"))
    g = members.groupBy(F.col("FacultyDept").alias("Department"), "Term").agg(
        F.sum("_h").cast(HOURS_SUM).alias("hours"),
        F.count(F.lit(1)).alias("teaching_members"),
        F.sum("_cap").cast("bigint").alias("capacity"))
    cap = F.col("capacity")
    return g.select("Department", "Term", "hours", "teaching_members", "capacity",
                    _pct(F.col("hours"), cap).alias("utilization_pct"),
                    load_band(F.col("hours"), cap).alias("band"))


def top_faculty(curated: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` people with the most curated hours; ties by person key.

    Aggregate, then a top-k (each partition keeps its best n before the merge); ranks are
    numbered over those n rows only.
    """
    per = curated.groupBy(tnorm("FacultyID").alias("faculty_key")).agg(
        _sum_hours().alias("hours"), F.count(F.lit(1)).alias("sections"))
    top = per.orderBy(F.desc_nulls_last("hours"), F.asc("faculty_key")).limit(n)
    w = Window.orderBy(F.desc_nulls_last("hours"), F.asc("faculty_key"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "faculty_key", "hours", "sections")


def faculty_profile(curated: DataFrame, faculty: DataFrame) -> DataFrame:
    """Per person (with or without sections): assignments, hours against limit, overload flag."""
    people = unique_faculty(faculty)
    per = curated.groupBy(tnorm("FacultyID").alias("_k")).agg(
        F.count(F.lit(1)).alias("_n"), _sum_hours().alias("_h"),
        F.sort_array(F.collect_list("SectionID")).alias("_ids"))
    j = people.join(per, F.col("_fk") == F.col("_k"), "left")
    hours = F.coalesce("_h", _zero_hours())
    return j.select(
        F.col("_fk").alias("faculty_key"), "FullName",
        nullif_blank("Department").alias("Department"), "EmployeeType", "MaxLoadHoursPerWeek",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("sections"),
        hours.alias("hours"),
        F.coalesce(hours > F.col("MaxLoadHoursPerWeek"), F.lit(False)).alias("overloaded"),
        F.coalesce("_ids", F.array().cast("array<string>")).alias("section_ids"),
    )


def faculty_availability(availability: DataFrame, merge_spellings: bool = False) -> DataFrame:
    """Per person: available weekdays, valid slots, weekly available hours and invalid rows.

    Valid slots are those of ``teachload.operators.availability``. Exact repeats of a row count once.
    With ``merge_spellings``, valid slots also count once per (person, weekday, start, end), however
    their rows are spelled.
    """
    ok = slot().isNotNull()
    raw = F.struct(*[F.col(c) for c in availability.columns])
    units = availability.select(
        tnorm("FacultyID").alias("faculty_key"), ok.alias("_ok"),
        slot().alias("_slot"),
        (F.when(~ok, raw) if merge_spellings else raw).alias("_row"),
    ).distinct()
    return units.groupBy("faculty_key").agg(
        F.count_distinct(F.col("_slot.d")).alias("available_days"),
        F.count_if("_ok").cast("bigint").alias("slots"),
        F.coalesce(F.sum(F.col("_slot.e") - F.col("_slot.s")) / 60.0, F.lit(0.0)).cast("double").alias("weekly_hours"),
        F.count_if(~F.col("_ok")).cast("bigint").alias("invalid_slots"),
    )


def course_profile(curated: DataFrame, courses: DataFrame) -> DataFrame:
    """Per course (with or without sections): attributes with curated sections, hours, terms and instructors."""
    cat = unique_courses(courses)
    per = curated.groupBy(tnorm("CourseCode").alias("_k")).agg(
        F.count(F.lit(1)).alias("_n"), _sum_hours().alias("_h"),
        F.count_distinct("Term").alias("_terms"),
        F.count_distinct(tnorm("FacultyID")).alias("_people"))
    j = cat.join(per, F.col("_ck") == F.col("_k"), "left")
    return j.select(
        F.col("_ck").alias("course_key"), nullif_blank("Department").alias("Department"),
        "Credits", "ContactHoursPerWeek", "DeliveryMode",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("sections"),
        F.coalesce("_h", _zero_hours()).alias("hours"),
        F.coalesce("_terms", F.lit(0)).cast("bigint").alias("terms"),
        F.coalesce("_people", F.lit(0)).cast("bigint").alias("instructors"),
    )


def overload_conflict_summary(curated: DataFrame, bin_days: int = DEFAULT_BIN_DAYS) -> DataFrame:
    """Per person: hours above the limit and overlapping section pairs, with pair keys."""
    load = curated.groupBy(tnorm("FacultyID").alias("faculty_key")).agg(
        F.max("FacultyDept").alias("Department"), _sum_hours().alias("total_hours"),
        F.max("MaxLoadHoursPerWeek").alias("MaxLoadHoursPerWeek"))
    usable = curated.where(usable_interval("FacultyID", "StartDate", "EndDate"))
    pairs = overlap_pairs(usable, tnorm("FacultyID"), "SectionID", "StartDate", "EndDate", bin_days=bin_days)
    per_pairs = pairs.groupBy(F.col("_k").alias("faculty_key")).agg(
        F.sort_array(F.collect_list(F.concat_ws("|", "a_SectionID", "b_SectionID"))).alias("overlap_keys"))
    j = load.join(per_pairs, "faculty_key", "left")
    cap = F.col("MaxLoadHoursPerWeek")
    excess = F.when(cap.isNull(), F.lit(None)).otherwise(
        F.greatest(F.col("total_hours") - cap, F.lit(0))).cast(HOURS_SUM)
    keys = F.coalesce("overlap_keys", F.array().cast("array<string>"))
    out = j.select("faculty_key", "Department", "total_hours", "MaxLoadHoursPerWeek",
                   excess.alias("excess_hours"), F.size(keys).cast("bigint").alias("overlap_pairs"),
                   keys.alias("overlap_keys"))
    return out.where((F.col("excess_hours") > 0) | (F.col("overlap_pairs") > 0))


def _unassigned_rows(sections: DataFrame, faculty: DataFrame, courses: DataFrame) -> DataFrame:
    """Sections without a known person, once for each distinct department of their course."""
    refs = classify_references(sections, faculty, "FacultyID").where(F.col("reference") != "Known")
    course_depts = courses.select(tnorm("CourseCode").alias("_ck"), nullif_blank("Department").alias("CourseDept")).distinct()
    return left_join_on_key(refs, course_depts, tnorm("CourseCode"), "_ck")


def unassigned_by_department_term(sections: DataFrame, faculty: DataFrame, courses: DataFrame) -> DataFrame:
    """Missing and invalid person references counted by the course's department and the term."""
    g = _unassigned_rows(sections, faculty, courses).groupBy("CourseDept", "Term").agg(
        F.count_if(F.col("reference") == "Missing").cast("bigint").alias("missing"),
        F.count_if(F.col("reference") == "Invalid").cast("bigint").alias("invalid"))
    return g.withColumn("unassigned", F.col("missing") + F.col("invalid"))


def unassigned_section_list(sections: DataFrame, faculty: DataFrame, courses: DataFrame) -> DataFrame:
    """Each unassigned section under every department of its course, with its own columns unchanged.

    ``reason`` is ``missing`` (no person id) or ``invalid`` (the id names nobody). The rows of a
    department and term are as many as ``unassigned_by_department_term`` counts.
    """
    return _unassigned_rows(sections, faculty, courses).select(
        "CourseDept", "Term", "SectionID", F.lower("reference").alias("reason"), "FacultyID", "CourseCode", "MeetingPattern",
        "ScheduledHoursPerWeek", "StartDate", "EndDate")


def course_workload(curated: DataFrame) -> DataFrame:
    """How each course's sections and hours spread over terms and people."""
    return curated.groupBy(tnorm("CourseCode").alias("course_key"), "Term", tnorm("FacultyID").alias("faculty_key")).agg(
        F.max("DeliveryMode").alias("DeliveryMode"), F.count(F.lit(1)).alias("sections"), _sum_hours().alias("hours"))


def department_term_monitor(curated: DataFrame, sections: DataFrame, faculty: DataFrame, courses: DataFrame) -> DataFrame:
    """Percent load, double-booked and unassigned sections side by side per department and term.

    ``conflicts`` counts curated sections that meet at the same time as another one of their person.
    The three reports are stacked and grouped once, in which nulls are a group like any other.
    """
    load = utilization_by_department(curated).select("Department", "Term", "utilization_pct", "band")
    conflicts = count_in_conflict(curated, tnorm("FacultyID"), ["FacultyDept", "Term"]).withColumnRenamed("FacultyDept", "Department")
    unassigned = unassigned_by_department_term(sections, faculty, courses).select(
        F.col("CourseDept").alias("Department"), "Term", "unassigned")
    parts = load.unionByName(conflicts, True).unionByName(unassigned, True)
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    return parts.groupBy("Department", "Term").agg(
        F.max("utilization_pct").alias("utilization_pct"), F.max("band").alias("band"), count("conflicts"), count("unassigned"))


TERM_PATTERN = r"^(Winter|Spring|Fall) ([0-9]{4})\z"
SEASON_ORDER = {"Winter": 0, "Spring": 1, "Fall": 2}


def term_order(c) -> F.Column:
    """Calendar order of 'Winter|Spring|Fall YYYY': year, then Winter < Spring < Fall."""
    season = F.regexp_extract(c, TERM_PATTERN, 1)
    idx = F.when(season == "Winter", 0).when(season == "Spring", 1).when(season == "Fall", 2)
    return F.regexp_extract(c, TERM_PATTERN, 2).cast("int") * 3 + idx


def term_trend(curated: DataFrame) -> DataFrame:
    """Hours per department and term, with the department's previous term and the change.

    The window runs over the aggregated (department, term) rows, partitioned by department.
    """
    g = (
        curated.where(F.col("Term").rlike(TERM_PATTERN))
        .groupBy(F.col("FacultyDept").alias("Department"), "Term")
        .agg(_sum_hours().alias("hours"))
        .withColumn("_ord", term_order(F.col("Term")))
    )
    w = Window.partitionBy("Department").orderBy("_ord")
    prev_t, prev_h = F.lag("Term").over(w), F.lag("hours").over(w)
    return g.select("Department", "Term", "hours", prev_t.alias("prev_term"), prev_h.alias("prev_hours"),
                    (F.col("hours") - prev_h).cast("decimal(21,2)").alias("change"))


def filter_workload(
    curated: DataFrame,
    terms: list[str] | None = None,
    departments: list[str] | None = None,
    faculty_ids: list[str] | None = None,
) -> DataFrame:
    """The dashboard filters: terms exactly; departments and people ignoring case and padding."""
    out = curated
    if terms is not None:
        out = out.where(F.col("Term").isin([F.lit(t) for t in terms]) if terms else F.lit(False))
    if departments is not None:
        out = out.where(F.col("FacultyDept").isin([tnorm(F.lit(d)) for d in departments]) if departments else F.lit(False))
    if faculty_ids is not None:
        out = out.where(tnorm("FacultyID").isin([tnorm(F.lit(f)) for f in faculty_ids]) if faculty_ids else F.lit(False))
    return out


def rejected_reasons_summary(rejected: DataFrame) -> DataFrame:
    """Rejected sections per reason, plus 'any' for sections with at least one reason (0 if none)."""
    count = F.count(F.lit(1)).alias("sections")
    by_reason = rejected.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(count)
    return by_reason.union(rejected.agg(count).select(F.lit("any"), "sections"))


def department_term_distinct_approx(curated: DataFrame) -> DataFrame:
    """Per person's department and term: exact sections, estimated distinct people and courses."""
    return curated.groupBy(F.col("FacultyDept").alias("Department"), "Term").agg(
        F.count(F.lit(1)).alias("sections"),
        _approx_distinct(tnorm("FacultyID")).alias("people"),
        _approx_distinct(tnorm("CourseCode")).alias("courses"))


__all__ = [
    "course_profile", "department_term_distinct_approx", "faculty_availability", "faculty_profile",
    "faculty_term_load", "filter_workload", "load_band", "overload_conflict_summary",
    "overview_kpis", "rejected_reasons_summary", "term_order", "term_trend", "top_faculty",
    "unassigned_by_department_term", "utilization_by_department", "utilization_by_faculty",
    "workload_distribution",
]
