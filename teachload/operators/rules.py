"""The validation rules.

Each rule returns findings in the issue shape (RuleName, Severity, TableName, RowKey, Details)
and has no side effects; logging is a separate step (``teachload.sources.issue_log``).

Matching follows the rule definitions exactly:

* Overload, DuplicateSection and TimeOverlap compare keys with ``rnorm`` (trailing spaces and
  case ignored, leading spaces count); Unassigned and DepartmentMismatch use ``tnorm``.
* Repeated dimension rows multiply matches unless ``dedupe_dimensions`` is set.

Dimension tables are reduced (grouped by key, with a row count standing for repeats) before they
meet the fact table, and the fact side is pre-aggregated wherever the finding is per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teachload.functions import concat_text, format_point, parse_hours, rnorm, tnorm
from teachload.operators.checks import usable_interval
from teachload.operators.dedupe import one_per_key
from teachload.operators.intervals import DEFAULT_BIN_DAYS, overlap_pairs
from teachload.operators.issues import combine_issues, project_issue, repeat_rows
from teachload.operators.joins import left_join_on_key
from teachload.sources.schemas import SECTIONS_TABLE

HIGH, MEDIUM = "High", "Medium"


def _limit_rows(faculty: DataFrame, key_fn, dedupe: bool) -> DataFrame:
    """(``_k``, ``_max``, ``_n``): faculty limits per normalised id, ``_n`` copies of each."""
    f = faculty.select("FacultyID", "MaxLoadHoursPerWeek")
    if dedupe:
        one = one_per_key(faculty, key_fn("FacultyID"), "_k")
        return one.select("_k", F.col("MaxLoadHoursPerWeek").alias("_max"), F.lit(1).cast("bigint").alias("_n"))
    return (
        f.select(key_fn("FacultyID").alias("_k"), F.col("MaxLoadHoursPerWeek").alias("_max"))
        .where(F.col("_k").isNotNull())
        .groupBy("_k", "_max")
        .agg(F.count(F.lit(1)).alias("_n"))
    )


def load_over_capacity(
    sections: DataFrame,
    faculty: DataFrame,
    by: tuple[str, ...] | list[str] = (),
    dedupe_dimensions: bool = False,
) -> DataFrame:
    """Per person (``rnorm``), limit and ``by`` group: summed hours, limit and smallest raw id.

    Hours are summed per person first (partial aggregation, so a busy person never lands in
    one task), then joined to the limits; a faculty row listed n times counts the sum n times,
    as a row-level join would.
    """
    by = list(by)
    # First per raw id (a hash aggregation over the fact rows), then per person over the few
    # spellings of each id, where the smallest raw id is taken.
    per_raw = (
        sections.select(
            rnorm("FacultyID").alias("_k"), F.col("FacultyID"), parse_hours("ScheduledHoursPerWeek").alias("_h"), *by
        )
        .where(F.col("_k").isNotNull())
        .groupBy("_k", "FacultyID", *by)
        .agg(F.sum("_h").alias("_s"))
    )
    per_person = per_raw.groupBy("_k", *by).agg(F.sum("_s").alias("_sum"), F.min("FacultyID").alias("_raw"))
    limits = _limit_rows(faculty, rnorm, dedupe_dimensions)
    j = per_person.join(limits, "_k")
    total = (F.col("_sum") * F.col("_n")).cast("decimal(20,2)")
    return j.select("_k", *by, "_raw", F.col("_max"), total.alias("total"))


def overload(
    sections: DataFrame,
    faculty: DataFrame,
    by: tuple[str, ...] | list[str] = (),
    dedupe_dimensions: bool = False,
) -> DataFrame:
    """People whose summed weekly hours are strictly above their maximum weekly load.

    A null total or limit is never flagged. With ``by=['Term']`` hours are summed per term and
    the Term is returned as an extra column.
    """
    by = list(by)
    g = load_over_capacity(sections, faculty, by, dedupe_dimensions).where(F.col("total") > F.col("_max"))
    details = concat_text("Assigned ", F.col("total"), " > Maxload ", F.col("_max"))
    return project_issue(g, "Overload", HIGH, F.col("_raw"), details, extra=tuple(F.col(c) for c in by))


def unassigned(sections: DataFrame, faculty: DataFrame, row_key: str = "FacultyID") -> DataFrame:
    """Sections whose FacultyID is null, blank, or names nobody (matched with ``tnorm``).

    A blank id is reported once per faculty row whose id is also blank (once if there is none),
    as the left join of the rule definition does. ``row_key='SectionID'`` keys findings by the
    section instead of the faulty id.
    """
    fkeys = (
        faculty.select(tnorm("FacultyID").alias("_pk"))
        .where(F.col("_pk").isNotNull())
        .groupBy("_pk")
        .agg(F.count(F.lit(1)).alias("_m"))
    )
    s = sections.select("SectionID", "FacultyID", tnorm("FacultyID").alias("_k"))
    j = left_join_on_key(s, fkeys, F.col("_k"), "_pk")
    missing = F.col("FacultyID").isNull() | (F.col("_k") == "")
    times = (
        F.when(F.col("FacultyID").isNull(), F.lit(1))
        .when(F.col("_k") == "", F.coalesce(F.col("_m"), F.lit(1)))
        .when(F.col("_m").isNull(), F.lit(1))
        .otherwise(F.lit(0))
    )
    rows = repeat_rows(j.withColumn("_missing", missing), times)
    details = F.when(F.col("_missing"), F.lit("Missing Faculty ID")).otherwise(
        concat_text("Invalid FacultyID: ", F.col("FacultyID"), " (not found in campus_faculty)")
    )
    return project_issue(rows, "Unassigned", HIGH, F.col(row_key), details)


def _dept_rows(df: DataFrame, key_col: str, dedupe: bool) -> DataFrame:
    """(``_k``, ``_d``, ``_n``): non-blank normalised departments per normalised key."""
    if dedupe:
        one = one_per_key(df, tnorm(key_col), "_k")
        rows = one.select("_k", tnorm("Department").alias("_d"), F.lit(1).cast("bigint").alias("_n"))
        return rows.where(F.col("_d").isNotNull() & (F.col("_d") != ""))
    return (
        df.select(tnorm(key_col).alias("_k"), tnorm("Department").alias("_d"))
        .where(F.col("_k").isNotNull() & F.col("_d").isNotNull() & (F.col("_d") != ""))
        .groupBy("_k", "_d")
        .agg(F.count(F.lit(1)).alias("_n"))
    )


def department_pairs(
    sections: DataFrame, faculty: DataFrame, courses: DataFrame, dedupe_dimensions: bool = False
) -> DataFrame:
    """Each section with every (faculty department, course department) it meets, repeats kept.

    Returns SectionID, FacultyID, CourseCode, ``_fd``, ``_cd`` (both ``tnorm``) and ``_n``, the
    number of identical combinations the row stands for.
    """
    fd = _dept_rows(faculty, "FacultyID", dedupe_dimensions).withColumnsRenamed(
        {"_k": "_fk", "_d": "_fd", "_n": "_fn"})
    cd = _dept_rows(courses, "CourseCode", dedupe_dimensions).withColumnsRenamed(
        {"_k": "_ck", "_d": "_cd", "_n": "_cn"})
    s = sections.select("SectionID", "FacultyID", "CourseCode")
    j = (
        s.join(fd, tnorm(F.col("FacultyID")) == F.col("_fk"))
        .join(cd, tnorm(F.col("CourseCode")) == F.col("_ck"))
    )
    return j.select("SectionID", "FacultyID", "CourseCode", "_fd", "_cd", (F.col("_fn") * F.col("_cn")).alias("_n"))


def cross_department_teaching(
    sections: DataFrame, faculty: DataFrame, courses: DataFrame, allowed: DataFrame
) -> DataFrame:
    """How much teaching crosses each pair of departments, and whether the allow-list permits it.

    Counts distinct sections, people and courses of the combinations that ``department_mismatch``
    flags. Pairs of the allow-list that nobody uses have a row with zeros, so that they can be pruned.
    """
    used = department_pairs(sections, faculty, courses).where(F.col("_fd") != F.col("_cd"))
    counts = used.groupBy(F.col("_fd").alias("FacultyDept"), F.col("_cd").alias("CourseDept")).agg(
        *[F.count_distinct(tnorm(c)).alias(n) for n, c in (("sections", "SectionID"), ("people", "FacultyID"), ("courses", "CourseCode"))])
    permitted = allowed.select(
        tnorm("FacultyDepartment").alias("FacultyDept"), tnorm("CourseDepartment").alias("CourseDept"), F.lit(True).alias("allowed")
    ).distinct()
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return counts.join(permitted, ["FacultyDept", "CourseDept"], "full").select(
        "FacultyDept", "CourseDept", count("sections"), count("people"), count("courses"),
        F.coalesce("allowed", F.lit(False)).alias("allowed"))


def department_mismatch(
    sections: DataFrame,
    faculty: DataFrame,
    courses: DataFrame,
    dedupe_dimensions: bool = False,
    allowed: DataFrame | None = None,
) -> DataFrame:
    """Sections whose person's department differs from the course's (both non-blank, ``tnorm``).

    Unknown people or courses give nothing; with ``allowed`` (FacultyDepartment,
    CourseDepartment pairs, directional) the permitted combinations are left out.
    """
    j = department_pairs(sections, faculty, courses, dedupe_dimensions).where(F.col("_fd") != F.col("_cd"))
    if allowed is not None:
        pairs = allowed.select(
            tnorm("FacultyDepartment").alias("_afd"), tnorm("CourseDepartment").alias("_acd")
        ).distinct()
        j = j.join(pairs, (F.col("_fd") == F.col("_afd")) & (F.col("_cd") == F.col("_acd")), "left_anti")
    rows = repeat_rows(j, F.col("_n"))
    details = concat_text(
        "FacultyDept=", F.col("_fd"), "; CourseDept=", F.col("_cd"),
        "; FacultyID=", F.col("FacultyID"), "; CourseCode=", F.col("CourseCode"),
    )
    return project_issue(rows, "DepartmentMismatch", MEDIUM, F.col("SectionID"), details)


def duplicate_sections(sections: DataFrame) -> DataFrame:
    """Section ids (``rnorm``) occurring more than once; null ids form one group."""
    g = (
        sections.groupBy(rnorm("SectionID").alias("_k"))
        .agg(F.count(F.lit(1)).alias("_n"), F.min("SectionID").alias("_raw"))
        .where(F.col("_n") > 1)
    )
    return project_issue(g, "DuplicateSection", MEDIUM, F.col("_raw"),
                         concat_text("SectionID appears ", F.col("_n"), " times"))


def _range_text(prefix: str, start_type: str = "date", end_type: str = "date") -> Column:
    return concat_text(
        F.col(f"{prefix}_SectionID"), " [", format_point(F.col(f"{prefix}_StartDate"), start_type), " - ",
        format_point(F.col(f"{prefix}_EndDate"), end_type), "]",
    )


def section_overlaps(sections: DataFrame, key: Column | None = None, bin_days: int = DEFAULT_BIN_DAYS) -> DataFrame:
    """Overlapping pairs of one person's usable sections (see ``overlap_pairs``)."""
    usable = sections.where(usable_interval("FacultyID", "StartDate", "EndDate"))
    return overlap_pairs(
        usable, rnorm("FacultyID") if key is None else key, "SectionID", "StartDate", "EndDate",
        carry=("FacultyID",), bin_days=bin_days,
    )


def time_overlaps(sections: DataFrame, bin_days: int = DEFAULT_BIN_DAYS) -> DataFrame:
    """Each pair of one person's sections whose date ranges overlap (strictly).

    Range ends print as ``yyyy-MM-dd`` for date columns and ``yyyy-MM-dd HH:mm`` for timestamps.
    """
    return overlap_issues(section_overlaps(sections, bin_days=bin_days), dict(sections.dtypes))


def _overlap_key() -> Column:
    return concat_text(F.col("a_SectionID"), "|", F.col("b_SectionID"))


def new_time_overlaps(sections: DataFrame, log: DataFrame, bin_days: int = DEFAULT_BIN_DAYS) -> DataFrame:
    """``time_overlaps`` without the pairs that the log holds, whatever their status.

    Pairs are compared with the log before their texts are made, which are most of a finding's size.
    """
    logged = log.where((F.col("RuleName") == "TimeOverlap") & (F.col("TableName") == SECTIONS_TABLE)).select(
        F.col("RowKey").alias("_rk")).distinct()
    pairs = section_overlaps(sections, bin_days=bin_days).join(logged, _overlap_key() == F.col("_rk"), "left_anti")
    return overlap_issues(pairs, dict(sections.dtypes))


def overlap_issues(pairs: DataFrame, types: dict[str, str], extra: tuple[Column, ...] = ()) -> DataFrame:
    """TimeOverlap findings of section pairs; ``types`` are those of the sections' columns."""
    st, et = types["StartDate"], types["EndDate"]
    details = concat_text("FacultyID=", F.col("a_FacultyID"), "; A=", _range_text("a", st, et),
                          "; B=", _range_text("b", st, et))
    return project_issue(pairs, "TimeOverlap", HIGH, _overlap_key(), details, extra=extra)


def bad_hours(sections: DataFrame, max_hours: float = 40) -> DataFrame:
    """Sections whose hours are missing, unreadable, not positive or above ``max_hours``."""
    h = parse_hours("ScheduledHoursPerWeek")
    bad = sections.where(h.isNull() | (h <= 0) | (h > F.lit(max_hours)))
    return project_issue(bad, "BadHours", MEDIUM, F.col("SectionID"),
                         concat_text("Bad hours: ", F.col("ScheduledHoursPerWeek")))


def not_yet_logged(issues: DataFrame, log: DataFrame, rules: list[str] | None = None) -> DataFrame:
    """Findings whose (RuleName, TableName, RowKey) is not in the log; null RowKeys compare equal.

    Status and Details do not matter, so a closed finding is never reported again. ``rules``
    restricts the log rows considered (the filter reaches the Parquet scan).
    """
    keys = log.select(F.col("RuleName").alias("_r"), F.col("TableName").alias("_t"), F.col("RowKey").alias("_rk"))
    if rules is not None:
        keys = keys.where(F.col("_r").isin(rules))
    keys = keys.distinct()
    cond = (
        F.col("RuleName").eqNullSafe(F.col("_r"))
        & F.col("TableName").eqNullSafe(F.col("_t"))
        & F.col("RowKey").eqNullSafe(F.col("_rk"))
    )
    return issues.join(keys, cond, "left_anti")


def run_validations(
    sections: DataFrame,
    faculty: DataFrame,
    courses: DataFrame,
    log: DataFrame | None = None,
    include_bad_hours: bool = False,
    allowed: DataFrame | None = None,
    idempotent: bool = False,
    max_hours: float = 40,
    bin_days: int = DEFAULT_BIN_DAYS,
    include_term_dates: bool = False,
) -> DataFrame:
    """All coded rules as one multiset of findings.

    Given ``log``, overlaps already logged are dropped; with ``idempotent`` every rule's findings
    are checked against the log, so a rerun adds nothing. BadHours and TermDateMismatch are
    opt-in.
    """
    parts = [
        overload(sections, faculty),
        unassigned(sections, faculty),
        department_mismatch(sections, faculty, courses, allowed=allowed),
        duplicate_sections(sections),
    ]
    if include_bad_hours:
        parts.append(bad_hours(sections, max_hours))
    if include_term_dates:
        parts.append(term_date_mismatch(sections))
    out = combine_issues(*parts)
    if log is not None and idempotent:
        out = not_yet_logged(out, log.where(F.col("RuleName") != "TimeOverlap"))
    overlaps = time_overlaps(sections, bin_days) if log is None else new_time_overlaps(sections, log, bin_days)
    return combine_issues(out, overlaps)


__all__ = [
    "bad_hours",
    "cross_department_teaching",
    "department_mismatch",
    "department_pairs",
    "duplicate_sections",
    "load_over_capacity",
    "new_time_overlaps",
    "not_yet_logged",
    "overlap_issues",
    "overload",
    "run_validations",
    "section_overlaps",
    "time_overlaps",
    "unassigned",
]


def overload_drilldown(sections: DataFrame, faculty: DataFrame, dedupe_dimensions: bool = False) -> DataFrame:
    """The assignment rows behind each overload finding, once per matching faculty row.

    Per flagged (person, limit) group the ``hours`` column sums to the finding's total.
    """
    flagged = (
        load_over_capacity(sections, faculty, (), dedupe_dimensions)
        .where(F.col("total") > F.col("_max"))
        .select("_k", "_raw", "_max")
    )
    limits = _limit_rows(faculty, rnorm, dedupe_dimensions)
    groups = flagged.join(limits, ["_k", "_max"])
    rows = sections.select(
        rnorm("FacultyID").alias("_k"), "SectionID", "FacultyID", "Term", "ScheduledHoursPerWeek",
        parse_hours("ScheduledHoursPerWeek").alias("hours"),
    ).join(groups, "_k")
    rows = repeat_rows(rows, F.col("_n"))
    return rows.select(
        F.col("_raw").alias("RowKey"), F.col("_max").alias("MaxLoadHoursPerWeek"),
        "SectionID", "FacultyID", "Term", "ScheduledHoursPerWeek", "hours",
    )


__all__ += ["overload_drilldown"]


# Calendar months of each teaching season: Winter January to April, Spring May to August,
# Fall September to December.
SEASON_MONTHS = {"Winter": (1, 4), "Spring": (5, 8), "Fall": (9, 12)}
TERM_NAME = r"^(Winter|Spring|Fall) ([0-9]{4})\z"


def term_date_mismatch(sections: DataFrame, season_months: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Sections whose start date lies outside the calendar window of their Term.

    A Term reads 'Winter|Spring|Fall YYYY'; its window runs from the first day of its season's
    first month to the last day of its last month in that year. Sections with an unreadable Term
    or no start date are not judged. Catches dates years off and labels of a neighbouring term;
    a late registration inside its term's window is not a finding.
    """
    months = season_months or SEASON_MONTHS
    season = F.regexp_extract("Term", TERM_NAME, 1)
    year = F.regexp_extract("Term", TERM_NAME, 2).cast("int")
    first = F.lit(None).cast("int")
    last = F.lit(None).cast("int")
    for name, (a, b) in months.items():
        first = F.when(season == name, F.lit(a)).otherwise(first)
        last = F.when(season == name, F.lit(b)).otherwise(last)
    start = F.col("StartDate")
    inside = (F.year(start) == year) & (F.month(start) >= first) & (F.month(start) <= last)
    judged = F.col("Term").rlike(TERM_NAME) & start.isNotNull()
    bad = sections.where(judged & ~inside)
    return project_issue(bad, "TermDateMismatch", MEDIUM, F.col("SectionID"),
                         concat_text("Term=", F.col("Term"), "; StartDate=", format_point(start, "date")))


__all__ += ["term_date_mismatch"]
