"""Jobs on weekly times, loads, ids and the log against plain versions that try every combination."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from teachload.operators.likely_keys import one_edit_apart
from teachload.plans import curate, jobs
from teachload.session import new_work_dir
from teachload.sources.schemas import SCHEMAS
from tests.conftest import spark_rows

FOLDERS = ["odd", "made_up"]
DAYS = dict(zip(("mon", "tue", "wed", "thu", "fri"), "MTWRF"))
DAYS |= dict(zip(("monday", "tuesday", "wednesday", "thursday", "friday"), "MTWRF"))
TIME = r"([01]?\d|2[0-3]):([0-5]\d)"


def tnorm(x):
    return None if x is None else x.strip(" ").upper()


def rnorm(x):
    return None if x is None else x.rstrip(" ").upper()


def hours(x):
    text = (x or "").strip()
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", text, re.ASCII):
        return None
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def meetings(pattern):
    found = set()
    for part in (pattern or "").split(";")[0].upper().split("+"):
        m = re.fullmatch(rf"\s*([MTWRF]+)\s+{TIME}-{TIME}\s*", part, re.ASCII)
        if m:
            a, b = int(m[2]) * 60 + int(m[3]), int(m[4]) * 60 + int(m[5])
            found |= {(d, a, b) for d in m[1] if a < b}
    return found


def free_minutes(rows):
    """Person -> weekday -> set of free minutes, by marking every minute."""
    free = defaultdict(lambda: defaultdict(set))
    for r in rows:
        day = DAYS.get((r.Day or "").strip().lower())
        times = [re.fullmatch(TIME, (t or "").strip(), re.ASCII) for t in (r.AvailableStart, r.AvailableEnd)]
        if day and all(times):
            a, b = (int(t[1]) * 60 + int(t[2]) for t in times)
            if a < b:
                free[tnorm(r.FacultyID)][day] |= set(range(a, b))
    return free


def together(a, b):
    """Whether two sections (start, end, meetings) overlap in dates and meet at the same time."""
    return a[0] < b[1] and b[0] < a[1] and any(x[0] == y[0] and x[1] < y[2] and y[1] < x[2] for x in a[2] for y in b[2])


@pytest.fixture(scope="module")
def tables(spark, data_root, tmp_path_factory):
    """Folders of tables. ``made_up`` has few people, departments and times, so everything collides."""
    r = random.Random(11)
    made = str(tmp_path_factory.mktemp("made_up"))
    people = [f"F{i}" for i in range(40)]
    at = lambda: r.choice(["8:00", "09:00", "9:30", "10:00", "11:00", "12:15", "13:00"])
    date = lambda: dt.date(2024, 1, 1) + dt.timedelta(days=r.choice([0, 7, 50, 100, 101, 200]))
    pattern = lambda: r.choice([None, "TBA", "MW 9:00-9:50", "MWF 9:30-10:20", "T 10:00-12:00", "tr 9:00-10:00 + F 8:00-8:30", "M 9:50-10:40; was 8:00"])
    dept = lambda: r.choice(["Math", "math ", "Art", None, " "])
    rows = {
        "faculty": [(p + r.choice(["", " "]), "A", "B", "A B", dept(), "", "", "", r.choice([None, 4, 6, 9]), "") for p in people] + [(" ", "", "", "", "Math", "", "", "", 50, "")],
        "courses": [(f"C{i}", "", dept(), 3, 3, "", "Online") for i in range(12)],
        "availability": [(r.choice(people + ["X", " "]), r.choice(["Mon", "tuesday", "WED", "Thu", "fri", "Sat"]), at(), at()) for _ in range(900)],
        "assignments": [(f"S{i}", r.choice(people[:15] + [None, "", "nobody", "F1 "]), f"C{r.randrange(13)}", r.choice(["Winter 2024", "Fall 2024", None]), pattern(),
                         r.choice(["1", "2.5", "0", "x", None, "50"]), date(), date()) for i in range(300)],
    }
    rows["assignments"] += rows["assignments"][:20]
    for name, values in rows.items():
        schema = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").schema
        spark.createDataFrame(values, schema).write.parquet(f"{made}/{name}.parquet")
    for name in ("issue_log", "allowed_dept_pairs"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{made}/{name}.parquet")
    return {f: made if f == "made_up" else f"{data_root}/{f}" for f in FOLDERS}


def read(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("folder", FOLDERS)
def test_availability_conflicts(spark, tables, folder):
    rows = lambda name: read(spark, tables[folder], name).collect()
    free, known = free_minutes(rows("availability")), {tnorm(f.FacultyID) for f in rows("faculty")} - {None, ""}
    days = defaultdict(set)
    for s in rows("assignments"):
        person = tnorm(s.FacultyID)
        for d, a, b in meetings(s.MeetingPattern) if person in known else ():
            if not set(range(a, b)) <= free[person][d]:
                days[s.SectionID, person].add(d)
    expected = Counter(
        (*k, "".join(d for d in "MTWRF" if d in v), "outside availability" if any(free[k[1]].values()) else "no availability") for k, v in days.items())
    assert expected and spark_rows(jobs.availability_conflicts(spark, tables[folder])) == expected


def flagged_sections(spark, folder):
    return curate.flag_sections(*(read(spark, folder, n) for n in ("assignments", "faculty", "courses")))


@pytest.mark.parametrize("folder", FOLDERS)
def test_staffing_shortlist(spark, tables, folder):
    """Which copy of a section or person survives is up to curation, so the plain version starts from those."""
    flagged = flagged_sections(spark, tables[folder]).collect()
    people = curate.unique_faculty(read(spark, tables[folder], "faculty")).collect()
    free = free_minutes(read(spark, tables[folder], "availability").collect())
    busy, load = defaultdict(list), Counter()
    for s in flagged:
        if s.StartDate and s.EndDate and s.StartDate < s.EndDate:
            busy[tnorm(s.FacultyID)].append((s.StartDate, s.EndDate, meetings(s.MeetingPattern)))
        if not s.reasons:
            load[tnorm(s.FacultyID), s.Term] += s.Hours
    expected = Counter()
    for s in flagged:
        times = meetings(s.MeetingPattern)
        open_ = "unassigned" in s.reasons and "unknown course" not in s.reasons and times and s.Term and (s.Hours or 0) > 0
        if not open_ or not (s.StartDate and s.EndDate and s.StartDate < s.EndDate):
            continue
        able = []
        for p in people:
            spare = None if p.MaxLoadHoursPerWeek is None else p.MaxLoadHoursPerWeek - load[p._fk, s.Term]
            if (p._fk and tnorm(p.Department) and tnorm(p.Department) == tnorm(s._cdept) and spare is not None and s.Hours <= spare
                    and all(set(range(a, b)) <= free[p._fk][d] for d, a, b in times)
                    and not any(together((s.StartDate, s.EndDate, times), x) for x in busy[p._fk])):
                able.append((-spare, p._fk))
        best = sorted(able)[:3]
        for place, (spare, person) in enumerate(best, 1):
            expected[s.SectionID, place, person, format(Decimal(-spare), ".2f"), len(able)] += 1
        if not best:
            expected[s.SectionID, 0, None, None, 0] += 1
    got = spark_rows(jobs.staffing_shortlist(spark, tables[folder], k=3))
    assert got == expected and expected
    assert folder != "made_up" or max(r[4] for r in got) > 3


def crowded_tables(spark):
    """Invented tables with more open sections than a few people, free all day, can take."""
    r = random.Random(3)
    rows = {
        "assignments": [(f"S{i}", None, r.choice(["C1", "C2"]), r.choice(["Winter 2024", "Spring 2024"]), r.choice(["M 9:00-10:00", "MW 9:30-11:00", "T 9:00-10:00", "F 13:00-14:00"]),
                         r.choice(["2", "3.5", "4"]), dt.date(2024, 1, 8), dt.date(2024, r.choice([2, 6]), 1)) for i in range(60)],
        "faculty": [(f"F{i}", "", "", "", r.choice(["Math", "Art"]), "", "", "", r.choice([3, 8, 12]), "") for i in range(9)],
        "courses": [("C1", "", "Math", 3, 3, "", ""), ("C2", "", "Art", 3, 3, "", "")],
        "availability": [(f"F{i}", d, "8:00", "18:00") for i in range(9) for d in ("Mon", "Tue", "Wed", "Fri")],
    }
    return {name: spark.createDataFrame(values, SCHEMAS[name]) for name, values in rows.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_department_term_monitor(spark, tables, folder):
    s, f, c = (read(spark, tables[folder], n) for n in ("assignments", "faculty", "courses"))
    path, _ = curate.write_curated(s, f, c, jobs.new_work_dir(spark, "monitor-test"))
    by_person = defaultdict(list)
    for r in spark.read.parquet(path).collect():
        if r.StartDate and r.EndDate and r.StartDate < r.EndDate:
            by_person[tnorm(r.FacultyID)].append((r, (r.StartDate, r.EndDate, meetings(r.MeetingPattern))))
    conflicts = Counter()
    for rows in by_person.values():
        for i, (r, x) in enumerate(rows):
            conflicts[r.FacultyDept, r.Term] += any(together(x, y) for j, (_, y) in enumerate(rows) if i != j)
    load = {(r.Department, r.Term): (r.utilization_pct, r.band) for r in jobs.utilization_by_department(spark, tables[folder], curated=path).collect()}
    unassigned = {(r.CourseDept, r.Term): r.unassigned for r in jobs.unassigned_by_department_term(spark, tables[folder]).collect()}
    got = jobs.department_term_monitor(spark, tables[folder], curated=path).collect()
    assert {(r.Department, r.Term): tuple(r)[2:] for r in got} == {
        k: (*load.get(k, (None, None)), conflicts[k], unassigned.get(k, 0)) for k in load.keys() | unassigned.keys()}
    assert len(got) == len(load.keys() | unassigned.keys()) and sum(conflicts.values()) > 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_unassigned_list_and_course_workload_add_up(spark, tables, folder):
    listed = jobs.unassigned_section_list(spark, tables[folder])
    counts = Counter((r.CourseDept, r.Term) for r in listed.collect())
    assert counts == {(r.CourseDept, r.Term): r.unassigned for r in jobs.unassigned_by_department_term(spark, tables[folder]).collect()}
    work = jobs.course_workload(spark, tables[folder]).collect()
    per_course, per_person = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for r in work:
        for group in (per_course[r.course_key], per_person[r.faculty_key, r.Term]):
            group[0] += r.sections
            group[1] += r.hours
    assert per_course == {r.course_key: [r.sections, r.hours] for r in jobs.course_profile(spark, tables[folder]).collect() if r.sections}
    assert per_person == {(r.faculty_key, r.Term): [r.sections, r.hours] for r in jobs.faculty_term_load(spark, tables[folder]).collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_peak_weekly_load_day_by_day(spark, tables, folder):
    limits = {}
    for f in read(spark, tables[folder], "faculty").collect():
        key, limit = rnorm(f.FacultyID), f.MaxLoadHoursPerWeek
        limits[key] = min((x for x in (limits.get(key), limit) if x is not None), default=None)
    days = defaultdict(Counter)
    for s in set(read(spark, tables[folder], "assignments").collect()):
        key = rnorm(s.FacultyID)
        if key in limits and key is not None and s.StartDate and s.EndDate:
            for i in range((s.EndDate - s.StartDate).days):
                days[key][s.StartDate + dt.timedelta(days=i)] += hours(s.ScheduledHoursPerWeek) or Decimal(0)
    expected = Counter()
    for key, load in days.items():
        peak = max(load.values())
        over = None if limits[key] is None else sum(x > limits[key] for x in load.values())
        expected[key, limits[key], format(peak, ".2f"), min(d for d, x in load.items() if x == peak), over] += 1
    assert spark_rows(jobs.peak_weekly_load(spark, tables[folder])) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_issue_reconciliation(spark, tables, folder):
    key = lambda r: (r.RuleName, r.TableName, r.RowKey)
    today = set(map(key, jobs.run_all_rules_with_bad_hours(spark, tables[folder]).collect()))
    logged = defaultdict(list)
    for r in read(spark, tables[folder], "issue_log").collect():
        if r.RuleName in {"Overload", "Unassigned", "DepartmentMismatch", "DuplicateSection", "TimeOverlap", "BadHours"}:
            logged[key(r)].append(r)
    expected = Counter()
    for k in today | set(logged):
        n = sum(r.Status == "Open" for r in logged[k])
        state = ("open" if n else "returned" if logged[k] else "new") if k in today else "resolved" if n else None
        if state:
            expected[*k, state, n, max((r.DetectedOn for r in logged[k]), default=None)] += 1
    assert spark_rows(jobs.issue_reconciliation(spark, tables[folder])) == expected


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_keys_one_edit_apart(spark):
    words = {"".join(w) for n in range(1, 5) for w in itertools.product("aé😀", repeat=n)}
    left, right = words | {"a" * 300}, {w for w in words if hash(w) % 3}
    frames = [spark.createDataFrame([(w,) for w in x], "k string") for x in (left, right)]
    assert spark_rows(one_edit_apart(*frames)) == Counter((a, b) for a in left for b in right if one_edit(a, b))


@pytest.mark.parametrize("folder", FOLDERS)
def test_likely_faculty_ids(spark, tables, folder):
    known = {tnorm(f.FacultyID) for f in read(spark, tables[folder], "faculty").collect()} - {None, ""}
    used = Counter(tnorm(s.FacultyID) for s in read(spark, tables[folder], "assignments").collect())
    expected = Counter()
    for u in used.keys() - known - {None, ""}:
        likely = [k for k in known if one_edit(u, k)]
        expected.update((u, k, used[u], len(likely)) for k in likely)
    assert spark_rows(jobs.likely_faculty_ids(spark, tables[folder])) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_cross_department_teaching(spark, tables, folder):
    rows = lambda name: read(spark, tables[folder], name).collect()
    people, courses = defaultdict(set), defaultdict(set)
    for table, key, into in ((rows("faculty"), "FacultyID", people), (rows("courses"), "CourseCode", courses)):
        for r in table:
            into[tnorm(r[key])].add(tnorm(r.Department))
    pairs = defaultdict(lambda: (set(), set(), set()))
    for s in rows("assignments"):
        f, c = tnorm(s.FacultyID), tnorm(s.CourseCode)
        for a in (people[f] if f is not None else set()) - {None, ""}:
            for b in (courses[c] if c is not None else set()) - {None, "", a}:
                for group, value in zip(pairs[a, b], (tnorm(s.SectionID), f, c)):
                    group.add(value)
    allowed = {(tnorm(r.FacultyDepartment), tnorm(r.CourseDepartment)) for r in rows("allowed_dept_pairs")}
    expected = Counter((*k, *(map(len, pairs[k])), k in allowed) for k in pairs.keys() | allowed)
    assert spark_rows(jobs.cross_department_teaching(spark, tables[folder])) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_published_dashboards_show_the_same_totals(spark, tables, folder):
    out = jobs.new_work_dir(spark, "published-test")
    rows = {r.table_name: r for r in jobs.publish_dashboards(spark, tables[folder], out).collect()}
    total = rows["faculty_profile"].hours
    assert len(rows) == 9 and total > 0
    assert {rows[n].hours for n in ("course_profile", "course_workload", "utilization_by_faculty", "utilization_by_department")} == {total}
    assert rows["workload_distribution"].hours == 3 * total
    assert max(rows[n].hours for n in ("top_faculty", "overload_conflict_summary", "term_trend")) <= total
    for name in rows:
        stored = spark_rows(spark.read.parquet(f"{out}/{name}.parquet"))
        assert sum(stored.values()) == rows[name].rows
        assert stored == spark_rows(getattr(jobs, name)(spark, tables[folder], curated=f"{out}/curated_sections"))
