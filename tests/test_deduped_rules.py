"""Rules with repeated dimension rows collapsed: findings follow one surviving copy per key."""

from __future__ import annotations

import collections
import decimal

from pyspark.sql import functions as F

from teachload.functions import parse_hours, rnorm, tnorm
from teachload.plans import jobs


def test_overload_deduped_follows_one_copy(spark, data_root):
    tables = f"{data_root}/sf0.01"
    a = spark.read.parquet(f"{tables}/assignments.parquet")
    f = spark.read.parquet(f"{tables}/faculty.parquet")
    sums = {r.k: (r.h, r.raw) for r in a.groupBy(rnorm("FacultyID").alias("k")).agg(
        F.sum(parse_hours("ScheduledHoursPerWeek")).alias("h"), F.min("FacultyID").alias("raw")).collect()}
    limits = collections.defaultdict(set)
    for r in f.select(rnorm("FacultyID").alias("k"), "MaxLoadHoursPerWeek").collect():
        limits[r.k].add(r.MaxLoadHoursPerWeek)
    found = jobs.overload_deduped(spark, tables).collect()
    flagged = set()
    for r in found:
        key = r.RowKey.rstrip(" ").upper()
        total, limit = r.Details.removeprefix("Assigned ").split(" > Maxload ")
        h, raw = sums[key]
        assert (decimal.Decimal(total), r.RowKey) == (h, raw)
        assert int(limit) in limits[key] and decimal.Decimal(total) > int(limit)
        flagged.add(key)
    assert len(flagged) == len(found)
    # People whose every copy has the same limit are flagged exactly when over it.
    for k, ls in limits.items():
        if len(ls) == 1 and None not in ls and k in sums and sums[k][0] is not None:
            assert (sums[k][0] > next(iter(ls))) == (k in flagged)


def test_department_mismatch_deduped_has_one_finding_per_row(spark, data_root):
    tables = f"{data_root}/sf0.01"
    deduped = collections.Counter((r.RowKey, r.Details) for r in jobs.department_mismatch_deduped(spark, tables).collect())
    full = collections.Counter((r.RowKey, r.Details) for r in jobs.department_mismatch(spark, tables).collect())
    a = spark.read.parquet(f"{tables}/assignments.parquet")
    rows_per_section = collections.Counter(r.SectionID for r in a.select("SectionID").collect())
    per_section = collections.Counter()
    for (sid, _), n in deduped.items():
        per_section[sid] += n
        assert (sid, _) in full  # every deduped finding is one of the combinations
    assert all(n <= rows_per_section[sid] for sid, n in per_section.items())
    f = spark.read.parquet(f"{tables}/faculty.parquet")
    c = spark.read.parquet(f"{tables}/courses.parquet")
    clean_f = {r.k for r in f.groupBy(tnorm("FacultyID").alias("k")).agg(F.count("*").alias("n")).where("n = 1").collect()}
    clean_c = {r.k for r in c.groupBy(tnorm("CourseCode").alias("k")).agg(F.count("*").alias("n")).where("n = 1").collect()}
    # Where neither dimension repeats, collapsing changes nothing.
    for (sid, details), n in full.items():
        fid = details.split("; FacultyID=")[1].split("; CourseCode=")[0]
        code = details.split("; CourseCode=")[1]
        if fid.strip(" ").upper() in clean_f and code.strip(" ").upper() in clean_c:
            assert deduped[(sid, details)] == n
