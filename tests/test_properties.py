"""Property tests: the distributed operators agree with brute force on generated inputs."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from teachload.functions import parse_hours
from teachload.operators.checks import candidate_pair_counts
from teachload.operators.intervals import overlap_pairs
from teachload.plans import curate

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

BASE = dt.date(2025, 1, 1)
interval_rows = st.lists(
    st.tuples(
        st.sampled_from(["P", "Q", "R"]),
        st.sampled_from(["S1", "S2", "S3", "S4", "S10", "S9"]),
        st.integers(0, 200),
        st.integers(1, 90),
    ),
    max_size=25,
)

SCHEMA = T.StructType([
    T.StructField("k", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("s", T.DateType()), T.StructField("e", T.DateType()),
])


def brute_pairs(rows):
    out = collections.Counter()
    for i, a in enumerate(rows):
        for j, b in enumerate(rows):
            if i != j and a[0] == b[0] and a[1] < b[1] and a[2] < b[3] and b[2] < a[3]:
                out[(a[0], a[1], b[1], a[2], b[2])] += 1
    return out


@SETTINGS
@given(interval_rows, st.sampled_from([1, 7, 30, 400]))
def test_binned_overlap_join_equals_brute_force(spark, raw, bin_days):
    rows = [(k, i, BASE + dt.timedelta(days=s), BASE + dt.timedelta(days=s + n)) for k, i, s, n in raw]
    df = spark.createDataFrame(rows, SCHEMA)
    got = collections.Counter(
        (r._k, r.a_id, r.b_id, r.a_s, r.b_s)
        for r in overlap_pairs(df, F.col("k"), "id", "s", "e", bin_days=bin_days).collect()
    )
    assert got == brute_pairs(rows)


@SETTINGS
@given(interval_rows)
def test_pair_counts_equal_enumeration(spark, raw):
    rows = [(k, i, None, None, None, None, None, None) for k, i, _, _ in raw]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in
                           ["FacultyID", "SectionID", "a", "b", "c", "d", "e", "f"]])
    df = spark.createDataFrame(rows, schema)
    got = {r.person_key: (r.sections, r.pairs) for r in candidate_pair_counts(df).collect()}
    expected = {}
    for k in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == k]
        expected[k] = (len(mine), sum(1 for a in mine for b in mine if a[1] < b[1]))
    assert got == expected


def reference_hours(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    v = decimal.Decimal(t).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return v if abs(v) < decimal.Decimal("100000000") else None


hours_text = st.one_of(
    st.none(),
    st.from_regex(r"\A[ \t]?[+-]?[0-9]{1,4}(\.[0-9]{0,4})?[ ]?\Z"),
    st.sampled_from(["n/a", "TBD", "", " ", "3,5", "4 hrs", "1e1", ".5", "5.", "-0", "45", "2.345", "2.355"]),
)


@SETTINGS
@given(st.lists(hours_text, max_size=30))
def test_hours_parse_like_a_plain_decimal(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "h string")
    got = [r[0] for r in df.select(parse_hours("h")).collect()]
    assert got == [reference_hours(t) for t in texts]


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["S1", "s1 ", "S2", " S2", "S3"]),
                          st.sampled_from(["F1", "f1", "F2", None, "", "ZZ"]),
                          st.sampled_from(["C1", "C2", "CX", None]),
                          st.sampled_from(["3", "0", "n/a", "45", None])), max_size=25))
def test_curated_and_rejected_add_up(spark, raw):
    from tests.fixture_data import courses_df, faculty_df, sections_df
    rows = [(s, f, c, "T1", h, BASE, BASE + dt.timedelta(days=10)) for s, f, c, h in raw]
    sections = sections_df(spark, rows) if rows else sections_df(spark, [("S0", "F1", "C1", "T1", "3", BASE, BASE)])
    fac = faculty_df(spark, [("F1", "Physics", 10), ("F2", "Biology", 10)])
    crs = courses_df(spark, [("C1", "Physics"), ("C2", "Physics")])
    cur, rej = curate.curate(sections, fac, crs)
    distinct_keys = sections.select(F.upper(F.trim("SectionID"))).distinct().count()
    assert cur.count() + rej.count() == distinct_keys
    assert cur.select("SectionID").distinct().count() == cur.count()
