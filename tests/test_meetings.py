"""Meeting patterns and the double bookings they show."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from teachload.operators.intervals import interval_bin_sides, overlap_pairs

D = dt.date


def test_open_ended_ranges_stay_few_rows_and_find_all_pairs(spark):
    ranges = {"a": (D(1, 1, 1), D(9999, 12, 31)), "b": (D(2024, 1, 1), D(2050, 1, 1)), "c": (D(2049, 12, 31), D(9999, 12, 31)),
              "d": (D(2024, 1, 1), D(2024, 5, 1)), "e": (D(2050, 1, 1), D(2050, 1, 2)), "f": (D(1900, 1, 1), D(2024, 1, 1))}
    df = spark.createDataFrame([("k", i, *r) for i, r in ranges.items()], "k string, id string, s date, e date")
    x, _, _ = interval_bin_sides(df, F.col("k"), "id", "s", "e")
    assert max(r["count"] for r in x.groupBy("x_id").count().collect()) <= 64
    expected = {(a, b) for a, (s, e) in ranges.items() for b, (t, u) in ranges.items() if a < b and s < u and t < e}
    got = [(r.a_id, r.b_id) for r in overlap_pairs(df, F.col("k"), "id", "s", "e").collect()]
    assert sorted(got) == sorted(expected)
