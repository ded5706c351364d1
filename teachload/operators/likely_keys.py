"""Known keys that a mistyped key may stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teachload.functions import nullif_blank


def _one_edit_forms(key: Column) -> Column:
    """Hashes shared by any two keys one edit apart.

    These are of the key itself, of the key without one character, and of the key with a gap in place
    of one. A key that lost a character equals the other one without it; two keys that differ in one
    character are equal with a gap there.
    """
    places = F.sequence(F.lit(1), F.length(key))
    before, after = (lambda i: F.substring(key, F.lit(1), i - 1)), (lambda i: F.substr(key, i + 1))
    shorter = F.transform(places, lambda i: F.xxhash64(F.concat(before(i), after(i))))
    gapped = F.transform(places, lambda i: F.xxhash64(before(i), F.lit(0), after(i)))
    return F.array_distinct(F.concat(F.array(F.xxhash64(key)), shorter, gapped))


def one_edit_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """(left, right) for all keys exactly one inserted, removed or replaced character apart.

    Both frames have one column of distinct, non-empty keys. Keys meet by hashes of their forms
    instead of each with each, and the exact distance is checked on those that meet. Keys of ``left``
    that are too long for any key of ``right`` are left out first.
    """
    a, b = left.toDF("left"), right.toDF("right")
    longest = b.agg(F.max(F.length("right")).alias("longest"))
    a = a.join(F.broadcast(longest), F.length("left") <= F.col("longest") + 1).select("left")  # a single row
    forms = lambda df, c: df.select(c, F.explode(_one_edit_forms(F.col(c))).alias("form"))
    # A key has about two forms for each character, which size estimates leave out; never broadcast them.
    met = forms(a, "left").hint("merge").join(forms(b, "right"), "form").select("left", "right").distinct()
    return met.where(F.levenshtein("left", "right", 1) == 1)


def likely_faculty_ids(sections: DataFrame, faculty: DataFrame) -> DataFrame:
    """For each person id on sections that names nobody, the known ids one typing error away.

    ``sections`` counts the rows with the unknown id and ``candidates`` its likely ids. Ids without any
    are left out.
    """
    known = faculty.select(nullif_blank("FacultyID").alias("id")).where("id is not null").distinct()
    used = sections.select(nullif_blank("FacultyID").alias("unknown_id")).where("unknown_id is not null").groupBy("unknown_id").agg(
        F.count("*").alias("sections"))
    unknown = used.join(known, F.col("unknown_id") == F.col("id"), "left_anti")
    pairs = one_edit_apart(unknown.select("unknown_id"), known).toDF("unknown_id", "likely_id")
    candidates = F.count("*").over(Window.partitionBy("unknown_id")).alias("candidates")
    return pairs.join(unknown, "unknown_id").select("unknown_id", "likely_id", "sections", candidates)
