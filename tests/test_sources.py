"""Source intake: declared schemas, CSV sources, empty strings kept apart from nulls."""

from __future__ import annotations

from teachload.operators.checks import join_on_key, row_count
from teachload.plans import jobs
from teachload.session import new_work_dir
from teachload.sources.schemas import FACULTY
from teachload.sources.tables import load_csv, read_source


def test_csv_source_keeps_padding_and_empty_strings(spark):
    folder = new_work_dir(spark, "csv-source")
    # Invented faculty rows with padding, an empty department and a quoted comma.
    text = (
        "FacultyID,FirstName,LastName,FullName,Department,Rank,EmployeeType,Campus,MaxLoadHoursPerWeek,Email\n"
        'EDU-F001 ,Ann,Lee,Ann Lee,"",Lecturer,Full-Time,Remote,10,a@example.org\n'
        ' EDU-F002,Bo,Kim,Bo Kim,"Business, Management",Professor,Adjunct,Hybrid,,\n'
    )
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{folder}/faculty.csv")
    df = read_source(spark, folder, "faculty")
    assert df.schema == FACULTY
    rows = {r.FacultyID: r for r in df.collect()}
    assert set(rows) == {"EDU-F001 ", " EDU-F002"}
    assert rows["EDU-F001 "].Department == ""
    assert rows[" EDU-F002"].Department == "Business, Management"
    assert rows[" EDU-F002"].Email is None
    assert rows[" EDU-F002"].MaxLoadHoursPerWeek is None
    assert load_csv(spark, f"{folder}/faculty.csv", FACULTY).count() == 2
    # No value spans lines here, so the file may as well be split over tasks.
    assert load_csv(spark, f"{folder}/faculty.csv", FACULTY, multi_line=False).collect() == df.collect()


def test_inner_join_on_padded_keys_and_row_count(spark):
    left = spark.createDataFrame([("a ", 1), ("A", 2), (" a", 3), (None, 4)], "k string, l int")
    right = spark.createDataFrame([("a", 5), ("A  ", 6), (None, 7)], "id string, r int")
    joined = join_on_key(left, right, "k", "id")
    assert sorted((r.l, r.r) for r in joined.collect()) == [(1, 5), (1, 6), (2, 5), (2, 6)]
    assert row_count(joined).first().rows == 4 and row_count(joined.where("false")).first().rows == 0


def test_validation_run_creates_a_missing_log(spark, data_root):
    folder = new_work_dir(spark, "no-log")
    for name in ["assignments", "faculty", "courses"]:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    appended = jobs.validation_run(spark, folder, "2026-01-05 06:00:00")
    ids = sorted(r.IssueID for r in appended.collect())
    assert ids == list(range(1, len(ids) + 1))
    assert appended.count() == jobs.run_all_rules(spark, folder).count()
