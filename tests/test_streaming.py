"""Streaming jobs: stopping and restarting from the checkpoint neither loses nor repeats findings."""

from __future__ import annotations

import collections

import pytest

from teachload.operators.rules import time_overlaps
from teachload.session import new_work_dir
from teachload.sources.tables import scan_table
from teachload.streaming.overlaps import GROUPS, start_overlap_detection
from teachload.streaming.row_checks import row_check_findings, start_row_checks

PARTS = 4


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def _stream_in_two_sessions(spark, tables, start):
    """Land half of the assignments, run the stream to the end, then land the rest and restart."""
    work = new_work_dir(spark, "stream-run")
    sink, ck, landing = f"{work}/sink", f"{work}/checkpoint", f"{work}/landing"
    pieces = scan_table(spark, tables, "assignments").randomSplit([1.0] * PARTS, seed=7)
    for i in range(PARTS // 2):
        pieces[i].write.parquet(f"{landing}/part{i}")
    start(f"{landing}/*", sink, ck).awaitTermination()
    first = spark.read.parquet(sink).count()
    for i in range(PARTS // 2, PARTS):
        pieces[i].write.parquet(f"{landing}/part{i}")
    start(f"{landing}/*", sink, ck).awaitTermination()
    assert 0 < first
    return spark.read.parquet(sink)


def test_row_checks_restart(spark, data_root):
    tables = f"{data_root}/sf0.001"
    faculty = scan_table(spark, tables, "faculty")

    def start(source, sink, ck):
        return start_row_checks(spark, source, faculty, sink, ck, max_files_per_trigger=1)

    got = _stream_in_two_sessions(spark, tables, start)
    assert _rows(got) == _rows(row_check_findings(scan_table(spark, tables, "assignments"), faculty))


@pytest.mark.parametrize("salts", [1, 3])
def test_overlap_detection_restart(spark, data_root, salts):
    tables = f"{data_root}/sf0.001"

    def start(source, sink, ck):
        return start_overlap_detection(spark, source, sink, ck, max_files_per_trigger=1, salts=salts)

    got = _stream_in_two_sessions(spark, tables, start)
    assert _rows(got) == _rows(time_overlaps(scan_table(spark, tables, "assignments")))


def test_overlap_state_is_packed(spark, data_root):
    """The state store holds one entry for a group of people, not several for each section."""
    work = new_work_dir(spark, "stream-state")
    q = start_overlap_detection(spark, f"{data_root}/sf0.001", f"{work}/sink", f"{work}/checkpoint", "assignments.parquet")
    q.awaitTermination()
    entries = max(o["numRowsTotal"] for p in q.recentProgress for o in p["stateOperators"])
    assert 0 < entries <= GROUPS < scan_table(spark, f"{data_root}/sf0.001", "assignments").count()
