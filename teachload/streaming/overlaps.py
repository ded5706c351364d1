"""Overlap detection on arriving assignments.

Spark keeps the usable sections of every person in its state store, and a batch compares its own
sections with those and with each other. A pair is therefore emitted exactly once, in the batch where
the later of its two rows arrives. State is checkpointed, so a restart neither loses nor repeats pairs.
Sections can arrive late by any amount, so none is ever dropped from the state.

People are dealt over a fixed number of groups, and the sections of a group are one packed entry of
the state store. An entry for each section would take many times the memory, and one for each person
would cost more calls than comparisons. Within a group sections are sorted by person and start, so the
work is that of sorting plus the number of overlaps.

If a few people hold a large share of all sections, set ``salts``: the sections of a person are then
dealt over that many groups and compared in each with all others of that person.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teachload.functions import rnorm
from teachload.operators.checks import usable_interval
from teachload.operators.intervals import meets_later, oriented
from teachload.operators.rules import overlap_issues
from teachload.session import ship_package
from teachload.streaming.sources import assignment_stream, run_to_sink

GROUPS = 512
COLUMNS = ["SectionID", "FacultyID", "StartDate", "EndDate"]
PAIRS = ", ".join(f"{side}_SectionID string, {side}_FacultyID string, {side}_StartDate int, {side}_EndDate int" for side in "xy")
PAIRS_AT_ONCE = 1 << 16


def _places(person, start, end, x, y) -> Iterator[tuple]:
    """Places of rows of ``x`` and ``y`` where y starts inside x's range, in blocks of bounded size.

    ``person`` numbers the people; dates are days.
    """
    import numpy as np

    point = lambda rows, day: (person[rows] << 33) + day[rows] + (1 << 31)  # days have 32 bits
    y = y[np.argsort(point(y, start), kind="stable")]
    starts = point(y, start)
    first, last = np.searchsorted(starts, point(x, start)), np.searchsorted(starts, point(x, end))
    before = np.concatenate([[0], np.cumsum(last - first)])  # pairs of all earlier rows of x
    for a in range(0, int(before[-1]), PAIRS_AT_ONCE):
        pair = np.arange(a, min(a + PAIRS_AT_ONCE, int(before[-1])))
        i = np.searchsorted(before, pair, "right") - 1
        yield x[i], y[first[i] + pair - before[i]]


def _new_pairs(key, frames, state):
    """Pairs of a group's sections of which at least one is new; then all of them are its state."""
    import numpy as np
    import pandas as pd
    import pyarrow as pa

    new = pa.concat_tables([pa.Table.from_pandas(f, preserve_index=False) for f in frames])
    n_old, rows = 0, new
    if state.exists:
        old = pa.ipc.open_stream(state.get[0]).read_all()
        n_old, rows = len(old), pa.concat_tables([old, new.cast(old.schema)])
    packed = pa.BufferOutputStream()
    with pa.ipc.new_stream(packed, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(rows.combine_chunks())
    state.update((packed.getvalue().to_pybytes(),))

    person = np.unique(rows["person"].to_numpy(), return_inverse=True)[1].astype(np.int64)
    values = {c: rows[c].to_numpy() for c in COLUMNS}
    start, end = (values[c].astype(np.int64) for c in ("StartDate", "EndDate"))
    every, at_home = np.arange(len(rows)), rows["at_home"].to_numpy()
    home = np.flatnonzero(at_home)
    for x, y in ((home[home >= n_old], every), (home[home < n_old], every[n_old:])):
        for i, j in _places(person, start, end, x, y):
            yield pd.DataFrame({f"{side}_{c}": v[at] for side, at in (("x", i), ("y", j)) for c, v in values.items()})


def overlap_findings(sections: DataFrame, salts: int = 1, groups: int = GROUPS) -> DataFrame:
    """TimeOverlap findings of a stream of sections."""
    usable = sections.where(usable_interval("FacultyID", "StartDate", "EndDate") & F.col("SectionID").isNotNull())
    salt = F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    rows = usable.select(
        "SectionID", "FacultyID", F.unix_date("StartDate").alias("StartDate"), F.unix_date("EndDate").alias("EndDate"),
        F.xxhash64(rnorm("FacultyID")).alias("person"), salt.alias("salt"),
    ).withColumns({
        "people": F.pmod("person", F.lit(groups)),
        "at_home": F.pmod(F.xxhash64("SectionID"), F.lit(salts)) == F.col("salt"),
    })
    found = rows.groupBy("people", "salt").applyInPandasWithState(
        _new_pairs, PAIRS, "sections binary", "append", "NoTimeout")
    # People were told apart by a hash, which two of them can share.
    found = found.where((rnorm("x_FacultyID") == rnorm("y_FacultyID")) & meets_later("SectionID", "StartDate", "EndDate"))
    days = {f"{side}_{c}": F.date_from_unix_date(f"{side}_{c}") for side in "xy" for c in ("StartDate", "EndDate")}
    pairs = oriented(found.withColumns(days), rnorm("x_FacultyID"), COLUMNS, "SectionID")
    return overlap_issues(pairs, {"StartDate": "date", "EndDate": "date"})


def start_overlap_detection(
    spark: SparkSession,
    source_dir: str,
    sink: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    salts: int = 1,
):
    """Start the streaming overlap detection; returns the StreamingQuery.

    ``salts`` must stay the same when a stopped stream is restarted from its checkpoint.
    """
    ship_package(spark.sparkContext)
    stream = assignment_stream(spark, source_dir, pattern, max_files_per_trigger)
    return run_to_sink(overlap_findings(stream, salts), sink, checkpoint, available_now)
