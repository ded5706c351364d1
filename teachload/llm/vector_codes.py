"""Compression of vectors to a few bytes: each part of a vector becomes the number of a typical part.

The typical parts (a codebook for each part) are fitted to all vectors in rounds. A round is one
pass in Spark: tasks add up the vectors nearest to each entry, and only these sums, whose number does
not depend on the data, reach the driver. All numbers are integers, so the result does not depend
on how the rows are dealt out.

The nearest entry is found by equal-average search. Entries are sorted by the sum of their
components. By the Cauchy-Schwarz inequality a distance is at least the squared difference of the
sums divided by the number of components, so the search goes outward from a part's own sum and ends
once that bound exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 4096
LARGEST = 1 << 26


def usable(vector: Column) -> Column:
    """Whether a vector is not null or empty and has only finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def whole_parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors of one length as integers by row, part and component, rounded down after scaling.

    A length that is no multiple of ``parts`` is filled up with zeros. Numbers are held within 2^26,
    which is 16,384 before scaling, so that distances fit 64 bits.
    """
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x = np.clip(np.floor(x * SCALE), -LARGEST, LARGEST).astype(np.int64)
    missing = -x.shape[1] % parts
    return np.pad(x, ((0, 0), (0, missing))).reshape(len(x), parts, -1)


def nearest(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``x`` the nearest entry and its squared distance; ties go to the lower number."""
    width, n = x.shape[1], len(entries)
    sums = entries.sum(1)
    order = np.argsort(sums, kind="stable")
    # One entry that is never reached stands at each end.
    ordered = np.concatenate([[np.inf], sums[order], [np.inf]])
    own = x.sum(1)
    right = np.searchsorted(sums[order], own) + 1
    left = right - 1
    best, found = np.full(len(x), np.iinfo(np.int64).max), np.full(len(x), n)
    open_rows = np.arange(len(x))
    while len(open_rows):
        below, above = np.abs(own[open_rows] - ordered[left[open_rows]]), np.abs(ordered[right[open_rows]] - own[open_rows])
        gap = np.minimum(below, above)
        # Rounding may prolong the search a little but never ends it early.
        going = np.isfinite(gap) & (gap * gap * (1 - 1e-12) <= best[open_rows].astype(float) * width)
        open_rows, down = open_rows[going], (below <= above)[going]
        entry = order[np.where(down, left[open_rows], right[open_rows]) - 1]
        distance = ((x[open_rows] - entries[entry]) ** 2).sum(1)
        better = (distance < best[open_rows]) | ((distance == best[open_rows]) & (entry < found[open_rows]))
        best[open_rows[better]], found[open_rows[better]] = distance[better], entry[better]
        left[open_rows[down]] -= 1
        right[open_rows[~down]] += 1
    return found, best


@dataclass
class Codebooks:
    """Entries as integers by part, entry and component, and the length of the vectors they encode."""

    entries: np.ndarray
    length: int

    def digest(self) -> str:
        """SHA-256 of all numbers in order, in decimal with commas between."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def fit(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6) -> Codebooks | None:
    """Codebooks for ``vectors``, started from the usable vectors with the smallest ids.

    The first of these also sets the length; vectors of another length are not used. With fewer
    vectors than ``entries`` the codebooks are smaller; without any the result is None. Entries that
    are nearest to nothing stay as they are. Rounds end early once nothing changes.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).where(usable(F.col("v")))
    first = rows.orderBy(F.asc_nulls_last("id"), "v").limit(entries).toArrow()
    if not first.num_rows:
        return None
    length = len(first["v"][0])
    start = pa.array([v for v in first["v"].to_pylist() if len(v) == length])
    books = whole_parts(start, parts).transpose(1, 0, 2)
    width = books.shape[2]
    same_length = rows.where(F.size("v") == length).select("v")
    for _ in range(rounds):

        def sums_of(batches, books=books):
            sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                x = whole_parts(batch.column(0), parts)
                for p in range(parts):
                    found, _ = nearest(x[:, p], books[p])
                    np.add.at(sums[p], found, x[:, p])
                    counts[p] += np.bincount(found, minlength=len(counts[p]))
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()), "n": pa.array(counts[part, entry]),
                "sums": pa.array(list(sums[part, entry]), pa.list_(pa.int64())),
            })

        found = same_length.mapInArrow(sums_of, "part int, entry int, n long, sums array<long>")
        total = found.groupBy("part", "entry").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(width)]).alias("sums")
        )
        moved = books.copy()
        for r in total.collect():  # at most parts * entries rows
            moved[r.part, r.entry] = [int(s) // r.n for s in r.sums]
        if (moved == books).all():
            break
        books = moved
    return Codebooks(books, length)


def encode(vector: Column, books: Codebooks | None) -> Column:
    """A struct of ``code`` (two hexadecimal digits for each part) and ``error`` (squared distance).

    Vectors that are not usable or have another length than the codebooks give null.
    """
    if books is None:
        return F.lit(None).cast("struct<code:string,error:long>")

    @F.arrow_udf("struct<code:string,error:long>")
    def codes(vectors: pa.Array) -> pa.Array:
        out = [None] * len(vectors)
        known = np.flatnonzero(vectors.is_valid().to_numpy(zero_copy_only=False))
        if len(known):
            x = whole_parts(vectors.take(pa.array(known)), len(books.entries))
            found, errors = zip(*(nearest(x[:, p], b) for p, b in enumerate(books.entries)))
            for i, code, error in zip(known, np.stack(found, 1).astype(np.uint8), sum(errors).tolist()):
                out[i] = {"code": code.tobytes().hex(), "error": error}
        return pa.array(out, pa.struct([("code", pa.string()), ("error", pa.int64())]))

    return codes.asNondeterministic()(F.when(usable(vector) & (F.size(vector) == books.length), vector))
