"""Removing passages that occur more than once anywhere in a corpus, to the byte.

A passage is any string of ``LENGTH`` bytes. Comparing all suffixes of a large corpus would move it
several times over, so only suffixes at anchors are looked at: the places with the least hash of
``GRAM`` bytes among those of some passage. Equal passages have equal anchors, so nothing is missed.

1. Anchors whose surroundings occur again as a whole are repeated as far as a passage can reach.
2. The others are suffixes that share ``GRAM`` bytes or more with another one. Spark sorts them,
   which gives slices of an enhanced suffix array. A scan with a stack turns the common prefix
   lengths of neighbours into a tree of intervals; each interval holds all occurrences of one
   string. Sorting its members by what stands before them shows how far the string extends to the
   left, and for which of them.
3. Where very many different suffixes share an anchor, no task takes them all. Their passages are
   counted by hash instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teachload.llm.columns import fresh_name, stored
from teachload.llm.word_hashes import BLOCK, Hasher, mix, text_buffers

LENGTH, GRAM = 200, 32
BEFORE = LENGTH - GRAM  # how far a passage may start before its anchor
CROWD = 20_000  # most suffixes of one anchor that are compared in one task, about 8 MB
MARGIN = 2 * LENGTH


def _sliding(values: np.ndarray, width: int, least) -> np.ndarray:
    """``least`` (minimum or maximum) of each ``width`` neighbours."""
    span = 1
    count = len(values) - width + 1
    while span * 2 <= width:
        values = least(values[:-span], values[span:])
        span *= 2
    return least(values[:count], values[width - span : width - span + count])


def anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of anchors, hashes of the bytes there, and hashes of their surroundings."""
    n = len(text)
    if n < LENGTH:
        return (np.zeros(0, np.int64),) * 3
    found = []
    for core in range(0, n, BLOCK):
        a, b = max(0, core - MARGIN), min(n, core + BLOCK + MARGIN)
        if b - a < LENGTH:
            a = b - LENGTH
        h = Hasher(text[a:b])
        at = np.arange(b - a - GRAM + 1)
        grams = h(at, at + GRAM)
        least = np.pad(_sliding(grams, BEFORE + 1, np.minimum), BEFORE)
        pos = np.flatnonzero(grams == _sliding(least, BEFORE + 1, np.maximum))
        pos = pos[(pos + a >= core) & (pos + a < core + BLOCK)]
        left, right = np.minimum(BEFORE, pos + a), np.minimum(LENGTH, n - pos - a)
        around = h(pos - left, pos + right) + (left * 1000 + right).astype(np.uint64)
        found.append((pos + a, grams[pos].view(np.int64), mix(around).view(np.int64)))
    return tuple(np.concatenate(c) for c in zip(*found))


def _anchor_rows(batches):
    for batch in batches:
        keys = batch.column(0).to_numpy()
        data, at = text_buffers(batch.column(1))
        for key, a, b in zip(keys, at, at[1:]):
            pos, gram, around = anchors(data[a:b])
            for i in range(0, len(pos), 1 << 16):
                part = slice(i, i + (1 << 16))
                yield pa.RecordBatch.from_pydict({
                    "row": np.full(len(pos[part]), key), "at": pos[part].astype(np.int32), "gram": gram[part], "around": around[part],
                    "after": np.minimum(LENGTH, b - a - pos[part]).astype(np.int32),
                })


def _padded(column: pa.ChunkedArray, width: int, turned: bool) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings as rows of one matrix, and their lengths; ``turned`` ones read backwards."""
    values = column.to_pylist()
    if turned:
        values = [v[::-1] for v in values]
    joined = b"".join(v.ljust(width, b"\0") for v in values)
    return np.frombuffer(joined, np.uint8).reshape(len(values), width), np.array([len(v) for v in values])


def _common(matrix: np.ndarray, lengths: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Lengths of the common prefixes of rows i and rows j."""
    differ = matrix[i] != matrix[j]
    first = np.where(differ.any(axis=1), differ.argmax(axis=1), matrix.shape[1])
    return np.minimum(first, np.minimum(lengths[i], lengths[j]))


def intervals(common: np.ndarray):
    """(length, first, last) of all intervals of a suffix array, from its common prefix lengths.

    An interval is a longest run of suffixes that share a prefix of that length.
    """
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*common.tolist(), -1]):
        first = i
        while stack and stack[-1][0] > length:
            top, first = stack.pop()
            yield top, first, i
        if length >= 0 and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def _suffix_spans(t: pa.Table) -> pa.RecordBatch | None:
    """Repeated spans around the anchors of complete groups; rows are sorted by group and suffix."""
    grams = t.column("gram").to_numpy()
    right, right_n = _padded(t.column("right"), LENGTH, False)
    left, left_n = _padded(t.column("left"), BEFORE, True)
    place = np.arange(len(grams))
    common = _common(right, right_n, place[:-1], place[1:])
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    sizes = np.diff(np.append(starts, len(grams)))

    pair = starts[sizes == 2]
    back = _common(left, left_n, pair, pair + 1)
    long_enough = back + common[pair] >= LENGTH
    pair, back = pair[long_enough], back[long_enough]
    found = [(pair, back, common[pair]), (pair + 1, back, common[pair])]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        texts = t.column("left").slice(start, size).to_pylist()
        rank = np.empty(size, np.int64)
        rank[sorted(range(size), key=lambda i: texts[i][::-1])] = np.arange(size)
        for length, first, last in intervals(common[start : start + size - 1]):
            members = start + first + np.argsort(rank[first : last + 1])
            shared = _common(left, left_n, members[:-1], members[1:])
            back = np.maximum(np.append(shared, 0), np.append(0, shared))
            kept = back + length >= LENGTH
            found.append((members[kept], back[kept], np.full(kept.sum(), length)))
    i, back, ahead = (np.concatenate(c) for c in zip(*found))
    alone = t.column("n").to_numpy()[i] == 1  # the others are covered as a whole already
    i, back, ahead = i[alone], back[alone], ahead[alone]
    if not len(i):
        return None
    at = t.column("at").to_numpy()[i]
    return pa.RecordBatch.from_pydict({
        "row": t.column("row").to_numpy()[i], "start": (at - back).astype(np.int32), "end": (at + ahead).astype(np.int32),
    })


def _by_suffix_array(batches):
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        grams = table.column("gram").to_numpy()
        cut = int(np.searchsorted(grams, grams[-1]))
        if cut and (spans := _suffix_spans(table.slice(0, cut))):
            yield spans
        held = table.slice(cut)
    if held is not None and (spans := _suffix_spans(held)):
        yield spans


def _passages(batches):
    """The hash of every passage over each anchor, with the anchor's place in it.

    A passage over two anchors comes twice, but with different places, so it is no copy of itself.
    """
    for batch in batches:
        for row, at, n, left, right in zip(*(batch.column(c).to_pylist() for c in ("row", "at", "n", "left", "right"))):
            text = np.frombuffer(left + right, np.uint8)
            start = np.arange(min(len(left), len(text) - LENGTH) + 1)
            if len(start):
                place = (len(left) - start).astype(np.uint64)
                hashes = mix(Hasher(text)(start, start + LENGTH) + place).view(np.int64)
                first = (at - len(left) + start).astype(np.int32)
                yield pa.RecordBatch.from_pydict({"passage": hashes, "row": np.full(len(start), row), "start": first, "n": np.full(len(start), n)})


def repeated_spans(rows: DataFrame) -> DataFrame:
    """(row, start, end) of stretches that lie in repeated passages, from (row long, text string).

    Spans of one row may touch or overlap; together they cover exactly the repeated bytes. Counts by
    anchor are stored before they are joined: Spark splits a hot key only where both sides of a join
    come straight from a shuffle.
    """
    spark = rows.sparkSession
    found = stored(spark, rows.mapInArrow(_anchor_rows, "row long, at int, gram long, around long, after int"), "anchors")
    again = stored(spark, found.groupBy("gram").agg(F.count("*").alias("c")).where("c > 1").select("gram"), "repeated-anchors")
    shared = stored(spark, found.join(again, "gram", "left_semi"), "shared-anchors")
    kinds = shared.groupBy("gram", "around").agg(F.count("*").alias("n"), F.min(F.struct("row", "at", "after")).alias("p"))
    kinds = stored(spark, kinds.select("gram", "around", "n", "p.*"), "anchor-surroundings")

    whole = shared.join(kinds.where("n > 1").select("gram", "around"), ["gram", "around"], "left_semi").select(
        "row", F.greatest(F.col("at") - BEFORE, F.lit(0)).alias("start"), (F.col("at") + F.col("after")).alias("end")
    )
    open_grams = stored(spark, kinds.groupBy("gram").agg(F.count("*").alias("crowd")).where("crowd > 1"), "open-anchors")
    bytes_ = F.col("text").cast("binary")
    begin = F.greatest(F.col("at") - BEFORE, F.lit(0))
    suffixes = kinds.join(open_grams, "gram").join(rows, "row").select(
        "gram", "crowd", "row", "at", "n",
        F.substring(bytes_, begin + 1, F.col("at") - begin).alias("left"), F.substring(bytes_, F.col("at") + 1, F.col("after")).alias("right"),
    )
    suffixes = stored(spark, suffixes, "suffixes")
    slices = suffixes.where(F.col("crowd") <= CROWD).repartition("gram").sortWithinPartitions("gram", "right")
    near = slices.mapInArrow(_by_suffix_array, "row long, start int, end int")

    passages = suffixes.where(F.col("crowd") > CROWD).mapInArrow(_passages, "passage long, row long, start int, n long")
    counted = passages.groupBy("passage").agg(F.sum("n").alias("c")).where("c > 1").select("passage")
    crowded = passages.where("n = 1").join(counted, "passage", "left_semi").select("row", "start", F.col("start") + LENGTH)
    return whole.union(near).union(crowded)


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """What is left of each text, and the number of removed runs."""
    data, at = text_buffers(texts)
    kept, runs = [], []
    for s, a, b in zip(spans.to_pylist(), at, at[1:]):
        edge = np.zeros(b - a + 1, np.int32)
        for span in s or ():
            edge[span["start"]] += 1
            edge[span["end"]] -= 1
        gone = np.cumsum(edge) > 0
        kept.append(data[a:b][~gone[:-1]].tobytes())
        runs.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(runs, pa.int64())], names=["kept", "n_spans"])


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", into: str = "repeats") -> DataFrame:
    """``df`` with a struct ``into``: the bytes ``kept`` of each text and ``n_spans``, the removed runs.

    A byte is removed if a string of 200 bytes over it also starts anywhere else, in the same text
    or another; all copies go, the first included. Texts count as UTF-8, null as empty. The rest
    may begin or end inside a character. Rows come back once each; equal rows count as copies of
    each other. A column named as ``into`` is replaced.
    """
    key = fresh_name(df, "row_key")
    row = F.xxhash64(F.col(id_col), F.col(text_col))
    rows = df.select(row.alias("row"), F.col(text_col).alias("text")).where(F.octet_length("text") >= LENGTH)
    spans = repeated_spans(rows).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    spans = spans.select(F.col("row").alias(key), F.col("spans").alias(held := fresh_name(df, "spans")))
    cut = F.arrow_udf(_cut, "struct<kept:binary,n_spans:long>").asNondeterministic()
    joined = df.withColumn(key, row).join(spans, key, "left")
    return joined.withColumn(into, cut(F.col(text_col), F.col(held))).drop(key, held)
