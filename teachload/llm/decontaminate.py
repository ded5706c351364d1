"""Finding benchmark passages in documents, also slightly edited ones.

Texts are compared as sequences of words, A to Z as lower case and without the punctuation around
them. An item that may differ by ``k`` edits is cut into ``k`` + 1 pieces. Each edit changes at most one of them, so every match holds at
least one piece unchanged, at most ``k`` words from its place. Texts are searched for the pieces by
hash, and the surroundings of each one found are compared with the item by edit distance. No match
is lost, wherever its edits lie.
"""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teachload.llm.columns import fresh_name, stored
from teachload.llm.word_hashes import bare_word_bounds, text_buffers, words_hashed

EDITED_FROM = 10  # words; shorter items must match exactly
LONGEST_PIECE = 10
FILTER_BITS = 22
STEP = np.uint64(0xD6E8FEB86659FD93)


def item_words(data: np.ndarray) -> np.ndarray:
    return words_hashed(data, bounds=bare_word_bounds)


def allowed_edits(n_words: int, share: float) -> int:
    return max(1, int(n_words * share)) if n_words >= EDITED_FROM else 0


def nearest(item: np.ndarray, words: np.ndarray, limit: int) -> tuple[int, int, int] | None:
    """(edits, first word, number of words) of the stretch of ``words`` that is nearest to ``item``.

    Among equally near ones the first and then the shortest counts. None if all need more than
    ``limit`` edits.
    """
    edit = len(words) + 1  # the cost of an edit; the rest of a cost is the place where the stretch begins
    row = np.arange(len(words) + 1)
    steps = row * edit
    for word in item:
        changed = np.concatenate([[row[0] + edit], np.minimum(row[:-1] + edit * (words != word), row[1:] + edit)])
        row = np.minimum.accumulate(changed - steps) + steps  # words put in cost one edit each
        if row.min() >= edit * (limit + 1):
            return None
    end = int(row.argmin())
    edits, first = divmod(int(row[end]), edit)
    return edits, first, end - first


def runs(words: np.ndarray, longest: int):
    """For each size up to ``longest``, the hashes of all runs of so many words."""
    h = np.zeros(len(words) + 1, np.uint64)
    for size in range(1, min(longest, len(words)) + 1):
        h = h[:-1] * STEP + words[size - 1 :]
        yield size, h


class ItemIndex:
    """The pieces of benchmark items by their hashes, apart for each number of words."""

    def __init__(self, items: list[tuple[int, str]], share: float):
        self.items = []
        pieces: dict[int, list] = {}
        for item_id, text in items:
            words = item_words(np.frombuffer(text.encode(), np.uint8))
            if len(words):
                edits = allowed_edits(len(words), share)
                place = np.arange(edits + 1) * (len(words) // (edits + 1))
                size = min(len(words) // (edits + 1), LONGEST_PIECE)
                *_, (_, hashes) = runs(words, size)
                pieces.setdefault(size, []).append((hashes[place], np.full(edits + 1, len(self.items)), place))
                self.items.append((item_id, words, edits))
        self.known = np.zeros(1 << FILTER_BITS, bool)
        self.pieces = {}
        for size, found in pieces.items():
            keys, owner, place = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(keys)
            self.pieces[size] = keys[order], owner[order], place[order]
            self.known[keys >> np.uint64(64 - FILTER_BITS)] = True

    def begins(self, words: np.ndarray) -> np.ndarray:
        """Sorted rows (item, where it would begin in the text), one for each piece found."""
        out = [np.zeros((0, 2), np.int64)]
        for size, hashes in runs(words, max(self.pieces, default=0)):
            if size in self.pieces:
                keys, owner, place = self.pieces[size]
                at = np.flatnonzero(self.known[hashes >> np.uint64(64 - FILTER_BITS)])
                low, high = np.searchsorted(keys, hashes[at], "left"), np.searchsorted(keys, hashes[at], "right")
                n = high - low
                piece = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
                out.append(np.stack([owner[piece], np.repeat(at, n) - place[piece]], axis=1))
        return np.unique(np.concatenate(out), axis=0) if len(out) > 1 and any(map(len, out)) else out[0]

    def find(self, words: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(item_id, first word, number of words, edits) of the best match of each item in a text."""
        begins = self.begins(words)
        out = []
        for rows in np.split(begins, np.flatnonzero(np.diff(begins[:, 0])) + 1) if len(begins) else []:
            item_id, item, edits = self.items[rows[0, 0]]
            best = None
            for near in np.split(rows[:, 1], np.flatnonzero(np.diff(rows[:, 1]) > 2 * edits) + 1):
                start = max(0, int(near[0]) - edits)
                match = nearest(item, words[start : int(near[-1]) + len(item) + 2 * edits], edits)
                if match and (best is None or match[0] < best[0]):
                    best = match[0], start + match[1], match[2]
                    if best[0] == 0:
                        break
            if best:
                out.append((item_id, best[1], best[2], best[0]))
        return sorted(out)


MATCHES = "array<struct<item_id:long,first_word:int,n_words:int,edits:int>>"


def find_items(
    df: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
    into: str = "benchmark_items", share: float = 0.1, block: int = 20_000,
) -> DataFrame:
    """``df`` with the benchmark items that each whole text contains, and where.

    An item counts as contained if a stretch of the text differs from it by at most ``share`` of
    its words (at least one edit for items of ten words or more; shorter ones must match exactly).
    Punctuation at the edges of words is ignored. Items without words, and null ones, are left out;
    short ones are searched like all others, so leave answers such as "yes" out of ``benchmark`` if
    they should not count. Each item is listed once per text, at its best place. Null and empty texts contain nothing. Every row comes
    back once; a column named as ``into`` is replaced.

    The benchmark is the query set: it reaches the executors in blocks of ``block`` items. One block
    is searched for when the result is computed. Several take a pass over the texts each, at once
    and one after another, so that neither driver nor executors hold more than one index.
    """
    spark = df.sparkSession
    items = benchmark.select(F.col(item_id_col).cast("long").alias("i"), F.col(item_text_col).alias("t")).where("t is not null")
    rows = items.toLocalIterator()
    held = list(itertools.islice(rows, block))
    text, digest, parts = df[text_col], F.sha2(df[text_col].cast("binary"), 256), []
    while held:
        following = list(itertools.islice(rows, block))
        if not parts and not following:
            break
        index = spark.sparkContext.broadcast(ItemIndex(held, share))
        found = df.select(digest.alias("digest"), _matches(index)(text).alias("found")).where("size(found) > 0")
        parts.append(stored(spark, found.dropDuplicates(["digest"]), "benchmark-items"))
        index.destroy()
        held = following
    if not parts:
        return df.withColumn(into, _matches(spark.sparkContext.broadcast(ItemIndex(held, share)))(text))

    key, found = fresh_name(df, "text_digest"), fresh_name(df, "found_items")
    every = functools.reduce(DataFrame.union, parts).groupBy(F.col("digest").alias(key))
    every = every.agg(F.sort_array(F.flatten(F.collect_list("found"))).alias(found))
    out = df.withColumn(key, digest).join(every, key, "left")
    return out.withColumn(into, F.coalesce(found, F.array().cast(MATCHES))).select(*df.withColumn(into, F.lit(0)).columns)


def _matches(index: Broadcast):
    """A function from texts to the items of ``index`` that they contain."""

    def matches(texts: pa.Array) -> pa.Array:
        data, at = text_buffers(texts)
        out = []
        for a, b in zip(at, at[1:]):
            found = index.value.find(item_words(data[a:b]))
            out.append([dict(zip(("item_id", "first_word", "n_words", "edits"), m)) for m in found])
        fields = [("item_id", pa.int64()), ("first_word", pa.int32()), ("n_words", pa.int32()), ("edits", pa.int32())]
        return pa.array(out, pa.list_(pa.struct(fields)))

    return F.arrow_udf(matches, MATCHES).asNondeterministic()
