"""Fill-in-the-middle rearrangement of texts, so that a language model learns to complete gaps.

A text is cut in three at the borders of its units (a run of the letters A to Z, or any other single
character) and written as prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``). Some
texts stay ``plain``. Each choice depends only on a seed and the document's id.

A cut is given as a number of units, but a text is cut at code points. Therefore the text's bytes are
counted in fixed blocks, a Fenwick tree holds the units and code points of the blocks, and a descent
through the tree leads to the block of a cut; only that block is searched.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teachload.llm.columns import fresh_name, let
from teachload.llm.word_hashes import text_buffers

MARKERS = ("<P>", "<S>", "<M>")
BLOCK = 1024

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


class TextIndex:
    """Units and code points of one text in UTF-8, by block."""

    def __init__(self, data: np.ndarray, block: int = BLOCK):
        letter = _LETTER[data]
        self.points = (data & 0xC0) != 0x80  # bytes that begin a code point
        self.units = self.points.copy()
        self.units[1:] &= ~(letter[1:] & letter[:-1])
        self.block = block
        edges = np.arange(0, len(data), block)
        counts = [np.add.reduceat(x, edges, dtype=np.int64) if len(edges) else np.zeros(0, np.int64) for x in (self.units, self.points)]
        self.tree = np.concatenate([np.zeros((1, 2), np.int64), np.stack(counts, 1)])
        self.n_units, self.n_points = (int(c.sum()) for c in counts)
        step = 1
        while step < len(self.tree):  # node i holds the lowbit(i) blocks up to block i
            upper = self.tree[2 * step :: 2 * step]
            upper += self.tree[step :: 2 * step][: len(upper)]
            step *= 2

    def point_of(self, unit: int) -> int:
        """How many code points stand before a unit, counted from 0; the end of the text is one more unit."""
        if unit >= self.n_units:
            return self.n_points
        at, points = 0, 0
        step = 1 << (len(self.tree).bit_length() - 1)
        while step:
            if at + step < len(self.tree) and self.tree[at + step, 0] <= unit:
                at += step
                unit -= int(self.tree[at, 0])
                points += int(self.tree[at, 1])
            step //= 2
        part = slice(at * self.block, (at + 1) * self.block)
        place = np.flatnonzero(self.units[part])[unit]
        return points + int(self.points[part][:place].sum())


def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    data, at = text_buffers(texts)
    out = np.empty((3, len(texts)), np.int64)
    for i, (a, b, x, y) in enumerate(zip(at, at[1:], first.to_numpy(), second.to_numpy())):
        text = TextIndex(data[a:b])
        low, high = sorted((int(x) % (text.n_units + 1), int(y) % (text.n_units + 1)))
        begin = text.point_of(low)
        out[:, i] = text.n_units, begin, text.point_of(high) - begin
    return pa.StructArray.from_arrays([pa.array(x) for x in out], names=["n", "prefix_chars", "middle_chars"])


def _draws(seed: int, doc_id: Column) -> list[Column]:
    """Four random numbers below 2^32 of a document; a missing id draws like the empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def rearrange(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", into: str = "fim", seed: int = 1, plain_pct: int = 10,
    spm_pct: int = 20, markers: tuple[str, str, str] = MARKERS,
) -> DataFrame:
    """``df`` with a struct column ``into``: units ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``text``.

    About ``plain_pct`` percent of texts stay as they are, and so do empty texts and those that hold
    a marker, which could not be restored; they have no ``prefix_chars`` and ``middle_chars``. Of the
    others, about ``spm_pct`` percent put the suffix first. Null is the empty text. Every row comes
    back once; rows with the same id and text get the same result. A column named as ``into`` is
    replaced.
    """
    cuts_of = F.arrow_udf(_cuts, "struct<n:long,prefix_chars:long,middle_chars:long>").asNondeterministic()
    first, second, third, fourth = _draws(seed, df[id_col])
    text = F.coalesce(df[text_col], F.lit(""))
    cuts = fresh_name(df, "cuts")
    rows = df.withColumn(cuts, cuts_of(text, first, second))
    marked = F.lit(False)
    for m in markers:
        marked |= F.contains(text, F.lit(m))
    form = (
        F.when((text == "") | marked | (third % 100 >= 100 - plain_pct), "plain")
        .when(fourth % 100 < spm_pct, "spm").otherwise("psm")
    )
    begin, size = F.col(cuts)["prefix_chars"].cast("int"), F.col(cuts)["middle_chars"].cast("int")
    p, s, m = markers
    prefix = F.concat(F.lit(p), F.substring(text, F.lit(1), begin))
    middle = F.concat(F.lit(m), F.substring(text, begin + 1, size))
    suffix = F.concat(F.lit(s), F.substr(text, begin + size + 1))

    def result(form: Column) -> Column:
        cut = lambda c: F.when(form != "plain", F.col(cuts)[c]).alias(c)
        arranged = F.when(form == "plain", text).when(form == "spm", F.concat(suffix, prefix, middle)).otherwise(F.concat(prefix, suffix, middle))
        return F.struct(F.col(cuts)["n"].alias("n"), form.alias("form"), cut("prefix_chars"), cut("middle_chars"), arranged.alias("text"))

    return rows.withColumn(into, let(form, result)).drop(cuts)


def restored(text: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The original text of a rearranged one. Its three parts hold no marker, so the markers part them."""
    parts = F.split(text, "|".join(map(re.escape, markers)), -1)
    whole = lambda order: let(parts, lambda x: F.concat(*[x[i] for i in order]))
    return F.when(form == "psm", whole((1, 3, 2))).when(form == "spm", whole((2, 3, 1))).otherwise(text)
