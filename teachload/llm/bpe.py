"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import functools
import re

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from teachload.llm.segments import long_stretches

# Where the vocabulary splits text before merging: contractions, words, numbers, other signs, space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# White space as the split pattern knows it. The pattern overflows the stack on very long runs, but
# always takes such a run as one piece, without its last character if a word or sign follows.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def token_ids(encoding, text: str) -> list[int]:
    """The ids of a text, very long runs of white space included."""
    out, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        out += encoding.encode_ordinary(text[at : run.start()]) + encoding._encode_single_piece(text[run.start() : end])
        at = end
    return out + encoding.encode_ordinary(text[at:])


@functools.lru_cache(maxsize=2)
def _encoding(name: str, pattern: str):
    import tiktoken

    with open(SparkFiles.get(name), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def ship_file(spark: SparkSession, path: str) -> str:
    """Send a local or remote file to every executor once; returns the name it has there."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def encode(spark: SparkSession, text: Column, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Ids of whole texts as little-endian unsigned 32-bit integers (binary).

    Null counts as the empty text, which has no ids. Strings that name special tokens are
    ordinary text. Long texts are cut only where the split pattern starts a new piece anyway, so
    the ids equal those of one call over the whole text.
    """
    name = ship_file(spark, ranks_path)

    @F.arrow_udf("binary")
    def ids_of(texts: pa.Array) -> pa.Array:
        enc = _encoding(name, pattern)
        out = []
        for t in texts:
            parts = [np.array(token_ids(enc, s), "<u4") for s in long_stretches(t.as_py() or "")]
            out.append(np.concatenate(parts).tobytes())
        return pa.array(out, pa.binary())

    return ids_of.asNondeterministic()(text)  # else each use of the column would encode again


def decode(spark: SparkSession, ids: Column, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """The exact bytes that the ids stand for (binary, since ids may end inside a character).

    Null gives empty bytes; an id that the vocabulary lacks is an error.
    """
    name = ship_file(spark, ranks_path)

    @F.arrow_udf("binary")
    def bytes_of(blocks: pa.Array) -> pa.Array:
        enc = _encoding(name, pattern)
        return pa.array(
            [enc.decode_bytes(np.frombuffer(b.as_py() or b"", "<u4").tolist()) for b in blocks], pa.binary()
        )

    return bytes_of.asNondeterministic()(ids)


def encode_decode(
    df: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "token_ids",
    decoded_col: str = "decoded", pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """``df`` with the ids of each text and the bytes that decode from them.

    Existing columns with those two names are replaced; all others, and repeated rows, stay.
    """
    spark = df.sparkSession
    return df.withColumn(ids_col, encode(spark, df[text_col], ranks_path, pattern)).withColumn(
        decoded_col, decode(spark, F.col(ids_col), ranks_path, pattern)
    )
