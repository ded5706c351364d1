"""Token counts with a digest cache: a text is encoded once per tokenizer, however often it occurs.

The cache is a Parquet folder of (tokenizer, digest, n_tokens). ``tokenizer`` is the digest of
the tokenizer's file, so another version never meets old counts. A run joins the digests of its
texts to the cache, encodes one copy of each text that is missing, and appends those counts.
"""

from __future__ import annotations

import functools
import hashlib

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teachload.llm.bpe import ship_file
from teachload.llm.columns import fresh_name
from teachload.llm.segments import Memo, WordIds, in_groups
from teachload.sources.storage import path_exists

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def normalised(text: Column) -> Column:
    """The content that is counted: null is the empty text. Nothing else may change the count."""
    return F.coalesce(text, F.lit(""))


def tokenizer_version(name: str) -> str:
    """SHA-256 of a tokenizer's file that was sent to the executors under ``name``."""
    with open(SparkFiles.get(name), "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


@functools.lru_cache(maxsize=2)
def _counter(name: str):
    """A function from a list of texts to their token counts."""
    path = SparkFiles.get(name)
    if name.endswith(".model"):
        import sentencepiece

        piece = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(piece.encode(t)) for t in texts]
    import json

    from tokenizers import Tokenizer

    tok = Tokenizer.from_file(path)
    tok.no_truncation()
    tok.no_padding()

    def count(texts):
        return [len(e) for e in tok.encode_batch_fast(texts, add_special_tokens=False)]

    with open(path, encoding="utf-8") as f:
        settings = json.load(f)
    if separable(settings):
        ids = WordIds(tok, width=4)
        memo = Memo(lambda stretches: [len(i) // 4 for i in ids(stretches)])
        return lambda texts: list(map(sum, memo.by_text(texts)))
    return count


def separable(settings: dict) -> bool:
    """Whether a tokenizer encodes each word with its leading space on its own.

    True of byte-level pre-splitting without normalisation, if no added token holds a space or
    takes in the space beside it.
    """
    pre = settings.get("pre_tokenizer") or {}
    return (
        pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space")
        and not settings.get("normalizer")
        and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"]
                    for t in settings.get("added_tokens", []))
    )


def count_tokens(
    df: DataFrame, tokenizer_path: str, cache_path: str, text_col: str = "text", into: str = "n_tokens",
) -> DataFrame:
    """``df`` with the token count of each whole text, as the tokenizer's library gives it.

    No begin, end or other special tokens are added, nothing is truncated or padded, and strings
    that name special tokens are handled as the library does by default. Null and empty texts
    count 0 tokens. Every row comes back once, repeated rows too; a column named as ``into`` is
    replaced. New counts are appended to ``cache_path``; if two runs add the same text at once,
    the equal counts are merged when read.
    """
    spark = df.sparkSession
    name = ship_file(spark, tokenizer_path)
    version = tokenizer_version(name)

    @F.arrow_udf("long")
    def counts_of(texts: pa.Array) -> pa.Array:
        count = _counter(name)
        return pa.array([n for group in in_groups(t.as_py() for t in texts) for n in count(group)], pa.int64())

    digest = F.unhex(F.sha2(normalised(F.col(text_col)), 256))
    texts = df.select(digest.alias("digest"), normalised(F.col(text_col)).alias("content"))
    if path_exists(spark, cache_path):
        known = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
        texts = texts.join(known, "digest", "left_anti")
    misses = texts.dropDuplicates(["digest"])
    misses.select(F.lit(version).alias("tokenizer"), "digest", counts_of("content").alias("n_tokens")).write.mode(
        "append"
    ).parquet(cache_path)

    counts = (
        spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
        .groupBy("digest").agg(F.max("n_tokens").alias(into))
    )
    key = fresh_name(df, "text_digest")
    rows = df.drop(into).withColumn(key, digest)
    return rows.join(counts.withColumnRenamed("digest", key), key, "left").drop(key)
