"""The corpus operators applied to the tables of one folder.

Each function takes (spark, tables_dir) and returns one row per document (or page) with compact
columns: counts, flags and digests of what the operator produced. Tokenizer files are taken from
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teachload.llm import (
    bpe, decontaminate, fill_in_middle, language, near_dedup, pii, quality, repeats, token_counts, token_store, toxicity,
    vector_codes, warc,
)
from teachload.llm.columns import stored
from teachload.session import new_work_dir, ship_package
from teachload.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ship_package(spark.sparkContext)
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 512, cache: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit`` tokens.

    Name a folder as ``cache`` to reuse the counts of earlier runs; by default a run starts a new one.
    """
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    cache = cache or new_work_dir(spark, "token-count-cache")
    counted = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), cache)
    return counted.select(
        "doc_id",
        F.octet_length(token_counts.normalised(F.col("text"))).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def document_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of ids and bytes."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = bpe.encode_decode(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_pii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans as text."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", pii.find_pii(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["kind"].isin(pii.BASE_NAMES))
    return docs.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in pii.BASE_NAMES],
        F.sha2(pii.joined(base), 256).alias("base_sha256"),
        pii.joined(F.col("found")).alias("spans"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return quality.judge(docs).select(
        "doc_id",
        *[F.col(f"quality.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")],
    )


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC records, rebuild the records from the archive and list what they hold."""
    path = new_work_dir(spark, "page-archive")
    warc.write_archive(_table(spark, tables_dir, "pages"), path)
    found = warc.describe(warc.read_records(spark, path))
    return found.withColumn("refers_to", F.col("refers_to").cast("long"))


def document_token_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the token ids of all documents and list the documents read back from the store."""
    path = new_work_dir(spark, "token-store")
    token_store.write_tokens(_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_store.read_documents(spark, path)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = language.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predict(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document; the smallest id of each group is kept."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_dedup.near_duplicates(docs).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that occur more than once in the corpus."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    kept = F.col("repeats.kept")
    return repeats.remove_repeats(docs).select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length(kept)).alias("n_removed"), "repeats.n_spans",
        F.sha2(kept, 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each benchmark item found in a document, with its place and the number of edited words."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_items(docs, _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("benchmark_items").alias("m")).select("doc_id", "m.*")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    learned_from = lambda df: df.where(~held_out)
    model = toxicity.fit(learned_from(docs), learned_from(_table(spark, tables_dir, "labels")))
    score = F.col("score")
    return docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), model).alias("score")).select(
        "doc_id", "held_out", "score", F.when(score >= toxicity.TOXIC_AT, 1).otherwise(0).alias("predicted")
    )


def document_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, and restored from that again."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    text, form = F.col("fim.text"), F.col("fim.form")
    return fill_in_middle.rearrange(docs).select(
        "doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars",
        F.sha2(text, 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(text, form), 256).alias("restored_sha256"),
    )


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The short code of every embedding, its error, and the error summed over its label."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label")
    books = vector_codes.fit(vectors)
    coded = vectors.select("vec_id", "label", vector_codes.encode(F.col("embedding"), books).alias("c")).where("c is not null")
    coded = stored(spark, coded.select("vec_id", "label", "c.code", "c.error"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("l")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("l"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest() if books else None).alias("codebooks_sha256")
    )
