"""A training corpus from raw documents: filter, deduplicate, decontaminate, redact and encode.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. ``run`` applies them in turn and
stores each result as Parquet, so a stage reads finished files and a lost executor costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teachload.llm import bpe, decontaminate, near_dedup, pii, quality
from teachload.llm.columns import fresh_name, stored
from teachload.llm.queries import tokenizer_file
from teachload.session import ship_package
from teachload.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    ship_package(spark.sparkContext)
    verdict = fresh_name(docs, "quality")
    return quality.judge(docs, into=verdict).where(F.col(verdict)["kept"]).drop(verdict)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: one with the smallest id."""
    ship_package(spark.sparkContext)
    size, group, first = (fresh_name(docs, c) for c in ("n_shingles", "component_id", "first_of_group"))
    found = near_dedup.near_duplicates(docs, size_into=size, into=group, first_into=first)
    return found.where(first).drop(size, group, first)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    ship_package(spark.sparkContext)
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = fresh_name(docs, "benchmark_items")
    return decontaminate.find_items(docs, benchmark, into=found).where(F.size(found) == 0).drop(found)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in brackets and ``n_chars`` renewed."""
    text = pii.let(pii.find_pii(F.col("text")), lambda spans: pii.redacted(F.col("text"), spans))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with the token ids of their texts, which decode to the same bytes."""
    ship_package(spark.sparkContext)
    ids, decoded = fresh_name(docs, "token_ids"), fresh_name(docs, "decoded")
    coded = bpe.encode_decode(docs, tokenizer_file("byte_bpe_50k.tiktoken"), ids_col=ids, decoded_col=decoded)
    same = F.col(decoded) == F.coalesce("text", F.lit("")).cast("binary")
    checked = F.when(same, F.col(ids)).otherwise(F.raise_error(F.lit("token ids do not decode to the text")))
    return coded.withColumn(ids, checked).withColumn("n_tokens", (F.octet_length(ids) / 4).cast("long")).drop(decoded)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of one folder; the result is stored like each stage's."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
