"""Token ids of a corpus as one long array in files, with near-minimal document boundaries.

The store is a Parquet folder of segments, in order of document id. A segment holds the ids of
neighbouring documents side by side (little-endian, 2 bytes each where the vocabulary allows), the
ends of its documents in Elias-Fano code, and the documents' ids. Segments are bounded in size, so
a reader never holds more than one; Spark's writer commits them, so lost executors leave no halves.
"""

from __future__ import annotations

import functools
import json
import zlib

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from teachload.llm.bpe import ship_file
from teachload.llm.elias_fano import EliasFano
from teachload.llm.segments import Memo, WordIds, in_groups
from teachload.llm.token_counts import separable

SEGMENT = (
    "part int, segment int, doc_ids array<long>, n_docs int, n_tokens long, id_bytes int, ids binary, "
    "low_bits int, ends_low binary, ends_high binary"
)


@functools.lru_cache(maxsize=2)
def _encoder(name: str):
    """A function from a list of texts to the ids of each as bytes, and the number of bytes of each id."""
    from tokenizers import Tokenizer

    path = SparkFiles.get(name)
    tok = Tokenizer.from_file(path)
    tok.no_truncation()
    tok.no_padding()
    width = 2 if tok.get_vocab_size() <= 1 << 16 else 4

    with open(path, encoding="utf-8") as f:
        settings = json.load(f)
    if not separable(settings):
        ids = lambda t: np.array(tok.encode(t, add_special_tokens=False).ids, f"<u{width}").tobytes()
        return (lambda texts: list(map(ids, texts))), width
    memo = Memo(WordIds(tok, width))
    return (lambda texts: list(map(b"".join, memo.by_text(texts)))), width


def write_tokens(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text",
    segment_tokens: int = 1 << 20, segment_docs: int = 1 << 16,
) -> None:
    """Encode every whole text, append ``end_id`` to each, and store the ids in order of document id.

    Null and empty texts consist of the end id alone. Rows without a document id come first; rows
    that share an id stand side by side, in order of their texts. A segment ends once it holds
    ``segment_tokens`` ids or ``segment_docs`` documents.
    """
    spark = docs.sparkSession
    name = ship_file(spark, tokenizer_path)
    schema = pa.schema([
        ("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("n_docs", pa.int32()),
        ("n_tokens", pa.int64()), ("id_bytes", pa.int32()), ("ids", pa.binary()), ("low_bits", pa.int32()),
        ("ends_low", pa.binary()), ("ends_high", pa.binary()),
    ])

    def segments(batches):
        encode, width = _encoder(name)
        part, number = TaskContext.get().partitionId(), 0
        end = end_id.to_bytes(width, "little")
        ids, ends, doc_ids = bytearray(), [], []

        def segment():
            bounds = EliasFano.encode(np.array(ends))
            row = [part, number, doc_ids, len(ends), ends[-1], width, bytes(ids), bounds.low_bits, bounds.low, bounds.high]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

        for batch in batches:
            groups = in_groups(t.as_py() or "" for t in batch.column(1))
            for doc_id, encoded in zip(batch.column(0), (e for g in groups for e in encode(g))):
                ids += encoded
                ids += end
                ends.append(len(ids) // width)
                doc_ids.append(doc_id.as_py())
                if ends[-1] >= segment_tokens or len(ends) >= segment_docs:
                    yield segment()
                    number += 1
                    ids, ends, doc_ids = bytearray(), [], []
        if ends:
            yield segment()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, SEGMENT).write.parquet(path)


def _documents(batches):
    """Each segment's documents with their start within it, length and checksum of 4-byte ids."""
    for batch in batches:
        for row in range(batch.num_rows):
            s = {f: batch.column(f)[row].as_py() for f in batch.schema.names}
            ends = EliasFano(s["n_docs"], s["low_bits"], s["ends_low"], s["ends_high"]).decode()
            starts = np.concatenate([[0], ends[:-1]])
            ids = np.frombuffer(s["ids"], f"<u{s['id_bytes']}")
            sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)]
            n = len(ends)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([s["part"]] * n, pa.int32()), "segment": pa.array([s["segment"]] * n, pa.int32()),
                "doc_id": pa.array(s["doc_ids"], pa.int64()), "start": pa.array(starts, pa.int64()),
                "n_tokens": pa.array(ends - starts, pa.int64()), "ids_crc32": pa.array(sums, pa.int64()),
            })


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: where it starts in the whole array, its length and checksum.

    The offset of a segment is the sum of all ids before it. It is summed over parts first and
    then within each part, so no task handles all segments.
    """
    stored = spark.read.parquet(path)
    sizes = stored.select("part", "segment", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before_part = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("within", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(
        parts.select("part", before_part.alias("before")), "part"
    )
    offsets = offsets.select("part", "segment", (F.col("within") + F.col("before")).alias("offset"))
    docs = stored.mapInArrow(_documents, "part int, segment int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return docs.join(offsets, ["part", "segment"]).select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def _selected(batches):
    """The token ids of the listed places of each segment, with only their own boundaries decoded."""
    for batch in batches:
        for s in batch.to_pylist():
            end = EliasFano(s["n_docs"], s["low_bits"], s["ends_low"], s["ends_high"]).selector()
            ids = np.frombuffer(s["ids"], f"<u{s['id_bytes']}")
            for i in s["places"]:
                found = ids[end(i - 1) if i else 0 : end(i)].astype(np.int32)
                yield pa.RecordBatch.from_pydict({"token_ids": pa.array([found], pa.list_(pa.int32()))})


def read_tokens(spark: SparkSession, path: str, doc_id: int | None) -> DataFrame:
    """The token ids of each document stored under ``doc_id``, end id included, as ``token_ids``."""
    place = F.transform("doc_ids", lambda d, i: F.when(d.eqNullSafe(F.lit(doc_id).cast("long")), i))
    segments = spark.read.parquet(path).withColumn("places", F.array_compact(place)).where(F.size("places") > 0)
    wanted = segments.select("places", "n_docs", "id_bytes", "ids", "low_bits", "ends_low", "ends_high")
    return wanted.mapInArrow(_selected, "token_ids array<int>")
