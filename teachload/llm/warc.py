"""A content-addressed web archive: payloads once by digest, record headers apart.

An archive is a folder with two Parquet tables. ``payloads`` holds each distinct payload under its
SHA-256. ``headers`` holds, for each record, the exact bytes that stand before the payload in a
WARC/1.1 file and the digest that leads to the payload. Joining the two gives the original
records back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from teachload.llm.columns import let

CRLF = "\r\n"


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:x-page:"), F.coalesce(page_id.cast("string"), F.lit("unknown")), F.lit(">"))


def write_archive(
    pages: DataFrame, path: str, archived_at: str = "1970-01-01T00:00:00Z", id_col: str = "page_id",
    url_col: str = "url", html_col: str = "html", least_revisit: int = 100,
) -> None:
    """Write one record per row of ``pages`` to a new archive at ``path``.

    The payload is the page in UTF-8; null is the empty payload. Among records with equal payloads
    of at least ``least_revisit`` bytes, the one with the smallest id is the response and the
    others revisit it; rows that repeat that smallest id are responses too. Shorter payloads are
    always responses. A null id counts as larger than any other. White space and control
    characters in a URL become ``%20``, and a missing URL is replaced by the record's id.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"), F.octet_length(payload).cast("long").alias("n_bytes"),
    )
    rows.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")

    light = rows.drop("payload")
    owners = (
        light.where(F.col("n_bytes") >= least_revisit).groupBy("digest")
        .agg(F.min("page_id").alias("owner"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    revisit = F.col("owner").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("owner"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.col("n_bytes"), F.lit(CRLF * 2),
    )
    head = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {archived_at}"),
        F.concat(F.lit("WARC-Target-URI: "), F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20"), _record_id(F.col("page_id")))),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("owner")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.length(http) + F.when(revisit, 0).otherwise(F.col("n_bytes"))),
    ]
    headers = light.join(owners, "digest", "left").select(
        "page_id", F.concat(F.concat_ws(CRLF, *head), F.lit(CRLF * 2), http).cast("binary").alias("header"), "digest"
    )
    headers.write.parquet(f"{path}/headers")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The original WARC records as (page_id, record): header, payload unless a revisit, and end.

    Revisits need no payload and are not joined, so a very common page is read once for its response.
    A response whose stored payload is missing gives null.
    """
    end = F.lit(CRLF * 2).cast("binary")
    headers = spark.read.parquet(f"{path}/headers")
    revisit = F.contains("header", F.lit(f"{CRLF}WARC-Type: revisit{CRLF}").cast("binary"))
    responses = headers.where(~revisit).join(spark.read.parquet(f"{path}/payloads"), "digest", "left")
    return responses.select("page_id", F.concat("header", "payload", end).alias("record")).union(
        headers.where(revisit).select("page_id", F.concat("header", end).alias("record"))
    )


def describe(records: DataFrame) -> DataFrame:
    """What each record holds: size and SHA-256 of the full payload, type, and the page it refers to.

    Both are computed from the payload in the record; a revisit has none and states those of the
    response. A record that is null or whose payload does not match its stated digest gives null.
    """
    line = lambda head, name: F.regexp_extract(head, rf"\r\n{name}: ([^\r]*)\r\n", 1)

    def read(record: Column) -> Column:
        # The record's own header and the HTTP header each end with an empty line.
        text = record.cast("string")
        first = F.locate(CRLF * 2, text)
        second = F.instr(F.substr(text, first + 4), F.lit(CRLF * 2)) + first + 3

        def fields(at: Column) -> Column:
            head = F.substring(text, F.lit(1), at + 1)
            payload = F.substring(text, at + 4, F.length(text) - at - 7)

            def result(head: Column, payload: Column) -> Column:
                kind, stated = line(head, "WARC-Type"), line(head, "WARC-Payload-Digest")
                digest = F.when(kind == "revisit", F.substring(stated, 8, 64)).otherwise(F.sha2(payload.cast("binary"), 256))
                size = F.when(kind == "revisit", F.regexp_extract(head, r"^[\s\S]*\r\nContent-Length: ([0-9]+)\r\n", 1).cast("long"))
                sound = F.concat(F.lit("sha256:"), digest) == stated
                return F.struct(
                    F.when(sound, F.coalesce(size, F.octet_length(payload).cast("long"))).alias("payload_bytes"),
                    F.when(sound, digest).alias("payload_digest"), kind.alias("record_type"),
                    F.nullif(F.regexp_extract(line(head, "WARC-Refers-To"), r"^<urn:x-page:(.*)>$", 1), F.lit("")).alias("refers_to"),
                )

            return let(head, lambda h: let(payload, lambda p: result(h, p)))

        return let(second, fields)

    return records.select("page_id", read(F.col("record")).alias("r")).select("page_id", "r.*")
