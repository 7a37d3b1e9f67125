"""A content-addressed web archive: payloads once, record headers apart.

``payloads`` holds each distinct payload under its SHA-256 digest and
``records`` the exact WARC header of every page with that digest. Joined, they
give the original records byte for byte. Of pages with equal payloads of some
length one is the response and the others revisit it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm.shared import stored


@dataclass(frozen=True)
class ArchiveParams:
    """Shorter payloads than ``revisit_bytes`` are always responses; ``date`` is written in every header."""

    revisit_bytes: int = 1000
    date: str = "1970-01-01T00:00:00Z"


def _record_id(page_id: Column) -> Column:
    digest = F.md5(page_id.cast("string").cast("binary"))
    parts = [F.substring(digest, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _header(params: ArchiveParams) -> Column:
    """The header block of a record; a revisit has no payload of its own."""
    revisit = F.col("record_type") == "revisit"
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), "record_type"),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.coalesce(F.col("page_id"), F.lit(-1)))),
        F.lit(f"WARC-Date: {params.date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", " ")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("refers_to")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes")).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n")).cast("binary")


def write_archive(pages: DataFrame, folder: str, params: ArchiveParams = ArchiveParams()) -> None:
    """Write the records of ``pages`` (page_id, url, html) to a new ``folder``; NULL html is empty.

    A NULL url leaves its header line out. Rows that repeat a page's id and
    payload are records of their own with the same header.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("content", F.sha2("payload", 256))
    facts = stored(rows.select("page_id", "url", "content", F.sha1("payload").alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_bytes")))
    owners = stored(facts.groupBy("content").agg(F.max("page_id").alias("owner")))

    revisit = (F.col("payload_bytes") >= params.revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("owner"))
    records = facts.join(owners, "content").withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
    records = records.withColumn("refers_to", F.when(revisit, F.col("owner")))
    records.select("page_id", "record_type", "refers_to", "content", _header(params).alias("header")).write.parquet(f"{folder}/records")

    # the owner's row carries the payload; of repeated owner rows the first
    same = owners.select(F.col("content"), F.coalesce("owner", F.lit(-1)).alias("key"))
    held = rows.select("content", F.coalesce("page_id", F.lit(-1)).alias("key"), "payload").join(same, ["key", "content"], "left_semi")
    first = Window.partitionBy("key", "content").orderBy("key", "content")
    held.withColumn("nth", F.row_number().over(first)).where("nth = 1").select("content", "payload").write.parquet(f"{folder}/payloads")


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """(content, payload) of an archive; a payload that does not match its digest stops the job."""
    rows = spark.read.parquet(f"{folder}/payloads")
    intact = F.sha2("payload", 256) == F.col("content")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("content")))
    return rows.select("content", F.when(intact, F.col("payload")).otherwise(damaged.cast("binary")).alias("payload"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, record): every original record, header, payload and the closing empty lines."""
    rows = spark.read.parquet(f"{folder}/records").join(read_payloads(spark, folder), "content")
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return rows.select("page_id", F.concat("header", body, F.lit(b"\r\n\r\n")).alias("record"))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archive says of each page, its payload measured as it is stored."""
    facts = read_payloads(spark, folder).select(
        "content", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")
    )
    rows = spark.read.parquet(f"{folder}/records").join(facts, "content")
    kind = F.regexp_extract(F.col("header").cast("string"), r"WARC-Type: (\w+)", 1)
    return rows.select("page_id", "payload_bytes", "payload_digest", kind.alias("record_type"), "refers_to")
