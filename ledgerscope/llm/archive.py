"""Web pages as WARC records in a content-addressed archive.

The archive is two tables. ``payloads`` holds every distinct payload once,
under its SHA-256 digest. ``headers`` holds each record's exact header bytes
and the digest of its payload. Reading joins them, checks each payload against
its digest and gives the original records back.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.workspace import materialize, new_run_dir

#: Repeated payloads of at least so many bytes are written as revisits of their first record.
LEAST_REVISIT_BYTES = 100

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null; line breaks can't leave the line."""
    safe = F.regexp_replace(value.cast("string"), "[\r\n]+", " ")
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def page_records(pages: DataFrame, id_col: str, url_col: str, text_col: str, date: Column) -> DataFrame:
    """One WARC record per page: id, header (binary), digest. Equal payloads after the first are revisits."""
    payload = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    own = materialize(
        pages.select(
            F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.sha2(payload, 256).alias("digest"),
            F.octet_length(payload).cast("long").alias("n"),
        ),
        "pages",
    )
    first = own.filter(F.col("n") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(F.min("id").alias("first"))
    revisit = F.coalesce(F.col("id") != F.col("first"), F.lit(False))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("n").cast("string"), F.lit("\r\n\r\n"),
    )
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", urn("id")),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Date", F.date_format(date, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _field("WARC-Refers-To", F.when(revisit, urn("first"))),
        _field("WARC-Profile", F.when(revisit, _REVISIT)),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("n"))),
        F.lit("\r\n"), http,
    )
    return own.join(first, "digest", "left").select("id", header.cast("binary").alias("header"), "digest")


def write_archive(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", text_col: str = "html",
    date: Column | None = None,
) -> None:
    """Write one record per page to the archive in ``path``, a folder that doesn't exist yet.

    The payload is the page's text in UTF-8, empty where it is null. Of equal
    payloads of at least 100 bytes, the record with the smallest id holds the
    payload as a response and the others revisit it. Records are dated
    ``date``, by default the time of writing.
    """
    date = F.current_timestamp() if date is None else date
    payload = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    # Copies are merged before the shuffle, so a payload that many pages share moves once per task.
    distinct = pages.select(payload.alias("payload")).groupBy(F.sha2("payload", 256).alias("digest"))
    distinct.agg(F.first("payload").alias("payload")).write.parquet(os.path.join(path, "payloads"))
    page_records(pages, id_col, url_col, text_col, date).write.parquet(os.path.join(path, "headers"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive: id, header, payload, digest. A payload that lost its digest raises an error.

    A revisit comes with the full payload of the record it refers to; its own
    block, as ``record_bytes`` gives it, ends after the header.
    """
    headers = spark.read.parquet(os.path.join(path, "headers"))
    payloads = spark.read.parquet(os.path.join(path, "payloads"))
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("payload differs from its digest "), "digest")).cast("binary")
    )
    return headers.join(payloads, "digest").select("id", "header", sound.alias("payload"), "digest")


def header_field(name: str) -> Column:
    """A field of the WARC header, null where the record has none."""
    value = F.regexp_extract(F.col("header").cast("string"), f"(?:^|\r\n){name}: ([^\r\n]*)\r\n", 1)
    return F.when(value != "", value)


def record_bytes() -> Column:
    """The record as it stands in a WARC file."""
    own = F.when(header_field("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return F.concat("header", own, F.lit(b"\r\n\r\n"))


def pages_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and say what each page's record holds."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    path = new_run_dir(spark, "archive")
    write_archive(pages, path)
    refers = F.regexp_extract(header_field("WARC-Refers-To"), "<urn:page:(.*)>", 1)
    return read_archive(spark, path).select(
        F.col("id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        refers.cast(dict(pages.dtypes)["page_id"]).alias("refers_to"),
    )
