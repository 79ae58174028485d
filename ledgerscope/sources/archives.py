"""Filing document archives: ZIP payloads expanded into member files inside Spark tasks.

Only the ZIP handling runs in Python (``mapInPandas`` / a pandas UDF over Arrow
batches); choosing the latest download and everything downstream stays in
Spark. Each archive is opened in memory, one payload at a time.
"""

from __future__ import annotations

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ledgerscope.operators.keyed import latest_by_key
from ledgerscope.workspace import ship_package_to_workers, spread_for_parsing

#: What reading a damaged, encrypted or unsupported archive raises.
UNREADABLE = (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, lzma.LZMAError, EOFError, OSError, RuntimeError, ValueError, KeyError)

#: Bytes of a member that are decompressed at a time.
PIECE_BYTES = 1 << 16

UNPACK_SCHEMA = "rcept_no string, fetched_at timestamp, member string, content binary, status string, last_error string"


def read_members(payload: bytes | None, content_type: str | None = None) -> tuple[list[tuple[str, bytes]], str | None]:
    """All members of a ZIP payload, or none and the reason when any of it can't be read.

    Damaged streams and encrypted members are reasons like any other, so one
    bad download never stops a job.
    """
    if not payload:
        return [], "empty payload"
    data = bytes(payload)
    if not data.startswith(b"PK"):
        return [], f"not a zip archive: {content_type or 'unknown type'}"
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as zf:
            return [(info.filename, zf.read(info)) for info in zf.infolist()], None
    except UNREADABLE as exc:
        return [], f"unreadable zip archive: {type(exc).__name__}: {exc}"


def member_pieces(payload: bytes | None, name: str) -> Iterator[bytes]:
    """One member of a ZIP payload, piece by piece. Other members are neither decompressed nor kept.

    Raises one of ``UNREADABLE`` when the payload is no archive, has no such
    member, or the member turns out to be damaged.
    """
    data = bytes(payload or b"")
    if not data.startswith(b"PK"):
        raise zipfile.BadZipFile("not a zip archive")
    with zipfile.ZipFile(io.BytesIO(data)) as archive, archive.open(name) as member:
        while piece := member.read(PIECE_BYTES):
            yield piece


def _unpack_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for row in pdf.itertuples(index=False):
            members, problem = read_members(row.payload, row.content_type)
            out = [(row.rcept_no, row.fetched_at, name, content, "DONE", None) for name, content in members]
            if problem:
                out = [(row.rcept_no, row.fetched_at, None, None, "FAILED", problem)]
            yield pd.DataFrame(out, columns=["rcept_no", "fetched_at", "member", "content", "status", "last_error"])


def unpack_archives(archives: DataFrame) -> DataFrame:
    """One row per archive member (DONE), or one FAILED row with the reason per unreadable payload.

    Payloads can be megabytes each: ``spark.sql.execution.arrow.maxBytesPerBatch``
    (64 MB by default) bounds what a Python worker gets at a time.
    """
    ship_package_to_workers(archives.sparkSession)
    src = spread_for_parsing(archives.select("rcept_no", "fetched_at", "content_type", "payload"))
    return src.mapInPandas(_unpack_batches, UNPACK_SCHEMA)


@pandas_udf(T.StringType())
def _problem_udf(payload: pd.Series, content_type: pd.Series) -> pd.Series:
    return pd.Series([read_members(p, c)[1] for p, c in zip(payload, content_type)], dtype=object)


def latest_download_status(archives: DataFrame) -> DataFrame:
    """Latest download per filing as DONE (readable ZIP) or FAILED with the reason.

    Payloads are checked where they are read; only the outcome is shuffled.
    """
    ship_package_to_workers(archives.sparkSession)
    checked = archives.select(
        "rcept_no", "http_status", "content_type", "fetched_at", _problem_udf("payload", "content_type").alias("last_error")
    )
    latest = latest_by_key(checked, ["rcept_no"], ["fetched_at", "http_status", "content_type", "last_error"])
    return latest.select(
        "rcept_no",
        F.when(F.col("last_error").isNull(), F.lit("DONE")).otherwise(F.lit("FAILED")).alias("status"),
        "last_error",
        F.col("fetched_at").alias("updated_at"),
    )


def read_archive_files(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """Downloaded archives stored as files (``<rcept_no>.zip``), in the layout of the download table.

    Read with Spark's ``binaryFile`` source: the receipt number comes from the
    file name, the payload is the file content and ``fetched_at`` its
    modification time, so :func:`unpack_archives` and
    :func:`latest_download_status` apply unchanged.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True).load(path)
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    return files.select(
        F.regexp_replace(name, r"\.[^.]*$", "").alias("rcept_no"),
        F.lit(200).alias("http_status"),
        F.lit("application/zip").alias("content_type"),
        F.col("content").alias("payload"),
        F.col("modificationTime").alias("fetched_at"),
    )
