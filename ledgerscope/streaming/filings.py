"""Incremental filing load: the landing folder of filing-list pages read as a stream.

Each micro-batch parses its pages, reports rejected pages and appends only
receipt numbers not stored yet. Output files of batch N go to their own
``batch=N`` folder written with overwrite, so a batch replayed after a failure
replaces its own earlier attempt instead of adding duplicates; the stored
filings a batch compares against are those of earlier batches only. With the
checkpoint, a stopped query resumes where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerscope.sources.filings import FILING_FIELDS, filing_candidates, rejected_pages
from ledgerscope.operators.keyed import first_by_key
from ledgerscope.tables import SCHEMAS
from ledgerscope.workspace import file_status

_FILING_SCHEMA = "batch long, " + ", ".join(f"{f} string" for f in FILING_FIELDS)


def _stored(spark: SparkSession, table_dir: str, before_batch: int) -> DataFrame:
    try:
        stored = spark.read.schema(_FILING_SCHEMA).parquet(table_dir)
    except AnalysisException:
        return spark.createDataFrame([], _FILING_SCHEMA).drop("batch")
    return stored.filter(F.col("batch") < before_batch).drop("batch")


def _page_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["filing_pages"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landed = file_status(spark, landing_path)
    if landed and landed.isDirectory():
        return reader.parquet(landing_path)
    # A single landed file: watch its folder, admitting only files of that name.
    folder, name = landing_path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


# Micro-batches with up to this many new receipt numbers probe the stored table by broadcast.
BATCH_BROADCAST_LIMIT = 2_000_000


def _batch_writer(table_dir: str, rejects_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = _stored(spark, table_dir, batch_id)
        fresh = first_by_key(filing_candidates(batch), ["rcept_no"], ["fetched_at", "fetch_id", "_pos"]).persist()
        try:
            keys = stored.select("rcept_no")
            if fresh.count() <= BATCH_BROADCAST_LIMIT:
                # The stored table is only probed for this batch's receipt numbers: no shuffle of it.
                keys = keys.join(F.broadcast(fresh.select("rcept_no")), "rcept_no", "left_semi")
            new = fresh.join(keys, "rcept_no", "left_anti").select(*FILING_FIELDS)
            new.write.mode("overwrite").parquet(os.path.join(table_dir, f"batch={batch_id}"))
        finally:
            fresh.unpersist()
        rejected_pages(batch).write.mode("overwrite").parquet(os.path.join(rejects_dir, f"batch={batch_id}"))

    return write


def ingest_filing_stream(spark: SparkSession, landing_path: str, out_dir: str, max_files_per_trigger: int | None = None):
    """Process every page file under ``landing_path`` that has not been processed, then stop.

    Returns the finished streaming query; the filing table is under
    ``out_dir/filings`` and rejected pages under ``out_dir/rejected_pages``.
    """
    pages = _page_stream(spark, landing_path, max_files_per_trigger)
    table_dir = os.path.join(out_dir, "filings")
    rejects_dir = os.path.join(out_dir, "rejected_pages")
    query = (
        pages.writeStream.foreachBatch(_batch_writer(table_dir, rejects_dir))
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def add_filings(rows: DataFrame, out_dir: str) -> None:
    """Add filings loaded outside the stream to its table; every later batch sees them as stored."""
    rows.select(*FILING_FIELDS).write.mode("append").parquet(os.path.join(out_dir, "filings", "batch=-1"))


def read_filing_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The filing table written by :func:`ingest_filing_stream`."""
    return _stored(spark, os.path.join(out_dir, "filings"), 1 << 62)


def read_rejected_pages(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Rejected pages written by :func:`ingest_filing_stream`, or None when no batch ran."""
    try:
        return spark.read.parquet(os.path.join(out_dir, "rejected_pages")).drop("batch")
    except AnalysisException:
        return None
