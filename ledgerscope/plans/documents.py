"""Jobs over filing documents: picking, extracting, preparing requests and loading outside results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerscope.operators import documents, reports
from ledgerscope.operators.keyed import latest_by_key
from ledgerscope.plans.run import Run


def pending_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest annual filings of the top-scoring companies whose documents are not downloaded yet."""
    run = Run(spark, data_dir)
    return reports.pending_documents(run.latest, run.filings, run.downloads)


def _read_table(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def extract_sections(spark: SparkSession, data_dir: str, section_dir: str | None = None,
                     run: Run | None = None) -> DataFrame:
    """Business-description text of every downloaded filing not yet holding a section.

    The section table (``section_dir``, by default inside the run folder) is
    upserted, the latest run winning; filings already holding a section are skipped.
    """
    run = run or Run(spark, data_dir)
    section_dir = section_dir or os.path.join(run.table_dir, "section_table")
    stored = _read_table(spark, section_dir)
    fresh = run.save(
        "sections_new",
        documents.extract_sections(run.t.doc_archives, stored).withColumn("updated_at", F.lit(run.run_ts).cast("timestamp")),
    )
    # Appending keeps earlier versions; readers take the latest row per filing (read_section_table).
    fresh.write.mode("append").parquet(section_dir)
    return fresh.select("rcept_no", "business_content_txt")


def read_section_table(spark: SparkSession, section_dir: str) -> DataFrame:
    """The section table: the latest stored section per filing."""
    return latest_by_key(spark.read.parquet(section_dir), ["rcept_no"], ["updated_at"])


def summary_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual filings of the best-scoring companies with extracted text and no analyst summary."""
    return Run(spark, data_dir).summary_candidates


def summary_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A summarisation request per candidate filing."""
    run = Run(spark, data_dir)
    return reports.summary_prompts(run.summary_candidates, run.sections)


def backlog_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings whose business text mentions order backlog and that have no backlog result yet."""
    return Run(spark, data_dir).backlog_candidates


def _contexts(run: Run) -> DataFrame:
    docs = run.backlog_candidates.select("rcept_no").join(
        run.sections.select("rcept_no", "business_content_txt"), "rcept_no", "left"
    )
    return documents.keyword_context(docs)


def keyword_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 4000-character window of each backlog candidate's text around the first backlog keyword."""
    return _contexts(Run(spark, data_dir))


def load_summaries(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """The analyst summary table with this folder's results added: the latest one per filing."""
    run = run or Run(spark, data_dir)
    return run.lasting.merge("summary_table", run.summaries, ["rcept_no"])


def load_backlog(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """The order-backlog table with this folder's results added: the latest one per company and year."""
    run = run or Run(spark, data_dir)
    return run.lasting.merge("backlog_table", run.backlog, ["corp_code", "bsns_year"])


def document_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extracted section its length and the backlog keywords in it, to size requests to outside services."""
    return documents.section_stats(Run(spark, data_dir).sections)


def section_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that each company's business description gained and lost since its previous filing."""
    run = Run(spark, data_dir)
    return documents.section_changes(run.sections, run.filings)


def document_enrichment_run(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """The whole document run; returns one status row per filing that reached any stage.

    Picks pending filings, unpacks archives, extracts sections, prepares
    summary and backlog requests and loads outside results, writing each
    stage. The returned table says, per receipt number, how far it got.
    """
    run = run or Run(spark, data_dir)
    pending = run.save("pending_documents", reports.pending_documents(run.latest, run.filings, run.downloads))
    prompts = run.save("summary_prompts", reports.summary_prompts(run.summary_candidates, run.sections))
    contexts = run.save("keyword_context", _contexts(run))
    summaries = load_summaries(spark, data_dir, run)
    backlog = load_backlog(spark, data_dir, run)
    status = run.downloads.select("rcept_no", F.col("status").alias("download_status"))
    flags = [
        pending.select("rcept_no", F.lit(True).alias("pending")),
        run.sections.select("rcept_no", F.lit(True).alias("has_section")),
        prompts.select("rcept_no", F.lit(True).alias("summary_requested")),
        contexts.select("rcept_no", F.lit(True).alias("backlog_requested")),
        summaries.select("rcept_no", F.col("parsed").alias("summary_loaded")),
        backlog.select("rcept_no", F.lit(True).alias("backlog_loaded")).dropDuplicates(["rcept_no"]),
    ]
    out = status
    for f in flags:
        out = out.join(f, "rcept_no", "full")
    cols = ["pending", "has_section", "summary_requested", "backlog_requested", "summary_loaded", "backlog_loaded"]
    return out.select("rcept_no", "download_status", *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in cols])
