"""Jobs that load landed API pages, statement replies and document archives."""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope import tables
from ledgerscope.operators import coverage
from ledgerscope.plans.run import Run
from ledgerscope.sources import archives, filings, statements
from ledgerscope.streaming import filings as filing_stream
from ledgerscope.workspace import read_by_tasks, tasks_for

log = logging.getLogger(__name__)


def ingest_filings(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """The filing table after streaming every landed filing-list page once.

    The landing table is read as a file stream with its declared schema and
    processed with ``availableNow``; each micro-batch appends only receipt
    numbers not stored yet, and rejected pages are written beside the table.
    The stream checkpoint lets a stopped load resume without loss or duplicates.
    In lasting tables, a later run reads only pages that have landed since.
    """
    run = run or Run(spark, data_dir)
    out = os.path.join(run.table_dir, "filing_stream")
    filing_stream.ingest_filing_stream(spark, tables.path_of(data_dir, "filing_pages"), out)
    table = filing_stream.read_filing_table(spark, out)
    report = filings.filing_load_audit(table).first()
    rejected = filing_stream.read_rejected_pages(spark, out)
    log.info(
        "filings loaded: total %s, in window %s, latest %s; rejected pages %s",
        report["total"], report["in_range"], report["max_dt"], 0 if rejected is None else rejected.count(),
    )
    return table


def filing_window_load(spark: SparkSession, data_dir: str, begin: str | None = None, end: str | None = None,
                       run: Run | None = None, stored: DataFrame | None = None) -> DataFrame:
    """Load the filings of pages whose request window lies in [begin, end], appending new receipt numbers.

    Without both ends the window is the day before the run date to the run
    date, as a scheduled daily run does. Pages with a status other than 000 are
    rejected and written for review; running twice gives the same table.
    ``stored`` are the filings loaded so far, by default those of the run's
    lasting filing table, which :func:`ingest_filings` adds to as well.
    """
    run = run or Run(spark, data_dir)
    if begin is None or end is None:
        today = run.run_ts.date()
        begin = begin or (today - dt.timedelta(days=1)).strftime("%Y%m%d")
        end = end or today.strftime("%Y%m%d")
    pages = filings.window_pages(run.t.filing_pages, begin, end)
    run.save("rejected_pages", filings.rejected_pages(pages))
    out = os.path.join(run.table_dir, "filing_stream")
    if stored is None:
        stored = filing_stream.read_filing_table(spark, out)
    new = run.save("new_filings", filings.new_filings(pages, stored))
    filing_stream.add_filings(new, out)
    return stored.select(*filings.FILING_FIELDS).unionByName(new)


def rejected_filing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filing-list pages a load rejects (status other than 000, or a body that is not JSON), for review."""
    return filings.rejected_pages(Run(spark, data_dir).t.filing_pages)


def filing_load_audit(spark: SparkSession, data_dir: str, begin: str = "20260101", end: str = "20270107") -> DataFrame:
    """Loaded filings: total, those dated in [begin, end] and the latest filing date."""
    return filings.filing_load_audit(Run(spark, data_dir).filings, begin, end)


def periodic_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies with a filing whose title ends exactly in the word for report."""
    return coverage.periodic_filers(Run(spark, data_dir).filings)


# Candidate batches up to this many keys are broadcast to probe the stored ledger.
NEW_KEY_BROADCAST_LIMIT = 2_000_000


def ingest_statements(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """The stored ledger merged with rows parsed from landed statement replies.

    Stored keys keep their rows; amounts above 1e15 in the new rows are
    reported and still loaded. The first run writes the landed ledger to the
    run's lasting tables, without copies. Every run then appends new keys only,
    so rerunning with the same replies writes no rows.
    """
    run = run or Run(spark, data_dir)
    candidates = run.save("statement_rows", statements.ledger_rows(run.responses))
    if run.stored_ledger is None:
        # Rows are dealt out by year and company, so that each year is few files and copies meet.
        landed = run.ledger.select(*tables.LEDGER_COLUMNS)
        tasks = tasks_for(landed)
        landed = landed.repartitionByRange(tasks, "bsns_year", "corp_code").distinct()
        with read_by_tasks(spark, tasks):
            run.lasting.append("fin_lines", landed, ["bsns_year"])
    new = statements.new_rows(run.stored_ledger, candidates, NEW_KEY_BROADCAST_LIMIT)
    new = run.save("new_statement_rows", new)
    added = new.count()
    if added:
        run.lasting.append("fin_lines", new, ["bsns_year"])
    log.info("statement replies: %d ledger rows added", added)
    big = statements.implausible_amounts(candidates).count()
    if big:
        log.warning("statement replies: %d amounts exceed 1e15 in absolute value; loaded as filed", big)
    return run.stored_ledger


def restate_ledger(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """The stored ledger brought up to date with restated amounts of the latest replies, beside the previous ones.

    New keys are loaded first. Then only the fiscal years in which an amount
    changed are written anew; the files of all others stay as they are.
    """
    run = run or Run(spark, data_dir)
    merged = ingest_statements(spark, data_dir, run)
    changes = run.save("restated_amounts", statements.restated_amounts(merged, run.responses))
    years = sorted(r[0] for r in changes.select("bsns_year").distinct().collect())
    if years:
        touched = merged.filter(F.col("bsns_year").isin(years))
        touched = statements.with_restatements(touched, changes).select(*tables.LEDGER_COLUMNS)
        run.lasting.replace_partitions("fin_lines", run.save("restated_years", touched), ["bsns_year"])
    log.info("restated fiscal years: %s", ", ".join(map(str, years)) or "none")
    return statements.with_restatements(run.stored_ledger, changes)


def statement_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger amounts that the latest landed reply contradicts."""
    run = Run(spark, data_dir)
    return statements.statement_revisions(run.ledger, run.responses)


def statement_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement replies that yield no ledger rows, with the reason."""
    return statements.statement_rejects(Run(spark, data_dir).responses)


def unparsable_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement items whose amount text is present but not a number."""
    return statements.unparsable_amounts(Run(spark, data_dir).responses)


def repeated_statement_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account names filed more than once in one statement of a reply."""
    return statements.repeated_statement_names(Run(spark, data_dir).responses)


def latest_download_status(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """The download status table: latest download per filing, DONE for a readable ZIP, else FAILED."""
    return (run or Run(spark, data_dir)).downloads


def unpack_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every downloaded archive expanded into member files, or one FAILED row per unreadable payload."""
    return archives.unpack_archives(Run(spark, data_dir).t.doc_archives)

