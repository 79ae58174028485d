"""Jobs over the company master and the statement-collection job grid."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope import vocab
from ledgerscope.operators import coverage
from ledgerscope.plans.run import Run
from ledgerscope.sources import statements

log = logging.getLogger(__name__)


def load_company_master(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """The company dimension: master rows with text kept as landed and missing industries refilled.

    Written as a full snapshot; refilling from the landed profile replies on
    every refresh keeps backfilled industries from being lost. Company codes
    whose length is not eight are counted and reported.
    """
    run = run or Run(spark, data_dir)
    dim = run.save("company_master", coverage.company_dimension(run.t.corp_master, run.t.corp_profiles))
    check = coverage.company_code_check(dim).first()
    if check["invalid"]:
        log.warning("company master: %d of %d corp_code values are not 8 characters", check["invalid"], check["total"])
    return dim


def backfill_industry(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """Companies with ledger rows and no industry, with the code found in profile replies.

    The company table with the filled codes is written alongside.
    """
    run = run or Run(spark, data_dir)
    filled = run.save(
        "industry_backfill", coverage.backfill_industry(run.t.corp_master, run.ledger, run.t.corp_profiles)
    )
    run.save("company_master", coverage.apply_backfill(run.t.corp_master, filled))
    return filled


def industry_backfill_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies that have ledger rows but a NULL or empty industry code."""
    run = Run(spark, data_dir)
    return coverage.industry_backfill_targets(run.t.corp_master, run.ledger)


def listed_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed operating companies: six-character ticker, no fund or shell keyword in the name."""
    return coverage.listed_universe(Run(spark, data_dir).t.corp_master)


def build_collection_grid(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """The job grid: existing job rows untouched plus PENDING cells for the listed universe.

    Written as the new job table.
    """
    run = run or Run(spark, data_dir)
    grid = coverage.collection_grid(coverage.listed_universe(run.t.corp_master), run.t.collect_jobs)
    return run.save("collect_jobs", grid)


def update_collection_jobs(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """The job table after applying every landed statement response, in arrival order."""
    run = run or Run(spark, data_dir)
    return run.save("collect_jobs", statements.apply_response_status(run.t.collect_jobs, run.responses))


def collection_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs per status with the overall share that is DONE."""
    return coverage.collection_progress(Run(spark, data_dir).t.collect_jobs)


def yearly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct companies with a finished collection job, per fiscal year."""
    return coverage.yearly_coverage(Run(spark, data_dir).t.collect_jobs)


def company_code_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company codes in the master and those whose length is not eight characters."""
    return coverage.company_code_check(Run(spark, data_dir).t.corp_master)


def missing_statements(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """Company-years whose annual report was filed but whose statements are neither stored nor landed."""
    run = run or Run(spark, data_dir)
    years = lambda df: df.filter(F.col("reprt_code") == vocab.ANNUAL).select("corp_code", "bsns_year").distinct()
    known = years(run.ledger).union(years(statements.ledger_rows(run.responses)))
    jobs = statements.apply_response_status(run.t.collect_jobs, run.responses)
    return coverage.missing_statements(run.filings, known, jobs)


def filing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periodic reports with their later corrections: the version in force, and originals never loaded."""
    return coverage.filing_versions(Run(spark, data_dir).filings)
