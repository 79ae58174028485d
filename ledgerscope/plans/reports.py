"""Jobs producing report datasets: narratives, histories, top companies and factsheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.operators import documents, reports
from ledgerscope.plans.run import Run


def earning_power_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    """A plain-text verdict and rounded long-run statistics for every entity."""
    return reports.earning_power_narrative(Run(spark, data_dir).power)


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's latest ten yearly score rows with key ratios (entities keeping five or more)."""
    run = Run(spark, data_dir)
    return reports.company_history(run.yearly, run.marts, run.cash)


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top 20 companies by latest combined score with filing, summary, unit factor and backlog."""
    return Run(spark, data_dir).top


def _series(run: Run) -> DataFrame:
    return reports.factsheet_series(run.top, run.yearly, run.marts, run.cash, run.adjusted)


def factsheet_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full yearly history of scores and key figures for the top companies."""
    return _series(Run(spark, data_dir))


def product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each filing's latest analyst summary expanded into product shares."""
    return documents.product_mix(Run(spark, data_dir).t.summary_results)


def report_documents(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """One HTML factsheet per top company, stored as (file name, html) rows."""
    run = run or Run(spark, data_dir)
    narratives = reports.earning_power_narrative(run.power)
    mix = documents.product_mix(run.t.summary_results)
    return run.save("report_documents", reports.report_documents(_series(run), run.top, narratives, mix))
