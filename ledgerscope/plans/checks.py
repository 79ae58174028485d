"""Data-quality jobs over the ledger and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.operators import quality
from ledgerscope.plans.run import Run
from ledgerscope.sources import statements


def completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger profile: rows, NULL and non-NULL counts, complete rows, distinct keys."""
    return quality.completeness_profile(Run(spark, data_dir).ledger)


def implausible_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows whose absolute amount exceeds one quadrillion."""
    ledger = Run(spark, data_dir).ledger
    return statements.implausible_amounts(ledger).drop("account_std")


def tiny_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-years with positive total assets below one million."""
    return quality.tiny_assets(Run(spark, data_dir).marts)


def extreme_roe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-years with return on equity above 200 percent, largest first."""
    return quality.extreme_roe(Run(spark, data_dir).marts)


def earnings_cash_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profitable company-years with negative operating cash flow, widest gap first."""
    return quality.earnings_cash_gap(Run(spark, data_dir).cash)


def capex_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """CAPEX mapping audit: common plant and intangible names, CAPEX rules, labelled rows per CAPEX label."""
    run = Run(spark, data_dir)
    return quality.capex_mapping_audit(run.ledger, run.t.account_rules)


def largest_capex(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company-years with the largest CAPEX by absolute size."""
    return quality.largest_capex(Run(spark, data_dir).cash)


def large_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-years whose one-off adjustment moves net income by more than one billion."""
    return quality.large_adjustments(Run(spark, data_dir).adjusted)


def missing_figure_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account names of company-years in which a core figure was not found, to discover missing keywords."""
    return quality.missing_figure_names(Run(spark, data_dir).ledger)
