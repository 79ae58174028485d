"""Jobs building the yearly, cash and unit-corrected marts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.lasting import LastingTables
from ledgerscope.operators import cash, marts, quality, units
from ledgerscope.plans.run import Run

#: The run time stamped on corrections when the caller gives none.
DEFAULT_RUN_TS = dt.datetime(2027, 1, 8)


def build_financial_marts(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """Yearly profitability and leverage per company and basis, with year-on-year growth.

    Writes the annual base, the metrics mart and the growth mart; returns the
    metrics joined with growth. Each table is built from the written one before
    it, so the ledger is read once.
    """
    run = run or Run(spark, data_dir)
    base = run.save("annual_base", marts.annual_base(run.ledger))
    run.provide("metrics", run.save("metrics_annual", marts.metrics_by_name(base)))
    run.save("growth_annual", run.marts.select(*marts.EY, *marts.GROWTH, *[f"yoy_{m}" for m in marts.GROWTH]))
    return run.marts


def cash_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict cash mart: CAPEX from the plant and intangible acquisition labels only."""
    return cash.cash_strict(Run(spark, data_dir).ledger)


def cash_broad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broad cash mart over every annual company-year, with strict and broad CAPEX."""
    return cash.cash_broad(Run(spark, data_dir).ledger)


def cash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash components and the fourteen investment components per annual company-year."""
    return Run(spark, data_dir).components


def industry_capex_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per industry, which operating investment components count as CAPEX."""
    return Run(spark, data_dir).policy


def cash_mart(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """The default cash mart (component table, policy and mart are each written)."""
    return (run or Run(spark, data_dir)).cash


def non_recurring_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-off gains and losses per company-year over all report types."""
    return Run(spark, data_dir).non_recurring


def adjusted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly metrics with one-off items and tax-adjusted net income (item table and mart written)."""
    adj = Run(spark, data_dir).adjusted
    return adj.select(*marts.EY, "net_income", "non_recurring_gain", "non_recurring_loss",
                      "net_non_recurring", "adj_net_income")


def industry_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median asset turnover per industry."""
    return Run(spark, data_dir).turnover


def unit_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-years with extreme turnover or implausible revenue, with the correcting factor."""
    return Run(spark, data_dir).outliers


def _extended_history(run: Run, history_dir: str | None = None, landed: DataFrame | None = None) -> DataFrame:
    """The lasting correction history, after recording what it lacks: rows of ``landed``, then today's outliers."""
    folder, name = os.path.split(history_dir or os.path.join(run.table_dir, "correction_log"))
    store = LastingTables(run.spark, folder)
    if landed is not None:
        stored = store.read(name)
        keys = ["corp_code", "bsns_year"]
        rows = landed if stored is None else landed.join(stored.select(*keys), keys, "left_anti")
        store.append(name, run.save("landed_corrections", rows))
    # New rows are written first: they are derived from the history they are added to.
    new = run.save("new_corrections", units.record_corrections(store.read(name), run.factors, run.run_ts))
    return store.append(name, new)


def recorded_factors(run: Run, history_dir: str | None = None) -> DataFrame:
    """The factor of every recorded company-year, after recording those flagged for the first time."""
    recorded = _extended_history(run, history_dir)
    return recorded.groupBy("corp_code", "bsns_year").agg(
        F.min_by("correction_factor", "updated_at").alias("correction_factor")
    )


def unit_correction(spark: SparkSession, data_dir: str, history_dir: str | None = None,
                    run: Run | None = None) -> DataFrame:
    """The base with every flagged company-year's amounts multiplied by its recorded factor.

    The correction history (``history_dir``, by default among the run's lasting
    tables, where :func:`correction_history` keeps it as well) gains only
    company-years not yet recorded, with reason and run time; the factors are
    always applied to the uncorrected base, so no factor is ever applied twice
    and rerunning gives the same rows.
    """
    run = run or Run(spark, data_dir)
    return units.apply_corrections(run.base, recorded_factors(run, history_dir))


def correction_history(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                       run: Run | None = None) -> DataFrame:
    """The recorded unit corrections, plus the company-years flagged today that have none yet.

    Landed corrections join the history of the run's lasting tables. Recorded
    rows stay as they are, also where today's figures would give another
    factor, so corrected amounts don't change from run to run.
    """
    run = run or Run(spark, data_dir, run_ts=run_ts)
    return _extended_history(run, landed=run.t.correction_log)


def mart_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, how many company-years carry each key figure, look suspicious and reach a score."""
    run = Run(spark, data_dir)
    return quality.mart_health(run.marts, run.cash, run.yearly)


def peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company-year's profitability and cash ratios beside the medians of its industry in that year."""
    run = Run(spark, data_dir)
    return marts.peer_comparison(run.cash, run.marts)


def trailing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month revenue, income and returns after every report, not only annual ones."""
    return marts.trailing_year(Run(spark, data_dir).ledger)
