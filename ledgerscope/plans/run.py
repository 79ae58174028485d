"""One run over a folder of landed tables: the stages of the scoring and document pipelines.

A ``Run`` builds each stage at most once and hands it to every later stage, so
one job such as "top companies" is a single chain: label the ledger, build the
yearly and cash marts, learn the industry CAPEX policy, score long-run and
yearly, pick the top. Stages with several consumers (the marts, the policy, the
score tables) are written as Parquet snapshots under the run folder and read
back: that cuts the lineage, so a lost executor recomputes from the snapshot,
not from the raw ledger, and the later stages scan compact tables.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerscope import tables
from ledgerscope.lasting import LastingTables
from ledgerscope.operators import accounts, cash, coverage, documents, marts, reports, scoring, units
from ledgerscope.sources import archives, filings
from ledgerscope.workspace import new_run_dir


class Run:
    """Lazily built, memoised stages over the landed tables in ``data_dir``.

    ``out_dir`` receives the snapshots (a fresh folder under the session's
    checkpoint directory by default). ``run_ts`` stamps audit columns; it
    defaults to the time the run was created. ``table_dir`` is the home of tables
    that later runs add to: filings, the ledger, sections, corrections, summaries and backlog.
    ``ledger`` takes the place of the landed ledger in every stage.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 run_ts: dt.datetime | None = None, backfill_industry: bool = False, table_dir: str | None = None,
                 ledger: DataFrame | None = None):
        self.spark = spark
        self.backfill_industry = backfill_industry
        self.data_dir = data_dir
        self.t = tables.Tables(spark, data_dir)
        self._out_dir = out_dir
        self._table_dir = table_dir
        self._ledger = ledger
        self.run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        self._stages: dict[str, DataFrame] = {}

    @property
    def out_dir(self) -> str:
        if self._out_dir is None:
            self._out_dir = new_run_dir(self.spark, "run")
        return self._out_dir

    @property
    def table_dir(self) -> str:
        """Where the tables lie that last between runs; without one, they last as long as this run's folder."""
        return self._table_dir or self.out_dir

    @property
    def lasting(self) -> LastingTables:
        return LastingTables(self.spark, self.table_dir)

    @property
    def stored_ledger(self) -> DataFrame | None:
        """The lasting ledger, in folders by fiscal year, or None where no run has written it yet."""
        stored = self.lasting.read("fin_lines")
        return stored and stored.select(*tables.LEDGER_COLUMNS)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the snapshot ``name`` of this run and return the written table."""
        path = os.path.join(self.out_dir, name)
        df.write.mode("overwrite").parquet(path)
        # Reading with the schema just written skips a schema-inference job.
        return self.spark.read.schema(df.schema).parquet(path)

    def _stage(self, name: str, build: Callable[[], DataFrame], persist: bool = False) -> DataFrame:
        if name not in self._stages:
            df = build()
            self._stages[name] = self.save(name, df) if persist else df
        return self._stages[name]

    def provide(self, name: str, df: DataFrame) -> None:
        """Let later stages read ``df``, a table already written, as the stage ``name``."""
        self._stages[name] = df

    # Ledger and labels -------------------------------------------------------------------

    @property
    def ledger(self) -> DataFrame:
        return self.t.fin_lines if self._ledger is None else self._ledger

    @property
    def labelled(self) -> DataFrame:
        """The ledger with unlabelled rows labelled by the first matching LIKE rule."""
        return self._stage("labelled", lambda: accounts.standardize_accounts(self.ledger, self.t.account_rules))

    @property
    def base(self) -> DataFrame:
        return self._stage("financial_base", lambda: marts.financial_base(self.ledger))

    # Yearly marts -------------------------------------------------------------------------

    @property
    def metrics(self) -> DataFrame:
        return self._stage("metrics", lambda: marts.metrics_by_name(self.ledger))

    @property
    def marts(self) -> DataFrame:
        """Yearly metrics with growth, one row per EY (written: several jobs read it)."""
        return self._stage(
            "financial_marts", lambda: marts.growth_yoy(self.metrics).select(*marts.MART_COLUMNS), persist=True
        )

    @property
    def non_recurring(self) -> DataFrame:
        return self._stage("non_recurring_items", lambda: marts.non_recurring_items(self.ledger), persist=True)

    @property
    def adjusted(self) -> DataFrame:
        return self._stage(
            "adjusted_metrics", lambda: marts.adjusted_metrics(self.marts, self.non_recurring), persist=True
        )

    # Cash marts ---------------------------------------------------------------------------

    @property
    def components(self) -> DataFrame:
        return self._stage(
            "cash_components", lambda: cash.cash_components(self.labelled, self.industry_source), persist=True
        )

    @property
    def policy(self) -> DataFrame:
        return self._stage("industry_capex_policy", lambda: cash.industry_capex_policy(self.components), persist=True)

    @property
    def cash(self) -> DataFrame:
        return self._stage("cash_mart", lambda: cash.cash_by_policy(self.components, self.policy), persist=True)

    # Scores -------------------------------------------------------------------------------

    @property
    def power_stats(self) -> DataFrame:
        return self._stage(
            "earning_power_stats", lambda: scoring.earning_power_stats(self.cash, self.marts), persist=True
        )

    @property
    def power(self) -> DataFrame:
        """Long-run statistics with their six scores (written: the earning power table)."""
        return self._stage("earning_power", lambda: scoring.earning_power_score(self.power_stats), persist=True)

    @property
    def yearly(self) -> DataFrame:
        return self._stage(
            "yearly_scores", lambda: scoring.yearly_scores(self.marts, self.cash, self.power), persist=True
        )

    @property
    def latest(self) -> DataFrame:
        return self._stage("latest_scores", lambda: scoring.latest_scores(self.yearly))

    @property
    def quality(self) -> DataFrame:
        return self._stage("quality_score", lambda: scoring.quality_score(self.marts), persist=True)

    @property
    def owner(self) -> DataFrame:
        return self._stage("owner_score", lambda: scoring.owner_score(self.cash), persist=True)

    @property
    def blend(self) -> DataFrame:
        return self._stage(
            "blend_scores", lambda: scoring.blend_scores(self.quality, self.owner, self.t.corp_master)
        )

    # Units --------------------------------------------------------------------------------

    @property
    def turnover(self) -> DataFrame:
        return self._stage("industry_turnover", lambda: units.industry_turnover(self.marts, self.t.corp_master))

    @property
    def outliers(self) -> DataFrame:
        return self._stage(
            "unit_outliers", lambda: units.unit_outliers(self.marts, self.t.corp_master, self.turnover)
        )

    @property
    def factors(self) -> DataFrame:
        return self._stage("unit_factors", lambda: units.correction_factors(self.outliers))

    # Filings, companies, outside results --------------------------------------------------

    @property
    def filings(self) -> DataFrame:
        return self._stage("filings", lambda: filings.load_filings(self.t.filing_pages), persist=True)

    @property
    def companies(self) -> DataFrame:
        """The company dimension with industries filled from profile replies."""
        return self._stage(
            "companies", lambda: coverage.company_dimension(self.t.corp_master, self.t.corp_profiles)
        )

    @property
    def industry_source(self) -> DataFrame:
        """Companies whose industry drives the CAPEX policy: the master, or the backfilled dimension."""
        return self.companies if self.backfill_industry else self.t.corp_master

    @property
    def summaries(self) -> DataFrame:
        return self._stage("summaries", lambda: documents.load_summaries(self.t.summary_results))

    @property
    def backlog(self) -> DataFrame:
        return self._stage("backlog", lambda: documents.load_backlog(self.t.backlog_results))

    @property
    def top(self) -> DataFrame:
        return self._stage(
            "top_companies",
            lambda: reports.top_companies(
                self.latest, self.t.corp_master, self.filings, self.t.summary_results, self.factors, self.backlog
            ),
            persist=True,
        )

    # Documents ----------------------------------------------------------------------------

    @property
    def downloads(self) -> DataFrame:
        return self._stage("downloads", lambda: archives.latest_download_status(self.t.doc_archives), persist=True)

    @property
    def sections(self) -> DataFrame:
        return self._stage("sections", lambda: documents.extract_sections(self.t.doc_archives), persist=True)

    @property
    def backlog_candidates(self) -> DataFrame:
        return self._stage(
            "backlog_candidates",
            lambda: reports.backlog_candidates(self.sections, self.filings, self.t.corp_master, self.t.backlog_results),
        )

    @property
    def summary_candidates(self) -> DataFrame:
        return self._stage(
            "summary_candidates",
            lambda: reports.summary_candidates(
                self.latest, self.t.corp_master, self.filings, self.sections, self.t.summary_results
            ),
        )

    # Statements ---------------------------------------------------------------------------

    @property
    def responses(self) -> DataFrame:
        return self.t.stmt_responses

