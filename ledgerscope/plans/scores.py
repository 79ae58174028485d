"""Jobs producing score tables, leaderboards and the whole scoring run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.functions.columns import EY, round_half_away
from ledgerscope.operators import reports, scoring
from ledgerscope.plans.run import Run

POWER_SCORE_COLUMNS = [
    "corp_code", "fs_div", "years_used", "score_owner_stability", "score_owner_level", "score_fcf",
    "score_cash_quality", "score_capex_light", "score_moat_stability", "earning_power_score",
]


def earning_power_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-run cash and profitability statistics per entity over its latest ten yearly rows."""
    return Run(spark, data_dir).power_stats


def earning_power_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six long-run quintile scores per entity summed to 6-30 (the full table is written)."""
    return Run(spark, data_dir).power.select(*POWER_SCORE_COLUMNS)


def owner_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner-earnings scores of the latest year's company-years."""
    return Run(spark, data_dir).owner


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of every company-year within its year."""
    return Run(spark, data_dir).quality


def blend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality and owner totals of the latest common year blended into one normalised score."""
    return Run(spark, data_dir).blend


def yearly_scores(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """Per-year quality and owner scores combined into 0.2-1.0 (yearly table and latest slice written)."""
    run = run or Run(spark, data_dir)
    run.save("latest_scores", run.latest)
    return run.yearly


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly score rows of the table-wide latest year."""
    return Run(spark, data_dir).latest


def roe_leaders(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The company-years with the highest return on equity, latest year first."""
    m = Run(spark, data_dir).marts.filter(F.col("roe").isNotNull())
    top = scoring.ranked_top(m, [F.col("bsns_year").desc(), F.col("roe").desc(), "corp_code", "fs_div"], k)
    return top.select("rank", *EY, "roe")


def fcf_leaders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The company-years with the largest free cash flow, latest year first."""
    c = Run(spark, data_dir).cash.filter(F.col("free_cash_flow").isNotNull())
    top = scoring.ranked_top(c, [F.col("bsns_year").desc(), F.col("free_cash_flow").desc(), "corp_code", "fs_div"], k)
    return top.select("rank", *EY, "free_cash_flow")


def _latest_quality_with_names(run: Run) -> DataFrame:
    q = scoring.latest_year_rows(run.quality)
    return q.join(run.t.corp_master.select("corp_code", "corp_name"), "corp_code", "left")


RATIOS = ["roe", "opm", "debt_ratio", "yoy_revenue", "yoy_net_income"]


def quality_leaders(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The best quality scores of the latest year, with names and ratios rounded to 3 places."""
    q = _latest_quality_with_names(Run(spark, data_dir))
    top = scoring.ranked_top(q, [F.col("total_score").desc(), "corp_code", "fs_div"], k)
    return top.select("rank", "corp_code", "fs_div", "corp_name", "bsns_year", "total_score",
                      *[round_half_away(F.col(c), 3).alias(c) for c in RATIOS])


def owner_leaders(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The best owner scores of the latest year, with their inputs."""
    o = Run(spark, data_dir).owner
    top = scoring.ranked_top(o, [F.col("buffett_total_score").desc(), "corp_code", "fs_div"], k)
    return top.select("rank", *EY, "buffett_total_score", "owner_earnings", "fcf_margin", "cash_conversion",
                      "capex_intensity")


def blended_leaders(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The best blended scores."""
    b = Run(spark, data_dir).blend
    top = scoring.ranked_top(b, [F.col("combined_score").desc(), "corp_code", "fs_div"], k)
    return top.select("rank", *EY, "corp_name", "combined_score")


def screening_table(run: Run) -> DataFrame:
    """All latest-year quality scores with names and ratios rounded to 4 places, best first."""
    q = _latest_quality_with_names(run)
    return q.select("corp_code", "fs_div", "corp_name", "bsns_year",
                    *[round_half_away(F.col(c), 4).alias(c) for c in RATIOS], "total_score") \
        .orderBy(F.col("total_score").desc(), "corp_code", "fs_div")


def screening_export(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """Latest-year quality scores exported as one ordered CSV file with a header.

    The rows are sorted by a range-partitioned sort, then written as a single
    file; the screening table has one row per company and basis of one year.
    """
    run = run or Run(spark, data_dir)
    return _export(run, "screening_csv", screening_table(run))


def _export(run: Run, name: str, table: DataFrame) -> DataFrame:
    """Write an ordered table as one CSV file with a header. Quotes in texts are doubled, as spreadsheets expect."""
    path = os.path.join(run.out_dir, name)
    as_given = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    table.coalesce(1).write.mode("overwrite").options(**as_given).csv(path)
    return table


def blended_export(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """All blended scores with names and the figures behind both scores, exported as one ordered CSV file."""
    run = run or Run(spark, data_dir)
    owner = ["owner_earnings", "free_cash_flow", "fcf_margin", "cash_conversion", "capex_intensity"]
    table = (
        run.blend.join(run.quality.select(*EY, *RATIOS), EY, "left").join(run.owner.select(*EY, *owner), EY, "left")
        .select("corp_code", "corp_name", F.col("bsns_year").alias("year"), "fs_div", "combined_score", "total_score",
                "buffett_total_score", *RATIOS, *owner)
        .orderBy(F.col("combined_score").desc(), "corp_code", "fs_div")
    )
    return _export(run, "blended_csv", table)


def earning_power_export(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """Every entity's long-run earning power with name, rounded statistics and verdict, as one ordered CSV file."""
    run = run or Run(spark, data_dir)
    rounded = ["avg_owner_earnings", "positive_owner_ratio", "avg_fcf_margin", "avg_capex_intensity"]
    told = reports.earning_power_narrative(run.power).select("corp_code", "fs_div", "period", *rounded, "std_roe", "sentence")
    scored = run.power.select("corp_code", "fs_div", "years_used", round_half_away(F.col("avg_roe"), 3).alias("avg_roe"),
                              "earning_power_score")
    names = run.t.corp_master.select("corp_code", "corp_name")
    table = (
        scored.join(told, ["corp_code", "fs_div"]).join(names, "corp_code", "left")
        .select("corp_code", "corp_name", "fs_div", "period", "years_used", *rounded, "avg_roe", "std_roe",
                "earning_power_score", F.col("sentence").alias("earning_power_summary"))
        .orderBy(F.col("earning_power_score").desc(), "corp_code", "fs_div")
    )
    return _export(run, "earning_power_csv", table)


def scoring_run(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """The whole scoring run, industries backfilled first; returns the top companies.

    Labels the ledger, builds the yearly and cash marts, learns the CAPEX
    policy, scores long-run and yearly, writes every stage and picks the top.
    """
    run = run or Run(spark, data_dir, backfill_industry=True)
    run.marts
    run.cash
    run.power
    run.save("latest_scores", run.latest)
    return run.top


def score_backtest(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """How companies of each long-run score band, as known at a year's end, turned out in the next year.

    For every year the CAPEX policy, statistics and scores are made anew from
    the yearly rows up to it, so nothing later can move a company between
    bands. Rows of a year don't depend on other years before that, so the
    ledger is read once. Writes every entity's score as known at each year's end.
    """
    run = run or Run(spark, data_dir)
    known = None
    years = sorted(r[0] for r in run.components.select("bsns_year").distinct().collect())  # a few fiscal years
    for year in years[4:]:  # a score takes five yearly rows, so the first four years have none
        then = Run(spark, data_dir, os.path.join(run.out_dir, f"as_of_{year}"))
        then.provide("cash_components", run.components.filter(F.col("bsns_year") <= year))
        then.provide("financial_marts", run.marts.filter(F.col("bsns_year") <= year))
        own = then.power.filter(F.col("end_year") == year)
        own = own.select("corp_code", "fs_div", F.lit(year).alias("bsns_year"), "earning_power_score")
        known = own if known is None else known.unionByName(own)
    if known is None:
        return spark.createDataFrame([], scoring.BACKTEST_SCHEMA)
    return scoring.score_backtest(run.save("scores_as_known", known), run.cash, run.marts)
