"""Scores: long-run earning power, owner earnings, quality, blends and yearly combined scores.

All scores are quintiles (see ``ledgerscope.functions.ranking``); consolidated
and separate bases compete in one pool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.columns import EY, ENTITY, round_half_away
from ledgerscope.functions.ranking import exact_median, tile_scores
from ledgerscope.workspace import materialize

STAT_COLUMNS = [
    "corp_code", "fs_div", "start_year", "end_year", "years_used", "avg_owner_earnings", "avg_fcf",
    "avg_fcf_margin", "avg_capex_intensity", "avg_cash_conversion", "positive_owner_ratio",
    "avg_roe", "std_roe", "avg_opm", "std_opm",
]


def earning_power_stats(cash: DataFrame, marts: DataFrame, min_years: int = 5, max_years: int = 10) -> DataFrame:
    """Per entity with at least ``min_years`` cash rows, statistics over its latest ``max_years`` rows."""
    j = cash.join(marts.select(*EY, "roe", "opm"), EY, "left")
    w_all = Window.partitionBy(*ENTITY)
    w_recent = Window.partitionBy(*ENTITY).orderBy(F.col("bsns_year").desc())
    recent = (
        j.withColumn("_n", F.count(F.lit(1)).over(w_all))
        .withColumn("_rn", F.row_number().over(w_recent))
        .filter((F.col("_n") >= min_years) & (F.col("_rn") <= max_years))
    )
    stats = recent.groupBy(*ENTITY).agg(
        F.min("bsns_year").alias("start_year"),
        F.max("bsns_year").alias("end_year"),
        F.count(F.lit(1)).cast("int").alias("years_used"),
        F.avg("owner_earnings").alias("avg_owner_earnings"),
        F.avg("free_cash_flow").alias("avg_fcf"),
        F.avg("fcf_margin").alias("avg_fcf_margin"),
        F.avg("capex_intensity").alias("avg_capex_intensity"),
        F.avg("cash_conversion").alias("avg_cash_conversion"),
        F.count_if(F.col("owner_earnings") > 0).alias("_pos"),
        F.avg("roe").alias("avg_roe"),
        F.stddev_pop("roe").alias("std_roe"),
        F.avg("opm").alias("avg_opm"),
        F.stddev_pop("opm").alias("std_opm"),
    )
    return stats.withColumn("positive_owner_ratio", F.col("_pos") / F.col("years_used")).select(*STAT_COLUMNS)


EARNING_POWER_SPECS = [
    ("score_owner_stability", "positive_owner_ratio", "hi"),
    ("score_owner_level", "avg_owner_earnings", "hi"),
    ("score_fcf", "avg_fcf_margin", "hi"),
    ("score_cash_quality", "avg_cash_conversion", "hi"),
    ("score_capex_light", "avg_capex_intensity", "lo"),
    ("score_moat_stability", "std_roe", "lo"),
]


def _good_low(specs, low_is_good: bool):
    return [(o, i, "lo_good" if (k == "lo" and low_is_good) else k) for o, i, k in specs]


def earning_power_score(stats: DataFrame, low_is_good: bool = False) -> DataFrame:
    """Six quintile scores over all entities, summed into a 6-30 earning power score.

    By default low CAPEX intensity and low ROE volatility score like the other
    inputs (5 for the largest values); ``low_is_good`` gives 5 to the lowest.
    """
    scored = tile_scores(stats, _good_low(EARNING_POWER_SPECS, low_is_good))
    total = sum((F.col(o) for o, _, _ in EARNING_POWER_SPECS), F.lit(0))
    return scored.withColumn("earning_power_score", total.cast("int"))


OWNER_SPECS = [
    ("score_owner_earnings", "owner_earnings", "hi"),
    ("score_fcf_margin", "fcf_margin", "hi"),
    ("score_cash_conversion", "cash_conversion", "hi"),
    ("score_capex_intensity", "capex_intensity", "lo"),
]


def latest_year_rows(df: DataFrame, year_col: str = "bsns_year") -> DataFrame:
    """Rows of the table-wide largest year (a scalar subquery, not a join)."""
    return df.filter(F.col(year_col) == df.select(F.max(year_col)).scalar())


def owner_score(cash: DataFrame, low_is_good: bool = False) -> DataFrame:
    """Owner-earnings scores (4-20) of the latest year's company-years (``low_is_good`` as for earning power)."""
    rows = latest_year_rows(cash).select(
        *EY, "owner_earnings", "free_cash_flow", "fcf_margin", "cash_conversion", "capex_intensity"
    )
    scored = tile_scores(rows, _good_low(OWNER_SPECS, low_is_good))
    total = sum((F.col(o) for o, _, _ in OWNER_SPECS), F.lit(0))
    return scored.withColumn("buffett_total_score", total.cast("int"))


QUALITY_SPECS = [
    ("score_roe", "roe", "hi"),
    ("score_opm", "opm", "hi"),
    ("score_debt", "debt_ratio", "lo"),
    ("score_yoy_rev", "yoy_revenue", "hi"),
    ("score_yoy_ni", "yoy_net_income", "hi"),
]


def quality_score(marts: DataFrame) -> DataFrame:
    """Quality scores (5-25) of every company-year, ranked within its year."""
    rows = marts.select(*EY, "roe", "opm", "debt_ratio", "yoy_revenue", "yoy_net_income")
    scored = tile_scores(rows, QUALITY_SPECS, group_cols=["bsns_year"])
    total = sum((F.col(o) for o, _, _ in QUALITY_SPECS), F.lit(0))
    return scored.withColumn("total_score", total.cast("int"))


def blend_scores(quality: DataFrame, owner: DataFrame, companies: DataFrame, weights=(0.5, 0.5)) -> DataFrame:
    """Quality and owner totals of the latest common year, each normalised by its maximum, blended."""
    y_q = quality.select(F.max("bsns_year")).scalar()
    y_o = owner.select(F.max("bsns_year")).scalar()
    year = F.greatest(y_q, y_o)
    q = quality.filter(F.col("bsns_year") == year).select(*EY, "total_score")
    o = owner.filter(F.col("bsns_year") == year).select(*EY, "buffett_total_score")
    q_max = q.select(F.max("total_score")).scalar()
    o_max = o.select(F.max("buffett_total_score")).scalar()
    j = q.join(o, EY, "full")
    qn = F.when(q_max > 0, F.col("total_score") / q_max).otherwise(F.lit(0.0))
    on = F.when(o_max > 0, F.col("buffett_total_score") / o_max).otherwise(F.lit(0.0))
    combined = F.lit(weights[0]) * F.coalesce(qn, F.lit(0.0)) + F.lit(weights[1]) * F.coalesce(on, F.lit(0.0))
    return j.join(companies.select("corp_code", "corp_name"), "corp_code", "left").select(
        *EY, "corp_name", "total_score", "buffett_total_score", round_half_away(combined, 6).alias("combined_score")
    )


YEARLY_SPECS = [
    ("_s_roe", "roe", "hi"),
    ("_s_opm", "opm", "hi"),
    ("_s_owner", "owner_earnings", "hi"),
    ("_s_fcf", "fcf_margin", "hi"),
    ("_s_capex", "capex_intensity", "lo"),
]


def yearly_scores(marts: DataFrame, cash: DataFrame, power: DataFrame) -> DataFrame:
    """Per-year quality and owner scores combined into 0.2-1.0; carries the long-run score.

    The long-run score covers all years, so past rows see a score that looks ahead;
    it is carried for reference and is not part of ``combined_score``.
    """
    j = (
        marts.select(*EY, "roe", "opm")
        .join(cash.select(*EY, "owner_earnings", "fcf_margin", "capex_intensity"), EY, "left")
        .join(power.select(*ENTITY, "earning_power_score"), ENTITY, "left")
        .filter(F.col("roe").isNotNull() & F.col("opm").isNotNull() & F.col("owner_earnings").isNotNull())
    )
    s = tile_scores(j, YEARLY_SPECS, group_cols=["bsns_year"])
    total = (F.col("_s_roe") + F.col("_s_opm")).cast("int")
    owner = (F.col("_s_owner") + F.col("_s_fcf") + F.col("_s_capex")).cast("int")
    return s.select(
        *EY, "roe", "opm", "owner_earnings", "fcf_margin", "capex_intensity",
        total.alias("total_score"), owner.alias("buffett_total_score"),
        ((total + owner) / F.lit(25.0)).alias("combined_score"),
        F.col("earning_power_score").cast("int").alias("earning_power_score"),
    )


def latest_scores(yearly: DataFrame) -> DataFrame:
    """Yearly score rows of the table-wide latest year, ``bsns_year`` renamed ``year``."""
    return latest_year_rows(yearly).select(
        "corp_code", "fs_div", F.col("bsns_year").alias("year"), "total_score", "buffett_total_score",
        "combined_score", "earning_power_score",
    )


def ranked_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """First ``k`` rows in a total order, with ``rank`` 1..k (a top-k, not a global sort)."""
    top = df.orderBy(*order).limit(k)
    # The window runs over at most k rows.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))




BACKTEST_SCHEMA = "bsns_year int, band int, entities bigint, followed bigint, positive_share double, median_roe double"


def score_backtest(known: DataFrame, cash: DataFrame, marts: DataFrame) -> DataFrame:
    """Per year and band of the score known then (5 is best): entities, and what those with a next year made of it.

    ``known`` has corp_code, fs_div, bsns_year and earning_power_score.
    """
    banded = tile_scores(known, [("band", "earning_power_score", "hi")], group_cols=["bsns_year"])
    following = lambda df: df.withColumn("bsns_year", F.col("bsns_year") - 1)
    after = following(cash.select(*EY, "owner_earnings")).join(following(marts.select(*EY, "roe")), EY, "left")
    rows = materialize(banded.join(after.withColumn("followed", F.lit(True)), EY, "left"), "followed_scores")
    group = ["bsns_year", "band"]
    positive = F.when(F.col("followed"), F.when(F.col("owner_earnings") > 0, 1.0).otherwise(0.0))
    counts = rows.groupBy(*group).agg(
        F.count("*").alias("entities"), F.count("followed").alias("followed"), F.avg(positive).alias("positive_share")
    )
    return counts.join(exact_median(rows, group, F.col("roe"), "median_roe"), group, "left")
