"""Unit-error detection and correction.

A company-year filed in the wrong unit (x1000 or /1000) shows an asset turnover
far from its industry's median; the factor that brings it back is recorded
once per company-year and applied to the uncorrected base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions.columns import EY, safe_div
from ledgerscope.functions.ranking import exact_median
from ledgerscope.operators.keyed import first_by_key

CORRECTION_REASON = "Statistically Outlier"


def industry_turnover(marts: DataFrame, companies: DataFrame) -> DataFrame:
    """Exact median of revenue / assets per industry (NULL and '' are separate groups)."""
    rows = marts.filter((F.col("revenue") > 0) & (F.col("assets") > 0)).join(
        companies.select("corp_code", "induty_code"), "corp_code", "left"
    )
    return exact_median(rows, ["induty_code"], F.col("revenue") / F.col("assets"), "median_turnover")


def unit_outliers(
    marts: DataFrame,
    companies: DataFrame,
    turnover: DataFrame,
    high_ratio: float = 500.0,
    low_ratio: float = 0.002,
    revenue_cap: float = 1e15,
) -> DataFrame:
    """Company-years whose turnover ratio to the industry median is extreme, with the correcting factor."""
    rows = marts.join(companies.select("corp_code", "induty_code"), "corp_code", "left")
    # Equality join: a NULL industry never matches, so its ratio stays NULL.
    j = rows.join(turnover.filter(F.col("induty_code").isNotNull()), "induty_code", "left")
    current = safe_div(F.col("revenue"), F.col("assets"))
    j = j.withColumn("current_turnover", current)
    r = safe_div(F.col("current_turnover"), F.col("median_turnover"))
    factor = (
        F.when(r > high_ratio, F.lit(0.001))
        .when(r < low_ratio, F.lit(1000.0))
        .when(F.col("revenue") > revenue_cap, F.lit(0.000001))
    )
    return (
        j.withColumn("correction_factor", factor)
        .filter(F.col("correction_factor").isNotNull())
        .select(*EY, "induty_code", "revenue", "assets", "current_turnover", "median_turnover", "correction_factor")
    )


def correction_factors(outliers: DataFrame) -> DataFrame:
    """One factor per (corp_code, bsns_year): the consolidated row's when present, else separate."""
    picked = first_by_key(outliers.select("corp_code", "bsns_year", "fs_div", "correction_factor"),
                          ["corp_code", "bsns_year"], ["fs_div"])
    return picked.select("corp_code", "bsns_year", "correction_factor")


def record_corrections(history: DataFrame | None, factors: DataFrame, run_ts) -> DataFrame:
    """New history rows: company-years not yet recorded, with reason and run time."""
    new = factors.select(
        "corp_code", "bsns_year", "correction_factor",
        F.lit(CORRECTION_REASON).alias("reason"),
        F.lit(run_ts).cast("timestamp").alias("updated_at"),
    )
    if history is None:
        return new
    return new.join(history.select("corp_code", "bsns_year"), ["corp_code", "bsns_year"], "left_anti")


# Factor tables up to this many company-years are broadcast to the ledger scan.
FACTOR_BROADCAST_LIMIT = 2_000_000


def apply_corrections(base: DataFrame, factors: DataFrame, broadcast_limit: int = FACTOR_BROADCAST_LIMIT) -> DataFrame:
    """Multiply every amount of a corrected company-year by its factor (1 when none).

    The factor table has one row per company-year, so the row count is
    unchanged. It is broadcast to the ledger scan when its checked size allows,
    so the ledger is not shuffled; a larger table joins by shuffle on
    (corp_code, bsns_year).
    """
    side = factors.select("corp_code", "bsns_year", "correction_factor")
    if side.count() <= broadcast_limit:
        side = F.broadcast(side)
    j = base.join(side, ["corp_code", "bsns_year"], "left")
    return j.select(
        *[
            (F.col("amount") * F.coalesce(F.col("correction_factor"), F.lit(1.0))).alias("amount")
            if c == "amount"
            else F.col(c)
            for c in base.columns
        ]
    )
