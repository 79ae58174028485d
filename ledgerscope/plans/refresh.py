"""Jobs that rebuild everything after the ledger or the job grid changed, and say what moved."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.functions.columns import EY
from ledgerscope.operators import units
from ledgerscope.plans import collection, ingest, marts, scores
from ledgerscope.plans.run import Run
from ledgerscope.sources import statements
from ledgerscope.workspace import dealt_alike

log = logging.getLogger(__name__)


def _side_by_side(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """All company-years of two score tables: EY, then structs ``old`` and ``new``, null where a table lacks the row."""
    side = lambda df, name: df.select(*EY, F.struct(*columns).alias(name))
    return side(old, "old").join(side(new, "new"), EY, "full")


def nightly_refresh(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """Load landed replies, rebuild the yearly scores and list the company-years whose scores changed.

    A run with lasting tables starts from the ledger that earlier runs stored.
    """
    run = run or Run(spark, data_dir)
    stored = run.stored_ledger
    # The stored table is about to grow: its scores are written before that.
    before = Run(spark, data_dir, os.path.join(run.out_dir, "before"), ledger=run.ledger if stored is None else stored).yearly
    merged = ingest.ingest_statements(spark, data_dir, run)
    after = scores.yearly_scores(spark, data_dir, Run(spark, data_dir, os.path.join(run.out_dir, "after"), ledger=merged))
    both = _side_by_side(before, after, ["total_score", "buffett_total_score", "combined_score"])
    same = F.col("old.total_score").eqNullSafe(F.col("new.total_score")) & F.col("old.buffett_total_score").eqNullSafe(
        F.col("new.buffett_total_score")
    )
    change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "dropped").when(~same, "changed")
    return both.select(
        *EY, change.alias("change"), F.col("old.combined_score").alias("old_combined_score"),
        F.col("new.combined_score").alias("new_combined_score"),
    ).filter("change is not null")


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly scores beside those from the unit-corrected ledger, with the factor applied to each company-year."""
    run = Run(spark, data_dir)
    factors = marts.recorded_factors(run)
    fixed = Run(spark, data_dir, os.path.join(run.out_dir, "corrected"), ledger=units.apply_corrections(run.base, factors))
    both = _side_by_side(run.yearly, fixed.yearly, ["combined_score", "earning_power_score"])
    alike = F.col("old").isNotNull() & F.col("new").isNotNull() & F.col("old.combined_score").eqNullSafe(F.col("new.combined_score"))
    return both.join(factors, ["corp_code", "bsns_year"], "left").select(
        *EY, F.coalesce("correction_factor", F.lit(1.0)).alias("correction_factor"),
        F.col("old.combined_score").alias("combined_score"), F.col("new.combined_score").alias("corrected_combined_score"),
        F.col("old.earning_power_score").alias("earning_power_score"),
        F.col("new.earning_power_score").alias("corrected_earning_power_score"), (~alike).alias("moved"),
    )


def collection_run(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """Extend the job grid, apply every landed reply, load its lines, and show what each job delivered."""
    run = run or Run(spark, data_dir)
    grid = collection.build_collection_grid(spark, data_dir, run)
    jobs = run.save("finished_jobs", statements.apply_response_status(grid, run.responses))
    merged = ingest.ingest_statements(spark, data_dir, run)
    key = statements.JOB_KEY
    states = jobs.groupBy("status").count().collect()  # one row for each of a few states
    log.info("collection jobs: %s", ", ".join(f"{r['status']} {r['count']}" for r in states))
    attempts = run.responses.groupBy(*key).agg(F.count("*").alias("attempts"))
    rows = merged.groupBy(*key).agg(F.count("*").alias("ledger_rows"))
    jobs, attempts, rows = dealt_alike(key, jobs, attempts, rows)
    return jobs.join(attempts, key, "left").join(rows, key, "left").select(
        *statements.JOB_COLUMNS, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("attempts", "ledger_rows")]
    )
