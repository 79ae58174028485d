"""Company universe, industry backfill and statement-collection coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope import vocab
from ledgerscope.functions.columns import contains_any
from ledgerscope.operators.keyed import first_by_key, latest_by_key
from ledgerscope.sources.statements import JOB_COLUMNS, JOB_KEY
from ledgerscope.workspace import dealt_alike


def listed_universe(companies: DataFrame, exclude=vocab.EXCLUDED_NAME_KEYWORDS) -> DataFrame:
    """Listed operating companies: a six-character ticker and no fund or shell keyword (ASCII case ignored)."""
    return companies.filter(
        (F.length("stock_code") == 6) & ~contains_any(F.col("corp_name"), exclude)
    ).select("corp_code", "corp_name", "stock_code")


def periodic_filers(filings: DataFrame, word: str = vocab.REPORT_WORD) -> DataFrame:
    """Companies with a filing whose title ends exactly with the word for report."""
    return filings.filter(F.col("report_nm").endswith(word)).select("corp_code").distinct()


def collection_grid(universe: DataFrame, jobs: DataFrame, years=range(vocab.FIRST_FISCAL_YEAR, 2027)) -> DataFrame:
    """Existing job rows unchanged plus a PENDING row for every absent (company, year, report, basis).

    Each company expands through a fixed literal array of periods (no join),
    then the absent cells are found with one anti join on the job key.
    """
    periods = F.array(
        *[
            F.struct(F.lit(y).alias("bsns_year"), F.lit(r).alias("reprt_code"), F.lit(f).alias("fs_div"))
            for y in years
            for r in vocab.REPORT_CODES
            for f in vocab.BASES
        ]
    )
    cells = universe.select("corp_code", F.explode(periods).alias("_p")).select(
        "corp_code", "_p.bsns_year", "_p.reprt_code", "_p.fs_div"
    )
    jobs, cells = dealt_alike(JOB_KEY, jobs.select(*JOB_COLUMNS), cells)
    existing = first_by_key(jobs, JOB_KEY, ["updated_at", "status"])
    new = cells.join(existing.select(*JOB_KEY), JOB_KEY, "left_anti").select(
        *JOB_KEY,
        F.lit("PENDING").alias("status"),
        F.lit(None).cast("string").alias("last_error"),
        F.lit(0).alias("retry_cnt"),
        F.lit(None).cast("timestamp").alias("updated_at"),
    )
    return existing.unionByName(new)


def collection_progress(jobs: DataFrame) -> DataFrame:
    """Jobs per status, the total and the percentage that is DONE."""
    per = jobs.groupBy("status").agg(
        F.count(F.lit(1)).alias("cnt"), F.count_if(F.col("status") == "DONE").alias("_done")
    )
    # One row per distinct status: the global window runs over that small result.
    w = Window.partitionBy()
    return per.select(
        "status",
        "cnt",
        F.sum("cnt").over(w).alias("total"),
        (F.lit(100.0) * F.sum("_done").over(w) / F.sum("cnt").over(w)).alias("done_pct"),
    )


def yearly_coverage(jobs: DataFrame) -> DataFrame:
    """Distinct companies with a DONE job, per fiscal year."""
    return jobs.filter(F.col("status") == "DONE").groupBy("bsns_year").agg(
        F.count_distinct("corp_code").alias("corp_cnt")
    )


def _missing_industry():
    return F.col("induty_code").isNull() | (F.col("induty_code") == "")


def industry_backfill_targets(companies: DataFrame, ledger: DataFrame) -> DataFrame:
    """Companies with ledger rows and a NULL or empty industry code."""
    filers = ledger.select("corp_code").distinct()
    return companies.filter(_missing_industry()).join(filers, "corp_code", "left_semi").select("corp_code").distinct()


def latest_profile_codes(profiles: DataFrame) -> DataFrame:
    """Per company, the industry code of its latest successful profile with a non-empty code."""
    ok = profiles.filter(
        (F.col("status") == "000") & F.col("induty_code").isNotNull() & (F.col("induty_code") != "")
    )
    return latest_by_key(ok.select("corp_code", "induty_code", "fetched_at"), ["corp_code"], ["fetched_at", "induty_code"]).select(
        "corp_code", F.col("induty_code").alias("_profile_code")
    )


def backfill_industry(companies: DataFrame, ledger: DataFrame, profiles: DataFrame) -> DataFrame:
    """Targets with their old code and the code found in profile replies (NULL when none)."""
    targets = industry_backfill_targets(companies, ledger)
    old = companies.select("corp_code", "induty_code")
    j = targets.join(old, "corp_code", "left").join(latest_profile_codes(profiles), "corp_code", "left")
    return j.select(
        "corp_code", "induty_code", F.col("_profile_code").alias("new_induty_code"),
        F.col("_profile_code").isNotNull().alias("filled"),
    )


def company_dimension(companies: DataFrame, profiles: DataFrame) -> DataFrame:
    """The company master with missing industries filled from profile replies."""
    j = companies.join(latest_profile_codes(profiles), "corp_code", "left")
    code = F.when(~_missing_industry(), F.col("induty_code")).otherwise(
        F.coalesce(F.col("_profile_code"), F.col("induty_code"))
    )
    return j.select("corp_code", "corp_name", "stock_code", "modify_date", code.alias("induty_code"))


def apply_backfill(companies: DataFrame, filled: DataFrame) -> DataFrame:
    """The company master with backfilled codes written in."""
    j = companies.join(filled.filter("filled").select("corp_code", "new_induty_code"), "corp_code", "left")
    return j.select(
        "corp_code", "corp_name", "stock_code", "modify_date",
        F.coalesce(F.col("new_induty_code"), F.col("induty_code")).alias("induty_code"),
    )


def company_code_check(companies: DataFrame) -> DataFrame:
    """Total company codes and those whose length is not eight characters."""
    return companies.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.length("corp_code") != 8).cast("long").alias("invalid")
    )


#: An annual report's title with the fiscal year it is for, as in "사업보고서 (2023.12)".
_ANNUAL_TITLE = r"(?U)사업보고서\s*\((\d{4})\.\d{2}\)"
#: Tags in square brackets, the report and its period.
_PERIODIC_TITLE = r"(?U)^\s*((?:\[[^\]]*\]\s*)*)(사업보고서|반기보고서|분기보고서)\s*\((\d{4}\.\d{2})\)\s*\z"


def missing_statements(filings: DataFrame, filed_years: DataFrame, jobs: DataFrame, first_year: int = 2015) -> DataFrame:
    """Company-years with an annual report whose statements never reached the ledger, and the state of their jobs.

    ``filed_years`` has a row (corp_code, bsns_year) for every company-year with
    annual ledger rows. Of several filings for a year the newest is named.
    """
    year = F.regexp_extract("report_nm", _ANNUAL_TITLE, 1).try_cast("int")
    newest = F.max(F.struct("rcept_dt", "rcept_no"))
    filed = (
        filings.filter(F.col("corp_code").isNotNull()).withColumn("bsns_year", year).filter(F.col("bsns_year") >= first_year)
        .groupBy("corp_code", "bsns_year").agg(newest.alias("newest"))
    )
    keys = ["corp_code", "bsns_year"]
    status = lambda fs_div: F.max(F.when(F.col("fs_div") == fs_div, F.col("status"))).alias(f"{fs_div.lower()}_status")
    states = jobs.filter(F.col("reprt_code") == vocab.ANNUAL).groupBy(*keys).agg(status("CFS"), status("OFS"))
    return filed.join(filed_years.distinct(), keys, "left_anti").join(states, keys, "left").select(
        *keys, "newest.rcept_no", "newest.rcept_dt", "cfs_status", "ofs_status"
    )


def filing_versions(filings: DataFrame) -> DataFrame:
    """Every periodic report with its first and current version, and whether the original was loaded.

    Titles that are not just tags, a report and its period take no part, nor do
    filings without a company or a date.
    """
    part = lambda n: F.regexp_extract("report_nm", _PERIODIC_TITLE, n)
    rows = filings.filter(F.col("corp_code").isNotNull() & F.col("rcept_dt").isNotNull() & F.col("report_nm").rlike(_PERIODIC_TITLE)).select(
        "corp_code", part(2).alias("report"), part(3).alias("period"), (part(1) == "").alias("original"), F.struct("rcept_dt", "rcept_no").alias("at"),
    )
    versions = rows.groupBy("corp_code", "report", "period").agg(
        F.count("*").alias("versions"), F.min("at").alias("first"), F.max("at").alias("current"), F.bool_or("original").alias("original_loaded")
    )
    day = lambda c: F.when(F.col(c).rlike(r"^[0-9]{8}\z"), F.try_to_timestamp(c, F.lit("yyyyMMdd"))).cast("date")
    return versions.select(
        "corp_code", "report", "period", "versions", F.col("first.rcept_no").alias("first_rcept_no"),
        F.col("current.rcept_no").alias("current_rcept_no"),
        F.date_diff(day("current.rcept_dt"), day("first.rcept_dt")).alias("days"), "original_loaded",
    )
