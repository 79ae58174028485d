"""Filing-list pages: JSON pages of the filing search API, flattened to one row per filing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.operators.keyed import first_by_key, insert_if_absent
from ledgerscope.sources.replies import read_replies

FILING_FIELDS = ["rcept_no", "corp_code", "corp_name", "stock_code", "corp_cls", "report_nm", "flr_nm", "rcept_dt", "rm"]
_LIST_TYPE = "array<struct<" + ",".join(f"{f}:string" for f in FILING_FIELDS) + ">>"
ARRIVAL = ["fetched_at", "fetch_id", "_pos"]


def page_status(pages: DataFrame) -> DataFrame:
    """Pages with their parsed API status (NULL when the body is not JSON), message and list of filings."""
    return read_replies(pages, _LIST_TYPE)


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Pages whose status is not 000 (or whose body is not JSON), for the load report."""
    return page_status(pages).filter(F.coalesce(F.col("_status"), F.lit("")) != "000").select(
        "fetch_id", "bgn_de", "end_de", "page_no", "fetched_at",
        F.col("_status").alias("status"), F.col("_message").alias("message"),
    )


def filing_candidates(pages: DataFrame) -> DataFrame:
    """One candidate row per list element of a status-000 page, with its arrival order."""
    ok = page_status(pages).filter(F.col("_status") == "000")
    exploded = ok.select("fetch_id", "fetched_at", F.posexplode("_items").alias("_pos", "_f"))
    return exploded.select(*ARRIVAL, *[F.col("_f." + f).alias(f) for f in FILING_FIELDS])


def load_filings(pages: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The filing table after loading ``pages``: one row per rcept_no, first arrival wins.

    Rows already in ``stored`` are never replaced, so loading overlapping or
    repeated windows adds no duplicates.
    """
    if stored is None:
        return first_by_key(filing_candidates(pages), ["rcept_no"], ARRIVAL).select(*FILING_FIELDS)
    return stored.select(*FILING_FIELDS).unionByName(new_filings(pages, stored))


def new_filings(pages: DataFrame, stored: DataFrame) -> DataFrame:
    """The filings of ``pages`` that are not stored yet, the first arrival of each."""
    return insert_if_absent(stored, filing_candidates(pages), ["rcept_no"], ARRIVAL).select(*FILING_FIELDS)


def window_pages(pages: DataFrame, begin: str, end: str) -> DataFrame:
    """Pages whose request window lies inside [begin, end] (YYYYMMDD text)."""
    return pages.filter((F.col("bgn_de") >= F.lit(begin)) & (F.col("end_de") <= F.lit(end)))


def filing_load_audit(filings: DataFrame, begin: str = "20260101", end: str = "20270107") -> DataFrame:
    """Total filings, filings dated inside [begin, end], and the latest filing date."""
    return filings.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("rcept_dt").between(F.lit(begin), F.lit(end))).cast("long").alias("in_range"),
        F.max("rcept_dt").alias("max_dt"),
    )
