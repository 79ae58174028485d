"""Which filings are next in line for a summary, a backlog reading or a load, on hand-built rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ledgerscope.operators import accounts, reports
from ledgerscope.plans import ingest
from ledgerscope.plans.marts import build_financial_marts
from ledgerscope.plans.run import Run
from ledgerscope.tables import SCHEMAS


@pytest.fixture(scope="module")
def landed(spark):
    filings = [("r1", "1", "사업보고서 (2024.12)", "20250301"), ("r2", "1", "사업보고서 (2023.12)", "20240301"),
               ("r3", "2", "사업보고서 (2024.12)", "20250302"), ("r4", "2", "분기보고서 (2024.03)", "20240501"),
               ("r5", "3", "사업보고서 (2024.12)", "20250303"), ("r6", "1", "사업보고서 (2022.12)", "20230301")]
    texts = [("r1", "수주잔고 100"), ("r2", "제품"), ("r3", "수주현황"), ("r4", "수주상황"), ("r5", "수주현황")]
    return {
        "filings": spark.createDataFrame(filings, "rcept_no string, corp_code string, report_nm string, rcept_dt string"),
        "sections": spark.createDataFrame(texts, "rcept_no string, business_content_txt string"),
        "companies": spark.createDataFrame([("1", "A"), ("2", "B")], "corp_code string, corp_name string"),
    }


def test_summary_candidates_are_scored_extracted_and_not_summarised(spark, landed):
    latest = spark.createDataFrame([("1", 0.4), ("1", 0.6), ("2", 0.9)], "corp_code string, combined_score double")
    done = spark.createDataFrame([("r2",)], "rcept_no string")
    find = lambda **options: reports.summary_candidates(
        latest, landed["companies"], landed["filings"], landed["sections"], done, **options
    )
    # r4 is no annual report, r5's company has no score, r6 has no text.
    assert {tuple(r) for r in find().collect()} == {("r3", "2", "B", 0.9), ("r1", "1", "A", 0.6)}
    assert [r["rcept_no"] for r in find(k=1).collect()] == ["r3"]


def test_backlog_candidates_mention_backlog_and_have_no_result(spark, landed):
    done = spark.createDataFrame([("r3",)], "rcept_no string")
    out = reports.backlog_candidates(landed["sections"], landed["filings"], landed["companies"], done).collect()
    # r5's company is not in the master.
    assert [tuple(r) for r in out] == [("r1", "1", "A", "20250301"), ("r4", "2", "B", "20240501")]


def test_window_load_appends_new_filings_of_the_window(spark, tmp_path):
    # Filing pages made up for the test.
    page = lambda n, day, status, *numbers: (
        n, day, day, 1, dt.datetime(2025, 1, n),
        json.dumps({"status": status, "list": [{"rcept_no": r, "corp_code": "1", "rcept_dt": day} for r in numbers]}),
    )
    pages = [page(1, "20250101", "000", "a", "b"), page(2, "20250102", "000", "b", "c"),
             page(3, "20250102", "020", "d"), page(4, "20250109", "000", "e")]
    spark.createDataFrame(pages, SCHEMAS["filing_pages"]).write.parquet(str(tmp_path / "filing_pages.parquet"))
    load = lambda stored=None: ingest.filing_window_load(spark, str(tmp_path), "20250101", "20250102", stored=stored)
    first = load()
    assert sorted(r["rcept_no"] for r in first.collect()) == ["a", "b", "c"]
    assert sorted(map(tuple, load(first).collect())) == sorted(map(tuple, first.collect()))


def test_missing_core_metric_is_an_error(spark):
    labels = spark.createDataFrame([("revenue", "REVENUE"), ("equity", "EQUITY")], "metric string, account_std string")
    with pytest.raises(ValueError, match="op_income, net_income"):
        accounts.require_core_metrics(labels)


def test_marts_are_built_from_the_written_base(spark, data_root, tmp_path):
    run = Run(spark, f"{data_root}/sf0.001", out_dir=str(tmp_path))
    marts = build_financial_marts(spark, run.data_dir, run)
    assert all("metrics_annual" in f for f in run.metrics.inputFiles())
    for name in ("annual_base", "metrics_annual", "growth_annual"):
        assert spark.read.parquet(str(tmp_path / name)).count() >= marts.count() > 0
