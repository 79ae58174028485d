"""Lasting tables over several runs: restated years, merged versions, resumed filings, one correction history.

All replies, filings and texts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerscope.lasting import LastingTables
from ledgerscope.operators import documents
from ledgerscope.plans import ingest, marts, scores
from ledgerscope.plans.run import Run
from ledgerscope.sources import filings, statements
from ledgerscope.tables import SCHEMAS

DAY = dt.datetime(2026, 1, 1)


def _files(folder):
    return {os.path.join(f, n): os.stat(os.path.join(f, n)).st_mtime_ns for f, _, names in os.walk(folder) for n in names if n.endswith(".parquet")}


def _reply(n, year, items, day=DAY, text=None):
    body = text or json.dumps({"status": "000", "list": [{"sj_div": "IS", "account_nm": a, "thstrm_amount": v} for a, v in items]})
    return (n, "c", year, "11011", "CFS", 1, 200, body, None, day + dt.timedelta(days=n))


def test_only_restated_years_are_written_anew(spark, tmp_path):
    landed, home = str(tmp_path / "landed"), str(tmp_path / "tables")
    rows = [("c", y, "11011", "CFS", "IS", a, 1.0, "L") for y in (2022, 2023, 2024) for a in ("sales", "cost")]
    replies = [_reply(1, 2023, [("sales", "5"), ("cost", "-")]), _reply(2, 2023, [("sales", "1,007"), ("new", "3")]), _reply(3, 2024, [("cost", "1")])]
    spark.createDataFrame(rows + rows[:1], SCHEMAS["fin_lines"]).write.parquet(f"{landed}/fin_lines.parquet")
    spark.createDataFrame(replies, SCHEMAS["stmt_responses"]).write.parquet(f"{landed}/stmt_responses.parquet")
    run = lambda: Run(spark, landed, table_dir=home)
    ingest.ingest_statements(spark, landed, run())
    before = _files(home)
    got = {(r.bsns_year, r.account_nm): (r.amount, r.previous_amount, r.restated, r.account_std) for r in ingest.restate_ledger(spark, landed, run()).collect()}
    assert got.pop((2023, "sales")) == (1007.0, 1.0, True, "L") and got.pop((2023, "new")) == (3.0, 3.0, False, None)
    assert len(got) == 5 and set(got.values()) == {(1.0, 1.0, False, "L")}
    after = _files(home)
    years = lambda files: {f: t for f, t in files.items() if "bsns_year=2023" not in f}
    assert years(before) == years(after) and before != after
    again = ingest.restate_ledger(spark, landed, run())
    assert again.filter("restated").count() == 0 and again.filter("amount = 1007").count() == 1 and _files(home) == after
    batch = statements.ledger_rows(run().responses.filter("bsns_year = 2024"))
    plan = statements.new_rows(run().stored_ledger, batch)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bsns_year" in plan and "(bsns_year" in plan and "= 2024" in plan


def test_merged_tables_keep_one_version_and_survive_a_stopped_run(spark, tmp_path):
    tables = LastingTables(spark, str(tmp_path))
    rows = lambda day, *names: spark.createDataFrame([(n, f"{n}{day}", DAY + dt.timedelta(days=day)) for n in names], "k string, v string, updated_at timestamp")
    for _ in range(5):
        tables.merge("t", rows(1, "a", "b"), ["k"])
    size = sum(os.path.getsize(f) for f in _files(tmp_path))
    tables.merge("t", rows(1, "a", "b"), ["k"])
    assert sum(os.path.getsize(f) for f in _files(tmp_path)) == size
    broken = rows(2, "b", "c").withColumn("v", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        tables.merge("t", broken, ["k"])
    assert sorted(r.v for r in tables.merged("t").collect()) == ["a1", "b1"]
    assert sorted(r.v for r in tables.merge("t", rows(2, "b", "c"), ["k"]).collect()) == ["a1", "b2", "c2"]
    assert tables.merged("none") is None and tables.read("none") is None


def test_filings_resume_in_lasting_tables(spark, tmp_path):
    landed, home = str(tmp_path / "landed"), str(tmp_path / "tables")

    def land(n, day, *numbers):
        body = json.dumps({"status": "000", "list": [{"rcept_no": r, "flr_nm": f"page {n}"} for r in numbers]})
        row = (n, day, day, 1, DAY + dt.timedelta(days=n), body)
        spark.createDataFrame([row], SCHEMAS["filing_pages"]).write.mode("append").parquet(f"{landed}/filing_pages.parquet")

    run = lambda: Run(spark, landed, table_dir=home)
    names = lambda df: sorted((r.rcept_no, r.flr_nm) for r in df.collect())
    land(1, "20250101", "a", "b")
    assert names(ingest.ingest_filings(spark, landed, run())) == [("a", "page 1"), ("b", "page 1")]
    land(2, "20250102", "b", "c")
    for _ in range(2):
        assert names(ingest.filing_window_load(spark, landed, "20250102", "20250102", run())) == [("a", "page 1"), ("b", "page 1"), ("c", "page 2")]
    land(3, "20250103", "c", "d")
    want = [("a", "page 1"), ("b", "page 1"), ("c", "page 2"), ("d", "page 3")]
    assert names(ingest.ingest_filings(spark, landed, run())) == want == names(ingest.ingest_filings(spark, landed, run()))


def test_corrections_have_one_history(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    run = lambda: Run(spark, folder, table_dir=str(tmp_path), run_ts=DAY)
    first = {tuple(r) for r in marts.correction_history(spark, folder, run=run()).collect()}
    factors = {r[:2]: r[2] for r in first}
    assert {(r.corp_code, r.bsns_year): r.correction_factor for r in marts.recorded_factors(run()).collect()} == factors
    assert {tuple(r) for r in marts.correction_history(spark, folder, run=run()).collect()} == first


def test_repeated_fields_are_read_and_trailing_text_is_not(spark):
    item = '{"sj_div": "IS", "account_nm": "sales", "thstrm_amount": "5", "thstrm_amount": "6"}'
    replies = [_reply(1, 2020, [], text='{"status": "013", "status": "000", "list": [%s]}' % item), _reply(2, 2021, [], text='{"status": "000", "list": [%s]} x' % item.replace('"5"', '"7"'))]
    landed = spark.createDataFrame(replies, SCHEMAS["stmt_responses"])
    assert [(r.bsns_year, r.amount) for r in statements.ledger_rows(landed).collect()] == [(2020, 6.0)]
    assert [(r.resp_id, r.reason) for r in statements.statement_rejects(landed).collect()] == [(2, "non_json")]
    whole = json.dumps(dict.fromkeys(documents.SUMMARY_FIELDS, "x") | {"product_mix": [{"product": "a", "ratio": "1"}]})
    texts = spark.createDataFrame([("1", whole, DAY), ("2", whole + "\nHope this helps!", DAY), ("3", "[1]", DAY)], SCHEMAS["summary_results"])
    assert {r.rcept_no: r.parsed for r in documents.load_summaries(texts).collect()} == {"1": True, "2": False, "3": False}
    assert [r.rcept_no for r in documents.product_mix(texts).collect()] == ["1"]
    page = '{"status": "000", "list": [{"rcept_no": "r"}]}'
    pages = spark.createDataFrame([(1, "", "", 1, DAY, page), (2, "", "", 1, DAY, page.replace('"r"', '"s"') + " x")], SCHEMAS["filing_pages"])
    assert [r.rcept_no for r in filings.load_filings(pages).collect()] == ["r"] and filings.rejected_pages(pages).count() == 1


def test_exports_keep_blanks(spark, tmp_path):
    table = spark.createDataFrame([(" Blank, Co ", 1.5), ('"quoted"', None), (None, 2.0)], "name string, x double")
    scores._export(Run(spark, "", out_dir=str(tmp_path)), "csv", table)
    back = spark.read.schema(table.schema).options(header=True, escape='"').csv(str(tmp_path / "csv"))
    assert sorted(map(str, back.collect())) == sorted(map(str, table.collect()))


def test_sections_are_compared_with_the_previous_filing(spark):
    sections = [("1", "a\n b \n\na\nc"), ("2", "c\r\nd\nb"), ("3", "x"), ("4", "d\nb\nc"), ("5", "no company")]
    dated = [("1", "A", "20240101"), ("2", "A", "20250101"), ("3", "B", "20250101"), ("4", "A", "20250101"), ("5", None, "20250101"), ("6", "A", "20240601")]
    found = documents.section_changes(
        spark.createDataFrame(sections, "rcept_no string, business_content_txt string"),
        spark.createDataFrame(dated, "rcept_no string, corp_code string, rcept_dt string"),
    )
    assert sorted(tuple(r) for r in found.collect()) == [("2", "A", "1", ["d"], ["a"], 2), ("4", "A", "2", [], [], 3)]


def test_backtest_bands_know_nothing_of_later_years(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    run = Run(spark, folder, out_dir=str(tmp_path))
    table = {(r.bsns_year, r.band): r for r in scores.score_backtest(spark, folder, run).collect()}
    known = spark.read.parquet(str(tmp_path / "scores_as_known"))
    year = max(y for y, _ in table) - 1
    then = Run(spark, folder, ledger=run.ledger.filter(F.col("bsns_year") <= year)).power.filter(F.col("end_year") == year)
    key = ["corp_code", "fs_div", "earning_power_score"]
    assert sorted(map(tuple, then.select(*key).collect())) == sorted(map(tuple, known.filter(F.col("bsns_year") == year).select(*key).collect()))
    own = [r for (y, _), r in table.items() if y == year]
    assert sum(r.entities for r in own) == then.count() and all(r.followed <= r.entities for r in own)
    assert all(r.followed == 0 and r.positive_share is None and r.median_roe is None for (y, _), r in table.items() if y == year + 1)


def test_lines_of_replies_are_not_written_to_find_revisions(spark, monkeypatch):
    written = []
    monkeypatch.setattr(statements, "materialize", lambda df, name: written.append(df.columns) or df)
    stored = [("c", y, "11011", "CFS", "IS", a, 1.0, None) for y in (2022, 2023) for a in ("sales", "cost")]
    # Made-up replies: the later one counts, and of a name that it has twice, the first.
    replies = [_reply(1, 2023, [("sales", "5"), ("cost", "2")]), _reply(2, 2023, [("sales", "7"), ("sales", "9"), ("new", "3")])]
    found = statements.statement_revisions(spark.createDataFrame(stored, SCHEMAS["fin_lines"]), spark.createDataFrame(replies, SCHEMAS["stmt_responses"]))
    assert sorted((r.account_nm, r.stored_amount, r.reply_amount, r.resp_id) for r in found.collect()) == [("cost", 1.0, 2.0, 1), ("sales", 1.0, 7.0, 2)]
    assert written == [statements.REPORT_KEY]
