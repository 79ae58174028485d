"""Statement replies, keyed merges, job bookkeeping and the filing stream."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from ledgerscope.functions.columns import parse_amount_text
from ledgerscope.operators import coverage
from ledgerscope.operators.keyed import insert_if_absent, merged_insert
from ledgerscope.sources import filings, statements
from ledgerscope.streaming import filings as filing_stream
from ledgerscope.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1)


def test_amount_text_parsing(spark):
    df = spark.createDataFrame([(" 1,234 ",), ("",), ("null",), ("-",), ("(5)",), ("1.5e3",), (None,), ("NULL",)], "t string")
    got = [r["a"] for r in df.select(parse_amount_text(F.col("t")).alias("a")).collect()]
    assert got == [1234.0, None, None, None, None, 1500.0, None, None]


def test_insert_if_absent_keeps_stored_and_first_arrival(spark):
    stored = spark.createDataFrame([], "k string, v int, t int")
    batch = spark.createDataFrame([("a", 1, 1), ("a", 2, 2)], "k string, v int, t int")
    once = merged_insert(stored, batch, ["k"], ["t"])
    twice = merged_insert(once, batch, ["k"], ["t"])
    assert [tuple(r) for r in twice.collect()] == [("a", 1, 1)]
    assert insert_if_absent(once, batch, ["k"], ["t"]).count() == 0


def _reply(resp_id, body, fetched, key=("00000001", 2024, "11011", "CFS"), http=200, error=None):
    return (resp_id, *key[:1], key[1], key[2], key[3], 1, http, body, error, fetched)


def test_replies_to_ledger_rows_jobs_and_rejects(spark):
    # Replies made up for the test.
    ok = json.dumps({"status": "000", "message": "ok", "list": [
        {"sj_div": "IS", "account_nm": "매출액", "thstrm_amount": "1,000"},
        {"sj_div": "IS", "account_nm": "매출액", "thstrm_amount": "999"},
        {"sj_div": "IS", "account_nm": "매출액 ", "thstrm_amount": "N/A"}]})
    replies = spark.createDataFrame([
        _reply(1, json.dumps({"status": "020", "message": "limit"}), T0),
        _reply(2, "<html>503</html>", T0 + dt.timedelta(hours=1), http=503),
        _reply(3, None, T0 + dt.timedelta(hours=2), http=None, error="timeout"),
        _reply(4, ok, T0 + dt.timedelta(hours=3)),
        _reply(5, json.dumps({"status": "013", "message": "none"}), T0, key=("00000002", 2024, "11011", "CFS")),
    ], SCHEMAS["stmt_responses"])
    rows = {(r["account_nm"], r["amount"]) for r in statements.ledger_rows(replies).collect()}
    assert rows == {("매출액", 1000.0), ("매출액 ", None)}
    rejects = {r["resp_id"]: r["reason"] for r in statements.statement_rejects(replies).collect()}
    assert rejects == {1: "status:020", 2: "non_json", 3: "transport", 5: "status:013"}
    assert [r["amount_text"] for r in statements.unparsable_amounts(replies).collect()] == ["N/A"]
    assert statements.repeated_statement_names(replies).first()["copies"] == 2
    jobs = spark.createDataFrame([("00000001", 2024, "11011", "CFS", "PENDING", None, 0, T0),
                                  ("00000003", 2024, "11011", "CFS", "PENDING", None, 0, T0)], SCHEMAS["collect_jobs"])
    out = {r["corp_code"]: r for r in statements.apply_response_status(jobs, replies).collect()}
    assert out["00000001"]["status"] == "DONE" and out["00000001"]["retry_cnt"] == 3
    assert out["00000001"]["last_error"] is None
    assert out["00000003"]["status"] == "PENDING" and "00000002" not in out


def test_merge_into_ledger_is_idempotent(spark):
    body = json.dumps({"status": "000", "list": [{"sj_div": "IS", "account_nm": "매출액", "thstrm_amount": "5"},
                                                 {"sj_div": "IS", "account_nm": "영업이익", "thstrm_amount": "2"}]})
    replies = spark.createDataFrame([_reply(1, body, T0)], SCHEMAS["stmt_responses"])
    stored = spark.createDataFrame([("00000001", 2024, "11011", "CFS", "IS", "매출액", 7.0, None)] * 2, SCHEMAS["fin_lines"])
    once = statements.merge_into_ledger(stored, replies)
    got = {(r["account_nm"], r["amount"]) for r in once.collect()}
    assert got == {("매출액", 7.0), ("영업이익", 2.0)} and once.count() == 2
    assert statements.merge_into_ledger(once, replies).count() == 2
    assert statements.merge_into_ledger(stored, replies, broadcast_limit=0).count() == 2


def test_universe_progress_and_grid(spark):
    companies = spark.createDataFrame([
        ("00000001", "Aerospace", "000001", "20240101", "C1"), ("00000002", "좋은회사", "000002", "20240101", "C1"),
        ("00000003", "비상장", " ", "20240101", None), ("00000004", "한국리츠", "000004", "20240101", "C2"),
    ], SCHEMAS["corp_master"])
    assert [r["corp_code"] for r in coverage.listed_universe(companies).collect()] == ["00000002"]
    jobs = spark.createDataFrame([("00000002", 2015, "11011", "CFS", s, None, 0, T0) for s in
                                  ["DONE"]] + [("00000002", 2016, "11011", "CFS", "NO_DATA", None, 0, T0),
                                               ("00000002", 2017, "11011", "CFS", "FAILED", "x", 1, T0),
                                               ("00000002", 2018, "11011", "CFS", "PENDING", None, 0, T0)],
                                 SCHEMAS["collect_jobs"])
    assert {r["done_pct"] for r in coverage.collection_progress(jobs).collect()} == {25.0}
    grid = coverage.collection_grid(coverage.listed_universe(companies), jobs)
    assert grid.count() == 12 * 4 * 2
    kept = grid.filter("bsns_year = 2017 AND reprt_code = '11011' AND fs_div = 'CFS'").first()
    assert kept["status"] == "FAILED" and kept["retry_cnt"] == 1


def _pages(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["filing_pages"])


def _page(fetch_id, fetched, items, status="000"):
    body = json.dumps({"status": status, "message": "m", "list": [
        {"rcept_no": r, "corp_code": "00000001", "report_nm": nm, "rcept_dt": r[:8]} for r, nm in items]})
    return (fetch_id, "20260101", "20260107", 1, fetched, body)


def test_filing_stream_equals_batch_and_replays_add_nothing(spark, tmp_path):
    rows = [_page(1, T0, [("20260102000001", "사업보고서 (2025.12)"), ("20260102000002", "기타")]),
            _page(2, T0 + dt.timedelta(days=1), [("20260102000001", "사업보고서 (2025.12) 재수신")]),
            _page(3, T0, [], status="020")]
    landing = str(tmp_path / "landing")
    _pages(spark, rows[:2]).coalesce(1).write.parquet(landing)
    out = str(tmp_path / "out")
    filing_stream.ingest_filing_stream(spark, landing, out)
    _pages(spark, rows[2:]).coalesce(1).write.mode("append").parquet(landing)
    filing_stream.ingest_filing_stream(spark, landing, out)
    filing_stream.ingest_filing_stream(spark, landing, out)
    streamed = filing_stream.read_filing_table(spark, out)
    batch = filings.load_filings(_pages(spark, rows))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    assert {r["report_nm"] for r in streamed.collect()} == {"사업보고서 (2025.12)", "기타"}
    assert filing_stream.read_rejected_pages(spark, out).count() == 1
    assert os.path.isdir(os.path.join(out, "_checkpoint"))


def test_upsert_latest_replaces_by_key(spark):
    from ledgerscope.operators.keyed import upsert_latest

    stored = spark.createDataFrame([("a", "old", 1), ("b", "keep", 1)], "k string, v string, t int")
    batch = spark.createDataFrame([("a", "new", 2), ("a", "older", 0), ("c", "add", 1)], "k string, v string, t int")
    got = sorted(map(tuple, upsert_latest(stored, batch, ["k"], ["t"]).collect()))
    assert got == [("a", "new", 2), ("b", "keep", 1), ("c", "add", 1)]
