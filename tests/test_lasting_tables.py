"""Damaged input, lasting tables and exports. All payloads and texts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

from ledgerscope.functions.columns import round_half_away
from ledgerscope.operators import accounts, documents
from ledgerscope.plans import documents as document_jobs
from ledgerscope.plans import marts, scores
from ledgerscope.plans.run import Run
from ledgerscope.sources import archives, statements

NOW = dt.datetime(2026, 1, 1)


def _zip(text: bytes) -> bytearray:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("a.xml", text)
    return bytearray(out.getvalue())


def test_damaged_and_encrypted_archives_fail_alone(spark):
    good, broken, locked = _zip(b"fine" * 50), _zip(b"fine" * 50), _zip(b"fine")
    broken[35:45] = b"\xff" * 10  # inside the compressed stream
    locked[6] |= 1  # the flags say that the member is encrypted
    locked[locked.index(b"PK\x01\x02") + 8] |= 1
    rows = [(n, 200, "application/zip", p, NOW) for n, p in (("1", good), ("2", broken), ("3", locked), ("4", bytearray()))]
    df = spark.createDataFrame(rows, "rcept_no string, http_status int, content_type string, payload binary, fetched_at timestamp")
    want = {"1": "DONE", "2": "FAILED", "3": "FAILED", "4": "FAILED"}
    assert {r.rcept_no: r.status for r in archives.unpack_archives(df).collect()} == want
    status = archives.latest_download_status(df)
    assert {r.rcept_no: r.status for r in status.collect()} == want
    plan = status._jdf.queryExecution().executedPlan().toString()
    assert not any("payload" in line for line in plan.splitlines() if "Exchange" in line)


def test_rules_in_blocks_label_like_one_pass(spark):
    names = spark.createDataFrame([(f"name {i}",) for i in range(40)] + [("other",)], "account_nm string")
    rules = spark.createDataFrame(
        [(f"L{i}", "LIKE", f"name {i % 30}%", i) for i in range(50)], "account_std string, match_type string, pattern string, rule_order int"
    )
    pairs = lambda df: sorted((r.account_nm, r.rule_label or "") for r in df.collect())
    assert pairs(accounts.label_names(names, rules, block=7)) == pairs(accounts.label_names(names, rules))


def test_replies_with_trailing_text_or_unnamed_items(spark):
    item = '{"sj_div": "IS", "account_nm": "sales", "thstrm_amount": "5"}'
    bodies = [
        '{"status": "000", "list": [%s]}' % item, '{"status": "000", "list": [%s]} and more' % item,
        '{"status": "000", "list": [null, 7, {"sj_div": "IS"}]}', "", None,
    ]
    rows = [(i, "c", 2020 + i, "11011", "CFS", 1, 200, b, None, NOW) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "resp_id long, corp_code string, bsns_year int, reprt_code string, fs_div string, "
                                     "seq int, http_status int, body string, error string, fetched_at timestamp")
    assert [(r.bsns_year, r.amount) for r in statements.ledger_rows(df).collect()] == [(2020, 5.0)]


def test_ratio_with_comma_is_no_number(spark):
    text = '{"product_mix": [{"product": "a", "ratio": "1,5"}, {"product": "b", "ratio": "40%"}]}'
    df = spark.createDataFrame([("1", text, NOW)], "rcept_no string, summary_json string, produced_at timestamp")
    assert [(r["product"], r.ratio) for r in documents.product_mix(df).collect()] == [("b", 40.0)]


def test_rounding_keeps_very_large_values(spark):
    df = spark.createDataFrame([(1e15,), (-2.5e18,), (0.12345,), (None,)], "x double")
    assert [r[0] for r in df.select(round_half_away(df.x, 4)).collect()] == [1e15, -2.5e18, 0.1235, None]


def test_summaries_stay_when_their_landing_rows_are_gone(spark, tmp_path):
    kind = "rcept_no string, summary_json string, produced_at timestamp"
    for day, rows in ((1, [("1", "old"), ("2", "old")]), (2, [("2", "new")])):
        landed = str(tmp_path / f"day{day}")
        spark.createDataFrame([(n, t, dt.datetime(2026, 1, day)) for n, t in rows], kind).write.parquet(f"{landed}/summary_results.parquet")
        run = Run(spark, landed, table_dir=str(tmp_path / "tables"))
        table = document_jobs.load_summaries(spark, landed, run)
    assert sorted((r.rcept_no, r.summary_json) for r in table.collect()) == [("1", "old"), ("2", "new")]


def test_exports_read_back_as_returned(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    run = Run(spark, folder, out_dir=str(tmp_path / "run"))
    for job, name in ((scores.blended_export, "blended_csv"), (scores.earning_power_export, "earning_power_csv")):
        table = job(spark, folder, run)
        back = spark.read.schema(table.schema).option("header", True).option("escape", '"').csv(str(tmp_path / "run" / name))
        assert back.collect() == table.collect() and back.count() > 0


def test_recorded_corrections_are_kept(spark, data_root):
    folder = os.path.join(data_root, "odd")
    log = {tuple(r) for r in Run(spark, folder).t.correction_log.collect()}
    rows = [tuple(r) for r in marts.correction_history(spark, folder).collect()]
    assert log <= set(rows) and len({r[:2] for r in rows}) == len(rows)
    assert {r[4] for r in set(rows) - log} <= {marts.DEFAULT_RUN_TS}


def test_health_counts_never_exceed_rows(spark, data_root):
    for r in marts.mart_health(spark, os.path.join(data_root, "odd")).collect():
        assert max(r[2:]) <= r.rows and r.scored <= min(r.with_roe, r.with_opm, r.with_owner_earnings)
