"""Report rows: narrative bands, histories, prompts, pending documents and HTML factsheets."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerscope.operators import reports


def test_narrative_bands_and_null_sentence(spark):
    power = spark.createDataFrame([
        ("A", "CFS", 2016, 2025, 1234.5, 99.5, 0.666, 0.1234, 0.079, 0.049),
        ("B", "CFS", 2016, 2025, -1.5, 0.0, 0.2, 0.1, 0.15, 0.10),
        ("C", "OFS", 2018, 2025, 1.0, 1.0, 1.0, None, 0.10, 0.07),
    ], "corp_code string, fs_div string, start_year int, end_year int, avg_owner_earnings double, avg_fcf double, "
       "positive_owner_ratio double, avg_fcf_margin double, avg_capex_intensity double, std_roe double")
    out = {r["corp_code"]: r for r in reports.earning_power_narrative(power).collect()}
    a, b, c = out["A"], out["B"], out["C"]
    assert (a["capex_band"], a["roe_band"], a["fcf_band"]) == ("low", "very stable", "strong")
    assert (b["capex_band"], b["roe_band"], b["fcf_band"]) == ("high", "volatile", "limited")
    assert (c["capex_band"], c["roe_band"], c["fcf_band"]) == ("moderate", "stable", None)
    assert a["period"] == "2016~2025" and a["avg_owner_earnings"] == 1235.0 and b["avg_owner_earnings"] == -2.0
    assert a["positive_owner_ratio"] == 0.67 and a["avg_fcf_margin"] == 0.123
    assert a["sentence"] and "2016~2025" in a["sentence"] and c["sentence"] is None


def test_history_keeps_latest_ten_and_drops_short_entities(spark):
    rows = [(c, "CFS", 2010 + y, 10, 10, 0.8) for c, n in (("A", 12), ("B", 4)) for y in range(n)]
    yearly = spark.createDataFrame(rows, "corp_code string, fs_div string, bsns_year int, total_score int, "
                                         "buffett_total_score int, combined_score double")
    marts = yearly.select("corp_code", "fs_div", "bsns_year", F.lit(0.1).alias("roe"), F.lit(0.2).alias("opm"))
    cash = yearly.select("corp_code", "fs_div", "bsns_year", F.lit(5.0).alias("owner_earnings"),
                         F.lit(0.3).alias("fcf_margin"))
    out = reports.company_history(yearly, marts, cash).collect()
    assert {r["corp_code"] for r in out} == {"A"}
    assert sorted(r["bsns_year"] for r in out) == list(range(2012, 2022))


def test_prompt_holds_name_fields_and_first_4000_characters(spark):
    text = "가" * 3990 + "나" * 100
    cands = spark.createDataFrame([("r1", "00000001", "한빛", 0.9)],
                                  "rcept_no string, corp_code string, corp_name string, combined_score double")
    sections = spark.createDataFrame([("r1", text)], "rcept_no string, business_content_txt string")
    prompt = reports.summary_prompts(cands, sections).first()["prompt"]
    for word in ("한빛", "business_summary", "product_mix", "product", "ratio", "investment_point", "risk_factor"):
        assert word in prompt
    assert text[:4000] in prompt and text[:4001] not in prompt


def test_pending_documents_skip_done_and_keep_failed(spark):
    latest = spark.createDataFrame([("A", "CFS", 2025, 0.9), ("A", "OFS", 2025, 0.95), ("B", "CFS", 2025, 0.1)],
                                   "corp_code string, fs_div string, year int, combined_score double")
    filings = spark.createDataFrame([
        ("r1", "A", "20250301", "사업보고서 (2024.12)"), ("r2", "A", "20240301", "사업보고서 (2023.12)"),
        ("r3", "A", "20250501", "분기보고서"), ("r4", "B", "20250301", "사업보고서 (2024.12)"),
    ], "rcept_no string, corp_code string, rcept_dt string, report_nm string")
    status = spark.createDataFrame([("r1", "DONE"), ("r2", "FAILED")], "rcept_no string, status string")
    got = [r["rcept_no"] for r in reports.pending_documents(latest, filings, status, top=1).collect()]
    assert got == ["r2"]


def test_factsheet_file_names_and_escaping(spark):
    top = spark.createDataFrame(
        [(1, "00000001", "CFS", 2025, 0.9, "A&B <Co> 주식회사", "r1", None, None, 2.5e9)],
        "rank int, corp_code string, fs_div string, year int, combined_score double, corp_name string, "
        "rcept_no string, summary_json string, correction_factor double, backlog_amt double")
    series = spark.createDataFrame([("00000001", "CFS", 2025, 20, 15, 0.9, 0.1, 0.2, 5e8, 0.3, 1.0, 10.0, 5.0, 4.0)],
                                   "corp_code string, fs_div string, bsns_year int, total_score int, "
                                   "buffett_total_score int, combined_score double, roe double, opm double, "
                                   "owner_earnings double, fcf_margin double, capex_total double, revenue double, "
                                   "net_income double, adj_net_income double")
    narr = spark.createDataFrame([], "corp_code string, fs_div string, sentence string")
    mix = spark.createDataFrame([], "rcept_no string, pos int, product string, ratio double, share double")
    doc = reports.report_documents(series, top, narr, mix).first()
    assert doc["file_name"] == "rank01_00000001_AB_Co_주식회사.html"
    assert "A&amp;B &lt;Co&gt;" in doc["html"] and "<Co>" not in doc["html"]
    assert "Order backlog" in doc["html"] and "corrected" not in doc["html"]


def test_largest_capex_for_one_entity(spark):
    from ledgerscope.operators import quality

    cash = spark.createDataFrame([("A", "CFS", 2024, 5.0, 1.0, 2.0), ("A", "CFS", 2023, None, 1.0, 2.0),
                                  ("A", "OFS", 2024, 9.0, 1.0, 2.0), ("B", "CFS", 2024, -50.0, 1.0, 2.0)],
                                 "corp_code string, fs_div string, bsns_year int, capex_total double, "
                                 "owner_earnings double, free_cash_flow double")
    top = [(r["rank"], r["corp_code"]) for r in quality.largest_capex(cash, k=2).collect()]
    assert top == [(1, "B"), (2, "A")]
    years = [r["bsns_year"] for r in quality.largest_capex(cash, entity=("A", "CFS")).collect()]
    assert years == [2023, 2024]


def test_history_filters(spark):
    rows = [(c, f, 2010 + y, 10, 10, 0.8) for c in ("A", "B") for f in ("CFS", "OFS") for y in range(6)]
    yearly = spark.createDataFrame(rows, "corp_code string, fs_div string, bsns_year int, total_score int, "
                                         "buffett_total_score int, combined_score double")
    marts = yearly.select("corp_code", "fs_div", "bsns_year", F.lit(0.1).alias("roe"), F.lit(0.2).alias("opm"))
    cash = yearly.select("corp_code", "fs_div", "bsns_year", F.lit(5.0).alias("owner_earnings"),
                         F.lit(0.3).alias("fcf_margin"))
    names = spark.createDataFrame([("A", "가나", "000001", "20240101", None), ("B", "다라", "000002", "20240101", None)],
                                  "corp_code string, corp_name string, stock_code string, modify_date string, "
                                  "induty_code string")
    by_code = reports.company_history(yearly, marts, cash, corp_code="A", fs_div="OFS").collect()
    assert {(r["corp_code"], r["fs_div"]) for r in by_code} == {("A", "OFS")}
    by_name = reports.company_history(yearly, marts, cash, corp_name="다라", companies=names).collect()
    assert {r["corp_code"] for r in by_name} == {"B"} and len(by_name) == 12
