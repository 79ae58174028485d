"""Archives, section extraction, keyword windows, outside results and report rows."""

from __future__ import annotations

import datetime as dt
import io
import json
import zipfile

from pyspark.sql import functions as F

from ledgerscope.operators import documents, reports
from ledgerscope.operators.documents import business_section
from ledgerscope.sources import archives
from ledgerscope.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1)


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text.encode("utf-8"))
    return buf.getvalue()


# Markup made up for the tests: a bare '&', an unclosed tag, and an end title under another parent.
DOC = (
    "<DOCUMENT><BODY><SECTION-1><TITLE>I. 회사의 개요</TITLE><P>개요</P></SECTION-1>"
    "<SECTION-1><TITLE>II. 사업의 내용</TITLE><P> 반도체 & 디스플레이 </P><P>수주잔고 <B>증가</P>"
    "<SECTION-2><TITLE>1. 사업</TITLE><P>세부</P></SECTION-2></SECTION-1>"
    "<SECTION-1><TITLE>III. 재무에 관한 사항</TITLE><P>재무</P></SECTION-1></BODY></DOCUMENT>"
)


def test_business_section_stops_at_parent_end():
    text = business_section(DOC)
    assert text.startswith("반도체 & 디스플레이")
    assert "수주잔고" in text and "세부" in text and "재무" not in text and "개요" not in text


def test_business_section_roman_numerals_and_missing():
    assert business_section("<TITLE>Ⅱ. 사업의 내용</TITLE><P>a</P><TITLE>Ⅲ. 재무에 관한 사항</TITLE>") == "a"
    assert business_section("<TITLE>III. 재무에 관한 사항</TITLE><P>a</P>") is None


def test_unpack_and_extract(spark):
    rows = [
        ("20260101000001", 200, "application/zip", _zip({"20260101000001.xml": DOC, "audit.xml": "<A/>"}), T0),
        ("20260101000002", 200, "application/json", b'{"status":"014"}', T0),
        ("20260101000003", 200, "application/zip", _zip({"x.xml": DOC})[:30], T0),
    ]
    arch = spark.createDataFrame(rows, SCHEMAS["doc_archives"])
    unpacked = archives.unpack_archives(arch)
    status = {(r["rcept_no"], r["member"]): r["status"] for r in unpacked.collect()}
    assert status == {("20260101000001", "20260101000001.xml"): "DONE", ("20260101000001", "audit.xml"): "DONE",
                      ("20260101000002", None): "FAILED", ("20260101000003", None): "FAILED"}
    assert all(r["last_error"] for r in unpacked.filter("status = 'FAILED'").collect())
    latest = {r["rcept_no"]: r["status"] for r in archives.latest_download_status(arch).collect()}
    assert latest == {"20260101000001": "DONE", "20260101000002": "FAILED", "20260101000003": "FAILED"}
    sections = documents.extract_sections(arch)
    assert [r["rcept_no"] for r in sections.collect()] == ["20260101000001"]
    again = documents.extract_sections(arch, sections)
    assert again.count() == 0


def test_keyword_windows(spark):
    text = "가" * 6000
    rows = [("a", text[:700] + "수주현황" + text[704:]), ("b", text[:100] + "수주상황" + text[104:]), ("c", text)]
    df = spark.createDataFrame(rows, "rcept_no string, business_content_txt string")
    got = {r["rcept_no"]: (r["start"], len(r["context"])) for r in documents.keyword_context(df).collect()}
    assert got == {"a": (200, 4000), "b": (0, 4000), "c": (0, 3000)}


def test_product_mix_shares_and_summaries(spark):
    # Summaries made up for the test.
    good = json.dumps({"business_summary": "s", "product_mix": [{"product": "A", "ratio": "60%"},
                      {"product": "B", "ratio": "20"}, {"product": "C", "ratio": "n/a"}],
                       "investment_point": "p", "risk_factor": "r"})
    rows = [("r1", "```json\n{}\n```", T0), ("r1", good, T0 + dt.timedelta(days=1)), ("r2", "not json", T0)]
    res = spark.createDataFrame(rows, SCHEMAS["summary_results"])
    mix = {r["product"]: r["share"] for r in documents.product_mix(res).collect()}
    assert mix == {"A": 0.75, "B": 0.25}
    parsed = {r["rcept_no"]: r["parsed"] for r in documents.load_summaries(res).collect()}
    assert parsed == {"r1": True, "r2": False}


def test_backlog_amounts(spark):
    rows = [("00000001", 2024, "r1", json.dumps({"total": "1,000", "completed": None, "backlog": 400}), T0),
            ("00000001", 2024, "r0", json.dumps({"total": 1}), T0 - dt.timedelta(days=1))]
    out = documents.load_backlog(spark.createDataFrame(rows, SCHEMAS["backlog_results"])).first()
    assert (out["rcept_no"], out["total_order_amt"], out["completed_amt"], out["backlog_amt"]) == ("r1", 1000.0, None, 400.0)


def test_top_companies_prefers_consolidated(spark):
    latest = spark.createDataFrame([("00000001", "CFS", 2025, 0.6), ("00000001", "OFS", 2025, 0.9),
                                    ("00000002", "OFS", 2025, 0.7)],
                                   "corp_code string, fs_div string, year int, combined_score double")
    def empty(schema):
        return spark.createDataFrame([], schema)

    filings = spark.createDataFrame([("00000001", "20250301000001", "20250301", "사업보고서 (2024.12)")],
                                    "corp_code string, rcept_no string, rcept_dt string, report_nm string")
    factors = empty("corp_code string, bsns_year int, correction_factor double")
    backlog = empty("corp_code string, bsns_year int, backlog_amt double")
    top = reports.top_companies(latest, empty(SCHEMAS["corp_master"]), filings, empty(SCHEMAS["summary_results"]),
                                factors, backlog)
    got = [(r["rank"], r["corp_code"], r["fs_div"], r["combined_score"], r["rcept_no"]) for r in top.orderBy("rank").collect()]
    assert got == [(1, "00000002", "OFS", 0.7, None), (2, "00000001", "CFS", 0.6, "20250301000001")]


def test_html_escapes_text(spark):
    df = spark.createDataFrame([("<b>&'\"",)], "t string")
    assert df.select(reports.html_escape(F.col("t"))).first()[0] == "&lt;b&gt;&amp;&#39;&quot;"


def test_empty_sibling_leaves_an_empty_line():
    doc = "<TITLE>II. 사업의 내용</TITLE><P>a</P><P> </P><P>b<B>c</B></P><TITLE>III. 재무에 관한 사항</TITLE>"
    assert business_section(doc) == "a\n\nb\nc"
