"""Configuration vocabularies: the account names, labels and keywords that get matched.

The Korean strings are the values found in filings. Each list keeps its natural
order because order carries meaning (rule priority, bucket precedence).
"""

from __future__ import annotations

# Standard seed mapping rules as (label, LIKE pattern), in priority order.
# The first seven labels are operating CAPEX components, the next seven
# expansion investment; then cash-flow, depreciation, net income and sales.
SEED_RULES: list[tuple[str, str]] = [
    ("INV_PPE_ACQ", "%유형자산%취득%"),
    ("INV_INTANG_ACQ", "%무형자산%취득%"),
    ("INV_CIP", "%건설중%자산%"),
    ("INV_CIP", "%건설 중%자산%"),
    ("INV_FACILITY", "%설비%투자%"),
    ("INV_FACILITY", "%시설%투자%"),
    ("INV_EQUIPMENT", "%기계%취득%"),
    ("INV_EQUIPMENT", "%장비%취득%"),
    ("INV_SOFTWARE", "%소프트웨어%취득%"),
    ("INV_DEV_COST", "%개발비%"),
    ("INV_SUBSIDIARY_ACQ", "%종속기업%취득%"),
    ("INV_BUSINESS_ACQ", "%사업%취득%"),
    ("INV_ASSOCIATE", "%관계기업%취득%"),
    ("INV_EQUITY_INVEST", "%지분%취득%"),
    ("INV_SECURITIES", "%유가증권%취득%"),
    ("INV_FIN_ASSET", "%금융자산%취득%"),
    ("INV_LOANS", "%대여금%지급%"),
    ("CFO", "%영업활동%현금%"),
    ("DEPRECIATION", "%감가상각%"),
    ("NET_INCOME", "%순이익%"),
    ("REVENUE", "%매출%"),
]

# Investment component labels: seven operating CAPEX candidates, then seven expansion ones.
OPERATING_COMPONENTS = [
    "INV_PPE_ACQ", "INV_INTANG_ACQ", "INV_CIP", "INV_FACILITY",
    "INV_EQUIPMENT", "INV_SOFTWARE", "INV_DEV_COST",
]
EXPANSION_COMPONENTS = [
    "INV_SUBSIDIARY_ACQ", "INV_BUSINESS_ACQ", "INV_ASSOCIATE", "INV_EQUITY_INVEST",
    "INV_SECURITIES", "INV_FIN_ASSET", "INV_LOANS",
]
INVESTMENT_COMPONENTS = OPERATING_COMPONENTS + EXPANSION_COMPONENTS

# Label synonyms (English seed label and Korean label) summed into each cash component.
CASH_SYNONYMS: dict[str, list[str]] = {
    "cfo": ["CFO", "영업활동현금흐름"],
    "net_income": ["NET_INCOME", "당기순이익"],
    "depreciation": ["DEPRECIATION", "감가상각비", "감가상각비및무형자산상각비"],
    "revenue": ["REVENUE", "매출액"],
}

# Account-name keywords of the yearly metrics (substring, case ignored); MAX over matches.
METRIC_NAME_KEYWORDS: dict[str, list[str]] = {
    "revenue": ["매출", "수익"],
    "op_income": ["영업이익"],
    "net_income": ["순이익"],
    "assets": ["자산총계", "총자산"],
    "liabilities": ["부채총계", "총부채"],
    "equity": ["자본총계", "자기자본"],
}

# Label keywords per metric used to discover which standard labels stand for it.
METRIC_LABEL_KEYWORDS: dict[str, list[str]] = {
    "revenue": ["매출", "수익", "Revenue", "Sales"],
    "op_income": ["영업이익", "Operating", "op income", "OP_INCOME"],
    "equity": ["자본총계", "총자본", "Equity"],
    "assets": ["자산총계", "총자산", "Assets"],
    "liabilities": ["부채총계", "총부채", "Liabilities"],
    "net_income": ["순이익", "Net Income", "NET_INCOME"],
}
CORE_METRICS = ["revenue", "op_income", "net_income", "equity"]

# Rule mining specs: (metric, label to assign, statements searched, name keywords), in mining order.
MINING_SPECS: list[tuple[str, str, list[str], list[str]]] = [
    ("revenue", "매출액", ["IS"], ["매출", "수익", "Revenue", "Sales"]),
    ("op_income", "영업이익", ["IS"], ["영업이익", "Operating", "OPERATION"]),
    ("equity", "자본총계", ["BS"], ["자본총계", "총자본", "자기자본", "Equity"]),
    ("assets", "자산총계", ["BS"], ["자산총계", "총자산", "Assets"]),
    ("liabilities", "부채총계", ["BS"], ["부채총계", "총부채", "Liabilities"]),
    ("net_income", "당기순이익", ["IS"], ["순이익", "Net Income"]),
    ("cfo", "영업활동현금흐름", ["CF"], ["영업활동", "현금흐름", "Operating Cash Flow"]),
    ("depreciation", "감가상각비", ["CF", "IS"], ["상각", "Depreciation", "Amortization"]),
]

# Rule list of the strict and broad cash marts as (LIKE pattern, label), first match wins.
CASH_MART_RULES: list[tuple[str, str]] = [
    ("%유형자산%취득%", "CAPEX_유형자산"),
    ("%무형자산%취득%", "CAPEX_무형자산"),
    ("%건설중%", "유형자산_건설중"),
    ("%설비%투자%", "설비투자"),
    ("%기계%취득%", "기계장치취득"),
    ("%영업활동%현금%", "영업활동현금흐름"),
    ("%감가상각%", "감가상각비"),
    ("%순이익%", "당기순이익"),
    ("%매출액%", "매출액"),
]
STRICT_CAPEX_LABELS = ["CAPEX_유형자산", "CAPEX_무형자산"]
BROAD_CAPEX_LABELS = STRICT_CAPEX_LABELS + ["유형자산_건설중", "설비투자", "기계장치취득"]

# Fund and shell-company keywords excluded from the listed universe (ASCII case ignored).
EXCLUDED_NAME_KEYWORDS = ["스팩", "SPAC", "펀드", "FUND", "투자신탁", "투자회사", "리츠", "REIT", "특수목적", "유동화"]

# Cash-flow name buckets for candidate accounts, first hit wins: (bucket, keywords).
CANDIDATE_BUCKETS: list[tuple[str, list[str]]] = [
    ("CFO", ["영업활동"]),
    ("CAPEX", ["유형자산", "무형자산", "투자활동"]),
    ("DEPRECIATION", ["감가상각", "상각"]),
]

# One-off item keywords in income-statement names: gains (disposal, reversal, valuation,
# sundry) and losses (disposal, impairment, valuation, sundry, casualty).
NON_RECURRING_GAIN_KEYWORDS = ["처분이익", "환입", "평가이익", "잡이익"]
NON_RECURRING_LOSS_KEYWORDS = ["처분손실", "손상차손", "평가손실", "잡손실", "재해손실"]
NON_RECURRING_TAX_RATE = 0.22

# Document section titles: business description start and financial-matters end, both numeral styles.
SECTION_START_TITLES = ["II. 사업의 내용", "Ⅱ. 사업의 내용"]
SECTION_END_TITLES = ["III. 재무에 관한 사항", "Ⅲ. 재무에 관한 사항"]

# Order backlog keywords searched in business text.
BACKLOG_KEYWORDS = ["수주현황", "수주잔고", "수주상황"]

# Title words: annual business report, and the generic word for report.
ANNUAL_REPORT_TITLE = "사업보고서"
REPORT_WORD = "보고서"

ANNUAL = "11011"
#: First quarter, half-year, third quarter, full year.
REPORTS_BY_PERIOD = ["11013", "11012", "11014", "11011"]
REPORT_CODES = ["11011", "11012", "11013", "11014"]
BASES = ["CFS", "OFS"]
FIRST_FISCAL_YEAR = 2015
