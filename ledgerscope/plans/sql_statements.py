"""Independent DuckDB statements of what the jobs return, used to test them.

Each constant is a complete query over the landed tables registered as views
under their own names (``fin_lines``, ``account_rules``, ``corp_master``, ...).
They restate the documented semantics in plain SQL, without sharing code
with the Spark jobs: NULLs sort last explicitly, division by zero gives NULL,
rounding is half away from zero, and every ranking ends with the entity key.
Shared common table expressions are kept as fragments and joined into the
full statements below.
"""

from __future__ import annotations

# Annual rows with an amount, exact copies collapsed, and the yearly metric mart with growth.
_MARTS = """
annual AS (
  SELECT DISTINCT corp_code, bsns_year, reprt_code, fs_div, sj_div, account_nm, amount
  FROM fin_lines WHERE reprt_code = '11011' AND amount IS NOT NULL
),
metrics AS (
  SELECT corp_code, fs_div, bsns_year,
    max(CASE WHEN contains(account_nm, '매출') OR contains(account_nm, '수익') THEN amount END) AS revenue,
    max(CASE WHEN contains(account_nm, '영업이익') THEN amount END) AS op_income,
    max(CASE WHEN contains(account_nm, '순이익') THEN amount END) AS net_income,
    max(CASE WHEN contains(account_nm, '자산총계') OR contains(account_nm, '총자산') THEN amount END) AS assets,
    max(CASE WHEN contains(account_nm, '부채총계') OR contains(account_nm, '총부채') THEN amount END) AS liabilities,
    max(CASE WHEN contains(account_nm, '자본총계') OR contains(account_nm, '자기자본') THEN amount END) AS equity
  FROM annual GROUP BY corp_code, fs_div, bsns_year
),
ratios AS (
  SELECT *,
    CASE WHEN equity IS NULL OR equity = 0 THEN NULL ELSE net_income / equity END AS roe,
    CASE WHEN revenue IS NULL OR revenue = 0 THEN NULL ELSE op_income / revenue END AS opm,
    CASE WHEN assets IS NULL OR assets = 0 THEN NULL ELSE liabilities / assets END AS debt_ratio,
    lag(revenue) OVER w AS p_rev, lag(op_income) OVER w AS p_op, lag(net_income) OVER w AS p_ni
  FROM metrics WINDOW w AS (PARTITION BY corp_code, fs_div ORDER BY bsns_year)
),
marts AS (
  SELECT corp_code, fs_div, bsns_year, revenue, op_income, net_income, assets, liabilities, equity,
    roe, opm, debt_ratio,
    CASE WHEN p_rev IS NULL OR p_rev = 0 THEN NULL ELSE (revenue - p_rev) / p_rev END AS yoy_revenue,
    CASE WHEN p_op IS NULL OR p_op = 0 THEN NULL ELSE (op_income - p_op) / p_op END AS yoy_op_income,
    CASE WHEN p_ni IS NULL OR p_ni = 0 THEN NULL ELSE (net_income - p_ni) / p_ni END AS yoy_net_income
  FROM ratios
)
"""

# Unlabelled names get the label of the first LIKE rule (rule_order, then label, then pattern) matching them.
_LABELLED = """
like_rules AS (
  SELECT account_std, pattern, rule_order FROM account_rules WHERE match_type = 'LIKE'
),
name_hits AS (
  SELECT n.account_nm, r.account_std,
    row_number() OVER (PARTITION BY n.account_nm ORDER BY r.rule_order, r.account_std, r.pattern) AS rn
  FROM (SELECT DISTINCT account_nm FROM fin_lines WHERE account_std IS NULL) n
  JOIN like_rules r ON n.account_nm ILIKE r.pattern
),
labelled AS (
  SELECT l.corp_code, l.bsns_year, l.reprt_code, l.fs_div, l.sj_div, l.account_nm, l.amount,
    coalesce(l.account_std, h.account_std) AS account_std
  FROM fin_lines l LEFT JOIN (SELECT * FROM name_hits WHERE rn = 1) h ON l.account_nm = h.account_nm
)
"""

# Cash components per annual EY, the learned industry policy and the default cash mart.
_CASH = """
lab_annual AS (
  SELECT DISTINCT * FROM labelled WHERE reprt_code = '11011' AND amount IS NOT NULL
),
comp AS (
  SELECT corp_code, fs_div, bsns_year,
    sum(CASE WHEN account_std IN ('CFO', '영업활동현금흐름') THEN amount END) AS cfo,
    sum(CASE WHEN account_std IN ('NET_INCOME', '당기순이익') THEN amount END) AS net_income,
    sum(CASE WHEN account_std IN ('DEPRECIATION', '감가상각비', '감가상각비및무형자산상각비') THEN amount END) AS depreciation,
    sum(CASE WHEN account_std IN ('REVENUE', '매출액') THEN amount END) AS revenue,
    sum(CASE WHEN account_std = 'INV_PPE_ACQ' THEN amount END) AS inv_ppe_acq,
    sum(CASE WHEN account_std = 'INV_INTANG_ACQ' THEN amount END) AS inv_intang_acq,
    sum(CASE WHEN account_std = 'INV_CIP' THEN amount END) AS inv_cip,
    sum(CASE WHEN account_std = 'INV_FACILITY' THEN amount END) AS inv_facility,
    sum(CASE WHEN account_std = 'INV_EQUIPMENT' THEN amount END) AS inv_equipment,
    sum(CASE WHEN account_std = 'INV_SOFTWARE' THEN amount END) AS inv_software,
    sum(CASE WHEN account_std = 'INV_DEV_COST' THEN amount END) AS inv_dev_cost,
    sum(CASE WHEN account_std = 'INV_SUBSIDIARY_ACQ' THEN amount END) AS inv_subsidiary_acq,
    sum(CASE WHEN account_std = 'INV_BUSINESS_ACQ' THEN amount END) AS inv_business_acq,
    sum(CASE WHEN account_std = 'INV_ASSOCIATE' THEN amount END) AS inv_associate,
    sum(CASE WHEN account_std = 'INV_EQUITY_INVEST' THEN amount END) AS inv_equity_invest,
    sum(CASE WHEN account_std = 'INV_SECURITIES' THEN amount END) AS inv_securities,
    sum(CASE WHEN account_std = 'INV_FIN_ASSET' THEN amount END) AS inv_fin_asset,
    sum(CASE WHEN account_std = 'INV_LOANS' THEN amount END) AS inv_loans
  FROM lab_annual GROUP BY corp_code, fs_div, bsns_year
),
components AS (
  SELECT c.corp_code, c.fs_div, c.bsns_year, m.induty_code, c.cfo, c.net_income, c.depreciation, c.revenue,
    c.inv_ppe_acq, c.inv_intang_acq, c.inv_cip, c.inv_facility, c.inv_equipment, c.inv_software, c.inv_dev_cost,
    c.inv_subsidiary_acq, c.inv_business_acq, c.inv_associate, c.inv_equity_invest, c.inv_securities,
    c.inv_fin_asset, c.inv_loans
  FROM comp c LEFT JOIN corp_master m ON c.corp_code = m.corp_code
),
ops AS (
  SELECT induty_code, revenue, 'INV_PPE_ACQ' AS component, inv_ppe_acq AS value FROM components
  UNION ALL SELECT induty_code, revenue, 'INV_INTANG_ACQ', inv_intang_acq FROM components
  UNION ALL SELECT induty_code, revenue, 'INV_CIP', inv_cip FROM components
  UNION ALL SELECT induty_code, revenue, 'INV_FACILITY', inv_facility FROM components
  UNION ALL SELECT induty_code, revenue, 'INV_EQUIPMENT', inv_equipment FROM components
  UNION ALL SELECT induty_code, revenue, 'INV_SOFTWARE', inv_software FROM components
  UNION ALL SELECT induty_code, revenue, 'INV_DEV_COST', inv_dev_cost FROM components
),
policy AS (
  SELECT induty_code, component, coverage, med_intensity,
    CASE WHEN coverage >= 0.20 AND med_intensity >= 0.005 THEN 1 ELSE 0 END AS use_flag
  FROM (
    SELECT induty_code, component,
      avg(CASE WHEN value IS NOT NULL AND value <> 0 THEN 1.0 ELSE 0.0 END) AS coverage,
      median(CASE WHEN revenue IS NULL OR revenue = 0 THEN NULL ELSE abs(value) / revenue END) AS med_intensity
    FROM ops WHERE induty_code IS NOT NULL AND induty_code <> ''
    GROUP BY induty_code, component
  )
),
flags AS (
  SELECT induty_code,
    max(CASE WHEN component = 'INV_PPE_ACQ' THEN use_flag ELSE 0 END) AS f1,
    max(CASE WHEN component = 'INV_INTANG_ACQ' THEN use_flag ELSE 0 END) AS f2,
    max(CASE WHEN component = 'INV_CIP' THEN use_flag ELSE 0 END) AS f3,
    max(CASE WHEN component = 'INV_FACILITY' THEN use_flag ELSE 0 END) AS f4,
    max(CASE WHEN component = 'INV_EQUIPMENT' THEN use_flag ELSE 0 END) AS f5,
    max(CASE WHEN component = 'INV_SOFTWARE' THEN use_flag ELSE 0 END) AS f6,
    max(CASE WHEN component = 'INV_DEV_COST' THEN use_flag ELSE 0 END) AS f7
  FROM policy GROUP BY induty_code
),
capex AS (
  SELECT c.*,
    0.0
    + CASE WHEN f.f1 = 1 THEN coalesce(c.inv_ppe_acq, 0.0) ELSE 0.0 END
    + CASE WHEN f.f2 = 1 THEN coalesce(c.inv_intang_acq, 0.0) ELSE 0.0 END
    + CASE WHEN f.f3 = 1 THEN coalesce(c.inv_cip, 0.0) ELSE 0.0 END
    + CASE WHEN f.f4 = 1 THEN coalesce(c.inv_facility, 0.0) ELSE 0.0 END
    + CASE WHEN f.f5 = 1 THEN coalesce(c.inv_equipment, 0.0) ELSE 0.0 END
    + CASE WHEN f.f6 = 1 THEN coalesce(c.inv_software, 0.0) ELSE 0.0 END
    + CASE WHEN f.f7 = 1 THEN coalesce(c.inv_dev_cost, 0.0) ELSE 0.0 END AS capex_total,
    0.0 + coalesce(c.inv_ppe_acq, 0.0) + coalesce(c.inv_intang_acq, 0.0) + coalesce(c.inv_cip, 0.0)
    + coalesce(c.inv_facility, 0.0) + coalesce(c.inv_equipment, 0.0) + coalesce(c.inv_software, 0.0)
    + coalesce(c.inv_dev_cost, 0.0) + coalesce(c.inv_subsidiary_acq, 0.0) + coalesce(c.inv_business_acq, 0.0)
    + coalesce(c.inv_associate, 0.0) + coalesce(c.inv_equity_invest, 0.0) + coalesce(c.inv_securities, 0.0)
    + coalesce(c.inv_fin_asset, 0.0) + coalesce(c.inv_loans, 0.0) AS invest_total
  FROM components c LEFT JOIN flags f ON c.induty_code = f.induty_code
),
cash_flows AS (
  SELECT *,
    CASE WHEN cfo IS NOT NULL THEN cfo - capex_total END AS free_cash_flow,
    CASE WHEN net_income IS NOT NULL THEN net_income + coalesce(depreciation, 0.0) - capex_total END AS owner_earnings
  FROM capex
),
cash AS (
  SELECT corp_code, fs_div, bsns_year, induty_code, cfo, net_income, depreciation, revenue, capex_total,
    invest_total, free_cash_flow, owner_earnings,
    CASE WHEN revenue IS NULL OR revenue = 0 THEN NULL ELSE free_cash_flow / revenue END AS fcf_margin,
    CASE WHEN revenue IS NULL OR revenue = 0 THEN NULL ELSE capex_total / revenue END AS capex_intensity,
    CASE WHEN net_income IS NULL OR net_income = 0 THEN NULL ELSE cfo / net_income END AS cash_conversion
  FROM cash_flows
)
"""

# Long-run statistics over each entity's latest ten cash rows and their six quintile scores.
_POWER = """
ep_rows AS (
  SELECT c.*, m.roe, m.opm,
    count(*) OVER (PARTITION BY c.corp_code, c.fs_div) AS n_rows,
    row_number() OVER (PARTITION BY c.corp_code, c.fs_div ORDER BY c.bsns_year DESC) AS rn
  FROM cash c LEFT JOIN marts m
    ON c.corp_code = m.corp_code AND c.fs_div = m.fs_div AND c.bsns_year = m.bsns_year
),
stats AS (
  SELECT corp_code, fs_div, min(bsns_year) AS start_year, max(bsns_year) AS end_year,
    CAST(count(*) AS INTEGER) AS years_used,
    avg(owner_earnings) AS avg_owner_earnings, avg(free_cash_flow) AS avg_fcf, avg(fcf_margin) AS avg_fcf_margin,
    avg(capex_intensity) AS avg_capex_intensity, avg(cash_conversion) AS avg_cash_conversion,
    count_if(owner_earnings > 0) / count(*) AS positive_owner_ratio,
    avg(roe) AS avg_roe, stddev_pop(roe) AS std_roe, avg(opm) AS avg_opm, stddev_pop(opm) AS std_opm
  FROM ep_rows WHERE n_rows >= 5 AND rn <= 10 GROUP BY corp_code, fs_div
),
power AS (
  SELECT *,
    score_owner_stability + score_owner_level + score_fcf + score_cash_quality + score_capex_light
      + score_moat_stability AS earning_power_score
  FROM (
    SELECT *,
      6 - ntile(5) OVER (ORDER BY positive_owner_ratio DESC NULLS LAST, corp_code, fs_div) AS score_owner_stability,
      6 - ntile(5) OVER (ORDER BY avg_owner_earnings DESC NULLS LAST, corp_code, fs_div) AS score_owner_level,
      6 - ntile(5) OVER (ORDER BY avg_fcf_margin DESC NULLS LAST, corp_code, fs_div) AS score_fcf,
      6 - ntile(5) OVER (ORDER BY avg_cash_conversion DESC NULLS LAST, corp_code, fs_div) AS score_cash_quality,
      ntile(5) OVER (ORDER BY avg_capex_intensity ASC NULLS LAST, corp_code, fs_div) AS score_capex_light,
      ntile(5) OVER (ORDER BY std_roe ASC NULLS LAST, corp_code, fs_div) AS score_moat_stability
    FROM stats
  )
)
"""

# Yearly quality and owner tiles over company-years with roe, opm and owner earnings.
_YEARLY = """
yearly_in AS (
  SELECT m.corp_code, m.fs_div, m.bsns_year, m.roe, m.opm, c.owner_earnings, c.fcf_margin, c.capex_intensity,
    p.earning_power_score
  FROM marts m
  LEFT JOIN cash c ON m.corp_code = c.corp_code AND m.fs_div = c.fs_div AND m.bsns_year = c.bsns_year
  LEFT JOIN power p ON m.corp_code = p.corp_code AND m.fs_div = p.fs_div
  WHERE m.roe IS NOT NULL AND m.opm IS NOT NULL AND c.owner_earnings IS NOT NULL
),
yearly_tiles AS (
  SELECT *,
    6 - ntile(5) OVER (PARTITION BY bsns_year ORDER BY roe DESC NULLS LAST, corp_code, fs_div)
    + 6 - ntile(5) OVER (PARTITION BY bsns_year ORDER BY opm DESC NULLS LAST, corp_code, fs_div) AS total_score,
    6 - ntile(5) OVER (PARTITION BY bsns_year ORDER BY owner_earnings DESC NULLS LAST, corp_code, fs_div)
    + 6 - ntile(5) OVER (PARTITION BY bsns_year ORDER BY fcf_margin DESC NULLS LAST, corp_code, fs_div)
    + ntile(5) OVER (PARTITION BY bsns_year ORDER BY capex_intensity ASC NULLS LAST, corp_code, fs_div)
      AS buffett_total_score
  FROM yearly_in
),
yearly AS (
  SELECT corp_code, fs_div, bsns_year, roe, opm, owner_earnings, fcf_margin, capex_intensity,
    CAST(total_score AS INTEGER) AS total_score, CAST(buffett_total_score AS INTEGER) AS buffett_total_score,
    (total_score + buffett_total_score) / 25.0 AS combined_score,
    CAST(earning_power_score AS INTEGER) AS earning_power_score
  FROM yearly_tiles
)
"""

# Quality tiles within each year, and owner tiles over the latest cash year.
_QUALITY = """
quality AS (
  SELECT *, score_roe + score_opm + score_debt + score_yoy_rev + score_yoy_ni AS total_score
  FROM (
    SELECT corp_code, fs_div, bsns_year, roe, opm, debt_ratio, yoy_revenue, yoy_net_income,
      6 - ntile(5) OVER (PARTITION BY bsns_year ORDER BY roe DESC NULLS LAST, corp_code, fs_div) AS score_roe,
      6 - ntile(5) OVER (PARTITION BY bsns_year ORDER BY opm DESC NULLS LAST, corp_code, fs_div) AS score_opm,
      ntile(5) OVER (PARTITION BY bsns_year ORDER BY debt_ratio ASC NULLS LAST, corp_code, fs_div) AS score_debt,
      6 - ntile(5) OVER (PARTITION BY bsns_year ORDER BY yoy_revenue DESC NULLS LAST, corp_code, fs_div)
        AS score_yoy_rev,
      6 - ntile(5) OVER (PARTITION BY bsns_year ORDER BY yoy_net_income DESC NULLS LAST, corp_code, fs_div)
        AS score_yoy_ni
    FROM marts
  )
)
"""

_OWNER = """
owner AS (
  SELECT *, score_owner_earnings + score_fcf_margin + score_cash_conversion + score_capex_intensity
    AS buffett_total_score
  FROM (
    SELECT corp_code, fs_div, bsns_year, owner_earnings, free_cash_flow, fcf_margin, cash_conversion, capex_intensity,
      6 - ntile(5) OVER (ORDER BY owner_earnings DESC NULLS LAST, corp_code, fs_div) AS score_owner_earnings,
      6 - ntile(5) OVER (ORDER BY fcf_margin DESC NULLS LAST, corp_code, fs_div) AS score_fcf_margin,
      6 - ntile(5) OVER (ORDER BY cash_conversion DESC NULLS LAST, corp_code, fs_div) AS score_cash_conversion,
      ntile(5) OVER (ORDER BY capex_intensity ASC NULLS LAST, corp_code, fs_div) AS score_capex_intensity
    FROM cash WHERE bsns_year = (SELECT max(bsns_year) FROM cash)
  )
)
"""

_NON_RECURRING = """
nr_rows AS (
  SELECT DISTINCT corp_code, bsns_year, reprt_code, fs_div, sj_div, account_nm, amount
  FROM fin_lines WHERE amount IS NOT NULL AND sj_div IN ('IS', 'CIS')
),
items AS (
  SELECT corp_code, fs_div, bsns_year,
    sum(CASE WHEN contains(account_nm, '처분이익') OR contains(account_nm, '환입') OR contains(account_nm, '평가이익')
      OR contains(account_nm, '잡이익') THEN amount ELSE 0.0 END) AS non_recurring_gain,
    sum(CASE WHEN contains(account_nm, '처분손실') OR contains(account_nm, '손상차손') OR contains(account_nm, '평가손실')
      OR contains(account_nm, '잡손실') OR contains(account_nm, '재해손실') THEN amount ELSE 0.0 END)
      AS non_recurring_loss
  FROM nr_rows GROUP BY corp_code, fs_div, bsns_year
),
adjusted AS (
  SELECT m.corp_code, m.fs_div, m.bsns_year, m.net_income, i.non_recurring_gain, i.non_recurring_loss,
    i.non_recurring_gain + i.non_recurring_loss AS net_non_recurring,
    CASE WHEN m.net_income IS NOT NULL THEN m.net_income
      - (coalesce(i.non_recurring_gain, 0.0) + coalesce(i.non_recurring_loss, 0.0)) * (1 - 0.22) END AS adj_net_income
  FROM marts m LEFT JOIN items i
    ON m.corp_code = i.corp_code AND m.fs_div = i.fs_div AND m.bsns_year = i.bsns_year
)
"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip() for p in parts) + "\n"


FINANCIAL_BASE = "SELECT * FROM fin_lines WHERE amount IS NOT NULL"

FINANCIAL_MARTS = _with(_MARTS) + "SELECT * FROM marts"

ROE_LEADERS = _with(_MARTS) + """
SELECT CAST(row_number() OVER (ORDER BY bsns_year DESC, roe DESC, corp_code, fs_div) AS INTEGER) AS rank,
  corp_code, fs_div, bsns_year, roe
FROM marts WHERE roe IS NOT NULL
ORDER BY bsns_year DESC, roe DESC, corp_code, fs_div LIMIT 20
"""

TINY_ASSETS = _with(_MARTS) + "SELECT corp_code, fs_div, bsns_year, assets FROM marts WHERE assets > 0 AND assets < 1000000"

EXTREME_ROE = _with(_MARTS) + """
SELECT corp_code, fs_div, bsns_year, net_income, equity, roe FROM marts WHERE roe > 2.0
ORDER BY roe DESC, corp_code, fs_div, bsns_year
"""

STANDARDIZED_LEDGER = _with(_LABELLED) + "SELECT * FROM labelled"

CASH_COMPONENTS = _with(_LABELLED, _CASH) + "SELECT * FROM components"

INDUSTRY_CAPEX_POLICY = _with(_LABELLED, _CASH) + "SELECT * FROM policy"

CASH_MART = _with(_LABELLED, _CASH) + "SELECT * FROM cash"

FCF_LEADERS = _with(_LABELLED, _CASH) + """
SELECT CAST(row_number() OVER (ORDER BY bsns_year DESC, free_cash_flow DESC, corp_code, fs_div) AS INTEGER) AS rank,
  corp_code, fs_div, bsns_year, free_cash_flow
FROM cash WHERE free_cash_flow IS NOT NULL
ORDER BY bsns_year DESC, free_cash_flow DESC, corp_code, fs_div LIMIT 10
"""

LARGEST_CAPEX = _with(_LABELLED, _CASH) + """
SELECT CAST(row_number() OVER (ORDER BY abs(capex_total) DESC, corp_code, fs_div, bsns_year) AS INTEGER) AS rank,
  corp_code, fs_div, bsns_year, capex_total, owner_earnings, free_cash_flow
FROM cash WHERE capex_total IS NOT NULL
ORDER BY abs(capex_total) DESC, corp_code, fs_div, bsns_year LIMIT 10
"""

EARNINGS_CASH_GAP = _with(_LABELLED, _CASH) + """
SELECT corp_code, fs_div, bsns_year, net_income, cfo, cfo - net_income AS gap
FROM cash WHERE net_income > 1e9 AND cfo < 0
ORDER BY gap, corp_code, fs_div, bsns_year
"""

EARNING_POWER_STATS = _with(_MARTS, _LABELLED, _CASH, _POWER) + "SELECT * FROM stats"

EARNING_POWER_SCORE = _with(_MARTS, _LABELLED, _CASH, _POWER) + """
SELECT corp_code, fs_div, years_used,
  CAST(score_owner_stability AS INTEGER) AS score_owner_stability, CAST(score_owner_level AS INTEGER) AS score_owner_level,
  CAST(score_fcf AS INTEGER) AS score_fcf, CAST(score_cash_quality AS INTEGER) AS score_cash_quality,
  CAST(score_capex_light AS INTEGER) AS score_capex_light, CAST(score_moat_stability AS INTEGER) AS score_moat_stability,
  CAST(earning_power_score AS INTEGER) AS earning_power_score
FROM power
"""

YEARLY_SCORES = _with(_MARTS, _LABELLED, _CASH, _POWER, _YEARLY) + "SELECT * FROM yearly"

LATEST_SCORES = _with(_MARTS, _LABELLED, _CASH, _POWER, _YEARLY) + """
SELECT corp_code, fs_div, bsns_year AS year, total_score, buffett_total_score, combined_score, earning_power_score
FROM yearly WHERE bsns_year = (SELECT max(bsns_year) FROM yearly)
"""

COMPANY_HISTORY = _with(_MARTS, _LABELLED, _CASH, _POWER, _YEARLY) + """
, hist AS (
  SELECT y.corp_code, y.fs_div, y.bsns_year, y.total_score, y.buffett_total_score, y.combined_score,
    m.roe, m.opm, c.owner_earnings, c.fcf_margin,
    row_number() OVER (PARTITION BY y.corp_code, y.fs_div ORDER BY y.bsns_year DESC) AS rn
  FROM yearly y
  LEFT JOIN marts m ON y.corp_code = m.corp_code AND y.fs_div = m.fs_div AND y.bsns_year = m.bsns_year
  LEFT JOIN cash c ON y.corp_code = c.corp_code AND y.fs_div = c.fs_div AND y.bsns_year = c.bsns_year
), kept AS (
  SELECT *, count(*) OVER (PARTITION BY corp_code, fs_div) AS n FROM hist WHERE rn <= 10
)
SELECT corp_code, fs_div, bsns_year, total_score, buffett_total_score, combined_score, roe, opm, owner_earnings,
  fcf_margin
FROM kept WHERE n >= 5
"""

QUALITY_SCORE = _with(_MARTS, _QUALITY) + """
SELECT corp_code, fs_div, bsns_year, roe, opm, debt_ratio, yoy_revenue, yoy_net_income,
  CAST(score_roe AS INTEGER) AS score_roe, CAST(score_opm AS INTEGER) AS score_opm,
  CAST(score_debt AS INTEGER) AS score_debt, CAST(score_yoy_rev AS INTEGER) AS score_yoy_rev,
  CAST(score_yoy_ni AS INTEGER) AS score_yoy_ni, CAST(total_score AS INTEGER) AS total_score
FROM quality
"""

QUALITY_LEADERS = _with(_MARTS, _QUALITY) + """
SELECT CAST(row_number() OVER (ORDER BY q.total_score DESC, q.corp_code, q.fs_div) AS INTEGER) AS rank,
  q.corp_code, q.fs_div, c.corp_name, q.bsns_year, CAST(q.total_score AS INTEGER) AS total_score,
  sign(q.roe) * floor(abs(q.roe) * 1000 + 0.5) / 1000 AS roe,
  sign(q.opm) * floor(abs(q.opm) * 1000 + 0.5) / 1000 AS opm,
  sign(q.debt_ratio) * floor(abs(q.debt_ratio) * 1000 + 0.5) / 1000 AS debt_ratio,
  sign(q.yoy_revenue) * floor(abs(q.yoy_revenue) * 1000 + 0.5) / 1000 AS yoy_revenue,
  sign(q.yoy_net_income) * floor(abs(q.yoy_net_income) * 1000 + 0.5) / 1000 AS yoy_net_income
FROM quality q LEFT JOIN corp_master c ON q.corp_code = c.corp_code
WHERE q.bsns_year = (SELECT max(bsns_year) FROM quality)
ORDER BY q.total_score DESC, q.corp_code, q.fs_div LIMIT 20
"""

SCREENING_TABLE = _with(_MARTS, _QUALITY) + """
SELECT q.corp_code, q.fs_div, c.corp_name, q.bsns_year,
  sign(q.roe) * floor(abs(q.roe) * 10000 + 0.5) / 10000 AS roe,
  sign(q.opm) * floor(abs(q.opm) * 10000 + 0.5) / 10000 AS opm,
  sign(q.debt_ratio) * floor(abs(q.debt_ratio) * 10000 + 0.5) / 10000 AS debt_ratio,
  sign(q.yoy_revenue) * floor(abs(q.yoy_revenue) * 10000 + 0.5) / 10000 AS yoy_revenue,
  sign(q.yoy_net_income) * floor(abs(q.yoy_net_income) * 10000 + 0.5) / 10000 AS yoy_net_income,
  CAST(q.total_score AS INTEGER) AS total_score
FROM quality q LEFT JOIN corp_master c ON q.corp_code = c.corp_code
WHERE q.bsns_year = (SELECT max(bsns_year) FROM quality)
ORDER BY q.total_score DESC, q.corp_code, q.fs_div
"""

OWNER_SCORE = _with(_LABELLED, _CASH, _OWNER) + """
SELECT corp_code, fs_div, bsns_year, owner_earnings, free_cash_flow, fcf_margin, cash_conversion, capex_intensity,
  CAST(score_owner_earnings AS INTEGER) AS score_owner_earnings, CAST(score_fcf_margin AS INTEGER) AS score_fcf_margin,
  CAST(score_cash_conversion AS INTEGER) AS score_cash_conversion,
  CAST(score_capex_intensity AS INTEGER) AS score_capex_intensity,
  CAST(buffett_total_score AS INTEGER) AS buffett_total_score
FROM owner
"""

OWNER_LEADERS = _with(_LABELLED, _CASH, _OWNER) + """
SELECT CAST(row_number() OVER (ORDER BY buffett_total_score DESC, corp_code, fs_div) AS INTEGER) AS rank,
  corp_code, fs_div, bsns_year, CAST(buffett_total_score AS INTEGER) AS buffett_total_score, owner_earnings,
  fcf_margin, cash_conversion, capex_intensity
FROM owner ORDER BY buffett_total_score DESC, corp_code, fs_div LIMIT 20
"""

_BLEND = """
blend_year AS (
  SELECT greatest((SELECT max(bsns_year) FROM quality), (SELECT max(bsns_year) FROM owner)) AS y
),
q_cut AS (SELECT corp_code, fs_div, bsns_year, total_score FROM quality WHERE bsns_year = (SELECT y FROM blend_year)),
o_cut AS (SELECT corp_code, fs_div, bsns_year, buffett_total_score FROM owner
          WHERE bsns_year = (SELECT y FROM blend_year)),
maxima AS (SELECT (SELECT max(total_score) FROM q_cut) AS q_max, (SELECT max(buffett_total_score) FROM o_cut) AS o_max),
blend AS (
  SELECT coalesce(q.corp_code, o.corp_code) AS corp_code, coalesce(q.fs_div, o.fs_div) AS fs_div,
    coalesce(q.bsns_year, o.bsns_year) AS bsns_year, q.total_score, o.buffett_total_score,
    0.5 * coalesce(CASE WHEN x.q_max > 0 THEN q.total_score / x.q_max ELSE 0.0 END, 0.0)
    + 0.5 * coalesce(CASE WHEN x.o_max > 0 THEN o.buffett_total_score / x.o_max ELSE 0.0 END, 0.0) AS raw
  FROM q_cut q FULL JOIN o_cut o
    ON q.corp_code = o.corp_code AND q.fs_div = o.fs_div AND q.bsns_year = o.bsns_year
  CROSS JOIN maxima x
),
blended AS (
  SELECT b.corp_code, b.fs_div, b.bsns_year, c.corp_name, CAST(b.total_score AS INTEGER) AS total_score,
    CAST(b.buffett_total_score AS INTEGER) AS buffett_total_score,
    sign(b.raw) * floor(abs(b.raw) * 1000000 + 0.5) / 1000000 AS combined_score
  FROM blend b LEFT JOIN corp_master c ON b.corp_code = c.corp_code
)
"""

BLEND_SCORES = _with(_MARTS, _QUALITY, _LABELLED, _CASH, _OWNER, _BLEND) + "SELECT * FROM blended"

BLENDED_LEADERS = _with(_MARTS, _QUALITY, _LABELLED, _CASH, _OWNER, _BLEND) + """
SELECT CAST(row_number() OVER (ORDER BY combined_score DESC, corp_code, fs_div) AS INTEGER) AS rank,
  corp_code, fs_div, bsns_year, corp_name, combined_score
FROM blended ORDER BY combined_score DESC, corp_code, fs_div LIMIT 20
"""

NON_RECURRING_ITEMS = _with(_MARTS, _NON_RECURRING) + "SELECT * FROM items"

ADJUSTED_METRICS = _with(_MARTS, _NON_RECURRING) + "SELECT * FROM adjusted"

LARGE_ADJUSTMENTS = _with(_MARTS, _NON_RECURRING) + """
SELECT corp_code, fs_div, bsns_year, net_income, adj_net_income FROM adjusted
WHERE abs(net_income - adj_net_income) > 1e9
ORDER BY abs(net_income - adj_net_income) DESC, corp_code, fs_div, bsns_year
"""

_TURNOVER = """
turnover AS (
  SELECT c.induty_code, median(m.revenue / m.assets) AS median_turnover
  FROM marts m LEFT JOIN corp_master c ON m.corp_code = c.corp_code
  WHERE m.revenue > 0 AND m.assets > 0
  GROUP BY c.induty_code
)
"""

INDUSTRY_TURNOVER = _with(_MARTS, _TURNOVER) + "SELECT * FROM turnover"

UNIT_OUTLIERS = _with(_MARTS, _TURNOVER) + """
, rows AS (
  SELECT m.corp_code, m.fs_div, m.bsns_year, c.induty_code, m.revenue, m.assets,
    CASE WHEN m.assets IS NULL OR m.assets = 0 THEN NULL ELSE m.revenue / m.assets END AS current_turnover,
    t.median_turnover
  FROM marts m LEFT JOIN corp_master c ON m.corp_code = c.corp_code
  LEFT JOIN turnover t ON c.induty_code = t.induty_code
), flagged AS (
  SELECT *,
    CASE WHEN median_turnover IS NULL OR median_turnover = 0 THEN NULL
      ELSE current_turnover / median_turnover END AS r
  FROM rows
)
SELECT corp_code, fs_div, bsns_year, induty_code, revenue, assets, current_turnover, median_turnover,
  CASE WHEN r > 500 THEN 0.001 WHEN r < 0.002 THEN 1000.0 WHEN revenue > 1e15 THEN 0.000001 END AS correction_factor
FROM flagged
WHERE r > 500 OR r < 0.002 OR revenue > 1e15
"""

IMPLAUSIBLE_AMOUNTS = """
SELECT corp_code, bsns_year, reprt_code, fs_div, sj_div, account_nm, amount FROM fin_lines WHERE abs(amount) > 1e15
"""

COMPLETENESS_PROFILE = """
SELECT count(*) AS rows,
  count_if(amount IS NULL) AS nulls_amount, count(amount) AS nonnull_amount,
  count_if(account_std IS NULL) AS nulls_account_std, count(account_std) AS nonnull_account_std,
  count_if(corp_code IS NOT NULL AND bsns_year IS NOT NULL AND reprt_code IS NOT NULL AND fs_div IS NOT NULL
    AND sj_div IS NOT NULL AND account_nm IS NOT NULL AND amount IS NOT NULL AND account_std IS NOT NULL)
    AS complete_rows,
  (SELECT count(*) FROM (SELECT DISTINCT corp_code, bsns_year, reprt_code, fs_div, sj_div, account_nm
                         FROM fin_lines)) AS distinct_keys
FROM fin_lines
"""

COMPANY_CODE_CHECK = "SELECT count(*) AS total, count_if(length(corp_code) <> 8) AS invalid FROM corp_master"

LISTED_UNIVERSE = """
SELECT corp_code, corp_name, stock_code FROM corp_master
WHERE length(stock_code) = 6
  AND NOT (corp_name ILIKE '%스팩%' OR corp_name ILIKE '%SPAC%' OR corp_name ILIKE '%펀드%' OR corp_name ILIKE '%FUND%'
    OR corp_name ILIKE '%투자신탁%' OR corp_name ILIKE '%투자회사%' OR corp_name ILIKE '%리츠%'
    OR corp_name ILIKE '%REIT%' OR corp_name ILIKE '%특수목적%' OR corp_name ILIKE '%유동화%')
"""

COLLECTION_PROGRESS = """
SELECT status, count(*) AS cnt, (SELECT count(*) FROM collect_jobs) AS total,
  100.0 * (SELECT count_if(status = 'DONE') FROM collect_jobs) / (SELECT count(*) FROM collect_jobs) AS done_pct
FROM collect_jobs GROUP BY status
"""

YEARLY_COVERAGE = """
SELECT bsns_year, count(DISTINCT corp_code) AS corp_cnt FROM collect_jobs WHERE status = 'DONE' GROUP BY bsns_year
"""

INDUSTRY_BACKFILL_TARGETS = """
SELECT DISTINCT corp_code FROM corp_master m
WHERE (induty_code IS NULL OR induty_code = '') AND EXISTS (SELECT 1 FROM fin_lines l WHERE l.corp_code = m.corp_code)
"""

_PROFILE_CODES = """
ok_profiles AS (
  SELECT corp_code, induty_code,
    row_number() OVER (PARTITION BY corp_code ORDER BY fetched_at DESC, induty_code DESC) AS rn
  FROM corp_profiles WHERE status = '000' AND induty_code IS NOT NULL AND induty_code <> ''
),
profile_codes AS (SELECT corp_code, induty_code FROM ok_profiles WHERE rn = 1)
"""

BACKFILL_INDUSTRY = _with(_PROFILE_CODES) + """
SELECT m.corp_code, m.induty_code, p.induty_code AS new_induty_code, p.induty_code IS NOT NULL AS filled
FROM corp_master m LEFT JOIN profile_codes p ON m.corp_code = p.corp_code
WHERE (m.induty_code IS NULL OR m.induty_code = '')
  AND EXISTS (SELECT 1 FROM fin_lines l WHERE l.corp_code = m.corp_code)
"""

COMPANY_MASTER = _with(_PROFILE_CODES) + """
SELECT m.corp_code, m.corp_name, m.stock_code, m.modify_date,
  CASE WHEN m.induty_code IS NOT NULL AND m.induty_code <> '' THEN m.induty_code
    ELSE coalesce(p.induty_code, m.induty_code) END AS induty_code
FROM corp_master m LEFT JOIN profile_codes p ON m.corp_code = p.corp_code
"""

CANDIDATE_ACCOUNTS = """
WITH names AS (
  SELECT regexp_replace(account_nm, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS account_nm
  FROM fin_lines WHERE sj_div = 'CF'
), counted AS (
  SELECT account_nm, count(*) AS cnt FROM names GROUP BY account_nm
), tagged AS (
  SELECT *, CASE
      WHEN contains(account_nm, '영업활동') THEN 'CFO'
      WHEN contains(account_nm, '유형자산') OR contains(account_nm, '무형자산') OR contains(account_nm, '투자활동')
        THEN 'CAPEX'
      WHEN contains(account_nm, '감가상각') OR contains(account_nm, '상각') THEN 'DEPRECIATION' END AS bucket
  FROM counted
), ranked AS (
  SELECT bucket, CAST(row_number() OVER (PARTITION BY bucket ORDER BY cnt DESC, account_nm) AS INTEGER) AS rank,
    account_nm, cnt
  FROM tagged WHERE bucket IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 20
"""

STATEMENT_REJECTS = """
SELECT resp_id, corp_code, bsns_year, reprt_code, fs_div,
  CASE WHEN body IS NULL THEN 'transport'
    WHEN NOT json_valid(body) THEN 'non_json'
    ELSE 'status:' || json_extract_string(body, '$.status') END AS reason
FROM stmt_responses
WHERE body IS NULL OR NOT json_valid(body)
  OR coalesce(json_extract_string(body, '$.status'), '') <> '000'
  OR json_type(json_extract(body, '$.list')) IS DISTINCT FROM 'ARRAY'
"""

# The cash-mart rule list applied from scratch: (pattern, label), first match wins.
_STRICT_LABELLED = """
strict_labelled AS (
  SELECT corp_code, fs_div, bsns_year, amount,
    CASE
      WHEN account_nm ILIKE '%유형자산%취득%' THEN 'CAPEX_유형자산'
      WHEN account_nm ILIKE '%무형자산%취득%' THEN 'CAPEX_무형자산'
      WHEN account_nm ILIKE '%건설중%' THEN '유형자산_건설중'
      WHEN account_nm ILIKE '%설비%투자%' THEN '설비투자'
      WHEN account_nm ILIKE '%기계%취득%' THEN '기계장치취득'
      WHEN account_nm ILIKE '%영업활동%현금%' THEN '영업활동현금흐름'
      WHEN account_nm ILIKE '%감가상각%' THEN '감가상각비'
      WHEN account_nm ILIKE '%순이익%' THEN '당기순이익'
      WHEN account_nm ILIKE '%매출액%' THEN '매출액'
    END AS account_std
  FROM (SELECT DISTINCT * FROM fin_lines) WHERE reprt_code = '11011' AND amount IS NOT NULL
)
"""

CASH_STRICT = _with(_STRICT_LABELLED) + """
, sums AS (
  SELECT corp_code, fs_div, bsns_year,
    sum(CASE WHEN account_std = '영업활동현금흐름' THEN amount END) AS cfo,
    sum(CASE WHEN account_std = '감가상각비' THEN amount END) AS depreciation,
    sum(CASE WHEN account_std = '당기순이익' THEN amount END) AS net_income,
    sum(CASE WHEN account_std = '매출액' THEN amount END) AS revenue,
    sum(CASE WHEN account_std = 'CAPEX_유형자산' THEN amount END) AS capex_ppe,
    sum(CASE WHEN account_std = 'CAPEX_무형자산' THEN amount END) AS capex_int
  FROM strict_labelled
  WHERE account_std IN ('영업활동현금흐름', '감가상각비', '당기순이익', '매출액', 'CAPEX_유형자산', 'CAPEX_무형자산')
  GROUP BY corp_code, fs_div, bsns_year
), flows AS (
  SELECT *, coalesce(capex_ppe, 0.0) + coalesce(capex_int, 0.0) AS capex_total FROM sums
), cash_calc AS (
  SELECT *,
    CASE WHEN cfo IS NOT NULL THEN cfo - capex_total END AS free_cash_flow,
    CASE WHEN net_income IS NOT NULL THEN net_income + coalesce(depreciation, 0.0) - capex_total END AS owner_earnings
  FROM flows
)
SELECT corp_code, fs_div, bsns_year, cfo, depreciation, net_income, revenue, capex_ppe, capex_int, capex_total,
  free_cash_flow, owner_earnings,
  CASE WHEN revenue IS NULL OR revenue = 0 THEN NULL ELSE free_cash_flow / revenue END AS fcf_margin
FROM cash_calc
"""

CASH_BROAD = _with(_STRICT_LABELLED) + """
, sums AS (
  SELECT corp_code, fs_div, bsns_year,
    sum(CASE WHEN account_std = '영업활동현금흐름' THEN amount END) AS cfo,
    sum(CASE WHEN account_std = '감가상각비' THEN amount END) AS depreciation,
    sum(CASE WHEN account_std = '당기순이익' THEN amount END) AS net_income,
    sum(CASE WHEN account_std = '매출액' THEN amount END) AS revenue,
    sum(CASE WHEN account_std IN ('CAPEX_유형자산', 'CAPEX_무형자산') THEN amount END) AS capex_strict,
    sum(CASE WHEN account_std IN ('CAPEX_유형자산', 'CAPEX_무형자산', '유형자산_건설중', '설비투자', '기계장치취득')
      THEN amount END) AS capex_broad
  FROM strict_labelled GROUP BY corp_code, fs_div, bsns_year
)
SELECT corp_code, fs_div, bsns_year, cfo, depreciation, net_income, revenue, capex_strict, capex_broad,
  capex_broad AS capex_total,
  CASE WHEN cfo IS NOT NULL THEN cfo - coalesce(capex_broad, 0.0) END AS free_cash_flow,
  CASE WHEN net_income IS NOT NULL THEN net_income + coalesce(depreciation, 0.0) - coalesce(capex_broad, 0.0) END
    AS owner_earnings
FROM sums
"""

DISCOVER_METRIC_LABELS = _with(_LABELLED) + """
, counted AS (
  SELECT account_std, count(*) AS cnt FROM labelled
  WHERE reprt_code = '11011' AND amount IS NOT NULL AND account_std IS NOT NULL GROUP BY account_std
), metric_keys(metric, pat) AS (VALUES
  ('revenue', '(?i)(매출|수익|Revenue|Sales)'),
  ('op_income', '(?i)(영업이익|Operating|op income|OP_INCOME)'),
  ('equity', '(?i)(자본총계|총자본|Equity)'),
  ('assets', '(?i)(자산총계|총자산|Assets)'),
  ('liabilities', '(?i)(부채총계|총부채|Liabilities)'),
  ('net_income', '(?i)(순이익|Net Income|NET_INCOME)')
)
SELECT k.metric, c.account_std, c.cnt FROM counted c JOIN metric_keys k ON regexp_matches(c.account_std, k.pat)
"""

# Metric mining specs: (order, label, statement, keyword regex); a name may serve several labels.
_MINED = """
mining_specs(ord, label, sj_div, pat) AS (VALUES
  (0, '매출액', 'IS', '(?i)(매출|수익|Revenue|Sales)'),
  (1, '영업이익', 'IS', '(?i)(영업이익|Operating|OPERATION)'),
  (2, '자본총계', 'BS', '(?i)(자본총계|총자본|자기자본|Equity)'),
  (3, '자산총계', 'BS', '(?i)(자산총계|총자산|Assets)'),
  (4, '부채총계', 'BS', '(?i)(부채총계|총부채|Liabilities)'),
  (5, '당기순이익', 'IS', '(?i)(순이익|Net Income)'),
  (6, '영업활동현금흐름', 'CF', '(?i)(영업활동|현금흐름|Operating Cash Flow)'),
  (7, '감가상각비', 'CF', '(?i)(상각|Depreciation|Amortization)'),
  (7, '감가상각비', 'IS', '(?i)(상각|Depreciation|Amortization)')
),
mine_hits AS (
  SELECT s.ord, s.label, f.account_nm, count(*) AS cnt
  FROM fin_lines f JOIN mining_specs s ON f.sj_div = s.sj_div AND regexp_matches(f.account_nm, s.pat)
  WHERE f.reprt_code = '11011' AND f.amount IS NOT NULL
  GROUP BY s.ord, s.label, f.account_nm
),
mined AS (
  SELECT ord, label, rank, trim(regexp_replace(account_nm, '[\\s\\p{Z}\\x0B\\x{85}]+', ' ', 'g')) AS account_nm, cnt
  FROM (
    SELECT ord, label, CAST(row_number() OVER (PARTITION BY ord ORDER BY cnt DESC, account_nm) AS INTEGER) AS rank,
      account_nm, cnt
    FROM mine_hits
  ) WHERE rank <= 25
)
"""

MINE_METRIC_NAMES = _with(_MINED) + "SELECT label, rank, account_nm, cnt FROM mined"

INDUCE_LIKE_RULES = _with(_MINED) + """
, tokens AS (
  SELECT ord * 100000 + rank AS pos, label, account_nm,
    list_filter(string_split(trim(regexp_replace(regexp_replace(account_nm, '[()\\[\\]{},.\\-_/]', ' ', 'g'),
      '[\\s\\p{Z}\\x0B\\x{85}]+', ' ', 'g')), ' '), lambda t: t <> '') AS toks
  FROM mined
), induced AS (
  SELECT label AS account_std, 'LIKE' AS match_type,
    CASE WHEN len(toks) > 0 THEN '%' || array_to_string(toks, '%') || '%' ELSE '%' || account_nm || '%' END AS pattern,
    pos
  FROM tokens
), fresh AS (
  SELECT account_std, match_type, pattern, min(pos) AS pos FROM induced i
  WHERE NOT EXISTS (SELECT 1 FROM account_rules r WHERE r.account_std = i.account_std
                    AND r.match_type = i.match_type AND r.pattern = i.pattern)
  GROUP BY account_std, match_type, pattern
)
SELECT account_std, match_type, pattern, rule_order FROM account_rules
UNION ALL
SELECT account_std, match_type, pattern,
  CAST((SELECT coalesce(max(rule_order), 0) FROM account_rules) + row_number() OVER (ORDER BY pos) AS INTEGER)
FROM fresh
"""

SEED_ACCOUNT_RULES = """
WITH seed(ord, account_std, pattern) AS (VALUES
  (1, 'INV_PPE_ACQ', '%유형자산%취득%'), (2, 'INV_INTANG_ACQ', '%무형자산%취득%'), (3, 'INV_CIP', '%건설중%자산%'),
  (4, 'INV_CIP', '%건설 중%자산%'), (5, 'INV_FACILITY', '%설비%투자%'), (6, 'INV_FACILITY', '%시설%투자%'),
  (7, 'INV_EQUIPMENT', '%기계%취득%'), (8, 'INV_EQUIPMENT', '%장비%취득%'), (9, 'INV_SOFTWARE', '%소프트웨어%취득%'),
  (10, 'INV_DEV_COST', '%개발비%'), (11, 'INV_SUBSIDIARY_ACQ', '%종속기업%취득%'), (12, 'INV_BUSINESS_ACQ', '%사업%취득%'),
  (13, 'INV_ASSOCIATE', '%관계기업%취득%'), (14, 'INV_EQUITY_INVEST', '%지분%취득%'),
  (15, 'INV_SECURITIES', '%유가증권%취득%'), (16, 'INV_FIN_ASSET', '%금융자산%취득%'), (17, 'INV_LOANS', '%대여금%지급%'),
  (18, 'CFO', '%영업활동%현금%'), (19, 'DEPRECIATION', '%감가상각%'), (20, 'NET_INCOME', '%순이익%'),
  (21, 'REVENUE', '%매출%')
), fresh AS (
  SELECT * FROM seed s WHERE NOT EXISTS (SELECT 1 FROM account_rules r WHERE r.account_std = s.account_std
                                          AND r.match_type = 'LIKE' AND r.pattern = s.pattern)
)
SELECT account_std, match_type, pattern, rule_order FROM account_rules
UNION ALL
SELECT account_std, 'LIKE', pattern,
  CAST((SELECT coalesce(max(rule_order), 0) FROM account_rules) + row_number() OVER (ORDER BY ord) AS INTEGER)
FROM fresh
"""

# Lenient number text: outer white space trimmed, commas dropped, then a plain decimal or exponent form.
_NUMBER_TEXT = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _parse_number(expr: str) -> str:
    cleaned = f"replace(regexp_replace({expr}, '^[\\s\\p{{Z}}\\x0B\\x{{85}}]+|[\\s\\p{{Z}}\\x0B\\x{{85}}]+$', '', 'g'), ',', '')"
    return f"CASE WHEN regexp_matches({cleaned}, {_NUMBER_TEXT}) THEN CAST({cleaned} AS DOUBLE) END"


LOAD_BACKLOG = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY corp_code, bsns_year ORDER BY produced_at DESC, rcept_no DESC) AS rn
    FROM backlog_results
  ) WHERE rn = 1
), fields AS (
  SELECT corp_code, bsns_year, rcept_no, produced_at,
    CASE WHEN json_valid(result_json) THEN json_extract_string(result_json, '$.total') END AS t,
    CASE WHEN json_valid(result_json) THEN json_extract_string(result_json, '$.completed') END AS c,
    CASE WHEN json_valid(result_json) THEN json_extract_string(result_json, '$.backlog') END AS b
  FROM latest
)
SELECT corp_code, bsns_year, rcept_no, {_parse_number('t')} AS total_order_amt, {_parse_number('c')} AS completed_amt,
  {_parse_number('b')} AS backlog_amt, produced_at AS updated_at
FROM fields
"""

_LATEST_SUMMARY = """
latest_summary AS (
  SELECT rcept_no, summary_json, produced_at FROM (
    SELECT *, row_number() OVER (PARTITION BY rcept_no ORDER BY produced_at DESC, summary_json DESC) AS rn
    FROM summary_results
  ) WHERE rn = 1
)
"""

LOAD_SUMMARIES = _with(_LATEST_SUMMARY) + """
SELECT rcept_no, summary_json,
  coalesce(json_valid(summary_json) AND json_type(summary_json) = 'OBJECT'
    AND list_has_all(json_keys(summary_json), ['business_summary', 'product_mix', 'investment_point', 'risk_factor']),
    false) AS parsed,
  produced_at AS updated_at
FROM latest_summary
"""

PRODUCT_MIX = _with(_LATEST_SUMMARY) + f"""
, objects AS (
  SELECT rcept_no, json_extract(summary_json, '$.product_mix') AS mix FROM latest_summary
  WHERE json_valid(summary_json) AND json_type(summary_json) = 'OBJECT'
), items AS (
  SELECT rcept_no, unnest(range(CAST(json_array_length(mix) AS BIGINT))) AS pos, mix FROM objects
  WHERE json_type(mix) = 'ARRAY'
), parsed AS (
  SELECT rcept_no, CAST(pos AS INTEGER) AS pos,
    json_extract_string(mix, '$[' || pos || '].product') AS product,
    json_extract_string(mix, '$[' || pos || '].ratio') AS raw
  FROM items
), ratios AS (
  SELECT rcept_no, pos, product,
    CASE WHEN raw IS NULL THEN 0.0 ELSE {_parse_number("trim(replace(raw, '%', ''))")} END AS ratio
  FROM parsed
), kept AS (SELECT * FROM ratios WHERE ratio IS NOT NULL)
SELECT rcept_no, pos, product, ratio,
  CASE WHEN sum(ratio) OVER (PARTITION BY rcept_no) <> 0 THEN ratio / sum(ratio) OVER (PARTITION BY rcept_no) END
    AS share
FROM kept
"""

# Filing-list pages: one candidate per list element of status-000 pages; the first arrival per receipt number.
_FILINGS = """
ok_pages AS (
  SELECT fetch_id, fetched_at, json_extract(body, '$.list') AS lst FROM filing_pages
  WHERE json_valid(body) AND json_extract_string(body, '$.status') = '000'
), filing_items AS (
  SELECT fetch_id, fetched_at, unnest(range(CAST(json_array_length(lst) AS BIGINT))) AS pos, lst FROM ok_pages
  WHERE json_type(lst) = 'ARRAY'
), candidates AS (
  SELECT fetch_id, fetched_at, pos,
    json_extract_string(lst, '$[' || pos || '].rcept_no') AS rcept_no,
    json_extract_string(lst, '$[' || pos || '].corp_code') AS corp_code,
    json_extract_string(lst, '$[' || pos || '].corp_name') AS corp_name,
    json_extract_string(lst, '$[' || pos || '].stock_code') AS stock_code,
    json_extract_string(lst, '$[' || pos || '].corp_cls') AS corp_cls,
    json_extract_string(lst, '$[' || pos || '].report_nm') AS report_nm,
    json_extract_string(lst, '$[' || pos || '].flr_nm') AS flr_nm,
    json_extract_string(lst, '$[' || pos || '].rcept_dt') AS rcept_dt,
    json_extract_string(lst, '$[' || pos || '].rm') AS rm
  FROM filing_items
), filings AS (
  SELECT rcept_no, corp_code, corp_name, stock_code, corp_cls, report_nm, flr_nm, rcept_dt, rm FROM (
    SELECT *, row_number() OVER (PARTITION BY rcept_no ORDER BY fetched_at, fetch_id, pos) AS rn FROM candidates
  ) WHERE rn = 1
)
"""

INGEST_FILINGS = _with(_FILINGS) + "SELECT * FROM filings"

PERIODIC_FILERS = _with(_FILINGS) + "SELECT DISTINCT corp_code FROM filings WHERE suffix(report_nm, '보고서')"

FILING_LOAD_AUDIT = _with(_FILINGS) + """
SELECT count(*) AS total, count_if(rcept_dt BETWEEN '20260101' AND '20270107') AS in_range, max(rcept_dt) AS max_dt
FROM filings
"""

# Statement items: one row per list element of status-000 JSON replies, with its 0-based position.
_STATEMENT_ITEMS = """
ok_replies AS (
  SELECT resp_id, corp_code, bsns_year, reprt_code, fs_div, fetched_at, json_extract(body, '$.list') AS lst
  FROM stmt_responses
  WHERE body IS NOT NULL AND json_valid(body) AND json_extract_string(body, '$.status') = '000'
), reply_items AS (
  SELECT *, unnest(range(CAST(json_array_length(lst) AS BIGINT))) AS pos FROM ok_replies WHERE json_type(lst) = 'ARRAY'
), stmt_items AS (
  SELECT resp_id, corp_code, bsns_year, reprt_code, fs_div, fetched_at, CAST(pos AS INTEGER) AS pos,
    json_extract_string(lst, '$[' || pos || '].sj_div') AS sj_div,
    json_extract_string(lst, '$[' || pos || '].account_nm') AS account_nm,
    json_extract_string(lst, '$[' || pos || '].thstrm_amount') AS amount_text
  FROM reply_items
)
"""

UNPARSABLE_AMOUNTS = _with(_STATEMENT_ITEMS) + """
, cleaned AS (
  SELECT *, replace(regexp_replace(amount_text, '^[\\s\\p{Z}\\x0B\\x{85}]+|[\\s\\p{Z}\\x0B\\x{85}]+$', '', 'g'), ',', '')
    AS t
  FROM stmt_items
)
SELECT resp_id, pos, account_nm, amount_text FROM cleaned
WHERE amount_text IS NOT NULL AND t <> '' AND lower(t) <> 'null'
  AND NOT regexp_matches(t, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
"""

REPEATED_STATEMENT_NAMES = _with(_STATEMENT_ITEMS) + """
SELECT resp_id, sj_div, account_nm, CAST(count(*) AS INTEGER) AS copies FROM stmt_items
GROUP BY resp_id, sj_div, account_nm HAVING count(*) > 1
"""

INGEST_STATEMENTS = _with(_STATEMENT_ITEMS) + f"""
, stored AS (
  SELECT DISTINCT corp_code, bsns_year, reprt_code, fs_div, sj_div, account_nm, amount, account_std FROM fin_lines
), new_rows AS (
  SELECT corp_code, bsns_year, reprt_code, fs_div, sj_div, account_nm, {_parse_number('amount_text')} AS amount,
    CAST(NULL AS VARCHAR) AS account_std,
    row_number() OVER (PARTITION BY corp_code, bsns_year, reprt_code, fs_div, sj_div, account_nm
                       ORDER BY fetched_at, resp_id, pos) AS rn
  FROM stmt_items
)
SELECT * FROM stored
UNION ALL
SELECT corp_code, bsns_year, reprt_code, fs_div, sj_div, account_nm, amount, account_std FROM new_rows n
WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM stored s WHERE s.corp_code = n.corp_code AND s.bsns_year = n.bsns_year AND s.reprt_code = n.reprt_code
    AND s.fs_div = n.fs_div AND s.sj_div = n.sj_div AND s.account_nm = n.account_nm)
"""

UPDATE_COLLECTION_JOBS = """
WITH jobs AS (
  SELECT * EXCLUDE rn FROM (
    SELECT *, row_number() OVER (PARTITION BY corp_code, bsns_year, reprt_code, fs_div
                                 ORDER BY updated_at DESC, status DESC, retry_cnt DESC) AS rn
    FROM collect_jobs
  ) WHERE rn = 1
), attempts AS (
  SELECT corp_code, bsns_year, reprt_code, fs_div, resp_id, fetched_at,
    CASE WHEN body IS NULL THEN 'FAILED'
      WHEN NOT json_valid(body) THEN 'FAILED'
      WHEN json_extract_string(body, '$.status') = '000' THEN 'DONE'
      WHEN json_extract_string(body, '$.status') = '013' THEN 'NO_DATA'
      ELSE 'FAILED' END AS status,
    CASE WHEN body IS NULL THEN error
      WHEN NOT json_valid(body) THEN 'Non-JSON response (HTTP ' || coalesce(CAST(http_status AS VARCHAR), 'null') || ')'
      WHEN json_extract_string(body, '$.status') = '000' THEN NULL
      WHEN json_extract_string(body, '$.status') = '013' THEN json_extract_string(body, '$.message')
      ELSE concat_ws(':', json_extract_string(body, '$.status'), json_extract_string(body, '$.message')) END
      AS last_error
  FROM stmt_responses
), ordered AS (
  SELECT *,
    row_number() OVER (PARTITION BY corp_code, bsns_year, reprt_code, fs_div ORDER BY fetched_at DESC, resp_id DESC)
      AS rn,
    count_if(status = 'FAILED') OVER (PARTITION BY corp_code, bsns_year, reprt_code, fs_div) AS failed
  FROM attempts
), per_key AS (
  SELECT corp_code, bsns_year, reprt_code, fs_div, status, last_error, fetched_at, failed FROM ordered WHERE rn = 1
)
SELECT j.corp_code, j.bsns_year, j.reprt_code, j.fs_div,
  CASE WHEN p.corp_code IS NOT NULL THEN p.status ELSE j.status END AS status,
  CASE WHEN p.corp_code IS NOT NULL THEN p.last_error ELSE j.last_error END AS last_error,
  CAST(j.retry_cnt + coalesce(p.failed, 0) AS INTEGER) AS retry_cnt,
  CASE WHEN p.corp_code IS NOT NULL THEN p.fetched_at ELSE j.updated_at END AS updated_at
FROM jobs j LEFT JOIN per_key p
  ON j.corp_code = p.corp_code AND j.bsns_year = p.bsns_year AND j.reprt_code = p.reprt_code AND j.fs_div = p.fs_div
"""

BUILD_COLLECTION_GRID = """
WITH existing AS (
  SELECT * EXCLUDE rn FROM (
    SELECT *, row_number() OVER (PARTITION BY corp_code, bsns_year, reprt_code, fs_div ORDER BY updated_at, status)
      AS rn
    FROM collect_jobs
  ) WHERE rn = 1
), universe AS (
  SELECT corp_code FROM corp_master
  WHERE length(stock_code) = 6
    AND NOT (corp_name ILIKE '%스팩%' OR corp_name ILIKE '%SPAC%' OR corp_name ILIKE '%펀드%' OR corp_name ILIKE '%FUND%'
      OR corp_name ILIKE '%투자신탁%' OR corp_name ILIKE '%투자회사%' OR corp_name ILIKE '%리츠%'
      OR corp_name ILIKE '%REIT%' OR corp_name ILIKE '%특수목적%' OR corp_name ILIKE '%유동화%')
), cells AS (
  SELECT u.corp_code, CAST(y.y AS INTEGER) AS bsns_year, r.r AS reprt_code, f.f AS fs_div
  FROM universe u, range(2015, 2027) y(y), (VALUES ('11011'), ('11012'), ('11013'), ('11014')) r(r),
    (VALUES ('CFS'), ('OFS')) f(f)
)
SELECT corp_code, bsns_year, reprt_code, fs_div, status, last_error, retry_cnt, updated_at FROM existing
UNION ALL
SELECT c.corp_code, c.bsns_year, c.reprt_code, c.fs_div, 'PENDING', NULL, 0, CAST(NULL AS TIMESTAMP) FROM cells c
WHERE NOT EXISTS (SELECT 1 FROM existing e WHERE e.corp_code = c.corp_code AND e.bsns_year = c.bsns_year
                  AND e.reprt_code = c.reprt_code AND e.fs_div = c.fs_div)
"""

_OUTLIERS = """
ind_turnover AS (
  SELECT c.induty_code, median(m.revenue / m.assets) AS median_turnover
  FROM marts m LEFT JOIN corp_master c ON m.corp_code = c.corp_code
  WHERE m.revenue > 0 AND m.assets > 0 GROUP BY c.induty_code
),
outlier_rows AS (
  SELECT m.corp_code, m.fs_div, m.bsns_year, m.revenue,
    CASE WHEN t.median_turnover IS NULL OR t.median_turnover = 0 OR m.assets IS NULL OR m.assets = 0 THEN NULL
      ELSE (m.revenue / m.assets) / t.median_turnover END AS r
  FROM marts m LEFT JOIN corp_master c ON m.corp_code = c.corp_code
  LEFT JOIN ind_turnover t ON c.induty_code = t.induty_code
),
unit_factors AS (
  SELECT corp_code, bsns_year, correction_factor FROM (
    SELECT corp_code, fs_div, bsns_year,
      CASE WHEN r > 500 THEN 0.001 WHEN r < 0.002 THEN 1000.0 WHEN revenue > 1e15 THEN 0.000001 END
        AS correction_factor,
      row_number() OVER (PARTITION BY corp_code, bsns_year ORDER BY fs_div) AS rn
    FROM outlier_rows WHERE r > 500 OR r < 0.002 OR revenue > 1e15
  ) WHERE rn = 1
)
"""

_BACKLOG = f"""
backlog_latest AS (
  SELECT corp_code, bsns_year,
    CASE WHEN json_valid(result_json) THEN json_extract_string(result_json, '$.backlog') END AS b
  FROM (
    SELECT *, row_number() OVER (PARTITION BY corp_code, bsns_year ORDER BY produced_at DESC, rcept_no DESC) AS rn
    FROM backlog_results
  ) WHERE rn = 1
),
backlog_amounts AS (SELECT corp_code, bsns_year, {_parse_number('b')} AS backlog_amt FROM backlog_latest)
"""

_TOP = """
latest_rows AS (
  SELECT corp_code, fs_div, bsns_year AS year, combined_score FROM yearly
  WHERE bsns_year = (SELECT max(bsns_year) FROM yearly)
),
one_basis AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY corp_code ORDER BY fs_div) AS rn FROM latest_rows)
  WHERE rn = 1
),
top_rows AS (
  SELECT CAST(row_number() OVER (ORDER BY combined_score DESC, corp_code) AS INTEGER) AS rank,
    corp_code, fs_div, year, combined_score
  FROM one_basis ORDER BY combined_score DESC, corp_code LIMIT 20
),
newest_annual AS (
  SELECT corp_code, rcept_no FROM (
    SELECT corp_code, rcept_no,
      row_number() OVER (PARTITION BY corp_code ORDER BY rcept_dt DESC NULLS LAST, rcept_no DESC NULLS LAST) AS rn
    FROM filings WHERE contains(report_nm, '사업보고서')
  ) WHERE rn = 1
),
top AS (
  SELECT t.rank, t.corp_code, t.fs_div, t.year, t.combined_score, c.corp_name, n.rcept_no, s.summary_json,
    f.correction_factor, b.backlog_amt
  FROM top_rows t
  LEFT JOIN corp_master c ON t.corp_code = c.corp_code
  LEFT JOIN newest_annual n ON t.corp_code = n.corp_code
  LEFT JOIN latest_summary s ON n.rcept_no = s.rcept_no
  LEFT JOIN unit_factors f ON t.corp_code = f.corp_code AND t.year = f.bsns_year
  LEFT JOIN backlog_amounts b ON t.corp_code = b.corp_code AND t.year = b.bsns_year
)
"""

TOP_COMPANIES = _with(_MARTS, _LABELLED, _CASH, _POWER, _YEARLY, _OUTLIERS, _BACKLOG, _FILINGS, _LATEST_SUMMARY,
                      _TOP) + "SELECT * FROM top"

FACTSHEET_SERIES = _with(_MARTS, _LABELLED, _CASH, _POWER, _YEARLY, _OUTLIERS, _BACKLOG, _FILINGS, _LATEST_SUMMARY,
                         _TOP, _NON_RECURRING) + """
SELECT y.corp_code, y.fs_div, y.bsns_year, y.total_score, y.buffett_total_score, y.combined_score, y.roe, y.opm,
  y.owner_earnings, y.fcf_margin, c.capex_total, m.revenue, m.net_income, a.adj_net_income
FROM yearly y
JOIN (SELECT DISTINCT corp_code, fs_div FROM top) t ON y.corp_code = t.corp_code AND y.fs_div = t.fs_div
LEFT JOIN cash c ON y.corp_code = c.corp_code AND y.fs_div = c.fs_div AND y.bsns_year = c.bsns_year
LEFT JOIN marts m ON y.corp_code = m.corp_code AND y.fs_div = m.fs_div AND y.bsns_year = m.bsns_year
LEFT JOIN adjusted a ON y.corp_code = a.corp_code AND y.fs_div = a.fs_div AND y.bsns_year = a.bsns_year
"""

METRICS_BY_LABEL = _with(_LABELLED) + """
, label_counts AS (
  SELECT account_std, count(*) AS cnt FROM labelled
  WHERE reprt_code = '11011' AND amount IS NOT NULL AND account_std IS NOT NULL GROUP BY account_std
), metric_keys(metric, pat) AS (VALUES
  ('revenue', '(?i)(매출|수익|Revenue|Sales)'),
  ('op_income', '(?i)(영업이익|Operating|op income|OP_INCOME)'),
  ('equity', '(?i)(자본총계|총자본|Equity)'),
  ('assets', '(?i)(자산총계|총자산|Assets)'),
  ('liabilities', '(?i)(부채총계|총부채|Liabilities)'),
  ('net_income', '(?i)(순이익|Net Income|NET_INCOME)')
), label_map AS (
  SELECT c.account_std, list(k.metric) AS metrics
  FROM label_counts c JOIN metric_keys k ON regexp_matches(c.account_std, k.pat) GROUP BY c.account_std
), by_label AS (
  SELECT l.corp_code, l.fs_div, l.bsns_year,
    max(CASE WHEN list_contains(m.metrics, 'revenue') THEN l.amount END) AS revenue,
    max(CASE WHEN list_contains(m.metrics, 'op_income') THEN l.amount END) AS op_income,
    max(CASE WHEN list_contains(m.metrics, 'net_income') THEN l.amount END) AS net_income,
    max(CASE WHEN list_contains(m.metrics, 'assets') THEN l.amount END) AS assets,
    max(CASE WHEN list_contains(m.metrics, 'liabilities') THEN l.amount END) AS liabilities,
    max(CASE WHEN list_contains(m.metrics, 'equity') THEN l.amount END) AS equity
  FROM labelled l LEFT JOIN label_map m ON l.account_std = m.account_std
  WHERE l.reprt_code = '11011' AND l.amount IS NOT NULL
  GROUP BY l.corp_code, l.fs_div, l.bsns_year
), label_ratios AS (
  SELECT *,
    CASE WHEN equity IS NULL OR equity = 0 THEN NULL ELSE net_income / equity END AS roe,
    CASE WHEN revenue IS NULL OR revenue = 0 THEN NULL ELSE op_income / revenue END AS opm,
    CASE WHEN assets IS NULL OR assets = 0 THEN NULL ELSE liabilities / assets END AS debt_ratio,
    lag(revenue) OVER w AS p_rev, lag(op_income) OVER w AS p_op, lag(net_income) OVER w AS p_ni
  FROM by_label WINDOW w AS (PARTITION BY corp_code, fs_div ORDER BY bsns_year)
)
SELECT corp_code, fs_div, bsns_year, revenue, op_income, net_income, assets, liabilities, equity, roe, opm, debt_ratio,
  CASE WHEN p_rev IS NULL OR p_rev = 0 THEN NULL ELSE (revenue - p_rev) / p_rev END AS yoy_revenue,
  CASE WHEN p_op IS NULL OR p_op = 0 THEN NULL ELSE (op_income - p_op) / p_op END AS yoy_op_income,
  CASE WHEN p_ni IS NULL OR p_ni = 0 THEN NULL ELSE (net_income - p_ni) / p_ni END AS yoy_net_income
FROM label_ratios
"""

UNIT_CORRECTION = _with(_MARTS, _OUTLIERS) + """
SELECT b.corp_code, b.bsns_year, b.reprt_code, b.fs_div, b.sj_div, b.account_nm,
  b.amount * coalesce(f.correction_factor, 1.0) AS amount, b.account_std
FROM fin_lines b LEFT JOIN unit_factors f ON b.corp_code = f.corp_code AND b.bsns_year = f.bsns_year
WHERE b.amount IS NOT NULL
"""

CAPEX_MAPPING_AUDIT = """
WITH plant_names AS (
  SELECT account_nm AS name, count(*) AS cnt FROM fin_lines
  WHERE sj_div = 'CF' AND (contains(account_nm, '유형자산') OR contains(account_nm, '무형자산'))
  GROUP BY account_nm ORDER BY cnt DESC, account_nm LIMIT 30
), relabelled AS (
  SELECT CASE
      WHEN account_nm ILIKE '%유형자산%취득%' THEN 'CAPEX_유형자산'
      WHEN account_nm ILIKE '%무형자산%취득%' THEN 'CAPEX_무형자산'
      WHEN account_nm ILIKE '%건설중%' THEN '유형자산_건설중'
      WHEN account_nm ILIKE '%설비%투자%' THEN '설비투자'
      WHEN account_nm ILIKE '%기계%취득%' THEN '기계장치취득'
      WHEN account_nm ILIKE '%영업활동%현금%' THEN '영업활동현금흐름'
      WHEN account_nm ILIKE '%감가상각%' THEN '감가상각비'
      WHEN account_nm ILIKE '%순이익%' THEN '당기순이익'
      WHEN account_nm ILIKE '%매출액%' THEN '매출액'
    END AS label
  FROM fin_lines
)
SELECT 'names' AS stage, name, cnt FROM plant_names
UNION ALL
SELECT 'rules', pattern, count(*) FROM account_rules WHERE starts_with(account_std, 'CAPEX') GROUP BY pattern
UNION ALL
SELECT 'labelled', label, count(*) FROM relabelled WHERE starts_with(label, 'CAPEX') GROUP BY label
"""

REJECTED_FILING_PAGES = """
SELECT fetch_id, bgn_de, end_de, page_no, fetched_at,
  CASE WHEN json_valid(body) THEN json_extract_string(body, '$.status') END AS status,
  CASE WHEN json_valid(body) THEN json_extract_string(body, '$.message') END AS message
FROM filing_pages
WHERE NOT json_valid(body) OR coalesce(json_extract_string(body, '$.status'), '') <> '000'
"""

EARNING_POWER_NARRATIVE = _with(_MARTS, _LABELLED, _CASH, _POWER) + """
, rounded AS (
  SELECT corp_code, fs_div, CAST(start_year AS VARCHAR) || '~' || CAST(end_year AS VARCHAR) AS period,
    sign(avg_owner_earnings) * floor(abs(avg_owner_earnings) + 0.5) + 0.0 AS avg_owner_earnings,
    sign(avg_fcf) * floor(abs(avg_fcf) + 0.5) + 0.0 AS avg_fcf,
    sign(positive_owner_ratio) * floor(abs(positive_owner_ratio) * 100 + 0.5) / 100 + 0.0 AS positive_owner_ratio,
    sign(avg_fcf_margin) * floor(abs(avg_fcf_margin) * 1000 + 0.5) / 1000 + 0.0 AS avg_fcf_margin,
    sign(avg_capex_intensity) * floor(abs(avg_capex_intensity) * 1000 + 0.5) / 1000 + 0.0 AS avg_capex_intensity,
    sign(std_roe) * floor(abs(std_roe) * 1000 + 0.5) / 1000 + 0.0 AS std_roe,
    CASE WHEN avg_capex_intensity IS NULL THEN NULL WHEN avg_capex_intensity < 0.08 THEN 'low'
      WHEN avg_capex_intensity < 0.15 THEN 'moderate' ELSE 'high' END AS capex_band,
    CASE WHEN std_roe IS NULL THEN NULL WHEN std_roe < 0.05 THEN 'very stable' WHEN std_roe < 0.10 THEN 'stable'
      ELSE 'volatile' END AS roe_band,
    CASE WHEN avg_fcf_margin IS NULL THEN NULL WHEN avg_fcf_margin > 0.1 THEN 'strong' ELSE 'limited' END AS fcf_band
  FROM power
)
SELECT *,
  'Over ' || period || ' the company kept positive owner earnings in '
    || format('{:,.0f}', positive_owner_ratio * 100) || '% of its years, with ' || fcf_band
    || ' free cash flow (average margin ' || format('{:,.3f}', avg_fcf_margin) || '), ' || capex_band
    || ' capital intensity (' || format('{:,.3f}', avg_capex_intensity) || ' of revenue) and ' || roe_band
    || ' returns on equity (standard deviation ' || format('{:,.3f}', std_roe) || ').' AS sentence
FROM rounded
"""

STATEMENT_REVISIONS = _with(_STATEMENT_ITEMS) + f"""
, latest AS (
  SELECT *, {_parse_number('amount_text')} AS reply_amount,
    row_number() OVER (PARTITION BY corp_code, bsns_year, reprt_code, fs_div, sj_div, account_nm
                       ORDER BY fetched_at DESC, resp_id DESC, pos) AS rn
  FROM stmt_items
)
SELECT DISTINCT f.corp_code, f.bsns_year, f.reprt_code, f.fs_div, f.sj_div, f.account_nm, f.amount AS stored_amount,
  n.reply_amount, n.reply_amount - f.amount AS difference, n.resp_id, n.fetched_at
FROM fin_lines f JOIN latest n USING (corp_code, bsns_year, reprt_code, fs_div, sj_div, account_nm)
WHERE n.rn = 1 AND f.amount IS DISTINCT FROM n.reply_amount
"""

RULE_AUDIT = """
WITH names AS (
  SELECT account_nm, count(*) AS n, count(*) FILTER (account_std IS NULL) AS unlabelled FROM fin_lines GROUP BY account_nm
), hits AS (
  SELECT r.account_std, r.pattern, r.rule_order, n.n, n.unlabelled,
    row_number() OVER (PARTITION BY n.account_nm ORDER BY r.rule_order, r.account_std, r.pattern) AS place
  FROM names n JOIN (SELECT DISTINCT * FROM account_rules WHERE match_type = 'LIKE') r ON n.account_nm ILIKE r.pattern
), counted AS (
  SELECT account_std, pattern, rule_order, sum(n) AS matched, sum(n) FILTER (place = 1) AS firsts,
    sum(unlabelled) FILTER (place = 1) AS labelled
  FROM hits GROUP BY ALL
)
SELECT r.account_std, r.match_type, r.pattern, r.rule_order, CAST(coalesce(matched, 0) AS BIGINT) AS matched_rows,
  CAST(coalesce(firsts, 0) AS BIGINT) AS first_rows, CAST(coalesce(labelled, 0) AS BIGINT) AS labelled_rows
FROM account_rules r LEFT JOIN counted c ON r.match_type = 'LIKE' AND r.account_std = c.account_std
  AND r.pattern = c.pattern AND r.rule_order = c.rule_order
"""

PEER_COMPARISON = _with(_MARTS, _LABELLED, _CASH) + """
, own AS (
  SELECT c.corp_code, c.fs_div, c.bsns_year, c.induty_code, m.roe, m.opm, c.fcf_margin, c.capex_intensity
  FROM cash c LEFT JOIN marts m USING (corp_code, fs_div, bsns_year) WHERE c.induty_code <> ''
)
SELECT corp_code, fs_div, bsns_year, induty_code, count(*) OVER p AS peers, roe, median(roe) OVER p AS median_roe,
  opm, median(opm) OVER p AS median_opm, fcf_margin, median(fcf_margin) OVER p AS median_fcf_margin,
  capex_intensity, median(capex_intensity) OVER p AS median_capex_intensity
FROM own WINDOW p AS (PARTITION BY induty_code, bsns_year)
"""

RESTATED_LEDGER = _with(_STATEMENT_ITEMS) + f"""
, merged AS ({INGEST_STATEMENTS}), latest AS (
  SELECT *, {_parse_number('amount_text')} AS reply_amount, row_number() OVER (
    PARTITION BY corp_code, bsns_year, reprt_code, fs_div, sj_div, account_nm ORDER BY fetched_at DESC, resp_id DESC, pos) AS rn
  FROM stmt_items
)
SELECT corp_code, bsns_year, reprt_code, fs_div, sj_div, account_nm, coalesce(n.reply_amount, m.amount) AS amount,
  m.account_std, m.amount AS previous_amount, coalesce(n.reply_amount, m.amount) IS DISTINCT FROM m.amount AS restated
FROM merged m LEFT JOIN (SELECT * FROM latest WHERE rn = 1) n
  USING (corp_code, bsns_year, reprt_code, fs_div, sj_div, account_nm)
"""

TRAILING_YEAR = """
WITH reports AS (
  SELECT corp_code, fs_div, bsns_year, reprt_code,
    max(CASE WHEN contains(account_nm, '매출') OR contains(account_nm, '수익') THEN amount END) AS revenue,
    max(CASE WHEN contains(account_nm, '영업이익') THEN amount END) AS op_income,
    max(CASE WHEN contains(account_nm, '순이익') THEN amount END) AS net_income,
    max(CASE WHEN contains(account_nm, '자본총계') OR contains(account_nm, '자기자본') THEN amount END) AS equity
  FROM fin_lines WHERE amount IS NOT NULL AND reprt_code IN ('11013', '11012', '11014', '11011')
  GROUP BY ALL
), x AS (
  SELECT r.*, CASE r.reprt_code WHEN '11013' THEN 1 WHEN '11012' THEN 2 WHEN '11014' THEN 3 ELSE 4 END AS place,
    CASE WHEN r.reprt_code = '11011' THEN r.revenue ELSE r.revenue + a.revenue - s.revenue END AS revenue_12m,
    CASE WHEN r.reprt_code = '11011' THEN r.op_income ELSE r.op_income + a.op_income - s.op_income END AS op_income_12m,
    CASE WHEN r.reprt_code = '11011' THEN r.net_income ELSE r.net_income + a.net_income - s.net_income END AS net_income_12m
  FROM reports r
  LEFT JOIN reports a ON a.corp_code = r.corp_code AND a.fs_div = r.fs_div AND a.bsns_year = r.bsns_year - 1 AND a.reprt_code = '11011'
  LEFT JOIN reports s ON s.corp_code = r.corp_code AND s.fs_div = r.fs_div AND s.bsns_year = r.bsns_year - 1 AND s.reprt_code = r.reprt_code
)
SELECT corp_code, fs_div, bsns_year, reprt_code, revenue_12m, op_income_12m, net_income_12m, equity,
  op_income_12m / nullif(revenue_12m, 0) AS opm_12m, net_income_12m / nullif(equity, 0) AS roe_12m,
  row_number() OVER (PARTITION BY corp_code, fs_div ORDER BY bsns_year DESC, place DESC) = 1 AS latest
FROM x
"""

MISSING_FIGURE_NAMES = _with(_MARTS) + """
, f AS (
  SELECT corp_code, fs_div, bsns_year, unnest([
    {'figure': 'revenue', 'sj': 'IS', 'v': revenue}, {'figure': 'op_income', 'sj': 'IS', 'v': op_income},
    {'figure': 'net_income', 'sj': 'IS', 'v': net_income}, {'figure': 'assets', 'sj': 'BS', 'v': assets},
    {'figure': 'liabilities', 'sj': 'BS', 'v': liabilities}, {'figure': 'equity', 'sj': 'BS', 'v': equity}]) AS x
  FROM marts
), names AS (
  SELECT DISTINCT corp_code, fs_div, bsns_year, sj_div, account_nm FROM fin_lines WHERE reprt_code = '11011' AND amount IS NOT NULL
), lacking AS (SELECT x.figure AS figure, count(*) AS n FROM f WHERE x.v IS NULL GROUP BY ALL)
SELECT x.figure AS figure, account_nm, count_if(x.v IS NULL) AS without_figure, count_if(x.v IS NOT NULL) AS with_figure,
  any_value(l.n) AS all_without
FROM f JOIN names n ON f.corp_code = n.corp_code AND f.fs_div = n.fs_div AND f.bsns_year = n.bsns_year AND n.sj_div = x.sj
JOIN lacking l ON l.figure = x.figure
GROUP BY x.figure, account_nm HAVING count_if(x.v IS NULL) > 0
"""

MISSING_STATEMENTS = _with(_FILINGS) + f"""
, merged AS ({INGEST_STATEMENTS}), jobs AS ({UPDATE_COLLECTION_JOBS}), annual AS (
  SELECT corp_code, rcept_no, rcept_dt, try_cast(regexp_extract(report_nm, '사업보고서\\s*\\(([0-9]{{4}})\\.[0-9]{{2}}\\)', 1) AS INTEGER) AS bsns_year
  FROM filings WHERE corp_code IS NOT NULL
)
SELECT corp_code, bsns_year, max(struct_pack(d := rcept_dt, n := rcept_no)).n AS rcept_no, max(rcept_dt) AS rcept_dt,
  (SELECT max(status) FROM jobs j WHERE j.corp_code = a.corp_code AND j.bsns_year = a.bsns_year AND reprt_code = '11011' AND fs_div = 'CFS') AS cfs_status,
  (SELECT max(status) FROM jobs j WHERE j.corp_code = a.corp_code AND j.bsns_year = a.bsns_year AND reprt_code = '11011' AND fs_div = 'OFS') AS ofs_status
FROM annual a
WHERE bsns_year >= 2015 AND (corp_code, bsns_year) NOT IN (SELECT (corp_code, bsns_year) FROM merged WHERE reprt_code = '11011')
GROUP BY corp_code, bsns_year
"""

FILING_VERSIONS = _with(_FILINGS) + """
, parts AS (
  SELECT corp_code, rcept_no, rcept_dt, regexp_extract(report_nm,
    '^\\s*((?:\\[[^\\]]*\\]\\s*)*)(사업보고서|반기보고서|분기보고서)\\s*\\(([0-9]{4}\\.[0-9]{2})\\)\\s*$', ['tags', 'report', 'period']) AS p
  FROM filings WHERE corp_code IS NOT NULL AND rcept_dt IS NOT NULL
), v AS (
  SELECT corp_code, p.report AS report, p.period AS period, count(*) AS versions, min((rcept_dt, rcept_no)) AS a,
    max((rcept_dt, rcept_no)) AS b, bool_or(p.tags = '') AS original_loaded
  FROM parts WHERE p.report <> '' GROUP BY ALL
)
SELECT corp_code, report, period, versions, a[2] AS first_rcept_no, b[2] AS current_rcept_no,
  CAST(try_strptime(b[1], '%Y%m%d')::DATE - try_strptime(a[1], '%Y%m%d')::DATE AS INTEGER) AS days, original_loaded
FROM v
"""
