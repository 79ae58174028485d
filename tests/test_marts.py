"""Hand-worked cases for the yearly, cash and adjusted marts, unit corrections and blends."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerscope.operators import cash, marts, scoring, units
from ledgerscope.tables import SCHEMAS

LEDGER = SCHEMAS["fin_lines"]


def ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER)


def row(corp, year, sj, name, amount, label=None, fs="CFS", report="11011"):
    return (corp, year, report, fs, sj, name, amount, label)


def test_revenue_is_max_by_name_but_sum_by_label(spark):
    rows = [row("00000001", 2024, "IS", "매출액", 100.0, "REVENUE"), row("00000001", 2024, "IS", "매출원가", 60.0, "REVENUE"),
            # An exact copy counts once in the label sum.
            row("00000001", 2024, "IS", "매출원가", 60.0, "REVENUE")]
    df = ledger(spark, rows)
    assert marts.metrics_by_name(df).first()["revenue"] == 100.0
    comp = cash.cash_components(df, spark.createDataFrame([], SCHEMAS["corp_master"])).first()
    assert comp["revenue"] == 160.0


def test_zero_equity_gives_null_roe_and_growth_keeps_sign(spark):
    rows = [row("00000002", 2019, "IS", "당기순이익", -100.0), row("00000002", 2021, "IS", "당기순이익", 50.0),
            row("00000002", 2021, "BS", "자본총계", 0.0), row("00000002", 2020, "IS", "매출액", 1.0, report="11012")]
    out = {r["bsns_year"]: r for r in marts.financial_marts(ledger(spark, rows)).collect()}
    assert sorted(out) == [2019, 2021]
    assert out[2021]["roe"] is None
    assert out[2021]["yoy_net_income"] == pytest.approx(-1.5)


def test_policy_thresholds_and_signed_capex(spark):
    comps = spark.createDataFrame(
        [("0000001%d" % i, "CFS", 2020 + i, "C10", 50.0, 10.0, None, 1000.0, -5.0 if i == 0 else None) for i in range(5)]
        + [("00000099", "CFS", 2020, None, 50.0, 10.0, None, 1000.0, -5.0)],
        "corp_code string, fs_div string, bsns_year int, induty_code string, cfo double, net_income double, "
        "depreciation double, revenue double, inv_ppe_acq double",
    )
    for c in cash.COMPONENT_COLUMNS[1:]:
        comps = comps.withColumn(c, F.lit(None).cast("double"))
    policy = cash.industry_capex_policy(comps)
    ppe = policy.filter(F.col("component") == "INV_PPE_ACQ").first()
    assert ppe["coverage"] == pytest.approx(0.2)
    assert ppe["med_intensity"] == pytest.approx(0.005)
    assert ppe["use_flag"] == 1
    mart = {(r["corp_code"], r["bsns_year"]): r for r in cash.cash_by_policy(comps, policy).collect()}
    assert mart[("00000010", 2020)]["free_cash_flow"] == 55.0
    assert mart[("00000099", 2020)]["free_cash_flow"] == 50.0
    assert mart[("00000099", 2020)]["invest_total"] == -5.0


def test_strict_and_broad_capex_when_absent(spark):
    df = ledger(spark, [row("00000003", 2024, "CF", "영업활동으로 인한 현금흐름", 50.0)])
    strict = cash.cash_strict(df).first()
    broad = cash.cash_broad(df).first()
    assert strict["capex_total"] == 0.0 and strict["free_cash_flow"] == 50.0
    assert broad["capex_total"] is None and broad["free_cash_flow"] == 50.0


def test_adjusted_income(spark):
    rows = [row("00000004", 2024, "IS", "당기순이익", 100.0), row("00000004", 2024, "IS", "유형자산처분이익", 20.0),
            row("00000004", 2024, "CIS", "금융자산평가손실", 10.0)]
    df = ledger(spark, rows)
    adj = marts.adjusted_metrics(marts.financial_marts(df), marts.non_recurring_items(df)).first()
    assert adj["adj_net_income"] == pytest.approx(76.6)
    assert adj["net_non_recurring"] == 30.0


def test_unit_outlier_thresholds(spark):
    m = spark.createDataFrame(
        [("0000000%d" % i, "CFS", 2024, rev, 1.0) for i, rev in enumerate([501.0, 500.0, 0.002, 0.001, 1.0])],
        "corp_code string, fs_div string, bsns_year int, revenue double, assets double",
    )
    companies = spark.createDataFrame([("0000000%d" % i, "x", "", "", "C1") for i in range(5)], SCHEMAS["corp_master"])
    turnover = spark.createDataFrame([("C1", 1.0)], "induty_code string, median_turnover double")
    got = {r["revenue"]: r["correction_factor"] for r in units.unit_outliers(m, companies, turnover).collect()}
    assert got == {501.0: 0.001, 0.001: 1000.0}


def test_one_factor_per_company_year_and_row_count_kept(spark):
    outliers = spark.createDataFrame(
        [("00000005", "OFS", 2024, 1000.0), ("00000005", "CFS", 2024, 0.001)],
        "corp_code string, fs_div string, bsns_year int, correction_factor double",
    )
    factors = units.correction_factors(outliers)
    assert [tuple(r) for r in factors.collect()] == [("00000005", 2024, 0.001)]
    base = ledger(spark, [row("00000005", 2024, "IS", "매출액", 1000.0, fs=f) for f in ("CFS", "OFS")])
    out = units.apply_corrections(base, factors).collect()
    assert len(out) == 2 and all(r["amount"] == pytest.approx(1.0) for r in out)


def test_blend_normalises_by_maximum(spark):
    quality = spark.createDataFrame([("A", "CFS", 2024, 20), ("B", "CFS", 2024, 25)],
                                    "corp_code string, fs_div string, bsns_year int, total_score int")
    owner = spark.createDataFrame([("B", "CFS", 2024, 10)],
                                  "corp_code string, fs_div string, bsns_year int, buffett_total_score int")
    names = spark.createDataFrame([], SCHEMAS["corp_master"])
    got = {r["corp_code"]: r["combined_score"] for r in scoring.blend_scores(quality, owner, names).collect()}
    assert got == {"A": pytest.approx(0.4), "B": pytest.approx(1.0)}


def test_earning_power_needs_five_rows_and_uses_ten(spark):
    rows = []
    for corp, n in (("A", 4), ("B", 5), ("C", 12)):
        rows += [(corp, "CFS", 2010 + y, 1.0, 1.0, 0.1, 0.1, 1.0) for y in range(n)]
    c = spark.createDataFrame(rows, "corp_code string, fs_div string, bsns_year int, owner_earnings double, "
                                    "free_cash_flow double, fcf_margin double, capex_intensity double, cash_conversion double")
    m = c.select("corp_code", "fs_div", "bsns_year", F.lit(0.1).alias("roe"), F.lit(0.2).alias("opm"))
    got = {r["corp_code"]: r for r in scoring.earning_power_stats(c, m).collect()}
    assert sorted(got) == ["B", "C"]
    assert got["B"]["years_used"] == 5 and got["C"]["years_used"] == 10
    assert got["C"]["start_year"] == 2012 and got["C"]["positive_owner_ratio"] == 1.0


def test_options_abs_capex_reports_and_statements(spark):
    comps = spark.createDataFrame(
        [("00000010", "CFS", 2020, "C10", 50.0, 10.0, None, 1000.0, -5.0)],
        "corp_code string, fs_div string, bsns_year int, induty_code string, cfo double, net_income double, "
        "depreciation double, revenue double, inv_ppe_acq double",
    )
    for c in cash.COMPONENT_COLUMNS[1:]:
        comps = comps.withColumn(c, F.lit(None).cast("double"))
    policy = spark.createDataFrame([("C10", "INV_PPE_ACQ", 1.0, 0.005, 1)],
                                   "induty_code string, component string, coverage double, med_intensity double, use_flag int")
    assert cash.cash_by_policy(comps, policy).first()["free_cash_flow"] == 55.0
    assert cash.cash_by_policy(comps, policy, abs_capex=True).first()["free_cash_flow"] == 45.0

    rows = [row("00000006", 2024, "IS", "유형자산처분이익", 20.0), row("00000006", 2024, "IS", "잡이익", 5.0, report="11012"),
            row("00000006", 2024, "IS", "당기순이익", 7.0), row("00000006", 2024, "CF", "당기순이익", 9.0)]
    df = ledger(spark, rows)
    assert marts.non_recurring_items(df).first()["non_recurring_gain"] == 25.0
    assert marts.non_recurring_items(df, reports=["11011"]).first()["non_recurring_gain"] == 20.0
    assert marts.metrics_by_name(df).first()["net_income"] == 9.0
    assert marts.metrics_by_name(df, statements={"net_income": ["IS"]}).first()["net_income"] == 7.0
