"""Hand-worked quintile scores with a tie and a missing value, which tell the two directions apart."""

from __future__ import annotations

import pytest

from ledgerscope.operators import scoring

CORPS = ["1", "2", "3", "4", "5"]
VALUES = [10.0, 10.0, None, 5.0, 1.0]
#: Descending, missing last, the first tile scoring 5; ascending, missing last, the first tile scoring 1.
HIGH, LOW = [5, 4, 1, 3, 2], [3, 4, 5, 2, 1]


def table(spark, names, rows):
    return spark.createDataFrame(rows, "corp_code string, fs_div string, " + names)


def by_corp(df, *columns):
    rows = {r["corp_code"]: tuple(r[c] for c in columns) for r in df.collect()}
    return [rows[c] for c in sorted(rows)]


def test_quality_ranks_within_the_year(spark):
    inputs = ["roe", "opm", "debt_ratio", "yoy_revenue", "yoy_net_income"]
    rows = [(c, "CFS", 2024, *[v] * 5) for c, v in zip(CORPS, VALUES)] + [("1", "CFS", 2023, *[99.0] * 5)]
    out = scoring.quality_score(table(spark, "bsns_year int, " + ", ".join(f"{c} double" for c in inputs), rows))
    scores = ["score_roe", "score_opm", "score_debt", "score_yoy_rev", "score_yoy_ni", "total_score"]
    expected = [(h, h, low, h, h, 4 * h + low) for h, low in zip(HIGH, LOW)]
    assert by_corp(out.filter("bsns_year = 2024"), *scores) == expected
    assert by_corp(out.filter("bsns_year = 2023"), *scores) == [(5, 5, 1, 5, 5, 21)]


def test_owner_score_takes_the_latest_year_only(spark):
    inputs = ["owner_earnings", "free_cash_flow", "fcf_margin", "cash_conversion", "capex_intensity"]
    rows = [(c, "CFS", 2024, *[v] * 5) for c, v in zip(CORPS, VALUES)] + [("1", "CFS", 2023, *[99.0] * 5)]
    out = scoring.owner_score(table(spark, "bsns_year int, " + ", ".join(f"{c} double" for c in inputs), rows))
    assert out.count() == 5
    scores = ["score_owner_earnings", "score_fcf_margin", "score_cash_conversion", "score_capex_intensity", "buffett_total_score"]
    assert by_corp(out, *scores) == [(h, h, h, low, 3 * h + low) for h, low in zip(HIGH, LOW)]


def test_earning_power_sums_six_scores(spark):
    inputs = [i for i in scoring.STAT_COLUMNS if i not in ("corp_code", "fs_div")]
    rows = [(c, "CFS", *[v] * len(inputs)) for c, v in zip(CORPS, VALUES)]
    out = scoring.earning_power_score(table(spark, ", ".join(f"{c} double" for c in inputs), rows))
    scores = ["score_owner_stability", "score_owner_level", "score_fcf", "score_cash_quality", "score_capex_light",
              "score_moat_stability", "earning_power_score"]
    assert by_corp(out, *scores) == [(h, h, h, h, low, low, 4 * h + 2 * low) for h, low in zip(HIGH, LOW)]


def test_yearly_scores_drop_rows_without_core_figures_before_ranking(spark):
    core = [10.0, 10.0, 7.0, 5.0, 1.0]
    marts = [(c, "CFS", 2024, v, v) for c, v in zip(CORPS, core)]
    marts += [("6", "CFS", 2024, 50.0, 50.0), ("7", "CFS", 2024, None, 50.0)]
    cash = [(c, "CFS", 2024, a, b, b) for c, a, b in zip(CORPS, core, VALUES)] + [("7", "CFS", 2024, 50.0, 50.0, 50.0)]
    out = scoring.yearly_scores(
        table(spark, "bsns_year int, roe double, opm double", marts),
        table(spark, "bsns_year int, owner_earnings double, fcf_margin double, capex_intensity double", cash),
        table(spark, "earning_power_score int", [("1", "CFS", 30)]),
    )
    assert by_corp(out, "total_score", "buffett_total_score") == [(10, 13), (8, 12), (6, 9), (4, 7), (2, 4)]
    assert [x for x, in by_corp(out, "combined_score")] == pytest.approx([0.92, 0.8, 0.6, 0.44, 0.24])
    assert by_corp(out, "earning_power_score") == [(30,), (None,), (None,), (None,), (None,)]
