"""Physical plans of the ledger-scale operators: JVM only, no single-partition exchange, pruned scans."""

from __future__ import annotations

import os

import pytest

from ledgerscope import tables
from ledgerscope.operators import accounts, cash, marts
from ledgerscope.sources import statements

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def landed(spark, data_root):
    return tables.Tables(spark, os.path.join(data_root, "sf0.01"))


def _operators(t):
    labelled = accounts.standardize_accounts(t.fin_lines, t.account_rules)
    return {
        "standardize": labelled,
        "marts": marts.financial_marts(t.fin_lines),
        "components": cash.cash_components(labelled, t.corp_master),
        "non_recurring": marts.non_recurring_items(t.fin_lines),
        "merge": statements.merge_into_ledger(t.fin_lines, t.stmt_responses),
    }


def test_ledger_plans_stay_in_the_jvm_and_partitioned(landed):
    for name, df in _operators(landed).items():
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), name
        assert "SinglePartition" not in plan, name


def test_annual_filter_and_columns_reach_the_scan(landed):
    plan = _plan(marts.financial_marts(landed.fin_lines))
    assert "PushedFilters: [IsNotNull(reprt_code), EqualTo(reprt_code,11011), IsNotNull(amount)]" in plan
    assert "sj_div" not in plan.split("ReadSchema:")[1].split("\n")[0]
