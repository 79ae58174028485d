"""Jobs that compare two states of the ledger, against the single-state SQL statements run over each state."""

from __future__ import annotations

import os

import duckdb
import pytest

from ledgerscope.plans import marts, refresh, sql_statements
from ledgerscope.plans.run import Run
from ledgerscope.tables import SCHEMAS
from tests.compare import assert_same_rows, duckdb_rows


def _folder_with(data_dir: str, new_dir, table: str, sql: str) -> str:
    """A folder with the same tables, but ``table`` as the statement returns it."""
    con = duckdb.connect()
    for t in SCHEMAS:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        if t != table:
            os.symlink(path, new_dir / f"{t}.parquet")
    con.execute(f"COPY ({sql}) TO '{new_dir / table}.parquet' (FORMAT parquet)")
    return str(new_dir)


def _scores(data_dir: str) -> dict:
    cols, rows = duckdb_rows(data_dir, sql_statements.YEARLY_SCORES)
    rows = [dict(zip(cols, r)) for r in rows]
    return {(r["corp_code"], r["fs_div"], r["bsns_year"]): r for r in rows}


def test_nightly_refresh_reports_changed_scores_once(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.01")
    old, new = _scores(data_dir), _scores(_folder_with(data_dir, tmp_path, "fin_lines", sql_statements.INGEST_STATEMENTS))
    totals = lambda r: r and (r["total_score"], r["buffett_total_score"])
    want = {k: "new" if k not in old else "dropped" if k not in new else "changed"
            for k in old.keys() | new.keys() if totals(old.get(k)) != totals(new.get(k))}
    tables = str(tmp_path / "lasting")
    first = refresh.nightly_refresh(spark, data_dir, Run(spark, data_dir, table_dir=tables))
    assert {(r.corp_code, r.fs_div, r.bsns_year): r.change for r in first.collect()} == want
    again = Run(spark, data_dir, table_dir=tables)
    assert refresh.nightly_refresh(spark, data_dir, again).count() == 0
    assert spark.read.parquet(os.path.join(again.out_dir, "new_statement_rows")).count() == 0


def test_correction_impact_sets_both_scores_side_by_side(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.01")
    old, new = _scores(data_dir), _scores(_folder_with(data_dir, tmp_path, "fin_lines", sql_statements.UNIT_CORRECTION))
    want = {k: tuple(s.get(k, {}).get(c) for c in ("combined_score", "earning_power_score") for s in (old, new))
            for k in old.keys() | new.keys()}
    rows = refresh.correction_impact(spark, data_dir).collect()
    got = {(r.corp_code, r.fs_div, r.bsns_year): (r.combined_score, r.corrected_combined_score,
            r.earning_power_score, r.corrected_earning_power_score) for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want if None not in want[k])
    assert all(r.moved == (r.combined_score != r.corrected_combined_score) for r in rows)


def test_collection_run_shows_what_each_job_delivered(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.01")
    grid = _folder_with(data_dir, tmp_path, "collect_jobs", sql_statements.BUILD_COLLECTION_GRID)
    key = "corp_code, bsns_year, reprt_code, fs_div"
    cols, want = duckdb_rows(grid, f"""
        SELECT j.*, coalesce(a.n, 0) AS attempts, coalesce(l.n, 0) AS ledger_rows
        FROM ({sql_statements.UPDATE_COLLECTION_JOBS}) j
        LEFT JOIN (SELECT {key}, count(*) AS n FROM stmt_responses GROUP BY ALL) a USING ({key})
        LEFT JOIN (SELECT {key}, count(*) AS n FROM ({sql_statements.INGEST_STATEMENTS}) GROUP BY ALL) l USING ({key})""")
    df = refresh.collection_run(spark, data_dir)
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], want, cols)
