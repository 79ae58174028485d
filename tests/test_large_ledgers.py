"""What keeps time, shuffles and memory in step with the ledger. All rows and replies are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import DataFrameWriter

from ledgerscope import lasting, workspace
from ledgerscope.operators import cash, coverage, quality
from ledgerscope.plans import ingest
from ledgerscope.plans.run import Run
from ledgerscope.sources import statements
from ledgerscope.tables import SCHEMAS

DAY = dt.datetime(2026, 1, 1)


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _replies(spark, *amounts):
    body = lambda x: json.dumps({"status": "000", "list": [{"sj_div": "IS", "account_nm": "sales", "thstrm_amount": x}]})
    rows = [(i, f"c{i}", 2024, "11011", "CFS", i, 200, body(x), None, DAY) for i, x in enumerate(amounts)]
    return spark.createDataFrame(rows, SCHEMAS["stmt_responses"])


def _ledger(spark, companies: int):
    rows = [(f"c{i}", 2024, "11011", "CFS", "IS", name, 1.0, None) for i in range(companies) for name in ("sales", "cost")]
    return spark.createDataFrame(rows + rows[:3], SCHEMAS["fin_lines"])


def test_a_reply_is_parsed_once(spark):
    items = statements.statement_items(_replies(spark, "1", "2"))
    assert _plan(items).count("parseJson(concat(") == 1
    assert sorted(r.amount_text for r in items.collect()) == ["1", "2"]


def test_restating_joins_only_lines_of_restated_reports(spark):
    ledger = _ledger(spark, 30).distinct()
    changes = workspace.materialize(statements.restated_amounts(ledger, _replies(spark, "1", "7")), "changes")
    got = statements.with_restatements(ledger, changes)
    assert "Join LeftSemi" in _plan(got) and "Join LeftAnti" in _plan(got)
    assert got.count() == 60
    assert [(r.corp_code, r.account_nm, r.amount, r.previous_amount) for r in got.filter("restated").collect()] == [("c1", "sales", 7.0, 1.0)]


def test_revisions_join_only_lines_of_replied_reports(spark):
    got = statements.statement_revisions(_ledger(spark, 30), _replies(spark, "1", "7"))
    assert "Join LeftSemi" in _plan(got)
    assert [(r.corp_code, r.stored_amount, r.reply_amount) for r in got.collect()] == [("c1", 1.0, 7.0)]


def test_the_profile_is_dealt_out_by_key(spark, monkeypatch):
    monkeypatch.setattr(workspace, "TASK_ROWS", 10)
    got = quality.completeness_profile(_ledger(spark, 30))
    assert "RepartitionByExpression" in _plan(got) and ", 7" in _plan(got)
    assert (got.first()["rows"], got.first()["distinct_keys"]) == (63, 60)


def test_the_landed_ledger_is_dealt_out_by_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "TASK_ROWS", 10)
    _ledger(spark, 30).write.parquet(f"{tmp_path}/fin_lines.parquet")
    _replies(spark, "1", "7").write.parquet(f"{tmp_path}/stmt_responses.parquet")
    assert ingest.ingest_statements(spark, str(tmp_path), Run(spark, str(tmp_path), table_dir=f"{tmp_path}/tables")).count() == 60
    files = [n for _, _, names in os.walk(f"{tmp_path}/tables/fin_lines") for n in names if n.endswith(".parquet")]
    assert len(files) > 3


def test_the_landed_ledger_is_read_by_as_many_tasks_as_it_is_dealt_to(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "TASK_ROWS", 1)
    _ledger(spark, 30).repartition(70).write.parquet(f"{tmp_path}/fin_lines.parquet")
    _replies(spark, "1", "7").write.parquet(f"{tmp_path}/stmt_responses.parquet")
    readers, append = [], lasting.LastingTables.append

    def counted(self, name, rows, partition_by=None):
        readers.append(spark.read.parquet(f"{tmp_path}/fin_lines.parquet").rdd.getNumPartitions())
        return append(self, name, rows, partition_by)

    monkeypatch.setattr(lasting.LastingTables, "append", counted)
    # Small files are packed into one split unless opening them counts for nothing.
    with workspace.setting(spark, "spark.sql.files.openCostInBytes", "1"):
        assert ingest.ingest_statements(spark, str(tmp_path)).count() == 60
    assert readers[0] > 3 * spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_years_are_written_side_by_side(spark, tmp_path, monkeypatch):
    name, settings, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    before = spark.conf.get(name)

    def noted(self, *args, **kwargs):
        settings.append(int(spark.conf.get(name)))
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    monkeypatch.setattr(lasting, "OPEN_PARTITIONS", 3)  # more years than that are sorted, and none is lost
    store = lasting.LastingTables(spark, str(tmp_path))
    rows = lambda factor, years: [(f"c{i}", y, float(i * factor)) for i in range(20) for y in years]
    table = lambda rows: spark.createDataFrame(rows, "corp_code string, bsns_year int, amount double").coalesce(1)
    told = lambda df: sorted((tuple(r) for r in df.select("corp_code", "bsns_year", "amount").collect()), key=str)
    stored = store.append("lines", table(rows(1, [*range(2015, 2021), None])), ["bsns_year"])
    assert told(stored) == sorted(rows(1, [*range(2015, 2021), None]), key=str)
    stored = store.replace_partitions("lines", table(rows(2, range(2017, 2021))), ["bsns_year"])
    assert told(stored) == sorted(rows(1, [2015, 2016, None]) + rows(2, range(2017, 2021)), key=str)
    assert settings == [3, 3] and spark.conf.get(name) == before


def test_jobs_are_dealt_out_by_rows(spark, monkeypatch):
    monkeypatch.setattr(workspace, "TASK_ROWS", 1)
    jobs = spark.createDataFrame([(f"c{i}", 2024, "11011", "CFS", "PENDING", None, 0, DAY) for i in range(30)], SCHEMAS["collect_jobs"])
    universe = spark.createDataFrame([("c0", "made-up company", "000001")], "corp_code string, corp_name string, stock_code string")
    parts = max(31, spark.sparkContext.defaultParallelism)
    grid = coverage.collection_grid(universe, jobs, years=[2024])
    done = statements.apply_response_status(jobs, _replies(spark, "1", "7"))
    for df in (grid, done):
        assert f", {parts}" in _plan(df) and "RepartitionByExpression" in _plan(df)
    assert (grid.count(), grid.filter("corp_code = 'c0'").count()) == (37, 8)
    assert (done.count(), done.filter("status = 'DONE'").count()) == (30, 2)


def test_cash_components_read_the_ledger_once(spark, tmp_path):
    lines = [("c1", 2024, "11011", "CFS", "CF", "cash", 5.0, "CFO")] * 2 + [("c1", 2024, "11011", "CFS", "IS", "other", 7.0, None)]
    lines += [("c2", 2024, "11011", "CFS", "IS", name, 1.0, label) for name, label in (("other", None), ("rent", "RENT"))]
    spark.createDataFrame(lines, SCHEMAS["fin_lines"]).write.parquet(f"{tmp_path}/ledger")
    companies = spark.createDataFrame([("c1", "64"), ("c2", None)], "corp_code string, induty_code string")
    got = cash.cash_components(spark.read.parquet(f"{tmp_path}/ledger"), companies)
    assert _plan(got).count("parquet") == 1
    assert sorted((r.corp_code, r.induty_code, r.cfo, r.revenue) for r in got.collect()) == [("c1", "64", 5.0, None), ("c2", None, None, None)]


def test_rows_of_one_row_group_are_parsed_by_all_cores(spark, tmp_path):
    path = str(tmp_path / "pages.parquet")
    spark.range(1000).selectExpr("id", "repeat(cast(id as string), 50) AS body").coalesce(1).write.parquet(path)
    cores = spark.sparkContext.defaultParallelism
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "500")
    try:
        pages = spark.read.parquet(path)
        tasks = lambda df: [len(part) for part in df.rdd.glom().collect() if part]
        assert pages.rdd.getNumPartitions() >= cores and tasks(pages) == [1000]
        spread = workspace.spread_for_parsing(pages)
        assert len(tasks(spread)) == cores
        assert sorted(r.id for r in spread.collect()) == list(range(1000))
        many = spark.range(1000, numPartitions=4 * cores)
        assert workspace.spread_for_parsing(many) is many
    finally:
        spark.conf.set(name, before)
