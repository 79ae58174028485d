"""Job-level promises over the smallest landed tables: reruns change nothing, steps write their tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerscope.plans import collection, documents, ingest, marts
from ledgerscope.plans.run import Run


def _small(data_root: str) -> str:
    return os.path.join(data_root, "sf0.001")


def test_unit_correction_never_applies_twice(spark, data_root, tmp_path):
    history = str(tmp_path / "history")
    first = marts.unit_correction(spark, _small(data_root), history_dir=history)
    rows1 = sorted(map(tuple, first.collect()), key=str)
    second = marts.unit_correction(spark, _small(data_root), history_dir=history)
    rows2 = sorted(map(tuple, second.collect()), key=str)
    assert rows1 == rows2
    recorded = spark.read.parquet(history)
    assert recorded.groupBy("corp_code", "bsns_year").count().filter("count > 1").count() == 0
    base = Run(spark, _small(data_root)).base.count()
    assert len(rows1) == base


def test_sections_are_extracted_once(spark, data_root, tmp_path):
    table = str(tmp_path / "sections")
    first = documents.extract_sections(spark, _small(data_root), section_dir=table)
    assert first.count() > 0
    again = documents.extract_sections(spark, _small(data_root), section_dir=table)
    assert again.count() == 0
    stored = documents.read_section_table(spark, table)
    assert stored.count() == first.count()


def test_ingest_statements_rerun_adds_nothing(spark, data_root):
    run = Run(spark, _small(data_root))
    merged = ingest.ingest_statements(spark, _small(data_root), run=run)
    key = ["corp_code", "bsns_year", "reprt_code", "fs_div", "sj_div", "account_nm"]
    assert merged.groupBy(*key).count().filter("count > 1").count() == 0
    from ledgerscope.sources import statements

    again = statements.merge_rows(merged, statements.ledger_rows(run.responses))
    assert again.count() == merged.count()


def test_company_master_keeps_text_and_fills_industries(spark, data_root):
    dim = collection.load_company_master(spark, _small(data_root))
    master = Run(spark, _small(data_root)).t.corp_master
    assert dim.count() == master.count()
    same = dim.join(master, ["corp_code", "corp_name", "stock_code", "modify_date"], "left_semi").count()
    assert same == master.count()
    filled = dim.filter(F.col("induty_code").isNotNull() & (F.col("induty_code") != "")).count()
    before = master.filter(F.col("induty_code").isNotNull() & (F.col("induty_code") != "")).count()
    assert filled >= before
