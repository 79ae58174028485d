"""Declared schemas of the landed tables and a loader that applies them.

Reading with a declared schema keeps codes as text (leading zeros matter),
lets Parquet filters and column pruning reach the scan, and fails early
when a landed file drifts from the expected layout.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, TS, B, BOOL = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.TimestampType(),
    T.BinaryType(),
    T.BooleanType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "corp_master": _schema(
        ("corp_code", S), ("corp_name", S), ("stock_code", S), ("modify_date", S), ("induty_code", S)
    ),
    "corp_profiles": _schema(
        ("corp_code", S), ("status", S), ("message", S), ("induty_code", S), ("fetched_at", TS)
    ),
    "filing_pages": _schema(
        ("fetch_id", L), ("bgn_de", S), ("end_de", S), ("page_no", I), ("fetched_at", TS), ("body", S)
    ),
    "stmt_responses": _schema(
        ("resp_id", L), ("corp_code", S), ("bsns_year", I), ("reprt_code", S), ("fs_div", S),
        ("seq", I), ("http_status", I), ("body", S), ("error", S), ("fetched_at", TS),
    ),
    "fin_lines": _schema(
        ("corp_code", S), ("bsns_year", I), ("reprt_code", S), ("fs_div", S), ("sj_div", S),
        ("account_nm", S), ("amount", D), ("account_std", S),
    ),
    "account_rules": _schema(("account_std", S), ("match_type", S), ("pattern", S), ("rule_order", I)),
    "collect_jobs": _schema(
        ("corp_code", S), ("bsns_year", I), ("reprt_code", S), ("fs_div", S), ("status", S),
        ("last_error", S), ("retry_cnt", I), ("updated_at", TS),
    ),
    "doc_archives": _schema(
        ("rcept_no", S), ("http_status", I), ("content_type", S), ("payload", B), ("fetched_at", TS)
    ),
    "correction_log": _schema(
        ("corp_code", S), ("bsns_year", I), ("correction_factor", D), ("reason", S), ("updated_at", TS)
    ),
    "summary_results": _schema(("rcept_no", S), ("summary_json", S), ("produced_at", TS)),
    "backlog_results": _schema(
        ("corp_code", S), ("bsns_year", I), ("rcept_no", S), ("result_json", S), ("produced_at", TS)
    ),
}

LEDGER_COLUMNS = [f.name for f in SCHEMAS["fin_lines"].fields]


def path_of(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``: a ``name.parquet`` file or folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path_of(base_dir, name))


class Tables:
    """Lazy accessor for the landed tables of one folder: ``Tables(spark, d).fin_lines``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read(self.spark, self.base_dir, name)
