"""Labelling, rule seeding and rule induction."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerscope.functions.columns import like_regex
from ledgerscope.operators import accounts
from ledgerscope.tables import SCHEMAS


def rules(spark, triples):
    return spark.createDataFrame([(a, m, p, i) for i, (a, m, p) in enumerate(triples, 1)], SCHEMAS["account_rules"])


def seeded(spark):
    return accounts.seed_rules(spark.createDataFrame([], SCHEMAS["account_rules"]))


def test_first_rule_wins_and_stored_labels_stay(spark):
    ledger = spark.createDataFrame([
        ("00000001", 2024, "11011", "CFS", "CF", "관계기업 지분의 취득", 1.0, None),
        ("00000001", 2024, "11011", "CFS", "CF", "관계기업 지분의 취득", 1.0, "X"),
        ("00000001", 2024, "11011", "CFS", "CF", "무엇도 아닌 이름", 1.0, None),
    ], SCHEMAS["fin_lines"])
    out = [r["account_std"] for r in accounts.standardize_accounts(ledger, seeded(spark)).orderBy("account_std").collect()]
    assert sorted(out, key=str) == sorted(["INV_ASSOCIATE", "X", None], key=str)


def test_like_semantics_without_escape(spark):
    names = spark.createDataFrame([("a\\b",), ("A_B",), ("axb",), ("line\nbreak",), ("100%",)], "account_nm string")
    r = rules(spark, [("BS", "LIKE", "%\\%"), ("US", "LIKE", "a_b"), ("NL", "LIKE", "line%"),
                      ("PCT", "LIKE", "%100\\%%"), ("LOWER", "like", "%x%")])
    got = {x["account_nm"]: x["rule_label"] for x in accounts.label_names(names, r).collect()}
    assert got == {"a\\b": "BS", "A_B": "US", "axb": "US", "line\nbreak": "NL", "100%": None}
    assert like_regex("50%_").startswith("(?is)^")


def test_seed_is_idempotent_and_ordered(spark):
    once = seeded(spark)
    twice = accounts.seed_rules(once)
    assert once.count() == 21 and twice.count() == 21
    orders = [r["rule_order"] for r in once.orderBy("rule_order").collect()]
    assert orders == list(range(1, 22))
    base = rules(spark, [("INV_PPE_ACQ", "LIKE", "%유형자산%취득%"), ("OTHER", "LIKE", "%x%")])
    grown = accounts.seed_rules(base)
    assert grown.count() == 22 and grown.agg(F.max("rule_order")).first()[0] == 22


def test_induced_patterns(spark):
    df = spark.createDataFrame([("영업이익(손실)",), ("---",), ("  Net  income / loss ",)], "n string")
    got = [r["p"] for r in df.select(accounts.induced_pattern(F.col("n")).alias("p")).collect()]
    assert got == ["%영업이익%손실%", "%---%", "%Net%income%loss%"]


def test_mining_ranks_before_normalising_space(spark):
    rows = [("00000001", 2024, "11011", "CFS", "IS", nm, 1.0, None)
            for nm in ["매출액"] * 3 + ["매출  액"] * 2 + ["영업이익"]]
    mined = accounts.mine_metric_names(spark.createDataFrame(rows, SCHEMAS["fin_lines"]))
    rev = [(r["rank"], r["account_nm"], r["cnt"]) for r in mined.filter("label = '매출액'").orderBy("rank").collect()]
    assert rev == [(1, "매출액", 3), (2, "매출 액", 2)]


def test_small_rule_blocks_label_like_one_block(spark, data_root):
    import os

    from ledgerscope import tables

    t = tables.Tables(spark, os.path.join(data_root, "sf0.01"))
    names = t.fin_lines.select("account_nm").distinct()
    inline = {r["account_nm"]: r["rule_label"] for r in accounts.label_names(names, t.account_rules).collect()}
    joined = {r["account_nm"]: r["rule_label"] for r in accounts.label_names(names, t.account_rules, block=9).collect()}
    assert joined == inline
    assert any(v is not None for v in inline.values())


def test_like_does_not_match_before_a_final_line_break(spark):
    # Names with a trailing line break, made up for the test.
    names = spark.createDataFrame([("a_b\n",), ("매출액\n",), ("매출액",)], "account_nm string")
    r = rules(spark, [("X", "LIKE", "a_b"), ("REV", "LIKE", "매출액")])
    got = {x["account_nm"]: x["rule_label"] for x in accounts.label_names(names, r).collect()}
    assert got == {"a_b\n": None, "매출액\n": None, "매출액": "REV"}
