"""Labels by an index of many rules equal those of trying every rule. Names and rules are made up for the test."""

from __future__ import annotations

import random

from ledgerscope.operators import accounts

RULES = "account_std string, match_type string, pattern string, rule_order int"


def test_indexed_rules_label_like_a_full_search(spark):
    r = random.Random(5)
    part = lambda: "".join(r.choice("자산부채aAbB.()") for _ in range(r.randrange(1, 5)))
    names = sorted({part() + r.choice(["", " ", part()]) + part() for _ in range(400)} | {"", "a", "%", "자", "x\n"})
    patterns = ["%".join(part() for _ in range(r.randrange(1, 4))) for _ in range(800)]
    patterns = [r.choice(["%", "", "_"]) + p + r.choice(["%", "%", ""]) for p in patterns] + ["_", "%.%", "x_"]
    rules = [(f"L{i}", "LIKE", p, r.randrange(500)) for i, p in enumerate(patterns)] + [("no", "EXACT", "a", 0), ("L1", "LIKE", patterns[1], 7)]
    df = spark.createDataFrame([(n,) for n in names], "account_nm string")
    table = spark.createDataFrame(rules, RULES)
    pairs = lambda found: sorted((x.account_nm, x.rule_label or "") for x in found.collect())
    by_index = pairs(accounts.label_names(df, table, block=100))
    assert by_index == pairs(accounts.label_names(df, table, block=1000))
    assert 50 < sum(label != "" for _, label in by_index) < len(names)


def test_names_meet_only_rules_that_can_match(spark, monkeypatch):
    tried = []
    plain = accounts.like_regex_col
    monkeypatch.setattr(accounts, "like_regex_col", lambda c: tried.append(c) or plain(c))
    names = spark.createDataFrame([(f"item {i:05d}",) for i in range(3000)], "account_nm string")
    rules = spark.createDataFrame([(f"L{i}", "LIKE", f"%{i:05d}%", i) for i in range(10_000)], RULES)
    found = accounts.label_names(names, rules)
    assert tried and found.filter("rule_label = concat('L', int(substring(account_nm, 6)))").count() == 3000
