"""Account standardisation and rule mining.

Ledger rows carry the account name as filed; ordered LIKE rules map names to
standard labels. Labelling works on the distinct names (a small set next to
the ledger) and joins the label back, so each rule is evaluated once per name
rather than once per ledger row.
"""

from __future__ import annotations

import itertools
import re
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscope import vocab
from ledgerscope.functions.columns import contains_any, like_regex, like_regex_col
from ledgerscope.operators.keyed import small_or_shuffled
from ledgerscope.workspace import materialize

# CASE chains hold up to this many rules.
RULE_BLOCK = 1000
# Name-to-label maps up to this many names are broadcast to the ledger scan.
BROADCAST_NAME_LIMIT = 1_000_000


def like_rules(rules: DataFrame) -> DataFrame:
    """Rules whose match type is exactly 'LIKE', with their priority."""
    return rules.filter(F.col("match_type") == "LIKE").select("account_std", "pattern", "rule_order")


def first_match_label(name: Column, ordered: list[tuple[str, str]]) -> Column:
    """Label of the first (label, pattern) whose LIKE pattern matches ``name``; NULL if none."""
    expr = None
    for label, pattern in ordered:
        cond = name.rlike(like_regex(pattern))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


#: Characters of a pattern by which it is looked up.
GRAM = 2


def _grams(text: Column) -> Column:
    """All distinct runs of ``GRAM`` characters, ASCII letters in lower case; none in a shorter text."""
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    last = F.char_length(text) - GRAM + 1
    return F.when(last > 0, F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(folded, i, F.lit(GRAM)))))


def _indexed_labels(names: DataFrame, rules: DataFrame) -> DataFrame:
    """(account_nm, rule_label) by an index from pieces of patterns to rules.

    A name can only match a pattern when it holds all of its literal text. So
    each rule waits under the one run of characters in its pattern that the
    fewest names have, and is tried on these names alone. Patterns without such
    a run, like '%' or '_a_', are tried on all names.
    """
    held = names.select("account_nm", F.explode(_grams(F.col("account_nm"))).alias("gram"))
    held = materialize(held.filter("gram is not null"), "name_grams")
    common = held.groupBy("gram").agg(F.count("*").alias("names"))
    pieces = F.flatten(F.transform(F.split("pattern", "[%_]"), lambda p: F.coalesce(_grams(p), F.array().cast("array<string>"))))
    listed = like_rules(rules).distinct().withColumn("grams", pieces)
    waiting = listed.select("*", F.explode("grams").alias("gram")).join(common, "gram", "left")
    rule = F.struct("rule_order", "account_std", "pattern")
    waiting = waiting.groupBy(rule.alias("rule")).agg(F.min_by("gram", F.struct(F.coalesce("names", F.lit(0)), "gram")).alias("gram"))
    tried = held.join(small_or_shuffled(materialize(waiting, "rule_index")), "gram").select("account_nm", "rule")
    matches = lambda df: df.filter(F.rlike("account_nm", like_regex_col(F.col("rule.pattern"))))
    found = matches(tried).groupBy("account_nm").agg(F.min("rule").alias("rule")).select("account_nm", "rule.*")
    general = listed.filter(F.size("grams") == 0).orderBy("rule_order", "account_std", "pattern")
    # Few patterns have no two characters in a row; the place of the first that matches says which rule it is.
    places = [(r["rule_order"], r["account_std"], r["pattern"]) for r in general.toLocalIterator()]
    place = first_match_label(F.col("account_nm"), [(i, pattern) for i, (_, _, pattern) in enumerate(places)])
    known = F.array(*[F.struct(F.lit(o).alias("rule_order"), F.lit(label).alias("account_std")) for o, label, _ in places])
    first = F.get(known, place.cast("int")) if places else F.lit(None).cast("struct<rule_order:int,account_std:string>")
    both = names.select("account_nm", first.alias("first")).join(found, "account_nm", "left")
    best = F.least("first", F.when(F.col("rule_order").isNotNull(), F.struct("rule_order", "account_std")))
    return both.select("account_nm", best["account_std"].alias("rule_label"))


def label_names(names: DataFrame, rules: DataFrame, block: int = RULE_BLOCK) -> DataFrame:
    """(account_nm, rule_label) for distinct names, by the first matching LIKE rule.

    Up to ``block`` rules are a CASE chain over the names. More are looked up
    by an index, so that a name meets only rules that can match it.
    """
    ordered = like_rules(rules).orderBy("rule_order", "account_std", "pattern").limit(block + 1).collect()
    if len(ordered) > block:
        return _indexed_labels(names, rules)
    label = first_match_label(F.col("account_nm"), [(r["account_std"], r["pattern"]) for r in ordered])
    return names.select("account_nm", label.alias("rule_label"))


def relabel_names(ledger: DataFrame, rules: DataFrame, only_unlabelled: bool = True) -> DataFrame:
    """Map of names needing a label to their first matching rule label."""
    src = ledger.filter(F.col("account_std").isNull()) if only_unlabelled else ledger
    names = src.select("account_nm").distinct()
    return label_names(names, rules)


def _attach(ledger: DataFrame, name_map: DataFrame) -> DataFrame:
    """Join a name-to-label map to the ledger, broadcast when its checked size allows.

    The map is written first, so the size check and the join read the same
    small table instead of deriving the distinct names from the ledger twice.
    """
    name_map = materialize(name_map, "name_map")
    n = name_map.count()
    side = F.broadcast(name_map) if n <= BROADCAST_NAME_LIMIT else name_map
    return ledger.join(side, "account_nm", "left")


def standardize_accounts(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Fill ``account_std`` of unlabelled rows with the first matching LIKE rule's label.

    Stored labels are kept, other match types are ignored, unmatched rows stay NULL;
    every ledger row is kept, repeats included.
    """
    name_map = relabel_names(ledger, rules).withColumnRenamed("rule_label", "_rule_label")
    out = _attach(ledger, name_map)
    return out.select(
        *[
            F.coalesce(F.col("account_std"), F.col("_rule_label")).alias("account_std")
            if c == "account_std"
            else F.col(c)
            for c in ledger.columns
        ]
    )


def relabel_from_scratch(ledger: DataFrame, ordered: list[tuple[str, str]]) -> DataFrame:
    """Replace every label by the first match of a fixed (pattern, label) list."""
    names = ledger.select("account_nm").distinct()
    name_map = names.select(
        "account_nm", first_match_label(F.col("account_nm"), [(lb, p) for p, lb in ordered]).alias("_rule_label")
    )
    out = _attach(ledger, name_map)
    return out.select(*[F.col("_rule_label").alias(c) if c == "account_std" else F.col(c) for c in ledger.columns])


def _rules_frame(spark: SparkSession, triples: list[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(
        [(lb, mt, p, i) for i, (lb, mt, p) in enumerate(triples)],
        "account_std string, match_type string, pattern string, _pos int",
    )


def append_rules(rules: DataFrame, new_rules: DataFrame) -> DataFrame:
    """Append (account_std, match_type, pattern) triples not yet present, after the existing rules.

    ``new_rules`` carries a ``_pos`` column giving the append order; the first
    occurrence of a repeated triple is kept, and appended rules continue
    ``rule_order`` above the current maximum.
    """
    triple = ["account_std", "match_type", "pattern"]
    fresh = (
        new_rules.groupBy(*triple)
        .agg(F.min("_pos").alias("_pos"))
        .join(rules.select(*triple), on=triple, how="left_anti")
    )
    top = rules.select(F.coalesce(F.max("rule_order"), F.lit(0))).scalar()
    # The appended set is bounded by the size of the candidate list, so one ordered window is fine.
    numbered = fresh.withColumn("rule_order", (top + F.row_number().over(Window.orderBy("_pos"))).cast("int"))
    return rules.select(*triple, "rule_order").unionByName(numbered.select(*triple, "rule_order"))


def seed_rules(rules: DataFrame, seed: list[tuple[str, str]] = vocab.SEED_RULES) -> DataFrame:
    """Append the standard seed LIKE rules that are not yet present."""
    spark = rules.sparkSession
    new = _rules_frame(spark, [(lb, "LIKE", p) for lb, p in seed])
    return append_rules(rules, new)


def candidate_accounts(ledger: DataFrame, buckets=vocab.CANDIDATE_BUCKETS, n: int = 20) -> DataFrame:
    """Most frequent trimmed cash-flow names per keyword bucket (first bucket hit wins)."""
    names = ledger.filter(F.col("sj_div") == "CF").select(
        F.regexp_replace("account_nm", r"(?U)^\s+|\s+$", "").alias("account_nm")
    )
    counts = names.groupBy("account_nm").agg(F.count(F.lit(1)).alias("cnt"))
    bucket = None
    for name, kws in buckets:
        cond = contains_any(F.col("account_nm"), kws, ignore_case=False)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    tagged = counts.withColumn("bucket", bucket).filter(F.col("bucket").isNotNull())
    w = Window.partitionBy("bucket").orderBy(F.col("cnt").desc(), F.col("account_nm").asc())
    return (
        tagged.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("bucket", F.col("rank").cast("int"), "account_nm", F.col("cnt").cast("long"))
    )


def _spec_frame(spark: SparkSession, specs) -> DataFrame:
    rows = []
    for idx, (_metric, label, statements, keywords) in enumerate(specs):
        regex = "(?i)(?:" + "|".join(re.escape(k) for k in keywords) + ")"
        for sj in statements:
            rows.append((idx, label, sj, regex))
    return spark.createDataFrame(rows, "_midx int, label string, sj_div string, _regex string")


def mine_metric_names(base: DataFrame, specs=vocab.MINING_SPECS, n: int = 25) -> DataFrame:
    """The n most frequent annual names per metric label among names holding a keyword.

    Names are counted once per (statement, name), matched to the metric specs by
    an equi-join on the statement plus a keyword condition, re-summed per label,
    ranked (ties by name), and only then have white space runs collapsed.
    """
    annual = base.filter((F.col("reprt_code") == vocab.ANNUAL) & F.col("amount").isNotNull())
    counts = annual.groupBy("sj_div", "account_nm").agg(F.count(F.lit(1)).alias("cnt"))
    spec = F.broadcast(_spec_frame(base.sparkSession, specs))
    hits = counts.join(spec, on="sj_div").filter(F.expr("account_nm rlike _regex"))
    per_label = hits.groupBy("_midx", "label", "account_nm").agg(F.sum("cnt").alias("cnt"))
    w = Window.partitionBy("_midx").orderBy(F.col("cnt").desc(), F.col("account_nm").asc())
    ranked = per_label.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select(
        "_midx",
        "label",
        F.col("rank").cast("int"),
        F.trim(F.regexp_replace("account_nm", r"(?U)\s+", " ")).alias("account_nm"),
        F.col("cnt").cast("long"),
    )


def induced_pattern(name: Column) -> Column:
    """LIKE pattern from a name: punctuation to spaces, tokens joined by '%'."""
    spaced = F.regexp_replace(name, r"[()\[\]{},.\-_/]", " ")
    tokens = F.filter(F.split(F.trim(F.regexp_replace(spaced, r"(?U)\s+", " ")), " "), lambda t: t != "")
    return F.when(F.size(tokens) > 0, F.concat(F.lit("%"), F.array_join(tokens, "%"), F.lit("%"))).otherwise(
        F.concat(F.lit("%"), name, F.lit("%"))
    )


def induce_like_rules(mined: DataFrame, rules: DataFrame) -> DataFrame:
    """Append LIKE rules induced from mined names (metric order, then rank)."""
    new = mined.select(
        F.col("label").alias("account_std"),
        F.lit("LIKE").alias("match_type"),
        induced_pattern(F.col("account_nm")).alias("pattern"),
        (F.col("_midx") * F.lit(100000) + F.col("rank")).alias("_pos"),
    )
    return append_rules(rules, new)


def discover_metric_labels(labelled: DataFrame, keywords=vocab.METRIC_LABEL_KEYWORDS) -> DataFrame:
    """(metric, account_std, cnt): annual labels whose text holds any of a metric's keywords."""
    base = labelled.filter(
        (F.col("reprt_code") == vocab.ANNUAL) & F.col("amount").isNotNull() & F.col("account_std").isNotNull()
    )
    counts = base.groupBy("account_std").agg(F.count(F.lit(1)).alias("cnt"))
    spec = labelled.sparkSession.createDataFrame(
        [(m, "(?i)(?:" + "|".join(re.escape(k) for k in kws) + ")") for m, kws in keywords.items()],
        "metric string, _regex string",
    )
    hits = counts.join(F.broadcast(spec), F.expr("account_std rlike _regex"), "inner")
    return hits.select("metric", "account_std", F.col("cnt").cast("long"))


def require_core_metrics(labels: DataFrame, core: list[str] = vocab.CORE_METRICS) -> DataFrame:
    """Fail when a core metric has no label; returns ``labels`` unchanged otherwise."""
    found = {r["metric"] for r in labels.select("metric").distinct().collect()}
    missing = [m for m in core if m not in found]
    if missing:
        raise ValueError("no standard label found for core metrics: " + ", ".join(missing))
    return labels


def rule_audit(ledger: DataFrame, rules: DataFrame, block: int = RULE_BLOCK) -> DataFrame:
    """Every rule with the ledger rows it matches, matches first, and labels.

    A rule without matches is dead; one that never matches first is shadowed by
    rules of higher priority. Rules are tried on distinct names, ``block`` at a time.
    """
    names = materialize(
        ledger.groupBy("account_nm").agg(
            F.count("*").alias("rows"), F.count_if(F.col("account_std").isNull()).alias("open"), F.lit(False).alias("taken")
        ),
        "names",
    )
    key = ["account_std", "pattern", "rule_order"]
    ordered = like_rules(rules).distinct().orderBy("rule_order", "account_std", "pattern").toLocalIterator()
    counts = ledger.sparkSession.createDataFrame(
        [], "account_std string, pattern string, rule_order int, matched bigint, first bigint, labelled bigint"
    )
    while chunk := list(itertools.islice(ordered, block)):
        hits = [F.when(F.col("account_nm").rlike(like_regex(r["pattern"])), F.lit(i)) for i, r in enumerate(chunk)]
        names = materialize(names.withColumn("hits", F.array_compact(F.array(*hits))), "rule_hits")
        listed = ledger.sparkSession.createDataFrame(
            [(i, r["account_std"], r["pattern"], r["rule_order"]) for i, r in enumerate(chunk)],
            "rule int, account_std string, pattern string, rule_order int",
        )
        first = (F.col("place") == 0) & ~F.col("taken")
        found = names.select("rows", "open", "taken", F.posexplode("hits").alias("place", "rule")).groupBy("rule").agg(
            F.sum("rows").alias("matched"), F.sum(F.when(first, F.col("rows"))).alias("first"),
            F.sum(F.when(first, F.col("open"))).alias("labelled"),
        )
        counts = counts.union(listed.join(found, "rule").select(*key, "matched", "first", "labelled"))
        names = names.select("account_nm", "rows", "open", (F.col("taken") | (F.size("hits") > 0)).alias("taken"))
    r, c = rules.alias("r"), counts.alias("c")
    same = F.col("r.match_type") == "LIKE"
    for k in key:
        same = same & F.col(f"r.{k}").eqNullSafe(F.col(f"c.{k}"))
    total = lambda name: F.coalesce(f"c.{name}", F.lit(0)).cast("long")
    return r.join(c, same, "left").select(
        "r.account_std", "r.match_type", "r.pattern", "r.rule_order",
        total("matched").alias("matched_rows"), total("first").alias("first_rows"), total("labelled").alias("labelled_rows"),
    )
