"""Property tests: amount parsing against a plain model, the tile formula against the ntile definition."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerscope.functions.columns import parse_amount_text
from ledgerscope.functions.ranking import tile_of

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def model_amount(text):
    """Plain model of the lenient amount reading: trim white space, drop commas, then a decimal number."""
    if text is None:
        return None
    t = text.strip().replace(",", "")
    return float(t) if NUMBER.match(t) else None


AMOUNT_TEXT = st.one_of(
    st.none(),
    st.from_regex(r"\A[ \t]{0,2}[+-]?[0-9]{1,4}(,[0-9]{3}){0,3}(\.[0-9]{0,3})?[ \t]{0,2}\Z"),
    st.sampled_from(["", " ", "-", "null", "NULL", "(5)", "N/A", "1e3", ".5", "5.", "1,,2", "--1", "1 2"]),
    st.text(alphabet="0123456789,.-+eE ()", max_size=8),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(AMOUNT_TEXT, min_size=50, max_size=200))
def test_amount_parsing_matches_model(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["a"] for r in df.select("i", parse_amount_text(F.col("t")).alias("a")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == model_amount(t), (t, got[i])


def model_tile(pos: int, size: int, n: int = 5) -> int:
    """ntile by definition: the first size mod n buckets hold one row more."""
    base, extra = divmod(size, n)
    edge = 0
    for bucket in range(1, n + 1):
        edge += base + (1 if bucket <= extra else 0)
        if pos <= edge:
            return bucket
    raise AssertionError("position beyond size")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=5000), min_size=20, max_size=60))
def test_tile_formula_matches_definition(spark, sizes):
    rows = [(n, p) for n in sizes for p in {1, n, (n + 1) // 2, max(1, n // 5), min(n, n // 5 + 1)}]
    df = spark.createDataFrame(rows, "n int, p int")
    for r in df.select("n", "p", tile_of(F.col("p"), F.col("n")).alias("t")).collect():
        assert r["t"] == model_tile(r["p"], r["n"]), (r["n"], r["p"], r["t"])


def model_like(text: str, pattern: str) -> bool:
    """SQL LIKE by dynamic programming: % any run, _ one character, no escape, ASCII case folded."""
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    t, p = text.translate(fold), pattern.translate(fold)
    match = [[False] * (len(t) + 1) for _ in range(len(p) + 1)]
    match[0][0] = True
    for i, pc in enumerate(p, 1):
        match[i][0] = match[i - 1][0] and pc == "%"
        for j in range(1, len(t) + 1):
            if pc == "%":
                match[i][j] = match[i - 1][j] or match[i][j - 1]
            else:
                match[i][j] = match[i - 1][j - 1] and (pc == "_" or pc == t[j - 1])
    return match[len(p)][len(t)]


LIKE_ALPHABET = "aAb%_\\.*[(가나 \n"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet=LIKE_ALPHABET, max_size=6), st.text(alphabet=LIKE_ALPHABET, max_size=5)),
                min_size=40, max_size=120))
def test_like_translation_matches_sql_like(spark, pairs):
    from ledgerscope.functions.columns import like_regex

    rows = [(i, t, like_regex(p)) for i, (t, p) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "i int, t string, r string")
    got = {r["i"]: r["m"] for r in df.selectExpr("i", "t rlike r AS m").collect()}
    for i, (t, p) in enumerate(pairs):
        assert got[i] == model_like(t, p), (t, p)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet=LIKE_ALPHABET + "+?^$|{}]", max_size=6),
                          st.text(alphabet=LIKE_ALPHABET + "+?^$|{}]", max_size=5)), min_size=40, max_size=120))
def test_column_like_translation_matches_sql_like(spark, pairs):
    from ledgerscope.functions.columns import like_regex_col

    df = spark.createDataFrame([(i, t, p) for i, (t, p) in enumerate(pairs)], "i int, t string, p string")
    with_regex = df.select("i", "t", like_regex_col(F.col("p")).alias("r"))
    got = {r["i"]: r["m"] for r in with_regex.selectExpr("i", "t rlike r AS m").collect()}
    for i, (t, p) in enumerate(pairs):
        assert got[i] == model_like(t, p), (t, p)
