"""Quintile tiles and medians: the distributed path equals the window path, and hand-worked cases."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerscope.functions.ranking import exact_median, tile_of, tile_scores

SPECS = [("s_hi", "x", "hi"), ("s_lo", "x", "lo")]


def _frame(spark, rows):
    schema = T.StructType([
        T.StructField("corp_code", T.StringType()), T.StructField("fs_div", T.StringType()),
        T.StructField("bsns_year", T.IntegerType()), T.StructField("x", T.DoubleType()),
    ])
    return spark.createDataFrame(rows, schema)


def test_hand_worked_hi_and_lo(spark):
    rows = [(f"{i:08d}", "CFS", 2024, v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, 5.0, 6.0, None])]
    for limit in (10, 0):
        out = {r["x"]: (r["s_hi"], r["s_lo"]) for r in tile_scores(_frame(spark, rows), SPECS,
                                                                      single_task_limit=limit).collect()}
        assert [out[v][0] for v in [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, None]] == [2, 3, 4, 4, 5, 5, 1]
        assert [out[v][1] for v in [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, None]] == [1, 1, 2, 2, 3, 4, 5]


def test_tile_formula_equals_ntile_for_small_sizes(spark):
    rows = [(n, p) for n in range(1, 41) for p in range(1, n + 1)]
    df = spark.createDataFrame(rows, "n int, p int")
    w = __import__("pyspark.sql", fromlist=["Window"]).Window.partitionBy("n").orderBy("p")
    got = df.select("n", "p", tile_of(F.col("p"), F.col("n")).alias("t"), F.ntile(5).over(w).alias("want"))
    assert got.filter(F.col("t") != F.col("want")).count() == 0


def test_distributed_path_matches_window_path_with_hot_group(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # One year holds most rows; values repeat and some are NULL.
        year = 2024 if i % 3 else rnd.choice([2019, 2020, 2021])
        x = None if i % 17 == 0 else float(rnd.randint(0, 40))
        rows.append((f"{i:08d}", rnd.choice(["CFS", "OFS"]), year, x))
    df = _frame(spark, rows).repartition(7)
    for groups in ([], ["bsns_year"]):
        window = tile_scores(df, SPECS, group_cols=groups, single_task_limit=10**9)
        spread = tile_scores(df, SPECS, group_cols=groups, single_task_limit=0)
        key = ["corp_code", "fs_div"]
        diff = window.select(*key, "s_hi", "s_lo").exceptAll(spread.select(*key, "s_hi", "s_lo"))
        assert diff.count() == 0
        assert spread.count() == df.count()


def test_exact_median_paths_agree(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["A", "B", "B", "B", None, ""]), None if i % 13 == 0 else rnd.random() * 100)
            for i in range(2001)]
    df = spark.createDataFrame(rows, "g string, v double")
    a = {r["g"]: r["m"] for r in exact_median(df, ["g"], F.col("v"), "m", single_task_limit=10**9).collect()}
    b = {r["g"]: r["m"] for r in exact_median(df, ["g"], F.col("v"), "m", single_task_limit=0).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert abs(a[k] - b[k]) <= 1e-12 * max(1.0, abs(a[k]))


def test_exact_median_interpolates(spark):
    df = spark.createDataFrame([("g", 1.0), ("g", 2.0), ("g", 10.0), ("g", 20.0), ("h", 3.0)], "g string, v double")
    for limit in (10, 0):
        got = {r["g"]: r["m"] for r in exact_median(df, ["g"], F.col("v"), "m", single_task_limit=limit).collect()}
        assert got == {"g": 6.0, "h": 3.0}


def test_low_is_good_gives_five_to_the_smallest(spark):
    rows = [(f"{i:08d}", "CFS", 2024, v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, 5.0, 6.0, None])]
    for limit in (10, 0):
        out = {r["x"]: r["s"] for r in tile_scores(_frame(spark, rows), [("s", "x", "lo_good")],
                                                    single_task_limit=limit).collect()}
        assert [out[v] for v in [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, None]] == [5, 5, 4, 4, 3, 2, 1]
