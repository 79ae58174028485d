"""Gapless positions of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task numbers at a time, about.
TASK_ROWS = 50_000


def with_positions(df: DataFrame, group: str, digest: Column, rows: int, name: str = "position") -> DataFrame:
    """Number the rows of each group from 0, in the order of ``digest``, and add the group's size as ``members``.

    ``digest`` is a hash of what tells rows apart. Ranges of it are numbered by
    different tasks, so no group, however large, meets in one. ``rows`` is about
    how many rows there are in all.
    """
    parts = max(1, rows // TASK_ROWS)
    part = F.floor((digest.bitwiseAND((1 << 40) - 1)) * parts / (1 << 40)).cast("int")
    dealt = df.withColumns({"part__": part, "digest__": digest})
    counts = dealt.groupBy(group, "part__").agg(F.count("*").alias("own__"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("part__").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        F.col(group).alias("group__"), F.col("part__").alias("of__"),
        F.coalesce(F.sum("own__").over(before), F.lit(0)).alias("before__"), F.sum("own__").over(whole).alias("members"),
    )
    within = Window.partitionBy(group, "part__").orderBy("digest__")
    numbered = dealt.withColumn("own__", F.row_number().over(within) - 1)
    same = F.col(group).eqNullSafe(F.col("group__")) & (F.col("part__") == F.col("of__"))
    return numbered.join(counts, same).select(
        *df.columns, (F.col("before__") + F.col("own__")).alias(name), "members"
    )
