"""Exact positional statistics at any scale: quintile tiles (SQL ``ntile(5)``) and medians.

``hi(x)`` gives 6 - ntile(5) ordered by x descending, ``lo(x)`` gives ntile(5)
ordered by x ascending; NULLs sort last in both, so both give 5 to the largest
values and a NULL input lands in tile 5 of ``lo``. Every ordering ends with the
entity key so equal values split across tiles the same way on every run.

Two execution paths give identical numbers:

* **Window path.** ``ntile`` or a running sum over a window. A window holds one
  whole ranking group in one task, so this path is taken only after a size check
  shows the largest group is at most ``single_task_limit`` rows.
* **Distributed path.** The rows are range-partitioned on (group, order),
  sorted within partitions and numbered; a small table of per-partition counts
  gives each partition its offset inside each group, so every row learns its
  exact 1-based position and its group's size without any group meeting in one
  task. The numbered rows are written once, so both uses see the same
  numbering even if an executor is lost. Tiles and medians follow from
  (position, size) by arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TIE_BREAK = ["corp_code", "fs_div"]

# Largest ranking group sorted inside one task; larger groups take the distributed path.
SINGLE_TASK_LIMIT = 4_000_000


def _order(col: str, kind: str) -> Column:
    return F.col(col).desc_nulls_last() if kind == "hi" else F.col(col).asc_nulls_last()


def largest_group(df: DataFrame, group_cols: list[str]) -> int:
    """Row count of the largest group (the whole table without groups)."""
    if not group_cols:
        return df.count()
    row = df.groupBy(*group_cols).count().agg(F.max("count")).first()
    return int(row[0] or 0)


def _written(df: DataFrame) -> DataFrame:
    # Local import: workspace resolves the session's shared checkpoint folder.
    from ledgerscope.workspace import materialize

    return materialize(df, "ranked")


def ranked_positions(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    pos_col: str = "_pos",
    size_col: str = "_size",
) -> DataFrame:
    """Add each row's exact 1-based position in ``order`` within its group, and the group size.

    ``order`` must be a total order (end it with a unique key). No group is
    gathered into one task: rows are range-partitioned on (group, order), so a
    group holding a third of the table spreads over many partitions.
    """
    keys = [F.col(c).asc_nulls_last() for c in group_cols] + list(order)
    numbered = _written(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id())
    )
    # One row per (partition, group) pair that occurs: at most partitions + groups rows.
    counts = numbered.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_idx").alias("_first")
    )
    w = Window.partitionBy(*group_cols).orderBy("_part") if group_cols else Window.orderBy("_part")
    renamed = [f"_g{i}" for i in range(len(group_cols))]
    offsets = counts.select(
        F.col("_part").alias("_opart"),
        *[F.col(c).alias(r) for c, r in zip(group_cols, renamed)],
        "_first",
        (F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_cnt")).alias(
            "_before"
        ),
        F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(size_col),
    )
    # The offset table is bounded by the partition count plus the group count, so it is broadcast.
    cond = F.col("_part") == F.col("_opart")
    for c, r in zip(group_cols, renamed):
        cond = cond & F.col(c).eqNullSafe(F.col(r))
    j = numbered.join(F.broadcast(offsets), cond)
    pos = F.col("_before") + (F.col("_idx") - F.col("_first")) + F.lit(1)
    return j.select(*[F.col(c) for c in df.columns], pos.alias(pos_col), F.col(size_col))


def tile_of(pos: Column, size: Column, n: int = 5) -> Column:
    """The ``ntile(n)`` bucket of 1-based position ``pos`` among ``size`` rows."""
    q = F.floor(size / F.lit(n))
    m = size - q * F.lit(n)
    big = m * (q + F.lit(1))
    first = F.floor((pos - F.lit(1)) / (q + F.lit(1))) + F.lit(1)
    rest = m + F.floor((pos - F.lit(1) - big) / F.greatest(q, F.lit(1))) + F.lit(1)
    return F.when(pos <= big, first).otherwise(rest).cast("int")


def quintile_hi(col: str, group_cols: list[str], tie_break: list[str] = TIE_BREAK) -> Column:
    """Window form: 6 - ntile(5) by ``col`` descending, NULLs last."""
    w = Window.orderBy(_order(col, "hi"), *[F.col(c).asc() for c in tie_break])
    w = w.partitionBy(*group_cols) if group_cols else w
    return (F.lit(6) - F.ntile(5).over(w)).cast("int")


def quintile_lo(col: str, group_cols: list[str], tie_break: list[str] = TIE_BREAK) -> Column:
    """Window form: ntile(5) by ``col`` ascending, NULLs last."""
    w = Window.orderBy(_order(col, "lo"), *[F.col(c).asc() for c in tie_break])
    w = w.partitionBy(*group_cols) if group_cols else w
    return F.ntile(5).over(w).cast("int")


def tile_scores(
    df: DataFrame,
    specs: list[tuple[str, str, str]],
    group_cols: list[str] | None = None,
    tie_break: list[str] = TIE_BREAK,
    single_task_limit: int = SINGLE_TASK_LIMIT,
) -> DataFrame:
    """Add one quintile score column per ``(out_col, in_col, kind)`` spec.

    ``kind`` is 'hi' (5 for the largest values), 'lo' (ntile ascending, which
    also gives 5 to the largest values, the historical definition) or
    'lo_good' (5 for the smallest values, NULLs still last).

    ``tie_break`` must make the order total within a group. When the largest
    group fits ``single_task_limit`` rows the scores are window ``ntile``s
    sharing one partitioning; otherwise they come from exact distributed
    positions, which one sort gives for all scores.
    """
    group_cols = list(group_cols or [])
    if largest_group(df, group_cols) <= single_task_limit:
        out = df
        for out_col, in_col, kind in specs:
            fn = quintile_hi if kind == "hi" else quintile_lo
            score = fn(in_col, group_cols, tie_break)
            out = out.withColumn(out_col, (F.lit(6) - score).cast("int") if kind == "lo_good" else score)
        return out
    # All scores are ranked at once: one row per score, sorted by score, group and value.
    value = lambda col, kind: (-F.col(col) if kind == "hi" else F.col(col)).cast("double")
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("_spec"), value(c, kind).alias("_x")) for i, (_, c, kind) in enumerate(specs)]))
    keys = list(dict.fromkeys([*group_cols, *tie_break]))
    long = df.select(*keys, each.alias("_each")).select(*keys, "_each.*")
    ranked = ranked_positions(long, ["_spec", *group_cols], [F.col("_x").asc_nulls_last(), *[F.col(c).asc() for c in tie_break]])
    tile = tile_of(F.col("_pos"), F.col("_size"))

    def score(i: int, name: str, kind: str) -> Column:
        return F.max(F.when(F.col("_spec") == i, tile if kind == "lo" else F.lit(6) - tile)).cast("int").alias(name)

    scores = ranked.groupBy(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(keys)]).agg(*[score(i, o, k) for i, (o, _, k) in enumerate(specs)])
    same = F.lit(True)
    for i, c in enumerate(keys):
        same = same & F.col(c).eqNullSafe(F.col(f"_k{i}"))
    return df.join(scores, same).select(*df.columns, *[name for name, _, _ in specs])


def running_counts(counted: DataFrame, group_cols: list[str], single_task_limit: int = SINGLE_TASK_LIMIT) -> DataFrame:
    """Add ``_upto``, the sum of ``_n`` up to each value ``_v`` of a group, and ``_size``, the group's whole sum.

    ``counted`` is a written table with one row per group and value. Groups
    with many values are summed range by range, by as many tasks as there are ranges.
    """
    sums = lambda w: F.sum("_n").over(w)
    if largest_group(counted, group_cols) <= single_task_limit:
        whole = Window.partitionBy(*group_cols)
        return counted.select("*", sums(whole.orderBy("_v")).alias("_upto"), sums(whole).alias("_size"))
    keys = [F.col(c).asc_nulls_last() for c in group_cols] + [F.col("_v").asc()]
    dealt = _written(counted.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()))
    parts = dealt.groupBy("_part", *[F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)]).agg(F.sum("_n").alias("_n"))
    whole = Window.partitionBy(*[f"_g{i}" for i in range(len(group_cols))])
    before = sums(whole.orderBy("_part")) - F.col("_n")
    # One row per range and group that occurs in it: at most ranges + groups rows, so Spark may broadcast them.
    parts = parts.select(F.col("_part").alias("_of"), *[f"_g{i}" for i in range(len(group_cols))], before.alias("_before"), sums(whole).alias("_size"))
    same = F.col("_part") == F.col("_of")
    for i, c in enumerate(group_cols):
        same = same & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    own = sums(Window.partitionBy("_part", *group_cols).orderBy("_v"))
    return dealt.withColumn("_own", own).join(parts, same).select(
        *counted.columns, (F.col("_own") + F.col("_before")).alias("_upto"), "_size"
    )


def exact_median(
    df: DataFrame,
    group_cols: list[str],
    value: Column,
    out_col: str = "median",
    single_task_limit: int = SINGLE_TASK_LIMIT,
) -> DataFrame:
    """Exact interpolated median of ``value`` per group (NULL values skipped).

    Equal values are counted before anything is sorted, so a value that most
    rows share is one row. Groups whose values are all NULL are absent, as with
    a grouped ``median`` over filtered rows; callers left-join when they need them.
    """
    rows = df.select(*group_cols, value.alias("_v")).filter(F.col("_v").isNotNull())
    counted = _written(rows.groupBy(*group_cols, "_v").agg(F.count("*").alias("_n")))
    summed = running_counts(counted, group_cols, single_task_limit)
    at = lambda position: (F.col("_upto") - F.col("_n") < position) & (position <= F.col("_upto"))
    low, high = F.floor((F.col("_size") + 1) / 2), F.floor(F.col("_size") / 2) + 1
    picked = summed.filter(at(low) | at(high)).groupBy(*group_cols).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    med = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(
        F.lit(0.5) * F.col("_lo") + F.lit(0.5) * F.col("_hi")
    )
    return picked.select(*group_cols, med.alias(out_col))
