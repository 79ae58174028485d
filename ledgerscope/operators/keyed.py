"""Keyed merges: keep the first or latest row per key, append only absent keys.

Both picks are aggregations (``min_by`` / ``max_by`` over a struct), so Spark
combines rows map-side before the shuffle and a key holding a large share of
the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.workspace import materialize

#: Tables of keys up to this many rows are broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def _pick(df: DataFrame, keys: list[str], order: list[Column | str], latest: bool) -> DataFrame:
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.dropDuplicates(keys)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    row = F.struct(*[F.col(c) for c in rest])
    key = F.struct(*order_cols)
    agg = F.max_by(row, key) if latest else F.min_by(row, key)
    return df.groupBy(*keys).agg(agg.alias("_row")).select(*keys, *[F.col("_row." + c).alias(c) for c in rest])


def first_by_key(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """One row per key: the one with the smallest ``order`` tuple."""
    return _pick(df, keys, order, latest=False).select(*df.columns)


def latest_by_key(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """One row per key: the one with the largest ``order`` tuple (the last write wins)."""
    return _pick(df, keys, order, latest=True).select(*df.columns)


def insert_if_absent(stored: DataFrame, batch: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """Rows of ``batch`` to append: first arrival per key, keys already stored skipped."""
    fresh = first_by_key(batch, keys, order)
    return fresh.join(stored.select(*keys), on=keys, how="left_anti")


def merged_insert(stored: DataFrame, batch: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """The stored table plus ``insert_if_absent`` rows: stored rows always win."""
    return stored.unionByName(insert_if_absent(stored, batch, keys, order).select(*stored.columns))


def upsert_latest(stored: DataFrame, batch: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """The stored table with ``batch`` merged in by key: the row with the largest ``order`` wins."""
    return latest_by_key(stored.unionByName(batch.select(*stored.columns)), keys, order)


def small_or_shuffled(keys: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``keys``, a written table, marked for a broadcast when it has at most ``limit`` rows."""
    return F.broadcast(keys) if keys.count() <= limit else keys


def without_stored(batch: DataFrame, stored: DataFrame, keys: list[str], limit: int = BROADCAST_ROWS) -> DataFrame:
    """The rows of ``batch`` whose key is not in ``stored``.

    Only keys are compared and shuffled. The keys left over then pick the rows,
    by a broadcast when they are few, so wide rows stay where they are.
    """
    left = materialize(batch.select(*keys).distinct().join(stored.select(*keys), keys, "left_anti"), "new_keys")
    return batch.join(small_or_shuffled(left, limit), keys, "left_semi")
