"""Hard negatives for contrastive training, found by one-bit codes and exact scores.

For an anchor and each of its positives (the nearest rows of its own label),
the hardest negatives are rows of other labels that score nearly as high as the
positive, but not so high that they may be mislabelled.

All anchors meet all rows in tiles of a fixed size, each a task's work. Vectors
are rotated and a row keeps the sign of every component, its code, and the
code's alignment: how far the vector reaches in the code's direction. Counting
the bits that a code shares with an anchor's bit planes gives their inner
product. That times the alignment estimates the score, and by Cauchy-Schwarz
the parts of both vectors beside the code's direction can't change it by more
than the product of their lengths. Rows whose interval can't matter are left
out; the others are scored in integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.workspace import materialize

#: Rows, and anchors, in a tile.
TILE = 8192
#: Anchors of a tile that are compared with its rows at a time.
STEP = 128
#: Bits in which a component of a rotated anchor is written.
PLANES = 4


def rotation(size: int) -> np.ndarray:
    """A random rotation of vectors with ``size`` components, always the same one."""
    return np.linalg.qr(np.random.default_rng(7).normal(size=(size, size)))[0]


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit integers, filled up with zeros."""
    wide = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), bool)
    wide[:, : bits.shape[1]] = bits
    return np.packbits(wide, axis=1).view(np.uint64)


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the vectors, their alignments, and the lengths of what lies beside the codes."""
    turned = vectors @ turn
    along = np.abs(turned).sum(1) / np.sqrt(len(turn))
    return packed(turned > 0), along, np.sqrt(np.maximum((turned**2).sum(1) - along**2, 0))


def score_intervals(
    anchors: np.ndarray, turn: np.ndarray, codes: np.ndarray, along: np.ndarray, beside: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Bounds that hold the inner product of every anchor with every coded row."""
    size = len(turn)
    turned = anchors @ turn
    low = turned.min(1, keepdims=True)
    unit = np.maximum(turned.max(1, keepdims=True) - low, 1e-9) / ((1 << PLANES) - 1)
    level = np.rint((turned - low) / unit).astype(np.int64)
    lost = np.abs(turned - low - unit * level).sum(1, keepdims=True) / np.sqrt(size)
    shared = np.zeros((len(anchors), len(codes)), np.int64)
    for k in range(PLANES):
        plane = packed((level >> k) & 1 == 1)
        for i in range(codes.shape[1]):
            shared += np.bitwise_count(plane[:, i, None] & codes[:, i]).astype(np.int64) << k
    ones = np.bitwise_count(codes).sum(1, dtype=np.int64)
    # The anchor's part in the code's direction, known up to what its levels lost.
    part = (low * (2 * ones - size) + unit * (2 * shared - level.sum(1, keepdims=True))) / np.sqrt(size)
    square = (turned**2).sum(1, keepdims=True)
    rest = np.sqrt(np.maximum(square - np.maximum(np.abs(part) - lost, 0) ** 2, 0))
    rounding = 1e-9 * np.sqrt(square) * (along + beside) + 1e-6
    reach = along * lost + beside * rest + rounding
    return along * part - reach, along * part + reach


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors. Floating point is used only where it can't round."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, of equal ones those with the smallest ids."""
    places = np.arange(len(scores))
    if len(scores) > count:
        places = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return places[np.lexsort((ids[places], -scores[places]))][:count]


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """Arrays of numbers as rows; shorter ones are filled up with zeros."""
    lists = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    ends = np.asarray(lists.offsets) - lists.offsets[0].as_py()
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), size), flat.dtype)
    out[np.arange(size) < np.diff(ends)[:, None]] = flat
    return out


def _coded(size: int):
    turn = rotation(size)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, along, beside = encode(_matrix(batch.column("x"), size), turn)
            codes = pa.FixedSizeListArray.from_arrays(pa.array(codes.view(np.int64).ravel()), codes.shape[1])
            new = [codes.cast(pa.list_(pa.int64())), pa.array(along), pa.array(beside)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, "code", "along", "beside"])

    return code


def positives_of(tile, count: int) -> Iterator[tuple]:
    """For every anchor the tile's ``count`` best other rows of its label."""
    for own, low, high in tile.steps():
        alike = (own.label[:, None] == tile.label) & (own.id[:, None] != tile.id)
        bar = np.where(alike, low, -np.inf)
        bar = np.partition(bar, -count, axis=1)[:, -count, None] if len(tile.id) > count else -np.inf
        yield from tile.scored(own, alike & (high >= bar), lambda i, ids, scores: [((), best(ids, scores, count))])


def negatives_of(tile, count: int, least: int, most: int) -> Iterator[tuple]:
    """For every anchor and positive the tile's ``count`` best rows of other labels within the given percentages."""
    for own, low, high in tile.steps():
        bars = [np.array([p["score"] for p in ps], np.int64) for ps in own.positives]
        floor = np.array([min(least * b, default=0) for b in bars]) / 100
        roof = np.array([max(most * b, default=-1) for b in bars]) / 100

        def chosen(i, ids, scores):
            for p in own.positives[i]:
                fits = np.flatnonzero((least * p["score"] <= 100 * scores) & (100 * scores <= most * p["score"]))
                yield (p["id"], p["score"]), fits[best(ids[fits], scores[fits], count)]

        open_ = (own.label[:, None] != tile.label) & (high >= floor[:, None]) & (low <= roof[:, None])
        yield from tile.scored(own, open_, chosen)


class _Rows:
    """Columns of some anchors."""

    def __init__(self, table: pa.Table, size: int):
        self.id, self.label = (table.column(c).to_numpy() for c in ("id", "label"))
        self.x = _matrix(table.column("x"), size)
        self.positives = table.column("positives").to_pylist() if "positives" in table.column_names else None


class _Tile:
    """Some anchors and some rows that meet in one task."""

    def __init__(self, anchors: pa.Table, rows: pa.Table, size: int):
        self.anchors, self.size, self.turn = anchors, size, rotation(size)
        self.id, self.label, self.along, self.beside = (rows.column(c).to_numpy() for c in ("id", "label", "along", "beside"))
        self.x = _matrix(rows.column("x"), size)
        self.codes = _matrix(rows.column("code"), -(-size // 64)).view(np.uint64)

    def steps(self) -> Iterator[tuple[_Rows, np.ndarray, np.ndarray]]:
        """Some anchors at a time, with the intervals of their scores."""
        for at in range(0, self.anchors.num_rows, STEP):
            own = _Rows(self.anchors.slice(at, STEP), self.size)
            yield own, *score_intervals(own.x, self.turn, self.codes, self.along, self.beside)

    def scored(self, own: _Rows, open_: np.ndarray, choose: Callable) -> Iterator[tuple]:
        """Exact scores of all open pairs, and of these what ``choose`` picks: anchor, its own values, row, score."""
        some = np.flatnonzero(open_.any(0))
        scores = inner_products(own.x, self.x[some])
        for i, anchor in enumerate(own.id):
            left = np.flatnonzero(open_[i, some])
            ids, exact = self.id[some[left]], scores[i, left]
            for values, places in choose(i, ids, exact):
                yield from ((anchor, *values, ids[k], exact[k]) for k in places)


def _in_tiles(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], size: int, pick: Callable, kind: str) -> DataFrame:
    """What ``pick`` finds in each tile, as rows of type ``kind``."""
    a, r = (F.pmod(F.xxhash64("id"), F.lit(n)) for n in blocks)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = anchors.withColumn("a__", a).withColumn("r__", every(blocks[1])).groupBy("a__", "r__")
    right = rows.withColumn("r__", r).withColumn("a__", every(blocks[0])).groupBy("a__", "r__")
    empty = anchors.sparkSession.createDataFrame([], kind).schema.names

    def work(some: pa.Table, others: pa.Table) -> pa.Table:
        found = list(pick(_Tile(some, others, size))) if some.num_rows and others.num_rows else []
        columns = list(zip(*found, strict=True)) or [[]] * len(empty)
        return pa.table({name: pa.array(np.array(c, np.int64)) for name, c in zip(empty, columns, strict=True)})

    return left.cogroup(right).applyInArrow(work, kind)


def _first(found: DataFrame, groups: list[str], count: int) -> DataFrame:
    """The ``count`` best of each group's rows, with their rank from 1. Spark drops the others before it shuffles."""
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, anchors: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
    scale: int = 256, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, tile: int = TILE,
) -> DataFrame:
    """The hardest negatives for every anchor and each of its positives.

    ``anchors`` is a condition on ``vectors`` that says which rows are anchors.
    A component x counts as the integer floor(scale * x), and a score is the
    inner product of two such vectors; higher scores come first, then smaller
    ids. An anchor's positives are the ``positives`` first other rows of its
    label, the negatives the ``negatives`` first rows of other labels that score
    between ``least`` and ``most`` percent of the positive.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Ids and labels are integers.

    Rows with a null id or label, or a vector that is null or has a null or
    infinite component or one that is no number, take no part. Of rows that
    repeat an id the one with the smallest label, then vector, counts. Shorter
    vectors count as if zeros followed. Other columns are ignored.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.forall(vector_col, finite)).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole.alias("x"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"),
    )
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "x", "anchor")).alias("row")).select("id", "row.*")
    rows = materialize(rows, "vectors")
    n, chosen, size = rows.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("x"))).first()
    size = max(1, size or 1)
    kind = "id bigint, label bigint, x array<bigint>, anchor boolean, code array<bigint>, along double, beside double"
    coded = materialize(rows.mapInArrow(_coded(size), kind), "coded")
    blocks = -(-max(1, chosen) // tile), -(-max(1, n) // tile)
    few = coded.filter("anchor").select("id", "label", "x")
    all_ = coded.drop("anchor")

    near = _in_tiles(few, all_, blocks, size, lambda t: positives_of(t, positives), "anchor bigint, id bigint, score bigint")
    near = _first(near, ["anchor"], positives).groupBy(F.col("anchor").alias("id"))
    known = materialize(few.join(near.agg(F.collect_list(F.struct("id", "score")).alias("positives")), "id"), "positives")
    found = _in_tiles(
        known, all_, blocks, size, lambda t: negatives_of(t, negatives, least, most),
        "anchor bigint, positive bigint, positive_score bigint, id bigint, score bigint",
    )
    return _first(found, ["anchor", "positive"], negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
