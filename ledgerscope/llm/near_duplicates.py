"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard verification.

A document is the set of its distinct word shingles. Circulant MinHash needs
two permutations only: the first scatters the shingles over 2**32 places, the
second, shifted circularly by one more step each time, gives every coordinate
of the signature. Bands of coordinates are bucket keys, and documents that
share a bucket are candidates.

Groups of copies may be huge, so no bucket is ever expanded into all pairs.
Documents with equal shingle sets are first merged into one representative.
Then each bucket links its members to its smallest id, and all links are
verified on the full shingle sets. Members that this leaves outside their
bucket's main component are compared with a few documents inside it, again and
again while that connects many of them. The few left are compared with the whole
bucket: any link not yet found must include one of them, so none is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm import words as w
from ledgerscope.llm.components import connected_components
from ledgerscope.workspace import materialize

#: 32 bands of 5 coordinates miss a pair of similarity 0.8 with a chance of 3 in a million.
BANDS, ROWS = 32, 5

#: Members of a bucket's main component that the ones outside it are compared with in a round.
HUBS = 8

_STEP = 0x9E3779B1
_BLOCK = 1 << 15


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of all texts, and where each text's shingles begin.

    A text with fewer than ``size`` words, but not none, has its whole word
    sequence as its one shingle.
    """
    prints, heads = w.words(column, w.SPACED_LOWER)
    found, at = w.windows(prints, heads, size)
    cuts = np.searchsorted(at, heads)
    sets = []
    for i in range(len(heads) - 1):
        own = found[cuts[i] : cuts[i + 1]]
        if len(own):
            own.sort()
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif heads[i + 1] > heads[i]:
            few = np.array([heads[i + 1] - heads[i]], dtype=np.uint64)
            for k in range(heads[i], heads[i + 1]):
                few = w.mix64(few + prints[k : k + 1])
            sets.append(few)
        else:
            sets.append(np.zeros(0, np.uint64))
    begins = np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=np.int64)))
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), begins


def signatures(shingles: np.ndarray, begins: np.ndarray, length: int) -> np.ndarray:
    """Circulant MinHash of non-empty sets: one row a set, ``length`` coordinates."""
    places = (shingles >> np.uint64(32)).astype(np.uint32)  # the first permutation
    out = np.empty((length, len(begins) - 1), dtype=np.uint32)
    at = 0
    while at < len(begins) - 1:
        to = max(at + 1, int(np.searchsorted(begins, begins[at] + _BLOCK, side="right")) - 1)
        own, cuts = places[begins[at] : begins[to]], begins[at:to] - begins[at]
        x, y = np.empty_like(own), np.empty_like(own)
        for k in range(length):
            np.add(own, np.uint32((k + 1) * _STEP & 0xFFFFFFFF), out=x)  # the shift
            for by, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):  # the second permutation
                np.right_shift(x, np.uint32(by), out=y)
                np.bitwise_xor(x, y, out=x)
                np.multiply(x, np.uint32(factor), out=x)
            out[k, at:to] = np.minimum.reduceat(x, cuts)
        at = to
    return out.T


def _sketches(size: int, bands: int, rows: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches, "text"):
            shingles, begins = shingle_sets(batch.column("text"), size)
            n = np.diff(begins)
            full = np.flatnonzero(n)
            keys = np.zeros((len(n), bands), dtype=np.uint64)
            if len(full):
                signature = signatures(shingles, np.append(begins[full], begins[-1]), bands * rows)
                key = np.arange(1, bands + 1, dtype=np.uint64)[None, :].repeat(len(full), 0)
                for i in range(rows):
                    key = w.mix64(key + signature[:, i::rows][:, :bands])
                keys[full] = key
            offsets = np.concatenate(([0], np.cumsum(np.where(n > 0, bands, 0)))).astype(np.int32)
            digests = [
                hashlib.blake2b(shingles[a:b].tobytes(), digest_size=16).digest() if b > a else None
                for a, b in zip(begins[:-1], begins[1:], strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(n, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[full].ravel().view(np.int64))),
                ],
                names=["id", "n", "same", "keys"],
            )

    return sketch


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches, "text"):
            shingles, begins = shingle_sets(batch.column("text"), size)
            values = pa.array(shingles.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), values)],
                names=["id", "shingles"],
            )

    return sets


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets have at least ``percent`` of their union in common."""
    sets_of = lambda c: sets.select(F.col("id").alias(c), F.col("shingles").alias(f"set_{c}"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    # b's sets go to a, which is the hub of many pairs: the hub's own set is never copied in a shuffle.
    return pairs.join(sets_of("b"), "b").join(sets_of("a"), "a").filter(100 * common >= percent * union).select("a", "b")


def _outside(crowded: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All members of buckets with their component, and those outside their bucket's largest one (``main``)."""
    placed = materialize(
        crowded.join(labels, "id", "left").select("bucket", "id", "n", F.coalesce("component", "id").alias("component")),
        "placed",
    )
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("members"))
    main = parts.groupBy("bucket").agg(F.max(F.struct("members", "component")).alias("most"), F.count("*").alias("parts"))
    main = main.filter("parts > 1").select("bucket", F.col("most.component").alias("main"))
    return placed, materialize(placed.join(main, "bucket").filter("component <> main"), "outside")


def _to_main_component(placed: DataFrame, outside: DataFrame) -> DataFrame:
    """Pairs (a, b) of each outside member b with a few of its bucket's main component, the same ones in all buckets."""
    main = outside.select("bucket", F.col("main").alias("component")).distinct()
    pick = [F.min(F.struct(F.xxhash64("id", F.lit(i)), "id"))["id"] for i in range(HUBS)]
    hubs = placed.join(main, ["bucket", "component"]).groupBy("bucket").agg(F.array_distinct(F.array(*pick)).alias("hubs"))
    return outside.join(hubs, "bucket").select(F.explode("hubs").alias("a"), F.col("id").alias("b")).distinct()


def _met(percent: int) -> Column:
    """Whether members ``a`` and ``b`` are compared: in the smallest bucket they share, unless their sizes rule a link out."""
    return (
        (F.col("a.bucket") == F.col("b.bucket"))
        & (F.col("a.component") != F.col("b.component"))
        & (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n"))
        & (F.array_min(F.array_intersect("a.all", "b.all")) == F.col("a.bucket"))
    )


def _compared(placed: DataFrame, outside: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Members that meet one from outside their bucket's main component, and the outside ones that they meet.

    Each is listed only in buckets where it has to be compared.
    """
    buckets = placed.groupBy("id").agg(F.collect_list("bucket").alias("all"))
    whole = placed.join(outside.select("bucket").distinct(), "bucket", "left_semi").join(buckets, "id")
    whole = materialize(whole.join(outside.select("id", "bucket", F.lit(True).alias("out")), ["id", "bucket"], "left"), "members")
    a, b = whole.alias("a"), whole.filter("out").alias("b")
    return a.join(b, _met(percent), "left_semi"), b.join(a, _met(percent), "left_semi")


def _links_in_bucket(placed: DataFrame, outside: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Verified pairs (a, b) of outside members with all members of other components in their buckets.

    Only true links leave the join: it compares the full sets itself.
    """
    a, b = [side.join(sets, "id").alias(name) for side, name in zip(_compared(placed, outside, percent), "ab")]
    common = F.size(F.array_intersect("a.shingles", "b.shingles"))
    near = _met(percent) & ((100 + percent) * common >= percent * (F.col("a.n") + F.col("b.n")))
    return a.join(b, near).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80,
    bands: int = BANDS, rows: int = ROWS,
) -> DataFrame:
    """Group documents that are linked by near-equal texts.

    Documents are linked when their sets of ``size``-word shingles have at
    least ``percent`` % of their union in common. Returns one row per input row:
    the id, ``n_shingles``, ``component_id`` (smallest id reachable over links)
    and ``kept`` (true for that smallest id).

    Null and empty texts have no shingles and are linked with nothing. Rows
    that repeat an id are one document and share its component. A row without
    an id has no component and is kept. Other columns are ignored.
    """
    rows_in = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(rows_in.dtypes)["id"]
    sketches = materialize(
        rows_in.mapInArrow(_sketches(size, bands, rows), f"id {kind}, n bigint, same binary, keys array<bigint>"),
        "sketches",
    )
    full = sketches.filter("n > 0 and id is not null")
    same = materialize(full.groupBy("same").agg(F.min("id").alias("first")), "same")

    in_bands = (
        full.join(same.select(F.col("first").alias("id")), "id", "left_semi")
        .select("id", "n", F.explode("keys").alias("bucket"))
        .distinct()
    )
    hubs = in_bands.groupBy("bucket").agg(F.min("id").alias("hub"), F.count("*").alias("members")).filter("members > 1")
    crowded = materialize(in_bands.join(hubs.drop("members"), "bucket"), "buckets")
    sets = materialize(
        rows_in.join(crowded.select("id").distinct(), "id", "left_semi").mapInArrow(
            _sets(size), f"id {kind}, shingles array<bigint>"
        ),
        "sets",
    )
    to_hub = crowded.filter("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    links = materialize(_verified(to_hub, sets, percent), "links")
    labels = connected_components(links)
    while True:
        placed, outside = _outside(crowded, labels)
        left = outside.select("id").distinct().count()
        if not left:
            break
        found = materialize(_verified(_to_main_component(placed, outside), sets, percent), "links")
        joined = found.select("b").distinct().count()
        if joined:
            links = links.union(found)
            labels = connected_components(links)
        if 10 * joined < left:
            placed, outside = _outside(crowded, labels)
            found = materialize(_links_in_bucket(placed, outside, sets, percent), "links")
            if not found.isEmpty():
                labels = connected_components(links.union(found))
            break

    firsts = same.join(labels.withColumnRenamed("id", "first"), "first", "left").select(
        "same", F.coalesce("component", "first").alias("component")
    )
    component = F.coalesce("component", "id")
    return sketches.join(firsts, "same", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def documents_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), size=2)
