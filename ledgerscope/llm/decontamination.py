"""Benchmark passages in documents, found by Wu-Manber multi-pattern search over words.

The patterns are all windows of consecutive words of the benchmark's items. A
shift table over blocks of two words says how far the search may jump from a
block without skipping an occurrence; most blocks of a document are in no
pattern, so it reads about one word in nine. Where a shift is 0, the patterns
that end in this block form a bucket, and direct comparison confirms a match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm import words as w

#: Benchmark text that one pass over the documents searches for. More text takes more passes, never more memory.
PASS_BYTES = 16 << 20

#: Every separator byte becomes a space, A-Z become a-z.
_TRANSLATE = bytes(int(b) or 0x20 for b in w.ALPHANUMERIC)


def split_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, A-Z lower-cased."""
    return (text or "").encode().translate(_TRANSLATE).split()


class Patterns:
    """Shift table and suffix buckets for patterns that all have ``length`` words."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.far = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = {}

    def add(self, pattern: tuple[bytes, ...], item: str) -> None:
        for end in range(self.block, self.length + 1):
            key = pattern[end - self.block : end]
            self.shifts[key] = min(self.shifts.get(key, self.far), self.length - end)
        self.buckets.setdefault(pattern[-self.block :], {}).setdefault(pattern, set()).add(item)

    def search(self, text: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """The first word of every occurrence, and the items that hold the pattern."""
        length, block, far, shifts = self.length, self.block, self.far, self.shifts
        end = length
        while end <= len(text):
            key = tuple(text[end - block : end])
            shift = shifts.get(key, far)
            if not shift:
                if items := self.buckets[key].get(tuple(text[end - length : end])):
                    yield end - length, items
                shift = 1
            end += shift


def patterns(items: list[tuple[str, str]], window: int) -> list[Patterns]:
    """Search tables for all windows of the items, one for each pattern length that occurs."""
    by_length: dict[int, Patterns] = {}
    for item, text in items:
        own = split_words(text)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            by_length.setdefault(size, Patterns(size)).add(tuple(own[i : i + size]), item)
    return list(by_length.values())


def _searcher(tables):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches, "text"):
            n_words, hits, items = [], [], []
            for text in batch.column("text"):
                own = split_words(text.as_py())
                hit: set[int] = set()
                found: set[str] = set()
                for p in tables.value:
                    for at, names in p.search(own):
                        hit.update(range(at, at + p.length))
                        found |= names
                n_words.append(len(own))
                hits.append(list(hit))
                items.append(list(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("print"), pa.array(n_words, pa.int64()),
                 pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
                names=["id", "print", "n_words", "hits", "items"],
            )

    return search


def contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = 10, pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Which documents hold ``window`` consecutive words of a benchmark item.

    An item with fewer words, but not none, is one shorter window. Returns one
    row per document: the id, ``n_words``, ``n_hit`` (words inside any
    occurrence), ``n_items`` (items with occurring windows), ``items_sha256``
    (of those items' ids, sorted as strings and joined by commas) and
    ``contaminated`` (``n_hit`` > 0).

    Null and empty texts have no words. Items without id or words are ignored.
    Rows that repeat id and text give one row. The benchmark is searched for in
    passes of about ``pass_bytes`` of its text, so it may have any size.
    """
    spark = docs.sparkSession
    tests = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).dropna()
    total = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(total / pass_bytes))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("print"), F.col(text_col).alias("text"))
    kind = dict(rows.dtypes)["id"]
    found = None
    for k in range(passes):
        part = tests.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).collect()
        tables = spark.sparkContext.broadcast(patterns([tuple(x) for x in part], window))
        one = rows.mapInArrow(
            _searcher(tables), f"id {kind}, print bigint, n_words bigint, hits array<int>, items array<string>"
        )
        found = one if found is None else found.union(one)
    merged = found.groupBy("id", "print").agg(
        F.max("n_words").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return merged.select(
        F.col("id").alias(id_col),
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def documents_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return contamination(read("documents"), read("benchmark"))
