"""Shards of near-equal size by k-d tree partitioning over document metadata.

The tree's points are documents with three coordinates: source, language and
length. A node is cut along the dimension in which it is widest, at the point
that divides its bytes in proportion to the shards on either side. Shards so
hold documents that are alike, and all have about the same size.

Where many documents share a value, a hash of the text decides their order, so
even one source with most of the data is cut evenly. Equal texts have equal
coordinates and stay together, unless they are many enough to unbalance a shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscope.llm.ranks import with_positions
from ledgerscope.workspace import materialize

#: Bytes that a record takes beside its text.
OVERHEAD = 16
#: Equal texts stay in one shard while they take no more than this share of it.
TOGETHER = 0.01

#: A coordinate: 14 bits of the value, then 34 bits of the hash. Three passes of 16 bits find a cut exactly.
_VALUE, _HASH, _PASS = 14, 34, 16


def _coordinate(value, tie):
    return F.shiftleft(F.pmod(value.cast("long"), F.lit(1 << _VALUE)), _HASH) + F.pmod(tie, F.lit(1 << _HASH))


def _points(rows: DataFrame, together: float) -> DataFrame:
    """Documents as points: rows of equal texts get the same coordinates while they are light enough."""
    texts = rows.groupBy("print").agg(F.sum("size").alias("weight"), F.min("source").alias("s"), F.min("lang").alias("l"))
    alone = F.col("weight") > together
    tie = F.when(alone, F.xxhash64("id", "print")).otherwise(F.xxhash64("print"))
    name = lambda own, shared: F.crc32(F.when(alone, F.col(own)).otherwise(F.col(shared)).cast("binary"))
    return rows.join(texts, "print").select(
        "id", "size", "text_crc32", "print", F.lit(0).alias("node"),
        F.array(
            _coordinate(name("source", "s"), tie), _coordinate(name("lang", "l"), tie),
            _coordinate(F.log2("size") * 400, tie),
        ).alias("at"),
    )


def _cuts(points: DataFrame, nodes: DataFrame) -> DataFrame:
    """Where to cut each node that holds more than one shard: node, first, shards, dim, cut."""
    width = [
        F.struct((F.max(F.shiftright(F.col("at")[i], _HASH)) - F.min(F.shiftright(F.col("at")[i], _HASH))).alias("w"), F.lit(i).alias("dim"))
        for i in range(3)
    ]
    found = (
        points.groupBy("node").agg(F.sum("size").alias("total"), F.greatest(*width).alias("widest"))
        .join(nodes.filter("shards > 1"), "node")
        .select(
            "node", "first", "shards", "widest.dim", F.lit(0).cast("long").alias("cut"), F.lit(0).cast("long").alias("below"),
            (F.col("total") * F.expr("shards div 2") / F.col("shards")).alias("wanted"),
        )
    )
    order = Window.partitionBy("node").orderBy("bin")
    for shift in range(_VALUE + _HASH - _PASS, -1, -_PASS):
        at = F.col("at")[F.col("dim")]
        bins = (
            points.join(found, "node").filter(F.shiftright(at, shift + _PASS) == F.col("cut"))
            .groupBy("node", F.shiftright(at, shift).alias("bin")).agg(F.sum("size").alias("own"))
        )
        # A node has at most 65,536 bins, so its window is small whatever the node's size.
        reached = bins.withColumn("upto", F.sum("own").over(order)).join(found.select("node", "below", "wanted"), "node")
        here = F.struct("bin", (F.col("upto") - F.col("own")).alias("less"), "own")
        hit = reached.groupBy("node").agg(
            F.coalesce(F.min(F.when(F.col("below") + F.col("upto") >= F.col("wanted"), here)), F.max(here)).alias("hit")
        )
        below = F.col("below") + F.col("hit.less")
        # In the last pass a bin is one coordinate, which goes to the side where it disturbs the balance less.
        over = F.lit(shift == 0) & (below + F.col("hit.own") - F.col("wanted") > F.col("wanted") - below)
        found = materialize(
            found.join(hit, "node").select(
                "node", "first", "shards", "dim", (F.col("hit.bin") - over.cast("int")).alias("cut"), below.alias("below"), "wanted"
            ),
            "cuts",
        )
    return found.select("node", "first", "shards", "dim", "cut")


def kd_shards(
    docs: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30, id_col: str = "doc_id",
    text_col: str = "text", source_col: str = "source", lang_col: str = "lang",
) -> DataFrame:
    """Deal all rows into shards of near-equal size: id, size, text_crc32, shard, slot.

    Shards are numbered from 0 and rows within a shard from 0 (``slot``).
    Without ``shards`` there are as many as ``target_bytes`` asks. A row's size
    is its text's bytes in UTF-8 plus 16. Null texts have none, and null
    metadata is a value of its own. A repeated row is a row like any other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    label = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = materialize(
        docs.select(
            F.col(id_col).alias("id"), (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("print"),
            label(source_col).alias("source"), label(lang_col).alias("lang"),
        ),
        "rows",
    )
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    shards = shards or max(1, -(-total // target_bytes))
    points = materialize(_points(rows, TOGETHER * total / shards), "points")
    spark, kind = docs.sparkSession, "node int, first int, shards int"
    nodes = [(0, 0, shards)]
    while any(n > 1 for _, _, n in nodes):
        cuts = _cuts(points, spark.createDataFrame(nodes, kind))
        right = F.coalesce(F.col("at")[F.col("dim")] > F.col("cut"), F.lit(False)).cast("int")
        points = materialize(
            points.join(cuts.select("node", "dim", "cut"), "node", "left")
            .withColumn("node", F.col("node") * 2 + right).drop("dim", "cut"),
            "points",
        )
        halves = [[(2 * i, at, n // 2), (2 * i + 1, at + n // 2, n - n // 2)] if n > 1 else [(2 * i, at, n)] for i, at, n in nodes]
        nodes = [x for pair in halves for x in pair]
    leaves = spark.createDataFrame(nodes, kind)
    placed = points.join(leaves.select("node", F.col("first").alias("shard")), "node")
    slots = with_positions(
        placed.select("id", "size", "text_crc32", "shard"), "shard", F.xxhash64("id", "text_crc32"), count, "slot"
    )
    return slots.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))


def documents_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal size."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return kd_shards(docs, shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
