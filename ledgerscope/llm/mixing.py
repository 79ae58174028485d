"""Mix sources to target weights by proportionate-fair (Pfair) scheduling.

A source with weight w must have given k blocks between slot floor(k / w) and
slot ceil(k / w). Every block so has a release time and a deadline, and taking
the released block with the earliest deadline meets them all: at any point of
the mixture, each source is less than one block from its share.

No slot stays empty, so after each slot a known number of blocks is open
(released, but not yet taken): those released so far, less the slots so far.
Earliest deadline first then means that those with the latest deadlines stay
open. This rule lets ranges of slots be scheduled apart from each other. A range
begins with the blocks whose windows reach into it; the least number of open
blocks since a block's release tells whether it is still among them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscope.llm.ranks import with_positions
from ledgerscope.workspace import materialize

BLOCK_ROWS = 16
#: Slots that are scheduled together in a row's arrays, or as many as there are sources.
RANGE_SLOTS = 1000
#: Weights follow sizes to this power: below 1, small sources get more than their share.
POWER = 0.9

_BLOCK = "struct<deadline:bigint,source:string,k:bigint>"


def _ratio(count: str, times: str, by: str, up: bool = False) -> Column:
    """count * times / by in whole numbers, rounded down or up. The product may have 37 digits."""
    product = f"cast({count} as decimal(18,0)) * cast({times} as decimal(18,0))"
    return F.expr(f"({product} + {f'cast({by} as decimal(18,0)) - 1' if up else 0}) div cast({by} as decimal(18,0))")


def _after_each(acc: Column, event: Column, begin: Column) -> Column:
    """Add an event's blocks to the open ones and close all but the ``open`` latest; in the range, those closed are taken."""

    def split(blocks: Column) -> Column:
        closed = F.greatest(F.size(blocks) - event["open"].cast("int"), F.lit(0))
        taken = F.when(event["slot"] >= begin, F.slice(blocks, F.lit(1), closed)).otherwise(F.array().cast(f"array<{_BLOCK}>"))
        return F.struct(F.slice(blocks, closed + 1, F.size(blocks)).alias("open"), F.concat(acc["taken"], taken).alias("taken"))

    return F.transform(F.array(F.sort_array(F.concat(acc["open"], event["blocks"]))), split)[0]


def schedule(sources: DataFrame, slots: int, range_slots: int = RANGE_SLOTS) -> DataFrame:
    """Which source's which block stands in each slot: slot, source, k. ``sources`` has (source, parts)."""
    spark = sources.sparkSession
    period, n = sources.agg(F.coalesce(F.sum("parts"), F.lit(1)), F.count("*")).first()
    length = max(range_slots, n)
    ranges = max(1, -(-slots // length))
    none = F.lit(None).cast(_BLOCK).alias("block")

    # Blocks from ``first`` to before ``next`` are released in the range.
    shares = sources.select("source", "parts", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(ranges - 1).cast("long"))).alias("range"))
    shares = shares.repartition("range").withColumns({
        "first": _ratio(f"range * {length}", "parts", str(period), up=True),
        "next": _ratio(f"(range + 1) * {length}", "parts", str(period), up=True),
    })
    blocks = shares.filter("first < next").select("range", "source", "parts", F.explode(F.expr("sequence(first, next - 1)")).alias("k"))
    blocks = blocks.select(
        "range", _ratio("k", str(period), "parts").alias("slot"), F.lit(0).alias("before"),
        F.struct(_ratio("k + 1", str(period), "parts", up=True).alias("deadline"), "source", "k").cast(_BLOCK).alias("block"),
    )
    every = spark.range(ranges * length if n else 0).select(F.expr(f"id div {length}").alias("range"), F.col("id").alias("slot"), F.lit(0).alias("before"), none)
    earlier = shares.select("range", (F.col("range") * length).alias("slot"), F.col("first").alias("before"), none)
    arrivals = blocks.unionByName(every).unionByName(earlier).groupBy("range", "slot").agg(
        F.collect_list("block").alias("blocks"), (F.sum("before") + F.count("block")).alias("released")
    )
    within = Window.partitionBy("range")
    arrivals = arrivals.withColumn("open", F.sum("released").over(within.orderBy("slot")) - F.col("slot") - 1)
    # ``least``: the fewest open blocks from this slot to the end of its range.
    arrivals = materialize(arrivals.withColumn("least", F.min("open").over(within.orderBy(F.desc("slot")))), "arrivals")

    lowest = arrivals.groupBy((F.col("range") + 1).alias("into")).agg(F.min("open").alias("lowest"))
    waiting = arrivals.select("range", "slot", "least", F.explode("blocks").alias("block"))
    waiting = waiting.withColumn("last", F.least(F.expr(f"(block.deadline - 1) div {length}"), F.lit(ranges - 1))).filter("last > range")
    waiting = waiting.withColumn("into", F.explode(F.expr("sequence(range + 1, last)"))).join(lowest, "into")
    since = Window.partitionBy("block.source", "block.k").orderBy("into")
    fewest = F.min(F.when(F.col("into") == F.col("range") + 1, F.col("least")).otherwise(F.col("lowest"))).over(since)
    waiting = waiting.select(F.col("into").alias("range"), "slot", F.array("block").alias("blocks"), fewest.alias("open"))

    events = arrivals.select("range", "slot", "blocks", "open").unionByName(waiting)
    events = events.groupBy("range").agg(F.sort_array(F.collect_list(F.struct("slot", "blocks", "open"))).alias("events"))
    empty = F.array().cast(f"array<{_BLOCK}>")
    taken = F.aggregate(
        "events", F.struct(empty.alias("open"), empty.alias("taken")),
        lambda acc, event: _after_each(acc, event, F.col("range") * length), lambda acc: acc["taken"],
    )
    placed = events.select("range", F.posexplode(taken).alias("nth", "block"))
    return placed.select((F.col("range") * length + F.col("nth")).alias("slot"), "block.source", "block.k").filter(F.col("slot") < slots)


def target_parts(sizes: DataFrame, power: float = POWER) -> DataFrame:
    """Weights from rows (source, members): source, parts. A source of one row has 1,000 parts, so rounding hardly matters."""
    return sizes.select("source", F.round(F.pow("members", F.lit(power)) * 1000).cast("long").alias("parts"))


def block_size(known: DataFrame, most: int) -> int:
    """``most``, halved until no source's last block, which may be partly filled, makes the mixture longer than its rows do."""
    sizes = [most >> i for i in range(most.bit_length())]
    lengths = [F.max(F.ceil(F.col("members") / size) * size / F.col("parts")) for size in sizes]
    rows, parts, *lengths = known.agg(F.max(F.col("members") / F.col("parts")), F.max("parts"), *lengths).first()
    return next((s for s, length in zip(sizes, lengths, strict=True) if parts and length <= rows + s / parts), 1)


def mix_sources(
    docs: DataFrame, source_col: str = "source", weights: DataFrame | None = None, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Order rows so that every stretch of the mixture has the sources in their target weights.

    ``weights`` has (source, parts); a source's weight is its share of all
    parts, and sources without one are left out, as a weight of 0 asks. By
    default all sources take part, with weights that follow their sizes to the
    power 0.9. The mixture goes on until every row was given once; sources that
    are through by then start again, so their rows occur more than once.

    Blocks have ``block_rows`` rows, or fewer where sources are so small that
    whole blocks of them would make the mixture longer.

    Returns ``row`` (all columns of ``docs``), ``source``, ``epoch`` (0 for a
    row's first occurrence), ``slot`` (the block's) and ``position``, gapless
    from 0. A null source is a source of its own.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"))
    sizes = materialize(rows.groupBy("source").agg(F.count("*").alias("members")), "sizes")
    weights = target_parts(sizes) if weights is None else weights.select("source", "parts").filter("parts > 0")
    known = materialize(sizes.join(weights, "source"), "sources")
    size = block_size(known, block_rows)
    total, period = known.agg(F.coalesce(F.sum("members"), F.lit(0)), F.coalesce(F.sum("parts"), F.lit(1))).first()
    known = known.withColumn("blocks", F.ceil(F.col("members") / size))
    slots = known.agg(F.max(_ratio("blocks", str(period), "parts", up=True))).first()[0] or 0

    given = materialize(schedule(known.select("source", "parts"), slots).join(known, "source"), "schedule")
    end = (given.filter("k = blocks - 1").agg(F.max("slot")).first()[0] or 0) + 1  # slots until every row was given
    places = given.filter(F.col("slot") < end).select(
        "source", "slot", "members", F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("nth"), (F.col("k") * size + F.col("nth")).alias("at")
    )
    places = places.select(
        F.col("source").alias("of"), F.expr("at % members").alias("own"), F.expr("at div members").alias("epoch"),
        "slot", (F.col("slot") * size + F.col("nth")).alias("place"),
    )
    numbered = with_positions(rows, "source", F.xxhash64("row"), total)
    return numbered.join(places, (F.col("source") == F.col("of")) & (F.col("position") == F.col("own"))).select(
        "row", "source", "epoch", "slot", F.col("place").alias("position")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixture of all documents' sources: which document stands where."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source")
    return mix_sources(docs).select("position", "slot", "epoch", "source", "row.doc_id")
