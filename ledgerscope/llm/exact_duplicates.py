"""Equal texts by deterministic block naming.

A text without its white space is cut into blocks of a fixed size. All
different blocks are sorted, and a block's name is its place in that order.
Then pairs of adjacent names are sorted and named in the same way, again and
again, until every text has one name. Two texts have the same name after the
same number of rounds exactly when they are equal.

Text is moved once, for the blocks. After that only integers are. Sorting
starts from distinct blocks and distinct pairs, which Spark finds before it
shuffles, so a text that a third of all rows repeat weighs no more than others.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.workspace import materialize

#: Bytes in a block. Most texts have few blocks, and thus few rounds.
BLOCK_BYTES = 4096

#: ASCII white space, which doesn't count when texts are compared.
SPACES = " \t\n\v\f\r"

#: The groups of a table ``documents`` in DuckDB SQL, which compares whole texts.
EXACT_DUPLICATES = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS own
  FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY own ORDER BY chars DESC, doc_id) AS keep_id,
  count(*) OVER (PARTITION BY own) AS group_size, keep_id = doc_id AS kept, sha256(own) AS text_sha256
FROM d
"""


def squeezed(text: Column) -> Column:
    """The text's UTF-8 bytes without white space; null has none."""
    text = F.coalesce(text, F.lit(""))
    for space in SPACES:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text.cast("binary")


def blocks(data: Column, size: int) -> Column:
    """All blocks of ``size`` bytes, the last one shorter. Without bytes there is one empty block."""
    last = F.greatest(F.floor((F.octet_length(data) - 1) / size), F.lit(0))
    return F.transform(F.sequence(F.lit(0).cast("long"), last), lambda i: F.substring(data, (i * size + 1).cast("int"), F.lit(size)))


def fingerprints(block: Column, attempt: int) -> Column:
    """Two numbers that stand for a block wherever its text needn't be moved."""
    return F.struct(F.xxhash64(F.lit(2 * attempt), block).alias("a"), F.xxhash64(F.lit(2 * attempt + 1), block).alias("b"))


def _once(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often ``use`` needs it."""
    return F.transform(F.array(value), use)[0]


def _named(pairs: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) with a name: their places in sorted order, with gaps."""
    return materialize(pairs.orderBy("a", "b").withColumn("name", F.monotonically_increasing_id()), "names")


def _first_names(docs: DataFrame, id_col: str, text_col: str, size: int) -> tuple[DataFrame, DataFrame]:
    """Every row with the fingerprints of its blocks, and the names of these.

    All different blocks meet under their fingerprints. Should two share one,
    other fingerprints are taken, so that a name always stands for one block.
    """
    data = squeezed(F.col(text_col))
    for attempt in count():
        prints = _once(data, lambda d: F.struct(
            F.sha2(d, 256).alias("text_sha256"), F.transform(blocks(d, size), lambda b: fingerprints(b, attempt)).alias("pairs")
        ))
        rows = docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
            F.coalesce(F.char_length(text_col), F.lit(0)).alias("chars"), prints.alias("prints"),
        ).select("row", "id", "chars", "prints.*")
        parts = docs.select(F.explode(_once(data, lambda d: blocks(d, size))).alias("block"))
        different = parts.select(fingerprints(F.col("block"), attempt).alias("print"), "block").select("print.*", "block").distinct()
        names = _named(different.groupBy("a", "b").agg(F.count("*").alias("blocks")))
        if names.filter("blocks > 1").isEmpty():
            return materialize(rows, "rows"), names.drop("blocks")


def text_names(rows: DataFrame, names: DataFrame) -> DataFrame:
    """For every row the round in which its text had one name, and that name.

    ``rows`` have an array of ``pairs``, ``names`` has the names of all of them.
    """
    longest = rows.agg(F.max(F.size("pairs"))).first()[0] or 1
    done = None
    for level in count():
        each = rows.select("row", F.posexplode("pairs").alias("pos", "pair")).select("row", "pos", "pair.*")
        names = names or _named(each.select("a", "b").distinct())
        own = F.array_sort(F.collect_list(F.struct("pos", "name")))["name"]
        named = materialize(each.join(names, ["a", "b"]).groupBy("row").agg(own.alias("own")), "named")
        whole = named.filter("size(own) = 1").select("row", F.lit(level).alias("level"), F.col("own")[0].alias("name"))
        done = whole if done is None else done.union(whole)
        if longest == 1:
            return done
        # A last name without a neighbour is paired with -1, which is no name.
        second = lambda i: F.coalesce(F.get("own", 2 * i + 1), F.lit(-1).cast("long"))
        pair = lambda i: F.struct(F.get("own", 2 * i).alias("a"), second(i).alias("b"))
        halves = F.sequence(F.lit(0), F.floor((F.size("own") - 1) / 2).cast("int"))
        rows = named.filter("size(own) > 1").select("row", F.transform(halves, pair).alias("pairs"))
        names, longest = None, (longest + 1) // 2


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Groups of texts that are equal but for white space, and the row of each that stays.

    Returns one row per row of ``docs``: its id, ``keep_id`` (the id of the row
    that stays), ``group_size``, ``kept`` and ``text_sha256`` (of the text
    without white space). The row with the most characters stays, white space
    included, then the one with the smallest id.

    Null, empty and blank texts are equal to each other. A row without an id
    stays only where no row with one has as many characters. Of rows that
    repeat id and text one stays. Other columns are ignored.
    """
    rows, names = _first_names(docs, id_col, text_col, block_bytes)
    found = materialize(rows.drop("pairs").join(text_names(rows, names), "row"), "texts")
    order = F.struct(-F.col("chars"), F.col("id").isNull(), "id", "row")
    groups = found.groupBy("level", "name").agg(
        F.min_by(F.struct("id", "row"), order).alias("first"), F.count("*").alias("group_size")
    )
    return found.join(groups, ["level", "name"]).select(
        F.col("id").alias(id_col), F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256",
    )


def documents_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts among all documents."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
