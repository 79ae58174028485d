"""Lines that repeat an earlier line, with at most one word inserted, deleted or replaced.

Two lines within one word's edit become equal when that word is deleted. So
every line gives the hashes of all its variants with one word less, and equal
hashes are joined. Only lines that can have a partner do so: an edit leaves one
half of a line as it was, so a line that shares neither half with another line
is not expanded, and one that shares a half gives the variants of its other half
only.

Equal variants are joined with the earliest line among them, not with each
other, so a line with thousands of near copies costs one comparison for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.workspace import materialize

#: Lines with fewer words count as repeated only if they are equal: one edit is too much of them.
LEAST_WORDS = 5


def _half(words: str, side: int, base: Column) -> Column:
    """Hash of the half that an edit of the other one leaves alone. ``base``: words of the shorter line."""
    half = F.floor(base / 2).cast("int")
    own = F.slice(words, F.lit(1), half) if side == 0 else F.slice(words, F.size(words) - (base - half) + 1, base - half)
    return F.xxhash64(F.lit(side), base, own)


def text_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line with a word: id, pos, line (a hash), words (hashes), halves. A document without any has one row of nulls.

    Words are what spaces separate.
    """
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode_outer(F.split(text_col, "\n")).alias("pos", "text"))
    words = F.array_remove(F.split("text", " "), "")
    hashed = F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit((1 << 31) - 1)).cast("int"))
    n = F.size("words")
    halves = F.array(*[_half("words", side, n - less) for side in (0, 1) for less in (0, 1)])
    return lines.select("id", "pos", F.xxhash64("text").alias("line"), hashed.alias("words")).select(
        "id", "pos", F.when(n > 0, F.col("line")).alias("line"), "words", F.when(n >= LEAST_WORDS, halves).alias("halves")
    )


def one_edit_apart(a: str, b: str) -> Column:
    """Whether two arrays differ by one element replaced, inserted or deleted, or not at all."""
    short = F.when(F.size(a) <= F.size(b), F.col(a)).otherwise(F.col(b))
    long = F.when(F.size(a) <= F.size(b), F.col(b)).otherwise(F.col(a))
    unequal = F.zip_with(short, F.slice(long, F.lit(1), F.size(short)), lambda x, y: x != y)
    first = F.array_position(unequal, True).cast("int")  # 0: the shorter one begins the longer one
    rest = lambda c, at: F.slice(c, at, F.size(long))
    after = F.when(F.size(short) == F.size(long), rest(short, first + 1) == rest(long, first + 1)).otherwise(
        rest(short, first) == rest(long, first + 1)
    )
    return (F.size(long) - F.size(short) <= 1) & F.when(first == 0, F.lit(True)).otherwise(after)


def _running(values: str | Column, start: Column) -> Column:
    """``start`` and its sums with an array's first elements, up to all of them."""
    return F.aggregate(values, F.array(start), lambda s, x: F.concat(s, F.array(F.element_at(s, -1) + x)))


def with_sums_before(df: DataFrame, values: str, start: str, name: str) -> DataFrame:
    """Add ``start`` plus all earlier elements for each element of an array. Runs of about its length's root keep long arrays cheap."""
    width = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(values)))).cast("int")
    begins = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(values)), width)
    runs = df.withColumn("runs__", F.transform(begins, lambda i: _running(F.slice(values, i, width), F.lit(0).cast("long"))))
    before = F.slice(_running(F.transform("runs__", lambda r: F.element_at(r, -1)), F.col(start)), 1, F.size("runs__"))
    sums = F.zip_with("runs__", before, lambda r, b: F.transform(F.slice(r, 1, F.size(r) - 1), lambda x: x + b))
    return runs.withColumn(name, F.flatten(sums)).drop("runs__")


def _variants(lines: DataFrame) -> DataFrame:
    """Variants with one word less, for lines (line, first, words, shared): v, role, line, first.

    A variant's key sums hashes of its words with their places, so lines under
    one key have the same words in the same order but for the one left out.
    Each line's words are hashed once, whichever of its halves are shared.

    ``shared`` has the line's halves that other lines have too, each with its
    place in ``halves`` as ``kind``. A half of its own length (0, 2) leads to
    lines of the same length, which lack the same word at the same place, and to
    longer ones; one of a word less (1, 3) leads to shorter ones.
    """
    n = F.size("words")
    placed = lambda less: F.transform("words", lambda w, i: F.xxhash64(w, i - less).bitwiseAND((1 << 40) - 1))
    total = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda s, x: s + x)
    lines = lines.select("line", "first", "shared", n.alias("n"), placed(0).alias("own"), placed(1).alias("moved"))
    lines = lines.withColumns({"total": total("own"), "start": total("moved"), "gained": F.zip_with("own", "moved", lambda a, b: a - b)})
    # Words after the one left out move up by a place.
    lines = with_sums_before(lines, "gained", "start", "before").withColumn("closed", F.zip_with("before", "moved", lambda a, b: a - b))
    lines = lines.select("line", "first", "n", "own", "closed", "total", F.explode("shared").alias("s")).select("*", "s.*")

    half = F.floor((F.col("n") - F.col("kind") % 2) / 2).cast("int")
    begin, count = F.when(F.col("kind") < 2, half).otherwise(0), F.when(F.col("kind") < 2, F.col("n") - half).otherwise(half + 1)
    variant = lambda role, at, left: F.struct(F.xxhash64("half", at, left).alias("v"), F.lit(role).alias("role"))
    whole = F.lit(-1)
    part = lambda values: F.slice(values, F.col("begin") + 1, F.col("count"))
    lines = lines.withColumns({"begin": begin, "count": count})
    equal = F.transform(part("own"), lambda x, i: variant("equal", F.col("begin") + i, F.col("total") - x))
    alike = F.concat(equal, F.array(variant("short", whole, F.col("total"))))
    longer = F.transform(part("closed"), lambda x: variant("long", whole, x))
    own = F.when(F.col("kind") % 2 == 0, alike).otherwise(longer)
    return lines.select(F.explode(own).alias("x"), "line", "first").select("x.*", "line", "first")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, the lines that repeat an earlier line: id, ``n_lines``, ``repeated`` (line numbers from 0).

    Lines are ordered by document id, then by place. A line is repeated if an
    earlier one is equal to it or, from five words on, within one word's edit.
    Lines without a word never are. Null and empty texts have no lines. Rows
    that repeat an id count as one document.
    """
    lines = materialize(text_lines(docs, id_col, text_col), "lines")
    full = lines.filter("line is not null")
    first = F.min(F.struct("id", "pos")).alias("first")
    firsts = materialize(full.groupBy("line").agg(first), "firsts")

    halves = full.select("line", F.posexplode("halves").alias("kind", "half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).filter("a <> b")
    paired = materialize(halves.join(shared.select("half"), "half", "left_semi").distinct(), "halves")
    words = materialize(
        full.join(paired.select("line").distinct(), "line", "left_semi").join(firsts, "line")
        .filter("id <=> first.id and pos = first.pos").select("line", "first", "words").dropDuplicates(["line"]),
        "words",
    )
    by_line = paired.groupBy("line").agg(F.collect_list(F.struct("kind", "half")).alias("shared"))  # four at most
    variants = materialize(_variants(words.join(by_line, "line")), "variants")
    earliest = lambda *roles: F.min(F.when(F.col("role").isin(*roles), F.struct("first", "line")))
    groups = variants.groupBy("v").agg(
        earliest("equal").alias("equal"), earliest("short").alias("short"), earliest("long").alias("long"),
        F.min("line").alias("a"), F.max("line").alias("b"),
    ).filter("a <> b").drop("a", "b")
    partner = F.when(F.col("role") == "equal", F.col("equal")).when(F.col("role") == "short", F.col("long")).otherwise(F.col("short"))
    pairs = (
        variants.join(groups, "v").select("line", "first", partner.alias("p")).filter("p.first < first")
        .select("line", F.col("p.line").alias("earlier")).distinct()
    )
    near = (
        pairs.join(words.select("line", F.col("words").alias("own")), "line")
        .join(words.select(F.col("line").alias("earlier"), F.col("words").alias("other")), "earlier")
        .filter(one_edit_apart("own", "other")).select("line", F.lit(True).alias("near")).distinct()
    )
    known = firsts.join(near, "line", "left")
    gone = F.col("near").isNotNull() | (F.struct("id", "pos") != F.col("first"))
    return (
        lines.select("id", "pos", "line").join(known, "line", "left").groupBy("id")
        .agg(F.count("line").alias("n_lines"), F.array_sort(F.collect_list(F.when(gone, F.col("pos")))).alias("repeated"))
        .withColumnRenamed("id", id_col)
    )


def without_lines(text: Column, repeated: Column) -> Column:
    """A text without the given lines."""
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(repeated, i))
    return F.coalesce(F.when(F.size(repeated) == 0, text), F.array_join(kept, "\n"), text)


def documents_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated lines of all documents."""
    return repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
