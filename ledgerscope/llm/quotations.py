"""Conversations from messages that quote each other.

Mail and forum replies carry the text they answer in quoted lines, several
levels deep. Each quoted passage is normalised, hashed and joined to the latest
earlier message that holds it. That gives every message the one it replies to,
and each conversation without the quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.llm.components import connected_components
from ledgerscope.llm.ranks import TASK_ROWS
from ledgerscope.workspace import materialize

_MARKS = r"^((?:[ \t]*>)+)"
#: The line that mail programs put before a quotation.
_ATTRIBUTION = r"wrote:[ \t]*$"


def _normal(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _parsed(messages: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, own (text without quotes), lines (level, body)."""
    level = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), "[^>]", ""))
    body = lambda line: F.regexp_replace(line, _MARKS + "[ \t]?", "")
    lines = F.transform(F.split(F.coalesce(text_col, F.lit("")), "\r?\n"), lambda x: F.struct(level(x).alias("level"), body(x).alias("body")))
    rows = messages.select(F.col(id_col).alias("id"), lines.alias("lines"))
    quoted_next = lambda i: F.coalesce(F.get("lines", i + 1)["level"] > 0, F.lit(False))
    own = F.filter("lines", lambda x, i: (x["level"] == 0) & ~(x["body"].rlike(_ATTRIBUTION) & quoted_next(i)))
    return rows.select("id", F.regexp_replace(F.array_join(F.transform(own, lambda x: x["body"]), "\n"), r"^\s+|\s+$", "").alias("own"), "lines")


def _quoted(parsed: DataFrame) -> DataFrame:
    """Quoted passages (id, level, size, print): all that a message quotes at a level, and where each quotation begins."""
    levels = F.array_distinct(F.transform(F.filter("lines", lambda x: x["level"] > 0), lambda x: x["level"]))
    passage = lambda level, text: F.struct(level.alias("level"), _normal(text).alias("text"))
    whole = F.transform(
        levels, lambda n: passage(n, F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == n), lambda x: x["body"]), "\n"))
    )
    before = lambda i: F.when(i > 0, F.get("lines", i - 1)["level"]).otherwise(0)
    starts = F.filter("lines", lambda x, i: (x["level"] > 0) & (x["level"] != before(i)))
    first = F.transform(starts, lambda x: passage(x["level"], x["body"]))
    rows = parsed.select("id", F.explode(F.concat(whole, first)).alias("x")).filter("x.text <> ''")
    return rows.select("id", "x.level", F.length("x.text").alias("size"), F.xxhash64("x.text").alias("print"))


def latest_before(asked: DataFrame, held: DataFrame) -> DataFrame:
    """Add to ``asked`` (print, id, ...) the greatest smaller id in ``held`` (print, id) with the same print, as ``found``.

    Ids are dealt into ranges. A print that a large part of all messages share
    so spreads over many tasks, and what lies before a range comes from one row
    for each range and print.
    """
    low, high, n = held.agg(F.min("id"), F.max("id"), F.count("*")).first()
    width = max(1, ((high or 0) - (low or 0) + 1) // max(1, n // TASK_ROWS))
    dealt = lambda df: df.withColumn("range", F.floor(F.col("id") / width))
    more = [c for c in asked.columns if c not in ("print", "id")]
    both = dealt(asked.withColumn("own", F.lit(None).cast("long"))).unionByName(
        dealt(held.withColumn("own", F.col("id"))), allowMissingColumns=True
    )
    near = Window.partitionBy("print", "range").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    ranges = both.groupBy("print", "range").agg(F.max("own").alias("last"))
    far = Window.partitionBy("print").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("print", "range", F.max("last").over(far).alias("before"))
    found = both.withColumn("found", F.max("own").over(near)).filter("own is null").join(ranges, ["print", "range"])
    return found.select("print", "id", *more, F.coalesce("found", "before").alias("found")).filter("found is not null")


def link_quotations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """Messages in conversations, without the text they quote.

    Ids are whole numbers that grow with time. Returns, in the order of
    conversations and ids, so that a reply follows what it answers:
    ``conversation_id`` (the first message's id), the id, ``replies_to`` (null
    for a first message), ``quote_levels`` and ``text`` without quotes.

    A message answers the latest earlier message that holds a passage it
    quotes; of several, the least deeply quoted counts, then the longest
    passage. Null texts are empty. Messages without an id are left out, and
    rows that repeat an id are one message, of which the first text counts.
    """
    once = messages.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(text_col).alias("text"))
    parsed = materialize(_parsed(once, "id", "text"), "messages")
    passages = F.array_distinct(F.concat(F.array("own"), F.split("own", "\n")))
    held = parsed.select("id", F.explode(passages).alias("text")).select("id", _normal(F.col("text")).alias("text"))
    held = materialize(held.filter("text <> ''").select("id", F.xxhash64("text").alias("print")).distinct(), "held")
    best = F.max_by("found", F.struct(-F.col("level"), "size", "found"))
    parents = materialize(latest_before(_quoted(parsed), held).groupBy("id").agg(best.alias("replies_to")), "replies")
    groups = connected_components(parents.select(F.col("replies_to").alias("a"), F.col("id").alias("b")))
    levels = F.coalesce(F.array_max(F.transform("lines", lambda x: x["level"])), F.lit(0))
    return (
        parsed.join(parents, "id", "left").join(groups, "id", "left")
        .select(
            F.coalesce("component", "id").alias("conversation_id"), F.col("id").alias(id_col), "replies_to",
            levels.alias("quote_levels"), F.col("own").alias(text_col),
        )
        .orderBy("conversation_id", id_col)
    )
