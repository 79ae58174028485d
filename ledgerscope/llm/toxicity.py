"""Toxic documents by two class-conditional Kneser-Ney models over words.

One model is learned from toxic documents, one from ordinary ones. What a class
has seen of a word, less a discount, gives the word's probability there. Both
back off to the same counts, from all documents: after how many different
words a word was seen. So a rare word that only one class knows still tells
something, and one that neither knows tells nothing.

Insults are few words in a long text. So only words count that are far likelier
in one class, and a document's score is the largest length-normalised
difference of the two log-likelihoods over any passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerscope.llm import labelled as lab
from ledgerscope.llm import words as w
from ledgerscope.workspace import materialize

#: Taken off every count. Toxic texts are few, so a word that one class has only once says little.
DISCOUNT = 0.95
#: Words in a passage. A shorter text is one passage of its own length.
PASSAGE = 100
#: Log-ratios nearer to 0 than this don't count: in a long text, many weak hints would add up to noise.
TELLING = 2.5
#: Shares in which the words of all documents are counted.
SHARES = 3


def _seen(share: int):
    """Every two neighbouring words of some texts, once: a word of this share and the one before it, 0 where a text begins."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches, "text"):
            word, heads = w.words(batch.column("text"), w.ALPHANUMERIC)
            before = np.concatenate((np.zeros(1, np.uint64), word))[: len(word)]
            before[heads[:-1][np.diff(heads) > 0]] = 0
            own = w.mix64(word) % np.uint64(SHARES) == share
            word, before = word[own], before[own]
            order = np.lexsort((before, word))
            word, before = word[order], before[order]
            fresh = np.ones(len(word), bool)
            fresh[1:] = (word[1:] != word[:-1]) | (before[1:] != before[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(word[fresh].view(np.int64)), pa.array(before[fresh].view(np.int64))], names=["word", "before"]
            )

    return pairs


def continuations(texts: DataFrame) -> DataFrame:
    """After how many different words (``kinds``) each ``word`` of all ``text`` was seen, as written tables.

    Pairs of words take more room than the texts. So words are counted in
    shares, one after the other, and only one share's pairs are on disk at a time.
    """
    counted = lambda share: texts.mapInArrow(_seen(share), "word bigint, before bigint").groupBy("word").agg(
        F.count_distinct("before").alias("kinds")
    )
    return reduce(DataFrame.unionByName, [materialize(counted(share), "continuations") for share in range(SHARES)])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in toxic and in ordinary texts."""
    for batch in w.slices(batches, "text"):
        for positive in (True, False):
            chosen = batch.filter(pc.equal(batch.column("positive"), positive))
            word, n = np.unique(w.words(chosen.column("text"), w.ALPHANUMERIC)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(word.view(np.int64)), pa.array(np.full(len(word), positive)), pa.array(n)],
                names=["word", "positive", "n"],
            )


def telling_words(counts: DataFrame, heard: DataFrame) -> DataFrame:
    """Words (``word``) with log P(word | toxic) - log P(word | ordinary) as ``ratio``, where that is far from 0.

    ``counts`` has each labelled word's ``toxic`` and ``ordinary`` occurrences,
    ``heard`` how many different words (``kinds``) stand before each word of all documents.
    """
    known = counts.agg(
        F.sum("toxic").alias("all_toxic"), F.sum("ordinary").alias("all_ordinary"),
        (F.count_if(F.col("toxic") > 0) + F.count_if(F.col("ordinary") > 0)).alias("types"),
    )
    shared = heard.agg(F.sum("kinds").alias("all_kinds"))
    totals = {k: float(v or 0) for row in (known.first(), shared.first()) for k, v in row.asDict().items()}
    # Both classes give the same share of their probability to what they have not seen often enough.
    freed = DISCOUNT * totals["types"] / max(1.0, totals["all_toxic"] + totals["all_ordinary"])
    backoff = freed * F.col("kinds") / max(1.0, totals["all_kinds"])
    own = lambda c: F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / max(1.0, totals[f"all_{c}"])
    ratio = F.log(own("toxic") + backoff) - F.log(own("ordinary") + backoff)
    return counts.join(heard, "word").select("word", ratio.alias("ratio")).filter(F.abs("ratio") > TELLING)


def passage_scores(column: pa.Array, words: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Each text's largest mean log-ratio over any passage. ``words`` are sorted."""
    prints, begins = w.words(column, w.ALPHANUMERIC)
    own = np.zeros(len(prints))
    if len(words):
        at = np.minimum(np.searchsorted(words, prints), len(words) - 1)
        own = np.where(words[at] == prints, ratios[at], 0)
    total = np.concatenate(([0], np.cumsum(own)))
    out = np.zeros(len(column))
    for i, (a, b) in enumerate(zip(begins[:-1], begins[1:], strict=True)):
        if b > a:
            size = min(PASSAGE, b - a)
            out[i] = (total[a + size : b + 1] - total[a : b + 1 - size]).max() / (size + 2)  # a word or two alone prove little
    return out


def _scored(model, text: str):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches, text):
            own = pa.array(passage_scores(batch.column(text), *model.value))
            yield pa.RecordBatch.from_arrays([*batch.columns, own], names=[*batch.schema.names, "x__"])

    return score


def toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    score_col: str = "score", sample: int = lab.SAMPLE,
) -> DataFrame:
    """Score every document from 0 to 1, higher where it is likelier toxic.

    Returns the rows of ``docs`` with ``score_col``, which replaces any column
    of that name.

    ``labels`` has 1 for toxic and 0 for ordinary documents; at most ``sample``
    of them are learned from, a fifth of these to turn log-likelihoods into
    probabilities. The shared counts come from all documents. Rows with a null
    id or label teach nothing. Null and empty texts score as texts without any
    sign of either class.
    """
    spark = docs.sparkSession
    known = materialize(lab.labelled_texts(docs, labels, id_col, text_col, label_col, sample), "labelled")

    heard = continuations(docs.select(F.col(text_col).alias("text")))
    counts = known.filter("not `check`").select("text", "positive").mapInArrow(_counted, "word bigint, positive boolean, n bigint")
    counts = counts.groupBy("word").agg(
        *[F.sum(F.when(F.col("positive") == c, F.col("n")).otherwise(0)).alias(name) for name, c in (("toxic", True), ("ordinary", False))]
    )
    telling = telling_words(materialize(counts, "word_counts"), heard).toPandas()
    words = telling["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    model = spark.sparkContext.broadcast((words[order], telling["ratio"].to_numpy(np.float64)[order]))

    tested = known.filter("`check`").select("text", "positive").mapInArrow(
        _scored(model, "text"), "text string, positive boolean, x__ double"
    )
    bars = tested.groupBy("positive", F.round("x__", 3).alias("x")).count().toPandas()
    slope, offset = lab.logistic(bars["x"].to_numpy(float), bars["positive"].to_numpy(bool), bars["count"].to_numpy(float))

    kind = T.StructType([*docs.schema.fields, T.StructField("x__", T.DoubleType())])
    score = 1 / (1 + F.exp(-(F.col("x__") * slope + offset)))
    return docs.mapInArrow(_scored(model, text_col), kind).withColumn(score_col, score).drop("x__")


def documents_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; every fifth document's labels are held out for tests."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    held = lab.held_out("doc_id", 5, 0)
    return toxicity(docs.select("doc_id", "text"), labels.filter(~held)).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
