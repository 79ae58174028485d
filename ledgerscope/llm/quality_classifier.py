"""Text quality by a support vector machine on naive Bayes features.

A text is the set of byte trigrams it holds, plus two marks: how often a word
follows itself, and how many words there are. Every feature is scaled by its
class log-count ratio, the naive Bayes weight. A linear hinge-loss model is
then fitted on the scaled features by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm import labelled as lab
from ledgerscope.llm import words as w
from ledgerscope.workspace import materialize

#: Documents fitted on and calibrated with: they meet in one process, so their number is bounded.
SAMPLE = 12_000
ROUNDS, COST = 12, 1.0

_CODES = 1 << 24
# No UTF-8 text holds the bytes FF and FE, so codes that begin with them are free for the two marks.
_REPEATS, _LENGTH = 0xFFFF00, 0xFFFE00


class Features:
    """Distinct features of texts. The table that finds them is reused from text to text."""

    def __init__(self):
        self.last = np.zeros(_CODES, np.int32)

    def __call__(self, column: pa.Array) -> Iterator[np.ndarray]:
        raw, begins = w.text_bytes(column)
        wide = raw.astype(np.int32)
        code = (wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:]
        prints, heads = w.words(column, w.SPACED_LOWER)
        again = np.concatenate(([0], np.cumsum(prints[1:] == prints[:-1]), [0]))
        for i in range(len(column)):
            own = code[begins[i] : max(begins[i], begins[i + 1] - 2)]
            place = np.arange(len(own), dtype=np.int32)
            self.last[own] = place
            n = int(heads[i + 1] - heads[i])
            repeats = again[heads[i + 1] - 1] - again[heads[i]] if n > 1 else 0
            marks = [_REPEATS + int(np.ceil(10 * repeats / max(1, n))), _LENGTH + n.bit_length()]
            yield np.append(own[self.last[own] == place], np.array(marks, np.int32))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    features = Features()
    for batch in w.slices(batches, "text"):
        own = [pa.array(x) for x in features(batch.column("text"))]
        offsets = np.concatenate(([0], np.cumsum([len(x) for x in own]))).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array(offsets), pa.concat_arrays(own)), batch.column("positive"), batch.column("check")],
            names=["features", "positive", "check"],
        )


def fit(sets: list[np.ndarray], positive: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Feature codes, their weights and the offset: naive Bayes scaling, then dual coordinate descent.

    A text's features have length 1 in all. Errors in the smaller class cost as
    much in total as errors in the larger one.
    """
    codes, index = np.unique(np.concatenate(sets), return_inverse=True)
    index = np.split(index, np.cumsum([len(s) for s in sets])[:-1])
    n = [max(1, int(positive.sum())), max(1, int((~positive).sum()))]
    counts = [np.ones(len(codes)), np.ones(len(codes))]
    for own, good in zip(index, positive, strict=True):
        counts[0 if good else 1][own] += 1
    ratio = np.log(counts[0] / (n[0] + 2)) - np.log(counts[1] / (n[1] + 2))

    scaled = [ratio[own] / np.sqrt(len(own)) for own in index]
    norm = [float(x @ x) + 1 for x in scaled]
    sign = np.where(positive, 1.0, -1.0)
    limit = COST * np.where(positive, max(n) / n[0], max(n) / n[1])
    weight, offset, dual = np.zeros(len(codes)), 0.0, np.zeros(len(sets))
    order = np.random.default_rng(1)
    for _ in range(ROUNDS):
        for i in order.permutation(len(sets)):
            margin = sign[i] * (weight[index[i]] @ scaled[i] + offset)
            new = min(max(dual[i] + (1 - margin) / norm[i], 0.0), limit[i])
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weight[index[i]] += step * scaled[i]
                offset += step
                dual[i] = new
    return codes, weight * ratio, offset


def _scored(model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, weights, offset = model.value
        table = np.zeros(_CODES, np.float32)
        table[codes] = weights
        features = Features()
        for batch in w.slices(batches, "text"):
            x = [float(table[own].sum()) / np.sqrt(len(own)) + offset for own in features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(x, pa.float64())], names=["id", "x"])

    return score


def quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    sample: int = SAMPLE,
) -> DataFrame:
    """Score every document from 0 to 1, higher where label 1 is likelier: the id and ``score``.

    At most ``sample`` labels are learned from, a fifth of them to turn margins
    into probabilities. Rows with a null id or label teach nothing. Null and
    empty texts are scored by their two marks alone. One row is returned for
    each row of ``docs``.
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = materialize(
        lab.labelled_texts(docs, labels, id_col, text_col, label_col, sample).mapInArrow(
            _features, "features array<int>, positive boolean, `check` boolean"
        ),
        "features",
    ).toArrow()
    sets = known.column("features").combine_chunks()
    ends = sets.offsets.to_numpy() if len(known) else np.zeros(1, np.int32)
    sets = np.split(sets.values.to_numpy(), ends[1:-1]) if len(known) else []
    positive, check = (known.column(c).to_numpy(zero_copy_only=False).astype(bool) for c in ("positive", "check"))

    model, slope, shift = (np.zeros(0, np.int32), np.zeros(0), 0.0), 0.0, 0.0
    if (~check).any():
        model = fit([s for s, c in zip(sets, check, strict=True) if not c], positive[~check])
        table = np.zeros(_CODES, np.float32)
        table[model[0]] = model[1]
        x = np.array([float(table[s].sum()) / np.sqrt(len(s)) + model[2] for s, c in zip(sets, check, strict=True) if c])
        slope, shift = lab.logistic(x, positive[check], np.ones(len(x)))

    kind = dict(own.dtypes)["id"]
    score = 1 / (1 + F.exp(-(F.col("x") * slope + shift)))
    scored = own.mapInArrow(_scored(docs.sparkSession.sparkContext.broadcast(model)), f"id {kind}, x double")
    return scored.select(F.col("id").alias(id_col), score.alias("score"))


def documents_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents; every fourth document's labels are held out for tests."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    held = lab.held_out("doc_id", 4, 2)
    return quality(docs, labels.filter(~held)).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
