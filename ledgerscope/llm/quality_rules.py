"""Quality rules whose cutoffs carry a guarantee: few good documents are rejected.

Every rule rejects documents in which some share is above a cutoff. Labelled
documents tell how many good ones a cutoff would reject. A cutoff may be used in
a stratum only if an exact binomial test shows, at the given confidence, that it
rejects at most a set share of the stratum's good documents. The tests' error
rate is divided by the number of strata and rules tested, so the guarantee holds
for all of them together. Stricter cutoffs reject a superset of what looser ones
do, so they are tested from the loosest on and need no further correction.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscope.llm import words as w
from ledgerscope.workspace import materialize

#: Share of good documents that a rule may reject, and the chance that any rule exceeds it.
RISK, ERROR = 0.01, 0.05
#: Cutoffs from 0.01 to 2, each about 11 % above the one before.
CUTOFFS = [round(0.01 * 200 ** (i / 50), 4) for i in range(51)]

#: What a rule looks at: one count as a share of another, 0 where that is 0.
MEASURES = {
    "symbols": ("n_symbols", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "long_words": ("word_chars", "20 * n_words"),
}

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def repeated_words(prints: np.ndarray, heads: np.ndarray, size: int = 5) -> np.ndarray:
    """Per text, the words inside any run of ``size`` words that the text holds twice or more."""
    found, at = w.windows(prints, heads, size)
    found = found ^ w.mix64(w.owners(heads).astype(np.uint64))[at]  # runs of different texts differ
    order = np.argsort(found)
    equal = found[order[1:]] == found[order[:-1]]
    first = at[order[np.concatenate((equal, [False])) | np.concatenate(([False], equal))]] if len(at) else at
    edge = np.zeros(len(prints) + 1, np.int64)
    np.add.at(edge, first, 1)
    np.add.at(edge, first + size, -1)
    return np.diff(np.concatenate(([0], np.cumsum(np.cumsum(edge[:-1]) > 0)))[heads])


def _line_counts(text: bytes) -> tuple[int, int]:
    """Lines with a word, and those among them that equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines), len(lines) - len(set(lines))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in w.slices(batches, "text"):
        column = batch.column("text")
        raw, begins = w.text_bytes(column)
        per_text = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[begins])
        prints, heads = w.words(column, w.SPACED)
        lines = np.array([_line_counts(raw[a:b].tobytes()) for a, b in zip(begins[:-1], begins[1:], strict=True)])
        counts = [
            np.diff(heads),
            per_text((w.SPACED[raw] != 0) & (raw & 0xC0 != 0x80)),  # bytes that begin a character
            per_text(_SYMBOL[raw]),
            lines[:, 0], lines[:, 1],
            repeated_words(prints, heads),
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("stratum"), *(pa.array(x, pa.int64()) for x in counts)],
            names=["id", "stratum", *_COUNTS],
        )


def chance_of_at_most(k: int, n: int, p: float) -> float:
    """P(X <= k) for a binomial X of n trials with chance p, exactly."""
    i = np.arange(1, k + 1)
    logs = np.concatenate(([0.0], np.cumsum(np.log((n - i + 1) / i) + math.log(p / (1 - p))))) + n * math.log1p(-p)
    return float(np.exp(logs).sum())


def certified_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """Per stratum and measure the chosen cutoff: stratum, measure, cutoff. Where none is safe or useful, no row.

    ``measured`` has id, stratum and the measures; ``labels`` has id and good
    (boolean). Of the safe cutoffs, the one that best tells bad from good
    documents is chosen, the loosest of equals.
    """
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES]))
    level = F.aggregate(F.lit(CUTOFFS), F.lit(0), lambda n, c: n + (F.col("value") > c).cast("int"))
    counts = (
        measured.join(labels, "id").select("stratum", "good", values.alias("x")).select("stratum", "good", "x.*")
        .groupBy("stratum", "measure", level.alias("level"))
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    whole = Window.partitionBy("stratum", "measure")
    above = whole.orderBy(F.desc("level"))
    tested = counts.select(
        "stratum", "measure", "level",
        F.sum("good").over(above).alias("lost"), F.sum("bad").over(above).alias("caught"),
        F.sum("good").over(whole).alias("good"), F.sum("bad").over(whole).alias("bad"),
    ).filter("level > 0 and caught > 0 and good > 0")
    tests = max(1, counts.select("stratum").distinct().count() * len(MEASURES))

    @F.pandas_udf("boolean")
    def safe(lost: pd.Series, good: pd.Series) -> pd.Series:
        return pd.Series([k < risk * n and chance_of_at_most(k, n, risk) <= error / tests for k, n in zip(lost, good)])

    gain = F.col("caught") / F.col("bad") - F.col("lost") / F.col("good")
    return (
        tested.filter(safe("lost", "good")).filter(gain > 0).groupBy("stratum", "measure")
        .agg(F.max(F.struct(gain.alias("gain"), F.col("level"))).alias("best"))
        # A level counts the cutoffs below a value: the loosest cutoff with the same effect is the level-th.
        .select("stratum", "measure", F.element_at(F.lit(CUTOFFS), F.col("best.level")).alias("cutoff"))
    )


def quality_rules(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang",
    label_col: str = "quality", risk: float = RISK, error: float = ERROR,
) -> DataFrame:
    """Count what is wrong with every document and say which to keep.

    Returns per row the id, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in five-word runs that the text repeats),
    ``base_failed`` (under 10 words, or over 20 % of them repeated) and
    ``kept`` (false if ``base_failed`` or above a certified cutoff).

    Null and empty texts have no words and are not kept. Documents without a
    stratum form one of their own. Labels with a null id or value don't count.
    """
    own = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"),
        F.col(text_col).alias("text"),
    )
    kind = dict(own.dtypes)["id"]
    counted = own.mapInArrow(_measured, f"id {kind}, stratum string, " + ", ".join(f"{c} bigint" for c in _COUNTS))
    measured = materialize(
        counted.select(
            "*", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words").alias("base_failed"),
            *[F.coalesce(F.try_divide(F.expr(a), F.expr(b)), F.lit(0.0)).alias(m) for m, (a, b) in MEASURES.items()],
        ),
        "measured",
    )
    known = labels.select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("good")).dropna()
    cutoffs = certified_cutoffs(measured.filter("not base_failed"), known, risk, error)
    rules = materialize(cutoffs.groupBy("stratum").pivot("measure", list(MEASURES)).agg(F.first("cutoff")), "cutoffs")
    limits = rules.select("stratum", *[F.col(m).alias(f"most_{m}") for m in MEASURES])
    passed = F.lit(True)
    for m in MEASURES:
        passed = passed & F.coalesce(F.col(m) <= F.col(f"most_{m}"), F.lit(True))
    return measured.join(limits, "stratum", "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & passed).alias("kept"),
    )


def documents_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdicts of all documents, with cutoffs certified per language."""
    return quality_rules(*(spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels")))
