"""Labelled documents to learn from, and scores turned into probabilities."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: At most so many labels are learned from. They are spread by a hash of the id, not taken from the front.
SAMPLE = 40_000


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, sample: int) -> DataFrame:
    """Texts of up to ``sample`` labelled documents: text, positive (boolean), check (a fifth, for calibration).

    The sampled labels are few by construction, so they are broadcast and the
    documents' texts stay where they are.
    """
    part = F.xxhash64(F.col(id_col).cast("string"), F.lit("sample"))
    few = (
        labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("positive"), part.alias("part"))
        .orderBy("part", "id", "positive").limit(sample)
        .select("id", "positive", (F.pmod("part", F.lit(5)) == 0).alias("check"))
    )
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text is not null")
    return own.join(F.broadcast(few), "id").drop("id")


def logistic(x: np.ndarray, positive: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through weighted scores of two classes.

    Both classes count alike, whatever their sizes. A small penalty keeps the
    slope finite where the classes don't overlap. Without rows of both classes
    the curve is flat at the share of positives.
    """
    ones, zeros = weight[positive].sum(), weight[~positive].sum()
    if not ones or not zeros:
        return 0.0, 6.0 if ones else -6.0
    each = np.where(positive, 0.5 / ones, 0.5 / zeros) * weight
    # Targets just short of 0 and 1, as a class of this size would suggest.
    target = np.where(positive, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    middle, spread = float((each * x).sum()), 0.0
    spread = math.sqrt(float((each * (x - middle) ** 2).sum())) or 1.0
    z = np.stack([(x - middle) / spread, np.ones_like(x)])
    curve = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(curve @ z, -30, 30)))
        slope = z @ (each * (p - target)) + 1e-4 * curve
        bend = (z * (each * p * (1 - p))) @ z.T + 1e-4 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        curve -= step * min(1.0, 2 / max(1e-9, float(np.abs(step).max())))
    return float(curve[0] / spread), float(curve[1] - curve[0] * middle / spread)


def held_out(id_col: str, folds: int, fold: int):
    """Whether a document's labels are kept for tests: crc32 of its id as text, modulo ``folds``, is ``fold``."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))
