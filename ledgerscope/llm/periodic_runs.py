"""Passages that repeat themselves over and over, found with an enhanced suffix array.

All suffixes of a text's words are sorted. Neighbours in that order share a
prefix of some length, and every such length d is the depth of an interval of
suffixes that share d words. Where suffixes i and i + d are both in the interval
but no longer alike after it, the words from i on are a square, d words twice,
that ends where its period ends. To find all of these, each suffix in the
smaller part of an interval looks up (in the inverse suffix array) whether the
suffix d words before or behind it is in the larger part.

Each square is then rotated to the left while the period holds, which gives the
whole run. Squares of different periods in one run are merged into the smallest.

Intervals are ranges of the suffix array; no tree is built. All steps are array
operations on many texts at once, inside a Spark task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerscope.llm import words as w

#: Text that is worked on at a time. A longer text is worked on alone.
SLICE_BYTES = 1 << 20


def word_codes(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words, a number for each that equal words share, and where each text's words begin."""
    lists = pc.ascii_split_whitespace(pc.fill_null(column, ""))
    words = lists.flatten()
    real = pc.greater(pc.binary_length(words), 0)  # white space at an end of a text gives an empty word
    before = np.concatenate(([0], np.cumsum(real.to_numpy(zero_copy_only=False))))
    heads = before[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
    words = words.filter(real)
    return words, words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64), heads


def _group_heads(order: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For places in sorted order, the first place that has the same key."""
    first = np.concatenate(([True], keys[order[1:]] != keys[order[:-1]]))
    return np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))


def suffix_array(codes: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """All suffixes in sorted order, each text's together, and ranks by their first 1, 2, 4, ... words.

    Suffixes with equal first words have equal ranks. Only those still tied
    are sorted again by twice as many words. Ranks end with one for no word.
    """
    n = len(codes)
    text = w.owners(heads)
    keys = text * (int(codes.max()) + 1) + codes
    order = np.argsort(keys, kind="stable")
    rank = np.full(n + 1, -1, np.int32)
    rank[order] = _group_heads(order, keys)
    ends = heads[1:][text]
    levels, size = [rank.copy()], 1
    while True:
        places = rank[order]
        tied = np.zeros(n, bool)
        tied[1:] = places[1:] == places[:-1]
        tied[:-1] |= tied[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            return order, levels
        own = order[at]
        beyond = own + size
        following = np.where(beyond < ends[own], rank[np.minimum(beyond, n)], -1).astype(np.int64)
        keys = rank[own].astype(np.int64) * (n + 1) + following + 1
        by = np.argsort(keys, kind="stable")
        order[at] = own[by]
        rank[own[by]] = at[_group_heads(by, keys)]
        levels.append(rank.copy())
        size *= 2


def common_words(a: np.ndarray, b: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """How many first words the suffixes at ``a`` and ``b`` share."""
    alike = [np.flatnonzero(levels[0][a] == levels[0][b])]
    for rank in levels[1:]:
        some = alike[-1]
        alike.append(some[rank[a[some]] == rank[b[some]]])
    shared = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        some = alike[k]
        x, y = a[some] + shared[some], b[some] + shared[some]
        shared[some[levels[k][x] == levels[k][y]]] += 1 << k
    return shared


def _rotations(at: np.ndarray, period: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """How many words before ``at`` the text already has the period that it has from there on."""
    start = at.copy()
    for k in reversed(range(len(levels))):
        before = start - (1 << k)
        inside = np.maximum(before, 0)
        same = (before >= 0) & (levels[k][inside] == levels[k][inside + period])
        start = np.where(same, before, start)
    return at - start


def _intervals(depth: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For boundaries ``at`` the range around each in which no other boundary has a smaller depth.

    To the left, the range also ends at a boundary of the same depth, so each
    one parts its range into two that no other boundary parts.
    """
    mins = [depth]
    while 1 << len(mins) <= len(depth):
        half = 1 << (len(mins) - 1)
        mins.append(np.minimum(mins[-1][:-half], mins[-1][half:]))
    own = depth[at]
    left, right = at - 1, at + 1  # both ends of depth are 0, less than any depth asked for
    for k in reversed(range(len(mins))):
        size, low = 1 << k, mins[k]
        begin = left - size + 1
        left = np.where((begin >= 0) & (low[np.maximum(begin, 0)] > own), left - size, left)
        fits = right + size <= len(depth)
        right = np.where(fits & (low[np.minimum(right, len(low) - 1)] >= own), right + size, right)
    return left, right


def _squares(order: np.ndarray, depth: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that ends where its period ends, in intervals of ``least`` suffixes or more."""
    n = len(order)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    at = np.flatnonzero(depth)
    left, right = _intervals(depth, at)
    wide = right - left >= least
    at, left, right = at[wide], left[wide], right[wide]
    small_left = at - left <= right - at
    begin, end = np.where(small_left, left, at), np.where(small_left, at, right)
    other_begin, other_end = np.where(small_left, at, left), np.where(small_left, right, at)
    sizes = end - begin
    of = np.repeat(np.arange(len(at)), sizes)
    suffix = order[np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + begin[of]]
    period = depth[at][of]
    found = []
    for step in (period, -period):
        partner = suffix + step
        inside = (partner >= 0) & (partner < n)
        where = place[np.where(inside, partner, 0)]
        hit = inside & (where >= other_begin[of]) & (where < other_end[of])
        found.append((np.minimum(suffix, partner)[hit], period[hit]))
    return np.concatenate([s for s, _ in found]), np.concatenate([p for _, p in found])


def runs(codes: np.ndarray, heads: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """All runs of all texts, sorted: rows of first word, length and period."""
    if len(codes) < 2:
        return np.zeros((0, 3), np.int64)
    order, levels = suffix_array(codes, heads)
    depth = np.zeros(len(codes) + 1, np.int64)
    depth[1:-1] = common_words(order[:-1], order[1:], levels)
    # A run of r periods has r suffixes that begin with the period, so smaller intervals can't hold one.
    at, period = _squares(order, depth, min_repeats)
    back = _rotations(at, period, levels)
    found = np.stack([at - back, back + 2 * period, period], axis=1)
    found = found[np.lexsort(found.T[::-1])]
    first = np.ones(len(found), bool)
    first[1:] = (found[1:, :2] != found[:-1, :2]).any(1)  # of the periods of one run the smallest
    found = found[first]
    return found[found[:, 1] >= np.maximum(min_words, min_repeats * found[:, 2])]


def _collapse(min_words: int, min_repeats: int):
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches, "text", SLICE_BYTES):
            words, codes, heads = word_codes(batch.column("text"))
            found = runs(codes, heads, min_words, min_repeats)
            covered = np.zeros(len(words) + 1, np.int64)
            np.add.at(covered, found[:, 0] + found[:, 2], 1)
            np.add.at(covered, found[:, 0] + found[:, 1], -1)
            keep = np.cumsum(covered)[:-1] == 0
            kept = pa.LargeListArray.from_arrays(np.concatenate(([0], np.cumsum(keep)))[heads], words.filter(pa.array(keep)))
            owner = np.searchsorted(heads, found[:, 0], side="right") - 1
            columns = [found[:, 0] - heads[owner], found[:, 1], found[:, 2]]
            spans = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(kind))
            offsets = np.searchsorted(owner, np.arange(len(heads))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(heads)), pa.ListArray.from_arrays(pa.array(offsets), spans),
                 pc.binary_join(kept, " ").cast(pa.string())],
                names=["id", "n_words", "runs", "collapsed"],
            )

    return collapse


def periodic_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Runs in every text, and the text with each of them cut down to its first period.

    A run is a stretch of words in which words ``period`` apart are equal, for
    the smallest such period, and which can't be made longer. Runs count from
    ``min_words`` words and ``min_repeats`` periods on.

    Returns one row per row of ``docs``: its id, ``n_words``, ``runs`` (an array
    of start, length and period in words, sorted) and ``collapsed``: the words
    that no run holds after its first period, joined by spaces.

    Words are parted by ASCII white space. Null, empty and blank texts have no
    words, no runs and an empty ``collapsed``. Ids may be null or repeat; other
    columns are ignored. A task's memory grows with its longest text, by about
    300 bytes a word.
    """
    rows = docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text")
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(
        _collapse(min_words, min_repeats),
        f"id {kind}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string",
    )
    return found.withColumnRenamed("id", id_col)
