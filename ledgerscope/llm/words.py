"""Words of many texts at once, as 64-bit fingerprints in numpy arrays.

Texts arrive as Arrow batches inside a Spark task. A byte table says which
bytes belong to words and folds case; everything after that is array work, so
no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about so many bytes, which bounds a task's memory.
SLICE_BYTES = 4 << 20
_PIECE_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def byte_table(separators: set[int], fold_case: bool) -> np.ndarray:
    """A 256-entry table: 0 for separator bytes, else the byte, A-Z lower-cased if asked."""
    table = np.arange(256, dtype=np.uint8)
    if fold_case:
        table[65:91] += 32
    table[sorted(separators)] = 0
    return table


_SPACES = {0x20, *range(0x09, 0x0E)}
#: Words are runs of characters other than ASCII white space.
SPACED = byte_table(_SPACES, fold_case=False)
SPACED_LOWER = byte_table(_SPACES, fold_case=True)
#: Words are runs of ASCII letters, digits and any character beyond ASCII, lower-cased.
ALPHANUMERIC = byte_table({*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)}, fold_case=True)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit over the result."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def slices(batches: Iterator[pa.RecordBatch], text: int | str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have about ``size`` bytes, or one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in one array, and where each text begins (one more entry ends the last)."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    column = pa.concat_arrays([column])  # drops the offset of a slice
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def word_spans(lowered: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of the first word of each text."""
    inside = lowered != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = begins[(begins > 0) & (begins < len(lowered))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, begins)


def word_prints(lowered: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each word: a polynomial over its bytes, then mixed."""
    out = np.empty(len(starts), dtype=np.uint64)
    power = np.zeros(0, dtype=np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _PIECE_BYTES, side="right")))
        low, high = int(starts[at]), int(ends[to - 1])
        if len(power) < high - low:
            power = np.cumprod(np.full(max(high - low, _PIECE_BYTES), _BASE))
            inverse = np.cumprod(np.full(len(power), _INVERSE))
        total = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(lowered[low:high] * power[: high - low], out=total[1:])
        s = starts[at:to] - low
        out[at:to] = (total[ends[at:to] - low] - total[s]) * inverse[s]
        at = to
    return mix64(out)


def words(column: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words of the texts, and the number of the first word of each text."""
    raw, begins = text_bytes(column)
    lowered = table[raw]
    starts, ends, heads = word_spans(lowered, begins)
    return word_prints(lowered, starts, ends), heads


def owners(heads: np.ndarray) -> np.ndarray:
    """The text that each word belongs to."""
    return np.repeat(np.arange(len(heads) - 1), np.diff(heads))


def windows(prints: np.ndarray, heads: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``size`` words within a text, and the number of each run's first word."""
    n = len(prints) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = prints[:n].copy()
    for i in range(1, size):
        out *= _BASE
        out += prints[i : i + n]
    room = np.repeat(heads[1:], np.diff(heads))[:n] - np.arange(n) >= size
    at = np.flatnonzero(room)
    return mix64(out[at]), at
