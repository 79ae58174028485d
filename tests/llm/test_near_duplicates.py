"""Near-duplicate groups against all pairs compared in plain Python."""

from __future__ import annotations

import random
import re

import pytest

from ledgerscope.llm.near_duplicates import _compared, near_duplicates


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(fold))
    if not words:
        return set()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def expected(rows: list[tuple], size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t, size) for i, t in rows}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                group[y] = x
    return {i: (len(s), top(i)) for i, s in sets.items()}


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_those_of_all_pairs(spark, prose, size):
    r = random.Random(5)
    texts: list[str | None] = [None, "", " \n\t", "One", "one", "two words", "Two  WORDS", "É a b", "é a b", "x " * 3000]
    for seed in range(12):
        base = prose(seed, 20 + 15 * seed, 5000)
        texts.append(" ".join(base))
        for _ in range(6):  # a chain: each copy is near the one before, not always near the first
            base = list(base)
            base[r.randrange(len(base))] = f"new{r.random()}"
            texts.append("\n".join(base).upper() if r.random() < 0.3 else " ".join(base))
    r.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], "doc_id long, text string, id string, n int, keys int")
    got = {x.doc_id: x for x in near_duplicates(docs, size=size).collect()}
    want = expected(rows, size, 80)
    assert {i: (x.n_shingles, x.component_id) for i, x in got.items()} == want
    assert all(x.kept == (i == x.component_id) for i, x in got.items())
    assert len({c for _, c in want.values()}) < len(rows) - 20


def test_empty_table_repeated_rows_and_missing_ids(spark):
    kind = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], kind)).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f")]
    got = near_duplicates(spark.createDataFrame(rows, kind)).collect()
    assert sorted((x.doc_id or 0, x.component_id or 0, x.kept) for x in got) == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]


def test_members_are_listed_only_where_they_are_compared(spark):
    schema = "bucket bigint, id bigint, n bigint, component bigint"
    # 1 and 2 are one component, 3 shares buckets 10 to 14 with both; 4 is too long to be linked with any of them.
    placed = [(b, i, n, c) for b in range(10, 15) for i, n, c in ((1, 90, 1), (2, 100, 1), (3, 95, 3), (4, 900, 4))]
    outside = [r for r in placed if r[1] in (3, 4)]
    members, met = _compared(spark.createDataFrame(placed, schema), spark.createDataFrame(outside, schema), 80)
    assert sorted((r["bucket"], r["id"]) for r in members.collect()) == [(10, 1), (10, 2)]
    assert [(r["bucket"], r["id"]) for r in met.collect()] == [(10, 3)]
