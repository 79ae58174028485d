"""Runs against a search that tries every start and period. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerscope.llm.periodic_runs import periodic_runs, runs


def expected(words, min_words=6, min_repeats=4):
    found = {}
    n = len(words)
    for q in range(1, n // 2 + 1):
        i = 0
        while i < n - q:
            if words[i] != words[i + q]:
                i += 1
                continue
            end = i
            while end < n - q and words[end] == words[end + q]:
                end += 1
            if end - i >= q:
                found.setdefault((i, end - i + q), q)
            i = end
    return sorted((s, length, q) for (s, length), q in found.items() if length >= max(min_words, min_repeats * q))


def made_up_words():
    r = random.Random(7)
    texts = [[], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 500, ["a", "b"] * 4, ["a", "b"] * 3 + ["a"]]
    for _ in range(300):
        text = []
        while len(text) < r.randrange(60):
            unit = [r.choice("abc") for _ in range(r.randrange(1, 6))]
            text += (unit * 9)[: r.randrange(1, 8 * len(unit))]
        texts.append(text)
    text = ["a"]
    for _ in range(11):  # the Thue-Morse word, which has squares but no cubes
        text += ["b" if x == "a" else "a" for x in text]
    return texts + [text, text[:50] * 5 + text[:7]]


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (3, 3)])
def test_runs_equal_those_of_a_full_search(limits):
    texts = made_up_words()
    heads = np.cumsum([0, *map(len, texts)])
    got = [tuple(map(int, r)) for r in runs(np.array([ord(x) for t in texts for x in t]), heads, *limits)]
    want = [(s + int(h), length, q) for t, h in zip(texts, heads) for s, length, q in expected(t, *limits)]
    assert got == want and len(want) > 100
    for t in texts:  # alone, so that one word's suffixes may be most of all
        got = runs(np.array([ord(x) for x in t], np.int64), np.array([0, len(t)]), *limits)
        assert [tuple(map(int, r)) for r in got] == expected(t, *limits)


def test_texts_are_collapsed_to_first_periods(spark):
    texts = [" ".join(t) for t in made_up_words()] + [None, "", " \t\n", " É é\x0bÉ é É\té É é x ", "no\u00a0break " * 7]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "b " * 9, "x", 1), (3, "b " * 9, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, id string, runs int").repartition(3)
    got = periodic_runs(docs).collect()
    assert len(got) == len(rows)
    want = []
    for i, t, *_ in rows:
        words = (t or "").replace("\u00a0", "_").split()
        found = expected(words)
        dropped = {k for s, length, q in found for k in range(s + q, s + length)}
        kept = " ".join(x for k, x in enumerate(words) if k not in dropped).replace("_", "\u00a0")
        want.append((i is None, i or 0, len(words), found, kept))
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got) == sorted(want)
    assert periodic_runs(docs.limit(0)).count() == 0
