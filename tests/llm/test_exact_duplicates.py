"""Groups of equal texts against a plain dictionary. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerscope.llm import exact_duplicates as ed
from tests.compare import assert_same_rows, duckdb_rows


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    return {
        i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g
    }


def made_up_texts():
    r = random.Random(4)
    texts = [None, "", " \n", "a b", "ab", "a  b", "É b", "Éb", "😀 x" * 9, "😀x " * 9, "x" * 5000, "x" * 4999 + " y", " x" * 5000]
    for n in (7, 8, 9, 16, 17, 40, 100):  # around the edges of blocks and pairs of blocks
        text = "".join(r.choice("ab") for _ in range(n))
        texts += [text, text[:-1], text + "a", "\t".join(text), text[8:] + text[:8]]
    texts += ["the same text"] * 50
    r.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block_bytes", [8, 4096])
def test_groups_equal_those_of_a_dictionary(spark, block_bytes):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in rows], "doc_id long, text string, row int, name string")
    got = ed.exact_duplicates(docs, block_bytes=block_bytes)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == expected(rows)


def test_blocks_that_share_fingerprints_get_names_of_their_own(spark, monkeypatch):
    strong = ed.fingerprints
    weak = lambda block, attempt: strong(block, attempt) if attempt else strong(F.substring(block, 1, 1), 0)
    monkeypatch.setattr(ed, "fingerprints", weak)
    rows = made_up_texts()
    got = ed.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), block_bytes=8)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == expected(rows)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    kind = "doc_id string, text string"
    rows = [("b", "x y"), ("b", "x y"), (None, "x y"), (None, "longer  x"), ("c", "longerx")]
    got = ed.exact_duplicates(spark.createDataFrame(rows, kind)).collect()
    assert sorted((r.doc_id or "", r.keep_id or "", r.group_size, r.kept) for r in got) == [
        ("", "", 2, True), ("", "b", 3, False), ("b", "b", 3, False), ("b", "b", 3, True), ("c", "", 2, False)
    ]
    assert ed.exact_duplicates(spark.createDataFrame([], kind)).count() == 0


def test_groups_of_all_documents_equal_those_of_sql(spark, data_root):
    folder = f"{data_root}/sf0.01"
    cols, want = duckdb_rows(folder, ed.EXACT_DUPLICATES)
    got = ed.documents_exact_duplicates(spark, folder)
    assert got.columns == cols
    assert_same_rows([tuple(r) for r in got.collect()], want, cols)
