"""Each operator against a brute-force version or an exact round trip, with odd rows. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerscope.llm import archive, decontamination, line_dedup, mixing, quality_rules, quotations, sharding
from ledgerscope.llm.quality_classifier import quality
from ledgerscope.llm.toxicity import continuations, toxicity

DOCS = "doc_id long, text string, lang string, source string, id string"
ODD = [(900, None, None, None, "x"), (901, "", "", "", None), (None, "null id", "en", "a", "x"), (902, "\n \n", "en", "a", "x")]


def documents(spark, texts, start=0):
    rows = [(start + i, t, "en" if i % 3 else "de", f"s{i % 4}", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + ODD, DOCS)


def test_benchmark_windows_match_a_plain_search(spark, prose):
    items = [("b1", " ".join(prose(1, 30))), ("b2", "Three short Words"), ("b3", None), (None, "lost item"), ("b10", " ".join(prose(1, 30)[5:20]))]
    texts = [" ".join(prose(2, 40)), "x " + items[0][1].upper() + "! y", "three,short--words and three short words", " ".join(prose(1, 30)[3:14])]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    want = {}
    for i, t in enumerate(texts):
        own, hit, names = split(t), set(), set()
        for name, item in items:
            ws = split(item)
            n = min(10, len(ws))
            for k in range(len(ws) - n + 1 if ws and name else 0):
                for at in range(len(own) - n + 1):
                    if own[at : at + n] == ws[k : k + n]:
                        hit |= set(range(at, at + n))
                        names.add(name)
        want[i] = (len(own), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest())
    bench = spark.createDataFrame(items, "item_id string, text string")
    for pass_bytes in (1 << 20, 60):  # one pass, then several
        got = decontamination.contamination(documents(spark, texts), bench, pass_bytes=pass_bytes).collect()
        assert {r.doc_id: tuple(r)[1:5] for r in got if r.doc_id is not None and r.doc_id < 900} == want
        assert len(got) == len(texts) + len(ODD)


def test_archive_gives_back_every_record(spark, tmp_path):
    page = "<p>é</p>" * 30
    rows = [(3, "http://a\r\nX: y", page), (1, "u", page), (2, None, page), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", "a\r\n\r\nb" * 40)]
    archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"))
    records = archive.read_archive(spark, str(tmp_path / "a"))
    got = {r.id: r for r in records.select("*", archive.header_field("WARC-Type").alias("kind"), archive.record_bytes().alias("record")).collect()}
    assert {i: bytes(r.payload) for i, r in got.items()} == {i: (t or "").encode() for i, _, t in rows}
    assert {i for i, r in got.items() if r.kind == "revisit"} == {2, 3}
    for r in got.values():
        head, block = bytes(r.record).split(b"\r\n\r\n", 1)
        assert int(re.search(rb"Content-Length: (\d+)", head)[1]) == len(block) - 4
    assert spark.read.parquet(str(tmp_path / "a" / "payloads")).count() == 4


def test_mixture_stays_within_a_block_of_the_weights(spark):
    sizes = {"a": 300, "b": 90, "c": 20, None: 5}
    rows = [(i, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    weights = {"a": 5, "b": 3, "c": 1, "": 1}
    mixed = mixing.mix_sources(
        spark.createDataFrame(rows, "doc_id long, source string"), weights=spark.createDataFrame(list(weights.items()), "source string, parts int"), block_rows=4
    ).select("position", "slot", "source", "row.doc_id").orderBy("position").collect()
    assert [r.position for r in mixed] == list(range(len(mixed))) and {r.doc_id for r in mixed} == {i for i, _ in rows}
    given = dict.fromkeys(weights, 0)
    for slot, source in sorted({(r.slot, r.source) for r in mixed}):
        given[source] += 1
        assert all(abs(given[s] - (slot + 1) * p / 10) < 1 for s, p in weights.items())


def test_small_sources_get_no_more_than_their_weight(spark):
    sizes = {"hot": 3000, "single": 1} | {f"s{i}": 40 + i % 3 for i in range(100)}
    rows = [(i, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string")).select("position", "slot", "source", "row.doc_id").collect()
    assert {r.doc_id for r in mixed} == {i for i, _ in rows} and sorted(r.position for r in mixed) == list(range(len(mixed)))
    total = sum(n**0.9 for n in sizes.values())
    block = len(mixed) / len({r.slot for r in mixed})
    for s, n in sizes.items():
        assert abs(sum(r.source == s for r in mixed) - len(mixed) * n**0.9 / total) < block + 0.1
    assert len(mixed) < 1.05 * 3000**0.1 * total


def test_mixture_is_the_same_in_ranges_of_any_size(spark):
    parts = np.array([50_000, 1, 1, 7, 999, 30_000, *range(2000, 2030)])
    sources = spark.createDataFrame([(f"{i:02d}", int(p)) for i, p in enumerate(parts)], "source string, parts long")
    whole, ranges = (
        [(r.slot, int(r.source), r.k) for r in mixing.schedule(sources, 5000, n).orderBy("slot").collect()] for n in (5000, 90)
    )
    assert whole == ranges and [slot for slot, _, _ in whole] == list(range(5000))
    given = np.zeros(len(parts))
    for slot, source, k in whole:
        assert given[source] == k
        given[source] += 1
        assert (abs(given - (slot + 1) * parts / parts.sum()) < 1).all()


def test_mixture_takes_the_earliest_deadline_in_every_slot(spark):
    r = random.Random(5)
    for n, slots in ((2, 60), (7, 300), (23, 400)):
        parts = [r.choice((1, 2, 5, 40, 300)) * r.randrange(1, 9) for _ in range(n)]
        total, ready, want = sum(parts), [], []
        blocks = sorted((k * total // p, -(-(k + 1) * total // p), i, k) for i, p in enumerate(parts) for k in range(slots))
        for slot in range(slots):
            while blocks[0][0] <= slot:
                ready.append(blocks.pop(0)[1:])
            ready.sort()
            want.append((slot, *ready.pop(0)[1:]))
        sources = spark.createDataFrame([(f"{i:02d}", p) for i, p in enumerate(parts)], "source string, parts long")
        got = mixing.schedule(sources, slots, 10).orderBy("slot").collect()
        assert [(x.slot, int(x.source), x.k) for x in got] == want


def test_shards_are_even_and_hold_every_row(spark, prose):
    r = random.Random(3)
    texts = [" ".join(prose(i, r.randrange(5, 60))) for i in range(600)] + ["the same text"] * 300
    rows = sharding.kd_shards(documents(spark, texts), shards=7).collect()
    assert len(rows) == len(texts) + len(ODD)
    size = [sum(x["size"] for x in rows if x.shard == s) for s in range(7)]
    assert max(size) - min(size) < 2 * max(x["size"] for x in rows) + 0.02 * sum(size) / 7
    for s in range(7):
        own = sorted(x.slot for x in rows if x.shard == s)
        assert own == list(range(len(own)))


def test_near_lines_match_all_pairs(spark, prose):
    r = random.Random(8)
    lines = []
    for i in range(60):
        line = prose(i % 12, 5 + i % 12, 50)
        at = r.randrange(len(line))
        line[at : at + r.randrange(2)] = ["new"] * r.randrange(2)
        lines.append(" ".join(line))
    texts = ["\n".join(lines[i : i + 6]) + "\n\nok" for i in range(0, 60, 6)]

    def near(a, b):
        a, b = sorted((a.split(), b.split()), key=len)
        cut = lambda x: {(i, *x[:i], *x[i + 1 :]) for i in range(len(x))}
        if a == b or min(len(a), len(b)) < 5:
            return a == b
        return len(a) == len(b) and bool(cut(a) & cut(b)) or len(b) == len(a) + 1 and any(x[1:] == tuple(a) for x in cut(b))

    seen, want = [], {}
    for i, t in enumerate(texts):
        for pos, line in enumerate(t.split("\n")):
            if line:
                if any(near(line, x) for x in seen):
                    want.setdefault(i, []).append(pos)
                seen.append(line)
    got = line_dedup.repeated_lines(documents(spark, texts).filter("doc_id < 900")).collect()
    assert {x.doc_id: x.repeated for x in got if x.repeated} == want and len(want) > 5


def test_near_lines_are_found_beside_reordered_ones_and_without_an_id(spark):
    texts = ["id qty 1 2 3 4 5 6", "id qty 1 2 4 3 5 6", "id qty 1 2 4 3 5 9", "id qty 1 2 4 3 9", "id qty 1 2 4 7 3 5 6", "of no id at all here"]
    rows = [*enumerate(texts), (None, "a line of no id at all"), (7, "a line of no id at least")]
    got = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.repeated} == {2, 3, 4, 7}


def test_rule_counts_and_binomial_bound(spark, prose):
    assert quality_rules.chance_of_at_most(2, 10, 0.3) == pytest.approx(0.3827827864)
    run = "a b c d e "
    texts = [run + "x " + run, "p *** q\np *** q\n\n p\nr s t u v w", " ".join(prose(4, 50, 10_000))]
    labels = spark.createDataFrame([(0, 1), (1, None), (None, 0)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_rules.quality_rules(documents(spark, texts), labels).collect()}
    assert tuple(got[0])[1:7] == (11, 11, 0, 0, 10, True)
    assert tuple(got[1])[1:7] == (13, 17, 6, 1, 0, False)
    assert [got[i].kept for i in (0, 1, 2, 900, 901)] == [False, True, True, False, False]


def test_classifiers_learn_what_marks_a_class(spark, prose):
    rows = [(i, " ".join(prose(i, 60) + (["grumblefrotz"] * 4 if i % 3 == 0 else []) + prose(i + 999, 30))) for i in range(300)]
    docs = spark.createDataFrame(rows + [(1000, None), (1001, ""), (None, "w001")], "doc_id long, text string").withColumn("score", F.lit("old"))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(None, 1), (5000, None)], "doc_id long, mark int")
    for scored in (toxicity(docs, labels, label_col="mark"), quality(docs, labels, label_col="mark")):
        got = [(r.doc_id, r.score) for r in scored.collect()]
        assert len(got) == 303 and all(0 <= s <= 1 for _, s in got)
        right = [(s >= 0.5) == (i % 3 == 0) for i, s in got if i is not None and 200 <= i < 300]
        assert sum(right) >= 97
    none = labels.limit(0)
    assert toxicity(docs, none, label_col="mark").count() == quality(docs, none, label_col="mark").count() == 303


def test_a_short_text_of_rare_insults_is_toxic(spark, prose):
    # Two insults, each in a language of its own; the words are invented.
    insult = {0: "grumblefrotz", 1: "schnörkelwütz"}
    text = lambda i: prose(i, 300, 3000) + [insult[i % 2]] * 4 * (i % 5 == 0) + prose(i + 999, 200, 3000)
    rows = [(i, " ".join(text(i))) for i in range(200)] + [(900 + i, f"You {x}!") for i, x in insult.items()] + [(950, "You w001!"), (951, " ")]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int")
    got = toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels).filter("doc_id >= 900")
    assert {r.doc_id: r.score >= 0.5 for r in got.collect()} == {900: True, 901: True, 950: False, 951: False}


def test_quotations_rebuild_the_conversation(spark):
    first, answer = "Shall we meet?\nTuesday suits me.", "Tuesday is fine."
    quote = lambda t: "\n".join("> " + x for x in t.split("\n"))
    rows = [
        (1, first), (2, first), (3, f"{answer}\n\nOn Monday Kim wrote:\n{quote(first)}"),
        (4, "> Tuesday suits me.\nMe too."), (5, f"Good.\n{quote(answer)}\n{quote(quote(first))}"), (6, None), (7, "> never sent\nWhat?"), (None, "x"),
    ]
    got = quotations.link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r.message_id: r.replies_to for r in got} == {1: None, 2: None, 3: 2, 4: 2, 5: 3, 6: None, 7: None}
    assert {r.message_id: r.conversation_id for r in got}[5] == 2 and {r.message_id: r.text for r in got}[3] == answer


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    bench = spark.createDataFrame([], "item_id string, text string")
    results = [
        mixing.mix_sources(docs), sharding.kd_shards(docs), line_dedup.repeated_lines(docs), quality_rules.quality_rules(docs, labels),
        decontamination.contamination(docs, bench), quality(docs, labels), quotations.link_quotations(docs, "doc_id"),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_every_different_word_before_a_word_counts(spark):
    texts = spark.createDataFrame([(f"w{i} end W{i} end",) for i in range(300)], "text string")
    kinds = sorted(r.kinds for r in continuations(texts).collect())
    assert kinds == [2] * 300 + [300]
