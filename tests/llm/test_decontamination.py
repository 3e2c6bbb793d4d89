"""Benchmark passages: copied, with replaced words, in part, and absent."""

from __future__ import annotations

import random

from freightlens.llm.decontamination import leaked_items, without_leaks
from tests.llm.texts import changed, text, vocabulary


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    r = random.Random(4)
    words = vocabulary("xa", r)
    items = [text(words, n, r) for n in (6, 12, 30, 45, 60)]
    clean = [text(words, 200, r) for _ in range(60)]
    copied = [(f"{c} {item.upper()}, {c}", k) for k, item in enumerate(items) for c in clean[k:k + 2]]
    replaced = [(f"{c}\n{changed(items[k], len(items[k].split()) // 6, r)} {c}", k) for k in (2, 3, 4) for c in clean[9:12]]
    part = [(f"{clean[5]} {' '.join(items[4].split()[20:40])} {clean[6]}", 4)]
    dirty = copied + replaced + part
    rows = [(i, t) for i, (t, _) in enumerate(dirty)] + [(1000 + i, t) for i, t in enumerate([*clean, None, "", " "])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, searched string")
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (92, "too short")], "item_id int, text string")
    found = leaked_items(docs, benchmark)
    assert {(x["doc_id"], x["item_id"]) for x in found.collect()} == {(i, k) for i, (_, k) in enumerate(dirty)}
    left = without_leaks(docs, benchmark)
    assert left.columns == docs.columns
    assert sorted(x["doc_id"] for x in left.collect()) == [i for i, _ in rows if i >= 1000]


def test_empty_sides(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f g")], "item_id int, text string")
    assert leaked_items(docs, items.limit(0)).count() == 0 and without_leaks(docs, items.limit(0)).count() == 1
    assert leaked_items(docs.limit(0), items).count() == 0 and leaked_items(docs, items).count() == 1
