"""Language identification by accuracy on rows the model has not seen."""

from __future__ import annotations

import random

from freightlens.llm.language import identified, identified_languages, with_language
from tests.llm.texts import SYLLABLES, text, vocabulary


def test_accuracy_on_held_out_rows(spark):
    r = random.Random(5)
    words = {k: vocabulary(k, r) for k in SYLLABLES}
    rows = [(i, text(words[k], r.choice([4, 20, 300]), r), k, "x") for i, k in enumerate(r.choices(list(SYLLABLES), k=600))]
    odd = [(1000, None), (1001, ""), (1002, "12 + 3 !"), (None, text(words["xb"], 20, r)), (1003, "日本語")]
    docs = spark.createDataFrame(rows + [(i, t, None, "x") for i, t in odd], "doc_id long, text string, lang string, lang_pred string")
    found = identified_languages(docs).collect()
    labels = {i: k for i, _, k, _ in rows}
    held = [x for x in found if x["held_out"] and x["doc_id"] in labels]
    assert len(found) == len(rows) + len(odd) and 60 < len(held) < 200
    assert sum(x["lang_pred"] == labels[x["doc_id"]] for x in held) > 0.97 * len(held)
    assert all(0 <= x["score"] <= 1 for x in found)
    assert {x["doc_id"]: x["lang_pred"] for x in found if x["doc_id"] in (1000, 1001, 1002)} == dict.fromkeys((1000, 1001, 1002), "und")
    left = with_language(docs)
    assert left.columns == docs.columns
    ids = {x["doc_id"] for x in left.collect()}
    assert set(labels) <= ids and not ids & {1000, 1001, 1002}


def test_texts_in_no_known_language_go(spark):
    r = random.Random(8)
    words = {k: vocabulary(k, r) for k in SYLLABLES}
    rows = [(i, text(words[k], r.choice([4, 20, 300]), r), k) for i, k in enumerate(r.choices(list(SYLLABLES), k=600))]
    clean = [(1000 + i, text(words[k], n, r), None) for i, (k, n) in enumerate((k, n) for k in SYLLABLES for n in (4, 40, 2000))]
    # Sentences and letter noise made up for this test.
    noise = " ".join("".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=r.randint(2, 9))) for _ in range(500))
    foreign = ["Сегодня хорошая погода, и люди идут домой.", "今天天气很好人们都回家了", "الطقس جميل اليوم والناس يعودون إلى البيت",
               "今日は天気がいいので人々は家に帰ります", "日本語", noise, noise[:60]]
    strange = [(2000 + i, t, None) for i, t in enumerate(foreign)]
    docs = spark.createDataFrame(rows + clean + strange, "doc_id long, text string, lang string")
    assert {x["doc_id"] for x in with_language(docs).collect()} == {i for i, _, _ in rows + clean}
    # Identification alone names the nearest language for every text with a letter.
    assert {x["lang_pred"] for x in identified_languages(docs).collect()} == set(SYLLABLES)


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "7", None)], "doc_id long, text string, lang string")
    assert [x["lang_pred"] for x in identified_languages(docs).collect()] == ["und", "und"]
    assert [x["doc_id"] for x in with_language(docs).collect()] == [1]
    assert identified_languages(docs.limit(0)).count() == 0 and identified(docs.limit(0), None).count() == 0
