"""Licence statements against set arithmetic on the same templates."""

from __future__ import annotations

import re

from freightlens.llm.license_texts import wordings
from freightlens.llm.licenses import SIMILARITY, license_statements


def bigrams(value: str) -> set[tuple[str, str]]:
    words = re.findall(r"[^\W_]+", value.lower())
    return set(zip(words, words[1:]))


def test_statements(spark):
    mit = dict(wordings()[::-1])["MIT"]
    long = next(t for k, t in wordings() if k == "MIT" and len(t) > 300)
    texts = ["Some prose.\nReleased under the MIT License.\nMore prose here.", long.upper(), f"Intro\n\n{long[:200]}\n{long[200:]}\n\nEnd",
             "This work is licensed under the GNU General Public License, version 3.", "all rights reserved", "no licence at all here",
             "licensed", "", None, mit + "\n" + mit, long[:150], "Permission " * 400]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    expected = {}
    for i, t in enumerate(texts):
        for passage in {*(t or "").split("\n"), *re.split(r"\n\s*\n", t or "")}:
            own = bigrams(passage)
            alike = [(2 * len(own & bigrams(w)) / (len(own) + len(bigrams(w))), k) for k, w in wordings()] if own else []
            score, name = max(alike, default=(0, ""))
            if score >= SIMILARITY:
                expected[i, name] = max(score, expected.get((i, name), 0))
    found = {(x["doc_id"], x["license"]): x["similarity"] for x in license_statements(docs).collect()}
    assert found.keys() == expected.keys() and all(abs(found[k] - expected[k]) < 1e-9 for k in found)
    assert {0, 1, 2, 3, 4} <= {i for i, _ in found} and (3, "GPL-3.0") in found
    assert license_statements(docs.limit(0)).count() == 0


def test_statements_inside_other_text(spark):
    long = next(t for k, t in wordings() if k == "MIT" and len(t) > 300)
    wrapped = "\n".join(" * " + long[i:i + 60] for i in range(0, len(long), 60))
    texts = {
        "Copyright 2020 Acme Inc. All rights reserved.": {"All-Rights-Reserved"},
        "Licensed under the MIT License. See LICENSE file for details.": {"MIT"},
        "Some words before.\nThis work is licensed under\nthe GNU Lesser General\nPublic License, version 3.\nSome after.": {"LGPL-3.0"},
        "The code is released under the MIT License and the manual is distributed under CC BY-SA 4.0, as before.": {"MIT", "CC-BY-SA-4.0"},
        f"int before;\n{long.replace('without restriction', 'without any restriction')} int after; " * 3: {"MIT"},
        "The rights of others are reserved for the following software, provided without notice.": set(),
    }
    docs = spark.createDataFrame(list(enumerate(texts)) + [(100, f"/*\n{wrapped}\n */\nint main;")], "doc_id long, text string")
    found = {i: set() for i in range(len(texts))} | {100: set()}
    for x in license_statements(docs).collect():
        found[x["doc_id"]].add(x["license"])
        assert x["similarity"] >= SIMILARITY and x["passages"] == 1
    assert found == dict(enumerate(texts.values())) | {100: {"MIT"}}
