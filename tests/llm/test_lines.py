"""Line deduplication against a comparison of all lines."""

from __future__ import annotations

import random

import pytest

from freightlens.llm import lines as module
from freightlens.llm.lines import (LEAST_BYTES, NEAR_BYTES, distance_within, near_lines, repeated_lines,
                                   without_repeated_lines)
from tests.llm.texts import changed, text, vocabulary


def distance(a: bytes | list[bytes], b: bytes | list[bytes]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        after = [i]
        for j, y in enumerate(b, 1):
            after.append(min(row[j] + 1, after[-1] + 1, row[j - 1] + (x != y)))
        row = after
    return row[-1]


def edited(value: str, edits: int, r: random.Random) -> str:
    letters = list(value)
    for _ in range(edits):
        i = r.randrange(len(letters) + 1)
        letters[i:i + r.randrange(2)] = r.choice(["", "q", "z"])
    return "".join(letters)


def test_distance_equals_the_full_table():
    r = random.Random(2)
    for _ in range(3000):
        a = "".join(r.choices("abc", k=r.randrange(1, r.choice([8, 100]))))
        b, most = edited(a, r.randrange(5), r), r.randrange(5)
        assert distance_within(a.encode(), b.encode(), most) == (distance(a.encode(), b.encode()) <= most), (a, b, most)


def test_repeats_equal_those_of_all_pairs(spark):
    r = random.Random(3)
    words = vocabulary("xc", r)
    pool = [text(words, n, r) for n in (2, 5, 9, 12, 30, 60) for _ in range(4)]
    rows = [(i, "\n".join(edited(r.choice(pool), r.choice([0, 0, 1, 2, 3]), r) for _ in range(r.randrange(1, 6)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, "  " + pool[-1].replace("é", "É") + "\t"), (104, pool[-1])]
    places: dict[bytes, list[tuple[int, int]]] = {}
    lower = bytes(c + 32 if 65 <= c < 91 else c for c in range(256))
    for i, t in rows:
        for n, line in enumerate((t or "").split("\n")):
            line = line.encode().translate(lower).strip(b" \t\n\v\f\r")
            if len(line) >= LEAST_BYTES:
                places.setdefault(line, []).append((i, n))
    lines = list(places)
    group = {x: x for x in lines}
    for a in lines:
        for b in lines:
            few = (min(len(a.split()), len(b.split())) + 1) // 11 - 1
            close = abs(len(a) - len(b)) < 3 and distance(a, b) <= 2 or few > 0 and distance(a.split(), b.split()) <= few
            if group[a] != group[b] and min(len(a), len(b)) >= NEAR_BYTES and close:
                old, new = group[b], group[a]
                group = {x: new if g == old else g for x, g in group.items()}
    merged: dict[bytes, list[tuple[int, int]]] = {}
    for line, at in places.items():
        merged.setdefault(group[line], []).extend(at)
    expected = {p for at in merged.values() for p in at if p != min(at)}
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, repeated int, id string")
    assert {(x["doc_id"], n) for x in repeated_lines(docs).collect() for n in x["repeated"]} == expected

    left = without_repeated_lines(docs)
    assert left.columns == docs.columns
    cut = {x["doc_id"]: x["text"] for x in left.collect()}
    for i, t in rows:
        kept = None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if (i, n) not in expected)
        gone = any((i, n) in expected for n in range(9)) and not (kept or "").strip()
        assert (i not in cut) if gone else cut[i] == kept


def test_long_lines_with_replaced_words(spark):
    r = random.Random(4)
    words = vocabulary("xa", r)
    lines = [text(words, n, r) for n in (21, 40, 75, 75, 500)] + ["".join(r.choices("天气很好人们都回家了今日早上学校", k=60))]
    copies = [changed(x, n, r) for x, n in zip(lines, (1, 2, 1, 2, 40))] + [lines[-1][:20] + "山" + lines[-1][21:]]
    others = [changed(lines[2], 30, r), text(words, 75, r)]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(copies + others))], "doc_id long, text string")
    assert [(x["doc_id"], x["repeated"]) for x in repeated_lines(docs).collect()] == [(2, list(range(len(copies))))]


def test_many_versions_of_a_line(spark):
    r = random.Random(6)
    line = text(vocabulary("xb", r), 75, r)
    docs = spark.createDataFrame([(i, changed(line, 3, r)) for i in range(300)], "doc_id long, text string")
    assert [x["doc_id"] for x in without_repeated_lines(docs).collect()] == [0]


@pytest.mark.parametrize("rows", [[], [(None, "a line that is long enough to count as one"), (1, "short")]])
def test_nothing_to_repeat(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert repeated_lines(docs).count() == 0
    assert without_repeated_lines(docs).count() == len(rows)


def test_many_versions_of_a_line_cost_few_links(spark):
    letters = "abcdefghijklmnopqrst"
    versions = [f"the quick {a} fox jumps over the lazy dog and runs {b} away" for a in letters for b in letters]
    docs = spark.createDataFrame(list(enumerate(versions)), "doc_id long, text string")
    assert near_lines(docs).count() < 15 * len(versions)
    assert {r["doc_id"] for r in repeated_lines(docs).collect()} == set(range(1, len(versions)))


def test_long_lines_that_only_share_a_phrase_are_not_compared(spark, monkeypatch):
    r = random.Random(7)
    phrase = " ".join(f"phrase{i}" for i in range(12))
    lines = [" ".join([*(f"w{r.randrange(10**6)}" for _ in range(300)), phrase]) for _ in range(40)]
    compared, confirmed = [], module._confirmed
    monkeypatch.setattr(module, "_confirmed", lambda named, pairs: compared.append(pairs.count()) or confirmed(named, pairs))
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert near_lines(docs).count() == 0
    assert sum(compared) == 0


def test_added_words_leave_less_room_for_replaced_ones(spark, monkeypatch):
    words = [f"word{i}" for i in range(76)]  # six words may differ
    more = [f"more{i}" for i in range(6)]
    texts = [" ".join(words), " ".join(words + more), " ".join(["x", "y", "z"] + words[3:] + more)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"] for r in repeated_lines(docs).collect()} == {1, 2}
    compared, confirmed = [], module._confirmed
    monkeypatch.setattr(module, "_confirmed", lambda named, pairs: compared.append(pairs.count()) or confirmed(named, pairs))
    assert near_lines(docs.filter("doc_id <> 1")).count() == 0
    assert sum(compared) == 0
