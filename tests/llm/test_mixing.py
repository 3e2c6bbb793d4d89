"""Text probabilities: they add to one, the word counts are exact, and the model learns."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from math import exp, log, log10

import numpy as np
import pytest

from freightlens.llm import mixing
from freightlens.llm.mixing import BitCode, TextBits, text_scores
from freightlens.llm.queries import text_probabilities
from tests.llm.texts import text, vocabulary


def scores(texts: list[bytes], code, table, ended: bool = True) -> np.ndarray:
    at = np.cumsum([0] + [len(t) for t in texts])
    return text_scores(TextBits(code, np.frombuffer(b"".join(texts), np.uint8), at, ended), table, len(texts))


def test_probabilities_of_all_continuations_add_up(monkeypatch):
    monkeypatch.setattr(mixing, "WINDOW", 1)  # weights change after every byte
    monkeypatch.setattr(mixing, "RATE", 5.0)
    monkeypatch.setattr(mixing, "_LOWER", np.arange(256, dtype=np.uint8))
    code = BitCode(np.arange(65536) % 251)
    table = np.random.default_rng(1).integers(-60, 60, (len(mixing.CONTEXTS), 1 << mixing.TABLE_BITS)).astype(np.int8)
    for begun in (b"", b"a", b"word and"):
        longer = np.exp(scores([begun + bytes([i]) for i in range(255)], code, table, ended=False)).sum()
        so_far = np.exp(scores([begun], code, table, ended=False))[0] if begun else 1
        assert np.exp(scores([begun], code, table))[0] + longer == pytest.approx(so_far, rel=1e-6)


def test_texts_score_alike_alone_and_together():
    r = random.Random(4)
    texts = [text(vocabulary("xc", r), n, r).encode() for n in (1, 900, 30, 300)] + [b"", "é".encode()]
    code = BitCode(np.arange(65536) % 97)
    table = np.random.default_rng(2).integers(-30, 30, (len(mixing.CONTEXTS), 1 << mixing.TABLE_BITS)).astype(np.int8)
    table[:, ::3] = 0
    assert np.allclose(scores(texts, code, table), [scores([t], code, table)[0] for t in texts])


def test_every_bit_corrects_the_weights(monkeypatch):
    monkeypatch.setattr(mixing, "RATE", 0.05)
    r = random.Random(6)
    texts = [text(vocabulary("xc", r), n, r).encode() for n in (3, 40, 400)]
    code = BitCode(np.arange(65536) % 89)
    table = np.random.default_rng(3).integers(-40, 40, (len(mixing.CONTEXTS), 1 << mixing.TABLE_BITS)).astype(np.int8)
    table[1:, ::3] = 0
    for value in texts:
        bits = TextBits(code, np.frombuffer(value, np.uint8), np.array([0, len(value)]))
        bit, cells, _ = bits.read(bits.start, bits.size)
        weights, total = {}, 0.0
        for b, *inputs in zip(bit.tolist(), *(row[found] / mixing.FINE for row, found in zip(table, cells))):
            known = tuple(x != 0 for x in inputs[1:])
            own = weights.setdefault(known, [mixing.START_WEIGHT / (1 + sum(known))] * len(inputs))
            p = 1 / (1 + exp(-sum(w * x for w, x in zip(own, inputs))))
            total += log(p if b else 1 - p)
            weights[known] = [w + mixing.RATE * (b - p) * x for w, x in zip(own, inputs)]
        assert scores([value], code, table)[0] == pytest.approx(total, rel=2e-3)


def test_columns_equal_their_definition(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(mixing, "COMMON", 30)  # most words are joined
    monkeypatch.setattr(mixing, "READ", 5000)
    r = random.Random(5)
    words = vocabulary("xa", r)
    rows = [(i, text(words, r.randint(1, 120), r).replace(" ", r.choice([" ", "\n", " \t"]), 3).title(), i) for i in range(400)]
    noise = "".join(r.choices("qwxyzvj ", k=600))
    rows += [(1000, None, 0), (1001, "", 0), (1003, " ", 0), (1004, text(words, 9000, r), 0), (2, noise, 0), (2, noise, 0), (1010, noise, 1)]
    spark.createDataFrame(rows, "doc_id long, text string, row long").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = text_probabilities(spark, str(tmp_path))
    assert found.dtypes[:7] == [("doc_id", "bigint"), ("held_out", "boolean"), ("n_tokens", "bigint"), ("n_known", "bigint"),
                                ("train_tokens", "bigint"), ("base_score", "double"), ("score", "double")]
    found = found.collect()

    def tokens(value):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in value or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]

    def held(i):
        return zlib.crc32(str(i).encode()) % 10 == 0

    counts = Counter(t for i, value, _ in rows if not held(i) for t in tokens(value))
    total = sum(counts.values())
    want = sorted((i, held(i), len(tokens(value)), sum(counts[t] > 0 for t in tokens(value)), total,
                   round(sum(log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens(value)), 6)) for i, value, _ in rows)
    assert sorted((*x[:5], round(x["base_score"], 6)) for x in found) == want
    assert all(x["score"] < 0 for x in found)
    # Held-out texts of the corpus's words are far likelier than eight bits a byte.
    known = [x["bits_per_byte"] for x in found if x["held_out"] and x["n_tokens"] > 20 and x["doc_id"] < 400]
    assert known and max(known) < 3.5


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text"), (None, None)], "doc_id long, text string")
    model = mixing.fit(docs.limit(0).select("text"))
    found = {r["doc_id"]: r for r in mixing.scored(docs, model).collect()}
    assert (found[1]["n_tokens"], found[1]["n_known"], found[None]["n_tokens"], found[1]["train_tokens"]) == (3, 0, 1, 0)
    assert mixing.scored(docs.limit(0), model).count() == 0
