"""Merkle manifests against a plain recursive version."""

from __future__ import annotations

import zlib
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from freightlens.llm import manifest as module
from freightlens.llm.manifest import folded, leaf, manifest
from freightlens.llm.queries import manifest_of_documents

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_leaf(values) -> str:
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of some nodes and each one's siblings on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i // 8 * 8
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 8])))
        nodes, at = [h("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)], [i // 8 for i in at]
    return nodes[0], paths


def expected(rows: list[tuple]) -> dict:
    rows = sorted(rows, key=lambda r: ((r[2] is not None, (r[2] or "").encode()), r[0]))
    groups = [list(g) for _, g in groupby(rows, key=lambda r: r[2])]
    leaves = [[plain_leaf((r[0], r[3], r[2], r[4], r[1])) for r in g] for g in groups]
    tops = [climb(x) for x in leaves]
    root, upper = climb([t for t, _ in tops])
    out = {}
    for group, own, (top, paths), rest in zip(groups, leaves, tops, upper):
        for r, x, path in zip(group, own, paths):
            path = path + rest
            lowered = r[1] and "".join(c.lower() if "A" <= c <= "Z" else c for c in r[1])
            up = plain_leaf((r[0], r[3], r[2], r[4], lowered)) if zlib.crc32(str(r[0]).encode()) % 3 == 0 else x
            for left, right in path:
                up = h(left + up + right)
            out[r[0]] = (x, top, root, h("".join(a + b for a, b in path)), up, up == root)
    return out


@pytest.fixture
def rows() -> list[tuple]:
    langs = ["de"] * 700 + ["en"] * 9 + [None] * 8 + ["é"] + [f"l{i}" for i in range(10)] + ["fr"] * 65
    texts = ["Some Text", "lower only", None, "", "ÄÖ É", "X" * 50_000]
    return [(7 * i % 100_003, texts[i % 6], lang, None if i % 5 == 0 else f"s{i % 3}", i) for i, lang in enumerate(langs)]


def test_digests_equal_a_plain_tree(spark, rows, monkeypatch, tmp_path):
    monkeypatch.setattr(module, "SPAN", 64)
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = manifest_of_documents(spark, str(tmp_path))
    assert found.dtypes == [("doc_id", "bigint"), ("leaf", "string"), ("subroot", "string"), ("root", "string"),
                            ("proof_sha256", "string"), ("folded_root", "string"), ("verified", "boolean")]
    result = {r[0]: tuple(r[1:]) for r in found.collect()}
    assert result == expected(rows)
    assert {v[-1] for v in result.values()} == {True, False}


def test_one_row_no_row_and_repeated_rows(spark):
    one = spark.createDataFrame([(5, "a", "en", "s", 1)], SCHEMA)
    row = manifest(one, FIELDS).first()
    assert row["leaf"] == row["subroot"] == row["root"] == plain_leaf((5, "s", "en", 1, "a")) and row["path"] == []
    assert manifest(one.limit(0), FIELDS).count() == 0
    many = spark.createDataFrame([(None, "a", "en", "s", 1)] * 20 + [(3, "b", None, None, None)], SCHEMA)
    found = manifest(many, FIELDS, also={"again": leaf(*(F.col(c) for c in FIELDS))})
    whole = found.select("root", folded(found["again"], found["path"]).alias("up")).collect()
    assert len(whole) == 21 and all(r["root"] == r["up"] for r in whole) and len({r["root"] for r in whole}) == 1
