"""Nearest vectors against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from freightlens.llm import nearest as module
from freightlens.llm.nearest import nearest


@pytest.mark.parametrize("leaf_rows", [100, 4000])
def test_recall_scores_and_order(spark, monkeypatch, leaf_rows):
    monkeypatch.setattr(module, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(module, "BLOCK", 60)
    random = np.random.default_rng(10)
    centres = random.standard_normal((30, 16))
    rows = centres[random.integers(0, 30, 1500)] + 0.4 * random.standard_normal((1500, 16))
    rows *= random.uniform(0.5, 2, (1500, 1))
    rows[700:760] = rows[700]  # copies: ties go to the smaller id
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [None] + [1.0] * 15), (5060, [float("nan")] * 16), (5080, [1.0, 2.0])]
    vectors = spark.createDataFrame([(i, [float(x) for x in v], 0) for i, v in enumerate(rows)] + [(i, v, 0) for i, v in odd],
                                    "vec_id long, embedding array<double>, leaf int")
    found = nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=10).toPandas().sort_values(["query_id", "rank"])
    hits = 0
    for query, part in found.groupby("query_id"):
        scores = rows @ rows[query]
        scores[query] = -np.inf
        assert list(part["rank"]) == list(range(1, 11)) and query not in set(part["vec_id"])
        assert np.allclose(part["score"], scores[part["vec_id"]])
        assert list(zip(-part["score"].round(9), part["vec_id"])) == sorted(zip(-part["score"].round(9), part["vec_id"]))
        hits += len(set(part["vec_id"]) & set(np.lexsort((np.arange(1500), -scores.round(9)))[:10]))
    assert found["query_id"].nunique() == 75 and hits >= 0.9 * 750


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(x) for x in nearest(vectors, vectors).orderBy("query_id").collect()] == [(0, 1, 1, 1.0), (1, 1, 0, 1.0)]
    assert nearest(vectors.limit(0), vectors).count() == 0 and nearest(vectors, vectors.limit(0)).count() == 0
