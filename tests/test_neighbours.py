"""Exact cosine k-NN self-join against brute force on made-up vectors."""

from __future__ import annotations

import numpy as np

from freightlens.operators.neighbours import cosine_knn_self


def _brute(rows, k):
    vecs = {i: np.array(v, dtype=float) for i, v in rows if v is not None and np.linalg.norm(v) > 0}
    out = {}
    for q, qv in vecs.items():
        cands = []
        for d, dv in vecs.items():
            if d == q or len(dv) != len(qv):
                continue
            cands.append((-float(qv @ dv / (np.linalg.norm(qv) * np.linalg.norm(dv))), d))
        out[q] = [d for _, d in sorted(cands)[:k]]
    return out


def test_matches_brute_force_with_pruning_and_blocks(spark):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(6, 8))
    rows = []
    for i in range(900):
        c = centres[i % 6]
        rows.append((f"d{i:04d}", (c + 0.3 * rng.normal(size=8)).tolist()))
    rows += [(f"dup{i}", rows[5][1]) for i in range(3)]          # exact copies tie on score
    rows += [("zero", [0.0] * 8), ("none", None)]               # never match
    rows += [(f"short{i}", rng.normal(size=3).tolist()) for i in range(6)]   # other length
    df = spark.createDataFrame(rows, "doc_id string, vec array<double>")
    got = {}
    for r in cosine_knn_self(df, 4, block_rows=60, max_pivots=64).collect():
        got.setdefault(r["qid"], []).append((r["rank"], r["doc_id"]))
    got = {q: [d for _, d in sorted(v)] for q, v in got.items()}
    assert got == _brute(rows, 4)
