"""Exact k-nearest-neighbour self-join of document vectors by cosine similarity.

Vectors are normalised, so cosine order equals Euclidean order. Pivot
documents split the space into cells (each document belongs to its nearest
pivot). For every document r, its distance to the k-th nearest pivot bounds
the distance of its k-th nearest neighbour; per cell, U is the largest
member-to-pivot distance and theta the largest such bound. By the triangle
inequality a document s can only be among the k nearest neighbours of some
member of cell i when d(s, pivot_i) <= U_i + theta_i, so s is copied only to
those cells. Each cell then scores its members against its candidates in
blocks of bounded size (numpy matrix products inside pandas tasks) and only
the per-block top-k leaves a task; a final window keeps the global top-k.
The result is exact: nothing that could be a top-k neighbour is pruned.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.lineage import cut

BLOCK_ROWS = 5_000
MAX_PIVOTS = 4_096
# Safety margin on pruning distances against floating-point rounding.
PRUNE_MARGIN = 1e-6

_EMPTY_SCHEMA = "qid string, rank int, doc_id string, score double"


def _normalised(docs: DataFrame) -> DataFrame:
    vec = F.col("vec").cast("array<double>")
    norm = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x * x))
    return (
        docs.filter(F.col("vec").isNotNull())
        .select("doc_id", vec.alias("vec"))
        .withColumn("_norm", norm)
        .filter(F.col("_norm") > 0)
        .select("doc_id", F.size("vec").alias("dim"), F.transform("vec", lambda x: x / F.col("_norm")).alias("u"))
    )


def _pivot_table(d: DataFrame, k: int, block_rows: int, max_pivots: int) -> dict[int, tuple[list[str], np.ndarray]]:
    """Per vector length: a deterministic sample of documents used as pivots (bounded count)."""
    counts = {r["dim"]: r["n"] for r in d.groupBy("dim").agg(F.count(F.lit(1)).alias("n")).collect()}
    pivots = {}
    for dim, n in counts.items():
        p = min(max_pivots, max(k + 1, math.ceil(n / block_rows)))
        rows = d.filter(F.col("dim") == dim).orderBy(F.xxhash64("doc_id"), "doc_id").limit(p).collect()
        pivots[dim] = ([r["doc_id"] for r in rows], np.array([r["u"] for r in rows], dtype=np.float64))
    return pivots


def _distances(u: np.ndarray, piv: np.ndarray) -> np.ndarray:
    sq = np.maximum(0.0, 2.0 - 2.0 * (u @ piv.T))
    return np.sqrt(sq)


def cosine_knn_self(docs: DataFrame, k: int, block_rows: int = BLOCK_ROWS,
                    max_pivots: int = MAX_PIVOTS) -> DataFrame:
    """(qid, rank, doc_id, score): each document's ``k`` most similar other documents.

    ``docs`` is (doc_id STRING unique, vec ARRAY<number>). Vectors of
    different lengths or of zero length never match; ties go to the smaller
    doc_id.
    """
    spark = docs.sparkSession
    d = cut(_normalised(docs))
    pivots = _pivot_table(d, k, block_rows, max_pivots)
    if not pivots:
        return spark.createDataFrame([], _EMPTY_SCHEMA)
    offsets, start = {}, 0
    for dim in sorted(pivots):
        offsets[dim] = start
        start += len(pivots[dim][0])

    def assign(batches):
        for pdf in batches:
            out = []
            for dim, grp in pdf.groupby("dim"):
                ids, piv = pivots[int(dim)]
                u = np.vstack(grp["u"].to_numpy())
                dist = _distances(u, piv)
                own = dist.argmin(axis=1)
                masked = np.where(np.array(ids)[None, :] == grp["doc_id"].to_numpy()[:, None], np.inf, dist)
                theta = np.sort(masked, axis=1)[:, k - 1] if masked.shape[1] >= k else np.full(len(grp), np.inf)
                out.append(pd.DataFrame({
                    "doc_id": grp["doc_id"].to_numpy(), "dim": grp["dim"].to_numpy(),
                    "cell": own + offsets[int(dim)], "pdist": dist[np.arange(len(grp)), own],
                    "theta": theta, "u": list(u)}))
            if out:
                yield pd.concat(out, ignore_index=True)

    placed = cut(d.mapInPandas(
        assign, "doc_id string, dim int, cell int, pdist double, theta double, u array<double>"))
    stats = {r["cell"]: r for r in placed.groupBy("cell").agg(
        F.count(F.lit(1)).alias("n"), F.max("pdist").alias("reach"), F.max("theta").alias("theta")).collect()}
    cell_ids = np.array(sorted(stats), dtype=np.int64)
    bound = np.array([stats[c]["reach"] + stats[c]["theta"] + PRUNE_MARGIN for c in cell_ids])

    def replicate(batches):
        for pdf in batches:
            out = []
            for dim, grp in pdf.groupby("dim"):
                ids, piv = pivots[int(dim)]
                lo = offsets[int(dim)]
                cells = np.arange(lo, lo + len(ids))
                keep = np.isin(cells, cell_ids)
                cells = cells[keep]
                limit = bound[np.searchsorted(cell_ids, cells)]
                u = np.vstack(grp["u"].to_numpy())
                dist = _distances(u, piv[keep])
                rows, cols = np.nonzero(dist <= limit[None, :])
                out.append(pd.DataFrame({"doc_id": grp["doc_id"].to_numpy()[rows], "cell": cells[cols],
                                         "u": [u[i] for i in rows]}))
            if out:
                yield pd.concat(out, ignore_index=True)

    candidates = cut(placed.select("doc_id", "dim", "u").mapInPandas(
        replicate, "doc_id string, cell int, u array<double>"))
    cand_counts = {r["cell"]: r["n"] for r in candidates.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    q_blocks = {c: max(1, math.ceil(stats[c]["n"] / block_rows)) for c in stats}
    c_blocks = {c: max(1, math.ceil(cand_counts.get(c, 0) / block_rows)) for c in stats}
    layout = spark.createDataFrame([(int(c), q_blocks[c], c_blocks[c]) for c in stats],
                                   "cell int, nq int, nc int")
    layout = F.broadcast(layout)  # one row per pivot cell: bounded by MAX_PIVOTS per vector length

    queries = (
        placed.select("doc_id", "cell", "u").join(layout, "cell")
        .withColumn("qb", F.pmod(F.xxhash64("doc_id", F.lit("q")), F.col("nq")).cast("int"))
        .withColumn("cb", F.explode(F.sequence(F.lit(0), F.col("nc") - 1)))
        .select(F.col("doc_id").alias("qid"), "cell", "qb", "cb", F.col("u").alias("qu"))
    )
    cands = (
        candidates.join(layout, "cell")
        .withColumn("cb", F.pmod(F.xxhash64("doc_id", F.lit("c")), F.col("nc")).cast("int"))
        .withColumn("qb", F.explode(F.sequence(F.lit(0), F.col("nq") - 1)))
        .select("doc_id", "cell", "qb", "cb", "u")
    )

    def score(q_pdf: pd.DataFrame, c_pdf: pd.DataFrame) -> pd.DataFrame:
        if q_pdf.empty or c_pdf.empty:
            return pd.DataFrame({"qid": pd.Series([], dtype=object), "doc_id": pd.Series([], dtype=object),
                                 "score": pd.Series([], dtype="float64")})
        qm = np.vstack(q_pdf["qu"].to_numpy())
        cm = np.vstack(c_pdf["u"].to_numpy())
        qids = q_pdf["qid"].to_numpy()
        cids = c_pdf["doc_id"].to_numpy()
        s = qm @ cm.T
        s[qids[:, None] == cids[None, :]] = -np.inf
        id_rank = np.argsort(np.argsort(cids.astype(str)))
        s[~np.isfinite(s)] = -np.inf
        # Only scores that reach a row's k-th best are sorted; ties with it go by doc_id.
        least = np.partition(s, -k, axis=1)[:, -k] if s.shape[1] > k else np.full(len(s), -np.inf)
        row, col = np.nonzero((s >= least[:, None]) & (s > -np.inf))
        order = np.lexsort((id_rank[col], -s[row, col], row))
        row, col = row[order], col[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        row, col = row[best], col[best]
        return pd.DataFrame({"qid": qids[row], "doc_id": cids[col], "score": s[row, col]})

    local = (
        queries.groupBy("cell", "qb", "cb")
        .cogroup(cands.groupBy("cell", "qb", "cb"))
        .applyInPandas(score, "qid string, doc_id string, score double")
    )
    w = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("doc_id").asc())
    return (
        local.dropDuplicates(["qid", "doc_id"])
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("qid", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
    )
