"""Nearest vectors by inner product, through a forest of random-projection trees.

A tree halves the space again and again with random hyperplanes; every vector lies
in one leaf of every tree. A query searches the leaves of all trees in one priority
queue, ordered by how far it would have to move to enter them, and its candidates
are scored exactly on the original vectors.

The trees are fitted on at most about ``FIT_ROWS`` vectors (``FIT_VALUES`` numbers), and so is the number of
leaves to open: the fewest that find ``TARGET_RECALL`` of the true neighbours there.
Every vector is indexed. Leaves and the queries that open them meet in blocks of
bounded size, so neither a crowded leaf nor a popular one ends up in a single task.

Inner products favour long vectors. For routing, a vector gets one more component
that lifts all to the same length, which makes the largest inner product the
smallest angle.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.tables import stored

FIT_ROWS = 20_000
#: Longer vectors leave room for fewer of them.
FIT_VALUES = 4_000_000
TREES = 4
LEAF_ROWS = 4000
MOST_LEVELS = 11
TARGET_RECALL = 0.96
TRIAL_QUERIES = 200
BLOCK = 4000


@dataclass
class Forest:
    """Hyperplanes by tree and node (node 1 is the root, 2n and 2n + 1 lie below n)."""

    levels: int
    length: float
    normals: np.ndarray
    offsets: np.ndarray
    visits: int = 1

    @property
    def leaves(self) -> int:
        return 1 << self.levels

    def lifted(self, rows: np.ndarray, query: bool = False) -> np.ndarray:
        norms = np.square(rows).sum(axis=1)
        extra = np.zeros(len(rows)) if query else np.sqrt(np.maximum(self.length**2 - norms, 0))
        return np.column_stack([rows / (np.sqrt(norms)[:, None] if query else self.length), extra / self.length])

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of every row in every tree, numbered through all trees."""
        rows, out = self.lifted(rows), np.empty((len(rows), TREES), np.int64)
        for tree in range(TREES):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.levels):
                side = np.einsum("ij,ij->i", rows, self.normals[tree, node]) > self.offsets[tree, node]
                node = 2 * node + side
            out[:, tree] = tree * self.leaves + node - self.leaves
        return out

    def opened(self, queries: np.ndarray, visits: int) -> Iterator[list[int]]:
        """For each query the ``visits`` leaves it reaches first, through one queue over all trees."""
        queries = self.lifted(queries, query=True)
        margins = np.einsum("qd,tnd->qtn", queries, self.normals) - self.offsets
        for margin in margins:
            queue, found = [(0.0, tree, 1) for tree in range(TREES)], []
            while queue and len(found) < visits:
                far, tree, node = heapq.heappop(queue)
                while node < self.leaves:  # go down the near side, keep the other for later
                    m = float(margin[tree, node])
                    heapq.heappush(queue, (max(far, abs(m)), tree, 2 * node + (m <= 0)))
                    node = 2 * node + (m > 0)
                found.append(tree * self.leaves + node - self.leaves)
            yield found


def fit(sample: np.ndarray, total: int, length: float, k: int) -> Forest:
    """Trees for ``total`` vectors of which ``sample`` is a part; ``length`` is the greatest norm of all."""
    levels = min(MOST_LEVELS, max(0, round(math.log2(max(total, 1) / LEAF_ROWS))), max(0, int(math.log2(len(sample) / 8))))
    width, random = sample.shape[1] + 1, np.random.default_rng(7)
    forest = Forest(levels, length, np.zeros((TREES, 1 << levels, width)), np.zeros((TREES, 1 << levels)))
    rows = forest.lifted(sample)
    for tree in range(TREES):
        groups = {1: np.arange(len(rows))}
        for node in range(1, 1 << levels):
            members = groups.pop(node)
            normal = random.standard_normal(width)
            if len(members) > 1:
                a, b = rows[random.choice(members, 2, replace=False)]
                normal = a - b if np.abs(a - b).max() > 1e-9 else normal
            normal /= np.linalg.norm(normal)
            side = rows[members] @ normal
            middle = np.median(side) if len(members) else 0.0
            forest.normals[tree, node], forest.offsets[tree, node] = normal, middle
            groups[2 * node], groups[2 * node + 1] = members[side <= middle], members[side > middle]
    forest.visits = _visits(forest, sample, k)
    return forest


def _visits(forest: Forest, sample: np.ndarray, k: int) -> int:
    """The fewest leaves that reach the target recall for trial queries against the sample."""
    trial = sample[:TRIAL_QUERIES]
    products = trial @ sample.T
    products[np.arange(len(trial)), np.arange(len(trial))] = -np.inf
    truth = np.argsort(-products, axis=1)[:, :k]
    leaf, total = forest.leaf_of(sample), TREES * forest.leaves
    rank = np.full((len(trial), total), total)
    for q, found in enumerate(forest.opened(trial, total)):
        rank[q, found] = np.arange(len(found))
    needed = np.sort(rank[np.arange(len(trial))[:, None, None], leaf[truth]].min(axis=2).ravel())
    return int(needed[min(len(needed) - 1, math.ceil(TARGET_RECALL * len(needed)))]) + 1 if len(needed) else 1


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the vectors that have a direction and an id: none null, zero or with null, NaN or infinite parts."""
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.filter(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), id and ``score``: the k nearest vectors found for each query.

    The query's own id is no candidate; ties go to the smaller id. With k
    candidates or fewer all are returned. Vectors that are null, zero or hold a
    null or non-finite part take no part on either side, nor do those whose
    length differs from the most common one. Rows that repeat an id count once
    per distinct score. Other columns are ignored.
    """
    spark = vectors.sparkSession
    empty = f"query_id long, rank int, {id_col} long, score double"
    rows, asked = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)
    sizes = rows.groupBy(F.size("vector").alias("width")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).alias("length"))
    common = sizes.orderBy(F.desc("n"), "width").first()
    if common is None:
        return spark.createDataFrame([], empty)
    width, total = common["width"], common["n"]
    rows, asked = (r.filter(F.size("vector") == width) for r in (rows, asked))
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003.0
    fitted = min(FIT_ROWS, FIT_VALUES // width)
    drawn = (rows.filter(draw < fitted / total) if total > fitted else rows).toArrow().sort_by("id")
    forest = fit(_matrix(drawn["vector"], width), total, common["length"], k)
    shared = spark.sparkContext.broadcast(forest)

    def placed(query: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            forest = shared.value
            for batch in batches:
                for s in range(0, batch.num_rows, 500):
                    part = batch.slice(s, 500)
                    found = _matrix(part.column(1), width)
                    leaves = list(forest.opened(found, forest.visits)) if query else list(forest.leaf_of(found))
                    row = np.repeat(np.arange(len(found)), [len(x) for x in leaves])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(leaves or [[]]).astype(np.int64)), *(c.take(pa.array(row)) for c in part.columns)],
                        ["leaf", "id", "vector"])
        return run

    kind = "leaf long, id long, vector array<double>"
    inside, opening = stored(rows.mapInArrow(placed(False), kind)), stored(asked.mapInArrow(placed(True), kind))
    # At most TREES * 2**MOST_LEVELS leaves, however many vectors there are.
    counts = F.broadcast(inside.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts")))
    asks = F.broadcast(opening.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("ask_parts")))

    def blocks(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one block of its own side, copied to every block of the other."""
        return side.join(counts, "leaf").join(asks, "leaf").select(
            "leaf", F.pmod(F.xxhash64("id"), own).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other),
            "id", "vector")

    def score(candidates: pa.Table, asking: pa.Table) -> pa.Table:
        """One row per query of the block, with its k best candidates there."""
        out = []
        if len(candidates) and len(asking):
            ids, theirs = candidates["id"].to_numpy(), _matrix(candidates["vector"], width)
            names, mine = asking["id"].to_numpy(), _matrix(asking["vector"], width)
            for s in range(0, len(names), 256):
                found = mine[s:s + 256] @ theirs.T
                found[names[s:s + 256, None] == ids] = -np.inf
                for name, own, line in zip(names[s:s + 256], mine[s:s + 256], found):
                    least = np.partition(line, len(line) - k)[len(line) - k] if len(line) > k else -np.inf
                    # A matrix product may round equal vectors differently by their place. So near ties are
                    # kept, and scored one by one: the same pair gets the same score in every leaf.
                    slack = 1e-9 * abs(least) if least > -np.inf else 0.0
                    at = np.flatnonzero((line >= least - slack) & (line > -np.inf))
                    exact = (theirs[at] * own).sum(axis=1)
                    first = np.lexsort((ids[at], -exact))[:k]
                    out.append((name, ids[at][first], -exact[first]))
        names, ids, far = zip(*out) if out else ((), (), ())
        ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
        best = pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.zeros(0), *far])), pa.array(np.concatenate([np.zeros(0, np.int64), *ids]))], ["far", "id"])
        return pa.table({"query_id": pa.array(names, pa.int64()), "best": pa.ListArray.from_arrays(pa.array(ends), best)})

    keys = ["leaf", "parts", "ask_parts"]
    found = blocks(inside, "parts", "ask_parts").groupBy(*keys).cogroup(
        blocks(opening, "ask_parts", "parts").groupBy(*keys)).applyInArrow(score, "query_id long, best array<struct<far:double,id:long>>")
    # Trees share vectors, so one may come from several leaves.
    best = found.groupBy("query_id").agg(
        F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("best")))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("at", "b")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("b.id").alias(id_col), (-F.col("b.far")).alias("score"))
