"""Whitening of vectors: uncorrelated components of variance 1, from the singular values of the centred rows.

The covariance matrix is never formed, as squaring would lose half of the digits. Instead

1. blocks of centred rows are reduced to triangles by QR, and stacks of triangles again,
   until one triangle R with the same singular values is left;
2. Householder reflections make R bidiagonal;
3. the dqds iteration finds its singular values, small ones as accurately as large ones;
4. a twisted factorisation for each value gives its direction.

Vectors are taken in fixed point (``STEPS`` to a unit), so that sums are exact, equal
vectors are equal, and the result doesn't depend on how rows are dealt to tasks. The
components are fitted on every distinct vector once: copies don't turn them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.tables import stored

STEPS = 64
OFFSET = 1_000_000
COMPONENTS = 16
#: Components whose variance is a smaller part of the largest are rounding noise.
LEAST_VARIANCE = 1e-20
#: Triangles that one task stacks.
STACK = 16
#: Singular values closer than this (relative) share a plane in which directions are made orthogonal.
_CLOSE = 1e-3


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, superdiagonal, V) with R = U B V' for square R; U is not kept."""
    r, n = r.copy(), len(r)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        h = x.copy()
        h[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(h)
        return h / size if size else h

    for k in range(n):
        h = reflector(r[k:, k])
        r[k:, k:] -= 2 * np.outer(h, h @ r[k:, k:])
        if k < n - 2:
            h = reflector(r[k, k + 1:])
            r[k:, k + 1:] -= 2 * np.outer(r[k:, k + 1:] @ h, h)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ h, h)
    return np.diag(r).copy(), np.diag(r, 1).copy(), v


def _qd(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One dqds step: the squares of the next bidiagonal, and the d of every row."""
    d, next_q, next_e, all_d = q[0] - shift, [], [], []
    for i, off in enumerate(e):
        all_d.append(d)
        top = d + off
        next_q.append(top)
        ratio = q[i + 1] / top
        next_e.append(off * ratio)
        d = d * ratio - shift
    return [*next_q, d], next_e, [*all_d, d]


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, falling.

    Every other step is made without a shift: its d bound the smallest value from
    below by Newton's rule, so the shifted step that follows keeps all terms positive
    and nothing cancels.
    """
    scale = max(float(np.abs(diagonal).max()), float(np.abs(above).max(initial=0.0)))
    if scale == 0:
        return np.zeros(len(diagonal))
    # A zero on the diagonal would divide by zero; in its place stands less than rounding would leave.
    q = [max(float(x / scale) ** 2, 1e-60) for x in diagonal]
    e = [float(x / scale) ** 2 for x in above]
    found, moved = [], 0.0
    while q:
        if not e or e[-1] * q[-1] <= (1e-16 * (q[-1] + moved)) ** 2:  # dropping e moves the value by less than rounding
            found.append(q.pop() + moved)
            if e:
                e.pop()
            continue
        q, e, d = _qd(q, e, 0.0)
        shift = (1 - 1e-10) / sum(1 / x for x in d) if min(d) > 0 else 0.0
        if shift > 1e-18 * moved:
            next_q, next_e, d = _qd(q, e, shift)
            if min(d) > 0:
                q, e, moved = next_q, next_e, moved + shift
    return np.sort(found)[::-1] * scale**2


def directions(diagonal: np.ndarray, above: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Unit right singular vectors (columns) of a bidiagonal matrix for some of its squared singular values.

    For each value the tridiagonal B'B less the value is factored from the top and from
    the bottom; both meet in the row where the remainder is smallest, and the vector
    follows from there by multiplications only.
    """
    n, m = len(diagonal), len(squares)
    tiny = 1e-30 * max(float(np.abs(diagonal).max()), 1e-150)
    a = np.where(np.abs(diagonal) > tiny, diagonal, tiny)
    d, low = a**2, np.append(above / a[:-1], 0.0)
    least = np.finfo(float).tiny

    def solid(x: np.ndarray) -> np.ndarray:
        return np.where(np.abs(x) < least, least, x)

    down, up = np.zeros((n, m)), np.zeros((n, m))
    s, p = np.empty((n, m)), np.empty((n, m))
    s[0], p[-1] = -squares, d[-1] - squares
    for i in range(n - 1):
        down[i] = d[i] * low[i] / solid(s[i] + d[i])
        s[i + 1] = down[i] * low[i] * s[i] - squares
    for i in range(n - 2, -1, -1):
        ratio = d[i] / solid(d[i] * low[i]**2 + p[i + 1])
        up[i] = low[i] * ratio
        p[i] = p[i + 1] * ratio - squares
    twists = np.argsort(np.abs(s + p + squares), axis=0, kind="stable")

    def vector(j: int, twist: int) -> np.ndarray:
        z = np.zeros(n)
        z[twist] = 1
        for i in range(twist - 1, -1, -1):
            z[i] = -down[i, j] * z[i + 1]
        for i in range(twist, n - 1):
            z[i + 1] = -up[i, j] * z[i]
        return z / np.linalg.norm(z)

    out, first = np.empty((n, m)), 0
    for j in range(m):
        if j and squares[j - 1] - squares[j] > _CLOSE * squares[j - 1]:
            first = j
        near, best = out[:, first:j], 0.0
        for twist in twists[:, j]:
            z = vector(j, twist)
            for _ in range(2):
                z = z - near @ (near.T @ z)
            size = float(np.linalg.norm(z))
            if size > best:
                best, out[:, j] = size, z / size
            if best > 0.1:  # else this twist found a direction that a close value has already
                break
    return out


@dataclass
class Whitening:
    """``n`` fitted vectors with sums ``total``; unit ``axes`` (columns), their variances and shares of all variance."""

    n: int
    total: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    shares: np.ndarray

    def offsets(self, rows: np.ndarray) -> np.ndarray:
        """n times each row's distance from the mean, in exact integers."""
        return self.n * rows - self.total

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return (self.offsets(rows) / self.n) @ (self.axes / np.sqrt(self.variances))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, per_batch: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all batches of a fixed number of values."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(per_batch(_matrix(b.column(0))) for b in batches if len(b))
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "value"])

    found = rows.mapInArrow(run, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect()
    return np.array([r["value"] for r in found])


def _triangle(rows: DataFrame, width: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """R of the QR factorisation of all rows."""
    def reduced(prepare: Callable[[np.ndarray], np.ndarray]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            r = np.zeros((0, width))
            for b in batches:
                if len(b):
                    r = np.linalg.qr(np.concatenate([r, prepare(_matrix(b.column(0)))]), mode="r")
            if len(r):
                yield pa.RecordBatch.from_arrays([pa.array(list(r), pa.list_(pa.float64()))], ["x"])
        return run

    # Rows of triangles are rows like any others, so they are reduced again wherever they land.
    triangles = stored(rows.mapInArrow(reduced(centred), "x array<double>"))
    while (left := triangles.count()) > STACK * width:
        triangles = stored(triangles.repartition(-(-left // (STACK * width))).mapInArrow(reduced(np.asarray), "x array<double>"))
    r = np.linalg.qr(np.array([x["x"] for x in triangles.collect()]), mode="r")
    return np.concatenate([r, np.zeros((width - len(r), width))])


def fit(points: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of the distinct ``points`` (one column of long arrays of one length); None if there is none."""
    total = _summed(points, lambda x: np.append(len(x), x.sum(axis=0)), "long")
    if not len(total):
        return None
    n, total = int(total[0]), total[1:]
    diagonal, above, v = bidiagonal(_triangle(points, len(total), lambda x: (n * x - total) / n))
    squares = squared_singular_values(diagonal, above)
    kept = squares[:components]
    kept = kept[kept > LEAST_VARIANCE * max(squares[0], np.finfo(float).tiny)]
    axes = v @ directions(diagonal, above, kept) if len(kept) else np.zeros((len(total), 0))
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(kept))])  # the largest entry is positive
    return Whitening(n, total, axes, kept / n, kept / max(squares.sum(), np.finfo(float).tiny))


def whitened(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
             components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: its ``whitened`` value, with figures on the fit.

    ``component`` counts from 1 by falling variance, ``explained`` is the component's share
    of all variance, ``n`` the number of distinct vectors, ``deviation`` the squared
    distance from the mean times n squared (null if it exceeds a long), and
    ``identity_error`` how far the whitened covariance is from the identity, measured on
    all distinct vectors.

    Vectors that are null, empty, hold null or non-finite entries, or differ in length from
    most others are left out. Repeated rows and ids all appear. Components without any
    variance are left out, so equal vectors alone give no rows, and neither does an empty table.
    """
    finite = F.forall(F.col(vector_col), lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    valid = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).filter((F.size("v") > 0) & finite)
    usual = valid.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = usual["length"] if usual else 0
    fixed = F.transform("v", lambda c: F.floor(c.cast("double") * STEPS) + OFFSET)
    points = stored(valid.filter(F.size("v") == length).select("id", fixed.alias("x")))
    distinct = stored(points.select("x").distinct())
    model = fit(distinct, components)
    schema = (f"id {vectors.schema[id_col].dataType.simpleString()}, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    k = len(model.variances)
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    products = _summed(distinct, lambda x: (shared.value(x).T @ shared.value(x)).ravel(), "double")
    error = float(np.abs(products.reshape(k, k) / model.n - np.eye(k)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            if not len(batch):
                continue
            rows = _matrix(batch.column(1))
            offsets = model.offsets(rows)
            fits = np.square(offsets.astype(np.float64)).sum(axis=1) < 2.0**63
            deviation = pa.array(np.square(offsets).sum(axis=1), mask=~fits)
            row = pa.array(np.repeat(np.arange(len(rows)), k))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                 pa.array(np.full(len(row), model.n)), deviation.take(row), pa.array(model(rows).ravel()),
                 pa.array(np.tile(model.shares, len(rows))), pa.array(np.full(len(row), error))],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return points.mapInArrow(run, schema).withColumnRenamed("id", id_col)
