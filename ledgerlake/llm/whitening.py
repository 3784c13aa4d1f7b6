"""Embeddings turned to independent components of unit variance.

Vectors hold whole numbers, so sums over any number of machines are exact and
repeatable.  Spark adds up the scatter of the centred vectors, a matrix as
wide as a vector is long.  Its pivoted Cholesky factor then has its columns
rotated against each other until they are orthogonal (one-sided Jacobi): the
squared lengths of the columns are the eigenvalues and their directions the
components.  The scatter is never decomposed as such, which keeps small
eigenvalues accurate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_dir

#: Entries beyond this many steps count as this many.
MOST_STEPS = 1 << 40
#: Tasks that add up the sums of all others.
MERGING_TASKS = 16


class Whitening(NamedTuple):
    """What is known of the fitted vectors; columns of ``components`` are of unit length."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    values: np.ndarray
    total: float

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less the mean, times the number of fitted rows: whole numbers."""
        return vectors * self.rows - self.sums

    def whiten(self, vectors: np.ndarray, count: int) -> np.ndarray:
        centred = self.deviations(vectors) / self.rows
        return centred @ self.components[:, :count] / np.sqrt(self.values[:count])


def is_whole(embedding: Column) -> Column:
    """Whether a vector is there and each entry is a finite number."""
    return F.coalesce(F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (
        F.abs(c) < F.lit(float("inf")))), F.lit(False))


def to_steps(embedding: Column, steps: int = 64, offset: int = 1_000_000) -> Column:
    """Entries rounded down to steps of 1 / ``steps`` and counted from ``-offset``."""
    bound = float(MOST_STEPS)
    return F.transform(embedding, lambda c: F.floor(F.least(F.greatest(
        c.cast("double") * steps, F.lit(-bound)), F.lit(bound))).cast("long") + F.lit(offset))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sum(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray],
         kind: str) -> np.ndarray:
    """Sum over all vectors of the numbers that ``part`` gives for a batch of them.

    Each task passes on one row with its sums; a few tasks add those up, and
    the driver adds what they give.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _total(part(_matrix(batch["vector"], width)) for batch in batches if len(batch))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _total(row.values.to_numpy() for batch in batches for row in batch["sums"])

    schema = f"sums array<{kind}>"
    merged = vectors.select("vector").mapInArrow(add, schema).repartition(MERGING_TASKS) \
        .mapInArrow(merge, schema)
    return np.sum([np.array(row["sums"]) for row in merged.collect()], axis=0)


def _total(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row with the sum of arrays, or none without arrays."""
    total = None
    for found in parts:
        total = found.ravel() if total is None else total + found.ravel()
    if total is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays([0, len(total)], pa.array(total))], names=["sums"])


def cholesky(scatter: np.ndarray) -> np.ndarray:
    """Factor F with F F' = ``scatter``; the largest remaining diagonal entry is taken first.

    Up to the order of its rows the factor is triangular.  It has as many
    columns as the scatter has rank.
    """
    size = len(scatter)
    order, rest = np.arange(size), np.diag(scatter).astype(float)
    least = size * np.finfo(float).eps * max(rest.max(initial=0.0), 0.0)
    factor = np.zeros((size, size))
    for k in range(size):
        best = k + int(np.argmax(rest[order[k:]]))
        order[[k, best]] = order[[best, k]]
        top, others = order[k], order[k + 1:]
        if rest[top] <= least:
            return factor[:, :k]
        factor[top, k] = np.sqrt(rest[top])
        factor[others, k] = (scatter[others, top]
                             - factor[others, :k] @ factor[top, :k]) / factor[top, k]
        rest[others] -= factor[others, k] ** 2
    return factor


def rotate_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal, longest first.

    Columns are paired as players of a tournament, so all pairs of a turn are
    separate and rotate at once.
    """
    width = factor.shape[1]
    turned = np.pad(factor, ((0, 0), (0, width % 2)))
    players = np.arange(turned.shape[1])
    half = len(players) // 2
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(players) - 1):
            left, right = players[:half], players[half:][::-1]
            a, b = turned[:, left], turned[:, right]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            scale = np.sqrt(aa * bb)
            angle = np.divide(np.abs(ab), scale, out=np.zeros(half), where=scale > 0)
            worst = max(worst, angle.max(initial=0.0))
            move = angle > np.finfo(float).eps
            slope = np.divide(bb - aa, 2 * ab, out=np.zeros(half), where=move)
            tangent = np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1, slope))
            tangent = np.where(move, tangent, 0.0)
            cosine = 1 / np.hypot(1, tangent)
            turned[:, left] = cosine * (a - tangent * b)
            turned[:, right] = cosine * (tangent * a + b)
            players = np.concatenate((players[:1], players[-1:], players[1:-1]))
        if worst <= 4 * np.finfo(float).eps * len(factor):
            break
    length = (turned * turned).sum(axis=0)
    return turned[:, np.argsort(-length, kind="stable")[:width]]


def distinct_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Each different vector once, and their length: the most common one, others are left out."""
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.where(F.size("vector") > 0).select("vector").distinct().checkpoint()
    common = rows.groupBy(F.size("vector").alias("width")).count().orderBy(
        F.desc("count"), F.desc("width")).first()
    width = common["width"] if common else 0
    return rows.where(F.size("vector") == width), width


def fit(distinct: DataFrame, width: int) -> Whitening | None:
    """Components of the variance of distinct vectors; None without vectors."""
    rows = distinct.count()
    if not rows:
        return None
    sums = _sum(distinct, width, lambda x: x.sum(axis=0), "long").astype(np.int64)
    middle = (2 * sums + rows) // (2 * rows)

    def scatter(vectors: np.ndarray) -> np.ndarray:
        # Centred at whole numbers, so products and their sums are exact below 2**53.
        centred = (vectors - middle).astype(float)
        return centred.T @ centred

    rest = (sums - rows * middle) / rows
    variance = _sum(distinct, width, scatter, "double").reshape(width, width) / rows
    variance -= np.outer(rest, rest)
    columns = rotate_columns(cholesky(variance))
    values = (columns * columns).sum(axis=0)
    return Whitening(rows, sums, columns / np.sqrt(values), values, float(np.trace(variance)))


def identity_error(distinct: DataFrame, model: Whitening, count: int) -> float:
    """Largest difference between the whitened vectors' covariance and the identity."""
    count = min(count, len(model.values))
    if not count:
        return 0.0

    def products(vectors: np.ndarray) -> np.ndarray:
        white = model.whiten(vectors, count)
        return white.T @ white

    covariance = _sum(distinct, len(model.sums), products, "double") / model.rows
    return float(np.abs(covariance.reshape(count, count) - np.eye(count)).max())


def whiten(vectors: DataFrame, count: int = 16) -> DataFrame:
    """One row for each vector and component: vec_id, component, whitened, and what was fitted.

    ``vectors`` has vec_id and vector, an array of whole numbers.  Components
    run from 1 by falling variance, up to ``count`` or the rank of the
    variance; equal vectors count once in the fit, and every row gets a
    result.  ``n`` is the number of fitted vectors, ``deviation`` the exact
    squared distance from their mean times n squared (null beyond a long),
    ``explained`` the component's share of the variance and
    ``identity_error`` how far the whitened covariance is from the identity.
    Null and empty vectors and those of an uncommon length are left out.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    distinct, width = distinct_vectors(vectors)
    model = fit(distinct, width)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    error = identity_error(distinct, model, count)
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    used = min(count, len(model.values))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            matrix = _matrix(batch["vector"], width)
            away = fitted.deviations(matrix)
            far = float(np.abs(away).max(initial=0)) ** 2 * width >= 2.0 ** 62
            squares = (away.astype(object) if far else away) ** 2
            deviation = pa.array([v if v < 1 << 63 else None for v in squares.sum(axis=1).tolist()],
                                 pa.int64())
            row = pa.array(np.repeat(np.arange(len(batch)), used))
            size = len(row)
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"].take(row),
                pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), len(batch))),
                pa.array(np.full(size, fitted.rows)), deviation.take(row),
                pa.array(fitted.whiten(matrix, used).ravel()),
                pa.array(np.tile(fitted.values[:used] / fitted.total, len(batch))),
                pa.array(np.full(size, error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained",
                       "identity_error"])

    return vectors.where(F.size("vector") == width).select("vec_id", "vector").mapInArrow(
        project, schema)
