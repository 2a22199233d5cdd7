"""Whitening of embeddings by shifted Cholesky QR.

The centred rows ``A`` are never gathered.  A pass over them sums the small Gram
matrix of ``A`` times the inverse factors found so far; its Cholesky factor makes
the rows more orthogonal.  The first pass shifts the diagonal, so that it works
for badly conditioned rows as well; two more make the rows orthonormal to
double precision.  The product of the factors is the ``R`` of ``A = QR``, and its
singular values and vectors are those of ``A``: they give the principal
components without squaring the condition number, as the covariance would.

Components are integers (``floor(scale * x) + offset``) with exact sums, so centring
loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimledger.llm.frames import append_columns, releasing, stored
from claimledger.llm.vectors import finite_vectors, matrix

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 32
PASSES = 3
ROWS_AT_ONCE = 8192
LARGEST = 2.0**40  # of a scaled component


class Whitening(NamedTuple):
    """``rows(id, deviation, whitened)``, and per component its share of the variance.

    ``deviation`` is the sum over dimensions of ``(n * x - sum(x)) ** 2``, exact.
    ``identity_error`` is the largest difference between the covariance of
    ``whitened`` and the identity matrix.
    """

    rows: DataFrame
    n: int
    explained: list[float]
    identity_error: float


def _centred(column: pa.ListArray, n: int, total: np.ndarray) -> Iterator[np.ndarray]:
    """``x - sum / n`` for blocks of rows, rounded once."""
    mean, rest = np.array([t // n for t in total], dtype=np.int64), np.array([t % n / n for t in total])
    for at in range(0, len(column), ROWS_AT_ONCE):
        yield (matrix(column.slice(at, ROWS_AT_ONCE)) - mean) - rest


def _gram(vectors: DataFrame, n: int, total: list[int], turn: np.ndarray) -> np.ndarray:
    """Gram matrix of the centred rows times ``turn``, summed within tasks and then by Spark."""
    size = turn.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            for rows in _centred(batch.column(0), n, total):
                rows = rows @ turn
                gram += rows.T @ rows
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(gram[i, j])], ["i", "j", "g"])

    sums = vectors.select("vector").mapInArrow(releasing(run), "i long, j long, g double").groupBy("i", "j").agg(F.sum("g").alias("g"))
    gram = np.zeros((size, size))
    for i, j, g in sums.collect():  # one row per pair of dimensions
        gram[i, j] = gram[j, i] = g
    return gram


def _factor(gram: np.ndarray, shift: float) -> tuple[np.ndarray, bool]:
    """``R`` with ``R.T @ R = gram + shift``; a plain square root if some directions have no variance."""
    try:
        return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T, True
    except np.linalg.LinAlgError:
        values, vectors = np.linalg.eigh(gram)
        return np.sqrt(np.maximum(values, 0))[:, None] * vectors.T, False


def principal_axes(vectors: DataFrame, n: int, total: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Singular values of the centred rows, falling, and the right singular vectors as rows."""
    d = len(total)
    r, turn = np.eye(d), np.eye(d)
    for number in range(PASSES):
        gram = _gram(vectors, n, total, turn)
        shift = 11 * (n * d + d * (d + 1)) * 2.0**-53 * np.trace(gram) if number == 0 else 0.0
        factor, triangular = _factor(gram, shift)
        r = factor @ r
        if not triangular or not np.trace(gram):
            break
        turn = np.linalg.solve(r.T, np.eye(d)).T  # the inverse of r, by a triangular system
    _, values, axes = np.linalg.svd(r)
    return values, axes


def whiten(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS,
           scale: int = SCALE, offset: int = OFFSET) -> Whitening:
    """Project every usable vector on the principal components, each scaled to variance one.

    Rows without an id and unusable vectors (see ``finite_vectors``) are dropped;
    repeated rows are kept and count each.  Directions without variance give no
    component, so equal vectors, a single one or none have no components.
    Scaled values beyond ``LARGEST`` count as that.
    """
    usable, length = finite_vectors(df, id_col, vector_col)
    scaled = F.transform(vector_col, lambda x: F.floor(
        F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x.cast("double") * scale))) + offset)
    vectors = stored(usable.select(F.col(id_col).alias("id"), scaled.alias("vector")), "whitening-rows")
    n, *total = vectors.agg(F.count("*"), *[F.sum(F.col("vector")[i].cast("decimal(38,0)")) for i in range(length)]).first()
    total = [int(t or 0) for t in total]
    fields = "deviation decimal(38,0), whitened array<double>"
    if not n:
        return Whitening(append_columns(vectors, lambda b: [], fields).drop("vector"), 0, [], 0.0)
    values, axes = principal_axes(vectors, n, total)
    rank = int((values > values[0] * 2.0**-40).sum()) if values[0] > 0 else 0
    kept = min(components, rank)
    turn = axes[:kept].T / values[:kept] * np.sqrt(n)
    whole = np.array(total, dtype=object)

    def project(batch: pa.RecordBatch) -> list[pa.Array]:
        column = batch.column("vector")
        white = np.concatenate([rows @ turn for rows in _centred(column, n, total)])
        x = matrix(column)
        reach = n * max(abs(int(x.max())), abs(int(x.min()))) + max(map(abs, total))
        away = x * n - whole.astype(np.int64) if reach < 2**62 else x.astype(object) * n - whole
        if length * int(np.abs(away).max()) ** 2 >= 2**63:
            away = away.astype(object)
        far = [int(v) for v in (away * away).sum(axis=1)]
        ends = pa.array(np.arange(len(x) + 1) * kept, pa.int32())
        return [pa.array(far, pa.decimal128(38, 0)), pa.ListArray.from_arrays(ends, pa.array(white.ravel()))]

    error = np.abs(_gram(vectors, n, total, turn) / n - np.eye(kept)).max() if kept else 0.0
    explained = (values**2 / (values**2).sum())[:kept] if kept else []
    rows = append_columns(vectors, project, fields, ROWS_AT_ONCE).drop("vector")
    return Whitening(rows, n, [float(e) for e in explained], float(error))
