"""Whitening of embeddings: principal components of their covariance, scaled to variance 1.

Spark sums up the covariance; what reaches the driver is one matrix, as wide as a
vector. Its eigenvectors are found in single precision, then corrected with matrix
products in extended precision (the iteration of Ogita and Aishima), which doubles
the right digits each time. Eigenvalues too close together to be told apart by
that are solved again within the space that their vectors span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filegrain.session import materialize

EXACT = np.longdouble
# Each correction doubles the right digits, of which the vectors of the closest eigenvalues have two at first.
CORRECTIONS = 4
# Vectors of eigenvalues this close, relative to the largest, cannot be told apart by rounded products.
BLURRED = 2.0 ** -30
# Eigenvalues are close below so many times the error of single precision.
CLOSE = 64


def corrected(matrix: np.ndarray, vectors: np.ndarray, close: float) -> np.ndarray:
    """Approximate eigenvectors with about twice as many right digits.

    Vectors whose eigenvalues lie closer together than their errors, or than ``close`` times the largest
    eigenvalue, are only made orthogonal."""
    gram = np.eye(vectors.shape[1], dtype=EXACT) - vectors.T @ vectors
    turned = vectors.T @ matrix @ vectors
    turned, gram = (turned + turned.T) / 2, (gram + gram.T) / 2
    values = np.diag(turned) / (1 - np.diag(gram))
    length = lambda entries: np.sqrt((entries ** 2).sum())
    norm = np.abs(values).max(initial=0)
    unclear = 2 * (length(turned - np.diag(values)) + norm * length(gram)) + norm * close
    gap = values[None, :] - values[:, None]
    apart = np.abs(gap) > unclear
    return vectors + vectors @ np.where(apart, (turned + values[None, :] * gram) / np.where(apart, gap, 1), gram / 2)


def clusters(values: np.ndarray, tolerance: float) -> Iterator[slice]:
    """Runs of several sorted ``values`` with steps of at most ``tolerance``."""
    ends = [0, *(np.flatnonzero(np.abs(np.diff(values)) > tolerance) + 1), len(values)]
    for start, end in zip(ends, ends[1:]):
        if end - start > 1:
            yield slice(start, end)


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    scale = EXACT(np.abs(matrix).max(initial=0)) or EXACT(1)
    exact = matrix.astype(EXACT) / scale
    vectors = np.linalg.eigh(exact.astype(np.float32))[1].astype(EXACT)
    close_by = CLOSE * len(matrix) * float(np.finfo(np.float32).eps)
    for _ in range(CORRECTIONS):
        vectors = corrected(exact, vectors, close_by)
    # Single precision mixed the vectors of close eigenvalues, but what they span together is right: solve there.
    values = np.diag(vectors.T @ exact @ vectors)
    order = np.argsort(-values, kind="stable")
    values, vectors = values[order], vectors[:, order]
    for close in clusters(values, 2 * close_by * np.abs(values).max()):
        inside, middle = vectors[:, close], values[close].mean()
        small = inside.T @ (exact @ inside - middle * inside)
        size = np.abs(small).max() or EXACT(1)
        turn = np.linalg.eigh((small / size).astype(float))[1][:, ::-1]
        vectors[:, close] = inside @ turn.astype(EXACT)
    for _ in range(CORRECTIONS):
        vectors = corrected(exact, vectors, BLURRED)
    vectors = vectors / np.sqrt((vectors ** 2).sum(axis=0))
    values = np.diag(vectors.T @ exact @ vectors)
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(float), vectors[:, order].astype(float)


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit` learned: ``n`` vectors with these ``sums`` per dimension, their total variance, and
    the largest eigenvalues with their vectors (columns)."""

    n: int
    sums: np.ndarray
    variance: float
    values: np.ndarray
    vectors: np.ndarray


def stacked(vectors: pa.Array) -> np.ndarray:
    """A column of equally long lists, none of them null, as a matrix."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def covariance(rows: DataFrame, column: str, centre: np.ndarray, directions: np.ndarray | None = None) -> np.ndarray:
    """Covariance (divisor: the number of rows) of a column of equally long vectors.

    Every task takes ``centre`` off before it multiplies and returns one matrix; Spark adds these up. What
    the true mean differs from ``centre`` is taken off the sum. With ``directions`` it is the covariance of
    the projections on them."""
    width = len(centre) if directions is None else directions.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            if len(batch):
                centred = stacked(batch.column(0)) - centre
                centred = centred if directions is None else centred @ directions
                total[:-1] += centred.T @ centred
                total[-1] += centred.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "part"])

    parts = rows.select(column).mapInArrow(products, "place long, part double")
    sums = np.zeros((width + 1) * width)
    for place, part in parts.groupBy("place").agg(F.sum("part")).toLocalIterator():
        sums[place] = part
    sums = sums.reshape(width + 1, width)
    n = max(1, rows.count())
    return (sums[:-1] - np.outer(sums[-1], sums[-1]) / n) / n


def fit(rows: DataFrame, column: str, components: int) -> Whitening | None:
    """The whitening of a column of equally long vectors of whole numbers, or None for an empty table.

    The sums are exact as long as they stay below 2**53. Components without variance are left out."""
    parts = rows.select(F.posexplode(column).alias("place", "x")).groupBy("place").agg(F.sum("x").alias("s")).collect()
    n = rows.count()
    if not parts:
        return None
    sums = np.array([part["s"] for part in sorted(parts)], dtype=np.int64)
    matrix = covariance(rows, column, np.round(sums / n))
    values, vectors = eigenvectors(matrix)
    variance = float(np.trace(matrix))
    used = min(components, int((values > variance * len(values) * np.finfo(float).eps).sum()))
    return Whitening(n, sums, variance, values[:used], vectors[:, :used])


def steps(column: str = "embedding", per_unit: int = 256) -> Column:
    """Vector entries as whole steps of 1 / ``per_unit``, rounded down; null for a vector with a null or non-finite entry."""
    entry = lambda x: F.coalesce(x.cast("double"), F.lit(float("nan")))
    finite = F.forall(column, lambda x: F.abs(entry(x)) < float("inf"))
    return F.when(finite, F.transform(column, lambda x: F.floor(entry(x) * per_unit)))


def whiten(embeddings: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per usable row and component: id, ``component`` (from 1), ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    Vectors count in steps of 1/256, and each distinct one once, so copies do not
    pull the components. ``n`` is how many there are and ``deviation`` the squared
    distance of the row from their mean, times n squared (null beyond 64 bits).
    ``whitened`` is the row's coordinate on the component, in standard deviations,
    and ``explained`` the component's share of the variance. ``identity_error`` is
    the largest entry by which the covariance of the coordinates misses the
    identity. Rows whose vector is null, empty or has a null or non-finite entry
    are left out, and so are vectors of another length than most have (the
    greater on a tie). Components without variance do not occur: a table with
    one distinct vector has no rows. Repeated rows come out repeated.
    """
    rows = materialize(embeddings.select(F.col(id_col).alias("id"), steps(vector_col).alias("x"))
                       .where(F.size("x") > 0), "vectors")
    widths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    rows = rows.where(F.size("x") == (widths["width"] if widths else 0))
    distinct = materialize(rows.select("x").distinct(), "distinct-vectors")
    schema = f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, component int, n long, deviation long, " \
             "whitened double, explained double, identity_error double"
    model = fit(distinct, "x", components)
    if model is None or not len(model.values):
        return rows.sparkSession.createDataFrame([], schema)
    mean = model.sums / model.n
    directions = model.vectors / np.sqrt(model.values)
    error = float(np.abs(covariance(distinct, "x", mean, directions) - np.eye(len(model.values))).max())
    explained = model.values / model.variance

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x, used = stacked(batch.column("x")), len(explained)
            off = model.n * x - model.sums
            fits = (np.square(model.n * x.astype(float) - model.sums)).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            deviation = pa.array(np.where(fits, np.square(off).sum(axis=1), 0), mask=~fits)
            row = np.repeat(np.arange(len(batch)), used)
            every = lambda values: pa.array(np.tile(values, len(batch)))
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(row)), every(np.arange(1, used + 1, dtype=np.int32)),
                pa.array(np.full(len(row), model.n)), deviation.take(pa.array(row)),
                pa.array(((x - mean) @ directions).ravel()), every(explained), pa.array(np.full(len(row), error))],
                names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
