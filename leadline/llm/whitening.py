"""Whitening of embeddings by their leading principal components, found with Jacobi-Davidson.

The covariance matrix is never formed.  Spark multiplies it with a few vectors at a
time: every task centres its embeddings and sums up its part of the product.  The
method keeps a small search space, takes the best approximations within it
(Rayleigh-Ritz), and widens it by solving a correction equation for each component that is
not yet exact.  Only vectors as long as an embedding reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.llm.shared import stored

#: Steps of an embedding entry's grid per unit, and what makes its numbers positive.
GRID, OFFSET = 1024, 100_000
#: Vectors that lie together in a stored block.
BLOCK = 4096
#: A component is exact once its residual is this small against the largest variance.
EXACT = 1e-14
Product = Callable[[np.ndarray], np.ndarray]


def least_residual(apply: Product, aims: np.ndarray, steps: int) -> np.ndarray:
    """MINRES for several symmetric systems at once: a solution per column of ``aims``.

    Each step costs one ``apply`` for all columns.  Of the vectors that the steps
    reach, each column gets the one with the smallest residual.
    """
    size = np.linalg.norm(aims, axis=0)
    basis, ties = [aims / np.where(size > 0, size, 1)], np.zeros((aims.shape[1], steps + 1, steps))
    for k in range(steps):
        new = apply(basis[k])
        for _ in range(2):
            for i, old in enumerate(basis):
                shared = np.sum(new * old, axis=0)
                new = new - old * shared
                ties[:, i, k] += shared
        left = np.linalg.norm(new, axis=0)
        ties[:, k + 1, k] = left
        basis.append(new / np.where(left > 0, left, 1))
    first = np.eye(steps + 1)[0]
    parts = [np.linalg.lstsq(t, first * s, rcond=1e-14)[0] for t, s in zip(ties, size, strict=True)]
    return np.stack([sum(c * b[:, j] for c, b in zip(part, basis)) for j, part in enumerate(parts)], axis=1)


def _widened(basis: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Unit vectors, orthogonal to ``basis`` and each other, for what ``new`` adds to it."""
    added = np.zeros((len(basis), 0))
    for column in new.T:
        column = column / max(np.linalg.norm(column), np.finfo(float).tiny)
        for _ in range(3):
            column = column - basis @ (basis.T @ column) - added @ (added.T @ column)
            size = np.linalg.norm(column)
            if size < 1e-10:
                break
            column = column / size
        else:
            added = np.column_stack([added, column])
    return added


def largest_eigenpairs(multiply: Product, dimensions: int, wanted: int, inner: int = 3, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, of a symmetric matrix and their unit eigenvectors.

    ``multiply`` gives the matrix times a block of vectors.  Exact eigenvectors
    are locked: they leave the search, and everything after stays orthogonal
    to them.  The search space is cut back to its best vectors when it grows
    past eight times ``wanted``; once it spans all dimensions its
    approximations are exact.  A search that locks nothing in 200 rounds is an error.
    """
    wanted = min(wanted, dimensions)
    most = min(dimensions, 8 * wanted)
    search = _widened(np.zeros((dimensions, 0)), np.random.default_rng(seed).normal(size=(dimensions, min(most, 2 * wanted))))
    images = multiply(search)
    locked, scale, idle = np.zeros((dimensions, 0)), 0.0, 0
    while locked.shape[1] < wanted:
        left = wanted - locked.shape[1]
        values, mix = np.linalg.eigh((search.T @ images + images.T @ search) / 2)
        values, mix = values[::-1], mix[:, ::-1]
        search, images = search @ mix, images @ mix
        scale = max(scale, abs(values[0]))
        whole = search.shape[1] + locked.shape[1] >= dimensions
        residuals = images[:, :left] - search[:, :left] * values[:left]
        residuals -= locked @ (locked.T @ residuals)
        exact = whole | (np.linalg.norm(residuals, axis=0) <= EXACT * np.sqrt(dimensions) * scale)
        done = left if exact.all() else int(np.argmin(exact))
        idle = 0 if done else idle + 1
        if idle > 200:
            raise ArithmeticError("the products are too inexact for eigenvectors in double precision")
        if done:
            locked = np.column_stack([locked, search[:, :done]])
            search, images, values, residuals = (part[..., done:] for part in (search, images, values, residuals))
        if locked.shape[1] == wanted:
            break
        open_ = search[:, :residuals.shape[1]]
        near = np.column_stack([locked, open_])
        clear = lambda block: block - near @ (near.T @ block)
        corrections = least_residual(
            lambda block: clear(multiply(clear(block)) - block * values[:block.shape[1]]), -clear(residuals), inner)
        if search.shape[1] + corrections.shape[1] > most:
            search, images = search[:, :2 * wanted], images[:, :2 * wanted]
        added = _widened(np.column_stack([locked, search]), corrections)
        if not added.shape[1]:
            fresh = np.random.default_rng(seed + search.shape[1]).normal(size=(dimensions, 1))
            added = _widened(np.column_stack([locked, search]), fresh)
        search, images = np.column_stack([search, added]), np.column_stack([images, multiply(added)])
    values, mix = np.linalg.eigh(locked.T @ multiply(locked))
    return values[::-1], locked @ mix[:, ::-1]


@dataclass(frozen=True)
class Moments:
    """Number of vectors, exact sums per dimension, and the whole numbers and rests that make up the means."""

    n: int
    sums: list[int]

    @property
    def base(self) -> np.ndarray:
        return np.array([s // self.n for s in self.sums], np.int64)

    @property
    def rest(self) -> np.ndarray:
        return np.array([s % self.n / self.n for s in self.sums])


def _vectors(rows: DataFrame, column: str) -> DataFrame:
    """vec_id and x, the whole-number vector, of the rows whose vector is whole and finite."""
    finite = F.forall(column, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    return rows.where(finite & (F.size(column) > 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(column, lambda c: F.floor(c.cast("double") * GRID) + OFFSET).alias("x"))


def _products(blocks: DataFrame, moments: Moments) -> Product:
    """The covariance matrix times a block of vectors, by one pass over the stored embeddings."""
    rest, n = moments.rest, moments.n

    def multiply(vectors: np.ndarray) -> np.ndarray:
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(vectors)
            for batch in batches:
                for block in batch["block"]:
                    centred = np.frombuffer(block.as_buffer()).reshape(-1, len(rest)) - rest
                    total += centred.T @ (centred @ vectors)
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["part"])

        sums = blocks.mapInArrow(each, "part array<double>").select(F.posexplode("part")).groupBy("pos").agg(F.sum("col"))
        found = np.zeros(vectors.size)
        for place, value in sums.collect():
            found[place] = value
        return found.reshape(vectors.shape) / n

    return multiply


def whiten(rows: DataFrame, column: str = "embedding", components: int = 8) -> DataFrame:
    """Each embedding along its table's leading principal components, scaled to unit variance.

    ``rows`` needs vec_id and ``column``, an array of numbers; other columns are
    ignored.  Rows whose vector is NULL, empty or holds a NULL or non-finite
    entry are left out, as are those of another length than most.  Entries are
    put on a grid of whole numbers, so sums and ``deviation``, the squared
    distance from the mean in units of 1/n, are exact (NULL if beyond 64 bits).
    One row per embedding and component, numbered from 1 by falling variance: n,
    deviation, whitened, explained (the component's share of all variance)
    and identity_error, by how much the whitened values' covariance misses the
    identity matrix.  Components without variance are left out; repeated rows
    each count.
    """
    found = _vectors(rows, column)
    lengths = found.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    names = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if lengths is None:
        return rows.sparkSession.createDataFrame([], names)
    dimensions, n = lengths
    vectors = stored(found.where(F.size("x") == dimensions), "grid-vectors")
    sums = dict(vectors.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)"))).collect())
    moments = Moments(n, [int(sums[i]) for i in range(dimensions)])
    base, rest = moments.base, moments.rest

    def whole(batch: pa.RecordBatch) -> np.ndarray:
        return batch["x"].flatten().to_numpy().reshape(-1, dimensions) - base

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [whole(batch.slice(i, BLOCK)).astype(float) for i in range(0, batch.num_rows, BLOCK)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([b.tobytes() for b in blocks], pa.binary()), pa.array([float(np.sum((b - rest) ** 2)) for b in blocks])],
                names=["block", "squares"])

    blocks = stored(vectors.mapInArrow(packed, "block binary, squares double"), "centred-blocks")
    trace = blocks.agg(F.sum("squares")).first()[0] / n
    multiply = _products(blocks.select("block"), moments)
    values, axes = largest_eigenpairs(multiply, dimensions, components)
    kept = values > 1e-12 * max(trace, 1e-300)
    values, axes = values[kept], axes[:, kept]
    scaled = axes / np.sqrt(values)
    missed = np.abs(scaled.T @ multiply(scaled) - np.eye(len(values))).max() if len(values) else 0.0
    remainders = [s % n for s in moments.sums]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = whole(batch)
            if dimensions * (n * (int(np.abs(grid).max(initial=0)) + 1)) ** 2 < 1 << 63:
                far = ((n * grid - np.array(remainders)) ** 2).sum(axis=1).tolist()
            else:
                far = [sum((n * x - r) ** 2 for x, r in zip(row, remainders)) for row in grid.tolist()]
            deviation = pa.array([d if d < 1 << 63 else None for d in far], pa.int64())
            white = (grid - rest) @ scaled
            rows_, parts = white.shape
            place = pa.array(np.repeat(np.arange(rows_), parts))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(place), pa.array(np.tile(np.arange(1, parts + 1, dtype=np.int32), rows_)),
                 pa.array(np.full(rows_ * parts, n)), deviation.take(place), pa.array(white.ravel()),
                 pa.array(np.tile(values / trace, rows_)), pa.array(np.full(rows_ * parts, missed))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(each, names)
