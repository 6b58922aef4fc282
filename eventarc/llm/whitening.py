"""Whitening of embeddings from exact integer sums.

Vectors are put on a grid of integers. For their cross-products, each task cuts
its rows into bit planes: bit ``p`` of a dimension, shifted so that its smallest
value is 0, over 64 rows a word. Ones that two planes share, counted and
weighted by the planes' places, add up to the product of two dimensions, without
rounding. The sums are centred as integers; only then do they become a matrix of
doubles, whose eigenvectors are the components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows whose bit planes are compared at once.
ROWS_AT_ONCE = 4096
STEPS = 256


def on_grid(vector: Column) -> Column:
    """Each entry in steps of 1/256, rounded down; null for a vector that is null or holds null, NaN or infinity."""
    entries = vector.cast("array<double>")
    sound = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(sound, F.transform(entries, lambda c: F.floor(STEPS * c).cast("long")))


def cross_products(rows: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of the product of every two columns, as Python integers."""
    n, size = rows.shape
    least = rows.min(axis=0)
    shifted = (rows - least).astype("u8")
    depth = max(1, int(shifted.max()).bit_length())
    bits = (shifted.T[:, None] >> np.arange(depth, dtype="u8")[:, None]) & np.uint64(1)
    packed = np.packbits(bits.astype("u1").reshape(size * depth, n), axis=1)
    planes = np.ascontiguousarray(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))).view("u8")
    shared = np.zeros((len(planes), len(planes)), "int64")
    for plane in range(len(planes)):
        shared[plane, plane:] = np.bitwise_count(planes[plane] & planes[plane:]).sum(axis=1, dtype="int64")
    shared = (shared + np.triu(shared, 1).T).reshape(size, depth, size, depth)
    products = np.zeros((size, size), object)
    for place in range(2 * depth - 1):
        pairs = [shared[:, p, :, place - p] for p in range(max(0, place - depth + 1), min(depth, place + 1))]
        products += np.sum(pairs, axis=0).astype(object) * (1 << place)
    least, sums = least.astype(object), shifted.astype(object).sum(axis=0)
    return products + np.outer(least, sums) + np.outer(sums, least) + n * np.outer(least, least)


@dataclass(frozen=True)
class Whitening:
    """``components`` has a column for each component, ``variances`` their eigenvalues, both by falling variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """``n * x - S`` of each row, exact."""
        widest = self.n * max(abs(int(rows.min(initial=0))), int(rows.max(initial=0))) + max(map(abs, self.sums), default=0)
        kind = "int64" if widest < 2**62 else object
        return rows.astype(kind) * self.n - np.array(self.sums, kind)

    def deviations(self, rows: np.ndarray) -> list[int]:
        centred = self.centred(rows)
        if centred.dtype != object and np.abs(centred).max(initial=0) >= math.isqrt(2**62 // len(self.sums)):
            centred = centred.astype(object)
        return (centred**2).sum(axis=1).tolist()

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        """Each row on each component, in standard deviations; NaN on components without variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = np.where(self.variances > 0, 1 / np.sqrt(self.variances), np.nan)
        return (self.centred(rows) / self.n).astype(float) @ self.components * scale


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    rows = np.zeros((len(vectors), size), "int64")
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows


def fit_whitening(grid: DataFrame, size: int) -> Whitening:
    """Learn from the different vectors ``x`` of ``grid``, each counted once."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, sums, products = 0, np.zeros(size, object), np.zeros((size, size), object)
        for batch in batches:
            rows = _matrix(batch.x, size)
            for start in range(0, len(rows), ROWS_AT_ONCE):
                part = rows[start:start + ROWS_AT_ONCE]
                n, sums, products = n + len(part), sums + part.astype(object).sum(axis=0), products + cross_products(part)
        if n:
            yield pd.DataFrame({"entry": np.arange(1 + size + size * size), "total": [Decimal(int(x)) for x in (n, *sums, *products.ravel())]})

    totals = grid.mapInPandas(partial, "entry int, total decimal(38,0)").groupBy("entry").agg(F.sum("total")).toLocalIterator()
    known = {entry: int(total) for entry, total in totals}
    n, sums = known[0], [known[1 + i] for i in range(size)]
    covariance = np.array([[float(Fraction(n * known[1 + size + i * size + j] - sums[i] * sums[j], n * n)) for j in range(size)] for i in range(size)])
    variances, components = np.linalg.eigh(covariance)
    variances = np.where(variances > variances.max() * size * np.finfo(float).eps, variances, 0)
    return Whitening(n, sums, components[:, ::-1], variances[::-1], float(np.trace(covariance)))


def identity_error(grid: DataFrame, fitted: Whitening, n_components: int) -> float:
    """How far the covariance of the whitened fit list is from the identity, measured over all its rows."""
    size, some = len(fitted.sums), fitted.variances[:n_components] > 0

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            white = fitted.whitened(_matrix(batch.x, size))[:, :n_components][:, some]
            values = np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])
            yield pd.DataFrame({"entry": np.arange(len(values)), "total": values})

    known = dict(grid.mapInPandas(partial, "entry int, total double").groupBy("entry").agg(F.sum("total")).toLocalIterator())
    n = int(some.sum())
    if not n:
        return 0.0
    values = np.array([known[i] for i in range(n + n * n)]) / fitted.n
    return float(np.abs(values[n:].reshape(n, n) - np.outer(values[:n], values[:n]) - np.eye(n)).max())


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", n_components: int = 4) -> DataFrame:
    """Every sound vector on each of the first components; see the module for the method.

    Columns: id, component (from 1), n (different vectors), deviation (exact squared distance of ``n * x`` from the
    sum of all), whitened, explained (the component's share of the variance) and identity_error. Vectors that are null or hold
    null, NaN or infinity are left out. Shorter vectors count as if they ended in zeros. Rows that repeat an id are each
    returned. ``whitened`` is null on components without variance, ``deviation`` where it has over 38 digits. If no sound vector
    with an entry is left, the result is empty.
    """
    grid = vectors.select(F.col(id_col).alias("id"), on_grid(F.col(vector_col)).alias("x")).where("x is not null")
    schema = f"id {grid.schema['id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    size = grid.agg(F.max(F.size("x"))).first()[0]
    if not size:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    padded = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("x")))
    different = grid.select(padded.alias("x")).distinct().checkpoint()
    fitted = fit_whitening(different, size)
    n_components = min(n_components, size)
    error = identity_error(different, fitted, n_components)
    explained = fitted.variances / fitted.total_variance if fitted.total_variance else np.zeros(size)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = _matrix(batch.x, size)
            white = fitted.whitened(rows)
            deviation = [Decimal(value) if value < 10**38 else None for value in fitted.deviations(rows)]
            for own in range(n_components):
                values = pd.Series(white[:, own], dtype="Float64").mask(np.isnan(white[:, own]))
                yield pd.DataFrame({"id": batch.id, "component": own + 1, "n": fitted.n, "deviation": deviation, "whitened": values,
                                    "explained": explained[own], "identity_error": error})

    return grid.mapInPandas(project, schema).withColumnRenamed("id", id_col)
