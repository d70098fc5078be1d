"""Whitening of whole-number vectors by covariances taken from variances alone.

``cov(a, b) = (var(a + b) - var(a) - var(b)) / 2``. So one pass adds up the squares of every
dimension and of the sum of every two dimensions. Sums are exact: vectors hold whole numbers,
tasks add them up as such and Spark adds the tasks' sums as decimals. Only those sums, whose
number depends on the dimensions and not on the rows, reach the driver.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

#: Numbers below this can be squared as pairs and added up over a batch within 64 bits.
SMALL = 1 << 22
BATCH = 4_096


@dataclass(frozen=True)
class Whitening:
    """``n`` fitted vectors with their ``sums`` by dimension; ``axes`` has a unit eigenvector in each column."""

    n: int
    sums: list[int]
    covariance: np.ndarray
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> list[float]:
        """Each axis's share of the whole variance."""
        return [float(v / np.trace(self.covariance)) for v in self.variances]


def whole_numbers(vector: Column, scale: int, offset: int) -> Column:
    """Entries as ``floor(scale * entry) + offset`` (long); null if an entry is null or not finite, or the vector is null.

    Scaled entries beyond 2**50 either way count as 2**50, so that sums of squares fit in a decimal.
    """
    sound = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    held = lambda c: F.greatest(F.least(c.cast("double") * scale, F.lit(2.0**50)), F.lit(-(2.0**50)))
    return F.when(sound, F.transform(vector, lambda c: F.floor(held(c)).cast("long") + offset))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return np.asarray(column.flatten()).reshape(len(column), -1)


def summed(rows: DataFrame, parts, n_sums: int) -> list[int]:
    """Exact sums over all rows of the ``n_sums`` whole numbers that ``parts(matrix)`` gives for each part of them."""

    def add(batches):
        total = np.zeros(n_sums, object)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                total += parts(matrix(batch.column(0).slice(at, BATCH)))
        yield pa.RecordBatch.from_arrays([pa.array(range(n_sums), pa.int32()), pa.array(map(str, total), pa.string())], ["at", "part"])

    by_place = rows.mapInArrow(add, "at int, part string").groupBy("at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    totals = {r["at"]: int(r["total"]) for r in by_place.collect()}
    return [totals.get(at, 0) for at in range(n_sums)]


def squares(centred: np.ndarray) -> np.ndarray:
    """Sums of squares: of each dimension, then of each dimension plus every later one."""
    exact = centred if np.abs(centred).max(initial=0) < SMALL else centred.astype(object)
    of = [(exact * exact).sum(axis=0)]
    for a in range(centred.shape[1] - 1):
        pairs = exact[:, a + 1 :] + exact[:, a : a + 1]
        of.append((pairs * pairs).sum(axis=0) if exact.dtype == object else np.einsum("ij,ij->j", pairs, pairs))
    return np.concatenate(of).astype(object)


def learn_whitening(rows: DataFrame, vector: str, components: int) -> Whitening | None:
    """Fit up to ``components`` axes of falling variance to the whole-number vectors of all ``rows``.

    Null vectors don't count. All others must have one length; else this raises ``ValueError``.
    Axes without variance are left out, so equal vectors have no axis. Without vectors the result is None.
    """
    rows = rows.where(F.col(vector).isNotNull()).select(vector)
    n, least, most = rows.agg(F.count("*"), F.min(F.size(vector)), F.max(F.size(vector))).first()
    if least != most:
        raise ValueError(f"vectors have from {least} to {most} entries")
    if not n or not most:
        return None
    sums = summed(rows, lambda x: x.astype(object).sum(axis=0) if np.abs(x).max(initial=0) >= 1 << 45 else x.sum(axis=0).astype(object), most)
    centre = np.array([round(Fraction(s, n)) for s in sums])
    # Centred on whole numbers; what is left of the mean is taken off exactly below.
    left = [s - n * int(c) for s, c in zip(sums, centre)]
    total = summed(rows, lambda x: squares(x - centre), most * (most + 1) // 2)

    def variance(of_squares: int, rest: int) -> Fraction:
        return Fraction(n * of_squares - rest * rest, n * n)

    alone = [variance(total[a], left[a]) for a in range(most)]
    covariance, at = np.diag([float(v) for v in alone]), most
    for a in range(most - 1):
        for b in range(a + 1, most):
            covariance[a, b] = covariance[b, a] = (variance(total[at], left[a] + left[b]) - alone[a] - alone[b]) / 2
            at += 1
    variances, axes = np.linalg.eigh(covariance)
    order = [i for i in np.argsort(-variances, kind="stable")[:components] if variances[i] > 1e-12 * variances[-1]]
    return Whitening(n, sums, covariance, variances[order], axes[:, order])


def with_whitened(rows: DataFrame, vector: str, model: Whitening, result: str = "whitened") -> DataFrame:
    """Add each vector's place along the model's axes, in standard deviations, as an array of doubles."""
    mean = np.array([float(Fraction(s, model.n)) for s in model.sums])
    scaled = model.axes / np.sqrt(model.variances)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        placed = (matrix(vectors) - mean) @ scaled
        return pa.ListArray.from_arrays(np.arange(len(placed) + 1, dtype=np.int32) * placed.shape[1], placed.ravel())

    return rows.where(F.col(vector).isNotNull()).withColumn(result, project(vector))


def identity_error(rows: DataFrame, vector: str, size: int) -> float:
    """How far the covariance of ``size`` columns of ``vector`` is from the identity, at its worst entry."""
    entry = [F.get(vector, F.lit(i)) for i in range(size)]
    off = [F.abs(F.covar_pop(entry[a], entry[b]) - int(a == b)) for a in range(size) for b in range(a, size)]
    return rows.agg(F.array_max(F.array(*off))).first()[0]
