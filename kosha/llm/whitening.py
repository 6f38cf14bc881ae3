"""Embedding whitening: principal components from a contour integral of shifted solves.

Spark sums the vectors and their centred products over all rows.  What is left is
one small symmetric matrix, the covariance, whose largest eigenvalues are wanted:

1. Inertia counts (signs in an LDL factorisation of the shifted matrix) tell how
   many eigenvalues lie above a value.  Bisection with them finds an interval
   that holds the wanted ones.
2. A circle around the interval is integrated by Gauss quadrature.  At each node a
   complex shifted system is solved; the weighted sum is a filter that keeps the
   eigenvectors inside and suppresses the rest.
3. Rayleigh-Ritz extracts eigenvalues and vectors from the filtered subspace.
   Filtering repeats until they are exact, and their number must equal the
   inertia count, so that none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kosha.session import scratch_dir, ship_package

NODES = 8
SCALE, OFFSET = 1024, 100_000
FAN_IN = 256
PRODUCTS = "i int, n long, products array<double>"


def eigenvalues_above(matrix: np.ndarray, value: float) -> int:
    """Count the eigenvalues of a symmetric matrix above ``value``, by Sylvester's law of inertia."""
    rest, above = matrix - value * np.eye(len(matrix)), 0
    smallest = np.finfo(float).eps * max(np.abs(rest).max(), np.finfo(float).tiny)
    while len(rest):
        # The largest remaining diagonal entry is the pivot; two rows are taken where all are small.
        i = int(np.abs(np.diag(rest)).argmax())
        column = np.abs(rest[i]).copy()
        column[i] = 0
        j = int(column.argmax())
        taken = [i] if abs(rest[i, i]) >= 0.6 * column[j] or column[j] <= smallest else [i, j]
        pivot = rest[np.ix_(taken, taken)]
        above += int((np.linalg.eigvalsh(pivot) > 0).sum())
        others = np.delete(np.arange(len(rest)), taken)
        if len(taken) == 1 and abs(pivot[0, 0]) <= smallest:
            rest = rest[np.ix_(others, others)]
            continue
        side = rest[np.ix_(others, taken)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(pivot, side.T)
    return above


def interval_of_largest(matrix: np.ndarray, wanted: int) -> tuple[float, float, int]:
    """An interval with the ``wanted`` largest eigenvalues, and how many it holds.

    It holds more if others are within a thousandth of the smallest wanted one.
    """
    radius = float(np.abs(matrix).sum(axis=1).max())
    low, high, held = -radius * 1.01, radius * 1.01, len(matrix)
    top = high
    while held > wanted and high - low > 1e-3 * abs(high):
        middle = (low + high) / 2
        above = eigenvalues_above(matrix, middle)
        low, high, held = (middle, high, above) if above >= wanted else (low, middle, held)
    return low, top, held


def contour_eigenpairs(matrix: np.ndarray, low: float, high: float, held: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``held`` eigenvalues between ``low`` and ``high``, falling, and their unit eigenvectors."""
    size = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    places, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (places + 1))
    scale = max(np.abs(matrix).max(), np.finfo(float).tiny)
    # A subspace that stays inexact is too small for the eigenvalues crowding around the circle.
    width = min(size, 2 * held + 8)
    while True:
        basis = np.random.default_rng(3).standard_normal((size, width))
        for _ in range(8):
            basis = np.linalg.qr(basis)[0]
            # The lower half of the circle mirrors the upper one, so real parts suffice.
            solves = (np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, basis) for turn in turns)
            filtered = sum(0.5 * weight * (radius * turn * solve).real for weight, turn, solve in zip(weights, turns, solves))
            basis = np.linalg.qr(filtered)[0]
            values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
            basis, inside = basis @ mixed, np.flatnonzero((values > low) & (values < high))[::-1]
            vectors = basis[:, inside]
            if len(inside) == held and np.abs(matrix @ vectors - vectors * values[inside]).max() <= 1e-13 * scale * size**0.5:
                return values[inside], vectors
        if width == size:
            raise ArithmeticError(f"found {len(inside)} of {held} eigenvalues between {low} and {high}")
        width = min(size, 2 * width)


def principal_components(covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues above rounding error, falling, and their unit eigenvectors as columns."""
    noise = 1e-12 * max(float(np.trace(covariance)), 0.0)
    wanted = min(wanted, eigenvalues_above(covariance, noise)) if noise else 0
    if not wanted:
        return np.empty(0), np.empty((len(covariance), 0))
    values, vectors = contour_eigenpairs(covariance, *interval_of_largest(covariance, wanted))
    return values[:wanted], vectors[:, :wanted]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def covariance(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Covariance (divisor n) of a column ``x`` of equally long arrays around their ``mean``.

    Each task adds up the products of its rows; the sums of many tasks are added
    in groups of at most FAN_IN, and then the sums of these.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = _matrix(batch.column("x")) - mean
            n, total = n + len(centred), total + centred.T @ centred
        if n:
            rows = pa.array(list(total), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(mean)), pa.int32()), pa.array(np.full(len(mean), n)), rows], names=["i", "n", "products"]
            )

    def add(key: tuple, part: pa.Table) -> pa.Table:
        total = _matrix(part["products"].combine_chunks()).sum(axis=0)
        n = part["n"].to_numpy().sum()
        return pa.table({"i": pa.array([key[0].as_py()], pa.int32()), "n": [n], "products": pa.array([total], pa.list_(pa.float64()))})

    sums = vectors.select("x").mapInArrow(products, PRODUCTS).withColumn("group", F.floor(F.spark_partition_id() / FAN_IN))
    sums = sums.groupBy("i", "group").applyInArrow(add, PRODUCTS).groupBy("i").applyInArrow(add, PRODUCTS)
    rows = sorted(sums.collect())
    return np.array([row.products for row in rows]) / rows[0].n


def _deviations(total: np.ndarray, n: int):
    """Column function: the exact sum over dimensions of (n * x - total)^2; null beyond BIGINT."""

    @arrow_udf("long")
    def deviations(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.int64())
        apart = n * _matrix(vectors) - total
        if float(np.abs(apart).max()) ** 2 * len(total) < 2**62:
            return pa.array((apart**2).sum(axis=1))
        sums = [sum(value * value for value in row) for row in apart.tolist()]
        return pa.array([value if value < 2**63 else None for value in sums], pa.int64())

    return deviations


def _projections(mean: np.ndarray, axes: np.ndarray):
    @arrow_udf("array<double>")
    def projections(vectors: pa.Array) -> pa.Array:
        projected = (_matrix(vectors) - mean) @ axes if len(vectors) else np.empty((0, axes.shape[1]))
        ends = np.arange(len(vectors) + 1) * axes.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(projected.ravel()))

    return projections


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the vector as whole numbers, of all vectors without a missing or non-finite entry.

    An entry c becomes floor(1024 * c) + 100000, which sums without rounding.
    Of vectors of different lengths the most frequent length stays, the longest
    of equally frequent ones.
    """
    entry = F.col("embedding")
    sound = embeddings.where(
        (F.size(entry) > 0) & ~F.exists(entry, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    )
    lengths = sound.groupBy(F.size(entry).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).limit(1).collect()
    length = lengths[0].length if lengths else 0
    whole = F.transform(entry, lambda c: F.floor(c.cast("double") * SCALE) + OFFSET)
    return sound.where(F.size(entry) == length).select("vec_id", whole.alias("x"))


def whiten(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """Project vectors on their principal components, each scaled to variance one.

    Reads ``vec_id`` and ``embedding`` and fits on all usable vectors (see
    ``whole_vectors``).  Returns a row per vector and component: ``vec_id``,
    ``component`` (from 1, by falling variance), ``n`` (the number of vectors),
    ``deviation`` (the exact squared distance from the mean, times n squared;
    null beyond BIGINT), ``whitened``, ``explained`` (the component's share of
    the variance) and ``identity_error`` (how far the covariance of the result,
    measured over all rows, is from the identity).

    There are fewer components where the vectors have fewer independent
    directions, and no rows if all vectors are equal or the table is empty.
    Repeated rows count each time, a null vec_id is kept, and other columns are
    ignored.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    path = scratch_dir(spark, "whole-vectors")
    whole_vectors(embeddings).write.parquet(path)
    whole = spark.read.parquet(path)
    sums = whole.select(F.posexplode("x").alias("i", "value")).groupBy("i").agg(F.sum("value"), F.count("*")).orderBy("i").collect()
    total, n = np.array([row[1] for row in sums], np.int64), sums[0][2] if sums else 1
    mean = total / n
    spread = covariance(whole, mean) if sums else np.empty((0, 0))
    values, vectors = principal_components(spread, components)
    if len(values):
        projected = whole.select(_projections(mean, vectors / np.sqrt(values))("x").alias("x"))
        error = float(np.abs(covariance(projected, np.zeros(len(values))) - np.eye(len(values))).max())
    else:
        error = 0.0
    shares = F.array(*(F.lit(float(value)) for value in values / max(np.trace(spread), np.finfo(float).tiny))).cast("array<double>")
    return (
        whole.select(
            "vec_id",
            _deviations(total, n)("x").alias("deviation"),
            F.posexplode(_projections(mean, vectors / np.sqrt(values))("x")).alias("place", "whitened"),
        )
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, F.col("place")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )


def whitened_embeddings_job(spark, base_dir: str) -> DataFrame:
    """Whiten all embeddings on their first eight principal components."""
    return whiten(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
