"""Whitening of embeddings: uncorrelated components of equal variance, largest first.

Entries are put on a grid of whole numbers, so that sums and distances from the mean are exact. Two passes give the mean
and the covariance of the centred vectors; each task sends one partial matrix, whose size depends on the width of the
vectors only. The driver reduces that matrix to three diagonals by reflections, finds the leading eigenvalues by counting
sign changes (bisection), and their vectors by inverse iteration. The projection is then applied in every task, and one
more pass measures how far the result is from being white.

Vectors that are null, empty or hold a null or non-finite entry are dropped, and so are those whose width is not the most
frequent one (the greater of equally frequent ones). Repeated rows count each time. Directions without any variance give
no component, so equal vectors and single ones have no row. An empty table gives none either.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginledger.llm.vectors import matrix, usable

STEPS_PER_UNIT, ORIGIN = 64, 1_000_000
#: Eigenvalues this much smaller than the largest count as 0.
NO_VARIANCE = 1e-12


def on_grid(vectors: np.ndarray) -> np.ndarray:
    return np.floor(STEPS_PER_UNIT * vectors).astype(np.int64) + ORIGIN


def sums_by_width(vectors: DataFrame) -> dict[int, tuple[int, list[int]]]:
    """For each width, the number of vectors and the sum of each of their entries."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for width in np.unique(usable(batch["v"])[0]).tolist():
                if width:
                    rows, entries = matrix(batch["v"], width)
                    n, total = found.get(width, (0, 0))
                    found[width] = n + len(rows), total + on_grid(entries).sum(0)
        for width, (n, total) in found.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(width, width)), pa.array(np.arange(width)), pa.array(np.full(width, n)), pa.array(total)], ["width", "entry", "n", "total"])

    parts = vectors.mapInArrow(add, "width long, entry long, n long, total long")
    rows = parts.groupBy("width", "entry").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("width", "entry").collect()
    found: dict[int, tuple[int, list[int]]] = {}
    for row in rows:
        found.setdefault(row["width"], (row["n"], []))[1].append(row["total"])
    return found


def second_moments(vectors: DataFrame, centred: Callable[[pa.RecordBatch], np.ndarray], width: int, n: int) -> np.ndarray:
    """The mean product of each two columns of the centred rows."""
    upper = np.triu_indices(width)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = centred(batch)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*upper, total[upper])], ["i", "j", "v"])

    result = np.zeros((width, width))
    for i, j, v in vectors.mapInArrow(multiply, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v")).collect():
        result[i, j] = result[j, i] = v / n
    return result


def tridiagonal(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Main and side diagonal of a similar matrix, and the unit vectors of the reflections that lead to it."""
    a, mirrors = symmetric.copy(), []
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = np.linalg.norm(mirror)
        mirror = mirror / size if size else mirror
        mirrors.append(mirror)
        a[k + 1 :, k:] -= 2 * np.outer(mirror, mirror @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def leading_eigenvalues(main: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The `count` greatest eigenvalues of a tridiagonal matrix, falling, all halved in at the same time."""
    reach = np.abs(np.pad(side, (1, 0))) + np.abs(np.pad(side, (0, 1)))
    low, high = np.full(count, (main - reach).min()), np.full(count, (main + reach).max())
    tiny = np.finfo(float).eps * max(np.abs(main).max(), reach.max(), np.finfo(float).tiny)
    wanted = len(main) - 1 - np.arange(count)
    while (high - low).max() > 2 * tiny:
        middle = (low + high) / 2
        if ((middle == low) | (middle == high)).all():
            break
        below, pivot = np.zeros(count, np.int64), np.ones(count)
        for d, e in zip(main, np.pad(side, (1, 0)) ** 2, strict=True):
            pivot = d - middle - e / np.where(np.abs(pivot) < tiny, -tiny, pivot)
            below += pivot < 0
        low, high = np.where(below <= wanted, middle, low), np.where(below <= wanted, high, middle)
    return (low + high) / 2


def eigenvectors(main: np.ndarray, side: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A unit vector per eigenvalue, as columns. Those of neighbouring eigenvalues are kept at right angles."""
    full = np.diag(main) + np.diag(side, 1) + np.diag(side, -1)
    scale = np.abs(full).max()
    draw, found = np.random.default_rng(1), np.zeros((len(main), len(values)))
    for k, value in enumerate(values):
        near = found[:, :k][:, np.abs(values[:k] - value) < 1e-3 * scale]
        shifted = full - (value + (k + 1) * 1e-15 * scale) * np.eye(len(main))
        vector = draw.normal(size=len(main))
        for _ in range(4):
            vector = np.linalg.solve(shifted, vector)
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                vector -= near @ (near.T @ vector)
                vector /= np.linalg.norm(vector)
        found[:, k] = vector
    return found


def principal_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading eigenvalues with variance, and their unit vectors as columns."""
    main, side, mirrors = tridiagonal(covariance)
    values = leading_eigenvalues(main, side, min(count, len(main)))
    values = values[values > max(NO_VARIANCE * values[0], 0)]
    vectors = eigenvectors(main, side, values)
    for mirror in reversed(mirrors):
        vectors[-len(mirror) :] -= 2 * np.outer(mirror, mirror @ vectors[-len(mirror) :])
    return values, vectors


def squared_distances(spread: np.ndarray) -> list[str]:
    """The exact sum of squares of each row of whole numbers, as text."""
    fits = (spread.astype(float) ** 2).sum(1) < 2.0**62
    sums = (spread**2).sum(1).astype(object)
    sums[~fits] = (spread[~fits].astype(object) ** 2).sum(1)
    return [str(s) for s in sums]


def whitened(vectors: DataFrame, id_column: str, vector_column: str, components: int = 32) -> DataFrame:
    """One row per usable vector and component: id, component (from 1), n (usable vectors), deviation (the exact squared
    distance from the mean, in grid steps, times n squared), whitened, explained (the component's share of all variance)
    and identity_error (how far the whitened components' covariance is from the identity at most)."""
    spark, kind = vectors.sparkSession, vectors.schema[id_column].dataType.simpleString()
    only = vectors.select(F.col(vector_column).cast("array<double>").alias("v"))
    found = sums_by_width(only)
    result = f"id {kind}, deviation string, values array<double>"
    columns = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    width = max(found, key=lambda w: (found[w][0], w), default=0)
    n, total = found.get(width, (0, []))
    spread = lambda column: n * on_grid(matrix(column, width)[1]) - np.array(total, np.int64)
    covariance = second_moments(only, lambda batch: spread(batch["v"]) / n, width, n) if n else np.zeros((0, 0))
    if not covariance.any():
        empty = spark.createDataFrame([], f"{id_column} {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
        return empty.select(id_column, *columns)
    values, directions = principal_components(covariance, components)
    projection = directions / np.sqrt(values)
    project = lambda column: (spread(column) / n) @ projection
    error = float(np.abs(second_moments(only, lambda batch: project(batch["v"]), len(values), n) - np.eye(len(values))).max())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, entries = batch["id"].take(pa.array(matrix(batch["v"], width)[0])), project(batch["v"])
            starts = pa.array(np.arange(len(entries) + 1, dtype=np.int32) * len(values))
            yield pa.RecordBatch.from_arrays([rows, pa.array(squared_distances(spread(batch["v"])), pa.string()), pa.ListArray.from_arrays(starts, pa.array(entries.ravel()))], ["id", "deviation", "values"])

    placed = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("v")).mapInArrow(apply, result)
    shares = F.array(*[F.lit(float(v / np.trace(covariance))) for v in values])
    long = placed.select(F.col("id").alias(id_column), F.col("deviation").cast("decimal(38,0)").alias("deviation"), F.posexplode("values").alias("at", "whitened"))
    return long.select(id_column, (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
