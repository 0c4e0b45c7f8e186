"""Whitening of embeddings, with components from FEAST contour integration.

Spark gathers the mean and the covariance of the distinct vectors, centred before
they are multiplied.  The covariance's largest eigenvalues are then cut into
intervals.  How many eigenvalues lie above a point is known exactly from the inertia
of the shifted matrix, so each interval's number is known before it is solved.

Intervals are solved independently, each in a Spark task: a circle around the interval
is integrated numerically by solving shifted complex systems, which projects a block
of vectors onto the interval's eigenvectors; a Rayleigh-Ritz step extracts them; the
projection repeats until as many have converged as the inertia counts.  A last
Rayleigh-Ritz step over all intervals makes components from different intervals
orthogonal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.llm.storage import stored

COMPONENTS = 16
INTERVAL_EIGENVALUES = 16
# Half of the points on the circle; the others are their complex conjugates.
NODES = 12
MAX_PROJECTIONS = 60
RESIDUAL = 1e-13
# Eigenvalues closer than this share of the matrix norm stay in one interval.
NARROW_GAP = 1e-7


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors, their ``sums`` per dimension, and the components in rows with their ``variances``, largest first."""

    n: int
    sums: tuple[float, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array(self.sums, float) / self.n


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        length = np.linalg.norm(mirror)
        if np.linalg.norm(mirror[1:]) == 0:
            continue
        mirror[0] += np.copysign(length, mirror[0])
        mirror /= np.linalg.norm(mirror)
        a[k + 1 :] -= 2 * np.outer(mirror, mirror @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def eigenvalues_above(diagonal: np.ndarray, beside: np.ndarray, point: float) -> int:
    """How many eigenvalues of the tridiagonal matrix exceed ``point``: the positive pivots of its shifted factorisation."""
    smallest = np.finfo(float).tiny ** 0.5
    above, pivot = 0, 1.0
    for value, coupling in zip(diagonal.tolist(), [0.0, *beside.tolist()]):
        pivot = value - point - coupling * coupling / pivot
        if abs(pivot) < smallest:
            pivot = -smallest
        above += pivot > 0
    return above


def eigenvalue_intervals(matrix: np.ndarray, wanted: int, most: int = INTERVAL_EIGENVALUES) -> list[tuple[float, float, int]]:
    """Intervals (low, high, eigenvalues in them) that together hold the ``wanted`` largest eigenvalues.

    Intervals end in the middle of a gap.  One holds more than ``most`` eigenvalues only
    if they lie too close together to be cut apart, and those that rounding can't tell
    from zero are left out.
    """
    diagonal, beside = tridiagonal(matrix)
    top = float(np.abs(matrix).sum(axis=1).max())
    resolution = top * len(matrix) * float(np.finfo(float).eps)
    least = 8 * resolution
    positive = eigenvalues_above(diagonal, beside, least) if top else 0

    def largest(k: int) -> float:
        """The k-th largest eigenvalue, enclosed by inertia counts."""
        low, upper = least, top * (1 + 1e-6)
        while upper - low > 2 * resolution:
            middle = (low + upper) / 2
            if eigenvalues_above(diagonal, beside, middle) >= k:
                low = middle
            else:
                upper = middle
        return low

    found, done, high = [], 0, largest(1)
    while done < min(wanted, positive):
        end = min(done + most, wanted, positive)
        while end < positive and largest(end) - largest(end + 1) < NARROW_GAP * top:
            end += 1
        low = least if end == positive else (largest(end) + largest(end + 1)) / 2
        if not done:
            high += (high - low) / 16
        found.append((low, high, end - done))
        done, high = end, low
    return found


def interval_vectors(matrix: np.ndarray, low: float, high: float, held: int) -> np.ndarray:
    """The ``held`` eigenvectors (in columns) whose eigenvalues lie between ``low`` and ``high``."""
    size = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    angles = (np.arange(NODES) + 0.5) * np.pi / NODES
    points = centre + radius * np.exp(1j * angles)
    solvers = [radius * np.exp(1j * angle) * np.linalg.inv(point * np.eye(size) - matrix) for point, angle in zip(points, angles, strict=True)]
    projector = sum(solver.real for solver in solvers) / NODES
    block = np.random.default_rng(0).normal(size=(size, min(size, 2 * held + 8)))
    scale = np.linalg.norm(matrix, 2)
    for _ in range(MAX_PROJECTIONS):
        basis = np.linalg.qr(projector @ block)[0]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ turned
        inside = (values > low) & (values <= high)
        residuals = np.linalg.norm(matrix @ block - block * values, axis=0)
        if inside.sum() == held and residuals[inside].max() <= RESIDUAL * size * scale:
            return block[:, inside]
    raise ArithmeticError(f"{held} eigenvalues lie between {low} and {high}, but the projection did not converge to as many")


def leading_components(spark: SparkSession, matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors (in rows) of a symmetric matrix, at most the ``wanted`` largest positive ones."""
    intervals = eigenvalue_intervals(matrix, wanted)
    if not intervals:
        return np.zeros(0), np.zeros((0, len(matrix)))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low, high, held in batch.itertuples(index=False):
                yield pd.DataFrame({"vector": interval_vectors(matrix, low, high, int(held)).T.tolist()})

    rows = spark.createDataFrame(intervals, "low double, high double, held long").repartition(len(intervals))
    solved = rows.mapInPandas(solve, "vector array<double>").toPandas()
    basis = np.linalg.qr(np.array(solved["vector"].tolist()).T)[0]
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values)[:wanted]
    return values[order], (basis @ turned[:, order]).T


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def covariance(vectors: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance of all rows of ``vector`` about ``mean``; each task sends one matrix, whatever its rows."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = _matrix(batch.column(0)) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(len(mean)), pa.int32()), pa.array(total.tolist())], ["row", "products"])

    parts = vectors.select("vector").mapInArrow(products, "row int, products array<double>")
    entries = parts.select("row", F.posexplode("products").alias("place", "product")).groupBy("row", "place").agg(F.sum("product").alias("total")).toPandas()
    found = np.zeros((len(mean), len(mean)))
    found[entries["row"], entries["place"]] = entries["total"] / n
    return (found + found.T) / 2


def usable_vectors(table: DataFrame, vector: str) -> DataFrame:
    """Rows of ``table`` whose ``vector`` has only finite entries, and as many as most vectors have (of equally common lengths, the greatest)."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")), F.lit(False)))
    whole = table.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)
    common = whole.groupBy(F.size(vector).alias("size")).count().agg(F.max(F.struct("count", "size")).alias("most")).first()["most"]
    return whole.where(F.size(vector) == (common["size"] if common else 0))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> tuple[Whitening | None, DataFrame]:
    """Fit on each distinct value of ``vector`` once; also returns those distinct vectors, stored.

    There are fewer components if fewer directions vary at all, and None without any row.
    """
    distinct = stored(vectors.select("vector").distinct(), "distinct_vectors")
    summed = distinct.select(F.posexplode("vector").alias("place", "entry")).groupBy("place").agg(F.sum("entry").alias("total"), F.count("*").alias("n")).orderBy("place").collect()
    if not summed:
        return None, distinct
    n, sums = summed[0]["n"], tuple(row["total"] for row in summed)
    matrix = covariance(distinct, np.array(sums, float) / n, n)
    variances, found = leading_components(vectors.sparkSession, matrix, components)
    return Whitening(n, sums, found, variances, float(np.trace(matrix))), distinct


def whiten(table: DataFrame, model: Whitening) -> DataFrame:
    """``table`` with ``whitened``: its column ``vector`` projected on the components, each with unit variance."""
    mean, scaled = model.mean, (model.components / np.sqrt(model.variances)[:, None]).T

    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(vectors.to_numpy()).astype(float) - mean) @ scaled)) if len(vectors) else vectors

    return table.withColumn("whitened", project("vector"))


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """Largest absolute difference between the whitened distinct vectors' covariance and the identity, measured on them."""
    if not len(model.variances):
        return 0.0
    whitened = whiten(distinct, model).select(F.col("whitened").alias("vector"))
    return float(np.abs(covariance(whitened, np.zeros(len(model.variances)), model.n) - np.eye(len(model.variances))).max())
