"""Whitening of embedding vectors: their principal components, each scaled to variance 1.

The components are the eigenvectors of the covariance of all vectors. No covariance matrix is built to
find them. Each partition keeps the spectrum (mean, eigenvalues and eigenvectors) of what it has read
and renews it by centred rank-one updates:

1. An update moves every eigenvalue to the next root of a secular equation. Eigenvalues that the update
   does not touch, and all but one of equal ones, are set aside first (deflation).
2. The spectra of partitions are added to each other by the same updates, in rounds of a few at a time.
3. All vectors are rotated into the resulting basis, where their covariance is nearly diagonal. Its
   eigenvectors (a Rayleigh-Ritz step) give the components to double precision.

A block of vectors is first turned, by a QR step, into as many vectors as there are dimensions, with
the same scatter, so that the number of updates does not grow with the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ionlake.session import saved

EPS = np.finfo(float).eps
#: Vectors that are folded into one set of updates.
BLOCK = 4096
#: Spectra that are combined by one task.
FAN = 32


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - root)), one above each of the rising poles.

    Returns the roots and the distances pole - root (a row for each root), which keep their digits
    where a root lies next to a pole.
    """
    n = len(poles)
    k = np.arange(n)
    gap = np.append(np.diff(poles), weights.sum())
    with np.errstate(all="ignore"):
        middle = 1 + (weights / (poles - (poles + gap / 2)[:, None])).sum(axis=1)
        right = (middle < 0) & (k < n - 1)
        start = np.where(right, np.append(poles[1:], 0), poles)
        away = poles - start[:, None]
        low = np.where(right, -gap / 2, np.where((middle < 0) & (k == n - 1), gap / 2, 0.0))
        high = np.where(right, 0.0, np.where(middle < 0, gap, gap / 2))
        root = (low + high) / 2
        below = k <= k[:, None]
        nearest, following = away[k, k], np.append(away[k[:-1], k[1:]], np.inf)
        for _ in range(80):
            far = away - root[:, None]
            terms = weights / far
            value = 1 + terms.sum(axis=1)
            slopes = terms / far
            left_slope = np.where(below, slopes, 0).sum(axis=1)
            right_slope = slopes.sum(axis=1) - left_slope
            low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
            # Both sides of the root are modelled by one pole each.
            a, b = nearest - root, following - root
            p = (a + b) * value - a * b * (left_slope + right_slope)
            q = a * b * value
            r = value - a * left_slope - b * right_slope
            s = np.sqrt(np.maximum(p * p - 4 * q * r, 0))
            step = np.where(p <= 0, (p - s) / (2 * r), 2 * q / (p + s))
            step[-1] = a[-1] + a[-1] ** 2 * left_slope[-1] / (value[-1] - a[-1] * left_slope[-1])
            new = root + step
            new = np.where((new > low) & (new < high), new, (low + high) / 2)
            exact = np.abs(value) <= 4 * n * EPS * (1 + np.abs(terms).sum(axis=1))
            root = np.where(exact, root, new)
            if exact.all():
                break
    return start + root, away - root[:, None]


def rank_one_update(values: np.ndarray, vectors: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising eigenvalues and eigenvectors (columns) of a matrix after new * new' is added to it."""
    vectors, z = vectors.copy(), vectors.T @ new
    scale = max(values[-1], z @ z)
    if scale == 0:
        return values, vectors
    tiny = 8 * EPS * scale
    # Equal eigenvalues: turn their vectors until the update touches only the last of them.
    edges = np.flatnonzero(np.concatenate(([True], np.diff(values) > tiny, [True])))
    for a, b in zip(edges[:-1], edges[1:]):
        if b - a > 1 and (length := np.linalg.norm(z[a:b])) > 0:
            mirror = z[a:b].copy()
            mirror[-1] += length if mirror[-1] >= 0 else -length
            mirror /= np.linalg.norm(mirror)
            vectors[:, a:b] -= 2 * np.outer(vectors[:, a:b] @ mirror, mirror)
            z[a:b] = 0
            z[b - 1] = vectors[:, b - 1] @ new
    live = np.abs(z) * np.sqrt(scale) > tiny
    if not live.any():
        return values, vectors
    poles = values[live]
    roots, far = secular_roots(poles, z[live] ** 2)
    # The update that has exactly these roots; it makes the new vectors orthogonal.
    between = poles[:, None] - poles
    np.fill_diagonal(between, 1)
    exact = np.sqrt(np.abs(np.prod(far / -between, axis=0))) * np.sign(z[live])
    inner = (exact / far).T
    inner /= np.linalg.norm(inner, axis=0)
    values = values.copy()
    values[live], vectors[:, live] = roots, vectors[:, live] @ inner
    order = np.argsort(values)
    return values[order], vectors[:, order]


class Spectrum:
    """Number, sum, mean, and spectrum of the scatter of the vectors seen so far."""

    def __init__(self, dims: int):
        self.n, self.sums, self.mean = 0, np.zeros(dims, np.int64), np.zeros(dims)
        self.values, self.vectors = np.zeros(dims), np.eye(dims)

    def add(self, n: int, sums: np.ndarray, mean: np.ndarray, rows: np.ndarray) -> None:
        """Add n vectors with this sum and mean, whose scatter is that of ``rows`` around 0."""
        shift = (mean - self.mean) * np.sqrt(self.n * n / (self.n + n))
        for row in (*rows, shift):
            self.values, self.vectors = rank_one_update(self.values, self.vectors, row)
        self.mean = self.mean + (mean - self.mean) * (n / (self.n + n))
        self.n, self.sums = self.n + n, self.sums + sums

    def add_block(self, block: np.ndarray) -> None:
        """Add the rows of an integer matrix."""
        mean = block.mean(axis=0)
        rows = np.linalg.qr(block - mean, mode="r") if len(block) > 1 else block[:0]
        self.add(len(block), block.sum(axis=0), mean, rows)

    def add_spectrum(self, n: int, sums: np.ndarray, mean: np.ndarray, values: np.ndarray, vectors: np.ndarray) -> None:
        rows = (vectors * np.sqrt(np.maximum(values, 0))).T
        self.add(n, sums, mean, rows[values > 0])

    def row(self) -> list:
        return [self.n, self.sums.tolist(), self.mean.tolist(), self.values.tolist(), self.vectors.ravel().tolist()]


SPECTRUM = "part long, n long, sums array<long>, mean array<double>, eigenvalues array<double>, eigenvectors array<double>"


def matrices(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[np.ndarray]:
    """The vectors of a partition in blocks of BLOCK, one vector a row."""
    for batch in batches:
        rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
        for k in range(0, len(rows), BLOCK):
            yield rows[k : k + BLOCK]


def spectrum(vectors: DataFrame, dims: int) -> Spectrum | None:
    """The spectrum of all rows of a table whose only column holds vectors of longs."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum(dims)
        for block in matrices(batches, dims):
            own.add_block(block)
        if own.n:
            yield pa.RecordBatch.from_pydict(
                dict(zip(names, [[v] for v in (TaskContext.get().partitionId(), *own.row())])), schema=arrow
            )

    def combine(group: pd.DataFrame) -> pd.DataFrame:
        total = Spectrum(dims)
        for r in group.sort_values("part").itertuples():
            total.add_spectrum(r.n, r.sums, r.mean, r.eigenvalues, r.eigenvectors.reshape(dims, dims))
        return pd.DataFrame([[group["part"].min() // FAN, *total.row()]], columns=names)

    names = ["part", "n", "sums", "mean", "eigenvalues", "eigenvectors"]
    arrow = pa.schema(zip(names, [pa.int64(), pa.int64(), pa.list_(pa.int64()), *[pa.list_(pa.float64())] * 3]))
    found = saved(vectors.mapInArrow(read, SPECTRUM), "whitening-spectra")
    while len(some := found.select("part").limit(2).collect()) > 1:
        found = saved(found.groupBy(F.floor(F.col("part") / FAN)).applyInPandas(combine, SPECTRUM), "whitening-spectra")
    if not some:
        return None
    total, row = Spectrum(dims), found.first()
    total.n, total.sums, total.mean = row["n"], np.array(row["sums"], np.int64), np.array(row["mean"])
    total.values, total.vectors = np.array(row["eigenvalues"]), np.array(row["eigenvectors"]).reshape(dims, dims)
    return total


def summed(vectors: DataFrame, dims: int, products: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum, over all blocks of vectors, of the matrices that ``products`` gives."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(products, matrices(batches, dims)))
        if np.ndim(total):
            cells = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "value"])

    cells = vectors.mapInArrow(read, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    return cells.toPandas().sort_values("cell")["value"].to_numpy()


@dataclass
class Whitening:
    """A fitted whitening: number, sum and mean of the vectors it was fitted on, components (columns)
    by falling eigenvalue, these eigenvalues and the whole variance."""

    n: int
    sums: np.ndarray
    mean: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    variance: float

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) @ (self.components / np.sqrt(self.eigenvalues))


def fit_whitening(vectors: DataFrame, dims: int, most: int) -> Whitening | None:
    """Fit up to ``most`` components to a table with one column of vectors of ``dims`` longs.

    Components without variance cannot be scaled and are left out; None for an empty table.
    """
    found = spectrum(vectors, dims)
    if found is None:
        return None
    mean = found.sums / found.n
    basis = np.linalg.qr(found.vectors)[0]

    def rotated(block: np.ndarray) -> np.ndarray:
        turned = (block - mean) @ basis
        return turned.T @ turned

    values, turns = np.linalg.eigh(summed(vectors, dims, rotated).reshape(dims, dims) / found.n)
    values, components = values[::-1], (basis @ turns)[:, ::-1]
    some = min(most, int((values > 8 * dims * EPS * values.sum()).sum()))
    components = components[:, :some]
    components = components * np.where(components[np.abs(components).argmax(axis=0), np.arange(some)] < 0, -1, 1)
    return Whitening(found.n, found.sums, mean, components, values[:some], float(values.sum()))


def identity_error(vectors: DataFrame, dims: int, whitening: Whitening) -> float:
    """Largest entry, without sign, of the whitened vectors' covariance minus the identity."""
    some = len(whitening.eigenvalues)

    def products(block: np.ndarray) -> np.ndarray:
        rows = np.column_stack([np.ones(len(block)), whitening.apply(block)])
        return rows.T @ rows

    sums = summed(vectors, dims, products).reshape(some + 1, some + 1) / whitening.n
    return float(np.abs(sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) - np.eye(some)).max())


def deviations(rows: np.ndarray, whitening: Whitening) -> pd.Series:
    """Squared distances of n times each row from the sum of all, exact; NULL beyond the range of long."""
    n, sums = whitening.n, whitening.sums
    about = ((rows.astype(float) * n - sums) ** 2).sum(axis=1)
    found = pd.Series(((rows * n - sums) ** 2).sum(axis=1), dtype="Int64")
    for k in np.flatnonzero(about > 2**62):
        exact = sum((n * x - s) ** 2 for x, s in zip(rows[k].tolist(), sums.tolist()))
        found[k] = exact if exact < 2**63 else pd.NA
    return found


def fixed_point(vector: Column, scale: int = 256) -> Column:
    """Vector entries as whole multiples of 1 / ``scale``, rounded down; NULL for a vector that is NULL
    or has NULL or non-finite entries."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


def whiten(rows: DataFrame, row_id: str = "vec_id", vector: str = "embedding", most: int = 4, scale: int = 256) -> DataFrame:
    """The whitened components of every usable vector, up to ``most`` for each.

    Returns the id, component (from 1), n (distinct vectors, on which all is fitted), deviation (n
    squared times the squared distance from their mean; NULL if no long can hold it), whitened,
    explained (the component's share of the variance) and identity_error. Vectors are compared and
    fitted in fixed point, see :func:`fixed_point`; unusable ones give no rows, and neither do those
    whose length is not the most frequent one (the larger of two). Repeated rows are fitted once and
    returned each. Vectors that are all equal have no components, and an empty table has none either.
    """
    spark = rows.sparkSession
    points = rows.select(F.col(f"`{row_id}`").alias("row_id"), fixed_point(F.col(f"`{vector}`"), scale).alias("x")).where("size(x) > 0")
    schema = f"`{row_id}` {dict(rows.dtypes)[row_id]}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    lengths = points.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if lengths is None:
        return spark.createDataFrame([], schema)
    dims = lengths["dims"]
    points = points.where(F.size("x") == dims)
    vectors = saved(points.select("x").distinct(), "whitening-vectors")
    model = fit_whitening(vectors, dims, most)
    if not len(model.eigenvalues):
        return spark.createDataFrame([], schema)
    error = identity_error(vectors, dims, model)

    @F.pandas_udf("deviation long, whitened array<double>")
    def placed(x: pd.Series) -> pd.DataFrame:
        rows = np.array(x.to_list(), np.int64).reshape(-1, dims)
        return pd.DataFrame({"deviation": deviations(rows, model), "whitened": list(model.apply(rows))})

    shares = F.lit((model.eigenvalues / model.variance).tolist())
    return (
        points.select("row_id", placed("x").alias("placed"))
        .select("row_id", "placed.deviation", F.posexplode("placed.whitened").alias("k", "whitened"))
        .select(
            F.col("row_id").alias(row_id), (F.col("k") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
            "deviation", "whitened", shares[F.col("k")].alias("explained"), F.lit(error).alias("identity_error"),
        )
    )
