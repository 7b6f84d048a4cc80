"""Whiten vectors: project them on their principal components and scale these to unit variance.

Each partition keeps the spectrum of the vectors it has seen and takes in one vector after
the other as a centred rank-one update: the new eigenvalues are the roots of a secular
equation, from which coordinates without a share in the update are left out (deflation).
The spectra of partitions are combined in the same way, one rank-one update for each
component.  A last pass over all vectors refines the components (Rayleigh-Ritz).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

COMPONENTS = 32
#: Spectra that one task combines at a time.
FAN_IN = 32
#: Components with a smaller share of the largest eigenvalue have no variance but for rounding.
NO_VARIANCE = 1e-12
#: Relative accuracy of the roots of a secular equation; the last pass makes up for it.
ROOT_TOLERANCE = 1e-10

_SUMMARY = pa.schema([("part", pa.int64()), ("summary", pa.list_(pa.float64())), ("sums", pa.list_(pa.int64()))])
_SUMMARY_DDL = "part long, summary array<double>, sums array<long>"


def finite(vector: Column) -> Column:
    """Whether a vector is there and all of its components are."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))),
                      F.lit(False))


def _roots(poles: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(shares / (poles - x)) = 0``, one above each rising pole.

    Returned as nearest pole and distance from it, which keeps close roots apart."""
    k = len(poles)
    gaps = np.append(np.diff(poles), shares.sum())
    at_middle = 1 + (shares / (poles - (poles + gaps / 2)[:, None])).sum(axis=1)
    upper = at_middle < 0
    upper[-1] = False
    origin = np.arange(k) + upper
    offsets = poles - poles[origin][:, None]
    low = np.where(upper, -gaps / 2, 0.0)
    high = np.where(upper, 0.0, gaps / 2)
    high[-1] = gaps[-1]
    # First guess: the two nearest poles, and the others as they are in the middle.
    own, beside = shares, np.append(shares[1:], 0.0)
    rest = at_middle + 2 * (own - beside) / gaps
    near, far, width = np.where(upper, beside, own), own + beside, np.where(upper, -gaps, gaps)
    b = rest * width + far
    root = np.sqrt(np.maximum(b * b - 4 * rest * near * width, 0))
    with np.errstate(all="ignore"):
        at = 2 * near * width / (b + np.copysign(root, b))
        at = np.where((at > low) & (at < high), at, (low + high) / 2)
    for _ in range(60):
        terms = shares / (offsets - at[:, None])
        value, slope = 1 + terms.sum(axis=1), (terms * terms) @ (1 / shares)
        # Newton's method on the equation times the distance to the nearest pole, which is nearly straight.
        step = at * value / (value + at * slope)
        found = np.abs(step) <= ROOT_TOLERANCE * np.abs(at)
        if found.all():
            break
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        new = at - step
        at = np.where(found, at, np.where((new > low) & (new < high), new, (low + high) / 2))
    return origin, at


def rank_one_update(values: np.ndarray, axes: np.ndarray, vector: np.ndarray,
                    weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) after adding ``weight * vector vector'``."""
    shares = axes.T @ vector
    total = weight * float(shares @ shares)
    if total <= 0:
        return values, axes
    scale = max(abs(values[-1]), total)
    # Equal eigenvalues: turn their axes so that only one has a share in the update.
    close = np.flatnonzero(np.diff(values) <= 1e-14 * scale)
    if len(close):
        axes = axes.copy()
        for i in close:
            length = np.hypot(shares[i], shares[i + 1])
            if length > 0 and shares[i] != 0:
                c, s = shares[i + 1] / length, shares[i] / length
                axes[:, [i, i + 1]] = axes[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
                shares[i], shares[i + 1] = 0.0, length
    part = np.flatnonzero(np.abs(shares) * np.sqrt(weight * total) > 1e-15 * scale)
    if not len(part):
        return values, axes
    poles = values[part]
    origin, distance = _roots(poles, weight * shares[part] ** 2)
    # Poles minus roots, and from them the shares that belong exactly to the roots found.
    apart = (poles[:, None] - poles[origin][None, :]) - distance[None, :]
    between = poles[:, None] - poles[None, :]
    np.fill_diagonal(between, 1.0)
    exact = np.sqrt(np.abs(np.prod(apart / between, axis=1))) * np.sign(shares[part])
    turned = exact[:, None] / apart
    turned /= np.sqrt((turned * turned).sum(axis=0))
    new_values, new_axes = values.copy(), axes.copy()
    new_values[part] = poles[origin] + distance
    new_axes[:, part] = axes[:, part] @ turned
    order = np.argsort(new_values, kind="stable")
    return new_values[order], new_axes[:, order]


@dataclass
class Spectrum:
    """Number, mean, and eigenvalues and eigenvectors of the scatter of some vectors."""
    n: int
    mean: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    @classmethod
    def of_nothing(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, vector: np.ndarray, times: int = 1) -> None:
        """Take in a vector, or ``times`` equal ones."""
        away = vector - self.mean
        if self.n:
            self.values, self.axes = rank_one_update(self.values, self.axes, away,
                                                     self.n * times / (self.n + times))
        self.n += times
        self.mean = self.mean + away * (times / self.n)

    def combine(self, other: Spectrum) -> None:
        """Take in the vectors of another spectrum, component by component."""
        for value, axis in zip(other.values, other.axes.T):
            if value > 0:
                self.values, self.axes = rank_one_update(self.values, self.axes, axis, value)
        self.add(other.mean, other.n)

    def packed(self) -> np.ndarray:
        return np.concatenate([[self.n], self.mean, self.values, self.axes.ravel()])

    @classmethod
    def unpacked(cls, packed: np.ndarray, size: int) -> Spectrum:
        mean, values, axes = np.split(packed[1:], [size, 2 * size])
        return cls(int(packed[0]), mean.copy(), values, axes.reshape(size, size))


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    for batch in batches:
        if len(batch):
            yield batch["vector"].flatten().to_numpy().reshape(-1, size)


def _summary(part: int, summary: np.ndarray, sums: np.ndarray) -> list:
    return pa.table([[part], [summary], [sums]], schema=_SUMMARY)


def _spectrum_of_task(size: int):
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum, sums = Spectrum.of_nothing(size), np.zeros(size, np.int64)
        for vectors in _matrices(batches, size):
            sums += vectors.sum(axis=0)
            different, times = np.unique(vectors, axis=0, return_counts=True)
            for vector, n in zip(different.astype(float), times.tolist()):
                spectrum.add(vector, n)
        if spectrum.n:
            yield from _summary(TaskContext.get().partitionId(), spectrum.packed(), sums).to_batches()

    return summarize


def _combined_spectra(size: int):
    def combine(summaries: list[np.ndarray]) -> np.ndarray:
        spectra = [Spectrum.unpacked(s, size) for s in summaries]
        for other in spectra[1:]:
            spectra[0].combine(other)
        return spectra[0].packed()

    return combine


def _products_of_task(size: int, change: Callable[[np.ndarray], np.ndarray]):
    """Sums of the products of every two columns of the changed vectors."""
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for vectors in _matrices(batches, size):
            changed = change(vectors)
            total = total + changed.T @ changed
        if np.ndim(total):
            yield from _summary(TaskContext.get().partitionId(), total.ravel(), np.zeros(0, np.int64)).to_batches()

    return summarize


def _reduced(vectors: DataFrame, summarize, combine: Callable[[list[np.ndarray]], np.ndarray]) -> tuple:
    """Summarise every partition and combine ``FAN_IN`` summaries in a task until one is left."""
    def merge(group: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        return _summary(group["part"][0].as_py() // FAN_IN, combine([s.values.to_numpy() for s in group["summary"]]),
                        np.sum([s.values.to_numpy() for s in group["sums"]], axis=0))

    left = vectors.select("vector").mapInArrow(summarize, _SUMMARY_DDL).checkpoint()
    while left.count() > 1:
        left = left.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(merge, _SUMMARY_DDL).checkpoint()
    row = left.first()
    return np.array(row.summary), np.array(row.sums, np.int64)


@dataclass(frozen=True)
class Whitening:
    """Principal components of ``n`` vectors with the given ``sums``, by falling variance.

    ``total`` is the variance of all dimensions together."""
    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors minus their mean; whole numbers are subtracted exactly."""
        return (self.n * vectors - self.sums) / self.n

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        """Projections scaled to unit variance; not a number where there is no variance."""
        scale = np.where(self.variances > NO_VARIANCE * self.total, self.variances, np.nan)
        return self.centred(vectors) @ self.axes / np.sqrt(scale)


def fit(vectors: DataFrame, size: int, components: int = COMPONENTS) -> Whitening:
    """Components of all rows of ``vector``, an array of ``size`` whole numbers; there must be a row."""
    ensure_checkpoint_dir(vectors.sparkSession)
    packed, sums = _reduced(vectors, _spectrum_of_task(size), _combined_spectra(size))
    spectrum = Spectrum.unpacked(packed, size)
    basis = np.linalg.qr(spectrum.axes[:, ::-1])[0]
    rough = Whitening(spectrum.n, sums, basis, spectrum.values[::-1], 1.0)
    products, _ = _reduced(vectors, _products_of_task(size, lambda x: rough.centred(x) @ basis), sum)
    values, turn = np.linalg.eigh(products.reshape(size, size) / spectrum.n)
    axes = (basis @ turn)[:, ::-1]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(size)])
    values = np.maximum(values[::-1], 0)
    return Whitening(spectrum.n, sums, axes[:, :components], values[:components], float(values.sum()))


def identity_error(vectors: DataFrame, size: int, model: Whitening) -> float | None:
    """Largest entry by which the covariance of the whitened vectors differs from the identity.

    Components without variance are left out; None without others."""
    def varying(x: np.ndarray) -> np.ndarray:
        return np.nan_to_num(model.whitened(x))

    products, _ = _reduced(vectors, _products_of_task(size, varying), sum)
    covariance = products.reshape(len(model.variances), -1) / model.n
    used = model.variances > NO_VARIANCE * model.total
    return float(np.abs(covariance - np.eye(len(covariance)))[np.ix_(used, used)].max()) if used.any() else None


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row for each vector and component, numbered from 1 by falling variance.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; null vectors and those
    with nulls take no part, shorter ones end in zeros.  Columns: ``vec_id``, ``component``; ``n``,
    the number of vectors; ``deviation``, the sum of ``(n * x - sum of all x)`` squared over the
    dimensions, null beyond 64 bits; ``whitened``, null if the component has no variance;
    ``explained``, its share of all variance; ``identity_error`` of the whole result."""
    vectors = vectors.where(finite(F.col("vector"))).select("vec_id", F.col("vector").cast("array<long>").alias("vector"))
    size = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    columns = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
               "identity_error double")
    if not size:
        return vectors.sparkSession.createDataFrame([], columns)
    missing = F.array_repeat(F.lit(0).cast("long"), size - F.size("vector"))
    vectors = vectors.withColumn("vector", F.concat("vector", missing))
    model = fit(vectors, size, components)
    error = identity_error(vectors, size, model)

    @F.arrow_udf("array<double>")
    def projected(batch: pa.Array) -> pa.Array:
        rows = model.whitened(batch.flatten().to_numpy().reshape(-1, size))
        width = rows.shape[1]
        return pa.ListArray.from_arrays(pa.array(range(0, rows.size + 1, width), pa.int32()),
                                        pa.array(rows.ravel(), from_pandas=True))

    away = F.zip_with("vector", F.lit(model.sums.tolist()), lambda x, total: F.lit(model.n) * x - total)
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    explained = F.lit((model.variances / (model.total or 1)).tolist())
    rows = vectors.select("vec_id", deviation.alias("deviation"), F.posexplode(projected("vector")).alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                       "whitened", F.get(explained, F.col("at")).alias("explained"),
                       F.lit(error).cast("double").alias("identity_error"))
